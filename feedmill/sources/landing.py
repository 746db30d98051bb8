"""The input root: gzip JSON-lines files at ``date=YYYY-MM-DD/hour=HH/<dataset>.json.gz``.

A file's ``source_file`` is its path relative to the root.
"""

import gzip
import logging
import re
import zlib
from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial, reduce
from urllib.parse import unquote

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyarrow.fs import FileSystem
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import expr, lit, regexp_replace, substr

from feedmill.functions import paths
from feedmill.operators import keyed, records
from feedmill.session import ship_package, run_concurrently
from feedmill.sources.files import Location, escape_glob, url_decode_path
from feedmill.sources.scratch import Scratch, eager_checkpoint

logger = logging.getLogger(__name__)

_FEED_FILE_OPTIONS = {"recursiveFileLookup": "true", "pathGlobFilter": "*.json.gz"}
_SCHEME_AND_HOST_PATTERN = r"[A-Za-z][\w+.-]*:(?://[^/]*)?"
_READ_FAILURE_PATTERN = re.compile(
    rf"\[FAILED_READ_FILE\S*\] .*? file {_SCHEME_AND_HOST_PATTERN}(?P<uri>\S+)\. "
)
_DECOMPRESS_CHUNK_BYTES = 1 << 20


@dataclass(frozen=True)
class Period:
    """An inclusive date range, optionally limited to one hour of each day. The default covers all dates."""

    start: date = date.min
    end: date = date.max
    hour: int | None = None

    def __post_init__(self):
        if self.start > self.end:
            raise ValueError(
                f"The period starts on {self.start}, after its end on {self.end}"
            )
        if self.hour is not None and not 0 <= self.hour <= 23:
            raise ValueError(f"The hour must be from 0 to 23, not {self.hour}")

    def days_before(self) -> "Period":
        """Return the period shifted back by one day, without the hour filter."""
        return Period(self.start - timedelta(days=1), self.end - timedelta(days=1))

    def holds(self, feed_date: date, feed_hour: int) -> bool:
        return self.start <= feed_date <= self.end and self.hour in (None, feed_hour)

    def has_date(self, value: str = "feed_date") -> str:
        """Return a SQL predicate that checks whether ``value`` is in the date range."""
        return f"{value} BETWEEN DATE '{self.start}' AND DATE '{self.end}'"

    def condition(self) -> str:
        """Return a SQL predicate that checks whether ``feed_date`` and ``feed_hour`` are in the period."""
        return (
            self.has_date()
            if self.hour is None
            else f"{self.has_date()} AND feed_hour = {self.hour}"
        )


@dataclass(frozen=True)
class LoadInput:
    """The input lines and source files of a load job."""

    lines: DataFrame
    """``dataset, source_file, line_no, line_text``."""
    files: tuple[Row, ...] = ()
    """The ``InputRoot.files`` that were read, including empty files. Not populated when lines come from a table."""
    unreadable: tuple[Row, ...] = ()
    """The ``InputRoot.files`` that could not be read in full. None of their lines are loaded."""


class InputRoot:
    """Lists and reads feed files. ``periods`` maps datasets to periods; if omitted, unrecognized files are included."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._root = Location(spark, path)

    def files(self, periods: Mapping[str, Period] | None = None) -> DataFrame:
        """Return ``source_file, dataset, feed_date, feed_hour`` for each file without opening it."""
        return self._listing(periods).drop("file_path", "uri")

    def read(
        self, scratch: Scratch, periods: Mapping[str, Period] | None = None
    ) -> LoadInput:
        """Read the matching files with ``decompress_files``. No other files are opened."""
        return decompress_files(scratch, self._listing(periods).collect())

    def lines(self, periods: Mapping[str, Period] | None = None) -> DataFrame:
        """Return the matching files' numbered raw lines for inspection. Unlike ``read``, fail on an unreadable file."""
        files = self._listing(periods).collect()
        raw_lines = eager_checkpoint(
            _scan(self._spark, files).hint("rebalance", "_row")
        )
        return _with_line_numbers(raw_lines, _get_file_start_rows(raw_lines, files))

    def stream(self, files_per_batch: int) -> DataFrame:
        """Stream the listing of arriving files, regardless of their age, as input for ``decompress_files``."""
        reader = self._spark.readStream.schema(
            self._spark.read.load([], "binaryFile").schema
        ).options(
            **_FEED_FILE_OPTIONS,
            maxFilesPerTrigger=files_per_batch,
            maxFileAge="36500d",
        )
        return self._described(
            reader.load(escape_glob(self._root.path), "binaryFile").select(
                "_metadata.file_path"
            )
        )

    def _listing(self, periods: Mapping[str, Period] | None) -> DataFrame:
        # Use Spark's file index because it includes empty files, which a scan skips.
        file_paths = (
            self._spark.read.options(**_FEED_FILE_OPTIONS)
            .text(self._search_paths(periods))
            .inputFiles()
        )
        files = self._described(
            self._spark.createDataFrame(
                pa.table({"file_path": pa.array(file_paths, pa.string())})
            )
        )
        if periods is None:
            return files
        return files.filter(
            " OR ".join(
                f"dataset = '{name}' AND {period.condition()}"
                for name, period in periods.items()
            )
        )

    def _described(self, paths_df: DataFrame) -> DataFrame:
        normalized_df = paths_df.withColumns(
            {
                "uri": _normalized_uri(),
                "source_file": _source_file(len(self._root.absolute_path()) + 1),
            }
        )
        files = records.with_feed_time(normalized_df).withColumn(
            "dataset", paths.path_dataset("source_file")
        )
        return files.select(
            "source_file", "dataset", *records.HOUR_COLUMNS, "file_path", "uri"
        )

    def _search_paths(self, periods: Mapping[str, Period] | None) -> list[str]:
        if periods is None:
            return self._root.if_present()
        start_date = min(period.start for period in periods.values()).isoformat()
        end_date = max(period.end for period in periods.values()).isoformat()
        return [
            escape_glob(path)
            for path in _prune_date_folders(self._root, start_date, end_date)
        ]


def decompress_files(scratch: Scratch, files: Collection[Row]) -> LoadInput:
    """Read files listed from one root. If a read fails, validate all files in one pass and retry the readable ones.

    Gzip is not splittable, so a single task must decompress each file. That task only writes the lines to a
    splittable table, so that even a large peak-hour file can be parsed in parallel.
    """
    readable = {file.uri: file for file in files}
    unreadable = []
    while True:
        try:
            raw_lines = _decompress_to_scratch(scratch, readable.values())
            break
        except (PySparkException, Py4JJavaError) as error:
            failure = _READ_FAILURE_PATTERN.search(str(error))
            if not failure or failure["uri"] not in readable:
                raise
            for uri in {
                failure["uri"],
                *([] if unreadable else _find_corrupt_files(scratch.spark, files)),
            }:
                unreadable.append(readable.pop(uri))
                logger.error(
                    "Cannot read %s; going on without it", unreadable[-1].source_file
                )
    lines = _with_line_numbers(
        raw_lines, scratch.keep(_get_file_start_rows(raw_lines, files))
    )
    return LoadInput(lines, tuple(readable.values()), tuple(unreadable))


def _decompress_to_scratch(scratch: Scratch, files: Collection[Row]) -> DataFrame:
    """Stage one table per dataset. A single partitioned write would sort all lines and spill on large files."""

    def stage_dataset(dataset: str) -> DataFrame:
        raw_lines = _scan(
            scratch.spark, [file for file in files if file.dataset == dataset]
        )
        return scratch.keep(raw_lines.drop("dataset")).withColumn(
            "dataset", lit(dataset)
        )

    datasets = sorted({file.dataset for file in files}) or [""]
    return reduce(
        DataFrame.union,
        run_concurrently(
            scratch.spark, *[partial(stage_dataset, dataset) for dataset in datasets]
        ),
    )


def _scan(spark: SparkSession, files: Collection[Row]) -> DataFrame:
    paths_by_dataset = defaultdict(list)
    for file in files:
        paths_by_dataset[file.dataset].append(escape_glob(unquote(file.file_path)))
    # One task reads a gzip file from start to end, so its lines get consecutive ids, even on a retry.
    scans = [
        spark.read.text(file_paths, lineSep="\n")
        .selectExpr(
            "_metadata.file_path",
            "monotonically_increasing_id() AS _row",
            "value AS line_text",
        )
        .withColumn("dataset", lit(dataset))
        for dataset, file_paths in (paths_by_dataset or {"": []}).items()
    ]
    return reduce(DataFrame.union, scans)


def _find_corrupt_files(spark: SparkSession, files: Collection[Row]) -> list[str]:
    """Return the ``uri`` of each corrupt or truncated gzip file."""

    def filter_corrupt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(
                [_is_corrupt(path) for path in batch["file_path"].to_pylist()]
            )

    ship_package(spark)
    listing = spark.createDataFrame(
        pa.table(
            {name: [file[name] for file in files] for name in ("file_path", "uri")}
        )
    )
    corrupt_files = listing.repartition(
        spark.sparkContext.defaultParallelism
    ).mapInArrow(filter_corrupt, listing.schema)
    return [file.uri for file in corrupt_files.collect()]


def _is_corrupt(file_path: str) -> bool:
    try:
        file_system, path = FileSystem.from_uri(file_path)
        with file_system.open_input_stream(
            path, compression=None
        ) as compressed, gzip.open(compressed) as content:
            while content.read(_DECOMPRESS_CHUNK_BYTES):
                pass
    except (gzip.BadGzipFile, zlib.error, EOFError):
        return True
    except (OSError, pa.ArrowException):
        logger.warning(
            "PyArrow cannot reach %s; Spark's next attempt will tell whether it is sound",
            file_path,
        )
    return False


def _get_file_start_rows(raw_lines: DataFrame, files: Collection[Row]) -> DataFrame:
    root_length = next(
        (len(unquote(file.uri)) - len(file.source_file) for file in files), 0
    )
    start_rows = raw_lines.groupBy("file_path").agg(expr("min(_row) AS _first_row"))
    return start_rows.withColumn("source_file", _source_file(root_length))


def _source_file(root_length: int) -> Column:
    return substr(url_decode_path(_normalized_uri()), lit(root_length + 1))


def _prune_date_folders(
    folder: Location, start_date: str, end_date: str
) -> Iterator[str]:
    """Yield paths recursively, pruning out-of-range date partitions so that a daily run does not list all history."""
    for name, is_folder in folder.children().items():
        if name.startswith(("_", ".")):
            continue
        if is_folder and not name.startswith("date="):
            yield from _prune_date_folders(folder / name, start_date, end_date)
        elif (
            not is_folder
            or start_date <= name.removeprefix("date=").partition("\\")[0] <= end_date
        ):
            yield f"{folder.path}/{name}"


def _normalized_uri() -> Column:
    """Strip the scheme and host from ``file_path``, since Spark formats them inconsistently."""
    return regexp_replace("file_path", f"^{_SCHEME_AND_HOST_PATTERN}", "")


def _with_line_numbers(raw_lines: DataFrame, start_rows: DataFrame) -> DataFrame:
    lines = keyed.lookup(raw_lines, start_rows, ["file_path"])
    return lines.selectExpr(
        "dataset", "source_file", "_row - _first_row + 1 AS line_no", "line_text"
    )
