"""The output and quarantine zones: records as gzip JSON lines, partitioned by ``date`` and ``hour``."""

import re
from collections.abc import Iterable, Sequence
from copy import copy
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    contains,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_count,
    regexp_extract,
    sha2,
    substring_index,
    when,
)

from feedmill.operators import records
from feedmill.session import run_concurrently
from feedmill.sources.files import Location, url_decode_path

OUTPUT = "output"
QUARANTINE = "quarantine"

HOUR_KEYS = ("date", "hour")

# Spark's partition folder naming: the characters it escapes as %XX, and its placeholder for an empty value.
_ESCAPED_CHARS_PATTERN = r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]"""
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_MAX_FILE_NAME_BYTES = 255

PartitionValues = Sequence[str]


def hour_folder(feed_date: date, feed_hour: int) -> tuple[str, str]:
    return feed_date.isoformat(), f"{feed_hour:02d}"


class Zone:
    """One dataset's records in one zone. Streamed hours are subpartitioned by ``batch`` until compacted."""

    def __init__(
        self, spark: SparkSession, name: str, path: str, streamed: bool = False
    ):
        self.name = name
        self.path = path
        self.folder_keys = [*HOUR_KEYS, *(["batch"] if streamed else [])]
        self._spark = spark
        self._gathered: list[str] = []

    def gathered(self, hours: Iterable[PartitionValues]) -> "Zone":
        """Return a copy of this zone that writes ``hours`` without a shuffle, as their rows are already colocated."""
        zone = copy(self)
        zone._gathered = ["/".join(hour) for hour in hours]
        return zone

    def exists(self) -> bool:
        """Return whether any partition has been written."""
        return bool(self._location(()).matching("date=*"))

    def files(self) -> DataFrame:
        """Return the ``folder_keys`` and ``length`` of each data file without opening it."""
        listing = self._spark.read.load(
            self._location(()).if_present(), "binaryFile", recursiveFileLookup=True
        )
        return listing.select(*self._folder_values(), "length")

    def lines(self, partitions: Iterable[PartitionValues] = ((),)) -> DataFrame:
        """Read ``line_text``, ``arrival`` (order in the file) and ``folder_keys`` from ``partitions`` (default all)."""
        paths = [
            path
            for partition in partitions
            for path in self._location(partition).if_present()
        ]
        lines = self._spark.read.text(paths, lineSep="\n", recursiveFileLookup=True)
        arrival = monotonically_increasing_id().alias("arrival")
        return lines.select(
            col("value").alias("line_text"), arrival, *self._folder_values()
        )

    def read(self, partitions: Iterable[PartitionValues] = ((),)) -> DataFrame:
        """Parse ``lines``, adding ``record``, ``zone``, ``errors``, ``feed_date`` and ``feed_hour``."""
        errors_sql = (
            "try_cast(record._errors AS array<string>)"
            if self.name == QUARANTINE
            else "array()"
        )
        return records.parse(self.lines(partitions)).selectExpr(
            "*",
            f"'{self.name}' AS zone",
            f"cast({errors_sql} AS array<string>) AS errors",
            "try_cast(date AS date) AS feed_date",
            "try_cast(hour AS int) AS feed_hour",
        )

    def write(self, validated_df: DataFrame) -> None:
        """Write the ``document`` of each record that belongs in this zone, overwriting the affected partitions."""
        zone_filter = (
            records.IS_VALID if self.name == OUTPUT else records.IS_QUARANTINED
        )
        partition_columns = {
            key: _safe_partition_value(key, f"{key}_folder") for key in HOUR_KEYS
        }
        self.rewrite(
            validated_df.filter(zone_filter).withColumns(
                {**partition_columns, "line_text": col("document")}
            )
        )

    def rewrite(self, lines: DataFrame) -> None:
        """Overwrite the partitions present in ``lines``, which must not be read lazily from this zone."""
        self._save(
            self._rebalanced(lines, self.folder_keys), "overwrite", self.folder_keys
        )

    def rewrite_hours(
        self, lines: DataFrame, file_number: Column | None = None
    ) -> None:
        """Overwrite whole hours, including batch subpartitions, with at most one file per ``file_number`` if given."""
        has_file_number = file_number is not None
        partitioned_df = (
            lines.repartition(*HOUR_KEYS, file_number)
            if has_file_number
            else self._rebalanced(lines, HOUR_KEYS)
        )
        self._save(partitioned_df, "overwrite", HOUR_KEYS)

    def append(self, lines: DataFrame) -> None:
        self._save(
            self._rebalanced(lines, self.folder_keys), "append", self.folder_keys
        )

    def write_empty(self, partitions: Iterable[PartitionValues]) -> None:
        """Truncate partitions that should now be empty, which a dynamic partition overwrite would leave unchanged."""

        def truncate(path: str) -> None:
            self._spark.read.text([]).write.mode("overwrite").text(
                path, compression="gzip"
            )

        stale_paths = [
            location.path
            for location in map(self._location, partitions)
            if location.exists()
        ]
        run_concurrently(
            self._spark, *[partial(truncate, path) for path in stale_paths]
        )

    def _location(self, partition: PartitionValues) -> Location:
        values = [
            re.sub(_ESCAPED_CHARS_PATTERN, lambda match: f"%{ord(match[0]):02X}", value)
            or _HIVE_DEFAULT_PARTITION
            for value in partition
        ]
        return Location(
            self._spark,
            "/".join([self.path, *map("=".join, zip(self.folder_keys, values))]),
        )

    def _folder_values(self) -> list[Column]:
        """Extract partition values from file paths, since Spark's partition discovery needs a uniform folder depth."""
        partition_path = concat(
            lit("/date="), substring_index("_metadata.file_path", "/date=", -1)
        )

        def extract_value(key: str) -> Column:
            encoded_value = regexp_extract(
                partition_path, f"/{key}=(?!{_HIVE_DEFAULT_PARTITION}/)([^/]*)", 1
            )
            return url_decode_path(url_decode_path(encoded_value)).alias(key)

        return [extract_value(key) for key in self.folder_keys]

    def _rebalanced(self, lines: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Rebalance so that a low-volume hour gets one file and a peak hour is split across as many tasks as needed."""
        columns = ["line_text", *keys, "arrival"]
        if not self._gathered:
            return lines.select(*columns).hint("rebalance", *keys)
        # Filter on the sender's raw partition values when available, which is cheaper than using the sanitized ones.
        hour_columns = [
            f"{key}_folder" if f"{key}_folder" in lines.columns else key
            for key in HOUR_KEYS
        ]
        is_colocated = concat_ws("/", *hour_columns).isin(self._gathered)
        return (
            lines.filter(is_colocated)
            .select(*columns)
            .union(
                lines.filter(~is_colocated).select(*columns).hint("rebalance", *keys)
            )
        )

    def _save(self, partitioned_df: DataFrame, mode: str, keys: Sequence[str]) -> None:
        (
            partitioned_df.sortWithinPartitions(*keys, "arrival")
            .select("line_text", *keys)
            .write.mode(mode)
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*keys)
            .text(self.path, compression="gzip")
        )


def _safe_partition_value(key: str, column: str) -> Column:
    """Replace a sender-supplied partition value with its SHA-256 digest if it cannot be used in a folder name."""
    name_bytes = (
        len(f"{key}=")
        + octet_length(column)
        + 2 * regexp_count(column, lit(_ESCAPED_CHARS_PATTERN))
    )
    is_invalid = (
        (name_bytes > _MAX_FILE_NAME_BYTES)
        | contains(column, lit("\0"))
        | (col(column) == _HIVE_DEFAULT_PARTITION)
    )
    return when(is_invalid, concat(lit("sha256-"), sha2(column, 256))).otherwise(
        col(column)
    )
