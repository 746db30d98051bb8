"""Intermediate results stored in the shared ``spark.checkpoint.dir`` folder, so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from feedmill.sources.files import Location, escape_glob

# Codec for tables of JSON text, which are nearly twice as large with Spark's default codec.
JSON_CODEC = "zstd"

_ROWS_PER_FILE = 1_000_000
_CHECKPOINT_OWNER: ContextVar["Scratch | None"] = ContextVar(
    "checkpoint_owner", default=None
)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Local mode defaults to a temporary one; clusters must configure it."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="feedmill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint folder."""
    return f"{get_checkpoint_folder(spark).rstrip('/')}/feedmill-{uuid.uuid4().hex}"


def eager_checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame immediately, in a single evaluation, and truncate its lineage."""
    get_checkpoint_folder(rows.sparkSession)
    scratch = _CHECKPOINT_OWNER.get()
    return scratch.keep(rows) if scratch else rows.checkpoint()


def leaving_only_its_result(
    query: Callable[..., DataFrame],
) -> Callable[..., DataFrame]:
    """Decorate a query to materialize its result, then delete intermediate checkpoints, which hold personal data."""

    @wraps(query)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        with Scratch(spark) as scratch:
            context = copy_context()
            context.run(_CHECKPOINT_OWNER.set, scratch)
            return eager_checkpoint(context.run(query, spark, *args, **kwargs))

    return wrapper


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Lazily persist the DataFrame and unpersist it when the block exits."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def stored(
    rows: DataFrame,
    path: str | None = None,
    partition_by: Sequence[str] = (),
    codec: str | None = None,
) -> DataFrame:
    """Write the rows as Parquet (to a new scratch path by default) and reload them for pruning and size statistics."""
    path = path or new_scratch_path(rows.sparkSession)
    rows.write.option("maxRecordsPerFile", _ROWS_PER_FILE).partitionBy(
        *partition_by
    ).parquet(path, compression=codec)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))


class Scratch:
    """Manages one job's temporary tables. They may contain personal data, so their folder is deleted on exit."""

    def __init__(self, spark: SparkSession, codec: str | None = None):
        self.spark = spark
        self._codec = codec
        self._folder = Location(spark, new_scratch_path(spark))

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        self._folder.file_system.delete(self._folder.hadoop_path, True)

    def keep(self, rows: DataFrame, *partition_by: str) -> DataFrame:
        """Materialize the rows with ``stored`` as a temporary table that lasts until the job ends."""
        return stored(
            rows, f"{self._folder.path}/{uuid.uuid4().hex}", partition_by, self._codec
        )
