"""A Parquet table that is updated atomically and retains no previous versions."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from feedmill.sources.files import Location, escape_glob

PARTS_SETTING = "spark.feedmill.table.parts"

_VERSION_FILE = "_version"


class _Version(NamedTuple):
    parts: int
    label: str


class ReplaceableTable:
    """A table hash-partitioned by ``key`` (by default, all columns), with one file per partition.

    The partition count is fixed at the first write: the session's ``PARTS_SETTING``, or one per core if unset.

    An update stages the affected partitions in ``<path>.next`` in a single write and commits them with a version file.
    They are then renamed over the old files. A crash before the commit leaves the old rows; a crash after it leaves
    the new ones, and the next update completes the renames. Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: str | None = None
    ):
        self._spark = spark
        self._schema = schema
        self._spread = xxhash64(
            lit("part"), *([key] if key else StructType.fromDDL(schema).names)
        )
        self._main = Location(spark, path)
        self._next = Location(spark, f"{path}.next")
        self._ready = self._next / "_ready"

    def read(self) -> DataFrame:
        """Return the current rows (empty if never written). The DataFrame is valid only until the next update."""
        return self._rows_in(
            _list_data_files(self._main)
            | (_list_data_files(self._ready) if _read_version(self._ready) else {})
        )

    def label(self) -> str:
        """Return the current version's label, which is committed atomically with the data."""
        version = _read_version(self._ready) or _read_version(self._main)
        return version.label if version else ""

    def replace(self, df: DataFrame, label: str = "") -> None:
        """Overwrite the table with ``df``, which must not be derived from this table."""
        self.update(lambda current_df: df, label)

    def update(
        self,
        transform: Callable[[DataFrame], DataFrame],
        label: str = "",
        keys: DataFrame | None = None,
    ) -> None:
        """Rewrite the table by applying ``transform``. Pass the affected ``keys`` to skip reading other partitions."""
        self._finish()
        version, old_files = _read_version(self._main), _list_data_files(self._main)
        configured_parts = self._spark.conf.get(
            PARTS_SETTING, str(self._spark.sparkContext.defaultParallelism)
        )
        num_parts = version.parts if version else int(configured_parts)
        affected_files = {_part_file_name(part_id) for part_id in range(num_parts)}
        if version and keys is not None:
            part_ids = (
                keys.select(pmod(F.hash(self._spread), lit(num_parts)))
                .distinct()
                .collect()
            )
            affected_files = {_part_file_name(part_id) for (part_id,) in part_ids}
            old_files = {
                name: file for name, file in old_files.items() if name in affected_files
            }

        current_df = self._rows_in(old_files)
        staged_files = self._write(
            transform(current_df)
            .select(*current_df.columns)
            .repartition(num_parts, self._spread)
        )
        self._ready.file_system.mkdirs(self._ready.hadoop_path)
        for name in staged_files.keys() & affected_files:
            staged_files[name].move_over(self._ready / name)
        if emptied_files := old_files.keys() - staged_files.keys():
            current_df.limit(0).write.parquet((self._next / "_empty").path)
            (empty_file,) = _list_data_files(self._next / "_empty").values()
            for name in emptied_files:
                empty_file.copy_to(self._ready / name)
        (self._ready / _VERSION_FILE).write_text(f"{num_parts} {label}")
        self._finish()
        # Only the staging folder written by this call is deleted.
        self._next.file_system.delete(self._next.hadoop_path, True)

    def update_once(
        self,
        transform: Callable[[DataFrame], DataFrame],
        label: str,
        keys: DataFrame | None = None,
    ) -> None:
        """Run ``update`` idempotently: skip it if the current version already has this label."""
        self._finish()
        if self.label() != label:
            self.update(transform, label, keys)

    def _write(self, df: DataFrame) -> dict[str, Location]:
        """Overwrite ``<path>.next`` with one file per partition. Spark writes the first one even if it is empty."""
        df.write.option("maxRecordsPerFile", 0).parquet(
            self._next.path, mode="overwrite"
        )
        return {
            _part_file_name(int(name.split("-")[1])): file
            for name, file in _list_data_files(self._next).items()
        }

    def _finish(self) -> None:
        if _read_version(self._ready):
            self._main.file_system.mkdirs(self._main.hadoop_path)
            for name in [*_list_data_files(self._ready), _VERSION_FILE]:
                (self._ready / name).move_over(self._main / name)

    def _rows_in(self, files: dict[str, Location]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(
            *(escape_glob(file.path) for file in files.values())
        )


def _part_file_name(part_id: int) -> str:
    return f"part-{part_id:05d}.parquet"


def _list_data_files(folder: Location) -> dict[str, Location]:
    return {
        name: folder / name
        for name in folder.children()
        if not name.startswith(("_", "."))
    }


def _read_version(folder: Location) -> _Version | None:
    if not (folder / _VERSION_FILE).exists():
        return None
    num_parts, _, label = (folder / _VERSION_FILE).read_text().partition(" ")
    return _Version(int(num_parts), label)
