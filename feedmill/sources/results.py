"""Result tables that use dynamic partition overwrite, so a rerun replaces only the partitions it writes."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StructType

from feedmill.sources.files import Location, escape_glob

_SKIP_CORRUPT_OPTIONS = {"mode": "DROPMALFORMED", "ignoreCorruptFiles": "true"}


class ResultTable:
    """A partitioned Parquet table with an explicit schema. Reads return no rows until the first write."""

    _format = "parquet"
    _read_options: dict[str, str] = {}

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        self.path = path
        self._spark = spark
        self._folder = Location(spark, path)
        self._schema = schema
        self._partition_by = list(partition_by)

    def read(self) -> DataFrame:
        return self._load(self._folder.if_present()).select(*self._columns())

    def read_between(self, start_date: date, end_date: date) -> DataFrame:
        """Read an inclusive date range without listing files in other partitions. Requires a date partition column."""
        schema = StructType.fromDDL(self._schema)
        date_column = next(
            name for name in self._partition_by if schema[name].dataType == DateType()
        )
        partitions = self._partitions(date_column, "*")
        return self._read_folders(
            [
                name
                for name in partitions
                if str(start_date) <= name.rpartition("=")[2] <= str(end_date)
            ]
        )

    def read_partition(self, key: str, value: str) -> DataFrame:
        return self._read_folders(self._partitions(key, value))

    def has_partition(self, key: str, value: str) -> bool:
        return bool(self._partitions(key, value))

    def write(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``."""
        self._save(df, "overwrite")

    def append(self, df: DataFrame) -> None:
        self._save(df, "append")

    def _partitions(self, key: str, pattern: str) -> list[str]:
        parent_keys = self._partition_by[: self._partition_by.index(key)]
        return self._folder.matching(
            "".join(f"{name}=*/" for name in parent_keys) + f"{key}={pattern}"
        )

    def _read_folders(self, partitions: list[str]) -> DataFrame:
        paths = [escape_glob(f"{self.path}/{name}") for name in partitions]
        return self._load(paths, **({"basePath": self.path} if paths else {})).select(
            *self._columns()
        )

    def _columns(self) -> list[str]:
        return StructType.fromDDL(self._schema).names

    def _load(self, paths: list[str], **options: str) -> DataFrame:
        return self._spark.read.load(
            paths, self._format, self._schema, **self._read_options, **options
        )

    def _save(self, df: DataFrame, mode: str) -> None:
        writer = (
            df.select(*self._columns()).hint("rebalance", *self._partition_by).write
        )
        writer.save(
            self.path,
            self._format,
            mode,
            self._partition_by,
            partitionOverwriteMode="dynamic",
        )


class StatisticsTable(ResultTable):
    """A human- and machine-readable JSON table with a few rows per partition. Corrupt files are skipped on read."""

    _format = "json"
    _read_options = _SKIP_CORRUPT_OPTIONS
