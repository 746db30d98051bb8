"""File operations that Spark's readers and writers do not provide, for any Hadoop file system."""

import re
from contextlib import closing

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import lit, replace, url_decode


class Location:
    """A file or directory on the Hadoop file system resolved from its path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.hadoop_path = self._java("org.apache.hadoop.fs.Path")(path)
        self.file_system = self.hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def absolute_path(self) -> str:
        """Return the absolute path without the scheme, authority or trailing slash."""
        return (
            self.file_system.makeQualified(self.hadoop_path)
            .toUri()
            .getPath()
            .rstrip("/")
        )

    def uri(self) -> str:
        """Return the fully qualified URI, with scheme and authority, so it resolves the same way on every node."""
        return (
            self.file_system.makeQualified(self.hadoop_path)
            .toUri()
            .toASCIIString()
            .rstrip("/")
        )

    def children(self) -> dict[str, bool]:
        """Map each child's name to whether it is a directory. Return an empty dict if this path does not exist."""
        if not self.exists():
            return {}
        statuses = self.file_system.listStatus(self.hadoop_path)
        return {status.getPath().getName(): status.isDirectory() for status in statuses}

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted relative paths under this directory that match a glob pattern."""
        statuses = self.file_system.globStatus(
            Location(self.spark, f"{escape_glob(self.path)}/{pattern}").hadoop_path
        )
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses or []
        )

    def if_present(self) -> list[str]:
        """Return reader input paths: this path if it exists, otherwise an empty list, which reads as an empty table."""
        return [escape_glob(self.path)] if self.exists() else []

    def read_text(self) -> str:
        with closing(self.file_system.open(self.hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Write a small text file atomically."""
        temp_file = Location(self.spark, f"{self.path}.draft")
        with closing(self.file_system.create(temp_file.hadoop_path, True)) as stream:
            stream.write(text.encode())
        temp_file.move_over(self)

    def copy_to(self, target: "Location") -> None:
        copy_args = (
            self.file_system,
            self.hadoop_path,
            target.file_system,
            target.hadoop_path,
        )
        self._java("org.apache.hadoop.fs.FileUtil").copy(
            *copy_args, False, self.file_system.getConf()
        )

    def move_over(self, target: "Location") -> None:
        """Rename this file to ``target``, overwriting any existing file. Atomic if the file system supports it."""
        if target.exists():
            rename_enum = self._java("org.apache.hadoop.fs.Options$Rename")
            rename_options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
            rename_options[0] = rename_enum.OVERWRITE
            file_context_cls = self._java("org.apache.hadoop.fs.FileContext")
            file_context = file_context_cls.getFileContext(
                self.file_system.getUri(), self.file_system.getConf()
            )
            file_context.rename(self.hadoop_path, target.hadoop_path, rename_options)
        elif not self.file_system.rename(self.hadoop_path, target.hadoop_path):
            raise OSError(f"Cannot move {self.path} to {target.path}")

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)


def url_decode_path(path: Column) -> Column:
    """Decode a percent-encoded path, preserving literal plus signs."""
    return url_decode(replace(path, lit("+"), lit("%2B")))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so Spark's readers treat the path literally."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)
