"""Message brokers: Kafka, or a log of Parquet segments with the same schema."""

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from feedmill import datasets
from feedmill.sources.files import Location, escape_glob
from feedmill.sources.scratch import JSON_CODEC

_ROWS_PER_SEGMENT = 1_000_000


class SegmentLog:
    """A directory of Parquet files that a stream reads in append order."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._folder = Location(spark, path)
        self._schema = schema

    def read(self) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(
            *self._folder.if_present(), recursiveFileLookup=True
        )

    def exists(self) -> bool:
        return self._folder.exists()

    def stream(self, segments_per_batch: int) -> DataFrame:
        """Stream the log from the start, reading at most ``segments_per_batch`` size-limited files per micro-batch."""
        reader = self._spark.readStream.schema(self._schema).options(
            recursiveFileLookup=True,
            maxFilesPerTrigger=segments_per_batch,
            maxFileAge="36500d",
        )
        return reader.parquet(escape_glob(self._folder.path))

    def add(self, df: DataFrame) -> None:
        """Append rows with no ordering guarantee."""
        df.write.parquet(self._folder.path, mode="append", compression=JSON_CODEC)

    def clear(self) -> None:
        """Truncate the log by overwriting it with an empty DataFrame."""
        self._spark.read.schema(self._schema).parquet().write.parquet(
            self._folder.path, mode="overwrite"
        )

    def append(
        self,
        df: DataFrame,
        sort_keys: Sequence[str],
        subdir: str = "all",
        segments: int | None = None,
    ) -> None:
        """Append rows as segments ordered by ``sort_keys``.

        A file stream orders files by modification time, which is nondeterministic across parallel tasks. Segments
        are therefore written to a hidden staging directory, given increasing timestamps, then moved into place in
        order. Stores that cannot set modification times rename by copying, which also gives increasing timestamps.
        """
        run_id = uuid.uuid4().hex
        staging_dir = self._folder / f"_incoming-{run_id}"
        target_dir = self._folder / subdir
        partitioned_df = (
            df.repartitionByRange(segments, *sort_keys)
            if segments
            else df.repartitionByRange(*sort_keys)
        )
        file_system = self._folder.file_system
        try:
            partitioned_df.sortWithinPartitions(*sort_keys).write.option(
                "maxRecordsPerFile", _ROWS_PER_SEGMENT
            ).parquet(staging_dir.path, compression=JSON_CODEC)
            file_system.mkdirs(target_dir.hadoop_path)
            mtime_ms = 0
            for name in staging_dir.matching("part-*"):
                mtime_ms = max(mtime_ms + 1, time.time_ns() // 1_000_000)
                segment_path = (staging_dir / name).hadoop_path
                file_system.setTimes(segment_path, mtime_ms, -1)
                if not file_system.rename(
                    segment_path, (target_dir / name).hadoop_path
                ):
                    raise OSError(f"Cannot move {name} into {target_dir.path}")
        finally:
            file_system.delete(staging_dir.hadoop_path, True)


class FileBroker:
    """A message log with one partition per topic. Each send writes to ``<topic>/<start offset>-<end offset>``."""

    def __init__(self, spark: SparkSession, path: str, segments_per_batch: int = 16):
        self.log = SegmentLog(spark, path, datasets.MESSAGE_SCHEMA)
        self._folder = Location(spark, path)
        self._segments_per_batch = segments_per_batch

    def stream(self, topics: Sequence[str] | None = None) -> DataFrame:
        """Stream the given topics from the earliest offset. Defaults to all topics."""
        messages = self.log.stream(self._segments_per_batch)
        return (
            messages.filter(messages["topic"].isin(list(topics)))
            if topics
            else messages
        )

    def send(self, topic: str, messages: DataFrame, count: int) -> None:
        """Append ``count`` rows of ``position, msg_key, msg_value``, numbered from 0, after the topic's last offset."""
        start_offset = max(
            (
                int(name.rpartition("-")[2])
                for name in (self._folder / topic).children()
            ),
            default=0,
        )
        log_records = messages.select(
            lit(topic).alias("topic"),
            expr("0L AS msg_partition"),
            expr(f"position + {start_offset} AS msg_offset"),
            expr(f"timestamp_micros({time.time_ns() // 1000}) AS msg_time"),
            expr("binary(msg_key) AS msg_key"),
            expr("binary(msg_value) AS msg_value"),
        )
        self.log.append(
            log_records,
            ["msg_offset"],
            f"{topic}/{start_offset}-{start_offset + count}",
        )


class KafkaBroker:
    """Kafka implementation of ``stream`` and ``send``. The session needs the spark-sql-kafka connector."""

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        messages_per_batch: int = 10_000_000,
    ):
        self._spark = spark
        self._connection = {"kafka.bootstrap.servers": bootstrap_servers}
        self._messages_per_batch = messages_per_batch

    def stream(self, topics: Sequence[str] | None = None) -> DataFrame:
        """Stream the given topics from the earliest offset. Defaults to the four dataset topics."""
        reader = self._spark.readStream.format("kafka").options(
            **self._connection,
            subscribe=",".join(topics or datasets.DATASETS),
            startingOffsets="earliest",
            maxOffsetsPerTrigger=self._messages_per_batch,
        )
        return from_kafka(reader.load())

    def send(self, topic: str, messages: DataFrame, count: int) -> None:
        to_kafka(topic, messages).write.format("kafka").options(
            **self._connection, topic=topic
        ).save()


Broker = FileBroker | KafkaBroker


def from_kafka(df: DataFrame) -> DataFrame:
    """Map the Kafka source columns to the message log schema."""
    return df.selectExpr(
        "topic",
        "bigint(partition) AS msg_partition",
        "offset AS msg_offset",
        "timestamp AS msg_time",
        "key AS msg_key",
        "value AS msg_value",
    )


def to_kafka(topic: str, messages: DataFrame) -> DataFrame:
    """Map messages to the Kafka sink schema.

    Last-write-wins topics need per-key ordering, which Kafka only guarantees within one producer, so they are
    repartitioned by key. Each key goes to a single broker partition anyway. Other topics are sent without a shuffle.
    """
    if topic in (datasets.CUSTOMERS, datasets.PRODUCTS):
        messages = messages.repartition("msg_key").sortWithinPartitions("position")
    return messages.selectExpr("binary(msg_key) AS key", "binary(msg_value) AS value")
