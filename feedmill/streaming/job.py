"""Base classes for streaming jobs: checkpointing, triggers and idempotent micro-batch processing."""

import math
import time
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from feedmill.datasets import MESSAGE_SCHEMA
from feedmill.operators import messages
from feedmill.session import overridden, run_concurrently
from feedmill.sources.brokers import SegmentLog
from feedmill.sources.results import ResultTable
from feedmill.sources.scratch import Scratch, cached
from feedmill.streaming.offsets import SeenOffsets

BatchHandler = Callable[[DataFrame, str], None]


@dataclass(frozen=True)
class StreamSettings:
    every: str | None = None
    """The trigger interval, such as '1 minute'. If unset, the job processes the available data and stops."""
    state_partitions: int | None = None
    """The number of state partitions, fixed at the job's first start. Defaults to the session's shuffle partitions."""
    messages_per_batch: int = 10_000_000
    """The approximate number of messages per micro-batch in an ``OrderedStreamJob``."""


class StreamJob(ABC):
    """A resumable streaming job that stores its checkpoint and tables in ``folder``.

    Spark may replay the last micro-batch after a restart, so each write is keyed by batch and overwrites the
    output of any earlier attempt. A failed batch is not committed, so the source offsets do not advance.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: StreamSettings | None = None
    ):
        self.spark = spark
        self.folder = folder
        self.settings = settings or StreamSettings()

    @abstractmethod
    def start(self, source: DataFrame) -> StreamingQuery:
        """Start or resume the stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stream's output so far."""

    def catch_up(self, source: DataFrame) -> DataFrame:
        """Run the stream until it terminates and return its result."""
        self.start(source).awaitTermination()
        return self.result()

    def _batch_table(self, name: str, schema: str, *partition_by: str) -> ResultTable:
        return ResultTable(
            self.spark,
            f"{self.folder}/{name}",
            f"{schema}, batch string",
            [*partition_by, "batch"],
        )

    def _trigger(self) -> dict:
        return (
            {"processingTime": self.settings.every}
            if self.settings.every
            else {"availableNow": True}
        )

    def _start(
        self, writer: DataStreamWriter, checkpoint: str = "checkpoint"
    ) -> StreamingQuery:
        partitions = self.settings.state_partitions
        with overridden(
            self.spark,
            {"spark.sql.shuffle.partitions": str(partitions)} if partitions else {},
        ):
            return (
                writer.trigger(**self._trigger())
                .option("checkpointLocation", f"{self.folder}/{checkpoint}")
                .start()
            )

    def _for_each_batch(
        self, stream: DataFrame, handler: BatchHandler, mode: str = "append"
    ) -> StreamingQuery:
        """Call ``handler`` with each cached micro-batch and its batch key, also added as the ``batch`` column."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            batch_key = f"{query_id.partition('-')[0]}-{batch_id:010d}"
            # A stateful stream's session disables adaptive query execution, including skew join optimization.
            # Pass the cached rows to the job's session through a global temp view.
            view_name = f"batch_{uuid.uuid4().hex}"
            batch_df.createGlobalTempView(view_name)
            try:
                with cached(batch_df):
                    batch_df.write.save(format="noop", mode="append")
                    handler(
                        self.spark.table(f"global_temp.{view_name}").withColumn(
                            "batch", lit(batch_key)
                        ),
                        batch_key,
                    )
            finally:
                self.spark.catalog.dropGlobalTempView(view_name)

        return self._start(
            stream.writeStream.outputMode(mode).foreachBatch(process_batch)
        )

    def _for_each_message_batch(
        self, deliveries: DataFrame, handler: BatchHandler
    ) -> StreamingQuery:
        """Like ``_for_each_batch``, but pass ``handler`` decoded, uncached messages, deduplicated across batches."""

        def process_new_messages(batch_df: DataFrame, batch_key: str) -> None:
            seen_offsets = SeenOffsets(
                self.spark, f"{self.folder}/seen", int(batch_key.rpartition("-")[2])
            )
            with Scratch(self.spark) as scratch, cached(
                messages.deduplicate_deliveries(
                    seen_offsets.new_among(batch_df, scratch.keep)
                )
            ) as new_messages:
                decoded_df = messages.decode(new_messages).withColumn(
                    "batch", lit(batch_key)
                )
                run_concurrently(
                    self.spark,
                    partial(handler, decoded_df, batch_key),
                    partial(seen_offsets.add, new_messages),
                )

        return self._for_each_batch(deliveries, process_new_messages)


class OrderedStreamJob(StreamJob):
    """A job that requires log order across partitions, which brokers do not guarantee between batches.

    ``catch_up`` first drains the backlog of every broker partition. It then sorts the messages into an internal
    log and streams from it, so the result is independent of the broker's batch boundaries. Both staged copies are
    cleared once processed. Use ``start`` directly only if the source is already in log order.
    """

    def catch_up(self, source: DataFrame) -> DataFrame:
        self._apply_backlog(source)
        while self.settings.every:
            time.sleep(
                self.spark.sql(f"SELECT INTERVAL '{self.settings.every}'")
                .first()[0]
                .total_seconds()
            )
            self._apply_backlog(source)
        return self.result()

    def _trigger(self) -> dict:
        return {"availableNow": True}

    def _apply_backlog(self, source: DataFrame) -> None:
        # A crash between any of these steps can only cause duplicate deliveries, which the jobs ignore.
        pending_log = SegmentLog(self.spark, f"{self.folder}/pending", MESSAGE_SCHEMA)
        ordered_log = SegmentLog(self.spark, f"{self.folder}/ordered", MESSAGE_SCHEMA)
        self._start(
            source.writeStream.foreachBatch(
                lambda batch_df, _: pending_log.add(batch_df)
            ),
            "collected",
        ).awaitTermination()
        parallelism = self.spark.sparkContext.defaultParallelism
        if backlog_size := pending_log.read().count():
            num_batches = math.ceil(backlog_size / self.settings.messages_per_batch)
            ordered_log.append(
                pending_log.read(),
                messages.LOG_ORDER,
                segments=num_batches * parallelism,
            )
            pending_log.clear()
        if ordered_log.exists():
            self.start(ordered_log.stream(parallelism)).awaitTermination()
            ordered_log.clear()
