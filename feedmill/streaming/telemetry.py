"""Streaming telemetry jobs: message arrival delay and worker run sessionization."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag
from pyspark.sql.streaming import StreamingQuery

from feedmill.functions import times
from feedmill.operators import records
from feedmill.session import run_concurrently
from feedmill.sources.results import ResultTable
from feedmill.streaming.job import StreamJob

LATE_AFTER_SECONDS = times.HOUR
RUN_GAP_SECONDS = 5 * times.MINUTE


class ArrivalDelay(StreamJob):
    """Measures the delay from the end of a message's source hour to its arrival at the broker, per topic and hour."""

    def start(self, source: DataFrame) -> StreamingQuery:
        return self._for_each_message_batch(source, self._write)

    def result(self) -> DataFrame:
        return (
            self._delays.read()
            .groupBy("topic", "hour_start")
            .agg(
                expr("sum(messages) AS messages"),
                expr("sum(late_messages) AS late_messages"),
                expr("max(max_delay_s) AS max_delay_s"),
            )
        )

    @property
    def _delays(self) -> ResultTable:
        return self._batch_table(
            "delays",
            "topic string, hour_start timestamp, messages bigint, late_messages bigint, max_delay_s bigint",
        )

    def _write(self, decoded_df: DataFrame, batch_key: str) -> None:
        self._delays.write(
            records.with_feed_time(decoded_df)
            .filter("feed_date IS NOT NULL")
            .withColumns(
                {
                    "source_hour": times.feed_hour_start(),
                    "hour_start": times.floor_time("msg_time", times.HOUR),
                }
            )
            .selectExpr(
                "*",
                f"greatest(unix_seconds(msg_time) - unix_seconds(source_hour) - {times.HOUR}, 0) AS delay",
            )
            .groupBy("batch", "topic", "hour_start")
            .agg(
                expr("count(*) AS messages"),
                expr(f"count_if(delay > {LATE_AFTER_SECONDS}) AS late_messages"),
                expr("max(delay) AS max_delay_s"),
            )
        )


class WorkerRunSessionizer(StreamJob):
    """Sessionizes each worker's events into runs, using a five-minute inactivity gap.

    A streaming session window must either drop late events or re-emit every run with every batch, and it
    shuffles all of a worker's events into one task. Instead, each batch appends one aggregate per worker and
    five-minute slot. A slot cannot contain a gap long enough to split a run, so runs can be derived from the
    slots, and a late event can still merge two runs.

    Duplicate events share a timestamp, so deduplication only checks the stored ids in the batch's date range.
    """

    def start(self, source: DataFrame) -> StreamingQuery:
        events_df = source.filter("worker IS NOT NULL").select(
            "event_id", "event_time", "worker", "status", "records"
        )
        return self._for_each_batch(
            events_df.withColumn("day", times.utc_date("event_time")), self._write
        )

    def result(self) -> DataFrame:
        worker_window = Window.partitionBy("worker").orderBy("slot")
        is_run_start = expr(
            f"int((unix_micros(started_at) - unix_micros(last_end) > {RUN_GAP_SECONDS * 1_000_000}) IS TRUE)"
        )
        slots_df = _merge_intervals(self._slots.read(), "slot").withColumn(
            "last_end", lag("ended_at").over(worker_window)
        )
        return _merge_intervals(
            slots_df.withColumn("run", F.sum(is_run_start).over(worker_window)), "run"
        ).drop("run")

    @property
    def _slots(self) -> ResultTable:
        return self._batch_table(
            "slots",
            "worker string, slot timestamp, started_at timestamp, ended_at timestamp, "
            "events bigint, records bigint, errors bigint",
        )

    @property
    def _event_ids(self) -> ResultTable:
        return self._batch_table("event_ids", "event_id bigint, day date", "day")

    def _write(self, batch_df: DataFrame, batch_key: str) -> None:
        seen_ids_df = self._event_ids.read_between(
            *batch_df.agg(F.min("day"), F.max("day")).first()
        )
        new_events_df = batch_df.distinct().join(
            seen_ids_df.filter(col("batch") != batch_key), "event_id", "left_anti"
        )
        intervals_df = new_events_df.withColumn(
            "slot", times.floor_time("event_time", RUN_GAP_SECONDS)
        ).selectExpr(
            "batch",
            "worker",
            "slot",
            "event_time AS started_at",
            "event_time AS ended_at",
            "1 AS events",
            "coalesce(records, 0) AS records",
            "int(status = 'error') AS errors",
        )
        slots_df = _merge_intervals(intervals_df, "batch", "slot")
        run_concurrently(
            self.spark,
            partial(self._slots.write, slots_df),
            partial(self._event_ids.write, new_events_df),
        )


def _merge_intervals(intervals_df: DataFrame, *group_keys: str) -> DataFrame:
    return intervals_df.groupBy("worker", *group_keys).agg(
        expr("min(started_at) AS started_at"),
        expr("max(ended_at) AS ended_at"),
        *[expr(f"sum({name}) AS {name}") for name in ("events", "records", "errors")],
    )
