"""Streaming jobs that move data without validating it: message decoding, message routing and file ingestion."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, map_keys, sort_array
from pyspark.sql.streaming import StreamingQuery

from feedmill.operators import messages, records
from feedmill.session import run_concurrently
from feedmill.sources.landing import decompress_files
from feedmill.sources.results import ResultTable
from feedmill.sources.scratch import Scratch, cached
from feedmill.streaming.job import StreamJob

_ENVELOPE_SCHEMA = "topic string, msg_partition bigint, msg_offset bigint, msg_time timestamp, msg_key string, source_file string"


class Decoder(StreamJob):
    """Writes each message that decodes to a record to a table exactly once. Undecodable messages are skipped."""

    def start(self, source: DataFrame) -> StreamingQuery:
        return self._for_each_message_batch(source, self._write)

    def result(self) -> DataFrame:
        return self._decoded.read().drop("batch")

    @property
    def _decoded(self) -> ResultTable:
        return self._batch_table(
            "decoded",
            f"{_ENVELOPE_SCHEMA}, field_names array<string>, record_json string",
        )

    def _write(self, decoded_df: DataFrame, batch_key: str) -> None:
        record_columns = {
            "field_names": sort_array(map_keys("record")),
            "record_json": records.record_json(),
        }
        self._decoded.write(
            decoded_df.filter("record IS NOT NULL").withColumns(record_columns)
        )


class Router(StreamJob):
    """Writes routed messages partitioned by dataset, and counts all messages by outcome, including skipped ones."""

    @property
    def routed(self) -> ResultTable:
        return self._batch_table(
            "routed", f"{_ENVELOPE_SCHEMA}, line_text string", "topic"
        )

    def start(self, source: DataFrame) -> StreamingQuery:
        return self._for_each_message_batch(source, self._write)

    def result(self) -> DataFrame:
        """Return the number of ``messages`` per topic, source file and ``outcome``."""
        return (
            self._counts.read()
            .groupBy("topic", "source_file", "outcome")
            .agg(expr("sum(messages) AS messages"))
        )

    @property
    def _counts(self) -> ResultTable:
        return self._batch_table(
            "counts",
            "topic string, source_file string, outcome string, messages bigint",
        )

    def _write(self, decoded_df: DataFrame, batch_key: str) -> None:
        source_file = expr(
            "IF(routing IN ('undecodable', 'no_source_file'), '', source_file) AS source_file"
        )
        with cached(messages.route(decoded_df).drop("record")) as batch_df:
            by_outcome = batch_df.groupBy(
                "batch", "topic", source_file, expr("routing AS outcome")
            )
            run_concurrently(
                self.spark,
                partial(self.routed.write, batch_df.filter(messages.IS_ROUTED)),
                partial(
                    self._counts.write, by_outcome.agg(expr("count(*) AS messages"))
                ),
            )


class FileCollector(StreamJob):
    """Ingests each file of ``InputRoot.stream`` exactly once, appends its records to a table and logs it in a ledger.

    Malformed lines and files that cannot be decompressed do not fail the stream. Such files add no records.
    """

    def records(self, dataset: str) -> DataFrame:
        """Return the dataset's ingested records, parsed with all their fields."""
        return records.parse(self._records.read().filter(col("dataset") == dataset))

    def start(self, source: DataFrame) -> StreamingQuery:
        return self._for_each_batch(source, self._write)

    def result(self) -> DataFrame:
        """Return the ingestion ledger, with one row per successfully read file."""
        return records.with_feed_time(
            self._ledger.read().filter("line_count IS NOT NULL")
        ).selectExpr(
            "dataset",
            "source_file",
            *records.HOUR_COLUMNS,
            "line_count",
            "records",
            "line_count - records AS malformed",
        )

    def unreadable(self) -> DataFrame:
        """Return the files that could not be decompressed. To be ingested, they must be resent under a new path."""
        return (
            self._ledger.read()
            .filter("line_count IS NULL")
            .select("dataset", "source_file")
        )

    @property
    def _records(self) -> ResultTable:
        return self._batch_table(
            "records", "dataset string, source_file string, line_text string", "dataset"
        )

    @property
    def _ledger(self) -> ResultTable:
        return self._batch_table(
            "ledger",
            "dataset string, source_file string, line_count bigint, records bigint",
        )

    def _write(self, files_df: DataFrame, batch_key: str) -> None:
        file_columns = ["batch", "dataset", "source_file"]
        with Scratch(self.spark) as scratch:
            decompressed = decompress_files(scratch, files_df.collect())
            parsed_df = records.parse(decompressed.lines).withColumn(
                "batch", lit(batch_key)
            )
            lines_df = scratch.keep(
                parsed_df.selectExpr(
                    *file_columns, "line_text", "record IS NOT NULL AS is_record"
                )
            )
            counts_df = lines_df.groupBy(*file_columns).agg(
                expr("count(*) AS line_count"), expr("count_if(is_record) AS records")
            )
            unreadable_df = files_df.filter(
                col("uri").isin([file.uri for file in decompressed.unreadable])
            ).select(*file_columns)
            run_concurrently(
                self.spark,
                partial(self._records.write, lines_df.filter("is_record")),
                partial(
                    self._ledger.write,
                    counts_df.unionByName(unreadable_df, allowMissingColumns=True),
                ),
            )
