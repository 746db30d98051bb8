"""Data lake layout for job outputs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from feedmill import datasets
from feedmill.operators import counts, screens
from feedmill.sources.landing import InputRoot
from feedmill.sources.replaceable import ReplaceableTable
from feedmill.sources.results import ResultTable, StatisticsTable
from feedmill.sources.zones import OUTPUT, QUARANTINE, Zone

_MEASURES_SCHEMA = ", ".join(f"{name} bigint" for name in counts.MEASURES)


@dataclass(frozen=True)
class Roots:
    """The four root directories used by a run."""

    input: str
    output: str
    quarantine: str
    reference: str

    @classmethod
    def under(cls, base_dir: str) -> "Roots":
        return cls(
            *(
                f"{base_dir}/{name}"
                for name in ("input", "output", "quarantine", "reference")
            )
        )


class Lake:
    """Defines the path, schema and layout of every zone and table under the root directories."""

    def __init__(self, spark: SparkSession, roots: Roots):
        self.spark = spark
        self.roots = roots

    @property
    def input(self) -> InputRoot:
        return InputRoot(self.spark, self.roots.input)

    def zones(self, dataset: str, streamed: bool = False) -> tuple[Zone, Zone]:
        """Return the output and quarantine zones. Streams use separate zones so batch reruns cannot overwrite them."""
        subdir = f"{dataset}-streamed" if streamed else dataset
        return (
            Zone(self.spark, OUTPUT, f"{self.roots.output}/{subdir}", streamed),
            Zone(self.spark, QUARANTINE, f"{self.roots.quarantine}/{subdir}", streamed),
        )

    def written(self, dataset: str, streamed: bool = False) -> DataFrame:
        """Return the parsed records from both the output and quarantine zones."""
        output, quarantine = self.zones(dataset, streamed)
        return output.read().unionByName(quarantine.read())

    @property
    def master(self) -> ReplaceableTable:
        """The current record of every customer."""
        return ReplaceableTable(
            self.spark,
            f"{self.roots.reference}/customers",
            datasets.MASTER_SCHEMA,
            "id",
        )

    @property
    def product_snapshot(self) -> ReplaceableTable:
        """The valid products from the latest hourly delivery."""
        return ReplaceableTable(
            self.spark,
            f"{self.roots.reference}/product_snapshot",
            datasets.PRODUCT_SNAPSHOT_SCHEMA,
        )

    @property
    def product_store(self) -> ReplaceableTable:
        """The latest record per SKU, from files or messages, used to price streamed sales."""
        return ReplaceableTable(
            self.spark,
            f"{self.roots.reference}/products",
            datasets.PRODUCT_STORE_SCHEMA,
            "sku",
        )

    @property
    def counts(self) -> ResultTable:
        schema = f"dataset string, feed_date date, feed_hour int, {_MEASURES_SCHEMA}"
        return StatisticsTable(
            self.spark, f"{self.roots.output}/counts", schema, counts.KEY
        )

    @property
    def file_ledger(self) -> ResultTable:
        """The processing state and record counts of each source file, per load."""
        schema = f"dataset string, source_file string, loaded_at timestamp, state string, {_MEASURES_SCHEMA}"
        return ResultTable(self.spark, f"{self.roots.output}/file_ledger", schema)

    @property
    def summaries(self) -> ResultTable:
        schema = (
            "feed_date date, hour_label string, datasets array<string>, total_records bigint, "
            "valid_records bigint, invalid_records bigint, anonymized_records bigint"
        )
        return StatisticsTable(
            self.spark, f"{self.roots.output}/summaries", schema, ["feed_date"]
        )

    @property
    def stream_counts(self) -> ResultTable:
        schema = (
            "batch string, topic string, routing string, date_folder string, hour_folder string, "
            "feed_date date, feed_hour int, processed bigint, accepted bigint, records_anonymized bigint"
        )
        return StatisticsTable(
            self.spark,
            f"{self.roots.output}/stream_counts",
            schema,
            ["feed_date", "batch"],
        )

    @property
    def run_events(self) -> ResultTable:
        schema = f"{datasets.RUN_EVENT_SCHEMA}, work string"
        return ResultTable(
            self.spark, f"{self.roots.output}/run_events", schema, ["work"]
        )

    @property
    def erasure_log(self) -> ResultTable:
        """Audit log of the customer ids masked by each erasure request. Contains no names or addresses."""
        schema = "source_file string, line_no bigint, id string, applied_on date, matched_by string, was_anonymized boolean"
        return ResultTable(
            self.spark, f"{self.roots.output}/erasure_log", schema, ["applied_on"]
        )

    @property
    def stream_erasure_log(self) -> ResultTable:
        """Audit log of streamed erasure requests. ``since`` is the log position of the masked customer record."""
        schema = (
            "msg_partition bigint, msg_offset bigint, id string, msg_time timestamp, date_folder string, "
            "hour_folder string, feed_date date, feed_hour int, outcome string, matched_by string, "
            f"was_anonymized boolean, since {datasets.LOG_POSITION_TYPE}, applied_on date, batch string"
        )
        return ResultTable(
            self.spark,
            f"{self.roots.output}/stream_erasure_log",
            schema,
            ["applied_on", "batch"],
        )

    @property
    def dead_letters(self) -> ResultTable:
        schema = "dataset string, source_file string, line_no bigint, reason string, byte_count bigint, digest string"
        return ResultTable(
            self.spark, f"{self.roots.quarantine}/dead_letters", schema, ["dataset"]
        )

    @property
    def error_log(self) -> ResultTable:
        schema = (
            "dataset string, feed_date date, source_file string, line_no bigint, error_no int, "
            "record_id string, message string"
        )
        return ResultTable(
            self.spark,
            f"{self.roots.quarantine}/error_log",
            schema,
            ["dataset", "feed_date"],
        )

    @property
    def suppression_screen(self) -> ReplaceableTable:
        return ReplaceableTable(
            self.spark, f"{self.roots.reference}/suppression_screen", screens.SCHEMA
        )

    @property
    def buyer_sketches(self) -> ResultTable:
        schema = "feed_date date, transactions bigint, buyers binary"
        return ResultTable(
            self.spark, f"{self.roots.output}/buyer_sketches", schema, ["feed_date"]
        )
