"""Queries on incoming feed files and messages."""

from pyspark.sql import DataFrame, SparkSession

from feedmill.analytics import deliveries
from feedmill.functions import fields, paths
from feedmill.operators import messages, records
from feedmill.queries.shop import ShopViews, create_lake
from feedmill.sources.scratch import eager_checkpoint


def available_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the dates that have input, each with its sequence number and file count."""
    return deliveries.available_dates(ShopViews(spark, tables_dir).files())


def first_product_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the earliest product file for each date, including dates that have none."""
    return deliveries.first_product_file(ShopViews(spark, tables_dir).files())


def partition_from_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Derive the target date and hour partition from each file or message source path."""
    shop = ShopViews(spark, tables_dir)
    message_paths = messages.decode(shop.deliveries()).select(
        fields.key("record._source_file")
    )
    distinct_paths = (
        shop.line_paths().select("source_file").union(message_paths).distinct().dropna()
    )
    return distinct_paths.withColumns(paths.path_folders("source_file"))


def malformed_lines(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a dead-letter table of unparseable lines, without their text. Covers files outside the partition layout."""
    table = create_lake(spark, out_dir).dead_letters
    table.write(
        deliveries.diagnose_malformed_lines(
            records.parse(ShopViews(spark, tables_dir).lines())
        )
    )
    return table.read()


def feed_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List each feed's fields and JSON types, flagging those that appeared after its first day."""
    return deliveries.detect_schema_drift(ShopViews(spark, tables_dir).records())


def feed_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find hourly deliveries that are missing or have under 25% of their usual line count."""
    return deliveries.find_incomplete_hours(ShopViews(spark, tables_dir).files())


def topic_offset_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report offset gaps and duplicate deliveries in each topic partition of the message log."""
    return deliveries.audit_offsets(ShopViews(spark, tables_dir).deliveries())


def encode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode each archived record as a keyed message without publishing it."""
    return messages.prepare_for_publish(
        eager_checkpoint(
            messages.encode(records.parse(ShopViews(spark, tables_dir).lines()))
        )
    )


def resent_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each day's duplicate lines and how much earlier they were sent, to size the deduplication window."""
    return deliveries.resent_lines(
        records.filter_dated_lines(ShopViews(spark, tables_dir).lines())
    )
