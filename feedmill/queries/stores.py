"""Queries that rebuild a single zone or table from the archived feeds and return the written data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from feedmill.datasets import CUSTOMERS, ERASURES, PRODUCTS
from feedmill.functions import paths
from feedmill.operators import counts, customers, erasure, products, records
from feedmill.plans import loads, runs
from feedmill.queries.shop import ShopViews, create_lake
from feedmill.sources.landing import Period
from feedmill.sources.scratch import new_scratch_path, leaving_only_its_result
from feedmill.sources.zones import Zone


def write_valid(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild only the product output zone: full valid records as gzip JSON Lines, partitioned by date and hour."""
    output, _ = create_lake(spark, out_dir).zones(PRODUCTS)
    return _rebuild_zone(output, ShopViews(spark, tables_dir).checked_products()).drop(
        "errors"
    )


def write_quarantine(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild only the customer quarantine: invalid records with their ``_errors``, partitioned by date and hour."""
    _, quarantine = create_lake(spark, out_dir).zones(CUSTOMERS)
    return _rebuild_zone(quarantine, ShopViews(spark, tables_dir).checked_customers())


def write_product_snapshot(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the snapshot with the latest delivery's valid products, including descriptions and unknown fields."""
    shop = ShopViews(spark, tables_dir)
    lake = create_lake(spark, out_dir)
    latest_hour = (
        shop.files(PRODUCTS).select(F.max(struct(*records.HOUR_COLUMNS))).first()[0]
    )
    if latest_hour:
        hour_filter = Period(
            latest_hour.feed_date, latest_hour.feed_date, latest_hour.feed_hour
        ).condition()
        valid_df = shop.checked_products().filter(
            f"{hour_filter} AND {records.IS_VALID}"
        )
        loads.refresh_snapshot(lake, *latest_hour, products.with_details(valid_df))
    return lake.product_snapshot.read()


def product_snapshot(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the product snapshot and return its required fields."""
    return write_product_snapshot(spark, tables_dir, out_dir).select(
        *records.HOUR_COLUMNS, "sku", *products.DETAILS
    )


def upsert_customers(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the customer feed, write the master, and report whether each id was inserted, replaced or kept."""
    master = create_lake(spark, out_dir).master
    master.replace(ShopViews(spark, tables_dir).merged_master(*customers.DETAIL_FIELDS))
    outcome_expr = "CASE WHEN channel IS NULL THEN 'kept' WHEN first_date IS NULL THEN 'replaced' ELSE 'inserted' END"
    return master.read().selectExpr(
        "id", *customers.PERSONAL_FIELDS, "anonymized", f"{outcome_expr} AS outcome"
    )


def partition_stats(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write hourly counts of processed, valid, invalid and malformed lines for customers, products and sales."""
    table = create_lake(spark, out_dir).counts
    table.write(
        counts.count_lines(
            ShopViews(spark, tables_dir, reused=[PRODUCTS]).checked_lines()
        )
    )
    return (
        table.read()
        .filter("valid + invalid > 0")
        .select(*counts.KEY, "processed", "valid", "invalid", "malformed")
    )


@leaving_only_its_result
def write_stats(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write hourly counts for all four feeds as a backfill would, including erasure rewrites."""
    shop = ShopViews(spark, tables_dir, reused=[CUSTOMERS, PRODUCTS, ERASURES])
    table = create_lake(spark, out_dir).counts
    requests = shop.requests()
    erasure_counts = counts.count_requests(
        requests, erasure.find_rewrites(shop.customer_versions(), requests)
    )
    table.write(counts.count_lines(shop.checked_lines()).unionByName(erasure_counts))
    return table.read().drop("unknown_customers", "unknown_skus")


def run_summary(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the counts, then aggregate them by hour and by date through the due date of the last erasure requests."""
    out_dir = out_dir or new_scratch_path(spark)
    lake = create_lake(spark, out_dir)
    start, end = (
        write_stats(spark, tables_dir, out_dir)
        .selectExpr("min(feed_date)", "max(feed_date) + 1")
        .first()
    )
    if start:
        runs.write_summaries(lake, Period(start, end))
    return lake.summaries.read()


def _rebuild_zone(zone: Zone, validated_df: DataFrame) -> DataFrame:
    zone.write(records.with_document(validated_df).withColumns(paths.hour_folders()))
    return zone.read().selectExpr(
        *records.HOUR_COLUMNS, "line_text AS record_json", "errors"
    )
