"""Feed delivery reports: volume, completeness and schema drift."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, explode, expr, lit, row_number, when

from feedmill.datasets import PRODUCTS
from feedmill.functions import fields
from feedmill.operators import counts, keyed, messages, records
from feedmill.sources.scratch import eager_checkpoint

_OFFSETS_PER_BLOCK = 1 << 18


def get_dated_files(line_paths: DataFrame) -> DataFrame:
    """Aggregate per-line ``dataset, source_file`` rows into one row per dated file with its ``line_count``."""
    files = line_paths.groupBy("dataset", "source_file").agg(
        expr("count(*) AS line_count")
    )
    return records.with_feed_time(files).filter("feed_date IS NOT NULL")


def aggregate_hourly_volume(files: DataFrame) -> DataFrame:
    return files.groupBy(*counts.KEY).agg(expr("sum(line_count) AS line_count"))


def available_dates(files: DataFrame) -> DataFrame:
    """Return the dates that have files, numbered in order. The unpartitioned window has only one row per date."""
    dates = files.groupBy("feed_date").agg(expr("count(DISTINCT source_file) AS files"))
    return dates.select(
        "feed_date",
        row_number().over(Window.orderBy("feed_date")).alias("date_no"),
        "files",
    )


def first_product_file(files: DataFrame) -> DataFrame:
    """Return each date's first product file in arrival order, or nulls if the date has only non-product files."""
    first = f"min(struct(feed_hour, length(hour_digits), source_file)) FILTER (WHERE dataset = '{PRODUCTS}') AS first"
    return (
        files.groupBy("feed_date")
        .agg(expr(first))
        .select("feed_date", "first.source_file", "first.feed_hour")
    )


def find_incomplete_hours(
    files: DataFrame, min_volume_ratio: float = 0.25
) -> DataFrame:
    """Find expected deliveries that are 'missing' or 'thin' (below ``min_volume_ratio`` of that hour's median).

    An hour of day is expected if the dataset has files for it on more than half of its active dates.
    """
    hourly_volume = eager_checkpoint(aggregate_hourly_volume(files))
    active_date_counts = hourly_volume.groupBy("dataset").agg(
        expr("count(DISTINCT feed_date) AS active_dates")
    )
    date_range = hourly_volume.selectExpr(
        "sequence(min(feed_date), max(feed_date))"
    ).scalar()
    expected_hours = (
        hourly_volume.groupBy("dataset", "feed_hour")
        .agg(expr("count(*) AS dates"), expr("median(line_count) AS usual_lines"))
        .join(active_date_counts, "dataset")
        .filter("2 * dates > active_dates")
        .withColumn("calendar", date_range)
        .withColumn("feed_date", explode("calendar"))
    )
    return (
        expected_hours.join(hourly_volume, list(counts.KEY), "left")
        .selectExpr(*counts.KEY, "coalesce(line_count, 0) AS line_count", "usual_lines")
        .filter(f"line_count < {min_volume_ratio} * usual_lines")
        .withColumn("finding", expr("IF(line_count = 0, 'missing', 'thin')"))
    )


def diagnose_malformed_lines(parsed_lines: DataFrame) -> DataFrame:
    """Classify malformed lines by failure reason. The text may contain PII, so only its size and hash are kept."""
    is_blank = btrim("line_text", lit(" \t\r\n")) == ""
    reason = when(is_blank, "blank").otherwise(
        expr("IF(is_json, 'not_object', 'invalid_json')")
    )
    return parsed_lines.filter("record IS NULL").select(
        "dataset",
        *records.LINE_KEY_COLUMNS,
        reason.alias("reason"),
        expr("bigint(octet_length(line_text)) AS byte_count"),
        expr("sha2(line_text, 256) AS digest"),
    )


def detect_schema_drift(dated_records: DataFrame) -> DataFrame:
    """Report the frequency and date range of each top-level field and JSON type, flagging new combinations."""
    # Also count each record once under a null field name to get the dataset totals in the same pass.
    entries_expr = (
        "inline(array_append(map_entries(dated.record), NULL)) AS (field_name, value)"
    )
    field_stats = (
        dated_records.alias("dated")
        .selectExpr("dataset", "feed_date", entries_expr)
        .groupBy("dataset", "field_name", fields.json_type("value").alias("json_type"))
        .agg(
            expr("count(*) AS records"),
            expr("min(feed_date) AS first_date"),
            expr("max(feed_date) AS last_date"),
        )
    )
    field_stats = eager_checkpoint(field_stats)
    totals = field_stats.filter("field_name IS NULL").selectExpr(
        "dataset", "records AS all_records", "first_date AS began"
    )
    return keyed.lookup(
        field_stats.filter("field_name IS NOT NULL"), totals, ["dataset"]
    ).selectExpr(
        "dataset",
        "field_name",
        "json_type",
        "records",
        "records / all_records AS share",
        "first_date",
        "last_date",
        "first_date > began AS is_new",
    )


def audit_offsets(deliveries: DataFrame) -> DataFrame:
    """Count deliveries, distinct messages and offset gaps per topic partition."""
    partition_cols = ["topic", "msg_partition"]
    offsets = deliveries.groupBy(*messages.OFFSET_COLUMNS).agg(
        expr("count(*) AS deliveries")
    )
    block = expr(f"msg_offset div {_OFFSETS_PER_BLOCK}")
    return (
        keyed.with_running_windows(
            offsets,
            partition_cols,
            "msg_offset",
            block,
            previous={"offset_before": "msg_offset"},
        )
        .withColumn("gap", expr("coalesce(msg_offset - offset_before - 1, 0)"))
        .groupBy(*partition_cols)
        .agg(
            expr("sum(deliveries) AS deliveries"),
            expr("count(*) AS messages"),
            expr("min(msg_offset) AS first_offset"),
            expr("max(msg_offset) AS last_offset"),
            expr("count_if(gap > 0) AS gaps"),
            expr("sum(gap) AS missing_offsets"),
            expr("max(gap) AS largest_gap"),
        )
    )


def resent_lines(dated_lines: DataFrame) -> DataFrame:
    """Count lines that exactly duplicate a line from the same or an earlier date, per dataset and date.

    Only hashes are shuffled, and no line is parsed. Each window partition has one row per date.
    """
    dedup_keys = ["dataset", "digest"]
    return (
        dated_lines.withColumn("digest", expr("unhex(sha2(line_text, 256))"))
        .groupBy(*dedup_keys, "feed_date")
        .agg(expr("count(*) AS copies"))
        .withColumn(
            "first_date", F.min("feed_date").over(Window.partitionBy(*dedup_keys))
        )
        .groupBy("dataset", "feed_date")
        .agg(
            expr("sum(copies) AS line_count"),
            expr("count_if(feed_date = first_date) AS new_lines"),
            expr("sum(IF(feed_date = first_date, copies - 1, 0)) AS resent_same_day"),
            expr("sum(IF(feed_date > first_date, copies, 0)) AS resent_from_earlier"),
            expr("max(datediff(feed_date, first_date)) AS longest_lag_days"),
        )
    )
