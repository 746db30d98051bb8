"""Data quality reports: validation errors, duplicate sales and reconciliation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, format_string, isnull, when

from feedmill.datasets import CUSTOMERS, ERASURES, PRODUCTS, TRANSACTIONS
from feedmill.functions import money
from feedmill.operators import (
    customers,
    erasure,
    keyed,
    products,
    records,
    transactions,
)
from feedmill.sources.scratch import eager_checkpoint

RECORD_TYPES = {
    CUSTOMERS: "customer",
    PRODUCTS: "product",
    TRANSACTIONS: "transaction",
    ERASURES: "erasure",
}

_CONTENT_STRUCT = f"struct({', '.join(transactions.CONTENT_FIELDS)})"


def validate_mixed_records(
    mixed_records: DataFrame, product_store: DataFrame
) -> DataFrame:
    """Validate each record by ``topic``, adding ``record_type`` and ``errors``. Sales are not normalized first."""
    validators = {
        CUSTOMERS: customers.check,
        PRODUCTS: products.check,
        TRANSACTIONS: lambda sales: transactions.validate_without_normalizing(
            sales, product_store
        ),
        ERASURES: erasure.with_errors,
    }
    typed_records = mixed_records.withColumn("record_type", col("topic")).replace(
        RECORD_TYPES, subset="record_type"
    )
    # Chain all validators over one DataFrame, nulling out ``record`` for rows from other topics at each step.
    envelope_cols = [name for name in typed_records.columns if name != "record"]
    df = typed_records.selectExpr(
        *envelope_cols,
        "record AS _any",
        "array('Unknown record type: ' || topic) AS _found",
    )
    for topic, validator in validators.items():
        topic_records = df.withColumn(
            "record", expr(f"IF(topic = '{topic}', _any, NULL)")
        )
        df = validator(topic_records).selectExpr(
            *envelope_cols, "_any", "coalesce(errors, _found) AS _found"
        )
    return df.withColumnsRenamed({"_any": "record", "_found": "errors"})


def error_log(checked_records: DataFrame) -> DataFrame:
    """Return one row per error, with its ``error_no`` within the record and a non-null ``record_id``."""
    # With a non-outer explode, Spark would infer a filter that evaluates all the validation rules two more times.
    errors = checked_records.selectExpr(
        "*", "posexplode_outer(errors) AS (place, message)"
    ).filter("place IS NOT NULL")
    return errors.withColumns(
        {
            "error_no": expr("place + 1"),
            "record_id": expr("coalesce(record_id, 'unknown')"),
        }
    )


def error_sample(
    checked_records: DataFrame, errors_per_file: int = 5, few_invalid_threshold: int = 5
) -> DataFrame:
    """Return the first ``errors_per_file`` errors in each file, with the file's total ``invalid_lines``."""
    invalid_lines = eager_checkpoint(
        checked_records.filter(f"({records.IS_VALID}) IS NOT TRUE").select(
            *records.LINE_KEY_COLUMNS, "errors"
        )
    )
    totals = invalid_lines.groupBy("source_file").agg(expr("count(*) AS invalid_lines"))
    errors = invalid_lines.selectExpr(
        *records.LINE_KEY_COLUMNS, "posexplode(errors) AS (place, message)"
    )
    return (
        keyed.top_n_per_key(
            errors, ["source_file"], ["line_no", "place"], errors_per_file, "sample_no"
        )
        .join(totals, "source_file")
        .selectExpr(
            "source_file",
            "sample_no",
            "line_no",
            "message",
            "invalid_lines",
            f"invalid_lines < {few_invalid_threshold} AS few_invalid",
        )
    )


def count_daily_outcomes(checked_records: DataFrame) -> DataFrame:
    """Return the count and share of lines by date, dataset and outcome (valid, malformed or a specific error)."""
    group_cols = ["feed_date", "dataset"]
    reasons_expr = f"CASE WHEN {records.IS_VALID} THEN array('Valid') ELSE coalesce(errors, array('Malformed line')) END"
    reason = coalesce(
        when(transactions.is_cost_mismatch("message"), "Cost mismatch"), "message"
    )
    # Each line has exactly one first reason, so those sum to the daily total. Few reasons per day keep windows small.
    return (
        checked_records.selectExpr(
            *group_cols, f"posexplode({reasons_expr}) AS (place, message)"
        )
        .groupBy(*group_cols, reason.alias("reason"))
        .agg(
            expr("count(*) AS line_count"),
            expr("count_if(place = 0) AS as_first_reason"),
        )
        .withColumn(
            "all_lines", F.sum("as_first_reason").over(Window.partitionBy(*group_cols))
        )
        .selectExpr(
            *group_cols, "reason", "line_count", "line_count / all_lines AS share"
        )
    )


def open_quarantine(checked_records: DataFrame, key: str) -> DataFrame:
    """Find each ``record_id`` whose latest record is quarantined, meaning no correction has arrived yet.

    ``standing`` is 'regressed' if the invalid record superseded a valid one, and 'never_valid' otherwise.
    """
    latest_records = keyed.get_latest_per_key(
        checked_records.selectExpr(
            "*", f"{key} AS record_id", "feed_date AS quarantined_on"
        ),
        ["dataset", "record_id"],
        ["quarantined_on", "errors"],
        quarantined=f"count_if({records.IS_QUARANTINED})",
        last_valid_on=f"max(feed_date) FILTER (WHERE {records.IS_VALID})",
    )
    status = expr("IF(last_valid_on IS NULL, 'never_valid', 'regressed')")
    return latest_records.filter(records.IS_QUARANTINED).withColumn("standing", status)


def cost_reconciliation(priced_sales: DataFrame) -> DataFrame:
    """Return complete sales of listed SKUs with their exact ``expected_cost``, ``difference`` and ``verdict``."""
    is_match = money.is_within_tolerance("total_cost", "price * quantity")
    return priced_sales.filter("complete AND listed").withColumns(
        {
            "expected_cost": expr("cast(price * quantity AS decimal(38,12))"),
            "difference": expr("total_cost - price * quantity"),
            "verdict": when(is_match, "match")
            .when(~is_match, "mismatch")
            .otherwise("bad_format"),
        }
    )


def find_unlisted_sales(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find complete sales whose SKU is missing from that date's catalog, adding ``warning`` and ``catalog_empty``."""
    catalog = eager_checkpoint(catalog)
    unlisted_sales = transactions.with_sku_check(
        transactions.with_prices(sales, catalog)
    ).filter("unknown_sku")
    catalog_dates = catalog.selectExpr("feed_date", "true AS has_catalog").distinct()
    return keyed.lookup(unlisted_sales, catalog_dates, ["feed_date"]).withColumns(
        {
            "warning": format_string(transactions.UNKNOWN_SKU_MESSAGE, "sku"),
            "catalog_empty": isnull("has_catalog"),
        }
    )


def find_duplicate_sales(sales: DataFrame) -> DataFrame:
    """Find duplicate transaction ids, classified as 'resend' if all copies match and 'conflict' otherwise."""
    variants = (
        sales.filter("transaction_id IS NOT NULL")
        .groupBy(*transactions.FIELDS)
        .agg(
            expr("count(*) AS copies"),
            expr("min(arrival) AS arrival"),
            expr("max(feed_date) AS last_date"),
        )
    )
    return (
        variants.groupBy("transaction_id")
        .agg(
            expr("sum(copies) AS copies"),
            expr("count(*) AS variants"),
            expr("min(arrival) AS first_copy"),
            expr("max(last_date) AS last_date"),
        )
        .filter("copies > 1")
        .selectExpr(
            "transaction_id",
            "copies",
            "variants",
            "IF(variants = 1, 'resend', 'conflict') AS kind",
            "first_copy.source_file AS first_file",
            "first_copy.line_no AS first_line",
            "last_date",
        )
    )


def reconcile_channels(file_sales: DataFrame, stream_sales: DataFrame) -> DataFrame:
    """Count file and stream records per transaction id and compare the earliest record from each channel."""

    def summarize_channel(sales: DataFrame, channel: str) -> DataFrame:
        return (
            sales.filter("transaction_id IS NOT NULL")
            .groupBy("transaction_id")
            .agg(
                expr(f"count(*) AS {channel}_copies"),
                expr(f"min_by({_CONTENT_STRUCT}, arrival) AS {channel}_sale"),
            )
        )

    finding_expr = """
        CASE WHEN stream_copies IS NULL THEN 'file_only'
             WHEN file_copies IS NULL THEN 'stream_only'
             WHEN file_sale = stream_sale THEN 'same'
             ELSE 'different' END AS finding"""
    return (
        summarize_channel(file_sales, "file")
        .join(summarize_channel(stream_sales, "stream"), "transaction_id", "full")
        .selectExpr(
            "transaction_id",
            "coalesce(file_copies, 0) AS file_copies",
            "coalesce(stream_copies, 0) AS stream_copies",
            finding_expr,
        )
    )
