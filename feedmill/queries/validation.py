"""Record validation and data quality queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, format_string, lit

from feedmill.analytics import quality
from feedmill.datasets import CUSTOMERS, PRODUCTS, TRANSACTIONS
from feedmill.functions import emails
from feedmill.operators import customers, messages, products, records, transactions
from feedmill.queries.shop import ShopViews, create_lake


def normalize_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalize each sale to the five canonical fields, regardless of its source schema."""
    return (
        ShopViews(spark, tables_dir)
        .sales()
        .select(*records.LINE_KEY_COLUMNS, "normalized", *transactions.FIELDS)
    )


def tag_source_file(
    spark: SparkSession, tables_dir: str, source_file: str | None = None
) -> DataFrame:
    """Set or overwrite ``_source_file`` in each sale's JSON with ``source_file``, defaulting to its input path."""
    tagged = records.record_json(
        {"_source_file": coalesce(lit(source_file), "source_file")}
    )
    return (
        ShopViews(spark, tables_dir)
        .records(TRANSACTIONS)
        .select(*records.LINE_KEY_COLUMNS, tagged.alias("record_json"))
    )


def validate_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dry-run the customer load, returning each record's errors without writing anything."""
    validated_df = customers.check(ShopViews(spark, tables_dir).records(CUSTOMERS))
    return validated_df.select(*records.LINE_KEY_COLUMNS, "id", "errors")


def validate_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dry-run the product load, returning each record's errors without writing anything."""
    validated_df = products.check(ShopViews(spark, tables_dir).records(PRODUCTS))
    return validated_df.select(*records.LINE_KEY_COLUMNS, "sku", "errors")


def validate_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dry-run the sales load, returning each record's errors and warnings without writing anything."""
    shop = ShopViews(spark, tables_dir)
    sales = transactions.with_sku_check(shop.checked_sales().filter("is_record"))
    sales = transactions.with_customer_check(sales, shop.known_customers())
    return sales.select(
        *records.LINE_KEY_COLUMNS,
        "transaction_id",
        "errors",
        transactions.warnings().alias("warnings"),
    )


def validate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate each record in the message log against the rules for its topic's record type."""
    shop = ShopViews(spark, tables_dir)
    decoded_df = messages.decode(shop.messages()).filter("record IS NOT NULL")
    validated_df = quality.validate_mixed_records(decoded_df, shop.stored_products())
    return validated_df.selectExpr(
        *messages.OFFSET_COLUMNS,
        "record_type",
        "errors",
        f"{records.IS_VALID} AS is_valid",
    )


def split_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify each customer, product and sale line as valid, invalid or malformed."""
    return (
        ShopViews(spark, tables_dir, reused=[PRODUCTS])
        .checked_lines()
        .select(
            "dataset",
            *records.LINE_KEY_COLUMNS,
            records.validation_status().alias("status"),
        )
    )


def validation_error_log(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all validation errors to one searchable log, each with its record id and source line."""
    table = create_lake(spark, out_dir).error_log
    table.write(
        quality.error_log(
            ShopViews(spark, tables_dir, reused=[PRODUCTS]).checked_lines()
        )
    )
    return table.read().drop("feed_date")


def error_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the first five errors and the invalid line count for each sales file."""
    return quality.error_sample(ShopViews(spark, tables_dir).checked_sales())


def flag_valid_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag whether each email address in the customer master is well formed."""
    return (
        ShopViews(spark, tables_dir)
        .stored_customers()
        .select("id", "email", emails.is_valid_email("email").alias("is_valid"))
    )


def daily_quarantine_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count valid and rejected lines per date and dataset, with the rejection reasons."""
    return quality.count_daily_outcomes(
        ShopViews(spark, tables_dir, reused=[PRODUCTS]).checked_lines()
    )


def open_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return customers and products whose latest record is quarantined and still needs a correction."""
    shop = ShopViews(spark, tables_dir)
    return quality.open_quarantine(shop.identified_customers(), "id").unionByName(
        quality.open_quarantine(shop.checked_products().filter("has_sku"), "sku")
    )


def reconcile_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile each sale's total against its quantity times the catalog price on that date."""
    shop = ShopViews(spark, tables_dir)
    return quality.cost_reconciliation(
        transactions.with_prices(shop.sales(), shop.catalog())
    ).select(
        *records.LINE_KEY_COLUMNS,
        "sku",
        "quantity",
        "total_cost",
        "price",
        "expected_cost",
        "difference",
        "verdict",
    )


def unknown_customer_warnings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return sales whose customer was unknown on the feed date, with the customer's first-seen date, if any."""
    shop = ShopViews(spark, tables_dir)
    warning = format_string(transactions.UNKNOWN_CUSTOMER_MESSAGE, "customer_id").alias(
        "warning"
    )
    return (
        transactions.with_customer_check(shop.sales(), shop.known_customers())
        .filter("unknown_customer")
        .select(
            *records.LINE_KEY_COLUMNS,
            "feed_date",
            "transaction_id",
            "customer_id",
            warning,
            expr("known_from AS arrives_on"),
        )
    )


def unknown_sku_warnings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return sales that skip the cost check because that date's catalog is empty or missing their SKU."""
    shop = ShopViews(spark, tables_dir)
    return quality.find_unlisted_sales(shop.sales(), shop.catalog()).select(
        *records.LINE_KEY_COLUMNS,
        "feed_date",
        "transaction_id",
        "sku",
        "warning",
        "catalog_empty",
    )


def duplicate_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find duplicate transaction ids, distinguishing harmless resends from conflicting records."""
    return quality.find_duplicate_sales(ShopViews(spark, tables_dir).sales())


def batch_stream_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile sales from batch files against streamed sales to avoid double counting."""
    shop = ShopViews(spark, tables_dir)
    return quality.reconcile_channels(
        shop.sales(),
        transactions.normalize(messages.routed(shop.messages(), TRANSACTIONS)),
    )
