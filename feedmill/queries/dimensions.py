"""Queries on the customer and product dimensions derived from the feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from feedmill.analytics import history, identity
from feedmill.operators import customers, keyed, products, records
from feedmill.queries.shop import ShopViews
from feedmill.sources.scratch import eager_checkpoint, leaving_only_its_result


def daily_product_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the latest record for each SKU and date, which is used to price that date's sales."""
    return products.build_daily_catalog(
        ShopViews(spark, tables_dir).checked_products(),
        ["feed_hour", *products.DETAILS],
    )


def daily_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the latest record for each customer and date."""
    return customers.get_daily_latest(
        ShopViews(spark, tables_dir).identified_customers()
    )


def lookup_customers_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join each sale to its buyer's stored record, if there is one."""
    shop = ShopViews(spark, tables_dir)
    buyers = (
        shop.sales()
        .filter("customer_id IS NOT NULL")
        .select(*records.LINE_KEY_COLUMNS, "customer_id")
    )
    return customers.lookup_by_id(buyers, shop.stored_customers())


def lookup_customers_by_email(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return all stored customers whose email appears in an erasure request."""
    shop = ShopViews(spark, tables_dir)
    requested_emails = (
        shop.requests()
        .groupBy(expr("email_key AS email"))
        .agg(expr("count(*) AS requests"))
    )
    matched = keyed.lookup(
        shop.stored_customers(), requested_emails, ["email"], "inner"
    )
    return matched.select("email", "id", "first_name", "last_name", "requests")


def lookup_products_by_sku(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Look up the product for each SKU sold on a date, falling back to stored products on dates with no catalog."""
    shop = ShopViews(spark, tables_dir)
    sold_skus = (
        shop.sales().filter("sku IS NOT NULL").select("feed_date", "sku").distinct()
    )
    return products.find(
        sold_skus, eager_checkpoint(shop.catalog("name")), shop.stored_products()
    )


@leaving_only_its_result
def customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return every version of each customer's names and email, with its validity period (SCD Type 2)."""
    shop = ShopViews(spark, tables_dir)
    return history.customer_versions(
        shop.stored_customers(), shop.identified_customers()
    )


def product_price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect price changes, ignoring unchanged prices in the catalogs that are resent daily."""
    return history.detect_price_changes(ShopViews(spark, tables_dir).checked_products())


def product_store_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find where the product store, which prices streamed sales, is stale relative to the product feed."""
    shop = ShopViews(spark, tables_dir)
    return history.detect_store_drift(shop.stored_products(), shop.checked_products())


@leaving_only_its_result
def customer_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster customer ids that are linked by shared emails, directly or transitively."""
    shop = ShopViews(spark, tables_dir)
    return identity.cluster_ids_by_email(
        identity.get_id_email_pairs(
            shop.stored_customers(), shop.identified_customers()
        )
    )


@leaving_only_its_result
def near_duplicate_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find likely duplicate customers: identical names, and emails within an edit distance of two."""
    return identity.find_near_duplicates(ShopViews(spark, tables_dir).merged_master())
