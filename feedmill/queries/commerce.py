"""Queries on sales and buyers."""

from pyspark.sql import DataFrame, SparkSession

from feedmill.analytics import sales
from feedmill.datasets import PRODUCTS, TRANSACTIONS
from feedmill.operators import records, transactions
from feedmill.queries.shop import ShopViews, create_lake


def transaction_line_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Explode each basket into one row per line item. The load itself keeps only the first item."""
    return transactions.explode_line_items(ShopViews(spark, tables_dir).sales()).select(
        *records.LINE_KEY_COLUMNS,
        "item_no",
        "feed_date",
        "transaction_id",
        "customer_id",
        "sku",
        "quantity",
        "line_total"
    )


def basket_total_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile stated basket totals with their items, and report the revenue lost by keeping only the first item."""
    return sales.audit_basket_totals(ShopViews(spark, tables_dir).records(TRANSACTIONS))


def daily_category_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate valid sales by date and category, using the categories in that date's catalog."""
    return sales.aggregate_category_revenue(ShopViews(spark, tables_dir).valid_sales())


def customer_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize each buyer's spend and activity, including the current email unless an erasure has masked it."""
    shop = ShopViews(spark, tables_dir)
    return sales.customer_spend(shop.valid_sales(), shop.final_master())


def top_products_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top ten SKUs by revenue for each date, counting all items in each basket."""
    shop = ShopViews(spark, tables_dir, reused=[PRODUCTS])
    return sales.rank_top_products(shop.valid_sales(), shop.catalog("name"))


def co_purchased_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the product pairs that co-occur in at least three baskets, with their lift."""
    return sales.find_co_purchases(ShopViews(spark, tables_dir).valid_sales())


def approx_active_customers(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct buyers per date and per trailing week.

    One small sketch is persisted per date, and the estimates are computed from the stored sketches. A later call
    with the same ``out_dir`` only needs the sales for new dates.
    """
    sketches = create_lake(spark, out_dir).buyer_sketches
    sketches.write(
        sales.build_daily_buyer_sketches(ShopViews(spark, tables_dir).sales())
    )
    return sales.estimate_active_buyers(sketches.read())


def approx_hot_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find hot customer and SKU keys in the sales feed: all with at least 1% of its rows, none with under 0.5%."""
    return sales.find_hot_keys(ShopViews(spark, tables_dir).sales())
