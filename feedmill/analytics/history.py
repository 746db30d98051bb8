"""Change histories derived from feeds that repeatedly deliver the same entities."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, struct

from feedmill.functions import times
from feedmill.operators import customers, keyed, records
from feedmill.sources.scratch import eager_checkpoint


def customer_versions(master: DataFrame, customer_records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each customer's name and email, with ``valid_from`` and ``valid_to``.

    The master record has no arrival position and a null ``valid_from``, and sorts first.
    """
    details = struct(*customers.PERSONAL_FIELDS).alias("details")
    entries = customer_records.select(
        "id", "arrival", details, times.feed_hour_start().alias("valid_from")
    ).unionByName(
        master.select("id", _min_arrival_sentinel().alias("arrival"), details),
        allowMissingColumns=True,
    )
    changes = eager_checkpoint(
        _with_previous_value(entries, "id", "details").filter(
            "NOT details <=> value_before"
        )
    )
    versions = keyed.with_running_windows(
        changes,
        ["id"],
        "arrival",
        records.arrival_block(),
        following={"valid_to": "valid_from"},
        totals={"number": "1"},
    )
    return versions.selectExpr(
        "id", "int(number) AS version_no", "details.*", "valid_from", "valid_to"
    )


def detect_price_changes(checked_products: DataFrame) -> DataFrame:
    """Return the price changes between consecutive valid listings of each SKU."""
    listings = checked_products.filter(f"has_sku AND {records.IS_VALID}").select(
        "sku", "arrival", "price"
    )
    changes = eager_checkpoint(
        _with_previous_value(listings, "sku", "price").filter("price != value_before")
    )
    return keyed.with_running_windows(
        changes, ["sku"], "arrival", records.arrival_block(), totals={"number": "1"}
    ).selectExpr(
        "sku",
        "int(number) AS change_no",
        "arrival.feed_date",
        "arrival.feed_hour",
        "value_before AS old_price",
        "price AS new_price",
        "double(price - value_before) / double(value_before) AS change_ratio",
    )


def detect_store_drift(
    product_store: DataFrame, checked_products: DataFrame
) -> DataFrame:
    """Reconcile the product store with the latest valid listings, returning mismatched SKUs with a ``finding``."""
    valid_products = checked_products.filter(f"has_sku AND {records.IS_VALID}")
    latest_listings = keyed.get_latest_per_key(
        valid_products, ["sku"], ["price AS listed_price", "feed_date AS listed_on"]
    )
    finding_expr = """
        CASE WHEN stored IS NULL THEN 'not_stored'
             WHEN listed_on IS NULL THEN 'not_listed'
             WHEN NOT stored_price <=> listed_price THEN 'price_differs' END AS finding"""
    return (
        product_store.selectExpr("sku", "price AS stored_price", "true AS stored")
        .join(latest_listings, "sku", "full")
        .selectExpr("sku", "stored_price", "listed_price", "listed_on", finding_expr)
        .filter("finding IS NOT NULL")
    )


def _with_previous_value(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    return keyed.with_running_windows(
        eager_checkpoint(df),
        [key_col],
        "arrival",
        records.arrival_block(),
        previous={"value_before": value_col},
    )


def _min_arrival_sentinel() -> Column:
    return expr(
        "struct(date(NULL) AS feed_date, 0 AS feed_hour, 0 AS hour_width, '' AS source_file, 0L AS line_no)"
    )
