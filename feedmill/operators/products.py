"""Validate product records, and build the daily catalog and the snapshot of the latest delivery."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnull

from feedmill.functions import fields
from feedmill.operators import entries, keyed, records

REQUIRED_FIELDS = ("sku", "name", "price", "category", "popularity")
DETAILS = ("name", "category", "price", "popularity")
PRICING_FIELDS = ("price", "category")

# Error message for each numeric field when it is zero or negative.
NOT_POSITIVE_MESSAGES = {
    "price": "Price must be positive",
    "popularity": "Popularity must be greater than 0",
}


def with_fields(parsed: DataFrame) -> DataFrame:
    """Add the required fields as typed columns, and ``has_sku``, which is true if the SKU is populated."""
    return parsed.withColumns(
        {
            **{
                name: fields.text(f"record.{name}")
                for name in ("sku", "name", "category")
            },
            "price": fields.amount("record.price"),
            "popularity": fields.parse_number("record.popularity"),
            "has_sku": fields.is_filled("record.sku"),
        }
    )


def with_details(parsed: DataFrame) -> DataFrame:
    """Add the required fields, the ``description``, and any remaining fields as ``other_fields``."""
    other_fields = records.other_fields([*REQUIRED_FIELDS, "description"])
    details = {
        "description": fields.text("record.description"),
        "other_fields": other_fields,
    }
    return with_fields(parsed).withColumns(details)


def check(parsed: DataFrame) -> DataFrame:
    """Add the required fields and their validation ``errors``.

    Required fields must not be null; '' and 0 count as present. Price and popularity must be positive numbers.
    """
    return with_fields(parsed).withColumn("errors", _errors())


def build_daily_catalog(
    products: DataFrame, value_columns: Sequence[str] = PRICING_FIELDS
) -> DataFrame:
    """Return ``value_columns`` of the latest listing per date and SKU, valid or not, to price all of that date's sales."""
    return keyed.get_latest_per_key(
        products.filter("has_sku"),
        ["feed_date", "sku"],
        value_columns,
        listings="count(*)",
    )


def get_latest_listings(parsed: DataFrame) -> DataFrame:
    """Return the latest listing for each SKU, valid or not."""
    return keyed.get_latest_per_key(
        with_details(parsed).filter("has_sku"), ["sku"], [*DETAILS, "description"]
    )


def upsert(store: DataFrame, listings: DataFrame, channel: str) -> DataFrame:
    """Upsert each SKU's latest listing, valid or not, into the product store. Expects ``with_details`` output."""
    value_columns = [*DETAILS, "description"]
    latest = entries.get_latest_with_position(
        listings.filter("has_sku"), ["sku"], value_columns, channel
    )
    return entries.join_old_and_new(store, latest, "sku", channel).selectExpr(
        "sku", *entries.build_merge_exprs(value_columns, channel)
    )


def find(lookups: DataFrame, catalog: DataFrame, store: DataFrame) -> DataFrame:
    """Look up ``feed_date, sku`` rows in that date's catalog, or in the store if the date has no catalog at all."""
    product = "struct(name, category, price)"
    catalog_dates = catalog.selectExpr("feed_date", "true AS has_catalog").distinct()
    joined = keyed.lookup(
        lookups,
        catalog.selectExpr("feed_date", "sku", f"{product} AS listed"),
        ["feed_date", "sku"],
    )
    joined = keyed.lookup(
        joined, store.selectExpr("sku", f"{product} AS stored"), ["sku"]
    )
    return (
        keyed.lookup(joined, catalog_dates, ["feed_date"])
        .withColumn("product", expr("IF(has_catalog, listed, stored)"))
        .selectExpr(
            *lookups.columns,
            "CASE WHEN product IS NULL THEN 'none' WHEN has_catalog THEN 'catalog' ELSE 'store' END AS found_in",
            "product.*",
        )
    )


@cache
def _errors() -> Column:
    rules = [
        (fields.is_null(f"record.{name}"), records.missing_field_message(name))
        for name in REQUIRED_FIELDS
    ]
    for name, message in NOT_POSITIVE_MESSAGES.items():
        rules.append(
            (~fields.is_null(f"record.{name}") & isnull(name), f"Invalid {name} format")
        )
        rules.append((expr(f"{name} <= 0"), message))
    return records.if_record(records.evaluate_rules(rules))
