"""Reprocessing of sales that were quarantined for failing cost validation.

The load prices a sale using the last product record of its date, so a correct sale made before a price change
is rejected. The replay instead uses the price in effect during the sale's hour.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, contains, expr, get, lit

from feedmill.datasets import TRANSACTIONS
from feedmill.functions import money, times
from feedmill.operators import bitmaps, keyed, records, transactions
from feedmill.sources.lake import Lake
from feedmill.sources.scratch import JSON_CODEC, Scratch, eager_checkpoint

_RELEASED_TAG = "_released"
_SALE_COLUMNS = (
    *records.LINE_KEY_COLUMNS,
    *records.HOUR_COLUMNS,
    "transaction_id",
    "sku",
    *transactions.AMOUNT_FIELDS,
)
_RESULT_COLUMNS = (
    *records.LINE_KEY_COLUMNS,
    "transaction_id",
    "sku",
    "price",
    "price_date",
    "released",
)


def replay_quarantine(lake: Lake, validated_products: DataFrame) -> DataFrame:
    """Move sales that pass revalidation from quarantine to their hour's output partition, and return all results.

    Sales not already in the output are appended before they are removed from quarantine, so neither a failure
    between the two steps nor a rerun loses or duplicates a sale.
    """
    output, quarantine = lake.zones(TRANSACTIONS)
    line_columns = ["line_text", "arrival", *quarantine.folder_keys]
    with Scratch(lake.spark, JSON_CODEC) as scratch:
        quarantined = _with_cost_flag(
            transactions.with_stored_fields(quarantine.read())
        )
        quarantined = scratch.keep(
            quarantined.select(*line_columns, *_SALE_COLUMNS, "held_for_cost")
        ).withColumn("row_no", col("arrival"))
        results = revalidate_sales(
            quarantined.filter("held_for_cost").select("row_no", *_SALE_COLUMNS),
            validated_products,
        )
        results = scratch.keep(results.select("row_no", *_RESULT_COLUMNS))
        # Join one flag bit per sale onto the quarantined lines to avoid shuffling their text.
        flags = scratch.keep(bitmaps.pack_flags(results.select("row_no", "released")))
        can_broadcast = quarantined.count() <= bitmaps.MOST_ROWS_TO_BROADCAST
        quarantined = bitmaps.with_flags(
            quarantined, broadcast(flags) if can_broadcast else flags
        )
        released = quarantined.filter("released")

        released_json = records.record_json(
            {"_errors": expr("cast(NULL AS string)"), _RELEASED_TAG: lit(True)}
        )
        output_lines = (
            records.parse(released.select(*line_columns))
            .withColumn("line_text", released_json)
            .select(*line_columns)
        )
        partitions = scratch.keep(released.select(*quarantine.folder_keys).distinct())
        hours = partitions.collect()
        already_released = (
            output.lines(hours)
            .select("line_text")
            .filter(contains("line_text", lit(_RELEASED_TAG)))
        )
        output.append(
            output_lines.join(scratch.keep(already_released), "line_text", "left_anti")
        )

        remaining = quarantined.filter("NOT released").join(
            broadcast(partitions), quarantine.folder_keys, "left_semi"
        )
        quarantine.gathered(hours if can_broadcast else []).rewrite(remaining)
        quarantine.write_empty(
            partitions.subtract(
                remaining.select(*partitions.columns).distinct()
            ).collect()
        )
        return eager_checkpoint(results.select(*_RESULT_COLUMNS))


def revalidate_sales(sales: DataFrame, validated_products: DataFrame) -> DataFrame:
    """Add the SKU's latest valid ``price`` and ``price_date`` as of the sale's hour, and the ``released`` flag."""
    hour_column = {"hour_start": times.feed_hour_start()}
    valid_products = validated_products.filter(records.IS_VALID).withColumns(
        {**hour_column, "price_date": expr("feed_date")}
    )
    candidates = bitmaps.bloom_prefilter(valid_products, sales, ["sku"])
    hourly_prices = eager_checkpoint(
        keyed.get_latest_per_key(
            candidates, ["sku", "hour_start"], ["price", "price_date"]
        )
    )
    time_bucket = times.floor_time("hour_start", 365 * times.DAY)
    priced = keyed.join_as_of(
        sales.withColumns(hour_column),
        hourly_prices,
        ["sku"],
        "hour_start",
        time_bucket,
    )
    return priced.withColumn(
        "released",
        coalesce(
            money.is_within_tolerance("total_cost", "price * quantity"), lit(False)
        ),
    )


def _with_cost_flag(quarantined: DataFrame) -> DataFrame:
    first_error = get("errors", 0)
    return quarantined.withColumns(
        {
            "line_no": expr("try_cast(record._line_no AS bigint)"),
            "held_for_cost": transactions.is_cost_mismatch(first_error)
            | (first_error == transactions.INVALID_AMOUNT_MESSAGE),
        }
    )
