"""Revenue, basket and buyer analytics. ``valid_sales`` refers to the validated sales a load writes to its output."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, hll_sketch_agg, when, xxhash64

from feedmill.functions import fields, money
from feedmill.operators import itemsets, keyed, records, transactions

_HLL_LG_CONFIG_K = 14
_SKETCH_MERGE_GROUPS = 256


def explode_basket_items(valid_sales: DataFrame) -> DataFrame:
    """Explode baskets into line items, dropping items without a SKU."""
    return transactions.explode_line_items(valid_sales).filter(
        f"sku != '{transactions.UNKNOWN}'"
    )


def audit_basket_totals(sale_records: DataFrame) -> DataFrame:
    """Reconcile each ``purchases`` basket's stated total with its items, and report the sum excluding the first item.

    Each basket is contained in a single row, so it is summed without a shuffle.
    """
    baskets = records.with_columns_evaluated_once(
        sale_records,
        {
            "items": expr(
                "try_variant_get(record.purchases, '$.products', 'array<struct<total:variant>>')"
            )
        },
    ).filter("array_size(items) > 0")
    items_total = expr(
        "aggregate(totals, cast(0 AS decimal(38,6)), (so_far, total) -> so_far + total)"
    )
    is_match = money.is_within_tolerance("stated_total", "items_total")
    return (
        baskets.withColumn("totals", fields.parse_amounts("items.total"))
        .withColumns(
            {
                "items_total": items_total,
                "stated_total": fields.amount(
                    "try_variant_get(record.purchases, '$.total_cost')"
                ),
            }
        )
        .withColumn(
            "verdict",
            when(is_match, "match").when(~is_match, "mismatch").otherwise("unchecked"),
        )
        .selectExpr(
            *records.LINE_KEY_COLUMNS,
            "array_size(items) AS item_count",
            "stated_total",
            "items_total",
            "items_total - totals[0] AS dropped_total",
            "verdict",
        )
    )


def aggregate_category_revenue(valid_sales: DataFrame) -> DataFrame:
    """Aggregate transactions, buyers, units and revenue by date and the ``category`` recorded on each sale."""
    return valid_sales.groupBy(
        "feed_date", expr("coalesce(category, 'unknown') AS category")
    ).agg(
        expr("count(*) AS transactions"),
        expr("count(DISTINCT customer_id) AS customers"),
        money.exact_sum("quantity").alias("units"),
        money.exact_sum("total_cost").alias("revenue"),
    )


def aggregate_buyer_totals(valid_sales: DataFrame) -> DataFrame:
    """Aggregate transaction count, revenue and activity dates per buyer."""
    return valid_sales.groupBy("customer_id").agg(
        expr("count(*) AS transactions"),
        money.exact_sum("total_cost").alias("revenue"),
        expr("min(feed_date) AS first_date"),
        expr("max(feed_date) AS last_date"),
        expr("int(count(DISTINCT feed_date)) AS active_days"),
    )


def customer_spend(valid_sales: DataFrame, master: DataFrame) -> DataFrame:
    """Enrich ``aggregate_buyer_totals`` with each buyer's ``standing`` in the master and email (null if masked)."""
    contacts = master.selectExpr(
        "id AS customer_id",
        "IF(anonymized, 'masked', 'clear') AS standing",
        "IF(anonymized, NULL, email) AS email",
    )
    return (
        aggregate_buyer_totals(valid_sales)
        .join(contacts, "customer_id", "left")
        .fillna({"standing": "absent"})
    )


def rank_top_products(
    valid_sales: DataFrame, catalog: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` SKUs by revenue for each date, counting every line item in each basket."""
    totals = (
        explode_basket_items(valid_sales)
        .groupBy("feed_date", "sku")
        .agg(
            money.exact_sum("quantity").alias("units"),
            money.exact_sum("line_total").alias("revenue"),
        )
    )
    top_products = keyed.top_n_per_key(
        totals, ["feed_date"], [desc("revenue"), "sku"], top_n, "place"
    )
    return top_products.join(catalog, ["feed_date", "sku"], "left").select(
        "feed_date", "place", "sku", "name", "units", "revenue"
    )


def find_co_purchases(valid_sales: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Find SKU pairs that co-occur in at least ``min_baskets`` baskets and compute their ``lift``."""
    baskets = (
        explode_basket_items(valid_sales)
        .groupBy(*records.LINE_KEY_COLUMNS)
        .agg(expr("collect_set(sku) AS items"))
    )
    return itemsets.find_frequent_pairs(baskets, min_baskets).selectExpr(
        "item_a AS sku_a",
        "item_b AS sku_b",
        "support AS baskets",
        "support_a AS baskets_a",
        "support_b AS baskets_b",
        "double(support) * all_baskets / (double(support_a) * support_b) AS lift",
    )


def build_daily_buyer_sketches(sales: DataFrame) -> DataFrame:
    """Compute each date's transaction count and a mergeable HyperLogLog sketch of its ``buyers`` (at most 8 KB)."""
    # Hash the ids first because the sketch ignores empty strings.
    return (
        sales.filter("customer_id IS NOT NULL")
        .groupBy("feed_date")
        .agg(
            expr("count(*) AS transactions"),
            hll_sketch_agg(xxhash64("customer_id"), _HLL_LG_CONFIG_K).alias("buyers"),
        )
    )


def estimate_active_buyers(sketches: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate distinct buyers per date and over the trailing ``window_days``, using only the daily sketches."""
    rolling_counts = (
        sketches.selectExpr(
            f"explode(sequence(feed_date, date_add(feed_date, {window_days - 1}))) AS feed_date",
            "buyers",
        )
        .groupBy("feed_date")
        .agg(expr("hll_sketch_estimate(hll_union_agg(buyers)) AS week_customers"))
    )
    return sketches.join(rolling_counts, "feed_date").selectExpr(
        "feed_date",
        "transactions",
        "hll_sketch_estimate(buyers) AS day_customers",
        "week_customers",
    )


def find_hot_keys(sales: DataFrame, min_share: float = 0.0075) -> DataFrame:
    """Find customers and SKUs whose estimated share of sales is at least ``min_share``.

    Runs in one pass and shuffles only frequent-items sketches, merged in two stages so no task merges them all.
    The error in each count is less than ``min_share / 10`` of the total rows.
    """
    top_k = int(2 / min_share)
    max_tracked = int(30 / min_share)
    key_values = sales.selectExpr(
        "explode(map('customer_id', customer_id, 'sku', sku)) AS (field_name, value)"
    )
    return (
        key_values.filter("value IS NOT NULL")
        .withColumn("merger", expr(f"spark_partition_id() % {_SKETCH_MERGE_GROUPS}"))
        .groupBy("field_name", "merger")
        .agg(
            expr(f"approx_top_k_accumulate(value, {max_tracked}) AS sketch"),
            expr("count(*) AS total_rows"),
        )
        .groupBy("field_name")
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
            expr("sum(total_rows) AS total_rows"),
        )
        .selectExpr(
            "field_name",
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (key_value, est_rows)",
            "total_rows",
        )
        .filter(f"est_rows >= {min_share} * total_rows")
    )
