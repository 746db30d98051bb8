"""Detect sales whose quantity or total cost is anomalous for both the customer and the product."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, greatest, isnotnull

from feedmill.operators import keyed, records, transactions
from feedmill.sources.scratch import eager_checkpoint

_MEASURES = transactions.AMOUNT_FIELDS
_PEER_GROUP_KEYS = {"buyer": "customer_id", "product": "sku"}

# Weight of the global prior, as a pseudo-count of sales, in each customer's or product's mean and variance.
_MEAN_PRIOR_WEIGHT = 1
_VARIANCE_PRIOR_WEIGHT = 5
# Floor on the log-scale standard deviation, so that zero-variance groups do not produce infinite z-scores.
_MIN_STDDEV = 0.25


def score_sales(valid_df: DataFrame, threshold: float = 4.5) -> DataFrame:
    """Score each sale by its absolute z-score relative to its customer and product.

    Amounts are compared by log magnitude, so returns of typical size are not flagged. Each customer's or product's
    baseline is a leave-one-out mean and variance, so an outlier cannot mask itself. Baselines with few sales are
    shrunk towards the global statistics. A measure's score is the smaller of its two z-scores, so neither a
    wholesaler's usual bulk order nor an expensive product's usual price is flagged.

    ``score`` is the maximum across measures, and ``reason`` names that measure when the score is at least
    ``threshold``. A non-numeric amount cannot be scored, and the sale is flagged as ``not_numeric``.
    """
    sale_columns = [*records.LINE_KEY_COLUMNS, "feed_date", *transactions.FIELDS]
    sales_df = eager_checkpoint(
        valid_df.selectExpr(
            *sale_columns, *[f"log1p(abs({m})) AS {m}_level" for m in _MEASURES]
        )
    )

    global_stats_sql = ", ".join(
        f"avg({m}_level) AS {m}_mean, var_pop({m}_level) AS {m}_variance"
        for m in _MEASURES
    )
    with_stats_df = sales_df
    for peer_group, key in _PEER_GROUP_KEYS.items():
        moments = [_moments(f"{m}_level").alias(f"{peer_group}_{m}") for m in _MEASURES]
        with_stats_df = keyed.lookup(
            with_stats_df, sales_df.groupBy(key).agg(*moments), [key]
        )

    z_scores = [
        f"least({', '.join(_abs_z_score(peer_group, m) for peer_group in _PEER_GROUP_KEYS)}) AS {m}_score"
        for m in _MEASURES
    ]
    reason_sql = f"""
        CASE WHEN quantity IS NULL OR total_cost IS NULL THEN 'not_numeric'
             WHEN score >= {threshold} THEN IF(quantity_score >= total_cost_score, 'quantity', 'total_cost') END"""
    return (
        with_stats_df.withColumn(
            "shop", sales_df.selectExpr(f"struct({global_stats_sql})").scalar()
        )
        .selectExpr(*sale_columns, *z_scores)
        .withColumn("score", greatest("quantity_score", "total_cost_score"))
        .withColumn("reason", expr(reason_sql))
        .withColumn("is_anomaly", isnotnull("reason"))
    )


def _moments(column: str) -> Column:
    return expr(
        f"struct(count({column}) AS n, sum({column}) AS total, sum({column} * {column}) AS squares)"
    )


def _abs_z_score(peer_group: str, measure: str) -> str:
    log_amount = f"{measure}_level"
    moments = f"{peer_group}_{measure}"
    peer_count = f"({moments}.n - 1)"
    peer_sum = f"({moments}.total - {log_amount})"
    sum_sq_deviations = f"({moments}.squares - pow({log_amount}, 2) - pow({peer_sum}, 2) / greatest({peer_count}, 1))"
    mean = _shrink_to_prior(
        peer_sum, peer_count, f"shop.{measure}_mean", _MEAN_PRIOR_WEIGHT
    )
    variance = _shrink_to_prior(
        sum_sq_deviations,
        peer_count,
        f"shop.{measure}_variance",
        _VARIANCE_PRIOR_WEIGHT,
    )
    return f"abs({log_amount} - {mean}) / sqrt(greatest({variance}, {_MIN_STDDEV**2}D))"


def _shrink_to_prior(
    group_sum: str, group_count: str, prior_value: str, prior_weight: int
) -> str:
    return f"(({group_sum} + {prior_weight} * {prior_value}) / ({group_count} + {prior_weight}))"
