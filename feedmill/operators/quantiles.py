"""Compute exact percentiles without sorting a whole group or holding it in memory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from feedmill.operators import keyed

_BUCKETS_PER_DOUBLING = 512


def exact_percentile(
    df: DataFrame, keys: Sequence[str], value_expr: str, percent: int
) -> DataFrame:
    """Return the count ``n`` and the linearly interpolated ``percentile`` of each key's finite values.

    A histogram with narrow logarithmic buckets locates the one or two buckets that contain the target ranks.
    Only the distinct values in those buckets are sorted. Keys must not be null.
    """
    # Adding 1100 makes the logarithm of every double positive, so negative values map to negative buckets.
    bucket_expr = f"bigint(coalesce(sign(value) * (log2(abs(value)) + 1100) * {_BUCKETS_PER_DOUBLING}, 0)) AS bucket"
    value_counts = (
        df.groupBy(*keys, expr(f"{value_expr} AS value"))
        .agg(expr("count(*) AS copies"))
        .selectExpr("*", bucket_expr)
    )

    key_window = Window.partitionBy(*keys)
    target_buckets = (
        value_counts.groupBy(*keys, "bucket")
        .agg(expr("sum(copies) AS held"))
        .withColumns(
            {
                "n": F.sum("held").over(key_window),
                "through": F.sum("held").over(key_window.orderBy("bucket")),
            }
        )
        .selectExpr(
            "*", "through - held AS below", f"(n - 1) * {percent} div 100 AS rank"
        )
        .filter("below <= rank + 1 AND through > rank")
        .select(*keys, "bucket", "n", "below", "rank")
    )
    bucket_window = Window.partitionBy(*keys, "bucket").orderBy("value")
    return (
        keyed.lookup(value_counts, target_buckets, [*keys, "bucket"], "inner")
        .withColumn("within", F.sum("copies").over(bucket_window))
        .groupBy(*keys, "n")
        .agg(
            expr("min(value) FILTER (WHERE below + within > rank) AS lower"),
            expr("min(value) FILTER (WHERE below + within > rank + 1) AS upper"),
        )
        .selectExpr(
            *keys,
            "n",
            f"lower + coalesce(upper - lower, 0) * ((n - 1) * {percent} % 100) / 100 AS percentile",
        )
    )
