"""Recommend products that a customer has not purchased yet.

A customer is modelled as choosing a category by affinity, then a product by its popularity within that category.
Affinity is the customer's category distribution, shrunk towards the global distribution when history is sparse.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, expr, lit, struct

from feedmill.operators import keyed
from feedmill.sources.scratch import eager_checkpoint

# Weight of the global category distribution, as a pseudo-count of purchases, in each customer's affinity.
_PRIOR_PURCHASES = 2.0
_TIE_BLOCKS = 1024


def recommend(
    purchases_df: DataFrame, categories_df: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return each customer's ``top_n`` unpurchased SKUs, ranked by ``place``.

    ``purchases_df`` has ``customer_id, sku`` and ``categories_df`` has ``sku, category``.

    To avoid cross-joining customers with the catalog, SKUs are ranked once per category and once overall (``shelf``
    identifies the ranking). Candidates come only from the overall ranking and the categories the customer has
    purchased from: the first ``top_n`` ranks, plus the ``top_n`` ranks after each of their highly ranked purchases.
    These are guaranteed to include the best unpurchased SKUs.
    """
    purchased_df = eager_checkpoint(
        purchases_df.select("customer_id", "sku").distinct()
    )
    rankings_df = eager_checkpoint(_rank_by_popularity(purchased_df, categories_df))
    purchased_ranks_df = eager_checkpoint(
        keyed.lookup(
            purchased_df, rankings_df.select("sku", "shelf", "rank"), ["sku"], "inner"
        )
    )
    affinity_df = purchased_ranks_df.groupBy("customer_id", "shelf").agg(
        expr("count(*) AS bought")
    )

    join_keys = ["customer_id", "shelf"]
    start_ranks_df = (
        keyed.lookup(purchased_ranks_df, affinity_df, join_keys, "inner")
        .filter(f"rank < bought + {top_n}")
        .select(*join_keys, "bought", "rank")
    )
    candidates_df = start_ranks_df.unionByName(
        affinity_df.withColumn("rank", lit(0))
    ).selectExpr(
        *join_keys, "bought", f"explode(sequence(rank + 1, rank + {top_n})) AS rank"
    )
    affinity_score_sql = "IF(shelf.overall, 0, bought * buyers / shelf_buyers)"
    scored_df = (
        keyed.lookup(candidates_df, rankings_df, ["shelf", "rank"], "inner")
        .groupBy("customer_id", "sku")
        .agg(
            expr(
                f"max({affinity_score_sql} + {_PRIOR_PURCHASES}D * buyers / all_buyers) AS score"
            )
        )
        .join(purchased_df, ["customer_id", "sku"], "left_anti")
    )
    recommendations_df = keyed.top_n_per_key(
        scored_df, ["customer_id"], [desc("score"), "sku"], top_n, "place"
    )
    return recommendations_df.select("customer_id", "place", "sku")


def _rank_by_popularity(purchased_df: DataFrame, categories_df: DataFrame) -> DataFrame:
    """Rank each purchased SKU by its number of ``buyers``, both overall and within its category."""
    ranking_groups_sql = "array(struct(true AS overall, '' AS category), struct(false AS overall, category))"
    popularity_df = eager_checkpoint(
        purchased_df.groupBy("sku")
        .agg(expr("count(*) AS buyers"))
        .join(categories_df, "sku", "left")
        .selectExpr("sku", "buyers", f"explode({ranking_groups_sql}) AS shelf")
        .filter("shelf.category IS NOT NULL")
    )
    sort_key = struct(_popularity_block().alias("block"), "sku")
    ranked_df = keyed.with_running_windows(
        popularity_df.withColumn("standing", sort_key),
        ["shelf"],
        "standing",
        _popularity_block(),
        totals={"rank": "1"},
    )
    totals_df = popularity_df.groupBy("shelf").agg(expr("sum(buyers) AS shelf_buyers"))
    return keyed.lookup(ranked_df, totals_df, ["shelf"]).withColumn(
        "all_buyers", purchased_df.selectExpr("count(*)").scalar()
    )


def _popularity_block() -> Column:
    """Return a block key ordered by descending popularity, salted by SKU hash to avoid skew from long-tail ties."""
    return expr(
        f"struct(-buyers AS scarcity, pmod(xxhash64(sku), {_TIE_BLOCKS}) AS lot)"
    )
