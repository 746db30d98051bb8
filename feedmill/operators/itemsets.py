"""Frequent item pair mining with exact support counts and candidate pruning."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from feedmill.operators import keyed
from feedmill.sources.scratch import eager_checkpoint


def find_frequent_pairs(
    baskets: DataFrame, min_support: int, tile_size: int = 32
) -> DataFrame:
    """Find the item pairs that occur in at least ``min_support`` baskets.

    Each input row is one basket with a non-empty array of distinct ``items``.
    Returns ``item_a`` < ``item_b``, their ``support``, ``support_a``, ``support_b`` and ``all_baskets``.

    Four optimizations limit the cost of pair generation without affecting the result. Identical baskets are
    deduplicated and weighted. Infrequent items are pruned first. Each item's largest baskets are deferred (see
    ``_select_deferred_baskets``), so an oversized basket generates no candidates on its own. The remaining items of a
    large basket are paired in ``tile_size`` by ``tile_size`` tiles, which are distributed across tasks.
    """
    weighted_baskets = eager_checkpoint(
        baskets.groupBy(expr("sort_array(items) AS items"))
        .agg(expr("count(*) AS weight"))
        .selectExpr("*", "unhex(md5(to_json(items))) AS basket")
    )
    occurrences = weighted_baskets.selectExpr(
        "basket", "weight", "size(items) AS basket_size", "explode(items) AS item"
    )
    frequent_items = (
        occurrences.groupBy("item")
        .agg(expr("sum(weight) AS support"))
        .filter(f"support >= {min_support}")
    )
    basket_items = keyed.lookup(
        occurrences.filter("basket_size > 1"), frequent_items, ["item"], "left_semi"
    )
    deferred = _select_deferred_baskets(
        basket_items.filter(f"basket_size > {tile_size}"), min_support
    )
    basket_items = eager_checkpoint(
        keyed.lookup(basket_items, deferred, ["basket", "item"])
    )

    candidates = eager_checkpoint(
        _count_pairs(basket_items.filter("held IS NULL"), tile_size)
    )
    pairs = (
        candidates.unionByName(
            _count_deferred_pairs(
                candidates, basket_items.filter(f"basket_size > {tile_size}")
            )
        )
        .groupBy("item_a", "item_b")
        .agg(expr("sum(weight) AS support"))
        .filter(f"support >= {min_support}")
    )
    for side in "ab":
        item_support = frequent_items.selectExpr(
            f"item AS item_{side}", f"support AS support_{side}"
        )
        pairs = keyed.lookup(pairs, item_support, [f"item_{side}"])
    return pairs.withColumn(
        "all_baskets", weighted_baskets.selectExpr("sum(weight)").scalar()
    )


def _select_deferred_baskets(
    large_basket_items: DataFrame, min_support: int
) -> DataFrame:
    """Select each item's largest baskets while their cumulative weight stays below ``min_support``.

    For a frequent pair, both items reach ``min_support`` by their smallest shared basket, so neither is deferred
    there and the pair is still generated as a candidate. This is the prefix filter used in set-overlap joins.
    """
    largest_baskets = keyed.top_n_per_key(
        large_basket_items,
        ["item"],
        [desc("basket_size"), "basket"],
        min_support - 1,
        "place",
    )
    return (
        largest_baskets.withColumn(
            "weight_so_far",
            F.sum("weight").over(Window.partitionBy("item").orderBy("place")),
        )
        .filter(f"weight_so_far < {min_support}")
        .selectExpr("basket", "item", "true AS held")
    )


def _count_pairs(basket_items: DataFrame, tile_size: int) -> DataFrame:
    baskets = basket_items.groupBy("basket", "weight").agg(
        expr("sort_array(collect_list(item)) AS items")
    )
    tiles = (
        baskets.selectExpr(
            "*", f"explode(sequence(1, size(items), {tile_size})) AS start_a"
        )
        .selectExpr(
            "*", f"explode(sequence(start_a, size(items), {tile_size})) AS start_b"
        )
        .selectExpr(
            "weight",
            "xxhash64(basket, start_a, start_b) AS tile",
            f"slice(items, start_a, {tile_size}) AS side_a",
            f"slice(items, start_b, {tile_size}) AS side_b",
        )
        .repartition("tile")
    )
    return (
        tiles.selectExpr("weight", "side_b", "explode(side_a) AS item_a")
        .selectExpr("weight", "item_a", "explode(side_b) AS item_b")
        .filter("item_a < item_b")
        .groupBy("item_a", "item_b")
        .agg(expr("sum(weight) AS weight"))
    )


def _count_deferred_pairs(
    candidates: DataFrame, large_basket_items: DataFrame
) -> DataFrame:
    """Return one row per candidate pair and basket where both items occur and at least one was deferred."""

    def find_cooccurrences(
        deferred_col: str, other_col: str, other_items: DataFrame
    ) -> DataFrame:
        deferred = large_basket_items.filter("held").selectExpr(
            f"item AS {deferred_col}", "basket", "weight"
        )
        probe_df = keyed.lookup(
            keyed.force_sort_merge_join(candidates.drop("weight")),
            deferred,
            [deferred_col],
            "inner",
        )
        occurrences = other_items.selectExpr(f"item AS {other_col}", "basket")
        return keyed.lookup(
            probe_df, occurrences, [other_col, "basket"], "left_semi"
        ).drop("basket")

    return find_cooccurrences("item_a", "item_b", large_basket_items).unionByName(
        find_cooccurrences(
            "item_b", "item_a", large_basket_items.filter("held IS NULL")
        )
    )
