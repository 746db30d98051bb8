"""Mix sources to target weights using whole documents, fitting each word budget as a subset-sum problem.

A source's target is split into full epochs and a remainder. Documents are counted by exact length, a bounded knapsack
chooses how many of each length fill the remainder, and a seeded hash selects the documents. A source of n words has
fewer than sqrt(2n) + 1 distinct lengths, so the length histogram stays small even for very large sources.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    least,
    lit,
    row_number,
    shiftright,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from feedmill.llm import texts
from feedmill.sources.scratch import Scratch, eager_checkpoint

_BUCKET_BITS = 12
_MIN_RESERVE = 1 << 16


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return each document as a ``row`` struct, with its ``size`` in words, ``source_size``, ``target`` and ``copies``.

    ``weights`` has the columns ``source, weight``. The budget is ``budget_share`` of the total word count, allocated
    to sources by weight. Each source is capped at ``max_epochs`` times its size, and the excess is redistributed to
    the others. The sampled word count equals the rounded target, or else the nearest total the knapsack can reach,
    with ties going to the lower total.

    A null source is treated as a regular source. Sources without a positive weight are not sampled, and duplicate
    weight rows are summed. Null or empty texts have size 0 and are sampled at their source's rate. Duplicate rows count
    as separate documents. Texts are never truncated, and extra columns are preserved in ``row``. Empty input returns
    no rows. The result is deterministic for a given seed, regardless of input partitioning.
    """
    word_count = texts.apply_text_udf(
        lambda batch: pa.array(texts.split(batch).counts()), "bigint"
    )
    rows = docs.select(
        struct("*").alias("row"),
        struct("source").alias("origin"),
        word_count.alias("size"),
        xxhash64(lit(seed), "doc_id", "text").alias("draw"),
    )
    # Bucket by hash range ("lot") to spread documents with the same source and length across many tasks.
    rows = rows.withColumns(
        {"size": zeroifnull("size"), "lot": shiftright("draw", 64 - _BUCKET_BITS)}
    )
    bucket_keys = ["origin", "size", "lot"]

    with Scratch(docs.sparkSession) as scratch:
        bucket_counts = scratch.keep(rows.groupBy(*bucket_keys).count())
        sources = scratch.keep(_join_source_weights(bucket_counts, weights))
        words_per_weight = _solve_words_per_weight(sources, budget_share, max_epochs)
        target = least(
            max_epochs * col("source_size"), words_per_weight * col("weight")
        )
        histogram = bucket_counts.groupBy("origin", "size").agg(
            F.sum("count").alias("count")
        )
        quotas = _compute_quotas(
            histogram.join(
                sources.withColumn("target", target).drop("weight"), "origin"
            ),
            seed,
        )
        running_count = F.sum("count").over(
            Window.partitionBy("origin", "size").orderBy("lot")
        )
        remaining_quota = col("quota") - running_count + col("count")
        bucket_quotas = eager_checkpoint(
            bucket_counts.join(quotas, ["origin", "size"]).withColumn(
                "quota", remaining_quota
            )
        )

    is_sampled = row_number().over(
        Window.partitionBy(*bucket_keys).orderBy("draw")
    ) <= col("quota")
    copies = col("epochs") + is_sampled.cast("long")
    return rows.join(bucket_quotas, bucket_keys).select(
        "row", "size", "source_size", "target", copies.alias("copies")
    )


def mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return each input row repeated as many times as ``plan_mix`` specifies."""
    plan = plan_mix(
        docs, weights, budget_share=budget_share, max_epochs=max_epochs, seed=seed
    )
    return plan.selectExpr("row", "explode(array_repeat(0, int(copies)))").select(
        "row.*"
    )


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0
) -> np.ndarray:
    """Return how many documents of each length to select so that the total word count is closest to the budget.

    ``lengths`` must be in ascending order. The budget minus a reserve is sampled at the same rate from every length,
    which preserves the length distribution with an error below the maximum length. The knapsack only fills the
    remainder, so its DP table does not grow with the budget.
    """
    total_words = max(int(lengths @ counts), 1)
    sample_rate = max(budget - max(_MIN_RESERVE, 2 * int(lengths[-1])), 0) / total_words
    selected = (
        np.diff(np.floor(np.cumsum(counts) * sample_rate), prepend=0)
        .astype(np.int64)
        .clip(max=counts)
    )
    selected[lengths == 0] = np.round(counts[lengths == 0] * (budget / total_words))
    return selected + bounded_knapsack(
        lengths, counts - selected, budget - int(lengths @ selected), seed
    )


def bounded_knapsack(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0
) -> np.ndarray:
    """Return the counts, bounded by ``counts``, whose total length is closest to the budget (the lower on a tie)."""
    capacity = budget + min(budget, int(lengths.max()))
    # Reduce to a 0/1 knapsack by binary splitting: items of 1, 2, 4, ... documents can sum to any count.
    items = [
        (length_idx, n_docs)
        for length_idx in np.flatnonzero(lengths)
        for n_docs in _binary_split(
            min(counts[length_idx], capacity // lengths[length_idx])
        )
    ]
    np.random.default_rng(seed).shuffle(items)

    reachable = np.zeros(capacity + 1, bool)
    reachable[0] = True
    last_item = np.zeros(capacity + 1, np.int32)
    for item_idx, (length_idx, n_docs) in enumerate(items):
        if reachable[budget]:
            break
        n_words = lengths[length_idx] * n_docs
        new_totals = (
            np.flatnonzero(reachable[:-n_words] & ~reachable[n_words:]) + n_words
        )
        reachable[new_totals], last_item[new_totals] = True, item_idx

    totals = np.flatnonzero(reachable)
    selected = np.zeros(len(lengths), np.int64)
    total = totals[np.abs(totals - budget).argmin()]
    while total:
        length_idx, n_docs = items[last_item[total]]
        selected[length_idx] += n_docs
        total -= lengths[length_idx] * n_docs
    return selected


def _binary_split(count: int) -> list[int]:
    powers = [1 << bit for bit in range(int(count + 1).bit_length() - 1)]
    return [*powers, count - sum(powers)] if count > sum(powers) else powers


def _join_source_weights(bucket_counts: DataFrame, weights: DataFrame) -> DataFrame:
    source_weights = weights.groupBy(struct("source").alias("origin")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    source_sizes = bucket_counts.groupBy("origin").agg(
        expr("sum(size * count) AS source_size")
    )
    return source_sizes.join(source_weights, "origin", "left").withColumn(
        "weight", greatest("weight", lit(0.0))
    )


def _solve_words_per_weight(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> float:
    """Find the words per unit of weight by water-filling, until uncapped sources absorb the remaining budget."""
    level = 0.0
    capacity = max_epochs * col("source_size")
    while True:
        capped = capacity <= level * col("weight")
        total_words, capped_words, uncapped_weight = sources.select(
            F.sum("source_size"),
            F.sum(when(capped, capacity).otherwise(0)),
            F.sum(when(~capped, col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (
                next_level := (budget_share * total_words - capped_words)
                / uncapped_weight
            )
            <= level
        ):
            return level
        level = next_level


def _compute_quotas(histogram: DataFrame, seed: int) -> DataFrame:
    """Compute, per source and length, the full ``epochs`` and the ``quota`` of documents that get one extra copy."""

    def fit_source(source: pa.Table) -> pa.Table:
        source = source.sort_by("size")
        epochs, remainder = divmod(
            round(source["target"][0].as_py()), max(source["source_size"][0].as_py(), 1)
        )
        quotas = fit_budget(
            source["size"].to_numpy(), source["count"].to_numpy(), remainder, seed
        )
        with_epochs = source.drop_columns("count").append_column(
            "epochs", [np.full(len(quotas), epochs)]
        )
        return with_epochs.append_column("quota", [quotas])

    schema = (
        histogram.drop("count").selectExpr("*", "0L AS epochs", "0L AS quota").schema
    )
    return histogram.groupBy("origin").applyInArrow(fit_source, schema)
