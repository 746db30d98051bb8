"""An exact edit-distance self-join that avoids comparing all pairs in a group."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from feedmill.operators import keyed
from feedmill.sources.scratch import eager_checkpoint


def find_similar_pairs(
    texts: DataFrame, max_edits: int, bucket_limit: int = 32
) -> DataFrame:
    """Pair distinct ``family, text`` rows 1 to ``max_edits`` edits apart, as ``family, text_a, text_b, distance``.

    If the shorter text of a pair (the anchor) is split into ``max_edits + 1`` segments, at least one appears unchanged
    in the other text at nearly the same position (Li et al., "Pass-Join", 2011). Texts are therefore bucketed by
    segment and compared only within a bucket. A skewed bucket with more than ``bucket_limit`` anchors, e.g. from a
    common email domain, is subdivided: the shared segment is removed from its texts, which does not increase a pair's
    distance, and the remainder is split the same way. Remainders of at most ``max_edits`` characters are joined
    directly, since all the anchors in such a bucket are true matches.
    """
    entries = (
        texts.selectExpr(
            "family",
            "text",
            "text AS rest",
            f"explode(sequence(0, {max_edits})) AS surplus",
        )
        .filter("surplus <= length(text)")
        .selectExpr(
            "*",
            "surplus = 0 AS is_anchor",
            "xxhash64(family, length(text) - surplus) AS bucket",
        )
    )
    candidates = []
    while True:
        entries = eager_checkpoint(
            _filter_shared_buckets(
                _split_buckets(entries, max_edits), max_edits, bucket_limit
            )
        )
        joinable = entries.filter("NOT crowded")
        anchors = joinable.filter("is_anchor").selectExpr(
            "bucket", "family", "text AS anchor"
        )
        candidates.append(
            keyed.lookup(
                joinable,
                keyed.force_sort_merge_join(anchors),
                ["bucket", "family"],
                "inner",
            )
        )
        entries = entries.filter("crowded").drop("crowded")
        if entries.isEmpty():
            break
        entries = entries.distinct()

    return (
        reduce(DataFrame.unionByName, candidates)
        .selectExpr(
            "family",
            "least(text, anchor) AS text_a",
            "greatest(text, anchor) AS text_b",
            f"levenshtein(text, anchor, {max_edits}) AS distance",
        )
        .filter("distance > 0")
        .distinct()
    )


def _split_buckets(entries: DataFrame, max_edits: int) -> DataFrame:
    """Explode each entry into one sub-bucket per anchor segment and possible shift of that segment."""
    num_segments = max_edits + 1
    edits_after = f"({max_edits} - piece)"
    shifts = f"sequence(greatest(-piece, surplus - {edits_after}), least(piece, surplus + {edits_after}))"
    return (
        entries.selectExpr("*", f"explode(sequence(0, {max_edits})) AS piece")
        .selectExpr("*", f"explode({shifts}) AS shift")
        .selectExpr(
            "*",
            f"int(piece * (length(rest) - surplus) div {num_segments}) + shift AS start",
            f"int((piece + 1) * (length(rest) - surplus) div {num_segments}) + shift AS stop",
        )
        .filter("start >= 0 AND stop <= length(rest)")
        .selectExpr(
            "family",
            "text",
            "surplus",
            "xxhash64(bucket, piece, substr(rest, start + 1, stop - start)) AS bucket",
            "concat(substr(rest, 1, start), substr(rest, stop + 1)) AS rest",
            "is_anchor AND shift = 0 AS is_anchor",
        )
    )


def _filter_shared_buckets(
    entries: DataFrame, max_edits: int, bucket_limit: int
) -> DataFrame:
    """Keep the entries whose bucket can yield a candidate pair, and flag buckets too large to join as ``crowded``."""
    buckets = (
        entries.groupBy("bucket")
        .agg(
            expr("count(*) AS members"),
            expr("count_if(is_anchor) AS anchors"),
            expr("max(length(rest) - surplus) AS anchor_length"),
        )
        .filter("anchors > 0 AND members > 1")
        .selectExpr(
            "bucket",
            f"anchors > {bucket_limit} AND anchor_length > {max_edits} AS crowded",
        )
    )
    return keyed.lookup(
        entries, keyed.force_sort_merge_join(buckets), ["bucket"], "inner"
    )
