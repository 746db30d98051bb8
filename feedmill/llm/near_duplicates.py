"""Near-duplicate detection: Order MinHash generates candidates and banded alignment verifies them.

A duplicate class is a connected component of texts that share a bucket and are similar. Bucket sizes are not capped,
but all-pairs comparison is avoided because only pairs from different classes can change the result:

1. Remove exact duplicates.
2. Align each text with a single candidate: the text that is the centre of most of its buckets. This resolves a
   duplicate cluster of any size with one alignment per member.
3. Buckets that still span multiple classes are caused by shared boilerplate or heavily edited duplicates.
   Re-bucket their texts with an exact prefix filter: two texts can only be similar if they share a shingle among
   their rarest 20% (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection").
4. Resolve these buckets with pivots, using many more in each iteration. A pivot is aligned with the bucket members
   from other classes and then removed from the bucket. The most representative texts of the largest class go first,
   so an outlying duplicate is merged after a few alignments, and only unmatched texts are compared with all of their
   candidates.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    md5,
    monotonically_increasing_id,
    row_number,
    struct,
    unhex,
    xxhash64,
)

from feedmill.llm import arrays, texts
from feedmill.llm.order_minhash import OrderMinHash, label_occurrences
from feedmill.operators import graph, keyed
from feedmill.sources.scratch import Scratch, eager_checkpoint

_PIVOT_GROWTH = 30
_HAS_MULTIPLE_CLASSES = "min(label) != max(label) AS mixed"


def assign_duplicate_classes(
    docs: DataFrame, minhash: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return ``doc_id, class_id`` for every row. The class id is its smallest ``doc_id``, or null if all are null.

    Matching ignores case and whitespace. A text shorter than one shingle only matches the same word sequence, and all
    texts without words, including nulls, form one class. Duplicate rows are preserved; other columns are ignored.
    """
    rows = docs.select("doc_id", _digest("text").alias("digest"))
    return keyed.lookup(
        rows, _classify_distinct_texts(docs, minhash), ["digest"], "inner"
    ).select("doc_id", "class_id")


def deduplicate(docs: DataFrame, minhash: OrderMinHash = OrderMinHash()) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each duplicate class, breaking ties by row hash."""
    canonical_keys = (
        _classify_distinct_texts(docs, minhash).filter("keeps").select("identity")
    )
    rows = docs.select(
        struct("*").alias("row"), _row_key("doc_id", _digest("text")).alias("identity")
    )
    unique_rows = keyed.top_n_per_key(
        rows, ["identity"], [xxhash64(col("row").cast("string"))], 1, "place"
    )
    return unique_rows.join(canonical_keys, "identity", "semi").select("row.*")


def _digest(text_col: str) -> Column:
    return unhex(md5(coalesce(text_col, lit(""))))


def _row_key(id_col: str, digest: Column | str) -> Column:
    """Build a non-null key from the id and text digest. Including the id avoids skew from exact duplicates."""
    return concat(digest, coalesce(col(id_col).cast("string"), lit("")).cast("binary"))


def _classify_distinct_texts(docs: DataFrame, minhash: OrderMinHash) -> DataFrame:
    """Return ``digest, class_id, identity, keeps`` for each distinct text.

    ``identity`` is the key of the text's first row, and ``keeps`` marks the canonical text of each class.
    """
    with Scratch(docs.sparkSession) as scratch:
        sketches = scratch.keep(_sketch_distinct_texts(docs, minhash))
        labelled = _with_labels(
            sketches, _DuplicateSearch(docs, sketches, minhash, scratch).run()
        )
        canonical = labelled.groupBy("label").agg(
            expr("min(struct(doc_id IS NULL, doc_id, digest)) AS first")
        )
        return eager_checkpoint(
            keyed.lookup(labelled, canonical, ["label"], "inner").selectExpr(
                "digest",
                "first.doc_id AS class_id",
                "identity",
                "digest = first.digest AS keeps",
            )
        )


def _sketch_distinct_texts(docs: DataFrame, minhash: OrderMinHash) -> DataFrame:
    def sketch_batch(batch: pa.Array) -> pa.Array:
        shingles, offsets = minhash.shingles(batch)
        buckets = minhash.buckets(shingles, offsets).view(np.int64).ravel()
        bucket_lists = arrays.to_list_array(
            buckets, np.arange(len(offsets)) * minhash.tables
        )
        return pa.record_batch(
            {"size": np.diff(offsets), "buckets": bucket_lists}
        ).to_struct_array()

    sketch_col = texts.apply_text_udf(
        sketch_batch, "struct<size bigint, buckets array<bigint>>"
    )
    return (
        docs.select(
            "doc_id", _digest("text").alias("digest"), sketch_col.alias("sketch")
        )
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), first("sketch").alias("sketch"))
        .select(
            "digest",
            "doc_id",
            "sketch.*",
            _row_key("doc_id", "digest").alias("identity"),
        )
        .withColumn("node", monotonically_increasing_id())
    )


def _with_labels(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add a ``label`` column identifying each node's duplicate class."""
    joined = df.join(components, "node", "left")
    return joined.withColumn("label", coalesce("component", "node")).drop("component")


def _explode_buckets(nodes: DataFrame) -> DataFrame:
    return keyed.force_sort_merge_join(
        nodes.withColumn("bucket", explode("buckets")).drop("buckets")
    )


def _filter_mixed_buckets(members: DataFrame) -> DataFrame:
    """Keep only the members of buckets that span more than one class."""
    mixed_buckets = (
        members.groupBy("bucket").agg(expr(_HAS_MULTIPLE_CLASSES)).filter("mixed")
    )
    return keyed.lookup(members, mixed_buckets, ["bucket"], "semi")


class _DuplicateSearch:
    """Implements steps 2 to 4 of the module docstring.

    A member row is a ``node`` in a ``bucket``. It has ``size`` shingles, of which at most ``room`` can match.
    """

    def __init__(
        self,
        docs: DataFrame,
        sketches: DataFrame,
        minhash: OrderMinHash,
        scratch: Scratch,
    ):
        self._method, self._scratch = minhash, scratch
        members = sketches.selectExpr("node", "size", "explode(buckets) AS bucket")
        shared_buckets = members.groupBy("bucket").count().filter("count > 1")
        candidates = scratch.keep(
            keyed.lookup(
                keyed.force_sort_merge_join(members),
                shared_buckets,
                ["bucket"],
                "inner",
            )
            .groupBy("node", "size")
            .agg(
                F.sum("count").alias("weight"), collect_list("bucket").alias("buckets")
            )
            .join(sketches.select("node", "identity"), "node")
        )
        self._candidates = candidates.drop("identity")
        rows = docs.select(
            _row_key("doc_id", _digest("text")).alias("identity"),
            texts.sanitize_text("text").alias("text"),
        )
        candidate_texts = rows.join(candidates.select("node", "identity"), "identity")
        self._texts = scratch.keep(
            candidate_texts.select("node", "text").dropDuplicates(["node"])
        )

    def run(self) -> DataFrame:
        """Return ``node, component`` for every text that was merged into another text's class."""
        components = graph.connected_components(
            self._verified(self._pairs_with_centres())
        )
        members = self._scratch.keep(
            _filter_mixed_buckets(self._by_rare_shingles(components))
        )
        n_pivots = _PIVOT_GROWTH
        while members.count():
            with_class_size = keyed.lookup(
                keyed.force_sort_merge_join(members),
                members.groupBy("label").count(),
                ["label"],
                "inner",
            )
            ranked = with_class_size.selectExpr(
                *members.columns, "struct(-count, -room, node) AS turn"
            )
            pivots = self._scratch.keep(
                keyed.top_n_per_key(ranked, ["bucket"], ["turn"], n_pivots, "place")
            )
            edges = self._verified(self._pairs(ranked, pivots).distinct())
            components = graph.connected_components(
                edges.union(components.select("node", "component"))
            )
            pending = members.join(pivots, ["bucket", "node"], "anti")
            members = self._scratch.keep(
                _filter_mixed_buckets(_with_labels(pending, components))
            )
            n_pivots = n_pivots * _PIVOT_GROWTH
        return components

    def _pairs_with_centres(self) -> DataFrame:
        """Pair each text with its most frequent bucket centre. Centrality is the total size of a text's buckets."""
        singletons = self._candidates.selectExpr(
            "*", "node AS label", "size AS room", "struct(-weight, node) AS turn"
        )
        members = _explode_buckets(singletons)
        centres = keyed.top_n_per_key(members, ["bucket"], ["turn"], 1, "place")
        pair_counts = (
            self._pairs(members, centres)
            .groupBy("node", "label", "other", "other_label")
            .count()
        )
        return keyed.top_n_per_key(
            pair_counts, ["node"], [desc("count"), "other"], 1, "place"
        ).drop("count", "place")

    def _pairs(self, members: DataFrame, pivots: DataFrame) -> DataFrame:
        """Pair each pivot with later members (by ``turn``) of other classes that could meet the threshold."""
        return (
            keyed.lookup(
                members,
                pivots.selectExpr("bucket", "struct(*) AS pivot"),
                ["bucket"],
                "inner",
            )
            .filter("label != pivot.label AND turn > pivot.turn")
            .filter(
                self._enough(
                    least("room", "pivot.room"), greatest("size", "pivot.size")
                )
            )
            .selectExpr(
                "node", "label", "pivot.node AS other", "pivot.label AS other_label"
            )
        )

    def _enough(self, overlap: Column, size: Column) -> Column:
        return overlap + 1e-6 >= self._method.threshold * size

    def _by_rare_shingles(self, components: DataFrame) -> DataFrame:
        """Apply the prefix filter: bucket unresolved texts by each shingle that could be the rarest in a match."""
        minhash = self._method

        def hash_occurrences(batch: pa.Array) -> pa.Array:
            shingles, offsets = minhash.shingles(batch)
            return arrays.to_list_array(
                label_occurrences(shingles, offsets).view(np.int64), offsets
            )

        nodes = _filter_mixed_buckets(
            _explode_buckets(_with_labels(self._candidates, components))
        ).select("node", "label", "size")
        unresolved = self._texts.join(nodes.distinct(), "node")
        with_buckets = unresolved.withColumn(
            "buckets", texts.apply_text_udf(hash_occurrences, "array<bigint>")
        )
        shingles = _explode_buckets(self._scratch.keep(with_buckets.drop("text")))
        frequencies = (
            shingles.groupBy("bucket")
            .agg(count("*").alias("count"), expr(_HAS_MULTIPLE_CLASSES))
            .filter("mixed")
        )
        # If this is the rarest shingle two texts share, their overlap is limited to it and the more frequent ones.
        max_overlap = row_number().over(
            Window.partitionBy("node").orderBy(desc("count"), "bucket")
        )
        shared = keyed.lookup(shingles, frequencies, ["bucket"], "inner").select(
            *shingles.columns, max_overlap.alias("room")
        )
        return self._scratch.keep(shared.filter(self._enough(col("room"), col("size"))))

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Verify candidate pairs by alignment and return the class labels of the matches as ``node, other`` edges."""
        minhash = self._method

        def verify_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                edges = np.array(
                    sorted(_find_similar_pairs(batch, minhash)), np.int64
                ).reshape(-1, 2)
                yield pa.record_batch({"node": edges[:, 0], "other": edges[:, 1]})

        # Join on the pivot last, once every row includes a text, so that Spark detects and splits skewed partitions.
        with_text = pairs.join(self._texts, "node")
        with_both_texts = with_text.join(
            self._texts.selectExpr("node AS other", "text AS other_text"), "other"
        )
        return with_both_texts.mapInArrow(verify_batches, "node bigint, other bigint")


def _find_similar_pairs(
    pairs: pa.RecordBatch, minhash: OrderMinHash
) -> set[tuple[int, int]]:
    edges = set()
    for chunk_slice in texts.chunk_texts(pairs["text"]):
        chunk = pairs[chunk_slice]
        label_pairs = zip(chunk["label"].to_pylist(), chunk["other_label"].to_pylist())
        sequences = _to_shingle_sequences(
            chunk["text"], minhash
        ), _to_shingle_sequences(chunk["other_text"], minhash)
        for edge, left, right in zip(label_pairs, *sequences):
            if edge not in edges and minhash.alike(left, right):
                edges.add(edge)
    return edges


def _to_shingle_sequences(batch: pa.Array, minhash: OrderMinHash) -> list[np.ndarray]:
    encoded = pc.dictionary_encode(batch)
    shingles, offsets = minhash.shingles(encoded.dictionary)
    return [
        shingles[offsets[idx] : offsets[idx + 1]] for idx in encoded.indices.to_numpy()
    ]
