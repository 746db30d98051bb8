"""Approximate nearest neighbour search by cosine similarity, using a hierarchical k-means tree.

The tree is fitted on a bounded sample, and every vector is assigned to a leaf. The number of leaves to probe is
calibrated to reach the target recall against brute-force ground truth for a bounded sample of the queries. Every
query then probes that many leaves in best-bin-first order.

Leaves are concatenated and split into equal-sized shards, so a large leaf spans several shards. Each task processes
one shard and one tile of the queries that probe it. Only the tree and the calibration queries are broadcast.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from feedmill.llm import arrays
from feedmill.llm.kmeans_tree import KMeansTree
from feedmill.operators import keyed
from feedmill.session import ship_package
from feedmill.sources.scratch import Scratch, eager_checkpoint

_CANDIDATE_SCHEMA = "query_id bigint, vec_id bigint, score double, leaf int"
_MIN_POINTS_PER_LEAF = 16
_COMPARISON_BATCH_SIZE = 1 << 17
_ROUNDING_MARGIN = 1e-12


@dataclass(frozen=True)
class SearchConfig:
    """Search parameters. ``recall`` is the calibration target; set it slightly above the recall required overall."""

    k: int = 5
    recall: float = 0.96
    branching: int = 16
    leaf_size: int = 64
    max_fitted_vectors: int = 1 << 16
    max_calibration_queries: int = 256
    shard_vectors: int = 4096
    tile_queries: int = 16384
    seed: int = 0


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return the nearest neighbours of each query as ``query_id, rank, vec_id, score, leaf_visits``.

    Both inputs have the columns ``vec_id, embedding``; other columns are ignored. Each query returns up to ``k`` of
    the nearest vectors found, with their exact cosine similarity and ties broken by the smaller id. Vectors with the
    query's own id or a different dimension are excluded.

    Rows with a null id are dropped, as are vectors that are null, empty, all zero, or contain a null or non-finite
    value. Duplicate vectors count as separate neighbours. Queries are deduplicated by id, keeping the smallest vector.
    The result is empty if either input is empty.
    """
    ship_package(vectors.sparkSession)
    vectors = _filter_valid_vectors(vectors)
    empty_result = vectors.limit(0).selectExpr(
        "vec_id AS query_id", "0 AS rank", "vec_id", "0D AS score", "0 AS leaf_visits"
    )
    with Scratch(vectors.sparkSession) as scratch:
        queries = scratch.keep(
            _filter_valid_vectors(queries)
            .groupBy("vec_id")
            .agg(F.min("embedding").alias("embedding"))
        )
        dim_col = size("embedding")
        n_vectors, n_queries = (
            dict(df.groupBy(dim_col).count().collect()) for df in (vectors, queries)
        )
        results = [
            _VectorIndex(
                vectors.filter(dim_col == dim), n_vectors[dim], config, scratch
            ).search(queries.filter(dim_col == dim), n_queries[dim])
            for dim in sorted(n_vectors.keys() & n_queries.keys())
        ]
        return eager_checkpoint(reduce(DataFrame.unionByName, results, empty_result))


class _VectorIndex:
    """A k-means tree index over vectors of the same dimension."""

    def __init__(
        self, vectors: DataFrame, count: int, config: SearchConfig, scratch: Scratch
    ):
        points = _to_unit_vectors(
            _sample(vectors, count, config.max_fitted_vectors, config.seed)["embedding"]
        )
        leaf_size = max(
            config.leaf_size * len(points) // count,
            min(config.leaf_size, _MIN_POINTS_PER_LEAF),
        )
        tree = KMeansTree.fit(points, config.branching, leaf_size, config.seed)

        def assign_leaves(embeddings: pa.Array) -> pa.Array:
            return pa.array(tree.assign(_to_unit_vectors(embeddings)))

        self._tree, self._settings = tree, config
        self._rows = scratch.keep(
            vectors.withColumn("leaf", arrow_udf(assign_leaves, "int")("embedding"))
        )
        leaf_counts = dict(self._rows.groupBy("leaf").count().collect())
        self._leaf_sizes = np.array(
            [leaf_counts.get(leaf, 0) for leaf in range(tree.n_leaves)]
        )

    def search(self, queries: DataFrame, count: int) -> DataFrame:
        k = self._settings.k
        n_tiles = math.ceil(count / self._settings.tile_queries)
        n_probes = self._calibrate(
            _sample(
                queries,
                count,
                self._settings.max_calibration_queries,
                self._settings.seed,
            )
        )
        probes = self._probes(queries, n_probes).withColumn(
            "tile", pmod(F.hash("vec_id"), lit(n_tiles))
        )
        vectors = self._sharded_rows().withColumn(
            "tile", explode(sequence(lit(0), lit(n_tiles - 1)))
        )
        grouped = probes.groupBy("shard", "tile").cogroup(
            vectors.groupBy("shard", "tile")
        )
        candidates = grouped.applyInArrow(
            lambda probes, vectors: _search_shard(probes, vectors, k), _CANDIDATE_SCHEMA
        )
        return _rank_candidates(candidates, k).select(
            "query_id", "rank", "vec_id", "score", lit(n_probes).alias("leaf_visits")
        )

    def _calibrate(self, queries: pa.Table) -> int:
        """Return the minimum number of leaves to probe to reach the target recall on these queries."""
        k = self._settings.k

        def search_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _brute_force_search(queries, pa.table(batch), k).to_batches()

        ground_truth = (
            _rank_candidates(
                self._rows.mapInArrow(search_batches, _CANDIDATE_SCHEMA), k
            )
            .select("query_id", "leaf")
            .collect()
        )
        traversals = self._tree.traversals(_to_unit_vectors(queries["embedding"]))
        leaf_ranks = dict(
            zip(
                queries["vec_id"].to_pylist(),
                (np.argsort(list(order)) for order in traversals),
            )
        )
        required_probes = sorted(
            int(leaf_ranks[query_id][leaf]) + 1 for query_id, leaf in ground_truth
        )
        return (
            required_probes[math.ceil(self._settings.recall * len(required_probes)) - 1]
            if required_probes
            else 1
        )

    def _sharded_rows(self) -> DataFrame:
        sizes = self._leaf_sizes
        offsets = arrays.sizes_to_offsets(self._leaf_sizes)
        shard_size = self._settings.shard_vectors

        def assign_shards(leaves: pa.Array, row_hashes: pa.Array) -> pa.Array:
            leaves = leaves.to_numpy()
            return pa.array(
                (offsets[leaves] + row_hashes.to_numpy() % sizes[leaves]) // shard_size
            )

        row_hash = xxhash64("_metadata.file_path", "_metadata.row_index")
        return self._rows.withColumn(
            "shard", arrow_udf(assign_shards, "bigint")("leaf", row_hash)
        )

    def _probes(self, queries: DataFrame, n_probes: int) -> DataFrame:
        """Return one row per query and probed ``shard``, with the ``leaves`` to search in that shard."""
        tree = self._tree
        sizes = self._leaf_sizes
        config = self._settings
        offsets = arrays.sizes_to_offsets(sizes)
        first_shards = offsets[:-1] // config.shard_vectors
        shard_counts = (
            (offsets[1:] - 1) // config.shard_vectors - first_shards + 1
        ) * (sizes > 0)

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_idx, traversal in enumerate(
                    tree.traversals(_to_unit_vectors(batch["embedding"]))
                ):
                    leaves = _select_leaves(traversal, n_probes, sizes, config.k)
                    shards = arrays.concat_ranges(
                        first_shards[leaves], shard_counts[leaves]
                    )
                    shards, counts = np.unique(shards, return_counts=True)
                    leaf_lists = arrays.to_list_array(
                        np.repeat(leaves, shard_counts[leaves]),
                        arrays.sizes_to_offsets(counts),
                    )
                    query_copies = batch.take(np.full(len(shards), row_idx))
                    yield query_copies.append_column(
                        "shard", pa.array(shards)
                    ).append_column("leaves", leaf_lists)

        return queries.mapInArrow(
            route_queries,
            "vec_id bigint, embedding array<double>, shard bigint, leaves array<int>",
        )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    all_finite = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
    typed = df.selectExpr(
        "bigint(vec_id) AS vec_id", "cast(embedding AS array<double>) AS embedding"
    )
    return typed.filter(
        f"vec_id IS NOT NULL AND {all_finite} AND exists(embedding, x -> x != 0)"
    )


def _sample(df: DataFrame, count: int, limit: int, seed: int) -> pa.Table:
    """Sample between 1 and ``limit`` of the ``count`` rows. Downsampling before the sort keeps task results small."""
    downsampled = df.sample(min((1.2 * limit + 50) / count, 1.0), seed)
    return (
        downsampled.orderBy(xxhash64(lit(seed), "vec_id", "embedding"))
        .limit(limit)
        .toArrow()
    )


def _rank_candidates(candidates: DataFrame, k: int) -> DataFrame:
    return keyed.top_n_per_key(
        candidates, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )


def _select_leaves(
    traversal: Iterator[int], n_probes: int, leaf_sizes: np.ndarray, k: int
) -> np.ndarray:
    """Return the first ``n_probes`` leaves of a traversal, plus any needed to exceed ``k`` vectors, sorted by id."""
    leaves = list(islice(traversal, n_probes))
    while leaf_sizes[leaves].sum() <= k and len(leaves) < len(leaf_sizes):
        leaves.append(next(traversal))
    return np.sort(np.array(leaves, np.int32))


def _to_scaled_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Scale each vector by a power of two to avoid overflow and underflow when squaring. Cosines are unaffected."""
    values = pc.list_flatten(embeddings).to_numpy().reshape(len(embeddings), -1)
    return np.ldexp(values, -np.frexp(np.abs(values).max(1, keepdims=True))[1])


def _to_unit_vectors(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = _to_scaled_matrix(embeddings)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _search_shard(probes: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    query_indices = pc.list_parent_indices(probes["leaves"]).to_numpy()
    probed_leaves = pc.list_flatten(probes["leaves"]).to_numpy()
    vector_leaves = vectors["leaf"].to_numpy()
    queries = probes.select(["vec_id", "embedding"])
    leaf_results = (
        _brute_force_search(
            queries.take(query_indices[probed_leaves == leaf]),
            vectors.filter(vector_leaves == leaf),
            k,
        )
        for leaf in np.intersect1d(probed_leaves, vector_leaves)
    )
    return _merge_top_k(leaf_results, k)


def _brute_force_search(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    """Return the exact ``k`` nearest neighbours of each query among ``vectors``."""
    left = _to_scaled_matrix(queries["embedding"])
    right = _to_scaled_matrix(vectors["embedding"])
    left_norms = np.linalg.norm(left, axis=1)
    right_norms = np.linalg.norm(right, axis=1)
    query_ids = queries["vec_id"].to_numpy()
    vec_ids = vectors["vec_id"].to_numpy()
    leaves = vectors["leaf"].to_numpy()
    results = []
    for chunk in arrays.chunk_by_size(
        np.full(len(left), len(right)), _COMPARISON_BATCH_SIZE
    ):
        approx_scores = left[chunk] @ right.T / (left_norms[chunk, None] * right_norms)
        approx_scores[query_ids[chunk, None] == vec_ids] = -np.inf
        kth = max(len(right) - k, 0)
        cutoff = (
            np.partition(approx_scores, kth, axis=1)[:, kth, None] - _ROUNDING_MARGIN
        )
        query_idx, vec_idx = np.nonzero(approx_scores > cutoff)
        query_idx += chunk.start
        # Matrix multiplication may round identical vectors differently, so rescore to give them identical scores.
        scores = (left[query_idx] * right[vec_idx]).sum(1) / (
            left_norms[query_idx] * right_norms[vec_idx]
        )
        results.append(
            _merge_top_k(
                [
                    _build_candidate_table(
                        query_ids[query_idx], vec_ids[vec_idx], scores, leaves[vec_idx]
                    )
                ],
                k,
            )
        )
    return pa.concat_tables(results)


def _build_candidate_table(
    query_ids: Iterable, vec_ids: Iterable, scores: Iterable, leaves: Iterable
) -> pa.Table:
    schema = pa.schema(
        {
            "query_id": pa.int64(),
            "vec_id": pa.int64(),
            "score": pa.float64(),
            "leaf": pa.int32(),
        }
    )
    return pa.table([query_ids, vec_ids, scores, leaves], schema=schema)


def _merge_top_k(tables: Iterable[pa.Table], k: int) -> pa.Table:
    sort_keys = [
        ("query_id", "ascending"),
        ("score", "descending"),
        ("vec_id", "ascending"),
    ]
    candidates = (
        pa.concat_tables([_build_candidate_table([], [], [], []), *tables])
        .combine_chunks()
        .sort_by(sort_keys)
    )
    return candidates.filter(
        arrays.positions_in_runs(candidates["query_id"].to_numpy()) < k
    )
