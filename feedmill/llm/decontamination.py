"""Detect short benchmark items in long documents using size-partitioned MinHash containment search.

An item's containment is the fraction of its distinct shingles that appear in a document. MinHash only estimates
Jaccard similarity, which is near zero between a short item and a long document. Following Zhu et al., "LSH Ensemble"
(2016), items are therefore partitioned by size, and each partition is queried with sets of comparable size: the
document is split into windows of at most four times the size of the partition's smallest possible item.

A shared shingle is the minimum of both an item of q shingles and a window of w with probability at least 1 / (q + w).
An item with containment t thus collides with some window with probability at least t / 5 per hash function, regardless
of document length or how the shared shingles are distributed. Every candidate is then verified exactly.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat, struct

from feedmill.llm import arrays, texts
from feedmill.sources.scratch import eager_checkpoint

_WINDOW_FACTOR = 4
_MATCHES_TYPE = "array<struct<item_id bigint, containment double>>"


@dataclass(frozen=True)
class SearchConfig:
    """Containment search settings.

    An item has leaked if at least a ``threshold`` fraction of its ``width``-word shingles appears in a document.
    ``miss_rate`` bounds the false negative rate for items exactly at the threshold. The benchmark is indexed in blocks
    of about ``index_bytes``, each of which is broadcast for one pass over the documents.
    """

    threshold: float = 0.5
    width: int = 5
    miss_rate: float = 1e-4
    index_bytes: int = 128 << 20
    seed: int = 2

    @property
    def hash_count(self) -> int:
        return math.ceil(
            math.log(self.miss_rate)
            / math.log(1 - self.threshold / (_WINDOW_FACTOR + 1))
        )


def find_leaks(
    docs_df: DataFrame, benchmark_df: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return ``doc_id, contaminated, containment, item_ids`` per row, given benchmark rows of ``item_id, text``.

    ``item_ids`` lists the distinct leaked items in sorted order, and ``containment`` is their maximum, or 0 if there
    are none. Case and punctuation are ignored. A document or item that is null or shorter than one shingle matches
    nothing. Null ids are treated like any other id, duplicate rows are preserved, and extra columns are ignored.
    Empty input produces no rows, and with an empty benchmark no document is contaminated.
    """
    return _with_matches(
        docs_df.select("doc_id", "text"), benchmark_df, config
    ).selectExpr(
        "row.doc_id",
        "size(matches) > 0 AS contaminated",
        "coalesce(array_max(matches.containment), 0D) AS containment",
        "array_sort(array_distinct(matches.item_id)) AS item_ids",
    )


def decontaminate(
    docs_df: DataFrame, benchmark_df: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Filter out documents that contain a benchmark item, preserving all columns. The documents are not shuffled."""
    return (
        _with_matches(docs_df, benchmark_df, config)
        .filter("size(matches) = 0")
        .select("row.*")
    )


class ItemIndex:
    """Shingle sets of benchmark items, with one inverted index of MinHash signatures per size partition."""

    def __init__(self, item_ids: pa.Array, item_texts: pa.Array, config: SearchConfig):
        self._item_ids, self._search = item_ids, config
        self._multipliers = arrays.odd_multipliers(
            config.hash_count, config.seed
        ).astype(np.uint32)
        shingles, offsets = texts.terms(item_texts).shingles(config.width)
        shingle_sets = [
            np.unique(item_shingles)
            for item_shingles in np.split(shingles, offsets[1:-1])
        ]
        self._sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
        self._shingles, self._offsets = np.concatenate(
            shingle_sets
        ), arrays.sizes_to_offsets(self._sizes)

        items = np.flatnonzero(self._sizes)
        low_bits = self._shingles.astype(np.uint32)
        minhashes = [
            np.minimum.reduceat(low_bits * factor, self._offsets[items])
            for factor in self._multipliers
        ]
        signatures = np.column_stack(minhashes)
        window_sizes = _WINDOW_FACTOR << np.log2(self._sizes[items]).astype(np.int64)
        self._partitions = {
            size: _InvertedIndex(
                self._keys(signatures[window_sizes == size]),
                items[window_sizes == size],
            )
            for size in np.unique(window_sizes)
        }

    def matches(self, batch: pa.Array) -> pa.ListArray:
        """Return the leaked items and their exact containment for each text."""
        shingles, offsets = texts.terms(batch).shingles(self._search.width)
        rows, items = self._candidates(shingles, offsets)
        containment = np.empty(len(rows))
        for row, start, count in zip(
            *np.unique(rows, return_index=True, return_counts=True)
        ):
            row_slice = slice(start, start + count)
            containment[row_slice] = self._containment(
                items[row_slice], shingles[offsets[row] : offsets[row + 1]]
            )
        is_leaked = containment >= self._search.threshold
        leaks = pa.record_batch(
            {
                "item_id": self._item_ids.take(items[is_leaked]),
                "containment": containment[is_leaked],
            }
        )
        return arrays.to_list_array(
            leaks.to_struct_array(),
            np.searchsorted(rows[is_leaked], np.arange(len(offsets))),
        )

    def _candidates(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text, item) pairs that share a MinHash value, ordered by text index."""
        pairs = [np.empty(0, np.int64)]
        for window_size, signatures, window_offsets in self._window_signatures(
            shingles.astype(np.uint32), offsets
        ):
            rows, items = self._partitions[window_size].look_up(
                self._keys(signatures), arrays.offsets_to_row_indices(window_offsets)
            )
            pairs.append(rows * len(self._sizes) + items)
        return np.divmod(np.unique(np.concatenate(pairs)), len(self._sizes))

    def _window_signatures(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each partition's window size, signatures and text offsets. Larger windows merge smaller ones."""
        signatures, prev_window_size = None, 1
        for window_size in self._partitions:
            member_indices, offsets = _split_into_groups(
                offsets, window_size // prev_window_size
            )
            if signatures is None:
                grouped = shingles[member_indices]
                signatures = np.column_stack(
                    [(grouped * factor).min(0) for factor in self._multipliers]
                )
            else:
                signatures = signatures[member_indices].min(0)
            prev_window_size = window_size
            yield window_size, signatures, offsets

    def _keys(self, signatures: np.ndarray) -> np.ndarray:
        """Salt MinHash values with a different offset per hash function, so that they can share one index."""
        return signatures + self._multipliers

    def _containment(self, items: np.ndarray, doc_shingles: np.ndarray) -> np.ndarray:
        sizes = self._sizes[items]
        doc_shingles = np.sort(doc_shingles)
        item_shingles = self._shingles[
            arrays.concat_ranges(self._offsets[items], sizes)
        ]
        is_present = (
            doc_shingles.take(np.searchsorted(doc_shingles, item_shingles), mode="clip")
            == item_shingles
        )
        return np.add.reduceat(is_present, arrays.sizes_to_offsets(sizes)[:-1]) / sizes


class _InvertedIndex:
    """Mapping from each signature key to the items that contain it."""

    def __init__(self, signatures: np.ndarray, items: np.ndarray):
        keys, self._counts = np.unique(signatures, return_counts=True)
        self._keys, self._starts = arrays.KeySet(keys), arrays.sizes_to_offsets(
            self._counts
        )
        self._items = items[np.argsort(signatures, axis=None) // signatures.shape[1]]

    def look_up(
        self, signatures: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a (row, item) pair for every key that a row's signatures share with an indexed item."""
        positions, key_ids = self._keys.find(signatures.ravel())
        hits = np.unique(
            rows[positions // signatures.shape[1]] * len(self._counts) + key_ids
        )
        rows, key_ids = np.divmod(hits, len(self._counts))
        return (
            np.repeat(rows, self._counts[key_ids]),
            self._items[
                arrays.concat_ranges(self._starts[key_ids], self._counts[key_ids])
            ],
        )


def _split_into_groups(offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Split each row into groups, returning element indices (one column per group) and each row's group offsets.

    Short groups are padded by repeating their last index.
    """
    lengths = np.diff(offsets)
    counts = -(-lengths // size)
    starts = np.repeat(offsets[:-1], counts) + size * arrays.concat_ranges(0, counts)
    steps = np.arange(min(size, lengths.max(initial=1)))[:, None]
    return np.minimum(
        starts + steps, np.repeat(offsets[1:] - 1, counts)
    ), arrays.sizes_to_offsets(counts)


def _with_matches(
    docs_df: DataFrame, benchmark_df: DataFrame, config: SearchConfig
) -> DataFrame:
    """Return each document as a ``row`` struct, with a ``matches`` column of its leaked items."""
    result_df = docs_df.select(
        struct("*").alias("row"), array().cast(_MATCHES_TYPE).alias("matches")
    )
    for block_number, index in enumerate(_build_index_blocks(benchmark_df, config)):
        # Materialize the previous pass so that workers hold only one index block in memory.
        result_df = eager_checkpoint(result_df) if block_number else result_df
        block_matches = _match_against_index(
            docs_df.sparkSession.sparkContext.broadcast(index)
        )
        result_df = result_df.withColumn("matches", concat("matches", block_matches))
    return result_df


def _match_against_index(index: Broadcast) -> Column:
    return texts.apply_text_udf(
        lambda batch: index.value.matches(batch), _MATCHES_TYPE, "row.text"
    )


def _build_index_blocks(
    benchmark_df: DataFrame, config: SearchConfig
) -> Iterator[ItemIndex]:
    item_ids, item_texts, estimated_bytes = [], [], 0
    for item_id, text in benchmark_df.select(
        col("item_id").cast("long"), texts.sanitize_text("text")
    ).toLocalIterator():
        item_ids.append(item_id)
        item_texts.append(text)
        # At most one 8-byte shingle per two characters, plus 32 bytes per MinHash value.
        estimated_bytes += 4 * len(text) + 32 * config.hash_count
        if estimated_bytes >= config.index_bytes:
            yield ItemIndex(
                pa.array(item_ids, pa.int64()), pa.array(item_texts), config
            )
            item_ids, item_texts, estimated_bytes = [], [], 0
    if item_ids:
        yield ItemIndex(pa.array(item_ids, pa.int64()), pa.array(item_texts), config)
