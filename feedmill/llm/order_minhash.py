"""Order MinHash, based on Marçais et al., "Locality-sensitive hashing for the edit distance" (2019)."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedmill.llm import alignment, arrays, texts

_POSITION_BITS = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class OrderMinHash:
    """Sketches texts as sequences of lowercased ``width``-word shingles and checks pairs for similarity.

    Two texts are similar if the edit distance between their sequences is at most ``1 - threshold`` times the longer
    length. Texts at the threshold share two thirds of their shingles, so with the defaults they collide in a given
    table with probability about (2/3)^3. The false negative rate across all 32 tables is about 1 in 75,000 pairs.
    """

    threshold: float = 0.8
    width: int = 5
    minima: int = 3
    tables: int = 32
    seed: int = 1

    def shingles(self, batch: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return texts.split(pc.utf8_lower(batch)).shingles(self.width, keep_short=True)

    def buckets(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return an LSH bucket per text and table: a hash of the ``minima`` lowest labelled shingles in text order."""
        labelled = label_occurrences(shingles, offsets)
        # Pack the position into the low 32 bits of each rank, so that the minimum also gives the argmin.
        high_bits = labelled << 32
        positions = np.arange(len(labelled), dtype=np.uint64)
        buckets = np.empty((len(offsets) - 1, self.tables), np.uint64)
        for table, multiplier in enumerate(
            arrays.odd_multipliers(self.tables, self.seed)
        ):
            ranks = high_bits * multiplier
            ranks |= positions
            min_positions = np.empty((self.minima, len(buckets)), np.intp)
            for argmins in min_positions:
                argmins[:] = np.minimum.reduceat(ranks, offsets[:-1]) & _POSITION_BITS
                ranks[argmins] |= ~_POSITION_BITS
            bucket = np.full(len(buckets), multiplier)
            for shingle_idx in np.sort(min_positions, axis=0):
                bucket = arrays.mix64(bucket + labelled[shingle_idx])
            buckets[:, table] = bucket
        return buckets

    def alike(self, left: np.ndarray, right: np.ndarray) -> bool:
        max_distance = math.floor(
            (1 - self.threshold) * max(len(left), len(right)) + 1e-9
        )
        return alignment.is_within_edit_distance(left, right, max_distance)


def label_occurrences(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash each shingle with its occurrence number within its text, so that repeated shingles stay distinct."""
    keys = (
        shingles
        + arrays.offsets_to_row_indices(offsets).view(np.uint64) * arrays.GOLDEN_GAMMA
    )
    sorted_keys = np.sort(keys)
    duplicate_idx, key_ids = arrays.KeySet(
        np.unique(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])
    ).find(keys)
    sort_order = np.argsort(key_ids, kind="stable")
    occurrence_numbers = np.zeros(len(shingles), np.uint64)
    occurrence_numbers[duplicate_idx[sort_order]] = arrays.positions_in_runs(
        key_ids[sort_order]
    )
    return arrays.mix64(shingles + occurrence_numbers * arrays.GOLDEN_GAMMA)
