"""NumPy helpers for hashing, and for ragged arrays stored as flat values with row offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with the bijective SplitMix64 finalizer."""
    mixed = values ^ (values >> 30)
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def odd_multipliers(count: int, seed: int) -> np.ndarray:
    """Generate seeded odd multipliers, each of which defines a pseudorandom permutation of hash values."""
    return mix64(
        (np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed * count))
        * GOLDEN_GAMMA
    ) | np.uint64(1)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each row."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def chunk_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split rows into consecutive slices whose total size, excluding the last row, is at most ``target_size``."""
    bounds = [
        0,
        *(
            np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // target_size)) + 1
        ).tolist(),
        len(sizes),
    ]
    return map(slice, bounds, bounds[1:])


def positions_in_runs(values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run of consecutive equal values."""
    indices = np.arange(len(values))
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return indices - np.maximum.accumulate(indices * is_run_start)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


class KeySet:
    """Sorted distinct hashes, with a prefilter on their low bits that rejects most misses before the binary search."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self._mask = (1 << min(len(keys).bit_length() + 6, 24)) - 1
        self._occupied = np.zeros(self._mask + 1, bool)
        self._occupied[keys & self._mask] = True

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the values that are in the set, and their corresponding indices in ``keys``."""
        candidates = np.flatnonzero(
            self._occupied.take((values & self._mask).astype(np.intp))
        )
        key_indices = np.searchsorted(self.keys, values[candidates]).clip(
            max=len(self.keys) - 1
        )
        is_match = self.keys[key_indices] == values[candidates]
        return candidates[is_match], key_indices[is_match]
