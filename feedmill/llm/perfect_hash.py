"""Minimal perfect hash of document ids, based on Limasset et al., "Fast and scalable minimal perfect hashing" (2017).

Each level is a bit array with two bits per remaining key. A key that does not collide sets its bit, and colliding keys
fall through to the next level. A key's slot is the rank of its bit (the number of set bits before it), so n keys map
to exactly the slots 0 to n - 1, with 1.65 probes on average. The keys themselves are not stored.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from feedmill.llm import arrays

# One 64-bit word of a level, with the number of set bits in all preceding words.
WORD_DTYPE = np.dtype([("bits", "<u8"), ("rank", "<u4")])


def hash_keys(keys: pa.Array, seed: int) -> np.ndarray:
    """Return a seeded 64-bit hash of each 64-bit key. Null is a valid key."""
    values = keys.fill_null(0).to_numpy().view(np.uint64)
    salted = arrays.mix64(values + arrays.odd_multipliers(1, seed))
    return arrays.mix64(salted + keys.is_null().to_numpy(zero_copy_only=False))


def fingerprints(keys: pa.Array) -> np.ndarray:
    """Return 32-bit fingerprints, independent of the level hashes. Storing one per slot detects unknown keys."""
    return hash_keys(keys, seed=0).astype(np.uint32)


@dataclass(frozen=True)
class PerfectHash:
    """A minimal perfect hash. ``words`` holds the concatenated levels and is only indexed, so it can be file-backed."""

    level_sizes: Sequence[int]
    words: np.ndarray

    @classmethod
    def build(cls, keys: pa.Array) -> "PerfectHash":
        keys, levels = keys.unique(), []
        while len(keys):
            n_words = -(-len(keys) // 32)
            bit_idx = _bit_positions(keys, len(levels), n_words)
            has_single_key = np.bincount(bit_idx, minlength=64 * n_words) == 1
            levels.append(np.packbits(has_single_key, bitorder="little").view("<u8"))
            keys = keys.filter(~has_single_key[bit_idx])
        words = np.zeros(sum(map(len, levels)), WORD_DTYPE)
        words["bits"] = np.concatenate([words["bits"][:0], *levels])
        words["rank"] = arrays.sizes_to_offsets(np.bitwise_count(words["bits"]))[:-1]
        return cls([len(level) for level in levels], words)

    def slots(self, keys: pa.Array) -> np.ndarray:
        """Look up the slot of each key. An unknown key returns either -1 or another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, (n_words, word_offset) in enumerate(
            zip(self.level_sizes, arrays.sizes_to_offsets(self.level_sizes))
        ):
            if not len(pending):
                break
            bit_idx = _bit_positions(keys.take(pending), level, n_words)
            words = self.words[word_offset + bit_idx // 64]
            masks = np.uint64(1) << (bit_idx % 64).astype(np.uint64)
            found = (words["bits"] & masks) != 0
            slots[pending[found]] = (
                words["rank"] + np.bitwise_count(words["bits"] & (masks - 1))
            )[found]
            pending = pending[~found]
        return slots


def _bit_positions(keys: pa.Array, level: int, n_words: int) -> np.ndarray:
    return (hash_keys(keys, seed=level + 1) % np.uint64(64 * n_words)).astype(np.int64)
