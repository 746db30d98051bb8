"""Vectorized word tokenization and shingling on Arrow buffers, without creating a Python object per word."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from feedmill.llm import arrays, memory
from feedmill.session import ship_package

_CHUNK_BYTES = 1 << 19

# Byte classification tables. A word is a run of bytes of the same kind, and kind 0 marks delimiters.
_WHITE_SPACE = b" \t\n\v\f\r"
_NON_SPACE_KINDS = bytes(byte not in _WHITE_SPACE for byte in range(256))
_LETTER_KINDS = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
_LETTER_AND_SYMBOL_KINDS = bytes(map(sum, zip(_NON_SPACE_KINDS, _LETTER_KINDS)))

_NON_ASCII_SYMBOL = r"[^\x00-\x7f\p{L}\p{N}\p{M}]"
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


@dataclass(frozen=True)
class WordSpans:
    """Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` has the words ``offsets[t]:offsets[t + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def strings(self) -> pa.StringArray:
        bounds = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        ).astype(np.int32)
        words_and_gaps = pa.StringArray.from_buffers(
            len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(self.data)
        )
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes in 8-byte blocks."""
        blocks = np.ndarray(len(self.data) + 1, "<u8", self.data + bytes(8), strides=1)
        lengths = self.ends - self.starts
        hashes = _hash_octets(blocks[self.starts], lengths)
        long_words = np.flatnonzero(lengths > 8)
        n_extra_blocks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_extra_blocks)
        offsets = 8 * arrays.concat_ranges(1, n_extra_blocks)
        np.add.at(
            hashes,
            word_idx,
            _hash_octets(
                blocks[self.starts[word_idx] + offsets], lengths[word_idx] - offsets
            ),
        )
        return hashes

    def shingles(
        self, width: int, keep_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``width``-word shingles in text order, and each text's offset into them.

        A text shorter than ``width`` words yields no shingles, or one shingle of all its words if ``keep_short`` is set.
        """
        hashes, counts = self.hashes(), self.counts()
        n_shingles = np.maximum(counts - width + 1, int(keep_short))
        offsets = arrays.sizes_to_offsets(n_shingles)
        padded = np.append(hashes, np.zeros(width, np.uint64))
        rolling_sums = np.zeros(len(hashes) + 1, np.uint64)
        short_sums = np.zeros(len(counts), np.uint64)
        for step, multiplier in enumerate(arrays.odd_multipliers(width, seed=0)):
            rolling_sums += padded[step : step + len(rolling_sums)] * multiplier
            short_sums += (
                padded[self.offsets[:-1] + step] * multiplier * (step < counts)
            )
        sums = rolling_sums[arrays.concat_ranges(self.offsets[:-1], n_shingles)]
        if keep_short:
            sums[offsets[:-1][counts < width]] = short_sums[counts < width]
        return arrays.mix64(sums + arrays.GOLDEN_GAMMA), offsets


def split(texts: pa.Array) -> WordSpans:
    """Split texts into words on ASCII whitespace."""
    return _split_by_byte_kind(texts, _NON_SPACE_KINDS)


def terms(texts: pa.Array, symbols: bool = False) -> WordSpans:
    """Tokenize texts into lowercased alphanumeric runs, plus runs of ASCII punctuation if ``symbols`` is set."""
    normalized = pc.utf8_lower(
        pc.replace_substring_regex(texts, _NON_ASCII_SYMBOL, " ")
    )
    return _split_by_byte_kind(
        normalized, _LETTER_AND_SYMBOL_KINDS if symbols else _LETTER_KINDS
    )


def chunk_texts(texts: pa.Array, size: int = _CHUNK_BYTES) -> Iterator[slice]:
    """Slice a batch into chunks of about ``size`` bytes to bound memory use. Individual texts are never split."""
    return arrays.chunk_by_size(pc.binary_length(texts).to_numpy(), size)


def sanitize_text(text_col: Column | str) -> Column:
    """Replace invalid UTF-8 and convert nulls to empty strings, as the functions in this module require."""
    return coalesce(make_valid_utf8(text_col), lit(""))


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text_col: Column | str = "text",
    size: int = _CHUNK_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF to chunks of ``sanitize_text`` output. It must return one value per text."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        values = pa.concat_arrays(
            [func(texts[chunk]) for chunk in chunk_texts(texts, size)]
        )
        memory.release_unused()
        return values

    ship_package(SparkSession.active())
    return arrow_udf(apply_in_chunks, return_type)(sanitize_text(text_col))


def _split_by_byte_kind(texts: pa.Array, kind_table: bytes) -> WordSpans:
    texts = texts.cast(pa.large_binary())
    _, byte_offsets, data = texts.buffers()
    byte_offsets = np.frombuffer(
        byte_offsets, np.int64, len(texts) + 1, 8 * texts.offset
    )
    data = data[byte_offsets[0] : byte_offsets[-1]].to_pybytes()
    byte_offsets = byte_offsets - byte_offsets[0]

    kinds = np.frombuffer(data.translate(kind_table), np.uint8)
    is_boundary = np.ones(len(kinds) + 1, bool)
    is_boundary[1:-1] = kinds[1:] != kinds[:-1]
    is_boundary[byte_offsets] = True
    in_word = kinds != 0
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    return WordSpans(
        data,
        starts,
        np.flatnonzero(is_boundary[1:] & in_word) + 1,
        np.searchsorted(starts, byte_offsets),
    )


def _hash_octets(blocks: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
    masked = blocks & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    return arrays.mix64(masked + remaining_bytes.view(np.uint64) * arrays.GOLDEN_GAMMA)
