"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library."""

from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from feedmill.llm import arrays, texts

_REMEMBERED_WORDS = 1 << 20
_ENCODE_BATCH_BYTES = 1 << 17
_ID_LIST_TYPE = pa.list_(pa.uint32())
_SPACING_PROBE = " It's  one,\ttwo\r\n\n3 4 .\v.\f"


class Encoder:
    """Encodes texts without the tokenizer's own special tokens, and appends ``end_id`` to each.

    Set ``by_word`` for a tokenizer that discards whitespace and tokenizes words independently. Each distinct word is
    then encoded once and stored in a bounded LRU cache, which produces the same ids several times faster.
    """

    def __init__(self, tokenizer_file: str, end_id: int, by_word: bool = False):
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self._end_id, self._by_word = end_id, by_word
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _ID_LIST_TYPE)
        probe_ids, *per_word_ids = self._encode_each(
            pa.array([_SPACING_PROBE, *_SPACING_PROBE.split()])
        ).to_pylist()
        if by_word and probe_ids != sum(per_word_ids, []):
            raise ValueError(
                f"{tokenizer_file} encodes white space, so it cannot be applied word by word"
            )

    @property
    def id_type(self) -> str:
        """The smallest little-endian NumPy dtype that fits every token id."""
        return (
            "<u2"
            if max(self._end_id, *self._tokenizer.get_vocab().values()) < 1 << 16
            else "<u4"
        )

    def encode(self, batch: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the token count of each text."""
        if self._by_word:
            words = texts.split(batch)
            dict_array = words.strings().dictionary_encode()
            id_lists = self._encode_distinct(dict_array.dictionary).take(
                dict_array.indices
            )
            text_offsets = words.offsets
        else:
            id_lists = self._encode_each(batch)
            text_offsets = np.arange(len(batch) + 1)
        offsets = id_lists.offsets.to_numpy()[text_offsets]
        return (
            np.insert(id_lists.flatten().to_numpy(), offsets[1:], self._end_id),
            np.diff(offsets).astype(np.int64) + 1,
        )

    def __getstate__(self) -> dict:
        return {
            name: value for name, value in vars(self).items() if name != "_tokenizer"
        }

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode_each(self, batch: pa.Array) -> pa.ListArray:
        id_lists = []
        for chunk in texts.chunk_texts(batch, _ENCODE_BATCH_BYTES):
            encodings = self._tokenizer.encode_batch_fast(
                batch[chunk].to_pylist(), add_special_tokens=False
            )
            id_lists.append(
                pa.array([encoding.ids for encoding in encodings], _ID_LIST_TYPE)
            )
        return pa.concat_arrays(id_lists)

    def _encode_distinct(self, words: pa.Array) -> pa.ListArray:
        """Encode distinct words, moving them to the front of the cache and evicting the least recently used entries."""
        batch_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        ids = pa.concat_arrays(
            [self._ids, self._encode_each(words.take(cache_misses))]
        ).take(cache_indices)

        retained_indices = np.flatnonzero(batch_indices < 0)[
            : max(_REMEMBERED_WORDS - len(words), 0)
        ]
        self._words, self._ids = (
            pa.concat_arrays([words, self._words.take(retained_indices)]),
            pa.concat_arrays([ids, self._ids.take(retained_indices)]),
        )
        return ids
