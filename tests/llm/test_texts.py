"""Tests for word splitting and hashing against plain Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from feedmill.llm import arrays, texts
from tests.llm.corpus import split

BATCH_STRATEGY = st.lists(
    st.text("ab \t\n\v\x00\x1c\xa0é😀", max_size=40), min_size=1, max_size=6
)
HYPOTHESIS_SETTINGS = settings(deadline=None, database=None)


def split_by_offsets(values: list, offsets: np.ndarray) -> list[list]:
    return [values[start:stop] for start, stop in zip(offsets, offsets[1:])]


@HYPOTHESIS_SETTINGS
@given(BATCH_STRATEGY)
def test_splits_words_on_ascii_whitespace(batch):
    tokenized = texts.split(pa.array(["cut off", *batch])[1:])
    assert split_by_offsets(tokenized.strings().to_pylist(), tokenized.offsets) == [
        split(text) for text in batch
    ]


@HYPOTHESIS_SETTINGS
@given(BATCH_STRATEGY, st.integers(1, 4), st.booleans())
def test_shingle_hashes_match_iff_words_match(batch, width, keep_short):
    hashes, offsets = texts.split(pa.array(batch)).shingles(width, keep_short)
    expected = [
        [
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, keep_short))
        ]
        for words in map(split, batch)
    ]
    assert np.diff(offsets).tolist() == [len(shingles) for shingles in expected]
    shingles = sum(expected, [])
    assert len(set(zip(shingles, hashes))) == len(set(shingles)) == len(set(hashes))


def test_long_word_hash_depends_on_every_byte():
    variants = [
        "x" * 100,
        "x" * 101,
        *("x" * position + "y" + "x" * (99 - position) for position in range(100)),
    ]
    assert len(set(texts.split(pa.array(variants)).hashes())) == len(variants)


def test_terms_ignore_case_and_punctuation():
    batch = pa.array(["“Élan”—VITAL, 42!!", ""])
    assert texts.terms(batch).strings().to_pylist() == ["élan", "vital", "42"]
    assert texts.terms(batch, symbols=True).strings().to_pylist() == [
        "élan",
        "vital",
        ",",
        "42",
        "!!",
    ]


def test_chunks_cover_each_text_exactly_once():
    batch = pa.array(["a" * size for size in (0, 3, 50, 1, 0, 9, 9, 0)])
    chunks = [
        batch[chunk_slice].to_pylist() for chunk_slice in texts.chunk_texts(batch, 10)
    ]
    assert len(chunks) > 2 and all(chunks) and sum(chunks, []) == batch.to_pylist()


def test_key_set_finds_exactly_its_keys():
    values = arrays.mix64(np.arange(5000, dtype=np.uint64))
    keys = np.sort(values[::7])
    value_indices, key_indices = arrays.KeySet(keys).find(values)
    assert (
        value_indices.tolist() == list(range(0, 5000, 7))
        and (keys[key_indices] == values[value_indices]).all()
    )
    assert not len(arrays.KeySet(keys[:0]).find(values)[0])


def test_text_udf_handles_nulls_and_invalid_utf8(spark):
    # The invalid UTF-8 is synthetic test data.
    texts_df = spark.sql("SELECT explode(array(NULL, string(x'61ff2062'))) AS text")
    counts_df = texts_df.select(
        texts.apply_text_udf(
            lambda batch: pa.array(texts.terms(batch).counts()), "bigint"
        )
    )
    assert counts_df.collect() == [(0,), (2,)]
