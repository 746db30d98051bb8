"""Round-trip tests: token IDs read from the shards must exactly match the tokenizer output."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feedmill.llm import encoding, token_shards
from feedmill.llm.encoding import Encoder
from feedmill.llm.perfect_hash import PerfectHash
from feedmill.llm.token_shards import TokenShards
from feedmill.session import overridden
from tests.builders import collect_sorted
from tests.llm.corpus import create_documents_df, generate_text

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
FRAGMENTS = [
    *" \t\n\v\f\r\x1c\x85\xa0\u2028'\"sΣİé\u0301😀1.",
    "'ll",
    "The",
    "<|endoftext|>",
    "<|",
    "\x00",
]
ROWS = [
    (-(2**63), "lowest"),
    *((7 * i, generate_text(i % 30, i)) for i in range(1, 300)),
    (5000, None),
    (5001, 'the "quote" mark" has the end id'),
    (5002, "twice"),
    (5002, "twice"),
    (5003, generate_text(200_000, 1)),
    (None, "no id"),
]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(tokenizer_file(WORD_TOKENIZER))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.fixture(scope="module")
def encoder() -> Encoder:
    return Encoder(tokenizer_file(WORD_TOKENIZER), 1, by_word=True)


@pytest.fixture(scope="module")
def shards(spark, tmp_path_factory, encoder) -> TokenShards:
    output_dir = str(tmp_path_factory.mktemp("tokens") / "with space")
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        token_shards.write(
            create_documents_df(spark, ROWS[::-1]),
            output_dir,
            encoder,
            keys_per_part=40,
        )
    return TokenShards.open(spark, output_dir)


@pytest.mark.parametrize("count", [0, 1, 33, 50_000])
def test_hash_is_minimal_and_perfect(count):
    keys = pa.array([None, 0, *range(-1, -3 * count, -3)][:count], pa.int64())
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert perfect_hash.words.nbytes <= 100 + 0.7 * count


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_word_by_word_encoding_matches_whole_text_encoding(encoder, plain_ids, batch):
    ids, counts = encoder.encode(pa.array(batch))
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == [
        plain_ids(text) for text in batch
    ]


def test_words_are_reencoded_after_cache_eviction(encoder, plain_ids, monkeypatch):
    monkeypatch.setattr(encoding, "_REMEMBERED_WORDS", 30)
    for text in (generate_text(25, seed, 60) for seed in range(8)):
        assert encoder.encode(pa.array([text]))[0].tolist() == plain_ids(text)


def test_whitespace_preserving_tokenizer_requires_whole_text_encoding():
    with pytest.raises(ValueError, match="word by word"):
        Encoder(tokenizer_file(BYTE_TOKENIZER), 70_000, by_word=True)
    uint32_encoder = Encoder(tokenizer_file(BYTE_TOKENIZER), 70_000)
    *ids, eos_id = uint32_encoder.encode(pa.array(["Two  spaces"]))[0].tolist()
    assert (
        Tokenizer.from_file(tokenizer_file(BYTE_TOKENIZER)).decode(ids) == "Two  spaces"
    )
    assert (eos_id, uint32_encoder.id_type) == (70_000, "<u4")


def test_shards_contain_only_token_ids_in_document_order(shards, plain_ids):
    files = sorted(Path(shards.folder, "shards").iterdir())
    assert len(files) > 1
    stream = np.concatenate([np.fromfile(file, "<u2") for file in files])
    assert stream.tolist() == [token for _, text in ROWS for token in plain_ids(text)]


def test_fetch_returns_all_indexed_documents_and_ignores_unknown_ids(
    spark, shards, plain_ids
):
    keys_df = (
        create_documents_df(spark, ROWS)
        .select("doc_id")
        .union(spark.range(10_000, 30_000))
    )
    expected, start = [], 0
    for doc_id, text in ROWS:
        ids = np.array(plain_ids(text), "<u4")
        expected.append((start, doc_id, len(ids), ids.tobytes()))
        start += len(ids)
    assert (
        collect_sorted(shards.fetch(keys_df), "start", "doc_id", "n_tokens", "ids")
        == expected
    )


def test_point_lookup_uses_few_small_reads(shards, plain_ids, monkeypatch):
    original_getitem = token_shards._FileBackedArray.__getitem__
    read_sizes = []

    def spy_getitem(array, positions):
        read_sizes.append(len(positions))
        return original_getitem(array, positions)

    monkeypatch.setattr(token_shards._FileBackedArray, "__getitem__", spy_getitem)
    assert [ids.tolist() for ids in shards.get(5002)] == [plain_ids("twice")] * 2
    assert sum(read_sizes) < 12
    assert [ids.tolist() for ids in shards.get(None)] == [
        plain_ids("no id")
    ] and shards.get(8) == []


def test_failed_or_cancelled_attempt_preserves_committed_shard(
    tmp_path, encoder, plain_ids
):
    batch = pa.record_batch({"doc_id": [1], "text": ["some words"]})

    def attempt_write(batches):
        return token_shards._write_shard(
            iter(batches), tmp_path.as_uri(), 0, encoder, "<u2"
        )

    def yield_batches_then_fail():
        yield from [batch, batch]
        raise ConnectionError

    list(attempt_write([batch]))
    with pytest.raises(ConnectionError):
        list(attempt_write(yield_batches_then_fail()))
    next(cancelled_attempt := attempt_write([batch, batch]))
    cancelled_attempt.close()
    assert [
        np.fromfile(file, "<u2").tolist() for file in (tmp_path / "shards").iterdir()
    ] == [plain_ids("some words")]


def test_write_fails_if_output_exists(spark, shards, encoder):
    with pytest.raises(FileExistsError):
        token_shards.write(create_documents_df(spark, ROWS[:1]), shards.folder, encoder)


def test_empty_table(spark, tmp_path, encoder):
    empty_shards = token_shards.write(
        create_documents_df(spark, []), str(tmp_path), encoder
    )
    assert (
        empty_shards.get(1) == []
        and empty_shards.fetch(create_documents_df(spark, ROWS[:3])).collect() == []
    )
