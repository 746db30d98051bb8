"""Tests for the built-in queries on the sample tables against plain Python reference implementations."""

import os
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from feedmill.llm import queries, toxicity
from tests.builders import collect_sorted
from tests.llm.corpus import split
from tests.llm.test_decontamination import brute_force_contamination as exact_leaks


@pytest.fixture(scope="module")
def tables_dir(sample_tables) -> str:
    return str(sample_tables / "sf0.01")


def read(tables_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return sorted(
        zip(
            *pq.read_table(f"{tables_dir}/{table_name}.parquet")
            .select(columns)
            .to_pydict()
            .values()
        )
    )


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, tables_dir
):
    scores = queries.language_model_scores(spark, tables_dir).collect()
    held_out = [row for row in scores if zlib.crc32(str(row.doc_id).encode()) % 7 == 2]
    assert held_out == [row for row in scores if row.held_out]
    assert {row.train_tokens for row in scores} == {
        sum(row.n_tokens for row in scores if not row.held_out)
    }
    assert np.mean([row.score > row.base_score for row in held_out]) > 0.9


def test_shard_checksums_match_tokenizer_output(spark, small_dir):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    expected, start = [], 0
    for doc_id, text in read(small_dir, "documents", "doc_id", "text"):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert collect_sorted(queries.token_shard_checksums(spark, small_dir)) == expected


def test_source_mix_allocates_full_word_budget(spark, tables_dir):
    mix = queries.source_mix(spark, tables_dir).collect()
    sampled_by_source = Counter()
    word_counts = {
        doc_id: len(split(text))
        for doc_id, text in read(tables_dir, "documents", "doc_id", "text")
    }
    for row in mix:
        sampled_by_source[row.source] += row.taken
    targets = {row.source: row.target for row in mix}
    assert {row.doc_id: row.size for row in mix} == word_counts and all(
        row.taken <= 3 * row.size for row in mix
    )
    assert sum(targets.values()) == pytest.approx(sum(word_counts.values()))
    assert dict(sampled_by_source) == pytest.approx(targets, rel=0.005)


def test_toxicity_on_held_out_labels(spark, sample_tables):
    docs_df, labels_df = (
        queries.table(spark, str(sample_tables / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    scores_df = queries.fit_toxicity_chain(
        docs_df, labels_df.filter("doc_id % 4 != 0")
    ).score(docs_df)
    ground_truth, probabilities = np.array(
        collect_sorted(
            scores_df.join(labels_df.filter("doc_id % 4 = 0"), "doc_id"),
            "toxic",
            "p_toxic",
        )
    ).T
    rejected = probabilities >= toxicity.THRESHOLD
    assert (rejected == ground_truth).mean() > 0.96 and rejected[
        ground_truth == 0
    ].mean() < 0.01


def test_benchmark_leaks_match_exact_containment(spark, tables_dir):
    docs = read(tables_dir, "documents", "doc_id", "text")
    items = read(tables_dir, "benchmark", "item_id", "text")
    assert collect_sorted(queries.benchmark_leaks(spark, tables_dir)) == exact_leaks(
        docs, items
    )


def test_nearest_embeddings_recall(spark, sample_tables):
    tables_dir = str(sample_tables / "sf0.1")
    ids, points = map(
        np.array, zip(*read(tables_dir, "embeddings", "vec_id", "embedding"))
    )
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    ground_truth = {
        (ids[query], ids[neighbour])
        for query in np.flatnonzero(ids % 50 == 0)
        for neighbour in np.argsort(-points @ points[query])[1:6]
    }
    results = collect_sorted(
        queries.nearest_embeddings(spark, tables_dir), "query_id", "vec_id"
    )
    assert len(results) == len(ground_truth) and len(
        ground_truth.intersection(results)
    ) >= 0.9 * len(ground_truth)
