"""Tests for Order MinHash sketches, alignment and duplicate clustering against brute-force references."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedmill.llm import alignment, near_duplicates
from feedmill.llm.order_minhash import OrderMinHash
from tests.builders import collect_sorted
from tests.llm.corpus import (
    create_documents_df,
    edit_distance,
    generate_text,
    split,
    words,
)

SEQUENCE_STRATEGY = st.lists(st.integers(0, 3), max_size=25)


def bucket_collision_rate(first: str, second: str) -> float:
    minhash = OrderMinHash(tables=300)
    buckets = minhash.buckets(*minhash.shingles(pa.array([first, second])))
    return (buckets[0] == buckets[1]).mean()


def apply_random_edits(original: list[str], num_edits: int, seed: int) -> list[str]:
    rng, edited = random.Random(seed), list(original)
    for i in range(num_edits):
        position = rng.randrange(len(edited))
        edited[position : position + rng.randrange(2)] = [f"edit{seed}x{i}"][
            : rng.randrange(4)
        ]
    return edited


def brute_force_classes(rows: list[tuple[int, str]]) -> list[tuple[int, int]]:
    def get_shingles(text: str) -> list[str]:
        tokens = split(text.lower())
        return [
            " ".join(tokens[start : start + 5])
            for start in range(max(len(tokens) - 4, 1))
        ]

    classes = {doc_id: doc_id for doc_id, _ in rows}
    for (first_id, first), (second_id, second) in combinations(
        [(doc_id, get_shingles(text)) for doc_id, text in rows], 2
    ):
        if classes[first_id] != classes[second_id] and 5 * edit_distance(
            first, second
        ) <= max(len(first), len(second)):
            low, high = sorted((classes[first_id], classes[second_id]))
            classes = {
                doc_id: low if class_id == high else class_id
                for doc_id, class_id in classes.items()
            }
    return sorted(classes.items())


@settings(deadline=None, database=None, max_examples=400)
@given(SEQUENCE_STRATEGY, SEQUENCE_STRATEGY, st.integers(0, 20))
def test_banded_edit_distance_is_exact_within_limit(first, second, limit):
    distance = edit_distance(first, second)
    pair = (np.array(first, int), np.array(second, int))
    assert alignment.banded_edit_distance(*pair, limit) == min(distance, limit + 1)
    assert alignment.is_within_edit_distance(*pair, limit) == (distance <= limit)


def test_sketches_are_sensitive_to_order_and_repetition():
    parts = [generate_text(200, seed) for seed in range(6)]
    assert bucket_collision_rate(" ".join(parts), "\n ".join(parts).upper()) == 1
    assert (
        bucket_collision_rate(
            " ".join(parts), " ".join(apply_random_edits(split(" ".join(parts)), 3, 0))
        )
        > 0.85
    )
    assert bucket_collision_rate(" ".join(parts), " ".join(reversed(parts))) < 0.1
    assert bucket_collision_rate(parts[0], " ".join([parts[0]] * 5)) < 0.05


def test_classes_match_brute_force_on_borderline_clusters_and_boilerplate(spark):
    boilerplate = generate_text(45, 99)
    revisions = [words(60, 50)]
    for step in range(7):
        revisions.append(apply_random_edits(revisions[-1], 2, 200 + step))
    texts = [
        " ".join(
            apply_random_edits(
                words(64, cluster), 1 + variant % 4, 20 * cluster + variant
            )
        )
        for cluster in range(3)
        for variant in range(14)
    ]
    texts += [
        f"{boilerplate} {generate_text(5 + 2 * seed, 300 + seed)}" for seed in range(16)
    ]
    texts += [" ".join(revision) for revision in revisions]
    texts += [
        f"{generate_text(30, 70)} {generate_text(30, 71)}",
        f"{generate_text(30, 71)} {generate_text(30, 70)}",
    ]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts))

    expected = brute_force_classes(rows)
    assert 15 < len({class_id for _, class_id in expected}) < len(rows) - 15
    assert (
        collect_sorted(
            near_duplicates.assign_duplicate_classes(create_documents_df(spark, rows))
        )
        == expected
    )


def test_large_cluster_needs_about_one_alignment_per_document(spark, monkeypatch):
    original_verified = near_duplicates._DuplicateSearch._verified
    pair_counts = []

    def spy_verified(search, pairs):
        pair_counts.append(pairs.count())
        return original_verified(search, pairs)

    monkeypatch.setattr(near_duplicates._DuplicateSearch, "_verified", spy_verified)
    original = words(100, 1)
    rows = [
        (doc_id, " ".join(apply_random_edits(original, 3, doc_id)))
        for doc_id in range(600)
    ] + [(600, " ".join(original))]
    assert {
        class_id
        for _, class_id in near_duplicates.assign_duplicate_classes(
            create_documents_df(spark, rows)
        ).collect()
    } == {0}
    assert sum(pair_counts) <= 1.2 * len(rows)


def test_outliers_are_not_aligned_with_every_cluster_member(spark, monkeypatch):
    original_verified = near_duplicates._DuplicateSearch._verified
    pair_counts = []

    def spy_verified(search, pairs):
        pair_counts.append(pairs.count())
        return original_verified(search, pairs)

    def replace_words(original: list[str], positions, prefix: str) -> list[str]:
        return [
            f"{prefix}x{position}" if position in positions else word
            for position, word in enumerate(original)
        ]

    monkeypatch.setattr(near_duplicates._DuplicateSearch, "_verified", spy_verified)
    original = words(104, 1)
    common_variant = replace_words(original, [10], "popular")
    cluster = [
        replace_words(common_variant if i % 3 else original, [103], f"copy{i}")
        for i in range(1500)
    ]
    outliers = [
        replace_words(original, [40 + i, 65, 90, 101], f"far{i}") for i in range(20)
    ]
    rows = list(enumerate(map(" ".join, [original, *cluster, *outliers])))
    assert {
        class_id
        for _, class_id in near_duplicates.assign_duplicate_classes(
            create_documents_df(spark, rows)
        ).collect()
    } == {0}
    assert sum(pair_counts) <= 2 * len(rows)


@pytest.fixture(scope="module")
def odd_docs(spark):
    long_doc = words(150_000, 2)
    rows = [
        (9, None),
        (3, ""),
        (4, " \n"),
        (5, "a b"),
        (5, "a b"),
        (6, "A  B"),
        (5, "a c"),
        (None, "a c"),
        (None, "z"),
    ]
    return create_documents_df(
        spark,
        [
            *rows,
            (8, " ".join(long_doc)),
            (7, " ".join(apply_random_edits(long_doc, 40, 0))),
        ],
    )


def test_assigns_classes_to_edge_case_rows(odd_docs):
    expected = [
        (9, 3),
        (3, 3),
        (4, 3),
        (5, 5),
        (5, 5),
        (6, 5),
        (5, 5),
        (None, 5),
        (None, None),
        (8, 7),
        (7, 7),
    ]
    assert Counter(
        collect_sorted(near_duplicates.assign_duplicate_classes(odd_docs))
    ) == Counter(expected)


def test_deduplicate_keeps_one_complete_row_per_class(odd_docs):
    deduplicated_df = near_duplicates.deduplicate(odd_docs)
    assert deduplicated_df.dtypes == odd_docs.dtypes
    assert collect_sorted(deduplicated_df, "doc_id", "identity") == [
        (doc_id, "identity") for doc_id in (None, 3, 5, 5, 7)
    ]


def test_empty_table(spark):
    assert (
        near_duplicates.assign_duplicate_classes(
            create_documents_df(spark, [])
        ).collect()
        == []
    )
