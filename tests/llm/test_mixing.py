"""Tests budget fitting against brute force, and mixing targets against hand-computed values."""

from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedmill.llm import mixing, queries
from tests.builders import create_df, collect_sorted
from tests.llm.corpus import create_documents_df, generate_text

SOURCED_DOCS_SCHEMA = "doc_id bigint, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.dictionaries(st.integers(0, 40), st.integers(1, 5), min_size=1, max_size=4),
    st.floats(0, 1),
)
def test_fit_budget_selects_nearest_reachable_total(histogram, budget_fraction):
    lengths, counts = np.array(sorted(histogram.items())).T
    budget = int(budget_fraction * (lengths @ counts))
    reachable_totals = {
        int(lengths @ candidate)
        for candidate in product(*(range(count + 1) for count in counts))
    }
    selected_counts = mixing.fit_budget(lengths, counts, budget)
    assert (0 <= selected_counts).all() and (selected_counts <= counts).all()
    assert lengths @ selected_counts == min(
        reachable_totals, key=lambda total: (abs(total - budget), total)
    )


def test_large_budget_is_met_exactly_and_proportionally():
    lengths = np.arange(1, 20_001)
    counts = np.full(20_000, 10**5)
    budget = int(lengths @ counts) // 3 + 1
    selected_counts = mixing.fit_budget(lengths, counts, budget)
    assert lengths @ selected_counts == budget and np.median(
        selected_counts / counts
    ) == pytest.approx(1 / 3, rel=1e-3)


@pytest.fixture(scope="module")
def docs(spark):
    """Create a 4,000-word corpus: 1,275 words each from sources a, b and null, 25 from 'tiny', 150 from 'unweighted'."""
    rows = [
        (size, generate_text(size, size), source)
        for source in ("a", "b", None)
        for size in range(1, 51)
    ]
    rows += [(60, generate_text(10, 0), "tiny")] * 2 + [
        (None, generate_text(5, 0), "tiny"),
        (61, generate_text(150, 0), "unweighted"),
    ]
    return create_documents_df(
        spark, [*rows, (62, None, "a"), (63, " ", "blank")], SOURCED_DOCS_SCHEMA
    )


@pytest.fixture(scope="module")
def weights(spark):
    return create_df(
        spark,
        [
            ("a", 2.0),
            ("a", 1.0),
            ("b", 1.0),
            (None, 1.0),
            ("tiny", 5.0),
            ("blank", 9.0),
        ],
        WEIGHTS_SCHEMA,
    )


def test_redistributes_excess_from_capped_sources_and_meets_targets(docs, weights):
    plan_rows = (
        mixing.plan_mix(docs, weights)
        .select("row.source", "size", "source_size", "target", "copies")
        .collect()
    )
    words_by_source = Counter()
    for row in plan_rows:
        words_by_source[row.source] += row.size * row.copies
    expected = {"a": 2355, "b": 785, None: 785, "tiny": 75, "blank": 0, "unweighted": 0}
    assert len(plan_rows) == docs.count()
    assert {row.source: row.target for row in plan_rows} == pytest.approx(
        expected
    ) and words_by_source == expected
    assert {row.copies for row in plan_rows if row.source == "a"} == {1, 2}


def test_mix_samples_whole_rows_deterministically_by_seed(docs, weights):
    mixed_df = mixing.mix(docs, weights)
    sampled_rows = collect_sorted(mixed_df)
    assert mixed_df.dtypes == docs.dtypes and set(sampled_rows) <= set(
        collect_sorted(docs)
    )
    assert Counter(row[0] for row in sampled_rows if row[2] == "tiny") == {
        60: 6,
        None: 3,
    }
    assert (
        collect_sorted(mixing.mix(docs.repartition(5), weights))
        == sampled_rows
        != collect_sorted(mixing.mix(docs, weights, seed=1))
    )


def test_handles_skewed_lengths_and_very_long_document(spark):
    rows = [(doc_id, "two words", "hot") for doc_id in range(3000)] + [
        (-1, generate_text(200_000, 0), "long")
    ]
    weights_df = create_df(spark, [("hot", 1.0), ("long", 99.0)], WEIGHTS_SCHEMA)
    plan_df = mixing.plan_mix(
        create_documents_df(spark, rows, SOURCED_DOCS_SCHEMA), weights_df
    )
    assert collect_sorted(plan_df.groupBy("row.source").sum("copies")) == [
        ("hot", 1030),
        ("long", 1),
    ]


def test_weights_cycle_over_sources_in_code_point_order(spark):
    sources_df = create_df(
        spark, [(name,) for name in ("b", None, "é", "B", "a", "a")], "source string"
    )
    assert dict(queries.assign_source_weights(sources_df).collect()) == {
        "B": 5,
        "a": 2,
        "b": 1,
        "é": 5,
        None: 2,
    }


def test_empty_table(spark, weights):
    assert (
        mixing.mix(
            create_documents_df(spark, [], SOURCED_DOCS_SCHEMA), weights
        ).collect()
        == []
    )
