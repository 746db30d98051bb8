"""Tests for the toxicity classifier chain on held-out documents. The offensive words are synthetic."""

import random
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from feedmill.llm import toxicity
from tests.builders import create_df, collect_sorted
from tests.llm.corpus import create_documents_df, generate_text, words

CATEGORIES = ["insult", "threat", "severe"]
LABELS_SCHEMA = "doc_id bigint, insult int, threat int, severe int"


def example(seed: int) -> tuple[str, tuple[int, int, int]]:
    """Generate a text and its labels. Severe means both insult and threat, which is not linear in word features."""
    rng = random.Random(seed)
    tokens = words(60, seed, 800)
    insult = rng.random() < 0.35
    threat = rng.random() < 0.35
    tokens += [
        f"Grobl{variant}!" for variant in rng.sample(range(6), rng.randint(1, 5))
    ] * insult
    tokens += [
        f"zarnk{variant}" for variant in rng.sample(range(6), rng.randint(1, 5))
    ] * threat
    rng.shuffle(tokens)
    return " ".join(tokens), (int(insult), int(threat), int(insult and threat))


@pytest.fixture(scope="module")
def chain(spark) -> toxicity.ClassifierChain:
    docs = [(doc_id, example(doc_id)[0]) for doc_id in range(900)] + [
        (900, None),
        (0, example(0)[0]),
        (None, "a"),
    ]
    labels = [(doc_id, *example(doc_id)[1]) for doc_id in range(900)]
    labels += [
        labels[1],
        (2, None, None, None),
        (900, 0, None, 0),
        (None, 1, 1, 1),
        (5000, 1, 1, 1),
    ]
    return toxicity.fit(
        create_documents_df(spark, docs),
        create_df(spark, labels, LABELS_SCHEMA),
        CATEGORIES,
    )


def test_held_out_accuracy_in_every_category(spark, chain):
    doc_ids = range(1000, 1300)
    scores = np.array(
        collect_sorted(
            chain.score(
                create_documents_df(
                    spark, [(doc_id, example(doc_id)[0]) for doc_id in doc_ids]
                )
            )
        )
    )
    assert (
        ((scores[:, 1:] >= 0.5) == [example(doc_id)[1] for doc_id in doc_ids]).mean(0)
        > 0.98
    ).all()


def test_later_models_use_earlier_probabilities_as_features(chain):
    assert [len(link.context_weights) for link in chain.links] == [2, 3, 4]
    assert (chain.links[2].context_weights[2:] > 3).all()


def test_out_of_fold_predictions_have_no_label_leakage():
    # Each pair of examples shares a fold, a term and a random label, so the label can be memorized but not predicted.
    pair_ids = np.arange(240) % 120
    targets = np.random.default_rng(0).integers(0, 2, 120).astype(float)[pair_ids]
    examples = toxicity.TrainingExamples(pa.array(pair_ids[:, None].tolist()))
    context = np.ones((240, 1))
    in_sample_scores = examples.fit(context, targets).predict(
        examples.hashes, examples.offsets, context
    )
    out_of_fold_scores = toxicity.predict_out_of_fold(examples, context, targets, 3)
    assert (
        in_sample_scores[targets == 1].min()
        > 0.5
        > in_sample_scores[targets == 0].max()
    )
    assert (
        out_of_fold_scores[targets == 1].mean()
        < out_of_fold_scores[targets == 0].mean() + 0.01
    )


def test_learns_every_word_in_large_offensive_vocabulary(spark):
    insults = [f"grobl{variant}" for variant in range(600)]
    cases = [(word, 1) for word in insults * 6] + [("hello", 0), ("thanks", 0)] * 4000
    docs_df = create_documents_df(
        spark,
        [
            (doc_id, f"{generate_text(12, doc_id, 800)} {word}")
            for doc_id, (word, _) in enumerate(cases)
        ],
    )
    labels_df = create_df(
        spark,
        [(doc_id, label) for doc_id, (_, label) in enumerate(cases)],
        "doc_id bigint, insult int",
    )
    held_out = [
        (doc_id, f"{generate_text(12, 20_000 + doc_id, 800)} {word}")
        for doc_id, word in enumerate(insults + ["hello"])
    ]
    clean_df = toxicity.fit(docs_df, labels_df, ["insult"]).keep_clean(
        create_documents_df(spark, held_out), "insult"
    )
    assert collect_sorted(clean_df, "doc_id") == [(len(insults),)]


def test_filter_scores_full_text_and_preserves_clean_rows(spark, chain):
    long_text = generate_text(200_000, 1, 800)
    rows = [
        (1, None),
        (2, ""),
        (3, "w1"),
        (3, "w1"),
        (4, long_text),
        (5, f"{long_text} grobl1! GROBL2! grobl3!"),
        (None, "w2"),
    ]
    docs_df = create_documents_df(spark, rows)
    clean_df = chain.keep_clean(docs_df, "insult")
    assert clean_df.dtypes == docs_df.dtypes
    assert collect_sorted(clean_df, "doc_id") == [(None,), (1,), (2,), (3,), (3,), (4,)]


@pytest.mark.parametrize(
    "bound",
    [{"max_examples": 7, "max_terms": 10**6}, {"max_examples": 99, "max_terms": 22}],
)
def test_training_sample_respects_size_limits(spark, bound):
    docs_df = create_documents_df(
        spark, [(doc_id, f"a b c{doc_id}") for doc_id in range(50)]
    )
    assert (
        len(
            toxicity._collect_training_sample(
                docs_df,
                docs_df.selectExpr("doc_id", "0 AS insult"),
                ["insult"],
                **bound,
            )
        )
        == 7
    )


def test_untrained_model_rejects_no_documents(spark):
    untrained_model = toxicity.fit(
        create_documents_df(spark, []), create_df(spark, [], LABELS_SCHEMA), CATEGORIES
    )
    assert untrained_model.score(create_documents_df(spark, [])).collect() == []
    assert (
        untrained_model.keep_clean(
            create_documents_df(spark, [(1, "grobl1")]), "severe"
        ).count()
        == 1
    )


def test_training_releases_freed_memory_to_os(spark, chain, monkeypatch):
    def get_anon_rss_mb() -> int:
        return (
            int(
                re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1]
            )
            >> 10
        )

    original_fit_links = toxicity.fit_links
    retained_arrays = []

    def fragment_heap_and_fit(*args):
        retained_arrays.extend([np.ones(8192) for _ in range(4000)][99::100])
        return original_fit_links(*args)

    monkeypatch.setattr(toxicity, "fit_links", fragment_heap_and_fit)
    docs_df = create_df(spark, [(0, "a")], "doc_id bigint, text string")
    baseline_mb = get_anon_rss_mb()
    toxicity.fit(docs_df, create_df(spark, [(0, 1, 0, 0)], LABELS_SCHEMA), CATEGORIES)
    assert get_anon_rss_mb() - baseline_mb < 50
