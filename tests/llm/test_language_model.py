"""Tests the GRU against a step-by-step reference implementation, and the scores against plain token counts."""

import math
from collections import Counter

import numpy as np
import pytest

from feedmill.llm import arrays, language_model
from feedmill.llm.gru import Network, NetworkShape, Trainer
from tests.builders import collect_sorted
from tests.llm.corpus import create_documents_df, generate_text, split

SHAPE = NetworkShape(hidden=4, classes=3, members=4)
SMALL_MODEL_PARAMS = {
    "shape": NetworkShape(hidden=8, classes=4, members=8),
    "merges": 2,
}
END_TOKEN_ID = 5


@pytest.fixture
def network() -> Network:
    return Network(
        SHAPE,
        END_TOKEN_ID,
        np.random.default_rng(0).normal(
            0, 0.7, len(Network(SHAPE, END_TOKEN_ID).values)
        ),
    )


def compute_reference_score(network: Network, token_ids) -> float:
    def log_softmax(logits):
        return logits - np.log(np.exp(logits).sum())

    state = np.zeros(SHAPE.hidden)
    log_likelihood = 0.0
    for prev_token_id, token_id in zip([END_TOKEN_ID, *token_ids], token_ids):
        input_proj = (
            network.embedding[prev_token_id] @ network.from_input
            + network.gate_bias[:, 0]
        )
        hidden_proj = state @ network.from_state
        reset_gate, update_gate = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
        state = (1 - update_gate) * np.tanh(
            input_proj[2] + reset_gate * hidden_proj[2]
        ) + update_gate * state
        features, (class_id, member_id) = np.append(state, 1), divmod(
            token_id, SHAPE.members
        )
        log_likelihood += log_softmax(network.to_class @ features)[class_id]
        log_likelihood += log_softmax(network.to_member[class_id] @ features)[member_id]
    return log_likelihood


def tokenize(text: str | None) -> list[str]:
    return [*(word.encode().lower().decode() for word in split(text)), "the end"]


def test_hidden_state_persists_through_each_document(network):
    rng = np.random.default_rng(1)
    sequences = [
        [*rng.choice([0, 1, 2, 3, 7, 11], length), END_TOKEN_ID]
        for length in (0, 9000, 3, 700, *[20] * 520)
    ]
    actual = network.log_likelihoods(
        np.concatenate(sequences),
        arrays.sizes_to_offsets([len(seq) for seq in sequences]),
    )
    assert actual == pytest.approx(
        [compute_reference_score(network, seq) for seq in sequences]
    )


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(2)
    token_ids = rng.integers(0, SHAPE.units, (2, 9))
    token_ids[:, -1] = token_ids[0, 3] = END_TOKEN_ID
    mask = np.ones((9, 2), bool)
    offsets = np.append(0, np.flatnonzero(token_ids.ravel() == END_TOKEN_ID) + 1)
    analytic_grad, _ = network.gradient(
        np.roll(token_ids, 1, axis=1).T, token_ids.T, mask, network.zero_state(2)
    )

    def loss(params: np.ndarray) -> float:
        return (
            -Network(SHAPE, END_TOKEN_ID, params)
            .log_likelihoods(token_ids.ravel(), offsets)
            .sum()
        )

    perturbations = 1e-6 * np.eye(len(analytic_grad))
    numeric_grad = [
        (loss(network.values + delta) - loss(network.values - delta)) / 2e-6
        for delta in perturbations
    ]
    assert analytic_grad == pytest.approx(numeric_grad, abs=1e-6)


def test_training_learns_dependency_that_requires_hidden_state():
    # The token before the end token repeats the first token, three steps earlier.
    sequences = [
        [first, 2, 2, first, END_TOKEN_ID]
        for first in np.random.default_rng(3).choice([0, 7], 8000)
    ]
    token_ids = np.array(sequences).ravel()
    trainer = Trainer(
        Network.initial(
            NetworkShape(8, 3, 4), END_TOKEN_ID, np.bincount(token_ids, minlength=12), 0
        ),
        0.03,
        8,
    )
    for _ in range(5):
        trainer.learn(token_ids)
    log_likelihoods = trainer.network.log_likelihoods(
        token_ids[:500], np.arange(0, 501, 5)
    )
    assert log_likelihoods.mean() > 1.25 * math.log(0.5)


@pytest.mark.parametrize("head_size", [5, 1000])
def test_counts_are_exact_regardless_of_broadcast_size(spark, head_size):
    train_rows = [(doc_id, generate_text(40, doc_id, 150)) for doc_id in range(20)] + [
        (20, None),
        (None, "ÉA Éa\tw1\x0bw2"),
    ]
    rows = [
        *train_rows,
        (21, ""),
        (22, "unseen éa W1"),
        (22, "unseen éa W1"),
        (23, generate_text(30_000, 0, 300)),
    ]
    model = language_model.fit(
        create_documents_df(spark, train_rows),
        head_size=head_size,
        **SMALL_MODEL_PARAMS,
    )

    counts = Counter(token for _, text in train_rows for token in tokenize(text))
    smoothed_total = counts.total() + len(counts) + 1
    assert (model.n_tokens, model.n_distinct) == (counts.total(), len(counts)) and len(
        model.head
    ) <= head_size
    scored_rows = collect_sorted(model.score(create_documents_df(spark, rows)))
    assert Counter(row[0] for row in scored_rows) == Counter(row[0] for row in rows)
    for doc_id, n_tokens, n_known, base_score, score in scored_rows:
        token_counts = [counts[token] for token in tokenize(dict(rows)[doc_id])]
        assert (n_tokens, n_known) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert base_score == pytest.approx(
            sum(math.log10((count + 1) / smoothed_total) for count in token_counts)
        )
        assert -math.inf < score < 0


def test_unit_masses_normalize_probabilities(spark):
    model = language_model.fit(
        create_documents_df(
            spark, [(doc_id, generate_text(50, doc_id, 400)) for doc_id in range(9)]
        ),
        **SMALL_MODEL_PARAMS,
    )
    counts = model.counts.toArrow()
    in_vocab_mass = np.bincount(
        model.units.of(counts["token"].combine_chunks()),
        counts["count"].to_numpy() + 1,
        32,
    )
    oov_mass = model.units.masses - in_vocab_mass
    assert sorted(oov_mass) == [0] * 16 + [1] * 16


def test_held_out_text_scores_above_baseline_and_reversed_text(spark):
    def make_cyclic_sequence(start: int) -> list[str]:
        return [f"n{(start + step) % 12}" for step in range(60)]

    model = language_model.fit(
        create_documents_df(
            spark, [(n, " ".join(make_cyclic_sequence(n))) for n in range(200)]
        ),
        **SMALL_MODEL_PARAMS,
    )
    held_out = [
        (1, " ".join(make_cyclic_sequence(5)[:41])),
        (2, " ".join(make_cyclic_sequence(5)[40::-1])),
    ]
    (baseline, forward_score), (reversed_baseline, reversed_score) = (
        row[3:]
        for row in collect_sorted(model.score(create_documents_df(spark, held_out)))
    )
    assert (
        reversed_score < baseline == pytest.approx(reversed_baseline)
        and forward_score > baseline / 2
    )


def test_empty_tables(spark):
    model = language_model.fit(create_documents_df(spark, []), **SMALL_MODEL_PARAMS)
    assert model.score(create_documents_df(spark, [])).collect() == []
    assert collect_sorted(model.score(create_documents_df(spark, [(1, "a")]))) == [
        pytest.approx((1, 2, 0, 0, 0), abs=1e-6)
    ]
