"""Toxicity classification based on Read et al., "Classifier Chains for Multi-label Classification".

Each category has a sparse logistic regression model whose features are term presence, text length and the predicted
probabilities of the preceding categories. Later models train on out-of-fold predictions from earlier ones, so their
inputs are as noisy as at inference time. Training uses a bounded sample; scoring reads full texts without a shuffle.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, md5, size, xxhash64

from feedmill.llm import arrays, memory, texts
from feedmill.sources.scratch import Scratch

# Below 0.5 to favour recall: keeping a toxic document is more costly than dropping a clean one.
THRESHOLD = 0.3

_NEWTON_STEPS = 40
_L2_PENALTY = 0.02
_L1_PENALTY = 0.1
# Log-likelihood ratio threshold for p = 0.001: half the chi-squared critical value of 10.83.
_MIN_EVIDENCE = 5.41


@dataclass(frozen=True)
class CategoryClassifier:
    """Logistic model for one category, over ``terms`` and context features (bias, length, earlier categories)."""

    terms: arrays.KeySet
    weights: np.ndarray
    context_weights: np.ndarray

    def predict(
        self, hashes: np.ndarray, offsets: np.ndarray, context: np.ndarray
    ) -> np.ndarray:
        rows, columns = _find_term_occurrences(self.terms, hashes, offsets)
        return _sigmoid(
            np.bincount(rows, self.weights[columns], len(context))
            + context @ self.context_weights
        )


@dataclass(frozen=True)
class ClassifierChain:
    categories: Sequence[str]
    links: Sequence[CategoryClassifier]

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``p_<category>`` for every row, including duplicates and rows with null ids.

        Texts are not truncated, and null text is scored as an empty string. Other columns are ignored, and empty input
        returns no rows.
        """
        scored_df = docs_df.select(
            "doc_id", self._probabilities().alias("probabilities")
        )
        columns = [
            scored_df.probabilities[i].alias(f"p_{name}")
            for i, name in enumerate(self.categories)
        ]
        return scored_df.select("doc_id", *columns)

    def keep_clean(
        self, docs_df: DataFrame, category: str, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Filter to rows whose probability for ``category`` is below ``threshold``, preserving all columns."""
        return docs_df.filter(
            self._probabilities()[self.categories.index(category)] < threshold
        )

    def predict(self, batch: pa.Array) -> np.ndarray:
        """Return probabilities with shape ``(n_texts, n_categories)``."""
        terms = texts.terms(batch, symbols=True)
        hashes = terms.hashes()
        context = _base_context(terms.counts())
        for classifier in self.links:
            context = np.column_stack(
                [context, classifier.predict(hashes, terms.offsets, context)]
            )
        return context[:, -len(self.links) :]

    def _probabilities(self) -> Column:
        def predict(batch: pa.Array) -> pa.Array:
            return arrays.to_list_array(
                self.predict(batch).ravel(), np.arange(len(batch) + 1) * len(self.links)
            )

        return texts.apply_text_udf(predict, "array<double>")


def fit(
    docs_df: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    *,
    max_examples: int = 12_000,
    max_sample_terms: int = 4_000_000,
    folds: int = 3,
) -> ClassifierChain:
    """Train a classifier chain in ``categories`` order. ``labels`` has ``doc_id`` and a 0/1 column per category.

    Labelled documents are deduplicated by text and sampled in hash order, up to ``max_examples`` documents and a total
    of ``max_sample_terms`` per-document distinct terms. A null label is treated as missing for that category only,
    conflicting labels resolve to 1, and labels with no matching document are ignored. A category with no positive
    examples is never predicted.

    Vocabulary size is not capped. Each model selects all terms that occur in at least two positive examples and are
    either absent from the negatives or significantly more frequent in the positives. Their weights are fitted with an
    L1 (lasso) penalty; all other terms have zero weight.
    """
    classifiers = _fit_sample(
        _collect_training_sample(
            docs_df, labels, categories, max_examples, max_sample_terms
        ),
        folds,
    )
    # The allocators would otherwise retain the sample's memory for the lifetime of the process.
    memory.release_unused()
    return ClassifierChain(list(categories), classifiers)


class TrainingExamples:
    """The distinct term hashes of each training text."""

    def __init__(self, term_lists: pa.ListArray):
        self.hashes = term_lists.flatten().to_numpy().view(np.uint64)
        self.offsets = arrays.sizes_to_offsets(term_lists.value_lengths().to_numpy())
        encoded = pc.dictionary_encode(self.hashes)
        self._vocabulary = encoded.dictionary.to_numpy()
        self._codes = encoded.indices.to_numpy()

    def fit(self, context: np.ndarray, targets: np.ndarray) -> CategoryClassifier:
        """Select terms and fit a classifier using only the examples whose target is not NaN."""
        is_labelled = ~np.isnan(targets)
        terms = arrays.KeySet(np.sort(self._telling_terms(targets == 1, targets == 0)))
        rows, columns = _find_term_occurrences(terms, self.hashes, self.offsets)
        mask = is_labelled[rows]
        row_mapping = np.cumsum(is_labelled) - 1
        features = _FeatureMatrix(
            row_mapping[rows[mask]],
            columns[mask],
            len(terms.keys),
            context[is_labelled],
        )
        return CategoryClassifier(
            terms,
            *np.split(
                _fit_logistic_regression(features, targets[is_labelled]),
                [len(terms.keys)],
            ),
        )

    def _telling_terms(
        self, is_positive: np.ndarray, is_negative: np.ndarray
    ) -> np.ndarray:
        """Select terms that recur in positives and either occur only there or pass a binomial likelihood-ratio test."""
        if not is_positive.any() or not is_negative.any():
            return self._vocabulary[:0]
        pos_counts, neg_counts = (
            np.bincount(
                self._codes[np.repeat(mask, np.diff(self.offsets))],
                minlength=len(self._vocabulary),
            )
            for mask in (is_positive, is_negative)
        )
        prior = is_positive.sum() / (is_positive.sum() + is_negative.sum())
        candidates = np.flatnonzero(
            (pos_counts > 1) & (pos_counts > prior * (pos_counts + neg_counts))
        )
        pos_counts = pos_counts[candidates]
        neg_counts = neg_counts[candidates]
        pos_rate = pos_counts / (pos_counts + neg_counts + 1e-9)
        log_likelihood_ratio = pos_counts * np.log(
            pos_rate / prior
        ) + neg_counts * np.log((1 - pos_rate) / (1 - prior))
        return self._vocabulary[
            candidates[(log_likelihood_ratio >= _MIN_EVIDENCE) | (neg_counts == 0)]
        ]


def fit_links(
    examples: TrainingExamples,
    context: np.ndarray,
    targets: Sequence[np.ndarray],
    folds: int,
) -> list[CategoryClassifier]:
    classifiers = []
    for category_targets in targets:
        if classifiers:
            context = np.column_stack(
                [
                    context,
                    predict_out_of_fold(
                        examples, context, targets[len(classifiers) - 1], folds
                    ),
                ]
            )
        classifiers.append(examples.fit(context, category_targets))
    return classifiers


def predict_out_of_fold(
    examples: TrainingExamples, context: np.ndarray, targets: np.ndarray, folds: int
) -> np.ndarray:
    """Predict each example's probability with a model trained only on the other folds' labels."""
    predictions = np.empty(len(targets))
    for fold in range(folds):
        held_out = np.arange(len(targets)) % folds == fold
        classifier = examples.fit(context, np.where(held_out, np.nan, targets))
        predictions[held_out] = classifier.predict(
            examples.hashes, examples.offsets, context
        )[held_out]
    return predictions


def _fit_sample(sample: pa.Table, folds: int) -> list[CategoryClassifier]:
    targets = [
        sample[name].to_numpy()
        for name in sample.column_names
        if name.startswith("label_")
    ]
    context = _base_context(sample["length"].to_numpy())
    return fit_links(
        TrainingExamples(sample["terms"].combine_chunks()), context, targets, folds
    )


def _collect_training_sample(
    docs_df: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_examples: int,
    max_terms: int,
) -> pa.Table:
    label_columns = [f"label_{i}" for i in range(len(categories))]
    binary_labels = [
        (labels[category].cast("double") > 0).cast("double") for category in categories
    ]
    label_aggs = [F.max(name).alias(name) for name in label_columns]
    sampled_labels_df = (
        labels.select("doc_id", *binary_labels)
        .toDF("doc_id", *label_columns)
        .dropna(how="all", subset=label_columns)
        .groupBy("doc_id")
        .agg(*label_aggs)
        .join(docs_df.select("doc_id"), "doc_id", "semi")
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    deduplicated_df = (
        docs_df.select("doc_id", texts.sanitize_text("text").alias("text"))
        .join(broadcast(sampled_labels_df), "doc_id")
        .groupBy("text")
        .agg(*label_aggs)
    )
    features = texts.apply_text_udf(
        _distinct_terms, "struct<length bigint, terms array<bigint>>"
    ).alias("features")
    with Scratch(docs_df.sparkSession) as scratch:
        features_df = deduplicated_df.select(
            md5("text").alias("draw"), features, *label_columns
        )
        examples_df = scratch.keep(
            features_df.select("draw", "features.*", *label_columns)
        )
        sizes = (
            examples_df.select("draw", size("terms").alias("size"))
            .orderBy("draw")
            .limit(max_examples)
            .collect()
        )
        n_within_budget = np.searchsorted(
            np.cumsum([row.size for row in sizes]), max_terms, "right"
        )
        cutoff_hash = sizes[n_within_budget - 1].draw if n_within_budget else ""
        return examples_df.filter(col("draw") <= cutoff_hash).toArrow().sort_by("draw")


def _distinct_terms(batch: pa.Array) -> pa.Array:
    terms = texts.terms(batch, symbols=True)
    term_lists = [
        np.unique(hashes)
        for hashes in np.split(terms.hashes().view(np.int64), terms.offsets[1:-1])
    ]
    columns = {
        "length": terms.counts(),
        "terms": pa.array(term_lists, pa.list_(pa.int64())),
    }
    return pa.record_batch(columns).to_struct_array()


def _base_context(lengths: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(lengths)), np.log1p(lengths) / 5])


def _find_term_occurrences(
    terms: arrays.KeySet, hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, term index) pairs for occurrences of ``terms``, as two arrays."""
    positions, columns = terms.find(hashes)
    rows = np.searchsorted(offsets, positions, "right") - 1
    stride = len(terms.keys) + 1
    return np.divmod(np.unique(rows * stride + columns), stride)


@dataclass(frozen=True)
class _FeatureMatrix:
    """Design matrix of ``n_terms`` sparse binary columns (1 at ``rows, columns``) followed by the dense ``context``."""

    rows: np.ndarray
    columns: np.ndarray
    n_terms: int
    context: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return (
            np.bincount(self.rows, weights[self.columns], len(self.context))
            + self.context @ weights[self.n_terms :]
        )

    def column_sums(self, row_weights: np.ndarray, power: int = 1) -> np.ndarray:
        term_sums = np.bincount(self.columns, row_weights[self.rows], self.n_terms)
        return np.concatenate([term_sums, row_weights @ self.context**power])


def _fit_logistic_regression(
    features: _FeatureMatrix, targets: np.ndarray
) -> np.ndarray:
    """Fit with damped Newton steps, approximating the L1 penalty on terms by iteratively reweighted L2.

    The bias follows the term weights in the returned vector.
    """
    n_terms = features.n_terms
    prior = np.zeros(n_terms + features.context.shape[1])
    prior[n_terms] = np.log((targets.sum() + 0.01) / (len(targets) - targets.sum() + 1))
    weights = prior.copy()
    penalty = np.full(len(prior), _L2_PENALTY)
    for step in range(_NEWTON_STEPS):
        penalty[:n_terms] = _L2_PENALTY + _L1_PENALTY / (
            np.abs(weights[:n_terms]) + max(0.7**step, 0.01)
        )
        probabilities = _sigmoid(features.times(weights))
        variances = probabilities * (1 - probabilities)
        newton_step = _solve_conjugate_gradient(
            lambda vector: features.column_sums(variances * features.times(vector))
            + penalty * vector,
            features.column_sums(variances, power=2) + penalty,
            features.column_sums(probabilities - targets) + penalty * (weights - prior),
        )
        weights -= newton_step / max(1, np.abs(newton_step).max() / 2)
        if np.abs(newton_step).max() < 0.02:
            break
    return weights


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], diagonal: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Solve the positive definite system ``matvec(x) = rhs`` matrix-free, preconditioned by its ``diagonal``."""
    solution = np.zeros(len(rhs))
    residual = rhs.copy()
    direction = rhs / diagonal
    error = initial_error = (residual * direction).sum()
    while error > 1e-6 * initial_error:
        product = matvec(direction)
        step_size = error / (direction * product).sum()
        solution += step_size * direction
        residual -= step_size * product
        previous_error = error
        error = (residual**2 / diagonal).sum()
        direction = residual / diagonal + error / previous_error * direction
    return solution


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
