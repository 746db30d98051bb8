"""Allow or block URLs by rule, falling back to logistic regression on hashed character n-grams.

Only built-in Spark expressions are used. Model weights and short rule lists are inlined as literals in the query plan,
so classification is a single projection with no join or shuffle and is unaffected by host skew. Blocklists of any
size can be passed as a DataFrame instead, and are matched by equi-joins on each URL's parent domains and path prefixes.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    coalesce,
    col,
    collect_set,
    concat,
    exp,
    explode,
    expr,
    greatest,
    lit,
    log,
    regexp_extract,
    size,
    split,
    sqrt,
    struct,
    translate,
    when,
    xxhash64,
)

from feedmill.operators import keyed

ALLOW = "allow"
BLOCK = "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_GRADIENT_TOLERANCE = 1e-3


class Rule(NamedTuple):
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class FeatureHasher:
    """Hashes host and path n-grams, in separate namespaces, into ``buckets`` features."""

    lengths: Sequence[int] = (3, 4, 5)
    buckets: int = 1 << 14

    def features(self, urls_df: DataFrame) -> DataFrame:
        """Add a ``grams`` column with the hash bucket of every n-gram in ``host`` and ``path``."""
        # Split once so that each n-gram is a constant-time slice. Pad the host with dots to mark label boundaries.
        chars_df = urls_df.withColumns(
            {
                "host_letters": split(concat(lit("."), "host", lit(".")), ""),
                "path_letters": split("path", ""),
            }
        )
        ngrams = [
            self._grams(column, length)
            for column in ("host_letters", "path_letters")
            for length in self.lengths
        ]
        return chars_df.withColumn("grams", concat(*ngrams)).drop(
            "host_letters", "path_letters"
        )

    def _grams(self, chars_column: str, length: int) -> Column:
        bucket_sql = f"int(pmod(xxhash64('{chars_column}', slice({chars_column}, start, {length})), {self.buckets}))"
        ngrams_sql = f"transform(sequence(1, size({chars_column}) - {length - 1}), start -> {bucket_sql})"
        return expr(f"IF(size({chars_column}) < {length}, array(), {ngrams_sql})")


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression model for URLs. ``weights`` holds one weight per bucket, followed by the intercept."""

    hashing: FeatureHasher
    weights: np.ndarray

    def probability(self, ngrams: Column) -> Column:
        """Return the probability that a URL is unwanted. Counts are scaled by 1/sqrt(total) to reduce length bias."""
        weights = split(
            lit(",".join(f"{weight:.7g}" for weight in self.weights[:-1])), ","
        ).cast("array<double>")
        weight_sum = aggregate(
            ngrams, lit(0.0), lambda acc, bucket: acc + weights[bucket]
        )
        return 1 / (
            1
            + exp(-weight_sum * _normalization_factor(ngrams) - float(self.weights[-1]))
        )


def fit(
    labelled_df: DataFrame,
    *,
    hasher: FeatureHasher = FeatureHasher(),
    max_examples: int = 100_000,
    l2_penalty: float = 1e-4,
    max_steps: int = 30,
) -> UrlModel:
    """Train on at most ``max_examples`` distinct ``url, unwanted`` rows, sampled in hash order.

    At each step, Spark computes the loss and gradient, aggregated by bucket. Rows with a null label are ignored, and
    a URL with both labels counts once for each. With no examples, every URL has probability 0.5.
    """
    valid_df = labelled_df.select(
        "url", col("unwanted").cast("boolean").cast("double")
    ).filter("unwanted IS NOT NULL")
    sample_df = (
        valid_df.distinct().orderBy(xxhash64("url", "unwanted")).limit(max_examples)
    )
    examples_df = (
        hasher.features(sample_df.select("unwanted", *extract_host_and_path("url")))
        .select("unwanted", "grams")
        .cache()
    )
    n_examples = max(examples_df.count(), 1)

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss = l2_penalty * (weights @ weights) / 2
        gradient = l2_penalty * weights
        for bucket, gradient_sum, loss_sum in _aggregate_gradients(
            examples_df, UrlModel(hasher, weights)
        ).collect():
            gradient[bucket] += gradient_sum / n_examples
            loss += loss_sum / n_examples
        return loss, gradient

    try:
        return UrlModel(
            hasher, _minimize(objective, np.zeros(hasher.buckets + 1), max_steps)
        )
    finally:
        examples_df.unpersist()


def classify_urls(
    pages_df: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] | DataFrame = (),
    *,
    key: str = "page_id",
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each row's ``url``, returning the ``key`` column and ``host, path, rule, verdict, probability``.

    The longest matching rule takes precedence, and block rules win ties. If no rule matches, a URL is blocked when its
    probability exceeds ``threshold``. A URL that is null or lacks ``://`` gets an empty host and path and is scored
    normally. URLs are not truncated. Duplicate rows are preserved, other columns are ignored, and empty input returns
    no rows.

    For more than a few hundred ``rules``, pass a DataFrame of ``verdict, host, path``. Rules with nulls are ignored.
    """
    urls_df = pages_df.select(col(key).alias("key"), *extract_host_and_path("url"))
    if isinstance(rules, DataFrame):
        with_rules_df = keyed.lookup(
            urls_df, _match_table_rules(urls_df, rules), ["host", "path"]
        )
    else:
        with_rules_df = urls_df.withColumn("fitting", _match_inline_rules(rules))
    scored_df = model.hashing.features(with_rules_df).withColumn(
        "probability", model.probability(col("grams"))
    )
    model_verdict = when(col("probability") > threshold, BLOCK).otherwise(ALLOW)
    verdict = coalesce("fitting.verdict", model_verdict).alias("verdict")
    return scored_df.select(
        col("key").alias(key), "host", "path", "fitting.rule", verdict, "probability"
    )


def extract_host_and_path(url_column: str) -> tuple[Column, Column]:
    """Extract ``host`` (ASCII-lowercased) and ``path`` (up to ``?`` or ``#``) from the text after the first ``://``."""
    host, path = (
        coalesce(regexp_extract(url_column, _HOST_AND_PATH, group), lit(""))
        for group in (1, 2)
    )
    return translate(host, _UPPER_CASE, _UPPER_CASE.lower()).alias("host"), path.alias(
        "path"
    )


def _match_inline_rules(rules: Sequence[Rule]) -> Column:
    def match_rule(rule: Rule) -> Column:
        is_match = concat(lit("."), "host").endswith(f".{rule.host}") & col(
            "path"
        ).startswith(rule.path)
        return when(
            is_match,
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )

    sorted_rules = sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
    )
    return coalesce(
        *map(match_rule, sorted_rules),
        lit(None).cast("struct<rule string, verdict string>"),
    )


def _match_table_rules(urls_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Return ``host, path`` and the best matching rule (``fitting``) for each distinct URL that matches a rule.

    Each URL generates one join key per distinct path length in its domain's rules, to avoid joining it to all of them.
    """
    valid_rules_df = (
        rules_df.selectExpr("host AS domain", "path AS prefix", "verdict")
        .dropna()
        .distinct()
    )
    lengths_df = valid_rules_df.groupBy("domain").agg(
        collect_set(F.length("prefix")).alias("lengths")
    )
    parent_domains_sql = "transform(sequence(1, size(split(host, '[.]'))), labels -> substring_index(host, '.', -labels))"
    domains_df = (
        urls_df.select("host", "path")
        .distinct()
        .selectExpr("*", f"explode({parent_domains_sql}) AS domain")
    )
    prefixes_sql = "transform(filter(lengths, size -> size <= length(path)), size -> left(path, size))"
    candidates_df = keyed.lookup(
        keyed.force_sort_merge_join(domains_df), lengths_df, ["domain"], "inner"
    ).selectExpr("host", "path", "domain", f"explode({prefixes_sql}) AS prefix")
    precedence_sql = (
        f"struct(-length(domain || prefix), verdict != '{BLOCK}', verdict, domain)"
    )
    return (
        keyed.lookup(
            keyed.force_sort_merge_join(candidates_df),
            valid_rules_df,
            ["domain", "prefix"],
            "inner",
        )
        .groupBy("host", "path")
        .agg(
            expr(
                f"min_by(struct(domain || prefix AS rule, verdict), {precedence_sql}) AS fitting"
            )
        )
    )


def _normalization_factor(ngrams: Column) -> Column:
    return 1 / sqrt(greatest(size(ngrams), lit(1)))


def _aggregate_gradients(examples_df: DataFrame, model: UrlModel) -> DataFrame:
    """Sum the log-loss gradient per ``bucket``. The intercept's row also holds the total loss."""
    ngrams = col("grams")
    error = col("error")
    intercept_bucket = model.hashing.buckets
    is_intercept = col("bucket") == intercept_bucket
    errors_df = examples_df.select(
        ngrams, (model.probability(ngrams) - col("unwanted")).alias("error")
    )
    return (
        errors_df.select(
            error,
            _normalization_factor(ngrams).alias("scale"),
            explode(array_append(ngrams, intercept_bucket)).alias("bucket"),
        )
        .coalesce(1)
        .groupBy("bucket")
        .agg(
            F.sum(when(is_intercept, error).otherwise(error * col("scale"))),
            F.sum(when(is_intercept, -log(1 + 1e-12 - F.abs(error))).otherwise(0)),
        )
    )


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    weights: np.ndarray,
    max_steps: int,
) -> np.ndarray:
    """Minimize ``objective`` with L-BFGS, backtracking to a quarter of the step size if the loss does not decrease."""
    (loss, gradient), history, step_size = objective(weights), [], 1.0
    for _ in range(max_steps):
        if np.linalg.norm(gradient) < _GRADIENT_TOLERANCE:
            break
        step = -step_size * _apply_inverse_hessian(gradient, history)
        new_loss, new_gradient = objective(weights + step)
        if new_loss < loss:
            history.append((step, new_gradient - gradient))
            weights = weights + step
            loss = new_loss
            gradient = new_gradient
            step_size = 1.0
        else:
            step_size /= 4
    return weights


def _apply_inverse_hessian(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Multiply ``gradient`` by the inverse Hessian approximated from ``history`` (L-BFGS two-loop recursion)."""
    direction, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ direction / (step @ gradient_delta))
        direction -= alphas[-1] * gradient_delta
    for step, gradient_delta in history[-1:]:
        direction *= step @ gradient_delta / (gradient_delta @ gradient_delta)
    for (step, gradient_delta), alpha in zip(history, reversed(alphas)):
        direction += (
            alpha - gradient_delta @ direction / (step @ gradient_delta)
        ) * step
    return direction
