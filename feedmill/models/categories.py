"""Predict a product's category from the words in its name and description.

Uses multinomial naive Bayes. The model is stored as two DataFrames and prediction is a join, so neither the
vocabulary nor the set of categories has to fit on a single machine.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from feedmill.functions import fields
from feedmill.operators import keyed, products
from feedmill.sources.scratch import eager_checkpoint

_SMOOTHING = 0.5


def build_examples(parsed_df: DataFrame) -> DataFrame:
    """Return ``sku, label, words, subset`` from each SKU's latest record, with 25% of labelled SKUs in 'holdout'."""
    listings_df = (
        products.with_details(parsed_df)
        .filter("has_sku")
        .withColumn("label", fields.key("record.category"))
    )
    subset_sql = "CASE WHEN label IS NULL THEN 'unlabelled' WHEN sha2(sku, 256) < '4' THEN 'holdout' ELSE 'train' END"
    words_sql = r"regexp_extract_all(lower(concat_ws(' ', name, description)), r'[\p{L}\p{M}\p{N}]+', 0)"
    # Deduplicate words per product so that one long description does not outweigh many short ones.
    return keyed.get_latest_per_key(
        listings_df, ["sku"], ["label", "name", "description"]
    ).selectExpr(
        "sku",
        "label",
        f"array_distinct({words_sql}) AS words",
        f"{subset_sql} AS subset",
    )


@dataclass(frozen=True)
class CategoryModel:
    labels: DataFrame
    """``label, prior, unseen``: each label's log prior and the log probability of a word never seen with it."""
    evidence: DataFrame
    """``word, label, gain``, where ``gain`` is the word's log probability minus the label's ``unseen``."""

    @classmethod
    def fit(cls, train_df: DataFrame) -> "CategoryModel":
        word_counts_df = eager_checkpoint(
            train_df.selectExpr("label", "explode(words) AS word")
            .groupBy("word", "label")
            .count()
        )
        labels_df = (
            train_df.groupBy("label")
            .agg(expr("ln(count(*)) AS prior"), expr("sum(size(words)) AS words"))
            .withColumn(
                "vocabulary",
                word_counts_df.selectExpr("count(DISTINCT word) + 1").scalar(),
            )
            .selectExpr(
                "label",
                "prior",
                f"ln({_SMOOTHING}D / (words + {_SMOOTHING}D * vocabulary)) AS unseen",
            )
        )
        return cls(
            eager_checkpoint(labels_df),
            word_counts_df.selectExpr(
                "word", "label", f"log1p(count / {_SMOOTHING}D) AS gain"
            ),
        )

    def predict(self, examples_df: DataFrame) -> DataFrame:
        """Add ``predicted_category``: the likeliest label sharing a word with the product, else the majority class."""
        words_df = keyed.force_sort_merge_join(
            examples_df.selectExpr("sku", "explode(words) AS word")
        )
        vocabulary_df = self.evidence.selectExpr(
            "word", "string(NULL) AS label", "1D AS gain"
        ).distinct()
        # Union in the vocabulary under a null label so that the same join counts each product's in-vocabulary words.
        gains_df = eager_checkpoint(
            keyed.lookup(
                words_df, self.evidence.unionByName(vocabulary_df), ["word"], "inner"
            )
            .groupBy("sku", "label")
            .agg(expr("sum(gain) AS gain"))
        )
        known_word_counts_df = gains_df.filter("label IS NULL").selectExpr(
            "sku", "gain AS known_words"
        )
        predictions_df = (
            keyed.lookup(gains_df, self.labels, ["label"], "inner")
            .join(known_word_counts_df, "sku")
            .groupBy("sku")
            .agg(
                expr(
                    "max_by(label, struct(float(prior + gain + known_words * unseen), label)) AS best"
                )
            )
        )
        majority_label = self.labels.selectExpr(
            "max_by(label, struct(prior, label))"
        ).scalar()
        return (
            examples_df.join(predictions_df, "sku", "left")
            .withColumn("predicted_category", coalesce("best", majority_label))
            .drop("best")
        )
