"""Queries that run the corpus operators with production settings on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id, text)
and ``embeddings`` (vec_id, embedding).
"""

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import asc_nulls_last, col, crc32, expr, lit, row_number

from feedmill.llm import (
    decontamination,
    language_model,
    mixing,
    near_duplicates,
    neighbours,
    token_shards,
    toxicity,
)
from feedmill.llm.encoding import Encoder
from feedmill.sources.scratch import new_scratch_path

TOXIC = "toxic"

_SOURCE_WEIGHTS = [5, 2, 1]
_TOKENIZER_FILE = "word_bpe_49k.json"
_END_ID = 1


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 6/7 of the corpus, with a unigram baseline."""
    docs = table(spark, tables_dir, "documents")
    held_out = expr("crc32(string(doc_id)) % 7 <=> 2")
    model = language_model.fit(docs.filter(~held_out))
    scores = model.score(docs).withColumns(
        {"held_out": held_out, "train_tokens": lit(model.n_tokens).cast("long")}
    )
    return scores.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map each document to the smallest id among its exact and near duplicates."""
    return near_duplicates.assign_duplicate_classes(
        table(spark, tables_dir, "documents")
    )


def token_shard_checksums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to token shards and return each one's stored offset, token count and checksum."""
    return write_and_verify(table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the number of words sampled from each document when the total word count is allocated by source weight."""
    docs = table(spark, tables_dir, "documents")
    plan = mixing.plan_mix(docs, assign_source_weights(docs))
    return plan.selectExpr(
        "row.doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "row.source",
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's spam and toxicity probabilities, and whether it is rejected as toxic."""
    docs = table(spark, tables_dir, "documents")
    scores = fit_toxicity_chain(docs, table(spark, tables_dir, "labels")).score(docs)
    return scores.select(
        "doc_id",
        (col("p_toxic") >= toxicity.THRESHOLD).alias(TOXIC),
        "p_toxic",
        "p_spam",
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document with the benchmark items it contains."""
    return decontamination.find_leaks(
        table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark")
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the five nearest neighbours of each embedding whose id is divisible by 50."""
    embeddings = table(spark, tables_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        embeddings, embeddings.filter("vec_id % 50 = 0")
    )


def fit_toxicity_chain(docs: DataFrame, labels: DataFrame) -> toxicity.ClassifierChain:
    """Fit a classifier chain that predicts spam (defined as ``1 - quality``) and then toxicity."""
    return toxicity.fit(
        docs, labels.selectExpr("doc_id", "1 - quality AS spam", TOXIC), ["spam", TOXIC]
    )


def assign_source_weights(docs: DataFrame) -> DataFrame:
    """Return ``source, weight``, assigning 5, 2, 1 round-robin to the sources in code point order, nulls last."""
    index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return (
        docs.select("source")
        .distinct()
        .withColumn("weight", lit(_SOURCE_WEIGHTS)[index % len(_SOURCE_WEIGHTS)])
    )


def write_and_verify(
    docs: DataFrame, out_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token shards, by default to a new shared scratch directory, and read each document back via the index."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], _TOKENIZER_FILE
    )
    encoder = Encoder(tokenizer_file, _END_ID, by_word=True)
    shards = token_shards.write(
        docs, out_dir or new_scratch_path(docs.sparkSession), encoder
    )
    return shards.fetch(docs).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
