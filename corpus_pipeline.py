"""Build token shards from raw documents: filter toxicity, deduplicate, decontaminate, mix sources and tokenize.

Each stage consumes the previous stage's output. All but the last return whole rows and preserve the input schema,
so nulls, duplicates and extra columns are handled as documented by each operator. Empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from feedmill.llm import decontamination, mixing, near_duplicates, queries
from feedmill.sources.scratch import Scratch, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the toxicity chain on the labelled documents, then drop every document it classifies as toxic."""
    return queries.fit_toxicity_chain(
        docs, queries.table(spark, sf_dir, "labels")
    ).keep_clean(docs, queries.TOXIC)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each cluster."""
    return near_duplicates.deduplicate(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.decontaminate(
        docs, queries.table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to match its weight. Upsampled copies keep the original id."""
    return mixing.mix(docs, queries.assign_source_weights(docs))


def write_token_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write every row, including duplicates, as token ids and return ``doc_id, start, n_tokens, ids_crc32``."""
    return queries.write_and_verify(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("token_shards", write_token_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = queries.table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with Scratch(spark) as scratch:
        for _, stage in filter_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir))
        return stored(final_stage(spark, docs, sf_dir))
