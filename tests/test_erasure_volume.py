"""Shuffle volume tests for streaming erasure, using synthetic customers."""

from feedmill.datasets import LOG_POSITION_TYPE
from feedmill.operators import bitmaps, customers, erasure
from feedmill.sources.scratch import stored
from tests.builders import create_df, collect_sorted


def test_bloom_prefilter_has_no_false_negatives(spark):
    filtered_df = bitmaps.bloom_prefilter(
        spark.range(300_000), spark.range(0, 300_000, 3), ["id"]
    )
    assert filtered_df.filter("id % 3 = 0").count() == 100_000
    assert filtered_df.count() < 102_000


def test_streaming_erasure_does_not_shuffle_entire_master_table(spark, shuffled_bytes):
    customers_df = spark.range(30_000).selectExpr(
        "'c' || id AS id", "'c' || id || '@mail.test' AS email"
    )
    arrival_expr = f"cast(struct(timestamp_seconds(id), 'erasure-requests', 0, id) AS {LOG_POSITION_TYPE}) AS arrival"
    requests_df = erasure.with_digests(
        spark.range(300).selectExpr(
            arrival_expr, "'c' || id AS id_key", "'x' AS email_key"
        )
    )
    loaded_df = create_df(
        spark, [], f"id string, email string, arrival {LOG_POSITION_TYPE}"
    )

    def run_erasure():
        rewrites_df = erasure.find_rewrites_in_log_order(
            stored(customers.conform_to_master_schema(customers_df)),
            loaded_df,
            stored(requests_df),
            stored,
        )
        assert collect_sorted(rewrites_df, "id") == sorted(
            (f"c{i}",) for i in range(300)
        )

    assert shuffled_bytes(run_erasure) < 1_000_000
