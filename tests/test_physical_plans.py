"""Tests for the physical plan properties required for scalability."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from feedmill.operators import keyed
from feedmill.queries.catalog import all_queries
from feedmill.session import overridden

QUERIES = all_queries()
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_lookup_uses_skew_join_against_unmaterialized_aggregate(spark, plan_of):
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.shuffle.partitions": "64",
    }
    with overridden(spark, {**NO_BROADCAST_CONF, **skew_join_conf}):
        facts_df = spark.range(0, 150_000, 1, 8).selectExpr(
            "IF(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload"
        )
        lookup_df = spark.range(150_000).groupBy(expr("id div 2 AS key")).count()
        result_df = (
            keyed.lookup(facts_df, lookup_df, ["key"])
            .groupBy("key")
            .agg(F.max("payload"), F.sum("count"))
        )
        assert result_df.toArrow().num_rows == 100_001
        assert "skew=true" in plan_of(result_df)


@pytest.mark.parametrize(
    ("name", "feeds"),
    [
        ("normalize_transactions", 1),
        ("lookup_customers_by_id", 1),
        ("daily_category_revenue", 2),
        ("customer_spend", 4),
    ],
)
def test_filters_do_not_duplicate_json_parsing(spark, small_dir, plan_of, name, feeds):
    plan = plan_of(QUERIES[name](spark, small_dir))
    assert plan.count("parseJson") == plan.count("line_text:string>") >= feeds


@pytest.mark.parametrize(
    "name",
    [
        "validate_transactions",
        "match_erasure_requests",
        "anonymize_customers",
        "erasure_footprint",
        "scraped_bucket_p95",
    ],
)
def test_queries_use_jvm_equi_joins_without_requiring_broadcast(
    spark, small_dir, plan_of, name
):
    with overridden(spark, NO_BROADCAST_CONF):
        plan = plan_of(QUERIES[name](spark, small_dir))
    assert not [
        keyword
        for keyword in (
            "Cartesian",
            "NestedLoop",
            "Broadcast",
            "Python",
            "SinglePartition",
        )
        if keyword in plan
    ]


def test_forced_sort_merge_join_prevents_broadcast_of_exploded_table(spark, plan_of):
    exploded_df = spark.range(1).selectExpr("explode(sequence(id, 100000000)) AS id")
    assert "Broadcast" in plan_of(keyed.lookup(spark.range(10**9), exploded_df, ["id"]))
    assert "Broadcast" not in plan_of(
        keyed.lookup(
            spark.range(10**9), keyed.force_sort_merge_join(exploded_df), ["id"]
        )
    )


def test_path_only_query_prunes_line_text_column(spark, small_dir, plan_of):
    assert "line_text" not in plan_of(
        QUERIES["first_product_file"](spark, small_dir), "formatted"
    )


def test_metric_filter_is_pushed_down_to_scan(spark, small_dir, plan_of):
    assert "EqualTo(metric,records_processed_total)" in plan_of(
        QUERIES["scraped_counter_rates"](spark, small_dir), "formatted"
    )


def test_top_n_limit_is_applied_before_shuffle(spark, small_dir, plan_of):
    assert "row_number(), 10, Partial" in plan_of(
        QUERIES["top_products_daily"](spark, small_dir)
    )
