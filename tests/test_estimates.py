"""Check that approximate queries match exact results within their documented error bounds."""

from collections import Counter, defaultdict
from datetime import timedelta
from pathlib import Path

import pytest

from feedmill.analytics.sales import find_hot_keys
from feedmill.operators import screens
from feedmill.queries import commerce, erasures, operations
from feedmill.queries.catalog import build_duckdb_statement
from tests import odd_tables
from tests.builders import to_json_line, collect_sorted, sale
from tests.comparison import run_duckdb_query


@pytest.fixture(scope="module", params=["odd_dir", "small_dir"])
def tables_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def sales(tables_dir) -> list[dict]:
    return run_duckdb_query(
        tables_dir, build_duckdb_statement("sale_records")
    ).to_pylist()


def test_active_customer_estimates_are_within_five_percent(spark, tables_dir, sales):
    customers_by_date = defaultdict(list)
    for row in sales:
        if row["customer_id"] is not None:
            customers_by_date[row["feed_date"]].append(row["customer_id"])
    estimates = commerce.approx_active_customers(spark, tables_dir).collect()
    assert {row.feed_date: row.transactions for row in estimates} == {
        day: len(ids) for day, ids in customers_by_date.items()
    }
    for row in estimates:
        for estimate, window_days in ((row.day_customers, 1), (row.week_customers, 7)):
            exact_count = len(
                {
                    customer_id
                    for days_ago in range(window_days)
                    for customer_id in customers_by_date.get(
                        row.feed_date - timedelta(days_ago), []
                    )
                }
            )
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_active_customer_estimates_update_incrementally(
    spark, tmp_path_factory, tmp_path
):
    for day, customer_ids in ((10, ["a", "b", ""]), (11, ["b", "c"])):
        path = f"date=2024-01-{day}/hour=1/transactions.json.gz"
        lines = [
            (path, line_no, to_json_line(sale("t", customer_id)))
            for line_no, customer_id in enumerate(customer_ids)
        ]
        daily_tables_dir = odd_tables.write(
            tmp_path_factory.mktemp("day"), {"transaction_feed": lines}
        )
        estimates_df = commerce.approx_active_customers(
            spark, daily_tables_dir, str(tmp_path)
        )
    assert collect_sorted(estimates_df, "day_customers", "week_customers") == [
        (2, 4),
        (3, 3),
    ]


def test_hot_key_estimates_are_within_error_bounds(spark, tables_dir, sales):
    estimates = commerce.approx_hot_keys(spark, tables_dir).collect()
    for field in ("customer_id", "sku"):
        exact_counts = Counter(row[field] for row in sales if row[field] is not None)
        hot_keys = {row.key_value: row for row in estimates if row.field_name == field}
        assert {
            key
            for key, count in exact_counts.items()
            if count >= 0.01 * exact_counts.total()
        } <= hot_keys.keys()
        for key, row in hot_keys.items():
            assert row.total_rows == exact_counts.total()
            assert exact_counts[key] >= 0.005 * exact_counts.total()
            assert (
                abs(row.est_rows - exact_counts[key]) <= 0.0025 * exact_counts.total()
            )


def test_finds_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    customer_id_expr = """
        CASE WHEN id % 3 = 0 THEN 'third' WHEN id % 96 = 1 THEN 'small' WHEN id % 201 = 2 THEN 'tiny'
             ELSE string(id) END"""
    sales_df = spark.range(600_000).selectExpr(
        f"{customer_id_expr} AS customer_id", "string(NULL) AS sku"
    )
    estimated_counts = dict(
        find_hot_keys(sales_df).select("key_value", "est_rows").collect()
    )
    assert estimated_counts == pytest.approx(
        {"third": 200_000, "small": 6250}, abs=0.0025 * 600_000
    )


def test_duration_quantiles_are_within_rank_error_bounds(spark, tables_dir):
    durations = defaultdict(list)
    for event in run_duckdb_query(
        tables_dir, build_duckdb_statement("distinct_events")
    ).to_pylist():
        if event["duration_s"] is not None:
            durations[event["dataset"], event["operation"]].append(event["duration_s"])
    estimates = operations.approx_duration_quantiles(spark, tables_dir).collect()
    assert sorted(row[:4] for row in estimates) == sorted(
        (*key, pct, len(v)) for key, v in durations.items() for pct in (50, 95, 99)
    )
    for row in estimates:
        values, rank, tolerance = (
            durations[row[:2]],
            row.events * row.pct / 100,
            0.005 * row.events + 1,
        )
        assert sum(value <= row.duration_s for value in values) >= rank - tolerance
        assert sum(value < row.duration_s for value in values) <= rank + tolerance


def test_suppression_screen_flags_every_erased_buyer(spark, tables_dir, sales):
    erased_ids = set(
        run_duckdb_query(tables_dir, build_duckdb_statement("request_lines"))["id_key"]
        .drop_null()
        .to_pylist()
    )
    sale_counts = Counter(
        row["customer_id"] for row in sales if row["customer_id"] is not None
    )
    flagged_counts = dict(
        erasures.erasure_suppression_screen(spark, tables_dir).collect()
    )
    assert flagged_counts == {
        customer_id: sale_counts[customer_id] for customer_id in flagged_counts
    }
    assert erased_ids & sale_counts.keys() <= flagged_counts.keys()
    assert (
        len(flagged_counts.keys() - erased_ids)
        <= 0.01 * len(sale_counts.keys() - erased_ids) + 3
    )


@pytest.mark.parametrize("size", [1, 50_000])
def test_suppression_screen_is_compact_with_low_false_positive_rate(spark, lake, size):
    customers_df = spark.range(200_000).selectExpr(
        "id AS number", "concat('person-', id) AS id"
    )
    lake.suppression_screen.replace(
        screens.build(customers_df.filter(f"number < {size}"), "id")
    )
    file_contents = [
        file.read_bytes()
        for file in Path(lake.roots.reference).rglob("*")
        if file.is_file()
    ]
    assert sum(map(len, file_contents)) <= 4 * size + 4096
    assert b"person" not in b"".join(file_contents)

    matched_df = screens.filter_by_screen(
        customers_df, "id", lake.suppression_screen.read()
    )
    true_positives, false_positives = matched_df.selectExpr(
        f"count_if(number < {size})", f"count_if(number >= {size})"
    ).first()
    assert true_positives == size
    assert false_positives <= 0.002 * (200_000 - size)
