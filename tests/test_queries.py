"""Compare queries with their DuckDB reference SQL on sample and edge-case tables, and test empty inputs."""

import pytest

from feedmill.queries import intake, stores, validation
from feedmill.queries.catalog import SQL_FOLDER, all_queries, build_duckdb_statement
from tests.comparison import (
    assert_messages_encode_feeds,
    assert_same_rows,
    to_canonical_json,
    run_duckdb_query,
    run_reference_query,
)

QUERIES = all_queries()
REFERENCE_SQL_NAMES = sorted(file.stem for file in SQL_FOLDER.glob("*.sql"))


@pytest.mark.parametrize("tables", ["odd_dir", "small_dir"])
@pytest.mark.parametrize("name", REFERENCE_SQL_NAMES)
def test_query_matches_reference_sql(spark, request, name, tables):
    tables_dir = request.getfixturevalue(tables)
    assert_same_rows(
        QUERIES[name](spark, tables_dir),
        run_duckdb_query(tables_dir, build_duckdb_statement(name)),
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []


def test_encoded_messages_include_record_key_and_source(spark, odd_dir):
    assert_messages_encode_feeds(intake.encode_messages(spark, odd_dir), odd_dir)


@pytest.mark.parametrize("override", [None, 'else"where'])
def test_tag_source_file_overwrites_existing_tag(spark, odd_dir, override):
    expected = {
        (row["source_file"], row["line_no"]): to_canonical_json(
            row["line_text"], _source_file=override or row["source_file"]
        )
        for row in run_reference_query(odd_dir, "sale_records")
    }
    tagged_rows = validation.tag_source_file(spark, odd_dir, override).collect()
    assert {
        row[:2]: to_canonical_json(row.record_json) for row in tagged_rows
    } == expected


@pytest.mark.parametrize(
    ("query", "source", "quarantined"),
    [
        (stores.write_valid, "product_records", False),
        (stores.write_quarantine, "customer_records", True),
    ],
)
def test_zone_writes_preserve_complete_records(
    spark, odd_dir, query, source, quarantined
):
    expected = [
        (
            row["feed_date"],
            row["feed_hour"],
            to_canonical_json(row["line_text"], _errors=row["errors"] or None),
        )
        for row in run_reference_query(odd_dir, source)
        if bool(row["errors"]) == quarantined
    ]
    actual = [
        (row.feed_date, row.feed_hour, to_canonical_json(row.record_json))
        for row in query(spark, odd_dir).collect()
    ]
    assert sorted(actual) == sorted(expected)


def test_snapshot_preserves_descriptions_and_unknown_fields(spark, small_dir):
    listings = run_reference_query(small_dir, "product_records")
    latest_partition = max((row["feed_date"], row["feed_hour"]) for row in listings)
    known_fields = dict.fromkeys(["sku", "name", "category", "price", "popularity"])
    expected = [
        to_canonical_json(row["line_text"], **known_fields)
        for row in listings
        if not row["errors"]
        and (row["feed_date"], row["feed_hour"]) == latest_partition
    ]
    snapshot = stores.write_product_snapshot(spark, small_dir).collect()
    assert sorted(
        to_canonical_json(row.other_fields or {}, description=row.description)
        for row in snapshot
    ) == sorted(expected)
