"""Helpers for comparing Spark results with DuckDB queries over the same tables."""

import json
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from feedmill.queries.catalog import build_duckdb_statement


def run_duckdb_query(tables_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(tables_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
            )
        return pa.table(connection.sql(statement))


def assert_same_rows(result_df: DataFrame, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order. Only doubles are compared with a tolerance."""
    actual = result_df.toArrow()
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"


def run_reference_query(tables_dir: str, query_name: str) -> list[dict]:
    return run_duckdb_query(tables_dir, build_duckdb_statement(query_name)).to_pylist()


def to_canonical_json(record: dict | str, **overrides) -> str:
    """Serialize the record as canonical JSON with the overrides applied. An override of None removes the field."""
    values = json.loads(record, parse_int=float) if isinstance(record, str) else record
    unchanged = {name: value for name, value in values.items() if name not in overrides}
    return json.dumps(
        {
            **unchanged,
            **{name: value for name, value in overrides.items() if value is not None},
        },
        sort_keys=True,
    )


def assert_messages_encode_feeds(messages_df: DataFrame, tables_dir: str) -> None:
    """Assert that each record has one correctly keyed message whose value decodes to the record and its source file."""
    expected = [
        (
            topic,
            source_file,
            position,
            key,
            to_canonical_json(line, _source_file=source_file),
        )
        for topic, source_file, position, key, line in map(
            dict.values, run_reference_query(tables_dir, "message_keys")
        )
    ]
    assert sorted(
        (*row[:4], to_canonical_json(row.msg_value)) for row in messages_df.collect()
    ) == sorted(expected)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    non_float_indices = [
        i
        for i, field in enumerate(table.schema)
        if not pa.types.is_floating(field.type)
    ]
    sort_indices = [
        *non_float_indices,
        *(i for i in range(table.num_columns) if i not in non_float_indices),
    ]
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in sort_indices]
    )


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return type(got) is type(wanted) and got == wanted
