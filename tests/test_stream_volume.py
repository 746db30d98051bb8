"""Tests for micro-batch shuffle and storage volume, using synthetic messages."""

import json

from pyspark.sql.functions import expr

from feedmill.datasets import CUSTOMERS, MESSAGE_SCHEMA, PRODUCTS, TRANSACTIONS
from feedmill.functions import json_text
from feedmill.operators import keyed, records
from feedmill.sources.brokers import FileBroker
from feedmill.sources.scratch import stored
from feedmill.streaming.offsets import SeenOffsets
from tests.builders import (
    collect_in_line_order,
    customer,
    create_df,
    incompressible_text,
    create_parsed_df,
    product,
    collect_sorted,
    sale,
)


def test_offset_deduplication_does_not_shuffle_payloads(
    spark, tmp_path, shuffled_bytes
):
    rows = [
        (PRODUCTS, 0, offset, None, None, incompressible_text(offset, 1000).encode())
        for offset in range(2000)
    ]
    messages_df = stored(create_df(spark, rows, MESSAGE_SCHEMA))
    SeenOffsets(spark, str(tmp_path), 0).add(messages_df.filter("msg_offset < 10"))

    def deduplicate():
        unseen_df = SeenOffsets(spark, str(tmp_path), 1).new_among(messages_df, stored)
        assert collect_sorted(unseen_df) == rows[10:]

    assert shuffled_bytes(deduplicate) < 100_000


def test_drop_fields_fast_path_matches_general_path(spark):
    plain_lines = [
        '{"tag":1}',
        ' { "a" : -1.50e+3 ,\t"tag" : "x, y" , "" : null }\r\n',
        r'{"tag": [1, {"b": "]"}], "other": 2, "tags": "\\", "c": "\"tag\": 1, } é "}',
        '{"a": {"tag": [ 1, 2 ], "tag": { }}, "b c": [ ], "other": true, "tag": {"a": "{"}}',
    ]
    fallback_lines = [
        "{ }",
        '{"a": 1, "tag": 2, "a": 3}',
        r'{"t\u0061g": 1, "a": 2}',
        '{"a": [[[1]]], "tag": 2}',
    ]
    fields_to_drop = ["tag", "other"]
    parsed_df = create_parsed_df(spark, plain_lines + fallback_lines)
    is_plain = expr(json_text.is_plain_object("line_text", "size(record)"))
    assert collect_in_line_order(parsed_df, is_plain) == [(True,)] * len(
        plain_lines
    ) + [(False,)] * len(fallback_lines)
    general_path_rows = collect_in_line_order(
        parsed_df, expr(json_text.drop_members("line_text", fields_to_drop))
    )
    assert (
        collect_in_line_order(parsed_df, records.record_members(fields_to_drop))
        == general_path_rows
    )
    assert general_path_rows[:2] == [("",), ('"a":-1.50e+3,"":null',)]


def test_as_of_lookup_shuffles_input_rows_once(spark, shuffled_bytes):
    rows = [(i % 2000, i, incompressible_text(i, 1000)) for i in range(4000)]
    input_df = stored(create_df(spark, rows, "key long, time long, note string"))
    lookup_df = stored(spark.range(4000).selectExpr("id AS key", "-id AS price"))
    changes_df = spark.range(2000).selectExpr(
        "id AS key", "2000L AS time", "id AS price"
    )

    def run_lookup():
        result_df = keyed.lookup_as_of(
            input_df, lookup_df, changes_df, "key", "time", expr("time div 10"), stored
        )
        expected = [
            (time, note, key if time >= 2000 else -key) for key, time, note in rows
        ]
        assert collect_sorted(result_df, "time", "note", "price") == expected

    assert shuffled_bytes(run_lookup) < 1.5 * 4000 * 1000


def test_as_of_lookup_returns_effective_value_for_long_and_short_histories(spark):
    history_lengths = {
        "busy": keyed.SHORT_HISTORY_THRESHOLD + 1,
        "calm": keyed.SHORT_HISTORY_THRESHOLD,
        "new": 1,
        "new and busy": 100,
    }
    changes = [
        (key, 3 * step + 2, step)
        for key, length in history_lengths.items()
        for step in range(length)
    ]
    initial_prices = {"busy": -1, "calm": -2, "unchanged": -3}
    lookups = [
        (key, time)
        for key in (None, *sorted({*history_lengths, *initial_prices, "unknown"}))
        for time in range(0, 320, 7)
    ]
    result_df = keyed.lookup_as_of(
        create_df(spark, lookups * 2, "key string, time long"),
        create_df(spark, initial_prices.items(), "key string, price long"),
        create_df(spark, changes, "key string, time long, price long"),
        "key",
        "time",
        expr("time div 10"),
        stored,
    )

    def get_price_as_of(key, time):
        return max(
            (
                price
                for change_key, valid_from, price in changes
                if change_key == key and valid_from <= time
            ),
            default=initial_prices.get(key),
        )

    assert collect_sorted(result_df, "key", "time", "price") == [
        (*row, get_price_as_of(*row)) for row in lookups for _ in range(2)
    ]
