"""Tests for JSON parsing, field semantics and partition paths. The malformed lines are synthetic."""

import json
import zlib
from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql.functions import crc32, expr, isnotnull, lit, struct

from feedmill.functions import emails, fields, paths
from feedmill.operators import records
from tests.builders import collect_in_line_order, create_df, create_parsed_df


def evaluate_field_cases(spark, cases: dict, field_fn) -> dict:
    parsed_df = create_parsed_df(spark, [f'{{"v": {value}}}' for value in cases])
    return {
        case: value
        for case, (value,) in zip(
            cases, collect_in_line_order(parsed_df, field_fn("record.v"))
        )
    }


def test_record_must_be_exactly_one_json_object(spark):
    valid_lines = [
        "{}",
        ' \t{"a": [1, {"b": null}]}\r',
        '{"a": "}]"}',
        '{"a": {"b": 1, "b": 2}}',
    ]
    invalid_lines = [
        "",
        " ",
        "null",
        "[{}]",
        '"{}"',
        "{",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{},1]",
        '{"a":1,}',
        "{'a':1}",
    ]
    invalid_lines += [
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": "tab\there"}',
        "{a: 1}",
        "{} // note",
    ]
    actual = collect_in_line_order(
        create_parsed_df(spark, valid_lines + invalid_lines), isnotnull("record")
    )
    assert actual == [(True,)] * len(valid_lines) + [(False,)] * len(invalid_lines)


def test_parses_oversized_and_deeply_nested_records(spark):
    long_key = "k" * 50_001
    nested_array = "[" * 20_000 + '"] ,"' + "]" * 20_000
    members = [f'"v":"{"s" * 20_000_001}"', f'"{long_key}":1,"v":{{"{long_key}":2}}']
    members += [f'"v":{nested_array}', f'"v":{"9" * 1001}']
    valid_lines = [
        f' {{"id": "old", {member} , "i\\u0064": "é"}}' for member in members
    ]
    invalid_lines = [
        f"{valid_lines[2]},{{}}",
        f'{valid_lines[2]},"a":1',
        valid_lines[2][:-1],
    ]
    invalid_lines += [
        valid_lines[2].replace("] ,", "\\q"),
        valid_lines[3].replace(":9", ":09"),
    ]
    value_col = fields.text("record.v")
    other_fields_col = records.other_fields(["id"])
    actual = collect_in_line_order(
        create_parsed_df(spark, [*valid_lines, *invalid_lines, nested_array]),
        "is_json",
        fields.text("record.id"),
        records.if_record(
            struct(
                F.length(value_col),
                fields.json_type("record.v"),
                crc32(other_fields_col),
            )
        ),
    )
    expected_values = zip(
        (20_000_001, 50_007, len(nested_array), 1001),
        ("string", "object", "array", "number"),
        members,
    )
    assert actual[:4] == [
        (True, "é", (length, json_type, zlib.crc32(f"{{{text}}}".encode())))
        for length, json_type, text in expected_values
    ]
    assert actual[4:] == [(False, None, None)] * len(invalid_lines) + [
        (True, None, None)
    ]


def test_preserves_numbers_exceeding_variant_limits(spark):
    ids = ["1" * 39 + digit for digit in "23"]
    fraction = "0." + "1234" * 11
    parsed_df = create_parsed_df(
        spark,
        [
            f'{{"id": {key}, "tag": 0, "z": [1e400, {{"b": {fraction}, "a": 1.0}}]}}'
            for key in ids
        ],
    )
    assert collect_in_line_order(
        parsed_df, fields.key("record.id"), records.record_json({"tag": lit(1)})
    ) == [
        (key, f'{{"id":{key},"z":[1e400,{{"b":{fraction},"a":1.0}}],"tag":1}}')
        for key in ids
    ]


def test_duplicate_keys_use_last_value_and_are_case_sensitive(spark):
    parsed_df = create_parsed_df(
        spark,
        ['{"id": "a", "ID": "x", "id": "b"}', '{"id": "a", "id": null}', '{"ID": "x"}'],
    )
    assert collect_in_line_order(
        parsed_df, fields.text("record.id"), records.record_json()
    ) == [
        ("b", '{"ID":"x","id":"b"}'),
        (None, '{"id":null}'),
        (None, '{"ID": "x"}'),
    ]


def test_converts_json_values_to_text(spark):
    cases = {
        '" a "': " a ",
        r'"é"': "é",
        "123": "123",
        "100.0": "100.0",
        "1.5": "1.5",
        "null": None,
    }
    cases |= {
        "true": "true",
        '[1, "x"]': '[1,"x"]',
        '{"k": {}}': '{"k":{}}',
        "12345678901234567890": "12345678901234567890",
    }
    assert evaluate_field_cases(spark, cases, fields.text) == cases


def test_is_filled_rejects_falsy_values(spark):
    cases = dict.fromkeys(
        ["null", '""', "0", "-0", "0.0", "0e5", "-0e0", "false", "[ ]", "{ }"], False
    )
    cases |= dict.fromkeys(
        [
            '" "',
            '"0"',
            '"false"',
            '"[]"',
            '"null"',
            "true",
            "0.1",
            "[0]",
            '{"a": null}',
        ],
        True,
    )
    assert evaluate_field_cases(spark, cases, fields.is_filled) == cases


def test_parses_amounts_as_exact_decimals(spark):
    valid_amounts = {
        "19.99": "19.99",
        '" 19.99 "': "19.99",
        '"99.94999999999999"': "99.95",
        "0.0000005": "0.000001",
        "-0.0000005": "-0.000001",
        "0.00000049999999999999999999": "0",
        "999999999999.999999": "999999999999.999999",
        "25E-1": "2.5",
        '"1e+0002"': "100",
        '"1e-999999999"': "0",
        '"0e999"': "0",
    }
    invalid_amounts = [
        "1e12",
        '"1e999999999"',
        "1e400",
        "true",
        "null",
        "[1]",
        '""',
        '"+1"',
        '"01"',
        '".5"',
        '"1."',
        '"1,5"',
        '"NaN"',
        r'"1\n"',
    ]
    cases = {
        **{case: Decimal(value) for case, value in valid_amounts.items()},
        **dict.fromkeys(invalid_amounts),
    }
    assert evaluate_field_cases(spark, cases, fields.amount) == cases


def test_field_overrides_replace_old_values_and_preserve_other_fields(spark):
    parsed_df = create_parsed_df(
        spark,
        [
            '{ "a": 1.50 }',
            "{ }",
            '{"tag": "old", "a": null, "tag": "older"}',
            '{"gone": 1}',
            "broken",
        ],
    )
    tagged_lines = [
        text
        for (text,) in collect_in_line_order(
            parsed_df,
            records.record_json({"tag": lit('n"ew'), "gone": expr("string(NULL)")}),
        )
    ]
    assert tagged_lines[0] == '{"a": 1.50,"tag":"n\\"ew"}'
    assert [json.loads(text) for text in tagged_lines[1:4]] == [
        {"tag": 'n"ew'},
        {"a": None, "tag": 'n"ew'},
        {"tag": 'n"ew'},
    ]
    assert "old" not in tagged_lines[2] and tagged_lines[4] is None


def test_extracts_partition_values_from_paths(spark):
    day = date(2024, 2, 29)
    cases = {
        "in/date=2024-02-29/hour=07/a.json.gz": (day, 7, "2024-02-29", "07"),
        "date=2024-02-29\\hour=7\\a.json.gz": (day, 7, "2024-02-29", "07"),
        "hour=23/date=2024-02-29/date=2020-01-01": (day, 23, "2024-02-29", "23"),
        "date=soon/date=2024-02-29/hour=1/a": (None, None, "soon", "01"),
        "date=2023-02-29/hour=1/a": (None, None, "2023-02-29", "01"),
        "date=2024-2-9/hour=1/a": (None, None, "2024-2-9", "01"),
        "date=2024-02-29/hour=24/a": (None, None, "2024-02-29", "24"),
        "date=2024-02-29/hour=007/a": (None, None, "2024-02-29", "007"),
        "date=2024-02-29/hour=/a": (None, None, "2024-02-29", ""),
        "date=2024-02-29/a": (None, None, "unknown", "unknown"),
        "update=2024-02-29/hour=1/a": (None, None, "unknown", "unknown"),
    }
    paths_df = records.with_feed_time(
        create_df(spark, [(path,) for path in cases], "source_file string")
    )
    actual = (
        paths_df.withColumns(paths.path_folders("source_file"))
        .drop("hour_digits")
        .collect()
    )
    assert {row[0]: row[1:] for row in actual} == cases


def test_email_validation(spark):
    cases = dict.fromkeys(["a.b+c@x-y.test", "A@B.CO", "a@b.co\n"], True)
    cases |= dict.fromkeys(
        [
            None,
            "",
            "a@b",
            "a@b.c",
            " a@b.co",
            "a@b.co\r",
            "a@b.co\n\n",
            "é@b.co",
            "x\na@b.co",
        ],
        False,
    )
    emails_df = create_df(spark, [(email,) for email in cases], "email string")
    assert (
        dict(emails_df.select("email", emails.is_valid_email("email")).collect())
        == cases
    )
