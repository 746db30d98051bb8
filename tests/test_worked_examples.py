"""Tests for the reports on a small synthetic retail dataset, with hand-calculated expected rows."""

import json
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from feedmill.queries.catalog import all_queries
from tests import odd_tables
from tests.builders import to_json_line, customer, product, collect_sorted, sale

MON, TUE, WED = (date(2024, 1, day) for day in (8, 9, 10))
NOON = datetime(2024, 1, 8, 12, tzinfo=UTC)


def make_feed_rows(dataset: str, *daily_batches: tuple[date, list]) -> list[tuple]:
    """Build feed rows with one file per day, numbering lines from 1 across all files."""
    lines = [
        (f"date={day}/hour=07/{dataset}.json.gz", to_json_line(record))
        for day, records in daily_batches
        for record in records
    ]
    return [(path, line_no, text) for line_no, (path, text) in enumerate(lines, 1)]


def log(*messages: tuple[str, dict]) -> list[tuple]:
    """Build topic log rows, including each message twice to simulate redelivery."""
    values = [
        (topic, json.dumps({"_source_file": "edge", **record}).encode())
        for topic, record in messages
    ]
    return [
        (topic, 0, offset, NOON, None, value)
        for offset, (topic, value) in enumerate(values)
    ] * 2


BASKET = [
    {"sku": "K", "quantity": 2, "total": "10"},
    {"sku": "M", "price": 30, "total": 30},
]
INPUT_TABLES = {
    "product_feed": make_feed_rows(
        "products",
        (MON, [product("K", 4), product("K", 5), product("L", "free", category=None)]),
        (TUE, [product("K", 5), product("K", 6, colour="red")]),
    ),
    "transaction_feed": make_feed_rows(
        "transactions",
        (
            MON,
            [
                sale("t1", total_cost=5.01),
                sale("t2", total_cost=4.98),
                {
                    "transaction_id": "t3",
                    "customer_id": "c2",
                    "purchases": {"products": BASKET, "total_cost": 41},
                },
                sale("t4", "C1", "L"),
                "{",
            ],
        ),
        (WED, [sale("t1", total_cost=5.01), sale("t2", "c3", "S", 2, 8)]),
    ),
    "customer_feed": make_feed_rows(
        "customers",
        (MON, [customer("c2")]),
        (TUE, [customer("c2", "bad", last_name="")]),
    ),
    "erasure_feed": make_feed_rows(
        "erasure-requests",
        (
            MON,
            [
                {"customer-id": "c1", "email": "home@mail.test"},
                {"email": "home@mail.test"},
            ],
        ),
    ),
    "stored_customers": [
        (
            "c1",
            "Ida",
            "Voss",
            "home@mail.test",
            '{"notes": "gate code", "opt_in": false}',
            None,
            None,
        ),
        ("s1", "Rut", "Voss", "home@mail.test", None, None, None),
        ("s2", "Bo", "Voss", "Home@mail.test", None, None, None),
    ],
    "stored_products": [
        ("S", "Spade", "garden", Decimal(3), 1.0, None),
        ("M", "Mop", None, Decimal(30), 1.0, None),
    ],
    "topic_log": log(
        ("transactions", sale("t1", total_cost="5.010")),
        ("transactions", sale("t2", "c3", "S", 2, 8)),
        ("transactions", {"id": "t9", "sku": "K"}),
        ("customers", customer("c4")),
        ("customer", customer("c4")),
        ("erasure", {"customer-id": "c1"}),
    ),
    "run_events": [
        (
            event_id,
            NOON,
            None,
            None,
            "process",
            None,
            None,
            "valid",
            record_count,
            duration_s,
        )
        for event_id, record_count, duration_s in [
            (1, 0, 1.0),
            (2, 10, 3.0),
            (3, 20, 2.0),
            (3, 20, 2.0),
            (4, None, 9.0),
        ]
    ],
}

COST_MISMATCH_ERROR = "Total cost 4.98 does not match expected cost 5.00"
MISSING_FIELD_PREFIX = "Missing required field: "

# Maps each report name to the columns to select, followed by the expected rows in sorted order.
EXPECTED = {
    "validate_records": (
        "msg_offset, record_type, errors",
        (0, "transaction", []),
        (1, "transaction", ["Total cost 8.00 does not match expected cost 6.00"]),
        (
            2,
            "transaction",
            [
                MISSING_FIELD_PREFIX + name
                for name in ("transaction_id", "customer_id", "quantity", "total_cost")
            ],
        ),
        (3, "customer", []),
        (4, "customer", ["Unknown record type: customer"]),
        (5, "erasure", ["Unknown record type: erasure"]),
    ),
    "lookup_customers_by_id": (
        "line_no, found, first_name",
        *[
            (1, True, "Ida"),
            (2, True, "Ida"),
            (3, False, None),
            (4, False, None),
            (6, True, "Ida"),
            (7, False, None),
        ],
    ),
    "lookup_customers_by_email": (
        "id, email, requests",
        ("c1", "home@mail.test", 2),
        ("s1", "home@mail.test", 2),
    ),
    "lookup_products_by_sku": (
        "feed_date, sku, found_in, price",
        (MON, "K", "catalog", 5),
        (MON, "L", "catalog", None),
        (WED, "K", "none", None),
        (WED, "S", "store", 3),
    ),
    "reconcile_costs": (
        "line_no, expected_cost, difference, verdict",
        (1, 5, Decimal("0.01"), "match"),
        (2, 5, Decimal("-0.02"), "mismatch"),
        (3, 10, 0, "match"),
        (4, None, None, "bad_format"),
    ),
    "match_erasure_requests": (
        "line_no, id, matched_by",
        *[
            (1, "c1", "both"),
            (1, "s1", "email"),
            (2, "c1", "email"),
            (2, "s1", "email"),
        ],
    ),
    "error_sample": (
        "sample_no, line_no, message, invalid_lines, few_invalid",
        (1, 2, COST_MISMATCH_ERROR, 3, True),
        (2, 4, "Invalid cost or quantity format", 3, True),
    ),
    "validation_error_log": (
        "dataset, record_id, error_no, message",
        ("customers", "c2", 1, MISSING_FIELD_PREFIX + "last_name"),
        ("customers", "c2", 2, "Invalid email format"),
        ("products", "L", 1, MISSING_FIELD_PREFIX + "category"),
        ("products", "L", 2, "Invalid price format"),
        ("transactions", "t2", 1, COST_MISMATCH_ERROR),
        ("transactions", "t4", 1, "Invalid cost or quantity format"),
    ),
    "daily_quarantine_reasons": (
        "feed_date, left(dataset, 1), reason, line_count, round(share, 2)",
        (MON, "c", "Valid", 1, 1.0),
        (MON, "p", "Invalid price format", 1, 0.33),
        (MON, "p", MISSING_FIELD_PREFIX + "category", 1, 0.33),
        (MON, "p", "Valid", 2, 0.67),
        (MON, "t", "Cost mismatch", 1, 0.2),
        (MON, "t", "Invalid cost or quantity format", 1, 0.2),
        (MON, "t", "Malformed line", 1, 0.2),
        (MON, "t", "Valid", 2, 0.4),
        (TUE, "c", "Invalid email format", 1, 1.0),
        (TUE, "c", MISSING_FIELD_PREFIX + "last_name", 1, 1.0),
        (TUE, "p", "Valid", 2, 1.0),
        (WED, "t", "Valid", 2, 1.0),
    ),
    "basket_total_audit": ("* EXCEPT (source_file)", (3, 2, 41, 40, 30, "mismatch")),
    "transaction_line_items": (
        "line_no, item_no, sku, quantity, double(line_total)",
        *[
            (1, 1, "K", 1, 5.01),
            (2, 1, "K", 1, 4.98),
            (3, 1, "K", 2, 10),
            (3, 2, "M", 1, 30),
            (4, 1, "L", 1, 5),
        ],
        *[(6, 1, "K", 1, 5.01), (7, 1, "S", 2, 8)],
    ),
    "daily_category_revenue": (
        "*",
        (MON, "kitchen", 2, 2, 3, Decimal("15.01")),
        (WED, "unknown", 2, 2, 3, Decimal("13.01")),
    ),
    "customer_spend": (
        "*",
        ("c1", 2, Decimal("10.02"), MON, WED, 2, "masked", None),
        ("c2", 1, 10, MON, MON, 1, "clear", "bad"),
        ("c3", 1, 8, WED, WED, 1, "absent", None),
    ),
    "top_products_daily": (
        "*",
        (MON, 1, "M", None, 1, 30),
        (MON, 2, "K", "Kettle", 3, Decimal("15.01")),
        (WED, 1, "S", None, 2, 8),
        (WED, 2, "K", None, 1, Decimal("5.01")),
    ),
    "duplicate_transactions": (
        "* EXCEPT (first_file)",
        ("t1", 2, 1, "resend", 1, WED),
        ("t2", 2, 2, "conflict", 2, WED),
    ),
    "batch_stream_overlap": (
        "*",
        *[
            ("t1", 2, 1, "same"),
            ("t2", 2, 1, "different"),
            ("t3", 1, 0, "file_only"),
            ("t4", 1, 0, "file_only"),
        ],
        ("t9", 0, 1, "stream_only"),
    ),
    "feed_completeness": (
        "*",
        ("customers", WED, 7, 0, 1.0, "missing"),
        ("erasure-requests", TUE, 7, 0, 2.0, "missing"),
        ("erasure-requests", WED, 7, 0, 2.0, "missing"),
        ("products", WED, 7, 0, 2.5, "missing"),
        ("transactions", TUE, 7, 0, 3.5, "missing"),
    ),
    "product_price_changes": (
        "*",
        ("K", 1, MON, 7, 4, 5, 0.25),
        ("K", 2, TUE, 7, 5, 6, 0.2),
    ),
    "erasure_footprint": ("*", ("c1", True, 0, 3, 2, WED), ("s1", True, 0, 0, 0, None)),
    "fit_run_duration": ("*", pytest.approx(("process", 3, 1.5, 0.05, 0.25))),
    "open_quarantine": (
        "record_id, quarantined_on, standing",
        ("L", MON, "never_valid"),
        ("c2", TUE, "regressed"),
    ),
    "product_store_drift": (
        "sku, listed_price, finding",
        *[("K", 6, "not_stored"), ("M", None, "not_listed"), ("S", None, "not_listed")],
    ),
    "erasure_residual_fields": ("*", ("notes", "string", 1)),
}


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    tables_dir = odd_tables.write(tmp_path_factory.mktemp("shop"), INPUT_TABLES)
    return lambda name: all_queries()[name](spark, tables_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_report(report, name):
    columns, *expected_rows = EXPECTED[name]
    assert (
        collect_sorted(
            report(name).selectExpr(f"struct({columns}) AS shown"), "shown.*"
        )
        == expected_rows
    )


def test_schema_drift(report):
    drift_df = (
        report("feed_schema_drift")
        .filter("field_name IN ('price', 'colour')")
        .drop("dataset")
    )
    assert collect_sorted(drift_df) == [
        ("colour", "string", 1, 0.2, TUE, TUE, True),
        ("price", "number", 4, 0.8, MON, TUE, False),
        ("price", "string", 1, 0.2, MON, MON, False),
    ]


def test_count_duplicate_lines(report):
    duplicate_counts_df = report("resent_lines").filter("new_lines < line_count")
    assert collect_sorted(duplicate_counts_df) == [
        ("products", TUE, 2, 1, 0, 1, 1),
        ("transactions", WED, 2, 1, 0, 1, 2),
    ]
