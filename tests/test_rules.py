"""Table-driven tests for the validation and normalization rules."""

from decimal import Decimal

from feedmill.operators import customers, erasure, products, transactions
from tests.builders import (
    collect_in_line_order,
    customer,
    create_parsed_df,
    product,
    sale,
)


def missing_field_errors(*names: str) -> list[str]:
    return [f"Missing required field: {name}" for name in names]


def assert_errors(validate, cases):
    lines, expected = zip(*cases)
    assert [
        errors for (errors,) in collect_in_line_order(validate(lines), "errors")
    ] == list(expected)


def test_customer_errors(spark):
    cases = [
        (customer("c1"), []),
        (
            customer("c2", "no-at-sign", last_name=""),
            [*missing_field_errors("last_name"), "Invalid email format"],
        ),
        (customer(0, "a@mail.test"), missing_field_errors("id")),
        (customer("c3", 42), ["Invalid email format"]),
        ({}, missing_field_errors("id", "first_name", "last_name", "email")),
        ("not json", None),
    ]
    assert_errors(lambda lines: customers.check(create_parsed_df(spark, lines)), cases)


def test_product_errors(spark):
    non_positive_errors = [
        "Price must be positive",
        "Popularity must be greater than 0",
    ]
    cases = [
        (product("K", "12.5", name=""), []),
        (
            product("K", -3, popularity=0, category=None),
            [*missing_field_errors("category"), *non_positive_errors],
        ),
        (
            product("K", "n/a", popularity=True),
            ["Invalid price format", "Invalid popularity format"],
        ),
        ({}, missing_field_errors("sku", "name", "price", "category", "popularity")),
    ]
    assert_errors(lambda lines: products.check(create_parsed_df(spark, lines)), cases)


def test_transaction_errors_use_latest_daily_listing(spark):
    listings = [
        product("K", 1),
        product("K", 12.49, category=None),
        product("odd", "n/a"),
    ]
    catalog_df = products.build_daily_catalog(
        products.check(create_parsed_df(spark, listings))
    )
    cases = [
        (sale("t", quantity=2, total_cost=24.98), []),
        (sale("t", quantity=2, total_cost=24.99), []),
        (
            sale("t", quantity=2, total_cost=25),
            ["Total cost 25.00 does not match expected cost 24.98"],
        ),
        (
            sale("t", quantity=-0.5, total_cost=0),
            ["Total cost 0.00 does not match expected cost -6.245"],
        ),
        (sale("t", quantity="two"), ["Invalid cost or quantity format"]),
        (sale("t", sku="odd"), ["Invalid cost or quantity format"]),
        (sale("t", sku="unlisted", quantity="two"), []),
        (
            sale(None, total_cost=None),
            missing_field_errors("transaction_id", "total_cost"),
        ),
        (
            {"id": "t", "items": "x", "sku": "K"},
            missing_field_errors("sku", "quantity", "total_cost"),
        ),
        ({}, ["Could not normalize transaction structure"]),
        ("[]", None),
    ]
    assert_errors(
        lambda lines: transactions.validate(create_parsed_df(spark, lines), catalog_df),
        cases,
    )


def test_normalization(spark):
    all_nulls = (None,) * 5
    cases = [
        (sale("t", items=[{"sku": "other"}], purchases=None), ("t", "c1", "K", 1, 5)),
        (
            {
                "id": "t",
                "customer": {"id": 4},
                "items": [{"product_id": "A", "quantity": 2, "price": 5}, {}],
            },
            ("t", "4", "A", 2, 10),
        ),
        (
            {"order_id": "t", "user_id": "u", "sku": "A", "quantity": 3, "price": 5},
            ("t", "u", "A", 3, 5),
        ),
        ({"customer_id": "c", "sku": "A"}, ("c", "c", "A", 1, 0)),
        (
            {"n_id": 7, "z_id": "z", "a_id": "a", "username": "u", "sku": "A"},
            ("z", "u", "A", 1, 0),
        ),
        (
            {"id": "t", "purchases": {"products": [{"sku": ""}], "total_cost": 9}},
            ("t", "unknown", "unknown", 1, 0),
        ),
        (
            {
                "id": "t",
                "purchases": {"products": []},
                "items": [{"sku": "A", "total": "5"}],
            },
            ("t", "unknown", "A", 1, 5),
        ),
        (
            {
                "transaction_id": None,
                "id": "t",
                "customer_id": None,
                "user_id": "u",
                "sku": "A",
            },
            (None, None, "A", 1, 0),
        ),
        (
            {"id": "t", "items": [{"sku": "A", "quantity": 2, "price": "1.25"}]},
            ("t", "unknown", "A", 2, Decimal("2.5")),
        ),
        (
            {"id": "t", "items": [{"sku": "A", "quantity": None, "price": 5}]},
            ("t", "unknown", "A", None, None),
        ),
        ({"id": "t", "items": {"sku": "A"}}, ("t", "unknown", None, None, None)),
        ({"id": "t", "items": ["A"], "sku": "A"}, all_nulls),
        ({"id": "t", "purchases": None, "sku": "A"}, all_nulls),
        ({"id": "t"}, all_nulls),
        ({"sku": "A"}, all_nulls),
    ]
    lines, expected = zip(*cases)
    assert collect_in_line_order(
        transactions.normalize(create_parsed_df(spark, lines)), *transactions.FIELDS
    ) == list(expected)


def test_erasure_request_classification(spark):
    missing_identifier_errors = [
        "Erasure request must include at least one of customer-id or email"
    ]
    cases = [
        ({"customer-id": 12}, (True, [], "successful")),
        (
            {"customer-id": 0, "email": ""},
            (False, missing_identifier_errors, "successful"),
        ),
        ({"email": "invalid-email"}, (True, ["Invalid email format"], "successful")),
        (
            {"customer-id": "", "email": "invalid-email"},
            (True, ["Invalid email format"], "failed"),
        ),
        ("{", (False, None, "failed")),
    ]
    lines, expected = zip(*cases)
    assert collect_in_line_order(
        erasure.check(create_parsed_df(spark, lines)), "actionable", "errors", "outcome"
    ) == list(expected)
