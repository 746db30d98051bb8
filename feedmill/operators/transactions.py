"""Normalize sales from every source schema to five canonical fields, and validate them against prices and customers.

Large constant expressions are cached, since building one takes hundreds of calls into the JVM.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    format_string,
    isnotnull,
    isnull,
    lit,
    startswith,
    try_variant_get,
    when,
)

from feedmill.functions import fields, money
from feedmill.operators import keyed, records

KEY_FIELDS = ("transaction_id", "customer_id", "sku")
AMOUNT_FIELDS = ("quantity", "total_cost")
FIELDS = (*KEY_FIELDS, *AMOUNT_FIELDS)
CONTENT_FIELDS = FIELDS[1:]
FLAG_COLUMNS = ("rejected", "unknown_sku", "unknown_customer")

# Placeholder for a customer ID or SKU that is absent from the record.
UNKNOWN = "unknown"

NOT_NORMALIZED_MESSAGE = "Could not normalize transaction structure"
INVALID_AMOUNT_MESSAGE = "Invalid cost or quantity format"
COST_MISMATCH_MESSAGE = "Total cost %s does not match expected cost %s"
UNKNOWN_CUSTOMER_MESSAGE = "Customer ID %s not found"
UNKNOWN_SKU_MESSAGE = "Product SKU %s not found"

_ITEM_SCHEMA = "struct<sku:variant, product_id:variant, quantity:variant, price:variant, total:variant>"


def normalize(parsed: DataFrame) -> DataFrame:
    """Add the five canonical fields, regardless of the record's source schema.

    A ``flat`` record already has all five keys and is used as is. Otherwise IDs are resolved from their aliases, and
    the product comes from the first item of the ``basket`` (``purchases.products`` or ``items``), falling back
    to the top level. A fallback applies only if a key is absent: an explicit null stays null.

    ``given`` holds the five raw values, and is null unless the record was ``normalized``. A sale is ``complete`` if
    none of them is ``missing``. A non-numeric amount is parsed as null, but does not count as missing.
    """
    extracted = parsed.selectExpr(
        "*",
        " AND ".join(f"record.{name} IS NOT NULL" for name in FIELDS) + " AS flat",
        "try_variant_get(record.purchases, '$.products') AS _products",
    )
    extracted = extracted.withColumn("basket", _extract_basket()).withColumns(
        _first_item_and_id()
    )
    return _with_canonical_fields(extracted, _normalized_values()).drop(
        "_products", "_item", "_id"
    )


def explode_line_items(sales: DataFrame) -> DataFrame:
    """Return one row per item of each normalized sale, with its ``item_no, sku, quantity, line_total``."""
    explode_expr = f"posexplode_outer(try_variant_get(basket, '$', 'array<{_ITEM_SCHEMA}>')) AS (_place, _item)"
    items = (
        sales.filter("normalized")
        .selectExpr("*", explode_expr)
        .filter("_place IS NULL OR _item IS NOT NULL")
    )
    in_basket = isnotnull("_place")
    item_columns = {
        f"_{name}": coalesce(when(in_basket, value), f"given.{name}")
        for name, value in _item_values().items()
    }
    return (
        records.with_columns_evaluated_once(items, item_columns)
        .withColumns(
            {
                "item_no": expr("coalesce(_place, 0) + 1"),
                "sku": fields.text("_sku"),
                "quantity": fields.amount("_quantity"),
                "line_total": fields.amount("_total_cost"),
            }
        )
        .drop("_place", "_item", *item_columns)
    )


def with_prices(
    sales: DataFrame,
    catalog: DataFrame,
    join_keys: Sequence[str] = ("feed_date", "sku"),
) -> DataFrame:
    """Add the catalog's ``price`` and ``category``, and ``listed``, which is null for SKUs not in the catalog."""
    return keyed.lookup(
        sales,
        catalog.selectExpr(*join_keys, "price", "category", "true AS listed"),
        join_keys,
    )


def with_errors(priced: DataFrame) -> DataFrame:
    """Add ``errors`` to priced sales. The cost is validated only for complete sales with a listed SKU."""
    return priced.withColumn("errors", when(expr("is_record"), _errors()))


def validate(parsed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Normalize the lines and validate them against the daily catalog, adding ``errors``."""
    return with_errors(with_prices(normalize(parsed), catalog))


def validate_without_normalizing(parsed: DataFrame, store: DataFrame) -> DataFrame:
    """Validate the five top-level fields against the product store with no fallbacks, adding ``errors``."""
    sales = _with_canonical_fields(parsed, records.if_record(_top_level_values()))
    return with_errors(with_prices(sales, store, ["sku"]))


def is_cost_mismatch(message: Column | str) -> Column:
    return startswith(message, lit(COST_MISMATCH_MESSAGE.partition("%")[0]))


def with_customer_check(
    sales: DataFrame, first_seen: DataFrame, time_column: str = "feed_date"
) -> DataFrame:
    """Add ``unknown_customer``, true for complete sales whose customer was not known as of ``time_column``."""
    joined = keyed.lookup(
        sales, first_seen.withColumn("_known", lit(True)), ["customer_id"]
    )
    unknown_expr = f"complete AND (_known IS NULL OR (known_from > {time_column}) IS TRUE) AS unknown_customer"
    return joined.selectExpr("* EXCEPT (_known)", unknown_expr)


def with_sku_check(priced: DataFrame) -> DataFrame:
    """Add ``unknown_sku``, true for complete sales that skip the cost check because their SKU is not listed."""
    return priced.withColumn("unknown_sku", expr("complete AND listed IS NULL"))


@cache
def warnings() -> Column:
    """Return the warning messages from the customer and SKU checks. Warnings never quarantine a sale."""
    return records.evaluate_rules(
        [
            (
                expr("unknown_customer"),
                format_string(UNKNOWN_CUSTOMER_MESSAGE, "customer_id"),
            ),
            (expr("unknown_sku"), format_string(UNKNOWN_SKU_MESSAGE, "sku")),
        ]
    )


def to_drafts(
    sales: DataFrame, origin: Iterable[str], passthrough: Sequence[str]
) -> DataFrame:
    """Project normalized sales to the validation inputs, the ``passthrough`` columns and the output JSON ``members``.

    A parsed sale holds several copies of its content, which the price and customer joins would otherwise shuffle.
    Flat records keep their extra fields, and records that cannot be normalized stay unchanged, except that existing
    values of the tags that ``with_document`` sets for this ``origin`` are removed.
    """
    normalized_members = fields.named_json_members(
        {name: f"given.{name}" for name in FIELDS}
    )
    raw_members = records.if_record(
        records.record_members(["_source_file", *origin, "_errors", "_warnings"])
    )
    members = coalesce(
        when(expr("normalized AND NOT flat"), normalized_members), raw_members
    )
    return sales.select(
        *passthrough,
        "is_record",
        "normalized",
        "complete",
        "missing",
        *CONTENT_FIELDS,
        members.alias("members"),
    )


def find_violations(
    drafts: DataFrame, catalog: DataFrame, first_seen: DataFrame
) -> DataFrame:
    """Return one row per failed check, with the draft's ``row_no`` and that check's ``FLAG_COLUMNS`` and ``errors``.

    Each check shuffles only the keys and amounts that it compares. The drafts are read twice.
    """
    priced = with_sku_check(with_errors(with_prices(drafts, catalog)))
    product_checks = priced.selectExpr(
        "row_no", "errors", f"{records.IS_QUARANTINED} AS rejected", "unknown_sku"
    )
    customer_checks = with_customer_check(drafts, first_seen).select(
        "row_no", "unknown_customer"
    )
    return product_checks.unionByName(customer_checks, allowMissingColumns=True).filter(
        " OR ".join(FLAG_COLUMNS)
    )


def with_faults(
    flagged: DataFrame, found: DataFrame, keep: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Add ``errors`` to drafts that have ``FLAG_COLUMNS``. Only rejected rows are shuffled and passed to ``keep``."""
    no_errors = expr("IF(is_record, cast(array() AS array<string>), NULL)")
    not_rejected = flagged.filter("NOT rejected").withColumn("errors", no_errors)
    rejected = flagged.filter("rejected").join(
        found.filter("rejected").select("row_no", "errors"), "row_no"
    )
    return not_rejected.unionByName(keep(rejected))


def with_document(checked: DataFrame, origin: Mapping[str, Column]) -> DataFrame:
    """Add a draft's ``document``, the JSON line tagged with its source file, ``origin``, errors and warnings."""
    tags = {
        "_source_file": expr("source_file"),
        **origin,
        **records.error_tag(),
        "_warnings": when(expr("unknown_customer OR unknown_sku"), warnings()),
    }
    return checked.withColumn(
        "document",
        when(expr("is_record"), records.build_tagged_json(col("members"), tags)),
    )


def with_stored_fields(zone_records: DataFrame) -> DataFrame:
    """Add the columns of ``normalize`` and the ``source_file`` to records read back from a zone."""
    is_normalized = expr(f"NOT array_contains(errors, '{NOT_NORMALIZED_MESSAGE}')")
    sales = _with_canonical_fields(
        zone_records, when(is_normalized, _top_level_values())
    )
    return sales.withColumn("source_file", fields.text("record._source_file"))


@cache
def _errors() -> Column:
    cost_matches = money.is_within_tolerance("total_cost", "price * quantity")
    mismatch_message = format_string(
        COST_MISMATCH_MESSAGE,
        money.format_amount("total_cost"),
        money.format_amount("price * quantity"),
    )
    return coalesce(
        when(expr("NOT normalized"), array(lit(NOT_NORMALIZED_MESSAGE))),
        expr("IF(complete AND listed, NULL, missing)"),
        records.evaluate_rules(
            [
                (isnull(cost_matches), INVALID_AMOUNT_MESSAGE),
                (~cost_matches, mismatch_message),
            ]
        ),
    )


def _with_canonical_fields(df: DataFrame, raw_values: Column) -> DataFrame:
    typed = records.with_columns_evaluated_once(df, {"given": raw_values}).withColumns(
        _typed_field_columns()
    )
    return typed.withColumn("complete", expr("array_size(missing) = 0"))


@cache
def _typed_field_columns() -> dict[str, Column]:
    return {
        "is_record": isnotnull("record"),
        "normalized": isnotnull("given"),
        **{name: fields.text(f"given.{name}") for name in KEY_FIELDS},
        **{name: fields.amount(f"given.{name}") for name in AMOUNT_FIELDS},
        "missing": records.evaluate_rules(
            (fields.is_null(f"given.{f}"), records.missing_field_message(f))
            for f in FIELDS
        ),
    }


def _top_level_values() -> Column:
    return records.named_struct({name: expr(f"record.{name}") for name in FIELDS})


@cache
def _extract_basket() -> Column:
    return when(
        expr("NOT flat"), coalesce(_as_basket("_products"), _as_basket("record.items"))
    )


@cache
def _first_item_and_id() -> dict[str, Column]:
    return {
        "_item": try_variant_get("basket", "$[0]", _ITEM_SCHEMA),
        "_id": coalesce(
            "record.transaction_id",
            "record.id",
            _first_matching_string("endswith(name, 'id')"),
        ),
    }


@cache
def _normalized_values() -> Column:
    customer_id = coalesce(
        "record.customer_id",
        expr("try_variant_get(record.customer, '$.id')"),
        "record.user_id",
        _first_matching_string(
            "startswith(name, 'customer') OR startswith(name, 'user')"
        ),
        _variant_literal(f"'{UNKNOWN}'"),
    )
    top_level = {
        "sku": expr("record.sku"),
        "quantity": coalesce("record.quantity", _variant_literal("1")),
        "total_cost": coalesce(
            "record.total_cost", "record.price", _variant_literal("0")
        ),
    }
    product_values = {
        name: coalesce(
            when(isnull("basket"), top_level[name]), when(isnotnull("_item"), value)
        )
        for name, value in _item_values().items()
    }
    # A non-array basket leaves the product fields null, but an array must start with an object.
    can_normalize = expr("""
        flat OR (_id IS NOT NULL AND NOT is_variant_null(record.purchases) AND
                 IF(basket IS NULL, record.sku IS NOT NULL,
                    _item IS NOT NULL OR try_variant_get(basket, '$[0]') IS NULL))""")
    return when(
        can_normalize,
        records.named_struct(
            {
                "transaction_id": expr("_id"),
                "customer_id": customer_id,
                **product_values,
            }
        ),
    )


def _variant_literal(sql: str) -> Column:
    return expr(f"cast({sql} AS variant)")


def _if_filled(value: str) -> Column:
    return when(fields.is_filled(value), expr(value))


def _as_basket(value: str) -> Column:
    # Fast path: checking for a first item avoids serializing a typical basket to text.
    has_item = f"try_variant_get({value}, '$[0]', 'struct<>') IS NOT NULL"
    return coalesce(expr(f"IF({has_item}, {value}, NULL)"), _if_filled(value))


def _first_matching_string(name_predicate: str) -> Column:
    # Variants sort their keys, so the original key order is read from the raw line.
    return expr(
        f"""
        record[get(filter(json_object_keys(line_text),
                          name -> ({name_predicate}) AND schema_of_variant(record[name]) = 'STRING'), 0)]"""
    )


@cache
def _item_values() -> dict[str, Column]:
    """Extract the SKU, quantity and total cost from ``_item``. Price and quantity are multiplied as exact decimals."""
    quantity = "coalesce(_item.quantity, cast(1 AS variant))"
    computed_total = (fields.amount("_item.price") * fields.amount(quantity)).cast(
        "variant"
    )
    total_from_price = when(
        isnotnull("_item.price"), coalesce(computed_total, expr("parse_json('null')"))
    )
    return {
        "sku": coalesce(
            _if_filled("_item.sku"),
            _if_filled("_item.product_id"),
            _variant_literal(f"'{UNKNOWN}'"),
        ),
        "quantity": expr(quantity),
        "total_cost": coalesce("_item.total", total_from_price, _variant_literal("0")),
    }
