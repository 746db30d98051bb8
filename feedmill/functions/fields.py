"""Column expressions for interpreting loosely typed JSON fields.

Each function takes the SQL name of a variant, such as ``record.email``. SQL null represents a missing key
and a variant null an explicit JSON null; several rules distinguish the two. Casting a variant is expensive,
so each expression does it once. A binary variant holds the JSON text of a value that exceeds variant limits.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, expr, when

# String representations of the falsy JSON values.
_FALSY_LITERALS = "'', '0', '0.0', '-0.0', 'false', '[]', '{}'"

# Captures a JSON number surrounded only by spaces. The exponent is dropped for zero and otherwise truncated to
# four digits: the value is zero or out of range either way, and a decimal cast would expand it in full.
_JSON_NUMBER = (
    r"^ *(?=-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)? *\z)"
    r"([-0.]+(?=[eE])|[-\d.]+(?:[eE][+-]?0*\d{1,4})?)"
)


def text(value: str) -> Column:
    """Return a string's content, null for a missing or null field, else compact JSON, so 123 equals "123"."""
    may_be_number = f"ascii({_to_string(value)}) <= ascii('9')"
    return expr(
        f"concat({_to_string(value)}, IF({may_be_number}, {_decimal_point_suffix(value)}, ''))"
    )


def named_json_members(values: Mapping[str, str]) -> Column:
    """Serialize named variants as JSON object members, preserving their ``text`` and omitting missing fields."""
    return concat_ws(
        ",",
        *[
            expr(f"""concat('"{name}":', {_to_json(value)})""")
            for name, value in values.items()
        ],
    )


def is_null(value: str) -> Column:
    """Return whether the field is missing or JSON null."""
    return expr(f"{value} IS NULL OR is_variant_null({value})")


def is_filled(value: str, known_text: str | None = None) -> Column:
    """Return false for a missing field, null, "", 0, false, [] and {}. The strings " " and "0" count as filled.

    ``known_text`` names a column that already holds the field's ``text``.
    """
    text_expr = known_text or _to_string(value)
    return expr(
        f"""({text_expr} NOT IN ({_FALSY_LITERALS}) OR to_json({value}) LIKE '"_%"') IS TRUE"""
    )


def key(value: str) -> Column:
    """Return the field's text as a join key, or null if it is not filled, so that empty fields never match."""
    return when(is_filled(value), text(value))


def parse_number(value: str) -> Column:
    """Parse a JSON number or numeric string as a double; null if invalid or at least 10^12 in magnitude."""
    double_expr = _to_numeric(value, "double")
    return expr(f"IF(abs({double_expr}) < 1e12, {double_expr}, NULL)")


def amount(value: str) -> Column:
    """Parse a numeric field as a decimal, rounded half away from zero to six places; null if invalid."""
    return expr(_to_numeric(value, "decimal(18,6)"))


def parse_amounts(values: str) -> Column:
    """Parse each variant in an array as an ``amount``."""
    return expr(
        f"transform({values}, value -> {_to_numeric('value', 'decimal(18,6)')})"
    )


def json_type(value: str) -> Column:
    """Return the field's JSON type: string, number, boolean, null, array or object."""
    return expr(f"""
        coalesce(
            map('STRING', 'string', 'BOOLEAN', 'boolean', 'VOID', 'null', 'ARRAY', 'array', 'OBJECT', 'object')
                [substring_index(schema_of_variant({value}), '<', 1)],
            map('[', 'array', '{{', 'object')[left({_to_string(value)}, 1)],
            'number')""")


def _to_string(value: str) -> str:
    return f"try_cast({value} AS string)"


def _to_json(value: str) -> str:
    return f"IF(schema_of_variant({value}) = 'BINARY', {_to_string(value)}, concat(to_json({value}), {_decimal_point_suffix(value)}))"


def _decimal_point_suffix(value: str) -> str:
    # A variant prints 100.0 as 100. Only its type, a decimal small enough for a long, shows it had a decimal point.
    return rf"IF(schema_of_variant({value}) RLIKE r'^DECIMAL\((\d|1[0-8]),0', '.0', '')"


def _to_numeric(value: str, sql_type: str) -> str:
    return f"try_cast(regexp_extract({_to_string(value)}, r'{_JSON_NUMBER}') AS {sql_type})"
