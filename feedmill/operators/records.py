"""Parse raw lines into records, and serialize checked records back to JSON.

A *line* has ``source_file, line_no, line_text``. It is *dated* if its path contains a valid date and hour, and
*undated* otherwise. It is a *record* if it is exactly one JSON object, and *malformed* otherwise. A *checked*
line has an ``errors`` column: null if it is malformed, empty if it is valid.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    expr,
    isnotnull,
    lit,
    regexp_extract,
    to_json,
    when,
)

from feedmill.functions import json_text, paths

LINE_KEY_COLUMNS = ("source_file", "line_no")
HOUR_COLUMNS = ("feed_date", "feed_hour")

IS_VALID = "array_size(errors) = 0"
IS_QUARANTINED = "array_size(errors) > 0"
IS_MALFORMED = "errors IS NULL"

LINES_PER_BLOCK = 100_000


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add expensive columns, evaluating each exactly once per row.

    Predicate pushdown copies a projected expression into every filter that uses it, which would parse a line
    several times. A generator prevents this, as Spark cannot push a filter on its output below it.
    """
    # The generator's input must come first: Spark retains its position while pruning the columns after it.
    packed = df.select(named_struct(columns).alias("_computed"), "*")
    return packed.selectExpr("* EXCEPT (_computed)", "inline(array(_computed))")


def with_feed_time(df: DataFrame) -> DataFrame:
    """Add ``feed_date`` and ``feed_hour`` (both null for an undated ``source_file``) and ``hour_digits``."""
    df = with_columns_evaluated_once(
        df,
        {
            "_date": paths.path_date("source_file"),
            "hour_digits": paths.path_hour_digits("source_file"),
        },
    )
    return df.selectExpr(
        "* EXCEPT (_date)",
        "IF(hour_digits != '', _date, NULL) AS feed_date",
        "IF(_date IS NOT NULL, try_cast(hour_digits AS int), NULL) AS feed_hour",
    )


def filter_dated_lines(lines: DataFrame) -> DataFrame:
    """Keep the dated lines and add the ``arrival`` sort key, which orders ``hour=7`` before ``hour=07``."""
    return (
        with_feed_time(lines)
        .filter("feed_date IS NOT NULL")
        .selectExpr(
            "* EXCEPT (hour_digits)",
            "struct(feed_date, feed_hour, length(hour_digits) AS hour_width, source_file, line_no) AS arrival",
        )
    )


def arrival_block() -> Column:
    """Return a coarser ``arrival`` key that preserves its order and groups lines into blocks of bounded size."""
    return expr(
        "struct(arrival.feed_date, arrival.feed_hour, arrival.hour_width, arrival.source_file, "
        f"arrival.line_no div {LINES_PER_BLOCK} AS stretch)"
    )


def parse(lines: DataFrame) -> DataFrame:
    """Add ``record``, a map of variants that is null for a malformed line, and ``is_json``.

    Duplicate keys resolve to their last value. Spark only supports this through a session config, which is set here.
    """
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Spark's parsers ignore trailing content after a complete value. To detect it, wrap the line in an array with
    # its hash as a sentinel: the line is exactly one value only if the hash is the second element.
    framed = expr(
        "try_parse_json(concat('[', try_validate_utf8(line_text), ',', xxhash64(line_text), ']'))"
    )
    sentinel_matches = (
        "try_variant_get(_framed, '$[1]', 'bigint') <=> xxhash64(line_text)"
    )
    # Fall back to text parsing only for lines that may have hit a parser limit or would lose numeric precision.
    is_oversized_json = f"octet_length(line_text) > {json_text.MAX_SAFE_LENGTH} AND {json_text.is_single_json_value('line_text')}"
    record_expr = rf"""
        CASE WHEN _fits AND line_text NOT RLIKE r':\s*+{json_text.INEXACT_NUMBER}'
             THEN try_variant_get(_framed, '$[0]', 'map<string,variant>')
             WHEN _is_json AND line_text RLIKE r'^\s*+\{{' THEN {json_text.parse_fields("line_text")} END"""
    parsed = lines.withColumn("_framed", framed).selectExpr(
        "*", f"{sentinel_matches} AS _fits"
    )
    classified = parsed.selectExpr(
        "*", f"_fits OR ({is_oversized_json}) IS TRUE AS _is_json"
    )
    computed = with_columns_evaluated_once(
        classified, {"record": expr(record_expr), "is_json": col("_is_json")}
    )
    return computed.drop("_framed", "_fits", "_is_json")


def evaluate_rules(rules: Iterable[tuple[Column, Column | str]]) -> Column:
    """Return an array of messages for the ``(condition, message)`` rules whose condition is true, in rule order."""
    empty = lit("")
    return array_remove(
        array(
            *[coalesce(when(condition, message), empty) for condition, message in rules]
        ),
        "",
    )


def missing_field_message(field: str) -> str:
    return f"Missing required field: {field}"


def if_record(value: Column) -> Column:
    return when(isnotnull("record"), value)


def validation_status() -> Column:
    """Classify a checked line as valid, invalid or malformed."""
    return expr(
        f"CASE WHEN {IS_VALID} THEN 'valid' WHEN {IS_QUARANTINED} THEN 'invalid' ELSE 'malformed' END"
    )


def other_fields(known_fields: Sequence[str]) -> Column:
    """Return the record's fields outside ``known_fields`` as a JSON object, or null if there are none."""
    has_other_fields = expr(
        f"array_size(array_except(map_keys(record), {json_text.sql_string_array(known_fields)})) > 0"
    )
    return when(has_other_fields, _wrap_in_braces(_members_without(known_fields)))


def record_json(tags: Mapping[str, Column] | None = None) -> Column:
    """Serialize the record to JSON, with ``tags`` replacing fields of the same name. Null tags are omitted."""
    members = record_members(list(tags or {}))
    return if_record(
        build_tagged_json(members, tags) if tags else _wrap_in_braces(members)
    )


def record_members(excluded: Sequence[str]) -> Column:
    """Return the record's JSON members as text, without the enclosing braces or the ``excluded`` fields.

    The original text is preserved unless it contains an excluded field or a duplicate key.
    """
    must_rebuild = expr(f"""
        arrays_overlap(map_keys(record), {json_text.sql_string_array(excluded)})
        OR size(record) < size(json_object_keys(line_text))""")
    return coalesce(
        when(must_rebuild, _members_without(excluded)), strip_braces("line_text")
    )


def build_tagged_json(members: Column, tags: Mapping[str, Column]) -> Column:
    """Build a JSON object from the serialized ``members`` and the non-null ``tags``."""
    tag_members = strip_braces(
        to_json(named_struct(tags), {"ignoreNullFields": "true"})
    )
    return _wrap_in_braces(
        array_join(array_remove(array(members, tag_members), ""), ",")
    )


def error_tag() -> dict[str, Column]:
    """Return the ``_errors`` tag that is written with quarantined records."""
    return {"_errors": expr(f"IF({IS_QUARANTINED}, errors, NULL)")}


def with_document(
    checked: DataFrame, origin: Mapping[str, Column] | None = None
) -> DataFrame:
    """Add ``document``, the output JSON line containing the full record, its ``origin`` tags and any ``_errors``."""
    return checked.withColumn(
        "document", record_json({**(origin or {}), **error_tag()})
    )


def named_struct(columns: Mapping[str, Column]) -> Column:
    return F.named_struct(
        *[arg for name, column in columns.items() for arg in (lit(name), column)]
    )


def _members_without(excluded: Sequence[str]) -> Column:
    return expr(f"""
        IF({json_text.is_plain_object("line_text", "size(record)")},
           {json_text.drop_plain_members("line_text", excluded)},
           {json_text.drop_members("line_text", excluded)})""")


def strip_braces(json_object: Column | str) -> Column:
    return regexp_extract(json_object, r"(?s)\{\s*(.*\S)?\s*\}", 1)


def _wrap_in_braces(members: Column) -> Column:
    return concat(lit("{"), members, lit("}"))
