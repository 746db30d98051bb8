"""Operations on raw JSON text, for values that a variant cannot represent.

Spark's variant parser rejects very long strings, keys and numbers and very deep nesting, and it rounds numbers with
more than 38 digits. These functions have no such limits. They take and return SQL expression strings.
"""

import re
from collections.abc import Iterable

# Text up to this length cannot hit any of the variant parser's limits.
MAX_SAFE_LENGTH = 1000

# Matches the start of a number that a variant would round, or convert to zero or infinity.
INEXACT_NUMBER = r"-?(?=[0.]*+[1-9])(?:[\d.]{39}|[\d.]++[eE][+-]?\d{3})"

_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_UP_TO_BRACKET_OR_COMMA = rf'(?:{_STRING}|[^"\[\]{{}},]++)*+[\[\]{{}},]'
_STRICT_PARSER_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', "
    "'maxNestingDepth', '2147483647', 'maxNumLen', '2147483647')"
)

# These assume valid JSON. A plain member is an unescaped key, a value at most two levels deep, and a comma or brace.
_VALID_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_NON_NESTED_TOKEN = rf'{_VALID_STRING}|[^"\[\]{{}}]++'
_SHALLOW_CONTAINER = (
    rf"[\[{{](?:{_NON_NESTED_TOKEN}|[\[{{](?:{_NON_NESTED_TOKEN})*+[\]}}])*+[\]}}]"
)
_PLAIN_MEMBER = rf'\s*+"[^"\\]*+"\s*+:\s*+(?:{_VALID_STRING}|[\w.+-]++|{_SHALLOW_CONTAINER})\s*+[,}}]'


def is_single_json_value(text: str) -> str:
    """Check whether the text is exactly one JSON value.

    Well-formed strings are emptied, and Spark's reader skips the rest without recursion. Only a single value is valid
    both as a field value and as array contents; reading back a hash placed after the text verifies each case.
    """
    skeleton = rf"""regexp_replace({text}, r'\G([^"]*+){_STRING}', '$1""')"""
    wrappers = (
        f"""concat('{{"value":{prefix}', {skeleton}, '{suffix},"hash":', xxhash64({text}), '}}')"""
        for prefix, suffix in (("", ""), ("[", "]"))
    )
    checks = (
        f"from_json({wrapper}, 'hash bigint', {_STRICT_PARSER_OPTIONS}).hash <=> xxhash64({text})"
        for wrapper in wrappers
    )
    return " AND ".join([f"is_valid_utf8({text})", *checks])


def parse_fields(json_object: str) -> str:
    """Parse a valid object into a map of variants. Values that exceed variant limits are kept as binary JSON text."""
    parsed = "from_json('[' || member.value || ']', 'array<variant>', map('maxStringLen', '2147483647'))[0]"
    value = f"coalesce(IF(member.value RLIKE r'^{INEXACT_NUMBER}', NULL, {parsed}), binary(member.value)::variant)"
    return f"map_from_entries(transform({_members(json_object)}, member -> struct(member.name, {value})))"


def drop_members(json_object: str, names: Iterable[str]) -> str:
    """Drop the named members and outer braces from a valid object. The rest is compacted but otherwise unchanged."""
    remaining = f"filter({_members(json_object)}, member -> NOT array_contains({sql_string_array(names)}, member.name))"
    return f"array_join(transform({remaining}, member -> member.key || ':' || member.value), ',')"


def is_plain_object(json_object: str, distinct_key_count: str) -> str:
    """Check that a valid object with ``distinct_key_count`` keys is shallow and has no escaped or duplicate keys."""
    return rf"""
        {json_object} RLIKE r'^\s*+\{{(?:{_PLAIN_MEMBER})++\s*+\z'
        AND regexp_count({json_object}, r'\G[\s{{]*+{_PLAIN_MEMBER}') = {distinct_key_count}"""


def drop_plain_members(json_object: str, names: Iterable[str]) -> str:
    """Fast path of ``drop_members`` for objects that pass ``is_plain_object``; avoids splitting and rejoining them."""
    key_pattern = "|".join(f'"{re.escape(name)}"' for name in names) or "(?!)"
    up_to_dropped = rf"\G[\s{{]*+((?:(?!\s*+(?:{key_pattern})){_PLAIN_MEMBER})*+)(?:{_PLAIN_MEMBER})?"
    up_to_space_or_end = rf'\G((?:{_VALID_STRING}|[^"\s](?!\z))*+)(?:\s++|[,}}]\z)'
    return f"regexp_replace(regexp_replace({json_object}, r'{up_to_dropped}', '$1'), r'{up_to_space_or_end}', '$1')"


def sql_string_array(names: Iterable[str]) -> str:
    literals = ", ".join(f"'{name}'" for name in names)
    return f"array({literals})"


def _members(json_object: str) -> str:
    """Return each top-level member's ``name`` and raw JSON ``key`` and ``value``, keeping the last one per name."""
    unescaped = "from_json('[' || key || ']', 'array<string>')[0]"
    # A transform over a single-element array binds a value to a name, so that it is evaluated only once.
    member_structs = rf"""
        transform({_split_members(json_object)}, text -> transform(
            array(regexp_extract(text, r'^{_STRING}', 0)),
            key -> named_struct(
                'name', IF(contains(key, '\\'), {unescaped}, btrim(key, '"')),
                'key', key,
                'value', substr(text, length(key) + 2)))[0])"""
    is_last = "array_position(reverse(every.name), member.name) = size(every) - place"
    no_duplicates = "size(array_distinct(every.name)) = size(every)"
    deduplicated = (
        f"IF({no_duplicates}, every, filter(every, (member, place) -> {is_last}))"
    )
    return f"transform(array({member_structs}), every -> {deduplicated})[0]"


def _split_members(json_object: str) -> str:
    """Split the object at its top-level braces and commas by tracking depth, and strip whitespace outside strings."""
    member_text = f"string(substr(binary({json_object}), scan.cuts[place] + 1, cut - scan.cuts[place] - 1))"
    return rf"""
        array_remove(aggregate(
            regexp_extract_all({json_object}, r'\G{_UP_TO_BRACKET_OR_COMMA}', 0),
            named_struct('depth', 0, 'bytes', 0, 'cuts', cast(array() AS array<int>)),
            (scan, run) -> named_struct(
                'depth', scan.depth + IF(endswith(run, ','), 0, IF(endswith(run, '[') OR endswith(run, '{{'), 1, -1)),
                'bytes', scan.bytes + octet_length(run),
                'cuts', IF(scan.depth = 0 OR scan.depth = 1 AND (endswith(run, ',') OR endswith(run, '}}')),
                           array_append(scan.cuts, scan.bytes + octet_length(run)), scan.cuts)),
            scan -> transform(
                slice(scan.cuts, 2, size(scan.cuts)),
                (cut, place) -> regexp_replace({member_text}, r'({_STRING})|\s++', '$1'))), '')"""
