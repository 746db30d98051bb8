"""What a feed path such as ``date=2024-02-28/hour=07/customers.json.gz`` says about its lines.

Only the first ``date=`` and the first ``hour=`` segment count, and backslashes separate segments too.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    regexp_extract,
    regexp_like,
    regexp_replace,
    substring_index,
    when,
)

UNKNOWN_FOLDER = "unknown"

_SEGMENT_END = r"(?=[/\\]|\z)"


def _segment_start(name: str) -> str:
    # Putting the literal before the lookbehind lets the regex engine skip ahead.
    return rf"{name}=(?<![^/\\]{name}=)"


def _extract_valid_segment(path: Column | str, name: str, pattern: str) -> Column:
    # The value is optional, so the search stops at the first segment with this name even if its value is invalid.
    return regexp_extract(
        path, f"{_segment_start(name)}(?:({pattern}){_SEGMENT_END})?", 1
    )


def path_date(path: Column | str) -> Column:
    """Return the path's date if it is a valid YYYY-MM-DD date, else null."""
    return _extract_valid_segment(path, "date", r"(?!0000)\d{4}-\d\d-\d\d").try_cast(
        "date"
    )


def path_hour_digits(path: Column | str) -> Column:
    """Return the path's raw hour string if it is 0 to 23 in one or two digits, else ''."""
    return _extract_valid_segment(path, "hour", r"[01]?\d|2[0-3]")


def path_dataset(path: Column | str) -> Column:
    """Return the dataset name, which is the file name up to its first dot."""
    return substring_index(
        substring_index(substring_index(path, "/", -1), "\\", -1), ".", 1
    )


def path_folders(path: Column | str) -> dict[str, Column]:
    """Derive the output partition columns ``date_folder`` and ``hour_folder`` from the path, without validation.

    A one-digit hour is zero-padded. If either segment is missing, both columns are 'unknown'.
    """
    date_pattern, hour_pattern = (
        rf"{_segment_start(name)}([^/\\]*)" for name in ("date", "hour")
    )
    has_segments = regexp_like(path, lit(date_pattern)) & regexp_like(
        path, lit(hour_pattern)
    )
    values = {
        "date_folder": regexp_extract(path, date_pattern, 1),
        "hour_folder": regexp_replace(
            regexp_extract(path, hour_pattern, 1), r"^(\d)\z", "0$1"
        ),
    }
    return {
        name: coalesce(when(has_segments, value), lit(UNKNOWN_FOLDER))
        for name, value in values.items()
    }


def hour_folders() -> dict[str, Column]:
    """Derive the ``date_folder`` and ``hour_folder`` partition columns from ``feed_date`` and ``feed_hour``."""
    return {
        "date_folder": expr("string(feed_date)"),
        "hour_folder": expr("lpad(string(feed_hour), 2, '0')"),
    }
