"""UTC time arithmetic that does not depend on the session's time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, expr, unix_seconds

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def floor_time(timestamp: str, seconds: int) -> Column:
    """Round the timestamp down to a multiple of ``seconds`` since the epoch."""
    micros = f"unix_micros({timestamp})"
    return expr(f"timestamp_micros({micros} - pmod({micros}, {seconds * 1_000_000}L))")


def utc_date(timestamp: str) -> Column:
    return date_from_unix_date(
        (unix_seconds(floor_time(timestamp, DAY)) / DAY).cast("int")
    )


def utc_date_at(micros: int) -> date:
    """Convert microseconds since the epoch to a UTC date."""
    return date(1970, 1, 1) + timedelta(microseconds=micros)


def feed_hour_start() -> Column:
    """Return the start timestamp of the row's ``feed_date`` and ``feed_hour``."""
    return expr(
        f"timestamp_seconds(unix_date(feed_date) * {DAY}L + feed_hour * {HOUR})"
    )
