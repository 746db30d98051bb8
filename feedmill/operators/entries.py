"""Upsert helpers for reference tables that store the latest record per key and its source position.

Each entry tracks the position of its key's latest record in the files and in the message log, and the ``channel``
that supplied its values. All are null for entries that predate the feeds. A record never overwrites a later one from
the same channel, so reruns of earlier periods and late messages cannot revert an entry. Across channels, the last
one to deliver a new record wins.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from feedmill.operators import keyed

FILE_CHANNEL = "file"
STREAM_CHANNEL = "stream"

# File positions omit the line number so that a corrected file overwrites the records from its previous load.
_POSITION_EXPRS = {
    FILE_CHANNEL: "struct(arrival.feed_date, arrival.feed_hour, arrival.hour_width, arrival.source_file)",
    STREAM_CHANNEL: "arrival",
}


def get_latest_with_position(
    df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    channel: str,
    **aggregates: str,
) -> DataFrame:
    """Return the ``value_cols`` and source ``position`` of the latest record for each key."""
    with_position = df.withColumn("position", expr(_POSITION_EXPRS[channel]))
    return keyed.get_latest_per_key(
        with_position, keys, [*value_cols, "position"], **aggregates
    )


def join_old_and_new(
    existing: DataFrame, incoming: DataFrame, key: str, channel: str, how: str = "full"
) -> DataFrame:
    """Join existing entries (``old``) to the output of ``get_latest_with_position`` (``new``).

    The added ``wins`` column is true where the new record takes precedence.
    """
    old_position = f"old.{channel}_position"
    update_condition = f"""
        new.position IS NOT NULL
        AND ({old_position} IS NULL OR new.position > {old_position} OR new.position = {old_position} AND old.channel = '{channel}')"""
    return (
        existing.alias("old")
        .join(incoming.alias("new"), key, how)
        .withColumn("wins", expr(update_condition))
    )


def build_merge_exprs(value_cols: Sequence[str], channel: str) -> list[str]:
    """Build SQL expressions that merge the ``value_cols``, channel and positions after ``join_old_and_new``."""
    return [
        *[f"IF(wins, new.{name}, old.{name}) AS {name}" for name in value_cols],
        f"IF(wins, '{channel}', old.channel) AS channel",
        f"IF(wins, new.position, old.{channel}_position) AS {channel}_position",
        *[f"old.{other}_position" for other in _POSITION_EXPRS if other != channel],
    ]
