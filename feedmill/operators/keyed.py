"""Skew-resistant per-key aggregations, joins and window functions."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    last,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

# Keys with at most this many changes have their history collected into a single row.
SHORT_HISTORY_THRESHOLD = 64


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], value_cols: Sequence[str], **aggregates: str
) -> DataFrame:
    """Return ``value_cols`` from each key's latest row by ``arrival``, plus any SQL ``aggregates`` over its rows.

    Uses an aggregation rather than a window so that a hot key is reduced to one row per task before the shuffle.
    The values are shuffled as a single struct, so Spark cannot prune unused columns.
    """
    latest = F.expr(f"max_by(struct({', '.join(value_cols)}), arrival) AS _last")
    extra_aggs = [
        F.expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()
    ]
    return (
        rows.groupBy(*keys)
        .agg(latest, *extra_aggs)
        .select(*keys, "_last.*", *aggregates)
    )


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join ``rows`` to ``table`` so that adaptive query execution (AQE) can split skewed keys across tasks.

    Spark splits a skewed join only if both sides come directly from a shuffle and nothing downstream relies on
    the join's partitioning. A side that was just aggregated on the keys prevents this. Adding the hash of the keys
    as an extra join key forces dedicated shuffles. A table that Spark measures as small is still broadcast.
    """
    key_hash = xxhash64(*keys)
    joined = rows.withColumn("_spread", key_hash).join(
        table.withColumn("_spread", key_hash), ["_spread", *keys], how
    )
    return joined.drop("_spread")


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile: int = 1024
) -> DataFrame:
    """Inner join with salting to balance the output, even if a key is skewed on both sides. Reads both inputs twice.

    AQE splits a join by input size, regardless of how many rows it produces. Here each key's rows on each side are
    salted into buckets of about ``tile`` rows, and every pair of buckets is partitioned independently.
    """
    tagged_keys = left.selectExpr(*keys, "'left' AS _side").union(
        right.selectExpr(*keys, "'right'")
    )
    bucket_count_exprs = [
        F.expr(f"ceil(count_if(_side = '{side}') / {tile}) AS _{side}_parts")
        for side in ("left", "right")
    ]
    bucket_counts = (
        tagged_keys.groupBy(*keys)
        .agg(*bucket_count_exprs)
        .filter("_left_parts > 0 AND _right_parts > 0")
    )
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tile_keys = [*keys, "_left", "_right"]

    def salt_and_repartition(
        df: DataFrame, this_side: str, other_side: str
    ) -> DataFrame:
        salt = pmod(xxhash64(*df.columns), f"_{this_side}_parts").alias(f"_{this_side}")
        other_salts = F.expr(
            f"explode(sequence(0, _{other_side}_parts - 1)) AS _{other_side}"
        )
        salted = lookup(df, bucket_counts, keys, "inner").select(
            *df.columns, salt, other_salts
        )
        return force_sort_merge_join(salted.repartition(num_partitions, *tile_keys))

    return (
        salt_and_repartition(left, "left", "right")
        .join(salt_and_repartition(right, "right", "left"), tile_keys)
        .drop("_left", "_right")
    )


def force_sort_merge_join(rows: DataFrame) -> DataFrame:
    """Make the next join a sort-merge join. Spark's size estimate ignores ``explode``, so it can be far too low."""
    return rows.hint("merge")


def with_running_windows(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    block: Column,
    *,
    previous: Mapping[str, str] | None = None,
    following: Mapping[str, str] | None = None,
    totals: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute per-key window functions without moving all of a key's rows into one task.

    Each mapping is from an output column name to a SQL expression. ``previous`` and ``following`` give the nearest
    non-null value before or after the row, and ``totals`` gives the cumulative sum including the row.

    ``block`` splits a key's rows into bounded ranges and must be non-decreasing in ``order``. Windows run within
    each block, and a summary table with one row per block carries values across block boundaries. ``order`` must
    be unique within a key. Rows with a null key are dropped (a struct of nulls is allowed). ``rows`` is read twice.
    """
    previous = previous or {}
    following = following or {}
    totals = totals or {}
    block_keys = [*keys, "_block"]
    # Apply the join's implied null filter up front so both inputs have the same plan and can reuse upstream shuffles.
    rows = rows.withColumn("_block", block).filter(
        " AND ".join(f"{name} IS NOT NULL" for name in block_keys)
    )
    block_aggs, carry_exprs, output_exprs = [], {}, {}

    for exprs, sort_fn, agg_name in (
        (previous, asc, "max_by"),
        (following, desc, "min_by"),
    ):
        for name, expr in exprs.items():
            carry_col = f"_{name}"
            block_aggs.append(
                F.expr(
                    f"{agg_name}({expr}, {order}) FILTER (WHERE {expr} IS NOT NULL) AS {carry_col}"
                )
            )
            carry_exprs[carry_col] = last(carry_col, True).over(
                _preceding_rows_window(keys, sort_fn("_block"))
            )
            output_exprs[name] = coalesce(
                last(F.expr(expr), True).over(
                    _preceding_rows_window(block_keys, sort_fn(order))
                ),
                carry_col,
            )
    for name, expr in totals.items():
        carry_col = f"_{name}"
        block_aggs.append(F.expr(f"sum({expr}) AS {carry_col}"))
        carry_exprs[carry_col] = F.sum(carry_col).over(
            _preceding_rows_window(keys, asc("_block"))
        )
        preceding_sum = F.sum(F.expr(expr)).over(
            _preceding_rows_window(block_keys, asc(order))
        )
        output_exprs[name] = coalesce(preceding_sum, lit(0)) + F.expr(
            f"coalesce({carry_col}, 0) + coalesce({expr}, 0)"
        )

    block_summaries = (
        rows.groupBy(*block_keys).agg(*block_aggs).withColumns(carry_exprs)
    )
    return (
        rows.join(block_summaries, block_keys)
        .withColumns(output_exprs)
        .drop("_block", *carry_exprs)
    )


def join_as_of(
    rows: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    time_col: str,
    block: Column,
    direction: str = "previous",
) -> DataFrame:
    """Join each row to its key's version at ``time_col``, falling back to the nearest version in ``direction``.

    ``direction`` is 'previous' or 'following'. ``versions`` must have one row per key and time, and ``block`` is
    ``time_col`` at a coarser granularity. Rows are deduplicated by key and time and merged into the version timeline,
    which avoids joining each row to every version.
    """
    join_keys = [*keys, time_col]
    value_cols = [name for name in versions.columns if name not in join_keys]
    timeline = (
        versions.select(*join_keys, struct(*value_cols).alias("_version"))
        .unionByName(rows.select(*join_keys), allowMissingColumns=True)
        .groupBy(*join_keys)
        .agg(F.expr("any_value(_version, true) AS _version"))
    )
    filled_timeline = (
        with_running_windows(
            timeline, keys, time_col, block, **{direction: {"nearest": "_version"}}
        )
        .withColumn("_version", coalesce("_version", "nearest"))
        .select(*join_keys, "_version.*")
    )
    return lookup(rows, filled_timeline, join_keys)


def lookup_as_of(
    rows: DataFrame,
    table: DataFrame,
    changes: DataFrame,
    key: str,
    time_col: str,
    block: Column,
    materialize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Look up each row's value from its key's latest change at or before ``time_col``, falling back to ``table``.

    ``table`` has the key and one value column. ``changes`` also has ``time_col``, with one row per key and time.
    Short histories are collected into arrays and joined to ``table``, so those keys need only a single lookup. Only
    hot keys need ``join_as_of`` and its ``block``. ``materialize`` persists intermediate results that are reused.
    """
    (value_col,) = set(table.columns) - {key}
    changes = materialize(
        changes.select(key, time_col, col(value_col).alias("_changed"))
    )
    hot_keys = materialize(
        changes.groupBy(key)
        .count()
        .filter(f"count > {SHORT_HISTORY_THRESHOLD}")
        .select(key)
    )

    cold_rows, cold_changes = (
        lookup(df, hot_keys, [key], "left_anti") for df in (rows, changes)
    )
    histories = cold_changes.groupBy(key).agg(
        F.expr(f"collect_list(struct({time_col}, _changed)) AS _history")
    )
    latest_change = f"array_max(filter(_history, change -> change.{time_col} <= {time_col}))._changed AS _changed"
    result = lookup(cold_rows, table.join(histories, key, "full"), [key]).selectExpr(
        "* EXCEPT (_history)", latest_change
    )
    if not hot_keys.isEmpty():
        hot_rows, hot_changes, hot_entries = (
            lookup(df, hot_keys, [key], "left_semi") for df in (rows, changes, table)
        )
        result = result.unionByName(
            lookup(
                join_as_of(hot_rows, hot_changes, [key], time_col, block),
                hot_entries,
                [key],
            )
        )
    return result.withColumn(value_col, coalesce("_changed", value_col)).drop(
        "_changed"
    )


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``limit`` rows per key, ranked from 1. Spark applies the limit in each task before the shuffle."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_col, rank).filter(f"{rank_col} <= {limit}")


def _preceding_rows_window(keys: Sequence[str], order: Column) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
