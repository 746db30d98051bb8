"""Compact the small files that a stream writes to each hourly partition, one or more per micro-batch."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, pmod, xxhash64

from feedmill.datasets import CUSTOMERS, PRODUCTS, TRANSACTIONS
from feedmill.operators import keyed
from feedmill.session import run_concurrently
from feedmill.sources.lake import Lake
from feedmill.sources.replaceable import ReplaceableTable
from feedmill.sources.scratch import eager_checkpoint
from feedmill.sources.zones import HOUR_KEYS, Zone

_SMALL_FILE_THRESHOLD_BYTES = 16_000_000
_TARGET_FILE_BYTES = 256_000_000
_MERGING_LABEL = "merging"


def compact_stream_zones(lake: Lake) -> DataFrame:
    """Compact small files in the streaming zones, and report each hourly partition's file count before and after.

    Partitions with an unfinished batch are skipped, as the stream will rewrite that batch. Run this only while the
    stream is stopped. If compaction is interrupted, rerun it before the stream resumes.
    """
    tasks = (
        partial(_compact_zone, lake, dataset, zone)
        for dataset in (CUSTOMERS, PRODUCTS, TRANSACTIONS)
        for zone in lake.zones(dataset, streamed=True)
    )
    return reduce(DataFrame.union, run_concurrently(lake.spark, *tasks))


def _compact_zone(lake: Lake, dataset: str, zone: Zone) -> DataFrame:
    # Overwriting a partition is not atomic. Stage its lines until the write completes so a rerun can recover them.
    staging_table = ReplaceableTable(
        lake.spark,
        f"{zone.path}.merging",
        "date string, hour string, files bigint, line_text string",
        "line_text",
    )
    _merge_staged_files(staging_table, zone)
    finished_batches = (
        lake.run_events.read()
        .selectExpr("work AS batch", "true AS finished")
        .distinct()
    )
    stats_before = eager_checkpoint(
        keyed.lookup(zone.files(), finished_batches, ["batch"])
        .groupBy(*HOUR_KEYS)
        .agg(
            expr("count(*) AS files_before"),
            expr("sum(length) AS bytes"),
            expr("every(batch = '' OR finished IS TRUE) AS settled"),
        )
    )
    to_compact = stats_before.filter(
        f"settled AND files_before > 1 + bytes div {_SMALL_FILE_THRESHOLD_BYTES}"
    )
    if hours := to_compact.select(*HOUR_KEYS).collect():
        target_file_counts = to_compact.selectExpr(
            *HOUR_KEYS, f"1 + bytes div {_TARGET_FILE_BYTES} AS files"
        )
        staging_table.replace(
            keyed.lookup(zone.lines(hours), broadcast(target_file_counts), HOUR_KEYS),
            _MERGING_LABEL,
        )
        _merge_staged_files(staging_table, zone)

    files_by_hour = zone.files().groupBy(*HOUR_KEYS)
    stats_after = files_by_hour.agg(
        expr("count(*) AS files_after"), expr("sum(length) AS bytes_after")
    )
    report = stats_before.join(stats_after, list(HOUR_KEYS)).selectExpr(
        f"'{dataset}' AS dataset",
        f"'{zone.name}' AS zone",
        *HOUR_KEYS,
        "files_before",
        "files_after",
        "bytes_after",
    )
    return eager_checkpoint(report)


def _merge_staged_files(staging_table: ReplaceableTable, zone: Zone) -> None:
    if staging_table.label() == _MERGING_LABEL:
        lines = staging_table.read().withColumn("arrival", xxhash64("line_text"))
        zone.rewrite_hours(lines, pmod("arrival", "files"))
        staging_table.update(lambda df: df.limit(0))
