"""Tests for input files and stored tables. The corrupt files are synthetic."""

import random
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import upper

from feedmill.sources import brokers, landing
from feedmill.sources.files import Location
from feedmill.sources.landing import InputRoot, Period
from feedmill.sources.replaceable import ReplaceableTable
from feedmill.sources.results import StatisticsTable
from feedmill.sources.scratch import (
    JSON_CODEC,
    Scratch,
    eager_checkpoint,
    leaving_only_its_result,
    get_checkpoint_folder,
)
from feedmill.sources.zones import OUTPUT, Zone
from tests.builders import (
    read_all_stored_content,
    create_df,
    write_feed_file,
    collect_sorted,
)

DAY = date(2024, 1, 10)


def test_period_read_opens_only_matching_files(spark, tmp_path):
    root = str(tmp_path / "in put+[1]" / "date=1999-01-01")
    write_feed_file(root, "date=2024-01-10/hour=7", "products", ["a", "", "b\r"])
    write_feed_file(root, "date=2024-01-11/hour=07", "products", ["c"])
    excluded_folders = [
        "date=2024-01-10/hour=08",
        "date=2024-01-13/hour=07",
        "date=2024-01-10/hour=tmp",
        "manual",
    ]
    for path in [
        *(write_feed_file(root, folder, "products", []) for folder in excluded_folders),
        write_feed_file(root, "date=2024-01-10/hour=7", "customers", []),
    ]:
        path.write_bytes(b"not gzip at all")

    lines_df = InputRoot(spark, root).lines(
        {"products": Period(DAY, date(2024, 1, 12), 7)}
    )
    first = "date=2024-01-10/hour=7/products.json.gz"
    second = "date=2024-01-11/hour=07/products.json.gz"
    assert collect_sorted(lines_df.drop("dataset")) == [
        (first, 1, "a"),
        (first, 2, ""),
        (first, 3, "b\r"),
        (second, 1, "c"),
    ]
    assert InputRoot(spark, root).files().count() == 7


def test_unreadable_files_are_skipped_entirely(spark, lake):
    rng = random.Random(0)
    write_feed_file(lake.roots.input, "date=2024-01-10/hour=01", "products", ["fine"])
    write_feed_file(
        lake.roots.input, "date=2024-01-10/hour=02", "products", []
    ).write_bytes(b"not gzip at all")
    truncated_file = write_feed_file(
        lake.roots.input,
        "odd name/date=2024-01-10/hour=03",
        "products",
        [str(rng.random()) for _ in range(50_000)],
    )
    truncated_file.write_bytes(truncated_file.read_bytes()[:-2000])

    with Scratch(spark) as scratch:
        result = lake.input.read(scratch, {"products": Period()})
        assert collect_sorted(result.lines, "line_text") == [("fine",)]
        assert sorted(file.feed_hour for file in result.unreadable) == [2, 3]
        assert [file.feed_hour for file in result.files] == [1]


def test_multiple_corrupt_files_cause_single_retry(spark, lake, monkeypatch):
    for hour in range(5):
        write_feed_file(
            lake.roots.input, f"date=2024-01-10/hour={hour}", "products", []
        ).write_bytes(b"not gzip at all")
    write_feed_file(
        lake.roots.input, "date=2024-01-10/hour=5", "products", []
    ).write_bytes(b"")
    original_scan, file_counts = landing._scan, []
    monkeypatch.setattr(
        landing,
        "_scan",
        lambda spark, files: file_counts.append(len(files))
        or original_scan(spark, files),
    )
    with Scratch(spark) as scratch:
        assert len(lake.input.read(scratch).unreadable) == 5
    assert file_counts == [6, 1]


def test_partition_values_map_to_distinct_directories(spark, tmp_path):
    hours = ["x" * 81, "x" * 250, "a b+%3A:=", "", "x" * 251, ":" * 84, "\0"]
    validated_df = create_df(
        spark, [(hour,) for hour in hours], "hour_folder string"
    ).selectExpr(
        "*",
        "'d' AS date_folder",
        "0 AS arrival",
        "array() AS errors",
        "hex(hour_folder) AS document",
    )
    zone = Zone(spark, OUTPUT, str(tmp_path))
    zone.write(validated_df)
    partition_dirs = {path.name for path in (tmp_path / "date=d").iterdir()}
    assert (
        len(partition_dirs) == len(hours)
        and {f"hour={hour}" for hour in hours[:2]} <= partition_dirs
    )
    lines_df = zone.lines([("d", hour) for hour in hours[:4]])
    assert collect_sorted(lines_df, "hour", "line_text") == sorted(
        (hour, hour.encode().hex().upper()) for hour in hours[:4]
    )


def test_missing_root_or_date_returns_no_lines(lake):
    assert lake.input.lines().count() == 0
    write_feed_file(lake.roots.input, "date=2024-01-11/hour=01", "products", ["x"])
    assert lake.input.lines({"products": Period(DAY, DAY)}).count() == 0


def test_period_rejects_invalid_range_and_hour():
    with pytest.raises(ValueError, match="after its end"):
        Period(DAY, date(2024, 1, 9))
    with pytest.raises(ValueError, match="0 to 23"):
        Period(DAY, DAY, 24)


def test_scratch_tables_use_checkpoint_folder_and_are_deleted_on_exit(spark):
    with Scratch(spark) as scratch:
        file = scratch.keep(spark.range(3)).inputFiles()[0]
        assert (
            Location(spark, file)
            .absolute_path()
            .startswith(Location(spark, get_checkpoint_folder(spark)).absolute_path())
        )
    assert not Location(spark, file).exists()


def test_decorated_query_cleans_up_intermediate_checkpoints(spark):
    checkpoints = []

    @leaving_only_its_result
    def query(spark):
        checkpoints.append(eager_checkpoint(spark.range(3)))
        return checkpoints[0].groupBy().count()

    assert query(spark).collect() == [(3,)]
    assert not Location(spark, checkpoints[0].inputFiles()[0]).exists()


def test_update_rewrites_only_affected_part_files_in_one_write(
    spark, tmp_path, monkeypatch
):
    table = ReplaceableTable(
        spark, str(tmp_path / "table"), "id bigint, value string", "id"
    )
    table.replace(spark.range(200).selectExpr("id", "'secret ' || id || '.' AS value"))
    inodes_before = {
        file: file.stat().st_ino for file in (tmp_path / "table").glob("*.parquet")
    }
    original_write = DataFrameWriter.parquet
    writes = []
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda *args, **kwargs: writes.append(original_write(*args, **kwargs)),
    )

    table.update(
        lambda df: df.selectExpr("id", "IF(id = 7, 'new', value) AS value"),
        keys=spark.range(7, 8),
    )
    assert (
        len(writes)
        == sum(file.stat().st_ino != inode for file, inode in inodes_before.items())
        == 1
        < len(inodes_before)
    )
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "table"))
    ) == collect_sorted(table.read())
    assert table.read().count() == 200 and "secret 7." not in read_all_stored_content(
        tmp_path
    )


# replace() renames 8 part files, commits the version file, then moves all 9 files over the old ones.
@pytest.mark.parametrize(
    ("stop_after", "survivor"),
    [(1, "old"), (9, "old"), (10, "new"), (14, "new"), (18, "new"), (19, "new")],
)
def test_replace_is_atomic_when_interrupted(
    spark, tmp_path, monkeypatch, stop_after, survivor
):
    table = ReplaceableTable(
        spark, str(tmp_path / "table"), "id bigint, value string", "id"
    )
    old_df, new_df = (
        spark.range(200).selectExpr("id", f"'{value}' AS value")
        for value in ("old", "new")
    )
    table.replace(old_df, "old")
    completed_steps = []

    def inject_failure(step):
        def wrapper(*args, **kwargs):
            step(*args, **kwargs)
            completed_steps.append(step)
            if len(completed_steps) == stop_after:
                raise InterruptedError

        return wrapper

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            DataFrameWriter, "parquet", inject_failure(DataFrameWriter.parquet)
        )
        patch.setattr(Location, "move_over", inject_failure(Location.move_over))
        table.replace(new_df, "new")
    assert (collect_sorted(table.read(), "value"), table.label()) == (
        [(survivor,)] * 200,
        survivor,
    )

    table.update(lambda df: df.filter("id = 0").withColumn("value", upper("value")))
    assert collect_sorted(table.read()) == [(0, survivor.upper())]
    assert survivor not in read_all_stored_content(tmp_path)
    assert [path.name for path in tmp_path.iterdir()] == ["table"]


def test_statistics_skip_unreadable_files(spark, tmp_path):
    table = StatisticsTable(spark, str(tmp_path), "hour int, lines bigint", ["hour"])
    table.write(create_df(spark, [(1, 10), (2, 20)], "hour int, lines bigint"))
    Path(tmp_path, "hour=1", "cut.json").write_text('{"lines": 4')
    Path(tmp_path, "hour=2", "damaged.json.gz").write_text("not gzip at all")
    assert collect_sorted(table.read()) == [(1, 10), (2, 20)]


def test_kafka_columns_map_to_and_from_log_schema(spark):
    sent_at = datetime(2024, 1, 10, tzinfo=UTC)
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    received_df = brokers.from_kafka(
        create_df(spark, [(b"k", b"{}", "products", 3, 8, sent_at)], schema)
    )
    assert received_df.dtypes == brokers.FileBroker(spark, "unused").log.read().dtypes

    outgoing_df = create_df(
        spark,
        [(2, "k", "late"), (1, "k", "early")],
        "position bigint, msg_key string, msg_value string",
    )
    assert brokers.to_kafka("products", outgoing_df).collect() == [
        (b"k", b"early"),
        (b"k", b"late"),
    ]


def test_json_scratch_tables_and_log_segments_use_zstd_compression(spark, tmp_path):
    def get_codecs(df) -> set[str]:
        footers = (
            pq.read_metadata(uri.removeprefix("file:").replace("///", "/"))
            for uri in df.inputFiles()
        )
        return {
            footer.row_group(0).column(0).compression
            for footer in footers
            if footer.num_rows
        }

    lines_df = spark.range(100).selectExpr("to_json(struct(id)) AS line_text")
    log = brokers.SegmentLog(spark, str(tmp_path), "line_text string")
    log.add(lines_df)
    log.append(lines_df, ["line_text"])
    with Scratch(spark, JSON_CODEC) as scratch:
        assert get_codecs(scratch.keep(lines_df)) == get_codecs(log.read()) == {"ZSTD"}


def test_datasets_are_staged_separately_without_sorting(spark, lake, monkeypatch):
    for dataset in ("products", "customers"):
        write_feed_file(
            lake.roots.input, "date=2024-01-10/hour=01", dataset, ["b", dataset]
        )
    original_partition_by = DataFrameWriter.partitionBy
    sort_keys = []
    monkeypatch.setattr(
        DataFrameWriter,
        "partitionBy",
        lambda writer, *keys: sort_keys.extend(keys)
        or original_partition_by(writer, *keys),
    )
    with Scratch(spark) as scratch:
        lines_df = lake.input.read(scratch).lines
        products_df = lines_df.filter("dataset = 'products'")
        assert collect_sorted(products_df, "line_no", "line_text") == [
            (1, "b"),
            (2, "products"),
        ]
        assert len(products_df.inputFiles()) < len(lines_df.inputFiles())
    assert sort_keys == []
