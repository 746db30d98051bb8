"""Shuffle and storage volume tests for loads, using synthetic customers, products and sales."""

import json
from pathlib import Path

import pytest

from feedmill.datasets import LINE_SCHEMA, MASTER_SCHEMA, PRODUCTS, TRANSACTIONS
from feedmill.operators import bitmaps, products
from feedmill.plans import loads, replay
from feedmill.session import overridden
from feedmill.sources.lake import Lake
from feedmill.sources.landing import LoadInput
from feedmill.sources.scratch import Scratch, stored
from tests.builders import (
    create_df,
    write_feed_file,
    incompressible_text,
    create_parsed_df,
    product,
    collect_sorted,
    sale,
    read_written_records,
)

HOUR_PARTITION = "date=2024-01-10/hour=07"
COST_MISMATCH_ERROR = "Total cost 4.00 does not match expected cost 5.00"
COUNT, NOTE_BYTES = 5000, 1000
LISTINGS = [product(f"K{i}", 5) for i in range(COUNT) if i % 7]
SALES = [
    sale(
        i,
        f"c{i}",
        f"K{i}",
        total_cost=5 if i % 64 else 4,
        note=incompressible_text(i, NOTE_BYTES),
    )
    for i in range(COUNT)
]
DESCRIPTION = "Boils water for tea"


@pytest.fixture
def shop(lake) -> Lake:
    known_customers = [{"id": f"c{i}"} for i in range(COUNT) if i % 5]
    lake.master.replace(create_df(lake.spark, known_customers, MASTER_SCHEMA))
    write_feed_file(lake.roots.input, HOUR_PARTITION, PRODUCTS, LISTINGS)
    write_feed_file(lake.roots.input, HOUR_PARTITION, TRANSACTIONS, SALES)
    return lake


@pytest.fixture
def working_tables(monkeypatch) -> list[str]:
    """Capture the contents of every scratch table materialized during the test."""
    original_keep, contents = Scratch.keep, []

    def keep_spy(*args):
        df = original_keep(*args)
        contents.append(repr(df.collect()))
        return df

    monkeypatch.setattr(Scratch, "keep", keep_spy)
    return contents


def create_lines_df(spark, *files: tuple[str, str, list[dict]]):
    """Create a DataFrame of feed lines from one (folder, dataset, records) tuple per file."""
    lines = [
        (f"{folder}/{dataset}.json.gz", line_no, json.dumps(record), dataset)
        for folder, dataset, records in files
        for line_no, record in enumerate(records, 1)
    ]
    return create_df(spark, lines, f"{LINE_SCHEMA}, dataset string")


def assert_loaded(lake: Lake) -> None:
    output, quarantine = (
        read_written_records(zone.path) for zone in lake.zones(TRANSACTIONS)
    )
    mispriced_ids = [i for i in range(0, COUNT, 64) if i % 7]
    assert sorted(record["transaction_id"] for record in quarantine) == mispriced_ids
    assert sorted(record["transaction_id"] for record in output + quarantine) == list(
        range(COUNT)
    )
    for record in output + quarantine:
        transaction_id = record["transaction_id"]
        warning_intervals = {
            f"Customer ID c{transaction_id} not found": 5,
            f"Product SKU K{transaction_id} not found": 7,
        }
        assert record.get("_warnings", []) == [
            warning
            for warning, interval in warning_intervals.items()
            if transaction_id % interval == 0
        ]
        assert record.get("_errors") == (
            [COST_MISMATCH_ERROR] if transaction_id in mispriced_ids else None
        )


def test_load_does_not_shuffle_valid_sale_payloads(spark, shop, shuffled_bytes):
    assert (
        shuffled_bytes(lambda: loads.process_transactions(spark, shop.roots))
        < COUNT * NOTE_BYTES / 4
    )
    assert_loaded(shop)


def test_load_output_is_unchanged_when_flags_exceed_broadcast_limit(
    spark, shop, monkeypatch
):
    monkeypatch.setattr(bitmaps, "MOST_ROWS_TO_BROADCAST", COUNT - 1)
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        loads.process_transactions(spark, shop.roots)
    assert_loaded(shop)


def test_price_lookup_products_are_materialized_only_on_decompression(
    spark, lake, working_tables
):
    write_feed_file(
        lake.roots.input,
        HOUR_PARTITION,
        PRODUCTS,
        [product("K", 4), product("K", 5, description=DESCRIPTION)],
    )
    write_feed_file(
        lake.roots.input, HOUR_PARTITION, TRANSACTIONS, [sale("t1", total_cost=4)]
    )
    loads.process_transactions(spark, lake.roots)
    assert [
        record["_errors"] for record in read_written_records(lake.roots.quarantine)
    ] == [[COST_MISMATCH_ERROR]]
    assert "".join(working_tables).count(DESCRIPTION) == 1


def test_table_load_and_replay_do_not_materialize_product_payloads(
    spark, lake, working_tables
):
    early_listing, late_listing = (
        product("K", price, description=DESCRIPTION) for price in (4, 5)
    )
    feed_records = [
        (PRODUCTS, 5, early_listing),
        (TRANSACTIONS, 7, sale("t1", total_cost=4)),
        (PRODUCTS, 9, late_listing),
    ]
    lines = [
        (
            f"date=2024-01-10/hour={hour}/{dataset}.json.gz",
            1,
            json.dumps(record),
            dataset,
        )
        for dataset, hour, record in feed_records
    ]
    load_input = LoadInput(create_df(spark, lines, f"{LINE_SCHEMA}, dataset string"))
    loads.load_lines(lake, load_input, {TRANSACTIONS: loads.ALL_DATES})
    replay_df = replay.replay_quarantine(
        lake, products.check(create_parsed_df(spark, [early_listing]))
    )
    assert collect_sorted(replay_df, "transaction_id", "price", "released") == [
        ("t1", 4, True)
    ]
    assert DESCRIPTION not in "".join(working_tables)


def test_colocated_sales_are_written_without_shuffle(spark, shop, shuffled_bytes):
    load_input = LoadInput(
        stored(
            create_lines_df(
                spark,
                (HOUR_PARTITION, PRODUCTS, LISTINGS),
                (HOUR_PARTITION, TRANSACTIONS, SALES),
            ).coalesce(1)
        )
    )
    shuffle_size = shuffled_bytes(
        lambda: loads.load_lines(shop, load_input, {TRANSACTIONS: loads.ALL_DATES})
    )
    assert shuffle_size < COUNT * NOTE_BYTES / 4
    assert_loaded(shop)


def test_low_volume_hour_across_partitions_writes_one_ordered_file(spark, lake):
    repartitioned_df = stored(
        create_lines_df(spark, (HOUR_PARTITION, TRANSACTIONS, SALES[:100])).repartition(
            4
        )
    )
    loads.load_lines(lake, LoadInput(repartitioned_df), {TRANSACTIONS: loads.ALL_DATES})
    assert len(list(Path(lake.roots.output).rglob("*.gz"))) == 1
    assert [
        record["transaction_id"] for record in read_written_records(lake.roots.output)
    ] == list(range(100))


def test_replay_does_not_shuffle_payloads_that_remain_quarantined(
    spark, lake, shuffled_bytes
):
    count = 2000
    mispriced_sales = [
        sale(i, total_cost=3 if i % 50 else 4, note=incompressible_text(i, NOTE_BYTES))
        for i in range(count)
    ]
    write_feed_file(lake.roots.input, HOUR_PARTITION, PRODUCTS, [product("K", 5)])
    write_feed_file(lake.roots.input, HOUR_PARTITION, TRANSACTIONS, mispriced_sales)
    loads.process_transactions(spark, lake.roots)
    listings_df = products.check(create_parsed_df(spark, [product("K", 4)]))
    assert (
        shuffled_bytes(lambda: replay.replay_quarantine(lake, listings_df))
        < count * NOTE_BYTES / 4
    )
    output, quarantine = (
        read_written_records(zone.path) for zone in lake.zones(TRANSACTIONS)
    )
    assert [record["transaction_id"] for record in output] == list(range(0, count, 50))
    assert [record["transaction_id"] for record in quarantine] == [
        i for i in range(count) if i % 50
    ]
