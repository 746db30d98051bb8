"""End-to-end tests for the batch jobs, using files on disk."""

import json
from datetime import UTC, date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from feedmill import cli
from feedmill.datasets import CUSTOMERS, ERASURES, MASTER_SCHEMA, PRODUCTS, TRANSACTIONS
from feedmill.plans import loads
from feedmill.sources.lake import Lake
from feedmill.sources.zones import Zone
from tests.builders import (
    customer,
    create_df,
    write_feed_file,
    product,
    collect_sorted,
    sale,
    read_written_records,
)
from tests.odd_tables import pseudonym

DAYS = [date(2024, 1, day) for day in (10, 11, 12)]
RUN_AT = datetime(2024, 1, 13, 4, tzinfo=UTC)
MORNING = "date=2024-01-10/hour=07"
NOON = "date=2024-01-10/hour=12"

FILES = {
    ("date=2024-01-10/hour=7", CUSTOMERS): [customer("c1", "first@mail.test")],
    (MORNING, CUSTOMERS): [
        customer("c1", tier="gold"),
        customer("c2", "bad"),
        "",
        customer("c3"),
    ],
    (MORNING, PRODUCTS): [product("K", 4), product("L", 0)],
    (NOON, PRODUCTS): [product("K", 5, colour="red")],
    (MORNING, TRANSACTIONS): [
        sale("t1", channel="web", _source_file="old"),
        sale("t2", total_cost=4),
        {
            "id": "t3",
            "user_id": "c9",
            "items": [{"sku": "M", "price": "2.5", "quantity": 2}],
            "channel": "app",
        },
        {"note": "no sale"},
        "{broken",
    ],
    (NOON, TRANSACTIONS): [sale("t4", total_cost=4)],
    (NOON, ERASURES): [
        {"customer-id": "c1"},
        {"email": "stored@mail.test"},
        {"email": "c3@mail.test"},
        "{",
    ],
    ("date=2024-01-11/hour=03", CUSTOMERS): [
        customer("c3", "moved@mail.test"),
        customer("c9"),
    ],
    ("date=2024-01-11/hour=03", TRANSACTIONS): [sale("t5", "c9", total_cost=99)],
    ("date=2024-01-11/hour=20", ERASURES): [
        {"customer-id": "c2", "email": pseudonym("c1")}
    ],
}


def prepare_lake(lake: Lake) -> Lake:
    for (folder, dataset), lines in FILES.items():
        write_feed_file(lake.roots.input, folder, dataset, lines)
    lake.master.replace(
        create_df(
            lake.spark,
            [{"id": "s1", "first_name": "Stina", "email": "stored@mail.test"}],
            MASTER_SCHEMA,
        )
    )
    return lake


def snapshot_lake_state(lake: Lake) -> list:
    zone_records = [
        read_written_records(root)
        for root in (lake.roots.output, lake.roots.quarantine)
    ]
    tables = (
        lake.master,
        lake.product_store,
        lake.product_snapshot,
        lake.counts,
        lake.summaries,
        lake.erasure_log,
    )
    return [*zone_records, *(collect_sorted(table.read()) for table in tables)]


def read_transaction_ids(root: str) -> list[str]:
    return sorted(
        record.get("transaction_id", "none")
        for record in read_written_records(f"{root}/transactions")
    )


def test_late_file_predating_erasure_does_not_restore_pii(spark, lake):
    loads.apply_erasures(spark, prepare_lake(lake).roots)
    write_feed_file(
        lake.roots.input,
        "date=2024-01-09/hour=01",
        CUSTOMERS,
        [customer("s1", tier="gold")],
    )
    loads.process_customers(spark, lake.roots)
    customer_df = lake.master.read().filter("id = 's1'")
    assert collect_sorted(customer_df, "email", "other_fields") == [
        (pseudonym("s1"), '{"tier":"gold"}')
    ]


def test_rerun_overwrites_only_reprocessed_partitions(spark, lake):
    write_feed_file(
        lake.roots.input,
        "date=2024-01-10/hour=09",
        PRODUCTS,
        [product("A", 1), product("B", 0)],
    )
    write_feed_file(
        lake.roots.input, MORNING, PRODUCTS, [product("C", 1), product("D", 0)]
    )
    write_feed_file(
        lake.roots.input,
        "date=2024-01-11/hour=07",
        PRODUCTS,
        [product("E", 1), product("F", 0)],
    )
    loads.process_products(spark, lake.roots)

    write_feed_file(lake.roots.input, "date=2024-01-10/hour=09", PRODUCTS, [])
    write_feed_file(lake.roots.input, MORNING, PRODUCTS, [product("D", 2)])
    cli.main(
        [
            "load",
            PRODUCTS,
            "--data",
            str(Path(lake.roots.input).parent),
            "--start-date",
            "2024-01-10",
        ]
    )
    assert [record["sku"] for record in read_written_records(lake.roots.output)] == [
        "D",
        "E",
    ]
    assert [
        record["sku"] for record in read_written_records(lake.roots.quarantine)
    ] == ["F"]
    assert collect_sorted(lake.counts.read(), "feed_hour", "processed", "invalid") == [
        (7, 1, 0),
        (7, 2, 1),
        (9, 0, 0),
    ]
    assert collect_sorted(lake.product_snapshot.read(), "sku") == [("E",)]


def test_run_without_input_writes_empty_summary(spark, tmp_path, capsys):
    cli.main(["run", "--data", str(tmp_path), "--start-date", "2024-01-10"])
    assert "|2024-01-10|all       |[]      |0 " in capsys.readouterr().out


def test_quarantine_replay_is_idempotent_after_failure(
    spark, lake, tmp_path, monkeypatch
):
    write_feed_file(
        prepare_lake(lake).roots.input,
        "date=2024-01-10/hour=08",
        TRANSACTIONS,
        [sale("t6", total_cost=4)] * 2,
    )
    loads.process_transactions(spark, lake.roots)
    replay_args = ["replay", "--data", str(tmp_path)]

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Zone, "rewrite", lambda zone, lines: 1 / 0)
        cli.main(replay_args)
    for _ in range(2):
        cli.main(replay_args)
        assert read_transaction_ids(lake.roots.output) == [
            "t1",
            "t2",
            "t3",
            "t5",
            "t6",
            "t6",
        ]
        assert read_transaction_ids(lake.roots.quarantine) == ["none", "t4"]
    assert "_errors" not in repr(read_written_records(lake.roots.output))


def test_scrub_rewrites_only_affected_partitions(spark, lake, tmp_path):
    unaffected_partition = "date=2024-01-11/hour=01"
    write_feed_file(
        lake.roots.input,
        MORNING,
        CUSTOMERS,
        [customer("c1", "old@mail.test", first_name="Rut"), customer("c2")],
    )
    write_feed_file(
        lake.roots.input,
        NOON,
        CUSTOMERS,
        [
            customer("c1", "bad", tier="gold"),
            customer("", "old@mail.test", first_name="Rut"),
        ],
    )
    write_feed_file(
        lake.roots.input,
        unaffected_partition,
        CUSTOMERS,
        [customer("c3"), customer("c4", "bad")],
    )
    write_feed_file(lake.roots.input, NOON, ERASURES, [{"email": "old@mail.test"}])
    loads.process_customers(spark, lake.roots)

    def list_zone_files() -> set[Path]:
        return set(tmp_path.glob("*/customers/*/*/*.gz"))

    files_before = list_zone_files()
    cli.main(["scrub", "--data", str(tmp_path)])
    files_after = list_zone_files()
    assert files_before & files_after == {
        file for file in files_before if unaffected_partition in str(file)
    }
    masked_fields = {
        "first_name": "ANONYMIZED",
        "last_name": "ANONYMIZED",
        "_anonymized": True,
    }
    assert read_written_records(f"{lake.roots.output}/customers/{MORNING}") == [
        customer("c1", pseudonym("c1"), **masked_fields),
        customer("c2"),
    ]
    assert read_written_records(f"{lake.roots.quarantine}/customers/{NOON}") == [
        customer(
            "c1",
            pseudonym("c1"),
            tier="gold",
            _errors=["Invalid email format"],
            **masked_fields,
        ),
        {"id": "", "_errors": ["Missing required field: id"], **masked_fields},
    ]
    cli.main(["scrub", "--data", str(tmp_path)])
    assert list_zone_files() == files_after


def test_scrub_anonymizes_compacted_partitions(spark, lake, tmp_path):
    output_zone, _ = lake.zones(CUSTOMERS, streamed=True)
    schema = "date string, hour string, batch string, arrival int, line_text string"
    output_zone.rewrite_hours(
        create_df(
            spark, [("2024-01-10", "07", "", 0, json.dumps(customer("c1")))], schema
        )
    )
    output_zone.rewrite(
        create_df(
            spark,
            [("2024-01-10", "07", "later", 0, json.dumps(customer("c2")))],
            schema,
        )
    )
    write_feed_file(lake.roots.input, NOON, ERASURES, [{"customer-id": "c1"}])
    cli.main(["scrub", "--data", str(tmp_path)])
    assert {record["email"] for record in read_written_records(output_zone.path)} == {
        pseudonym("c1"),
        "c2@mail.test",
    }


def test_query_command_saves_its_result(spark, small_dir, tmp_path):
    cli.main(
        [
            "query",
            "available_dates",
            "--tables",
            small_dir,
            "--save",
            str(tmp_path / "dates"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "dates")).columns == [
        "feed_date",
        "date_no",
        "files",
    ]


def test_payload_columns_are_pruned_before_price_and_customer_joins(
    spark, lake, joined_sales
):
    loads.process_transactions(spark, prepare_lake(lake).roots)
    assert read_transaction_ids(lake.roots.output) == ["t1", "t3", "t5"]
    assert len(joined_sales) == 2
    for sales_df in joined_sales:
        assert (
            "line_text" not in sales_df.columns
            and "variant" not in sales_df.schema.simpleString()
        )
