"""Tests that streaming jobs produce the same results regardless of batch boundaries and restarts."""

import json
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import expr
from feedmill.datasets import (
    CUSTOMERS,
    ERASURES,
    MESSAGE_SCHEMA,
    PRODUCTS,
    RUN_EVENT_SCHEMA,
    TRANSACTIONS,
)
from feedmill.operators import messages, transactions
from feedmill.plans import loads
from feedmill.sources.brokers import FileBroker, SegmentLog
from feedmill.sources.results import ResultTable
from feedmill.streaming.job import StreamSettings
from feedmill.streaming.sales import SalesDeduplicator, SalesAfterErasure
from feedmill.streaming.telemetry import ArrivalDelay, WorkerRunSessionizer
from feedmill.streaming.transport import Decoder, FileCollector, Router
from tests.builders import (
    customer,
    create_df,
    write_feed_file,
    product,
    collect_sorted,
    sale,
)
from tests.odd_tables import pseudonym

START = datetime(2024, 1, 10, 8, tzinfo=UTC)
MINUTES_PER_DAY = 24 * 60


def make_message(
    topic: str, minute: int, record: dict | bytes, hour: str = "7", partition: int = 0
) -> tuple:
    """Build a message timestamped `minute` minutes after START, with `minute` as its offset."""
    source = {"_source_file": f"date=2024-01-10/hour={hour}/{topic}.json.gz"}
    value = (
        record
        if isinstance(record, bytes)
        else json.dumps({**source, **record}).encode()
    )
    return topic, partition, minute, START + timedelta(minutes=minute), None, value


def minutes_since_start(column: str):
    return expr(f"(unix_seconds({column}) - {int(START.timestamp())}) div 60")


# The undecodable payload is synthetic.
MESSAGES = [
    make_message(TRANSACTIONS, 0, sale("before-any-listing", total_cost=1)),
    make_message(ERASURES, 1, {"customer-id": "c2"}),
    make_message(CUSTOMERS, 2, customer("c1")),
    make_message(PRODUCTS, 3, product("K", 5)),
    make_message(TRANSACTIONS, 3, sale("at-five")),
    make_message(CUSTOMERS, 4, customer("c2")),
    make_message(TRANSACTIONS, 5, sale("still-five")),
    make_message(PRODUCTS, 6, product("K", 6, name=None)),
    make_message(PRODUCTS, 7, product("L", 1)),
    make_message(TRANSACTIONS, 8, sale("now-six")),
    make_message(ERASURES, 9, {"email": "c1@mail.test"}),
    make_message(PRODUCTS, 10, product("M", 1), hour="06"),
    make_message(CUSTOMERS, 11, customer("c3"), hour="x" * 300),
    make_message(CUSTOMERS, 12, b"\xff"),
    make_message(CUSTOMERS, 13, customer("c4", _source_file="")),
    make_message("returns", 14, {}),
]


@pytest.fixture
def feed(spark, tmp_path):
    """Return a function that appends messages to the log, then restarts a job to process the backlog."""
    broker = FileBroker(spark, str(tmp_path / "log"), segments_per_batch=1)

    def publish_and_run(job, rows, segments=1, order=messages.LOG_ORDER):
        if rows:
            broker.log.append(
                create_df(spark, rows, MESSAGE_SCHEMA), order, segments=segments
            )
        return job.catch_up(broker.stream())

    return publish_and_run


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "stream")


def fail_after(patch, target, method_name: str) -> None:
    """Patch a method to raise after it completes, failing the batch before Spark can commit it."""
    original = getattr(target, method_name)

    def call_then_fail(*args):
        original(*args)
        raise InterruptedError

    patch.setattr(target, method_name, call_then_fail)


def test_offset_state_tracks_ranges_and_accepts_late_messages(spark, folder, feed):
    job = Decoder(spark, folder)
    rows = [make_message(PRODUCTS, minute, {}) for minute in range(20_000)]
    feed(job, [*rows[:7], *rows[8:], make_message(PRODUCTS, 90 * MINUTES_PER_DAY, {})])
    assert feed(job, [rows[6], rows[7], rows[17_000]]).count() == 20_001
    assert collect_sorted(spark.read.parquet(f"{folder}/seen/0"), "edge") == [
        (0,),
        (20_000,),
        (90 * MINUTES_PER_DAY,),
        (90 * MINUTES_PER_DAY + 1,),
    ]


def test_decoder_writes_each_record_once(spark, folder, feed):
    job = Decoder(spark, folder, StreamSettings(state_partitions=3))
    feed(job, MESSAGES[:9], segments=2)
    decoded_df = feed(job, MESSAGES)
    assert collect_sorted(decoded_df, *messages.OFFSET_COLUMNS) == sorted(
        row[:3] for row in MESSAGES if row[-1] != b"\xff"
    )


def test_router_accounts_for_every_message(spark, folder, feed):
    job = Router(spark, folder)
    feed(job, MESSAGES[:9])
    outcomes_df = feed(job, MESSAGES[4:]).groupBy("outcome").sum("messages")
    assert collect_sorted(outcomes_df) == [
        ("no_source_file", 1),
        ("routed", 13),
        ("undecodable", 1),
        ("unknown_topic", 1),
    ]
    assert collect_sorted(job.routed.read().groupBy("topic").count()) == [
        (CUSTOMERS, 3),
        (ERASURES, 2),
        (PRODUCTS, 4),
        (TRANSACTIONS, 4),
    ]


def test_sales_deduplication_is_idempotent_on_batch_retry(
    spark, folder, feed, monkeypatch
):
    job = SalesDeduplicator(spark, folder)
    earliest_sale = make_message(TRANSACTIONS, 1, sale("a", quantity=1))
    feed(
        job,
        [
            make_message(TRANSACTIONS, 2, sale("a", quantity=2)),
            earliest_sale,
            make_message(TRANSACTIONS, 3, sale(None)),
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        fail_after(patch, ResultTable, "write")
        feed(
            job,
            [
                earliest_sale,
                make_message(TRANSACTIONS, 90 * MINUTES_PER_DAY, sale("a")),
                make_message(TRANSACTIONS, 4, sale("b")),
            ],
        )
    assert collect_sorted(feed(job, []), "transaction_id", "msg_offset") == [
        ("a", 1),
        ("b", 4),
    ]


def test_sales_deduplication_keeps_earliest_sale_from_later_batch(spark, folder, feed):
    sales = [
        make_message(TRANSACTIONS, 9, sale("a")),
        make_message(TRANSACTIONS, 1, sale("a"), partition=1),
    ]
    assert collect_sorted(
        feed(
            SalesDeduplicator(spark, folder), sales, segments=2, order=["msg_partition"]
        ),
        "msg_offset",
    ) == [(1,)]


def test_sales_after_erasure_are_flagged_regardless_of_arrival_order(
    spark, folder, feed
):
    job = SalesAfterErasure(spark, folder)
    first_request, second_request = (
        make_message(ERASURES, minute, {"customer-id": "c1"}) for minute in (10, 20)
    )
    sales = [
        make_message(TRANSACTIONS, minute, sale("t"))
        for minute in (
            9,
            10,
            20,
            MINUTES_PER_DAY + 10,
            MINUTES_PER_DAY + 20,
            MINUTES_PER_DAY + 21,
        )
    ]
    feed(
        job,
        [first_request, *sales[:4], make_message(TRANSACTIONS, 30, sale("t", "c2"))],
    )
    flagged_df = feed(job, [first_request, second_request, *sales[2:]])
    expected = [
        (10, 1, 10),
        (20, 2, 20),
        (MINUTES_PER_DAY + 10, 2, 20),
        (MINUTES_PER_DAY + 20, 1, 20),
    ]
    assert (
        collect_sorted(
            flagged_df, "msg_offset", "requests", minutes_since_start("requested_at")
        )
        == expected
    )


def test_arrival_delay_counts_arbitrarily_late_messages(spark, folder, feed):
    job = ArrivalDelay(spark, folder)
    feed(
        job,
        [
            make_message(PRODUCTS, 60, {}),
            make_message(PRODUCTS, 9 * MINUTES_PER_DAY, {}),
            make_message(PRODUCTS, 70, {}, hour="tmp"),
        ],
    )
    delays_df = feed(
        job,
        [
            make_message(PRODUCTS, 60, {}),
            make_message(PRODUCTS, 61, {}),
            make_message(PRODUCTS, 62, {}, hour="20"),
        ],
    )
    metrics = collect_sorted(
        delays_df,
        minutes_since_start("hour_start"),
        "messages",
        "late_messages",
        "max_delay_s",
    )
    assert metrics == [
        (60, 3, 1, 61 * 60),
        (9 * MINUTES_PER_DAY, 1, 1, 9 * MINUTES_PER_DAY * 60),
    ]


def test_late_event_merges_two_worker_runs(spark, tmp_path, folder):
    log = SegmentLog(spark, str(tmp_path / "events"), RUN_EVENT_SCHEMA)
    job = WorkerRunSessionizer(spark, folder)

    def append_and_collect_runs(*event_minutes: int) -> list[tuple]:
        events = [
            {
                "event_id": minute,
                "event_time": START + timedelta(minutes=minute),
                "worker": "w",
                "status": "error",
                "records": 2,
            }
            for minute in event_minutes
        ]
        log.append(create_df(spark, events, RUN_EVENT_SCHEMA), ["event_id"], segments=1)
        return collect_sorted(
            job.catch_up(log.stream(1)),
            minutes_since_start("started_at"),
            minutes_since_start("ended_at"),
            "records",
            "errors",
        )

    assert append_and_collect_runs(0, 10, 16) == [
        (0, 0, 2, 1),
        (10, 10, 2, 1),
        (16, 16, 2, 1),
    ]
    assert append_and_collect_runs(5, 10) == [(0, 10, 6, 3), (16, 16, 2, 1)]


def test_file_collector_reads_only_new_files(spark, lake, folder):
    job = FileCollector(spark, folder)
    first_file = write_feed_file(
        lake.roots.input,
        "date=2024-01-10/hour=07",
        PRODUCTS,
        [product("K", 1, colour="red"), "", "[{}, {}]"],
    )
    job.catch_up(lake.input.stream(1))
    first_file.write_bytes(b"damaged for the test, so reading it again would fail")
    write_feed_file(
        lake.roots.input, "date=2001-01-01/hour=1", PRODUCTS, [product("L", 1)]
    )
    write_feed_file(lake.roots.input, "manual", CUSTOMERS, ["{}"])
    write_feed_file(lake.roots.input, "manual", PRODUCTS, []).write_bytes(
        b"damaged for the test"
    )

    file_stats_df = job.catch_up(lake.input.stream(1))
    expected = [(CUSTOMERS, None, 1, 0), (PRODUCTS, 1, 1, 0), (PRODUCTS, 7, 3, 2)]
    assert (
        collect_sorted(file_stats_df, "dataset", "feed_hour", "line_count", "malformed")
        == expected
    )
    assert collect_sorted(job.unreadable()) == [(PRODUCTS, "manual/products.json.gz")]
    assert collect_sorted(
        job.records(PRODUCTS).selectExpr("string(record.colour)")
    ) == [(None,), ("red",)]
