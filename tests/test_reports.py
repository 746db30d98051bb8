"""Test erasure and reports against hand-computed expected results."""

from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from feedmill import datasets
from feedmill.analytics import deliveries, history, identity, privacy
from feedmill.operators import customers, erasure, records
from tests.builders import to_json_line, customer, create_df, collect_sorted
from tests.odd_tables import pseudonym

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def create_daily_lines_df(spark, daily_records: list[tuple[int, dict]]):
    """Create a DataFrame of parsed lines from (day in January, record) pairs, numbered from 1 across all files."""
    rows = [
        (f"date=2024-01-{day}/hour=0/feed", line_no, to_json_line(record))
        for line_no, (day, record) in enumerate(daily_records, 1)
    ]
    return records.parse(
        records.filter_dated_lines(create_df(spark, rows, datasets.LINE_SCHEMA))
    )


def create_master_df(spark, **emails: str):
    return create_df(
        spark,
        [{"id": customer_id, "email": email} for customer_id, email in emails.items()],
        datasets.MASTER_SCHEMA,
    )


def create_run_events_df(spark, rows: list[tuple[int, str, int]]):
    """Create run events from (epoch seconds, status, record count) tuples, duplicating each event."""
    events = [
        {
            "event_id": event_id,
            "event_time": EPOCH + timedelta(seconds=epoch_seconds),
            "status": status,
            "records": count,
        }
        for event_id, (epoch_seconds, status, count) in enumerate(rows)
    ]
    return create_df(spark, events * 2, datasets.RUN_EVENT_SCHEMA)


def create_scrapes_df(spark, series: dict[str | None, list[int | None]]):
    """Create scrapes of metric 'm' for one process at one-minute intervals, with one series per `le` label value."""
    rows = [
        ("process", EPOCH + timedelta(minutes=minute), "m", None, None, None, le, value)
        for le, values in series.items()
        for minute, value in enumerate(values)
    ]
    return create_df(spark, rows, datasets.METRIC_SCRAPE_SCHEMA)


def test_erasure_requests_apply_sequentially(spark):
    master_df = create_master_df(
        spark, a="shared@mail.test", b="shared@mail.test", c="c@mail.test"
    )
    requests = [
        {"email": pseudonym("a")},
        {"customer-id": "a", "email": "shared@mail.test"},
        {"email": "shared@mail.test"},
        {"customer-id": "a", "email": "c@mail.test"},
        {"email": pseudonym("b")},
    ]
    requests_df = erasure.check(
        create_daily_lines_df(spark, [(10, request) for request in requests])
    )
    rewrites_df = erasure.find_rewrites(
        erasure.build_daily_versions(master_df), requests_df
    )
    assert collect_sorted(
        rewrites_df, "line_no", "id", "matched_by", "was_anonymized"
    ) == [
        (2, "a", "both", False),
        (2, "b", "email", False),
        (4, "a", "id", True),
        (4, "c", "email", False),
        (5, "b", "email", True),
    ]


def test_requests_for_shared_email_do_not_cause_join_explosion(spark):
    # Joining every request to every customer with this email would produce 400 million rows.
    master_df = spark.range(20_000).selectExpr(
        "string(id) AS id", "'till@mail.test' AS email", "false AS anonymized"
    )
    request_col = lit(to_json_line({"email": "till@mail.test"}))
    lines_df = spark.range(20_000).selectExpr(
        "'date=2024-01-10/hour=0/feed' AS source_file", "id AS line_no"
    )
    requests_df = erasure.check(
        records.parse(
            records.filter_dated_lines(lines_df.withColumn("line_text", request_col))
        )
    )
    rewrites_df = erasure.find_rewrites(
        erasure.build_daily_versions(master_df), requests_df
    )
    assert collect_sorted(rewrites_df.groupBy("line_no").count()) == [(0, 20_000)]


def test_reports_erasure_reversals_and_unmatched_requests_after_later_loads(spark):
    master_df = create_master_df(spark, a="a@mail.test")
    loaded_df = customers.check(
        create_daily_lines_df(
            spark, [(11, customer("a")), (12, customer("a")), (12, customer("late"))]
        )
    )
    requests = [
        {"customer-id": "a"},
        {"customer-id": "late"},
        {"email": " A@mail.test"},
        {"customer-id": "nobody"},
        {},
    ]
    requests_df = erasure.check(
        create_daily_lines_df(spark, [(10, request) for request in requests])
    )
    versions_df = erasure.build_daily_versions(master_df, loaded_df)
    rewrites_df = erasure.find_rewrites(versions_df, requests_df)

    assert collect_sorted(privacy.find_erasure_reversals(versions_df, rewrites_df)) == [
        ("a", date(2024, 1, 12), date(2024, 1, 11), 1, True)
    ]
    unmatched_df = privacy.find_unmatched_requests(
        requests_df, rewrites_df, privacy.get_known_identities(master_df, loaded_df)
    )
    assert collect_sorted(unmatched_df, "line_no", "reason") == [
        (2, "other_time"),
        (3, "case_or_space"),
        (4, "unknown"),
    ]


def test_reverting_to_previous_email_creates_new_version(spark):
    email_updates = [(10, "old"), (11, "new"), (12, "new"), (13, "old")]
    loaded_df = customers.check(
        create_daily_lines_df(
            spark, [(day, customer("a", email)) for day, email in email_updates]
        )
    )
    versions_df = history.customer_versions(create_master_df(spark, a="old"), loaded_df)
    assert collect_sorted(
        versions_df,
        "version_no",
        "first_name",
        "email",
        F.day("valid_from"),
        F.day("valid_to"),
    ) == [
        (1, None, "old", None, 10),
        (2, "Ida", "old", 10, 11),
        (3, "Ida", "new", 11, 13),
        (4, "Ida", "old", 13, None),
    ]


def test_clustering_ignores_emails_shared_by_more_than_ten_ids(spark):
    family_emails = {f"f{i}": "family@mail.test" for i in range(10)}
    over_limit_emails = {f"s{i}": "till@mail.test" for i in range(11)}
    loaded_df = customers.check(
        create_daily_lines_df(
            spark,
            [
                (10, customer("f9", "work@mail.test")),
                (10, customer("a", "work@mail.test")),
            ],
        )
    )
    clusters_df = identity.cluster_ids_by_email(
        identity.get_id_email_pairs(
            create_master_df(spark, **family_emails, **over_limit_emails), loaded_df
        )
    )
    assert {row.id: row[1:] for row in clusters_df.collect()} == {
        **dict.fromkeys([*family_emails, "a"], ("a", 11)),
        **{customer_id: (customer_id, 1) for customer_id in over_limit_emails},
    }


def test_offset_gaps_across_blocks(spark):
    offsets = [3, 4, 4, 7, 5_000_000, 5_000_001]
    messages_df = create_df(
        spark, [("t", 0, offset) for offset in offsets], datasets.MESSAGE_SCHEMA
    )
    assert collect_sorted(deliveries.audit_offsets(messages_df)) == [
        ("t", 0, 6, 5, 3, 5_000_001, 2, 4_999_994, 4_999_992)
    ]
