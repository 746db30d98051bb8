"""Shuffle volume tests for data subject exports, using synthetic customers and sales."""

from feedmill.datasets import MASTER_SCHEMA, TRANSACTIONS
from feedmill.plans import export
from tests.builders import (
    create_df,
    write_feed_file,
    incompressible_text,
    collect_sorted,
    sale,
)


def test_export_does_not_shuffle_unrelated_customer_records(
    spark, lake, shuffled_bytes
):
    subject_ids = [incompressible_text(i, 32) for i in range(600)]
    lake.master.replace(
        create_df(
            spark, [{"id": customer_id} for customer_id in subject_ids], MASTER_SCHEMA
        )
    )
    unrelated_sales = [
        sale(f"t{i}", f"c{i}", note=incompressible_text(i, 2000)) for i in range(2000)
    ]
    write_feed_file(
        f"{lake.roots.output}/{TRANSACTIONS}",
        "date=2024-01-10/hour=07",
        "part",
        [*unrelated_sales, sale("own", subject_ids[0])],
    )
    lookups_df = create_df(
        spark,
        [(customer_id, None) for customer_id in subject_ids],
        "customer_id string, email string",
    )

    def run_export():
        exported_df = export.export_subjects(lake, lookups_df)
        assert collect_sorted(exported_df, "zone", "transaction_id") == [
            ("master", None)
        ] * 600 + [("output", "own")]

    assert shuffled_bytes(run_export) < 1_000_000
