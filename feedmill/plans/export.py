"""Export batch and streaming output for data subject access requests."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from feedmill.datasets import CUSTOMERS, TRANSACTIONS
from feedmill.operators import bitmaps, customers, erasure, keyed, records, transactions
from feedmill.sources.lake import Lake
from feedmill.sources.scratch import JSON_CODEC, Scratch, stored

_LOCATION_COLUMNS = ("zone", *records.HOUR_COLUMNS)
_SALE_COLUMNS = ("transaction_id", "sku", *transactions.AMOUNT_FIELDS)


def find_subjects(master: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return the ``id`` of each customer whose ID or current email exactly matches a ``customer_id, email`` lookup."""
    requested = erasure.explode_identifiers(
        lookups, "nullif(customer_id, '')", "nullif(email, '')"
    )
    identifiers = erasure.explode_identifiers(
        master.select("id", "email"), "id", "email"
    )
    matched = keyed.lookup(
        identifiers,
        requested.select(*erasure.IDENTIFIER_COLUMNS).distinct(),
        erasure.IDENTIFIER_COLUMNS,
        "left_semi",
    )
    return matched.select("id").distinct()


def export_subjects(
    lake: Lake, lookups: DataFrame, path: str | None = None
) -> DataFrame:
    """Write the data subjects' master entries, customer records and sales to a new folder, and return them.

    Each row has the subject's ``id``, the record's storage location, its main fields and the full ``record_json``.
    The lake is not modified.
    """

    def read_dataset(dataset: str) -> DataFrame:
        combined = lake.written(dataset).unionByName(
            lake.written(dataset, streamed=True).drop("batch")
        )
        return combined.withColumns(
            {"dataset": lit(dataset), "record_json": col("line_text")}
        )

    master = lake.master.read()
    master_fields = {
        **{name: col(name) for name in customers.REQUIRED_FIELDS},
        **records.error_tag(),
    }
    master_json = records.build_tagged_json(
        coalesce(records.strip_braces("other_fields"), lit("")), master_fields
    )
    sources = [
        master.withColumns(
            {
                "dataset": lit(CUSTOMERS),
                "zone": lit("master"),
                "record_json": master_json,
            }
        ),
        customers.with_fields(read_dataset(CUSTOMERS)),
        transactions.with_stored_fields(read_dataset(TRANSACTIONS)).withColumnRenamed(
            "customer_id", "id"
        ),
    ]
    all_records = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), sources
    )
    all_records = all_records.select(
        "id",
        "dataset",
        *_LOCATION_COLUMNS,
        *customers.PERSONAL_FIELDS,
        *_SALE_COLUMNS,
        "record_json"
    )
    with Scratch(lake.spark) as scratch:
        subjects = scratch.keep(find_subjects(master, lookups))
        candidates = bitmaps.bloom_prefilter(all_records, subjects, ["id"])
        return stored(
            candidates.join(subjects, "id", "left_semi"), path, codec=JSON_CODEC
        )
