"""Validate customer records and maintain the master table, which holds the current record for each id.

In addition to the record fields and ``errors``, the master has ``first_date`` and ``loaded_date``, the dates of the
id's first and latest records (null for customers that predate the feeds), and ``updates``, its streamed record count.
Masked rows also have ``masked_by``, the arrival of the first file-based erasure request that matched the row, and
``masked_on``, the date of the latest matching request. See ``operators.entries`` for the remaining columns.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when
from pyspark.sql.types import StructType

from feedmill.datasets import MASTER_SCHEMA
from feedmill.functions import emails, fields
from feedmill.operators import entries, keyed, records

PERSONAL_FIELDS = ("first_name", "last_name", "email")
REQUIRED_FIELDS = ("id", *PERSONAL_FIELDS)
DETAIL_FIELDS = ("other_fields", "errors")
INVALID_EMAIL_ERROR = "Invalid email format"

# A file record that wins the merge must not restore erased PII if it was already loaded or predates the erasure.
KEEP_MASKED_CONDITION = "(old.anonymized AND (new.position = old.file_position OR new.loaded_date < old.masked_on)) IS TRUE"


def email_rule() -> tuple[Column, str]:
    """Return the failure condition and error message for a malformed ``email``. Empty values pass this rule."""
    return (
        fields.is_filled("record.email", "email") & ~emails.is_valid_email("email"),
        INVALID_EMAIL_ERROR,
    )


def with_fields(parsed: DataFrame) -> DataFrame:
    """Add the four required fields as string columns, plus a ``has_id`` flag for rows with a populated id."""
    field_columns = {name: fields.text(f"record.{name}") for name in REQUIRED_FIELDS}
    return parsed.withColumns(field_columns).withColumn(
        "has_id", fields.is_filled("record.id", "id")
    )


def check(parsed: DataFrame) -> DataFrame:
    """Validate records, adding the required fields, the remaining fields as ``other_fields``, and ``errors``.

    Every required field must be populated, and the email address must be well formed.
    """
    required_rules = [
        (~fields.is_filled(f"record.{name}", name), records.missing_field_message(name))
        for name in REQUIRED_FIELDS
    ]
    errors = records.if_record(records.evaluate_rules([*required_rules, email_rule()]))
    return with_fields(parsed).withColumns(
        {"other_fields": records.other_fields(REQUIRED_FIELDS), "errors": errors}
    )


def conform_to_master_schema(customers_df: DataFrame) -> DataFrame:
    """Add missing master columns as nulls, so any customer table can serve as a master that predates the feeds."""
    missing_fields = [
        field
        for field in StructType.fromDDL(MASTER_SCHEMA)
        if field.name not in customers_df.columns
    ]
    return customers_df.select(
        "*",
        *[lit(None).cast(field.dataType).alias(field.name) for field in missing_fields],
    )


def get_daily_latest(customers_df: DataFrame) -> DataFrame:
    """Return the latest record per customer id and feed date, with that date's record count as ``versions``."""
    return keyed.get_latest_per_key(
        customers_df,
        ["feed_date", "id"],
        ["feed_hour", *PERSONAL_FIELDS],
        versions="count(*)",
    )


def get_first_seen(
    master_df: DataFrame,
    customers_df: DataFrame,
    time_col: str = "feed_date",
    master_time_col: str = "first_date",
) -> DataFrame:
    """Return each ``customer_id`` with its first-seen time as ``known_from`` (null if it predates the feeds).

    ``time_col`` and ``master_time_col`` name the time columns of the customer records and the master, respectively.
    """
    return (
        customers_df.selectExpr("id AS customer_id", f"{time_col} AS seen")
        .union(master_df.selectExpr("id", master_time_col))
        .groupBy("customer_id")
        .agg(expr("IF(count(seen) = count(*), min(seen), NULL) AS known_from"))
    )


def lookup_by_id(df: DataFrame, master_df: DataFrame) -> DataFrame:
    """Look up each row's ``customer_id`` in the master, adding a ``found`` flag and the name and email columns."""
    lookup_df = master_df.selectExpr(
        "id AS customer_id", "true AS found", *PERSONAL_FIELDS
    )
    return keyed.lookup(df, lookup_df, ["customer_id"]).selectExpr(
        *df.columns, "found IS TRUE AS found", *PERSONAL_FIELDS
    )


def upsert(
    master_df: DataFrame,
    validated_df: DataFrame,
    channel: str = entries.FILE_CHANNEL,
    details: Sequence[str] = DETAIL_FIELDS,
) -> DataFrame:
    """Upsert each id's latest record, replacing the whole row. Invalid records are included so erasure covers them.

    In addition to the master columns, the result has ``new_records``, the id's incoming record count, and
    ``first_masked_at``, which preserves the existing row's ``anonymized_at`` for ``mask_pii``. The ``details`` columns
    can be large, so callers that will not write the master should list only those they need.
    """
    incoming_df = validated_df.filter("has_id").withColumn(
        "loaded_date", col("feed_date")
    )
    value_columns = [*PERSONAL_FIELDS, *details, "loaded_date"]
    latest_df = entries.get_latest_with_position(
        incoming_df,
        ["id"],
        value_columns,
        channel,
        new_records="count(*)",
        earliest="min(feed_date)",
    )
    update_pii_condition = (
        f"wins AND NOT {KEEP_MASKED_CONDITION}"
        if channel == entries.FILE_CHANNEL
        else "wins"
    )
    return (
        entries.join_old_and_new(
            master_df.withColumn("stored", lit(True)), latest_df, "id", channel
        )
        .withColumn("in_clear", expr(update_pii_condition))
        .selectExpr(
            "id",
            *[
                f"IF(in_clear, new.{name}, old.{name}) AS {name}"
                for name in PERSONAL_FIELDS
            ],
            *entries.build_merge_exprs([*details, "loaded_date"], channel),
            "NOT in_clear AND old.anonymized IS TRUE AS anonymized",
            *[
                f"IF(in_clear, NULL, old.{name}) AS {name}"
                for name in ("anonymized_at", "masked_by", "masked_on")
            ],
            "IF(old.anonymized, old.anonymized_at, NULL) AS first_masked_at",
            "IF(stored AND first_date IS NULL, NULL, least(first_date, earliest)) AS first_date",
            "coalesce(updates, 0) AS updates",
            "coalesce(new_records, 0) AS new_records",
        )
    )


def mask_pii(
    merged_df: DataFrame, should_mask: Column, masked_at: datetime
) -> DataFrame:
    """Mask the name and email columns of the ``upsert`` output rows where ``should_mask`` is true.

    Sets ``anonymized_at`` to ``masked_at`` unless the row was already masked in the master, so reruns are idempotent.
    """
    replacements = {
        **emails.masked_values("id"),
        "anonymized": lit(True),
        "anonymized_at": coalesce("first_masked_at", lit(masked_at)),
    }
    return merged_df.withColumns(
        {
            name: when(should_mask, value).otherwise(merged_df[name])
            for name, value in replacements.items()
        }
    )
