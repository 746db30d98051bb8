"""Erasure audits: unmatched requests, erasures reversed by later loads, and residual PII."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count, expr, lag, last

from feedmill.functions import emails, fields
from feedmill.operators import erasure, keyed, records


def get_known_identities(master: DataFrame, customer_records: DataFrame) -> DataFrame:
    """Return ``id, email`` from both the customer master and the customer feed records."""
    return master.select("id", "email").unionByName(
        customer_records.select("id", "email")
    )


def build_pseudonym_table(identities: DataFrame) -> DataFrame:
    """Map each id to its pseudonymous email. ``shared_by`` counts the ids with that pseudonym."""
    pseudonyms = (
        identities.select("id")
        .distinct()
        .withColumn("pseudonym", emails.pseudonymous_email("id"))
    )
    return pseudonyms.withColumn(
        "shared_by", count("id").over(Window.partitionBy("pseudonym"))
    )


def find_erasure_reversals(versions: DataFrame, rewrites: DataFrame) -> DataFrame:
    """Find the dates on which a load restored a masked customer's data. Window partitions have one row per date."""
    latest_rewrites = rewrites.groupBy("id", "since").agg(
        expr("max(applied_on) AS applied_on")
    )
    version_window = Window.partitionBy("id").orderBy("since")
    unbounded_window = version_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        versions.join(latest_rewrites, ["id", "since"], "left")
        .withColumn("ends_masked", expr("anonymized OR applied_on IS NOT NULL"))
        .withColumns(
            {
                "was_masked": lag("ends_masked").over(version_window),
                "masked_on": lag("applied_on").over(version_window),
                "finally_masked": last("ends_masked").over(unbounded_window),
            }
        )
        .filter("was_masked")
        .selectExpr(
            "id",
            "since AS restored_on",
            "masked_on",
            "records",
            "NOT finally_masked AS still_exposed",
        )
    )


def find_unmatched_requests(
    requests: DataFrame, rewrites: DataFrame, identities: DataFrame
) -> DataFrame:
    """Find erasure requests that matched no customer when due, with the likely ``reason``.

    The reason is 'other_time' if an identifier matches exactly at another point in time, 'case_or_space' if it
    matches only after lowercasing and trimming, and 'unknown' otherwise.
    """

    def explode_variants(df: DataFrame) -> DataFrame:
        variants_expr = "explode(map(true, identifier, false, lower(trim(identifier)))) AS (is_exact, spelling)"
        return df.selectExpr("*", variants_expr)

    join_keys = ["kind", "is_exact", "spelling"]
    unmatched_requests = requests.filter("actionable").join(
        rewrites.select(*records.LINE_KEY_COLUMNS).distinct(),
        list(records.LINE_KEY_COLUMNS),
        "left_anti",
    )
    known_variants = (
        explode_variants(erasure.explode_identifiers(identities, "id", "email"))
        .selectExpr(*join_keys, "true AS known")
        .distinct()
    )
    reason_expr = """
        CASE WHEN bool_or(known AND is_exact) THEN 'other_time'
             WHEN bool_or(known) THEN 'case_or_space'
             ELSE 'unknown' END"""
    return (
        keyed.lookup(
            explode_variants(erasure.explode_identifiers(unmatched_requests)),
            known_variants,
            join_keys,
        )
        .groupBy(*records.LINE_KEY_COLUMNS, "due_date")
        .agg(expr(f"{reason_expr} AS reason"))
    )


def audit_pii_footprint(
    requests: DataFrame,
    master: DataFrame,
    customer_records: DataFrame,
    sales: DataFrame,
) -> DataFrame:
    """Summarize the raw data retained for each erasure subject, matched by id or by any current or past email."""
    requested_emails = requests.selectExpr("email_key AS email").distinct()
    subjects = (
        keyed.lookup(
            get_known_identities(master, customer_records),
            requested_emails,
            ["email"],
            "left_semi",
        )
        .select("id")
        .union(requests.filter("id_key IS NOT NULL").select("id_key"))
        .distinct()
    )
    footprint = (
        customer_records.selectExpr(
            "id", "source_file", "feed_date", "false AS is_sale"
        )
        .union(sales.selectExpr("customer_id", "source_file", "feed_date", "true"))
        .groupBy("id")
        .agg(
            expr("count_if(NOT is_sale) AS customer_records"),
            expr("count_if(is_sale) AS transactions"),
            expr("count(DISTINCT source_file) AS files"),
            expr("max(feed_date) AS last_date"),
        )
    )
    return (
        subjects.join(master.selectExpr("id", "true AS stored"), "id", "left")
        .join(footprint, "id", "left")
        .selectExpr(
            "id",
            "stored IS TRUE AS in_store",
            *[
                f"coalesce({name}, 0) AS {name}"
                for name in ("customer_records", "transactions", "files")
            ],
            "last_date",
        )
    )


def count_residual_fields(master: DataFrame) -> DataFrame:
    """Count masked customers that still have a populated value in ``other_fields``, per field and JSON type."""
    extra_fields = records.parse(
        master.filter("anonymized").selectExpr("other_fields AS line_text")
    )
    return (
        extra_fields.selectExpr("explode(record) AS (field_name, value)")
        .filter(fields.is_filled("value"))
        .groupBy("field_name", fields.json_type("value").alias("json_type"))
        .agg(expr("count(*) AS customers"))
    )
