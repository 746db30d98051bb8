"""Queries on erasure (right to be forgotten) requests."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from feedmill.analytics import identity, privacy
from feedmill.datasets import CUSTOMERS, ERASURES
from feedmill.operators import counts, customers, erasure, records, screens
from feedmill.plans import loads
from feedmill.queries.shop import ShopViews, create_lake
from feedmill.sources.scratch import leaving_only_its_result


def validate_erasure_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return every request line with its validation errors, outcome and due date."""
    requests = ShopViews(spark, tables_dir).requests()
    return requests.select(
        *records.LINE_KEY_COLUMNS,
        "customer_id",
        "email",
        "actionable",
        "errors",
        "outcome",
        "due_date",
    )


def actionable_erasure_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the requests that have an identifier, keeping only the identifiers usable for matching."""
    requests = ShopViews(spark, tables_dir).requests().filter("actionable")
    return requests.selectExpr(
        *records.LINE_KEY_COLUMNS, "id_key AS customer_id", "email_key AS email"
    )


def classify_erasure_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count requests by date and outcome, including how many have no identifier or a malformed email."""
    return (
        ShopViews(spark, tables_dir)
        .requests()
        .groupBy("feed_date", "outcome")
        .agg(
            expr("count(*) AS requests"),
            expr("count_if(NOT actionable) AS naming_nobody"),
            expr(
                f"count_if(array_contains(errors, '{customers.INVALID_EMAIL_ERROR}')) AS bad_addresses"
            ),
        )
    )


def due_erasure_requests(
    spark: SparkSession, tables_dir: str, on: date | None = None
) -> DataFrame:
    """Return the ids and emails due for erasure in each daily run, or only on the date given by ``on``."""
    requests = ShopViews(spark, tables_dir).requests()
    due_identifiers = erasure.explode_identifiers(
        requests.filter(col("due_date") == on) if on else requests
    )
    return due_identifiers.groupBy("due_date", *erasure.IDENTIFIER_COLUMNS).agg(
        expr("count(*) AS requests")
    )


def match_erasure_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preview the stored customers that each request matches by id or email."""
    shop = ShopViews(spark, tables_dir)
    return erasure.matches(shop.stored_customers(), shop.requests())


def anonymize_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dry-run a backfill: return the customer master after all loads and due erasures, without writing anything."""
    return (
        ShopViews(spark, tables_dir)
        .final_master()
        .select("id", *customers.PERSONAL_FIELDS, "anonymized", "loaded_date")
    )


@leaving_only_its_result
def erasure_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each hour's requests and the rewrites they cause in the stored master when applied sequentially."""
    shop = ShopViews(spark, tables_dir, reused=[ERASURES])
    requests = shop.requests()
    rewrites = erasure.find_rewrites(
        erasure.build_daily_versions(shop.stored_customers()), requests
    )
    return counts.count_requests(requests, rewrites).select(
        *records.HOUR_COLUMNS, "processed", "successful", "failed", "records_anonymized"
    )


def pseudonymize_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each customer's pseudonymized email and report any collisions."""
    shop = ShopViews(spark, tables_dir)
    return privacy.build_pseudonym_table(
        privacy.get_known_identities(
            shop.stored_customers(), shop.identified_customers()
        )
    )


@leaving_only_its_result
def erasure_audit_log(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return an audit log of which request masked which customer on which date, without names or emails."""
    shop = ShopViews(spark, tables_dir, reused=[CUSTOMERS, ERASURES])
    lake = create_lake(spark, out_dir)
    loads.log_rewrites(
        lake, erasure.find_rewrites(shop.customer_versions(), shop.requests())
    )
    return lake.erasure_log.read()


@leaving_only_its_result
def erasure_reversal_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find erased customers whose PII was restored by a later load."""
    shop = ShopViews(spark, tables_dir, reused=[CUSTOMERS, ERASURES])
    versions = shop.customer_versions()
    return privacy.find_erasure_reversals(
        versions, erasure.find_rewrites(versions, shop.requests())
    )


@leaving_only_its_result
def erasure_footprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the data that remains in the stores and raw feeds for everyone who requested erasure."""
    shop = ShopViews(spark, tables_dir, reused=[CUSTOMERS, ERASURES])
    return privacy.audit_pii_footprint(
        shop.requests(),
        shop.stored_customers(),
        shop.identified_customers(),
        shop.sales(),
    )


def erasure_residual_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the fields left in the master after masking, such as postal addresses and notes, without their values."""
    return privacy.count_residual_fields(
        ShopViews(spark, tables_dir).final_master("other_fields")
    )


@leaving_only_its_result
def missed_erasure_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the requests that matched no customer on their due date, with the likely cause."""
    shop = ShopViews(spark, tables_dir, reused=[CUSTOMERS, ERASURES])
    requests = shop.requests()
    identities = privacy.get_known_identities(
        shop.stored_customers(), shop.identified_customers()
    )
    return privacy.find_unmatched_requests(
        requests, erasure.find_rewrites(shop.customer_versions(), requests), identities
    )


@leaving_only_its_result
def erasure_linked_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the accounts transitively linked to erasure requesters by shared emails, for review."""
    shop = ShopViews(spark, tables_dir)
    id_email_pairs = identity.get_id_email_pairs(
        shop.stored_customers(), shop.identified_customers()
    )
    return identity.find_linked_accounts(id_email_pairs, shop.requests())


def erasure_suppression_screen(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Persist a compact, opaque suppression filter of erased ids, then read it back and return the matching buyers."""
    shop = ShopViews(spark, tables_dir)
    filter_table = create_lake(spark, out_dir).suppression_screen
    filter_table.replace(
        screens.build(shop.requests().select("id_key").dropna().distinct(), "id_key")
    )
    buyers = shop.sales().groupBy("customer_id").agg(expr("count(*) AS transactions"))
    return screens.filter_by_screen(buyers, "customer_id", filter_table.read())
