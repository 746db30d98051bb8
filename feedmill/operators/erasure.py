"""Validate erasure (right to be forgotten) requests, match them to customers and apply them in order.

A request identifies a customer by an exact match on ``customer-id``, ``email`` or both. Emails are many-to-many
between customers and requests, so requests are aggregated per key before they are joined to customers.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    expr,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    sha2,
    struct,
    when,
)

from feedmill.datasets import LOG_POSITION_TYPE
from feedmill.functions import emails, fields, times
from feedmill.operators import bitmaps, customers, entries, keyed, records
from feedmill.sources.scratch import eager_checkpoint

NO_IDENTIFIER_MESSAGE = (
    "Erasure request must include at least one of customer-id or email"
)

# The only combination of customer-id and email that parses successfully but is reported as failed.
FAILING_REQUEST = ("", "invalid-email")

IS_SUCCESSFUL = "outcome = 'successful'"
IDENTIFIER_COLUMNS = ("kind", "identifier")

_MATCHED_BY_EXPR = "IF(min(kind) = max(kind), min(kind), 'both') AS matched_by"

# When a master entry becomes visible to each channel's requests. Pre-existing entries are always visible.
_VALID_FROM_EXPRS = {
    entries.FILE_CHANNEL: "coalesce(loaded_date, DATE '0001-01-01')",
    entries.STREAM_CHANNEL: f"coalesce(stream_position, cast(struct(NULL, NULL, NULL, NULL) AS {LOG_POSITION_TYPE}))",
}


def with_errors(parsed: DataFrame) -> DataFrame:
    """Add each request's identifiers and ``errors``. An identifier is required, and any email must be well formed.

    ``id_key`` and ``email_key`` are the join keys, and are null where the source field is empty.
    """
    id_field = "record['customer-id']"
    email_field = "record.email"
    join_keys = {
        "id_key": when(fields.is_filled(id_field, "customer_id"), expr("customer_id")),
        "email_key": when(fields.is_filled(email_field, "email"), expr("email")),
    }
    rules = [(expr("NOT actionable"), NO_IDENTIFIER_MESSAGE), customers.email_rule()]
    return (
        parsed.withColumns(
            {"customer_id": fields.text(id_field), "email": fields.text(email_field)}
        )
        .withColumns(join_keys)
        .withColumn("actionable", expr("id_key IS NOT NULL OR email_key IS NOT NULL"))
        .withColumn("errors", records.if_record(records.evaluate_rules(rules)))
    )


def check(parsed: DataFrame) -> DataFrame:
    """Validate requests using ``with_errors``, then add ``outcome`` and ``due_date`` (the day after the feed date)."""
    failing_id, failing_email = FAILING_REQUEST
    is_failed = f"record IS NULL OR (customer_id <=> '{failing_id}' AND email <=> '{failing_email}')"
    return with_errors(parsed).withColumns(
        {
            "outcome": expr(f"IF({is_failed}, 'failed', 'successful')"),
            "due_date": date_add("feed_date", 1),
        }
    )


def explode_identifiers(
    df: DataFrame, id_col: str = "id_key", email_col: str = "email_key"
) -> DataFrame:
    """Return one row per non-null ``identifier`` with its ``kind``, so a single equi-join can match on id or email."""
    identifiers = (
        f"explode(map('id', {id_col}, 'email', {email_col})) AS (kind, identifier)"
    )
    return df.selectExpr("*", identifiers).filter("identifier IS NOT NULL")


def matches(master: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the customers that each request matches in the current master, with the match type as ``matched_by``."""
    request_keys = requests.select(*records.LINE_KEY_COLUMNS, "id_key", "email_key")
    customer_keys = master.selectExpr("id", "email AS address")
    by_email = keyed.tiled_join(
        request_keys.withColumnRenamed("email_key", "address"),
        customer_keys,
        ["address"],
    )
    by_id = keyed.lookup(
        request_keys.withColumnRenamed("id_key", "id"), customer_keys, ["id"], "inner"
    )
    return by_email.selectExpr(
        *records.LINE_KEY_COLUMNS,
        "id",
        "IF(id = id_key, 'both', 'email') AS matched_by",
    ).union(
        by_id.filter("(address = email_key) IS NOT TRUE").selectExpr(
            *records.LINE_KEY_COLUMNS, "id", "'id'"
        )
    )


def apply_requests(
    merged: DataFrame, requests: DataFrame, masked_at: datetime
) -> DataFrame:
    """Mask entries from ``customers.upsert`` that match a request due on or after their ``loaded_date``.

    This gives the final state for any interleaving of loads and requests without calling ``find_rewrites``. A load
    overwrites an id's previous state, so only the latest load and the latest request for each identifier matter.
    """
    for column, key in (("id", "id_key"), ("email", "email_key")):
        latest_requests = (
            requests.filter(f"{key} IS NOT NULL")
            .groupBy(expr(f"{key} AS {column}"))
            .agg(expr(f"max(due_date) AS _by_{column}"))
        )
        merged = keyed.lookup(merged, latest_requests, [column])
    should_mask = expr(
        f"greatest(_by_id, _by_email) >= {_VALID_FROM_EXPRS[entries.FILE_CHANNEL]}"
    )
    return customers.mask_pii(merged, should_mask, masked_at).drop(
        "_by_id", "_by_email"
    )


def apply_rewrites(
    merged: DataFrame, rewrites: DataFrame, channel: str, masked_at: datetime
) -> DataFrame:
    """Mask entries from ``customers.upsert`` whose current version appears in the channel's ``rewrites``."""
    first_arrival = "min(arrival)" if channel == entries.FILE_CHANNEL else "NULL"
    matched_versions = rewrites.groupBy("id", "since").agg(
        expr("max(applied_on) AS last_hit"), expr(f"{first_arrival} AS first_hit")
    )
    joined = merged.withColumn("since", expr(_VALID_FROM_EXPRS[channel])).join(
        matched_versions, ["id", "since"], "left"
    )
    return customers.mask_pii(joined, isnotnull("last_hit"), masked_at).withColumns(
        {
            "masked_by": least("masked_by", "first_hit"),
            "masked_on": greatest("masked_on", "last_hit"),
        }
    )


def build_daily_versions(
    master: DataFrame, incoming: DataFrame | None = None
) -> DataFrame:
    """Build the daily customer versions that requests apply to, each valid from ``since`` to ``until`` (exclusive).

    The master supplies an id's first version and each date with ``incoming`` records adds another, so each window
    partition has about one row per date. Records that would not change the master, as in a rerun, add no version.
    """
    master = customers.conform_to_master_schema(master)
    valid_from = f"{_VALID_FROM_EXPRS[entries.FILE_CHANNEL]} AS since"
    versions = master.selectExpr(
        "id",
        "email",
        "anonymized IS TRUE AS anonymized",
        valid_from,
        "0L AS records",
        "masked_by AS masked_before",
    )
    if incoming is not None:
        with_id = incoming.filter("has_id").withColumn("loaded_date", expr("feed_date"))
        daily_latest = entries.get_latest_with_position(
            with_id,
            ["id", "loaded_date"],
            ["email"],
            entries.FILE_CHANNEL,
            records="count(*)",
        )
        joined = entries.join_old_and_new(
            master, daily_latest, "id", entries.FILE_CHANNEL, "right"
        )
        updates = joined.filter(f"wins AND NOT {customers.KEEP_MASKED_CONDITION}")
        versions = versions.union(
            updates.selectExpr(
                "id", "new.email", "false", "new.loaded_date", "records", "NULL"
            )
        )
    return versions.withColumn(
        "until",
        lead("since").over(Window.partitionBy("id").orderBy("since", "records")),
    )


def find_rewrites(versions: DataFrame, requests: DataFrame) -> DataFrame:
    """Find the customers that each request rewrites, as if requests were applied sequentially on their due dates.

    No iteration is needed because a version changes only once: the first request matching its id or email replaces
    the email with a pseudonym. A version is therefore rewritten by that first request, by every request for its id,
    and by later requests for its pseudonym. If the version is already masked on a rerun, its pseudonym still only
    matches requests after the one that masked it.

    Returns the request's line key and ``arrival``, ``id``, the version's ``since``, ``applied_on``, ``matched_by`` and
    ``was_anonymized``.
    """
    request_keys = explode_identifiers(requests).selectExpr(
        *IDENTIFIER_COLUMNS, "struct(arrival, due_date) AS request"
    )
    in_validity_range = (
        "request.due_date >= since AND (until IS NULL OR request.due_date < until)"
    )
    version_cols = ["id", "since", "until", "anonymized"]
    prior_request = (
        "struct(masked_before AS arrival, masked_before.feed_date + 1 AS due_date)"
    )

    first_daily_requests = request_keys.groupBy(
        *IDENTIFIER_COLUMNS, "request.due_date"
    ).agg(expr("min(request) AS request"))
    masked = eager_checkpoint(
        keyed.lookup(
            explode_identifiers(versions, "id", "email"),
            first_daily_requests,
            IDENTIFIER_COLUMNS,
            "inner",
        )
        .filter(in_validity_range)
        .groupBy(*version_cols, "masked_before")
        .agg(
            expr("min(request) AS first"),
            expr("min(request) FILTER (WHERE kind = 'email') AS by_address"),
        )
        .selectExpr(
            *version_cols,
            f"IF(masked_before IS NULL, first, {prior_request}) AS masked_by",
            "masked_before IS NULL AND by_address = first AS by_address",
        )
    )

    by_original_email = masked.filter("by_address").selectExpr(
        *version_cols, "masked_by", "masked_by AS request", "'email' AS kind"
    )
    stable_keys = explode_identifiers(
        masked.withColumn("email", emails.pseudonymous_email("id")), "id", "email"
    )
    by_id_or_pseudonym = (
        keyed.lookup(request_keys, stable_keys, IDENTIFIER_COLUMNS, "inner")
        .filter(f"{in_validity_range} AND (kind = 'id' OR request > masked_by)")
        .select(*by_original_email.columns)
    )
    return (
        by_original_email.unionByName(by_id_or_pseudonym)
        .groupBy(
            "request",
            "id",
            "since",
            expr("anonymized OR request > masked_by AS was_anonymized"),
        )
        .agg(expr(_MATCHED_BY_EXPR))
        .selectExpr(
            *[f"request.arrival.{name}" for name in records.LINE_KEY_COLUMNS],
            "request.arrival",
            "id",
            "since",
            "request.due_date AS applied_on",
            "matched_by",
            "was_anonymized",
        )
    )


def with_digests(requests: DataFrame) -> DataFrame:
    """Add ``id_digest`` and ``email_digest`` so requests can be stored and matched without plaintext identifiers."""
    return requests.withColumns(
        {"id_digest": _digest("id_key"), "email_digest": _digest("email_key")}
    )


def find_rewrites_in_log_order(
    master: DataFrame,
    incoming: DataFrame,
    requests: DataFrame,
    materialize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Like ``find_rewrites``, but ``requests`` and ``incoming`` records take effect immediately, in log order.

    An id can have any number of versions here. To avoid joining every version to every request, as-of joins match
    each version to the next request for its email, and each request to the version valid at its arrival. ``requests``
    must have the columns from ``with_digests``. ``materialize`` persists intermediate results that are reused.

    Returns the request's ``arrival``, ``id``, the version's ``since`` and ``is_new_version``,
    ``matched_by`` and ``was_anonymized``.
    """
    minute_block = struct(times.floor_time("arrival.msg_time", times.MINUTE))
    request_keys = explode_identifiers(requests, "id_digest", "email_digest").select(
        *IDENTIFIER_COLUMNS, "arrival"
    )
    versions = materialize(_get_candidate_versions(master, incoming, request_keys))

    email_requests = request_keys.filter("kind = 'email'").selectExpr(
        "identifier AS address", "arrival", "arrival AS request"
    )
    next_email_requests = keyed.join_as_of(
        versions, email_requests, ["address"], "arrival", minute_block, "following"
    )
    ids = versions.select("id").distinct()
    stable_keys = ids.select(
        "id",
        _digest("id").alias("own"),
        _digest(emails.pseudonymous_email("id")).alias("stand_in"),
    )
    candidates = materialize(
        keyed.lookup(
            request_keys,
            explode_identifiers(stable_keys, "own", "stand_in"),
            IDENTIFIER_COLUMNS,
            "inner",
        )
        .selectExpr(
            "id",
            "arrival",
            "kind = 'id' AS by_id",
            "kind = 'email' AS by_pseudonym",
            "NULL AS address_of",
        )
        .union(
            next_email_requests.filter("request IS NOT NULL").selectExpr(
                "id", "request", "false", "false", "arrival"
            )
        )
        .groupBy("id", "arrival")
        .agg(
            *[
                F.max(name).alias(name)
                for name in ("by_id", "by_pseudonym", "address_of")
            ]
        )
    )

    version_history = versions.withColumn("since", col("arrival")).drop("address")
    matched = keyed.join_as_of(
        candidates, version_history, ["id"], "arrival", minute_block
    )
    matched = materialize(
        matched.filter("since IS NOT NULL").withColumn(
            "by_address", expr("address_of <=> since")
        )
    )
    masked = (
        matched.filter("by_id OR by_address")
        .groupBy("id", "since")
        .agg(expr("min(arrival) AS masked_by"))
    )
    return (
        keyed.lookup(matched, masked, ["id", "since"], "inner")
        .withColumn(
            "by_email",
            expr(
                "by_address AND arrival = masked_by OR by_pseudonym AND arrival > masked_by"
            ),
        )
        .filter("by_id OR by_email")
        .selectExpr(
            "arrival",
            "id",
            "since",
            "is_new_version",
            "IF(by_id AND by_email, 'both', IF(by_id, 'id', 'email')) AS matched_by",
            "anonymized OR arrival > masked_by AS was_anonymized",
        )
    )


def _get_candidate_versions(
    master: DataFrame, incoming: DataFrame, request_keys: DataFrame
) -> DataFrame:
    """Return master entries that match a request and all incoming records, with the email digest as ``address``."""
    email_digest = _digest("email").alias("address")
    valid_from = expr(f"{_VALID_FROM_EXPRS[entries.STREAM_CHANNEL]} AS arrival")
    existing = master.select(
        "id", email_digest, expr("anonymized IS TRUE AS anonymized"), valid_from
    )
    customer_keys = explode_identifiers(
        existing.withColumn("own", _digest("id")), "own", "address"
    )
    customer_keys = bitmaps.bloom_prefilter(
        customer_keys, request_keys, IDENTIFIER_COLUMNS
    )
    matched = keyed.lookup(
        customer_keys,
        request_keys.select(*IDENTIFIER_COLUMNS).distinct(),
        IDENTIFIER_COLUMNS,
        "left_semi",
    )
    return (
        matched.select(*existing.columns, lit(False).alias("is_new_version"))
        .distinct()
        .union(incoming.select("id", email_digest, lit(False), "arrival", lit(True)))
    )


def _digest(value: Column | str) -> Column:
    return sha2(value, 256)
