"""Propagation of erasures beyond the master, to the customer records written by batch loads and streams."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import equal_null, expr, lit

from feedmill.datasets import CUSTOMERS
from feedmill.functions import emails, fields
from feedmill.operators import erasure, keyed, records
from feedmill.session import run_concurrently
from feedmill.sources.lake import Lake
from feedmill.sources.scratch import Scratch
from feedmill.sources.zones import HOUR_KEYS, Zone


def scrub_customer_zones(lake: Lake, requests: DataFrame) -> None:
    """Mask records of any date that match the validated requests, along with all other records with the same ids.

    The first pass materializes only the keys. Only partitions with records left to mask are reread and rewritten,
    so a rerun writes nothing.
    """
    zones = [
        zone
        for streamed in (False, True)
        for zone in lake.zones(CUSTOMERS, streamed)
        if zone.exists()
    ]
    if not zones:
        return
    with Scratch(lake.spark) as scratch:
        request_keys, *zone_keys = run_concurrently(
            lake.spark,
            partial(
                scratch.keep,
                erasure.explode_identifiers(requests)
                .select(*erasure.IDENTIFIER_COLUMNS)
                .distinct(),
            ),
            *[
                partial(
                    scratch.keep,
                    _extract_identifiers(zone.read()).drop("line_text", "arrival"),
                )
                for zone in zones
            ],
        )
        all_keys = reduce(
            DataFrame.union, [keys.select("id_key", "email_key") for keys in zone_keys]
        )
        matched = keyed.lookup(
            erasure.explode_identifiers(all_keys),
            request_keys,
            erasure.IDENTIFIER_COLUMNS,
            "left_semi",
        )
        matched_ids = scratch.keep(
            matched.filter("id_key IS NOT NULL")
            .selectExpr("id_key", "true AS id_hit")
            .distinct()
        )
        requested_emails = request_keys.filter("kind = 'email'").selectExpr(
            "identifier AS email_key", "true AS address_hit"
        )

        def flag_for_masking(df: DataFrame) -> DataFrame:
            joined = keyed.lookup(
                keyed.lookup(df, matched_ids, ["id_key"]),
                requested_emails,
                ["email_key"],
            )
            return joined.withColumn(
                "due", expr("(id_hit OR address_hit) IS TRUE AND NOT anonymized")
            )

        def scrub_zone(zone: Zone, keys: DataFrame) -> None:
            partitions = (
                flag_for_masking(keys)
                .filter("due")
                .select(*zone.folder_keys)
                .distinct()
                .collect()
            )
            write = zone.rewrite
            # Compacted records have no batch partition, so their whole hour partition must be rewritten.
            if any(partition.asDict().get("batch") == "" for partition in partitions):
                partitions, write = {
                    partition[: len(HOUR_KEYS)] for partition in partitions
                }, zone.rewrite_hours
            if partitions:
                flagged = scratch.keep(
                    flag_for_masking(_extract_identifiers(zone.read(partitions)))
                )
                write(
                    flagged.filter("NOT due").unionByName(
                        _mask_lines(flagged.filter("due"))
                    )
                )

        run_concurrently(
            lake.spark,
            *[partial(scrub_zone, zone, keys) for zone, keys in zip(zones, zone_keys)],
        )


def with_anonymized_flag(df: DataFrame) -> DataFrame:
    """Add ``anonymized``: true for customer records that are tagged ``_anonymized`` and whose values are masked."""
    is_masked = fields.text("record._anonymized").eqNullSafe("true")
    for name, value in emails.masked_values(fields.key("record.id")).items():
        is_masked &= equal_null(fields.text(f"record.{name}"), value)
    return df.withColumn("anonymized", is_masked)


def _extract_identifiers(df: DataFrame) -> DataFrame:
    keys = {"id_key": fields.key("record.id"), "email_key": fields.key("record.email")}
    return (
        with_anonymized_flag(df)
        .withColumns(keys)
        .drop("record", "is_json", "zone", "errors", *records.HOUR_COLUMNS)
    )


def _mask_lines(lines: DataFrame) -> DataFrame:
    masked_json = records.record_json(
        {**emails.masked_values("id_key"), "_anonymized": lit(True)}
    )
    return (
        records.parse(lines).withColumn("line_text", masked_json).select(*lines.columns)
    )
