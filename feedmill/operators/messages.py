"""Encode feed records as broker messages, and decode and route consumed messages.

A message is identified by its topic, partition and offset; a redelivery duplicates the whole row. Log order is
``msg_time``, then that identifier. Decoded messages have the columns of parsed lines, so both share validation.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, isnull, when

from feedmill import datasets
from feedmill.functions import fields, paths
from feedmill.operators import keyed, records

OFFSET_COLUMNS = ("topic", "msg_partition", "msg_offset")
LOG_ORDER = ("msg_time", *OFFSET_COLUMNS)

# Candidate fields for the message key, in order of preference.
KEY_FIELDS = ("id", "sku", "transaction_id", "customer-id", "email")

IS_ROUTED = "routing = 'routed'"


def encode(parsed: DataFrame) -> DataFrame:
    """Return each line's ``topic``, ``natural_key`` and ``msg_value``. The value is null for a malformed line."""
    return parsed.withColumns(
        {
            "topic": expr("dataset"),
            "natural_key": coalesce(
                *[fields.key(f"record['{name}']") for name in KEY_FIELDS]
            ),
            "msg_value": records.record_json({"_source_file": expr("source_file")}),
        }
    ).select("topic", *records.LINE_KEY_COLUMNS, "natural_key", "msg_value")


def prepare_for_publish(encoded: DataFrame) -> DataFrame:
    """Drop malformed lines and add ``record_pos``, a zero-based index per file that is the fallback ``msg_key``."""
    block = expr(f"line_no div {records.LINES_PER_BLOCK}")
    numbered = keyed.with_running_windows(
        encoded.filter("msg_value IS NOT NULL"),
        ["topic", "source_file"],
        "line_no",
        block,
        totals={"sent": "1"},
    )
    return numbered.selectExpr(
        "topic",
        "source_file",
        "sent - 1 AS record_pos",
        "coalesce(natural_key, string(sent - 1)) AS msg_key",
        "msg_value",
    )


def deduplicate_deliveries(
    deliveries: DataFrame, watermark_delay: str | None = None
) -> DataFrame:
    """Drop redelivered messages from a batch or streaming DataFrame.

    By default a stream keeps every offset in state, so no message is dropped as late. A ``watermark_delay`` such as
    '7 days' bounds that state, but drops messages whose ``msg_time`` lags the latest by more than the delay.
    """
    if watermark_delay is None:
        # Batch deduplication sorts by these columns, which is fastest with the highest-cardinality one first.
        return deliveries.dropDuplicates(
            list(OFFSET_COLUMNS if deliveries.isStreaming else reversed(OFFSET_COLUMNS))
        )
    return deliveries.withWatermark("msg_time", watermark_delay).dropDuplicates(
        list(LOG_ORDER)
    )


def decode(messages: DataFrame) -> DataFrame:
    """Add ``record`` (null unless the value is a UTF-8 JSON object), ``source_file`` and ``arrival``."""
    lines = messages.selectExpr(
        *OFFSET_COLUMNS,
        "msg_time",
        f"struct({', '.join(LOG_ORDER)}) AS arrival",
        "try_validate_utf8(string(msg_key)) AS msg_key",
        "string(msg_value) AS line_text",
    )
    return records.parse(lines).withColumn(
        "source_file", fields.text("record._source_file")
    )


def route(decoded: DataFrame) -> DataFrame:
    """Add ``routing`` ('routed' or the reason for skipping the message) and the destination folder columns."""
    topics = ", ".join(f"'{name}'" for name in datasets.DATASETS)
    routing = coalesce(
        when(isnull("record"), "undecodable"),
        when(~fields.is_filled("record._source_file"), "no_source_file"),
        expr(f"IF(topic IN ({topics}), 'routed', 'unknown_topic')"),
    )
    return records.with_feed_time(
        decoded.withColumns({"routing": routing, **paths.path_folders("source_file")})
    )


def routed(messages: DataFrame, topic: str) -> DataFrame:
    """Decode the topic's messages and keep the records that specify a source file."""
    return decode(messages.filter(f"topic = '{topic}'")).filter(
        fields.is_filled("record._source_file")
    )
