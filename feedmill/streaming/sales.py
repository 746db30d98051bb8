"""Stateful streaming jobs that deduplicate sales and detect sales made after an erasure request."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, expr, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from feedmill.datasets import ERASURES, TRANSACTIONS
from feedmill.functions import fields, times
from feedmill.operators import keyed, messages, transactions
from feedmill.session import run_concurrently
from feedmill.sources.results import ResultTable
from feedmill.sources.scratch import cached
from feedmill.streaming.job import OrderedStreamJob, StreamJob

_SALE_COLUMNS = (
    "msg_partition",
    "msg_offset",
    "msg_time",
    "transaction_id",
    "customer_id",
)
_SALE_SCHEMA = "msg_partition bigint, msg_offset bigint, msg_time timestamp, transaction_id string, customer_id string"
_ERASURE_WINDOW_MICROS = times.DAY * 1_000_000


class SalesDeduplicator(OrderedStreamJob):
    """Writes the first sale for each transaction id and drops duplicates, however late they arrive.

    ``dropDuplicates`` would keep an arbitrary row within a batch. A running minimum keeps the first in log order
    and pre-aggregates retries of a hot key before the shuffle. The state holds one small row per id.
    """

    def catch_up(self, source: DataFrame) -> DataFrame:
        return super().catch_up(source.filter(col("topic") == TRANSACTIONS))

    def start(self, source: DataFrame) -> StreamingQuery:
        sales = transactions.normalize(messages.routed(source, TRANSACTIONS)).filter(
            "transaction_id IS NOT NULL"
        )
        # In a stream, current_timestamp() returns the micro-batch timestamp, which is stable across replays.
        # An id is new in this batch if all of its messages share that timestamp.
        new_sales = (
            sales.withColumn("batch_time", current_timestamp())
            .groupBy("transaction_id")
            .agg(
                F.min(
                    struct(
                        "msg_time",
                        "msg_partition",
                        "msg_offset",
                        *transactions.CONTENT_FIELDS,
                    )
                ).alias("first_sale"),
                expr("min(batch_time) = max(batch_time) AS is_new"),
            )
            .filter("is_new")
            .select("transaction_id", "first_sale.*")
        )
        return self._for_each_batch(
            new_sales, lambda batch_df, batch_key: self._sales.write(batch_df), "update"
        )

    def result(self) -> DataFrame:
        return self._sales.read().drop("batch")

    @property
    def _sales(self) -> ResultTable:
        return self._batch_table(
            "sales",
            "transaction_id string, customer_id string, sku string, quantity decimal(18,6), total_cost decimal(18,6), "
            "msg_partition bigint, msg_offset bigint, msg_time timestamp",
        )


class SalesAfterErasure(StreamJob):
    """Flags sales made 0 to 24 hours after an erasure request for the same customer id.

    A stream-stream join would send a hot customer key to one task and pair every sale with every request. Instead,
    each batch counts matches between its new sales and all requests, and between earlier sales and its new requests.
    It reads only the history within a day of its own messages, and the topics can arrive in either order.
    """

    def start(self, source: DataFrame) -> StreamingQuery:
        return self._for_each_message_batch(
            source.filter(col("topic").isin(TRANSACTIONS, ERASURES)), self._handle
        )

    def result(self) -> DataFrame:
        """Return each flagged sale with the number of matching ``requests`` and the latest request time."""
        return (
            self._covers.read()
            .groupBy(*_SALE_COLUMNS)
            .agg(
                expr("sum(requests) AS requests"),
                expr("max(requested_at) AS requested_at"),
            )
        )

    @property
    def _history(self) -> ResultTable:
        return self._batch_table(
            "history", f"topic string, {_SALE_SCHEMA}, micros bigint, day date", "day"
        )

    @property
    def _covers(self) -> ResultTable:
        return self._batch_table(
            "covers", f"{_SALE_SCHEMA}, requests bigint, requested_at timestamp"
        )

    def _handle(self, decoded_df: DataFrame, batch_key: str) -> None:
        requester_id = fields.key("record['customer-id']")
        customer_id = when(col("topic") == ERASURES, requester_id).otherwise(
            col("customer_id")
        )
        events = (
            transactions.normalize(
                decoded_df.filter(fields.is_filled("record._source_file"))
            )
            .withColumns(
                {"customer_id": customer_id, "day": times.utc_date("msg_time")}
            )
            .filter("customer_id IS NOT NULL")
        )
        with cached(
            events.selectExpr(
                "batch",
                "topic",
                *_SALE_COLUMNS,
                "day",
                "unix_micros(msg_time) AS micros",
            )
        ) as batch_df:
            self._write(batch_df, batch_key)

    def _write(self, batch_df: DataFrame, batch_key: str) -> None:
        min_micros, max_micros = batch_df.agg(F.min("micros"), F.max("micros")).first()
        if min_micros is None:
            return
        is_sale = f"topic = '{TRANSACTIONS}'"
        is_request = f"topic = '{ERASURES}'"
        date_range = map(
            times.utc_date_at,
            (min_micros - _ERASURE_WINDOW_MICROS, max_micros + _ERASURE_WINDOW_MICROS),
        )
        history = self._history.read_between(*date_range).filter(
            f"batch != '{batch_key}'"
        )
        earlier_requests = history.filter(
            f"{is_request} AND micros BETWEEN {min_micros - _ERASURE_WINDOW_MICROS} AND {max_micros}"
        )
        earlier_sales = history.filter(
            f"{is_sale} AND micros BETWEEN {min_micros} AND {max_micros + _ERASURE_WINDOW_MICROS}"
        )
        flagged_sales = find_sales_in_erasure_window(
            batch_df.filter(is_sale),
            batch_df.filter(is_request).unionByName(earlier_requests),
        )
        if not earlier_sales.isEmpty():
            flagged_sales = flagged_sales.unionByName(
                find_sales_in_erasure_window(earlier_sales, batch_df.filter(is_request))
            )
        flagged_sales = flagged_sales.withColumn("batch", lit(batch_key))
        run_concurrently(
            self.spark,
            partial(self._covers.write, flagged_sales),
            partial(self._history.write, batch_df),
        )


def find_sales_in_erasure_window(sales: DataFrame, requests: DataFrame) -> DataFrame:
    """Return sales within 24 hours after their customer's erasure request, with ``requests`` and ``requested_at``.

    Each request emits +1 at its timestamp and -1 just over a day later, so a running sum counts the open windows.
    """
    sales = keyed.lookup(
        sales, requests.select("customer_id").distinct(), ["customer_id"], "left_semi"
    )
    timeline = (
        requests.selectExpr(
            "customer_id", "micros", "1 AS change", "msg_time AS opened_at"
        )
        .union(
            requests.selectExpr(
                "customer_id", f"micros + {_ERASURE_WINDOW_MICROS + 1}", "-1", "NULL"
            )
        )
        .union(sales.selectExpr("customer_id", "micros", "0", "NULL"))
        .groupBy("customer_id", "micros")
        .agg(expr("sum(change) AS change"), expr("max(opened_at) AS opened_at"))
    )
    minute_bucket = times.floor_time("timestamp_micros(micros)", times.MINUTE)
    running_counts = keyed.with_running_windows(
        timeline,
        ["customer_id"],
        "micros",
        minute_bucket,
        previous={"earlier": "opened_at"},
        totals={"requests": "change"},
    )
    open_requests = running_counts.selectExpr(
        "customer_id",
        "micros",
        "requests",
        "coalesce(opened_at, earlier) AS requested_at",
    )
    return keyed.lookup(
        sales, open_requests.filter("requests > 0"), ["customer_id", "micros"], "inner"
    )
