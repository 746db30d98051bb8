"""Derived views shared by the queries."""

from collections.abc import Collection
from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from feedmill.analytics import deliveries
from feedmill.datasets import CUSTOMERS, ERASURES, PRODUCTS, TRANSACTIONS
from feedmill.operators import (
    counts,
    customers,
    erasure,
    messages,
    products,
    records,
    transactions,
)
from feedmill.operators.checks import CHECKS
from feedmill.session import run_concurrently
from feedmill.sources.lake import Lake, Roots
from feedmill.sources.scratch import eager_checkpoint, new_scratch_path
from feedmill.sources.tables import Tables


class ShopViews(Tables):
    """Lazy views over the tables' dated lines. Spark prunes whatever a query does not use.

    Spark re-parses a feed each time a query references it. Feeds listed in ``reused`` are instead
    validated once and checkpointed, with their large columns dropped.
    """

    def __init__(
        self, spark: SparkSession, tables_dir: str, reused: Collection[str] = ()
    ):
        super().__init__(spark, tables_dir)
        self._kept = dict(
            zip(
                reused,
                run_concurrently(
                    spark, *[partial(self._keep, dataset) for dataset in reused]
                ),
            )
        )

    def files(self, *dataset_names: str) -> DataFrame:
        return deliveries.get_dated_files(self.line_paths(*dataset_names))

    def messages(self) -> DataFrame:
        return messages.deduplicate_deliveries(self.deliveries())

    def checked_customers(self) -> DataFrame:
        return self._checked(CUSTOMERS)

    def identified_customers(self) -> DataFrame:
        return self.checked_customers().filter("has_id")

    def checked_products(self) -> DataFrame:
        return self._checked(PRODUCTS)

    def catalog(self, *extra_columns: str) -> DataFrame:
        return products.build_daily_catalog(
            self.checked_products(), [*products.PRICING_FIELDS, *extra_columns]
        )

    def sales(self) -> DataFrame:
        return transactions.normalize(self.records(TRANSACTIONS))

    def checked_sales(self) -> DataFrame:
        return transactions.validate(self.parsed_lines(TRANSACTIONS), self.catalog())

    def valid_sales(self) -> DataFrame:
        return self.checked_sales().filter(records.IS_VALID)

    def known_customers(self) -> DataFrame:
        return customers.get_first_seen(
            self.stored_customers(), self.identified_customers()
        )

    def requests(self) -> DataFrame:
        return self._checked(ERASURES)

    def checked_lines(self) -> DataFrame:
        """Union the customer, product and sale lines, each with its ``record_id`` and ``errors``."""
        feeds = {
            "id": self.checked_customers(),
            "sku": self.checked_products(),
            "transaction_id": self.checked_sales(),
        }
        columns = [*counts.KEY, *records.LINE_KEY_COLUMNS, "errors"]
        return reduce(
            DataFrame.union,
            [
                df.selectExpr(*columns, f"{id_column} AS record_id")
                for id_column, df in feeds.items()
            ],
        )

    def customer_versions(self) -> DataFrame:
        return erasure.build_daily_versions(
            self.stored_customers(), self.identified_customers()
        )

    def merged_master(self, *detail_fields: str) -> DataFrame:
        """Return the customer master with all records upserted and no erasures applied."""
        return customers.upsert(
            self.stored_customers(), self.checked_customers(), details=detail_fields
        )

    def final_master(self, *detail_fields: str) -> DataFrame:
        """Return the customer master with all records upserted and all due erasures applied."""
        return erasure.apply_requests(
            self.merged_master(*detail_fields), self.requests(), datetime.now(UTC)
        )

    def _checked(self, dataset: str) -> DataFrame:
        return (
            self._kept[dataset]
            if dataset in self._kept
            else CHECKS[dataset](self.parsed_lines(dataset))
        )

    def _keep(self, dataset: str) -> DataFrame:
        return eager_checkpoint(
            CHECKS[dataset](self.parsed_lines(dataset)).drop(
                "record", "line_text", "other_fields"
            )
        )


def create_lake(spark: SparkSession, out_dir: str | None) -> Lake:
    return Lake(spark, Roots.under(out_dir or new_scratch_path(spark)))
