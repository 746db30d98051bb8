"""A folder of Parquet tables: the archived feed lines, the message log, the stores and the telemetry."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from feedmill import datasets
from feedmill.operators import records
from feedmill.sources.landing import LoadInput

FEED_TABLES = {
    datasets.CUSTOMERS: "customer_feed",
    datasets.PRODUCTS: "product_feed",
    datasets.TRANSACTIONS: "transaction_feed",
    datasets.ERASURES: "erasure_feed",
}


class Tables:
    """Reads ``<folder>/<table>.parquet`` with explicit schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def lines(self, *dataset_names: str) -> DataFrame:
        """Return ``dataset, source_file, line_no, line_text`` for the given feeds (all four by default)."""
        feeds = [
            self._read(FEED_TABLES[name], datasets.LINE_SCHEMA).withColumn(
                "dataset", lit(name)
            )
            for name in dataset_names or datasets.DATASETS
        ]
        return reduce(DataFrame.unionByName, feeds)

    def line_paths(self, *dataset_names: str) -> DataFrame:
        return self.lines(*dataset_names).select("dataset", "source_file")

    def intake(self, *dataset_names: str) -> LoadInput:
        """Wrap the feed lines in a ``LoadInput``, to load from tables instead of landing files."""
        return LoadInput(self.lines(*dataset_names))

    def parsed_lines(self, *dataset_names: str) -> DataFrame:
        """Parse the lines that have a feed date. Malformed lines get a null ``record``."""
        return records.parse(records.filter_dated_lines(self.lines(*dataset_names)))

    def records(self, *dataset_names: str) -> DataFrame:
        """Return ``parsed_lines`` without the malformed lines."""
        return self.parsed_lines(*dataset_names).filter("record IS NOT NULL")

    def deliveries(self) -> DataFrame:
        return self._read("topic_log", datasets.MESSAGE_SCHEMA)

    def stored_customers(self) -> DataFrame:
        return self._read("stored_customers", datasets.MASTER_SCHEMA)

    def stored_products(self) -> DataFrame:
        return self._read("stored_products", datasets.PRODUCT_STORE_SCHEMA)

    def run_events(self) -> DataFrame:
        return self._read("run_events", datasets.RUN_EVENT_SCHEMA)

    def metric_scrapes(self) -> DataFrame:
        return self._read("metric_scrapes", datasets.METRIC_SCRAPE_SCHEMA)

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{table}.parquet")
