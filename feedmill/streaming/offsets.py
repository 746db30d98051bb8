"""Exact deduplication of redelivered messages, with compact state and no limit on lateness.

Each partition's seen offsets are stored as range boundaries (edges): an offset has been seen if an odd number of
edges are at or below it. State size therefore grows with the number of offset gaps, not the number of messages.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, shiftright, size

from feedmill.sources.results import ResultTable

_PARTITION_COLUMNS = ["topic", "msg_partition"]
_BLOCK_BITS = 14


class SeenOffsets:
    """The offsets seen before a micro-batch. Writes alternate between two folders, so a replay reads the same state."""

    def __init__(self, spark: SparkSession, folder: str, batch_id: int):
        schema = "topic string, msg_partition bigint, edge bigint"
        self._edges = ResultTable(spark, f"{folder}/{batch_id % 2}", schema).read()
        self._next_folder = f"{folder}/{(batch_id + 1) % 2}"

    def new_among(
        self, deliveries: DataFrame, materialize: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Drop deliveries seen in earlier batches. Each offset is compared only with the edges in its offset block.

        ``materialize`` stores the blocks. Without size statistics, the join would shuffle and sort the whole batch.
        """
        block_keys = [*_PARTITION_COLUMNS, "block"]
        deliveries_with_block = deliveries.withColumn(
            "block", shiftright("msg_offset", _BLOCK_BITS)
        )
        running_edge_count = F.sum(size("edges")).over(
            Window.partitionBy(*_PARTITION_COLUMNS).orderBy("block")
        )
        blocks = (
            self._edges.withColumn("block", shiftright("edge", _BLOCK_BITS))
            .unionByName(
                deliveries_with_block.select(*block_keys), allowMissingColumns=True
            )
            .groupBy(*block_keys)
            .agg(expr("sort_array(collect_list(edge)) AS edges"))
            .withColumn("edges_so_far", running_edge_count)
        )
        edges_above_sql = "IF(msg_offset < try_element_at(edges, -1), size(filter(edges, edge -> edge > msg_offset)), 0)"
        return (
            deliveries_with_block.join(materialize(blocks), block_keys)
            .filter(f"(edges_so_far - {edges_above_sql}) % 2 = 0")
            .select(*deliveries.columns)
        )

    def add(self, new_messages: DataFrame) -> None:
        """Write the next batch's state. Each message adds two edges; equal edges cancel, merging adjacent ranges."""
        new_edges = new_messages.selectExpr(
            *_PARTITION_COLUMNS, "explode(array(msg_offset, msg_offset + 1)) AS edge"
        )
        edges = (
            self._edges.union(new_edges)
            .groupBy(*_PARTITION_COLUMNS, "edge")
            .count()
            .filter("count % 2 = 1")
        )
        edges.drop("count").write.parquet(self._next_folder, mode="overwrite")
