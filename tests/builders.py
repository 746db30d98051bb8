"""Builders for small test inputs. All people, addresses and sales in the tests are synthetic."""

import gzip
import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedmill import datasets
from feedmill.operators import records


def create_df(spark: SparkSession, rows, schema: str) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Dicts may omit columns."""
    struct = StructType.fromDDL(schema)
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct)), struct
    )


def to_json_line(record) -> str:
    return record if isinstance(record, str) else json.dumps(record)


def create_parsed_df(
    spark: SparkSession, lines, path: str = "date=2024-01-10/hour=05/feed.json.gz"
) -> DataFrame:
    """Parse lines, given as strings or dicts, as the contents of one date-partitioned file."""
    rows = [
        (path, line_no, to_json_line(line)) for line_no, line in enumerate(lines, 1)
    ]
    return records.parse(
        records.filter_dated_lines(create_df(spark, rows, datasets.LINE_SCHEMA))
    )


def collect_in_line_order(df: DataFrame, *columns) -> list[tuple]:
    return [
        tuple(row[1:])
        for row in sorted(
            df.select("line_no", *columns).collect(), key=lambda row: row[0]
        )
    ]


def collect_sorted(df: DataFrame, *columns) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def customer(customer_id, email=None, **overrides) -> dict:
    return {
        "id": customer_id,
        "first_name": "Ida",
        "last_name": "Voss",
        "email": email or f"{customer_id}@mail.test",
        **overrides,
    }


def product(sku, price, **overrides) -> dict:
    return {
        "sku": sku,
        "name": "Kettle",
        "price": price,
        "category": "kitchen",
        "popularity": 2.5,
        **overrides,
    }


def sale(
    transaction_id, customer_id="c1", sku="K", quantity=1, total_cost=5, **overrides
) -> dict:
    amounts = {"quantity": quantity, "total_cost": total_cost}
    return {
        "transaction_id": transaction_id,
        "customer_id": customer_id,
        "sku": sku,
        **amounts,
        **overrides,
    }


def write_feed_file(root: str, directory: str, dataset: str, lines) -> Path:
    """Write a gzipped JSON Lines file to a directory under an input root."""
    path = Path(root, directory, f"{dataset}.json.gz")
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        gzip.compress("".join(f"{to_json_line(line)}\n" for line in lines).encode())
    )
    return path


def read_written_records(directory: str | Path) -> list[dict]:
    """Read the records from all gzip files under a directory, without using Spark."""
    files = sorted(Path(directory).rglob("*.gz"))
    return [
        json.loads(line)
        for file in files
        for line in gzip.decompress(file.read_bytes()).split(b"\n")
        if line
    ]


def read_all_stored_content(directory: str | Path) -> str:
    """Return the contents of every Parquet and gzip file under a directory, including hidden subdirectories."""
    tables = [
        pq.ParquetFile(file).read().to_pylist()
        for file in Path(directory).rglob("*.parquet")
    ]
    return repr((tables, read_written_records(directory)))


def incompressible_text(seed: int, length: int) -> str:
    """Generate random text that shuffle compression cannot shrink."""
    return random.Random(seed).randbytes(length // 2).hex()
