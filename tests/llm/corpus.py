"""Helpers for building small synthetic test corpora."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import create_df

DOCS_SCHEMA = "doc_id bigint, text string"

# Names the operators use for intermediate or output columns.
CLASHING_COLUMN_NAMES = """row node label size count bucket digest identity class_id place matches score share lot draw origin
    copies quota target part shard start ids features probabilities notices directory license key host path rule
    verdict grams block piece formatted leaf tile rank query_id item_id weight""".split()


def words(
    count: int, seed: int, vocab_size: int = 5000, prefix: str = "w"
) -> list[str]:
    rng = random.Random(seed)
    return [f"{prefix}{rng.randrange(vocab_size)}" for _ in range(count)]


def generate_text(
    count: int, seed: int, vocab_size: int = 5000, prefix: str = "w"
) -> str:
    return " ".join(words(count, seed, vocab_size, prefix))


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns with collision-prone names, which must neither affect an operator nor be modified by it."""
    return df.withColumns(
        {
            name: lit(name)
            for name in [*CLASHING_COLUMN_NAMES, "odd.name"]
            if name not in df.columns
        }
    )


def create_documents_df(
    spark: SparkSession, rows, schema: str = DOCS_SCHEMA
) -> DataFrame:
    return with_clashing_columns(create_df(spark, rows, schema).coalesce(2))


def edit_distance(source, target) -> int:
    costs = list(range(len(target) + 1))
    for i, source_item in enumerate(source, 1):
        prev_costs, costs = costs, [i]
        for j, target_item in enumerate(target):
            costs.append(
                min(
                    prev_costs[j] + (source_item != target_item),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]
