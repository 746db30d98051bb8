"""Record counts per dataset and hour, and the summaries built from them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from feedmill.datasets import ERASURES
from feedmill.operators import erasure, records

KEY = ("dataset", *records.HOUR_COLUMNS)
FILE_KEY = (*KEY, "source_file")
MEASURES = (
    "processed",
    "valid",
    "invalid",
    "malformed",
    "unknown_customers",
    "unknown_skus",
    "successful",
    "failed",
    "records_anonymized",
)


def count_lines(
    validated: DataFrame, key: Sequence[str] = KEY, **extra_conditions: str
) -> DataFrame:
    """Count lines by validation result, plus those matching each extra condition. Malformed lines are also invalid."""
    conditions = {
        "valid": records.IS_VALID,
        "malformed": records.IS_MALFORMED,
        **extra_conditions,
    }
    counts = validated.groupBy(*key).agg(
        F.expr("count(*) AS processed"),
        *[F.expr(f"count_if({expr}) AS {name}") for name, expr in conditions.items()],
    )
    return _with_all_measures(
        counts.withColumn("invalid", F.expr("processed - valid")), key
    )


def count_requests(
    requests: DataFrame, rewrites: DataFrame, key: Sequence[str] = KEY
) -> DataFrame:
    """Count validated erasure requests per key, along with the records anonymized by successful requests."""
    rewrite_counts = rewrites.groupBy(*records.LINE_KEY_COLUMNS).agg(
        F.expr("count(*) AS rewrites")
    )
    counts = (
        requests.join(rewrite_counts, list(records.LINE_KEY_COLUMNS), "left")
        .groupBy(*key)
        .agg(
            F.expr("count(*) AS processed"),
            F.expr(f"count_if({erasure.IS_SUCCESSFUL}) AS successful"),
            F.expr(f"count_if(NOT {erasure.IS_SUCCESSFUL}) AS failed"),
            F.expr(
                f"sum(rewrites) FILTER (WHERE {erasure.IS_SUCCESSFUL}) AS records_anonymized"
            ),
        )
    )
    return _with_all_measures(counts, key)


def from_stream_counts(stream_counts: DataFrame) -> DataFrame:
    """Map a stream's ``processed`` and ``accepted`` message counts to the measures used by batch loads."""
    is_request = col("topic") == ERASURES
    accepted = col("accepted")
    rejected = F.expr("processed - accepted")
    measures = {
        "dataset": col("topic"),
        "valid": when(~is_request, accepted),
        "invalid": when(~is_request, rejected),
        "successful": when(is_request, accepted),
        "failed": when(is_request, rejected),
    }
    return _with_all_measures(stream_counts.withColumns(measures), KEY)


def aggregate_by_hour(file_counts: DataFrame) -> DataFrame:
    return file_counts.groupBy(*KEY).agg(
        *[F.expr(f"sum({name}) AS {name}") for name in MEASURES]
    )


def summarize(counts: DataFrame, dates: DataFrame) -> DataFrame:
    """Return a summary per non-empty hour and a daily total labelled 'all', even for ``dates`` with no records."""
    return (
        counts.filter("processed > 0")
        .unionByName(dates.select("feed_date"), allowMissingColumns=True)
        .selectExpr(
            "*", "explode(array('all', lpad(string(feed_hour), 2, '0'))) AS hour_label"
        )
        .filter("hour_label IS NOT NULL")
        .groupBy("feed_date", "hour_label")
        .agg(
            F.expr("sort_array(collect_set(dataset)) AS datasets"),
            F.expr("coalesce(sum(processed), 0) AS total_records"),
            F.expr("coalesce(sum(valid), 0) AS valid_records"),
            F.expr("coalesce(sum(invalid), 0) AS invalid_records"),
            F.expr("coalesce(sum(records_anonymized), 0) AS anonymized_records"),
        )
    )


def _with_all_measures(counts: DataFrame, key: Sequence[str]) -> DataFrame:
    columns = set(counts.columns)
    return counts.selectExpr(
        *key,
        *[f"{f'coalesce({m}, 0)' if m in columns else '0L'} AS {m}" for m in MEASURES],
    )
