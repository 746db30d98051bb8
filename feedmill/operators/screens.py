"""An approximate membership filter (a *screen*) with two bytes per key, no plaintext keys and no false negatives.

Keys are hashed into buckets of about 64, and each bucket stores a 16-bit fingerprint per key. A non-member passes
only on a fingerprint collision in its bucket, a false positive rate of about 0.1%. Unlike a single Bloom filter,
the screen is a table: it is built and probed with shuffles, and never has to fit on one machine.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from feedmill.operators import keyed

SCHEMA = "buckets bigint, bucket bigint, fingerprints binary"

_KEYS_PER_BUCKET = 64
_FINGERPRINT_BYTES = 2


def build(keys: DataFrame, column: str) -> DataFrame:
    """Build a screen from the distinct, non-null keys in ``column``."""
    num_buckets = keys.selectExpr(f"count(*) div {_KEYS_PER_BUCKET} + 1").scalar()
    return (
        _with_bucket_and_fingerprint(keys.withColumn("buckets", num_buckets), column)
        .groupBy("buckets", "bucket")
        .agg(
            expr(
                "unhex(array_join(sort_array(collect_set(fingerprint)), '')) AS fingerprints"
            )
        )
    )


def filter_by_screen(df: DataFrame, column: str, screen: DataFrame) -> DataFrame:
    """Keep the rows whose ``column`` may be one of the screen's keys. False positives are possible."""
    offsets_expr = (
        f"explode(sequence(1, length(fingerprints), {_FINGERPRINT_BYTES})) AS start"
    )
    fingerprints = screen.selectExpr("*", offsets_expr).selectExpr(
        "bucket",
        f"hex(substr(fingerprints, start, {_FINGERPRINT_BYTES})) AS fingerprint",
    )
    hashed = _with_bucket_and_fingerprint(
        df.withColumn("buckets", screen.selectExpr("max(buckets)").scalar()), column
    )
    return hashed.join(
        keyed.force_sort_merge_join(fingerprints),
        ["bucket", "fingerprint"],
        "left_semi",
    ).select(*df.columns)


def _with_bucket_and_fingerprint(df: DataFrame, column: str) -> DataFrame:
    digest = f"upper(sha2({column}, 256))"
    return df.selectExpr(
        "*",
        f"pmod(xxhash64({digest}), buckets) AS bucket",
        f"substr({digest}, 1, {2 * _FINGERPRINT_BYTES}) AS fingerprint",
    )
