"""Broadcastable bitmaps for flagging and filtering wide tables without shuffling them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    collect_list,
    expr,
    map_from_entries,
    struct,
)

# At this row count, each flag's bitmap takes about 20 MB.
MOST_ROWS_TO_BROADCAST = 160_000_000

_FILTER_BITS = 1 << 25
_BLOCK = "shiftright(row_no, 12)"
_WORD_IN_BLOCK = "int(shiftright(row_no, 6) & 63)"


def pack_flags(flags: DataFrame) -> DataFrame:
    """Pack boolean columns into bitmaps indexed by ``row_no``, in blocks of 4,096 row numbers.

    Flags for duplicate row numbers are combined with OR. Dense row numbers pack most efficiently.
    """
    flag_cols = [name for name in flags.columns if name != "row_no"]
    words = (
        flags.filter(" OR ".join(flag_cols))
        .groupBy(expr(f"{_BLOCK} AS _block"), expr(f"{_WORD_IN_BLOCK} AS _word"))
        .agg(
            *[
                expr(f"bit_or(IF({name}, {_bit_mask('row_no')}, 0L)) AS {name}")
                for name in flag_cols
            ]
        )
    )
    word_map = map_from_entries(collect_list(struct("_word", struct(*flag_cols))))
    dense_arrays = [
        f"transform(sequence(0, 63), word -> coalesce(_words[word].{name}, 0L)) AS {name}"
        for name in flag_cols
    ]
    return (
        words.groupBy("_block")
        .agg(word_map.alias("_words"))
        .selectExpr("_block", *dense_arrays)
    )


def with_flags(df: DataFrame, blocks: DataFrame) -> DataFrame:
    """Unpack the bitmaps from ``pack_flags`` into boolean columns by ``row_no``. Missing flags default to false."""
    flag_cols = [name for name in blocks.columns if name != "_block"]
    flags = {
        name: expr(f"(({name}[{_WORD_IN_BLOCK}] & {_bit_mask('row_no')}) != 0) IS TRUE")
        for name in flag_cols
    }
    return (
        df.withColumn("_block", expr(_BLOCK))
        .join(blocks, "_block", "left")
        .withColumns(flags)
        .drop("_block")
    )


def bloom_prefilter(
    probe_df: DataFrame, build_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``probe_df`` with a Bloom filter built from the keys of ``build_df``. The key types must match.

    The result can contain false positives, so follow it with an exact join. The filter has a fixed size, with a
    false positive rate of about 3% per million keys in ``build_df``.
    """
    bit_index = f"pmod(xxhash64({', '.join(keys)}), {_FILTER_BITS})"
    words = build_df.groupBy(expr(f"shiftright({bit_index}, 6) AS _word")).agg(
        expr(f"bit_or({_bit_mask(bit_index)}) AS _bits")
    )
    is_set = expr(
        f"_word = shiftright({bit_index}, 6) AND (_bits & {_bit_mask(bit_index)}) != 0"
    )
    return probe_df.join(broadcast(words), is_set, "left_semi")


def _bit_mask(number: str) -> str:
    return f"shiftleft(1L, int({number} & 63))"
