"""A Bloom filter stored as a small table, used before a join to avoid shuffling rows that can't match."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.scratch import materialize

KEYS_PER_WORD = 4
BITS_PER_KEY = 4
# Caps the broadcast bit array at 16 MB. A fuller filter only passes more false positives to the exact join.
MAX_WORDS = 1 << 21


def split_by_possible_match(
    df: DataFrame, table: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match ``table`` on ``keys`` and rows that can't.

    Nulls compare as equal. ``table`` is scanned twice and ``df`` once per output, so both should be materialized.
    """
    num_words = min(table.count() // KEYS_PER_WORD + 1, MAX_WORDS)
    key_sql = ", ".join(
        f"try_cast(`{name}` AS {data_type})"
        for name, data_type in table.select(*keys).dtypes
    )
    # shiftleft uses only the lowest six bits of the shift amount.
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftrightunsigned(_hash, {58 - 6 * n})))"
        for n in range(BITS_PER_KEY)
    )

    def with_bloom_bits(side: DataFrame) -> DataFrame:
        hashed = side.withColumn("_hash", F.expr(f"xxhash64({key_sql})"))
        return hashed.withColumns(
            {"_word": F.pmod("_hash", F.lit(num_words)), "_bits": F.expr(bitmask_sql)}
        )

    bloom_filter = materialize(
        with_bloom_bits(table).groupBy("_word").agg(F.bit_or("_bits").alias("_set"))
    )
    probed = with_bloom_bits(df).join(F.broadcast(bloom_filter), "_word", "left")
    may_match = F.expr("(_set & _bits) <=> _bits")
    return probed.filter(may_match).select(*df.columns), probed.filter(
        ~may_match
    ).select(*df.columns)
