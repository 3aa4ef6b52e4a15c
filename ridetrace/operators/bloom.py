"""A Bloom filter for pre-filtering a table before a shuffle.

Spark injects runtime Bloom filters into some joins, but never into a union or a window. This is a
blocked Bloom filter: a table of 64-bit words in which each key sets a few bits of one word (Putze,
Sanders and Singler, 2007). It is built by an aggregation and applied by a broadcast join, so it is
part of the query plan and triggers no action. Its row count never exceeds the configured size,
regardless of the number of keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetrace.operators.frames import with_pushdown_barrier

NUM_WORDS_CONF_KEY = "spark.ridetrace.bloomFilterWords"

# 8 MB of bits, which gives a 1% false positive rate at five million keys.
DEFAULT_NUM_WORDS = 1 << 20
MAX_NUM_WORDS = 1 << 24

_BITS_PER_KEY = 4
_BIT_MASK_EXPR = " | ".join(
    f"shiftleft(1L, int(shiftright(_digest, {6 * i}) & 63))"
    for i in range(_BITS_PER_KEY)
)


def apply_bloom_filter(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return all rows that match a row of ``keys`` on its columns, plus some false positives.

    Exceeding the filter's capacity only raises the false positive rate.
    """
    num_words = int(
        df.sparkSession.conf.get(NUM_WORDS_CONF_KEY, str(DEFAULT_NUM_WORDS))
    )
    if not 0 < num_words <= MAX_NUM_WORDS:
        raise ValueError(f"{NUM_WORDS_CONF_KEY} must be from 1 to {MAX_NUM_WORDS}")
    # Cast the keys, because equal values only have equal hashes if their types match.
    cast_keys = (
        F.col(name).try_cast(df.schema[name].dataType) for name in keys.columns
    )
    word_index = f"pmod(shiftright(_digest, {6 * _BITS_PER_KEY}), {num_words})"
    filter_df = keys.select(F.xxhash64(*cast_keys).alias("_digest")).groupBy(
        F.expr(f"{word_index} AS _word")
    )
    filter_df = F.broadcast(filter_df.agg(F.expr(f"bit_or({_BIT_MASK_EXPR}) AS _bits")))
    might_contain = F.expr(f"{word_index} = _word AND ({_BIT_MASK_EXPR}) & ~_bits = 0")
    hashed_df = with_pushdown_barrier(df, _digest=F.xxhash64(*keys.columns))
    return hashed_df.join(filter_df, might_contain, "left_semi").drop("_digest")
