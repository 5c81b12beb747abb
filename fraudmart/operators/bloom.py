"""A Bloom filter stored as a DataFrame, so building and probing it scale like any aggregation and join.

This is a blocked Bloom filter: each value hashes to one 64-bit word and sets a few bits in it. At 16 bits per
value, the false positive rate is about 0.5%. Spark's built-in filter is a single blob that must fit in one task.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, expr, lit, pmod, xxhash64

from fraudmart.operators.joins import skew_aware_join

VALUES_PER_WORD = 4
BITS_SET_PER_VALUE = 6


def build_filter(df: DataFrame, column: str) -> DataFrame:
    """Build a filter of a column's non-null values as (``word_no``, ``bits``) rows. The last word is always present."""
    values = df.select(column).dropna().distinct()
    num_words = values.count() // VALUES_PER_WORD + 1
    masks = values.select(
        _word_index(column, num_words), _bit_mask(column).alias("bits")
    )
    last_word = df.sparkSession.range(1, numPartitions=1).selectExpr(
        f"{num_words - 1} AS word_no", "0L AS bits"
    )
    return (
        masks.unionByName(last_word)
        .groupBy("word_no")
        .agg(bit_or("bits").alias("bits"))
    )


def probe_filter(
    df: DataFrame, column: str, bloom_filter: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col``: false if the value is definitely not in the filter, true if it might be."""
    num_words = bloom_filter.agg(F.max("word_no")).first()[0] + 1
    mask = _bit_mask(column)
    joined = skew_aware_join(
        df.select("*", _word_index(column, num_words)), bloom_filter, "word_no", "left"
    )
    return joined.select(
        *df.columns, col("bits").bitwiseAND(mask).eqNullSafe(mask).alias(output_col)
    )


def _word_index(column: str, num_words: int) -> Column:
    return pmod(xxhash64(column), lit(num_words)).cast("int").alias("word_no")


def _bit_mask(column: str) -> Column:
    bits = (
        expr(f"shiftleft(1L, int(xxhash64(`{column}`, {seed}) & 63))")
        for seed in range(BITS_SET_PER_VALUE)
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
