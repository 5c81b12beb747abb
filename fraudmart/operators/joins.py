"""Join helpers that keep tasks balanced when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    lit,
    pmod,
    sequence,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from fraudmart.operators.skew import HotKeys, get_hot_key_split_count
from fraudmart.storage.scratch import materialize

# Approximate row count at Spark's default broadcast threshold.
SMALL_TABLE_ROWS = 100_000

# The Bloom filter uses one 64-bit word per two keys and is capped at 4 MB.
KEYS_PER_BLOOM_WORD = 2
MAX_BLOOM_WORDS = 2**19


def skew_aware_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can split skewed partitions across tasks.

    Spark skips that optimization when one side is already partitioned by the join key, as an aggregated
    dimension is, or when the next step reuses the join's partitioning. Adding one bit of the key's hash to
    the join keys forces a dedicated shuffle. Spark still broadcasts a side that is small at runtime.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_hash = F.hash(
        *(_cast_to_common_type(left, right, key) for key in keys)
    ).bitwiseAND(1)
    joined = left.withColumn("_key_hash", key_hash).join(
        right.withColumn("_key_hash", key_hash), [*keys, "_key_hash"], how
    )
    return joined.drop("_key_hash")


def salted_join(
    left: DataFrame, right: DataFrame, key: str, hot_keys: HotKeys
) -> DataFrame:
    """Run an inner :func:`skew_aware_join`, salting ``hot_keys`` and replicating only their matches in ``right``.

    AQE detects skew from a join's input size in bytes. Use this when narrow input rows produce wide output
    rows, where a skewed partition overloads its task well before AQE would split it.
    """
    if not hot_keys:
        return skew_aware_join(left, right, key)
    salt_counts = hot_keys.table.withColumn(
        "_pieces", lit(get_hot_key_split_count(left.sparkSession, hot_keys.hot_rows))
    )
    num_salts = coalesce("_pieces", lit(1))
    salted = skew_aware_join(left, salt_counts, key, "left").withColumn(
        "_salt", pmod(F.hash(*left.columns), num_salts)
    )
    replicated = skew_aware_join(right, salt_counts, key, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return skew_aware_join(
        salted.drop("_pieces"), replicated.drop("_pieces"), [key, "_salt"]
    ).drop("_salt")


def with_join_hint(df: DataFrame) -> DataFrame:
    """Prepare ``df`` as the build side of a :func:`skew_aware_join`, to avoid sorting the much larger side.

    A large table gets a shuffle hash join hint. A small one is left for Spark to broadcast.
    """
    return df.hint("shuffle_hash") if df.count() > SMALL_TABLE_ROWS else df


def bloom_filter_condition(left: DataFrame, right: DataFrame, *on: str) -> Column:
    """Build a Bloom filter predicate that keeps all ``left`` rows matching ``right``, plus a few false positives.

    ``on`` names the join keys, and ``right`` should be materialized. Pre-filtering avoids shuffling most rows in
    a selective join where ``right`` is too large to broadcast. Each key sets one bit in a size-capped bitmap, so
    a very large key set only raises the false positive rate. The predicate is never null.
    """
    num_words = min(right.count() // KEYS_PER_BLOOM_WORD + 1, MAX_BLOOM_WORDS)
    bit_index = pmod(
        xxhash64(*(_cast_to_common_type(left, right, key) for key in on)),
        lit(64 * num_words),
    ).cast("int")
    word_index = shiftright(bit_index, 6)
    mask = call_function("shiftleft", lit(1).cast("long"), bit_index % 64)
    zero_words = right.sparkSession.range(num_words, numPartitions=1).selectExpr(
        "int(id) AS word_no", "0L AS bits"
    )
    words = (
        zero_words.union(right.select(word_index, mask))
        .groupBy("word_no")
        .agg(bit_or("bits").alias("bits"))
    )
    bitmap = words.agg(
        sort_array(collect_list(struct("word_no", "bits")))["bits"].alias("words")
    )
    return coalesce(
        get(materialize(bitmap).scalar(), word_index).bitwiseAND(mask) != 0, lit(True)
    )


def anti_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the ``left`` rows with no match in ``right``, using null-safe equality on the ``on`` columns."""
    join_key = struct(*on).alias("_identity")
    right_keys = right.select(*on).distinct().select(join_key)
    return (
        left.select("*", join_key)
        .join(right_keys, "_identity", "left_anti")
        .drop("_identity")
    )


def semi_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the ``left`` rows with a null-safe match in ``right``, the complement of :func:`anti_join`.

    ``left`` is not shuffled if Spark finds ``right`` small enough to broadcast.
    """
    join_key = struct(*on).alias("_identity")
    return (
        left.select("*", join_key)
        .join(right.select(join_key), "_identity", "left_semi")
        .drop("_identity")
    )


def _cast_to_common_type(left: DataFrame, right: DataFrame, key: str) -> Column:
    """Cast the join key to both sides' common type, since equal values of different types hash differently."""
    if left.schema[key].dataType == right.schema[key].dataType:
        return col(key)
    return col(key).cast(left.select(key).union(right.select(key)).schema[key].dataType)
