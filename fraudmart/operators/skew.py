"""Partition sizing and detection of hot keys, such as a shared corporate card or an online store's terminal."""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rand, when, zeroifnull

from fraudmart.storage.scratch import materialize

HOT_KEY_ROWS_SETTING = "spark.fraudmart.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000
SAMPLED_ROWS_PER_HOT_KEY = 100

# Splits are hash-partitioned across tasks, so even a small cluster needs several per task to balance the load.
MIN_HOT_KEY_SPLITS = 48
SPLITS_PER_TASK = 8

TASK_ROWS_SETTING = "spark.fraudmart.taskRows"
DEFAULT_TASK_ROWS = 250_000


@dataclass(frozen=True)
class HotKeys:
    """Detected hot keys. ``table`` is a materialized single-column DataFrame of any size, or None if there are none.

    About ``hot_rows`` of ``all_rows`` have a hot key. Both counts are only used to size tasks, and are 0 if unknown.
    """

    table: DataFrame | None = None
    all_rows: int = 0
    hot_rows: int = 0

    def __bool__(self) -> bool:
        return self.table is not None


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is split across tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def get_hot_key_split_count(spark: SparkSession, row_count: int = 0) -> int:
    """Return the number of splits to use for rows with hot keys."""
    required_splits = SPLITS_PER_TASK * get_task_count(spark, row_count)
    return max(
        MIN_HOT_KEY_SPLITS,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        required_splits,
    )


def get_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of tasks needed for ``row_count`` rows, at ``spark.fraudmart.taskRows`` rows per task."""
    return ceil(
        row_count / int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    )


def spread(
    df: DataFrame, row_count: int, *keys: str, by_range: bool = False
) -> DataFrame:
    """Repartition by ``keys``, scaling the number of partitions with the estimated ``row_count``.

    Adaptive query execution (AQE) sizes tasks by compressed bytes, but narrow rows take about 20x that space in
    hash tables and sorts. AQE therefore chooses the partition count only when the rows fit in a single task.
    """
    spark = df.sparkSession
    repartition = df.repartitionByRange if by_range else df.repartition
    num_tasks = get_task_count(spark, row_count)
    return (
        repartition(max(num_tasks, spark.sparkContext.defaultParallelism), *keys)
        if num_tasks > 1
        else repartition(*keys)
    )


def detect_hot_keys(
    df: DataFrame, key: str, key_lookup: Callable[[DataFrame], DataFrame] | None = None
) -> HotKeys:
    """Detect keys with more than ``spark.fraudmart.hotKeyRows`` rows, estimated from a sample.

    The result only selects between two exact execution strategies, so misclassifying a key affects performance
    but not correctness. If the key comes from a join, pass that join as ``key_lookup`` so that only the sample
    is joined.
    """
    fraction, sample_threshold = _get_sampling_params(df.sparkSession)
    sample_df = df.sample(fraction, seed=0)
    counts_df = (
        (key_lookup(sample_df) if key_lookup else sample_df)
        .select(key)
        .dropna()
        .groupBy(key)
        .count()
    )
    is_hot = col("count") > sample_threshold
    summary = counts_df.agg(*_row_count_aggregates(is_hot)).first()
    hot_keys_df = (
        materialize(counts_df.filter(is_hot).select(key)) if summary.hot_rows else None
    )
    return HotKeys(
        hot_keys_df,
        round(summary.all_rows / fraction),
        round(summary.hot_rows / fraction),
    )


def detect_hot_keys_with_maxima(
    df: DataFrame, key: str, *columns: str
) -> tuple[HotKeys, Row]:
    """Like :func:`detect_hot_keys`, but also compute the exact maximum of each of ``columns`` in the same scan."""
    fraction, sample_threshold = _get_sampling_params(df.sparkSession)
    maxima = [F.max(name).alias(name) for name in columns]
    sampled_keys_df = df.select(when(rand(0) < fraction, col(key)).alias(key), *columns)
    counts_df = sampled_keys_df.groupBy(key).agg(F.count("*").alias("count"), *maxima)
    is_hot = (col("count") > sample_threshold) & col(key).isNotNull()
    # Aggregate to one row per hot key, plus one null-key row for everything else.
    by_hot_key = counts_df.groupBy(when(is_hot, col(key)).alias(key))
    totals_df = materialize(by_hot_key.agg(F.sum("count").alias("count"), *maxima))
    has_key = col(key).isNotNull()
    summary = totals_df.agg(*_row_count_aggregates(has_key), *maxima).first()
    hot_keys_df = totals_df.filter(has_key).select(key) if summary.hot_rows else None
    return (
        HotKeys(
            hot_keys_df,
            summary.all_rows,
            min(summary.all_rows, round(summary.hot_rows / fraction)),
        ),
        summary,
    )


def _row_count_aggregates(is_hot: Column) -> list[Column]:
    counts = {"all_rows": col("count"), "hot_rows": when(is_hot, col("count"))}
    return [zeroifnull(F.sum(count)).alias(name) for name, count in counts.items()]


def _get_sampling_params(spark: SparkSession) -> tuple[float, float]:
    """Return the sampling fraction and the hot-key threshold scaled to that sample."""
    threshold = get_hot_key_threshold(spark)
    fraction = min(1.0, SAMPLED_ROWS_PER_HOT_KEY / threshold)
    return fraction, threshold * fraction
