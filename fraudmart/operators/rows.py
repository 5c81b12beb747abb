"""Helpers for filtering, deduplicating and generating rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, struct


def not_null_condition(*columns: str) -> str:
    """Build a SQL predicate requiring all columns to be non-null. Unlike ``dropna``, it is pushed down to Parquet."""
    return " AND ".join(f"`{name}` IS NOT NULL" for name in columns)


def deduplicate_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Keep the greatest row per key, comparing non-key columns from left to right with nulls lowest.

    Sources have no key constraints, so duplicates must be resolved deterministically, regardless of row order.
    Rows with a null in any key column are dropped. Partial aggregation merges duplicates before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    deduplicated = (
        df.filter(not_null_condition(*keys))
        .groupBy(*keys)
        .agg(F.max(struct(*value_cols)).alias("_winner"))
    )
    return deduplicated.select(*keys, "_winner.*").select(*df.columns)


def create_values_df(spark: SparkSession, values: Column, output_col: str) -> DataFrame:
    """Create a DataFrame with one row per element of a literal array, for groups that must appear even without data."""
    return spark.range(1, numPartitions=1).select(explode(values).alias(output_col))
