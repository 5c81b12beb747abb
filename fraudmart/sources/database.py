"""Read source tables directly from the bank's database over JDBC."""

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

READ_OPTIONS = {"preferTimestampNTZ": "true", "fetchsize": "10000"}


def read_database_table(
    spark: SparkSession,
    url: str,
    table: str,
    key: str,
    num_partitions: int,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` over parallel connections, partitioned into equal-sized ranges of the string column ``key``.

    Spark's built-in JDBC partitioning needs a numeric or date column, but the bank's keys are strings, so
    the lower bounds are queried first (one row per partition). Pass credentials in ``properties``.
    """
    options = READ_OPTIONS | dict(properties or {})
    lower_bounds = spark.read.jdbc(
        url,
        f"({build_range_bounds_query(table, key, num_partitions)}) starts",
        properties=options,
    )
    split_points = [bound for _, bound in sorted(lower_bounds.collect())][1:]
    return spark.read.jdbc(
        url,
        table,
        predicates=build_range_predicates(key, split_points),
        properties=options,
    )


def build_range_bounds_query(table: str, key: str, num_partitions: int) -> str:
    """Build standard SQL for the tile number and minimum key of each equal-sized range, in the database's sort order."""
    ntile_query = f"SELECT {key}, NTILE({num_partitions}) OVER (ORDER BY {key}) AS tile FROM {table} WHERE {key} IS NOT NULL"
    return (
        f"SELECT tile, MIN({key}) AS first_key FROM ({ntile_query}) tiles GROUP BY tile"
    )


def build_range_predicates(key: str, split_points: Sequence[str]) -> list[str]:
    """Build predicates so that every row, even with a null key, matches exactly one. ``split_points`` must be sorted."""
    if not split_points:
        return ["1 = 1"]
    literals = ["'" + point.replace("'", "''") + "'" for point in split_points]
    inner_predicates = [
        f"{key} >= {low} AND {key} < {high}" for low, high in pairwise(literals)
    ]
    return [
        f"{key} < {literals[0]} OR {key} IS NULL",
        *inner_predicates,
        f"{key} >= {literals[-1]}",
    ]
