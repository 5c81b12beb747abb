"""Helpers for tables that hold one full snapshot of an entity per ``snapshot_date``."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fraudmart.operators.conform import nullify_empty_strings


def distinct_days(rows: DataFrame, day: Column | str = "snapshot_date") -> list[date]:
    """Return a column's distinct non-null dates, sorted. Collects at most one row per day, regardless of table size."""
    return sorted(row[0] for row in rows.select(day).dropna().distinct().collect())


def latest_snapshot(snapshots_df: DataFrame) -> DataFrame:
    """Return the latest snapshot, with empty strings as nulls. The date filter is pushed down to the scan."""
    latest_date = snapshots_df.select(F.max("snapshot_date")).scalar()
    return nullify_empty_strings(
        snapshots_df.filter(col("snapshot_date") == latest_date)
    )
