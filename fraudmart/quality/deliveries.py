"""Checks on daily deliveries, to catch missing and duplicate data before it reaches the history tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    regexp_extract,
    when,
)

from fraudmart.functions.operations import total
from fraudmart.functions.times import day_array, run_time
from fraudmart.history.dimensions import SNAPSHOT_TABLES
from fraudmart.operators.conform import nullify_empty_strings
from fraudmart.operators.scd2 import Dimension
from fraudmart.operators.snapshots import distinct_days
from fraudmart.sources.landing import FEED_EXTENSIONS, loadable_files
from fraudmart.sources.tables import read_table


def find_delivery_issues(landing_df: DataFrame) -> DataFrame:
    """Return each (branch, day, feed) with a missing or duplicate file. Branches deliver to ``data/<branch>/``."""
    files_df = loadable_files(landing_df).withColumn(
        "branch", regexp_extract("file_path", "^data/([^/]+)/", 1)
    )
    files_df = files_df.filter("branch != ''")
    expected_df = (
        files_df.select("branch")
        .distinct()
        .withColumn(
            "file_date", explode(day_array(distinct_days(files_df, "file_date")))
        )
        .withColumn("feed", explode(lit(list(FEED_EXTENSIONS))))
    )
    file_count = count("file_path")
    return (
        files_df.unionByName(expected_df, allowMissingColumns=True)
        .groupBy("branch", "file_date", "feed")
        .agg(
            when(file_count == 0, "missing").otherwise("repeated").alias("status"),
            file_count.alias("files"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .filter("files != 1")
    )


def find_key_violations(snapshots_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the keys that are null or have duplicate or conflicting rows within a snapshot."""
    variants_df = (
        nullify_empty_strings(snapshots_df).groupBy(*snapshots_df.columns).count()
    )
    key_counts_df = variants_df.groupBy(
        "snapshot_date", col(dimension.key).alias("key_value")
    ).agg(F.sum("count").alias("row_count"), count("*").alias("variants"))
    violation = (
        when(col("key_value").isNull(), "null_key")
        .when(col("variants") > 1, "conflict")
        .when(col("row_count") > 1, "repeat")
    )
    feed = lit(dimension.name).alias("feed")
    classified_df = key_counts_df.select(
        feed,
        "snapshot_date",
        "key_value",
        violation.alias("problem"),
        "row_count",
        "variants",
    )
    return classified_df.filter("problem IS NOT NULL")


def compute_control_totals(transactions_df: DataFrame) -> DataFrame:
    """Compute row, ID and amount totals per ``file_date``, and count late, future-dated, undated and resent rows."""
    trans_date = col("trans_date")
    file_date = col("file_date")
    timing_conditions = {
        "late_rows": trans_date < run_time(file_date - 1),
        "future_rows": trans_date >= run_time(file_date),
        "undated_rows": trans_date.isNull(),
    }
    daily_id_totals_df = transactions_df.groupBy("trans_id", "file_date").agg(
        count("*").alias("row_count"),
        F.sum("amt").alias("amt"),
        *(
            count_if(condition).alias(name)
            for name, condition in timing_conditions.items()
        ),
    )
    is_resent = col("trans_id").isNotNull() & (
        file_date > F.min(file_date).over(Window.partitionBy("trans_id"))
    )
    return (
        daily_id_totals_df.withColumn(
            "resent_rows", when(is_resent, col("row_count")).otherwise(0)
        )
        .groupBy("file_date")
        .agg(
            F.sum("row_count").alias("row_count"),
            count("trans_id").alias("distinct_ids"),
            total("amt").alias("total_amt"),
            *(F.sum(name).alias(name) for name in [*timing_conditions, "resent_rows"]),
        )
    )


def feed_delivery_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find branches whose daily file is missing or duplicated, before a gap is mistaken for deletions."""
    return find_delivery_issues(read_table(spark, data_dir, "landing_files"))


def validate_snapshot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the keys of every client, terminal and blacklist snapshot for nulls, duplicates and conflicts."""
    violation_dfs = [
        find_key_violations(read_table(spark, data_dir, name), dimension)
        for dimension, name in SNAPSHOT_TABLES.items()
    ]
    return reduce(DataFrame.unionByName, violation_dfs)


def batch_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control totals for each loaded transaction batch, including late, future-dated and resent row counts."""
    return compute_control_totals(read_table(spark, data_dir, "card_transactions"))
