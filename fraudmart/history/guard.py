"""Snapshot merges with a completeness check, needed because an SCD2 merge treats every missing key as deleted.

A snapshot that is truncated or lacks a branch's workbook would write a tombstone for each missing key. Each
snapshot is first compared with the last merged one, and is quarantined for review if it looks incomplete.
"""

from collections.abc import Sequence
from datetime import date
from fractions import Fraction
from functools import partial, reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import bool_and, bool_or, col, lit, regexp_extract

from fraudmart.functions.times import is_in_days
from fraudmart.history.dimensions import DIMENSIONS, conform_snapshots, read_snapshots
from fraudmart.history.merges import WORKBOOK_FEEDS, merge_snapshots, stage_workbooks
from fraudmart.operators.scd2 import Dimension, cast_validity_to_string
from fraudmart.operators.snapshots import distinct_days
from fraudmart.schemas import VALIDITY
from fraudmart.session import run_concurrently
from fraudmart.sources.landing import loadable_files
from fraudmart.sources.tables import read_table
from fraudmart.warehouse import Warehouse

MAX_MISSING_SHARE = Fraction(1, 10)


def merge_guarded(
    warehouse: Warehouse,
    dimension: Dimension,
    snapshots: DataFrame,
    branches: DataFrame,
    days: Sequence[date],
    max_missing_share: Fraction = MAX_MISSING_SHARE,
) -> None:
    """Merge the snapshots for the sorted ``days`` that pass the completeness check.

    A snapshot passes if it has every branch of the last merged one and lacks at most ``max_missing_share`` of
    its keys. The first snapshot of a history always passes. ``branches`` lists each ``branch`` that delivered
    data for a ``snapshot_date``. Rows of failed snapshots are written to ``held_<name>``, and their dates and
    failure reasons to ``held_<name>_snapshots``.
    """
    if not days:
        return
    history = warehouse.history(dimension)
    branches_table = warehouse.table(f"{dimension.name}_branches")
    prior_runs = [run for run in history.runs() if run < days[0]]
    expected = None
    if prior_runs:
        expected = _get_keys_and_branches(
            history.after_run(prior_runs[-1]),
            branches_table.read_parts(prior_runs[-1:]),
            dimension,
        )

    accepted_days, failures = [], []
    for day in days:
        day_filter = is_in_days("snapshot_date", [day])
        actual = _get_keys_and_branches(
            snapshots.filter(day_filter), branches.filter(day_filter), dimension
        )
        counts = None if expected is None else _count_missing_members(expected, actual)
        if counts and (
            counts.missing_branches
            or counts.missing_keys > max_missing_share * counts.expected_keys
        ):
            failures.append(
                (
                    dimension.name,
                    day,
                    "missing_branch" if counts.missing_branches else "missing_keys",
                    *counts,
                )
            )
        else:
            accepted_days.append(day)
            expected = actual

    quarantine = warehouse.table(f"held_{dimension.name}")
    failures_table = warehouse.table(f"held_{dimension.name}_snapshots")
    is_quarantined = is_in_days("snapshot_date", sorted(set(days) - set(accepted_days)))
    partition_col = col("snapshot_date")
    run_concurrently(
        warehouse.spark,
        lambda: quarantine.overwrite_parts(
            snapshots.filter(is_quarantined), partition_col, days
        ),
        lambda: failures_table.overwrite_parts(
            warehouse.spark.createDataFrame(failures, failures_table.schema),
            partition_col,
            days,
        ),
        lambda: branches_table.overwrite_parts(
            branches.filter(is_in_days("snapshot_date", days)), partition_col, days
        ),
    )
    merge_snapshots(warehouse, dimension, snapshots, accepted_days)


def _get_keys_and_branches(
    snapshot: DataFrame, branches: DataFrame, dimension: Dimension
) -> DataFrame:
    """Union a snapshot's keys and branches. Each row has either a ``key`` or a ``branch``."""
    keys = snapshot.select(col(dimension.key).alias("key"))
    return keys.unionByName(branches.select("branch"), allowMissingColumns=True)


def _count_missing_members(expected: DataFrame, actual: DataFrame) -> Row:
    combined = expected.withColumn("came", lit(False)).unionByName(
        actual.withColumn("came", lit(True))
    )
    members = combined.groupBy("key", "branch").agg(
        bool_and("came").alias("is_new"), bool_or("came").alias("came")
    )
    return (
        members.filter("NOT is_new")
        .selectExpr(
            "count(key) AS expected_keys",
            "count(key) FILTER (WHERE NOT came) AS missing_keys",
            "count(branch) FILTER (WHERE NOT came) AS missing_branches",
        )
        .first()
    )


def _merge_feed(warehouse: Warehouse, folder: str, dimension: Dimension) -> DataFrame:
    """Merge a feed's stored snapshots, which have no branches, plus its landed workbooks for all other dates."""
    snapshots = read_snapshots(warehouse.spark, folder, dimension)
    branches = warehouse.table(f"{dimension.name}_branches").read_parts([])
    days = distinct_days(snapshots)
    if dimension in WORKBOOK_FEEDS:
        files = loadable_files(read_table(warehouse.spark, folder, "landing_files"))
        staged = stage_workbooks(
            warehouse, dimension, files.filter(~is_in_days("file_date", days))
        )
        workbook_snapshots = conform_snapshots(
            staged.rows.withColumnRenamed("file_date", "snapshot_date"), dimension
        )
        branch = regexp_extract("file_path", "^data/([^/]+)/", 1).alias("branch")
        branches = staged.readable.select(
            col("file_date").alias("snapshot_date"), branch
        ).filter("branch != ''")
        snapshots = snapshots.unionByName(workbook_snapshots)
        days = sorted(days + staged.days)
    merge_guarded(warehouse, dimension, snapshots, branches.distinct(), days)
    versions = cast_validity_to_string(
        warehouse.history(dimension).read()
    ).withColumnRenamed(dimension.key, "key_value")
    return versions.select(
        lit(dimension.name).alias("feed"), "key_value", *VALIDITY.names
    )


def guarded_snapshot_merge(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge all three dimensions, quarantining any snapshot that would delete too many keys or lacks a branch."""
    warehouse = Warehouse(spark, warehouse_dir)
    histories = run_concurrently(
        spark,
        *(
            partial(_merge_feed, warehouse, data_dir, dimension)
            for dimension in DIMENSIONS
        ),
    )
    return reduce(DataFrame.unionByName, histories)
