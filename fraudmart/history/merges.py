"""Jobs that merge snapshots into the SCD2 history tables."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from itertools import dropwhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, bool_or, col, xxhash64

from fraudmart.functions.times import day_literal, is_in_days, run_time
from fraudmart.history.dimensions import (
    BLACKLIST,
    CLIENTS,
    TERMINALS,
    conform_snapshots,
    read_snapshots,
)
from fraudmart.operators import scd2
from fraudmart.operators.conform import conform_by_name
from fraudmart.operators.joins import anti_join
from fraudmart.operators.snapshots import distinct_days
from fraudmart.schemas import SOURCE_TABLES
from fraudmart.session import run_concurrently
from fraudmart.sources.landing import BLACKLIST_FEED, TERMINALS_FEED, loadable_files
from fraudmart.sources.tables import read_export, read_table
from fraudmart.sources.workbooks import (
    decode_workbooks,
    extract_sheet_rows,
    get_workbook_status,
)
from fraudmart.storage.scratch import materialize
from fraudmart.warehouse import Warehouse

WORKBOOK_FEEDS = {TERMINALS: TERMINALS_FEED, BLACKLIST: BLACKLIST_FEED}


def merge_snapshots(
    warehouse: Warehouse,
    dimension: scd2.Dimension,
    snapshots: DataFrame,
    days: Sequence[date] | None = None,
) -> None:
    """Merge full snapshots into a history table, quarantine rejected rows, and publish the current view.

    ``days`` defaults to the dates present in ``snapshots``. A listed date with no rows is treated as an empty snapshot.
    """
    days = distinct_days(snapshots) if days is None else days
    if days:
        history = warehouse.history(dimension)
        history.refuse_stale(days)
        staged = conform_snapshots(
            snapshots.filter(is_in_days("snapshot_date", days)), dimension
        )
        quarantine = warehouse.table(f"rejected_{dimension.name}")
        run_concurrently(
            warehouse.spark,
            lambda: history.merge(staged, days),
            lambda: quarantine.overwrite_parts(
                scd2.get_rejected_rows(staged, dimension), col("snapshot_date"), days
            ),
        )
    warehouse.publish_current_view(dimension)


def merge_new_days(
    warehouse: Warehouse, dimension: scd2.Dimension, snapshots: DataFrame
) -> None:
    """Merge incrementally from the first date missing from the history or its quarantine, skipping earlier dates."""
    merged_days = set(map(str, warehouse.history(dimension).runs()))
    merged_days.intersection_update(
        warehouse.table(f"rejected_{dimension.name}").parts()
    )
    days = list(
        dropwhile(lambda day: str(day) in merged_days, distinct_days(snapshots))
    )
    merge_snapshots(warehouse, dimension, snapshots, days)


@dataclass(frozen=True)
class StagedWorkbooks:
    """Staging result: sheet ``rows``, paths and dates of ``readable`` workbooks, and the sorted ``days`` they cover."""

    rows: DataFrame
    readable: DataFrame
    days: list[date]


def stage_workbooks(
    warehouse: Warehouse, dimension: scd2.Dimension, files: DataFrame
) -> StagedWorkbooks:
    """Decode a dimension's workbooks once and record the unreadable ones."""
    return _stage_decoded(
        warehouse,
        dimension,
        materialize(decode_workbooks(files, WORKBOOK_FEEDS[dimension])),
    )


def _stage_decoded(
    warehouse: Warehouse, dimension: scd2.Dimension, decoded: DataFrame
) -> StagedWorkbooks:
    feed = WORKBOOK_FEEDS[dimension]
    status = get_workbook_status(decoded)
    readable_by_day = dict(
        status.groupBy("file_date").agg(bool_or(col("error").isNull())).collect()
    )
    unreadable = status.filter("error IS NOT NULL")
    warehouse.table(f"rejected_{dimension.name}_workbooks").overwrite_parts(
        unreadable, col("file_date"), readable_by_day
    )
    days = sorted(filter(readable_by_day.get, readable_by_day))
    return StagedWorkbooks(
        extract_sheet_rows(decoded, feed), status.filter("error IS NULL"), days
    )


def merge_workbooks(
    warehouse: Warehouse, dimension: scd2.Dimension, files: DataFrame
) -> None:
    """Merge the landed workbooks. Dates with no readable workbook are skipped to avoid deleting all keys."""
    merge_decoded_workbooks(
        warehouse,
        dimension,
        materialize(decode_workbooks(files, WORKBOOK_FEEDS[dimension])),
    )


def merge_decoded_workbooks(
    warehouse: Warehouse, dimension: scd2.Dimension, decoded: DataFrame
) -> None:
    """Merge the materialized output of :func:`decode_workbooks`. See :func:`merge_workbooks`."""
    staged = _stage_decoded(warehouse, dimension, decoded)
    merge_snapshots(
        warehouse,
        dimension,
        staged.rows.withColumnRenamed("file_date", "snapshot_date"),
        staged.days,
    )


def merge_changed_workbooks(
    warehouse: Warehouse, dimension: scd2.Dimension, files: DataFrame
) -> None:
    """Merge from the first date whose workbooks changed since the last call. Earlier workbooks are not decoded.

    The checksum partition is named after the history's last write, so a write by another job invalidates it.
    """
    history_table = warehouse.history(dimension).table
    checksum_table = warehouse.table(f"merged_{dimension.name}_workbooks")
    workbooks = loadable_files(files, WORKBOOK_FEEDS[dimension])
    checksums = workbooks.groupBy("file_date").agg(
        bit_xor(xxhash64("file_path", "content")).alias("checksum")
    )
    if checksum_table.parts() == [str(history_table.last_write())]:
        changed_days = distinct_days(
            anti_join(checksums, checksum_table.read(), checksums.columns), "file_date"
        )
        workbooks = workbooks.filter(
            col("file_date") >= day_literal(min(changed_days, default=date.max))
        )
    merge_workbooks(warehouse, dimension, workbooks)
    checksum_table.overwrite(checksums, str(history_table.last_write()))


def scan_terminals_xlsx(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Decode all landed terminal workbooks into rows, and record the unreadable ones."""
    files = read_table(spark, data_dir, "landing_files")
    return stage_workbooks(Warehouse(spark, warehouse_dir), TERMINALS, files).rows


def scan_blacklist_xlsx(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Decode all landed blacklist workbooks into rows, and record the unreadable ones."""
    files = read_table(spark, data_dir, "landing_files")
    return stage_workbooks(Warehouse(spark, warehouse_dir), BLACKLIST, files).rows


def scd2_clients(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update the client SCD2 history from daily source table snapshots, skipping dates already merged."""
    warehouse = Warehouse(spark, warehouse_dir)
    snapshots = conform_by_name(
        read_export(spark, data_dir, "client_snapshots"),
        SOURCE_TABLES["client_snapshots"],
    )
    merge_new_days(warehouse, CLIENTS, snapshots)
    return scd2.cast_validity_to_string(warehouse.history(CLIENTS).read())


def scd2_terminals(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update the terminal SCD2 history from the landed daily workbooks."""
    warehouse = Warehouse(spark, warehouse_dir)
    merge_changed_workbooks(
        warehouse, TERMINALS, read_table(spark, data_dir, "landing_files")
    )
    return scd2.cast_validity_to_string(warehouse.history(TERMINALS).read())


def scd2_blacklist(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update the passport blacklist SCD2 history from the landed daily workbooks."""
    warehouse = Warehouse(spark, warehouse_dir)
    merge_changed_workbooks(
        warehouse, BLACKLIST, read_table(spark, data_dir, "landing_files")
    )
    return scd2.cast_validity_to_string(warehouse.history(BLACKLIST).read())


def diff_first_snapshot(
    history: DataFrame, snapshots: DataFrame, dimension: scd2.Dimension
) -> DataFrame:
    """Diff the earliest snapshot against a history that does not yet include any of the snapshots."""
    days = distinct_days(snapshots)[:1]
    baseline = scd2.get_active_versions(history, run_time(days[0])) if days else None
    return scd2.diff_snapshots(baseline, snapshots, dimension, days)


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the terminal inserts, updates and deletes from merging the first snapshot into the legacy history."""
    history = read_table(spark, data_dir, "terminal_history")
    changes = diff_first_snapshot(
        history, read_snapshots(spark, data_dir, TERMINALS), TERMINALS
    )
    return changes.select(TERMINALS.key, "change_type", *TERMINALS.tracked)


def adopt_terminal_history(warehouse: Warehouse, versions: DataFrame) -> None:
    """Import a legacy terminal history as is, unless the warehouse already has one."""
    history = warehouse.history(TERMINALS)
    if not history.table.parts():
        history.replace(versions)


def merge_into_stored_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge only the first snapshot into the legacy terminal history."""
    warehouse = Warehouse(spark, warehouse_dir)
    adopt_terminal_history(warehouse, read_table(spark, data_dir, "terminal_history"))
    snapshots = read_table(spark, data_dir, "terminal_snapshots")
    merge_snapshots(warehouse, TERMINALS, snapshots, distinct_days(snapshots)[:1])
    return scd2.cast_validity_to_string(warehouse.history(TERMINALS).read())
