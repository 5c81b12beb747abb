"""The nightly pipeline, from landed files and source tables to the fraud report."""

import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    explode,
    greatest,
    lit,
    sort_array,
    to_date,
)

from fraudmart.functions.times import day_array, day_literal, is_in_days
from fraudmart.history.dimensions import CLIENTS
from fraudmart.history.merges import (
    WORKBOOK_FEEDS,
    merge_decoded_workbooks,
    merge_snapshots,
)
from fraudmart.operators.scd2 import Dimension
from fraudmart.operators.snapshots import distinct_days, latest_snapshot
from fraudmart.plans.loads import load_transaction_files, refresh, stage_clients
from fraudmart.plans.report import publish_days, stored_owners
from fraudmart.rules.rulebook import BUILT_IN_RULES, Rule
from fraudmart.session import run_concurrently
from fraudmart.sources.landing import archive_path, loadable_files
from fraudmart.sources.tables import read_export, read_table
from fraudmart.sources.workbooks import decode_workbooks
from fraudmart.storage.scratch import materialize
from fraudmart.warehouse import Warehouse

log = logging.getLogger(__name__)


def run_nightly_batches(
    warehouse: Warehouse,
    landing: DataFrame,
    cards: DataFrame,
    accounts: DataFrame,
    clients: DataFrame,
    rules: Sequence[Rule] = BUILT_IN_RULES,
    until: date = date.max,
    as_one_night: bool = False,
    join_owners: Callable[[Warehouse], DataFrame] = stored_owners,
) -> list[date]:
    """Ingest the unarchived files in ``landing`` dated up to ``until``, and return the run dates processed.

    All pending dates are loaded together, in one pass over the files. Then, for each date in order, the rules
    are evaluated against the warehouse as of that date and its files are archived, which marks the run as
    complete. Every step is idempotent, so repeating the call resumes an interrupted run. Archiving copies the
    files: the landing folder is never modified, and archived files can safely be removed from it.

    A late-arriving file is applied under its own date: transactions are added to that day's batch, and a
    workbook corrects the history from that day on. The runs since then are re-evaluated, and any new alerts
    are reported with the first pending run, or with the last completed one if none is pending.

    With ``as_one_night``, only the run for ``until`` is evaluated, on all files landed by then. Calls with the same
    cards and accounts can reuse their join through ``join_owners``, which is called after both are refreshed.
    """
    completed_dates = warehouse.finished_days()
    last_completed = max(completed_dates, default=date.min)
    files, dates_by_feed = _find_unarchived_files(warehouse, landing, until)
    dates = sorted(set().union(*dates_by_feed.values()))
    if not dates:
        return []
    pending_dates = [day for day in dates if day > last_completed]
    run_dates = (
        [max(until, last_completed)]
        if as_one_night
        else pending_dates or [last_completed]
    )
    rerun_dates = (
        []
        if as_one_night
        else [day for day in completed_dates if dates[0] <= day < run_dates[0]]
    )

    # Late files are archived by this call's first commit, so a retry before then reuses the same partition name.
    archive = warehouse.table("archived_files")
    late_suffix = f"late{len(archive.parts())}"
    archive_suffix = f"_{late_suffix}" if run_dates == [last_completed] else ""
    partition_names = {
        run_date: f"{run_date}{archive_suffix}" for run_date in run_dates
    }
    partition = concat(
        greatest("file_date", day_literal(run_dates[0])).cast("string"),
        lit(archive_suffix),
    )
    run_concurrently(
        warehouse.spark,
        lambda: refresh(warehouse, "cards", cards),
        lambda: refresh(warehouse, "accounts", accounts),
        lambda: _merge_clients(warehouse, clients, run_dates),
        lambda: load_transaction_files(warehouse, files, pending_dates, late_suffix),
        *(
            partial(
                _merge_workbooks,
                warehouse,
                dimension,
                files,
                dates_by_feed.get(feed, []),
                partition,
                [*partition_names.values()],
            )
            for dimension, feed in WORKBOOK_FEEDS.items()
        ),
    )

    def archive_run_files(run_date: date) -> None:
        archive.overwrite_parts(
            files.filter(partition == partition_names[run_date]).select(
                "*", archive_path()
            ),
            partition_names[run_date],
        )

    publish_days(
        warehouse,
        rerun_dates + run_dates,
        rules,
        archive_run_files,
        first_open=run_dates[0],
        join_owners=join_owners,
    )
    return run_dates


def _find_unarchived_files(
    warehouse: Warehouse, landing: DataFrame, until: date
) -> tuple[DataFrame, dict[str, list[date]]]:
    """Return the files to ingest and their dates by feed. Only paths are compared, so archived content is not read.

    Every load would recompute the anti join with the archive, so it is applied only if it excludes a file.
    """
    landed_df = loadable_files(landing).filter(col("file_date") <= day_literal(until))
    archived_df = (
        warehouse.table("archived_files")
        .read()
        .select("file_path", lit(True).alias("is_archived"))
    )
    grouped = landed_df.join(archived_df, "file_path", "left").groupBy(
        "feed", "is_archived"
    )
    feed_rows = grouped.agg(
        sort_array(collect_set("file_date")).alias("dates")
    ).collect()
    dates_by_feed = {row.feed: row.dates for row in feed_rows if not row.is_archived}
    files_df = (
        landed_df.join(archived_df, "file_path", "left_anti")
        if any(row.is_archived for row in feed_rows)
        else landed_df
    )
    return (
        files_df.filter(
            is_in_days("file_date", sorted(set().union(*dates_by_feed.values())))
        ),
        dates_by_feed,
    )


def _merge_clients(
    warehouse: Warehouse, source: DataFrame, run_dates: Sequence[date]
) -> None:
    """Merge the source client table into the history as of the first pending run.

    The source holds only its current state, so later runs would find no changes. Pending runs that were merged
    before an interruption are merged again, so that the history can be rewritten from an earlier date.
    """
    days = sorted(
        {run_dates[0], *set(run_dates).intersection(warehouse.history(CLIENTS).runs())}
    )
    staged_df = stage_clients(warehouse, source).read()
    merge_snapshots(
        warehouse,
        CLIENTS,
        staged_df.withColumn("snapshot_date", explode(day_array(days))),
        days,
    )


def _merge_workbooks(
    warehouse: Warehouse,
    dimension: Dimension,
    files: DataFrame,
    dates: Sequence[date],
    part: Column,
    names: Sequence[str],
) -> None:
    """Merge workbooks from the first of the sorted ``dates`` onward, replaying those archived for the days since.

    Decoding is slow, so a workbook's cells are cached under its archive partition name: ``part``, which evaluates
    to one of ``names``. Only partitions archived without cached cells are decoded again.

    Backfilled days are skipped: they were merged from a full snapshot, which one branch's workbook must not replace.
    """
    backfill_end = max(warehouse.backfilled_days(), default=date.min)
    if dates and dates[0] <= backfill_end:
        log.warning(
            "%s workbooks dated up to the backfill of %s are archived unmerged",
            dimension.name,
            backfill_end,
        )
    start_date = min((day for day in dates if day > backfill_end), default=date.max)
    feed = WORKBOOK_FEEDS[dimension]
    is_in_range = col("file_date") >= day_literal(start_date)
    archive = warehouse.table("archived_files")
    cell_cache = warehouse.table(f"decoded_{dimension.name}_workbooks")
    cell_cache.overwrite_parts(
        decode_workbooks(files.filter(is_in_range), feed), part, names
    )

    archived_partitions = {name for name in archive.parts() if name >= str(start_date)}
    decoded_df = cell_cache.read_parts([*archived_partitions, *names]).filter(
        is_in_range
    )
    if uncached_partitions := archived_partitions.difference(cell_cache.parts()):
        decoded_df = decoded_df.unionByName(
            materialize(
                decode_workbooks(
                    archive.read_parts(uncached_partitions).filter(is_in_range), feed
                )
            )
        )
    merge_decoded_workbooks(warehouse, dimension, decoded_df)


def _read_source_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {
        "cards": read_export(spark, folder, "cards"),
        "accounts": read_export(spark, folder, "accounts"),
        "clients": latest_snapshot(read_export(spark, folder, "client_snapshots")),
    }


def nightly_run(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run all loads, merges and rules on the landed files and source tables, then archive the files."""
    warehouse = Warehouse(spark, warehouse_dir)
    run_nightly_batches(
        warehouse,
        read_table(spark, data_dir, "landing_files"),
        **_read_source_tables(spark, data_dir),
    )
    return warehouse.table("fraud_report").read()


def late_file_catch_up(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Replay the nightly runs in file arrival order, so that late files are reported with the next run.

    Each run reads only its own files, as those of earlier runs are already archived. All runs load the same
    source tables, so the client snapshot and the card-to-account join are each computed once.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    files_df = loadable_files(read_table(spark, data_dir, "landing_files"))
    sources = _read_source_tables(spark, data_dir)
    files_by_run_df = materialize(
        files_df.withColumn("night", greatest("file_date", to_date("landed_at"))),
        "night",
    )
    shared_sources = sources | {"clients": materialize(sources["clients"])}
    get_cached_owners = cache(lambda wh: materialize(stored_owners(wh)))
    for run_date in distinct_days(files_by_run_df, "night"):
        landed_df = files_by_run_df.filter(col("night") == day_literal(run_date))
        run_nightly_batches(
            warehouse,
            landed_df,
            **shared_sources,
            until=run_date,
            as_one_night=True,
            join_owners=get_cached_owners,
        )
    return warehouse.table("fraud_report").read()
