"""SCD Type 2 history stored in a warehouse table."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    lit,
    try_element_at,
    when,
)

from fraudmart.functions.times import (
    RUN_TIME_OF_DAY,
    day_array,
    first_run_after,
    moment,
    run_time,
)
from fraudmart.operators import scd2
from fraudmart.storage.table import Table

OPEN_PART = "open"


class StaleRunError(ValueError):
    """Raised when a merge is requested for a date earlier than runs already in the history."""


class History:
    """An SCD2 table with open versions in one partition and closed versions partitioned by their closing run date.

    A merge reads and rewrites only the open partition, so its cost scales with the size of the dimension
    rather than the length of its history. Each change to the history is a single atomic write.
    """

    def __init__(self, table: Table, dimension: scd2.Dimension):
        self.dimension = dimension
        self.table = table

    def read(self) -> DataFrame:
        """Return all versions."""
        return self.table.read()

    def current(self) -> DataFrame:
        """Return the open, non-deleted versions without the validity columns."""
        versions = self.table.read_parts([OPEN_PART])
        return versions.filter(scd2.is_open() & (col("deleted_flg") == 0)).select(
            *self.dimension.schema.names
        )

    def since_run(self, run_date: date) -> DataFrame:
        """Return a superset of the versions still valid at the ``run_date`` run, pruning older partitions."""
        return self.table.read(
            lambda partition: partition == OPEN_PART or partition > run_date.isoformat()
        )

    def after_run(self, run_date: date, prior_dates: Sequence[date] = ()) -> DataFrame:
        """Return the result of :meth:`current` as of the end of the ``run_date`` run.

        If sorted ``prior_dates`` are given, also include the versions current after those runs. Each version then
        appears once, with a ``runs`` array holding the 1-based indices of the runs after which it was current.
        """
        if not prior_dates:
            return scd2.get_active_versions(
                self.since_run(run_date), run_time(run_date)
            ).select(*self.dimension.schema.names)
        validity_checks = (
            run_time(run).between(col("effective_from"), col("effective_to"))
            for run in [*prior_dates, run_date]
        )
        run_numbers = array_compact(
            array(
                *(
                    when(is_valid, run_no)
                    for run_no, is_valid in enumerate(validity_checks, 1)
                )
            )
        )
        versions = self.since_run(prior_dates[0]).filter(col("deleted_flg") == 0)
        return versions.select(
            *self.dimension.schema.names, run_numbers.alias("runs")
        ).filter("size(runs) > 0")

    def runs(self) -> list[date]:
        """Return the merged run dates in ascending order."""
        return [
            date.fromisoformat(partition)
            for partition in self.table.parts()
            if partition != OPEN_PART
        ]

    def refuse_stale(self, run_dates: Sequence[date]) -> None:
        """Raise :class:`StaleRunError` if the history has a later run that is not in the sorted ``run_dates``."""
        later_runs = [
            run for run in self.runs() if run > run_dates[0] and run not in run_dates
        ]
        if later_runs:
            raise StaleRunError(
                f"cannot merge {run_dates[0]}: the {self.dimension.name} history reaches {later_runs[-1]}"
            )

    def merge(
        self, snapshots: DataFrame, run_dates: Sequence[date], legacy: bool = False
    ) -> None:
        """Merge the snapshots for the sorted ``run_dates``, each effective at its run time.

        The latest runs can be reprocessed. They are rolled back first, so merging the same snapshots is
        idempotent, and corrected snapshots produce the same history as if they had been merged originally.
        """
        self.refuse_stale(run_dates)
        rerun_dates = [run for run in self.runs() if run in run_dates]
        affected_partitions = [OPEN_PART, *run_dates]
        versions = self.table.read_parts(affected_partitions)
        if rerun_dates:
            versions = scd2.rollback_runs(versions, rerun_dates)
        merged = scd2.apply_snapshots(
            versions, snapshots, self.dimension, run_dates, legacy
        )
        closing_run = try_element_at(
            day_array(run_dates), first_run_after(col("effective_to"), run_dates)
        )
        self.table.overwrite_parts(
            merged,
            coalesce(closing_run.cast("string"), lit(OPEN_PART)),
            affected_partitions,
        )

    def replace(self, versions: DataFrame, run_dates: Sequence[date] = ()) -> None:
        """Overwrite the entire history with ``versions``, e.g. when migrating from another system.

        ``run_dates`` are recorded as already merged. The next merge moves closed versions out of the open partition.
        """
        self.table.overwrite(versions, OPEN_PART, run_dates)

    def roll_back(self, timestamp: datetime) -> None:
        """Roll back every merge after ``timestamp`` so that those dates can be reprocessed."""
        retained_runs = [
            run for run in self.runs() if run <= (timestamp - RUN_TIME_OF_DAY).date()
        ]
        self.replace(scd2.roll_back(self.read(), moment(timestamp)), retained_runs)
