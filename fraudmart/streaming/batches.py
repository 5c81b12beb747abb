"""Shared streaming utilities: query startup and tables with exactly-once micro-batch writes.

Jobs that must count every row keep their state in date-partitioned warehouse tables instead of using a
watermark. Files arrive days late and out of order, and a watermark would silently drop their rows.
A batch reads and rewrites only the affected days.
"""

from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat_ws, datediff, lit, to_date
from pyspark.sql.streaming import StreamingQuery

from fraudmart.operators.joins import anti_join
from fraudmart.operators.snapshots import distinct_days
from fraudmart.storage.folders import Folder
from fraudmart.storage.scratch import materialize, short_lived_scratch
from fraudmart.storage.table import grouped_by_part
from fraudmart.warehouse import Warehouse

MAX_LATENESS_DAYS = 3
UNDATED = date(1900, 1, 1)

BatchHandler = Callable[[DataFrame, int], None]


class CheckpointError(RuntimeError):
    """Raised when a stream's checkpoint is behind its output tables."""


def start(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    handler: BatchHandler,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its ID to ``handler``, or resume it from its checkpoint.

    A batch runs every ``trigger_interval``, such as ``"1 hour"``. Without an interval, the query processes all
    available data and stops.

    Tables identify batches by ID. A lost or stale checkpoint would reuse an old ID for new rows, which would then
    be skipped as a replay. The job therefore records the batches it has started and rejects such a checkpoint.
    """
    checkpoint = Folder(
        warehouse.spark.sparkContext, f"{warehouse.root}/checkpoints/{name}"
    )
    started_batches = Folder(
        warehouse.spark.sparkContext, f"{warehouse.root}/begun_batches/{name}"
    )
    last_planned_id = max(
        (
            int(path.removeprefix("offsets/"))
            for path in checkpoint.glob("offsets/[0-9]*")
        ),
        default=-1,
    )
    if started_batches.glob(str(last_planned_id + 1)):
        raise CheckpointError(
            f"restore the checkpoint {checkpoint.url}, or run the stream into a new warehouse"
        )

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        started_batches.make_folder(str(batch_id))
        with short_lived_scratch(warehouse.spark):
            handler(batch_df, batch_id)

    writer = stream.writeStream.foreachBatch(run_batch).option(
        "checkpointLocation", checkpoint.url
    )
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    ).start()


def is_on_time() -> Column:
    """Return whether an operation occurred on its file date or up to three days earlier. Never null."""
    return (
        datediff("file_date", to_date("trans_date"))
        .between(0, MAX_LATENESS_DAYS)
        .eqNullSafe(True)
    )


class DailyTable:
    """A warehouse table with partitions named ``<day>_<batch>``, where the day comes from the ``time`` column.

    Writes are idempotent: each one also commits an empty marker partition for its batch. If Spark replays
    the batch after a restart, the write finds the marker and is skipped.
    """

    def __init__(self, warehouse: Warehouse, name: str, time: str):
        self._table = warehouse.table(name)
        self.day = coalesce(to_date(time), lit(UNDATED))

    def days(self, batch_id: int | None = None) -> list[date]:
        """List all stored days, or only those stored under ``batch_id``."""
        return sorted(
            {day for _, day, batch in self._parts() if batch_id in (None, batch)}
        )

    def read(
        self, days: Collection[date], without_batch: int | None = None
    ) -> DataFrame:
        """Read the rows for ``days``, optionally excluding one batch."""
        partitions = self._parts()
        return self._table.read_parts(
            name
            for name, day, batch in partitions
            if day in days and batch != without_batch
        )

    def read_batch(self, batch_id: int) -> DataFrame:
        return self._table.read_parts(
            name for name, _, batch in self._parts() if batch == batch_id
        )

    def append(self, df: DataFrame, batch_id: int) -> None:
        self._write_once(df, batch_id, [], batch_id)

    def append_unseen(self, df: DataFrame, batch_id: int) -> None:
        """Append the rows that are not in the table yet. ``df`` must already be deduplicated."""
        if self.days():
            df = materialize(df)
            df = anti_join(
                df, self.read(distinct_days(df, self.day)), self._table.schema.names
            )
        self.append(df, batch_id)

    def replace_days(
        self,
        df: DataFrame,
        days: Collection[date],
        batch_id: int,
        by_time: bool = False,
    ) -> None:
        """Overwrite ``days`` with ``df``. The rows combine many batches, so they are stored under batch 0.

        Set ``by_time`` to skip the shuffle when ``df`` is already partitioned by time.
        """
        self._write_once(df, 0, self._parts_of(days), batch_id, by_time)

    def replace_rows(self, old_df: DataFrame, new_df: DataFrame, batch_id: int) -> None:
        """Replace the stored rows in ``old_df`` with ``new_df``. Both must already be deduplicated.

        Only days with deleted rows are rewritten.
        """
        columns = self._table.schema.names
        signed_rows = old_df.withColumn("change", lit(-1)).unionByName(
            new_df.withColumn("change", lit(1))
        )
        changes = materialize(
            signed_rows.groupBy(*columns)
            .agg(F.sum("change").alias("change"))
            .filter("change != 0")
        )
        inserts, deletes = (
            changes.filter(condition).select(*columns)
            for condition in ("change > 0", "change < 0")
        )
        days = distinct_days(deletes, self.day)
        merged = anti_join(self.read(days), deletes, columns).unionByName(inserts)
        self._write_once(merged, batch_id, self._parts_of(days), batch_id)

    def _parts_of(self, days: Collection[date]) -> list[str]:
        return [name for name, day, _ in self._parts() if day in days]

    def _write_once(
        self,
        df: DataFrame,
        partition_batch_id: int,
        replaced_partitions: list[str],
        batch_id: int,
        by_time: bool = False,
    ) -> None:
        batch_marker = f"done_{batch_id}"
        if batch_marker not in self._table.parts():
            partition = concat_ws("_", self.day, lit(partition_batch_id))
            self._table.overwrite_parts(
                df if by_time else grouped_by_part(df, self.day),
                partition,
                [*replaced_partitions, batch_marker],
            )

    def _parts(self) -> list[tuple[str, date, int]]:
        parsed_names = [(name, *name.split("_")) for name in self._table.parts()]
        return [
            (name, date.fromisoformat(day), int(batch))
            for name, day, batch in parsed_names
            if day != "done"
        ]
