"""Alerts for spikes in a terminal's decline rate, such as during a card-testing attack."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_contains, col, explode, lit
from pyspark.sql.streaming import StreamingQuery

from fraudmart.functions.operations import activity_counts
from fraudmart.functions.times import day_array, moment, run_time, time_slot
from fraudmart.operators.skew import spread
from fraudmart.operators.snapshots import distinct_days
from fraudmart.sources.tables import stream_table
from fraudmart.storage.scratch import materialize
from fraudmart.streaming.batches import DailyTable, start
from fraudmart.warehouse import Warehouse

SPIKE_WINDOW = timedelta(hours=1)
SPIKE_SLIDE = timedelta(minutes=20)
WATERMARK_DELAY = timedelta(minutes=30)
MIN_DECLINES = 3

ONE_DAY = timedelta(days=1)
WINDOW_KEY_COLUMNS = ("terminal", "window_start")


def is_monitored() -> Column:
    """Return whether a row has a terminal and an event time before its file's cut-off.

    A later timestamp would advance the watermark and finalize all windows at once.
    """
    return (
        (col("terminal") != "") & (col("trans_date") < run_time(col("file_date")))
    ).eqNullSafe(True)


def spike_hours(slot_counts: DataFrame) -> DataFrame:
    """Return the one-hour sliding windows where a terminal has at least three declines and a decline rate above 50%.

    Slots are shuffled before being exploded into windows. Even the busiest terminal has only a fixed number
    of slots per day, which limits skew.
    """
    by_terminal = spread(slot_counts, slot_counts.count(), "terminal")
    window_starts = [
        col("window_start") - offset * SPIKE_SLIDE
        for offset in range(SPIKE_WINDOW // SPIKE_SLIDE)
    ]
    window_counts = (
        by_terminal.withColumn("window_start", explode(array(*window_starts)))
        .groupBy(*WINDOW_KEY_COLUMNS)
        .agg(*_count_aggregates())
    )
    return window_counts.filter(
        f"declines >= {MIN_DECLINES} AND 2 * declines > operations"
    )


def start_decline_spikes(
    warehouse: Warehouse, transactions: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain ``spike_hours`` from counts per terminal and 20-minute slot, so that late rows are always counted.

    Unmonitored rows are written to ``unmonitored_transactions``.
    """
    slots_table, spikes_table = (
        DailyTable(warehouse, name, "window_start")
        for name in ("seen_terminal_slots", "spike_hours")
    )
    slot_start = moment(datetime.min) + time_slot(col("trans_date"), SPIKE_SLIDE) * lit(
        SPIKE_SLIDE
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.table("unmonitored_transactions").overwrite_parts(
            batch_df.filter(~is_monitored()), str(batch_id)
        )
        by_slot = batch_df.filter(is_monitored()).groupBy(
            "terminal", slot_start.alias("window_start")
        )
        batch_counts = materialize(
            by_slot.agg(*activity_counts(), F.max("trans_date").alias("last_dt"))
        )
        days = distinct_days(batch_counts, slots_table.day)
        counts = slots_table.read(days).unionByName(batch_counts)
        range_partitioned = spread(
            counts, counts.count(), "window_start", "terminal", by_range=True
        )
        merged = range_partitioned.groupBy(*WINDOW_KEY_COLUMNS).agg(
            *_count_aggregates(), F.max("last_dt").alias("last_dt")
        )
        slots_table.replace_days(merged, days, batch_id, by_time=True)

        # Include adjacent days because a window can span midnight.
        affected_days = sorted({*days, *(day - ONE_DAY for day in days)})
        spikes = spike_hours(
            slots_table.read({*affected_days, *(day + ONE_DAY for day in days)})
        )
        spikes_table.replace_days(
            spikes.filter(array_contains(day_array(affected_days), spikes_table.day)),
            affected_days,
            batch_id,
        )

    return start(warehouse, "spike_hours", transactions, merge_batch, trigger_interval)


def get_finalized_spikes(
    warehouse: Warehouse, watermark_delay: timedelta = WATERMARK_DELAY
) -> DataFrame:
    """Return the spikes whose window ended at least ``watermark_delay`` before the latest event time."""
    slots_table = DailyTable(warehouse, "seen_terminal_slots", "window_start")
    max_event_time = (
        slots_table.read(slots_table.days()[-1:]).select(F.max("last_dt")).scalar()
    )
    return (
        warehouse.table("spike_hours")
        .read()
        .filter(
            col("window_start") + (SPIKE_WINDOW + watermark_delay) <= max_event_time
        )
    )


def _count_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("operations", "declines")]


def stream_decline_spikes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return an alert for each finalized one-hour sliding window in which a terminal declined most operations."""
    warehouse = Warehouse(spark, warehouse_dir)
    start_decline_spikes(
        warehouse, stream_table(spark, data_dir, "card_transactions")
    ).awaitTermination()
    return get_finalized_spikes(warehouse)
