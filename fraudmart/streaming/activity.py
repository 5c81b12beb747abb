"""Streaming terminal and card metrics. Each micro-batch is aggregated and then merged into the stored aggregates."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date
from pyspark.sql.streaming import StreamingQuery

from fraudmart.functions.operations import (
    accepted_total,
    activity_counts,
    activity_sums,
    total,
)
from fraudmart.functions.times import hour_start, time_slot
from fraudmart.operators.sessions import with_session_start
from fraudmart.operators.snapshots import distinct_days
from fraudmart.rules.evidence import to_operations
from fraudmart.sources.tables import stream_table
from fraudmart.streaming.batches import DailyTable, is_on_time, start
from fraudmart.warehouse import Warehouse

BURST_GAP = timedelta(minutes=20)
MAX_NORMAL_BURST_SIZE = 3


def start_terminal_hours(
    warehouse: Warehouse, transactions: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain ``terminal_hours``: on-time operations, declines and accepted amount per terminal and clock hour."""
    hours_table = DailyTable(warehouse, "terminal_hours", "window_start")
    group_keys = ["terminal", "window_start"]

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        days = distinct_days(batch_df, hours_table.day)
        batch_totals = batch_df.groupBy(*group_keys).agg(
            *activity_counts(), accepted_total().alias("accepted_amt")
        )
        merged = (
            hours_table.read(days)
            .unionByName(batch_totals)
            .groupBy(*group_keys)
            .agg(*activity_sums("accepted_amt"))
        )
        hours_table.replace_days(merged, days, batch_id)

    operations = to_operations(transactions.filter(is_on_time())).filter(
        "terminal IS NOT NULL"
    )
    hourly = operations.select(
        "terminal",
        hour_start(col("trans_date")).alias("window_start"),
        "amt",
        "oper_result",
    )
    return start(warehouse, "terminal_hours", hourly, merge_batch, trigger_interval)


def start_card_bursts(
    warehouse: Warehouse, transactions: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain ``card_bursts`` by sessionizing each card's on-time operations with a maximum gap of 20 minutes.

    Sessions of every size are stored, because a later row can extend one or merge two. They are partitioned
    by end date, so sessions that ended well before a batch's earliest row are not read again.
    """
    bursts_table = DailyTable(warehouse, "card_bursts", "end_dt")
    event_time = col("trans_date")
    time_bounds = [
        F.min(event_time).alias("start_dt"),
        F.max(event_time).alias("end_dt"),
    ]

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        first_day = (
            batch_df.agg(to_date(F.min(event_time) - BURST_GAP)).first()[0] or date.max
        )
        days = [day for day in bursts_table.days() if day >= first_day]
        by_slot = batch_df.groupBy(
            "card_key", time_slot(event_time, BURST_GAP).alias("slot")
        )
        batch_totals = by_slot.agg(
            *time_bounds, *activity_counts(), total("amt").alias("total_amt")
        ).drop("slot")
        merged = (
            with_session_start(
                bursts_table.read(days).unionByName(batch_totals), "card_key", BURST_GAP
            )
            .groupBy("card_key", col("session_start").alias("start_dt"))
            .agg(F.max("end_dt").alias("end_dt"), *activity_sums("total_amt"))
        )
        bursts_table.replace_days(merged, days, batch_id)

    operations = to_operations(transactions.filter(is_on_time())).filter(
        "card_key IS NOT NULL"
    )
    return start(
        warehouse,
        "card_bursts",
        operations.select("card_key", event_time, "amt", "oper_result"),
        merge_batch,
        trigger_interval,
    )


def stream_terminal_declines(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count operations and declines per terminal and hour from the transaction stream."""
    warehouse = Warehouse(spark, warehouse_dir)
    start_terminal_hours(
        warehouse, stream_table(spark, data_dir, "card_transactions")
    ).awaitTermination()
    return warehouse.table("terminal_hours").read()


def stream_card_bursts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Detect bursts of more than three operations in quick succession on a card from the transaction stream."""
    warehouse = Warehouse(spark, warehouse_dir)
    start_card_bursts(
        warehouse, stream_table(spark, data_dir, "card_transactions")
    ).awaitTermination()
    return (
        warehouse.table("card_bursts")
        .read()
        .filter(col("operations") > MAX_NORMAL_BURST_SIZE)
    )
