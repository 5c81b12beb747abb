"""Point-in-time queries on the terminal dimension."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    lead,
    least,
    lit,
    sequence,
    struct,
    to_date,
    when,
    year,
)

from fraudmart.functions.times import (
    TIMESTAMP_RESOLUTION,
    last_run_day,
    latest_day_up_to,
    moment,
    run_time,
)
from fraudmart.history.dimensions import TERMINALS, read_snapshots
from fraudmart.operators.conform import nullify_empty_strings
from fraudmart.operators.joins import skew_aware_join
from fraudmart.operators.scd2 import get_active_versions
from fraudmart.operators.snapshots import distinct_days
from fraudmart.sources.tables import read_table

DEFAULT_AS_OF_TIMES = (
    datetime(2023, 12, 31, 21, 59),
    datetime(2024, 1, 31, 22),
    datetime(2024, 2, 22, 12),
)
DAY = timedelta(days=1)
LAST_SECOND = DAY - timedelta(seconds=1)


def history_as_of(
    spark: SparkSession,
    data_dir: str,
    as_of_times: Sequence[datetime] = DEFAULT_AS_OF_TIMES,
) -> DataFrame:
    """Return the terminal versions active at each of ``as_of_times``, scanning the history once."""
    history = read_table(spark, data_dir, "terminal_history")
    exploded = history.withColumn("as_of", explode(array(*map(moment, as_of_times))))
    return get_active_versions(exploded, col("as_of")).select(
        "as_of", *TERMINALS.schema.names
    )


def with_terminal_as_of(
    transactions: DataFrame, history: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Enrich transactions with the terminal type and city as of the transaction time, plus the lookup source.

    Transactions before the first snapshot's run use the history. All others use the snapshot in effect at the time.
    """
    days = distinct_days(snapshots)
    txns = nullify_empty_strings(
        transactions.select("trans_id", "trans_date", "terminal")
    )
    is_before_first_run = col("trans_date") < run_time(days[0]) if days else lit(True)
    location = struct("terminal_type", "terminal_city").alias("place")

    snapshot_locations = snapshots.groupBy(
        col("terminal_id").alias("terminal"), "snapshot_date"
    ).agg(F.max(location).alias("place"))
    recent_txns = (
        txns.filter(~is_before_first_run | col("trans_date").isNull())
        if days
        else txns.limit(0)
    )
    dated_txns = recent_txns.withColumn(
        "snapshot_date", latest_day_up_to(last_run_day(col("trans_date")), days)
    )
    from_snapshots = skew_aware_join(
        dated_txns, snapshot_locations, ["terminal", "snapshot_date"], "left"
    )

    early_txns = txns.filter(is_before_first_run)
    versions = nullify_empty_strings(history).filter("deleted_flg = 0")
    versions = versions.select(
        col("terminal_id").alias("terminal"), "effective_from", "effective_to", location
    )
    from_history = skew_aware_join(
        early_txns,
        _lookup_locations_as_of(early_txns, versions),
        ["terminal", "trans_date"],
        "left",
    )

    def tag_source(enriched: DataFrame, source: str) -> DataFrame:
        return enriched.select(
            *txns.columns,
            "place.*",
            when(col("place").isNotNull(), source).alias("found_in")
        )

    return tag_source(from_snapshots, "snapshot").unionByName(
        tag_source(from_history, "history")
    )


def _lookup_locations_as_of(transactions: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the maximum ``place`` among the versions valid at each (terminal, trans_date) in ``transactions``.

    Validity intervals are first clipped to the days with transactions, collapsing all versions that span a whole
    day into one row. This limits join fan-out: a transaction joins only that row and the versions that start or
    end on its day, rather than the terminal's full history.
    """
    lookup_keys = (
        transactions.select("terminal", "trans_date")
        .dropna()
        .distinct()
        .withColumn("day", to_date("trans_date"))
    )
    midnight = col("day").cast("timestamp_ntz")
    start = greatest("effective_from", midnight)
    end = least("effective_to", midnight + DAY)
    daily_intervals = (
        skew_aware_join(
            versions.dropna(),
            lookup_keys.select("terminal", "day").distinct(),
            "terminal",
        )
        .filter(start <= end)
        .groupBy("terminal", "day", start.alias("start"), end.alias("end"))
        .agg(F.max("place").alias("place"))
    )
    matched = skew_aware_join(lookup_keys, daily_intervals, ["terminal", "day"]).filter(
        "trans_date BETWEEN start AND end"
    )
    return matched.groupBy("terminal", "trans_date").agg(F.max("place").alias("place"))


def enrich_terminal_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each card transaction with its terminal's type and city as of the transaction time."""
    return with_terminal_as_of(
        read_table(spark, data_dir, "card_transactions"),
        read_table(spark, data_dir, "terminal_history"),
        read_snapshots(spark, data_dir, TERMINALS),
    )


def count_active_terminals(history: DataFrame) -> DataFrame:
    """Count active terminals per city at the last second of each day on which any version starts.

    Counts are a running sum of +1/-1 events at interval boundaries, which avoids exploding each version
    into one row per day.
    """
    days = (
        history.select(to_date("effective_from").alias("as_of_day")).dropna().distinct()
    )
    city_window = Window.partitionBy("terminal_city").orderBy("day")
    running_counts = (
        _get_city_intervals(history)
        .selectExpr(
            "terminal_city", "stack(2, arrives, 1, departs, -1) AS (day, change)"
        )
        .groupBy("terminal_city", "day")
        .agg(F.sum("change").alias("change"))
        .withColumns(
            {
                "terminal_count": F.sum("change").over(city_window),
                "until": lead("day").over(city_window),
            }
        )
        .filter("terminal_count > 0")
    )
    max_year = days.select(year(F.max("as_of_day"))).scalar()
    bounded_counts = running_counts.withColumn(
        "last_year", least(year("until"), max_year)
    ).filter("year(day) <= last_year")
    return (
        bounded_counts.withColumn("year", explode(sequence(year("day"), "last_year")))
        .join(days.withColumn("year", year("as_of_day")), "year")
        .filter("as_of_day >= day AND as_of_day < until")
        .select("as_of_day", "terminal_city", "terminal_count")
    )


def _get_city_intervals(history: DataFrame) -> DataFrame:
    """Return non-overlapping ``[arrives, departs)`` date ranges when a terminal is active in a city at end of day."""
    start_date = to_date(
        col("effective_from") + (DAY - LAST_SECOND - TIMESTAMP_RESOLUTION)
    )
    end_date_exclusive = to_date(col("effective_to") - LAST_SECOND) + 1
    intervals = (
        nullify_empty_strings(history)
        .filter(
            "terminal_id IS NOT NULL AND deleted_flg = 0 AND effective_from <= effective_to"
        )
        .groupBy("terminal_id", "terminal_city", start_date.alias("arrives"))
        .agg(F.max(end_date_exclusive).alias("departs"))
    )
    window = Window.partitionBy("terminal_id", "terminal_city").orderBy("arrives")
    max_previous_end = F.max("departs").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return intervals.withColumn(
        "arrives", greatest("arrives", max_previous_end)
    ).filter("arrives < departs")


def active_terminals_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active terminals per city over time from the stored history."""
    return count_active_terminals(read_table(spark, data_dir, "terminal_history"))
