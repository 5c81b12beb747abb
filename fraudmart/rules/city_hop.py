"""Rule 3 (impossible travel): consecutive operations in different cities that are too close in time."""

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from fraudmart.functions.times import seconds_between
from fraudmart.history.dimensions import TERMINALS, read_current
from fraudmart.operators.joins import with_join_hint, skew_aware_join
from fraudmart.operators.rows import not_null_condition
from fraudmart.operators.sequences import NEXT, PREVIOUS, Windows, apply_per_key
from fraudmart.operators.skew import HotKeys, detect_hot_keys, get_task_count
from fraudmart.rules.evidence import (
    join_hits_to_holders,
    filter_by_run,
    read_holders,
    read_operations,
    get_run_columns,
    with_city,
)
from fraudmart.storage.scratch import materialize

HOP_LIMIT = timedelta(hours=1)
SWEEP_MINUTES = (5, 15, 30, 60, 120, 240)


def visits(
    operations: DataFrame, terminals: DataFrame, key: str = "card_key"
) -> DataFrame:
    """Return the operations that have a key, a timestamp and a known terminal, with the terminal's city.

    Other operations are dropped, so the visits on either side of them count as consecutive.
    """
    valid_df = operations.filter(not_null_condition(key, "trans_date"))
    located_df = filter_by_run(with_city(valid_df, terminals), col("run_no"))
    return located_df.select(
        key, "trans_id", "trans_date", "terminal", "city", *get_run_columns(located_df)
    )


def with_adjacent_visits(
    visited: DataFrame, key: str = "card_key", hot: HotKeys | None = None
) -> DataFrame:
    """Deduplicate the visits and add the city and time of the ``previous`` and ``next`` visit for the same key."""
    return apply_per_key(visited, key, partial(_link_adjacent_visits, key), hot)


def _link_adjacent_visits(key: str, visited: DataFrame, windows: Windows) -> DataFrame:
    partition_columns = [key, *get_run_columns(visited)]
    order_columns = ["trans_date", "trans_id", "terminal"]
    return windows.neighbours(
        windows.distinct(visited),
        partition_columns,
        order_columns,
        ["city", "trans_date"],
        PREVIOUS | NEXT,
    )


def build_card_journeys(
    operations: DataFrame, terminals: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Return every card's visits, each with its previous and next visit."""
    hot = detect_hot_keys(operations, "card_key") if hot is None else hot
    if get_task_count(operations.sparkSession, hot.all_rows) > 1:
        terminals = with_join_hint(terminals)
    return apply_per_key(
        operations,
        "card_key",
        partial(_link_adjacent_visits, "card_key"),
        hot,
        partial(visits, terminals=terminals),
    )


def travel_time(direction: str) -> Column:
    """Return the time gap to the ``previous`` or ``next`` visit if it was in another city, otherwise null."""
    adjacent_visit = col(direction)
    return when(
        adjacent_visit["city"] != col("city"),
        F.abs(adjacent_visit["trans_date"] - col("trans_date")),
    )


def shortest_travel_time() -> Column:
    return least(travel_time("previous"), travel_time("next"))


def hops(journeys_df: DataFrame, limit: timedelta = HOP_LIMIT) -> DataFrame:
    """Return the visits on both sides of each city change that took less than ``limit``."""
    return journeys_df.filter(shortest_travel_time() < limit).drop("previous", "next")


def aggregate_routes(journeys_df: DataFrame, limit: timedelta = HOP_LIMIT) -> DataFrame:
    """Aggregate the hops by origin and destination city."""
    gap_seconds = seconds_between(col("trans_date"), col("next.trans_date"))
    return (
        journeys_df.filter(travel_time("next") < limit)
        .groupBy(col("city").alias("from_city"), col("next.city").alias("to_city"))
        .agg(
            count("*").alias("hops"),
            count_distinct("card_key").alias("card_count"),
            F.min(gap_seconds).cast("double").alias("min_gap_seconds"),
            (F.sum(gap_seconds).cast("double") / count("*")).alias("mean_gap_seconds"),
        )
    )


def sweep_time_limits(
    journeys_df: DataFrame, limits_minutes: Sequence[int] = SWEEP_MINUTES
) -> DataFrame:
    """Count the visits and cards that each time limit would flag. All limits are evaluated in one pass."""
    card_counts_df = (
        journeys_df.withColumn("travel", shortest_travel_time())
        .groupBy("card_key")
        .agg(
            count("*").alias("visits"),
            *(
                count_if(col("travel") < timedelta(minutes=limit)).alias(
                    f"under_{limit}"
                )
                for limit in limits_minutes
            ),
        )
    )
    results = [
        struct(
            lit(limit).alias("limit_minutes"),
            zeroifnull(F.sum("visits")).alias("checked_rows"),
            zeroifnull(F.sum(f"under_{limit}")).alias("flagged_rows"),
            count_if(col(f"under_{limit}") > 0).alias("flagged_cards"),
        )
        for limit in limits_minutes
    ]
    return card_counts_df.agg(array(*results).alias("results")).select(
        inline("results")
    )


def read_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_card_journeys(
        read_operations(spark, data_dir), read_current(spark, data_dir, TERMINALS)
    )


def rule_city_hop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule 3: flag consecutive operations on one card in different cities less than an hour apart."""
    operations_df = read_operations(spark, data_dir)
    hot_keys = detect_hot_keys(operations_df, "card_key")
    journeys_df = build_card_journeys(
        operations_df, read_current(spark, data_dir, TERMINALS), hot_keys
    )
    return join_hits_to_holders(
        hops(journeys_df), read_holders(spark, data_dir), hot_keys
    )


def rule_city_hop_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply rule 3 across all of a client's cards, which also catches two cards used in different cities."""
    operations_df = read_operations(spark, data_dir)
    owners_df = with_join_hint(
        materialize(
            read_holders(spark, data_dir).select("card_key", "client_id").distinct()
        )
    )

    def with_client_id(df: DataFrame) -> DataFrame:
        return skew_aware_join(df, owners_df, "card_key")

    visits_df = visits(
        with_client_id(operations_df),
        with_join_hint(read_current(spark, data_dir, TERMINALS)),
        "client_id",
    )
    return hops(
        with_adjacent_visits(
            visits_df,
            "client_id",
            detect_hot_keys(operations_df, "client_id", with_client_id),
        )
    )


def card_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the evidence for rule 3: each operation with the city and time of the card's previous and next one."""
    return read_journeys(spark, data_dir).select(
        *("card_key", "trans_id", "trans_date", "terminal", "city"),
        col("previous.city").alias("prev_city"),
        col("previous.trans_date").alias("prev_date"),
        col("next.city").alias("next_city"),
        col("next.trans_date").alias("next_date"),
        (shortest_travel_time() < HOP_LIMIT).eqNullSafe(True).alias("city_conflict"),
    )


def city_hop_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rule 3 hits by city pair, to distinguish neighbouring towns from impossible travel."""
    return aggregate_routes(read_journeys(spark, data_dir))


def city_hop_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the operations and cards that rule 3 would flag at different time limits, for threshold tuning."""
    return sweep_time_limits(read_journeys(spark, data_dir))
