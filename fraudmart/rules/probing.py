"""Rule 4: amount probing (retrying with decreasing amounts until one is accepted) and related card-testing signals."""

from datetime import timedelta
from functools import reduce
from itertools import pairwise
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, count_if, explode, struct, when

from fraudmart.functions.operations import (
    ACCEPTED,
    DECLINED,
    activity_counts,
    is_accepted,
    is_declined,
    total,
)
from fraudmart.functions.times import time_slot
from fraudmart.operators.joins import skew_aware_join, bloom_filter_condition
from fraudmart.operators.rows import not_null_condition
from fraudmart.operators.sequences import NEXT, PREVIOUS, Windows, apply_per_key
from fraudmart.operators.skew import HotKeys, detect_hot_keys, get_task_count
from fraudmart.rules.evidence import (
    join_hits_to_holders,
    read_holders,
    read_operations,
    get_run_columns,
)
from fraudmart.schemas import TOTAL
from fraudmart.storage.scratch import materialize

PROBING_SPAN = timedelta(minutes=20)
PROBING_DECLINES = 3
MAX_NORMAL_OPERATIONS = 3

ATTEMPT_ORDER = ("trans_date", "trans_id", "amt", "oper_result")
OUTCOME_COLUMNS = ("trans_date", "amt", "oper_result")


def select_attempts(operations: DataFrame) -> DataFrame:
    """Select the columns that identify an attempt, dropping operations with a null card or timestamp."""
    columns = ["card_key", *ATTEMPT_ORDER, *get_run_columns(operations)]
    return operations.select(*columns).filter(
        not_null_condition("card_key", "trans_date")
    )


def filter_near_declines(
    attempts: DataFrame, declines: int, span: timedelta, row_count: int = 0
) -> DataFrame:
    """Keep the attempts in pairs of adjacent time slots where the card was declined at least ``declines`` times.

    Slots are ``span`` wide, so every sequence that matches the rule falls within such a pair. Slots are kept
    whole, so nothing is dropped between retained rows within ``span`` of each other. Declines are rare, so
    most of the table is filtered out before the sort and, when ``row_count`` is large, before the shuffle too.
    """
    keys = ["card_key", *get_run_columns(attempts)]
    slot = time_slot(col("trans_date"), span)
    slot_pairs = attempts.filter(is_declined()).select(
        *keys, explode(array(slot - 1, slot)).alias("first_slot")
    )
    candidate_pairs = (
        slot_pairs.groupBy(*keys, "first_slot").count().filter(col("count") >= declines)
    )
    candidate_slots = materialize(
        candidate_pairs.selectExpr(
            *keys, "explode(array(first_slot, first_slot + 1)) AS slot"
        )
    )
    with_slot = attempts.withColumn("slot", slot)
    if get_task_count(attempts.sparkSession, row_count) > 1:
        with_slot = with_slot.filter(
            bloom_filter_condition(with_slot, candidate_slots, *keys, "slot")
        )
    return skew_aware_join(
        with_slot, candidate_slots, [*keys, "slot"], "left_semi"
    ).drop("slot")


def successful_probes(
    operations: DataFrame,
    hot: HotKeys | None = None,
    declines: int = PROBING_DECLINES,
    span: timedelta = PROBING_SPAN,
) -> DataFrame:
    """Find accepted operations directly after ``declines`` declined ones, with decreasing amounts, all within ``span``."""
    keys = ["card_key", *get_run_columns(operations)]
    offsets = {f"back_{lag}": -lag for lag in range(declines, 0, -1)}
    sequence = [*map(col, offsets), struct(*OUTCOME_COLUMNS)]
    first_attempt = sequence[0]
    is_probing = reduce(
        and_,
        (
            _is_lower_amount_retry(earlier, later)
            for earlier, later in pairwise(sequence)
        ),
    )

    def add_lag_columns(df: DataFrame, windows: Windows) -> DataFrame:
        return windows.neighbours(
            windows.distinct(df), keys, ATTEMPT_ORDER, OUTCOME_COLUMNS, offsets
        )

    hot = detect_hot_keys(operations, "card_key") if hot is None else hot
    return (
        apply_per_key(
            filter_near_declines(
                select_attempts(operations), declines, span, hot.all_rows
            ),
            "card_key",
            add_lag_columns,
            hot,
        )
        .filter(
            is_accepted()
            & is_probing
            & (col("trans_date") - first_attempt["trans_date"] <= span)
        )
        .select(
            *(*keys, "trans_id", "trans_date", "amt"),
            first_attempt["trans_date"].alias("first_dt"),
            first_attempt["amt"].alias("first_amt"),
        )
    )


def find_decline_chains(
    operations: DataFrame,
    declines: int = PROBING_DECLINES,
    max_gap: timedelta = PROBING_SPAN,
) -> DataFrame:
    """Find maximal chains of at least ``declines`` declined attempts with decreasing amounts, at most ``max_gap`` apart."""

    def continues_chain(earlier: Column, later: Column) -> Column:
        is_within_gap = later["trans_date"] - earlier["trans_date"] <= max_gap
        has_known_result = later["oper_result"].isin(ACCEPTED, DECLINED)
        return (
            _is_lower_amount_retry(earlier, later) & has_known_result & is_within_gap
        ).eqNullSafe(True)

    def aggregate_chains(df: DataFrame, windows: Windows) -> DataFrame:
        current = struct(*OUTCOME_COLUMNS)
        chain_rows = (
            windows.neighbours(
                windows.distinct(df),
                ["card_key"],
                ATTEMPT_ORDER,
                OUTCOME_COLUMNS,
                PREVIOUS | NEXT,
            )
            .withColumns(
                {
                    "opens": ~continues_chain(col("previous"), current),
                    "closes": ~continues_chain(current, col("next")),
                }
            )
            .filter("NOT (opens AND closes)")
            .drop("previous", "next")
        )
        numbered = windows.running_total(
            chain_rows,
            ["card_key"],
            ATTEMPT_ORDER,
            col("opens").cast("long"),
            "chain_no",
        )
        return numbered.groupBy("card_key", "chain_no").agg(
            F.min("trans_date").alias("start_dt"),
            F.max("trans_date").alias("end_dt"),
            count_if(is_declined()).alias("declines"),
            F.max("amt").alias("first_amt"),
            F.min("amt").alias("last_amt"),
            F.max(when(col("closes"), col("trans_id"))).alias("last_trans_id"),
            bool_or(is_accepted()).alias("succeeded"),
        )

    return (
        apply_per_key(select_attempts(operations), "card_key", aggregate_chains)
        .filter(col("declines") >= declines)
        .drop("chain_no")
    )


def find_velocity_breaches(
    operations: DataFrame,
    max_operations: int = MAX_NORMAL_OPERATIONS,
    span: timedelta = PROBING_SPAN,
) -> DataFrame:
    """Find the timestamps at which a card exceeded ``max_operations`` distinct operations in the trailing ``span``."""

    def compute_rolling_totals(df: DataFrame, windows: Windows) -> DataFrame:
        by_timestamp = windows.distinct(df).groupBy("card_key", "trans_date")
        totals = by_timestamp.agg(*activity_counts(), total("amt").alias("total_amt"))
        return windows.trailing_totals(
            totals,
            ["card_key"],
            "trans_date",
            span,
            ["operations", "declines", "total_amt"],
        )

    rolling_totals = apply_per_key(
        select_attempts(operations), "card_key", compute_rolling_totals
    )
    return rolling_totals.filter(col("operations") > max_operations).withColumn(
        "total_amt", col("total_amt").cast(TOTAL)
    )


def _is_lower_amount_retry(earlier: Column, later: Column) -> Column:
    return (earlier["oper_result"] == DECLINED) & (later["amt"] < earlier["amt"])


def rule_amount_probing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule 4: find accepted operations that end a sequence of declines with decreasing amounts within 20 minutes."""
    return join_hits_to_holders(
        successful_probes(read_operations(spark, data_dir)),
        read_holders(spark, data_dir),
    )


def probing_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return full-length chains of declined attempts with decreasing amounts, including those that never succeeded."""
    return find_decline_chains(read_operations(spark, data_dir))


def card_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamps at which a card had more than three operations within 20 minutes, regardless of amount."""
    return find_velocity_breaches(read_operations(spark, data_dir))
