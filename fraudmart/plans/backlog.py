"""Incremental rule evaluation: limit each run to the operations that can produce new alerts.

A run covers all transactions to date, but new alerts can only occur near a trigger: an operation that has not been
evaluated yet, or an existing one whose terminal or cardholder changed since the previous run. Each run therefore
persists a fingerprint of every card's holders and of every terminal. Comparing fingerprints detects any change,
whether it came from a snapshot, a history correction, or the card or account table.
"""

import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    bool_or,
    call_function,
    coalesce,
    col,
    date_add,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    try_element_at,
    when,
    zeroifnull,
)

from fraudmart.functions.text import card_key
from fraudmart.functions.times import TIMESTAMP_RESOLUTION, day_literal, time_slot
from fraudmart.operators.joins import skew_aware_join, bloom_filter_condition, semi_join
from fraudmart.operators.snapshots import distinct_days
from fraudmart.plans.facts import COMPACTED_PREFIX, read_facts_as_of
from fraudmart.rules.evidence import Evidence, to_operations, get_run_columns
from fraudmart.rules.rulebook import Rule
from fraudmart.storage.scratch import materialize
from fraudmart.warehouse import Warehouse

MIN_SLOT = timedelta(hours=1)
SLOTS_PER_PERIOD = 6
# Fingerprints are not comparable across format versions, so state saved in another format is ignored.
FINGERPRINT_FORMAT = 2


@dataclass(frozen=True)
class EvaluationState:
    """The last run's fingerprints and high-water marks: it saw facts delivered by ``day`` and stored by ``last_write``."""

    day: date = date.min
    last_write: int = 0
    fingerprints: DataFrame | None = None


def judged_state(warehouse: Warehouse, rules: Sequence[Rule]) -> EvaluationState:
    """Load the saved evaluation state, or return an empty state if none was saved for these rules."""
    table = warehouse.table("judged_state")
    for day, last_write, saved_digest in (name.split("_") for name in table.parts()):
        if saved_digest == _rules_digest(rules):
            return EvaluationState(
                date.fromisoformat(day), int(last_write), table.read()
            )
    return EvaluationState()


def record_judged(
    warehouse: Warehouse, evidence: Evidence, day: date, rules: Sequence[Rule]
) -> None:
    """Save the evaluation state once all its hits are published. Losing it only adds work to the next run."""
    partition_name = (
        f"{day}_{warehouse.table('transactions').last_write()}_{_rules_digest(rules)}"
    )
    warehouse.table("judged_state").overwrite(
        _compute_fingerprints(evidence), partition_name
    )


def operations_by_run(
    warehouse: Warehouse,
    before: EvaluationState,
    runs: dict[date, Evidence],
    reach: timedelta,
    of_all_runs: Evidence | None = None,
) -> DataFrame:
    """Return each stored operation once per ``run_no`` that must evaluate it. ``runs`` are numbered from 1.

    A run gets the card's complete time slots within ``reach`` of each trigger. A sequence of operations
    spanning at most ``reach`` is then either complete or absent, so the rules produce no false hits and
    find every hit that the previous run could not.

    New operations are read directly from the fact table. Only existing ones are looked up and materialized, once.
    Pass the combined evidence as ``of_all_runs`` when evaluating the runs together, so they share one scan.
    """
    days = list(runs)
    new_df, existing_df = _split_new_and_existing(warehouse, before, days)
    new_by_run_df = _assign_run_numbers(new_df, days, at_once=of_all_runs is not None)
    prior_operations = (
        [new_df.filter(col("file_date") <= day_literal(days[-2]))]
        if len(days) > 1
        else []
    )
    prior_operations += [] if existing_df is None else [existing_df]
    if not prior_operations:
        return new_by_run_df

    prior_operations = reduce(DataFrame.unionByName, prior_operations)
    new_triggers_df = (
        new_df.filter(col("file_date") > day_literal(days[0]))
        if existing_df is None
        else new_df
    )
    affected_df = _get_affected_operations(
        prior_operations, _diff_fingerprints(before, list(runs.values()), of_all_runs)
    )
    triggers_df = new_triggers_df.select(
        _card(), "trans_date", col("loaded_in").alias("run_no")
    ).unionByName(affected_df)
    reevaluation_df = _get_operations_to_reevaluate(
        prior_operations, triggers_df, before.day, days, reach
    ).select(*prior_operations.drop("loaded_in").columns, "runs")
    return new_by_run_df.unionByName(
        materialize(reevaluation_df).withColumn("run_no", explode("runs")).drop("runs")
    )


def get_operations_near_alerts(
    operations_df: DataFrame, alerts_df: DataFrame, reach: timedelta
) -> DataFrame:
    """Return the card's complete time slots within ``reach`` of each operation matching an alert's ID and timestamp.

    On this subset, the built-in rules produce no false hits and find every alert in ``alerts_df`` that is still valid.
    """
    id_columns = ["trans_id", "trans_date"]
    alert_keys_df = alerts_df.selectExpr("trans_id", "event_dt AS trans_date")
    candidates_df = operations_df.filter(
        bloom_filter_condition(operations_df, alert_keys_df, *id_columns)
    ).select(*id_columns, _card())
    slots_df = materialize(
        semi_join(candidates_df, alert_keys_df, id_columns)
        .select("card", _explode_nearby_slots(reach))
        .distinct()
    )
    slotted_df = _with_card_and_slot(operations_df, reach)
    join_keys = ["card", "slot"]
    nearby_df = skew_aware_join(
        slotted_df.filter(bloom_filter_condition(slotted_df, slots_df, *join_keys)),
        slots_df,
        join_keys,
        "left_semi",
    )
    return materialize(nearby_df.select("*", card_key()).select(operations_df.columns))


def _get_affected_operations(prior_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Return the ``card`` and timestamp of operations whose holders or terminal change in a later ``run_no``.

    Card and terminal keys share one join. A collision between them only adds triggers and does not affect the hits.
    """
    changed_keys_df = materialize(
        changes_df.select(coalesce("card_key", "terminal").alias("key"), "run_no")
    )
    keyed_df = prior_df.select(
        _card(),
        "trans_date",
        "loaded_in",
        explode(array("card_key", "terminal")).alias("key"),
    )
    affected_df = skew_aware_join(
        keyed_df.filter(bloom_filter_condition(keyed_df, changed_keys_df, "key")),
        changed_keys_df,
        "key",
    ).filter("run_no > loaded_in")
    return affected_df.select("card", "trans_date", "run_no")


def _get_operations_to_reevaluate(
    prior_df: DataFrame,
    triggers_df: DataFrame,
    last_evaluated_day: date,
    days: Sequence[date],
    reach: timedelta,
) -> DataFrame:
    """Return the operations in ``prior_df`` that later runs must re-evaluate, with those run numbers in ``runs``.

    Most triggers are new operations in their own day's slots, which hold very few prior operations. Each run therefore
    includes all prior operations from its day onward without a join, and only looks up triggers in earlier slots.
    """
    start_dates = (
        greatest(day_literal(day), date_add(day_literal(last_evaluated_day), 1))
        for day in days
    )
    cutoff_slots = array(
        *(
            _slot(start.cast("timestamp_ntz") - TIMESTAMP_RESOLUTION, reach)
            for start in start_dates
        )
    )

    def is_after_cutoff(run_no: Column) -> Column:
        return col("slot") > try_element_at(cutoff_slots, run_no)

    def needs_reevaluation(run_no: Column) -> Column:
        return is_after_cutoff(run_no) | try_element_at("has_cause", run_no)

    earlier_triggers_df = triggers_df.select(
        "card", "run_no", _explode_nearby_slots(reach)
    ).filter(~is_after_cutoff(col("run_no")))
    trigger_flags = array(
        *(bool_or(col("run_no") == run_no) for run_no in range(1, len(days) + 1))
    )
    slots_df = materialize(
        earlier_triggers_df.groupBy("card", "slot").agg(
            trigger_flags.alias("has_cause")
        )
    )

    # Too many slots saturate the Bloom filter, so first exclude periods with no trigger slots.
    slotted_df = _with_card_and_slot(prior_df, reach)
    period = _slot_to_period(col("slot"))
    next_run = col("loaded_in") + 1
    may_have_trigger = period.isin(
        distinct_days(slots_df, period)
    ) & bloom_filter_condition(slotted_df, slots_df, "card", "slot")
    joined_df = skew_aware_join(
        slotted_df.filter(is_after_cutoff(next_run) | may_have_trigger),
        slots_df,
        ["card", "slot"],
        "left",
    )
    runs = F.filter(sequence(next_run, lit(len(days))), needs_reevaluation)
    return joined_df.select("*", card_key(), runs.alias("runs")).filter(
        "size(runs) > 0"
    )


def _card() -> Column:
    """Hash the card key. Collisions only pull in other cards' complete slots and do not affect the hits."""
    return F.hash("card_key").alias("card")


def _slot(timestamp: Column, reach: timedelta) -> Column:
    """Bucket a timestamp into a time slot. Null timestamps map to slot 0."""
    return zeroifnull(time_slot(timestamp, max(4 * reach, MIN_SLOT)))


def _explode_nearby_slots(reach: timedelta) -> Column:
    event_time = col("trans_date")
    return explode(
        array(_slot(event_time - reach, reach), _slot(event_time + reach, reach))
    ).alias("slot")


def _with_card_and_slot(operations_df: DataFrame, reach: timedelta) -> DataFrame:
    """Add ``card`` and ``slot``, and drop ``card_key``, which is cheaper to recompute than to shuffle."""
    return operations_df.select(
        "*", _card(), _slot(col("trans_date"), reach).alias("slot")
    ).drop("card_key")


def _split_new_and_existing(
    warehouse: Warehouse, before: EvaluationState, days: Sequence[date]
) -> tuple[DataFrame, DataFrame | None]:
    """Return operations new to these runs and existing ones (or None), with the loading run number in ``loaded_in``."""
    table = warehouse.table("transactions")
    cutoff_date = min(before.day, days[0])
    new_partitions = table.parts(after_write=before.last_write)
    existing_partitions = set(table.parts()).difference(new_partitions)
    candidate_partitions = [
        name
        for name in existing_partitions
        if name.startswith(COMPACTED_PREFIX)
        or name.partition("_")[0] > str(cutoff_date)
    ]
    after_cutoff_df = read_facts_as_of(table, days[-1], candidate_partitions).filter(
        col("file_date") > day_literal(cutoff_date)
    )

    new_df = to_operations(
        read_facts_as_of(table, days[-1], new_partitions).unionByName(after_cutoff_df)
    )
    missed_runs = (
        (col("file_date") > day_literal(day)).cast("int") for day in days[:-1]
    )
    new_df = new_df.withColumn("loaded_in", sum(missed_runs, lit(1)))
    if not existing_partitions:
        return new_df, None
    return new_df, to_operations(
        read_facts_as_of(table, cutoff_date, existing_partitions)
    ).withColumn("loaded_in", lit(0))


def _assign_run_numbers(
    new_df: DataFrame, days: Sequence[date], at_once: bool
) -> DataFrame:
    """Add ``run_no`` to new operations. Unless ``at_once`` is set, filtering on a run prunes the other runs' files."""
    if at_once:
        return new_df.withColumnRenamed("loaded_in", "run_no")
    file_date = col("file_date")
    bounds = list(map(day_literal, days))
    run_filters = [
        file_date <= bounds[0],
        *(
            (file_date > lower) & (file_date <= upper)
            for lower, upper in pairwise(bounds)
        ),
    ]
    run_dfs = (
        new_df.filter(condition).withColumn("run_no", lit(run_no))
        for run_no, condition in enumerate(run_filters, 1)
    )
    return reduce(DataFrame.unionByName, run_dfs).drop("loaded_in")


def _compute_fingerprints(evidence: Evidence) -> DataFrame:
    """Fingerprint each holder (by ``card_key``) and each ``terminal``. Combine a key's fingerprints with XOR."""
    cards_df = evidence.holders.select(
        "card_key", *_fingerprint_columns(evidence.holders)
    )
    terminals_df = evidence.terminals.select(
        col("terminal_id").alias("terminal"), *_fingerprint_columns(evidence.terminals)
    )
    return cards_df.unionByName(terminals_df, allowMissingColumns=True)


def _fingerprint_columns(df: DataFrame) -> list[Column | str]:
    """Return the row hash, plus ``runs`` if present. ``xxhash64`` skips nulls, so null indicators are hashed too."""
    hash_inputs = ", ".join(
        f"`{name}`, isnull(`{name}`)" for name in df.columns if name != "runs"
    )
    return [expr(f"xxhash64({hash_inputs})").alias("fingerprint"), *get_run_columns(df)]


def _diff_fingerprints(
    before: EvaluationState, runs: Sequence[Evidence], of_all_runs: Evidence | None
) -> DataFrame:
    """Return the cards and terminals added, removed or changed in each ``run_no``, relative to the previous run."""
    if of_all_runs is None:
        fingerprint_dfs = [
            _compute_fingerprints(evidence).withColumn("no", lit(run_no))
            for run_no, evidence in enumerate(runs, 1)
        ]
    else:
        fingerprint_dfs = [
            _compute_fingerprints(of_all_runs)
            .withColumn("no", explode("runs"))
            .drop("runs")
        ]
    run_numbers = list(range(1, len(runs) + 1))
    if before.fingerprints is not None:
        fingerprint_dfs, run_numbers = [
            before.fingerprints.withColumn("no", lit(0)),
            *fingerprint_dfs,
        ], [0, *run_numbers]
    combined_df = reduce(DataFrame.unionByName, fingerprint_dfs)
    hash_by_run = {
        run_no: bit_xor(when(col("no") == run_no, col("fingerprint")))
        for run_no in run_numbers
    }
    changed_runs = [
        when(~hash_by_run[run_no].eqNullSafe(hash_by_run[run_no - 1]), run_no)
        for run_no in run_numbers[1:]
    ]
    changes_df = combined_df.groupBy("card_key", "terminal").agg(
        array(*changed_runs).cast("array<int>").alias("runs")
    )
    return changes_df.select(
        "card_key", "terminal", explode("runs").alias("run_no")
    ).filter("run_no IS NOT NULL")


def _slot_to_period(slot: Column) -> Column:
    return call_function("div", slot, lit(SLOTS_PER_PERIOD))


def _rules_digest(rules: Sequence[Rule]) -> str:
    signature = [
        FINGERPRINT_FORMAT,
        *((rule.rule_id, rule.event_type, rule.reach) for rule in rules),
    ]
    return f"{zlib.crc32(repr(signature).encode()):08x}"
