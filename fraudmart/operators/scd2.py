"""DataFrame transformations that build slowly changing dimension (SCD) Type 2 history from full snapshots.

A history table has one row per version of a key. A version is valid from ``effective_from`` to
``effective_to``, both inclusive. It ends one minute before the next one starts, or at ``END_OF_TIME``
while it is open. A key deleted from the source gets a tombstone: its last values with ``deleted_flg`` set to 1.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    element_at,
    lag,
    lead,
    lit,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import StructType

from fraudmart.functions.times import (
    END_OF_TIME,
    day_array,
    day_number,
    is_in_days,
    iso_text,
    moment,
    run_time,
)
from fraudmart.operators.conform import conform_by_name
from fraudmart.operators.joins import skew_aware_join
from fraudmart.operators.rows import not_null_condition, deduplicate_by_key
from fraudmart.storage.scratch import materialize

VERSION_GAP = timedelta(minutes=1)
MAX_DAYS_GROUPED_BY_KEY = 16

NEW = "new"
UPDATED = "updated"
DELETED = "deleted"


@dataclass(frozen=True)
class Dimension:
    """An SCD Type 2 dimension. Changes are tracked for every column of ``schema`` except ``key``."""

    name: str
    key: str
    schema: StructType

    @property
    def tracked(self) -> list[str]:
        return [name for name in self.schema.names if name != self.key]


def is_open() -> Column:
    """Return whether a version or tombstone is open-ended."""
    return col("effective_to") == moment(END_OF_TIME)


def get_active_versions(history: DataFrame, as_of: Column) -> DataFrame:
    """Return the non-deleted versions that are valid at ``as_of``."""
    return history.where(
        (col("deleted_flg") == 0)
        & as_of.between(col("effective_from"), col("effective_to"))
    )


def values_differ(
    old: Column, new: Column, field_names: Sequence[str], ignore_nulls: bool = False
) -> Column:
    """Return whether two structs differ. With ``ignore_nulls``, changes to or from null are ignored."""
    if ignore_nulls:
        return coalesce(
            reduce(or_, (old[name] != new[name] for name in field_names)), lit(False)
        )
    return ~old.eqNullSafe(new)


def diff_snapshots(
    initial_state: DataFrame | None,
    snapshots: DataFrame,
    dimension: Dimension,
    days: Sequence[date],
    ignore_nulls: bool = False,
) -> DataFrame:
    """Detect changes between consecutive snapshots of the sorted ``days``, starting from ``initial_state``.

    Returns the dimension's columns, ``change_type`` and ``snapshot_date``. Deleted keys retain their last
    values. A listed day with no rows deletes every key. All days are compared in one pass: after
    deduplication, a key has at most one row per day, so its window partition stays small.
    """
    step = day_number("snapshot_date", days).alias("step")
    states = snapshots.where(is_in_days("snapshot_date", days)).select(
        *dimension.schema.names, step
    )
    if initial_state is not None:
        states = states.unionByName(
            conform_by_name(initial_state, dimension.schema).withColumn("step", lit(0))
        )

    window = Window.partitionBy(dimension.key).orderBy("step")
    values = struct(*dimension.tracked)
    compared = _deduplicate_per_step(states, dimension, len(days)).select(
        "*",
        when(
            lag("step").over(window) == col("step") - 1, lag(values).over(window)
        ).alias("old"),
        (lead("step", 1, len(days) + 1).over(window) > col("step") + 1).alias(
            "vanishes"
        ),
    )
    upsert_type = (
        when(col("step") == 0, None)
        .when(col("old").isNull(), NEW)
        .when(
            values_differ(col("old"), values, dimension.tracked, ignore_nulls), UPDATED
        )
    )
    current_and_next_change = array(upsert_type, when(col("vanishes"), DELETED))
    return (
        compared.select(
            "*", posexplode(current_and_next_change).alias("delay", "change_type")
        )
        .where("change_type IS NOT NULL")
        .withColumn(
            "snapshot_date", element_at(day_array(days), col("step") + col("delay"))
        )
        .select(*dimension.schema.names, "change_type", "snapshot_date")
    )


def close_versions(
    history: DataFrame, changes: DataFrame, dimension: Dimension
) -> DataFrame:
    """Close all open versions of each changed key just before its first change. Other rows are unchanged."""
    first_changes = changes.groupBy(dimension.key).agg(
        F.min("snapshot_date").alias("changed_on")
    )
    new_effective_to = when(is_open(), run_time(col("changed_on")) - VERSION_GAP)
    joined = skew_aware_join(history, first_changes, dimension.key, "left")
    return joined.withColumn(
        "effective_to", coalesce(new_effective_to, "effective_to")
    ).select(*history.columns)


def build_new_versions(changes: DataFrame, dimension: Dimension) -> DataFrame:
    """Build one history row per change: a version for a new or updated key, or a tombstone for a deleted key."""
    next_change = lead("snapshot_date").over(
        Window.partitionBy(dimension.key).orderBy("snapshot_date")
    )
    return changes.select(
        *dimension.schema.names,
        run_time(col("snapshot_date")).alias("effective_from"),
        coalesce(run_time(next_change) - VERSION_GAP, moment(END_OF_TIME)).alias(
            "effective_to"
        ),
        (col("change_type") == DELETED).cast("int").alias("deleted_flg"),
    )


def apply_snapshots(
    history: DataFrame,
    snapshots: DataFrame,
    dimension: Dimension,
    days: Sequence[date],
    legacy: bool = False,
) -> DataFrame:
    """Merge the nightly snapshots for ``days`` into the history.

    ``legacy`` reproduces two quirks of older warehouses for migration reconciliation: changes to or
    from null are missed, and the tombstone of a reinserted key stays open. A missed change leaves the
    active version out of sync with the snapshots, so legacy merges must run one day at a time.
    """
    if legacy and len(days) > 1:
        raise ValueError("a legacy merge takes one day at a time")
    changes = diff_snapshots(
        get_active_versions(history, run_time(days[0])),
        snapshots,
        dimension,
        days,
        ignore_nulls=legacy,
    )
    closing_changes = changes.where(col("change_type") != NEW) if legacy else changes
    return close_versions(history, closing_changes, dimension).unionByName(
        build_new_versions(changes, dimension)
    )


def rollback_runs(history: DataFrame, days: Sequence[date]) -> DataFrame:
    """Drop the versions opened by the runs for ``days`` and reopen those they closed. These must be the latest runs."""
    run_times = [run_time(day) for day in days]
    closing_times = [time - VERSION_GAP for time in run_times]
    return _rollback_versions(
        history,
        col("effective_from").isin(*run_times),
        col("effective_to").isin(*closing_times),
    )


def roll_back(history: DataFrame, as_of: Column) -> DataFrame:
    """Return the history as it was at ``as_of``, regardless of which job wrote it."""
    return _rollback_versions(
        history,
        col("effective_from") > as_of,
        col("effective_to") > as_of - VERSION_GAP,
    )


def get_rejected_rows(snapshots: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the snapshot rows that a merge rejects, with a ``reason`` and the number of rejected ``copies``.

    Duplicates are detected from the key columns alone, so full rows are shuffled only for duplicate keys.
    """
    keys = [dimension.key, "snapshot_date"]
    values = struct(*dimension.tracked)
    has_null_key = col(dimension.key).isNull()
    duplicate_keys = materialize(
        snapshots.groupBy(*keys).count().where("count > 1").drop("count")
    )
    candidates = skew_aware_join(snapshots, duplicate_keys, keys).unionByName(
        snapshots.where(has_null_key)
    )
    row_counts = materialize(candidates.groupBy(*snapshots.columns).count())

    retained = row_counts.groupBy(*keys).agg(F.max(values).alias("winner"))
    reason = (
        when(has_null_key, "null_key")
        .when(values == col("winner"), "repeat")
        .otherwise("conflict")
    )
    rejected_count = col("count") - (reason == "repeat").cast("int")
    return (
        skew_aware_join(row_counts, retained, keys, "left")
        .select(
            *snapshots.columns, reason.alias("reason"), rejected_count.alias("copies")
        )
        .where("copies > 0")
    )


def cast_validity_to_string(history: DataFrame) -> DataFrame:
    """Format both validity columns as strings for export: ``END_OF_TIME`` overflows pandas' nanosecond timestamps."""
    return history.withColumns(
        {name: iso_text(name) for name in ("effective_from", "effective_to")}
    )


def _deduplicate_per_step(
    states: DataFrame, dimension: Dimension, last_step: int
) -> DataFrame:
    """Keep one row per key and step. Short date ranges are grouped by key alone, so the diff needs no extra shuffle."""
    if last_step > MAX_DAYS_GROUPED_BY_KEY:
        return deduplicate_by_key(states, dimension.key, "step")
    max_per_step = [
        F.max(when(col("step") == step, struct(*dimension.tracked)))
        for step in range(last_step + 1)
    ]
    by_key = (
        states.where(not_null_condition(dimension.key))
        .groupBy(dimension.key)
        .agg(array(*max_per_step).alias("_states"))
    )
    by_step = by_key.select(
        dimension.key, posexplode("_states").alias("step", "_state")
    )
    return by_step.where(not_null_condition("_state")).select(
        dimension.key, "_state.*", "step"
    )


def _rollback_versions(
    history: DataFrame, was_opened: Column, was_closed: Column
) -> DataFrame:
    restored_effective_to = when(was_closed, moment(END_OF_TIME)).otherwise(
        col("effective_to")
    )
    return history.where(~was_opened.eqNullSafe(True)).withColumn(
        "effective_to", restored_effective_to
    )
