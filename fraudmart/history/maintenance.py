"""Audit, repair and rollback of SCD2 history tables, especially those migrated from a legacy system."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, struct, when, zeroifnull

from fraudmart.functions.times import END_OF_TIME, moment
from fraudmart.history.dimensions import TERMINALS
from fraudmart.history.merges import adopt_terminal_history
from fraudmart.operators.conform import nullify_empty_strings
from fraudmart.operators.joins import anti_join
from fraudmart.operators.rows import deduplicate_by_key
from fraudmart.operators.scd2 import (
    VERSION_GAP,
    Dimension,
    is_open,
    cast_validity_to_string,
)
from fraudmart.operators.sequences import NEXT, PREVIOUS, Windows, apply_per_key
from fraudmart.sources.tables import read_table
from fraudmart.warehouse import Warehouse

DEFAULT_ROLLBACK_TIME = datetime(2024, 2, 1)


def audit_history(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Find keys with incomplete versions, inverted intervals, overlaps or gaps, or without exactly one open version."""
    key = dimension.key
    start = col("effective_from")
    end = col("effective_to")
    row_count = col("count")
    previous_end = col("previous.effective_to")
    metrics = {
        "open_versions": is_open().cast("long") * row_count,
        "inverted": (end < start).cast("long") * row_count,
        # For duplicate intervals, compare the first with the previous interval and the rest with their own duplicate.
        "overlapping": zeroifnull((start <= previous_end).cast("long"))
        + (start <= end).cast("long") * (row_count - 1),
        "holes": zeroifnull((start - previous_end > VERSION_GAP).cast("long"))
        + (start - end > VERSION_GAP).cast("long") * (row_count - 1),
    }

    def aggregate_metrics(versions: DataFrame, windows: Windows) -> DataFrame:
        order_cols = ["effective_from", "effective_to"]
        intervals = versions.groupBy(key, "complete", *order_cols).count()
        return (
            windows.neighbours(
                intervals, [key, "complete"], order_cols, ["effective_to"], PREVIOUS
            )
            .groupBy(key)
            .agg(
                F.sum(row_count).alias("versions"),
                F.sum(when(col("complete"), 0).otherwise(row_count)).alias(
                    "incomplete"
                ),
                *(
                    F.sum(when(col("complete"), metric).otherwise(0)).alias(name)
                    for name, metric in metrics.items()
                ),
            )
        )

    is_complete = start.isNotNull() & end.isNotNull() & col("deleted_flg").isNotNull()
    key_metrics = apply_per_key(
        nullify_empty_strings(history).withColumn("complete", is_complete),
        key,
        aggregate_metrics,
    )
    return key_metrics.filter(
        "open_versions != 1 OR incomplete + inverted + overlapping + holes > 0"
    )


def repair_history(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Deduplicate by key and ``effective_from``, drop unchanged versions, and rebuild contiguous validity intervals."""
    key = dimension.key
    state_cols = [*dimension.tracked, "deleted_flg"]

    def rebuild_versions(versions: DataFrame, windows: Windows) -> DataFrame:
        deduplicated = deduplicate_by_key(versions, key, "effective_from")
        with_previous = windows.neighbours(
            deduplicated, [key], ["effective_from"], state_cols, PREVIOUS
        )
        changes = with_previous.filter(
            ~col("previous").eqNullSafe(struct(*state_cols))
        ).drop("previous")
        return windows.neighbours(
            changes, [key], ["effective_from"], ["effective_from"], NEXT
        )

    normalized = nullify_empty_strings(history).withColumn(
        "deleted_flg", col("deleted_flg").eqNullSafe(1).cast("int")
    )
    rebuilt = apply_per_key(
        normalized.select(key, "effective_from", *state_cols), key, rebuild_versions
    )
    close_time = greatest(col("next.effective_from") - VERSION_GAP, "effective_from")
    end = when(col("next").isNull(), moment(END_OF_TIME)).otherwise(close_time)
    return rebuilt.withColumn("effective_to", end).select(*history.columns)


def find_unrepairable_rows(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the rows that :func:`repair_history` drops because the key or ``effective_from`` is missing."""
    return nullify_empty_strings(history).filter(
        col(dimension.key).isNull() | col("effective_from").isNull()
    )


def history_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terminals with integrity violations in the legacy history, and count the violations by type."""
    return audit_history(read_table(spark, data_dir, "terminal_history"), TERMINALS)


def history_repair(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Replace the legacy terminal history with a repaired one, and quarantine unrepairable rows."""
    warehouse = Warehouse(spark, warehouse_dir)
    adopt_terminal_history(warehouse, read_table(spark, data_dir, "terminal_history"))
    history = warehouse.history(TERMINALS)
    quarantine = warehouse.table("rejected_terminal_versions")
    versions = history.read()
    quarantine.append(
        anti_join(
            find_unrepairable_rows(versions, TERMINALS),
            quarantine.read(),
            versions.columns,
        )
    )
    history.replace(repair_history(versions, TERMINALS), history.runs())
    return cast_validity_to_string(history.read())


def history_rollback(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    time: datetime = DEFAULT_ROLLBACK_TIME,
) -> DataFrame:
    """Roll back all terminal history merges after ``time``, to recover from an incorrect or truncated snapshot."""
    warehouse = Warehouse(spark, warehouse_dir)
    adopt_terminal_history(warehouse, read_table(spark, data_dir, "terminal_history"))
    history = warehouse.history(TERMINALS)
    history.roll_back(time)
    return cast_validity_to_string(history.read())
