"""Queries exposing each stage of the SCD2 merge of the first terminal snapshot into the legacy history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lag, struct

from fraudmart.history.dimensions import CLIENTS, TERMINALS, read_snapshots
from fraudmart.history.merges import adopt_terminal_history, diff_first_snapshot
from fraudmart.operators import scd2
from fraudmart.operators.joins import skew_aware_join
from fraudmart.operators.rows import deduplicate_by_key
from fraudmart.sources.tables import read_table
from fraudmart.warehouse import Warehouse


def adopted_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Import the legacy terminal history into the warehouse and return it as stored before the first merge."""
    warehouse = Warehouse(spark, warehouse_dir)
    adopt_terminal_history(warehouse, _history(spark, data_dir))
    return scd2.cast_validity_to_string(warehouse.history(TERMINALS).read())


def open_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open-ended versions and tombstones, which are the only rows a merge may update."""
    return scd2.cast_validity_to_string(
        _history(spark, data_dir).filter(scd2.is_open())
    )


def new_terminals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return terminals in the snapshot that have no active version."""
    return _get_changes_by_type(spark, data_dir, scd2.NEW).select(
        *TERMINALS.schema.names
    )


def updated_terminals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return terminals in the snapshot that differ from their active version, with the new values."""
    return _get_changes_by_type(spark, data_dir, scd2.UPDATED).select(
        *TERMINALS.schema.names
    )


def deleted_terminals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active terminals missing from the snapshot, with their last known values."""
    return _get_changes_by_type(spark, data_dir, scd2.DELETED).select(
        *TERMINALS.schema.names
    )


def versions_of_changed_terminals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full version history of every terminal that the merge updates or deletes."""
    changes = _get_changes_by_type(spark, data_dir, scd2.UPDATED, scd2.DELETED)
    return scd2.cast_validity_to_string(
        skew_aware_join(_history(spark, data_dir), changes, TERMINALS.key, "left_semi")
    )


def history_after_closing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the existing history rows after closing the open versions of changed terminals."""
    changes = _get_changes_by_type(
        spark, data_dir, scd2.NEW, scd2.UPDATED, scd2.DELETED
    )
    return scd2.cast_validity_to_string(
        scd2.close_versions(_history(spark, data_dir), changes, TERMINALS)
    )


def inserted_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the versions that the merge inserts for new and updated terminals."""
    return scd2.cast_validity_to_string(
        scd2.build_new_versions(
            _get_changes_by_type(spark, data_dir, scd2.NEW, scd2.UPDATED), TERMINALS
        )
    )


def inserted_tombstones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tombstones that the merge inserts for deleted terminals."""
    return scd2.cast_validity_to_string(
        scd2.build_new_versions(
            _get_changes_by_type(spark, data_dir, scd2.DELETED), TERMINALS
        )
    )


def differing_client_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows that differ from the client's previous row, flagging those the legacy comparison detects."""
    values = struct(*CLIENTS.tracked)
    deduped = deduplicate_by_key(
        read_snapshots(spark, data_dir, CLIENTS), CLIENTS.key, "snapshot_date"
    )
    lagged = deduped.withColumn(
        "old",
        lag(values).over(Window.partitionBy(CLIENTS.key).orderBy("snapshot_date")),
    )
    changed = lagged.filter("old IS NOT NULL").filter(
        scd2.values_differ(col("old"), values, CLIENTS.tracked)
    )
    detected_by_legacy = scd2.values_differ(
        col("old"), values, CLIENTS.tracked, ignore_nulls=True
    )
    return changed.select(
        CLIENTS.key, "snapshot_date", detected_by_legacy.alias("seen_by_legacy")
    )


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "terminal_history")


def _get_changes_by_type(
    spark: SparkSession, data_dir: str, *change_types: str
) -> DataFrame:
    changes = diff_first_snapshot(
        _history(spark, data_dir), read_snapshots(spark, data_dir, TERMINALS), TERMINALS
    )
    return changes.filter(col("change_type").isin(*change_types))
