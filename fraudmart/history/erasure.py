"""PII erasure for departed clients, whose data would otherwise remain in old versions and tombstones indefinitely."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, struct, when

from fraudmart.history.dimensions import CLIENTS, read_snapshots
from fraudmart.history.merges import merge_new_days
from fraudmart.operators.joins import skew_aware_join
from fraudmart.operators.scd2 import is_open, cast_validity_to_string
from fraudmart.storage.scratch import materialize, short_lived_scratch
from fraudmart.warehouse import Warehouse

log = logging.getLogger(__name__)

# Tables other than the history that store client rows, partitioned by ``snapshot_date``.
QUARANTINE_TABLES = ("rejected_clients", "rejected_snapshot_rows", "held_clients")


def erase_departed(warehouse: Warehouse) -> list[str]:
    """Nullify all attributes of clients whose open version is a tombstone, and record their IDs in ``erased_clients``.

    Quarantined rows are also erased if they have a departed client's ID, or have a null ID and match the attributes
    of one of that client's versions. The history is rewritten last, so a retry after a failure still finds all
    copies. The fraud report is left unchanged because it is a record of what was reported.

    Superseded files written by this run are deleted. Those from earlier runs are returned as directory paths, and
    the erasure is complete only once the retention job has deleted them.
    """
    history = warehouse.history(CLIENTS)
    erasure_log = warehouse.table("erased_clients")
    departed_ids = materialize(find_departed_clients(history.read()))
    erasure_log.overwrite(erasure_log.read().union(departed_ids).distinct())

    pii = struct(*CLIENTS.tracked)
    departed_pii = (
        skew_aware_join(history.read(), departed_ids, CLIENTS.key, "left_semi")
        .select(pii.alias("copied"))
        .distinct()
    )
    quarantine_tables = [
        table for table in map(warehouse.table, QUARANTINE_TABLES) if table.parts()
    ]
    for table in quarantine_tables:
        df = table.read().withColumn("copied", when(isnull(CLIENTS.key), pii))
        table.overwrite(
            _erase_matching_rows(_erase_matching_rows(df, departed_pii), departed_ids),
            col("snapshot_date"),
            table.parts(),
        )
    history.replace(_erase_matching_rows(history.read(), departed_ids), history.runs())
    warehouse.publish_current_view(CLIENTS)

    tables = [history.table, warehouse.table("staged_clients"), *quarantine_tables]
    for table in tables:
        table.remove_own_unused()
    return [path for table in tables for path in table.unused_folders()]


def find_departed_clients(history: DataFrame) -> DataFrame:
    return (
        history.filter(is_open() & (col("deleted_flg") == 1))
        .select(CLIENTS.key)
        .distinct()
    )


def _flag_for_erasure(df: DataFrame, erasure_keys: DataFrame) -> DataFrame:
    """Add an ``erased`` flag that is true for rows matching ``erasure_keys``, which must be deduplicated."""
    return skew_aware_join(
        df, erasure_keys.withColumn("erased", lit(True)), erasure_keys.columns, "left"
    ).fillna({"erased": False})


def _erase_matching_rows(df: DataFrame, erasure_keys: DataFrame) -> DataFrame:
    redacted_cols = {name: when(~col("erased"), col(name)) for name in CLIENTS.tracked}
    return _flag_for_erasure(df, erasure_keys).withColumns(redacted_cols).drop("erased")


def erase_departed_clients(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update the client history, erase the PII of departed clients, and return the history."""
    warehouse = Warehouse(spark, warehouse_dir)
    with short_lived_scratch(spark):
        merge_new_days(warehouse, CLIENTS, read_snapshots(spark, data_dir, CLIENTS))
        for path in erase_departed(warehouse):
            log.warning(
                "%s, left by an earlier run, may hold erased values until it is removed",
                path,
            )
    history = warehouse.history(CLIENTS).read()
    return cast_validity_to_string(
        _flag_for_erasure(history, find_departed_clients(history)).select(
            *history.columns, "erased"
        )
    )
