"""Definitions of the three SCD2 dimensions and readers for their daily snapshots."""

from pyspark.sql import DataFrame, SparkSession

from fraudmart.operators.conform import conform_by_name
from fraudmart.operators.rows import deduplicate_by_key
from fraudmart.operators.scd2 import Dimension
from fraudmart.operators.snapshots import latest_snapshot
from fraudmart.schemas import CLIENT, DATE, BLACKLIST_ENTRY, TERMINAL, schema
from fraudmart.sources.tables import read_table

CLIENTS = Dimension("clients", "client_id", CLIENT)
TERMINALS = Dimension("terminals", "terminal_id", TERMINAL)
BLACKLIST = Dimension("blacklist", "passport_num", BLACKLIST_ENTRY)

SNAPSHOT_TABLES = {
    CLIENTS: "client_snapshots",
    TERMINALS: "terminal_snapshots",
    BLACKLIST: "blacklist_snapshots",
}
DIMENSIONS = tuple(SNAPSHOT_TABLES)


def conform_snapshots(snapshots: DataFrame, dimension: Dimension) -> DataFrame:
    """Conform snapshots to the dimension's schema plus ``snapshot_date``, converting empty strings to null."""
    return conform_by_name(snapshots, schema(dimension.schema, snapshot_date=DATE))


def get_latest_snapshot(snapshots: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the latest snapshot deduplicated by key, which equals the current state after merging all snapshots."""
    return deduplicate_by_key(
        latest_snapshot(snapshots).select(*dimension.schema.names), dimension.key
    )


def read_snapshots(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    return conform_snapshots(
        read_table(spark, data_dir, SNAPSHOT_TABLES[dimension]), dimension
    )


def read_current(spark: SparkSession, data_dir: str, dimension: Dimension) -> DataFrame:
    return get_latest_snapshot(
        read_table(spark, data_dir, SNAPSHOT_TABLES[dimension]), dimension
    )
