"""Bloom filter passport screening for branches, which are not allowed to store the blacklist itself."""

from pyspark.sql import DataFrame, SparkSession

from fraudmart.history.dimensions import BLACKLIST, CLIENTS, read_snapshots
from fraudmart.operators.bloom import build_filter, probe_filter
from fraudmart.operators.snapshots import latest_snapshot
from fraudmart.warehouse import Warehouse


def store_blacklist_bloom_filter(warehouse: Warehouse, blacklist: DataFrame) -> None:
    """Store a Bloom filter of blacklisted passports, using three bytes per passport."""
    warehouse.table("blacklist_summary").overwrite(
        build_filter(blacklist, "passport_num")
    )


def screen_passports(warehouse: Warehouse, passports: DataFrame) -> DataFrame:
    """Add ``maybe_listed`` by probing the stored Bloom filter for ``passport_num``. There are no false negatives."""
    return probe_filter(
        passports,
        "passport_num",
        warehouse.table("blacklist_summary").read(),
        "maybe_listed",
    )


def blacklist_prefilter(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Screen all current clients' passports against a Bloom filter of the current blacklist."""
    warehouse = Warehouse(spark, warehouse_dir)
    store_blacklist_bloom_filter(
        warehouse, latest_snapshot(read_snapshots(spark, data_dir, BLACKLIST))
    )
    clients = latest_snapshot(read_snapshots(spark, data_dir, CLIENTS))
    return screen_passports(
        warehouse, clients.select("passport_num").dropna().distinct()
    )
