"""Change detection between consecutive snapshots."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    inline,
    lag,
    lit,
    row_number,
    struct,
    when,
)

from fraudmart.functions.times import day_array, day_number, iso_text, latest_day_up_to
from fraudmart.history.dimensions import BLACKLIST, CLIENTS, DIMENSIONS, read_snapshots
from fraudmart.operators.joins import skew_aware_join
from fraudmart.operators.rows import deduplicate_by_key, create_values_df
from fraudmart.operators.scd2 import DELETED, NEW, UPDATED, Dimension, diff_snapshots
from fraudmart.operators.snapshots import distinct_days
from fraudmart.schemas import TEXT

MASS_DELETION_PERCENT = 10


def count_changes(snapshots: DataFrame, dimension: Dimension) -> DataFrame:
    """Count new, updated and deleted keys per snapshot date."""
    days = distinct_days(snapshots)
    changes = diff_snapshots(None, snapshots, dimension, days).select(
        "snapshot_date", "change_type"
    )
    date_spine = create_values_df(
        snapshots.sparkSession, day_array(days), "snapshot_date"
    )
    counts = (
        changes.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("snapshot_date")
        .agg(
            *(
                count_if(col("change_type") == kind).alias(f"{kind}_keys")
                for kind in (NEW, UPDATED, DELETED)
            )
        )
    )
    return counts.select(lit(dimension.name).alias("feed"), "*")


def snapshot_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily changes per feed and flag snapshots that delete more than 10% of the keys."""
    feed_counts = [
        count_changes(read_snapshots(spark, data_dir, dimension), dimension)
        for dimension in DIMENSIONS
    ]
    net_change = col("new_keys") - col("deleted_keys")
    key_count = F.sum(net_change).over(
        Window.partitionBy("feed").orderBy("snapshot_date")
    )
    return reduce(DataFrame.unionByName, feed_counts).select(
        "feed",
        "snapshot_date",
        key_count.alias("key_count"),
        "new_keys",
        "updated_keys",
        "deleted_keys",
        (
            col("deleted_keys") * 100 > (key_count - net_change) * MASS_DELETION_PERCENT
        ).alias("mass_deletion"),
    )


def find_attribute_changes(snapshots: DataFrame, dimension: Dimension) -> DataFrame:
    """Return old and new values per key, date and tracked column that changed since the key last appeared."""
    key_window = Window.partitionBy(dimension.key).orderBy("snapshot_date")
    states = deduplicate_by_key(snapshots, dimension.key, "snapshot_date").select(
        dimension.key, "snapshot_date", struct(*dimension.tracked).alias("new")
    )
    lag_cols = {
        "old": lag("new").over(key_window),
        "previous_date": lag("snapshot_date").over(key_window),
    }

    def diff_attribute(name: str) -> Column:
        old, new = col("old")[name], col("new")[name]
        strings = (
            (old, new)
            if dimension.schema[name].dataType == TEXT
            else (iso_text(old), iso_text(new))
        )
        change = struct(
            lit(name).alias("attribute_name"),
            strings[0].alias("old_value"),
            strings[1].alias("new_value"),
        )
        return when(~old.eqNullSafe(new), change)

    return (
        states.withColumns(lag_cols)
        .filter("old != new")
        .select(
            "*", inline(array_compact(array(*map(diff_attribute, dimension.tracked))))
        )
        .select(
            dimension.key,
            "snapshot_date",
            "attribute_name",
            "previous_date",
            "old_value",
            "new_value",
        )
    )


def client_attribute_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an audit trail of client attribute changes, with the date and the old and new values."""
    return find_attribute_changes(read_snapshots(spark, data_dir, CLIENTS), CLIENTS)


def find_blacklist_periods(clients: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Find periods of consecutive snapshot dates on which a client held the same blacklisted passport.

    Dates without a blacklist snapshot use the most recent earlier one.
    """
    days = distinct_days(clients)
    blacklist_date = latest_day_up_to(col("snapshot_date"), distinct_days(blacklist))
    client_passports = deduplicate_by_key(clients, "client_id", "snapshot_date").select(
        "client_id", "passport_num", "snapshot_date", blacklist_date.alias("list_date")
    )
    blacklist_entries = blacklist.selectExpr(
        "passport_num", "snapshot_date AS list_date"
    ).distinct()
    blacklisted_clients = skew_aware_join(
        client_passports, blacklist_entries, ["passport_num", "list_date"]
    )

    day_index = day_number("snapshot_date", days)
    row_num = row_number().over(
        Window.partitionBy("client_id", "passport_num").orderBy("snapshot_date")
    )
    return (
        blacklisted_clients.withColumn("unlisted_days_before", day_index - row_num)
        .groupBy("client_id", "passport_num", "unlisted_days_before")
        .agg(
            F.min("snapshot_date").alias("first_date"),
            F.max("snapshot_date").alias("last_date"),
            count("*").alias("day_count"),
            (F.max(day_index) == len(days)).alias("ongoing"),
        )
        .drop("unlisted_days_before")
    )


def client_blacklist_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which each client held a blacklisted passport."""
    return find_blacklist_periods(
        read_snapshots(spark, data_dir, CLIENTS),
        read_snapshots(spark, data_dir, BLACKLIST),
    )
