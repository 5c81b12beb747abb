"""Jobs that publish catalog views and quarantine rejected snapshot rows across all three feeds."""

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from fraudmart.history.dimensions import (
    CLIENTS,
    DIMENSIONS,
    SNAPSHOT_TABLES,
    conform_snapshots,
    read_snapshots,
)
from fraudmart.history.merges import merge_new_days
from fraudmart.operators.scd2 import Dimension, get_rejected_rows
from fraudmart.operators.snapshots import distinct_days
from fraudmart.schemas import CLIENT, SOURCE_CLIENT, TERMINAL
from fraudmart.session import run_concurrently
from fraudmart.sources.tables import read_table
from fraudmart.warehouse import Warehouse


def publish_current_views(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    database: str = "default",
) -> DataFrame:
    """Merge all three dimensions, publish them to the catalog, and return the current rows read from a new session.

    The published names last only as long as the catalog. To persist them, use a metastore and pass ``warehouse_dir``.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    merge_tasks = (
        partial(
            merge_new_days,
            warehouse,
            dimension,
            read_snapshots(spark, data_dir, dimension),
        )
        for dimension in DIMENSIONS
    )
    run_concurrently(spark, *merge_tasks)
    warehouse.publish_in(database)

    reader_session = spark.newSession()

    def read_current_view(dimension: Dimension) -> DataFrame:
        history = reader_session.table(f"`{database}`.{dimension.name}_history")
        version_counts = history.groupBy(dimension.key).agg(
            count("*").alias("versions")
        )
        return reader_session.table(f"`{database}`.current_{dimension.name}").join(
            version_counts, dimension.key
        )

    feeds = _union_feeds(list(map(read_current_view, DIMENSIONS)))
    return feeds.select("feed", *CLIENT.names, *TERMINAL.names, "entry_dt", "versions")


def rejected_snapshot_rows(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine the snapshot rows a merge rejects, in their source schema, with the reason and occurrence count."""

    def find_rejected_rows(dimension: Dimension) -> tuple[DataFrame, list]:
        source_dimension = (
            replace(dimension, schema=SOURCE_CLIENT)
            if dimension == CLIENTS
            else dimension
        )
        snapshots = conform_snapshots(
            read_table(spark, data_dir, SNAPSHOT_TABLES[dimension]), source_dimension
        )
        return get_rejected_rows(snapshots, source_dimension), distinct_days(snapshots)

    rejected, days = zip(
        *run_concurrently(
            spark, *(partial(find_rejected_rows, dimension) for dimension in DIMENSIONS)
        )
    )
    quarantine = Warehouse(spark, warehouse_dir).table("rejected_snapshot_rows")
    quarantine.overwrite_parts(
        _union_feeds(rejected), col("snapshot_date"), set().union(*days)
    )
    return quarantine.read()


def _union_feeds(feeds: list[DataFrame]) -> DataFrame:
    """Union the per-dimension DataFrames, adding a ``feed`` column and filling missing columns with null."""
    tagged_feeds = (
        df.withColumn("feed", lit(dimension.name))
        for dimension, df in zip(DIMENSIONS, feeds)
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tagged_feeds
    )
