"""Load source tables and transaction files into the warehouse."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, when

from fraudmart.functions.times import is_in_days
from fraudmart.operators.conform import conform_by_name, conform_by_position
from fraudmart.operators.snapshots import distinct_days, latest_snapshot
from fraudmart.plans.facts import get_partitions_for_days, write_batches
from fraudmart.schemas import SOURCE_CLIENT
from fraudmart.session import run_concurrently
from fraudmart.sources.landing import TRANSACTIONS_FEED, loadable_files
from fraudmart.sources.tables import read_export, read_table
from fraudmart.sources.transaction_files import (
    get_rejected_lines,
    get_valid_rows,
    parse_lines,
    read_lines,
)
from fraudmart.storage.scratch import materialize
from fraudmart.storage.table import Table
from fraudmart.warehouse import Warehouse


def refresh(warehouse: Warehouse, name: str, source: DataFrame) -> Table:
    """Fully overwrite a table with ``source``, matching columns by position."""
    table = warehouse.table(name)
    table.overwrite(conform_by_position(source, table.schema))
    return table


def stage_clients(warehouse: Warehouse, source: DataFrame) -> Table:
    """Stage the source client table, matching columns by name, so that all downstream steps see the same rows."""
    return refresh(warehouse, "staged_clients", conform_by_name(source, SOURCE_CLIENT))


def parse_files(files_df: DataFrame) -> DataFrame:
    """Parse the transaction files and materialize the result for reuse. Only rejected lines keep their raw text."""
    rejected_text = when(col("reason").isNotNull(), col("line_text"))
    return materialize(
        parse_lines(read_lines(files_df)).withColumn("line_text", rejected_text)
    )


def load_transaction_files(
    warehouse: Warehouse,
    files_df: DataFrame,
    days: Sequence[date],
    late_suffix: str | None = None,
) -> None:
    """Overwrite the batches for ``days`` with the valid lines of ``files_df``, and quarantine the rejected lines.

    Files with other dates are added to their own date's batch, in an extra partition suffixed with ``late_suffix``.
    """
    parsed_df = parse_files(files_df)
    quarantine = warehouse.table("rejected_lines")
    partition = concat_ws(
        "_", "file_date", when(~is_in_days("file_date", days), lit(late_suffix))
    )
    run_concurrently(
        warehouse.spark,
        lambda: write_batches(warehouse, get_valid_rows(parsed_df), partition, days),
        lambda: quarantine.overwrite_parts(
            get_rejected_lines(parsed_df),
            partition,
            [*days, *get_partitions_for_days(quarantine, days)],
        ),
    )


def load_cards(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Fully refresh the warehouse's card table from the source table."""
    return refresh(
        Warehouse(spark, warehouse_dir), "cards", read_export(spark, data_dir, "cards")
    ).read()


def load_accounts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Fully refresh the warehouse's account table from the source table."""
    return refresh(
        Warehouse(spark, warehouse_dir),
        "accounts",
        read_export(spark, data_dir, "accounts"),
    ).read()


def scan_clients_table(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the latest snapshot of the source client table, conformed to the warehouse schema."""
    source = latest_snapshot(read_export(spark, data_dir, "client_snapshots"))
    return stage_clients(Warehouse(spark, warehouse_dir), source).read()


def load_transactions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the landed transaction files into the fact table. Reloading a day overwrites only that day."""
    warehouse = Warehouse(spark, warehouse_dir)
    files_df = loadable_files(
        read_table(spark, data_dir, "landing_files"), TRANSACTIONS_FEED
    )
    load_transaction_files(warehouse, files_df, distinct_days(files_df, "file_date"))
    return warehouse.table("transactions").read()


def quarantine_transaction_lines(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid lines with their location and rejection reason, so that branches can resend them."""
    quarantine = Warehouse(spark, warehouse_dir).table("rejected_lines")
    files_df = loadable_files(
        read_table(spark, data_dir, "landing_files"), TRANSACTIONS_FEED
    )
    rejected_df = get_rejected_lines(parse_lines(read_lines(files_df)))
    days = distinct_days(files_df, "file_date")
    quarantine.overwrite_parts(
        rejected_df,
        col("file_date"),
        [*days, *get_partitions_for_days(quarantine, days)],
    )
    return quarantine.read().drop("file_date")
