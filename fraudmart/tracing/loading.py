"""Queries exposing each stage of ingestion, from raw text files to the fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from fraudmart.functions.text import card_key, full_name
from fraudmart.functions.times import (
    END_OF_TIME,
    day_first_text,
    iso_text,
    moment,
    run_time,
)
from fraudmart.history.dimensions import (
    BLACKLIST,
    CLIENTS,
    read_current,
    read_snapshots,
)
from fraudmart.operators.conform import conform_by_position
from fraudmart.operators.scd2 import VERSION_GAP
from fraudmart.operators.snapshots import distinct_days
from fraudmart.plans.facts import to_facts, store_transactions
from fraudmart.schemas import TRANSACTION
from fraudmart.sources.tables import read_export, read_table
from fraudmart.sources.transaction_files import get_valid_rows, parse_lines, read_lines
from fraudmart.warehouse import Warehouse


def parsed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid lines of the landed transaction files as typed rows with their source file. Nothing is written."""
    return get_valid_rows(_read_parsed_lines(spark, data_dir))


def parsed_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's raw timestamp field and its parsed value, which is null if the field was rejected."""
    return _read_parsed_lines(spark, data_dir).selectExpr(
        "file_path",
        "line_no",
        "split_part(line_text, ';', 2) AS field_text",
        "trans_date",
    )


def parsed_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's raw amount field and its parsed value, which is null if the field was rejected."""
    return _read_parsed_lines(spark, data_dir).selectExpr(
        "file_path", "line_no", "split_part(line_text, ';', 3) AS field_text", "amt"
    )


def conformed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the source transactions to the warehouse schema, matching columns by position."""
    return conform_by_position(
        read_export(spark, data_dir, "card_transactions"), TRANSACTION
    )


def stamped_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conformed transactions with the audit timestamps added on load."""
    return to_facts(conformed_transactions(spark, data_dir))


def appended_transactions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append the source transactions in daily batches and return the fact table, without running fraud rules."""
    warehouse = Warehouse(spark, warehouse_dir)
    transactions = read_table(spark, data_dir, "card_transactions")
    store_transactions(
        warehouse, transactions, distinct_days(transactions, "file_date")
    )
    return warehouse.table("transactions").read()


def card_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw card number with its normalized join key and transaction count."""
    card_counts = (
        read_table(spark, data_dir, "card_transactions").groupBy("card_num").count()
    )
    return card_counts.select("card_num", card_key(), col("count").alias("operations"))


def client_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current client's full name, formatted for the report."""
    return read_current(spark, data_dir, CLIENTS).select("client_id", full_name())


def run_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD2 timestamps for each file date: the start and end of new versions and the end of old ones."""
    run_at = run_time(col("file_date"))
    timestamps = {
        "run_at": run_at,
        "closes_at": run_at - VERSION_GAP,
        "open_until": iso_text(moment(END_OF_TIME)),
    }
    by_file_date = read_table(spark, data_dir, "card_transactions").groupBy("file_date")
    return by_file_date.agg(count("*").alias("operations")).withColumns(timestamps)


def day_first_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's timestamp in the legacy report's day-first format."""
    transactions = read_table(spark, data_dir, "card_transactions")
    return transactions.select(
        "trans_id", "trans_date", day_first_text("trans_date").alias("day_first")
    )


def blacklist_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the blacklist snapshots with dates formatted as strings, matching the legacy staging table."""
    snapshots = read_snapshots(spark, data_dir, BLACKLIST)
    return snapshots.withColumns(
        {name: iso_text(name) for name in ("entry_dt", "snapshot_date")}
    )


def _read_parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_lines(read_lines(read_table(spark, data_dir, "landing_files")))
