"""Streaming ingestion of transaction files, transactions and terminal snapshots."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count, count_if, lit, when
from pyspark.sql.streaming import StreamingQuery

from fraudmart.functions.operations import total
from fraudmart.history.dimensions import TERMINALS
from fraudmart.history.merges import merge_snapshots
from fraudmart.operators.scd2 import cast_validity_to_string
from fraudmart.operators.snapshots import distinct_days
from fraudmart.plans.facts import to_facts, get_partitions_for_days
from fraudmart.plans.loads import parse_files
from fraudmart.rules.evidence import to_operations
from fraudmart.session import run_concurrently
from fraudmart.sources.landing import TRANSACTIONS_FEED, archive_path, loadable_files
from fraudmart.sources.tables import stream_table
from fraudmart.sources.transaction_files import get_rejected_lines, get_valid_rows
from fraudmart.streaming.batches import DailyTable, is_on_time, start
from fraudmart.warehouse import TABLES, Warehouse


def start_file_ingest(
    warehouse: Warehouse, landing: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Load each transaction file once into ``transactions`` and ``rejected_lines``, and record it in ``file_ledger``.

    The ledger is written last, so it lists only files whose rows are committed. Paths in the ledger are never
    reloaded. Batch loads have no such ledger, so a file for a day that was already batch-loaded raises an error.
    """
    facts, quarantine, ledger = map(
        warehouse.table, ("transactions", "rejected_lines", "file_ledger")
    )

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        if str(batch_id) in ledger.parts():
            return
        new_files = batch_df.join(
            ledger.read().select("file_path"), "file_path", "left_anti"
        )
        for name in get_partitions_for_days(
            facts, distinct_days(new_files, "file_date")
        ):
            if not name.partition("_")[2].isdigit():
                raise ValueError(
                    f"the batch {name} was not loaded by this stream, which could load its files twice"
                )
        parsed = parse_files(new_files)
        partition = concat_ws("_", "file_date", lit(batch_id))
        run_concurrently(
            warehouse.spark,
            lambda: facts.overwrite_parts(to_facts(get_valid_rows(parsed)), partition),
            lambda: quarantine.overwrite_parts(get_rejected_lines(parsed), partition),
        )
        ledger.overwrite_parts(build_ledger_entries(new_files, parsed), str(batch_id))

    return start(
        warehouse,
        "file_ingest",
        loadable_files(landing, TRANSACTIONS_FEED),
        load_batch,
        trigger_interval,
    )


def build_ledger_entries(files: DataFrame, parsed: DataFrame) -> DataFrame:
    """Return one row of control totals per file, including empty files."""
    is_valid = col("line_no").isNotNull() & col("reason").isNull()
    return (
        parsed.unionByName(
            files.select("file_path", "file_date"), allowMissingColumns=True
        )
        .groupBy("file_path", "file_date")
        .agg(
            count_if(is_valid).alias("loaded_rows"),
            count("reason").alias("rejected_lines"),
            total(when(is_valid, col("amt"))).alias("total_amt"),
        )
        .select("*", archive_path())
    )


def start_deduplication(
    warehouse: Warehouse, transactions: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Deduplicate on-time rows into ``unique_transactions`` and route the rest to ``untimely_transactions``."""
    unique_table = DailyTable(warehouse, "unique_transactions", "trans_date")
    untimely_table = warehouse.table("untimely_transactions")

    def deduplicate_batch(batch_df: DataFrame, batch_id: int) -> None:
        on_time_df = to_operations(batch_df.filter(is_on_time())).select(
            *TABLES["unique_transactions"].names
        )
        run_concurrently(
            warehouse.spark,
            lambda: unique_table.append_unseen(on_time_df.distinct(), batch_id),
            lambda: untimely_table.overwrite_parts(
                batch_df.filter(~is_on_time()), str(batch_id)
            ),
        )

    return start(
        warehouse, "deduplication", transactions, deduplicate_batch, trigger_interval
    )


def start_terminal_history(
    warehouse: Warehouse, snapshots: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Merge incoming terminal snapshots into the SCD2 history.

    A batch may contain several days or only part of one, so rows are staged first and the history
    is re-merged from the earliest day in the batch.
    """
    staging_table = DailyTable(warehouse, "seen_terminal_snapshots", "snapshot_date")

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        staging_table.append(batch_df, batch_id)
        first_day = min(staging_table.days(batch_id), default=date.max)
        days = [day for day in staging_table.days() if day >= first_day]
        merge_snapshots(warehouse, TERMINALS, staging_table.read(days), days)

    return start(
        warehouse, "terminal_history", snapshots, merge_batch, trigger_interval
    )


def ingest_files_once(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest each landed transaction file exactly once across restarts, and return the ledger."""
    warehouse = Warehouse(spark, warehouse_dir)
    start_file_ingest(
        warehouse, stream_table(spark, data_dir, "landing_files")
    ).awaitTermination()
    return warehouse.table("file_ledger").read()


def stream_dedup_transactions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Deduplicate the transaction stream, routing rows that arrive too late to a side table."""
    warehouse = Warehouse(spark, warehouse_dir)
    start_deduplication(
        warehouse, stream_table(spark, data_dir, "card_transactions")
    ).awaitTermination()
    return warehouse.table("unique_transactions").read()


def stream_scd2_terminals(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain the SCD2 terminal history from a stream of snapshots."""
    warehouse = Warehouse(spark, warehouse_dir)
    start_terminal_history(
        warehouse, stream_table(spark, data_dir, "terminal_snapshots")
    ).awaitTermination()
    return cast_validity_to_string(warehouse.history(TERMINALS).read())
