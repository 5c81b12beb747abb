"""Partition layout and maintenance of the fact table.

A ``<file_date>`` partition holds that day's full batch, and ``<file_date>_<suffix>`` partitions hold files
appended to it. Compaction moves the rows into partitions named ``on_<event day>``.
"""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, lit, to_date

from fraudmart.functions.times import day_literal, is_in_days, run_time
from fraudmart.operators.conform import with_audit_columns, nullify_empty_strings
from fraudmart.operators.snapshots import distinct_days
from fraudmart.sources.tables import read_table
from fraudmart.storage.table import Table, grouped_by_part
from fraudmart.warehouse import FACT, Warehouse

COMPACTED_PREFIX = "on_"
UNDATED_SUFFIX = "no_day"


class CompactionError(RuntimeError):
    """The compacted files did not match the source control totals and were not committed."""


def to_facts(transactions: DataFrame) -> DataFrame:
    """Add audit columns to transactions, using the run timestamp for their ``file_date``."""
    return with_audit_columns(transactions, run_time(col("file_date")))


def event_day_partition() -> Column:
    return concat(
        lit(COMPACTED_PREFIX),
        coalesce(to_date("trans_date").cast("string"), lit(UNDATED_SUFFIX)),
    )


def get_partitions_for_days(table: Table, days: Collection[date]) -> list[str]:
    """Return the batch partitions for ``days``, regardless of which job loaded them."""
    date_prefixes = set(map(str, days))
    return [name for name in table.parts() if name.partition("_")[0] in date_prefixes]


def read_facts_as_of(
    table: Table, day: date, partitions: Collection[str] | None = None
) -> DataFrame:
    """Read facts with a ``file_date`` on or before ``day`` from the given partitions (all by default)."""
    names = table.parts() if partitions is None else partitions
    candidates = (
        name
        for name in names
        if name.startswith(COMPACTED_PREFIX) or name.partition("_")[0] <= str(day)
    )
    return table.read_parts(candidates).filter(col("file_date") <= day_literal(day))


def write_batches(
    warehouse: Warehouse,
    transactions: DataFrame,
    partition_by: Column,
    days: Sequence[date],
) -> None:
    """Write transactions by ``partition_by``, replacing the batches for ``days`` even if they were already compacted."""
    table = warehouse.table("transactions")
    replaced_partitions = get_partitions_for_days(table, days)
    facts_df = to_facts(transactions).select(
        *FACT.names, partition_by.cast("string").alias("part")
    )
    if replaced_partitions and (
        compacted_partitions := [
            name for name in table.parts() if name.startswith(COMPACTED_PREFIX)
        ]
    ):
        affected_partitions = distinct_days(
            table.read_parts(compacted_partitions).filter(
                is_in_days("file_date", days)
            ),
            event_day_partition(),
        )
        retained_df = table.read_parts(affected_partitions).filter(
            ~is_in_days("file_date", days)
        )
        facts_df = facts_df.unionByName(
            retained_df.withColumn("part", event_day_partition())
        )
        replaced_partitions = replaced_partitions + affected_partitions
    table.overwrite_parts(facts_df, col("part"), [*days, *replaced_partitions])


def store_transactions(
    warehouse: Warehouse, transactions: DataFrame, days: Sequence[date]
) -> None:
    """Write the transactions for ``days`` to the fact table, one batch per ``file_date``."""
    batches_df = nullify_empty_strings(
        transactions.filter(is_in_days("file_date", days))
    )
    write_batches(warehouse, batches_df, col("file_date"), days)


def compact(warehouse: Warehouse) -> None:
    """Compact all batches into event-day partitions in one commit. Do not run while a load is incomplete.

    Only partitions that receive new rows are rewritten, into files of Spark's advisory partition size. Superseded
    files are then removed if this run wrote them; older ones are listed by ``Table.unused_folders``.
    """
    table = warehouse.table("transactions")
    batch_partitions = [
        name for name in table.parts() if not name.startswith(COMPACTED_PREFIX)
    ]
    target_partitions = distinct_days(
        table.read_parts(batch_partitions), event_day_partition()
    )
    if not target_partitions:
        return
    source_df = table.read_parts(batch_partitions + target_partitions)

    def validate_totals(compacted_df: DataFrame) -> None:
        before = _compute_control_totals(source_df)
        after = _compute_control_totals(compacted_df)
        if before != after:
            raise CompactionError(
                f"the batch totals {sorted(before - after)} became {sorted(after - before)}"
            )

    table.overwrite_parts(
        grouped_by_part(source_df, event_day_partition()),
        event_day_partition(),
        batch_partitions,
        validate_totals,
    )
    table.remove_own_unused()


def _compute_control_totals(facts_df: DataFrame) -> set[tuple]:
    return set(
        map(
            tuple, facts_df.groupBy("file_date").agg(count("*"), F.sum("amt")).collect()
        )
    )


def compact_transactions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load source transactions as daily batches, then compact the fact table by event day without changing any rows."""
    warehouse = Warehouse(spark, warehouse_dir)
    transactions = read_table(spark, data_dir, "card_transactions")
    store_transactions(
        warehouse, transactions, distinct_days(transactions, "file_date")
    )
    compact(warehouse)
    facts_df = warehouse.table("transactions").read()
    return facts_df.select(
        *transactions.columns, to_date("trans_date").alias("event_day")
    )
