"""Streaming fraud rules. Each applies the batch rule implementation to the rows that a micro-batch can affect."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, sequence, to_date
from pyspark.sql.streaming import StreamingQuery

from fraudmart.history.dimensions import TERMINALS, read_current
from fraudmart.operators.conform import conform_by_name
from fraudmart.operators.joins import anti_join, skew_aware_join
from fraudmart.operators.snapshots import distinct_days
from fraudmart.rules.city_hop import HOP_LIMIT, hops, visits, with_adjacent_visits
from fraudmart.rules.evidence import (
    Evidence,
    to_operations,
    read_flagged_holders,
    read_holders,
)
from fraudmart.rules.probing import PROBING_SPAN, select_attempts, successful_probes
from fraudmart.rules.rulebook import BAD_PASSPORT, EXPIRED_ACCOUNT, find_alerts
from fraudmart.schemas import BLACKLIST_ENTRY
from fraudmart.session import run_concurrently
from fraudmart.sources.tables import stream_table
from fraudmart.storage.scratch import materialize
from fraudmart.streaming.batches import DailyTable, start
from fraudmart.streaming.flags import IncrementalFlags
from fraudmart.warehouse import Warehouse

BLACKLIST_MATCH_WINDOW_DAYS = 3


def start_validity_alerts(
    warehouse: Warehouse,
    transactions: DataFrame,
    holders: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append alerts for rules 1 and 2 to ``validity_alerts``, without duplicates for redelivered operations."""
    materialized_holders = materialize(holders)
    alerts_table = DailyTable(warehouse, "validity_alerts", "event_dt")

    def evaluate_batch(batch_df: DataFrame, batch_id: int) -> None:
        alerts_table.append_unseen(
            find_alerts(
                Evidence(batch_df, materialized_holders),
                [BAD_PASSPORT, EXPIRED_ACCOUNT],
            ),
            batch_id,
        )

    operations = to_operations(transactions).select(
        "card_key", "trans_id", "trans_date"
    )
    return start(
        warehouse, "validity_alerts", operations, evaluate_batch, trigger_interval
    )


def start_city_hops(
    warehouse: Warehouse,
    transactions: DataFrame,
    terminals: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``city_hop_flags`` as the result of rule 3 on all rows so far. Late rows can add or retract flags."""
    flags = IncrementalFlags(
        warehouse,
        "seen_visits",
        "city_hop_flags",
        HOP_LIMIT,
        lambda df: hops(with_adjacent_visits(df)),
    )

    def evaluate_batch(batch_df: DataFrame, batch_id: int) -> None:
        flags.add(visits(batch_df, terminals), batch_id)

    operations = to_operations(transactions).select(
        "card_key", "trans_id", "trans_date", "terminal"
    )
    return start(warehouse, "city_hops", operations, evaluate_batch, trigger_interval)


def start_amount_probing(
    warehouse: Warehouse, transactions: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain ``probing_flags`` as the result of rule 4 on all rows so far. Late rows can add or retract flags."""
    flags = IncrementalFlags(
        warehouse, "seen_attempts", "probing_flags", PROBING_SPAN, successful_probes
    )
    return start(
        warehouse,
        "amount_probing",
        select_attempts(to_operations(transactions)),
        flags.add,
        trigger_interval,
    )


def _expand_dates(days: Iterable[date], margin_days: int) -> set[date]:
    ordinals = {
        day.toordinal() + offset
        for day in days
        for offset in range(-margin_days, margin_days + 1)
    }
    return {
        date.fromordinal(ordinal)
        for ordinal in ordinals
        if 1 <= ordinal <= date.max.toordinal()
    }


def join_blacklist_within_window(
    operations: DataFrame, blacklist: DataFrame
) -> DataFrame:
    """Join operations to blacklist entries for the same passport dated at most three days before or after."""
    entry_date = col("entry_dt")
    entries_by_day = blacklist.withColumn(
        "day",
        explode(
            sequence(
                entry_date - BLACKLIST_MATCH_WINDOW_DAYS,
                entry_date + BLACKLIST_MATCH_WINDOW_DAYS,
            )
        ),
    )
    operations_by_day = operations.withColumn("day", to_date("trans_date"))
    return skew_aware_join(
        operations_by_day, entries_by_day, ["passport_num", "day"]
    ).drop("day")


def start_blacklist_matches(
    warehouse: Warehouse,
    transactions: DataFrame,
    blacklist: DataFrame,
    holders: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Join the transaction and blacklist streams into ``blacklist_matches``, regardless of arrival order."""
    passports = materialize(
        holders.select("card_key", "client_id", "passport_num").dropna().distinct()
    )
    operations_table = DailyTable(warehouse, "seen_client_operations", "trans_date")
    entries_table = warehouse.table("seen_listings")
    matches_table = DailyTable(warehouse, "blacklist_matches", "trans_date")

    def match_batch(batch_df: DataFrame, batch_id: int) -> None:
        operations = skew_aware_join(
            batch_df.drop(*BLACKLIST_ENTRY.names).filter("trans_date IS NOT NULL"),
            passports,
            "card_key",
        )
        batch_entries = batch_df.select(*BLACKLIST_ENTRY.names).dropna().distinct()
        previous_entries = entries_table.read(
            lambda partition: int(partition) < batch_id
        )
        run_concurrently(
            warehouse.spark,
            lambda: operations_table.append(operations, batch_id),
            lambda: entries_table.overwrite_parts(
                anti_join(batch_entries, previous_entries, BLACKLIST_ENTRY.names),
                str(batch_id),
            ),
        )
        new_entries = entries_table.read_parts([batch_id])
        affected_days = _expand_dates(
            distinct_days(new_entries, "entry_dt"), BLACKLIST_MATCH_WINDOW_DAYS
        )
        new_operation_matches = join_blacklist_within_window(
            operations_table.read_batch(batch_id), entries_table.read()
        )
        new_entry_matches = join_blacklist_within_window(
            operations_table.read(affected_days, without_batch=batch_id), new_entries
        )
        matches_table.append_unseen(
            new_operation_matches.unionByName(new_entry_matches).distinct(), batch_id
        )

    combined_stream = (
        to_operations(transactions)
        .select("card_key", "trans_id", "trans_date")
        .unionByName(
            conform_by_name(blacklist, BLACKLIST_ENTRY), allowMissingColumns=True
        )
    )
    return start(
        warehouse, "blacklist_matches", combined_stream, match_batch, trigger_interval
    )


def stream_validity_alerts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Generate passport and account alerts (rules 1 and 2) as transactions arrive."""
    warehouse = Warehouse(spark, warehouse_dir)
    transactions = stream_table(spark, data_dir, "card_transactions")
    start_validity_alerts(
        warehouse, transactions, read_flagged_holders(spark, data_dir)
    ).awaitTermination()
    return warehouse.table("validity_alerts").read()


def stream_city_hop(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run rule 3 on the stream, flagging both operations of a city hop even when they arrive in different batches."""
    warehouse = Warehouse(spark, warehouse_dir)
    transactions = stream_table(spark, data_dir, "card_transactions")
    start_city_hops(
        warehouse, transactions, read_current(spark, data_dir, TERMINALS)
    ).awaitTermination()
    return warehouse.table("city_hop_flags").read()


def stream_amount_probing(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run rule 4 on the stream, tracking each card's declined attempts across batches."""
    warehouse = Warehouse(spark, warehouse_dir)
    start_amount_probing(
        warehouse, stream_table(spark, data_dir, "card_transactions")
    ).awaitTermination()
    return warehouse.table("probing_flags").read()


def stream_blacklist_matches(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Join the transaction and blacklist streams to detect activity in the days before and after a blacklisting."""
    warehouse = Warehouse(spark, warehouse_dir)
    transactions = stream_table(spark, data_dir, "card_transactions")
    blacklist = stream_table(spark, data_dir, "blacklist_snapshots")
    start_blacklist_matches(
        warehouse, transactions, blacklist, read_holders(spark, data_dir)
    ).awaitTermination()
    return warehouse.table("blacklist_matches").read()
