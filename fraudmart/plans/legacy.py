"""Compatibility jobs for legacy warehouse consumers and migration reconciliation.

These intentionally preserve legacy behavior: only rules 1 and 2, no transaction ID, and duplicate
source rows that fan out into duplicate hits.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    create_map,
    explode,
    expr,
    least,
    lit,
    sequence,
    when,
)

from fraudmart.functions.times import (
    day_array,
    day_first_text,
    day_number,
    iso_text,
    latest_day_up_to,
    run_time,
)
from fraudmart.history.dimensions import BLACKLIST, CLIENTS, TERMINALS, read_snapshots
from fraudmart.history.store import History
from fraudmart.operators.joins import skew_aware_join
from fraudmart.operators.rows import deduplicate_by_key, create_values_df
from fraudmart.operators.scd2 import Dimension, cast_validity_to_string
from fraudmart.operators.snapshots import distinct_days, latest_snapshot
from fraudmart.plans.facts import to_facts
from fraudmart.plans.loads import parse_files
from fraudmart.plans.report import last_file_date
from fraudmart.rules.evidence import (
    join_suspect_holders,
    read_holders,
    read_operations,
    with_blacklist_flag,
)
from fraudmart.rules.validity import expires_before_last_operation, is_expired
from fraudmart.schemas import TEXT, WHOLE_AMOUNT, schema
from fraudmart.sources.tables import read_table
from fraudmart.sources.transaction_files import get_rejected_lines, get_valid_rows
from fraudmart.warehouse import Warehouse

# The event_type labels expected by legacy report consumers, keyed by rule ID.
LEGACY_EVENT_TYPES = {
    1: "1.Совершение операции при просроченном или заблокированном паспорте.",
    2: "2.Совершение операции при недействующем договоре.",
}
# Sentinel value for a missing date in the legacy blacklist.
LEGACY_MISSING_DATE = "NaT"
LEGACY_BLACKLIST = Dimension(
    BLACKLIST.name, BLACKLIST.key, schema(entry_dt=TEXT, passport_num=TEXT)
)


def find_legacy_hits(operations_df: DataFrame, holders_df: DataFrame) -> DataFrame:
    """Return violations of rules 1 and 2, with ``rule_id`` and the number of report ``rows`` each one produces.

    ``holders_df`` must have the ``blacklisted`` and ``client_copies`` columns.
    """
    suspects_df = holders_df.withColumn(
        "first_end", least("passport_valid_to", "valid_to")
    ).filter(
        col("blacklisted") | expires_before_last_operation("first_end", operations_df)
    )
    violated_rule_ids = array(
        when(col("blacklisted") | is_expired("passport_valid_to"), 1),
        when(is_expired("valid_to"), 2),
    )
    return (
        join_suspect_holders(operations_df, suspects_df)
        .withColumn("rule_id", explode(violated_rule_ids))
        .filter("rule_id IS NOT NULL")
        .withColumn("rows", expr("copies * client_copies"))
    )


def to_legacy_report_rows(hits_df: DataFrame, reported_at: Column) -> DataFrame:
    """Format hits as the legacy report's six string columns, duplicating rows to match the legacy join fan-out."""
    event_types = create_map(
        *(lit(item) for pair in LEGACY_EVENT_TYPES.items() for item in pair)
    )
    return hits_df.withColumn("copy", explode(sequence(lit(1), "rows"))).select(
        iso_text("trans_date").alias("event_dt"),
        col("passport_num").alias("passport"),
        "fio",
        "phone",
        event_types[col("rule_id")].alias("event_type"),
        day_first_text(reported_at).alias("report_dt"),
    )


def fraud_report_compat(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append one run's hits to the six-column legacy report, including duplicates, and return the appended rows."""
    operations_df = read_operations(spark, data_dir)
    clients_df = _count_client_copies(
        latest_snapshot(read_snapshots(spark, data_dir, CLIENTS))
    )
    blacklist_df = latest_snapshot(read_snapshots(spark, data_dir, BLACKLIST))
    hits_df = find_legacy_hits(
        operations_df,
        with_blacklist_flag(read_holders(spark, data_dir, clients_df), blacklist_df),
    )

    report_table = Warehouse(spark, warehouse_dir).table("legacy_fraud_report")
    return report_table.read_parts(
        [
            report_table.append(
                to_legacy_report_rows(hits_df, run_time(last_file_date(operations_df)))
            )
        ]
    )


def load_transactions_compat(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append landing files to the legacy fact table, with whole-unit amounts and string timestamps. Not idempotent."""
    warehouse = Warehouse(spark, warehouse_dir)
    fact_table = warehouse.table("legacy_transactions")
    quarantine_table = warehouse.table("legacy_rejected_lines")
    parsed_df = parse_files(read_table(spark, data_dir, "landing_files"))
    legacy_columns = {
        "trans_date": iso_text("trans_date"),
        "amt": F.round("amt").cast(WHOLE_AMOUNT),
    }
    quarantine_table.append(get_rejected_lines(parsed_df))
    fact_table.append(to_facts(get_valid_rows(parsed_df)).withColumns(legacy_columns))
    return fact_table.read()


def merge_legacy_days(
    history: History, snapshots_df: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Merge unprocessed ``days`` into a legacy history one at a time, and return it with string validity timestamps."""
    for day in sorted(set(days) - set(history.runs())):
        history.merge(snapshots_df, [day], legacy=True)
    return cast_validity_to_string(history.read())


def scd2_clients_compat(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the legacy SCD2 client history: change detection is not null-safe and tombstones stay open."""
    history = Warehouse(spark, warehouse_dir).history(CLIENTS, prefix="legacy_")
    snapshots_df = read_snapshots(spark, data_dir, CLIENTS)
    return merge_legacy_days(history, snapshots_df, distinct_days(snapshots_df))


def scd2_terminals_compat(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Extend the imported SCD2 terminal history using legacy merge semantics."""
    history = Warehouse(spark, warehouse_dir).history(TERMINALS, prefix="legacy_")
    if not history.table.parts():
        history.replace(read_table(spark, data_dir, "terminal_history"))
    snapshots_df = read_snapshots(spark, data_dir, TERMINALS)
    return merge_legacy_days(history, snapshots_df, distinct_days(snapshots_df))


def scd2_blacklist_compat(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the legacy SCD2 blacklist history: dates are strings and tombstones stay open."""
    history = Warehouse(spark, warehouse_dir).history(
        LEGACY_BLACKLIST, prefix="legacy_"
    )
    snapshots_df = read_snapshots(spark, data_dir, BLACKLIST)
    deduplicated_df = deduplicate_by_key(snapshots_df, BLACKLIST.key, "snapshot_date")
    formatted_df = deduplicated_df.withColumn(
        "entry_dt", coalesce(iso_text("entry_dt"), lit(LEGACY_MISSING_DATE))
    )
    return merge_legacy_days(history, formatted_df, distinct_days(snapshots_df))


def daily_replay_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows each legacy run appended to its report, without generating them.

    Run n saw n copies of both the cards and the accounts, and reported all past hits again.
    """
    operations_df = read_operations(spark, data_dir)
    days = distinct_days(operations_df, "file_date")
    clients_df = _count_client_copies(
        _expand_snapshots_per_run(read_snapshots(spark, data_dir, CLIENTS), days)
    )
    blacklist_df = _expand_snapshots_per_run(
        read_snapshots(spark, data_dir, BLACKLIST), days
    )
    holders_df = with_blacklist_flag(
        read_holders(spark, data_dir, clients_df), blacklist_df, "run_date"
    )
    hits_df = (
        find_legacy_hits(operations_df, holders_df)
        .filter("file_date <= run_date")
        .select("run_date", "rule_id", "rows")
    )

    rule_ids = explode(lit(list(LEGACY_EVENT_TYPES))).alias("rule_id")
    zero_counts_df = create_values_df(spark, day_array(days), "run_date").select(
        "*", rule_ids, lit(0).alias("rows")
    )
    run_no = day_number("run_date", days)
    return (
        hits_df.unionByName(zero_counts_df)
        .groupBy("run_date", "rule_id")
        .agg(F.sum("rows").alias("rows"))
        .select(
            "run_date",
            run_no.alias("run_no"),
            "rule_id",
            (col("rows") * run_no * run_no).alias("appended_rows"),
        )
        .withColumn(
            "report_rows",
            F.sum("appended_rows").over(
                Window.partitionBy("rule_id").orderBy("run_date")
            ),
        )
    )


def _count_client_copies(clients_df: DataFrame) -> DataFrame:
    return clients_df.groupBy(*clients_df.columns).agg(
        count("*").alias("client_copies")
    )


def _expand_snapshots_per_run(
    snapshots_df: DataFrame, run_days: Sequence[date]
) -> DataFrame:
    """Return each snapshot's rows once for every ``run_date`` on which it was the latest snapshot."""
    latest_snapshot_date = latest_day_up_to(
        col("run_date"), distinct_days(snapshots_df)
    )
    runs_df = create_values_df(
        snapshots_df.sparkSession, day_array(run_days), "run_date"
    ).withColumn("snapshot_date", latest_snapshot_date)
    return skew_aware_join(snapshots_df, runs_df, "snapshot_date")
