"""Backfill the warehouse from historical source data, reproducing the results of the nightly runs."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fraudmart.functions.times import day_array
from fraudmart.history.dimensions import SNAPSHOT_TABLES
from fraudmart.history.merges import merge_snapshots
from fraudmart.history.store import StaleRunError
from fraudmart.operators.joins import anti_join
from fraudmart.operators.rows import create_values_df
from fraudmart.operators.scd2 import Dimension
from fraudmart.operators.snapshots import distinct_days
from fraudmart.plans.backlog import get_operations_near_alerts
from fraudmart.plans.facts import store_transactions
from fraudmart.plans.loads import refresh
from fraudmart.plans.report import ALERT_KEY_COLUMNS, publish_days, read_evidence_as_of
from fraudmart.rules.rulebook import BUILT_IN_RULES, Rule, find_alerts
from fraudmart.session import run_concurrently
from fraudmart.sources.tables import read_export, read_table
from fraudmart.warehouse import Warehouse


def backfill(
    warehouse: Warehouse,
    transactions: DataFrame,
    cards: DataFrame,
    accounts: DataFrame,
    snapshots: Mapping[Dimension, DataFrame],
    rules: Sequence[Rule] = BUILT_IN_RULES,
) -> list[date]:
    """Process every day that has source data but no finished run, and return those days.

    All pending days are loaded in one pass over each input. Each day is then evaluated against the warehouse as of
    that day and marked as finished, so repeating the call resumes an interrupted backfill.
    """
    spark = warehouse.spark
    finished_days = set(warehouse.finished_days())
    days_per_source = run_concurrently(
        spark,
        *(partial(distinct_days, df) for df in snapshots.values()),
        partial(distinct_days, transactions, "file_date"),
    )
    pending_days = sorted(set().union(*days_per_source) - finished_days)
    if not pending_days:
        return []
    if pending_days[0] < max(finished_days, default=date.min):
        raise StaleRunError(
            f"cannot run {pending_days[0]}: the warehouse has finished {max(finished_days)}"
        )

    run_concurrently(
        spark,
        partial(refresh, warehouse, "cards", cards),
        partial(refresh, warehouse, "accounts", accounts),
        partial(store_transactions, warehouse, transactions, pending_days),
        *(
            partial(
                merge_snapshots,
                warehouse,
                dimension,
                df,
                sorted(set(snapshot_days) - finished_days),
            )
            for (dimension, df), snapshot_days in zip(
                snapshots.items(), days_per_source
            )
        ),
    )

    def mark_finished(day: date) -> None:
        warehouse.table("finished_runs").overwrite_parts(
            create_values_df(spark, day_array([day]), "run_date"), str(day)
        )

    publish_days(warehouse, pending_days, rules, finish=mark_finished)
    return pending_days


def daily_replay(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill the warehouse day by day from historical source data, and return the resulting fraud report."""
    warehouse = Warehouse(spark, warehouse_dir)
    backfill(
        warehouse,
        transactions=read_table(spark, data_dir, "card_transactions"),
        cards=read_export(spark, data_dir, "cards"),
        accounts=read_export(spark, data_dir, "accounts"),
        snapshots={
            dimension: read_table(spark, data_dir, name)
            for dimension, name in SNAPSHOT_TABLES.items()
        },
    )
    return warehouse.table("fraud_report").read()


def find_retractions(
    warehouse: Warehouse, rules: Sequence[Rule] = BUILT_IN_RULES
) -> DataFrame:
    """Return published alerts that no longer trigger as of the latest finished run. The report is not modified.

    Built-in rule hits carry their operation's ID and timestamp, so only operations near an alert are evaluated.
    Custom rules have no such guarantee, so they require evaluating all operations.
    """
    report_df = warehouse.table("fraud_report").read()
    evidence = read_evidence_as_of(
        warehouse, max(warehouse.finished_days(), default=date.max)
    )
    if all(rule in BUILT_IN_RULES for rule in rules):
        max_reach = max(rule.reach for rule in rules)
        evidence = replace(
            evidence,
            operations=get_operations_near_alerts(
                evidence.operations, report_df, max_reach
            ),
        )
    return anti_join(
        report_df, find_alerts(evidence.prepared(), rules), ALERT_KEY_COLUMNS
    )


def report_retractions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill, then return alerts invalidated by blacklist removals, passport renewals, deleted clients or late data."""
    warehouse = Warehouse(spark, warehouse_dir)
    daily_replay(spark, data_dir, warehouse.root)
    return find_retractions(warehouse)
