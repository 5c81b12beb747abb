"""Evaluate the fraud rules and publish their alerts to the fraud report."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fraudmart.functions.times import day_literal, run_time
from fraudmart.history.dimensions import BLACKLIST, CLIENTS, TERMINALS
from fraudmart.operators.joins import anti_join, semi_join
from fraudmart.plans.backlog import judged_state, operations_by_run, record_judged
from fraudmart.plans.facts import read_facts_as_of
from fraudmart.rules.evidence import (
    Evidence,
    to_operations,
    card_owners,
    filter_by_run,
    read_evidence,
    with_blacklist_flag,
    with_clients,
)
from fraudmart.rules.rulebook import BUILT_IN_RULES, Rule, find_alerts
from fraudmart.session import run_concurrently
from fraudmart.storage.scratch import materialize, short_lived_scratch
from fraudmart.warehouse import Warehouse

log = logging.getLogger(__name__)

# The key excludes the client's name, phone and passport, so that changing them does not create a new alert.
ALERT_KEY_COLUMNS = ("trans_id", "event_dt", "rule_id")
DAYS_PER_EVALUATION_BATCH = 8


def to_report_rows(alerts: DataFrame, day: date | None) -> DataFrame:
    return alerts.withColumn("report_dt", run_time(day))


def publish(
    warehouse: Warehouse, alerts: DataFrame, day: date | None, are_few: bool = False
) -> None:
    """Idempotently append the alerts that have not been reported yet. Published rows are never updated.

    Set ``are_few`` when the alerts are materialized and small relative to the report. The report is then
    pre-filtered to their keys with a semi join, to avoid shuffling it.
    """
    report = warehouse.table("fraud_report")
    reported_df = (
        semi_join(report.read(), alerts, ALERT_KEY_COLUMNS)
        if are_few
        else report.read()
    )
    report.append(
        to_report_rows(anti_join(alerts, reported_df, ALERT_KEY_COLUMNS), day)
    )


def stored_owners(warehouse: Warehouse) -> DataFrame:
    """Return the :func:`card_owners` of the stored cards and accounts, which are the same for every day."""
    return card_owners(
        warehouse.table("cards").read(), warehouse.table("accounts").read()
    )


def read_evidence_as_of(
    warehouse: Warehouse,
    day: date,
    owners_df: DataFrame | None = None,
    earlier: Sequence[date] = (),
) -> Evidence:
    """Read the evidence as of the loads for ``day``, even if later days have been loaded since.

    If sorted ``earlier`` days are given, the holders and terminals cover those runs too, with one row per version.
    """
    transactions_df = read_facts_as_of(warehouse.table("transactions"), day)
    histories = map(warehouse.history, (CLIENTS, BLACKLIST, TERMINALS))
    clients_df, blacklist_df, terminals_df = (
        history.after_run(day, earlier) for history in histories
    )
    owners_df = stored_owners(warehouse) if owners_df is None else owners_df
    holders_df = with_clients(owners_df, with_blacklist_flag(clients_df, blacklist_df))
    # Fingerprints stored by earlier runs depend on this column order.
    columns = [
        "passport_num",
        *holders_df.drop("passport_num", "blacklisted").columns,
        "blacklisted",
    ]
    return Evidence(
        to_operations(transactions_df), holders_df.select(columns), terminals_df
    )


def publish_days(
    warehouse: Warehouse,
    days: Sequence[date],
    rules: Sequence[Rule],
    finish: Callable[[date], None],
    first_open: date = date.min,
    join_owners: Callable[[Warehouse], DataFrame] = stored_owners,
) -> None:
    """Evaluate and publish loaded days in order, calling ``finish`` for each as soon as its alerts are stored.

    A run covers all transactions up to its date, since a new blacklist entry or a late row can flag older
    ones, but it evaluates only those that new data could affect. Only publishing depends on earlier days, so a
    backlog is evaluated in multi-day batches. Days before ``first_open`` are already complete and are
    re-evaluated after a correction; their new alerts are reported under ``first_open``.
    """

    def finish_and_log(day: date) -> None:
        finish(day)
        log.info("finished the run of %s", day)

    owners_df = join_owners(warehouse)
    for start in range(0, len(days), DAYS_PER_EVALUATION_BATCH):
        batch_days = days[start : start + DAYS_PER_EVALUATION_BATCH]
        with short_lived_scratch(warehouse.spark):
            batch_evidence = _materialize_evidence(warehouse, batch_days, owners_df)
            runs = {
                day: _get_run_evidence(batch_evidence, run_no, day)
                for run_no, day in enumerate(batch_days, 1)
            }
            # Only the next finish call depends on the previous one, so each runs concurrently with the following step.
            finish_tasks = []
            for day, alerts_df in zip(
                batch_days,
                _judge_runs(
                    warehouse, runs, rules, batch_evidence if len(runs) > 1 else None
                ),
            ):
                publish_task = partial(
                    publish, warehouse, alerts_df, max(day, first_open), are_few=True
                )
                run_concurrently(warehouse.spark, publish_task, *finish_tasks)
                finish_tasks = (
                    [partial(finish_and_log, day)] if day >= first_open else []
                )
            record_state_task = partial(
                record_judged, warehouse, runs[batch_days[-1]], batch_days[-1], rules
            )
            run_concurrently(warehouse.spark, record_state_task, *finish_tasks)


def _materialize_evidence(
    warehouse: Warehouse, days: Sequence[date], owners_df: DataFrame
) -> Evidence:
    evidence = read_evidence_as_of(warehouse, days[-1], owners_df, earlier=days[:-1])
    return replace(evidence, holders=materialize(evidence.holders))


def _get_run_evidence(batch_evidence: Evidence, run_no: int, day: date) -> Evidence:
    operations_df = batch_evidence.operations.filter(
        col("file_date") <= day_literal(day)
    )
    return Evidence(
        operations_df,
        filter_by_run(batch_evidence.holders, run_no),
        filter_by_run(batch_evidence.terminals, run_no),
    )


def _judge_runs(
    warehouse: Warehouse,
    runs: dict[date, Evidence],
    rules: Sequence[Rule],
    batch_evidence: Evidence | None,
) -> list[DataFrame]:
    """Return the alerts for each run. A rule without a ``reach`` must be evaluated on all operations.

    Built-in rules are evaluated in one pass over ``batch_evidence``, if given. Custom rules are evaluated per run.
    """
    batch_rules = [
        rule for rule in rules if batch_evidence is not None and rule in BUILT_IN_RULES
    ]
    per_run_rules = [rule for rule in rules if rule not in batch_rules]
    bounded_rules, unbounded_rules = (
        [rule for rule in per_run_rules if (rule.reach is None) == is_unbounded]
        for is_unbounded in (False, True)
    )
    max_reach = max(
        (rule.reach for rule in batch_rules + bounded_rules), default=timedelta(0)
    )
    candidates_df = operations_by_run(
        warehouse,
        judged_state(warehouse, rules),
        runs,
        max_reach,
        None if bounded_rules else batch_evidence,
    )
    batch_alert_dfs = []
    if batch_rules:
        batch_alert_dfs.append(
            materialize(
                find_alerts(
                    replace(batch_evidence, operations=candidates_df).surveyed(),
                    batch_rules,
                ),
                "run_no",
            )
        )

    def evaluate_run(run_no: int, evidence: Evidence) -> DataFrame:
        operations_df, *alert_dfs = (
            df.filter(col("run_no") == run_no).drop("run_no")
            for df in (candidates_df, *batch_alert_dfs)
        )
        for rule_evidence, rule_group in (
            (replace(evidence, operations=operations_df), bounded_rules),
            (evidence, unbounded_rules),
        ):
            if rule_group:
                alert_dfs.append(
                    materialize(find_alerts(rule_evidence.surveyed(), rule_group))
                )
        return reduce(DataFrame.unionByName, alert_dfs)

    return run_concurrently(
        warehouse.spark,
        *(partial(evaluate_run, *run) for run in enumerate(runs.values(), 1))
    )


def last_file_date(transactions: DataFrame) -> date | None:
    return transactions.agg(F.max("file_date")).first()[0]


def fraud_report(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    rules: Sequence[Rule] = BUILT_IN_RULES,
) -> DataFrame:
    """Evaluate the fraud rules over all stored transactions and publish the alerts to the report table."""
    warehouse = Warehouse(spark, warehouse_dir)
    with short_lived_scratch(spark):
        evidence = read_evidence(spark, data_dir).prepared()
        publish(warehouse, find_alerts(evidence, rules), evidence.last_file_date)
    return warehouse.table("fraud_report").read()


def get_or_build_report(
    spark: SparkSession, folder: str, warehouse_dir: str | None
) -> DataFrame:
    """Return the stored fraud report, building it from the source tables in ``folder`` if there is none yet."""
    report = Warehouse(spark, warehouse_dir).table("fraud_report")
    return (
        report.read() if report.parts() else fraud_report(spark, folder, warehouse_dir)
    )
