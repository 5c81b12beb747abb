"""Tests that query plans scale to a large cluster: skew handling, shuffle counts and scan counts."""

import io
import re
from contextlib import redirect_stdout
from dataclasses import replace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from fraudmart.analytics.identities import duplicate_clients
from fraudmart.analytics.networks import build_card_terminal_edges, propagate_risk
from fraudmart.history.dimensions import CLIENTS, read_current
from fraudmart.history.maintenance import history_integrity_audit
from fraudmart.history.point_in_time import (
    active_terminals_by_day,
    enrich_terminal_as_of,
)
from fraudmart.models.anomalies import amount_outliers
from fraudmart.operators.joins import skew_aware_join, salted_join
from fraudmart.operators.skew import HotKeys
from fraudmart.operators.snapshots import distinct_days
from fraudmart.plans.backlog import EvaluationState, operations_by_run
from fraudmart.plans.facts import store_transactions
from fraudmart.plans.legacy import daily_replay_compat
from fraudmart.plans.report import read_evidence_as_of
from fraudmart.quality.deliveries import feed_delivery_check
from fraudmart.rules.city_hop import HOP_LIMIT, hops, with_adjacent_visits
from fraudmart.rules.evidence import enrich_transactions, read_evidence, read_operations
from fraudmart.rules.probing import (
    PROBING_DECLINES,
    PROBING_SPAN,
    select_attempts,
    card_velocity,
    filter_near_declines,
    probing_chains,
)
from fraudmart.rules.rulebook import BAD_PASSPORT, EXPIRED_ACCOUNT, find_alerts
from fraudmart.rules.validity import rule_bad_passport_as_of, rule_expired_account
from fraudmart.sources.tables import read_table
from fraudmart.tracing.judging import unpublished_alerts
from fraudmart.tracing.loading import parsed_transactions
from tests.support import rows, values


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final plan, in which a reused shuffle appears only once."""
    df.collect()
    return get_query_plan(df).split("\n+- == Initial Plan ==")[0]


def get_max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    counts = values(
        df.select("*", spark_partition_id().alias("task")).groupBy("task").count(),
        "count",
    )
    return counts[-1] / sum(counts)


@pytest.fixture
def as_if_large(configure) -> None:
    """Simulate large data by disabling automatic broadcast joins and lowering partition size thresholds to 8 KB."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.maxMetadataStringLength": 1_000,
        }
    )


@pytest.fixture
def lopsided(spark) -> DataFrame:
    """Skewed terminal visits: a third belong to one card, and all share the same timestamp."""
    return spark.range(300_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 'pool', string(id % 9973)) AS card_key",
        "id AS trans_id",
        "TIMESTAMP_NTZ '2024-03-01' AS trans_date",
        "string(id % 7) AS terminal",
        "string(id % 7) AS city",
    )


def test_window_distributes_hot_key_across_partitions(as_if_large, lopsided):
    assert (
        get_max_partition_fraction(hops(with_adjacent_visits(lopsided, hot=HotKeys())))
        > 0.33
    )
    assert get_max_partition_fraction(hops(with_adjacent_visits(lopsided))) < 0.1


def test_skew_aware_join_distributes_hot_key_across_partitions(as_if_large, lopsided):
    dimension_df = lopsided.groupBy("card_key").agg(F.min("trans_id").alias("first_id"))
    assert (
        get_max_partition_fraction(
            lopsided.join(dimension_df, "card_key").where("first_id <= trans_id")
        )
        > 0.33
    )
    assert (
        get_max_partition_fraction(
            skew_aware_join(lopsided, dimension_df, "card_key").where(
                "first_id <= trans_id"
            )
        )
        < 0.1
    )


def test_salted_join_distributes_hot_key_without_aqe(as_if_large, configure, lopsided):
    configure({"spark.sql.adaptive.enabled": False})
    owners_df = lopsided.selectExpr("card_key", "trans_id % 2 AS owner").distinct()
    hot_keys = HotKeys(lopsided.sparkSession.sql("SELECT 'pool' AS card_key"))
    salted_df = salted_join(lopsided, owners_df, "card_key", hot_keys)
    unsalted_df = lopsided.join(owners_df, "card_key")
    assert get_max_partition_fraction(salted_df) < 0.1
    checksum_exprs = ["count(*)", "sum(hash(trans_id, owner))"]
    assert rows(salted_df.selectExpr(*checksum_exprs)) == rows(
        unsalted_df.selectExpr(*checksum_exprs)
    )


@pytest.mark.parametrize(
    "job", [probing_chains, card_velocity, amount_outliers, history_integrity_audit]
)
def test_unskewed_keys_are_shuffled_once(spark, bank, job):
    assert get_query_plan(job(spark, bank)).count("Exchange") == 1


@pytest.mark.parametrize(
    "job",
    [
        unpublished_alerts,
        enrich_transactions,
        enrich_terminal_as_of,
        rule_bad_passport_as_of,
        active_terminals_by_day,
        feed_delivery_check,
        daily_replay_compat,
        duplicate_clients,
        parsed_transactions,
    ],
)
def test_plan_has_no_cross_join_forced_broadcast_or_python_udf(
    spark, bank, as_if_large, job
):
    assert not re.search(
        "Cartesian|Broadcast|Python|InPandas|InArrow", get_query_plan(job(spark, bank))
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, bank, as_if_large):
    assert "EqualTo(snapshot_date" in get_query_plan(read_current(spark, bank, CLIENTS))
    expected_schema = (
        "ReadSchema: struct<trans_id:bigint,trans_date:timestamp_ntz,card_num:string>"
    )
    assert expected_schema in get_query_plan(rule_expired_account(spark, bank))


def test_rules_1_and_2_share_one_transaction_shuffle(spark, bank, as_if_large):
    alerts_df = find_alerts(read_evidence(spark, bank), [BAD_PASSPORT, EXPIRED_ACCOUNT])
    assert get_executed_plan(alerts_df).count("card_transactions.parquet") == 1


def test_rule_4_sorts_only_attempts_near_multiple_declines(spark, bank):
    attempts_df = select_attempts(read_operations(spark, bank))
    assert (
        filter_near_declines(attempts_df, PROBING_DECLINES, PROBING_SPAN).count()
        < attempts_df.count() / 10
    )


def test_backlog_evaluates_each_transaction_about_once(spark, bank, warehouse):
    transactions_df = read_table(spark, bank, "card_transactions")
    days = distinct_days(transactions_df, "file_date")
    store_transactions(warehouse, transactions_df, days)
    evidence_by_day = {
        run_date: read_evidence_as_of(warehouse, run_date) for run_date in days
    }
    assert len(days) == 7
    assert (
        operations_by_run(
            warehouse, EvaluationState(), evidence_by_day, HOP_LIMIT
        ).count()
        < 1.3 * transactions_df.count()
    )


def test_report_scans_fact_table_at_most_five_times(spark, bank):
    """Count every scanned row. The counter blocks predicate pushdown, so each scan reads the full table."""
    evidence = read_evidence(spark, bank)
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    instrumented_evidence = replace(
        evidence,
        operations=evidence.operations.mapInArrow(
            count_rows, evidence.operations.schema
        ),
    )
    find_alerts(instrumented_evidence.prepared()).collect()
    assert rows_scanned.value <= 5 * evidence.operations.count()


def test_risk_propagation_scan_count_does_not_grow_with_iterations(
    spark, bank, as_if_large
):
    edges_df = build_card_terminal_edges(read_operations(spark, bank))

    def count_scans(iterations: int) -> int:
        return get_executed_plan(
            propagate_risk(edges_df, edges_df.where("operations > 5"), iterations)
        ).count("FileScan")

    assert count_scans(5) == count_scans(3)
