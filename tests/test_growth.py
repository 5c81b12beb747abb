"""Tests that task count scales with row count and that irrelevant rows are filtered out before shuffles."""

from datetime import timedelta

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from fraudmart.history.dimensions import CLIENTS, read_snapshots
from fraudmart.models import fraud_score
from fraudmart.models.anomalies import amount_outliers
from fraudmart.operators import joins
from fraudmart.operators.scd2 import diff_snapshots
from fraudmart.operators.sequences import SlicedWindows
from fraudmart.operators.skew import (
    HOT_KEY_ROWS_SETTING,
    TASK_ROWS_SETTING,
    detect_hot_keys,
)
from fraudmart.operators.snapshots import distinct_days
from fraudmart.plans import report, upserts
from fraudmart.plans.backlog import EvaluationState, operations_by_run
from fraudmart.plans.facts import store_transactions
from fraudmart.rules import city_hop
from fraudmart.rules.evidence import join_hits_to_holders
from fraudmart.rules.probing import card_velocity
from fraudmart.schemas import TRANSACTION
from fraudmart.streaming.monitor import spike_hours
from fraudmart.tracing import judging
from tests.support import at, day, make_df, rows, make_transaction
from tests.test_scale import get_max_partition_fraction, get_query_plan


@pytest.fixture
def small_tasks(configure) -> None:
    """Lower the thresholds so the sample data spans several tasks and its pooled card is a hot key."""
    configure({TASK_ROWS_SETTING: 3_000, HOT_KEY_ROWS_SETTING: 1_000})


@pytest.mark.parametrize(
    "job",
    [
        card_velocity,
        city_hop.rule_city_hop_by_client,
        judging.previous_visits,
        judging.next_visits,
        city_hop.card_neighbours,
        judging.conflicting_visits,
        city_hop.city_hop_routes,
        city_hop.city_hop_threshold_sweep,
        amount_outliers,
    ],
)
def test_window_jobs_use_explicit_partition_count_to_prevent_coalescing(
    spark, bank, small_tasks, job
):
    assert "REPARTITION_BY_NUM" in get_query_plan(job(spark, bank))


@pytest.mark.parametrize("tasks_per_core", [2, 4])
def test_partition_count_scales_with_hot_key_rows(spark, configure, tasks_per_core):
    configure({TASK_ROWS_SETTING: 50})
    num_tasks = tasks_per_core * spark.sparkContext.defaultParallelism
    totals_df = SlicedWindows(50 * num_tasks).running_total(
        spark.range(50 * num_tasks), [], ["id"], lit(1), "total"
    )
    assert totals_df.rdd.getNumPartitions() == num_tasks
    assert rows(totals_df) == [(i, i + 1) for i in range(50 * num_tasks)]


def test_join_hint_uses_shuffled_hash_for_large_dimension_and_broadcast_for_small(
    spark,
):
    def get_join_plan(size: int) -> str:
        return get_query_plan(
            joins.skew_aware_join(
                spark.range(10**9), joins.with_join_hint(spark.range(size)), "id"
            )
        )

    assert "ShuffledHashJoin" in get_join_plan(
        2_000_000
    ) and "BroadcastHashJoin" in get_join_plan(10)


def test_hot_card_hits_are_spread_across_partitions(spark, configure, monkeypatch):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    monkeypatch.setattr("fraudmart.rules.evidence.as_hits", lambda df: df)
    flagged_df = spark.range(100_000).selectExpr(
        "string(id DIV 99000) AS card_key", "id AS trans_id", "id AS trans_date"
    )
    holders_df = spark.range(2).selectExpr(
        "string(id) AS card_key", "'P' AS passport_num", "'N' AS fio", "'1' AS phone"
    )
    joined_df = join_hits_to_holders(
        flagged_df, holders_df, detect_hot_keys(flagged_df, "card_key")
    )
    assert joined_df.count() == 100_000 and get_max_partition_fraction(joined_df) < 0.4


def test_bloom_filter_keeps_all_matches_with_few_false_positives(spark):
    input_df = spark.range(100_000)
    keys_df = spark.range(0, 100_000, 100).selectExpr("int(id) AS id")
    candidate_ids = {
        row.id
        for row in input_df.filter(
            joins.bloom_filter_condition(input_df, keys_df, "id")
        ).collect()
    }
    assert (
        candidate_ids.issuperset(range(0, 100_000, 100)) and len(candidate_ids) < 5_000
    )
    assert input_df.filter(
        joins.bloom_filter_condition(input_df, keys_df.limit(0), "id")
    ).isEmpty()


def test_backlog_does_not_copy_new_operations(spark, warehouse):
    transactions = [
        make_transaction(1, at(1, "10:00")),
        make_transaction(2, at(1, "10:10"), file_date=day(2)),
        make_transaction(3, at(2)),
    ]
    store_transactions(
        warehouse, make_df(spark, TRANSACTION, transactions), [day(1), day(2)]
    )
    runs = {
        run_date: report.read_evidence_as_of(warehouse, run_date)
        for run_date in (day(1), day(2))
    }
    operations_df = operations_by_run(
        warehouse, EvaluationState(), runs, city_hop.HOP_LIMIT
    )
    assert rows(operations_df, "run_no", "trans_id") == [(1, 1), (2, 1), (2, 2), (2, 3)]
    staged_files = set(operations_df.inputFiles()) - set(
        warehouse.table("transactions").read().inputFiles()
    )
    assert rows(spark.read.parquet(*staged_files), "trans_id") == [(1,)]


def test_short_range_snapshot_diff_uses_one_shuffle_and_matches_long_range_diff(
    spark, messy_bank
):
    snapshots_df = read_snapshots(spark, messy_bank, CLIENTS)
    days = distinct_days(snapshots_df)
    empty_days = [days[0] - timedelta(days=offset) for offset in range(30, 0, -1)]
    changes_df = diff_snapshots(None, snapshots_df, CLIENTS, days)
    assert get_query_plan(changes_df).count("Exchange") == 1
    assert rows(changes_df) == rows(
        diff_snapshots(None, snapshots_df, CLIENTS, empty_days + days)
    )


def test_backlog_joins_cards_to_accounts_once(spark, warehouse, monkeypatch):
    join_calls = []
    original_card_owners = report.card_owners
    monkeypatch.setattr(
        report,
        "card_owners",
        lambda *args: join_calls.append(args) or original_card_owners(*args),
    )
    monkeypatch.setattr(report, "_judge_runs", lambda *_: [])
    report.publish_days(warehouse, [day(1), day(2), day(3)], [], finish=lambda _: None)
    assert len(join_calls) == 1


def test_upsert_compares_only_stored_rows_that_may_match_incoming_keys(
    spark, warehouse, monkeypatch
):
    upserts.merge_transactions(
        warehouse,
        make_df(spark, TRANSACTION, [make_transaction(n, at(1)) for n in range(1_000)]),
    )
    row_counts = []
    original_latest_versions = upserts.latest_versions
    monkeypatch.setattr(
        upserts,
        "latest_versions",
        lambda df: row_counts.append(df.count()) or original_latest_versions(df),
    )
    upserts.merge_transactions(
        warehouse,
        make_df(
            spark, TRANSACTION, [make_transaction(n, at(2), 5) for n in (999, 1_000)]
        ),
    )
    assert row_counts[0] < 100
    stored_rows = rows(warehouse.table("latest_transactions").read(), "trans_id", "amt")
    assert stored_rows == [(n, 100 if n < 999 else 5) for n in range(1_001)]


def test_fraud_model_builds_features_only_for_training_and_scoring_rows(
    spark, bank, monkeypatch
):
    row_counts = []
    original_features = fraud_score.features

    def spy_features(operations_df: DataFrame, *other_dfs: DataFrame) -> DataFrame:
        row_counts.append(operations_df.count())
        return original_features(operations_df, *other_dfs)

    monkeypatch.setattr(fraud_score, "features", spy_features)
    fraud_score.fraud_score_model(spark, bank)
    assert sum(row_counts) < fraud_score.read_operations(spark, bank).count() / 2


def test_slots_are_shuffled_before_exploding_into_hourly_windows(spark):
    slots_df = spark.range(10).selectExpr(
        "string(id) AS terminal", "TIMESTAMP_NTZ '2024-03-01' AS window_start"
    )
    hours_df = spike_hours(
        slots_df.selectExpr("*", "3L AS operations", "3L AS declines")
    )
    assert "Exchange" not in get_query_plan(hours_df).partition("Generate")[0]
    assert hours_df.count() == 30
