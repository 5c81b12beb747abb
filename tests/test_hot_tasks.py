"""Tests that hot-key processing is never limited to a fixed number of tasks."""

import re

import pytest
from pyspark.sql.functions import col

from fraudmart.operators.sequences import SlicedWindows
from fraudmart.operators.skew import TASK_ROWS_SETTING
from fraudmart.rules import city_hop, probing
from fraudmart.rules.evidence import read_operations
from fraudmart.tracing import judging
from tests.support import rows, values
from tests.test_scale import get_executed_plan, get_query_plan


@pytest.mark.parametrize("tasks_per_core", [2, 4])
def test_hot_key_deduplication_scales_partitions_with_row_count(
    spark, configure, tasks_per_core
):
    configure({TASK_ROWS_SETTING: 50})
    num_tasks = tasks_per_core * spark.sparkContext.defaultParallelism
    duplicated_df = spark.range(50 * num_tasks).selectExpr(
        "string(id DIV 1000000) AS card_key", "id DIV 2 AS trans_id"
    )
    deduplicated_df = SlicedWindows(50 * num_tasks).distinct(duplicated_df)
    assert deduplicated_df.rdd.getNumPartitions() == num_tasks
    assert values(deduplicated_df, "trans_id") == list(range(25 * num_tasks))


@pytest.mark.parametrize(
    "job",
    [
        judging.next_visits,
        city_hop.card_neighbours,
        judging.conflicting_visits,
        city_hop.city_hop_routes,
        city_hop.city_hop_threshold_sweep,
        probing.card_velocity,
        probing.probing_chains,
        lambda spark, source_dir: probing.successful_probes(
            read_operations(spark, source_dir)
        ),
    ],
)
def test_jobs_deduplicate_hot_cards_with_explicit_partition_count(
    spark, messy_bank, small_hot_keys, configure, job
):
    configure({TASK_ROWS_SETTING: 8})
    dedup_shuffles = re.findall(
        r"Exchange hashpartitioning\(card_key[^)]*trans_id.*",
        get_query_plan(job(spark, messy_bank)),
    )
    assert dedup_shuffles and all(
        "REPARTITION_BY_NUM" in shuffle for shuffle in dedup_shuffles
    )


def test_median_is_added_to_hot_key_rows_without_shuffling_by_key(spark):
    amounts_df = spark.range(1_000).select(
        (col("id") < 900).alias("card_key"), col("id").alias("amt")
    )
    with_median_df = SlicedWindows(1_000).median(
        amounts_df.crossJoin(spark.range(3)), "card_key", "amt", "median_amt"
    )
    assert "Exchange hashpartitioning" not in get_executed_plan(with_median_df)
    assert rows(with_median_df.groupBy("card_key", "median_amt").count()) == [
        (False, 949, 300),
        (True, 449, 2_700),
    ]
