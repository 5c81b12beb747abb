"""Card and terminal volume metrics, used as a baseline for fraud metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    col,
    count,
    explode,
    expr,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    map_from_arrays,
    pmod,
    spark_partition_id,
    to_date,
)

from fraudmart.functions.operations import (
    accepted_total,
    activity_counts,
    activity_sums,
)
from fraudmart.history.dimensions import TERMINALS, read_current
from fraudmart.operators.rows import not_null_condition
from fraudmart.rules.evidence import read_operations, with_city
from fraudmart.schemas import AMOUNT
from fraudmart.warehouse import Warehouse

# 2**13 registers: at most 8 KB per sketch, with a standard error of 1.2%.
CARD_SKETCH_BITS = 13
# Keeps the normalized rank error of quantile estimates within about 0.0002.
AMOUNT_SKETCH_SIZE = 16_384
AMOUNT_SKETCH_MERGE_GROUPS = 1_024
PERCENTILES = (50, 90, 95, 99)
HEAVY_HITTER_ONE_IN = 2_000
BUCKETS_PER_HEAVY_HITTER = 8


def aggregate_turnover(operations: DataFrame, terminals: DataFrame) -> DataFrame:
    """Roll up operation counts, declines and accepted amounts by day, city and operation type.

    Rows are pre-aggregated by terminal before the join, and by city before the rollup expands them.
    """
    levels = lit(["day_city_type", "day_city", "day", "total"])
    group_columns = ["event_day", "city", "oper_type"]
    sum_exprs = activity_sums("accepted_amt")
    terminal_totals = operations.groupBy(
        "terminal", to_date("trans_date").alias("event_day"), "oper_type"
    ).agg(*activity_counts(), accepted_total().alias("accepted_amt"))
    return (
        with_city(terminal_totals, terminals, "left")
        .groupBy(*group_columns)
        .agg(*sum_exprs)
        .rollup(*group_columns)
        .agg(get(levels, bit_count(grouping_id())).alias("group_level"), *sum_exprs)
        .select("group_level", *group_columns, "operations", "declines", "accepted_amt")
    )


def build_card_sketches(operations: DataFrame) -> DataFrame:
    """Count operations and build a HyperLogLog sketch of ``cards`` per terminal and ``file_date``."""
    return (
        operations.filter(not_null_condition("card_key", "terminal"))
        .groupBy("terminal", "file_date")
        .agg(
            count("*").alias("operations"),
            hll_sketch_agg("card_key", CARD_SKETCH_BITS).alias("cards"),
        )
    )


def estimate_distinct_cards(sketches: DataFrame) -> DataFrame:
    """Estimate distinct cards per terminal and day from sketches. Rows with a null ``file_date`` cover all days."""
    all_time_sketches = sketches.groupBy("terminal").agg(
        F.sum("operations").alias("operations"), hll_union_agg("cards").alias("cards")
    )
    # Self-union makes the estimate deterministic: an unmerged sketch's estimate depends on update order.
    estimate = hll_sketch_estimate(hll_union("cards", "cards"))
    combined = sketches.unionByName(all_time_sketches, allowMissingColumns=True)
    return combined.select(
        "terminal", "file_date", "operations", estimate.alias("card_estimate")
    )


def estimate_amount_percentiles(
    operations: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate amount percentiles by operation type and result. Each estimate is a value from the input.

    The KLL sketches store integer cents because doubles lose precision for the largest amounts. There are few
    groups, so per-partition sketches are merged in two stages rather than by a single task per group.
    """
    group_columns = ["oper_type", "oper_result"]
    cents = (col("amt") * 100).cast("long")
    merge_group = spark_partition_id() % AMOUNT_SKETCH_MERGE_GROUPS
    sketches = (
        operations.filter("amt IS NOT NULL")
        .select(*group_columns, cents.alias("cents"), merge_group.alias("merger"))
        .groupBy(*group_columns, "merger")
        .agg(kll_sketch_agg_bigint("cents", AMOUNT_SKETCH_SIZE).alias("sketch"))
        .groupBy(*group_columns)
        .agg(kll_merge_agg_bigint("sketch", AMOUNT_SKETCH_SIZE).alias("sketch"))
    )
    estimates = kll_sketch_get_quantile_bigint(
        "sketch", lit([pct / 100 for pct in percentiles])
    )
    return sketches.select(
        *group_columns,
        explode(map_from_arrays(lit(list(percentiles)), estimates)).alias(
            "pct", "cents"
        ),
        kll_sketch_get_n_bigint("sketch").alias("amount_count"),
    ).select(
        *group_columns,
        "pct",
        "amount_count",
        expr("cents * 0.01").cast(AMOUNT).alias("amt_estimate"),
    )


def find_heavy_hitters(
    operations: DataFrame, one_in_n: int = HEAVY_HITTER_ONE_IN
) -> DataFrame:
    """Return cards and terminals that account for at least ``1 / one_in_n`` of operations, with exact counts.

    The first pass counts by hash bucket, which bounds the rows shuffled per task. A heavy hitter's bucket
    must also meet the threshold, so the second pass counts only the keys in those buckets.
    """
    bucketed_keys = (
        operations.selectExpr(
            "stack(2, 'card', card_key, 'terminal', terminal) AS (kind, key_value)"
        )
        .filter("key_value IS NOT NULL")
        .withColumn(
            "bucket",
            pmod(F.hash("key_value"), lit(one_in_n * BUCKETS_PER_HEAVY_HITTER)),
        )
    )
    meets_threshold = col("count") * one_in_n >= col("total_rows")
    bucket_counts = bucketed_keys.groupBy("kind", "bucket").count()
    totals = bucket_counts.groupBy("kind").agg(F.sum("count").alias("total_rows"))
    # At most one_in_n buckets of each kind can meet the threshold, which bounds the broadcast size.
    candidate_buckets = broadcast(
        bucket_counts.join(totals, "kind").filter(meets_threshold).drop("count")
    )
    key_counts = (
        bucketed_keys.join(candidate_buckets, ["kind", "bucket"])
        .groupBy("kind", "key_value", "total_rows")
        .count()
    )
    return key_counts.filter(meets_threshold).selectExpr(
        "kind", "key_value", "count AS count_estimate", "total_rows"
    )


def turnover_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate turnover and declines by day, city and operation type."""
    return aggregate_turnover(
        read_operations(spark, data_dir), read_current(spark, data_dir, TERMINALS)
    )


def approx_distinct_cards(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate distinct cards per terminal from stored, mergeable daily sketches."""
    sketch_table = Warehouse(spark, warehouse_dir).table("terminal_card_sketches")
    sketch_table.overwrite_parts(
        build_card_sketches(read_operations(spark, data_dir)), col("file_date")
    )
    return estimate_distinct_cards(sketch_table.read())


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount percentiles by operation type and result, for setting alert thresholds."""
    return estimate_amount_percentiles(read_operations(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cards and terminals that account for a disproportionate share of all operations."""
    return find_heavy_hitters(read_operations(spark, data_dir))
