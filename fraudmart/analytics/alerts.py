"""Views of the fraud report for management and investigators."""

from collections.abc import Sequence
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    lit,
    row_number,
    sort_array,
    to_date,
    when,
    xxhash64,
)

from fraudmart.functions.times import TIMESTAMP_RESOLUTION, time_slot
from fraudmart.history.dimensions import TERMINALS, read_current
from fraudmart.operators.joins import skew_aware_join
from fraudmart.operators.rows import not_null_condition, create_values_df
from fraudmart.operators.sequences import SlicedWindows, apply_per_key
from fraudmart.operators.sessions import with_session_start
from fraudmart.plans.report import get_or_build_report
from fraudmart.rules.evidence import read_operations
from fraudmart.rules.rulebook import BUILT_IN_RULES, Rule

CASE_INACTIVITY_GAP = timedelta(hours=1)
TERMINALS_PER_CITY = 10
SAMPLE_SIZE = 100


def build_summary_cube(report: DataFrame) -> DataFrame:
    """Count alerts, distinct transactions and distinct passports by day and rule, with subtotals and a grand total.

    The grand total is returned even for an empty report. Ids and passports are shuffled into partitions
    sized by row count before being expanded to the four grouping sets.
    """
    alerts = report.withColumns({"event_day": to_date("event_dt"), "hit": lit(True)})

    def deduplicate_per_group(column: str) -> DataFrame:
        values = alerts.select("event_day", "rule_id", column)
        return apply_per_key(
            values, column, lambda df, _: _expand_grouping_sets(df, column).distinct()
        )

    total_placeholder = create_values_df(
        report.sparkSession, lit(["total"]), "group_level"
    )
    agg_inputs = [
        _expand_grouping_sets(alerts, "hit"),
        deduplicate_per_group("trans_id"),
        deduplicate_per_group("passport"),
        total_placeholder,
    ]
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), agg_inputs)
        .groupBy("group_level", "event_day", "rule_id")
        .agg(
            count("hit").alias("hits"),
            count("trans_id").alias("transaction_count"),
            count("passport").alias("passport_count"),
        )
    )


def _expand_grouping_sets(df: DataFrame, column: str) -> DataFrame:
    """Emit each row's ``column`` once per grouping set, with keys outside that set replaced by null."""
    level = col("group_level")
    return df.withColumn(
        "group_level", explode(lit(["day_rule", "day", "rule", "total"]))
    ).select(
        level,
        when(level.isin("day_rule", "day"), col("event_day")).alias("event_day"),
        when(level.isin("day_rule", "rule"), col("rule_id")).alias("rule_id"),
        column,
    )


def rank_passports(
    report: DataFrame, rules: Sequence[Rule] = BUILT_IN_RULES
) -> DataFrame:
    """Rank flagged passports by the number of distinct rules triggered, then by alert count. Ties share a rank.

    Ranks are computed on the small set of distinct scores and joined back to avoid a global sort of the passports.
    """
    passport_stats = (
        report.filter("passport IS NOT NULL")
        .groupBy("passport")
        .agg(
            count("*").alias("hits"),
            *(
                count_if(col("event_type") == rule.event_type).alias(
                    f"{rule.event_type}_hits"
                )
                for rule in rules
            ),
            count_distinct("rule_id").cast("int").alias("rules_hit"),
            F.min("event_dt").alias("first_event_dt"),
            F.max("event_dt").alias("last_event_dt"),
        )
    )
    scores = (
        passport_stats.groupBy("rules_hit", "hits")
        .count()
        .withColumn("place", expr("struct(-rules_hit, -hits)"))
    )
    cumulative_counts = SlicedWindows().running_total(
        scores, [], ["place"], col("count"), "last_rank"
    )
    ranks = cumulative_counts.selectExpr(
        "rules_hit", "hits", "last_rank - count + 1 AS risk_rank"
    )
    return skew_aware_join(passport_stats, ranks, ["rules_hit", "hits"]).select(
        *passport_stats.columns, "risk_rank"
    )


def rank_terminals(
    report: DataFrame,
    operations: DataFrame,
    terminals: DataFrame,
    top_n: int = TERMINALS_PER_CITY,
) -> DataFrame:
    """Return the ``top_n`` terminals per city by flagged operations. Each task applies the limit before the shuffle."""
    flagged_ids = report.select("trans_id").distinct().withColumn("reported", lit(True))
    terminal_transactions = (
        operations.selectExpr("terminal AS terminal_id", "trans_id").dropna().distinct()
    )
    counts = (
        skew_aware_join(terminal_transactions, flagged_ids, "trans_id", "left")
        .groupBy("terminal_id")
        .agg(count("*").alias("operations"), count("reported").alias("flagged"))
        .filter("flagged > 0")
    )
    rank_window = Window.partitionBy("terminal_city").orderBy(
        desc("flagged"), "operations", "terminal_id"
    )
    return (
        counts.join(terminals, "terminal_id")
        .withColumn("city_rank", row_number().over(rank_window))
        .filter(col("city_rank") <= top_n)
        .select("terminal_city", "city_rank", "terminal_id", "operations", "flagged")
        .withColumn("flagged_share", expr("flagged / operations"))
    )


def sessionize_alerts(
    report: DataFrame, inactivity_gap: timedelta = CASE_INACTIVITY_GAP
) -> DataFrame:
    """Group each passport's alerts into cases, one row per case. A gap of at least ``inactivity_gap`` closes a case."""
    event_time = col("event_dt")
    alerts = report.filter(not_null_condition("passport", "event_dt")).withColumn(
        "slot", time_slot(event_time, inactivity_gap)
    )
    intervals = alerts.groupBy("passport", "slot").agg(
        F.min(event_time).alias("start_dt"), F.max(event_time).alias("end_dt")
    )
    sessions = with_session_start(
        intervals, "passport", inactivity_gap - TIMESTAMP_RESOLUTION
    )
    return (
        skew_aware_join(alerts, sessions, ["passport", "slot"])
        .groupBy("passport", col("session_start").alias("opened_at"))
        .agg(
            F.max(event_time).alias("closed_at"),
            count("*").alias("alerts"),
            count_distinct("trans_id").alias("transaction_count"),
            array_join(
                sort_array(collect_set("rule_id")).cast("array<string>"), ","
            ).alias("rule_ids"),
        )
    )


def sample_alerts(
    report: DataFrame, sample_size: int = SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Sample up to ``sample_size`` alerts per rule. Ordering by a content hash makes the sample deterministic."""
    content_columns = ["trans_id", "event_dt", "passport", "fio", "phone"]
    sample_window = Window.partitionBy("rule_id").orderBy(
        xxhash64(lit(seed), "rule_id", *content_columns), *content_columns
    )
    sampled = report.withColumn("draw_no", row_number().over(sample_window)).filter(
        col("draw_no") <= sample_size
    )
    population_sizes = report.groupBy("rule_id").agg(count("*").alias("population"))
    return sampled.join(population_sizes, "rule_id").select(
        "rule_id", "draw_no", "population", *content_columns
    )


def fraud_summary_cube(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Summarize the fraud report by day and rule, with subtotals, for the daily management overview."""
    return build_summary_cube(get_or_build_report(spark, data_dir, warehouse_dir))


def passport_risk_ranking(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rank all flagged passports by rules triggered and alert count to prioritize investigations."""
    return rank_passports(get_or_build_report(spark, data_dir, warehouse_dir))


def terminal_fraud_ranking(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the ten terminals with the most flagged operations in each city."""
    report = get_or_build_report(spark, data_dir, warehouse_dir)
    terminals = read_current(spark, data_dir, TERMINALS)
    return rank_terminals(report, read_operations(spark, data_dir), terminals)


def alert_cases(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Group each passport's alerts into cases so the client is called only once per incident."""
    return sessionize_alerts(get_or_build_report(spark, data_dir, warehouse_dir))


def review_sample(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return a reproducible random sample of each rule's alerts for manual quality review."""
    return sample_alerts(get_or_build_report(spark, data_dir, warehouse_dir))
