"""Rule evaluation and common point of purchase analysis based on investigator verdicts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    try_divide,
)

from fraudmart.operators.joins import skew_aware_join
from fraudmart.operators.rows import (
    not_null_condition,
    deduplicate_by_key,
    create_values_df,
)
from fraudmart.plans.report import get_or_build_report
from fraudmart.rules.evidence import read_operations
from fraudmart.rules.rulebook import BUILT_IN_RULES, Rule
from fraudmart.sources.tables import read_table

MIN_VICTIMS = 3


def get_latest_verdicts(labels: DataFrame) -> DataFrame:
    """Return the latest ``is_fraud`` verdict per ``trans_id``. Same-day conflicts resolve to fraud."""
    valid_labels = labels.filter("is_fraud IN (0, 1)").select(
        "trans_id", "decided_dt", "is_fraud"
    )
    return deduplicate_by_key(valid_labels, "trans_id").drop("decided_dt")


def read_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    return get_latest_verdicts(read_table(spark, folder, "fraud_labels"))


def filter_confirmed_fraud(operations: DataFrame, verdicts: DataFrame) -> DataFrame:
    return skew_aware_join(
        operations,
        verdicts.filter("is_fraud = 1").select("trans_id").distinct(),
        "trans_id",
        "left_semi",
    )


def evaluate_rules(
    report: DataFrame,
    operations: DataFrame,
    verdicts: DataFrame,
    rules: Sequence[Rule] = BUILT_IN_RULES,
) -> DataFrame:
    """Compute each rule's precision and recall over distinct transaction ids, and count those no other rule flags."""
    flagged_ids = (
        report.filter("trans_id IS NOT NULL")
        .groupBy("trans_id")
        .agg(collect_set("rule_id").alias("rule_ids"))
    )
    labeled_alerts = flagged_ids.join(verdicts, "trans_id", "left").withColumn(
        "rule_id", explode("rule_ids")
    )
    all_rules = create_values_df(
        report.sparkSession, lit([rule.rule_id for rule in rules]), "rule_id"
    )
    total_fraud_count = (
        filter_confirmed_fraud(operations, verdicts)
        .select(count_distinct("trans_id"))
        .scalar()
    )
    return (
        labeled_alerts.unionByName(all_rules, allowMissingColumns=True)
        .groupBy("rule_id")
        .agg(
            count("trans_id").alias("flagged"),
            count_if(array_size("rule_ids") == 1).alias("only_this_rule"),
            count("is_fraud").alias("reviewed"),
            count_if(col("is_fraud") == 1).alias("confirmed"),
        )
        .withColumn("precision_rate", try_divide("confirmed", "reviewed"))
        .withColumn("recall_rate", try_divide("confirmed", total_fraud_count))
    )


def find_common_purchase_points(
    operations: DataFrame, verdicts: DataFrame, min_victims: int = MIN_VICTIMS
) -> DataFrame:
    """Count each terminal's distinct cards and how many were used there before their first confirmed fraud."""
    valid_operations = operations.filter(not_null_condition("card_key", "trans_date"))
    first_fraud_times = (
        filter_confirmed_fraud(valid_operations, verdicts)
        .groupBy("card_key")
        .agg(F.min("trans_date").alias("first_fraud"))
    )
    visits = valid_operations.filter("terminal IS NOT NULL").groupBy(
        "card_key", "terminal"
    )
    first_visits = visits.agg(F.min("trans_date").alias("first_visit"))
    return (
        skew_aware_join(first_visits, first_fraud_times, "card_key", "left")
        .groupBy("terminal")
        .agg(
            count("*").alias("card_count"),
            expr("count_if(first_visit < first_fraud)").alias("victim_count"),
        )
        .filter(col("victim_count") >= min_victims)
        .withColumn("victim_share", expr("victim_count / card_count"))
    )


def rule_precision(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Evaluate each fraud rule against investigator verdicts."""
    report = get_or_build_report(spark, data_dir, warehouse_dir)
    return evaluate_rules(
        report, read_operations(spark, data_dir), read_verdicts(spark, data_dir)
    )


def compromise_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely skimming locations: terminals where many cards were used before their first confirmed fraud."""
    return find_common_purchase_points(
        read_operations(spark, data_dir), read_verdicts(spark, data_dir)
    )
