"""Behavioural segmentation of cards using k-means."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count_if, lit, log

from fraudmart.functions.operations import is_declined
from fraudmart.models.habits import log_amount
from fraudmart.operators.rows import not_null_condition
from fraudmart.rules.evidence import read_operations
from fraudmart.session import run_concurrently
from fraudmart.storage.scratch import materialize

NUM_SEGMENTS = 4
MIN_OPERATIONS = 5
KMEANS_RUNS = 4


def card_behaviour(
    operations: DataFrame, min_operations: int = MIN_OPERATIONS
) -> DataFrame:
    """Compute operation count, mean log amount, cash withdrawal share and decline share per card.

    Cards with fewer than ``min_operations`` operations are excluded.
    """
    count = F.count("*")
    return (
        operations.filter(not_null_condition("card_key", "amt"))
        .groupBy("card_key")
        .agg(
            count.alias("operations"),
            avg(log_amount()).alias("mean_log_amt"),
            (count_if(col("oper_type") == "CASH_OUT") / count).alias("cash_share"),
            (count_if(is_declined()) / count).alias("decline_share"),
        )
        .filter(col("operations") >= min_operations)
    )


def with_segments(
    behaviour: DataFrame, num_segments: int = NUM_SEGMENTS, num_runs: int = KMEANS_RUNS
) -> DataFrame:
    """Add each card's ``segment``, using the best of ``num_runs`` seeded k-means runs on standardized features."""
    cards = materialize(behaviour)
    if cards.drop("card_key").distinct().limit(2).count() < 2:
        return cards.withColumn("segment", lit(0))
    feature_vector = array_to_vector(
        array(log("operations"), "mean_log_amt", "cash_share", "decline_share")
    )
    assembled = cards.withColumn("measures", feature_vector)
    scaled = (
        StandardScaler(inputCol="measures", outputCol="features", withMean=True)
        .fit(assembled)
        .transform(assembled)
    )

    fit_tasks = [
        partial(KMeans(k=num_segments, seed=seed, predictionCol="segment").fit, scaled)
        for seed in range(num_runs)
    ]
    best_model = min(
        run_concurrently(cards.sparkSession, *fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(scaled).select(*cards.columns, "segment")


def card_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the cards into four behaviour segments, so that alert limits can be set per segment."""
    return with_segments(card_behaviour(read_operations(spark, data_dir)))
