"""Fraud probability model trained on investigator verdicts, used to rank operations the fixed rules miss."""

import logging
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, expr, lit

from fraudmart.analytics.verdicts import read_verdicts
from fraudmart.functions.operations import DECLINED
from fraudmart.history.dimensions import TERMINALS, read_current
from fraudmart.models.habits import (
    aggregate_profile_cells,
    build_profiles_from_cells,
    with_context_features,
    with_card_profiles,
)
from fraudmart.operators.joins import skew_aware_join, bloom_filter_condition
from fraudmart.rules.evidence import read_operations
from fraudmart.storage.folders import Folder
from fraudmart.storage.scratch import materialize
from fraudmart.storage.table import COMMIT_MARKER
from fraudmart.warehouse import Warehouse

log = logging.getLogger(__name__)

DEFAULT_FIRST_SCORED_DAY = date(2024, 2, 27)

# Model features, as SQL expressions over an operation and its card's profile. Nulls are imputed as 0.
FEATURES = {
    "log_amount": "log_amt",
    "no_amount": "log_amt IS NULL",
    "above_usual_amount": "greatest(log_amt - try_divide(amount_sum, amounts), 0)",
    "whole_hundreds": "amt % 100 = 0",
    "cash_out": "oper_type = 'CASH_OUT'",
    "cash_in": "oper_type = 'CASH_IN'",
    "transfer": "oper_type = 'TRANSFER'",
    "refund": "oper_type = 'REFUND'",
    "declined": f"oper_result = '{DECLINED}'",
    "at_night": "daypart = 0",
    "away_from_home": "if(city IS NULL, 0, 1 - try_divide(in_city, located))",
    "new_card": "1 / (1 + amounts)",
}


def features(situated: DataFrame, ids: DataFrame, cells: DataFrame) -> DataFrame:
    """Return the rows of ``ids``, one per ``trans_id``, with a ``features`` vector.

    Card profiles are built from ``cells``, whose aggregates must include these operations. If an ID has
    conflicting rows, each feature takes its maximum value.
    """
    with_profiles = with_card_profiles(
        skew_aware_join(situated, ids, "trans_id"), build_profiles_from_cells(cells)
    )
    feature_exprs = [
        expr(f"coalesce(max(double({feature})), 0)") for feature in FEATURES.values()
    ]
    return with_profiles.groupBy(*ids.columns).agg(
        array_to_vector(array(*feature_exprs)).alias("features")
    )


def train(examples: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression to ``features`` and ``is_fraud``. Its scores are calibrated probabilities.

    One all-zero example per class acts as a weak prior, so training still produces a usable model
    when there are no labels or only one class.
    """
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        col("id").cast("int").alias("is_fraud"),
        array_to_vector(lit([0.0] * len(FEATURES))).alias("features"),
    )
    training_df = materialize(examples.select(*prior.columns).unionByName(prior))
    return LogisticRegression(
        labelCol="is_fraud", regParam=1e-3, maxIter=50, tol=1e-4
    ).fit(training_df)


def score(model: LogisticRegressionModel, features_df: DataFrame) -> DataFrame:
    return model.transform(features_df).select(
        "trans_id", vector_to_array(col("probability"))[1].alias("fraud_score")
    )


def quality(scores: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return one row of metrics comparing scores with verdicts. ROC AUC is null unless both classes are present."""
    labelled = scores.join(verdicts, "trans_id")
    labelled_count, fraud_share, mean_score = labelled.agg(
        count("*"), avg("is_fraud"), avg("fraud_score")
    ).first()
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="fraud_score", labelCol="is_fraud"
    )
    auc = (
        evaluator.evaluate(labelled) if labelled_count and 0 < fraud_share < 1 else None
    )
    metrics = {
        "fraud_share": fraud_share,
        "mean_score": mean_score,
        "area_under_roc": auc,
    }
    log.info("fraud scores on %d labelled operations: %s", labelled_count, metrics)
    return scores.sparkSession.range(1, numPartitions=1).select(
        lit(labelled_count).cast("long").alias("labelled"),
        *(lit(value).cast("double").alias(name) for name, value in metrics.items()),
    )


def save_model(warehouse: Warehouse, model: LogisticRegressionModel) -> None:
    """Save the model as a new version, retaining earlier versions."""
    model_folder = _model_folder(warehouse)
    version = f"{max(map(int, model_folder.glob('[0-9]*')), default=0) + 1:08d}"
    model.save(f"{model_folder.url}/{version}")
    model_folder.touch(f"{version}/{COMMIT_MARKER}")


def load_model(warehouse: Warehouse) -> LogisticRegressionModel:
    """Load the latest committed model version."""
    model_folder = _model_folder(warehouse)
    version = model_folder.glob(f"*/{COMMIT_MARKER}")[-1].split("/")[0]
    return LogisticRegressionModel.load(f"{model_folder.url}/{version}")


def _model_folder(warehouse: Warehouse) -> Folder:
    return Folder(warehouse.spark.sparkContext, f"{warehouse.root}/fraud_score_models")


def fraud_score_model(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    first_scored_day: date = DEFAULT_FIRST_SCORED_DAY,
) -> DataFrame:
    """Train on batches before ``first_scored_day``, score IDs first seen on or after it, and save quality metrics."""
    warehouse = Warehouse(spark, warehouse_dir)
    operations = read_operations(spark, data_dir)
    verdicts = materialize(read_verdicts(spark, data_dir))
    enriched = with_context_features(
        operations, read_current(spark, data_dir, TERMINALS)
    )
    is_training = (col("file_date") < first_scored_day).eqNullSafe(True)
    cells = materialize(aggregate_profile_cells(enriched, is_training.alias("earlier")))
    examples = enriched.filter(
        is_training & bloom_filter_condition(enriched, verdicts, "trans_id")
    )
    save_model(warehouse, train(features(examples, verdicts, cells.filter("earlier"))))

    first_seen = operations.groupBy("trans_id").agg(F.min("file_date").alias("day"))
    scoring_ids = first_seen.filter(col("day") >= first_scored_day).select("trans_id")
    scores = materialize(
        score(
            load_model(warehouse),
            features(enriched.filter(~is_training), scoring_ids, cells),
        )
    )
    warehouse.table("fraud_score_quality").overwrite(quality(scores, verdicts))
    return scores
