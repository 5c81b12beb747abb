"""Unsupervised detection of operations that are anomalous for their card."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    expr,
    get,
    greatest,
    lit,
    log,
    var_pop,
    when,
    zeroifnull,
)

from fraudmart.history.dimensions import TERMINALS, read_current
from fraudmart.models.habits import (
    HOURS_PER_DAYPART,
    build_card_profiles,
    with_context_features,
    with_card_profiles,
)
from fraudmart.operators.sequences import Windows, apply_per_key
from fraudmart.rules.evidence import read_operations
from fraudmart.schemas import AMOUNT

MIN_OPERATIONS = 10
OUTLIER_MAD_THRESHOLD = 10

# Weight of the bank-wide prior when smoothing a card's profile, as a pseudo-count of operations.
PRIOR_OPERATIONS = 3
MIN_VARIANCE = 0.01


def find_outliers(
    operations: DataFrame,
    min_operations: int = MIN_OPERATIONS,
    mad_threshold: int = OUTLIER_MAD_THRESHOLD,
) -> DataFrame:
    """Return operations whose amount is more than ``mad_threshold`` MADs above the card's median.

    Both the median and the median absolute deviation (MAD) are computed exactly.
    """

    def with_median_and_mad(df: DataFrame, windows: Windows) -> DataFrame:
        with_median = windows.median(
            windows.distinct(df),
            "card_key",
            "amt",
            "median_amt",
            min_rows=min_operations,
        )
        deviations = with_median.withColumn(
            "deviation", F.abs(col("amt") - col("median_amt")).cast(AMOUNT)
        )
        return windows.median(deviations, "card_key", "deviation", "spread_amt").drop(
            "deviation"
        )

    payments = operations.filter("amt > 0").select(
        "card_key", "trans_id", "trans_date", "amt"
    )
    with_stats = apply_per_key(payments, "card_key", with_median_and_mad)
    return with_stats.filter(
        f"spread_amt > 0 AND amt > median_amt + {mad_threshold} * spread_amt"
    )


def score_anomalies(operations: DataFrame, terminals: DataFrame) -> DataFrame:
    """Score each operation's amount, time of day and city against its card's profile, and sum the scores.

    Each score is a negative log-likelihood: 0 is typical, and an increase of 2.3 means ten times less likely.
    Missing values score 0. Profiles of cards with few operations are smoothed towards the bank-wide prior.
    """
    enriched = with_context_features(operations, terminals)
    daypart_shares = [
        avg((col("daypart") == part).cast("int"))
        for part in range(24 // HOURS_PER_DAYPART)
    ]
    prior = enriched.agg(
        avg("log_amt").alias("mean"),
        var_pop("log_amt").alias("variance"),
        array(*daypart_shares).alias("dayparts"),
    ).first()

    daypart_share = _smoothed_mean(
        col("in_daypart"),
        "dated",
        get(lit(prior.dayparts).cast("array<double>"), "daypart"),
    )
    city_share = when(
        col("city").isNotNull(), expr("(2 * in_city + 1) / (2 * located + 1)")
    )
    scores = {
        "amount_score": _amount_anomaly_score(prior.mean or 0.0, prior.variance or 0.0),
        "hour_score": log(1 / daypart_share),
        "place_score": log(1 / city_share),
    }
    return (
        with_card_profiles(enriched, build_card_profiles(enriched))
        .select(
            *("trans_id", "trans_date", "card_key", "amt", "terminal", "city"),
            *(zeroifnull(score).alias(name) for name, score in scores.items()),
        )
        .withColumn("anomaly_score", expr(" + ".join(scores)))
    )


def _smoothed_mean(
    card_sum: Column, count_col: str, prior_mean: Column | float
) -> Column:
    return (card_sum + PRIOR_OPERATIONS * prior_mean) / (
        col(count_col) + PRIOR_OPERATIONS
    )


def _amount_anomaly_score(prior_mean: float, prior_variance: float) -> Column:
    mean = _smoothed_mean(col("amount_sum"), "amounts", prior_mean)
    variance = (
        _smoothed_mean(col("amount_squares"), "amounts", prior_variance + prior_mean**2)
        - mean**2
    )
    return (col("log_amt") - mean) ** 2 / (2 * greatest(variance, lit(MIN_VARIANCE)))


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find operations far above their card's median amount."""
    return find_outliers(read_operations(spark, data_dir))


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each operation by how unusual its amount, hour and location are for its card, to surface new fraud."""
    return score_anomalies(
        read_operations(spark, data_dir), read_current(spark, data_dir, TERMINALS)
    )
