"""Card profiles for enriching operations with their card's typical amount, time of day and city."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, hour, log1p, struct, zeroifnull

from fraudmart.operators.joins import skew_aware_join
from fraudmart.rules.evidence import with_city

HOURS_PER_DAYPART = 6
PROFILE_KEY_COLUMNS = ("card_key", "city", "daypart")


def log_amount() -> Column:
    """Return the absolute amount on a log scale, since amounts span orders of magnitude."""
    return log1p(F.abs("amt"))


def with_context_features(operations: DataFrame, terminals: DataFrame) -> DataFrame:
    """Add ``city``, ``daypart`` (0 is night) and ``log_amt``, each null if unknown."""
    return with_city(operations, terminals, "left").withColumns(
        {
            "daypart": floor(hour("trans_date") / HOURS_PER_DAYPART).cast("int"),
            "log_amt": log_amount(),
        }
    )


def aggregate_profile_cells(
    enriched: DataFrame, *extra_group_cols: Column
) -> DataFrame:
    """Aggregate counts and sums by card, city, daypart and any ``extra_group_cols``, such as a period."""
    return (
        enriched.filter("card_key IS NOT NULL")
        .groupBy(*PROFILE_KEY_COLUMNS, *extra_group_cols)
        .agg(
            count("city").alias("located"),
            count("daypart").alias("dated"),
            count("log_amt").alias("amounts"),
            F.sum("log_amt").alias("amount_sum"),
            F.sum(col("log_amt") ** 2).alias("amount_squares"),
        )
    )


def build_card_profiles(enriched: DataFrame) -> DataFrame:
    """Build card profiles from all the given operations. See :func:`build_profiles_from_cells`."""
    return build_profiles_from_cells(aggregate_profile_cells(enriched))


def build_profiles_from_cells(cells: DataFrame) -> DataFrame:
    """Return the card's baseline counts and sums for each observed combination of card, city and daypart.

    ``amounts``, ``amount_sum`` and ``amount_squares`` summarize all the card's log amounts. ``located`` and
    ``dated`` count its operations with a known city and time; ``in_city`` and ``in_daypart`` count those in
    this city and daypart. The windows run over pre-aggregated rows, so even a pooled card's window partition
    has at most one row per city and daypart.
    """
    metric_cols = ("located", "dated", "amounts", "amount_sum", "amount_squares")
    merged = (
        cells.repartition("card_key")
        .groupBy(*PROFILE_KEY_COLUMNS)
        .agg(*(F.sum(name).alias(name) for name in metric_cols))
    )
    return merged.select(
        "card_key",
        _cell_join_key(),
        F.sum("located").over(Window.partitionBy("card_key", "city")).alias("in_city"),
        F.sum("dated")
        .over(Window.partitionBy("card_key", "daypart"))
        .alias("in_daypart"),
        *(
            F.sum(name).over(Window.partitionBy("card_key")).alias(name)
            for name in metric_cols
        ),
    )


def with_card_profiles(enriched: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add the columns of :func:`build_card_profiles`, excluding each operation's own contribution (leave-one-out).

    Operations without a card get 0. ``profiles`` must have been computed from data that includes these rows.
    """
    has_city = col("city").isNotNull().cast("int")
    has_daypart = col("daypart").isNotNull().cast("int")
    log_amt = zeroifnull("log_amt")
    contributions = {
        "in_city": has_city,
        "located": has_city,
        "in_daypart": has_daypart,
        "dated": has_daypart,
        "amounts": col("log_amt").isNotNull().cast("int"),
        "amount_sum": log_amt,
        "amount_squares": log_amt**2,
    }
    joined = skew_aware_join(
        enriched.select("*", _cell_join_key()), profiles, ["card_key", "cell"], "left"
    ).drop("cell")
    return joined.withColumns(
        {name: zeroifnull(col(name) - value) for name, value in contributions.items()}
    )


def _cell_join_key() -> Column:
    """Combine city and daypart into a null-safe join key."""
    return struct("city", "daypart").alias("cell")
