"""An optional rule that detects duplicate charges. It also serves as a template for custom rules."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fraudmart.functions.operations import is_accepted
from fraudmart.operators.sequences import PREVIOUS, Windows, apply_per_key
from fraudmart.rules.evidence import (
    Evidence,
    join_hits_to_holders,
    read_holders,
    read_operations,
)
from fraudmart.rules.rulebook import Rule, find_alerts

REPEAT_LIMIT = timedelta(minutes=1)


def double_charges(evidence: Evidence, limit: timedelta = REPEAT_LIMIT) -> DataFrame:
    """Return accepted operations with the same card, terminal and amount as another at most ``limit`` earlier."""
    payment_columns = ["card_key", "terminal", "amt"]
    order_columns = ["trans_date", "trans_id"]

    def with_previous_charge(df: DataFrame, windows: Windows) -> DataFrame:
        return windows.neighbours(
            windows.distinct(df),
            payment_columns,
            order_columns,
            order_columns,
            PREVIOUS,
        )

    accepted_df = (
        evidence.operations.filter(is_accepted())
        .select(*payment_columns, *order_columns)
        .dropna()
    )
    duplicates_df = (
        apply_per_key(accepted_df, "card_key", with_previous_charge, evidence.hot_cards)
        .filter("previous.trans_id != trans_id")
        .filter(col("trans_date") - col("previous.trans_date") <= limit)
    )
    return join_hits_to_holders(duplicates_df, evidence.holders)


DOUBLE_CHARGE = Rule(5, "double_charge", double_charges, reach=REPEAT_LIMIT)


def rule_double_charge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the same amount accepted again on one card and terminal within a minute. Runs as a custom rule."""
    evidence = Evidence(read_operations(spark, data_dir), read_holders(spark, data_dir))
    return find_alerts(evidence, [DOUBLE_CHARGE]).drop("rule_id", "event_type")
