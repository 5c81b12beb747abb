"""Referential integrity checks that find operations the fraud rules cannot evaluate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, isnull, lit, when

from fraudmart.history.dimensions import CLIENTS, TERMINALS, read_current
from fraudmart.operators.joins import skew_aware_join
from fraudmart.rules.evidence import (
    get_account_owners,
    get_card_accounts,
    read_operations,
)
from fraudmart.sources.tables import read_table


def find_orphaned_operations(
    operations: DataFrame,
    cards: DataFrame,
    accounts: DataFrame,
    clients: DataFrame,
    terminals: DataFrame,
) -> DataFrame:
    """Return operations that cannot be joined to a client or terminal, with the first failed lookup as ``reason``.

    Each dimension is reduced to one row per key before the next join, so duplicate keys cause no fan-out.
    """
    client_lookup_df = clients.selectExpr("client_id", "true AS has_client")
    account_lookup_df = (
        skew_aware_join(
            get_account_owners(accounts), client_lookup_df, "client_id", "left"
        )
        .groupBy("account_num")
        .agg(lit(True).alias("has_account"), bool_or("has_client").alias("has_client"))
    )
    card_lookup_df = (
        skew_aware_join(
            get_card_accounts(cards), account_lookup_df, "account_num", "left"
        )
        .groupBy("card_key")
        .agg(
            lit(True).alias("has_card"),
            *(bool_or(name).alias(name) for name in ("has_account", "has_client"))
        )
    )
    terminal_lookup_df = terminals.selectExpr(
        "terminal_id AS terminal", "true AS has_terminal"
    )
    reason = (
        when(isnull("card_key"), "no_card_number")
        .when(isnull("has_card"), "unknown_card")
        .when(isnull("has_account"), "unknown_account")
        .when(isnull("has_client"), "unknown_client")
        .when(isnull("has_terminal"), "unknown_terminal")
    )
    joined_df = skew_aware_join(
        skew_aware_join(operations, card_lookup_df, "card_key", "left"),
        terminal_lookup_df,
        "terminal",
        "left",
    )
    classified_df = joined_df.select(
        "trans_id",
        "trans_date",
        "card_key",
        "terminal",
        "file_date",
        reason.alias("reason"),
    )
    return classified_df.filter("reason IS NOT NULL")


def unmatched_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the operations that the rules silently miss because a card, account, client or terminal is unknown."""
    return find_orphaned_operations(
        read_operations(spark, data_dir),
        read_table(spark, data_dir, "cards"),
        read_table(spark, data_dir, "accounts"),
        read_current(spark, data_dir, CLIENTS),
        read_current(spark, data_dir, TERMINALS),
    )
