"""Queries exposing each stage of fraud detection, from transaction enrichment to the fraud report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fraudmart.functions.times import day_literal
from fraudmart.history.dimensions import (
    BLACKLIST,
    CLIENTS,
    DIMENSIONS,
    TERMINALS,
    read_current,
)
from fraudmart.operators.joins import skew_aware_join, salted_join
from fraudmart.operators.skew import detect_hot_keys
from fraudmart.operators.snapshots import distinct_days
from fraudmart.plans.backfill import backfill
from fraudmart.plans.report import to_report_rows, last_file_date
from fraudmart.rules.city_hop import HOP_LIMIT, hops, read_journeys
from fraudmart.rules.evidence import (
    Evidence,
    get_card_accounts,
    read_evidence,
    read_flagged_holders,
    read_holders,
    read_operations,
    with_blacklist_flag,
    with_city,
)
from fraudmart.rules.rulebook import EXPIRED_ACCOUNT, find_alerts
from fraudmart.rules.validity import is_expired
from fraudmart.sources.tables import read_table
from fraudmart.warehouse import Warehouse

OPERATION_COLUMNS = ("trans_id", "trans_date", "card_key")


def operation_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each transaction to every account linked to its card."""
    cards = get_card_accounts(read_table(spark, data_dir, "cards"))
    return skew_aware_join(read_operations(spark, data_dir), cards, "card_key").select(
        *OPERATION_COLUMNS, "account_num"
    )


def operation_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each transaction to its accounts and current clients, with account and passport expiry dates."""
    operations = read_operations(spark, data_dir).select(*OPERATION_COLUMNS)
    joined = salted_join(
        operations,
        read_holders(spark, data_dir),
        "card_key",
        detect_hot_keys(operations, "card_key"),
    )
    return joined.select(
        *OPERATION_COLUMNS, "account_num", "valid_to", "client_id", "passport_valid_to"
    )


def operations_after_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions made after the account or passport expired, with account and client details."""
    return operation_clients(spark, data_dir).filter(
        is_expired("valid_to") | is_expired("passport_valid_to")
    )


def operation_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions at current terminals, enriched with the terminal's city."""
    enriched = with_city(
        read_operations(spark, data_dir), read_current(spark, data_dir, TERMINALS)
    )
    return enriched.select(*OPERATION_COLUMNS, "terminal", "city")


def client_blacklist_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current clients with a flag indicating whether their passport is on the current blacklist."""
    flagged = with_blacklist_flag(
        read_current(spark, data_dir, CLIENTS), read_current(spark, data_dir, BLACKLIST)
    )
    return flagged.select("client_id", "passport_num", "blacklisted")


def previous_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each terminal visit with the city and timestamp of the card's previous visit."""
    return read_journeys(spark, data_dir).selectExpr(
        *OPERATION_COLUMNS,
        "terminal",
        "previous.city AS prev_city",
        "previous.trans_date AS prev_date"
    )


def next_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each terminal visit with the city and timestamp of the card's next visit."""
    return read_journeys(spark, data_dir).selectExpr(
        *OPERATION_COLUMNS,
        "terminal",
        "next.city AS next_city",
        "next.trans_date AS next_date"
    )


def hop_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with the exclusive time bounds within which a visit to another city is a conflict."""
    event_time = col("trans_date")
    bounds = [
        (event_time - HOP_LIMIT).alias("conflicts_after"),
        (event_time + HOP_LIMIT).alias("conflicts_before"),
    ]
    return read_operations(spark, data_dir).select(*OPERATION_COLUMNS, *bounds)


def conflicting_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visits flagged by rule 3 (city hop), before the join to clients."""
    return hops(read_journeys(spark, data_dir))


def expired_account_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the alerts from rule 2 (expired account), in the report schema."""
    evidence = Evidence(
        read_operations(spark, data_dir), read_flagged_holders(spark, data_dir)
    )
    return to_report_rows(
        find_alerts(evidence, [EXPIRED_ACCOUNT]), last_file_date(evidence.operations)
    )


def unpublished_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts from all four rules as a dry run, without publishing the report."""
    return find_alerts(read_evidence(spark, data_dir).prepared())


def appended_report(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill the report for all rules and file dates using current snapshots, showing what each batch added."""
    warehouse = Warehouse(spark, warehouse_dir)
    transactions = read_table(spark, data_dir, "card_transactions")
    first_day = day_literal(min(distinct_days(transactions, "file_date"), default=None))
    snapshots = {
        dim: read_current(spark, data_dir, dim).withColumn("snapshot_date", first_day)
        for dim in DIMENSIONS
    }
    cards, accounts = (
        read_table(spark, data_dir, name) for name in ("cards", "accounts")
    )
    backfill(warehouse, transactions, cards, accounts, snapshots)
    return warehouse.table("fraud_report").read()
