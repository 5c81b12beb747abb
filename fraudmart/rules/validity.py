"""Rules 1 and 2: operations made with an expired or blacklisted passport, or after the account contract expired."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, to_date

from fraudmart.functions.times import last_run_day, latest_day_up_to, moment
from fraudmart.history.dimensions import BLACKLIST, CLIENTS, read_snapshots
from fraudmart.operators.joins import skew_aware_join
from fraudmart.operators.rows import deduplicate_by_key
from fraudmart.operators.snapshots import distinct_days
from fraudmart.rules.evidence import (
    CONTACT_COLUMNS,
    HIT_COLUMN_MAPPING,
    Evidence,
    filter_by_run,
    join_suspect_holders,
    read_flagged_holders,
    read_holders,
    read_operations,
    get_run_columns,
    with_blacklist_flag,
)

PASSPORT_CHECK = "bad_passport"
ACCOUNT_CHECK = "expired_account"
EXPIRY_COLUMNS = {PASSPORT_CHECK: "passport_valid_to", ACCOUNT_CHECK: "valid_to"}


def is_expired(expiry_column: str) -> Column:
    """Check whether a document expired strictly before the operation. A midnight expiry means the start of that day."""
    return col(expiry_column) < col("trans_date")


def expires_before_last_operation(
    expiry_column: str, operations: DataFrame, last_time: datetime | None = None
) -> Column:
    """Check whether a document expired before the latest operation. Few do, so this filter greatly reduces join input."""
    return col(expiry_column) < (
        moment(last_time)
        if last_time
        else operations.select(F.max("trans_date")).scalar()
    )


def invalid_document_hits(
    evidence: Evidence, checks: Sequence[str] = (PASSPORT_CHECK, ACCOUNT_CHECK)
) -> DataFrame:
    """Return the hits for ``checks``, with one flag column per check. All checks share a single join to the operations.

    A passport is invalid if it expired before the operation or is currently ``blacklisted``. An account is
    invalid if it expired before the operation.
    """
    is_blacklisted = {
        check: col("blacklisted") if check == PASSPORT_CHECK else lit(False)
        for check in checks
    }
    expiry_columns = {check: EXPIRY_COLUMNS[check] for check in checks}
    conditions = (
        is_blacklisted[check]
        | expires_before_last_operation(
            expiry_columns[check], evidence.operations, evidence.last_time
        )
        for check in checks
    )
    suspects = (
        evidence.holders.filter(reduce(or_, conditions))
        .groupBy("card_key", *CONTACT_COLUMNS, *get_run_columns(evidence.holders))
        .agg(
            *(F.min(name).alias(name) for name in expiry_columns.values()),
            *(bool_or(is_blacklisted[check]).alias(check) for check in checks)
        )
    )
    flags = {check: col(check) | is_expired(expiry_columns[check]) for check in checks}
    row_count = 0 if evidence.hot_cards is None else evidence.hot_cards.all_rows
    candidates = filter_by_run(
        join_suspect_holders(evidence.operations, suspects, row_count=row_count),
        col("run_no"),
    )
    matches = candidates.withColumns(flags).filter(" OR ".join(checks))
    hits = matches.groupBy(
        *(col(column).alias(name) for name, column in HIT_COLUMN_MAPPING.items()),
        *get_run_columns(matches)
    )
    return hits.agg(*(bool_or(check).alias(check) for check in checks))


def find_bad_passport_hits(operations: DataFrame, holders: DataFrame) -> DataFrame:
    """Find operations where the holder's passport had already expired or is currently ``blacklisted``."""
    return invalid_document_hits(Evidence(operations, holders), [PASSPORT_CHECK]).drop(
        PASSPORT_CHECK
    )


def find_expired_account_hits(operations: DataFrame, holders: DataFrame) -> DataFrame:
    """Find operations on accounts whose contract had already expired."""
    return invalid_document_hits(Evidence(operations, holders), [ACCOUNT_CHECK]).drop(
        ACCOUNT_CHECK
    )


def find_bad_passport_hits_as_of(
    operations: DataFrame,
    daily_holders: DataFrame,
    clients: DataFrame,
    blacklist: DataFrame,
) -> DataFrame:
    """Evaluate rule 1 against the client and blacklist snapshots in effect at the time of each operation.

    ``daily_holders`` contains the card holders for every ``snapshot_date`` in ``clients``. A blacklist entry
    is effective from its ``entry_dt``, or for all dates if that is null.
    """
    suspects = (
        with_blacklist_flag(daily_holders, blacklist)
        .filter(
            col("blacklisted")
            | expires_before_last_operation("passport_valid_to", operations)
        )
        .select(
            "card_key",
            "snapshot_date",
            "client_id",
            "passport_num",
            "passport_valid_to",
        )
        .distinct()
    )
    blacklist_entries = blacklist.groupBy(
        "passport_num", col("snapshot_date").alias("list_date")
    ).agg(
        F.min("entry_dt").alias("entry_dt"),
        bool_or(col("entry_dt").isNull()).alias("undated"),
    )
    effective_dates = {
        "snapshot_date": _effective_snapshot_date(clients),
        "list_date": _effective_snapshot_date(blacklist),
    }
    dated_operations = operations.filter("trans_date IS NOT NULL").withColumns(
        effective_dates
    )
    matches = join_suspect_holders(dated_operations, suspects, "snapshot_date")
    is_blacklisted = col("undated") | (col("entry_dt") <= to_date("trans_date"))
    return (
        skew_aware_join(
            matches, blacklist_entries, ["passport_num", "list_date"], "left"
        )
        .select(
            "trans_id",
            col("trans_date").alias("event_dt"),
            "client_id",
            col("passport_num").alias("passport"),
            is_expired("passport_valid_to").eqNullSafe(True).alias("expired"),
            is_blacklisted.eqNullSafe(True).alias("listed"),
        )
        .filter("expired OR listed")
        .distinct()
    )


def _effective_snapshot_date(snapshots: DataFrame) -> Column:
    """Return the date of the latest snapshot merged as of ``trans_date``, falling back to the earliest snapshot."""
    snapshot_dates = distinct_days(snapshots)
    return latest_day_up_to(
        last_run_day(col("trans_date")),
        snapshot_dates,
        default=min(snapshot_dates, default=None),
    )


def rule_bad_passport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule 1: find operations made with an expired or blacklisted passport."""
    return find_bad_passport_hits(
        read_operations(spark, data_dir), read_flagged_holders(spark, data_dir)
    )


def rule_expired_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule 2: find operations made after the account contract expired."""
    return find_expired_account_hits(
        read_operations(spark, data_dir), read_holders(spark, data_dir)
    )


def rule_bad_passport_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate rule 1 using point-in-time data for each operation instead of the current state."""
    clients = read_snapshots(spark, data_dir, CLIENTS)
    daily_holders = read_holders(
        spark, data_dir, deduplicate_by_key(clients, "client_id", "snapshot_date")
    )
    blacklist = read_snapshots(spark, data_dir, BLACKLIST)
    return find_bad_passport_hits_as_of(
        read_operations(spark, data_dir), daily_holders, clients, blacklist
    )
