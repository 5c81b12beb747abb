"""Client watchlists for blacklist exposure and expiring passports or accounts."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    lit,
    to_date,
    when,
    zeroifnull,
)

from fraudmart.functions.operations import is_accepted, total
from fraudmart.functions.times import run_time
from fraudmart.history.dimensions import (
    BLACKLIST,
    CLIENTS,
    read_current,
    read_snapshots,
)
from fraudmart.operators.joins import skew_aware_join
from fraudmart.rules.evidence import (
    get_account_owners,
    get_card_accounts,
    get_card_holders,
    join_suspect_holders,
    read_operations,
)
from fraudmart.sources.tables import read_table

EXPIRY_NOTICE_PERIOD = timedelta(days=30)


def count_blacklisted_client_operations(
    operations: DataFrame,
    cards: DataFrame,
    accounts: DataFrame,
    clients: DataFrame,
    blacklist: DataFrame,
) -> DataFrame:
    """Count each blacklisted client's distinct operations before and since the blacklist entry date."""
    blacklisted_clients = skew_aware_join(clients, blacklist, "passport_num")
    client_columns = ["client_id", "passport_num", "entry_dt"]
    client_cards = (
        get_card_holders(cards, accounts, blacklisted_clients)
        .select("card_key", *client_columns)
        .distinct()
    )
    client_operations = join_suspect_holders(
        operations.filter("trans_date IS NOT NULL"), client_cards
    )
    is_before_entry = (to_date("trans_date") < col("entry_dt")).eqNullSafe(True)
    activity = client_operations.select(
        *client_columns,
        "trans_id",
        "trans_date",
        "amt",
        "oper_result",
        is_before_entry.alias("before")
    )
    return (
        activity.distinct()
        .unionByName(
            blacklisted_clients.select(*client_columns), allowMissingColumns=True
        )
        .groupBy(*client_columns)
        .agg(
            count_if("before").alias("ops_before"),
            count_if(~col("before")).alias("ops_since"),
            total(when(~col("before") & is_accepted(), col("amt"))).alias(
                "accepted_amt_since"
            ),
        )
    )


def find_expiring_documents(
    cards: DataFrame,
    accounts: DataFrame,
    clients: DataFrame,
    as_of: Column,
    notice_period: timedelta = EXPIRY_NOTICE_PERIOD,
) -> DataFrame:
    """Return passports and accounts expiring within ``notice_period`` from ``as_of``, with affected card counts."""
    account_owners = get_account_owners(accounts)
    card_accounts = get_card_accounts(cards)
    is_expiring = col("ends_at").between(as_of, as_of + notice_period)

    def build_watchlist(
        expiring: DataFrame,
        kind: str,
        document_column: str,
        cards_by_key: DataFrame,
        join_key: str,
    ) -> DataFrame:
        card_counts = cards_by_key.groupBy(join_key).agg(
            count_distinct("card_key").alias("card_count")
        )
        return skew_aware_join(expiring, card_counts, join_key, "left").select(
            "client_id",
            lit(kind).alias("kind"),
            col(document_column).alias("document_num"),
            "ends_at",
            "phone",
            zeroifnull("card_count").alias("card_count"),
        )

    expiring_passports = clients.withColumnRenamed(
        "passport_valid_to", "ends_at"
    ).filter(is_expiring)
    client_accounts = (
        skew_aware_join(account_owners, expiring_passports, "client_id")
        .select("client_id", "account_num")
        .distinct()
    )
    client_cards = skew_aware_join(card_accounts, client_accounts, "account_num")
    expiring_accounts = skew_aware_join(
        account_owners.withColumnRenamed("valid_to", "ends_at").filter(is_expiring),
        clients,
        "client_id",
    )
    return build_watchlist(
        expiring_passports, "passport", "passport_num", client_cards, "client_id"
    ).unionByName(
        build_watchlist(
            expiring_accounts, "account", "account_num", card_accounts, "account_num"
        )
    )


def blacklist_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each currently blacklisted client's activity before and after their passport was blacklisted."""
    return count_blacklisted_client_operations(
        read_operations(spark, data_dir),
        read_table(spark, data_dir, "cards"),
        read_table(spark, data_dir, "accounts"),
        read_current(spark, data_dir, CLIENTS),
        read_current(spark, data_dir, BLACKLIST),
    )


def expiry_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List clients whose passport or account expires within 30 days, to contact before rules 1 and 2 flag them."""
    latest_snapshot_date = (
        read_snapshots(spark, data_dir, CLIENTS).agg(F.max("snapshot_date")).first()[0]
    )
    return find_expiring_documents(
        read_table(spark, data_dir, "cards"),
        read_table(spark, data_dir, "accounts"),
        read_current(spark, data_dir, CLIENTS),
        run_time(latest_snapshot_date),
    )
