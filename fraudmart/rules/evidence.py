"""Input data for the fraud rules: operations and the card -> account -> client mapping.

The dimensions are joined to each other first, so the much larger operations table needs only one
join to the mapping, and only after a rule has filtered one of the two sides.
"""

from dataclasses import dataclass, replace
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    lit,
)

from fraudmart.functions.text import card_key, full_name
from fraudmart.history.dimensions import BLACKLIST, CLIENTS, TERMINALS, read_current
from fraudmart.operators.conform import nullify_empty_strings
from fraudmart.operators.joins import (
    skew_aware_join,
    bloom_filter_condition,
    salted_join,
)
from fraudmart.operators.skew import (
    HotKeys,
    detect_hot_keys_with_maxima,
    get_task_count,
)
from fraudmart.session import run_concurrently
from fraudmart.sources.tables import read_table
from fraudmart.storage.scratch import materialize

CONTACT_COLUMNS = ("passport_num", "fio", "phone")
# Maps each output column of a rule to its source column.
HIT_COLUMN_MAPPING = {
    "trans_id": "trans_id",
    "event_dt": "trans_date",
    "passport": "passport_num",
    "fio": "fio",
    "phone": "phone",
}


@dataclass(frozen=True)
class Evidence:
    """The inputs available to a rule. Inputs that no rule in the run needs may be omitted.

    ``operations`` comes from :func:`to_operations`, and ``holders`` from :func:`get_card_holders` and
    :func:`with_blacklist_flag`. ``terminals`` has one row per id.

    The built-in rules can evaluate several runs at once. Each operation then has a ``run_no``, which is propagated
    to its hits, and each version of a holder or terminal lists the ``runs`` in which it is valid.
    """

    operations: DataFrame
    holders: DataFrame
    terminals: DataFrame | None = None
    hot_cards: HotKeys | None = None
    last_time: datetime | None = None
    last_file_date: date | None = None

    def surveyed(self) -> "Evidence":
        """Return a copy with the hot cards, latest operation time and latest file date, computed in one scan."""
        hot_cards, maxima = detect_hot_keys_with_maxima(
            self.operations, "card_key", "trans_date", "file_date"
        )
        return replace(
            self,
            hot_cards=hot_cards,
            last_time=maxima.trans_date,
            last_file_date=maxima.file_date,
        )

    def prepared(self) -> "Evidence":
        """Compute operation statistics and materialize the holders once, so that all rules can reuse them."""
        with_stats, holders = run_concurrently(
            self.operations.sparkSession,
            self.surveyed,
            lambda: materialize(self.holders),
        )
        return replace(with_stats, holders=holders)


def to_operations(transactions: DataFrame) -> DataFrame:
    """Convert empty strings in the transactions to null and add ``card_key``."""
    return nullify_empty_strings(transactions).select("*", card_key())


def get_run_columns(df: DataFrame) -> list[str]:
    """Return the columns that associate rows with runs, or an empty list for single-run data."""
    return [name for name in df.columns if name in ("run_no", "runs")]


def filter_by_run(df: DataFrame, run_no: Column | int) -> DataFrame:
    """Keep the rows that are valid in run ``run_no``. Without a ``runs`` column, all rows are kept."""
    return (
        df.filter(array_contains("runs", run_no)).drop("runs")
        if "runs" in df.columns
        else df
    )


def get_card_accounts(cards: DataFrame) -> DataFrame:
    """Return the distinct (card_key, account_num) pairs, with their row count as ``card_copies``."""
    keyed_cards = (
        nullify_empty_strings(cards)
        .select(card_key(), "account_num")
        .filter("card_key IS NOT NULL")
    )
    return keyed_cards.groupBy("card_key", "account_num").agg(
        count("*").alias("card_copies")
    )


def get_account_owners(accounts: DataFrame) -> DataFrame:
    """Return the distinct (account_num, valid_to, client_id) rows, with their row count as ``account_copies``."""
    normalized = nullify_empty_strings(accounts).withColumnRenamed(
        "client", "client_id"
    )
    return normalized.groupBy("account_num", "valid_to", "client_id").agg(
        count("*").alias("account_copies")
    )


def card_owners(cards: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the distinct card-to-client mappings. Duplicates are counted in ``copies`` to avoid join fan-out."""
    joined = skew_aware_join(
        get_card_accounts(cards), get_account_owners(accounts), "account_num"
    )
    return joined.withColumn("copies", expr("card_copies * account_copies")).drop(
        "card_copies", "account_copies"
    )


def get_card_holders(
    cards: DataFrame, accounts: DataFrame, clients: DataFrame
) -> DataFrame:
    """Return :func:`card_owners` enriched with all ``clients`` columns and the full name (``fio``)."""
    return with_clients(card_owners(cards, accounts), clients)


def with_clients(owners: DataFrame, clients: DataFrame) -> DataFrame:
    """Build the result of :func:`get_card_holders` from precomputed ``owners``."""
    return skew_aware_join(owners, clients.select("*", full_name()), "client_id")


def with_city(
    operations: DataFrame, terminals: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the ``city`` of each operation's terminal."""
    cities = terminals.selectExpr(
        "terminal_id AS terminal", "terminal_city AS city", *get_run_columns(terminals)
    )
    return skew_aware_join(operations, cities, "terminal", how)


def with_blacklist_flag(
    holders: DataFrame, blacklist: DataFrame, *extra_keys: str
) -> DataFrame:
    """Add a ``blacklisted`` flag by joining on ``passport_num`` and ``extra_keys``, without dropping or duplicating rows.

    A row whose passport is blacklisted in only some of its ``runs`` is split in two, one row per flag value.
    """
    join_keys = ["passport_num", *extra_keys]
    if "runs" in blacklist.columns:
        blacklist_keys = blacklist.groupBy(*join_keys).agg(
            flatten(collect_set("runs")).alias("listed_in")
        )
        exploded = skew_aware_join(
            holders, blacklist_keys, join_keys, "left"
        ).withColumn("blacklisted", explode(lit([False, True])))
        runs = F.filter(
            "runs",
            lambda run_no: array_contains("listed_in", run_no).eqNullSafe(True)
            == col("blacklisted"),
        )
        return (
            exploded.withColumn("runs", runs).filter("size(runs) > 0").drop("listed_in")
        )
    blacklist_keys = (
        blacklist.select(*join_keys).distinct().withColumn("blacklisted", lit(True))
    )
    return skew_aware_join(holders, blacklist_keys, join_keys, "left").fillna(
        {"blacklisted": False}
    )


def join_suspect_holders(
    operations: DataFrame, suspects: DataFrame, *extra_keys: str, row_count: int = 0
) -> DataFrame:
    """Join operations to a subset of holders on ``card_key`` and ``extra_keys``.

    Spark cannot estimate how small the subset is, so it is materialized first. If it falls below the
    broadcast threshold, the operations are not shuffled at all. When ``row_count`` is large, the
    operations are pre-filtered with a Bloom filter, so most of them avoid the shuffle either way.
    """
    materialized = materialize(suspects)
    join_keys = ["card_key", *extra_keys]
    if get_task_count(operations.sparkSession, row_count) > 1:
        operations = operations.filter(
            bloom_filter_condition(operations, materialized, *join_keys)
        )
    return skew_aware_join(operations, materialized, join_keys)


def as_hits(matches: DataFrame) -> DataFrame:
    """Project operations with client contact details onto the rule output schema and deduplicate them."""
    run_columns = get_run_columns(matches)
    return (
        matches.select(*HIT_COLUMN_MAPPING.values(), *run_columns)
        .toDF(*HIT_COLUMN_MAPPING, *run_columns)
        .distinct()
    )


def join_hits_to_holders(
    flagged: DataFrame, holders: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Return a hit for each flagged operation and each client linked to its card.

    Cards in ``hot_keys`` are salted across tasks. For large inputs, a Bloom filter drops most contacts of
    unflagged cards before the shuffle.
    """
    hot_keys = HotKeys() if hot_keys is None else hot_keys
    operations = flagged.select(
        "card_key", "trans_id", "trans_date", *get_run_columns(flagged)
    )
    contacts = holders.select("card_key", *CONTACT_COLUMNS, *get_run_columns(holders))
    if get_task_count(flagged.sparkSession, hot_keys.all_rows) > 1:
        operations = materialize(operations)
        contacts = contacts.filter(
            bloom_filter_condition(contacts, operations, "card_key")
        )
    return as_hits(
        filter_by_run(
            salted_join(operations, contacts, "card_key", hot_keys), col("run_no")
        )
    )


def enrich_operations(evidence: Evidence) -> DataFrame:
    """Enrich distinct operations with account, client, city and blacklist status, dropping those without a client.

    Holders are already distinct, so operations are deduplicated before that join, while the rows are still narrow.
    """
    operation_columns = ["trans_id", "trans_date", "amt", "oper_result", "card_key"]
    holder_columns = [
        "account_num",
        "valid_to",
        "client_id",
        "fio",
        "passport_num",
        "passport_valid_to",
        "phone",
    ]
    enriched = with_city(evidence.operations, evidence.terminals, "left").selectExpr(
        *operation_columns, "city AS terminal_city"
    )
    matches = salted_join(
        enriched.distinct(),
        evidence.holders,
        "card_key",
        evidence.hot_cards or HotKeys(),
    )
    return matches.select(
        *operation_columns, *holder_columns, "terminal_city", "blacklisted"
    )


def read_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_operations(read_table(spark, data_dir, "card_transactions"))


def read_holders(
    spark: SparkSession, data_dir: str, clients: DataFrame | None = None
) -> DataFrame:
    """Read the card holders for ``clients``, which defaults to the current clients."""
    clients = read_current(spark, data_dir, CLIENTS) if clients is None else clients
    return get_card_holders(
        read_table(spark, data_dir, "cards"),
        read_table(spark, data_dir, "accounts"),
        clients,
    )


def read_flagged_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_blacklist_flag(
        read_holders(spark, data_dir), read_current(spark, data_dir, BLACKLIST)
    )


def read_evidence(spark: SparkSession, data_dir: str) -> Evidence:
    """Read all stored transactions, using the latest snapshots as the current dimension state."""
    terminals = read_current(spark, data_dir, TERMINALS)
    return Evidence(
        read_operations(spark, data_dir),
        read_flagged_holders(spark, data_dir),
        terminals,
    )


def enrich_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the denormalized table for analysts: each operation with its account, client, city and blacklist status."""
    return enrich_operations(read_evidence(spark, data_dir).prepared())
