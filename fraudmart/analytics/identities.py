"""Entity resolution: potential duplicate clients and clients linked by shared passports or phone numbers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    lit,
    lower,
    nullif,
    replace,
    xxhash64,
)

from fraudmart.history.dimensions import (
    BLACKLIST,
    CLIENTS,
    read_current,
    read_snapshots,
)
from fraudmart.operators.graphs import (
    connected_components,
    find_nearest_sources,
    find_shared_groups,
)
from fraudmart.operators.joins import skew_aware_join
from fraudmart.operators.rows import not_null_condition
from fraudmart.storage.scratch import materialize

PLACEHOLDER_PHONE = "+0 000 000 0000"


def find_similar_clients(clients: DataFrame) -> DataFrame:
    """Return all pairs of clients with the same birth date and a name edit distance of at most 1."""
    normalized_name = replace(
        lower(concat_ws("", "last_name", "first_name", "patronymic")), lit(" "), lit("")
    )
    normalized_clients = materialize(
        clients.filter(not_null_condition("last_name", "date_of_birth")).select(
            "date_of_birth", normalized_name.alias("name"), "client_id", "passport_num"
        )
    )
    name_counts = normalized_clients.groupBy("date_of_birth", "name").count()
    exact_matches = name_counts.filter("count > 1").selectExpr(
        "date_of_birth", "name", "name AS other_name"
    )
    name_matches = exact_matches.unionByName(
        _find_single_edit_pairs(name_counts.drop("count"))
    )

    other_clients = normalized_clients.toDF(
        "date_of_birth", "other_name", "other_id", "other_passport"
    )
    pairs = skew_aware_join(
        skew_aware_join(normalized_clients, name_matches, ["date_of_birth", "name"]),
        other_clients,
        ["date_of_birth", "other_name"],
    )
    return pairs.filter("name != other_name OR client_id < other_id").selectExpr(
        "least(client_id, other_id) AS client_a",
        "greatest(client_id, other_id) AS client_b",
        "int(name != other_name) AS name_distance",
        "coalesce(passport_num = other_passport, false) AS same_passport",
    )


def _find_single_edit_pairs(names: DataFrame) -> DataFrame:
    """Pair distinct (date_of_birth, name) rows that share a birth date and have a Levenshtein distance of 1.

    Such names match after deleting at most one character from each. Using these deletion variants as blocking
    keys finds every pair without a self-join on birth date alone, which a default date would skew.
    """
    deletion_variant = expr("concat(left(name, struck), substr(name, struck + 2))")
    variants = (
        names.withColumn("struck", expr("explode(sequence(0, length(name)))"))
        .select("date_of_birth", xxhash64(deletion_variant).alias("variant"), "name")
        .repartition("date_of_birth", "variant")
    )
    other_variants = variants.withColumnRenamed("name", "other_name").hint("merge")
    candidates = variants.join(other_variants, ["date_of_birth", "variant"]).filter(
        "name < other_name"
    )
    return (
        candidates.filter("levenshtein(name, other_name, 1) = 1")
        .drop("variant")
        .distinct()
    )


def link_by_shared_identifiers(snapshots: DataFrame) -> DataFrame:
    """Return links between clients who have ever had the same passport or phone number."""
    passport = concat(lit("passport "), "passport_num")
    phone = concat(lit("phone "), nullif("phone", lit(PLACEHOLDER_PHONE)))
    identifiers = snapshots.select(
        col("client_id").alias("node"), explode(array(passport, phone)).alias("group")
    )
    return find_shared_groups(identifiers.dropna())


def find_identity_rings(snapshots: DataFrame) -> DataFrame:
    """Label each client with the minimum id and size of its connected component in the shared-identifier graph."""
    components = connected_components(
        link_by_shared_identifiers(snapshots)
    ).withColumnRenamed("node", "client_id")
    ring_stats = components.groupBy("component").agg(
        F.min("client_id").alias("ring_id"), count("*").alias("ring_size")
    )
    all_clients = snapshots.select("client_id").dropna().distinct()
    return all_clients.join(
        skew_aware_join(components, ring_stats, "component"), "client_id", "left"
    ).selectExpr(
        "client_id",
        "coalesce(ring_id, client_id) AS ring_id",
        "coalesce(ring_size, 1) AS ring_size",
    )


def compute_blacklist_distances(
    snapshots: DataFrame, blacklist: DataFrame
) -> DataFrame:
    """Return each reachable client's hop count to the nearest client who has ever held a blacklisted passport."""
    sources = (
        skew_aware_join(snapshots, blacklist, "passport_num", "left_semi")
        .selectExpr("client_id AS node")
        .dropna()
    )
    return find_nearest_sources(link_by_shared_identifiers(snapshots), sources).toDF(
        "client_id", "hops", "nearest_source"
    )


def duplicate_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate clients, who could evade the passport rule with a second document."""
    return find_similar_clients(read_current(spark, data_dir, CLIENTS))


def identity_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group clients into rings connected directly or transitively by shared passports or phone numbers."""
    return find_identity_rings(read_snapshots(spark, data_dir, CLIENTS))


def blacklist_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each client's distance to the nearest blacklisted client via shared passports or phone numbers."""
    return compute_blacklist_distances(
        read_snapshots(spark, data_dir, CLIENTS),
        read_current(spark, data_dir, BLACKLIST),
    )
