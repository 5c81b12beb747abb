"""Risk propagation and community detection on the bipartite card-terminal graph."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    struct,
    try_divide,
    zeroifnull,
)

from fraudmart.analytics.verdicts import filter_confirmed_fraud
from fraudmart.operators.joins import skew_aware_join
from fraudmart.operators.rows import not_null_condition
from fraudmart.rules.evidence import read_operations
from fraudmart.sources.tables import read_table
from fraudmart.storage.scratch import materialize

PAGERANK_ITERATIONS = 10
RESTART_PROBABILITY = 0.15
COHESION_THRESHOLD = 0.5


def build_card_terminal_edges(operations: DataFrame) -> DataFrame:
    """Return one edge per (card_key, terminal) pair, weighted by its ``operations`` count."""
    valid_operations = operations.filter(not_null_condition("card_key", "terminal"))
    return valid_operations.groupBy("card_key", "terminal").agg(
        count("*").alias("operations")
    )


def propagate_risk(
    edges: DataFrame, seed_cards: DataFrame, passes: int = PAGERANK_ITERATIONS
) -> DataFrame:
    """Compute terminal risk scores using personalized PageRank from the seed cards.

    All iterations share one query plan over a materialized edge table, so the edges are shuffled once by card
    and once by terminal. After that, only scores are shuffled. Terminal risk scores sum to 1.
    """
    seeds = seed_cards.select("card_key").distinct().withColumn("base", lit(1.0))
    graph = materialize(
        skew_aware_join(
            edges.select("card_key", "terminal"), seeds, "card_key", "left"
        ).fillna({"base": 0.0})
    )
    seed_count = graph.filter("base > 0").select(count_distinct("card_key")).scalar()

    # "share" is a node's contribution per edge: its score divided by its degree.
    card_score = RESTART_PROBABILITY * F.max("base") + (
        1 - RESTART_PROBABILITY
    ) * F.sum("share")
    cards = graph.groupBy("card_key").agg((F.max("base") / count("*")).alias("share"))
    for _ in range(passes - 1):
        terminals = (
            skew_aware_join(graph, cards, "card_key")
            .groupBy("terminal")
            .agg(avg("share").alias("share"))
        )
        cards = (
            skew_aware_join(graph, terminals, "terminal")
            .groupBy("card_key")
            .agg((card_score / count("*")).alias("share"))
        )
    risk = zeroifnull(try_divide("score", seed_count))
    scores = skew_aware_join(graph, cards, "card_key").groupBy("terminal")
    scores = scores.agg(count("*").alias("card_count"), F.sum("share").alias("score"))
    return scores.select("terminal", "card_count", risk.alias("risk"))


def detect_communities(edges: DataFrame) -> DataFrame:
    """Assign each card and terminal to a community and compute the community's cohesion.

    Each terminal starts in its own group, and each card joins its highest-affinity terminal. Each low-cohesion
    group then merges into its highest-affinity neighbor if that neighbor is larger, until convergence. Affinity
    is damped by the neighbor's volume so that hubs such as pooled cards or online stores do not merge all groups.

    ``community_id`` is the minimum terminal id, and ``inside_share`` is the fraction of members' operations
    internal to the community. A community is ``tight`` if most operations are internal and it has multiple cards.
    """
    graph = materialize(edges)
    volumes = graph.groupBy("terminal").agg(F.sum("operations").alias("volume"))
    best_terminals = (
        skew_aware_join(graph, volumes, "terminal")
        .groupBy("card_key")
        .agg(_strongest_partner("terminal").alias("best"))
    )
    card_assignments = materialize(
        best_terminals.selectExpr("card_key", "best.terminal AS home")
    )

    groups = volumes.selectExpr("terminal AS home", "terminal AS group")
    flows = _aggregate_flows(
        skew_aware_join(graph, card_assignments, "card_key").selectExpr(
            "home AS payer", "terminal AS payee", "operations"
        )
    )
    while not (merges := materialize(_plan_group_merges(flows))).isEmpty():
        groups = materialize(_apply_group_merges(groups, "group", merges))
        flows = _aggregate_flows(
            _apply_group_merges(
                _apply_group_merges(flows, "payer", merges), "payee", merges
            )
        )

    nodes = card_assignments.selectExpr(
        "'card' AS kind", "card_key AS member", "home"
    ).unionByName(
        volumes.selectExpr(
            "'terminal' AS kind", "terminal AS member", "terminal AS home"
        )
    )
    members = materialize(skew_aware_join(nodes, groups, "home").drop("home"))
    sizes = members.groupBy("group").agg(
        expr("min(if(kind = 'terminal', member, NULL))").alias("community_id"),
        *(
            count_if(col("kind") == kind).alias(f"{kind}_count")
            for kind in ("card", "terminal")
        ),
    )
    is_cohesive = (col("inside_share") > COHESION_THRESHOLD) & (col("card_count") > 1)
    community_stats = sizes.join(
        _compute_group_volumes(flows).drop("volume"), "group"
    ).withColumn("tight", is_cohesive)
    return skew_aware_join(members, community_stats, "group").drop("group")


def _strongest_partner(neighbor_column: str) -> Column:
    """Build an aggregate expression that selects the highest-affinity neighbor's ``volume`` and id."""
    return F.max(struct(expr("operations / sqrt(volume)"), "volume", neighbor_column))


def _aggregate_flows(flows: DataFrame) -> DataFrame:
    """Sum operation counts by card group (``payer``) and terminal group (``payee``)."""
    return materialize(
        flows.groupBy("payer", "payee").agg(F.sum("operations").alias("operations"))
    )


def _compute_group_volumes(flows: DataFrame) -> DataFrame:
    internal_operations = expr("sum(if(payer = payee, operations, 0))")
    return (
        flows.withColumn("group", explode(array_distinct(array("payer", "payee"))))
        .groupBy("group")
        .agg(
            F.sum("operations").alias("volume"),
            internal_operations.alias("inside_operations"),
        )
        .withColumn("inside_share", expr("inside_operations / volume"))
    )


def _plan_group_merges(flows: DataFrame) -> DataFrame:
    """Return this iteration's (group, target) merges. Groups merge only from smaller to larger to prevent cycles."""
    volumes = _compute_group_volumes(flows)
    group_edges = (
        flows.filter("payer != payee")
        .selectExpr(
            "stack(2, payer, payee, payee, payer) AS (group, target)", "operations"
        )
        .groupBy("group", "target")
        .agg(F.sum("operations").alias("operations"))
    )
    edges_with_volume = skew_aware_join(
        group_edges, volumes.selectExpr("group AS target", "volume"), "target"
    )
    low_cohesion_groups = volumes.filter(col("inside_share") <= COHESION_THRESHOLD)
    candidates = low_cohesion_groups.join(
        edges_with_volume.groupBy("group").agg(
            _strongest_partner("target").alias("best")
        ),
        "group",
    )
    return candidates.filter("(best.volume, best.target) > (volume, group)").select(
        "group", "best.target"
    )


def _apply_group_merges(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    joined = skew_aware_join(df, merges.toDF(column, "target"), column, "left")
    return joined.withColumn(column, coalesce("target", column)).drop("target")


def terminal_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score terminals for inspection by propagating risk from cards ever labeled as fraudulent."""
    operations = read_operations(spark, data_dir)
    seed_cards = filter_confirmed_fraud(
        operations, read_table(spark, data_dir, "fraud_labels")
    )
    return propagate_risk(build_card_terminal_edges(operations), seed_cards)


def card_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of cards and terminals that mostly transact with each other, as leads on organized fraud."""
    return detect_communities(
        build_card_terminal_edges(read_operations(spark, data_dir))
    )
