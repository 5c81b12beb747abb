"""Graph algorithms over (``node``, ``group``) memberships, where all nodes in a group are connected.

Groups are never expanded into pairwise edges, so the cost of a group is linear in its size.
Each iteration is materialized to shared storage, which truncates lineage and tolerates executor loss.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from fraudmart.operators.joins import skew_aware_join
from fraudmart.session import run_concurrently
from fraudmart.storage.scratch import materialize

# A hop between two members of a group counts as two steps: node to group, then group to node.
STEPS_PER_HOP = 2
# Exceeds any real path length. Prevents overflow when a shortcut keeps doubling around a cycle.
MAX_SHORTCUT_LENGTH = 2**60


def find_shared_groups(memberships: DataFrame) -> DataFrame:
    """Return the distinct memberships of groups with at least two nodes, with the group's minimum node as ``first``."""
    deduplicated = memberships.select("node", "group").distinct()
    group_sizes = deduplicated.groupBy("group").agg(
        F.min("node").alias("first"), count("*").alias("size")
    )
    return materialize(
        skew_aware_join(
            deduplicated, group_sizes.filter("size > 1").drop("size"), "group"
        )
    )


def connected_components(memberships: DataFrame) -> DataFrame:
    """Label both endpoints of each (``first``, ``node``) edge with a ``component``, identified by one of its nodes.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the node with the
    lowest hash among itself and its neighbours. Each iteration shrinks the graph by a constant factor, so even
    a chain of n nodes takes O(log n) iterations. The first iteration merges towards ``first`` instead, which
    contracts a star of any size in one pass.
    """
    edges = memberships.selectExpr("first AS a", "node AS b").filter("a != b")
    node_mappings = []
    while not edges.isEmpty():
        node_mapping = _find_min_neighbours(edges, seed=len(node_mappings))
        node_mappings.append(node_mapping)
        edges = materialize(_contract_edges(edges, node_mapping))

    labels = edges.toDF("node", "component")
    for node_mapping in reversed(node_mappings):
        joined = skew_aware_join(
            node_mapping, labels.toDF("target", "component"), "target", "left"
        )
        labels = joined.select(
            "node", coalesce("component", "target").alias("component")
        )
    return materialize(labels)


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        struct(xxhash64(name, lit(seed)).alias("rank"), col(name).alias("node"))
        for name in "ab"
    ]
    candidate = least(*endpoints) if seed else endpoints[0]
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), candidate.alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("target"))


def _contract_edges(edges: DataFrame, node_mapping: DataFrame) -> DataFrame:
    relabelled = skew_aware_join(
        skew_aware_join(edges, node_mapping.toDF("a", "new_a"), "a"),
        node_mapping.toDF("b", "new_b"),
        "b",
    )
    return (
        relabelled.selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
        .filter("a != b")
        .distinct()
    )


def find_nearest_sources(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the nearest ``source`` and its distance in ``hops`` for each ``node`` reachable from ``sources``.

    Ties go to the smallest source. ``memberships`` comes from :func:`find_shared_groups`. Each iteration relaxes
    both edges and shortcuts. Shortcuts follow unbranched paths and double in length each iteration (pointer
    jumping), so a chain of n edges takes log n iterations, plus one for each branch point.
    """
    arcs = materialize(_build_directed_edges(memberships))
    source_vertices = sources.select(
        _vertex(memberships, node="node").alias("end")
    ).distinct()
    distances = source_vertices.selectExpr(
        "end", "0L AS distance", "end.node AS source", "true AS is_new"
    )

    shortcuts = arcs.withColumns({"second": col("end"), "last_but_one": col("start")})
    while not distances.filter("is_new").isEmpty():
        updates = [_improved(distances, arcs, shortcuts), _extend_shortcuts(shortcuts)]
        distances, shortcuts = run_concurrently(
            memberships.sparkSession, *(partial(materialize, df) for df in updates)
        )
    hops = (col("distance") / STEPS_PER_HOP).cast("int").alias("hops")
    return distances.filter("end.group IS NULL").select("end.node", hops, "source")


def _vertex(memberships: DataFrame, **field_exprs: str) -> Column:
    """Build a (``node``, ``group``) vertex struct, with one field taken from a column and the other null."""
    fields = memberships.select("node", "group").schema
    return struct(
        *(
            expr(field_exprs.get(field.name, "NULL"))
            .cast(field.dataType)
            .alias(field.name)
            for field in fields
        )
    )


def _build_directed_edges(memberships: DataFrame) -> DataFrame:
    """Return every edge in both directions, with ``on_path`` true where ``start`` has exactly two neighbours.

    A group of two becomes a direct edge. A larger group becomes its own vertex, with an edge to each member.
    """
    is_pair = col("count") == 2
    edges = skew_aware_join(
        memberships, memberships.groupBy("group").count(), "group"
    ).select(
        _vertex(memberships, node="node").alias("a"),
        when(is_pair, _vertex(memberships, node="first"))
        .otherwise(_vertex(memberships, group="group"))
        .alias("b"),
        when(is_pair, STEPS_PER_HOP).otherwise(1).cast("long").alias("length"),
    )
    arcs = (
        edges.filter("a != b")
        .distinct()
        .selectExpr("stack(2, a, b, b, a) AS (start, end)", "length")
    )
    return skew_aware_join(
        arcs, arcs.groupBy("start").agg((count("*") == 2).alias("on_path")), "start"
    )


def _improved(best: DataFrame, arcs: DataFrame, shortcuts: DataFrame) -> DataFrame:
    """Return each vertex's best ``distance`` and ``source`` after one relaxation pass. ``is_new`` flags updates."""
    candidate_exprs = [
        "start AS end",
        "distance + length AS distance",
        "source",
        "true AS is_new",
    ]
    via_arc = skew_aware_join(arcs, best.filter("is_new"), "end").selectExpr(
        *candidate_exprs
    )
    via_shortcut = skew_aware_join(
        shortcuts.filter("second != end"), best, "end"
    ).selectExpr(*candidate_exprs)
    candidates = (
        best.withColumn("is_new", lit(False))
        .unionByName(via_arc)
        .unionByName(via_shortcut)
        .groupBy("end")
    )
    return candidates.agg(
        F.min(struct("distance", "source", "is_new")).alias("best")
    ).select("end", "best.*")


def _extend_shortcuts(shortcuts: DataFrame) -> DataFrame:
    """Extend each shortcut that ends at a degree-2 vertex with the next shortcut, without backtracking."""
    next_shortcuts = shortcuts.filter("on_path").select(
        col("start").alias("end"), struct("*").alias("onward")
    )
    joined = skew_aware_join(shortcuts, next_shortcuts, "end", "left").filter(
        "NOT onward.second <=> last_but_one"
    )
    return joined.filter("on_path OR onward IS NOT NULL OR second != end").select(
        *("start", "on_path", "second"),
        coalesce("onward.last_but_one", "last_but_one").alias("last_but_one"),
        coalesce("onward.end", "end").alias("end"),
        least(
            col("length") + zeroifnull("onward.length"), lit(MAX_SHORTCUT_LENGTH)
        ).alias("length"),
    )
