"""Hierarchy traversal to any depth, and connected components.

Parent links are traversed by pointer jumping: each node stores a segment of its ancestor path,
and each pass concatenates four segments. A chain of depth ``d`` takes about ``log4(d)`` passes
with one row per node. The transitive closure is never materialized.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cashloom.scale.joins import skew_join, union_all
from cashloom.sources.workspace import materialize

_JUMPS_PER_PASS = 4
_WAYPOINT_COLUMNS = [f"stop_{i}" for i in range(1, _JUMPS_PER_PASS)]


@dataclass(frozen=True)
class Ancestry:
    """The resolved root or cycle of every node, with ancestor jump tables.

    ``ends`` has one row per ``node``. If the node reaches a root, ``top`` is that root and
    ``steps`` is the distance to it. Otherwise ``cycle_id`` is the minimum node id in the cycle it
    reaches. ``jumps[n]`` holds each node's ancestors at 1, 2 and 3 times ``4 ** n`` steps.
    """

    ends: DataFrame
    jumps: list[DataFrame]

    def cycle_members(self) -> DataFrame:
        """Return ``node`` and ``cycle_id`` for every node on a cycle.

        All unrooted nodes have advanced the same number of steps, enough to reach their cycle.
        This only rotates each cycle, so the distinct endpoints are exactly its members.
        """
        unrooted_df = self.ends.where(F.col("cycle_id").isNotNull())
        return unrooted_df.select(F.col("top").alias("node"), "cycle_id").distinct()

    def sum_subtrees(self, values_df: DataFrame) -> DataFrame:
        """Sum each column of ``values_df`` (one row per ``node``) over each node's subtree.

        Adds ``height``, the distance to the deepest descendant. Results are not meaningful for
        cycle members, because values propagate around a cycle more than once.
        """
        measure_cols = [name for name in values_df.columns if name != "node"]
        values_df = values_df.withColumn("height", F.lit(0).cast("long"))
        for level, jumps_df in enumerate(self.jumps):
            distance = F.col("stop").cast("long") * _JUMPS_PER_PASS**level
            targets = F.posexplode(F.array("node", *_WAYPOINT_COLUMNS)).alias(
                "stop", "node"
            )
            values_df = (
                values_df.join(jumps_df, "node", "left")
                .select(targets, "height", *measure_cols)
                .where(F.col("node").isNotNull())
                .groupBy("node")
                .agg(
                    F.max(F.col("height") + distance).alias("height"),
                    *(F.sum(name).alias(name) for name in measure_cols),
                )
            )
        return values_df


def climb(links: DataFrame) -> Ancestry:
    """Resolve ancestry from ``links``: one row per ``node``, whose ``parent`` is a node or null.

    Other columns are preserved in ``ends``. An optional string column ``trail`` is concatenated
    along the path from the root (exclusive) to the node; only include it if the links are acyclic.
    """
    is_root = F.col("parent").isNull()
    initial_cols = {
        "top": F.coalesce("parent", "node"),
        "steps": (~is_root).cast("long"),
        "rooted": is_root,
        "lowest": F.when(~is_root, F.col("node")),
        "cycle_id": F.lit(None).cast("long"),
    }
    if "trail" in links.columns:
        initial_cols["trail"] = F.when(is_root, "").otherwise(F.col("trail"))
    current_df = materialize(links.withColumns(initial_cols).drop("parent"), "ancestry")
    is_rooted = F.col("rooted")
    join_condition = F.col("top") == F.col("above_node")
    extended_cols = _extended_walk(with_trail="trail" in links.columns)
    resolved_dfs, jump_dfs = [], []
    while not current_df.where(~is_rooted & F.col("cycle_id").isNull()).isEmpty():
        paths_df = union_all([*resolved_dfs, current_df])
        ancestors_df = paths_df.toDF(*(f"above_{name}" for name in paths_df.columns))
        stride = _JUMPS_PER_PASS ** len(jump_dfs)
        active_df = current_df.where(~is_rooted)
        for i, waypoint_col in enumerate(_WAYPOINT_COLUMNS, start=1):
            waypoint = F.when(F.col("steps") == i * stride, F.col("top"))
            active_df = active_df.join(ancestors_df, join_condition).withColumns(
                {waypoint_col: waypoint, **extended_cols}
            )
            active_df = active_df.drop(*ancestors_df.columns)
        resolved_dfs.append(current_df.where(is_rooted))
        extended_df = materialize(active_df, "ancestry")
        jump_dfs.append(extended_df.select("node", *_WAYPOINT_COLUMNS))
        current_df = extended_df.drop(*_WAYPOINT_COLUMNS)
    return Ancestry(
        union_all([*resolved_dfs, current_df]).drop("rooted", "lowest"), jump_dfs
    )


def _extended_walk(with_trail: bool) -> dict[str, Column]:
    """Return column expressions that extend a path with the ``above_`` segment at its endpoint.

    If both segments have the same minimum node, that node was visited twice. The two segments
    then cover the whole cycle, so that node is also the cycle's minimum.
    """
    revisited_node = F.when(F.col("lowest") == F.col("above_lowest"), F.col("lowest"))
    cycle_id = F.coalesce("cycle_id", "above_cycle_id", revisited_node)
    extended_cols = {
        "top": F.col("above_top"),
        "steps": F.col("steps") + F.col("above_steps"),
        "rooted": F.col("above_rooted"),
        "lowest": F.least("lowest", "above_lowest"),
        "cycle_id": cycle_id,
    }
    if with_trail:
        extended_cols["trail"] = F.concat("above_trail", "trail")
    return extended_cols


def symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    """Emit each edge (``low``, ``high``) in both directions, as ``node`` and ``neighbour``."""
    return edges_df.selectExpr("stack(2, low, high, high, low) AS (node, neighbour)")


def undirected_edges(pairs_df: DataFrame, one: str, other: str) -> DataFrame:
    """Return the distinct undirected edges (``low``, ``high``), excluding self-loops."""
    return (
        pairs_df.where(F.col(one) != F.col(other))
        .select(F.least(one, other).alias("low"), F.greatest(one, other).alias("high"))
        .distinct()
    )


def connected_components(
    edges_df: DataFrame,
    small_graph_solver: Callable[
        [DataFrame], DataFrame
    ] = lambda empty_df: empty_df.toDF("node", "group_id"),
    max_solver_edges: int = 0,
) -> DataFrame:
    """Label each ``node`` that has an edge with ``group_id``, its component's minimum node id.

    Each pass links nodes to their minimum neighbour and contracts the resulting trees, until no
    edges remain. Every two passes at least halve the node count. ``edges_df`` should be
    materialized. Callers that can label a small graph in one step may pass that function as
    ``small_graph_solver``; it is called once at most ``max_solver_edges`` edges remain.
    """
    contractions = []
    while edges_df.count() > max_solver_edges:
        min_neighbour = F.min("neighbour")
        links = symmetrize_edges(edges_df).groupBy("node")
        links = links.agg(
            F.when(min_neighbour < F.col("node"), min_neighbour).alias("parent")
        )
        roots_df = climb(links).ends.select("node", "top")
        contractions.append(roots_df.toDF("node", "group_id"))
        contracted_df = edges_df.join(roots_df.toDF("low", "one"), "low").join(
            roots_df.toDF("high", "other"), "high"
        )
        edges_df = materialize(undirected_edges(contracted_df, "one", "other"), "edges")

    components_df = (
        contractions.pop()
        if contractions and not max_solver_edges
        else small_graph_solver(edges_df)
    )
    for mapping_df in reversed(contractions):
        merged_df = skew_join(
            mapping_df,
            components_df.toDF("group_id", "merged_id"),
            ["group_id"],
            "left",
        )
        components_df = merged_df.select(
            "node", F.coalesce("merged_id", "group_id").alias("group_id")
        )
    return components_df
