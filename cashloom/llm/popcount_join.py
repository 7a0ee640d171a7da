"""Find connected components of 64-bit fingerprints under a Hamming distance threshold.

A fingerprint is embedded as a point with 32 coordinates, the popcounts of its two-bit segments.
Flipping a bit moves the point by one, so Manhattan distance is a lower bound on Hamming distance
and a range join on the points has no false negatives.

A single grid on all 32 axes would give each cell too many neighbours, so the axes are split into
``g`` groups. Points within distance ``d`` differ in at most ``d`` groups, so they share a unit
cell in one of the grids on ``g - d`` groups. Within a cell, a sweep along the coordinate sum
generates candidate pairs, which are filtered by Manhattan distance and verified by Hamming
distance. Tasks emit a spanning forest rather than all matching pairs.

Skewed cells are split into tiles. They usually hold one cluster of near duplicates, whose members
need no further comparison once connected. Each tile is therefore self-joined first, and then
only the points outside a cell's largest component are compared with the rest of the cell.
"""

from collections.abc import Iterator
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cashloom.llm.frames import (
    Columns,
    map_batches,
    salted_join,
    store,
    rebatch_by_group,
    join_stats,
)
from cashloom.llm.ragged import run_start_mask
from cashloom.scale.graphs import connected_components, undirected_edges
from cashloom.scale.pieces import number_array

_SEGMENTS = 32
_LOW_BITS = 0x5555555555555555
# The probability that two random segments have the same popcount.
_AGREEMENT = 3 / 8
_MAX_GRID_GROUPS = 7
_POINTS_PER_CELL = 128
_EDGES_PER_TASK = 1_000_000


def find_hamming_components(
    points: DataFrame, max_distance: int, points_per_tile: int = 1024
) -> DataFrame:
    """Return ``fingerprint`` and ``group_id`` for fingerprints within ``max_distance`` of another.

    ``points`` is a materialised table of distinct fingerprints. ``points_per_tile`` is the
    approximate number compared in each tile; it affects load balancing but not the result.
    """
    if not 0 <= max_distance < _SEGMENTS - _MAX_GRID_GROUPS:
        raise ValueError(f"No grid can serve a distance of {max_distance}")
    grids = F.explode(number_array(_grid_masks(points.count(), max_distance))).alias(
        "axes"
    )
    cell = F.xxhash64(
        "axes", _unary_counts(F.col("fingerprint")).bitwiseAND(F.col("axes"))
    )
    cell_points = points.select("fingerprint", grids).select(
        "fingerprint", cell.alias("cell")
    )
    n_blocks = F.ceil(F.count("*") / points_per_tile).alias("blocks")
    skewed_cells = store(
        cell_points.groupBy("cell").agg(n_blocks).where("blocks > 1"), "crowded-cells"
    )
    if not skewed_cells.count():
        return _connected_components(
            _build_spanning_forest(cell_points, F.col("cell"), max_distance)
        )

    cell_points = join_stats(cell_points, skewed_cells, "cell", "fingerprint")
    forest = _build_spanning_forest(
        cell_points, F.xxhash64("cell", _block("blocks")), max_distance
    )
    members = cell_points.where("blocks > 1").join(
        _connected_components(forest), "fingerprint", "left"
    )
    tiles = _build_residual_tiles(store(members, "crowded-points"), points_per_tile)
    residual_forest = _build_spanning_forest(
        tiles, F.xxhash64("cell", "block", "stray_block"), max_distance
    )
    return _connected_components(forest.union(residual_forest))


def _unary_counts(fingerprint: Column) -> Column:
    """Encode each segment's popcount as 00, 01 or 11, so XOR popcount gives Manhattan distance."""
    low = fingerprint.bitwiseAND(_LOW_BITS)
    high = F.shiftrightunsigned(fingerprint, 1).bitwiseAND(_LOW_BITS)
    return low.bitwiseOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def _grid_masks(n_points: int, max_distance: int) -> list[int]:
    """Return each grid's axes as a signed bit mask. Larger inputs use more and finer grids."""
    for groups_per_grid in range(2, _MAX_GRID_GROUPS + 1):
        n_groups = groups_per_grid + max_distance
        if (
            n_points * _AGREEMENT ** (_SEGMENTS * groups_per_grid / n_groups)
            <= _POINTS_PER_CELL
        ):
            break
    masks = [
        sum(3 << 2 * axis for axis in range(n, _SEGMENTS, n_groups))
        for n in range(n_groups)
    ]
    return (
        np.array([*map(sum, combinations(masks, groups_per_grid))], np.uint64)
        .view(np.int64)
        .tolist()
    )


def _block(block_count_col: str) -> Column:
    """Hash a point to a block. The assignment varies by cell, helping clusters connect early."""
    return F.pmod(F.xxhash64("cell", "fingerprint"), F.col(block_count_col))


def _build_residual_tiles(members: DataFrame, points_per_tile: int) -> DataFrame:
    """Pair each block of a cell with each block of the points outside its largest component."""
    members = members.withColumn("group_id", F.coalesce("group_id", "fingerprint"))
    cell_stats = (
        members.groupBy("cell", "group_id")
        .count()
        .groupBy("cell")
        .agg(
            F.max(F.struct("count", "group_id")).group_id.alias("main_group"),
            F.ceil((F.sum("count") - F.max("count")) / points_per_tile).alias(
                "stray_blocks"
            ),
        )
        .where("stray_blocks > 0")
    )
    members = salted_join(members, cell_stats, "cell", "inner", "fingerprint")

    def explode_blocks(block_count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(block_count_col) - 1))

    residual_tile_cols = {
        "stray_block": _block("stray_blocks"),
        "block": explode_blocks("blocks"),
    }
    member_tile_cols = {
        "stray_block": explode_blocks("stray_blocks"),
        "block": _block("blocks"),
    }
    residual_points = members.where("group_id != main_group")
    return residual_points.withColumns(residual_tile_cols).unionByName(
        members.withColumns(member_tile_cols)
    )


def _build_spanning_forest(
    points: DataFrame, tile_key: Column, max_distance: int
) -> DataFrame:
    """Return the edges of a spanning forest of the matching pairs within each tile."""

    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in rebatch_by_group(batches, "tile"):
            tiles, counts, fingerprints = (
                column.to_numpy() for column in batch.columns
            )
            roots = _sweep_components(tiles, counts, fingerprints, max_distance)
            is_child = fingerprints[roots] != fingerprints
            yield {
                "one": fingerprints[is_child],
                "other": fingerprints[roots[is_child]],
            }

    tiles = (
        points.select(tile_key.alias("tile"), "fingerprint")
        .repartition("tile")
        .select(
            "tile", _unary_counts(F.col("fingerprint")).alias("counts"), "fingerprint"
        )
        .sortWithinPartitions("tile", F.bit_count("counts"), "fingerprint")
    )
    edges = map_batches(tiles, emit_edges, "one long, other long")
    return store(undirected_edges(edges, "one", "other"), "fingerprint-links")


def _sweep_components(
    tiles: np.ndarray, counts: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the lowest index in each point's component.

    Points must be sorted by tile and coordinate sum.
    """
    counts = counts.view(np.uint64)
    bits = fingerprints.view(np.uint64)
    sweep_keys = np.cumsum(run_start_mask(tiles)) * 4 * _SEGMENTS + np.bitwise_count(
        counts
    )
    roots = left = np.arange(len(sweep_keys))
    window_sizes = sweep_keys.searchsorted(sweep_keys + max_distance, "right") - left
    for step in count(1):
        left = left[window_sizes[left] > step]
        if not len(left):
            return roots
        matches = left[
            np.bitwise_count(counts[left] ^ counts[left + step]) <= max_distance
        ]
        matches = matches[
            np.bitwise_count(bits[matches] ^ bits[matches + step]) <= max_distance
        ]
        roots = _union_components(roots, matches, matches + step)


def _union_components(
    roots: np.ndarray, one: np.ndarray, other: np.ndarray
) -> np.ndarray:
    """Merge components along the given edges and return each node's lowest connected node."""
    while (disjoint := roots[one] != roots[other]).any():
        one = roots[one[disjoint]]
        other = roots[other[disjoint]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(one, other), np.minimum(one, other))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _connected_components(edges: DataFrame) -> DataFrame:
    """Find components by contracting the graph on the cluster until it fits in a single task."""

    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        endpoints = [
            np.column_stack([column.to_numpy() for column in b.columns])
            for b in batches
        ]
        if endpoints:
            nodes, endpoints = np.unique(np.concatenate(endpoints), return_inverse=True)
            roots = _union_components(
                np.arange(len(nodes)), *endpoints.reshape(-1, 2).T
            )
            yield {"node": nodes, "group_id": nodes[roots]}

    def solve_in_single_task(remaining_edges: DataFrame) -> DataFrame:
        return map_batches(
            remaining_edges.repartition(1), union_find, "node long, group_id long"
        )

    components = connected_components(edges, solve_in_single_task, _EDGES_PER_TASK)
    return store(components.toDF("fingerprint", "group_id"), "fingerprint-groups")
