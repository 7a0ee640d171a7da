"""Cluster users by their mix of expense categories.

A user's profile is the share of their expense transactions under each category name. Profiles
are clustered by k-means. Category names are free text, so profiles and centroids are both
DataFrames with a row per name, and only a few aggregates per segment are collected. MLlib's k-means
needs a fixed number of dimensions and samples its initial centroids per partition; this version
initializes from the data's variance and sums integers, so it is deterministic.
"""

import math

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cashloom.functions.text import lower_trim
from cashloom.ledger import Ledger
from cashloom.scale.joins import skew_join
from cashloom.schemas import EXPENSE
from cashloom.sources.workspace import materialize

NUM_SEGMENTS = 5
_SHARE_SCALE = 1_000_000
# Stop once an iteration lowers the cost (sum of squared distances) by less than this fraction.
_CONVERGENCE_TOLERANCE = 0.005


def segment_users(ledger: Ledger, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Return ``expense_count`` and a zero-based ``segment`` for every user with an expense."""
    shares = materialize(compute_category_shares(ledger), "profiles")
    centroids = _init_centroids(shares, num_segments)
    cost = math.inf
    while True:
        assignments = materialize(
            _assign_nearest_segment(shares, materialize(centroids, "centres")),
            "segments",
        )
        segment_stats = (
            assignments.groupBy("segment").agg(*_segment_aggregates()).collect()
        )
        previous_cost = cost
        cost = int(sum(stats.scatter for stats in segment_stats))
        if not cost or cost >= previous_cost * (1 - _CONVERGENCE_TOLERANCE):
            return assignments.drop("distance")
        centroids = _compute_centroids(
            shares, *_reseed_empty_segments(assignments, segment_stats, num_segments)
        )


def _segment_aggregates() -> list[Column]:
    return [
        F.count("*").alias("size"),
        F.sum(F.col("distance").cast("decimal(20)")).alias("scatter"),
        F.max(F.struct("distance", "user_id")).alias("farthest"),
    ]


def _reseed_empty_segments(
    assignments: DataFrame, segment_stats: list[Row], num_segments: int
) -> tuple[DataFrame, dict[int, int]]:
    """Move users farthest from their centroids into empty segments; return assignments and sizes."""
    sizes = {stats.segment: stats.size for stats in segment_stats}
    segment = F.col("segment")
    donors = sorted(
        (s for s in segment_stats if s.size > 1), key=lambda s: s.farthest, reverse=True
    )
    for empty_id, donor in zip(
        sorted(set(range(num_segments)) - set(sizes)), donors, strict=False
    ):
        segment = F.when(
            F.col("user_id") == donor.farthest.user_id, empty_id
        ).otherwise(segment)
        sizes |= {empty_id: 1, donor.segment: donor.size - 1}
    return assignments.withColumn("segment", segment), sizes


def compute_category_shares(ledger: Ledger) -> DataFrame:
    """Return each user's ``expense_count`` and its ``share`` per category ``name``, in millionths."""
    counts = (
        ledger.transactions.where(F.col("type") == EXPENSE)
        .groupBy("user_id", "category_id")
        .count()
        .join(
            ledger.categories.select("category_id", lower_trim("name").alias("name")),
            "category_id",
        )
        .groupBy("user_id", "name")
        .agg(F.sum("count").alias("count"))
    )
    totals = counts.groupBy("user_id").agg(F.sum("count").alias("expense_count"))
    share = (
        F.round(F.col("count") / F.col("expense_count") * _SHARE_SCALE)
        .cast("long")
        .alias("share")
    )
    with_totals = skew_join(counts, totals, ["user_id"], "inner")
    return with_totals.select("user_id", "expense_count", "name", share)


def _init_centroids(shares: DataFrame, num_segments: int) -> DataFrame:
    """Initialize centroids as the mean profile and copies offset along the highest-variance names.

    The result has one row per ``name`` and one column per segment, named by segment id.
    """
    num_users = max(shares.select("user_id").distinct().count(), 1)
    share = F.col("share")
    mean = F.sum(share) / num_users
    mean_square = F.sum((share * share).cast("decimal(20)")).cast("double") / num_users
    stddev = F.sqrt(F.greatest(mean_square - mean * mean, F.lit(0)))
    name_stats = shares.groupBy("name").agg(mean.alias("mean"), stddev.alias("spread"))
    highest_variance = name_stats.orderBy(F.desc("spread"), "name").take(
        num_segments - 1
    )
    offsets = [
        F.when(F.col("name") == row.name, 2 * row.spread).otherwise(0)
        for row in highest_variance
    ]
    centroids = (
        F.round(F.col("mean") + offset).cast("long") for offset in [0, *offsets]
    )
    return name_stats.select(
        "name", *(centroid.alias(str(n)) for n, centroid in enumerate(centroids))
    )


def _compute_centroids(
    shares: DataFrame, assignments: DataFrame, sizes: dict[int, int]
) -> DataFrame:
    sums = {
        n: F.sum(F.when(F.col("segment") == n, F.col("share")).otherwise(0))
        for n in sizes
    }
    return (
        skew_join(
            shares, assignments.select("user_id", "segment"), ["user_id"], "inner"
        )
        .groupBy("name")
        .agg(
            *(
                F.round(sums[n] / sizes[n]).cast("long").alias(str(n))
                for n in sorted(sizes)
            )
        )
    )


def _assign_nearest_segment(shares: DataFrame, centroids: DataFrame) -> DataFrame:
    """Return each user's nearest ``segment`` and the squared ``distance`` to its centroid.

    The distance is the centroid's squared norm plus a correction for each name in the profile.
    """
    segment_columns = centroids.columns[1:]
    share = F.col("share")
    squared_norms = centroids.agg(
        *(F.sum(F.col(n) * F.col(n)) for n in segment_columns)
    ).first()
    candidates = (
        F.struct(
            (F.sum(share * (share - 2 * F.col(n))) + (squared_norm or 0)).alias(
                "distance"
            ),
            F.lit(int(n)).alias("segment"),
        )
        for n, squared_norm in zip(segment_columns, squared_norms, strict=True)
    )
    return (
        skew_join(shares, centroids, ["name"], "inner")
        .groupBy("user_id", "expense_count")
        .agg(F.array_min(F.array(*candidates)).alias("nearest"))
        .select("user_id", "expense_count", "nearest.segment", "nearest.distance")
    )
