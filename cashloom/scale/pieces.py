"""Range partitioning helpers that split ordered rows into contiguous, task-sized pieces."""

import heapq
from collections.abc import Iterable
from itertools import chain, pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Groups with fewer rows than this setting are not worth splitting.
MIN_ROWS_SETTING = "spark.cashloom.minPieceRows"
_DEFAULT_MIN_ROWS = 25_000

# Caps the per-piece data that is collected or broadcast, regardless of input size.
_MAX_PIECES = 16_384
_PIECES_PER_PARTITION = 4

# Approximate number of rows sampled per piece to choose the split points.
SAMPLES_PER_PIECE = 16

_RANGE_FILTER_SPLIT_POINTS = 127
_MAX_FILTER_RANGES = 16


def min_piece_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MIN_ROWS_SETTING, str(_DEFAULT_MIN_ROWS)))


def target_piece_count(spark: SparkSession) -> int:
    """Return the number of pieces needed to fill the shuffle partitions evenly."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    num_partitions = int(
        aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions")
    )
    return min(num_partitions * _PIECES_PER_PARTITION, _MAX_PIECES)


def sample_by_hash(df: DataFrame, rows_per_piece: int, *id_cols: str) -> DataFrame:
    """Sample about ``SAMPLES_PER_PIECE`` of every ``rows_per_piece`` rows by hashing ``id_cols``.

    The sample only determines split points. It affects load balancing, never the result.
    """
    interval = max(rows_per_piece // SAMPLES_PER_PIECE, 1)
    return df.where(F.pmod(F.xxhash64(*id_cols), interval) == 0)


def number_array(numbers: Iterable[float]) -> Column:
    """Build a literal array of longs or doubles in a single JVM call, regardless of its length."""
    literals = (f"{n}L" if isinstance(n, int) else f"{n!r}D" for n in numbers)
    return F.expr(f"array({', '.join(literals)})")


def with_bucket_index(
    df: DataFrame, output_col: str, bounds: Column, value: Column, max_bounds: int
) -> DataFrame:
    """Add a column counting the elements of the sorted array ``bounds`` less than ``value``.

    Uses a binary search with one projection per step to stay within Spark's code generation.
    A null array is treated as empty.
    """
    df = df.withColumn(output_col, F.lit(0))
    index = F.col(output_col)
    for power in reversed(range(max_bounds.bit_length())):
        candidate = index + 2**power
        next_index = F.when(
            F.try_element_at(bounds, candidate) < value, candidate
        ).otherwise(index)
        df = df.withColumn(output_col, next_index)
    return df


def build_range_filter(df: DataFrame, column: str) -> Column:
    """Build a predicate of a few ranges that covers every value of an integer column of ``df``.

    Unlike a join, the predicate is pushed down to Parquet scans, which skip the row groups and
    pages between the ranges. To find the widest gaps, values are bucketed by a fixed number of
    quantiles, then grouped by the floored log2 of their distance to each bucket boundary.
    """
    percentiles = number_array(
        n / _RANGE_FILTER_SPLIT_POINTS for n in range(_RANGE_FILTER_SPLIT_POINTS)
    )
    value = F.col(column)
    bounds = sorted(
        set(df.agg(F.percentile_approx(value, percentiles)).first()[0] or [])
    )
    if not bounds:
        return F.lit(False)
    bucket_bounds = (
        F.get(number_array(bounds), F.col("_cut") - offset) for offset in (0, 1)
    )
    log_distances = (
        F.floor(F.log2(F.abs(value.cast("double") - b))) for b in bucket_bounds
    )
    buckets_df = with_bucket_index(df, "_cut", number_array(bounds), value, len(bounds))
    buckets_df = buckets_df.groupBy("_cut", *log_distances).agg(
        F.min(value), F.max(value)
    )
    intervals = sorted(row[-2:] for row in buckets_df.collect())
    gaps = [(high, low) for (_, high), (low, _) in pairwise(intervals)]
    widest_gaps = heapq.nlargest(
        _MAX_FILTER_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0]
    )
    edges = [
        intervals[0][0],
        *chain.from_iterable(sorted(widest_gaps)),
        intervals[-1][1],
    ]
    predicates = (
        f"{column} >= {a}L AND {column} <= {b}L"
        for a, b in zip(edges[::2], edges[1::2])
    )
    return F.expr(" OR ".join(predicates))
