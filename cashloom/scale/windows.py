"""Skew-resistant ordered window functions.

A standard window sorts each group in a single task, which becomes a straggler when one user or
transaction accounts for a large share of the rows. This module splits such groups into contiguous
pieces. The window is evaluated within each piece and combined with one-row summaries of the
group's other pieces. The split points affect only load balancing, never the result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cashloom.scale.joins import skew_join
from cashloom.scale.pieces import (
    SAMPLES_PER_PIECE,
    min_piece_rows,
    sample_by_hash,
    target_piece_count,
    with_bucket_index,
)


@dataclass(frozen=True)
class Scan:
    """A window function decomposed into four steps so that it can be computed per piece."""

    within_piece: Callable[[WindowSpec], Column]
    summarize_piece: Callable[[Column], Column]
    across_pieces: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]
    descending: bool = False


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _sum_preceding(summary: Column, window: WindowSpec) -> Column:
    return F.sum(summary).over(_preceding_frame(window))


def _add(local: Column, carried: Column) -> Column:
    return local + F.coalesce(carried, F.lit(0))


def running_sum(value: Column) -> Scan:
    """Return a scan for the cumulative sum of a non-null ``value``, including the current row."""
    return Scan(
        lambda window: F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        lambda sort_key: F.sum(value),
        _sum_preceding,
        _add,
    )


def last_preceding_value(value: Column) -> Scan:
    """Return a scan for the last non-null ``value`` before the current row."""
    return Scan(
        lambda window: F.last(value, ignorenulls=True).over(_preceding_frame(window)),
        lambda sort_key: F.max_by(value, F.when(value.isNotNull(), sort_key)),
        lambda summary, window: F.last(summary, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        F.coalesce,
    )


def lead_value(value: Column) -> Scan:
    """Return a scan for the next row's ``value``.

    ``value`` must not be null, so wrap nullable values in a struct.
    """
    return Scan(
        lambda window: F.lead(value).over(window),
        lambda sort_key: F.min_by(value, sort_key),
        lambda summary, window: F.lead(summary).over(window),
        F.coalesce,
    )


def rank_descending() -> Scan:
    """Return a scan for the rank in descending order. This is the only scan that allows ties."""
    return Scan(
        lambda window: F.rank().over(window).cast("long"),
        lambda sort_key: F.count("*"),
        _sum_preceding,
        _add,
        descending=True,
    )


@dataclass(frozen=True)
class OrderedGroups:
    """A grouping by ``keys`` in ascending ``order``, with split points for the large groups."""

    keys: list[str]
    order: list[str]
    row_id: str
    cuts: DataFrame | None = None
    max_cuts: int = 0

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        row_id: str,
        min_rows: int | None = None,
    ) -> OrderedGroups:
        """Detect the large groups in ``df`` and compute their split points.

        ``row_id`` must be unique within a group. This counts the rows and scans the given columns
        once, so pass a materialized table. The split points can be reused for any DataFrame
        derived from it. ``min_rows`` overrides the minimum piece size.
        """
        spark = df.sparkSession
        keys = list(keys)
        order = list(order)
        count = df.count()
        rows_per_piece = max(
            count // target_piece_count(spark), min_rows or min_piece_rows(spark)
        )
        if count <= rows_per_piece:
            return cls(keys, order, row_id)

        # Piece size scales with the table, so the sample and split point counts stay bounded.
        step = SAMPLES_PER_PIECE
        samples_df = (
            sample_by_hash(df, rows_per_piece, *keys, row_id)
            .groupBy(keys)
            .agg(
                F.collect_set(F.struct(F.struct(*order).alias("at"), row_id)).alias(
                    "probes"
                )
            )
            .where(F.size("probes") >= step)
        )
        sorted_samples = F.sort_array(F.col("probes.at"))
        split_points = F.filter(
            sorted_samples, lambda _, index: index % step == step - 1
        )
        bounds_df = samples_df.select(*keys, split_points.alias("_cuts"))
        bounds = bounds_df.toArrow()
        if not bounds.num_rows:
            return cls(keys, order, row_id)
        max_bounds = max(len(group) for group in bounds["_cuts"])
        return cls(
            keys,
            order,
            row_id,
            spark.createDataFrame(bounds, bounds_df.schema),
            max_bounds,
        )

    @property
    def is_split(self) -> bool:
        """Whether any group is split, in which case ``scan`` reads its input twice."""
        return self.cuts is not None

    def scan(self, df: DataFrame, **scans: Scan) -> DataFrame:
        """Add one column per scan."""
        if not self.is_split:
            return df.withColumns(self._within(self.keys, scans))

        piece_keys = [*self.keys, "_piece"]
        carried = {name: f"_carried_{name}" for name in scans}
        sort_key = F.struct(*self.order)
        summaries_df = (
            self._with_pieces(df, "inner")
            .groupBy(piece_keys)
            .agg(
                *(
                    s.summarize_piece(sort_key).alias(carried[name])
                    for name, s in scans.items()
                )
            )
        )
        # There are at most three summaries per split point, regardless of the row count.
        carried_df = summaries_df.withColumns(
            {
                carried[name]: scan.across_pieces(
                    F.col(carried[name]), _window(self.keys, ["_piece"], scan)
                )
                for name, scan in scans.items()
            }
        )
        return (
            self._with_pieces(df, "left")
            .withColumns(self._within([*piece_keys, "_salt"], scans))
            .join(F.broadcast(carried_df), piece_keys, "left")
            .select(
                *df.columns,
                *(
                    s.combine(F.col(n), F.col(carried[n])).alias(n)
                    for n, s in scans.items()
                ),
            )
        )

    def _within(
        self, partition_by: list[str], scans: dict[str, Scan]
    ) -> dict[str, Column]:
        return {
            n: s.within_piece(_window(partition_by, self.order, s))
            for n, s in scans.items()
        }

    def _with_pieces(self, df: DataFrame, how: str) -> DataFrame:
        """Add a piece index: even between split points, odd exactly on a split point.

        Rows on a split point share a sort key, so any number of them can be salted across tasks.
        """
        sort_key = F.struct(*self.order)
        bounds = F.col("_cuts")
        bucket = F.col("_below")
        joined_df = df.join(F.broadcast(self.cuts), self.keys, how)
        on_boundary = F.get(bounds, bucket).eqNullSafe(sort_key)
        salt = F.pmod(F.xxhash64(self.row_id), target_piece_count(df.sparkSession))
        return with_bucket_index(
            joined_df, "_below", bounds, sort_key, self.max_cuts
        ).select(
            *df.columns,
            (bucket * 2 + on_boundary.cast("int")).alias("_piece"),
            F.when(on_boundary, salt).alias("_salt"),
        )


def _window(partition_by: list[str], order_by: list[str], scan: Scan) -> WindowSpec:
    direction = F.desc if scan.descending else F.asc
    return Window.partitionBy(*partition_by).orderBy(*map(direction, order_by))


def filter_top_k(
    df: DataFrame, keys: Sequence[str], value_col: str, k: int, rank_col: str
) -> DataFrame:
    """Return the top ``k`` rows per group by descending ``value_col``, including ties.

    Nulls tie for last. Ties are unbounded, so instead of sorting whole groups, each row is
    compared with its group's ``k`` largest values, a limit that Spark applies before the shuffle.
    """
    window = Window.partitionBy(*keys).orderBy(F.desc_nulls_last(value_col))
    top_values_df = (
        df.select(*keys, value_col, F.row_number().over(window).alias("_place"))
        .where(F.col("_place") <= k)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(value_col), asc=False).alias("_leaders"))
    )
    value = F.col(value_col)
    rank = F.when(value.isNull(), F.size("_leaders") + 1).otherwise(
        F.array_position("_leaders", value)
    )
    return (
        skew_join(df, top_values_df, keys, "inner")
        .withColumn(rank_col, rank.cast("int"))
        .where(F.col(rank_col).between(1, k))
        .drop("_leaders")
    )
