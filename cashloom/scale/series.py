"""Gap filling for sparse time series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fill_gaps(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    start: Column,
    end: Column,
) -> DataFrame:
    """Return one row per group and period ``index`` from ``start`` to ``end``, inclusive.

    ``df`` has at most one row per group and index, so group size is bounded by the number of
    periods; a group without data has one row with a null index. Added rows have null
    ``measures``. Each row is exploded to fill its adjacent gaps, so the dense result, which is
    often far larger, is never shuffled.
    """
    index = F.col("index")
    window = Window.partitionBy(*keys).orderBy(index)
    bounds = {
        "_from": F.when(F.lag(index).over(window).isNull(), start).otherwise(index),
        "_through": F.coalesce(F.lead(index).over(window) - 1, end),
    }
    masked_measures = {
        name: F.when(F.col("_filled") == index, F.col(name)) for name in measures
    }
    return (
        df.withColumns(bounds)
        .withColumn("_filled", F.explode(F.sequence("_from", "_through")))
        .withColumns({**masked_measures, "index": F.col("_filled")})
        .drop("_filled", *bounds)
    )
