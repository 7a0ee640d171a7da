"""Assign consecutive IDs in input order without a single-partition sort."""

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cashloom.scale.pieces import (
    SAMPLES_PER_PIECE,
    number_array,
    sample_by_hash,
    target_piece_count,
    with_bucket_index,
)


def assign_ids(df: DataFrame, id_col: str, order_by: str, last_id: int) -> DataFrame:
    """Set ``id_col`` to ``last_id + 1``, ``last_id + 2``, ... by the unique integer ``order_by``.

    Rows are split into ranges of roughly equal size, regardless of the value distribution. Each
    range is numbered independently and offset by the row count of the preceding ranges, so the
    IDs are deterministic. ``order_by`` is scanned three times up front, so pass a materialized
    table. The data collected to the driver scales with the number of ranges, not the row count.
    """
    rows_per_piece = df.count() // target_piece_count(df.sparkSession)
    samples = sample_by_hash(df, rows_per_piece, order_by).select(order_by).collect()
    bounds = sorted(value for (value,) in samples)[::SAMPLES_PER_PIECE] or [0]
    bucketed = with_bucket_index(
        df, "_range", number_array(bounds), F.col(order_by), len(bounds)
    )

    counts = dict(bucketed.groupBy("_range").count().collect())
    offsets = accumulate(
        (counts.get(bucket, 0) for bucket in range(len(bounds))), initial=last_id
    )
    rank = F.row_number().over(Window.partitionBy("_range").orderBy(order_by))
    return bucketed.withColumn(
        id_col, F.get(number_array(offsets), "_range") + rank
    ).drop("_range")
