"""Select labelled documents for model training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_FOLDS = 5


def held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% evaluation holdout. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % _FOLDS).eqNullSafe(
        0
    )


def training_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return ``doc_id`` and ``label`` for the rows that are not held out."""
    return labels.where(~held_out()).select("doc_id", F.col(label_col).alias("label"))


def consistent_labels(labels: DataFrame) -> DataFrame:
    """Return one row per ``doc_id`` whose ``label`` is always 0 or always 1, ignoring nulls."""
    label = F.col("label").cast("int")
    return (
        labels.where(F.col("doc_id").isNotNull() & label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.when(F.min(label) == F.max(label), F.min(label)).alias("label"))
        .dropna()
    )


def sample_by_id(rows: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows in deterministic hash order. Expects distinct ids."""
    return rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
