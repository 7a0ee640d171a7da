"""Model predictions and their evaluation on held-out data."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class TrainingResult(NamedTuple):
    """``evaluation`` is one row: ``metric``, ``held_out_rows``, ``model`` and ``baseline``."""

    predictions: DataFrame
    evaluation: DataFrame


def evaluate(
    held_out: DataFrame, metric: str, model_score: Column, baseline_score: Column
) -> DataFrame:
    """Compute the evaluation row from aggregate expressions that score the model and baseline."""
    return held_out.agg(
        F.lit(metric).alias("metric"),
        F.count("*").alias("held_out_rows"),
        model_score.cast("double").alias("model"),
        baseline_score.cast("double").alias("baseline"),
    )
