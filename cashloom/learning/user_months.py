"""Panel data with one row per user and month."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cashloom.functions import money
from cashloom.functions.periods import (
    month_index,
    date_to_month_index,
    month_start,
    timestamp_literal,
)
from cashloom.operators.arguments import require_month_start
from cashloom.scale.series import fill_gaps
from cashloom.schemas import EXPENSE


def history() -> WindowSpec:
    """Return a per-user window ordered by month. The number of months bounds the partition size."""
    return Window.partitionBy("user_id").orderBy("index")


def trailing_months_window(num_months: int) -> WindowSpec:
    return history().rowsBetween(1 - num_months, 0)


def build_user_months(transactions: DataFrame, cutoff: date) -> DataFrame:
    """Build a row per month from each user's first up to, but excluding, the ``cutoff`` month.

    ``cutoff`` must be the first day of a month. Rows have the month's ``index``, ``entries``,
    ``expense`` and ``idle_days``, the days from the user's latest transaction to the month's end.
    """
    require_month_start(cutoff)
    index = F.col("index")
    months = (
        transactions.where(F.col("transaction_date") < timestamp_literal(cutoff))
        .groupBy("user_id", month_index("transaction_date").alias("index"))
        .agg(
            F.count("*").alias("entries"),
            F.sum(money.amount_for_type(EXPENSE)).alias("expense"),
            F.max("transaction_date").alias("latest"),
        )
    )
    last_index = F.lit(date_to_month_index(cutoff) - 1)
    return fill_gaps(
        months, ["user_id"], ["entries", "expense", "latest"], index, last_index
    ).select(
        "user_id",
        index,
        money.count_or_zero("entries").alias("entries"),
        money.total_or_zero("expense").alias("expense"),
        F.datediff(month_start(index + 1), F.max("latest").over(history())).alias(
            "idle_days"
        ),
    )


def with_features(months: DataFrame, features: Mapping[str, Column]) -> DataFrame:
    return months.withColumns(
        {name: value.cast("double") for name, value in features.items()}
    )
