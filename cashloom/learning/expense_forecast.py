"""Forecast each user's expense for the coming month.

A single regression is fitted across all users. It predicts next month's log expense from the
user's recent spending, typical spending and regularity of activity, so users with a short history
benefit from the pooled data.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cashloom.functions.periods import date_to_month_index
from cashloom.learning import user_months as panel
from cashloom.learning.evaluation import TrainingResult, evaluate
from cashloom.learning.regression import linear_score
from cashloom.sources.workspace import materialize

# Prior weights: predict the user's mean log expense over the last quarter.
_BASELINE_WEIGHTS = {"quarter_level": 1.0}
# ln(1 + amount) of the largest total that can be stored.
_MAX_LEVEL = 46.0


def forecast_expense(transactions: DataFrame, cutoff: date) -> TrainingResult:
    """Forecast the month that starts on ``cutoff``, for all users with an earlier transaction.

    The last month before the cutoff is held out. The evaluation compares its mean squared
    logarithmic error with that of a naive baseline that repeats the previous month.
    """
    log_expense = F.log1p("expense")
    features = _build_features(log_expense)
    months = panel.with_features(
        panel.build_user_months(transactions, cutoff), features
    )
    months = materialize(
        months.withColumn("label", F.lead(log_expense).over(panel.history())), "months"
    )

    index = F.col("index")
    last_index = date_to_month_index(cutoff) - 1
    score = linear_score(
        months.where(index < last_index - 1), list(features), _BASELINE_WEIGHTS
    )
    score = F.least(F.greatest(score, F.lit(0.0)), F.lit(_MAX_LEVEL))

    def mean_squared_error(prediction: Column) -> Column:
        return F.avg((prediction - F.col("label")) ** 2)

    forecasts = months.where(index == last_index).select(
        "user_id",
        F.col("expense").alias("last_month_expense"),
        F.round(F.expm1(score), 2).alias("forecast_expense"),
    )
    errors = mean_squared_error(score), mean_squared_error(F.col("month_level"))
    held_out = months.where(index == last_index - 1)
    return TrainingResult(
        forecasts, evaluate(held_out, "mean squared log error", *errors)
    )


def _build_features(log_expense: Column) -> dict[str, Column]:
    quarter_window = panel.trailing_months_window(3)
    year_window = panel.trailing_months_window(12)
    is_active = (F.col("entries") > 0).cast("int")
    nonzero_mean = F.coalesce(
        F.avg(F.when(log_expense > 0, log_expense)).over(year_window), F.lit(0)
    )
    return {
        "month_level": log_expense,
        "quarter_level": F.avg(log_expense).over(quarter_window),
        "year_level": F.avg(log_expense).over(year_window),
        "year_level_if_active": F.avg(log_expense).over(year_window) * is_active,
        "usual_level_if_active": nonzero_mean * is_active,
        "active": is_active,
        "active_in_quarter": F.avg(is_active).over(quarter_window),
        "newness": 1 / F.row_number().over(panel.history()),
        "idleness": F.log1p("idle_days"),
    }
