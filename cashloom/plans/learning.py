"""Suggestions, forecasts, segments and scores from models trained on the ledger.

Prediction plans write two tables, ``predictions`` and ``evaluation``, and log the evaluation
metrics.
"""

import logging
from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cashloom.learning.category_suggestion import suggest_categories
from cashloom.learning.evaluation import TrainingResult
from cashloom.learning.expense_forecast import forecast_expense
from cashloom.learning.lapse_risk import score_lapse_risk
from cashloom.learning.spending_segments import NUM_SEGMENTS, segment_users
from cashloom.learning.unusual_transactions import flag_unusual
from cashloom.plans.defaults import output_store
from cashloom.sources.ledger_store import read_ledger
from cashloom.sources.store import Replace, TableStore
from cashloom.sources.tables import Source
from cashloom.sources.workspace import scratch_space

_log = logging.getLogger(__name__)


def learned_category_suggestion(
    spark: SparkSession,
    source: Source,
    cutoff: date = date(2025, 4, 1),
    output: str | None = None,
) -> DataFrame:
    """Suggest a category for each transaction on or after ``cutoff``, training on earlier ones.

    The suggestion is one of the user's own categories of the matching type, predicted from the
    description and amount. It is null only if the user has no such category.
    """
    train_fn = partial(suggest_categories, read_ledger(spark, source), cutoff)
    return _publish(train_fn, output_store(spark, output))


def learned_expense_forecast(
    spark: SparkSession,
    source: Source,
    cutoff: date = date(2025, 6, 1),
    output: str | None = None,
) -> DataFrame:
    """Forecast each user's expense for the month starting on ``cutoff``.

    The model is trained on earlier months only. The previous month's expense is included as a
    naive baseline.
    """
    train_fn = partial(
        forecast_expense, read_ledger(spark, source).transactions, cutoff
    )
    return _publish(train_fn, output_store(spark, output))


def learned_lapse_risk(
    spark: SparkSession,
    source: Source,
    cutoff: date = date(2025, 4, 1),
    output: str | None = None,
) -> DataFrame:
    """Score each recently active user's churn risk for the quarter starting on ``cutoff``.

    Churn means having no transactions in that quarter. The score ranges from 0 to 1 and is based on
    transaction volume, regularity and recency. Use it to target reminders at users likely to churn.
    """
    train_fn = partial(score_lapse_risk, read_ledger(spark, source), cutoff)
    return _publish(train_fn, output_store(spark, output))


def learned_spending_segments(
    spark: SparkSession, source: Source, segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Cluster users by the distribution of their expenses across category names.

    Clustering uses proportions rather than volume, so low and high spenders with the same habits
    share a segment. Results are deterministic for a given ledger.
    """
    return segment_users(read_ledger(spark, source), segments)


def learned_unusual_transactions(spark: SparkSession, source: Source) -> DataFrame:
    """Flag transactions whose amount, category or time of day is anomalous for their user.

    These may indicate data entry errors or misuse. Each row includes its ``reasons`` and the
    supporting metrics.
    """
    return flag_unusual(read_ledger(spark, source))


def _publish(train_fn: Callable[[], TrainingResult], store: TableStore) -> DataFrame:
    with scratch_space(store.spark):
        tables = {name: Replace(df) for name, df in train_fn()._asdict().items()}
        version = store.latest().commit(tables)
    _log.info(
        "Evaluation in %s: %s", store.root, version.read("evaluation").first().asDict()
    )
    return version.read("predictions")
