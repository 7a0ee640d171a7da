"""Score the lapse (churn) risk of active users.

A user is active if they have a transaction in the last three months, and lapses if they have none
in the next three. Every earlier month end at which a user was active is a training example for a
logistic regression.
"""

import math
from datetime import date

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column
from pyspark.sql import functions as F

from cashloom.functions.periods import month_index, date_to_month_index
from cashloom.learning import user_months as panel
from cashloom.learning.evaluation import TrainingResult, evaluate
from cashloom.learning.regression import INTERCEPT, log_odds
from cashloom.ledger import Ledger
from cashloom.sources.workspace import materialize

HORIZON_MONTHS = 3
# Prior weights: the probability of lapsing grows with inactivity and reaches 50% at 45 days.
_BASELINE_WEIGHTS = {"idleness": 1.0, INTERCEPT: -math.log1p(45)}


def score_lapse_risk(ledger: Ledger, cutoff: date) -> TrainingResult:
    """Score the lapse risk, from 0 to 1, of each user active at ``cutoff``. Later data is not read.

    The last quarter before the cutoff is held out. The evaluation reports the area under the ROC
    curve on it, against a random baseline of 0.5.
    """
    users = ledger.users.select(
        "user_id", month_index("registration_date").alias("registered")
    )
    months = panel.build_user_months(ledger.transactions, cutoff).join(users, "user_id")
    future_count = F.sum("entries").over(panel.history().rowsBetween(1, HORIZON_MONTHS))
    months = months.withColumns(
        {
            "recent_count": F.sum("entries").over(
                panel.trailing_months_window(HORIZON_MONTHS)
            ),
            "label": (future_count == 0).cast("double"),
        }
    )
    features = _build_features()
    active = panel.with_features(months, features).where(F.col("recent_count") > 0)
    active = materialize(active, "months")

    index = F.col("index")
    last_index = date_to_month_index(cutoff) - 1
    training = active.where(index <= last_index - 2 * HORIZON_MONTHS)
    score = log_odds(training, list(features), _BASELINE_WEIGHTS)
    scored = active.withColumn("risk", F.round(1 / (1 + F.exp(-score)), 6))

    held_out = scored.where(index == last_index - HORIZON_MONTHS)
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(held_out)
    has_both_classes = F.min("label") < F.max("label")
    return TrainingResult(
        scored.where(index == last_index).select("user_id", "recent_count", "risk"),
        evaluate(
            held_out, "area under ROC curve", F.when(has_both_classes, auc), F.lit(0.5)
        ),
    )


def _build_features() -> dict[str, Column]:
    year_window = panel.trailing_months_window(12)
    monthly_rate = F.avg("entries").over(year_window)
    return {
        "month_volume": F.log1p("entries"),
        "quarter_volume": F.log1p("recent_count"),
        "usual_volume": F.log1p(monthly_rate),
        "regularity": F.avg((F.col("entries") > 0).cast("int")).over(year_window),
        "idleness": F.log1p("idle_days"),
        "silent_month": F.col("entries") == 0,
        "missed_entries": F.log1p(monthly_rate * F.col("idle_days") / 30),
        "tenure": F.log1p(F.greatest(F.col("index") - F.col("registered"), F.lit(0))),
    }
