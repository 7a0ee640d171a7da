"""Ridge regressions that shrink their weights towards a prior (``rule_of_thumb``) instead of zero.

This works for a ledger of any size: with no training data the result is the prior, and each
example moves it further towards the data. Spark aggregates the gradient and Hessian over all
examples, so only a single row of sums is collected to the driver.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTERCEPT = "intercept"

_L2_PENALTY = 5.0
# Floating-point sums vary slightly with task completion order, so weights are rounded.
_WEIGHT_DIGITS = 4
# Newton's method converges quadratically: after a step this small, the remaining error rounds away.
_STEP_TOLERANCE = 1e-3


def linear_score(
    training: DataFrame, features: Sequence[str], rule_of_thumb: Mapping[str, float]
) -> Column:
    """Fit a ridge regression and return its prediction of ``label``. Prior weights default to 0."""
    prior = _prior_weights(features, rule_of_thumb)
    _, step = _newton_step(training, features, prior, prior, _squared_loss)
    return _linear_score(features, (prior + step).round(_WEIGHT_DIGITS))


def log_odds(
    training: DataFrame, features: Sequence[str], rule_of_thumb: Mapping[str, float]
) -> Column:
    """Fit a logistic regression and return the log odds that the binary ``label`` is 1."""
    weights = prior = _prior_weights(features, rule_of_thumb)
    loss, step = _newton_step(training, features, weights, prior, _logistic_loss)
    while np.abs(step).max() > _STEP_TOLERANCE:
        next_loss, next_step = _newton_step(
            training, features, weights + step, prior, _logistic_loss
        )
        if next_loss < loss:
            weights = weights + step
            loss = next_loss
            step = next_step
        else:
            step = step / 2
    return _linear_score(features, (weights + step).round(_WEIGHT_DIGITS))


def _newton_step(
    training: DataFrame,
    features: Sequence[str],
    weights: np.ndarray,
    prior: np.ndarray,
    loss_terms: Callable[[Column, Column], dict[str, Column]],
) -> tuple[float, np.ndarray]:
    """Return the penalised loss and the Newton step at ``weights``."""
    inputs = ["1", *features]
    sum_terms = [
        "loss",
        *(f"slope * {name}" for name in inputs),
        *(
            f"bend * {left} * {right}"
            for left, right in combinations_with_replacement(inputs, 2)
        ),
    ]
    loss, *totals = (
        training.withColumn("score", _linear_score(features, weights))
        .withColumns(loss_terms(F.col("score"), F.col("label")))
        .selectExpr(*(f"coalesce(sum({term}), 0)" for term in sum_terms))
        .first()
    )
    hessian, (rows, columns) = np.zeros((len(inputs),) * 2), np.triu_indices(
        len(inputs)
    )
    hessian[rows, columns] = hessian[columns, rows] = totals[len(inputs) :]
    gradient = totals[: len(inputs)] + _L2_PENALTY * (weights - prior)
    step = np.linalg.solve(hessian + _L2_PENALTY * np.eye(len(inputs)), -gradient)
    return loss + _L2_PENALTY / 2 * np.square(weights - prior).sum(), step


def _squared_loss(score: Column, label: Column) -> dict[str, Column]:
    return {
        "loss": (score - label) ** 2 / 2,
        "slope": score - label,
        "bend": F.lit(1.0),
    }


def _logistic_loss(score: Column, label: Column) -> dict[str, Column]:
    probability = 1 / (1 + F.exp(-score))
    loss = F.greatest(score, F.lit(0.0)) + F.log1p(F.exp(-F.abs(score))) - label * score
    return {
        "loss": loss,
        "slope": probability - label,
        "bend": probability * (1 - probability),
    }


def _prior_weights(
    features: Sequence[str], rule_of_thumb: Mapping[str, float]
) -> np.ndarray:
    return np.array([rule_of_thumb.get(name, 0.0) for name in (INTERCEPT, *features)])


def _linear_score(features: Sequence[str], weights: np.ndarray) -> Column:
    terms = zip(weights.tolist(), ["1", *features], strict=True)
    return F.expr(" + ".join(f"{weight!r}D * {name}" for weight, name in terms))
