"""Suggest which of a user's categories a transaction belongs in.

A transaction's features are its description words, exact amount and log-scale amount bucket.
Each feature votes for the categories it occurred with in training, weighted by frequency. Words
also vote through other users' categories of the same name, which helps cold-start users.

Only categories that receive a vote are scored, which avoids joining each transaction to all of
its user's categories. With no votes, the fallback is the user's most used category of that type.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cashloom.functions.money import count_or_zero
from cashloom.functions.periods import timestamp_literal
from cashloom.functions.text import lower_trim
from cashloom.learning.evaluation import TrainingResult, evaluate
from cashloom.ledger import Ledger
from cashloom.scale.joins import skew_join
from cashloom.sources.workspace import materialize, materialize_all

# Votes are integers so that their total does not depend on summation order.
_FEATURE_WEIGHTS = {"word": 1000, "amount": 1000, "size": 700}
_PEER_WEIGHT = 2500
# A feature does not vote for targets that account for less than this share of its occurrences.
_MIN_VOTE_SHARE = 0.05
_USER_TYPE_KEY = ["user_id", "type"]


def suggest_categories(ledger: Ledger, cutoff: date) -> TrainingResult:
    """Train on transactions dated before ``cutoff`` and suggest a category for the rest.

    The evaluation compares accuracy with a baseline that always picks the user's most used category.
    """
    is_training = F.col("transaction_date") < timestamp_literal(cutoff)
    training = ledger.transactions.where(is_training)
    held_out = ledger.transactions.where(~is_training)
    categories = ledger.categories.select(
        *_USER_TYPE_KEY, "category_id", lower_trim("name").alias("name")
    )

    feature_counts = (
        _extract_features(training, "category_id")
        .groupBy("category_id", "kind", "clue")
        .count()
    )
    # An exact amount is only informative if it occurs more than once.
    feature_counts = feature_counts.where(
        (F.col("kind") != "amount") | (F.col("count") > 1)
    )
    feature_counts = materialize(
        feature_counts.join(categories, "category_id"), "clues"
    )
    weight = F.coalesce(
        *(F.when(F.col("kind") == k, w) for k, w in _FEATURE_WEIGHTS.items())
    )
    peer_word_counts = (
        feature_counts.where(F.col("kind") == "word")
        .groupBy("type", "clue", "name")
        .count()
    )
    user_votes, peer_votes, fallback_categories = materialize_all(
        "model",
        _compute_votes(
            feature_counts, [*_USER_TYPE_KEY, "clue"], "category_id", weight
        ),
        _compute_votes(peer_word_counts, ["type", "clue"], "name", F.lit(_PEER_WEIGHT)),
        _most_used_categories(training, categories),
    )

    features = _extract_features(held_out, "transaction_id", *_USER_TYPE_KEY)
    vote_columns = ["transaction_id", "category_id", "vote"]
    from_history = features.join(user_votes, [*_USER_TYPE_KEY, "clue"])
    from_peers = features.join(peer_votes, ["type", "clue"]).join(
        categories, [*_USER_TYPE_KEY, "name"]
    )
    top_categories = (
        from_history.select(vote_columns)
        .union(from_peers.select(vote_columns))
        .groupBy("transaction_id", "category_id")
        .agg(F.sum("vote").alias("votes"))
        .groupBy("transaction_id")
        .agg(_top_scoring_category(F.col("votes")).alias("winner"))
    )
    suggestion = F.coalesce("winner", "favourite").alias("suggested_category_id")
    scored = held_out.join(top_categories, "transaction_id", "left").join(
        fallback_categories, _USER_TYPE_KEY, "left"
    )
    scored = scored.select(
        "transaction_id", "user_id", suggestion, "favourite", "category_id"
    )
    scored = materialize(scored, "suggestions")

    def accuracy(prediction_column: str) -> Column:
        return F.avg(
            F.col(prediction_column).eqNullSafe(F.col("category_id")).cast("int")
        )

    return TrainingResult(
        scored.drop("favourite", "category_id"),
        evaluate(
            scored, "accuracy", accuracy("suggested_category_id"), accuracy("favourite")
        ),
    )


def _extract_features(transactions: DataFrame, *key_columns: str) -> DataFrame:
    """Return one row per transaction and feature, with its ``kind`` and a hash of kind and value."""
    text = F.lower(F.coalesce("description", F.lit("")))
    words = F.array_distinct(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}]+"), 0))
    amount_bucket = F.floor(F.log2("amount"))
    values = F.concat(
        F.array(F.col("amount").cast("string"), amount_bucket.cast("string")), words
    )
    position = F.col("place")
    kind = F.when(position == 0, "amount").when(position == 1, "size").otherwise("word")
    exploded = transactions.select(
        *key_columns, F.posexplode(values).alias("place", "value")
    )
    return exploded.select(
        *key_columns, kind.alias("kind"), F.xxhash64(kind, "value").alias("clue")
    )


def _compute_votes(
    counts: DataFrame, feature_keys: list[str], target: str, weight: Column
) -> DataFrame:
    """Compute each feature's vote per target. Adding 1 to the denominator damps rare features."""
    smoothed_totals = counts.groupBy(feature_keys).agg(
        (F.sum("count") + 1).alias("sightings")
    )
    share = F.col("count") / F.col("sightings")
    informative = skew_join(counts, smoothed_totals, feature_keys, "inner").where(
        share >= _MIN_VOTE_SHARE
    )
    return informative.select(
        *feature_keys, target, F.round(share * weight).cast("long").alias("vote")
    )


def _most_used_categories(training: DataFrame, categories: DataFrame) -> DataFrame:
    usage = categories.join(
        training.groupBy("category_id").count(), "category_id", "left"
    )
    return usage.groupBy(_USER_TYPE_KEY).agg(
        _top_scoring_category(count_or_zero("count")).alias("favourite")
    )


def _top_scoring_category(score: Column) -> Column:
    """Return an aggregate that picks the highest-scoring category, breaking ties by lowest id."""
    return F.min(F.struct(-score, "category_id"))["category_id"]
