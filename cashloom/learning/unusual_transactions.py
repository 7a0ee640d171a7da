"""Flag transactions that are outliers for their user's spending profile.

Scores use leave-one-out statistics over the user's transactions, so an outlier cannot mask
itself. Profiles are a few aggregates per user and category; full histories are never collected.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cashloom.functions.text import lower_trim
from cashloom.ledger import Ledger
from cashloom.scale.joins import salted_join_totals, skew_join
from cashloom.schemas import TIME, TOTAL
from cashloom.sources.workspace import materialize

# An amount is unusual beyond this many standard deviations from the mean, on a log scale.
AMOUNT_Z_THRESHOLD = 3.5
# A category or a time of day is unusual below this estimated share of the user's transactions.
RARE_SHARE_THRESHOLD = 0.005

_HOURS_PER_PART = 4
_DAY_PARTS = 24 // _HOURS_PER_PART
# The prior from all users' same-named categories counts as this many of the user's transactions.
_PEER_WEIGHT = 8
# Floors on the variance of log amounts, so that a small rise in a fixed payment is not flagged.
_MIN_OWN_VARIANCE = 0.04
_MIN_VARIANCE_BETWEEN_USERS = 0.25
_EXACT_DECIMAL_TYPE = "decimal(28,6)"


def flag_unusual(
    ledger: Ledger,
    deviations: float = AMOUNT_Z_THRESHOLD,
    rare_share: float = RARE_SHARE_THRESHOLD,
) -> DataFrame:
    """Return the transactions flagged for review, with ``reasons``: amount, category or timing.

    ``amount_deviations`` is the log-scale z-score relative to ``typical_amount``. ``category_share``
    and ``time_share`` estimate the fraction of the user's transactions in that category and in that
    four-hour part of the day. Transactions dated at midnight are treated as having no time of day.
    """
    transactions = ledger.transactions.select(
        "transaction_id",
        "user_id",
        "category_id",
        "amount",
        "transaction_date",
        F.log("amount").cast("decimal(8,3)").alias("level"),
        _day_part().alias("day_part"),
    )
    profiles = materialize(_build_spending_profiles(transactions, ledger), "habits")
    join_keys = ["user_id", "category_id"]
    with_profiles = salted_join_totals(
        transactions, profiles, join_keys, "entries", "transaction_id"
    )
    mean, variance = _estimate_log_amount_moments()
    scores = {
        "typical_amount": F.exp(mean).cast(TOTAL),
        "amount_deviations": F.round((F.col("level") - mean) / F.sqrt(variance), 3),
        "category_share": _leave_one_out_share(F.col("entries"), F.col("user_entries")),
        "time_share": _leave_one_out_share(
            F.get("by_day_part", "day_part"), F.col("timed_entries")
        ),
    }
    reasons = F.concat_ws(
        ",",
        F.when(F.abs("amount_deviations") > deviations, "amount"),
        F.when(
            (F.col("entries") == 1) & (F.col("category_share") < rare_share), "category"
        ),
        F.when(F.col("time_share") < rare_share, "timing"),
    )
    return (
        with_profiles.withColumns(scores)
        .select(
            *transactions.drop("level", "day_part").columns,
            *scores,
            reasons.alias("reasons"),
        )
        .where(F.col("reasons") != "")
    )


def _day_part() -> Column:
    timestamp = F.col("transaction_date")
    has_time = timestamp > timestamp.cast("date").cast(TIME)
    return F.when(has_time, F.floor(F.hour(timestamp) / _HOURS_PER_PART)).cast("int")


def _build_spending_profiles(transactions: DataFrame, ledger: Ledger) -> DataFrame:
    """Aggregate per user and category, then join user totals and peer stats by type and name."""
    day_part_columns = [f"part_{number}" for number in range(_DAY_PARTS)]
    category_stats = transactions.groupBy("user_id", "category_id").agg(
        F.count("*").alias("entries"),
        F.sum("level").cast("double").alias("level_sum"),
        F.sum(F.col("level") * F.col("level")).cast("double").alias("square_sum"),
        *(
            F.count_if(F.col("day_part") == n).alias(name)
            for n, name in enumerate(day_part_columns)
        ),
    )
    peer_groups = ledger.categories.select(
        "category_id", F.xxhash64("type", lower_trim("name")).alias("kind")
    )
    category_stats = materialize(
        category_stats.join(peer_groups, "category_id"), "habits"
    )

    user_stats = category_stats.groupBy("user_id").agg(
        F.sum("entries").alias("user_entries"),
        F.array(*map(F.sum, day_part_columns)).alias("by_day_part"),
        sum(map(F.sum, day_part_columns)).alias("timed_entries"),
    )
    with_user_stats = skew_join(
        category_stats.drop(*day_part_columns), user_stats, ["user_id"], "inner"
    )
    return skew_join(
        with_user_stats, _compute_peer_stats(category_stats), ["kind"], "inner"
    )


def _compute_peer_stats(category_stats: DataFrame) -> DataFrame:
    """Compute each peer group's mean log amount and its between-user and within-user variance."""

    def exact_sum(value: Column) -> Column:
        return F.sum(value.cast(_EXACT_DECIMAL_TYPE)).cast("double")

    mean = F.col("level_sum") / F.col("entries")
    peer_mean = exact_sum(mean) / F.count("*")
    between_variance = exact_sum(mean * mean) / F.count("*") - peer_mean * peer_mean
    squared_deviations = exact_sum(F.col("square_sum") - F.col("level_sum") * mean)
    within_variance = (squared_deviations + 1) / (F.sum("entries") - F.count("*") + 1)
    return category_stats.groupBy("kind").agg(
        peer_mean.alias("peer_level"),
        F.greatest(between_variance, F.lit(_MIN_VARIANCE_BETWEEN_USERS)).alias(
            "between_users"
        ),
        F.greatest(within_variance, F.lit(_MIN_OWN_VARIANCE)).alias("within_user"),
    )


def _estimate_log_amount_moments() -> tuple[Column, Column]:
    """Estimate the log amount's leave-one-out mean and variance, shrunk towards the peer group."""
    log_amount = F.col("level").cast("double")
    other_count = F.col("entries") - 1
    other_sum = F.col("level_sum") - log_amount
    within_variance = F.col("within_user")
    between_variance = F.col("between_users")
    precision = other_count / within_variance + 1 / between_variance
    mean = (
        other_sum / within_variance + F.col("peer_level") / between_variance
    ) / precision

    safe_count = F.greatest(other_count, F.lit(1))
    squared_deviations = (
        F.col("square_sum")
        - log_amount * log_amount
        - other_sum * other_sum / safe_count
    )
    user_variance = (squared_deviations + _PEER_WEIGHT * within_variance) / (
        safe_count - 1 + _PEER_WEIGHT
    )
    return mean, F.greatest(user_variance, F.lit(_MIN_OWN_VARIANCE)) + 1 / precision


def _leave_one_out_share(count: Column, total: Column) -> Column:
    """Return ``count / total``, replacing the current row in ``count`` with a 0.5 pseudocount."""
    return F.round(F.try_divide(count - 0.5, total), 6)
