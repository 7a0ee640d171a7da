"""Transaction pattern analysis across months, categories and users."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cashloom.errors import ArgumentError
from cashloom.functions import money
from cashloom.functions.periods import (
    date_literal,
    month_index,
    date_to_month_index,
    month_start,
    timestamp_literal,
    year_and_month,
    year_month,
)
from cashloom.functions.text import lower_trim
from cashloom.ledger import Ledger
from cashloom.operators.arguments import require_month_start, require_range
from cashloom.operators.views import amount_and_count, select_category_labels
from cashloom.scale.joins import skew_join
from cashloom.scale.windows import OrderedGroups, rank_descending
from cashloom.schemas import EXPENSE, TOTAL
from cashloom.sources.workspace import materialize

MONTH_NAMES = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)

_RECURRING_PAYMENT_KEYS = ["user_id", "category_id", "type", "amount"]
_HABIT_MONTHS, _MIN_HABIT_MONTHS = 6, 3


def category_month_grid(
    ledger: Ledger, start: date | str, end: date | str
) -> DataFrame:
    """Pivot category totals into one column per month in the range, adding the overall total and
    its ``share`` among the owner's categories of the same type.
    """
    start, end = require_range(start, end)
    month_indexes = range(date_to_month_index(start), date_to_month_index(end) + 1)
    if len(month_indexes) > len(MONTH_NAMES):
        raise ArgumentError(
            "A grid has one column per month name, so at most twelve months"
        )
    months = {MONTH_NAMES[index % 12]: index % 12 + 1 for index in month_indexes}

    month = F.month("transaction_date")
    month_sums = [
        F.sum(F.when(month == n, F.col("amount"))).alias(name)
        for name, n in months.items()
    ]
    totals_df = (
        ledger.transactions_between(start, end).groupBy("category_id").agg(*month_sums)
    )
    categories_df = select_category_labels(ledger.categories)
    pivot_df = (
        categories_df.join(totals_df, "category_id", "left")
        .select(
            *categories_df.columns,
            *(money.total_or_zero(name).alias(name) for name in months),
        )
        .withColumn("total_amount", sum(map(F.col, months)).cast(TOTAL))
    )
    group_keys = ["user_id", "category_type"]
    type_totals_df = pivot_df.groupBy(group_keys).agg(
        F.sum("total_amount").alias("side_total")
    )
    return skew_join(pivot_df, type_totals_df, group_keys, "inner").select(
        *pivot_df.columns,
        money.safe_divide("total_amount", "side_total").alias("share"),
    )


def ledger_subtotals(ledger: Ledger) -> DataFrame:
    """Roll up totals across users by type (level 1), category name (2), year (3) and month (4).

    Categories with the same normalized name are combined. Distinct user counts are exact.
    """
    monthly_totals_df = ledger.transactions.groupBy(
        "category_id", "user_id", "type", *year_and_month("transaction_date")
    ).agg(*amount_and_count())
    rollup_cols = ["type", "category_name", "year", "month"]
    level = len(rollup_cols) - F.bit_count(F.grouping_id())
    return (
        monthly_totals_df.join(_normalized_category_names(ledger), "category_id")
        .groupingSets(
            [rollup_cols[: depth + 1] for depth in range(len(rollup_cols))],
            *rollup_cols,
        )
        .agg(
            level.alias("level"),
            money.total("total_amount").alias("total_amount"),
            F.sum("transaction_count").alias("transaction_count"),
            F.count_distinct("user_id").alias("user_count"),
        )
        .select(
            "level", *rollup_cols, "total_amount", "transaction_count", "user_count"
        )
    )


def recurring_payments(transactions_df: DataFrame, min_months: int = 3) -> DataFrame:
    """Find runs of consecutive months with the same user, category, type and amount."""
    monthly_df = transactions_df.groupBy(
        *_RECURRING_PAYMENT_KEYS, month_index("transaction_date").alias("index")
    ).agg(F.count("*").alias("entries"), F.max("transaction_date").alias("last_date"))
    # Gaps and islands: month index minus row number is constant across consecutive months.
    run_id = F.col("index") - F.row_number().over(
        Window.partitionBy(_RECURRING_PAYMENT_KEYS).orderBy("index")
    )
    return (
        monthly_df.withColumn("run", run_id)
        .groupBy(*_RECURRING_PAYMENT_KEYS, "run")
        .agg(
            year_month(F.min("last_date")).alias("first_period"),
            year_month(F.max("last_date")).alias("last_period"),
            F.count("*").cast("int").alias("months"),
            F.sum("entries").alias("transaction_count"),
            F.max("last_date").alias("last_date"),
        )
        .where(F.col("months") >= min_months)
        .drop("run")
    )


def upcoming_payments(
    transactions_df: DataFrame, cutoff: date, min_months: int = 3
) -> DataFrame:
    """Return the recurring payments still active at ``cutoff``, with their next due dates."""
    require_month_start(cutoff)
    history_df = transactions_df.where(
        F.col("transaction_date") < timestamp_literal(cutoff)
    )
    return (
        recurring_payments(history_df, min_months)
        .select(
            *_RECURRING_PAYMENT_KEYS,
            "months",
            F.add_months("last_date", 1).alias("due_date"),
        )
        .where(F.col("due_date") >= date_literal(cutoff))
    )


def spending_spikes(transactions_df: DataFrame, factor: int = 2) -> DataFrame:
    """Find months where a user's spending in a category exceeds ``factor`` times ``usual_amount``.

    ``usual_amount`` is the average over the previous six months, ignoring months with no spending
    in the category. The baseline requires at least three months with spending.
    """
    monthly_spend_df = (
        transactions_df.where(F.col("type") == EXPENSE)
        .groupBy(
            "user_id", "category_id", month_index("transaction_date").alias("index")
        )
        .agg(F.sum("amount").alias("total_amount"))
    )
    lookback_window = Window.partitionBy("user_id", "category_id").orderBy("index")
    lookback_window = lookback_window.rangeBetween(-_HABIT_MONTHS, -1)
    baseline_total = F.col("earlier_total")
    baseline_months = F.col("earlier_months")
    return (
        monthly_spend_df.withColumn(
            "earlier_total", F.sum("total_amount").over(lookback_window).cast(TOTAL)
        )
        .withColumn("earlier_months", F.count("*").over(lookback_window))
        .where(baseline_months >= _MIN_HABIT_MONTHS)
        .where(F.col("total_amount") * baseline_months > baseline_total * factor)
        .select(
            "user_id",
            "category_id",
            year_month(month_start(F.col("index"))).alias("period"),
            "total_amount",
            (baseline_total / baseline_months).cast(TOTAL).alias("usual_amount"),
        )
    )


def peer_spending_ranks(
    ledger: Ledger, start: date | str, end: date | str
) -> DataFrame:
    """Rank each user's spending per category name among all users with spending under that name."""
    spending_df = (
        ledger.transactions_between(*require_range(start, end))
        .where(F.col("type") == EXPENSE)
        .groupBy("user_id", "category_id")
        .agg(F.sum("amount").alias("amount"))
        .join(_normalized_category_names(ledger), "category_id")
        .groupBy("user_id", "category_name")
        .agg(money.total("amount").alias("total_amount"))
    )
    spending_df = materialize(spending_df, "spending")
    peer_stats_df = spending_df.groupBy("category_name").agg(
        F.count("*").alias("peer_count"),
        money.total("total_amount").alias("peer_total"),
    )
    category_groups = OrderedGroups.of(
        spending_df, ["category_name"], ["total_amount"], "user_id"
    )
    ranked_df = category_groups.scan(spending_df, peer_rank=rank_descending())
    return skew_join(ranked_df, peer_stats_df, ["category_name"], "inner").select(
        *spending_df.columns,
        "peer_rank",
        "peer_count",
        (money.safe_divide("total_amount", "peer_total") * F.col("peer_count")).alias(
            "times_average"
        ),
    )


def registration_cohorts(ledger: Ledger, end_date: date) -> DataFrame:
    """Return monthly active users and retention per registration cohort, up to ``end_date``."""
    last_index = date_to_month_index(end_date)
    cohort = F.col("cohort_index")
    month = F.col("index")
    members_df = ledger.users.select(
        "user_id", month_index("registration_date").alias("cohort_index")
    )
    members_df = members_df.where(cohort <= last_index)
    cohort_months_df = (
        members_df.groupBy(cohort)
        .agg(F.count("*").alias("cohort_size"))
        .withColumn("index", F.explode(F.sequence(cohort, F.lit(last_index))))
    )
    activity_df = (
        ledger.transactions.groupBy(
            "user_id", month_index("transaction_date").alias("index")
        )
        .count()
        .join(members_df, "user_id")
        .groupBy(cohort, month)
        .agg(
            F.count("*").alias("active_users"),
            F.sum("count").alias("transaction_count"),
        )
    )
    return (
        cohort_months_df.join(activity_df, ["cohort_index", "index"], "left")
        .select(
            year_month(month_start(cohort)).alias("cohort"),
            (month - cohort).alias("months_since"),
            "cohort_size",
            *(
                money.count_or_zero(n).alias(n)
                for n in ("active_users", "transaction_count")
            ),
        )
        .withColumn("retention", money.safe_divide("active_users", "cohort_size"))
    )


def _normalized_category_names(ledger: Ledger) -> DataFrame:
    return ledger.categories.select(
        "category_id", lower_trim("name").alias("category_name")
    )
