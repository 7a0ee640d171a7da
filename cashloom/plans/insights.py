"""Statements, reconciliations, patterns and estimates over the whole ledger."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cashloom.operators import estimates, patterns, reconciliation, statements
from cashloom.plans.defaults import END, START
from cashloom.sources.ledger_store import read_ledger
from cashloom.sources.tables import Source


def running_balance(spark: SparkSession, source: Source) -> DataFrame:
    """Return each transaction with its user's running balance, as on an account statement.

    Balances start at zero and accumulate in date order, then id order, so a user's last row shows
    their current balance.
    """
    return statements.running_balance(read_ledger(spark, source).transactions)


def monthly_trends(spark: SparkSession, source: Source) -> DataFrame:
    """Return a gap-filled monthly series per user with closing balance, changes and savings rate.

    Each series runs from the user's first month to their last. The net is compared month over month
    and year over year. The savings rate is net divided by income, or null if there is no income.
    """
    return statements.monthly_trends(read_ledger(spark, source).transactions)


def overdraft_spells(spark: SparkSession, source: Source) -> DataFrame:
    """Find periods of consecutive days on which a user's closing balance was negative.

    Each period has its first day, last day and minimum balance. Intraday overdrafts are ignored,
    and an ongoing period has a null ``end_date``.
    """
    return statements.overdraft_spells(read_ledger(spark, source).transactions)


def late_entry_restatements(spark: SparkSession, source: Source) -> DataFrame:
    """Find monthly reports that need reissuing because transactions arrived after month end.

    Each affected user-month shows the net at month end, the late-arriving activity and its delay,
    and the current net.
    """
    return reconciliation.late_entry_restatements(
        read_ledger(spark, source).transactions
    )


def ownership_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile each user's balance with the net of the categories they own.

    Returns one row per user, breaking the difference down into their transactions in others'
    categories, others' transactions in theirs, and transaction/category type mismatches.
    """
    return reconciliation.ownership_reconciliation(read_ledger(spark, source))


def duplicate_entries(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate transactions and the total duplicated amount.

    Duplicates share a user, category, type, amount, day and description (trimmed and
    case-insensitive). Returns one row per duplicate group, regardless of its size.
    """
    return reconciliation.duplicate_entries(read_ledger(spark, source).transactions)


def category_month_grid(
    spark: SparkSession, source: Source, start: date = START, end: date = END
) -> DataFrame:
    """Pivot category totals by month, with each category's share of its owner's income or expense.

    The result has one column per month in the range, up to twelve. The share is null if the owner
    has no activity of that type in the range.
    """
    return patterns.category_month_grid(read_ledger(spark, source), start, end)


def ledger_subtotals(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up totals across all users by type, category name, year and month, with subtotals.

    Categories with the same name are combined across users to show overall cash flow. ``level`` is
    the number of grouping columns for a row.
    """
    return patterns.ledger_subtotals(read_ledger(spark, source))


def recurring_payments(
    spark: SparkSession, source: Source, min_months: int = 3
) -> DataFrame:
    """Detect recurring payments with the same amount and category in consecutive months.

    Examples include rent, salaries and subscriptions. Returns one row per streak of at least
    ``min_months``; a missed month or a different amount starts a new streak.
    """
    return patterns.recurring_payments(
        read_ledger(spark, source).transactions, min_months
    )


def upcoming_payments(
    spark: SparkSession,
    source: Source,
    cutoff: date = date(2025, 7, 1),
    min_months: int = 3,
) -> DataFrame:
    """Return the recurring payments expected in the month starting on ``cutoff``, with due dates.

    A payment is expected if its streak includes the previous month, and is due one month after its
    last occurrence. Only transactions dated before the cutoff are used.
    """
    return patterns.upcoming_payments(
        read_ledger(spark, source).transactions, cutoff, min_months
    )


def spending_spikes(spark: SparkSession, source: Source, factor: int = 2) -> DataFrame:
    """Find months in which a user's category spending spiked to ``factor`` times their baseline.

    The baseline is the user's average over the previous six months, so no budget is required.
    """
    return patterns.spending_spikes(read_ledger(spark, source).transactions, factor)


def peer_spending_ranks(
    spark: SparkSession, source: Source, start: date = START, end: date = END
) -> DataFrame:
    """Rank each user's spending against all other users, per category name.

    ``peer_rank`` 1 is the top spender among ``peer_count`` users, and ``times_average`` is the
    user's total divided by the peer mean.
    """
    return patterns.peer_spending_ranks(read_ledger(spark, source), start, end)


def registration_cohorts(
    spark: SparkSession, source: Source, through: date = END
) -> DataFrame:
    """Compute monthly retention for user cohorts grouped by registration month.

    Returns one row per cohort and month since registration, up to ``through``, including months
    with no activity. ``retention`` is the share of the full cohort with transactions in that month.
    """
    return patterns.registration_cohorts(read_ledger(spark, source), through)


def approx_monthly_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the distinct users and categories with transactions per month, per year and overall.

    The distinct counts come from sketches and are typically within 1%. Yearly subtotals have a null
    month, and the grand total has a null year.
    """
    return estimates.monthly_activity(read_ledger(spark, source).transactions)


def approx_amount_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median, 90th and 99th percentile amounts per type and month.

    Each estimate is an observed amount with a rank error of at most about 0.1%. The count and
    maximum are exact.
    """
    return estimates.amount_percentiles(read_ledger(spark, source).transactions)


def approx_frequent_descriptions(
    spark: SparkSession, source: Source, min_share: float = 0.005
) -> DataFrame:
    """Find the most frequent income and expense descriptions, with estimated counts.

    This identifies frequent payees without counting every distinct description. Descriptions are
    trimmed and compared case-insensitively; all that reach ``min_share`` of their type are listed.
    """
    return estimates.frequent_descriptions(
        read_ledger(spark, source).transactions, min_share
    )
