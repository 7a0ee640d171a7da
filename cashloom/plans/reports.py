"""Plans for reporting views, the monthly report, date range totals, time series and listings."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cashloom.jobs.reports import headers_with_row_counts, publish_monthly_report
from cashloom.operators import lookups, views
from cashloom.operators.books import booked_by, owned_by
from cashloom.operators.cash_flow import booking_calendar, get_balance_over_time
from cashloom.operators.category_totals import BOTH, EACH, get_category_totals
from cashloom.operators.monthly_report import (
    build_category_section,
    build_header_section,
    build_top_transactions_section,
)
from cashloom.plans.defaults import END, MONTH, START, YEAR, output_store
from cashloom.schemas import EXPENSE, INCOME
from cashloom.sources.ledger_store import read_ledger
from cashloom.sources.tables import Source

USER_OVERVIEW = """
    WITH months AS (
        SELECT user_id, count(year) AS active_months, max(net_balance) AS best_month_net
        FROM monthly_summary GROUP BY user_id
    ), expense AS (
        SELECT user_id, max(total_amount) AS top_expense_amount
        FROM top_expense_categories GROUP BY user_id
    ), income AS (
        SELECT user_id, max(total_amount) AS top_income_amount
        FROM top_income_categories GROUP BY user_id
    ), unused AS (
        SELECT user_id, count_if(year IS NULL) AS unused_categories
        FROM monthly_category_summary GROUP BY user_id
    ), nested AS (
        SELECT user_id, count(parent_category_id) AS subcategories
        FROM category_hierarchy GROUP BY user_id
    )
    SELECT user_id, username, current_balance, active_months, best_month_net,
           top_expense_amount, top_income_amount,
           coalesce(unused_categories, 0) AS unused_categories,
           coalesce(subcategories, 0) AS subcategories
    FROM user_balances
    LEFT JOIN months USING (user_id)
    LEFT JOIN expense USING (user_id)
    LEFT JOIN income USING (user_id)
    LEFT JOIN unused USING (user_id)
    LEFT JOIN nested USING (user_id)
"""


def monthly_summary(
    spark: SparkSession, source: Source, user_id: int | None = None
) -> DataFrame:
    """Return income, expense, net and category counts per user and month.

    There is one row per user and month with transactions, attributed to the transaction's user.
    Users with no transactions still get a row, with a null month and net, so that the report
    covers every account.
    """
    ledger = booked_by(read_ledger(spark, source), user_id)
    return views.monthly_summary(ledger, ordered=user_id is not None)


def monthly_category_summary(
    spark: SparkSession, source: Source, user_id: int | None = None
) -> DataFrame:
    """Return transaction totals and counts per category and month, including unused categories.

    Rows are attributed to the category owner, regardless of the transaction's user. An unused
    category has a single row with a null month and total, which makes it easy to identify.
    """
    ledger = owned_by(read_ledger(spark, source), user_id)
    return views.monthly_category_summary(ledger, ordered=user_id is not None)


def user_balances(
    spark: SparkSession, source: Source, user_id: int | None = None
) -> DataFrame:
    """Return each user's balance, lifetime income and lifetime expense.

    The balance is income minus all other types, includes future-dated transactions, and is 0 for
    users with no transactions. A lifetime total is null if the user has none of that type.
    """
    return views.user_balances(booked_by(read_ledger(spark, source), user_id))


def top_expense_categories(
    spark: SparkSession, source: Source, k: int = 3, user_id: int | None = None
) -> DataFrame:
    """Return each user's top expense categories by all-time total, including ties.

    There is one row per expense category ranked in its owner's top ``k``. Unused categories have
    a null total and tie for last, so they appear for users with few used categories.
    """
    return views.top_categories(
        owned_by(read_ledger(spark, source), user_id), EXPENSE, k
    )


def top_income_categories(
    spark: SparkSession, source: Source, k: int = 3, user_id: int | None = None
) -> DataFrame:
    """Return each user's top income categories by all-time total, including ties.

    Unused categories are handled as in ``top_expense_categories``.
    """
    return views.top_categories(
        owned_by(read_ledger(spark, source), user_id), INCOME, k
    )


def category_hierarchy(
    spark: SparkSession, source: Source, user_id: int | None = None
) -> DataFrame:
    """Return each category with its direct parent and its owner.

    The parent columns are null for a root. Only one level is included, regardless of who owns
    the parent; use ``category_paths`` for the full path to the root.
    """
    ledger = booked_by(read_ledger(spark, source), user_id)
    return views.category_hierarchy(ledger, ordered=user_id is not None)


def sql_views(
    spark: SparkSession, source: Source, query: str = USER_OVERVIEW
) -> DataFrame:
    """Register the ledger tables and reports as views and run a SQL query against them.

    This is the SQL entry point for analysts. The default query returns one row per user with
    their balance, active months, best month, largest categories, and unused and nested categories.
    """
    views.register_views(read_ledger(spark, source))
    return spark.sql(query)


def monthly_report(
    spark: SparkSession,
    source: Source,
    year: int = YEAR,
    month: int = MONTH,
    user_id: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write a monthly report and return its headers with row counts for the other sections.

    The four sections are the header, income by category, expense by category and the ten largest
    transactions. They are committed to ``output`` atomically. Reruns do not affect other months.
    """
    ledger = read_ledger(spark, source)
    store = output_store(spark, output)
    return headers_with_row_counts(
        publish_monthly_report(ledger, store, year, month, user_id)
    )


def monthly_report_header(
    spark: SparkSession, source: Source, year: int = YEAR, month: int = MONTH
) -> DataFrame:
    """Return each user's income, expense and net for one month.

    There is one row per user, with zeros if the month is empty or invalid.
    """
    return build_header_section(read_ledger(spark, source), year, month)


def monthly_report_income(
    spark: SparkSession, source: Source, year: int = YEAR, month: int = MONTH
) -> DataFrame:
    """Return one month's income per income category.

    Only transactions of type income are counted. Categories without any are zero-filled.
    """
    return build_category_section(read_ledger(spark, source), year, month, INCOME)


def monthly_report_expense(
    spark: SparkSession, source: Source, year: int = YEAR, month: int = MONTH
) -> DataFrame:
    """Return one month's expense per expense category.

    Only transactions of type expense are counted. Categories without any are zero-filled.
    """
    return build_category_section(read_ledger(spark, source), year, month, EXPENSE)


def monthly_report_top_transactions(
    spark: SparkSession, source: Source, year: int = YEAR, month: int = MONTH
) -> DataFrame:
    """Return each user's ten largest transactions in one month.

    Income and expenses are ranked together, with ties broken by lowest id.
    """
    return build_top_transactions_section(read_ledger(spark, source), year, month)


def category_totals_both(
    spark: SparkSession,
    source: Source,
    start: date = START,
    end: date = END,
    user_id: int | None = None,
) -> DataFrame:
    """Return totals and counts per category over a date range, regardless of transaction type.

    The start and end dates are inclusive. Every category has a row under its owner, so the totals
    sum to the amount of all transactions in the range.
    """
    return get_category_totals(read_ledger(spark, source), start, end, BOTH, user_id)


def category_totals_by_type(
    spark: SparkSession,
    source: Source,
    start: date = START,
    end: date = END,
    entry_type: str = EACH,
    user_id: int | None = None,
) -> DataFrame:
    """Return category totals for income, expense or each type, from transactions of that type.

    Unlike in ``category_totals_both``, transactions whose type differs from their category's
    are excluded.
    """
    return get_category_totals(
        read_ledger(spark, source), start, end, entry_type, user_id
    )


def balance_daily(
    spark: SparkSession,
    source: Source,
    start: date = START,
    end: date = END,
    user_id: int | None = None,
) -> DataFrame:
    """Return income, expense and net per user and day over a date range.

    Days without transactions are zero-filled so the series can be charted directly. The net is
    per day; see ``running_balance`` for the cumulative value.
    """
    return get_balance_over_time(
        read_ledger(spark, source), "daily", start, end, user_id
    )


def balance_weekly(
    spark: SparkSession,
    source: Source,
    start: date = START,
    end: date = END,
    user_id: int | None = None,
) -> DataFrame:
    """Return income, expense and net per user and Sunday-to-Saturday week over a date range.

    ``period`` is yyyyww based on the week's Sunday, so early January can belong to the previous
    year. The first and last weeks are clipped to the range, and empty weeks are zero-filled.
    """
    return get_balance_over_time(
        read_ledger(spark, source), "weekly", start, end, user_id
    )


def balance_monthly(
    spark: SparkSession,
    source: Source,
    start: date = START,
    end: date = END,
    user_id: int | None = None,
) -> DataFrame:
    """Return income, expense and net per user and calendar month over a date range.

    ``period`` is yyyyMM. The first and last months are clipped to the range, and empty months are
    zero-filled.
    """
    return get_balance_over_time(
        read_ledger(spark, source), "monthly", start, end, user_id
    )


def date_spine(spark: SparkSession, source: Source) -> DataFrame:
    """Return every date in the ledger's date range, including days without transactions."""
    return booking_calendar(read_ledger(spark, source).transactions)


def ledger_scan(spark: SparkSession, source: Source) -> DataFrame:
    """Read every column of the four tables with its declared type, counting rows and nulls."""
    return lookups.column_profile(read_ledger(spark, source))


def list_users(spark: SparkSession, source: Source) -> DataFrame:
    """Return all users as stored. A missing column or type mismatch raises an error."""
    return read_ledger(spark, source).users


def table_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the row counts of the four ledger tables to verify a load."""
    return lookups.table_counts(read_ledger(spark, source))


def recent_audit(spark: SparkSession, source: Source, n: int = 10) -> DataFrame:
    """Return the latest audit log entries.

    ``position`` ranks entries newest first, with timestamp ties broken by highest id.
    """
    return lookups.recent_audit(read_ledger(spark, source), n)
