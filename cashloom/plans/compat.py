"""Reports that reproduce a legacy SQL ledger's results, for parity checks after a migration.

Legacy results differ from the correct ones in five ways:

- A category without transactions has a count of 1.
- The date range for category totals ends at the start of its end date.
- The first and last week or month of a series are included in full.
- Weekly and monthly sums are multiplied by the number of days in the period.
- A series for a queued request is truncated after 1,000 days.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashloom.ledger import Ledger
from cashloom.operators import requests as queue
from cashloom.operators import views
from cashloom.operators.cash_flow import get_balance_over_time
from cashloom.operators.category_totals import BOTH, EACH, get_category_totals
from cashloom.operators.monthly_report import build_category_section
from cashloom.plans.defaults import END, MONTH, START, YEAR
from cashloom.schemas import EXPENSE, INCOME, REPORT_REQUESTS
from cashloom.sources.ledger_store import read_ledger
from cashloom.sources.tables import Source, read_table
from cashloom.sources.workspace import materialize


def monthly_category_summary_compat(spark: SparkSession, source: Source) -> DataFrame:
    """Return totals per category and month, with a count of 1 for unused categories."""
    return views.monthly_category_summary(read_ledger(spark, source), compat=True)


def monthly_report_income_compat(
    spark: SparkSession, source: Source, year: int = YEAR, month: int = MONTH
) -> DataFrame:
    """Return one month's income by category, with a count of 1 for empty categories."""
    return build_category_section(
        read_ledger(spark, source), year, month, INCOME, compat=True
    )


def monthly_report_expense_compat(
    spark: SparkSession, source: Source, year: int = YEAR, month: int = MONTH
) -> DataFrame:
    """Return one month's expense by category, with a count of 1 for empty categories."""
    return build_category_section(
        read_ledger(spark, source), year, month, EXPENSE, compat=True
    )


def monthly_report_categories_compat(
    spark: SparkSession, source: Source, year: int = YEAR, month: int = MONTH
) -> DataFrame:
    """Return both monthly report category sections, with a count of 1 for empty categories."""
    return build_category_section(
        read_ledger(spark, source), year, month, EACH, compat=True
    ).select(
        "user_id",
        F.col("category_type").alias("section"),
        "category_id",
        "category_name",
        "total_amount",
        "transaction_count",
    )


def category_totals_both_compat(
    spark: SparkSession, source: Source, start: date = START, end: date = END
) -> DataFrame:
    """Return totals for all categories over a range that ends at 00:00 on ``end``."""
    return get_category_totals(
        read_ledger(spark, source), start, end, BOTH, compat=True
    )


def category_totals_by_type_compat(
    spark: SparkSession, source: Source, start: date = START, end: date = END
) -> DataFrame:
    """Return category totals by type over a range that ends at 00:00 on ``end``."""
    return get_category_totals(
        read_ledger(spark, source), start, end, EACH, compat=True
    )


def balance_weekly_compat(
    spark: SparkSession, source: Source, start: date = START, end: date = END
) -> DataFrame:
    """Return all users' weekly series, with full boundary weeks and sums multiplied by days."""
    return get_balance_over_time(
        read_ledger(spark, source), "weekly", start, end, compat=True
    )


def balance_monthly_compat(
    spark: SparkSession, source: Source, start: date = START, end: date = END
) -> DataFrame:
    """Return all users' monthly series, with full boundary months and sums multiplied by days."""
    return get_balance_over_time(
        read_ledger(spark, source), "monthly", start, end, compat=True
    )


def category_totals_compat(spark: SparkSession, source: Source) -> DataFrame:
    """Return legacy results for queued category total requests. A missing date matches no rows."""
    ledger = read_ledger(spark, source)
    requests = _read_accepted_requests(spark, source, ledger, queue.CATEGORY_TOTALS)
    return queue.requested_category_totals(ledger, requests, compat=True)


def balance_over_time_compat(spark: SparkSession, source: Source) -> DataFrame:
    """Return legacy results for queued balance series requests. Granularity defaults to monthly."""
    ledger = read_ledger(spark, source)
    requests = _read_accepted_requests(spark, source, ledger, queue.BALANCE_OVER_TIME)
    return queue.answer_balance_over_time(ledger, requests, compat=True).drop(
        "granularity"
    )


def _read_accepted_requests(
    spark: SparkSession, source: Source, ledger: Ledger, report: str
) -> DataFrame:
    requests = queue.filter_by_report(
        read_table(spark, source, REPORT_REQUESTS), report
    )
    validated = queue.check_requests(requests, ledger.users, compat=True)
    return materialize(validated.where("accepted"), "calls")
