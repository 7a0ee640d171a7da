"""Plans for processing the ``report_requests`` queue."""

from pyspark.sql import DataFrame, SparkSession

from cashloom.jobs.reports import serve_report_requests
from cashloom.operators import lookups
from cashloom.operators import requests as queue
from cashloom.plans.defaults import output_store
from cashloom.schemas import REPORT_REQUESTS
from cashloom.sources.ledger_store import read_ledger
from cashloom.sources.tables import Source, read_table


def check_report_requests(spark: SparkSession, source: Source) -> DataFrame:
    """Validate each queued request and return its acceptance status and any error.

    Checks run in order: allowed values, user, missing arguments, then date order.
    Duplicate requests are validated once.
    """
    requests_df = read_table(spark, source, REPORT_REQUESTS)
    validated_df = queue.check_requests(requests_df, read_ledger(spark, source).users)
    return validated_df.select("request_id", "report", "accepted", "error")


def serve_monthly_reports(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Compute and write the monthly report for each request's user and month.

    The result is one long-format table. ``section`` is header, income, expense or top, ``item_id``
    is the user, category or transaction id, and ``position`` ranks rows by amount within a
    section. Rejected requests are written to ``output`` with their error.
    """
    return _serve(spark, source, queue.MONTHLY_REPORT, output)


def serve_category_totals(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Compute and write category totals for each request's user, date range and type.

    There is one row per request and category. ``position`` orders income before expense, then by
    total descending. Rejected requests are written to ``output`` with their error.
    """
    return _serve(spark, source, queue.CATEGORY_TOTALS, output)


def serve_balance_over_time(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Compute and write a balance time series for each request's user, range and granularity.

    There is one row per request and day, week or month, with no gaps and no limit on range
    length. Rejected requests are written to ``output`` with their error.
    """
    return _serve(spark, source, queue.BALANCE_OVER_TIME, output)


def user_categories(
    spark: SparkSession, source: Source, user_id: int | None = None
) -> DataFrame:
    """Return the categories of one user, or of all users who requested them.

    Requests are deduplicated by user. Inactive categories are included.
    """
    requested_users = _resolve_requested_users(
        spark, source, user_id, queue.USER_CATEGORIES
    )
    return lookups.user_categories(read_ledger(spark, source), requested_users)


def user_transactions(
    spark: SparkSession, source: Source, user_id: int | None = None
) -> DataFrame:
    """Return all transactions of one user, or of all users who requested them, newest first.

    Requests are deduplicated by user. Transactions with the same timestamp share a
    ``position``.
    """
    requested_users = _resolve_requested_users(
        spark, source, user_id, queue.USER_TRANSACTIONS
    )
    return lookups.user_transactions(read_ledger(spark, source), requested_users)


def _resolve_requested_users(
    spark: SparkSession, source: Source, user_id: int | None, report: str
) -> int | DataFrame:
    if user_id is not None:
        return user_id
    return queue.filter_by_report(read_table(spark, source, REPORT_REQUESTS), report)


def _serve(
    spark: SparkSession, source: Source, report: str, output: str | None
) -> DataFrame:
    requests_df = read_table(spark, source, REPORT_REQUESTS)
    return serve_report_requests(
        read_ledger(spark, source), requests_df, report, output_store(spark, output)
    )
