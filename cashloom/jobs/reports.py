"""Jobs that persist reports, responses to queued report requests, and ledger exports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashloom.functions.money import count_or_zero, total
from cashloom.ledger import Ledger
from cashloom.operators import books
from cashloom.operators import requests as queue
from cashloom.operators.arguments import (
    filter_by_users,
    require_choice,
    require_present,
)
from cashloom.operators.monthly_report import MonthlyReport, generate_monthly_report
from cashloom.scale.joins import union_all
from cashloom.schemas import TRANSACTIONS
from cashloom.sources.store import Replace, TableStore, Upsert
from cashloom.sources.workspace import materialize, scratch_space

REPORT_HANDLERS = {
    queue.MONTHLY_REPORT: queue.answer_monthly_reports,
    queue.CATEGORY_TOTALS: queue.answer_category_totals,
    queue.BALANCE_OVER_TIME: queue.answer_balance_over_time,
}
_EXPORT_PREFIX = "exported_"
# Column summed for each export part's control total, where applicable.
_AMOUNT_COLUMNS = {
    "transactions": "amount",
    "monthly_summary": "net_balance",
    "top_expense_categories": "total_amount",
    "top_income_categories": "total_amount",
}


def publish_monthly_report(
    ledger: Ledger, store: TableStore, year: int, month: int, user_id: int | None = None
) -> MonthlyReport:
    """Write all four report parts in one commit and return the stored report.

    For an all-user report, the month's transactions are materialized once and reused by each part.
    Each month and each single-user report has its own tables, so reruns overwrite no other report.
    """
    require_present(year, month)
    suffix = f"{year}_{month:02d}" + ("" if user_id is None else f"_user_{user_id}")
    with scratch_space(store.spark):
        if user_id is None:
            month_transactions = materialize(
                ledger.transactions_in_month(year, month), "month"
            )
            ledger = ledger.with_table(TRANSACTIONS, month_transactions)
        report = generate_monthly_report(ledger, year, month, user_id)
        writes = {
            f"{name}_{suffix}": Replace(df) for name, df in report._asdict().items()
        }
        version = store.latest().commit(writes)
    return MonthlyReport(*map(version.read, writes))


def headers_with_row_counts(report: MonthlyReport) -> DataFrame:
    """Return each user's report header with their row counts from the other three parts."""
    parts = {
        "income_rows": report.income,
        "expense_rows": report.expense,
        "top_rows": report.top_transactions,
    }
    rows = union_all(
        part.select("user_id", F.lit(1).alias(name)) for name, part in parts.items()
    )
    counts = rows.groupBy("user_id").agg(*(F.count(name).alias(name) for name in parts))
    with_counts = report.header.join(counts, "user_id", "left")
    return with_counts.withColumns({name: count_or_zero(name) for name in parts})


def serve_report_requests(
    ledger: Ledger, requests: DataFrame, report: str, store: TableStore
) -> DataFrame:
    """Validate and process all queued requests for one report, and return the stored responses.

    ``<report>_calls`` logs every request, including rejected ones with their error.
    ``<report>_answers`` is sorted by request id within each file so that ``read_response`` can skip
    most of the data. Both tables accumulate across runs; reprocessing a request replaces its rows.
    """
    report = require_choice(report, REPORT_HANDLERS)
    validated = queue.check_requests(
        queue.filter_by_report(requests, report), ledger.users
    )
    staged_requests = store.stage(f"{report}_calls", validated)
    with scratch_space(store.spark):
        responses = REPORT_HANDLERS[report](
            ledger, store.open(staged_requests).where("accepted")
        )
        responses, upsert_key = responses.sortWithinPartitions("request_id"), (
            "request_id",
        )
        version = store.latest().commit(
            {
                f"{report}_calls": Upsert(staged_requests, upsert_key),
                f"{report}_answers": Upsert(
                    responses, upsert_key, touched=staged_requests
                ),
            }
        )
    return version.latest_write(f"{report}_answers")


def read_response(store: TableStore, report: str, request_id: int) -> DataFrame:
    """Read the stored response to one request."""
    return (
        store.latest()
        .read(f"{report}_answers")
        .where(F.col("request_id") == request_id)
    )


def read_rejected_requests(store: TableStore, report: str) -> DataFrame:
    """Read the logged requests that were rejected, with their ``error``."""
    return store.latest().read(f"{report}_calls").where(~F.col("accepted"))


def export_user_ledgers(
    ledger: Ledger, users: DataFrame, store: TableStore
) -> DataFrame:
    """Export all ledger parts for those ``users`` that exist, replacing their previous exports.

    Returns each user's ``row_count`` and ``total_amount`` per ``part``, based on the written data.
    Files are sorted by user so that ``read_export`` can skip most of them.
    """
    staged_keys = store.stage(
        "keys", filter_by_users(ledger.users, users).select("user_id")
    )
    user_ids = store.open(staged_keys)
    parts = {part: books.get_book_part(ledger, part, user_ids) for part in books.PARTS}
    version = store.latest().commit(
        {
            _EXPORT_PREFIX
            + part: Upsert(
                df.sortWithinPartitions("user_id"), ("user_id",), staged_keys
            )
            for part, df in parts.items()
        }
    )
    written = union_all(
        version.latest_write(_EXPORT_PREFIX + part).select(
            "user_id",
            F.lit(part).alias("part"),
            F.expr(_AMOUNT_COLUMNS.get(part, "0")).alias("amount"),
        )
        for part in parts
    )
    all_user_parts = user_ids.withColumn("part", F.explode(F.lit(list(parts))))
    return (
        union_all([written.withColumn("written", F.lit(True)), all_user_parts])
        .groupBy("user_id", "part")
        .agg(
            F.count("written").alias("row_count"), total("amount").alias("total_amount")
        )
    )


def read_export(store: TableStore, part: str, user_id: int) -> DataFrame:
    """Read one part of a user's exported ledger."""
    table_name = _EXPORT_PREFIX + require_choice(part, books.PARTS)
    return store.latest().read(table_name, where=F.col("user_id") == user_id)
