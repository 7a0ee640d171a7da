"""Monthly report with header, income, expense and top transactions sections."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cashloom.functions import money
from cashloom.ledger import Ledger
from cashloom.operators.arguments import (
    sort_report,
    filter_by_user,
    require_present,
    require_user,
)
from cashloom.operators.category_totals import EACH, totals_by_category
from cashloom.operators.views import MONTH_TOTALS, select_category_labels
from cashloom.scale.joins import union_all
from cashloom.schemas import EXPENSE, INCOME
from cashloom.sources.workspace import materialize

TOP_TRANSACTIONS = 10


class MonthlyReport(NamedTuple):
    header: DataFrame
    income: DataFrame
    expense: DataFrame
    top_transactions: DataFrame


def generate_monthly_report(
    ledger: Ledger,
    year: int,
    month: int,
    user_id: int | None = None,
    compat: bool = False,
    ordered: bool | None = None,
) -> MonthlyReport:
    """Build the monthly report for one user or all users. An invalid month is treated as empty."""
    require_user(ledger, user_id)
    require_present(year, month)

    def build_sorted_section(entry_type: str) -> DataFrame:
        section_df = build_category_section(
            ledger, year, month, entry_type, user_id, compat
        )
        return sort_report(
            section_df, user_id, ordered, F.desc("total_amount"), "category_id"
        )

    top_df = build_top_transactions_section(ledger, year, month, user_id)
    return MonthlyReport(
        sort_report(
            build_header_section(ledger, year, month, user_id), user_id, ordered
        ),
        build_sorted_section(INCOME),
        build_sorted_section(EXPENSE),
        sort_report(top_df, user_id, ordered, F.desc("amount"), "transaction_id"),
    )


def build_header_section(
    ledger: Ledger, year: int, month: int, user_id: int | None = None
) -> DataFrame:
    """Return each user's names and monthly income, expense and net (zero for an empty month)."""
    transactions_df = filter_by_user(ledger.transactions_in_month(year, month), user_id)
    totals_df = transactions_df.groupBy("user_id").agg(
        *money.cash_flow_totals(MONTH_TOTALS)
    )
    users_df = filter_by_user(ledger.users, user_id)
    return users_df.join(totals_df, "user_id", "left").select(
        "user_id",
        "username",
        "full_name",
        F.lit(year).alias("report_year"),
        F.lit(month).alias("report_month"),
        *(money.total_or_zero(name).alias(name) for name in MONTH_TOTALS),
    )


def build_category_section(
    ledger: Ledger,
    year: int,
    month: int,
    entry_type: str,
    user_id: int | None = None,
    compat: bool = False,
) -> DataFrame:
    """Return monthly totals for every category of one type, or of both types with ``each``.

    Only transactions matching the category's type are included. A category with no transactions
    in the month has a count of 0, or 1 with ``compat``.
    """
    transactions_df = ledger.transactions_in_month(year, month)
    empty_count = 1 if compat else 0
    totals_df = totals_by_category(
        ledger.categories, transactions_df, entry_type, user_id, empty_count
    )
    return totals_df if entry_type == EACH else totals_df.drop("category_type")


def build_top_transactions_section(
    ledger: Ledger, year: int, month: int, user_id: int | None = None
) -> DataFrame:
    """Return each user's ten largest transactions of the month, with their category names."""
    transactions_df = filter_by_user(ledger.transactions_in_month(year, month), user_id)
    return largest_transactions(transactions_df, ledger.categories, ["user_id"]).select(
        "user_id",
        "transaction_id",
        "amount",
        "type",
        "transaction_date",
        "description",
        "category_name",
    )


def largest_transactions(
    transactions_df: DataFrame, categories_df: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    """Return the ten largest transactions per group, breaking ties by lowest id.

    Spark applies the limit in each task before the shuffle, so high-volume users cause no skew
    and only the top rows are joined to categories. Transactions with an unknown category must be
    excluded before ranking, so those few categories are found first, using only the distinct ids.
    """
    names_df = select_category_labels(categories_df).select(
        "category_id", "category_name"
    )
    unknown_ids_df = materialize(
        _unknown_categories(transactions_df, categories_df), "unknown-categories"
    )
    rank_window = Window.partitionBy(*partition_cols).orderBy(
        F.desc("amount"), "transaction_id"
    )
    return (
        transactions_df.join(unknown_ids_df, "category_id", "left_anti")
        .withColumn("_place", F.row_number().over(rank_window))
        .where(F.col("_place") <= TOP_TRANSACTIONS)
        .drop("_place")
        .join(names_df, "category_id")
    )


def _unknown_categories(
    transactions_df: DataFrame, categories_df: DataFrame
) -> DataFrame:
    """Return the category ids that transactions reference but ``categories_df`` lacks.

    Uses an aggregation because Spark would push an anti-join below the deduplication.
    """
    known_ids_df = categories_df.select("category_id", F.lit(True).alias("stored"))
    grouped_ids = union_all(
        [transactions_df.select("category_id"), known_ids_df]
    ).groupBy("category_id")
    return (
        grouped_ids.agg(F.count("stored").alias("stored"))
        .where("stored = 0")
        .drop("stored")
    )
