"""Basic lookup and profiling queries on the ledger tables."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cashloom.ledger import Ledger
from cashloom.operators.arguments import filter_by_users
from cashloom.scale.joins import union_all
from cashloom.scale.windows import OrderedGroups, rank_descending
from cashloom.schemas import AUDIT_LOG, CATEGORIES, TRANSACTIONS, USERS
from cashloom.sources.workspace import materialize

TABLE_TITLES = {
    USERS: "Users",
    CATEGORIES: "Categories",
    TRANSACTIONS: "Transactions",
    AUDIT_LOG: "Audit Log",
}


def table_counts(ledger: Ledger) -> DataFrame:
    """Return the row count of each of the four ledger tables."""
    return union_all(
        ledger.table(table).select(
            F.lit(title).alias("table_name"), F.count("*").alias("record_count")
        )
        for table, title in TABLE_TITLES.items()
    )


def column_profile(ledger: Ledger) -> DataFrame:
    """Return the required flag, row count and null count for each column of the four tables."""
    profiles = []
    for table in TABLE_TITLES:
        column_stats = [
            F.struct(
                F.lit(table.name).alias("table_name"),
                F.lit(name).alias("column_name"),
                F.lit(name in table.required).alias("required"),
                F.count("*").alias("row_count"),
                (F.count("*") - F.count(name)).alias("null_count"),
            )
            for name in table.columns
        ]
        stats_df = ledger.table(table).agg(F.array(column_stats).alias("columns"))
        profiles.append(stats_df.select(F.inline("columns")))
    return union_all(profiles)


def recent_audit(ledger: Ledger, n: int = 10) -> DataFrame:
    """Return the latest ``n`` audit entries, numbered from 1, breaking ties by highest id."""
    newest_first = [F.desc("action_timestamp"), F.desc("audit_id")]
    latest_df = ledger.audit_log.orderBy(newest_first).limit(n)
    return latest_df.withColumn(
        "position", F.row_number().over(Window.orderBy(newest_first))
    )


def user_categories(ledger: Ledger, users: int | DataFrame) -> DataFrame:
    """Return all categories for one user, or for every ``user_id`` in a DataFrame."""
    return filter_by_users(ledger.categories, users)


def user_transactions(ledger: Ledger, users: int | DataFrame) -> DataFrame:
    """Return all transactions for one user (newest first), or for every ``user_id`` in a DataFrame.

    ``position`` ranks each user's transactions by date descending; ties share a rank.
    """
    transactions_df = filter_by_users(ledger.transactions, users)
    if isinstance(users, DataFrame):
        transactions_df = materialize(transactions_df, "histories")
    user_groups = OrderedGroups.of(
        transactions_df, ["user_id"], ["transaction_date"], "transaction_id"
    )
    ranked_df = user_groups.scan(transactions_df, position=rank_descending())
    if isinstance(users, DataFrame):
        return ranked_df
    return ranked_df.orderBy("position", "transaction_id")
