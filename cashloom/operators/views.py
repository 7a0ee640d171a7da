"""The six standard ledger reports and their registration as SQL views.

User metrics are attributed to the transaction's user; category metrics are attributed to the
category's owner. Inactive users and categories are included, and subcategories are not rolled up
into their parents. Transactions are always aggregated before joining to users or categories, so
high-volume keys do not skew the join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cashloom.functions import money
from cashloom.functions.periods import year_and_month
from cashloom.functions.text import alphabetical
from cashloom.ledger import Ledger
from cashloom.operators.arguments import sort_report, require_choice
from cashloom.scale.windows import filter_top_k
from cashloom.schemas import (
    CATEGORIES,
    ENTRY_TYPES,
    EXPENSE,
    INCOME,
    LEDGER_TABLES,
    TRANSACTIONS,
    USERS,
)

TOP_CATEGORIES = 3
USER_MONTH = ["user_id", "year", "month"]
CATEGORY_USAGE_KEYS = [*USER_MONTH, "type", "category_id"]
MONTH_TOTALS = ("total_income", "total_expense", "net_balance")
CATEGORY_COUNTS = {
    INCOME: "income_categories_count",
    EXPENSE: "expense_categories_count",
}
SHORT_TABLE_NAMES = {
    USERS: "users",
    CATEGORIES: "categories",
    TRANSACTIONS: "transactions",
}


def select_category_labels(categories: DataFrame) -> DataFrame:
    """Select each category's owner, id, ``category_name`` and ``category_type`` for reports."""
    return categories.select(
        "user_id",
        "category_id",
        F.col("name").alias("category_name"),
        F.col("type").alias("category_type"),
    )


def amount_and_count() -> list[Column]:
    """Return aggregate expressions for ``total_amount`` and ``transaction_count``."""
    return [
        F.sum("amount").alias("total_amount"),
        F.count("*").alias("transaction_count"),
    ]


def lifetime_totals() -> list[Column]:
    """Return aggregate expressions for the balance and each type's sum (null if it has no rows)."""
    return [
        F.sum(money.signed_amount()).alias("current_balance"),
        F.sum(money.amount_for_type(INCOME)).alias("lifetime_income"),
        F.sum(money.amount_for_type(EXPENSE)).alias("lifetime_expense"),
    ]


def monthly_category_usage(transactions: DataFrame) -> DataFrame:
    """Sum ``amount`` by user, month, type and category."""
    with_month = transactions.select("*", *year_and_month("transaction_date"))
    return with_month.groupBy(CATEGORY_USAGE_KEYS).agg(F.sum("amount").alias("amount"))


def monthly_aggregates() -> list[Column]:
    """Return aggregates over ``monthly_category_usage``: totals and category counts by type."""
    counts = [
        F.count_if(F.col("type") == t).alias(name)
        for t, name in CATEGORY_COUNTS.items()
    ]
    return [*money.cash_flow_totals(MONTH_TOTALS), *counts]


def monthly_summary(ledger: Ledger, ordered: bool = False) -> DataFrame:
    """Return income, expense, net and the number of categories used, per user and month.

    A user without transactions has one row with a null month and net, and zeros elsewhere.
    """
    totals = (
        monthly_category_usage(ledger.transactions)
        .groupBy(USER_MONTH)
        .agg(*monthly_aggregates())
    )
    zero_filled = {
        name: money.total_or_zero(name) for name in ("total_income", "total_expense")
    }
    zero_filled |= {
        name: money.count_or_zero(name) for name in CATEGORY_COUNTS.values()
    }
    summary = (
        _usernames(ledger).join(totals, "user_id", "left").withColumns(zero_filled)
    )
    return sort_report(summary, None, ordered, F.desc("year"), F.desc("month"))


def monthly_category_summary(
    ledger: Ledger, compat: bool = False, ordered: bool = False
) -> DataFrame:
    """Return the total amount and transaction count per category and month.

    An unused category has one row with a null month and total, and a count of 0 (1 with
    ``compat``).
    """
    by_month = ledger.transactions.groupBy(
        "category_id", *year_and_month("transaction_date")
    )
    categories = _usernames(ledger).join(
        select_category_labels(ledger.categories), "user_id"
    )
    summary = categories.join(
        by_month.agg(*amount_and_count()), "category_id", "left"
    ).select(
        *categories.columns,
        "year",
        "month",
        "total_amount",
        F.coalesce("transaction_count", F.lit(1 if compat else 0)).alias(
            "transaction_count"
        ),
    )
    descending_keys = map(F.desc, ["year", "month", "total_amount"])
    sort_keys = [
        money.income_first_sort_key("category_type"),
        *descending_keys,
        "category_id",
    ]
    return sort_report(summary, None, ordered, *sort_keys)


def user_balances(ledger: Ledger) -> DataFrame:
    """Return each user's balance and lifetime income and expense.

    A user without transactions has a balance of 0 and null lifetime totals.
    """
    totals = ledger.transactions.groupBy("user_id").agg(*lifetime_totals())
    return (
        ledger.users.select("user_id", "username", "full_name")
        .join(totals, "user_id", "left")
        .withColumn("current_balance", money.total_or_zero("current_balance"))
    )


def top_categories(
    ledger: Ledger, entry_type: str, k: int = TOP_CATEGORIES
) -> DataFrame:
    """Return each user's top ``k`` categories of the given type, ranked by all-time total.

    Ties are kept. Unused categories have a null total and tie for the last rank.
    """
    entry_type = require_choice(entry_type, ENTRY_TYPES)
    totals = ledger.transactions.groupBy("category_id").agg(
        F.sum("amount").alias("total_amount")
    )
    candidates = select_category_labels(
        ledger.categories.where(F.col("type") == entry_type)
    )
    candidates = candidates.join(totals, "category_id", "left")
    top_k = filter_top_k(candidates, ["user_id"], "total_amount", k, "category_rank")
    return _usernames(ledger).join(top_k.drop("category_type"), "user_id")


def category_hierarchy(ledger: Ledger, ordered: bool = False) -> DataFrame:
    """Return each category with its owner and direct parent. Parent columns are null for roots."""
    parents = ledger.categories.select(
        F.col("category_id").alias("parent_category_id"),
        F.col("name").alias("parent_category_name"),
        F.col("type").alias("parent_category_type"),
    )
    children = ledger.categories.select(
        F.col("parent_category_id").alias("named_parent"),
        F.col("category_id").alias("child_category_id"),
        F.col("name").alias("child_category_name"),
        "user_id",
    )
    # Most categories are roots. Use their own id as the join key to avoid null-key skew.
    join_key = F.coalesce("named_parent", "child_category_id")
    is_parent = (join_key == F.col("parent_category_id")) & F.col(
        "named_parent"
    ).isNotNull()
    hierarchy = (
        children.join(parents, is_parent, "left")
        .join(_usernames(ledger), "user_id")
        .select(
            *parents.columns,
            "child_category_id",
            "child_category_name",
            "user_id",
            "username",
        )
    )
    sort_keys = map(alphabetical, ["parent_category_name", "child_category_name"])
    return sort_report(hierarchy, None, ordered, *sort_keys, "child_category_id")


def register_views(ledger: Ledger) -> None:
    """Register the four tables and six reports as temporary views in the ledger's session."""
    views = {table.name: ledger.table(table) for table in LEDGER_TABLES}
    views |= {name: ledger.table(table) for table, name in SHORT_TABLE_NAMES.items()}
    views |= {
        "monthly_summary": monthly_summary(ledger),
        "monthly_category_summary": monthly_category_summary(ledger),
        "user_balances": user_balances(ledger),
        "top_expense_categories": top_categories(ledger, EXPENSE),
        "top_income_categories": top_categories(ledger, INCOME),
        "category_hierarchy": category_hierarchy(ledger),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def _usernames(ledger: Ledger) -> DataFrame:
    return ledger.users.select("user_id", "username")
