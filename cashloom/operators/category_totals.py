"""Totals per category over a date range."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashloom.functions import money
from cashloom.functions.periods import timestamp_literal
from cashloom.ledger import Ledger
from cashloom.operators import arguments
from cashloom.operators.views import amount_and_count, select_category_labels
from cashloom.scale.joins import prefilter
from cashloom.schemas import ENTRY_TYPES

BOTH, EACH = "both", "each"
TYPE_CHOICES = (*ENTRY_TYPES, BOTH)


def get_category_totals(
    ledger: Ledger,
    start: date | str,
    end: date | str,
    entry_type: str = BOTH,
    user_id: int | None = None,
    compat: bool = False,
    ordered: bool | None = None,
) -> DataFrame:
    """Return each category's total and count from ``start`` through ``end``, including zeros.

    For ``income`` or ``expense``, both the category and the transaction must have that type.
    ``each`` computes those two results in one pass, and ``both`` ignores the transaction type.
    With ``compat``, the range ends at the first instant of ``end`` instead of its last.
    """
    entry_type = arguments.require_choice(entry_type, (*TYPE_CHOICES, EACH))
    arguments.require_user(ledger, user_id)
    start, end = arguments.require_range(start, end)
    transactions = ledger.transactions_between(start, end)
    if compat:
        transactions = transactions.where(
            F.col("transaction_date") <= timestamp_literal(end)
        )
    totals = totals_by_category(ledger.categories, transactions, entry_type, user_id)
    sort_keys = [
        money.income_first_sort_key("category_type"),
        F.desc("total_amount"),
        "category_id",
    ]
    return arguments.sort_report(totals, user_id, ordered, *sort_keys)


def totals_by_category(
    categories: DataFrame,
    transactions: DataFrame,
    entry_type: str,
    owner_id: int | None,
    default_count: int = 0,
) -> DataFrame:
    """Aggregate transactions for each category of a type, regardless of the transaction's user."""
    join_keys = ["category_id"]
    if entry_type != BOTH:
        type_filter = F.col("type").isin(
            list(ENTRY_TYPES) if entry_type == EACH else entry_type
        )
        categories = categories.where(type_filter)
        transactions = transactions.where(type_filter).withColumnRenamed(
            "type", "category_type"
        )
        join_keys.append("category_type")
    categories = select_category_labels(arguments.filter_by_user(categories, owner_id))
    if owner_id is not None:
        transactions = prefilter(transactions, categories.select("category_id"))
    totals = transactions.groupBy(join_keys).agg(*amount_and_count())
    return categories.join(totals, join_keys, "left").select(
        *categories.columns,
        money.total_or_zero("total_amount").alias("total_amount"),
        F.coalesce("transaction_count", F.lit(default_count)).alias(
            "transaction_count"
        ),
    )
