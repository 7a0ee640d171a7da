"""Reconcile report discrepancies caused by late entries, cross-user categories and duplicates."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from cashloom.functions import money
from cashloom.functions.periods import year_and_month
from cashloom.functions.text import folded, lower_trim
from cashloom.ledger import Ledger
from cashloom.operators.views import select_category_labels
from cashloom.scale.joins import skew_join
from cashloom.schemas import TOTAL

_DEDUP_KEYS = ["user_id", "category_id", "type", "amount", "transaction_day"]


def late_entry_restatements(transactions_df: DataFrame) -> DataFrame:
    """Return user-months with late-arriving transactions, with the month-end and current net."""
    days_late = F.datediff("created_at", F.last_day("transaction_date"))
    is_late = days_late > 0
    return (
        transactions_df.groupBy("user_id", *year_and_month("transaction_date"))
        .agg(
            F.count_if(is_late).alias("late_count"),
            F.max(days_late).alias("max_days_late"),
            money.total(F.when(~is_late, money.signed_amount())).alias("net_at_close"),
            money.total(F.when(is_late, money.signed_amount())).alias("late_net"),
            money.total(money.signed_amount()).alias("net_now"),
        )
        .where(F.col("late_count") > 0)
    )


def ownership_reconciliation(ledger: Ledger) -> DataFrame:
    """Reconcile the net of each user's transactions with the net of the categories they own.

    ``category_net = booked_net - booked_elsewhere + booked_by_others + type_drift``, where
    ``type_drift`` comes from transactions whose type differs from their category's.
    """
    owners_df = select_category_labels(ledger.categories).withColumnRenamed(
        "user_id", "owner_id"
    )
    grouped = ledger.transactions.groupBy("user_id", "category_id", "type")
    amounts_df = grouped.agg(F.sum("amount").alias("amount")).join(
        owners_df, "category_id"
    )
    # Explode each total into two rows: one for the transacting user, one for the category owner.
    exploded_df = amounts_df.select(
        F.posexplode(F.array("user_id", "owner_id")).alias("side", "user_id"),
        (F.col("user_id") != F.col("owner_id")).alias("shared"),
        money.signed_amount().alias("net"),
        money.signed_amount(entry_type="category_type").alias("net_by_category"),
    )
    is_user_row = F.col("side") == 0
    is_owner_row = F.col("side") == 1
    is_cross_user = F.col("shared")
    net = F.col("net")
    net_by_category = F.col("net_by_category")
    metrics = {
        "booked_net": F.when(is_user_row, net),
        "booked_elsewhere": F.when(is_user_row & is_cross_user, net),
        "booked_by_others": F.when(is_owner_row & is_cross_user, net),
        "type_drift": F.when(is_owner_row, net_by_category - net),
        "category_net": F.when(is_owner_row, net_by_category),
    }
    totals_df = exploded_df.groupBy("user_id").agg(
        *(F.sum(expr).alias(name) for name, expr in metrics.items())
    )
    return ledger.users.join(totals_df, "user_id", "left").select(
        "user_id", *(money.total_or_zero(name).alias(name) for name in metrics)
    )


def remap_cross_user_transactions(ledger: Ledger) -> DataFrame:
    """Remap transactions in another user's category to the transacting user's matching category.

    Categories match on type and name, ignoring case and accents. Unmatched rows are dropped.
    """
    categories_df = ledger.categories.select(
        "category_id", "user_id", "type", folded("name")
    )
    categories_df = categories_df.toDF(
        "category_id", "owner_id", "category_type", "name"
    )
    targets = categories_df.groupBy(
        F.col("owner_id").alias("user_id"), "category_type", "name"
    )
    targets = targets.agg(F.min("category_id").alias("home_id"))
    joined_df = ledger.transactions.join(categories_df, "category_id")
    cross_user_df = joined_df.where(F.col("user_id") != F.col("owner_id"))
    matched_df = skew_join(
        cross_user_df, targets, ["user_id", "category_type", "name"], "inner"
    )
    return matched_df.withColumn("category_id", F.col("home_id")).select(
        ledger.transactions.columns
    )


def duplicate_entries(transactions_df: DataFrame) -> DataFrame:
    """Find duplicate transaction groups, ignoring id, time of day and description case or padding.

    ``excess_amount`` is the amount by which the duplicates inflate the reports.
    """
    entry_count = F.col("entry_count")
    return (
        _group_by_dedup_keys(transactions_df)
        .agg(
            F.min("transaction_id").alias("first_transaction_id"),
            F.max("transaction_id").alias("last_transaction_id"),
            F.count("*").alias("entry_count"),
        )
        .where(entry_count > 1)
        .select(
            "first_transaction_id",
            "last_transaction_id",
            *_DEDUP_KEYS,
            entry_count,
            (F.col("amount") * (entry_count - 1)).cast(TOTAL).alias("excess_amount"),
        )
    )


def find_redundant_entries(transactions_df: DataFrame) -> DataFrame:
    """Return all transactions in each ``duplicate_entries`` group except the lowest id."""
    originals_df = _group_by_dedup_keys(transactions_df).agg(
        F.min("transaction_id").alias("transaction_id")
    )
    return transactions_df.join(originals_df, "transaction_id", "left_anti")


def _group_by_dedup_keys(transactions_df: DataFrame) -> GroupedData:
    dated_df = transactions_df.withColumn(
        "transaction_day", F.to_date("transaction_date")
    )
    return dated_df.groupBy(
        *_DEDUP_KEYS, lower_trim(F.coalesce("description", F.lit("")))
    )
