"""Per-user balance history at transaction, daily and monthly granularity."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cashloom.functions import money
from cashloom.functions.periods import month_index, month_start, year_month
from cashloom.scale.series import fill_gaps
from cashloom.scale.windows import OrderedGroups, running_sum
from cashloom.schemas import TOTAL


def running_balance(transactions_df: DataFrame) -> DataFrame:
    """Return each transaction with its position in the user's history and the resulting balance."""
    order_cols = ["transaction_date", "transaction_id"]
    user_groups = OrderedGroups.of(
        transactions_df, ["user_id"], order_cols, "transaction_id"
    )
    entries_df = transactions_df.select(
        "user_id", *order_cols, money.signed_amount().alias("signed_amount")
    )
    balances_df = user_groups.scan(
        entries_df,
        position=running_sum(F.lit(1)),
        balance=running_sum(F.col("signed_amount")),
    )
    return balances_df.select(
        "transaction_id",
        "user_id",
        "position",
        "transaction_date",
        "signed_amount",
        F.col("balance").cast(TOTAL).alias("balance_after"),
    )


def monthly_trends(transactions_df: DataFrame) -> DataFrame:
    """Return each user's gap-filled monthly closing balance, net changes and savings rate."""
    by_month = transactions_df.groupBy(
        "user_id", month_index("transaction_date").alias("index")
    )
    index = F.col("index")
    monthly_df = fill_gaps(
        by_month.agg(*money.cash_flow_totals()),
        ["user_id"],
        money.CASH_FLOW_COLUMNS,
        index,
        index,
    )
    monthly_df = monthly_df.withColumns(
        {name: money.total_or_zero(name) for name in money.CASH_FLOW_COLUMNS}
    )
    user_window = Window.partitionBy("user_id").orderBy(index)

    def compute_change(lag_months: int) -> Column:
        return (
            F.col("net_balance") - F.lag("net_balance", lag_months).over(user_window)
        ).cast(TOTAL)

    return monthly_df.select(
        "user_id",
        year_month(month_start(index)).alias("period"),
        *money.CASH_FLOW_COLUMNS,
        F.sum("net_balance").over(user_window).cast(TOTAL).alias("closing_balance"),
        compute_change(1).alias("change_on_month"),
        compute_change(12).alias("change_on_year"),
        money.safe_divide("net_balance", "income").alias("savings_rate"),
    )


def overdraft_spells(transactions_df: DataFrame) -> DataFrame:
    """Find periods of consecutive days on which a user's closing balance is negative.

    Only days with transactions are evaluated, with at most one row per user per day. A period
    ends the day before the balance recovers; ``end_date`` and ``days`` are null if it never does.
    """
    by_day = transactions_df.groupBy(
        "user_id", F.to_date("transaction_date").alias("day")
    )
    user_window = Window.partitionBy("user_id").orderBy("day")
    daily_balances_df = by_day.agg(F.sum(money.signed_amount()).alias("net")).select(
        "user_id",
        "day",
        F.sum("net").over(user_window).cast(TOTAL).alias("balance"),
        F.date_sub(F.lead("day").over(user_window), 1).alias("holds_through"),
    )
    is_overdrawn = F.col("balance") < 0
    return (
        daily_balances_df.withColumn(
            "spell", F.count_if(~is_overdrawn).over(user_window)
        )
        .where(is_overdrawn)
        .groupBy("user_id", "spell")
        .agg(
            F.min("day").alias("start_date"),
            F.max_by("holds_through", "day").alias("end_date"),
            F.min(F.struct("balance", "day")).alias("lowest"),
        )
        .select(
            "user_id",
            "start_date",
            "end_date",
            (F.datediff("end_date", "start_date") + 1).alias("days"),
            F.col("lowest.balance").alias("lowest_balance"),
            F.col("lowest.day").alias("lowest_date"),
        )
    )
