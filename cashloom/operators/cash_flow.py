"""Income, expense and net per day, week or month, with the gaps filled."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cashloom.functions import money
from cashloom.functions.periods import GRANULARITIES, date_literal
from cashloom.ledger import Ledger
from cashloom.operators import arguments
from cashloom.scale.series import fill_gaps
from cashloom.schemas import TOTAL


def booking_calendar(transactions: DataFrame) -> DataFrame:
    """Return the transaction count for every ``date`` from the first transaction to the last."""
    daily_counts = transactions.groupBy(
        F.to_date("transaction_date").alias("date")
    ).count()
    date_range = daily_counts.agg(F.sequence(F.min("date"), F.max("date")).alias("all"))
    date_spine = date_range.select(F.explode("all").alias("date"))
    return date_spine.join(daily_counts, "date", "left").select(
        "date", money.count_or_zero("count").alias("transaction_count")
    )


def get_balance_over_time(
    ledger: Ledger,
    granularity: str,
    start: date | str,
    end: date | str,
    user_id: int | None = None,
    compat: bool = False,
    ordered: bool | None = None,
) -> DataFrame:
    """Return income, expense and net per period (not a running balance), for one user or all.

    Weeks run from Sunday to Saturday. The first and last week or month are clipped to the range.
    With ``compat`` they are aggregated in full, and every sum is multiplied by the number of the
    period's days within the range.
    """
    grain = GRANULARITIES[arguments.require_choice(granularity, GRANULARITIES)]
    arguments.require_user(ledger, user_id)
    start, end = arguments.require_range(start, end)
    date_range = grain.whole_periods(start, end) if compat else (start, end)

    transactions = arguments.filter_by_user(
        ledger.transactions_between(*date_range), user_id
    )
    by_period = transactions.groupBy(
        "user_id", grain.index("transaction_date").alias("index")
    )
    users = arguments.filter_by_user(ledger.users, user_id).select("user_id")
    sparse = users.join(by_period.agg(*money.cash_flow_totals()), "user_id", "left")
    range_start = date_literal(start)
    range_end = date_literal(end)
    dense = fill_gaps(
        sparse,
        ["user_id"],
        money.CASH_FLOW_COLUMNS,
        grain.index(range_start),
        grain.index(range_end),
    )

    period_start = F.greatest(grain.first_day(F.col("index")), range_start)
    period_end = F.least(grain.last_day(F.col("index")), range_end)
    if grain.unit == "day":
        period_columns = [period_start.alias("period")]
    else:
        period_columns = [
            grain.label(period_start).alias("period"),
            period_start.alias(f"{grain.unit}_start"),
            period_end.alias(f"{grain.unit}_end"),
        ]
    series = dense.select(
        "user_id",
        *period_columns,
        *cash_flow_aggregates(period_start, period_end, compat),
    )
    return arguments.sort_report(series, user_id, ordered, "period")


def cash_flow_aggregates(
    period_start: Column, period_end: Column, compat: bool
) -> list[Column]:
    """Return a period's income, expense and net columns, with nulls replaced by zero.

    With ``compat``, each is multiplied by the number of days in the period.
    """
    totals = {name: money.total_or_zero(name) for name in money.CASH_FLOW_COLUMNS}
    if compat:
        n_days = F.datediff(period_end, period_start) + 1
        totals = {name: (total * n_days).cast(TOTAL) for name, total in totals.items()}
    return [total.alias(name) for name, total in totals.items()]
