"""Exact arithmetic on amounts. Amounts are positive, and the entry type determines the sign."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cashloom.schemas import EXPENSE, INCOME, TOTAL

CASH_FLOW_COLUMNS = ("income", "expense", "net_balance")


def signed_amount(amount: str = "amount", entry_type: str = "type") -> Column:
    """Return the amount unchanged for income and negated otherwise."""
    value = F.col(amount)
    return F.when(F.col(entry_type) == INCOME, value).otherwise(-value)


def amount_for_type(
    target_type: str, amount: str = "amount", entry_type: str = "type"
) -> Column:
    """Return the amount for entries of ``target_type`` and null otherwise."""
    return F.when(F.col(entry_type) == target_type, F.col(amount))


def total_or_zero(value: Column | str) -> Column:
    """Coalesce a null total to zero and cast it to the ``TOTAL`` type."""
    return F.coalesce(value, F.lit(0)).cast(TOTAL)


def count_or_zero(count: Column | str) -> Column:
    """Coalesce a null count, such as one from an outer join or empty sum, to zero."""
    return F.coalesce(count, F.lit(0))


def total(value: Column | str) -> Column:
    """Sum monetary values, returning zero if there are no non-null values."""
    return total_or_zero(F.sum(value))


def cash_flow_totals(aliases: tuple[str, str, str] = CASH_FLOW_COLUMNS) -> list[Column]:
    """Return income, expense and net aggregates over the ``amount`` and ``type`` columns."""
    values = (amount_for_type(INCOME), amount_for_type(EXPENSE), signed_amount())
    return [
        total(value).alias(alias) for value, alias in zip(values, aliases, strict=True)
    ]


def safe_divide(numerator: str, denominator: str) -> Column:
    """Return ``numerator / denominator`` as an unrounded double, or null on division by zero."""
    return F.try_divide(
        F.col(numerator).cast("double"), F.col(denominator).cast("double")
    )


def income_first_sort_key(entry_type: str) -> Column:
    """Return a sort key that puts income before expense, unlike alphabetical order."""
    return F.col(entry_type) != INCOME
