"""Validation of report arguments, run before any query plan is built."""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cashloom import errors
from cashloom.errors import ArgumentError
from cashloom.ledger import Ledger
from cashloom.scale.joins import skew_join


def require_user(ledger: Ledger, user_id: int | None) -> None:
    """Raise if the user does not exist. Inactive users are valid, and ``None`` means all users."""
    if user_id is not None and filter_by_user(ledger.users, user_id).isEmpty():
        raise ArgumentError(errors.UNKNOWN_USER)


def require_present(*arguments: object) -> None:
    if any(argument is None for argument in arguments):
        raise ArgumentError(errors.MISSING_ARGUMENT)


def require_range(start: date | str, end: date | str) -> tuple[date, date]:
    """Parse and validate an inclusive range of dates or ISO strings. The bounds may be equal."""
    require_present(start, end)
    start, end = _parse_date(start), _parse_date(end)
    if start > end:
        raise ArgumentError(errors.REVERSED_RANGE)
    return start, end


def require_month_start(cutoff: date) -> None:
    if cutoff.day != 1:
        raise ArgumentError("The cutoff must be the first day of a month")


def require_choice(value: str, allowed: Collection[str]) -> str:
    """Return the lowercased ``value``, or raise if it is not in ``allowed``."""
    require_present(value)
    if value.lower() not in allowed:
        raise ArgumentError(
            f"{errors.INVALID_CHOICE}: {value!r} is none of {', '.join(allowed)}"
        )
    return value.lower()


def filter_by_user(df: DataFrame, user_id: int | None) -> DataFrame:
    """Filter to one user's rows, or return all rows if ``user_id`` is ``None``."""
    return df if user_id is None else df.where(F.col("user_id") == user_id)


def filter_by_users(df: DataFrame, users: int | DataFrame | None) -> DataFrame:
    """Filter like ``filter_by_user``, but also accept a DataFrame of ``user_id`` values."""
    if isinstance(users, DataFrame):
        return skew_join(
            df, users.select("user_id").distinct(), ["user_id"], "left_semi"
        )
    return filter_by_user(df, users)


def sort_report(
    df: DataFrame, user_id: int | None, ordered: bool | None, *sort_keys: Column | str
) -> DataFrame:
    """Sort a report by user and ``sort_keys``. By default, only single-user reports are sorted."""
    should_sort = user_id is not None if ordered is None else ordered
    return df.orderBy("user_id", *sort_keys) if should_sort else df


def _parse_date(value: date | str) -> date:
    if isinstance(value, datetime):
        return value.date()
    try:
        return value if isinstance(value, date) else date.fromisoformat(value)
    except ValueError as error:
        raise ArgumentError(f"Not a date: {value!r}") from error
