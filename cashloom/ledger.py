"""The ledger interface used by the operators: four lazily opened DataFrames."""

from __future__ import annotations

import calendar
from collections.abc import Callable
from datetime import MAXYEAR, MINYEAR, date
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashloom.functions.periods import in_date_range, year_and_month, year_month
from cashloom.schemas import (
    AUDIT_LOG,
    CATEGORIES,
    MONTH_PARTITION_COLUMN,
    TRANSACTIONS,
    USERS,
    Table,
)

# The audit log is also checked for transaction ids, because it retains deleted ones.
_TABLES_BY_ID_COLUMN = {
    "user_id": [USERS],
    "category_id": [CATEGORIES],
    "transaction_id": [TRANSACTIONS, AUDIT_LOG],
    "audit_id": [AUDIT_LOG],
}


class Ledger:
    """An immutable view of users, categories, transactions and the audit log."""

    def __init__(
        self,
        open_table: Callable[[Table], DataFrame],
        retired_ids: DataFrame | None = None,
        get_max: Callable[[Table, str], int | None] | None = None,
    ):
        """``retired_ids`` has the ``column_name`` and ``id`` of deleted rows recorded nowhere else.

        ``get_max`` returns a column's maximum, for sources that can provide it without a scan.
        """
        self._open = cache(open_table)
        self.retired_ids = retired_ids
        self._highest = get_max or (
            lambda table, column: _highest(self._open(table), column)
        )

    @classmethod
    def of(
        cls,
        users: DataFrame,
        categories: DataFrame,
        transactions: DataFrame,
        audit_log: DataFrame,
    ) -> Ledger:
        """Create a ledger over DataFrames from any source, such as catalog tables."""
        tables = {
            USERS: users,
            CATEGORIES: categories,
            TRANSACTIONS: transactions,
            AUDIT_LOG: audit_log,
        }
        return cls(tables.__getitem__)

    def table(self, table: Table) -> DataFrame:
        """Return one of the four tables, with exactly its declared columns."""
        df = self._open(table)
        return df if df.columns == table.columns else df.select(table.columns)

    @property
    def users(self) -> DataFrame:
        return self.table(USERS)

    @property
    def categories(self) -> DataFrame:
        return self.table(CATEGORIES)

    @property
    def transactions(self) -> DataFrame:
        return self.table(TRANSACTIONS)

    @property
    def audit_log(self) -> DataFrame:
        return self.table(AUDIT_LOG)

    def transactions_between(self, start: date, end: date) -> DataFrame:
        """Return transactions dated from ``start`` to ``end``, including all of both days.

        If transactions are partitioned by month, only the matching partitions are read.
        """
        df = self._open(TRANSACTIONS).where(
            in_date_range("transaction_date", start, end)
        )
        if MONTH_PARTITION_COLUMN in df.columns:
            start_month, end_month = (
                day.year * 100 + day.month for day in (start, end)
            )
            df = df.where(F.col(MONTH_PARTITION_COLUMN).between(start_month, end_month))
        return df.select(TRANSACTIONS.columns)

    def transactions_in_month(self, year: int, month: int) -> DataFrame:
        """Return transactions dated in a calendar month, or no rows if the month is invalid."""
        if not (MINYEAR <= year <= MAXYEAR and 1 <= month <= 12):
            return self.transactions.where(F.lit(False))
        return self.transactions_between(
            date(year, month, 1), _last_day_of_month(year, month)
        )

    def transactions_in_months(self, periods: DataFrame) -> DataFrame:
        """Return transactions in any ``year`` and ``month`` of ``periods``, adding those columns.

        The distinct months, bounded in number by the calendar, are pushed down as scan filters.
        """
        valid_periods = periods.where(
            F.col("year").between(MINYEAR, MAXYEAR) & F.col("month").between(1, 12)
        )
        months = sorted(valid_periods.select("year", "month").distinct().collect())
        df = self._open(TRANSACTIONS)
        is_partitioned = MONTH_PARTITION_COLUMN in df.columns
        month_key = (
            F.col(MONTH_PARTITION_COLUMN)
            if is_partitioned
            else year_month("transaction_date")
        )
        df = df.where(month_key.isin([year * 100 + month for year, month in months]))
        if months:
            date_range = date(*months[0], 1), _last_day_of_month(*months[-1])
            df = df.where(in_date_range("transaction_date", *date_range))
        return df.select(*TRANSACTIONS.columns, *year_and_month("transaction_date"))

    def highest_id(self, column: str) -> int:
        """Return the highest id the ledger has ever held in ``column``, or 0 if there is none."""
        max_ids = [
            self._highest(table, column) for table in _TABLES_BY_ID_COLUMN[column]
        ]
        if self.retired_ids is not None:
            max_ids.append(
                _highest(self.retired_ids.where(F.col("column_name") == column), "id")
            )
        return _max_id(*max_ids) or 0

    def with_table(self, table: Table, df: DataFrame) -> Ledger:
        """Return a new ledger with ``table`` replaced by ``df``."""
        return Ledger(lambda t: df if t is table else self._open(t), self.retired_ids)

    def with_rows(self, table: Table, df: DataFrame) -> Ledger:
        """Return a new ledger with ``df`` appended to ``table``."""

        def get_max(queried_table: Table, column: str) -> int | None:
            appended_max = _highest(df, column) if queried_table is table else None
            return _max_id(self._highest(queried_table, column), appended_max)

        updated = self.with_table(
            table, self.table(table).unionByName(df.select(table.columns))
        )
        return Ledger(updated._open, self.retired_ids, get_max)


def _highest(df: DataFrame, column: str) -> int | None:
    return df.agg(F.max(column)).first()[0]


def _max_id(*ids: int | None) -> int | None:
    return max((value for value in ids if value is not None), default=None)


def _last_day_of_month(year: int, month: int) -> date:
    return date(year, month, calendar.monthrange(year, month)[1])
