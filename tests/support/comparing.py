"""Helpers for inspecting DataFrames and comparing them with reference SQL results."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from cashloom.schemas import INPUT_TABLES, LEDGER_TABLES


def format_rows(df: DataFrame, *columns: str) -> list[str]:
    """Return each row as a space-separated string, preserving row order."""
    return [" ".join(map(str, row)) for row in df.select(*columns or ["*"]).collect()]


def collect_sorted_values(df: DataFrame, column: str) -> list:
    return sorted(row[column] for row in df.select(column).collect())


def assert_table(df: DataFrame, expected_types: str, expected_rows: str) -> None:
    """Assert that the column types and rows (one per line) match, ignoring row order.

    ``amount`` and ``total`` are aliases for the two decimal types, and ``time`` for ``timestamp_ntz``.
    """
    type_aliases = {
        "decimal(12,2)": "amount",
        "decimal(22,2)": "total",
        "timestamp_ntz": "time",
    }
    assert [
        type_aliases.get(dtype, dtype) for _, dtype in df.dtypes
    ] == expected_types.split()
    assert sorted(format_rows(df)) == sorted(
        line.strip() for line in expected_rows.strip().splitlines()
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action, it reflects adaptive query execution."""
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(data_dir: str | Path, statement: str, **named_dfs: DataFrame) -> pa.Table:
    """Run SQL in DuckDB against the Parquet tables in ``data_dir`` and the named DataFrames."""
    with duckdb.connect() as connection:
        for table in (*LEDGER_TABLES, *INPUT_TABLES):
            connection.execute(
                f"CREATE VIEW {table.name} AS FROM '{data_dir}/{table.name}.parquet'"
            )
        for name, df in named_dfs.items():
            connection.register(name, df.toArrow())
        return pa.table(connection.sql(statement))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names and rows match, counting duplicates and ignoring row order."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names, (
        actual.schema,
        expected.schema,
    )
    actual_counts = _count_row_occurrences(actual)
    expected_counts = _count_row_occurrences(expected)
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not unexpected and not missing
    ), f"surplus: {unexpected[:3]}\nmissing: {missing[:3]}"


def _count_row_occurrences(table: pa.Table) -> Counter:
    return Counter(
        tuple(map(_normalize_value, row.values())) for row in table.to_pylist()
    )


def _normalize_value(value):
    """Round floats to 11 significant digits to tolerate rounding error; leave other values as is."""
    return float(f"{value:.11g}") if isinstance(value, float) else value
