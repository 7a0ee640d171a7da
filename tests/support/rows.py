"""Factories for row dictionaries with valid defaults, and helpers to convert them to tables."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from cashloom.schemas import AMOUNT, INPUT_TABLES, LEDGER_TABLES, TIME, Table

CREATED_AT = datetime(2025, 1, 1)
NOW = datetime(2025, 7, 1, 12)


def user(user_id, **values):
    return {
        "user_id": user_id,
        "username": f"user{user_id}",
        "email": f"user{user_id}@example.com",
        "full_name": f"User {user_id}",
        "registration_date": CREATED_AT,
        "is_active": True,
    } | values


def category(category_id, user_id=1, type="expense", **values):
    return {
        "category_id": category_id,
        "user_id": user_id,
        "name": f"Category {category_id}",
        "type": type,
        "created_at": CREATED_AT,
        "is_active": True,
    } | values


def transaction(
    transaction_id, category_id=1, amount="10.00", on="2025-01-15", **values
):
    return {
        "transaction_id": transaction_id,
        "user_id": 1,
        "category_id": category_id,
        "amount": amount,
        "transaction_date": on,
        "type": "expense",
        "created_at": on,
        "updated_at": on,
    } | values


def logged_insert(booked):
    return {
        "audit_id": booked["transaction_id"],
        "transaction_id": booked["transaction_id"],
        "user_id": booked["user_id"],
        "action_type": "INSERT",
        "new_amount": booked["amount"],
        "new_category_id": booked["category_id"],
        "action_timestamp": booked["created_at"],
        "changed_by": "system",
    }


def change(seq, op, transaction_id, **values):
    """Build a change record. Non-deletes default to the first household's salary category."""
    row = {} if op == "DELETE" else transaction(transaction_id, type="income")
    metadata = {"seq": seq, "op": op, "transaction_id": transaction_id}
    return row | metadata | {"changed_at": NOW, "changed_by": "clerk"} | values


def user_line(line_id, **values):
    defaults = user(f"_new{line_id}", registration_date="DEFAULT", is_active="DEFAULT")
    return defaults | {"line_id": line_id, "user_id": None, "received_at": NOW} | values


def category_line(line_id, **values):
    defaults = category(
        None, name=f"New {line_id}", created_at="DEFAULT", is_active="DEFAULT"
    )
    return defaults | {"line_id": line_id, "received_at": NOW} | values


def transaction_line(line_id, **values):
    metadata = {
        "line_id": line_id,
        "statement_id": 1,
        "received_at": NOW,
        "submitted_by": "clerk",
    }
    return transaction(None, type="income") | metadata | values


def delete_request(request_id, **ids):
    return {
        "request_id": request_id,
        "requested_at": NOW,
        "requested_by": "clerk",
    } | ids


def report_request(request_id, report, user_id=1, **arguments):
    metadata = {
        "request_id": request_id,
        "report": report,
        "user_id": user_id,
        "requested_at": NOW,
    }
    return metadata | arguments


def create_arrow_table(table: Table, rows) -> pa.Table:
    """Build an Arrow table, parsing timestamp and amount strings. Missing columns are null."""
    parsers = dict.fromkeys(table.columns_of(TIME), datetime.fromisoformat)
    parsers |= dict.fromkeys(table.columns_of(AMOUNT), Decimal)

    def parse_value(name, value):
        return (
            parsers[name](value)
            if name in parsers and isinstance(value, str)
            else value
        )

    records = [
        {name: parse_value(name, row.get(name)) for name in table.columns}
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(table.schema))


def create_df(spark, table: Table, rows):
    return spark.createDataFrame(create_arrow_table(table, rows), table.schema)


def write_tables(output_dir: Path, tables) -> str:
    """Write all eleven tables as Parquet. Tables that are not provided are written empty."""
    for table in (*LEDGER_TABLES, *INPUT_TABLES):
        pq.write_table(
            create_arrow_table(table, tables.get(table, [])),
            output_dir / f"{table.name}.parquet",
        )
    return str(output_dir)
