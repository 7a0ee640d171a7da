"""Schema definitions for the four ledger tables and the seven input tables."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
NUMBER = IntegerType()
TEXT = StringType()
FLAG = BooleanType()
DAY = DateType()
TIME = TimestampNTZType()
AMOUNT = DecimalType(12, 2)
TOTAL = DecimalType(22, 2)

INCOME, EXPENSE = "income", "expense"
ENTRY_TYPES = (INCOME, EXPENSE)
INSERT = "INSERT"
UPDATE = "UPDATE"
DELETE = "DELETE"
ACTIONS = (INSERT, UPDATE, DELETE)
SYSTEM_ACTOR = "system"

# Maximum string length per column, in code points.
MAX_LENGTHS = {
    "username": 50,
    "email": 100,
    "full_name": 100,
    "name": 50,
    "description": 255,
}

# The columns of a transaction that an update may change.
TRANSACTION_VALUES = (
    "user_id",
    "category_id",
    "amount",
    "transaction_date",
    "description",
    "type",
)

# Partition column (yyyyMM of transaction_date) for transactions partitioned by month.
MONTH_PARTITION_COLUMN = "year_month"


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name and schema. The first column is the primary key."""

    name: str
    schema: StructType

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def required(self) -> list[str]:
        return [field.name for field in self.schema if not field.nullable]

    def columns_of(self, data_type: DataType) -> list[str]:
        return [field.name for field in self.schema if field.dataType == data_type]


def _table(name: str, *fields: StructField) -> Table:
    return Table(name, StructType(list(fields)))


def _required(name: str, data_type: DataType) -> StructField:
    return StructField(name, data_type, nullable=False)


def _optional(name: str, data_type: DataType) -> StructField:
    return StructField(name, data_type, nullable=True)


USERS = _table(
    "ledger_users",
    _required("user_id", ID),
    _required("username", TEXT),
    _required("email", TEXT),
    _required("full_name", TEXT),
    _required("registration_date", TIME),
    _optional("last_login", TIME),
    _required("is_active", FLAG),
)

CATEGORIES = _table(
    "ledger_categories",
    _required("category_id", ID),
    _required("user_id", ID),
    _required("name", TEXT),
    _optional("description", TEXT),
    _required("type", TEXT),
    _optional("parent_category_id", ID),
    _required("created_at", TIME),
    _required("is_active", FLAG),
)

TRANSACTIONS = _table(
    "ledger_transactions",
    _required("transaction_id", ID),
    _required("user_id", ID),
    _required("category_id", ID),
    _required("amount", AMOUNT),
    _required("transaction_date", TIME),
    _optional("description", TEXT),
    _required("type", TEXT),
    _required("created_at", TIME),
    _required("updated_at", TIME),
)

AUDIT_LOG = _table(
    "transaction_audit_log",
    _required("audit_id", ID),
    _required("transaction_id", ID),
    _required("user_id", ID),
    _required("action_type", TEXT),
    _optional("old_amount", AMOUNT),
    _optional("new_amount", AMOUNT),
    _optional("old_category_id", ID),
    _optional("new_category_id", ID),
    _required("action_timestamp", TIME),
    _required("changed_by", TEXT),
)

TRANSACTION_CHANGES = _table(
    "transaction_changes",
    _required("seq", ID),
    _required("op", TEXT),
    _required("transaction_id", ID),
    _optional("user_id", ID),
    _optional("category_id", ID),
    _optional("amount", AMOUNT),
    _optional("transaction_date", TIME),
    _optional("description", TEXT),
    _optional("type", TEXT),
    _required("changed_at", TIME),
    _required("changed_by", TEXT),
)

CATEGORY_CHANGES = _table(
    "category_changes",
    _required("seq", ID),
    _required("category_id", ID),
    _optional("parent_category_id", ID),
    _optional("is_active", FLAG),
    _required("changed_at", TIME),
)

INCOMING_USERS = _table(
    "incoming_users",
    _required("line_id", ID),
    _optional("user_id", ID),
    _optional("username", TEXT),
    _optional("email", TEXT),
    _optional("full_name", TEXT),
    _optional("registration_date", TEXT),
    _optional("last_login", TEXT),
    _optional("is_active", TEXT),
    _required("received_at", TIME),
)

INCOMING_CATEGORIES = _table(
    "incoming_categories",
    _required("line_id", ID),
    _optional("category_id", ID),
    _optional("user_id", ID),
    _optional("name", TEXT),
    _optional("description", TEXT),
    _optional("type", TEXT),
    _optional("parent_category_id", ID),
    _optional("created_at", TEXT),
    _optional("is_active", TEXT),
    _required("received_at", TIME),
)

INCOMING_TRANSACTIONS = _table(
    "incoming_transactions",
    _required("line_id", ID),
    _required("statement_id", ID),
    _optional("user_id", ID),
    _optional("category_id", ID),
    _optional("amount", TEXT),
    _optional("transaction_date", TEXT),
    _optional("description", TEXT),
    _optional("type", TEXT),
    _required("received_at", TIME),
    _required("submitted_by", TEXT),
)

REPORT_REQUESTS = _table(
    "report_requests",
    _required("request_id", ID),
    _required("report", TEXT),
    _optional("user_id", ID),
    _optional("report_year", NUMBER),
    _optional("report_month", NUMBER),
    _optional("start_date", DAY),
    _optional("end_date", DAY),
    _optional("type", TEXT),
    _optional("granularity", TEXT),
    _required("requested_at", TIME),
)

DELETE_REQUESTS = _table(
    "delete_requests",
    _required("request_id", ID),
    _optional("user_id", ID),
    _optional("category_id", ID),
    _optional("transaction_id", ID),
    _required("requested_at", TIME),
    _required("requested_by", TEXT),
)

LEDGER_TABLES = (USERS, CATEGORIES, TRANSACTIONS, AUDIT_LOG)
INPUT_TABLES = (
    TRANSACTION_CHANGES,
    CATEGORY_CHANGES,
    INCOMING_USERS,
    INCOMING_CATEGORIES,
    INCOMING_TRANSACTIONS,
    REPORT_REQUESTS,
    DELETE_REQUESTS,
)

# Maps each incoming table to its target ledger table.
TARGET_TABLES = {
    INCOMING_USERS: USERS,
    INCOMING_CATEGORIES: CATEGORIES,
    INCOMING_TRANSACTIONS: TRANSACTIONS,
}
