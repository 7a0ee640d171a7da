"""Import and export ledgers as JSON Lines or CSV, for exchange with databases and other tools.

Each table is a file or directory named ``<table name>.json`` or ``<table name>.csv``. JSON is
lossless. CSV has a header row and encodes null as a backslash followed by N, as database dumps do,
so a description of exactly those two characters is read back as null. Spark cannot split
multiline CSV files, so supply a large table as multiple files.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cashloom.errors import INVALID_CHOICE, ArgumentError
from cashloom.ledger import Ledger
from cashloom.schemas import LEDGER_TABLES, Table
from cashloom.sources.tables import table_path
from cashloom.sources.workspace import run_concurrently

_COMMON_OPTIONS = {
    "mode": "FAILFAST",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}
_FORMAT_OPTIONS = {
    "json": {},
    "csv": {
        "header": True,
        "enforceSchema": False,
        "nullValue": r"\N",
        "escape": '"',
        "multiLine": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}


def read_export(spark: SparkSession, export_dir: str, file_format: str) -> Ledger:
    """Read the four ledger tables with their declared schemas, failing on malformed values."""
    options = _options(file_format)

    def load_table(table: Table) -> DataFrame:
        path = table_path(export_dir, table, file_format)
        return spark.read.load(path, file_format, table.schema, **options)

    return Ledger(load_table)


def write_export(ledger: Ledger, export_dir: str, file_format: str) -> None:
    """Write the four ledger tables. Fails instead of overwriting an existing export."""
    options = _options(file_format)

    def write(table: Table) -> None:
        path = table_path(export_dir, table, file_format)
        ledger.table(table).write.options(**options).save(path, file_format)

    run_concurrently(
        ledger.users.sparkSession, [partial(write, table) for table in LEDGER_TABLES]
    )


def _options(file_format: str) -> dict[str, object]:
    if file_format not in _FORMAT_OPTIONS:
        raise ArgumentError(
            f"{INVALID_CHOICE}: {file_format!r} is neither json nor csv"
        )
    return _COMMON_OPTIONS | _FORMAT_OPTIONS[file_format]
