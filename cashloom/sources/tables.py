"""Schema-validated reads of Parquet tables, each a file or directory ``<table name>.parquet``."""

from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cashloom.errors import SchemaError, StorageError
from cashloom.schemas import LEDGER_TABLES, Table
from cashloom.sources.filesystem import join


class Folders(NamedTuple):
    """A ledger directory and a separate directory containing its input tables."""

    ledger: str
    inputs: str


# A single directory for all tables, or separate ledger and input directories.
Source = str | Folders


def resolve_folders(source: Source) -> Folders:
    return source if isinstance(source, Folders) else Folders(source, source)


def table_path(source: Source, table: Table, file_format: str = "parquet") -> str:
    ledger_dir, input_dir = resolve_folders(source)
    base_dir = ledger_dir if table in LEDGER_TABLES else input_dir
    return join(base_dir, f"{table.name}.{file_format}")


def validate_schema(actual: StructType, expected: StructType, source_name: str) -> None:
    """Raise ``SchemaError`` on missing columns or type mismatches. Extra columns are allowed."""
    actual_types = {field.name: field.dataType for field in actual}
    errors = []
    for field in expected:
        if field.name not in actual_types:
            errors.append(f"column {field.name} is missing")
        elif actual_types[field.name] != field.dataType:
            actual_type = actual_types[field.name].simpleString()
            expected_type = field.dataType.simpleString()
            errors.append(f"column {field.name} is {actual_type}, not {expected_type}")
    if errors:
        raise SchemaError(f"{source_name}: {'; '.join(errors)}")


def read_with_schema_check(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read Parquet with an explicit schema after validating it against a file footer.

    Without the check, Spark would fill a missing column with nulls and report wrong totals.
    """
    try:
        actual_schema = spark.read.parquet(path).schema
    except AnalysisException as error:
        raise StorageError(
            f"No readable table at {path}: {error.getCondition()}"
        ) from error
    validate_schema(actual_schema, schema, path)
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, source: Source, table: Table) -> DataFrame:
    return read_with_schema_check(spark, table_path(source, table), table.schema)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(null_columns).where(F.lit(False))
