"""Default plan arguments: the reporting period and output location."""

from datetime import date, datetime

from pyspark.sql import SparkSession

from cashloom.sources.ledger_store import LedgerStore
from cashloom.sources.store import TableStore
from cashloom.sources.tables import Source
from cashloom.sources.workspace import new_scratch_path

YEAR, MONTH = 2025, 6
START, END = date(2025, 1, 1), date(2025, 6, 30)
RUN_TIME = datetime(2025, 7, 17)


def output_folder(spark: SparkSession, output: str | None) -> str:
    return output or new_scratch_path(spark, "output")


def output_store(spark: SparkSession, output: str | None) -> TableStore:
    return TableStore(spark, output_folder(spark, output))


def output_ledger(
    spark: SparkSession, source: Source, output: str | None
) -> LedgerStore:
    """Return the target ledger store at ``output``, initialized from ``source`` if it is new."""
    return LedgerStore.continuing(spark, output_folder(spark, output), source)
