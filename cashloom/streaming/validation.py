"""Streaming validation of incoming transactions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cashloom.jobs.batches import quarantine_table_name
from cashloom.ledger import Ledger
from cashloom.operators import intake
from cashloom.operators.rules import REASONS, is_valid
from cashloom.schemas import INCOMING_TRANSACTIONS
from cashloom.sources.store import Append, TableStore, Version, Writes
from cashloom.streaming import sink

ACCEPTED = "accepted_transactions"
REJECTED = quarantine_table_name(INCOMING_TRANSACTIONS)


def validate_transactions(
    lines: DataFrame, ledger: Ledger, store: TableStore, *, interval: str | None = None
) -> StreamingQuery:
    """Write valid lines with typed values, and quarantine the rest with their rejection reasons."""

    def build_writes(batch_df: DataFrame, _: Version) -> Writes:
        validated = intake.validate_lines(ledger, batch_df, INCOMING_TRANSACTIONS)
        accepted = intake.apply_defaults(
            validated.where(is_valid()), INCOMING_TRANSACTIONS
        )
        return {
            ACCEPTED: Append(accepted.select(INCOMING_TRANSACTIONS.columns)),
            REJECTED: Append(validated.where(~is_valid())),
        }

    return sink.start(lines, store, "validation", build_writes, interval)


def read_validation_results(version: Version) -> DataFrame:
    """Return each processed line's status, with its failed columns in alphabetical order."""
    column_names = F.regexp_extract_all(REASONS, F.lit(r"(\w+):"))
    failed_columns = F.concat_ws(",", F.sort_array(F.array_distinct(column_names)))
    accepted = version.read(ACCEPTED).select("line_id", F.lit(True), F.lit(""))
    rejected = version.read(REJECTED).select("line_id", F.lit(False), failed_columns)
    return accepted.union(rejected).toDF("line_id", "accepted", "failed_columns")
