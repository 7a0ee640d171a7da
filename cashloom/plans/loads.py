"""Plans for building, persisting and loading data into a ledger."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashloom.jobs import loads
from cashloom.jobs.batches import QUARANTINE
from cashloom.operators import intake
from cashloom.operators.rules import REASONS, is_valid
from cashloom.plans.defaults import output_folder, output_ledger
from cashloom.scale.joins import union_all
from cashloom.schemas import (
    TARGET_TABLES,
    INCOMING_CATEGORIES,
    INCOMING_TRANSACTIONS,
    INCOMING_USERS,
    LEDGER_TABLES,
    TRANSACTIONS,
    Table,
)
from cashloom.sources.exports import read_export, write_export
from cashloom.sources.ledger_store import LedgerStore, read_ledger, write_ledger
from cashloom.sources.tables import Source, read_table, validate_schema
from cashloom.sources.workspace import run_concurrently


def build_ledger(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    text_format: str | None = None,
) -> DataFrame:
    """Build a validated ledger from Parquet, CSV or JSON, with audit log, views and row counts.

    Users and categories are copied unchanged. Transactions keep their ids, but are quarantined
    if their amount, user, category or type is invalid. Row counts are read back from the written
    tables to verify the load.
    """
    tables = (
        read_export(spark, source, text_format)
        if text_format
        else read_ledger(spark, source)
    )
    return loads.build_ledger(tables, LedgerStore(spark, output_folder(spark, output)))


def ledger_roundtrip(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the ledger, read it back and return the transactions with their month partition.

    Transactions are partitioned by month so that date range reports can prune partitions.
    Passing the source as ``output`` compacts the ledger in place.
    """
    version = write_ledger(read_ledger(spark, source), output_folder(spark, output))
    stored_dfs = {table: version.read(table.name) for table in LEDGER_TABLES}
    for table, df in stored_dfs.items():
        validate_schema(df.schema, table.schema, table.name)
    return stored_dfs[TRANSACTIONS]


def ledger_export(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    text_format: str = "json",
) -> DataFrame:
    """Export the ledger as JSON Lines or CSV and return the transactions read from the export.

    Use this to move data to a database or spreadsheet. ``build_ledger`` reads the same formats.
    """
    output_dir = output_folder(spark, output)
    write_export(read_ledger(spark, source), output_dir, text_format)
    return read_export(spark, output_dir, text_format).transactions


def validate_batch(spark: SparkSession, source: Source) -> DataFrame:
    """Dry-run the three single-table loads and return the validation result for each line.

    ``reasons`` lists every violation as column:rule, so a sender can fix them all at once.
    """
    ledger = read_ledger(spark, source)

    def validate_table(incoming: Table) -> DataFrame:
        validated_df = intake.validate_lines(
            ledger, read_table(spark, source, incoming), incoming
        )
        table_name = F.lit(incoming.name).alias("table_name")
        return validated_df.select(
            table_name, "line_id", is_valid().alias("accepted"), REASONS
        )

    return union_all(
        run_concurrently(
            spark, [partial(validate_table, table) for table in TARGET_TABLES]
        )
    )


def apply_defaults(spark: SparkSession, source: Source) -> DataFrame:
    """Cast incoming transactions and apply column defaults. Invalid values become null."""
    lines_df = read_table(spark, source, INCOMING_TRANSACTIONS)
    typed_df = intake.apply_defaults(lines_df, INCOMING_TRANSACTIONS)
    return typed_df.select("line_id", *TRANSACTIONS.columns[1:])


def assign_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Preview the transaction id and audit id that a load would assign to each valid line."""
    ledger = read_ledger(spark, source)
    lines_df = read_table(spark, source, INCOMING_TRANSACTIONS)
    validated_df = intake.validate_lines(ledger, lines_df, INCOMING_TRANSACTIONS)
    inserts_df = intake.prepare_transaction_inserts(ledger, validated_df)
    return inserts_df.select("line_id", "transaction_id", "audit_id")


def load_users(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    on_error: str = QUARANTINE,
) -> DataFrame:
    """Insert valid incoming users and return the typed rows with their ids.

    A line must pass row-level validation, and its id, username and email must not duplicate a
    stored user or an earlier valid line. Lines without an id get the next available ids.
    Rejected lines are quarantined.
    """
    return _load(spark, source, INCOMING_USERS, output, on_error)


def load_categories(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    on_error: str = QUARANTINE,
) -> DataFrame:
    """Insert valid incoming categories. A parent may be defined on an earlier line.

    The owner must exist, and the id and name must not already be in use. Rejecting a line also
    rejects its descendants. Lines without an id get the next available ids.
    """
    return _load(spark, source, INCOMING_CATEGORIES, output, on_error)


def load_transactions(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    on_error: str = QUARANTINE,
) -> DataFrame:
    """Insert and audit valid incoming transactions, and return them with their ids.

    Amounts are rounded to cents, and an omitted date defaults to the time of receipt. Ids are
    assigned in line order, starting above the highest id in the table or audit log. Transactions,
    audit rows and quarantined rows are committed atomically.
    """
    return _load(spark, source, INCOMING_TRANSACTIONS, output, on_error)


def load_ledger_batch(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    on_error: str = QUARANTINE,
) -> DataFrame:
    """Load all three incoming tables in one commit and return each line's new id or errors.

    A batch can contain a new user together with their categories and transactions. Rejecting the
    user also rejects the rows that reference them.
    """
    lines_by_table = {
        table: read_table(spark, source, table) for table in TARGET_TABLES
    }
    store = output_ledger(spark, source, output)
    return loads.get_line_outcomes(loads.load_lines(store, lines_by_table, on_error))


def bulk_insert(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Insert each statement of incoming transactions atomically and return the outcomes.

    Lines with the same ``statement_id`` form one unit, such as a single import. One invalid line
    rejects the whole statement, which is quarantined for correction and resubmission.
    """
    lines_df = read_table(spark, source, INCOMING_TRANSACTIONS)
    return loads.insert_statements(output_ledger(spark, source, output), lines_df).drop(
        "first_error"
    )


def _load(
    spark: SparkSession,
    source: Source,
    incoming: Table,
    output: str | None,
    on_error: str,
) -> DataFrame:
    lines_by_table = {incoming: read_table(spark, source, incoming)}
    store = output_ledger(spark, source, output)
    return loads.load_lines(store, lines_by_table, on_error)[incoming].accepted
