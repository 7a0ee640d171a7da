"""Jobs that load users, categories and transactions into a stored ledger."""

from collections.abc import Mapping
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashloom.errors import RuleViolationError, StorageError
from cashloom.jobs.batches import (
    QUARANTINE,
    RAISE,
    identify_batch,
    is_strict,
    quarantine_table_name,
)
from cashloom.ledger import Ledger
from cashloom.operators import intake
from cashloom.operators.audit import build_log_entries
from cashloom.operators.lookups import TABLE_TITLES, table_counts
from cashloom.operators.rules import REASONS, is_valid, require_valid_rows
from cashloom.operators.views import register_views
from cashloom.scale.joins import union_all
from cashloom.scale.numbering import assign_ids
from cashloom.schemas import (
    AUDIT_LOG,
    CATEGORIES,
    TARGET_TABLES,
    INCOMING_TRANSACTIONS,
    INSERT,
    SYSTEM_ACTOR,
    TRANSACTIONS,
    USERS,
    Table,
)
from cashloom.sources.ledger_store import LedgerStore, ledger_at
from cashloom.sources.store import Append, Replace, Version, Write, Writes
from cashloom.sources.workspace import materialize

STATEMENTS = "statements"
FAILED_STATEMENTS = "failed_statements"


class LoadResult(NamedTuple):
    """The typed rows inserted by a load, and its quarantined lines with rejection reasons."""

    accepted: DataFrame
    rejected: DataFrame


def load_lines(
    store: LedgerStore,
    lines: Mapping[Table, DataFrame],
    on_error: str = QUARANTINE,
    batch_id: str | None = None,
) -> dict[Table, LoadResult]:
    """Load any of the three incoming tables in one commit.

    Users are loaded first, then categories, then transactions; each may reference rows accepted
    earlier. Reloading a committed batch is a no-op that returns the original result.
    """
    strict = is_strict(on_error)
    load_order = [incoming for incoming in TARGET_TABLES if incoming in lines]

    def build_writes(latest: Version) -> Writes:
        ledger, writes = ledger_at(latest), {}
        for incoming in load_order:
            table = TARGET_TABLES[incoming]
            validated = intake.validate_lines(ledger, lines[incoming], incoming)
            if strict:
                require_valid_rows(validated, "line_id")
            writes[quarantine_table_name(incoming)] = Append(
                validated.where(~is_valid())
            )
            if table is TRANSACTIONS:
                writes |= _build_transaction_writes(store, ledger, validated)
            else:
                staged_inserts = store.stage(
                    table.name, intake.prepare_inserts(ledger, validated, incoming)
                )
                writes[table.name] = Append(staged_inserts)
                ledger = ledger.with_rows(table, store.open(staged_inserts))
        return writes

    version = store.commit_once(
        identify_batch("load", batch_id, *lines.values()), build_writes
    )
    return {
        incoming: LoadResult(
            version.latest_write(table.name).select("line_id", *table.columns),
            version.latest_write(quarantine_table_name(incoming)),
        )
        for incoming, table in TARGET_TABLES.items()
        if incoming in lines
    }


def get_line_outcomes(load_results: Mapping[Table, LoadResult]) -> DataFrame:
    """Return each input line's accepted flag and either its row id or its rejection reasons."""
    outcomes = []
    for incoming, result in load_results.items():
        key_columns = [F.lit(incoming.name).alias("table_name"), "line_id"]
        row_id = F.col(TARGET_TABLES[incoming].key).alias("row_id")
        outcomes.append(
            result.accepted.select(*key_columns, F.lit(True).alias("accepted"), row_id)
        )
        outcomes.append(
            result.rejected.select(
                *key_columns, F.lit(False).alias("accepted"), REASONS
            )
        )
    return union_all(outcomes)


def insert(
    store: LedgerStore,
    table: Table,
    df: DataFrame,
    now: datetime,
    actor: str = SYSTEM_ACTOR,
    on_error: str = RAISE,
) -> DataFrame:
    """Insert rows that have a ``line_id`` and a subset of columns, and return them with ids."""
    incoming = {target: source for source, target in TARGET_TABLES.items()}[table]
    lines = intake.to_incoming_lines(df, incoming, now, actor)
    return load_lines(store, {incoming: lines}, on_error)[incoming].accepted


def insert_statements(
    store: LedgerStore, lines: DataFrame, batch_id: str | None = None
) -> DataFrame:
    """Insert each multi-row statement of transactions atomically, and return the outcome of each.

    All lines of a failed statement are written to ``failed_statements`` with its first error.
    """

    def build_writes(latest: Version) -> Writes:
        ledger = ledger_at(latest)
        validated = intake.validate_lines(ledger, lines, INCOMING_TRANSACTIONS)
        staged_results = store.stage(
            STATEMENTS, intake.summarize_statement_validation(validated)
        )
        failures = store.open(staged_results).where(~F.col("committed"))
        failures = failures.select("statement_id", "first_bad_line_id", "first_error")
        accepted = materialize(
            validated.join(failures, "statement_id", "left_anti"), "committed"
        )
        return {
            STATEMENTS: Append(staged_results),
            FAILED_STATEMENTS: Append(validated.join(failures, "statement_id")),
            **_build_transaction_writes(store, ledger, accepted),
        }

    version = store.commit_once(
        identify_batch("statements", batch_id, lines), build_writes
    )
    return version.latest_write(STATEMENTS)


def _build_transaction_writes(
    store: LedgerStore, ledger: Ledger, validated: DataFrame
) -> dict[str, Write]:
    """Build the writes that append valid lines as transactions, each with an audit row."""
    staged_inserts = store.stage(
        TRANSACTIONS.name, intake.prepare_transaction_inserts(ledger, validated)
    )
    audit_entries = build_log_entries(
        store.open(staged_inserts), INSERT, "created_at", "submitted_by"
    )
    return {
        TRANSACTIONS.name: Append(staged_inserts),
        AUDIT_LOG.name: Append(audit_entries),
    }


def build_ledger(source: Ledger, store: LedgerStore) -> DataFrame:
    """Initialize an empty store from existing tables, register its views and return row counts.

    Transactions keep their ids; those that fail the insert rules are quarantined. A new audit
    log is created with one insert entry per accepted transaction, dated at its ``created_at``.
    Raises an error if the source has duplicate user or category ids, or if the store was already
    built from different data.
    """

    def build_writes(latest: Version) -> Writes:
        if latest.tables:
            raise StorageError(f"{store.root} already holds another ledger")
        for table in (USERS, CATEGORIES):
            if duplicate := intake.find_duplicate_ids(source, table).first():
                raise RuleViolationError(
                    f"{table.key} {duplicate[0]} is on several rows"
                )
        validated = intake.validate_existing_transactions(source)
        staged_inserts = store.stage(
            TRANSACTIONS.name, validated.where(is_valid()).drop(REASONS)
        )
        with_ids = assign_ids(
            store.open(staged_inserts), "audit_id", "transaction_id", last_id=0
        )
        audit_entries = build_log_entries(
            with_ids, INSERT, "created_at", F.lit(SYSTEM_ACTOR)
        )
        return {
            USERS.name: Replace(source.users),
            CATEGORIES.name: Replace(source.categories),
            TRANSACTIONS.name: Replace(staged_inserts),
            AUDIT_LOG.name: Replace(audit_entries),
            quarantine_table_name(TRANSACTIONS): Replace(validated.where(~is_valid())),
        }

    inputs = source.users, source.categories, source.transactions
    version = store.commit_once(identify_batch("build", None, *inputs), build_writes)
    ledger = ledger_at(version)
    register_views(ledger)
    num_rejected = version.read(quarantine_table_name(TRANSACTIONS)).count()
    is_transactions = F.col("table_name") == TABLE_TITLES[TRANSACTIONS]
    rejected_count = F.when(is_transactions, num_rejected).otherwise(0).cast("long")
    return table_counts(ledger).withColumn("rejected_count", rejected_count)
