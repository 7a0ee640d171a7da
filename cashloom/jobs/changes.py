"""Jobs that update and delete rows in a stored ledger.

Transaction jobs use merge-on-read: they write only the changed rows and the ids they replace.
Readers filter out the superseded rows until the ledger is compacted.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cashloom.functions.periods import timestamp_literal
from cashloom.jobs.batches import (
    QUARANTINE,
    identify_batch,
    is_strict,
    quarantine_table_name,
)
from cashloom.ledger import Ledger
from cashloom.operators import change_feed, edits
from cashloom.operators.audit import build_log_entries, with_audit_ids
from cashloom.operators.rules import REASONS, require_valid_rows
from cashloom.schemas import (
    AUDIT_LOG,
    CATEGORIES,
    CATEGORY_CHANGES,
    DELETE,
    SYSTEM_ACTOR,
    TRANSACTION_CHANGES,
    TRANSACTIONS,
    UPDATE,
    USERS,
)
from cashloom.sources.ledger_store import (
    LedgerStore,
    ledger_at,
    build_delete_write,
    retire_ids,
)
from cashloom.sources.store import (
    Append,
    Batch,
    Replace,
    TableStore,
    Upsert,
    Version,
    Writes,
)
from cashloom.sources.workspace import materialize, scratch_space

APPLIED_CHANGES = "applied_changes"
REJECTED_CHANGES = "refused_changes"
DELETE_RESULTS = "delete_verdicts"
ARCHIVED_TRANSACTIONS = "archived_transactions"
_TRANSACTION_KEY = ("transaction_id",)


def validate_feed(
    ledger: Ledger, feed: DataFrame, store: TableStore, on_error: str = QUARANTINE
) -> Version:
    """Dry-run a change feed, writing accepted and rejected changes to separate tables."""
    with scratch_space(store.spark):
        journal = _build_journal(ledger, feed, on_error)
        return store.latest().commit(
            {
                APPLIED_CHANGES: Replace(
                    journal.where(change_feed.is_applied()).drop("previous")
                ),
                REJECTED_CHANGES: Replace(change_feed.get_rejected_changes(journal)),
            }
        )


def apply_feed(
    store: LedgerStore,
    feed: DataFrame,
    on_error: str = QUARANTINE,
    batch_id: str | None = None,
) -> Version:
    """Apply a change feed, committing transactions, audit rows and rejected changes atomically."""

    def build_writes(latest: Version) -> Writes:
        ledger = ledger_at(latest)
        journal = _build_journal(ledger, feed, on_error)
        audit_entries = change_feed.audit_entries(journal)
        upsert = Upsert(
            change_feed.get_upserted_rows(journal),
            _TRANSACTION_KEY,
            audit_entries.select(*_TRANSACTION_KEY),
        )
        return {
            TRANSACTIONS.name: upsert,
            AUDIT_LOG.name: Append(with_audit_ids(ledger, audit_entries, "seq")),
            quarantine_table_name(TRANSACTION_CHANGES): Append(
                change_feed.get_rejected_changes(journal)
            ),
        }

    return store.commit_once(identify_batch("changes", batch_id, feed), build_writes)


def update_transactions(
    store: LedgerStore,
    where: Column | str,
    assignments: Mapping[str, object],
    now: datetime,
    actor: str = SYSTEM_ACTOR,
) -> Version:
    """Update transactions matching a condition, and log every match even if it is unchanged.

    Nothing is written if the assignments violate a rule in any row. Updated rows also store
    their ``old_amount`` and, in ``updated_in``, the version number of the update.
    """
    condition = F.expr(where) if isinstance(where, str) else where

    def build_writes(latest: Version) -> Writes:
        ledger = ledger_at(latest)
        updated = edits.apply_assignments(
            ledger.transactions, condition, assignments, now
        )
        matches = materialize(updated.where("matched"), "matches")
        edits.require_valid_update(ledger, matches, set(assignments))
        with_ids = with_audit_ids(ledger, matches, "transaction_id")
        metadata_columns = {
            "old_amount": F.col("previous.amount"),
            "updated_in": F.lit(latest.number + 1),
        }
        upsert = Upsert(
            matches.withColumns(metadata_columns).select(
                *TRANSACTIONS.columns, *metadata_columns
            ),
            _TRANSACTION_KEY,
        )
        return {
            TRANSACTIONS.name: upsert,
            AUDIT_LOG.name: Append(
                build_log_entries(
                    with_ids, UPDATE, timestamp_literal(now), F.lit(actor)
                )
            ),
        }

    return store.commit_once(
        Batch(f"update:{now}:{actor}:{where}:{assignments}"), build_writes
    )


def delete_transactions(
    store: LedgerStore, requests: DataFrame, batch_id: str | None = None
) -> Version:
    """Delete the requested transactions, retaining their audit history and logging each delete."""

    def build_writes(latest: Version) -> Writes:
        ledger = ledger_at(latest)
        deleted = materialize(
            edits.match_delete_requests(ledger.transactions, requests), "deleted"
        )
        with_ids = with_audit_ids(ledger, deleted, "request_id")
        return {
            TRANSACTIONS.name: build_delete_write(ledger, TRANSACTIONS, deleted),
            AUDIT_LOG.name: Append(
                build_log_entries(with_ids, DELETE, "requested_at", "requested_by")
            ),
        }

    return store.commit_once(identify_batch("delete", batch_id, requests), build_writes)


def delete_transactions_where(
    store: LedgerStore,
    where: Column | str,
    now: datetime,
    actor: str = SYSTEM_ACTOR,
    archive: bool = False,
) -> Version:
    """Delete and log transactions matching a condition. Rows where it is null are retained.

    If ``archive`` is set, the same commit appends the deleted rows, unchanged, to
    ``archived_transactions``.
    """

    def build_writes(latest: Version) -> Writes:
        ledger = ledger_at(latest)
        deleted = materialize(ledger.transactions.where(where), "deleted")
        with_ids = with_audit_ids(ledger, deleted, "transaction_id")
        return {
            TRANSACTIONS.name: build_delete_write(ledger, TRANSACTIONS, deleted),
            AUDIT_LOG.name: Append(
                build_log_entries(
                    with_ids, DELETE, timestamp_literal(now), F.lit(actor)
                )
            ),
            **({ARCHIVED_TRANSACTIONS: Append(deleted)} if archive else {}),
        }

    return store.commit_once(
        Batch(f"delete:{now}:{actor}:{archive}:{where}"), build_writes
    )


def erase_transactions(
    store: LedgerStore, requests: DataFrame, batch_id: str | None = None
) -> Version:
    """Purge the requested transactions and their entire audit history, without audit logging."""

    def build_writes(latest: Version) -> Writes:
        ledger = ledger_at(latest)
        transaction_ids = edits.match_delete_requests(
            ledger.transactions, requests
        ).select(*_TRANSACTION_KEY)
        transaction_ids = materialize(transaction_ids, "deleted")
        audit_ids = ledger.audit_log.join(
            transaction_ids, "transaction_id", "left_semi"
        ).select("audit_id")
        audit_ids = materialize(audit_ids, "history")
        return {
            TRANSACTIONS.name: build_delete_write(
                ledger, TRANSACTIONS, transaction_ids
            ),
            AUDIT_LOG.name: build_delete_write(ledger, AUDIT_LOG, audit_ids),
            **retire_ids(transaction_ids, audit_ids),
        }

    return store.commit_once(identify_batch("erase", batch_id, requests), build_writes)


def delete_unreferenced(
    store: LedgerStore, requests: DataFrame, batch_id: str | None = None
) -> Version:
    """Delete the requested users and categories if unreferenced, and record every outcome."""

    def build_writes(latest: Version) -> Writes:
        ledger = ledger_at(latest)
        staged_results = store.stage(
            DELETE_RESULTS, edits.check_restrict_delete(ledger, requests)
        )
        deletable = store.open(staged_results).where(
            F.col("outcome") == edits.DELETABLE
        )
        deleted_ids = {
            table: deletable.where(F.col("target") == target)
            .select("target_id")
            .toDF(table.key)
            for target, table in (("user", USERS), ("category", CATEGORIES))
        }
        writes = {
            DELETE_RESULTS: Append(staged_results),
            **retire_ids(*deleted_ids.values()),
        }
        for table, ids in deleted_ids.items():
            writes[table.name] = build_delete_write(ledger, table, ids)
        return writes

    return store.commit_once(
        identify_batch("delete-unreferenced", batch_id, requests), build_writes
    )


def apply_category_feed(
    store: LedgerStore,
    changes: DataFrame,
    on_error: str = QUARANTINE,
    batch_id: str | None = None,
) -> Version:
    """Update parents and active flags from a feed, quarantining rejected changes with a reason."""
    strict = is_strict(on_error)

    def build_writes(latest: Version) -> Writes:
        categories = ledger_at(latest).categories
        validated = materialize(
            edits.validate_category_changes(categories, changes), "screened"
        )
        rejected = validated.where(F.isnotnull("reason"))
        if strict:
            require_valid_rows(rejected.withColumnRenamed("reason", REASONS), "seq")
        return {
            CATEGORIES.name: Replace(
                edits.merge_category_changes(categories, validated)
            ),
            quarantine_table_name(CATEGORY_CHANGES): Append(rejected),
        }

    return store.commit_once(
        identify_batch("category-changes", batch_id, changes), build_writes
    )


def _build_journal(ledger: Ledger, feed: DataFrame, on_error: str) -> DataFrame:
    strict = is_strict(on_error)
    journal = materialize(change_feed.resolve_changes(ledger, feed), "journal")
    if strict:
        rejected = change_feed.get_rejected_changes(journal)
        require_valid_rows(rejected.withColumnRenamed("outcome", REASONS), "seq")
    return journal
