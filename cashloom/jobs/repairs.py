"""Jobs that repair issues found by reconciliations and data quality checks.

Repairs go through the standard change jobs, so they are validated and logged like any other
change. Each repair is idempotent for a given timestamp and actor.
"""

from datetime import datetime

from pyspark.sql import functions as F

from cashloom.functions.periods import timestamp_literal
from cashloom.jobs import changes
from cashloom.operators import audit, edits, hierarchy, reconciliation
from cashloom.schemas import (
    AUDIT_LOG,
    CATEGORY_CHANGES,
    ID,
    SYSTEM_ACTOR,
    TRANSACTION_CHANGES,
    UPDATE,
)
from cashloom.sources.ledger_store import LedgerStore, ledger_at
from cashloom.sources.store import Append, Batch, Version, Writes
from cashloom.sources.workspace import materialize, scratch_space


def repair_audit_log(
    store: LedgerStore, now: datetime, actor: str = SYSTEM_ACTOR
) -> Version:
    """Append entries to reconcile the audit log with the transactions, keeping existing entries."""

    def build_writes(latest: Version) -> Writes:
        ledger = ledger_at(latest)
        corrections = materialize(
            audit.build_correcting_entries(ledger, now, actor), "corrections"
        )
        with_ids = audit.with_audit_ids(ledger, corrections, "transaction_id")
        return {AUDIT_LOG.name: Append(with_ids.select(AUDIT_LOG.columns))}

    return store.commit_once(Batch(f"repair-log:{now}:{actor}"), build_writes)


def deduplicate_transactions(
    store: LedgerStore, now: datetime, actor: str = SYSTEM_ACTOR
) -> Version:
    """Delete duplicate transactions, keeping the first occurrence of each."""
    duplicates = reconciliation.find_redundant_entries(store.ledger().transactions)
    requests = edits.build_delete_requests(duplicates, now, actor)
    batch_id = f"duplicates:{now}:{actor}"
    return changes.delete_transactions(store, requests, batch_id=batch_id)


def rehome_shared_bookings(
    store: LedgerStore, now: datetime, actor: str = SYSTEM_ACTOR
) -> Version:
    """Reassign transactions in another user's category to their owner's same-named category."""
    remapped = reconciliation.remap_cross_user_transactions(store.ledger())
    change_columns = {
        "seq": F.col("transaction_id"),
        "op": F.lit(UPDATE),
        "changed_at": timestamp_literal(now),
        "changed_by": F.lit(actor),
    }
    with scratch_space(store.spark):
        feed = materialize(
            remapped.withColumns(change_columns).select(TRANSACTION_CHANGES.columns),
            "feed",
        )
        return changes.apply_feed(store, feed, batch_id=f"rehome:{now}:{actor}")


def break_category_cycles(store: LedgerStore, now: datetime) -> Version:
    """Clear the parent of the lowest-id category in each cycle, so every category has a root."""
    change_columns = {
        "seq": F.col("category_id"),
        "parent_category_id": F.lit(None).cast(ID),
        "changed_at": timestamp_literal(now),
    }
    with scratch_space(store.spark):
        new_roots = hierarchy.lowest_cycle_members(store.ledger().categories)
        feed = new_roots.withColumns(change_columns).select(CATEGORY_CHANGES.columns)
        return changes.apply_category_feed(store, feed, batch_id=f"cycles:{now}")
