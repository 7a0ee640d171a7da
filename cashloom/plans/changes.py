"""Change feeds, updates and deletions."""

from collections.abc import Mapping
from datetime import datetime
from decimal import Decimal
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashloom.functions.periods import timestamp_literal
from cashloom.jobs import changes, summary
from cashloom.jobs.batches import QUARANTINE
from cashloom.operators import change_feed
from cashloom.operators.edits import DELETABLE
from cashloom.plans.defaults import RUN_TIME, output_ledger, output_store
from cashloom.schemas import (
    AUDIT_LOG,
    CATEGORIES,
    CATEGORY_CHANGES,
    DELETE,
    DELETE_REQUESTS,
    INSERT,
    SYSTEM_ACTOR,
    TRANSACTION_CHANGES,
    TRANSACTIONS,
    UPDATE,
)
from cashloom.sources.ledger_store import ledger_at, read_ledger
from cashloom.sources.tables import Source, read_table

_DEFAULT_ASSIGNMENTS = MappingProxyType({"amount": Decimal("5500.00")})


def validate_changes(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    on_error: str = QUARANTINE,
) -> DataFrame:
    """Validate the change feed, reporting whether each change would apply or which rule rejects it.

    The ledger is not modified. Accepted and rejected changes are written to ``output`` as two
    tables. With ``on_error`` set to raise, any rejection raises an error.
    """
    ledger = read_ledger(spark, source)
    feed = read_table(spark, source, TRANSACTION_CHANGES)
    version = changes.validate_feed(ledger, feed, output_store(spark, output), on_error)
    applied, rejected = map(
        version.read, (changes.APPLIED_CHANGES, changes.REJECTED_CHANGES)
    )
    return applied.unionByName(rejected).select(
        "seq", "op", "transaction_id", "outcome"
    )


def apply_changes(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    on_error: str = QUARANTINE,
) -> DataFrame:
    """Apply and log the change feed, and return the updated transaction table.

    Each change is applied once, in ``seq`` order. Inserts require an unused id, updates and deletes
    require an existing id, and new values must pass validation; other changes are quarantined. Only
    changed rows are written, in the same commit as their audit rows.
    """
    feed = read_table(spark, source, TRANSACTION_CHANGES)
    version = changes.apply_feed(output_ledger(spark, source, output), feed, on_error)
    return ledger_at(version).transactions


def audit_trail(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Apply and log the change feed, and return the new audit rows.

    Every applied change, including a no-op update, is logged with its old and new amount and
    category. Audit ids continue from the existing log in ``seq`` order.
    """
    feed = read_table(spark, source, TRANSACTION_CHANGES)
    version = changes.apply_feed(output_ledger(spark, source, output), feed)
    return version.latest_write(AUDIT_LOG.name).select("seq", *AUDIT_LOG.columns)


def audit_insert(spark: SparkSession, source: Source) -> DataFrame:
    """Preview audit entries for the feed's inserts, which have only new values."""
    return _preview_entries(spark, source, INSERT)


def audit_update(spark: SparkSession, source: Source) -> DataFrame:
    """Preview audit entries for the feed's updates, attributed to the post-update user."""
    return _preview_entries(spark, source, UPDATE)


def audit_delete(spark: SparkSession, source: Source) -> DataFrame:
    """Preview audit entries for the feed's deletes, with each deleted row's values and user."""
    return _preview_entries(spark, source, DELETE)


def net_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Compact the feed to one net change per transaction, for syncing a ledger replica.

    Rejected changes and changes that cancel out are dropped. ``applied_count`` is the number of
    changes compacted into each row.
    """
    return change_feed.net_changes(_preview_journal(spark, source))


def changes_monthly_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Return the user-months whose income or expense the change feed would restate.

    Run this before applying a feed to identify which published reports will become stale. Moving a
    transaction to another user or month affects both the old and the new user-month.
    """
    ledger = read_ledger(spark, source)
    feed = read_table(spark, source, TRANSACTION_CHANGES)
    journal = change_feed.resolve_changes(ledger, feed)
    return change_feed.monthly_impact(ledger, journal)


def apply_category_changes(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    on_error: str = QUARANTINE,
) -> DataFrame:
    """Apply the category change feed and return the category table with change counts.

    Each change sets both the parent and the active flag; the last accepted change per category
    wins. Changes with an unknown category or parent, a missing flag or a self-referencing parent
    are quarantined.
    """
    feed = read_table(spark, source, CATEGORY_CHANGES)
    version = changes.apply_category_feed(
        output_ledger(spark, source, output), feed, on_error
    )
    return version.read(CATEGORIES.name)


def update_transactions(
    spark: SparkSession,
    source: Source,
    where: str = "type = 'income' AND amount >= 5000.00",
    assignments: Mapping[str, object] = _DEFAULT_ASSIGNMENTS,
    now: datetime = RUN_TIME,
    actor: str = SYSTEM_ACTOR,
    output: str | None = None,
) -> DataFrame:
    """Update and log matching transactions, and return all transactions with a ``matched`` flag.

    ``where`` is a SQL predicate. Every match gets an audit row, but ``updated_at`` is set only when
    a value changes. If the assignments fail validation for any row, nothing is written.
    """
    store = output_ledger(spark, source, output)
    version = changes.update_transactions(store, where, assignments, now, actor)
    matched = F.col("updated_in").eqNullSafe(version.number)
    return version.read(TRANSACTIONS.name).select(
        *TRANSACTIONS.columns,
        matched.alias("matched"),
        F.when(matched, F.col("old_amount")).alias("old_amount"),
    )


def delete_transactions(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    where: str | None = None,
    now: datetime = RUN_TIME,
    actor: str = SYSTEM_ACTOR,
) -> DataFrame:
    """Delete the queued transactions, retaining their history, and return the new audit rows.

    If a transaction has multiple requests, the first supplies the audit timestamp and actor.
    Requests for unknown ids are ignored. If ``where`` is given, transactions matching that
    predicate are deleted instead and logged with ``now`` and ``actor``.
    """
    store = output_ledger(spark, source, output)
    if where is None:
        version = changes.delete_transactions(
            store, read_table(spark, source, DELETE_REQUESTS)
        )
    else:
        version = changes.delete_transactions_where(store, where, now, actor)
    return version.latest_write(AUDIT_LOG.name)


def cascade_audit_delete(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Purge the queued transactions and their history, and return the remaining audit log.

    Unlike ``delete_transactions``, this leaves no record in the current ledger. Files in older
    versions and the source remain until they are removed manually.
    """
    requests = read_table(spark, source, DELETE_REQUESTS)
    version = changes.erase_transactions(output_ledger(spark, source, output), requests)
    return ledger_at(version).audit_log


def delete_unreferenced(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Delete queued users and categories that are unreferenced, and return the deleted targets.

    The ``check_restrict_delete`` results determine what is deleted and are stored with the change.
    """
    requests = read_table(spark, source, DELETE_REQUESTS)
    version = changes.delete_unreferenced(
        output_ledger(spark, source, output), requests
    )
    delete_results = version.latest_write(changes.DELETE_RESULTS)
    return delete_results.where(F.col("outcome") == DELETABLE).select(
        "target", "target_id"
    )


def refresh_monthly_summary(
    spark: SparkSession,
    source: Source,
    entered_since: datetime = datetime(2025, 6, 1),
    output: str | None = None,
) -> DataFrame:
    """Incrementally merge new transactions into the stored monthly summary and return it.

    New transactions may be dated in any month, and only the affected user-months are upserted.
    ``merge_action`` records whether the last merge inserted a row, updated it or left it unchanged.
    A new ``output`` is initialized from transactions created before ``entered_since``; an existing
    one resumes from its last refresh.
    """
    transactions = read_ledger(spark, source).transactions
    store = output_store(spark, output)
    if not store.latest().number:
        is_before_cutoff = F.col("created_at") < timestamp_literal(entered_since)
        summary.refresh_summary(store, transactions.where(is_before_cutoff))
    return summary.read_summary(summary.refresh_summary(store, transactions))


def _preview_journal(spark: SparkSession, source: Source) -> DataFrame:
    ledger = read_ledger(spark, source)
    feed = read_table(spark, source, TRANSACTION_CHANGES)
    return change_feed.resolve_changes(ledger, feed)


def _preview_entries(spark: SparkSession, source: Source, action: str) -> DataFrame:
    entries = change_feed.audit_entries(_preview_journal(spark, source))
    return entries.where(F.col("action_type") == action)
