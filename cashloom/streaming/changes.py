"""Streaming change data capture (CDC) for late, duplicate or out-of-order changes.

A late insert, update or delete can alter the outcome of every later change to its transaction.
All received changes are therefore journaled, and each micro-batch replays the transactions it
references. The journal and a one-time copy of the transactions are sorted by id, and the batch's
ids are pushed down to their scans as range filters. Other transactions are neither resolved nor
rewritten.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cashloom.functions import money
from cashloom.ledger import Ledger
from cashloom.operators import change_feed
from cashloom.operators.audit import with_audit_ids
from cashloom.operators.change_feed import is_applied
from cashloom.scale.joins import skew_join, union_all
from cashloom.scale.pieces import build_range_filter
from cashloom.schemas import AUDIT_LOG, ID, TRANSACTION_CHANGES, TRANSACTIONS
from cashloom.sources.ledger_store import LedgerStore, ledger_at
from cashloom.sources.store import (
    Batch,
    Part,
    Replace,
    TableStore,
    Upsert,
    Version,
    Writes,
)
from cashloom.sources.tables import empty_table
from cashloom.sources.workspace import materialize, materialize_all
from cashloom.streaming import sink

JOURNAL = "change_journal"
QUARANTINED_CHANGES = "quarantined_streamed_changes"
BALANCES = "balances"
TRANSACTIONS_BY_ID = "transactions_by_id"
_ID_COLUMNS = ("transaction_id",)


class _MicroBatchInputs(NamedTuple):
    """A micro-batch's prevalidated new changes, plus its transactions' journal and stored rows."""

    fresh: DataFrame
    history: DataFrame
    stored: DataFrame


def maintain_ledger(
    changes: DataFrame, store: LedgerStore, *, interval: str | None = None
) -> StreamingQuery:
    """Apply a change stream, committing transactions, audit log and rejected changes together.

    Each change is validated against the users and categories as of its arrival. When a late
    change is applied, the stream's own later audit entries for that transaction are retracted and
    logged again after it. Other jobs may modify the ledger while the stream is stopped. Their
    audit rows are never modified, and once one of them has altered a transaction, the stream's
    earlier changes to it are marked ``settled``: new changes apply on top of the altered row.
    """
    if parts := store.latest().tables.get(TRANSACTIONS.name):
        store.commit_once(
            _sort_by_id_batch(parts[0]),
            lambda _: _build_sorted_writes(store.open(parts[0])),
        )

    def build_writes(batch_df: DataFrame, latest: Version) -> Writes:
        ledger = ledger_at(latest)
        inputs = _read_batch_inputs(
            ledger, _get_current_parts(latest), batch_df, latest
        )
        history, base_rows = _reconcile_history(inputs)
        replayed = _replay_changes(
            inputs.fresh, history.where(~F.col("settled")), base_rows
        )
        replayed = materialize(_with_revisions(replayed, history), "revised")
        revised = replayed.where("revised")
        logged = materialize(
            with_audit_ids(ledger, revised.where(is_applied()), "seq"), "logged"
        )
        retracted_ids = revised.select("audit_id").dropna()
        journal_dfs = [
            history.where("settled"),
            replayed.where(~F.col("revised")),
            revised.where(~is_applied()).drop("audit_id"),
            logged,
        ]
        staged = _stage_journal(store, union_all(journal_dfs).drop("revised"))
        upserts = change_feed.get_upserted_rows(replayed)
        audit_entries = change_feed.audit_entries(logged, "audit_id")
        return {
            JOURNAL: Upsert(staged, _ID_COLUMNS),
            TRANSACTIONS.name: Upsert(
                upserts, _ID_COLUMNS, replayed.where(is_applied()).select(*_ID_COLUMNS)
            ),
            AUDIT_LOG.name: Upsert(audit_entries, ("audit_id",), retracted_ids),
            QUARANTINED_CHANGES: Upsert(
                change_feed.get_rejected_changes(store.open(staged)),
                _ID_COLUMNS,
                staged,
            ),
        }

    return sink.start(changes, store, "ledger", build_writes, interval)


def read_streamed_audit_entries(version: Version) -> DataFrame:
    """Return the stream's audit log entries, keyed by ``seq`` instead of audit id."""
    return change_feed.audit_entries(version.read(JOURNAL))


def maintain_balances(
    changes: DataFrame,
    opening_ledger: Ledger,
    store: TableStore,
    *,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain each user's balance and transaction count, starting from the opening ledger.

    Each micro-batch reverses its transactions' previous postings and applies the recomputed ones.
    """
    initial_writes = {
        BALANCES: Replace(_compute_opening_balances(opening_ledger)),
        **_build_sorted_writes(opening_ledger.transactions),
    }
    store.commit_once(Batch("opening"), lambda _: initial_writes)

    def build_writes(batch_df: DataFrame, latest: Version) -> Writes:
        inputs = _read_batch_inputs(
            opening_ledger, latest.tables[TRANSACTIONS_BY_ID], batch_df, latest
        )
        staged = _stage_journal(store, _replay_changes(*inputs))
        deltas = _compute_balance_deltas(store.open(staged), 1).unionByName(
            _compute_balance_deltas(inputs.history, -1)
        )
        balances = latest.read(BALANCES, matching=deltas.select("user_id").distinct())
        updated_balances = (
            union_all([balances, deltas])
            .groupBy("user_id")
            .agg(
                F.max("opening_balance").alias("opening_balance"),
                money.total("current_balance").alias("current_balance"),
                F.sum("transaction_count").alias("transaction_count"),
            )
            .where(F.isnotnull("opening_balance"))
        )
        return {
            JOURNAL: Upsert(staged, _ID_COLUMNS),
            BALANCES: Upsert(updated_balances, ("user_id",)),
        }

    return sink.start(changes, store, BALANCES, build_writes, interval)


def _sort_by_id_batch(base_part: Part) -> Batch:
    return Batch(f"order-by-id:{base_part.folder}")


def _build_sorted_writes(transactions: DataFrame) -> Writes:
    return {
        TRANSACTIONS_BY_ID: Replace(
            transactions.select(TRANSACTIONS.columns).orderBy(*_ID_COLUMNS)
        )
    }


def _get_current_parts(latest: Version) -> list[Part]:
    """Return the transaction parts, replacing the first (largest) with its sorted copy, if any."""
    parts = latest.tables.get(TRANSACTIONS.name, [])
    if parts and latest.holds(_sort_by_id_batch(parts[0])):
        return [*latest.tables[TRANSACTIONS_BY_ID], *parts[1:]]
    return parts


def _read_batch_inputs(
    ledger: Ledger, parts: list[Part], batch_df: DataFrame, latest: Version
) -> _MicroBatchInputs:
    """Read a micro-batch's inputs. ``parts`` contain the ledger's transactions, if any."""
    # Starting from the store's session restores adaptive query execution, which streaming disables.
    empty_changes = empty_table(latest.store.spark, TRANSACTION_CHANGES.schema)
    prevalidated = materialize(
        change_feed.prevalidate_changes(ledger, empty_changes.unionByName(batch_df)),
        "batch",
    )
    affected_ids = prevalidated.select(*_ID_COLUMNS).distinct()
    range_filter = build_range_filter(prevalidated, *_ID_COLUMNS)
    stored = (
        latest.store.combine(parts, affected_ids, range_filter)
        if parts
        else ledger.transactions
    )
    stored = stored.select(TRANSACTIONS.columns)
    if JOURNAL not in latest.tables:
        empty_journal = change_feed.resolve_changes(ledger, empty_changes)
        return _MicroBatchInputs(
            prevalidated, empty_table(latest.store.spark, empty_journal.schema), stored
        )
    history = materialize(latest.read(JOURNAL, affected_ids, range_filter), "history")
    return _MicroBatchInputs(
        prevalidated.join(history, "seq", "left_anti"), history, stored
    )


def _reconcile_history(inputs: _MicroBatchInputs) -> list[DataFrame]:
    """Return the history with ``settled`` updated, and the base rows for replaying the rest.

    A row that still matches the stream's last write is rolled back to its state before the
    unsettled changes. Any other row is used as is.
    """
    history = inputs.history
    if "settled" not in history.columns:
        defaults = {"settled": F.lit(False), "audit_id": F.lit(None).cast(ID)}
        return [history.withColumns(defaults), inputs.stored]
    journal_states = change_feed.get_before_after_states(
        history.where(~F.col("settled"))
    )
    journal_states = journal_states.withColumn("touched", F.lit(True))
    current_states = inputs.stored.select(
        "transaction_id", change_feed.row_state().alias("now")
    )
    states = materialize(
        journal_states.join(current_states, "transaction_id", "full"), "states"
    )
    is_externally_modified = F.col("touched") & ~F.col("after").eqNullSafe(F.col("now"))
    flags = states.select("transaction_id", is_externally_modified.alias("overtaken"))
    is_settled = F.col("settled") | F.col("overtaken").eqNullSafe(True)
    base_state = F.when(~is_externally_modified, F.col("before")).otherwise(
        F.col("now")
    )
    return materialize_all(
        "settled",
        skew_join(history, flags, _ID_COLUMNS, "left")
        .withColumn("settled", is_settled)
        .drop("overtaken"),
        states.withColumn("base", base_state)
        .dropna(subset="base")
        .select("transaction_id", "base.*"),
    )


def _replay_changes(
    new_changes: DataFrame, history: DataFrame, base_rows: DataFrame
) -> DataFrame:
    changes = materialize(
        new_changes.unionByName(change_feed.reset_outcomes(history)), "changes"
    )
    return change_feed.replay(
        changes, base_rows, change_feed.group_by_transaction(changes)
    )


def _with_revisions(replayed: DataFrame, history: DataFrame) -> DataFrame:
    """Add existing audit ids, and flag newly applied changes and later ones as ``revised``."""
    journaled = history.select("seq", "audit_id", "settled")
    joined = materialize(replayed.join(journaled, "seq", "left"), "replayed")
    newly_applied = joined.where(is_applied() & F.isnull("settled")).groupBy(
        *_ID_COLUMNS
    )
    joined = skew_join(
        joined, newly_applied.agg(F.min("seq").alias("first_new")), _ID_COLUMNS, "left"
    )
    is_revised = (F.col("seq") >= F.col("first_new")).eqNullSafe(True)
    return joined.withColumns({"revised": is_revised, "settled": F.lit(False)}).drop(
        "first_new"
    )


def _stage_journal(store: TableStore, journal: DataFrame) -> Part:
    return store.stage(JOURNAL, journal.sortWithinPartitions(*_ID_COLUMNS))


def _compute_opening_balances(ledger: Ledger) -> DataFrame:
    totals = ledger.transactions.groupBy("user_id").agg(
        F.sum(money.signed_amount()).alias("balance"), F.count("*").alias("entries")
    )
    return ledger.users.join(totals, "user_id", "left").select(
        "user_id",
        money.total_or_zero("balance").alias("opening_balance"),
        money.total_or_zero("balance").alias("current_balance"),
        money.count_or_zero("entries").alias("transaction_count"),
    )


def _compute_balance_deltas(journal: DataFrame, sign: int) -> DataFrame:
    return change_feed.postings(journal).select(
        "user_id",
        (money.signed_amount() * sign).alias("current_balance"),
        (F.col("weight") * sign).alias("transaction_count"),
    )
