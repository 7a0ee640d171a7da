"""Tests that streams match batch results regardless of batching, arrival order and restarts."""

import pytest
from pyspark.errors import StreamingQueryException

from cashloom.catalog import PLANS
from cashloom.errors import StorageError
from cashloom.jobs.changes import update_transactions
from cashloom.jobs.loads import load_lines
from cashloom.operators import audit, views
from cashloom.plans import sql
from cashloom.schemas import INCOMING_USERS, TRANSACTION_CHANGES, TRANSACTIONS
from cashloom.sources.store import TableStore
from cashloom.sources.streams import follow_table
from cashloom.streaming import changes, totals
from tests.support.comparing import (
    assert_same_rows,
    format_rows,
    run_sql,
    collect_sorted_values,
)
from tests.support.failures import fail_after_commit
from tests.support.inbox import Inbox
from tests.support.rows import NOW, change, create_df, transaction, user_line


# Each plan is paired with the commit number of its second micro-batch.
@pytest.mark.parametrize(
    ("name", "commit"),
    [
        ("stream_validate", 3),
        ("stream_audit", 5),
        ("stream_balances_from_changes", 4),
        ("stream_monthly_summary", 3),
        ("stream_user_balances", 3),
        ("stream_category_totals_from_log", 3),
        ("stream_top_categories", 3),
    ],
)
def test_failure_between_commit_and_checkpoint_creates_no_duplicates(
    spark, messy_folder, tmp_path, name, commit
):
    with fail_after_commit(commit), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        PLANS[name](spark, messy_folder, output=str(tmp_path))
    resumed_df = PLANS[name](spark, messy_folder, output=str(tmp_path))
    assert_same_rows(resumed_df, run_sql(messy_folder, sql.get_sql_statements()[name]))


def test_late_change_updates_table_audit_log_and_quarantine(spark, store, tmp_path):
    inbox = Inbox(spark, tmp_path / "inbox", TRANSACTION_CHANGES)

    def process_batch(*records):
        inbox.deliver(*records)
        changes.maintain_ledger(inbox.stream, store).awaitTermination()
        transactions_df = store.ledger().transactions.where("transaction_id IN (1, 50)")
        entries_df = changes.read_streamed_audit_entries(store.latest())
        quarantined_df = store.latest().read(changes.QUARANTINED_CHANGES)
        audit_rows = sorted(format_rows(entries_df, "seq", "old_amount"))
        audit_df = store.ledger().audit_log
        assert_same_rows(
            audit_df.where("audit_id > 39").drop("audit_id"), entries_df.drop("seq")
        )
        assert audit.find_chain_breaks(audit_df).isEmpty()
        assert audit.reconcile(store.ledger()).isEmpty()
        return (
            format_rows(transactions_df, "transaction_id", "amount"),
            audit_rows,
            collect_sorted_values(quarantined_df, "seq"),
        )

    updates = change(5, "UPDATE", 1, amount="1.00"), change(
        6, "UPDATE", 50, amount="2.00"
    )
    assert process_batch(*updates) == (["1 1.00"], ["5 5000.00"], [6])
    late_changes = change(2, "DELETE", 1), change(3, "INSERT", 50), updates[0]
    assert process_batch(*late_changes) == (
        ["50 2.00"],
        ["2 5000.00", "3 None", "6 10.00"],
        [5],
    )


def test_streaming_and_batch_jobs_can_interleave(spark, store, tmp_path):
    inbox = Inbox(spark, tmp_path / "inbox", TRANSACTION_CHANGES)
    inbox.deliver(
        change(5, "UPDATE", 1, amount="1.00"), change(6, "UPDATE", 2, user_id=6)
    )
    changes.maintain_ledger(inbox.stream, store).awaitTermination()
    update_transactions(store, "transaction_id = 1", {"amount": 2}, NOW)
    load_lines(
        store,
        {INCOMING_USERS: create_df(spark, INCOMING_USERS, [user_line(1, user_id=6)])},
    )
    inbox.deliver(
        change(4, "UPDATE", 1, amount="3.00"), change(7, "UPDATE", 2, user_id=6)
    )
    changes.maintain_ledger(inbox.stream, store).awaitTermination()

    audit_df = store.ledger().audit_log.where("audit_id > 39").orderBy("audit_id")
    assert format_rows(audit_df, "audit_id", "user_id", "old_amount", "new_amount") == [
        "40 1 5000.00 1.00",
        "41 1 1.00 2.00",
        "42 1 2.00 3.00",
        "43 6 1200.50 10.00",
    ]
    assert audit.reconcile(store.ledger()).isEmpty()
    assert format_rows(
        store.latest().read(changes.QUARANTINED_CHANGES), "seq", "outcome"
    ) == ["6 unknown_user"]


def test_stored_ledger_can_be_replayed(spark, ledger, store):
    balances_df = PLANS["stream_user_balances"](spark, store.root)
    assert_same_rows(balances_df, views.user_balances(ledger))


def test_running_stream_picks_up_new_files(spark, ledger, tmp_path):
    inbox = Inbox(spark, tmp_path / "ledger_transactions.parquet", TRANSACTIONS)
    store = TableStore(spark, str(tmp_path / "balances"))
    stream_df = follow_table(str(tmp_path), TRANSACTIONS, store)
    query = totals.maintain_balances(
        stream_df, ledger.users, store, interval="1 second"
    )
    try:
        for transaction_id, balance in enumerate(["-10.00", "-20.00"]):
            inbox.deliver(transaction(transaction_id))
            query.processAllAvailable()
            assert format_rows(
                store.latest().read(totals.BALANCES), "current_balance"
            ) == [balance]
    finally:
        query.stop()
    with pytest.raises(StorageError, match="would count twice"):
        follow_table(str(tmp_path / "elsewhere"), TRANSACTIONS, store)


def test_category_can_drop_out_of_and_reenter_top_k(spark, ledger, tmp_path):
    inbox = Inbox(spark, tmp_path / "inbox", TRANSACTIONS)
    store = TableStore(spark, str(tmp_path / "ranking"))

    def process_batch(*records):
        inbox.deliver(*records)
        query = totals.maintain_top_categories(
            inbox.stream, ledger.categories, store, k=1
        )
        query.awaitTermination()
        return collect_sorted_values(
            store.latest().read(totals.TOP_CATEGORIES), "category_id"
        )

    assert process_batch(transaction(1, 6, "5.00")) == [6]
    assert process_batch(transaction(2, 7, "8.00")) == [7]
    assert process_batch(transaction(3, 6, "3.00")) == [6, 7]
