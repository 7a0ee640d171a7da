"""Tests for updates, deletes, change feeds and repairs on a stored ledger."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cashloom import LedgerStore
from cashloom.errors import ArgumentError, RuleViolationError
from cashloom.jobs import changes, loads, repairs, summary
from cashloom.jobs.batches import quarantine_table_name
from cashloom.operators import audit, hierarchy, reconciliation, views
from cashloom.operators.lookups import recent_audit
from cashloom.plans import sql
from cashloom.schemas import (
    AUDIT_LOG,
    CATEGORY_CHANGES,
    DELETE_REQUESTS,
    INCOMING_TRANSACTIONS,
    TRANSACTION_CHANGES,
    TRANSACTIONS,
    USERS,
)
from cashloom.sources.store import TableStore
from tests.support.comparing import (
    assert_same_rows,
    format_rows,
    run_sql,
    collect_sorted_values,
)
from tests.support.failures import Stopped, fail_before_commit
from tests.support.rows import (
    NOW,
    change,
    delete_request,
    create_df,
    transaction,
    transaction_line,
    user,
)

AUDIT_COLUMNS = (
    "audit_id",
    "transaction_id",
    "action_type",
    "old_amount",
    "new_amount",
)


@pytest.fixture
def messy_store(spark, messy_folder, tmp_path):
    return LedgerStore.continuing(spark, str(tmp_path), messy_folder)


def test_transaction_lifecycle_is_audited_and_id_is_not_reused(spark, ledger, store):
    def insert_transaction(line_id):
        lines_df = create_df(
            spark, INCOMING_TRANSACTIONS, [transaction_line(line_id, amount="5000")]
        )
        loads.load_lines(store, {INCOMING_TRANSACTIONS: lines_df})

    insert_transaction(1)
    changes.update_transactions(store, "transaction_id = 40", {"amount": 5500}, NOW)
    changes.delete_transactions_where(store, "transaction_id = 40", NOW)
    assert_same_rows(store.ledger().transactions, ledger.transactions)
    insert_transaction(2)
    assert format_rows(recent_audit(store.ledger(), 4), *AUDIT_COLUMNS) == [
        "43 41 INSERT None 5000.00",
        "42 40 DELETE 5500.00 None",
        "41 40 UPDATE 5000.00 5500.00",
        "40 40 INSERT None 5000.00",
    ]


class TestFeed:
    def test_incremental_batches_match_full_feed(
        self, spark, messy_store, messy_folder
    ):
        feed_df = spark.read.parquet(f"{messy_folder}/transaction_changes.parquet")
        old_log_df = messy_store.ledger().audit_log
        changes.apply_feed(messy_store, feed_df.where("seq < 700"))
        changes.apply_feed(messy_store, feed_df.where("seq >= 700"))

        statements = sql.get_sql_statements()
        updated_ledger = messy_store.ledger()
        assert_same_rows(
            updated_ledger.transactions,
            run_sql(messy_folder, statements["apply_changes"]),
        )
        expected_entries = run_sql(messy_folder, statements["audit_trail"]).drop("seq")
        assert_same_rows(
            updated_ledger.audit_log.exceptAll(old_log_df), expected_entries
        )

    def test_feed_is_atomic_and_idempotent(self, spark, ledger, store):
        rows = [change(1, "DELETE", 1), change(2, "UPDATE", 1), change(3, "UPDATE", 2)]
        feed_df = create_df(spark, TRANSACTION_CHANGES, rows)
        with fail_before_commit(), pytest.raises(Stopped):
            changes.apply_feed(store, feed_df)
        assert_same_rows(store.ledger().transactions, ledger.transactions)
        assert_same_rows(store.ledger().audit_log, ledger.audit_log)

        changes.apply_feed(store, feed_df)
        changes.apply_feed(store, create_df(spark, TRANSACTION_CHANGES, rows[::-1]))
        new_entries_df = (
            store.ledger().audit_log.where("audit_id > 39").orderBy("audit_id")
        )
        assert format_rows(new_entries_df, *AUDIT_COLUMNS) == [
            "40 1 DELETE 5000.00 None",
            "41 2 UPDATE 1200.50 10.00",
        ]
        rejected_df = store.latest().read(quarantine_table_name(TRANSACTION_CHANGES))
        assert format_rows(rejected_df, "seq", "outcome") == ["2 no_such_row"]

    def test_strict_mode_rejects_batch_with_invalid_change(self, spark, store):
        rows = [change(1, "DELETE", 1), change(2, "UPDATE", 2, amount="0.00")]
        with pytest.raises(RuleViolationError, match="seq 2: not_positive"):
            changes.apply_feed(
                store, create_df(spark, TRANSACTION_CHANGES, rows), on_error="raise"
            )
        assert store.latest().number == 1

    def test_category_feed_allows_cycle_but_rejects_self_parent(self, spark, store):
        base_row = {"category_id": 3, "is_active": False, "changed_at": NOW}
        rows = [
            base_row | {"seq": seq, "parent_category_id": parent_id}
            for seq, parent_id in ((1, 4), (2, 3))
        ]
        version = changes.apply_category_feed(
            store, create_df(spark, CATEGORY_CHANGES, rows)
        )
        reparented_df = store.ledger().categories.where("category_id = 3")
        assert format_rows(reparented_df, "parent_category_id", "is_active") == [
            "4 False"
        ]
        rejected_df = version.read(quarantine_table_name(CATEGORY_CHANGES))
        assert format_rows(rejected_df, "seq", "reason") == [
            "2 A category cannot be its own parent"
        ]


class TestUpdate:
    def test_audits_all_matches_but_sets_updated_at_only_on_changed_rows(self, store):
        changes.update_transactions(
            store, "transaction_id <= 2", {"amount": Decimal(5000)}, NOW
        )
        matched_df = (
            store.ledger()
            .transactions.where("transaction_id <= 2")
            .orderBy("transaction_id")
        )
        assert format_rows(matched_df, "updated_at") == [
            "2025-01-05 00:00:00",
            str(NOW),
        ]
        assert store.ledger().audit_log.where("action_type = 'UPDATE'").count() == 2

    def test_expression_update_is_idempotent(self, store):
        for _ in range(2):
            changes.update_transactions(
                store, "user_id = 3", {"amount": F.col("amount") * 2}, NOW
            )
        assert (
            collect_sorted_values(
                store.ledger().transactions.where("user_id = 3"), "amount"
            )[0]
            == 500
        )

    @pytest.mark.parametrize(
        ("assignments", "reason"),
        [
            ({"amount": 0}, "amount:positive_amount"),
            ({"amount": 10**10}, "amount:bad_value"),
            ({"type": "transfer"}, "type:enum_domain"),
            ({"category_id": 999}, "category_id:foreign_key"),
            ({"transaction_date": None}, "transaction_date:not_null"),
        ],
    )
    def test_rejects_constraint_violations(self, store, assignments, reason):
        with pytest.raises(RuleViolationError, match=reason):
            changes.update_transactions(store, "user_id = 1", assignments, NOW)
        assert store.latest().number == 1

    def test_ids_and_row_timestamps_cannot_be_assigned(self, store):
        with pytest.raises(ArgumentError):
            changes.update_transactions(
                store, "true", {"created_at": datetime(2020, 1, 1)}, NOW
            )


class TestDelete:
    def test_erase_removes_audit_history_without_freeing_ids(self, spark, store):
        requests_df = create_df(
            spark, DELETE_REQUESTS, [delete_request(1, transaction_id=39)]
        )
        changes.erase_transactions(store, requests_df)
        for df in (store.ledger().transactions, store.ledger().audit_log):
            assert collect_sorted_values(df, "transaction_id") == list(range(1, 39))
        for id_column in ("transaction_id", "audit_id"):
            assert store.ledger().highest_id(id_column) == 39

    def test_deletes_only_unreferenced_rows(self, spark, ledger, store):
        parent_id, used_id, unused_id = 3, 6, 12
        rows = [
            delete_request(n, user_id=1, category_id=n)
            for n in (parent_id, used_id, unused_id)
        ]
        changes.delete_unreferenced(store, create_df(spark, DELETE_REQUESTS, rows))
        deleted_df = ledger.categories.exceptAll(store.ledger().categories)
        assert collect_sorted_values(deleted_df, "category_id") == [unused_id]
        assert_same_rows(store.ledger().users, ledger.users)


class TestRepairs:
    def test_repaired_audit_log_reconciles_without_new_chain_breaks(self, messy_store):
        chain_breaks_df = audit.find_chain_breaks(messy_store.ledger().audit_log)
        repairs.repair_audit_log(messy_store, NOW)
        assert audit.reconcile(messy_store.ledger()).isEmpty()
        assert_same_rows(
            audit.find_chain_breaks(messy_store.ledger().audit_log), chain_breaks_df
        )

    def test_removes_duplicate_transactions(self, messy_store):
        repairs.deduplicate_transactions(messy_store, NOW)
        assert reconciliation.duplicate_entries(
            messy_store.ledger().transactions
        ).isEmpty()

    def test_breaks_all_category_cycles(self, messy_store):
        repairs.break_category_cycles(messy_store, NOW)
        assert hierarchy.lowest_cycle_members(messy_store.ledger().categories).isEmpty()


def test_incrementally_merged_summary_matches_full_recompute(spark, ledger, tmp_path):
    store = TableStore(spark, str(tmp_path))
    for remainder in (0, 1, 1):
        batch_df = ledger.transactions.where(F.col("transaction_id") % 2 == remainder)
        summary.merge_load(store, f"load {remainder}", batch_df)
    merged_df = summary.read_summary(store.latest()).drop("merge_action")
    assert_same_rows(merged_df, views.monthly_summary(ledger).drop("username"))


def test_each_summary_refresh_matches_full_recompute(run_plan, tmp_path):
    def refresh_and_verify(transactions, cutoff):
        tables = {USERS: [user(1)], TRANSACTIONS: transactions}
        options = {"entered_since": cutoff, "output": str(tmp_path)}
        merged_df = run_plan("refresh_monthly_summary", tables, **options)
        expected_df = run_plan("monthly_summary", tables).drop("username")
        assert_same_rows(merged_df.drop("merge_action"), expected_df)
        return format_rows(merged_df.orderBy("month"), "merge_action")

    transactions = [transaction(month, on=f"2025-0{month}-10") for month in (1, 2, 3)]
    initial_actions = ["unchanged", "unchanged", "inserted"]
    assert refresh_and_verify(transactions, datetime(2025, 3, 1)) == initial_actions
    assert refresh_and_verify(transactions, datetime(2025, 7, 1)) == initial_actions
    transactions.append(transaction(4, 2, on="2025-01-20", created_at="2025-08-01"))
    assert refresh_and_verify(transactions, datetime(2025, 9, 1)) == [
        "updated",
        "unchanged",
        "unchanged",
    ]
    revised_transactions = [
        *transactions[::3],
        transaction(3, amount="1.00", on="2025-03-10"),
    ]
    assert refresh_and_verify(revised_transactions, datetime(2025, 2, 1)) == [
        "unchanged",
        "updated",
    ]


def test_changes_write_only_affected_rows(spark, store):
    def count_written_rows(version):
        parts = version.tables[TRANSACTIONS.name]
        assert parts[0].outside
        return store.open(parts[-1]).count()

    def make_delete_requests(transaction_id):
        return create_df(
            spark, DELETE_REQUESTS, [delete_request(1, transaction_id=transaction_id)]
        )

    feed_df = create_df(
        spark, TRANSACTION_CHANGES, [change(1, "UPDATE", 3), change(2, "DELETE", 4)]
    )
    update_version = changes.update_transactions(
        store, "transaction_id < 3", {"amount": 1}, NOW
    )
    assert count_written_rows(update_version) == 2
    assert count_written_rows(changes.apply_feed(store, feed_df)) == 1
    assert (
        count_written_rows(changes.delete_transactions(store, make_delete_requests(5)))
        == 0
    )
    assert (
        count_written_rows(
            erase_version := changes.erase_transactions(store, make_delete_requests(6))
        )
        == 0
    )
    assert erase_version.latest_write(AUDIT_LOG.name).isEmpty()
    assert store.ledger().transactions.count() == 36


def test_batches_differing_only_in_null_position_are_both_applied(spark, store):
    for column in ("category_id", "transaction_id"):
        requests_df = create_df(
            spark, DELETE_REQUESTS, [delete_request(1, **{column: 5})]
        )
        changes.delete_transactions(store, requests_df)
    assert store.ledger().transactions.where("transaction_id = 5").isEmpty()


def test_copy_preserves_id_high_water_marks_after_erase(spark, store, tmp_path):
    requests_df = create_df(
        spark, DELETE_REQUESTS, [delete_request(1, transaction_id=39)]
    )
    changes.erase_transactions(store, requests_df)
    ledger_copy = LedgerStore.continuing(
        spark, str(tmp_path / "copy"), store.root
    ).ledger()
    assert [
        ledger_copy.highest_id(id_column)
        for id_column in ("transaction_id", "audit_id")
    ] == [39, 39]
