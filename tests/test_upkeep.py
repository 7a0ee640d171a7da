"""Tests for user updates, renames, archiving, account closures, exports and pending work."""

import pytest

from cashloom import LedgerStore, read_ledger
from cashloom.catalog import PLANS
from cashloom.errors import ArgumentError
from cashloom.jobs import accounts, changes, reports
from cashloom.operators import audit, books
from cashloom.schemas import (
    AUDIT_LOG,
    CATEGORIES,
    DELETE_REQUESTS,
    INCOMING_TRANSACTIONS,
    INCOMING_USERS,
    LEDGER_TABLES,
    REPORT_REQUESTS,
    TRANSACTION_CHANGES,
    TRANSACTIONS,
    USERS,
)
from cashloom.sources.store import TableStore
from tests.support import households
from tests.support.comparing import (
    assert_same_rows,
    assert_table,
    format_rows,
    collect_sorted_values,
)
from tests.support.failures import Stopped, fail_after_commit
from tests.support.rows import (
    category,
    change,
    delete_request,
    logged_insert,
    report_request,
    transaction,
    transaction_line,
    user,
    user_line,
)


def test_user_updates_apply_in_order_and_reject_username_conflicts(
    spark, run_plan, tmp_path
):
    def make_update(line_id, user_id, username, email, **overrides):
        overrides = {"full_name": "N", "last_login": "DEFAULT"} | overrides
        return user_line(
            line_id, user_id=user_id, username=username, email=email, **overrides
        )

    tables = {
        USERS: [user(1), user(2, last_login="2025-01-01"), user(3)],
        INCOMING_USERS: [
            make_update(
                1, 1, "ann", "a@x.y", last_login="2025-02-01", is_active="FALSE"
            ),
            make_update(2, None, "USER1", "A@x.y", registration_date=None),
            make_update(3, 2, "user1", "b@x.y"),
            make_update(4, 2, "Ánn", "c@x.y"),
            make_update(5, 1, "ann", "a@x.y"),
            make_update(6, 2, "bob", "b@x.y", last_login=None),
            make_update(7, 2, "bob", "nowhere"),
            make_update(8, 9, "user3", "z@x.y"),
        ],
    }
    expected = """
        1 USER1 A@x.y N 2025-01-01 00:00:00 2025-02-01 00:00:00 False 2 1
        2 bob b@x.y N 2025-01-01 00:00:00 None True 1 3
        3 user3 user3@example.com User 3 2025-01-01 00:00:00 None True 0 0
    """
    types = "bigint string string string time time boolean bigint bigint"
    for _ in range(2):
        assert_table(
            run_plan("update_users", tables, output=str(tmp_path)), types, expected
        )
    quarantined_df = (
        LedgerStore(spark, str(tmp_path))
        .latest()
        .read(accounts.QUARANTINED_USER_UPDATES)
    )
    assert sorted(format_rows(quarantined_df, "line_id", "reasons")) == [
        *(f"{line_id} username:unique_user" for line_id in (3, 4, 5)),
        "7 email:email_pattern",
    ]


def test_renames_keep_names_unique_per_owner(run_plan):
    names = ["Takeaway", "CAFÉ", "parking", "Fuel", "Fuel "]
    categories = [category(n, name=name) for n, name in enumerate(names, start=1)]
    tables = {
        USERS: [user(1), user(2)],
        CATEGORIES: [
            *categories,
            category(6, 2, name="Fuel"),
            category(7, 2, "income", name="sundry"),
        ],
        TRANSACTIONS: [transaction(1, 7, type="income"), transaction(2, 7)],
    }
    columns = ("category_id", "name", "type", "outcome", "mismatched_transactions")
    expected = """
        1 Takeaway expense refused 0
        2 CAFÉ expense unmatched 0
        3 Motoring expense changed 0
        4 Fuel expense refused 0
        5 Fuel  expense unmatched 0
        6 Motoring expense changed 0
        7 Sundry expense changed 1
    """
    renamed_df = run_plan("rename_categories", tables).select(*columns)
    assert_table(renamed_df, "bigint string string string bigint", expected)

    invalid_renames = [
        ["Fuel", "expense", "x" * 51, "expense"],
        ["Sundry", "income", None, "transfer"],
    ]
    result_df = run_plan(
        "rename_categories", tables, renames=invalid_renames, user_id=2
    )
    outcomes = format_rows(
        result_df.where("outcome != 'unmatched'"), "category_id", "outcome"
    )
    assert sorted(outcomes) == ["6 refused", "7 refused"]


def test_archiving_is_cumulative_and_skips_rows_where_predicate_is_null(
    spark, ledger, store
):
    def archive(predicate):
        summary_df = PLANS["archive_transactions"](
            spark, store.root, predicate, output=store.root
        )
        return format_rows(summary_df.where("user_id = 3"))

    for _ in range(2):
        assert archive("category_id = 23 OR description = 'x'") == [
            "3 2 7600.00 4 -1400.00 40 41"
        ]
    assert archive("category_id = 25") == ["3 1 -2200.00 3 800.00 42 42"]
    archived_df = store.latest().read(changes.ARCHIVED_TRANSACTIONS)
    assert_same_rows(
        archived_df.union(store.ledger().transactions), ledger.transactions
    )
    assert audit.reconcile(store.ledger()).isEmpty()


def test_account_closure_retains_only_rows_other_users_depend_on(
    spark, run_plan, tmp_path
):
    # Category ID -> (owner, parent). User 3 stays active, has a transaction in category 2, and
    # owns category 8, whose parent is in the cycle formed by 6 and 7.
    tree = {1: (1, None), 2: (1, 1), 3: (1, 1), 4: (2, 5), 5: (2, 4)}
    tree |= {6: (1, 7), 7: (1, 6), 8: (3, 7)}
    posted = [
        transaction(1, 2, user_id=3),
        transaction(2, 8),
        transaction(3, 4, user_id=2),
    ]
    log_only = [
        transaction(1, user_id=4),
        transaction(2, user_id=3),
        transaction(9, user_id=2),
    ]
    tables = {
        USERS: [user(user_id) for user_id in range(1, 6)],
        CATEGORIES: [
            category(n, owner, parent_category_id=parent)
            for n, (owner, parent) in tree.items()
        ],
        TRANSACTIONS: posted,
        AUDIT_LOG: [
            logged_insert(t) | {"audit_id": n}
            for n, t in enumerate(posted + log_only, 1)
        ],
        DELETE_REQUESTS: [
            delete_request(n, user_id=u) for n, u in enumerate([1, 1, 2, 4, 5, 99])
        ],
    }
    expected = """
        1 deactivated 1 1 0 1 4
        2 removed 1 2 0 2 0
        4 deactivated 0 0 1 0 0
        5 removed 0 0 0 0 0
    """
    for _ in range(2):
        closed_df = run_plan("close_accounts", tables, output=str(tmp_path))
        assert_table(closed_df, "bigint string" + " bigint" * 5, expected)
    ledger = read_ledger(spark, str(tmp_path))
    remaining_ids = [
        collect_sorted_values(ledger.table(table), table.key) for table in LEDGER_TABLES
    ]
    assert remaining_ids == [[1, 3, 4], [1, 2, 6, 7, 8], [1], [1, 4]]
    assert collect_sorted_values(ledger.users.where("is_active"), "user_id") == [3]
    assert [ledger.highest_id(table.key) for table in LEDGER_TABLES] == [5, 8, 9, 6]


def test_user_export_matches_full_result_filtered_by_user(
    spark, messy_folder, tmp_path
):
    for _ in range(2):
        PLANS["export_user_books"](spark, messy_folder, output=str(tmp_path))
    ledger = read_ledger(spark, messy_folder)
    store = TableStore(spark, str(tmp_path))
    for part in books.PARTS:
        expected = (
            books.get_book_part(ledger, part, None).where("user_id = 7").toArrow()
        )
        assert_same_rows(reports.read_export(store, part, 7), expected)
        assert_same_rows(books.get_book_part(ledger, part, 7), expected)


@pytest.mark.parametrize(
    "name",
    [
        "monthly_summary",
        "monthly_category_summary",
        "top_income_categories",
        "user_balances",
    ],
)
def test_report_can_be_filtered_by_user(spark, household_folder, name):
    expected_df = PLANS[name](spark, household_folder).where("user_id = 2")
    assert_same_rows(PLANS[name](spark, household_folder, user_id=2), expected_df)
    with pytest.raises(ArgumentError, match="User does not exist"):
        PLANS[name](spark, household_folder, user_id=99)


def test_pending_steps_read_earlier_commits_and_resume_after_failure(
    spark, run_plan, tmp_path
):
    tables = households.tables() | {
        TRANSACTION_CHANGES: [change(1, "INSERT", 50), change(2, "DELETE", 99)],
        INCOMING_USERS: [user_line(1, user_id=6)],
        INCOMING_TRANSACTIONS: [
            transaction_line(1, user_id=6),
            transaction_line(2, amount="0"),
        ],
        DELETE_REQUESTS: [
            delete_request(1, transaction_id=50, user_id=6, category_id=12)
        ],
        REPORT_REQUESTS: [
            report_request(1, "user_transactions", 6),
            report_request(2, "other"),
        ],
    }
    with fail_after_commit(4), pytest.raises(Stopped):
        run_plan("process_pending_work", tables, output=str(tmp_path))
    steps_df = run_plan("process_pending_work", tables, output=str(tmp_path))
    expected = """
        2 transaction_changes 1 1
        3 incoming_users 1 0
        5 incoming_transactions 1 1
        6 transaction_deletions 1 0
        7 user_and_category_deletions 1 1
        11 other_calls 1 1
    """
    assert_table(steps_df.where("done_count > 0"), "int string bigint bigint", expected)
    store = LedgerStore(spark, str(tmp_path))
    assert collect_sorted_values(
        store.latest().read("user_transactions_answers"), "transaction_id"
    ) == [51]
    assert (
        store.ledger().audit_log.count() == 42
        and audit.reconcile(store.ledger()).isEmpty()
    )
