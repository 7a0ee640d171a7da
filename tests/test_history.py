"""Tests for audit log queries and change feed previews, with hand-computed expected results."""

from cashloom.schemas import (
    AUDIT_LOG,
    CATEGORIES,
    TRANSACTION_CHANGES,
    TRANSACTIONS,
    USERS,
)
from tests.support.comparing import assert_table
from tests.support.rows import category, change, transaction, user

AUDIT_ENTRIES = [
    (1, 1, 1, "INSERT", None, "5.00", None, 1, "2024-12-01", "ann"),
    (2, 1, 2, "UPDATE", "5.00", "8.00", 1, 2, "2024-12-01", "ann"),
    (3, 1, 2, "DELETE", "8.00", None, 2, None, "2025-01-01", "ann"),
    (4, 2, 1, "UPDATE", "3.00", "3.00", 1, 1, "2024-12-31 23:59:59", "Ann"),
]
TABLES = {
    USERS: [user(1), user(2), user(3)],
    CATEGORIES: [
        category(1, 1, "income"),
        category(2, name="Café"),
        category(3, 2, name="CAFE"),
    ],
    TRANSACTIONS: [
        transaction(2, 1, "3.00", type="income"),
        transaction(3, 2, user_id=2),
    ],
    AUDIT_LOG: [
        dict(zip(AUDIT_LOG.columns, entry, strict=True)) for entry in AUDIT_ENTRIES
    ],
    TRANSACTION_CHANGES: [
        change(1, "insert", 7),
        change(2, "DELETE", 7),
        change(3, "UPDATE", 2, amount="4.00"),
        change(4, "UPDATE", 2, amount="6.00", user_id=2, transaction_date="2025-02-01"),
        change(5, "UPDATE", 3, amount="0.00"),
    ],
}


def test_version_is_valid_until_next_audit_entry(run_plan):
    expected = """
        1 1 1 1 5.00 1 2024-12-01 00:00:00 2024-12-01 00:00:00 UPDATE
        1 2 2 2 8.00 2 2024-12-01 00:00:00 2025-01-01 00:00:00 DELETE
        2 1 4 1 3.00 1 2024-12-31 23:59:59 None None
    """
    types = "bigint int bigint bigint amount bigint time time string"
    assert_table(run_plan("transaction_versions", TABLES), types, expected)


def test_balances_as_of_cutoff_is_exclusive(run_plan):
    expected = """
        1 1 3.00 0.00 3.00
        2 1 0.00 8.00 -8.00
        3 0 0.00 0.00 0.00
    """
    assert_table(
        run_plan("balances_as_of", TABLES), "bigint bigint total total total", expected
    )


def test_audit_activity_groups_actors_case_sensitively(run_plan):
    expected = """
        ann 2024 12 1 1 0 2 1 1 3.00 0.00
        ann 2025 1 0 0 1 1 0 0 0.00 8.00
        Ann 2024 12 0 1 0 1 0 0 0.00 0.00
    """
    types = "string int int" + " bigint" * 6 + " total total"
    assert_table(run_plan("audit_activity", TABLES), types, expected)


def test_net_changes_exclude_offsetting_and_rejected_changes(run_plan):
    types = "bigint string bigint bigint amount time string string bigint bigint"
    expected = "2 UPDATE 2 1 6.00 2025-02-01 00:00:00 None income 4 2"
    assert_table(run_plan("net_changes", TABLES), types, expected)


def test_reassigned_transaction_restates_old_and_new_user_months(run_plan):
    expected = """
        1 2025 1 3.00 0.00 0.00 0.00 -3.00
        2 2025 2 0.00 6.00 0.00 0.00 6.00
    """
    types = "bigint int int" + " total" * 5
    assert_table(run_plan("changes_monthly_impact", TABLES), types, expected)


def test_cross_user_transaction_is_reassigned_only_if_user_has_matching_category(
    run_plan,
):
    tables = TABLES | {
        TRANSACTIONS: [*TABLES[TRANSACTIONS], transaction(4, 2, user_id=3)]
    }
    types = "bigint bigint bigint string amount amount bigint bigint time string"
    expected = "5 3 2 UPDATE 10.00 10.00 2 3 2025-07-17 00:00:00 ops"
    assert_table(
        run_plan("rehome_shared_bookings", tables, actor="ops"), types, expected
    )
