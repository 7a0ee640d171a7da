"""Test queued report requests and incoming line validation against hand-computed results."""

from datetime import date

import pytest

from cashloom.schemas import (
    AUDIT_LOG,
    CATEGORIES,
    INCOMING_CATEGORIES,
    INCOMING_TRANSACTIONS,
    INCOMING_USERS,
    REPORT_REQUESTS,
    TRANSACTIONS,
    USERS,
)
from tests.support.comparing import assert_table, collect_sorted_values
from tests.support.rows import (
    category,
    category_line,
    logged_insert,
    report_request,
    transaction,
    transaction_line,
    user,
    user_line,
)

BASE_TABLES = {
    USERS: [user(1, is_active=False)],
    CATEGORIES: [
        category(1, name="Food"),
        category(2, name="Rent"),
        category(3, 1, "income", name="Pay"),
    ],
    TRANSACTIONS: [
        transaction(1, 1, "4.00", "2025-01-15"),
        transaction(2, 1, "1.00", "2025-01-15 12:00", type="income"),
        transaction(3, 2, "5.00", "2025-01-01", user_id=2),
    ],
}
JANUARY = {"start_date": date(2025, 1, 1), "end_date": date(2025, 1, 15)}
VIOLATION_COLUMN_TYPES = "string bigint string string"


def tables_with_requests(*requests):
    return BASE_TABLES | {REPORT_REQUESTS: [*requests, requests[0]]}


def test_request_is_rejected_by_first_failing_check(run_plan):
    reversed_range = {"start_date": date(2025, 1, 2), "end_date": date(2025, 1, 1)}
    tables = tables_with_requests(
        report_request(1, "category_totals", 9, type="both "),
        report_request(2, "category_totals", 9),
        report_request(3, "category_totals", **reversed_range),
        report_request(4, "category_totals", type="BOTH", **reversed_range),
        report_request(
            5, "monthly_report", report_year=1, report_month=13, **reversed_range
        ),
    )
    expected = """
        1 category_totals False Invalid choice
        2 category_totals False User does not exist
        3 category_totals False Missing argument
        4 category_totals False Start date must be before end date
        5 monthly_report True None
    """
    validated_df = run_plan("check_report_requests", tables)
    assert_table(validated_df, "bigint string boolean string", expected)


def test_monthly_report_category_totals_include_other_users_transactions(run_plan):
    requests = (
        report_request(month, "monthly_report", report_year=2025, report_month=month)
        for month in (1, 13)
    )
    expected = """
        1 header 1 1 user1 -3.00 None 1.00 4.00
        1 income 3 1 Pay 0.00 0 None None
        1 expense 2 1 Rent 5.00 1 None None
        1 expense 1 2 Food 4.00 1 None None
        1 top 1 1 Food 4.00 None None None
        1 top 2 2 Food 1.00 None None None
        13 header 1 1 user1 0.00 None 0.00 0.00
        13 income 3 1 Pay 0.00 0 None None
        13 expense 1 1 Food 0.00 0 None None
        13 expense 2 1 Rent 0.00 0 None None
    """
    column_types = "bigint string bigint int string total bigint total total"
    assert_table(
        run_plan("serve_monthly_reports", tables_with_requests(*requests)),
        column_types,
        expected,
    )


def test_category_totals_in_default_and_compat_modes(run_plan):
    tables = tables_with_requests(
        report_request(1, "category_totals", type="Both", **JANUARY),
        report_request(2, "category_totals", type="expense", **JANUARY),
        report_request(3, "category_totals", type="income"),
    )
    expected_full_days = """
        1 1 3 Pay income 0.00 0 1
        1 1 1 Food expense 5.00 2 2
        1 1 2 Rent expense 5.00 1 2
        2 1 2 Rent expense 5.00 1 1
        2 1 1 Food expense 4.00 1 2
    """
    expected_midnight_cutoff = """
        1 1 3 Pay income 0.00 0
        1 1 1 Food expense 4.00 1
        1 1 2 Rent expense 5.00 1
        2 1 2 Rent expense 5.00 1
        2 1 1 Food expense 4.00 1
        3 1 3 Pay income 0.00 0
    """
    column_types = "bigint bigint bigint string string total bigint"
    assert_table(
        run_plan("serve_category_totals", tables),
        f"{column_types} int",
        expected_full_days,
    )
    assert_table(
        run_plan("category_totals_compat", tables),
        column_types,
        expected_midnight_cutoff,
    )


def test_compat_series_multiplies_totals_by_days_and_truncates_at_1000_days(run_plan):
    long_range = {"start_date": date(2020, 1, 1), "end_date": date(2025, 1, 1)}
    tables = tables_with_requests(
        report_request(1, "balance_over_time", granularity="Weekly", **JANUARY),
        report_request(
            2, "balance_over_time", **JANUARY | {"end_date": date(2025, 1, 2)}
        ),
        report_request(3, "balance_over_time", granularity="daily", **long_range),
    )
    expected = """
        1 1 202452 2025-01-01 2025-01-04 0.00 0.00 0.00
        1 1 202501 2025-01-05 2025-01-11 0.00 0.00 0.00
        1 1 202502 2025-01-12 2025-01-15 4.00 16.00 -12.00
        2 1 202501 2025-01-01 2025-01-02 2.00 8.00 -6.00
    """
    series_df = run_plan("balance_over_time_compat", tables)
    column_types = "bigint bigint int date date total total total"
    assert_table(series_df.where("request_id < 3"), column_types, expected)
    assert series_df.where("request_id = 3").count() == 1000


TABLES_WITH_INCOMING_LINES = BASE_TABLES | {
    INCOMING_USERS: [
        user_line(1, user_id=1),
        user_line(2, user_id=5, email=None),
        user_line(3, user_id=5),
    ],
    INCOMING_CATEGORIES: [
        category_line(1, category_id=1, name="FÖÖD", type="Expense"),
        category_line(2, category_id=8, name="Food ", parent_category_id=9),
        category_line(3, name="Food", type="income", parent_category_id=8),
        category_line(4, name="Food", user_id=6),
    ],
    INCOMING_TRANSACTIONS: [
        transaction_line(1, user_id=5, category_id=9),
        transaction_line(2, user_id=None),
    ],
    AUDIT_LOG: [logged_insert(transaction(1)), logged_insert(transaction(4))],
}


@pytest.mark.parametrize(
    ("check", "expected"),
    [
        (
            "check_foreign_keys",
            """
            incoming_categories 2 foreign_key parent_category_id
            incoming_categories 4 foreign_key user_id
            incoming_transactions 1 foreign_key category_id
            transaction_audit_log 4 deleted_transaction transaction_id
            """,
        ),
        (
            "check_primary_key",
            """
            incoming_users 1 primary_key user_id
            incoming_users 3 primary_key user_id
            incoming_categories 1 primary_key category_id
            """,
        ),
        ("check_unique_category", "incoming_categories 1 unique_category name"),
    ],
)
def test_key_checks_include_valid_and_invalid_incoming_lines(run_plan, check, expected):
    assert_table(
        run_plan(check, TABLES_WITH_INCOMING_LINES).drop("message"),
        VIOLATION_COLUMN_TYPES,
        expected,
    )


def test_composed_and_decomposed_unicode_names_are_duplicates_in_any_script(run_plan):
    unicode_variants = {
        "\u304c": "\u304b\u3099",
        "\u0622": "\u0627\u0653",
        "\u0958": "\u0915\u093c",
    }
    unicode_variants["e"] = "e\u1dc4"
    stored_names = list(enumerate(unicode_variants))
    incoming_names = list(enumerate([*unicode_variants.values(), "\u304d"]))
    tables = {
        USERS: [user(n, username=name) for n, name in stored_names],
        CATEGORIES: [category(n, name=name) for n, name in stored_names],
        INCOMING_USERS: [user_line(n, username=name) for n, name in incoming_names],
        INCOMING_CATEGORIES: [
            category_line(n, name=name) for n, name in incoming_names
        ],
    }
    for check_plan in ("check_unique_user", "check_unique_category"):
        assert collect_sorted_values(run_plan(check_plan, tables), "row_id") == [
            0,
            1,
            2,
            3,
        ]
    for load_plan in ("load_users", "load_categories"):
        assert collect_sorted_values(run_plan(load_plan, tables), "line_id") == [4]
