"""Tests for the insight plans, with hand-computed expected results."""

from cashloom.schemas import CATEGORIES, TRANSACTIONS, USERS
from tests.support.comparing import assert_table
from tests.support.rows import category, transaction, user


def make_transactions(*entries):
    """Build transactions from (signed amount, date) pairs, with ids starting at 1."""
    return [
        transaction(
            txn_id,
            1,
            f"{abs(amount):.2f}",
            txn_date,
            type="income" if amount > 0 else "expense",
        )
        for txn_id, (amount, txn_date) in enumerate(entries, start=1)
    ]


def test_running_balance_orders_by_date_and_then_id(run_plan):
    transactions = make_transactions(
        (-4, "2025-01-02"), (10, "2025-01-01"), (-4, "2025-01-02")
    )
    expected = """
        2 1 1 2025-01-01 00:00:00 10.00 10.00
        1 1 2 2025-01-02 00:00:00 -4.00 6.00
        3 1 3 2025-01-02 00:00:00 -4.00 2.00
    """
    types = "bigint bigint bigint time amount total"
    assert_table(
        run_plan("running_balance", {TRANSACTIONS: transactions}), types, expected
    )


def test_trends_fill_missing_months_and_compute_year_over_year_change(run_plan):
    transactions = make_transactions(
        (8, "2024-01-05"), (-2, "2024-01-31 23:59:59"), (-1, "2025-01-01")
    )
    trends_df = run_plan("monthly_trends", {TRANSACTIONS: transactions})
    expected = """
        1 202401 8.00 2.00 6.00 6.00 None None 0.75
        1 202402 0.00 0.00 0.00 6.00 -6.00 None None
        1 202501 0.00 1.00 -1.00 5.00 -1.00 -7.00 None
    """
    types = "bigint int total total total total total total double"
    assert trends_df.count() == 13
    assert_table(
        trends_df.where("period NOT BETWEEN 202403 AND 202412"), types, expected
    )


def test_overdraft_period_ends_at_zero_and_ignores_intraday_balances(run_plan):
    entries = [(-5, 1), (5, 1), (-3, 2), (1, 4), (-1, 5), (3, 7), (-1, 9)]
    transactions = make_transactions(
        *((amount, f"2025-01-0{day}") for amount, day in entries)
    )
    expected = """
        1 2025-01-02 2025-01-06 5 -3.00 2025-01-02
        1 2025-01-09 None None -1.00 2025-01-09
    """
    types = "bigint date date int total date"
    assert_table(
        run_plan("overdraft_spells", {TRANSACTIONS: transactions}), types, expected
    )


def test_month_is_restated_only_by_entries_created_in_later_months(run_plan):
    created_at_by_id = {1: "2024-12-01", 2: "2025-01-31 23:59:59", 4: "2025-02-03"}
    transactions = [
        transaction(n, 1, f"{n}.00", created_at=ts)
        for n, ts in created_at_by_id.items()
    ]
    restated_df = run_plan("late_entry_restatements", {TRANSACTIONS: transactions})
    types = "bigint int int bigint int total total total"
    assert_table(restated_df, types, "1 2025 1 1 3 -3.00 -4.00 -7.00")


def test_ownership_reconciles_user_and_category_net_totals(run_plan):
    transactions = [
        transaction(1, 1, "3.00", type="income"),
        transaction(2, 1, "5.00", user_id=2),
    ]
    tables = {
        USERS: [user(1), user(2)],
        CATEGORIES: [category(1)],
        TRANSACTIONS: [*transactions, transaction(3, 99)],
    }
    expected = """
        1 3.00 0.00 -5.00 -6.00 -8.00
        2 -5.00 -5.00 0.00 0.00 0.00
    """
    assert_table(
        run_plan("ownership_reconciliation", tables), "bigint" + " total" * 5, expected
    )


def test_duplicate_detection_ignores_case_spaces_and_time_but_not_accents_or_tabs(
    run_plan,
):
    descriptions = ["Cafe", " cafe ", "CAFE", "Café", "cafe\t", None, ""]
    transactions = [
        transaction(n, on=f"2025-01-15 0{n}:00", description=d)
        for n, d in enumerate(descriptions)
    ]
    expected = """
        0 2 1 1 expense 10.00 2025-01-15 3 20.00
        5 6 1 1 expense 10.00 2025-01-15 2 10.00
    """
    types = "bigint bigint bigint bigint string amount date bigint total"
    assert_table(
        run_plan("duplicate_entries", {TRANSACTIONS: transactions}), types, expected
    )


SPENDING_TABLES = {
    CATEGORIES: [
        category(1, name="Food"),
        category(2, name="Rent"),
        category(3, 1, "income", name="Pay"),
        category(4, 2, name=" FOOD"),
    ],
    TRANSACTIONS: [
        transaction(1, 1, "1.00"),
        transaction(2, 2, "3.00", "2025-06-30 23:59:59"),
        transaction(3, 4, "3.00", "2025-02-01", user_id=2),
        transaction(4, 99),
    ],
}


def test_category_month_grid_computes_shares_per_user_and_type(run_plan):
    expected = """
        1 1 Food expense 1.00 0.00 0.00 0.00 0.00 0.00 1.00 0.25
        1 2 Rent expense 0.00 0.00 0.00 0.00 0.00 3.00 3.00 0.75
        1 3 Pay income 0.00 0.00 0.00 0.00 0.00 0.00 0.00 None
    """
    types = "bigint bigint string string" + " total" * 7 + " double"
    assert_table(
        run_plan("category_month_grid", SPENDING_TABLES).where("user_id = 1"),
        types,
        expected,
    )


def test_subtotals_group_by_normalized_name_and_count_distinct_users(run_plan):
    expected = """
        1 expense None None None 7.00 3 2
        2 expense food None None 4.00 2 2
        2 expense rent None None 3.00 1 1
        3 expense food 2025 None 4.00 2 2
        3 expense rent 2025 None 3.00 1 1
        4 expense food 2025 1 1.00 1 1
        4 expense food 2025 2 3.00 1 1
        4 expense rent 2025 6 3.00 1 1
    """
    types = "int string string int int total bigint bigint"
    assert_table(run_plan("ledger_subtotals", SPENDING_TABLES), types, expected)


def test_peers_are_ranked_within_normalized_category_name(run_plan):
    expected = """
        1 food 1.00 2 2 0.5
        2 food 3.00 1 2 1.5
        1 rent 3.00 1 1 1.0
    """
    types = "bigint string total bigint bigint double"
    assert_table(run_plan("peer_spending_ranks", SPENDING_TABLES), types, expected)


def test_recurring_payment_spans_years_and_ends_at_missed_month(run_plan):
    months = [
        "2024-11",
        "2024-12",
        "2024-12",
        "2025-01",
        "2025-04",
        "2025-05",
        "2025-06",
    ]
    tables = {
        TRANSACTIONS: make_transactions(*((-9, f"{month}-30") for month in months))
    }
    expected = """
        1 1 expense 9.00 202411 202501 3 4 2025-01-30 00:00:00
        1 1 expense 9.00 202504 202506 3 3 2025-06-30 00:00:00
    """
    key_types = "bigint bigint string amount"
    recurring_df = run_plan("recurring_payments", tables)
    assert_table(recurring_df, f"{key_types} int int int bigint time", expected)
    upcoming_df = run_plan("upcoming_payments", tables)
    assert_table(upcoming_df, f"{key_types} int date", "1 1 expense 9.00 3 2025-07-30")


def test_spending_spike_must_exceed_twice_the_baseline(run_plan):
    amounts = [10, 10, 10, 20, 26]
    transactions = make_transactions(
        *((-amount, f"2025-0{month}-01") for month, amount in enumerate(amounts, 1))
    )
    spikes_df = run_plan("spending_spikes", {TRANSACTIONS: transactions})
    assert_table(spikes_df, "bigint bigint int total total", "1 1 202505 26.00 12.50")


def test_cohorts_include_idle_users_and_exclude_pre_registration_transactions(run_plan):
    registration_dates = ["2025-05-31 23:59:59", "2025-05-01", "2025-07-01"]
    tables = {
        USERS: [
            user(n, registration_date=ts)
            for n, ts in enumerate(registration_dates, start=1)
        ],
        TRANSACTIONS: make_transactions(
            (1, "2025-04-30"), (1, "2025-06-01"), (1, "2025-06-30 12:00")
        ),
    }
    expected = """
        202505 0 2 0 0 0.0
        202505 1 2 1 2 0.5
    """
    types = "int int bigint bigint bigint double"
    assert_table(run_plan("registration_cohorts", tables), types, expected)


def test_date_spine_is_contiguous_through_last_transaction(run_plan):
    transactions = make_transactions(
        (1, "2020-02-28 23:59:59"), (1, "2020-02-28"), (1, "2024-02-28")
    )
    date_spine_df = run_plan("date_spine", {TRANSACTIONS: transactions})
    assert date_spine_df.count() == 1462
    assert_table(
        date_spine_df.where("date < '2020-03-01'"),
        "date bigint",
        "2020-02-28 2 \n 2020-02-29 0",
    )


def test_ledger_scan_counts_nulls_per_column(run_plan):
    profile_df = run_plan(
        "ledger_scan", {USERS: [user(1), user(2, last_login="2025-01-01")]}
    )
    expected = """
        ledger_users last_login False 2 1
        ledger_transactions amount True 0 0
    """
    filtered_df = profile_df.where("column_name IN ('last_login', 'amount')")
    assert_table(filtered_df, "string string boolean bigint bigint", expected)
