"""Test reports on the five-user sample ledger against hand-computed results."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from cashloom import (
    LedgerError,
    generate_monthly_report,
    get_balance_over_time,
    get_category_totals,
    register_views,
)
from cashloom.jobs import reports
from cashloom.operators import lookups, views
from cashloom.schemas import CATEGORIES, REPORT_REQUESTS, TRANSACTIONS, USERS
from cashloom.sources.store import TableStore
from tests.support.comparing import assert_same_rows, format_rows, get_physical_plan
from tests.support.rows import category, create_df, report_request, transaction, user

HALF_YEAR = ("2025-01-01", "2025-06-30")


class TestStandingReports:
    def test_monthly_summary_lists_latest_month_first(self, ledger):
        assert format_rows(views.monthly_summary(ledger, ordered=True)) == [
            "1 user1 2025 3 6500.00 0.00 6500.00 2 0",
            "1 user1 2025 2 7800.25 0.00 7800.25 3 0",
            "1 user1 2025 1 6551.25 2342.00 4209.25 3 6",
            "2 user2 2025 1 6500.00 1697.24 4802.76 3 4",
            "3 user3 2025 1 9100.00 2900.00 6200.00 2 3",
            "4 user4 2025 1 7150.50 2600.00 4550.50 3 3",
            "5 user5 2025 1 6000.00 2120.00 3880.00 2 4",
        ]

    @pytest.mark.parametrize(("compat", "count"), [(False, 0), (True, 1)])
    def test_unused_category_has_one_row(self, ledger, compat, count):
        summary = views.monthly_category_summary(ledger, compat, ordered=True).collect()
        unused_counts = [
            (row.category_id, row.transaction_count)
            for row in summary
            if row.year is None
        ]
        assert len(summary) == 44
        assert unused_counts == [
            (category_id, count) for category_id in (3, 12, 13, 14, 15, 34)
        ]
        assert [row.category_name for row in summary[:2]] == ["Salary", "Freelance"]

    def test_includes_user_without_transactions(self, ledger_of):
        ledger = ledger_of({USERS: [user(1)]})
        assert format_rows(views.monthly_summary(ledger)) == [
            "1 user1 None None 0.00 0.00 None 0 0"
        ]
        assert format_rows(views.user_balances(ledger)) == [
            "1 user1 User 1 0.00 None None"
        ]

    def test_top_categories_include_ties_at_rank_three(self, ledger):
        top_df = (
            views.top_categories(ledger, "expense")
            .where("user_id = 1")
            .orderBy("category_id")
        )
        assert format_rows(
            top_df, "category_name", "total_amount", "category_rank"
        ) == [
            "Housing 1500.00 1",
            "Utilities 120.50 3",
            "Groceries 450.75 2",
            "Dining Out 120.50 3",
        ]

    def test_unused_categories_tie_for_last_rank(self, ledger_of):
        categories = [category(category_id) for category_id in range(1, 6)]
        tables = {
            USERS: [user(1)],
            CATEGORIES: categories,
            TRANSACTIONS: [transaction(1)],
        }
        top_df = views.top_categories(ledger_of(tables), "expense").orderBy(
            "category_id"
        )
        assert format_rows(top_df, "category_rank") == ["1", "2", "2", "2", "2"]

    def test_hierarchy_lists_roots_first_and_sorts_ignoring_case_and_accents(
        self, ledger_of
    ):
        names = {1: "zoo", 2: "École", 3: "Fuel", 4: "art"}
        categories = [
            category(category_id, name=name) for category_id, name in names.items()
        ]
        categories.append(category(5, name="Apes", parent_category_id=1))
        ledger = ledger_of({USERS: [user(1)], CATEGORIES: categories})
        hierarchy_df = views.category_hierarchy(ledger, ordered=True)
        assert format_rows(hierarchy_df, "child_category_name") == [
            "art",
            "École",
            "Fuel",
            "zoo",
            "Apes",
        ]

    def test_registered_views_are_queryable_with_sql(self, spark, ledger):
        register_views(ledger)
        balance_df = spark.sql("SELECT * FROM user_balances WHERE user_id = 1")
        assert format_rows(balance_df) == ["1 user1 User 1 18509.50 20851.50 2342.00"]
        expected_counts = {
            "transactions": 39,
            "top_income_categories": 13,
            "top_expense_categories": 16,
        }
        assert {
            name: spark.table(name).count() for name in expected_counts
        } == expected_counts

    def test_balances_scan_transactions_once_with_column_pruning(self, ledger):
        plan = get_physical_plan(views.user_balances(ledger))
        assert plan.count("FileScan") == 2
        assert (
            "ReadSchema: struct<user_id:bigint,amount:decimal(12,2),type:string>"
            in plan
        )


class TestMonthlyReport:
    def test_returns_all_four_sections(self, ledger):
        report = generate_monthly_report(ledger, 2025, 1, user_id=1)
        assert format_rows(report.header) == [
            "1 user1 User 1 2025 1 6551.25 2342.00 4209.25"
        ]
        assert format_rows(
            report.income, "category_name", "total_amount", "transaction_count"
        ) == [
            "Salary 5000.00 1",
            "Freelance 1200.50 1",
            "Dividends 350.75 1",
            "Investments 0.00 0",
            "Bonus 0.00 0",
        ]
        assert format_rows(report.expense, "category_name")[:2] == [
            "Housing",
            "Groceries",
        ]
        top_ids = format_rows(report.top_transactions, "transaction_id")
        assert top_ids == "1 9 2 11 3 10 14 12 13".split()

    @pytest.mark.parametrize("month", [6, 13])
    def test_empty_or_invalid_month_has_zero_totals(self, ledger, month):
        report = generate_monthly_report(ledger, 2025, month, user_id=1, compat=True)
        assert format_rows(report.header) == [
            f"1 user1 User 1 2025 {month} 0.00 0.00 0.00"
        ]
        assert (
            format_rows(report.expense, "total_amount", "transaction_count")
            == ["0.00 1"] * 10
        )
        assert report.top_transactions.isEmpty()

    def test_top_transactions_break_ties_by_lowest_id(self, ledger_of):
        tied_rows = [transaction(transaction_id) for transaction_id in range(12, 0, -1)]
        ledger = ledger_of(
            {USERS: [user(1)], CATEGORIES: [category(1)], TRANSACTIONS: tied_rows}
        )
        top_df = generate_monthly_report(ledger, 2025, 1, user_id=1).top_transactions
        assert format_rows(top_df, "transaction_id") == [str(n) for n in range(1, 11)]

    def test_republishing_overwrites_only_target_month(self, spark, ledger, tmp_path):
        store = TableStore(spark, str(tmp_path))
        for month in (1, 2):
            reports.publish_monthly_report(ledger, store, 2025, month)
        extra_df = create_df(spark, TRANSACTIONS, [transaction(40, 6, "8.00")])
        reports.publish_monthly_report(
            ledger.with_rows(TRANSACTIONS, extra_df), store, 2025, 1
        )
        header_dfs = [store.latest().read(f"header_2025_0{month}") for month in (1, 2)]
        expenses = [
            format_rows(df.where("user_id = 1"), "total_expense") for df in header_dfs
        ]
        assert expenses == [["2350.00"], ["0.00"]]


class TestCategoryTotals:
    def test_sorts_income_first_then_by_amount_descending(self, ledger):
        totals_df = get_category_totals(ledger, *HALF_YEAR, "both", user_id=1)
        assert format_rows(
            totals_df, "category_id", "total_amount", "transaction_count"
        )[:7] == [
            "1 15000.00 3",
            "2 3500.75 3",
            "5 2000.00 1",
            "4 350.75 1",
            "3 0.00 0",
            "6 1500.00 1",
            "8 450.75 1",
        ]

    def test_single_user_result_matches_filtered_all_users_result(self, ledger):
        all_users_df = get_category_totals(ledger, *HALF_YEAR, "Expense")
        single_user_df = get_category_totals(ledger, *HALF_YEAR, "expense", user_id=5)
        assert_same_rows(single_user_df, all_users_df.where("user_id = 5"))

    @pytest.mark.parametrize(("compat", "count"), [(False, "2"), (True, "1")])
    def test_end_date_includes_full_day_unless_compat(self, ledger_of, compat, count):
        timestamps = ["2025-06-30", "2025-06-30 12:00", "2025-07-01"]
        transactions = [
            transaction(n, on=timestamp) for n, timestamp in enumerate(timestamps)
        ]
        ledger = ledger_of({CATEGORIES: [category(1)], TRANSACTIONS: transactions})
        totals_df = get_category_totals(ledger, *HALF_YEAR, compat=compat)
        assert format_rows(totals_df, "transaction_count") == [count]

    def test_date_filter_is_pushed_down_to_scan(self, ledger):
        plan = get_physical_plan(get_category_totals(ledger, *HALF_YEAR))
        assert "GreaterThanOrEqual(transaction_date,2025-01-01T00:00)" in plan


class TestBalanceOverTime:
    def test_weeks_start_on_sunday_and_are_clipped(self, ledger):
        assert format_rows(
            get_balance_over_time(ledger, "weekly", "2025-01-01", "2025-01-18", 1)
        ) == [
            "1 202452 2025-01-01 2025-01-04 0.00 1620.50 -1620.50",
            "1 202501 2025-01-05 2025-01-11 6200.50 536.00 5664.50",
            "1 202502 2025-01-12 2025-01-18 350.75 185.50 165.25",
        ]

    @pytest.mark.parametrize(
        ("compat", "nets"),
        [(False, "4209.25 7800.25 6500.00"), (True, "130486.75 218407.00 201500.00")],
    )
    def test_months_without_transactions_are_zero_filled(self, ledger, compat, nets):
        series_df = get_balance_over_time(ledger, "monthly", *HALF_YEAR, 1, compat)
        assert format_rows(series_df, "net_balance") == [
            *nets.split(),
            "0.00",
            "0.00",
            "0.00",
        ]

    @pytest.mark.parametrize(
        ("compat", "income"), [(False, "1200.50"), (True, "13102.50")]
    )
    def test_only_compat_includes_transactions_outside_date_range(
        self, ledger, compat, income
    ):
        series_df = get_balance_over_time(
            ledger, "monthly", "2025-01-10", "2025-01-11", 1, compat
        )
        assert format_rows(series_df, "income") == [income]

    @pytest.mark.parametrize("compat", [False, True])
    def test_long_series_is_not_truncated(self, ledger, compat):
        date_range = date(2023, 1, 1), date(2025, 12, 31)
        assert (
            get_balance_over_time(ledger, "daily", *date_range, 1, compat).count()
            == 1096
        )
        assert (
            get_balance_over_time(ledger, "monthly", *date_range, 1, compat).count()
            == 36
        )

    @pytest.mark.parametrize("granularity", ["daily", "weekly", "monthly"])
    def test_net_total_is_consistent_across_granularities(self, ledger, granularity):
        series_df = get_balance_over_time(
            ledger, granularity, "2025-01-21", "2025-03-05"
        )
        assert format_rows(series_df.agg(F.sum("net_balance"))) == ["16600.25"]

    @pytest.mark.parametrize(
        ("arguments", "message"),
        [
            (("daily", *HALF_YEAR, 999), "User does not exist"),
            (("daily", *reversed(HALF_YEAR), 999), "User does not exist"),
            (("daily", *reversed(HALF_YEAR), 1), "Start date must be before end date"),
            (("yearly", *HALF_YEAR), "Invalid choice"),
            ((None, *HALF_YEAR), "Missing argument"),
            (("daily", "soon", "later"), "Not a date"),
        ],
    )
    def test_rejects_invalid_arguments(self, ledger, arguments, message):
        with pytest.raises(LedgerError, match=message) as exc_info:
            get_balance_over_time(ledger, *arguments)
        assert exc_info.value.sqlstate == "45000"


class TestLookups:
    def test_table_counts(self, ledger):
        expected_counts = [
            "Users 5",
            "Categories 40",
            "Transactions 39",
            "Audit Log 39",
        ]
        assert format_rows(lookups.table_counts(ledger)) == expected_counts

    def test_user_history_is_sorted_latest_first(self, ledger):
        history_df = lookups.user_transactions(ledger, 3)
        assert format_rows(history_df, "transaction_id") == [
            "23",
            "24",
            "27",
            "22",
            "26",
            "25",
        ]
        assert lookups.user_categories(ledger, 3).count() == 5


def test_responses_are_persisted_and_readable_by_request_id(spark, ledger, tmp_path):
    store = TableStore(spark, str(tmp_path))
    report_name = "balance_over_time"
    january = {"start_date": date(2025, 1, 1), "end_date": date(2025, 1, 31)}

    def serve_requests(*request_ids):
        requests = [
            report_request(n, report_name, n, granularity="Monthly", **january)
            for n in request_ids
        ]
        reports.serve_report_requests(
            ledger, create_df(spark, REPORT_REQUESTS, requests), report_name, store
        )

    serve_requests(1, 2, 9)
    serve_requests(2, 3)
    net_balances = [
        format_rows(reports.read_response(store, report_name, n), "net_balance")
        for n in (1, 2, 3, 9)
    ]
    assert net_balances == [["4209.25"], ["4802.76"], ["6200.00"], []]
    rejected_df = reports.read_rejected_requests(store, report_name)
    assert format_rows(rejected_df, "request_id", "error") == ["9 User does not exist"]
