"""Test load output, quarantining, idempotency and atomicity.

All names and addresses are synthetic.
"""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cashloom import Ledger, LedgerStore
from cashloom.errors import RuleViolationError, StorageError
from cashloom.jobs import loads
from cashloom.jobs.batches import quarantine_table_name
from cashloom.operators.checks import find_ledger_violations
from cashloom.operators.intake import validate_existing_transactions
from cashloom.operators.lookups import table_counts
from cashloom.schemas import (
    AUDIT_LOG,
    INCOMING_CATEGORIES,
    INCOMING_TRANSACTIONS,
    INCOMING_USERS,
    TRANSACTIONS,
    USERS,
)
from tests.support.comparing import assert_same_rows, format_rows, collect_sorted_values
from tests.support.failures import Stopped, fail_before_commit
from tests.support.rows import (
    NOW,
    category_line,
    create_df,
    transaction,
    transaction_line,
    user,
    user_line,
)

BASELINE_COUNTS = ["5", "40", "39", "39"]


def counts(store):
    return format_rows(table_counts(store.ledger()), "record_count")


def load(store, table, lines, **options):
    return loads.load_lines(
        store, {table: create_df(store.spark, table, lines)}, **options
    )[table]


def get_rejection_reasons(result):
    return dict(result.rejected.select("line_id", "reasons").collect())


def test_user_load_applies_defaults_and_generates_ids_above_max(store):
    result = load(
        store,
        INCOMING_USERS,
        [
            user_line(1),
            user_line(2, user_id=20, is_active="FALSE", last_login="DEFAULT"),
            user_line(3, username="ÜSER1"),
            user_line(
                4, username="free", email="no-at.example.com", registration_date=None
            ),
            user_line(5, username="free", registration_date="2025-02-03"),
        ],
    )
    new_users_df = store.ledger().users.where("user_id > 5").orderBy("user_id")
    assert format_rows(
        new_users_df, "user_id", "registration_date", "last_login", "is_active"
    ) == [
        f"20 {NOW} None False",
        f"21 {NOW} None True",
        "22 2025-02-03 00:00:00 None True",
    ]
    assert get_rejection_reasons(result) == {
        3: "username:unique_user",
        4: "registration_date:not_null,email:email_pattern",
    }


def test_category_rejection_cascades_to_descendants(store):
    def build_chain(root_id, root_parent_id):
        descendant_ids = range(root_id + 1, root_id + 20)
        root = category_line(
            root_id, category_id=root_id, parent_category_id=root_parent_id
        )
        return [
            root,
            *(
                category_line(n, category_id=n, parent_category_id=n - 1)
                for n in descendant_ids
            ),
        ]

    self_parent_line = category_line(300, category_id=300, parent_category_id=300)
    result = load(
        store,
        INCOMING_CATEGORIES,
        [*build_chain(100, 6), *build_chain(200, 999), self_parent_line],
    )
    assert collect_sorted_values(result.accepted, "category_id") == list(
        range(100, 120)
    )
    reasons = get_rejection_reasons(result)
    assert reasons[200] == "parent_category_id:foreign_key"
    assert reasons[219] == "parent_category_id:rejected_parent"
    assert "self_parent" in reasons[300]


def test_load_with_intra_batch_references_is_atomic_and_idempotent(spark, store):
    lines = {
        INCOMING_USERS: [user_line(1, user_id=50), user_line(2, user_id=51, email="")],
        INCOMING_CATEGORIES: [
            category_line(n, category_id=n, user_id=n) for n in (50, 51)
        ],
        INCOMING_TRANSACTIONS: [
            transaction_line(
                n, user_id=n, category_id=n, type="Expense", amount="0.005"
            )
            for n in (50, 51)
        ],
    }
    batch = {table: create_df(spark, table, rows) for table, rows in lines.items()}
    with fail_before_commit(), pytest.raises(Stopped):
        loads.load_lines(store, batch)
    assert counts(store) == BASELINE_COUNTS

    first_run_df = loads.get_line_outcomes(loads.load_lines(store, batch))
    rerun_df = loads.get_line_outcomes(loads.load_lines(store, batch))
    assert_same_rows(rerun_df, first_run_df)
    assert counts(store) == ["6", "41", "40", "40"]
    audit_entry_df = store.ledger().audit_log.where("audit_id = 40")
    assert format_rows(audit_entry_df) == [
        f"40 40 50 INSERT None 0.01 None 50 {NOW} clerk"
    ]


def test_strict_mode_rejects_batch_with_one_invalid_line(store):
    lines = [transaction_line(1), transaction_line(2, type="expense")]
    with pytest.raises(
        RuleViolationError, match="Transaction type must match category type"
    ):
        load(store, INCOMING_TRANSACTIONS, lines, on_error="raise")
    assert counts(store) == BASELINE_COUNTS


def test_insert_accepts_typed_rows_with_subset_of_columns(spark, store):
    base_schema = (
        "line_id long, user_id long, category_id long, amount decimal(6,2), type string"
    )
    rows = [(1, 1, 1, Decimal("12.50"), "income", date(2025, 4, 1))]
    input_df = spark.createDataFrame(rows, f"{base_schema}, transaction_date date")
    inserted_dfs = [
        loads.insert(store, TRANSACTIONS, df, NOW)
        for df in (input_df, input_df.drop("transaction_date"))
    ]
    assert [
        format_rows(df, "transaction_id", "amount", "transaction_date")
        for df in inserted_dfs
    ] == [
        ["40 12.50 2025-04-01 00:00:00"],
        [f"41 12.50 {NOW}"],
    ]


def test_failed_statement_writes_no_rows_to_ledger(spark, store):
    lines = [
        transaction_line(1, statement_id=1),
        transaction_line(2, statement_id=2, amount="7"),
        transaction_line(3, statement_id=1, amount="0.004"),
    ]
    loads.insert_statements(store, create_df(spark, INCOMING_TRANSACTIONS, lines))
    assert counts(store) == ["5", "40", "40", "40"]
    assert format_rows(
        store.ledger().transactions.where("transaction_id = 40"), "amount"
    ) == ["7.00"]
    failed_df = store.latest().read(loads.FAILED_STATEMENTS).orderBy("line_id")
    assert format_rows(failed_df, "line_id", "first_error") == [
        "1 amount:positive_amount",
        "3 amount:positive_amount",
    ]


def test_build_ledger_quarantines_invalid_transactions_and_is_idempotent(
    spark, ledger, tmp_path
):
    wrong_type_df = create_df(spark, TRANSACTIONS, [transaction(99, 1, type="expense")])
    source = ledger.with_rows(TRANSACTIONS, wrong_type_df)
    store = LedgerStore(spark, str(tmp_path))
    for _ in range(2):
        row_counts = format_rows(loads.build_ledger(source, store))
        assert row_counts == [
            "Users 5 0",
            "Categories 40 0",
            "Transactions 39 1",
            "Audit Log 39 0",
        ]
    quarantined_df = store.latest().read(quarantine_table_name(TRANSACTIONS))
    assert format_rows(quarantined_df, "transaction_id", "reasons") == [
        "99 type:type_match"
    ]
    assert_same_rows(store.ledger().audit_log, ledger.audit_log)
    assert spark.table("monthly_summary").count() == 7


def test_validation_rejects_null_transaction_id_or_user_id(ledger):
    nulled_columns = {
        name: F.nullif(name, F.lit(1)) for name in ("transaction_id", "user_id")
    }
    invalid_df = ledger.transactions.where("transaction_id <= 2").withColumns(
        nulled_columns
    )
    validated_df = validate_existing_transactions(
        ledger.with_table(TRANSACTIONS, invalid_df)
    )
    assert collect_sorted_values(validated_df, "reasons") == [
        "transaction_id:not_null,user_id:not_null",
        "user_id:not_null",
    ]


def test_build_ledger_rejects_duplicate_ids_and_uppercase_types(
    spark, ledger, tmp_path
):
    invalid_rows = [transaction(99, type="INCOME"), transaction(1, type="income")]
    source = ledger.with_rows(
        TRANSACTIONS, create_df(spark, TRANSACTIONS, invalid_rows)
    )
    store = LedgerStore(spark, str(tmp_path))
    with pytest.raises(RuleViolationError, match="user_id 1 is on several rows"):
        loads.build_ledger(
            source.with_rows(USERS, create_df(spark, USERS, [user(1)])), store
        )
    assert "Transactions 38 3" in format_rows(loads.build_ledger(source, store))
    quarantined_df = store.latest().read(quarantine_table_name(TRANSACTIONS))
    assert collect_sorted_values(quarantined_df, "reasons") == [
        *["transaction_id:primary_key"] * 2,
        "type:lower_case",
    ]
    with pytest.raises(StorageError, match="already holds"):
        loads.build_ledger(ledger, store)


def test_build_ledger_does_not_overwrite_existing_ledger(ledger, store):
    with pytest.raises(StorageError, match="already holds"):
        loads.build_ledger(ledger, store)


def test_stored_tables_are_checked_for_nulls_and_duplicate_keys(spark, ledger):
    invalid_users_df = create_df(
        spark, USERS, [user(6, username="USER1"), user(7, email="nowhere")]
    )
    duplicate_df = ledger.transactions.where("transaction_id = 1")
    transactions_df = ledger.transactions.unionByName(
        duplicate_df.drop("type"), allowMissingColumns=True
    )
    users_df = ledger.users.union(invalid_users_df)
    invalid_ledger = Ledger.of(
        users_df, ledger.categories, transactions_df, ledger.table(AUDIT_LOG)
    )
    assert sorted(
        format_rows(
            find_ledger_violations(invalid_ledger), "row_id", "rule", "column_name"
        )
    ) == [
        "1 not_null type",
        "1 primary_key transaction_id",
        "6 unique_user username",
        "7 email_pattern email",
    ]
