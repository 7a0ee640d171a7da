"""Test partition pruning, predicate pushdown and skew handling."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from cashloom import read_ledger
from cashloom.jobs import reports, summary
from cashloom.learning.unusual_transactions import flag_unusual
from cashloom.operators import lookups
from cashloom.operators.monthly_report import build_top_transactions_section
from cashloom.scale.joins import salted_join_totals
from cashloom.scale.pieces import build_range_filter
from cashloom.scale.windows import OrderedGroups
from cashloom.schemas import (
    CATEGORIES,
    REPORT_REQUESTS,
    TRANSACTION_CHANGES,
    TRANSACTIONS,
)
from cashloom.sources.store import TableStore
from cashloom.streaming import changes
from tests.support.comparing import get_physical_plan, collect_sorted_values
from tests.support.inbox import Inbox
from tests.support.rows import (
    category,
    change,
    create_df,
    report_request,
    transaction,
    write_tables,
)


@pytest.fixture
def scans(monkeypatch):
    """Return a function listing a table's file scans in all Parquet writes since its last call."""
    original_parquet = DataFrameWriter.parquet
    plans = []

    def parquet_spy(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        return original_parquet(writer, *args, **kwargs)

    def pop_scans(table_pattern):
        file_scans = re.findall(
            rf"FileScan .*/(?:{table_pattern})[.-].*", "\n".join(plans)
        )
        plans.clear()
        return file_scans

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return pop_scans


def test_monthly_reports_share_one_scan_pruned_to_requested_months(
    spark, store, tmp_path, scans
):
    store.compact()
    scans("ledger_transactions")
    request = report_request(1, "monthly_report", report_year=2025, report_month=2)
    response_store = TableStore(spark, str(tmp_path / "answers"))
    reports.serve_report_requests(
        store.ledger(),
        create_df(spark, REPORT_REQUESTS, [request]),
        "monthly_report",
        response_store,
    )
    (scan,) = scans("ledger_transactions")
    assert re.search(r"PartitionFilters: \[[^\]]*202502", scan)


def test_summary_merge_prunes_partitions_to_loaded_months(
    spark, ledger, tmp_path, scans
):
    store = TableStore(spark, str(tmp_path))
    summary.merge_load(store, "all", ledger.transactions)
    summary.merge_load(store, "again", ledger.transactions_in_month(2025, 2))
    (scan,) = scans(summary.CATEGORY_USAGE_TABLE)
    assert re.search(r"PartitionFilters: \[[^\]]*202502", scan)


def test_micro_batch_pushes_id_filter_down_to_ledger_and_journal(
    spark, store, tmp_path, scans
):
    inbox = Inbox(spark, tmp_path / "inbox", TRANSACTION_CHANGES)
    for transaction_id in (3, 7):
        existing_folders = [
            part.folder for part in store.latest().tables.get(changes.JOURNAL, [])
        ]
        inbox.deliver(change(transaction_id, "DELETE", transaction_id))
        changes.maintain_ledger(inbox.stream, store).awaitTermination()
        file_scans = scans(
            f"{changes.TRANSACTIONS_BY_ID}|data/ledger_transactions|{changes.JOURNAL}"
        )
        file_scans = [
            s
            for s in file_scans
            if changes.JOURNAL not in s
            or any(folder in s for folder in existing_folders)
        ]
        assert file_scans and all(
            f"LessThanOrEqual(transaction_id,{transaction_id})" in scan
            for scan in file_scans
        )


def test_range_filter_covers_all_ids_and_excludes_large_gaps(spark):
    all_ids_df = spark.range(-50_000, 50_000)
    target_ids_df = all_ids_df.where(
        "id IN (-40000, 0) OR id BETWEEN 20000 AND 29000 AND id % 3 = 0"
    )
    target_ids_df = target_ids_df.union(spark.range(2**60, 2**60 + 3))
    range_filter = build_range_filter(target_ids_df, "id")
    assert target_ids_df.where(~range_filter).isEmpty()
    assert all_ids_df.where(range_filter).count() < 12_000
    assert all_ids_df.where(build_range_filter(target_ids_df.limit(0), "id")).isEmpty()


def test_user_history_is_filtered_before_skew_detection(ledger, monkeypatch):
    original_of, input_counts = OrderedGroups.of, []

    def ordered_groups_spy(df, *args):
        input_counts.append(df.count())
        return original_of(df, *args)

    monkeypatch.setattr(OrderedGroups, "of", ordered_groups_spy)
    assert [lookups.user_transactions(ledger, 3).count()] == input_counts == [6]


def test_top_transactions_are_limited_before_shuffle_and_skip_unknown_categories(
    ledger_of,
):
    transactions = [transaction(n, 1 if n < 20 else 2, f"{n}.00") for n in range(1, 25)]
    top_df = build_top_transactions_section(
        ledger_of({CATEGORIES: [category(1)], TRANSACTIONS: transactions}), 2025, 1
    )
    plan_below_limit = (
        get_physical_plan(top_df)
        .partition("Partial")[2]
        .partition("ledger_transactions")[0]
    )
    assert plan_below_limit and "hashpartitioning" not in plan_below_limit
    assert collect_sorted_values(top_df, "transaction_id") == list(range(10, 20))


@pytest.fixture
def session(spark):
    """Return a session with automatic broadcast joins and AQE disabled so they cannot mask skew."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 32)
    return session


def get_partition_sizes(df):
    return [
        size
        for _, size in df.groupBy(F.spark_partition_id()).agg(F.count("*")).collect()
    ]


def test_salted_join_spreads_skewed_key_across_partitions(session):
    skewed_df = session.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, -1, id % 5000) AS key"
    )
    joined_df = salted_join_totals(
        skewed_df, skewed_df.groupBy("key").count(), ["key"], "count", "id"
    )
    sizes = get_partition_sizes(joined_df)
    assert sum(sizes) == 30_000 and max(sizes) < 3_000


def test_flag_unusual_spreads_skewed_category_across_partitions(session, tmp_path):
    user_ids = [0 if n % 3 == 0 else n % 1_000 for n in range(9_000)]
    tables = {
        CATEGORIES: [category(n, user_id=n) for n in range(1_000)],
        TRANSACTIONS: [
            transaction(n, user_id, user_id=user_id)
            for n, user_id in enumerate(user_ids)
        ],
    }
    all_flagged_df = flag_unusual(
        read_ledger(session, write_tables(tmp_path, tables)), deviations=-1
    )
    sizes = get_partition_sizes(all_flagged_df)
    assert sum(sizes) == 9_000 and max(sizes) < 900
