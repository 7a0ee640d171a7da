"""Process all pending inputs for a ledger in a single run."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashloom.jobs import changes, loads, reports
from cashloom.jobs.batches import quarantine_table_name
from cashloom.operators import edits, lookups
from cashloom.operators import requests as queue
from cashloom.scale.joins import union_all
from cashloom.schemas import (
    AUDIT_LOG,
    CATEGORY_CHANGES,
    DELETE_REQUESTS,
    TARGET_TABLES,
    REPORT_REQUESTS,
    TRANSACTION_CHANGES,
    Table,
)
from cashloom.sources.ledger_store import LedgerStore
from cashloom.sources.store import Upsert
from cashloom.sources.workspace import scratch_space

OTHER_CALLS = "other_calls"
_LISTING_HANDLERS = {
    queue.USER_CATEGORIES: lookups.user_categories,
    queue.USER_TRANSACTIONS: lookups.user_transactions,
}

# Maps each step name to its (accepted, rejected) rows.
StepResults = dict[str, tuple[DataFrame, DataFrame]]


def process_pending(store: LedgerStore, inputs: Mapping[Table, DataFrame]) -> DataFrame:
    """Process change feeds, loads, deletes and queued report requests, in that order.

    Each step sees the writes of earlier steps and commits independently. An interrupted run is
    safe to retry: committed batches are identified by their input, and responses overwrite earlier
    ones for the same requests. Returns each ``step`` with its ``done_count`` and ``refused_count``.
    """
    steps = _apply_feeds(store, inputs)
    load_results = loads.load_lines(
        store, {table: inputs[table] for table in TARGET_TABLES}
    )
    steps |= {table.name: result for table, result in load_results.items()}
    steps |= _apply_deletes(store, inputs[DELETE_REQUESTS])
    steps |= _process_requests(store, inputs[REPORT_REQUESTS])
    count_columns = ("done_count", "refused_count")
    step_counts = (
        df.select(F.lit(position), F.lit(step), F.count("*")).toDF(
            "position", "step", name
        )
        for position, (step, outcomes) in enumerate(steps.items(), start=1)
        for name, df in zip(count_columns, outcomes, strict=True)
    )
    aggregates = (F.sum(name).alias(name) for name in count_columns)
    return (
        union_all(step_counts)
        .groupBy("position", "step")
        .agg(*aggregates)
        .orderBy("position")
    )


def _apply_feeds(store: LedgerStore, inputs: Mapping[Table, DataFrame]) -> StepResults:
    category_changes = inputs[CATEGORY_CHANGES]
    category_version = changes.apply_category_feed(store, category_changes)
    category_rejects = category_version.latest_write(
        quarantine_table_name(CATEGORY_CHANGES)
    )
    latest_write = changes.apply_feed(store, inputs[TRANSACTION_CHANGES]).latest_write
    audit_entries = latest_write(AUDIT_LOG.name)
    transaction_rejects = latest_write(quarantine_table_name(TRANSACTION_CHANGES))
    return {
        CATEGORY_CHANGES.name: (
            category_changes.select("seq").subtract(category_rejects.select("seq")),
            category_rejects,
        ),
        TRANSACTION_CHANGES.name: (audit_entries, transaction_rejects),
    }


def _apply_deletes(store: LedgerStore, requests: DataFrame) -> StepResults:
    """Apply deletes, starting with transactions, as that may leave categories unreferenced."""
    deleted = changes.delete_transactions(store, requests).latest_write(AUDIT_LOG.name)
    unmatched_ids = (
        requests.select("transaction_id")
        .dropna()
        .subtract(deleted.select("transaction_id"))
    )
    delete_results = changes.delete_unreferenced(store, requests).latest_write(
        changes.DELETE_RESULTS
    )
    is_deletable = F.col("outcome") == edits.DELETABLE
    return {
        "transaction_deletions": (deleted, unmatched_ids),
        "user_and_category_deletions": (
            delete_results.where(is_deletable),
            delete_results.where(~is_deletable),
        ),
    }


def _process_requests(store: LedgerStore, requests: DataFrame) -> StepResults:
    """Serve queued requests, storing reports per request and deduplicating listings per user."""
    ledger = store.ledger()
    for report in reports.REPORT_HANDLERS:
        reports.serve_report_requests(ledger, requests, report, store)
    other_requests = requests.where(~F.col("report").isin(*reports.REPORT_HANDLERS))
    with scratch_space(store.spark):
        writes = {
            OTHER_CALLS: Upsert(
                queue.check_requests(other_requests, ledger.users), ("request_id",)
            )
        }
        for report, handler in _LISTING_HANDLERS.items():
            user_ids = (
                queue.filter_by_report(other_requests, report)
                .select("user_id")
                .distinct()
            )
            writes[f"{report}_answers"] = Upsert(
                handler(ledger, user_ids), ("user_id",), user_ids
            )
        version = store.latest().commit(writes)
    table_names = [
        *(f"{report}_calls" for report in reports.REPORT_HANDLERS),
        OTHER_CALLS,
    ]
    request_results = {name: version.latest_write(name) for name in table_names}
    is_accepted = F.col("accepted")
    return {
        name: (df.where(is_accepted), df.where(~is_accepted))
        for name, df in request_results.items()
    }
