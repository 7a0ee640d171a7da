"""Streaming jobs that incrementally maintain tables in ``output``.

By default, a plan replays its input table in a few micro-batches and returns the result. With an
``interval``, it instead polls the table's directory for new files until stopped. Restarting with
the same ``output`` resumes from the last committed batch.
"""

from pyspark.sql import DataFrame, SparkSession

from cashloom.jobs.summary import read_summary
from cashloom.plans.defaults import output_ledger, output_store
from cashloom.schemas import (
    AUDIT_LOG,
    INCOMING_TRANSACTIONS,
    TRANSACTION_CHANGES,
    TRANSACTIONS,
    Table,
)
from cashloom.sources.ledger_store import read_ledger
from cashloom.sources.store import TableStore
from cashloom.sources.streams import follow_table, replay_table
from cashloom.sources.tables import Source
from cashloom.streaming import changes, totals, validation


def stream_validate(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Validate a stream of incoming transactions and report the invalid columns.

    Accepted lines are written with typed values and rejected lines are quarantined, so senders
    can see errors before the next load. Nothing is inserted into the ledger.
    """
    ledger = read_ledger(spark, source)
    store = output_store(spark, output)
    lines_df = _open_input_stream(source, INCOMING_TRANSACTIONS, store, interval)
    validation.validate_transactions(
        lines_df, ledger, store, interval=interval
    ).awaitTermination()
    return validation.read_validation_results(store.latest())


def stream_audit(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Apply a change stream to the ledger's transactions and audit log.

    Changes may be late, duplicated or out of order; the result always matches ``apply_changes``
    on all changes received so far. Returns the audit entries by ``seq``.
    """
    store = output_ledger(spark, source, output)
    changes_df = _open_input_stream(source, TRANSACTION_CHANGES, store, interval)
    changes.maintain_ledger(changes_df, store, interval=interval).awaitTermination()
    return changes.read_streamed_audit_entries(store.latest())


def stream_balances_from_changes(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain user balances from a stream of inserts, updates and deletes.

    An update or delete retracts the previous amount, even if it belonged to another user.
    Returns the opening and current balances.
    """
    initial_ledger = read_ledger(spark, source)
    store = output_store(spark, output)
    changes_df = _open_input_stream(source, TRANSACTION_CHANGES, store, interval)
    changes.maintain_balances(
        changes_df, initial_ledger, store, interval=interval
    ).awaitTermination()
    return store.latest().read(changes.BALANCES)


def stream_monthly_summary(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the monthly summary from transactions arriving in any date order.

    A backdated transaction updates its month, however old. Users without transactions have no row.
    """
    store = output_store(spark, output)
    transactions_df = _open_input_stream(source, TRANSACTIONS, store, interval)
    totals.maintain_monthly_summary(
        transactions_df, store, interval=interval
    ).awaitTermination()
    usernames_df = read_ledger(spark, source).users.select("user_id", "username")
    return usernames_df.join(read_summary(store.latest()), "user_id").drop(
        "merge_action"
    )


def stream_user_balances(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain balances and lifetime totals from a stream of transactions.

    The results match ``user_balances``, limited to users with at least one transaction.
    """
    users_df = read_ledger(spark, source).users
    store = output_store(spark, output)
    transactions_df = _open_input_stream(source, TRANSACTIONS, store, interval)
    totals.maintain_balances(
        transactions_df, users_df, store, interval=interval
    ).awaitTermination()
    return store.latest().read(totals.BALANCES)


def stream_category_totals_from_log(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain category totals using only a stream of audit entries.

    New values are added to their category and old values are subtracted from theirs, so consumers
    need no access to the transactions. A negative total indicates missing audit entries.
    """
    store = output_store(spark, output)
    audit_df = _open_input_stream(source, AUDIT_LOG, store, interval)
    totals.maintain_logged_totals(audit_df, store, interval=interval).awaitTermination()
    return store.latest().read(totals.LOGGED_TOTALS)


def stream_top_categories(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain each user's top three income and expense categories.

    Ties are included and unused categories are not ranked. A category that drops out of the top
    three is removed from the table.
    """
    categories_df = read_ledger(spark, source).categories
    store = output_store(spark, output)
    transactions_df = _open_input_stream(source, TRANSACTIONS, store, interval)
    query = totals.maintain_top_categories(
        transactions_df, categories_df, store, interval=interval
    )
    query.awaitTermination()
    return store.latest().read(totals.TOP_CATEGORIES)


def _open_input_stream(
    source: Source, table: Table, store: TableStore, interval: str | None
) -> DataFrame:
    return (
        follow_table(source, table, store)
        if interval
        else replay_table(source, table, store)
    )
