"""Account maintenance plans: updates, renames, archiving, closures, exports and the daily run."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashloom.functions import money
from cashloom.jobs import accounts, changes, pending, reports
from cashloom.jobs.batches import QUARANTINE
from cashloom.operators.accounts import CategoryRename
from cashloom.operators.arguments import filter_by_user, require_user
from cashloom.plans.defaults import RUN_TIME, output_ledger, output_store
from cashloom.scale.joins import union_all
from cashloom.schemas import (
    AUDIT_LOG,
    CATEGORIES,
    DELETE_REQUESTS,
    EXPENSE,
    INCOME,
    INCOMING_USERS,
    INPUT_TABLES,
    REPORT_REQUESTS,
    USERS,
)
from cashloom.sources.ledger_store import ledger_at, read_ledger
from cashloom.sources.tables import Source, read_table

_DEFAULT_RENAMES = (
    CategoryRename("Takeaway", EXPENSE, "Cafe", EXPENSE),
    CategoryRename("Fuel", EXPENSE, "Motoring", EXPENSE),
    CategoryRename("Parking", EXPENSE, "Motoring", EXPENSE),
    CategoryRename("Sundry", INCOME, "Sundry", EXPENSE),
)


def update_users(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    on_error: str = QUARANTINE,
) -> DataFrame:
    """Update names, email, last login and active flag from incoming lines and return all users.

    Lines match users by id, falling back to username; unmatched lines are ignored. Updates apply
    in order; ``DEFAULT`` keeps the current value and null clears it. Lines that fail validation or
    conflict with another user's username or email are quarantined. The result includes counts of
    applied and rejected updates per user.
    """
    lines_df = read_table(spark, source, INCOMING_USERS)
    version = accounts.update_users(
        output_ledger(spark, source, output), lines_df, on_error
    )
    counts_df = version.latest_write(USERS.name).select(
        "user_id", "applied_count", "refused_count"
    )
    return (
        ledger_at(version)
        .users.join(counts_df, "user_id", "left")
        .fillna(0, counts_df.columns[1:])
    )


def rename_categories(
    spark: SparkSession,
    source: Source,
    renames: Sequence[CategoryRename] = _DEFAULT_RENAMES,
    user_id: int | None = None,
    now: datetime = RUN_TIME,
    output: str | None = None,
    on_error: str = QUARANTINE,
) -> DataFrame:
    """Update category names or types by rule and return all categories with their ``outcome``.

    Matching is case- and accent-insensitive. A change is rejected if it would give the owner two
    categories with the same name and type. Transactions are not modified, so
    ``mismatched_transactions`` counts those whose type now differs from their category's.
    """
    store = output_ledger(spark, source, output)
    version = accounts.rename_categories(store, renames, now, user_id, on_error)
    ledger = ledger_at(version)
    outcomes_df = union_all(
        version.latest_write(table).select(
            "category_id", F.lit(outcome).alias("outcome")
        )
        for outcome, table in (
            ("changed", CATEGORIES.name),
            ("refused", accounts.QUARANTINED_RENAMES),
        )
    )
    mismatch_counts_df = (
        ledger.transactions.groupBy("category_id", "type")
        .count()
        .join(ledger.categories, ["category_id", "type"], "left_anti")
        .groupBy("category_id")
        .agg(F.sum("count").alias("mismatched_transactions"))
    )
    return (
        ledger.categories.join(outcomes_df, "category_id", "left")
        .join(mismatch_counts_df, "category_id", "left")
        .fillna({"outcome": "unmatched", "mismatched_transactions": 0})
    )


def archive_transactions(
    spark: SparkSession,
    source: Source,
    where: str = "transaction_date < '2024-01-01'",
    now: datetime = RUN_TIME,
    actor: str = "archivist",
    output: str | None = None,
) -> DataFrame:
    """Archive transactions matching a predicate and return archived and remaining totals per user.

    Each archived transaction is logged as a delete. A user's archived and remaining balances sum
    to their previous balance, and the two audit ids give the range of their new audit entries.
    """
    store = output_ledger(spark, source, output)
    version = changes.delete_transactions_where(store, where, now, actor, archive=True)
    ledger = ledger_at(version)
    dfs_by_status = {
        "archived": version.latest_write(changes.ARCHIVED_TRANSACTIONS),
        "remaining": ledger.transactions,
    }
    amount_dfs = [
        df.select("user_id", money.signed_amount().alias(status))
        for status, df in dfs_by_status.items()
    ]
    audit_df = version.latest_write(AUDIT_LOG.name).select("user_id", "audit_id")
    agg_exprs = []
    for status in dfs_by_status:
        agg_exprs.append(F.count(status).alias(f"{status}_count"))
        agg_exprs.append(money.total(status).alias(f"{status}_balance"))
    agg_exprs += [
        F.min("audit_id").alias("first_audit_id"),
        F.max("audit_id").alias("last_audit_id"),
    ]
    users_df = ledger.users.select("user_id")
    totals_df = (
        union_all([users_df, audit_df, *amount_dfs]).groupBy("user_id").agg(*agg_exprs)
    )
    return totals_df.join(users_df, "user_id", "left_semi")


def close_accounts(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Close the accounts in the delete queue and report what was deleted and retained for each.

    A user's transactions and their history are deleted. A category is retained if other users
    have transactions or categories in its subtree. Users still referenced by a remaining row are
    deactivated instead of deleted, which preserves referential integrity and other users'
    balances. Files from older versions, archives, exports and quarantines must be removed manually.
    """
    requests_df = read_table(spark, source, DELETE_REQUESTS)
    version = accounts.close_accounts(output_ledger(spark, source, output), requests_df)
    return version.latest_write(accounts.CLOSED_ACCOUNTS)


def export_user_books(
    spark: SparkSession,
    source: Source,
    user_id: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Export ledgers for one user or all users with a queued request, and return control totals.

    The six datasets are the user's categories, category hierarchy, transactions, monthly summary
    and two rankings. A recipient can reconcile each against its row count and total.
    """
    ledger = read_ledger(spark, source)
    require_user(ledger, user_id)
    requesters_df = (
        ledger.users
        if user_id is not None
        else read_table(spark, source, REPORT_REQUESTS)
    )
    return reports.export_user_ledgers(
        ledger, filter_by_user(requesters_df, user_id), output_store(spark, output)
    )


def process_pending_work(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Process all input tables against one ledger and return applied and rejected counts per step.

    Steps run in order: change feeds, loads, deletes, then report requests. Each sees the results
    of earlier steps. Rejected rows are quarantined. To resume, rerun with the same ``output``.
    """
    input_dfs = {table: read_table(spark, source, table) for table in INPUT_TABLES}
    return pending.process_pending(output_ledger(spark, source, output), input_dfs)
