"""Building audit entries and querying history from the audit log."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cashloom.functions import money
from cashloom.functions.periods import timestamp_literal, year_and_month
from cashloom.ledger import Ledger
from cashloom.scale.numbering import assign_ids
from cashloom.scale.windows import (
    OrderedGroups,
    last_preceding_value,
    lead_value,
    running_sum,
)
from cashloom.schemas import AUDIT_LOG, DELETE, INSERT, UPDATE


def with_audit_ids(ledger: Ledger, df: DataFrame, order_by: str) -> DataFrame:
    """Assign the ledger's next available audit ids to a materialized ``df``."""
    return assign_ids(df, "audit_id", order_by, ledger.highest_id("audit_id"))


def build_log_entries(
    transactions: DataFrame, action: str, timestamp: Column | str, actor: Column | str
) -> DataFrame:
    """Build one audit row per transaction. The input must already have an ``audit_id``.

    Inserts have no old values and deletes have no new values. For updates, the old values come
    from the struct column ``previous``.
    """
    old_prefix = {INSERT: None, UPDATE: "previous.", DELETE: ""}[action]
    values = {
        "action_type": F.lit(action),
        "action_timestamp": timestamp,
        "changed_by": actor,
    }
    for name in ("amount", "category_id"):
        typed_null = F.lit(None).cast(AUDIT_LOG.schema[f"old_{name}"].dataType)
        values[f"old_{name}"] = (
            typed_null if old_prefix is None else F.col(old_prefix + name)
        )
        values[f"new_{name}"] = typed_null if action == DELETE else F.col(name)
    columns = {n: F.col(v) if isinstance(v, str) else v for n, v in values.items()}
    return transactions.withColumns(columns).select(AUDIT_LOG.columns)


def get_latest_entries(audit_log: DataFrame) -> DataFrame:
    """Return each transaction's state according to its latest audit entry."""
    state_columns = {
        "deleted": F.col("action_type") == DELETE,
        "logged_user_id": F.col("user_id"),
        "logged_amount": F.col("new_amount"),
        "logged_category_id": F.col("new_category_id"),
    }
    return audit_log.groupBy("transaction_id").agg(
        F.max("audit_id").alias("last_audit_id"),
        *(
            F.max_by(value, "audit_id").alias(name)
            for name, value in state_columns.items()
        ),
    )


def reconcile(ledger: Ledger) -> DataFrame:
    """Return transactions whose stored state differs from the audit log, with the ``finding``."""
    stored_amount = F.col("amount").alias("stored_amount")
    return _find_mismatches(ledger).select(
        "transaction_id", "finding", "last_audit_id", "logged_amount", stored_amount
    )


def build_correcting_entries(ledger: Ledger, now: datetime, actor: str) -> DataFrame:
    """Build one entry per ``reconcile`` finding to bring the audit log in sync with the table.

    The entries have no ``audit_id`` yet.
    """
    exists_in_log = ~F.col("deleted")
    action = (
        F.when(F.isnull("is_stored"), DELETE)
        .when(exists_in_log, UPDATE)
        .otherwise(INSERT)
    )
    return _find_mismatches(ledger).select(
        "transaction_id",
        F.coalesce("user_id", "logged_user_id").alias("user_id"),
        action.alias("action_type"),
        F.when(exists_in_log, F.col("logged_amount")).alias("old_amount"),
        F.col("amount").alias("new_amount"),
        F.when(exists_in_log, F.col("logged_category_id")).alias("old_category_id"),
        F.col("category_id").alias("new_category_id"),
        timestamp_literal(now).alias("action_timestamp"),
        F.lit(actor).alias("changed_by"),
    )


def _find_mismatches(ledger: Ledger) -> DataFrame:
    compare_columns = ("user_id", "amount", "category_id")
    stored = ledger.transactions.select(
        "transaction_id", *compare_columns, F.lit(True).alias("is_stored")
    )
    values_match = F.struct(*compare_columns).eqNullSafe(
        F.struct(*(f"logged_{name}" for name in compare_columns))
    )
    is_deleted = F.col("deleted")
    finding = (
        F.when(F.isnull("last_audit_id"), "unlogged")
        .when(F.isnull("is_stored"), F.when(~is_deleted, "missing_delete"))
        .when(is_deleted, "deleted_but_stored")
        .when(~values_match, "values_differ")
    )
    return (
        stored.join(get_latest_entries(ledger.audit_log), "transaction_id", "full")
        .withColumn("finding", finding)
        .where(F.isnotnull("finding"))
    )


def find_chain_breaks(audit_log: DataFrame) -> DataFrame:
    """Return entries inconsistent with their transaction's previous entry, with the ``finding``."""
    is_delete = F.col("action_type") == DELETE
    is_insert = F.col("action_type") == INSERT
    entry = F.struct(
        "audit_id", is_delete.alias("deleted"), "new_amount", "new_category_id"
    )
    matches_previous = F.col("old_amount").eqNullSafe(
        F.col("previous.new_amount")
    ) & F.col("old_category_id").eqNullSafe(F.col("previous.new_category_id"))
    finding = (
        F.when(is_insert, F.when(~F.col("previous.deleted"), "second_insert"))
        .when(F.isnull("previous"), "no_insert")
        .when(F.col("previous.deleted"), "after_delete")
        .when(~matches_previous, "old_values_differ")
    )
    return (
        _group_by_transaction(audit_log)
        .scan(audit_log, previous=last_preceding_value(entry))
        .select(
            "audit_id",
            "transaction_id",
            "action_type",
            F.col("previous.audit_id").alias("previous_audit_id"),
            finding.alias("finding"),
        )
        .where(F.isnotnull("finding"))
    )


def transaction_versions(audit_log: DataFrame) -> DataFrame:
    """Return one row per transaction version (SCD Type 2), valid until the next audit entry."""
    is_version = F.col("action_type") != DELETE
    versioned = _group_by_transaction(audit_log).scan(
        audit_log,
        version=running_sum(is_version.cast("int")),
        following=lead_value(F.struct("action_timestamp", "action_type")),
    )
    return versioned.where(is_version).select(
        "transaction_id",
        F.col("version").cast("int").alias("version"),
        "audit_id",
        "user_id",
        F.col("new_amount").alias("amount"),
        F.col("new_category_id").alias("category_id"),
        F.col("action_timestamp").alias("valid_from"),
        F.col("following.action_timestamp").alias("valid_to"),
        F.col("following.action_type").alias("ended_by"),
    )


def balances_as_of(ledger: Ledger, as_of: datetime) -> DataFrame:
    """Return each user's point-in-time totals from the audit entries strictly before ``as_of``.

    The audit log does not record the type, so the category's current type is used.
    """
    prior_entries = ledger.audit_log.where(
        F.col("action_timestamp") < timestamp_literal(as_of)
    )
    active_transactions = (
        get_latest_entries(prior_entries)
        .where(~F.col("deleted") & F.isnotnull("logged_amount"))
        .select("logged_user_id", "logged_category_id", "logged_amount")
        .toDF("user_id", "category_id", "amount")
    )
    totals = (
        active_transactions.groupBy("user_id", "category_id")
        .agg(F.sum("amount").alias("amount"), F.count("*").alias("entries"))
        .join(ledger.categories.select("category_id", "type"), "category_id")
        .groupBy("user_id")
        .agg(F.sum("entries").alias("entries"), *money.cash_flow_totals())
    )
    return ledger.users.join(totals, "user_id", "left").select(
        "user_id",
        money.count_or_zero("entries").alias("transaction_count"),
        money.total_or_zero("income").alias("income"),
        money.total_or_zero("expense").alias("expense"),
        money.total_or_zero(F.col("income") - F.col("expense")).alias("balance"),
    )


def summarize_actor_activity(audit_log: DataFrame) -> DataFrame:
    """Aggregate inserts, updates, deletes and distinct affected users by actor and month."""
    is_insert, is_update, is_delete = (
        F.col("action_type") == a for a in (INSERT, UPDATE, DELETE)
    )

    def is_changed(name: str) -> Column:
        return is_update & ~F.col(f"old_{name}").eqNullSafe(F.col(f"new_{name}"))

    amount_delta = F.abs(F.col("new_amount") - F.col("old_amount"))
    return audit_log.groupBy("changed_by", *year_and_month("action_timestamp")).agg(
        F.count_if(is_insert).alias("inserts"),
        F.count_if(is_update).alias("updates"),
        F.count_if(is_delete).alias("deletes"),
        F.count_distinct("user_id").alias("users_touched"),
        F.count_if(is_changed("amount")).alias("amount_changes"),
        F.count_if(is_changed("category_id")).alias("category_moves"),
        money.total(F.when(is_update, amount_delta)).alias("amount_shifted"),
        money.total(F.when(is_delete, F.col("old_amount"))).alias("amount_deleted"),
    )


def _group_by_transaction(audit_log: DataFrame) -> OrderedGroups:
    return OrderedGroups.of(audit_log, ["transaction_id"], ["audit_id"], "audit_id")
