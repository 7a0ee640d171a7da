"""Conditional updates, delete requests and category changes."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cashloom import errors
from cashloom.functions.money import count_or_zero
from cashloom.functions.periods import timestamp_literal
from cashloom.ledger import Ledger
from cashloom.operators import rules
from cashloom.scale.joins import union_all
from cashloom.schemas import (
    CATEGORIES,
    CATEGORY_CHANGES,
    TRANSACTION_VALUES,
    TRANSACTIONS,
)

DELETABLE = "deletable"
_REFERENCE_COUNTS = ("category_refs", "transaction_refs", "audit_refs")


def apply_assignments(
    transactions: DataFrame,
    condition: Column,
    assignments: Mapping[str, object],
    now: datetime,
) -> DataFrame:
    """Return all transactions after an update, with ``matched``, ``previous`` and ``reasons``.

    Each assigned value is a constant or a column expression evaluated against the original row.
    ``updated_at`` is set to ``now`` only where a value actually changes.
    """
    if not assignments or not set(assignments) <= set(TRANSACTION_VALUES):
        raise errors.ArgumentError(
            f"An update must set some of {', '.join(TRANSACTION_VALUES)}"
        )
    is_matched = F.col("matched")
    values = F.struct(*TRANSACTION_VALUES)
    new_values, cast_rules = {}, []
    for name, value in assignments.items():
        raw_value = _as_column(value)
        cast_value = raw_value.try_cast(TRANSACTIONS.schema[name].dataType)
        cast_failed = is_matched & raw_value.isNotNull() & cast_value.isNull()
        cast_rules.append(
            rules.Rule("bad_value", name, cast_failed, f"the value does not fit {name}")
        )
        cast_value = F.lower(cast_value) if name == "type" else cast_value
        new_values[name] = F.when(is_matched, cast_value).otherwise(F.col(name))

    tracking_columns = {
        "matched": F.coalesce(condition, F.lit(False)),
        "previous": values,
    }
    updated = rules.with_reasons(
        transactions.withColumns(tracking_columns), cast_rules
    ).withColumns(new_values)
    is_changed = is_matched & ~values.eqNullSafe(F.col("previous"))
    updated_at = F.when(is_changed, timestamp_literal(now)).otherwise(
        F.col("updated_at")
    )
    return updated.withColumn("updated_at", updated_at)


def require_valid_update(
    ledger: Ledger, matched_rows: DataFrame, assigned_columns: set[str]
) -> None:
    """Raise an error if an assigned column of any matched row violates a rule after the update."""
    update_rules = [
        *rules.not_null(TRANSACTIONS.required),
        *rules.max_lengths(TRANSACTIONS.columns),
        rules.known_type(),
        rules.positive_amount(),
    ]
    if assigned_columns & {"user_id", "category_id"}:
        matched_rows = rules.with_references(
            matched_rows, ledger.users, ledger.categories
        )
        update_rules += rules.foreign_key_rules()
    validated = rules.with_reasons(
        matched_rows, [rule for rule in update_rules if rule.column in assigned_columns]
    )
    rules.require_valid_rows(validated, "transaction_id")


def _as_column(value: object) -> Column:
    return timestamp_literal(value) if isinstance(value, datetime) else F.lit(value)


def match_delete_requests(transactions: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the transactions requested for deletion, each joined to its first request."""
    request = F.struct("request_id", "requested_at", "requested_by")
    requests_with_id = requests.where(F.isnotnull("transaction_id"))
    first_requests = requests_with_id.groupBy("transaction_id").agg(
        F.min(request).alias("request")
    )
    return transactions.join(
        first_requests.select("transaction_id", "request.*"), "transaction_id"
    )


def build_delete_requests(
    transactions: DataFrame, now: datetime, actor: str
) -> DataFrame:
    """Build one delete request per transaction."""
    return transactions.select(
        F.col("transaction_id").alias("request_id"),
        "transaction_id",
        timestamp_literal(now).alias("requested_at"),
        F.lit(actor).alias("requested_by"),
    )


def check_restrict_delete(ledger: Ledger, requests: DataFrame) -> DataFrame:
    """Count references to each requested user and category and report whether it is deletable."""
    user_results = _check_delete_references(
        "user",
        requested=requests.select("user_id"),
        stored=ledger.users.select("user_id"),
        category_refs=ledger.categories.select("user_id"),
        transaction_refs=ledger.transactions.select("user_id"),
        audit_refs=ledger.audit_log.select("user_id"),
    )
    category_results = _check_delete_references(
        "category",
        requested=requests.select("category_id"),
        stored=ledger.categories.select("category_id"),
        category_refs=ledger.categories.select("parent_category_id"),
        transaction_refs=ledger.transactions.select("category_id"),
    )
    return user_results.unionByName(category_results)


def _check_delete_references(target: str, **ids_by_role: DataFrame) -> DataFrame:
    """Check whether the requested ids are deletable, given a one-column DataFrame of ids per role.

    All inputs are unioned into one aggregation, which avoids joins and lets hot keys be partially
    aggregated before the shuffle.
    """
    roles = ("requested", "stored", *_REFERENCE_COUNTS)
    tagged_ids = union_all(
        ids.toDF("target_id").withColumn("role", F.lit(roles.index(role)))
        for role, ids in ids_by_role.items()
    )
    outcome = (
        F.when(F.col("stored") == 0, "not_found")
        .when(F.greatest(*_REFERENCE_COUNTS) > 0, "restricted")
        .otherwise(DELETABLE)
    )
    return (
        tagged_ids.where(F.isnotnull("target_id"))
        .groupBy("target_id")
        .agg(
            *(
                F.count_if(F.col("role") == i).alias(role)
                for i, role in enumerate(roles)
            )
        )
        .where(F.col("requested") > 0)
        .withColumns({"target": F.lit(target), "outcome": outcome})
        .select("target", "target_id", *_REFERENCE_COUNTS, "outcome")
    )


def validate_category_changes(categories: DataFrame, changes: DataFrame) -> DataFrame:
    """Deduplicate changes and add a rejection ``reason``, null if valid. Multi-node cycles pass."""
    ids = categories.select("category_id")
    parent_id = F.col("parent_category_id")
    # A change with no parent joins on its own id instead, to avoid skew from null join keys.
    parent_or_self = F.coalesce(parent_id, "category_id")
    reason = (
        F.when(rules.self_parent().broken, errors.SELF_PARENT)
        .when(F.isnull("found"), "Category does not exist")
        .when(F.isnull("is_active"), "is_active is required")
        .when(F.isnull("parent_found"), "Parent category does not exist")
    )
    return (
        changes.distinct()
        .join(ids.toDF("found"), F.col("category_id") == F.col("found"), "left")
        .join(ids.toDF("parent_found"), parent_or_self == F.col("parent_found"), "left")
        .select(*CATEGORY_CHANGES.columns, reason.alias("reason"))
    )


def merge_category_changes(
    categories: DataFrame, validated_changes: DataFrame
) -> DataFrame:
    """Return all categories after their latest valid change, with applied and rejected counts."""
    accepted_seq = F.when(F.isnull("reason"), F.col("seq"))
    mutable_columns = ("parent_category_id", "is_active")
    change_summary = validated_changes.groupBy("category_id").agg(
        *(
            F.max_by(name, accepted_seq).alias(f"new_{name}")
            for name in mutable_columns
        ),
        F.count(accepted_seq).alias("applied_count"),
        F.count("reason").alias("refused_count"),
    )
    is_changed = F.col("applied_count") > 0
    new_values = {
        c: F.when(is_changed, F.col(f"new_{c}")).otherwise(F.col(c))
        for c in mutable_columns
    }
    counts = [
        count_or_zero(name).alias(name) for name in ("applied_count", "refused_count")
    ]
    merged = categories.join(change_summary, "category_id", "left").withColumns(
        new_values
    )
    return merged.select(*CATEGORIES.columns, *counts)
