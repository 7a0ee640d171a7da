"""Updating users, renaming categories and closing accounts."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cashloom.errors import ArgumentError
from cashloom.functions import text
from cashloom.ledger import Ledger
from cashloom.operators import hierarchy, rules
from cashloom.operators.arguments import filter_by_users
from cashloom.operators.rules import REASONS, is_valid, with_reasons
from cashloom.scale.joins import skew_join, union_all
from cashloom.schemas import CATEGORIES, INCOMING_USERS, TEXT, USERS
from cashloom.sources.workspace import materialize, materialize_all

REMOVED, DEACTIVATED = "removed", "deactivated"
_USER_TEXT_COLUMNS = ("username", "email", "full_name")
_OPTIONAL_COLUMN_PARSERS = {"last_login": text.parse_time, "is_active": text.parse_flag}


class CategoryRename(NamedTuple):
    name: str
    type: str
    new_name: str
    new_type: str


class AccountClosurePlan(NamedTuple):
    """Rows affected by account closures, each with its id, ``user_id`` and a ``kept`` flag."""

    users: DataFrame
    transactions: DataFrame
    audit_rows: DataFrame
    categories: DataFrame


def validate_user_updates(users: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the updates that match an existing user, with ``user_id`` and rejection ``reasons``.

    Updates are matched by id, or by username if the id is null. An update may not claim a username
    or email that another user already has or has requested in an earlier valid update.
    """
    username_key = text.folded("username").alias("folded")
    matched_by_id = updates.where(F.isnotnull("user_id")).join(
        users, "user_id", "left_semi"
    )
    id_lookup = users.groupBy(username_key).agg(F.min("user_id").alias("user_id"))
    missing_id = (
        updates.where(F.isnull("user_id")).drop("user_id").select("*", username_key)
    )
    matched_by_name = skew_join(missing_id, id_lookup, ["folded"], "inner").drop(
        "folded"
    )

    row_rules = [
        *rules.required_values(INCOMING_USERS),
        *rules.strict_types(INCOMING_USERS),
    ]
    row_rules = [rule for rule in row_rules if rule.column != "registration_date"]
    validated = with_reasons(
        matched_by_id.unionByName(matched_by_name), [*row_rules, rules.email_pattern()]
    )
    validated = materialize(validated, "lines")
    unique_keys = [rules.USERNAME_KEY, rules.EMAIL_KEY]
    for key in unique_keys:
        validated = rules.flag_update_key_conflicts(
            validated, users, key, "user_id", is_valid()
        )
    validated = with_reasons(validated, [key.rule() for key in unique_keys])
    return validated.select(*INCOMING_USERS.columns, REASONS)


def apply_user_updates(users: DataFrame, validated_updates: DataFrame) -> DataFrame:
    """Apply valid updates; return matched users with ``applied_count`` and ``refused_count``."""
    values = {name: F.struct(F.col(name).alias("value")) for name in _USER_TEXT_COLUMNS}
    for name, parse in _OPTIONAL_COLUMN_PARSERS.items():
        is_provided = ~F.col(name).eqNullSafe(text.DEFAULT_MARKER)
        values[name] = F.when(is_provided, F.struct(parse(name).alias("value")))

    def latest_valid_value(value: Column) -> Column:
        return F.max_by(value, F.when(is_valid() & value.isNotNull(), F.col("line_id")))

    updates_by_user = validated_updates.groupBy("user_id").agg(
        *(
            latest_valid_value(value).alias(f"new_{name}")
            for name, value in values.items()
        ),
        F.count_if(is_valid()).alias("applied_count"),
        F.count_if(~is_valid()).alias("refused_count"),
    )
    updated_columns = {
        name: F.when(F.isnotnull(f"new_{name}"), F.col(f"new_{name}.value")).otherwise(
            F.col(name)
        )
        for name in values
    }
    merged = users.join(updates_by_user, "user_id").withColumns(updated_columns)
    return merged.select(*USERS.columns, "applied_count", "refused_count")


def validate_renames(
    categories: DataFrame, renames: Sequence[CategoryRename]
) -> DataFrame:
    """Return matched categories, renamed by the first matching rule, with rejection ``reasons``.

    A name and type already used by another of the owner's categories is a conflict, even if that
    category is also renamed. If several claim the same unused name and type, the lowest id wins.
    """
    if not renames:
        raise ArgumentError("There must be at least one rule")

    def text_literal(value: str | None) -> Column:
        return F.lit(value).cast(TEXT)

    rule_structs = (
        F.struct(
            *(
                text_literal(value).alias(name)
                for name, value in CategoryRename(*rule)._asdict().items()
            )
        )
        for rule in renames
    )
    rule_lookup = (
        categories.sparkSession.range(1)
        .select(F.posexplode(F.array(*rule_structs)).alias("place", "rule"))
        .groupBy(
            text.folded("rule.name").alias("folded"), F.lower("rule.type").alias("type")
        )
        .agg(F.min_by("rule", "place").alias("rule"))
    )
    new_values = {"name": F.col("rule.new_name"), "type": F.lower("rule.new_type")}
    renamed = (
        categories.withColumn("folded", text.folded("name"))
        .join(F.broadcast(rule_lookup), ["folded", "type"])
        .withColumns(new_values)
        .select(*CATEGORIES.columns, F.col("category_id").alias("line_id"))
    )
    row_rules = [
        *rules.not_null(list(new_values)),
        *rules.max_lengths(["name"]),
        rules.known_type(),
    ]
    validated = materialize(with_reasons(renamed, row_rules), "renamed")
    key = rules.CATEGORY_NAME_KEY
    owner_categories = skew_join(
        categories, validated.select("user_id"), ["user_id"], "left_semi"
    )
    validated = rules.flag_update_key_conflicts(
        validated, owner_categories, key, "category_id", is_valid()
    )
    return with_reasons(validated, [key.rule()]).select(*CATEGORIES.columns, REASONS)


def plan_account_closure(ledger: Ledger, requests: DataFrame) -> AccountClosurePlan:
    """Determine which rows to delete and retain if all requested accounts are closed.

    The users' transactions are deleted along with their full audit history. Their other audit rows
    are retained only if the transaction remains, and their categories only if other users'
    transactions or categories depend on them.
    """
    closing_users = materialize(
        filter_by_users(ledger.users, requests).select("user_id"), "closing"
    )
    kept_col = F.col("kept")

    def filter_to_closing_users(df: DataFrame, *columns: str) -> DataFrame:
        return skew_join(
            df.select("user_id", *columns), closing_users, ["user_id"], "left_semi"
        )

    def with_kept_flag(df: DataFrame, retained_keys: DataFrame) -> DataFrame:
        joined = df.join(
            retained_keys.withColumn("kept", F.lit(True)), retained_keys.columns, "left"
        )
        return joined.withColumn("kept", kept_col.isNotNull())

    user_transactions, user_audit_rows, user_categories = materialize_all(
        "closing",
        filter_to_closing_users(ledger.transactions, "transaction_id"),
        filter_to_closing_users(ledger.audit_log, "audit_id", "transaction_id"),
        filter_to_closing_users(ledger.categories, "category_id", "parent_category_id"),
    )
    deleted_ids = user_transactions.select("transaction_id")
    deleted_history = ledger.audit_log.select(user_audit_rows.columns).join(
        deleted_ids, "transaction_id", "left_semi"
    )
    other_audit_rows = user_audit_rows.join(deleted_ids, "transaction_id", "left_anti")
    other_audit_rows = with_kept_flag(
        other_audit_rows, ledger.transactions.select("transaction_id")
    )

    parent_refs = ledger.categories.select(
        "user_id", F.col("parent_category_id").alias("category_id")
    )
    category_refs = (
        ledger.transactions.select(parent_refs.columns)
        .union(parent_refs.dropna())
        .distinct()
    )
    referenced_ids = (
        skew_join(category_refs, closing_users, ["user_id"], "left_anti")
        .select("category_id")
        .distinct()
    )
    audit_rows, categories = materialize_all(
        "closing",
        deleted_history.withColumn("kept", F.lit(False)).unionByName(other_audit_rows),
        with_kept_flag(
            user_categories, hierarchy.with_ancestors(user_categories, referenced_ids)
        ),
    )
    transactions = user_transactions.withColumn("kept", F.lit(False))

    tables = {
        "transactions": transactions,
        "audit_rows": audit_rows,
        "categories": categories,
    }
    kept_flags = (
        table.select("user_id", kept_col.alias(name)) for name, table in tables.items()
    )
    counts = {"transactions_removed": F.count("transactions")}
    for name in ("audit_rows", "categories"):
        counts |= {
            f"{name}_removed": F.count_if(~F.col(name)),
            f"{name}_kept": F.count_if(name),
        }
    has_retained_rows = counts["audit_rows_kept"] + counts["categories_kept"] > 0
    users = (
        union_all([closing_users, *kept_flags])
        .groupBy("user_id")
        .agg(
            has_retained_rows.alias("kept"),
            *(count.alias(name) for name, count in counts.items()),
        )
        .join(closing_users, "user_id", "left_semi")
    )
    return AccountClosurePlan(
        materialize(users, "closing"), transactions, audit_rows, categories
    )
