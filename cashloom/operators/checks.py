"""Data quality checks that report integrity rule violations.

Every check returns ``table_name``, ``row_id``, ``rule``, ``column_name`` and ``message``, with
one row per violation. Each check evaluates only its own rule, regardless of other violations.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashloom.ledger import Ledger
from cashloom.operators import rules
from cashloom.operators.rules import Rule, UniqueKey
from cashloom.scale.joins import union_all
from cashloom.schemas import (
    AUDIT_LOG,
    CATEGORIES,
    CATEGORY_CHANGES,
    TRANSACTION_CHANGES,
    TRANSACTIONS,
    USERS,
    Table,
)

_TABLES_ALLOWING_DUPLICATES = (TRANSACTION_CHANGES, CATEGORY_CHANGES)
_UNIQUE_KEYS = {
    USERS: [rules.USERNAME_KEY, rules.EMAIL_KEY],
    CATEGORIES: [rules.CATEGORY_NAME_KEY],
}
# (referencing table, foreign key column, referenced table)
_FOREIGN_KEYS = [
    (CATEGORIES, "user_id", USERS),
    (CATEGORIES, "parent_category_id", CATEGORIES),
    (TRANSACTIONS, "user_id", USERS),
    (TRANSACTIONS, "category_id", CATEGORIES),
    (AUDIT_LOG, "user_id", USERS),
]


def find_violations(
    df: DataFrame, table: Table, validation_rules: Sequence[Rule]
) -> DataFrame:
    """Return the rule violations in ``df``. Duplicate change feed rows are reported once."""
    violation_structs = [
        F.when(
            rule.broken,
            F.struct(
                F.lit(rule.name).alias("rule"),
                F.lit(rule.column).alias("column_name"),
                F.lit(rule.message).alias("message"),
            ),
        )
        for rule in validation_rules
    ]
    violations = (
        df.where(rules.any_violated(validation_rules))
        .select(
            F.lit(table.name).alias("table_name"),
            F.col(table.key).alias("row_id"),
            F.inline(F.array(violation_structs)),
        )
        .where(F.isnotnull("rule"))
    )
    return violations.distinct() if table in _TABLES_ALLOWING_DUPLICATES else violations


def find_key_conflicts(
    lines: DataFrame, table: Table, existing: DataFrame, keys: Sequence[UniqueKey]
) -> DataFrame:
    """Report lines whose key appears in ``existing`` or on an earlier line, even an invalid one."""
    flagged = rules.flag_key_conflicts(lines, existing, keys, competing=F.lit(True))
    return find_violations(flagged, table, [key.rule() for key in keys])


def find_foreign_key_violations(
    df: DataFrame,
    table: Table,
    column: str,
    valid_ids: DataFrame,
    rule_name: str = "foreign_key",
) -> DataFrame:
    """Report rows whose non-null ``column`` is not in the single-column DataFrame ``valid_ids``."""
    referencing_rows = df.where(F.isnotnull(column))
    orphans = referencing_rows.join(valid_ids.toDF(column), column, "left_anti")
    rule = Rule(
        rule_name, column, F.lit(True), f"{column} refers to a row that does not exist"
    )
    return find_violations(orphans, table, [rule])


def find_type_mismatches(
    transactions: DataFrame, table: Table, categories: DataFrame
) -> DataFrame:
    """Report transactions whose type differs from their category's. Unknown categories pass."""
    enriched = rules.with_category_type(transactions, categories)
    return find_violations(enriched, table, [rules.type_match()])


def find_ledger_violations(ledger: Ledger) -> DataFrame:
    """Check the four ledger tables against all rules and return the violations.

    Among rows that share a name or an email, the one with the lowest id passes. A duplicate id
    is reported once. The audit log may reference deleted transactions.
    """
    value_rules = {
        USERS: [rules.email_pattern()],
        CATEGORIES: [rules.known_type(), rules.self_parent()],
        TRANSACTIONS: [rules.known_type(), rules.positive_amount()],
        AUDIT_LOG: [rules.known_operation("action_type")],
    }
    violations = [
        find_type_mismatches(ledger.transactions, TRANSACTIONS, ledger.categories)
    ]
    for table, table_rules in value_rules.items():
        table_rules = [
            *rules.not_null(table.required),
            *rules.max_lengths(table.columns),
            *table_rules,
        ]
        violations.append(find_violations(ledger.table(table), table, table_rules))
        violations.append(_find_primary_key_violations(ledger.table(table), table))
    for table, keys in _UNIQUE_KEYS.items():
        lines = ledger.table(table).withColumn("line_id", F.col(table.key))
        violations.append(
            find_key_conflicts(lines, table, lines.where(F.lit(False)), keys)
        )
    for table, column, referenced_table in _FOREIGN_KEYS:
        valid_ids = ledger.table(referenced_table).select(referenced_table.key)
        violations.append(
            find_foreign_key_violations(ledger.table(table), table, column, valid_ids)
        )
    return union_all(violations)


def _find_primary_key_violations(df: DataFrame, table: Table) -> DataFrame:
    rule = Rule(
        "primary_key", table.key, F.col("count") > 1, f"{table.key} is already taken"
    )
    return find_violations(df.groupBy(table.key).count(), table, [rule])
