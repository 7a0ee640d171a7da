"""Data quality checks on the inputs and the ledger: one row per violation, one plan per rule."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from cashloom.operators import edits, rules
from cashloom.operators.checks import (
    find_foreign_key_violations,
    find_type_mismatches,
    find_ledger_violations,
    find_key_conflicts,
    find_violations,
)
from cashloom.operators.rules import Rule
from cashloom.scale.joins import union_all
from cashloom.schemas import (
    AUDIT_LOG,
    CATEGORIES,
    CATEGORY_CHANGES,
    DELETE_REQUESTS,
    TARGET_TABLES,
    INCOMING_CATEGORIES,
    INCOMING_TRANSACTIONS,
    INCOMING_USERS,
    TRANSACTION_CHANGES,
    TRANSACTIONS,
    Table,
)
from cashloom.sources.ledger_store import read_ledger
from cashloom.sources.tables import Source, read_table


def check_not_null(spark: SparkSession, source: Source) -> DataFrame:
    """Find nulls in the required columns of incoming users, categories and transactions.

    Empty strings and the ``DEFAULT`` marker are not treated as null.
    """
    return _check_rules(
        spark, source, {table: rules.required_values(table) for table in TARGET_TABLES}
    )


def check_strict_types(spark: SparkSession, source: Source) -> DataFrame:
    """Find incoming strings that are too long, and amounts, dates and flags that fail to parse.

    A permissive load would truncate or coerce these values. Examples include February 30, a
    year-only date, and an amount with a comma or too many digits.
    """
    return _check_rules(
        spark, source, {table: rules.strict_types(table) for table in TARGET_TABLES}
    )


def check_enum_domain(spark: SparkSession, source: Source) -> DataFrame:
    """Find types other than income or expense, and operations other than insert, update or delete.

    Matching is case-insensitive but does not trim whitespace: ``INCOME`` passes, while ``income``
    padded with a space fails.
    """
    rules_by_table = {
        INCOMING_CATEGORIES: [rules.known_type()],
        INCOMING_TRANSACTIONS: [rules.known_type()],
        TRANSACTION_CHANGES: [rules.known_type(), rules.known_operation()],
    }
    return _check_rules(spark, source, rules_by_table)


def check_email(spark: SparkSession, source: Source) -> DataFrame:
    """Find incoming emails that lack an @ or a dot after it.

    The rule is intentionally permissive and catches only clearly malformed addresses.
    """
    return _check_rules(spark, source, {INCOMING_USERS: [rules.email_pattern()]})


def check_positive_amount(spark: SparkSession, source: Source) -> DataFrame:
    """Find incoming and changed amounts that are zero or negative after rounding to cents.

    The transaction type determines the sign, so a negative amount would invert its effect on the
    balance. Because of rounding, 0.004 fails and 0.005 passes.
    """
    rules_by_table = {
        INCOMING_TRANSACTIONS: [rules.positive_amount_text()],
        TRANSACTION_CHANGES: [rules.positive_amount()],
    }
    return _check_rules(spark, source, rules_by_table)


def check_primary_key(spark: SparkSession, source: Source) -> DataFrame:
    """Find incoming users and categories whose primary key duplicates a stored or earlier row's.

    The first occurrence of a new id passes, even if that row violates other rules.
    """
    keys = {
        INCOMING_USERS: [rules.USER_ID_KEY],
        INCOMING_CATEGORIES: [rules.CATEGORY_ID_KEY],
    }
    return _check_keys(spark, source, keys)


def check_unique_user(spark: SparkSession, source: Source) -> DataFrame:
    """Find incoming usernames and emails that are already stored or appear in an earlier row.

    Comparison ignores case and accents, but spaces and punctuation are significant.
    """
    return _check_keys(
        spark, source, {INCOMING_USERS: [rules.USERNAME_KEY, rules.EMAIL_KEY]}
    )


def check_unique_category(spark: SparkSession, source: Source) -> DataFrame:
    """Find incoming categories with a duplicate combination of owner, name and type.

    Names are compared against stored categories and earlier rows, ignoring case and accents.
    """
    return _check_keys(spark, source, {INCOMING_CATEGORIES: [rules.CATEGORY_NAME_KEY]})


def check_foreign_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find foreign keys in incoming rows and the audit log that match no stored or incoming row.

    The log retains history for deleted transactions, so those references use a separate rule name.
    """
    ledger = read_ledger(spark, source)
    dfs = {table: read_table(spark, source, table) for table in TARGET_TABLES}
    dfs[AUDIT_LOG] = ledger.audit_log

    def get_known_keys(incoming: Table) -> DataFrame:
        table = TARGET_TABLES[incoming]
        incoming_keys = dfs[incoming].select(table.key).distinct()
        return ledger.table(table).select(table.key).union(incoming_keys)

    user_ids = get_known_keys(INCOMING_USERS)
    category_ids = get_known_keys(INCOMING_CATEGORIES)
    transaction_ids = ledger.transactions.select("transaction_id")
    foreign_keys = [
        (INCOMING_CATEGORIES, "user_id", user_ids),
        (INCOMING_CATEGORIES, "parent_category_id", category_ids),
        (INCOMING_TRANSACTIONS, "user_id", user_ids),
        (INCOMING_TRANSACTIONS, "category_id", category_ids),
        (AUDIT_LOG, "user_id", user_ids),
        (AUDIT_LOG, "transaction_id", transaction_ids, "deleted_transaction"),
    ]
    return union_all(
        find_foreign_key_violations(dfs[table], table, *fk)
        for table, *fk in foreign_keys
    )


def check_self_parent(spark: SparkSession, source: Source) -> DataFrame:
    """Find stored, incoming and changed categories that are their own parent.

    Longer cycles pass validation; use ``category_cycles`` to detect them.
    """
    parent_rules = [rules.self_parent()]
    stored = find_violations(
        read_ledger(spark, source).categories, CATEGORIES, parent_rules
    )
    incoming = _check_rules(
        spark,
        source,
        {INCOMING_CATEGORIES: parent_rules, CATEGORY_CHANGES: parent_rules},
    )
    return stored.unionByName(incoming)


def check_type_match(spark: SparkSession, source: Source) -> DataFrame:
    """Find incoming and stored transactions whose type differs from their category's type.

    The rule is enforced only on insert, so an update can introduce a mismatch in a stored row.
    """
    ledger = read_ledger(spark, source)
    dfs = {
        INCOMING_TRANSACTIONS: read_table(spark, source, INCOMING_TRANSACTIONS),
        TRANSACTIONS: ledger.transactions,
    }
    return union_all(
        find_type_mismatches(df, t, ledger.categories) for t, df in dfs.items()
    )


def check_stored_ledger(spark: SparkSession, source: Source) -> DataFrame:
    """Validate the stored tables against all rules, for ledgers written by other tools.

    Plain files do not enforce constraints, so run this after a migration. It covers required
    values, lengths, enums, amounts, emails, unique ids and names, foreign keys, self-referencing
    parents and type mismatches.
    """
    return find_ledger_violations(read_ledger(spark, source))


def check_restrict_delete(spark: SparkSession, source: Source) -> DataFrame:
    """Report which queued users and categories can be deleted and which references block the rest.

    Returns one row per requested id, with the categories, transactions and audit entries that
    reference it. The ``outcome`` is not_found, restricted or deletable. Each request is evaluated
    independently of the others.
    """
    requests = read_table(spark, source, DELETE_REQUESTS)
    return edits.check_restrict_delete(read_ledger(spark, source), requests)


def _check_rules(
    spark: SparkSession, source: Source, checked: Mapping[Table, Sequence[Rule]]
) -> DataFrame:
    return union_all(
        find_violations(read_table(spark, source, t), t, checked[t]) for t in checked
    )


def _check_keys(
    spark: SparkSession, source: Source, keys: Mapping[Table, Sequence[rules.UniqueKey]]
) -> DataFrame:
    ledger = read_ledger(spark, source)
    return union_all(
        find_key_conflicts(
            read_table(spark, source, t), t, ledger.table(TARGET_TABLES[t]), keys[t]
        )
        for t in keys
    )
