"""Apply an ordered change feed of inserts, updates and deletes using set-based operations.

``resolve_changes`` builds the journal, which holds each change's outcome and the values it replaces.
The updated table, the audit entries and the impact on totals are all derived from the journal.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cashloom.functions import money
from cashloom.functions.periods import year_and_month
from cashloom.ledger import Ledger
from cashloom.operators import rules
from cashloom.scale.joins import prefilter, union_all
from cashloom.scale.windows import OrderedGroups, last_preceding_value
from cashloom.schemas import (
    AMOUNT,
    DELETE,
    ENTRY_TYPES,
    INSERT,
    TOTAL,
    TRANSACTION_CHANGES,
    TRANSACTION_VALUES,
    TRANSACTIONS,
    UPDATE,
)
from cashloom.sources.workspace import materialize

APPLIED = "applied"
_DUPLICATE_ID = "duplicate_id"
_NO_SUCH_ROW = "no_such_row"
_TIMESTAMP_COLUMNS = ("created_at", "updated_at")


def is_applied() -> Column:
    return F.col("outcome") == APPLIED


def resolve_changes(ledger: Ledger, feed: DataFrame) -> DataFrame:
    """Return each distinct change with its ``outcome`` and the ``previous`` values it replaces."""
    target_ids = feed.select("transaction_id").distinct()
    existing = ledger.transactions.join(target_ids, "transaction_id", "left_semi")
    return replay(
        prevalidate_changes(ledger, feed), existing, group_by_transaction(feed)
    )


def group_by_transaction(feed: DataFrame) -> OrderedGroups:
    """Group changes by transaction, ordered by ``seq``. ``feed`` should be materialized."""
    return OrderedGroups.of(feed, ["transaction_id"], ["seq"], "seq")


def prevalidate_changes(ledger: Ledger, feed: DataFrame) -> DataFrame:
    """Deduplicate changes, setting ``outcome`` only for those invalid regardless of row state."""
    changes = feed.withColumns({"op": F.upper("op"), "type": F.lower("type")})
    changes = changes.select(TRANSACTION_CHANGES.columns).distinct()
    changes = rules.with_references(changes, ledger.users, ledger.categories)
    return changes.select(
        *TRANSACTION_CHANGES.columns, _first_violation().alias("outcome")
    )


def reset_outcomes(journal: DataFrame) -> DataFrame:
    """Reset changes to their prevalidated state so they can be replayed with late-arriving ones."""
    violation = F.when(
        ~F.col("outcome").isin(APPLIED, _DUPLICATE_ID, _NO_SUCH_ROW), F.col("outcome")
    )
    return journal.select(*TRANSACTION_CHANGES.columns, violation.alias("outcome"))


def replay(changes: DataFrame, existing: DataFrame, groups: OrderedGroups) -> DataFrame:
    """Replay prevalidated ``changes`` against ``existing`` transactions and return the journal.

    No iteration over a transaction's changes is needed: the row exists after any valid insert and
    is absent after any delete, whether or not that change was applied. One window scan therefore
    determines whether a change applies, and a second finds the last applied values. The existing
    row is treated as an insert that precedes all changes.
    """
    events = union_all([changes, existing.withColumn("op", F.lit(INSERT))])
    if groups.is_split:
        events = materialize(events, "changes")

    op, is_valid = F.col("op"), F.isnull("outcome")
    exists_after = F.when(is_valid & op.isin(INSERT, DELETE), op == INSERT)
    exists_before = F.coalesce("present", F.lit(False))
    outcome = (
        F.when(~is_valid, F.col("outcome"))
        .when((op == INSERT) & exists_before, _DUPLICATE_ID)
        .when((op != INSERT) & ~exists_before, _NO_SUCH_ROW)
        .otherwise(APPLIED)
    )
    resolved = groups.scan(
        events, present=last_preceding_value(exists_after)
    ).withColumn("outcome", outcome)

    applied_state = F.when(is_applied(), row_state())
    previous = F.when(is_applied() & (op != INSERT), F.col("previous"))
    return (
        groups.scan(resolved, previous=last_preceding_value(applied_state))
        .where(F.isnotnull("seq"))
        .select(*TRANSACTION_CHANGES.columns, "outcome", previous.alias("previous"))
    )


def _first_violation() -> Column:
    """Return the first rule that a change violates regardless of row state, or null."""
    required_columns = [
        name for name in TRANSACTION_VALUES if name in TRANSACTIONS.required
    ]
    user_fk_rule, category_fk_rule = rules.foreign_key_rules()
    return (
        F.when(rules.known_operation().broken, "unknown_op")
        .when(F.col("op") == DELETE, None)
        .when(rules.any_violated(rules.not_null(required_columns)), "null_value")
        .when(rules.any_violated(rules.max_lengths(TRANSACTION_VALUES)), "too_long")
        .when(rules.known_type().broken, "bad_type")
        .when(rules.positive_amount().broken, "not_positive")
        .when(user_fk_rule.broken, "unknown_user")
        .when(category_fk_rule.broken, "unknown_category")
        .when((F.col("op") == INSERT) & rules.type_match().broken, "type_mismatch")
    )


def get_rejected_changes(journal: DataFrame) -> DataFrame:
    """Return the rejected changes, with the rejection reason in ``outcome``."""
    return journal.where(~is_applied()).drop("previous")


def get_upserted_rows(journal: DataFrame) -> DataFrame:
    """Return the final row of each changed transaction, excluding those that end up deleted."""
    return (
        get_before_after_states(journal)
        .where(F.isnotnull("after"))
        .select("transaction_id", "after.*")
    )


def row_state() -> Column:
    """Return a struct of all transaction columns except the id."""
    return F.struct(*TRANSACTION_VALUES, *_TIMESTAMP_COLUMNS)


def get_before_after_states(journal: DataFrame) -> DataFrame:
    """Return each changed transaction's ``row_state`` as ``before`` and ``after``, null if absent.

    An insert sets both timestamps. An update sets ``updated_at`` only if it changes a value.
    """
    is_unchanged = _values_after().eqNullSafe(_values_before())

    def resolve_timestamp(name: str, sets_timestamp: Column) -> Column:
        latest = F.max_by("changed_at", F.when(sets_timestamp, F.col("seq")))
        return F.coalesce(latest, F.max(f"previous.{name}")).alias(name)

    return (
        journal.where(is_applied())
        .groupBy("transaction_id")
        .agg(
            F.min_by("previous", "seq").alias("before"),
            F.max_by(_values_after(), "seq").alias("final"),
            resolve_timestamp("created_at", F.col("op") == INSERT),
            resolve_timestamp("updated_at", ~is_unchanged),
        )
        .select("*", "final.*")
        .withColumn("after", F.when(F.isnotnull("final"), row_state()))
        .select("transaction_id", "before", "after")
    )


def net_changes(journal: DataFrame) -> DataFrame:
    """Collapse each transaction's applied changes into a single net change.

    Changes that cancel out, such as an insert followed by a delete, produce no row.
    """
    before, after = F.col("before"), F.col("after")
    op = F.when(before.isNull(), INSERT).when(after.isNull(), DELETE).otherwise(UPDATE)
    return (
        journal.where(is_applied())
        .groupBy("transaction_id")
        .agg(
            F.min_by(_values_before(), "seq").alias("before"),
            F.max_by(_values_after(), "seq").alias("after"),
            F.max("seq").alias("last_seq"),
            F.count("*").alias("applied_count"),
        )
        .where(~before.eqNullSafe(after))
        .select(
            "transaction_id", op.alias("op"), "after.*", "last_seq", "applied_count"
        )
    )


def _values_before() -> Column:
    previous_values = F.struct(*(f"previous.{name}" for name in TRANSACTION_VALUES))
    return F.when(F.col("op") != INSERT, previous_values)


def _values_after() -> Column:
    return F.when(F.col("op") != DELETE, F.struct(*TRANSACTION_VALUES))


def audit_entries(journal: DataFrame, *extra_columns: str) -> DataFrame:
    """Return an audit row per applied change, with ``extra_columns`` and ``seq`` but no audit id."""
    is_upsert = F.col("op") != DELETE
    return journal.where(is_applied()).select(
        *extra_columns,
        "seq",
        "transaction_id",
        F.when(is_upsert, F.col("user_id"))
        .otherwise(F.col("previous.user_id"))
        .alias("user_id"),
        F.col("op").alias("action_type"),
        F.col("previous.amount").alias("old_amount"),
        F.when(is_upsert, F.col("amount")).alias("new_amount"),
        F.col("previous.category_id").alias("old_category_id"),
        F.when(is_upsert, F.col("category_id")).alias("new_category_id"),
        F.col("changed_at").alias("action_timestamp"),
        "changed_by",
    )


def postings(journal: DataFrame) -> DataFrame:
    """Convert applied changes to deltas, with ``weight`` 1 for new values and -1 for old values.

    ``amount`` has the same sign as the weight, so adding the postings to any sum over the old
    table gives the corresponding sum over the new one.
    """
    weighted_values = F.stack(
        F.lit(2), _values_after(), F.lit(1), _values_before(), F.lit(-1)
    )
    signed_amount = (
        (F.col("values.amount") * F.col("weight")).cast(AMOUNT).alias("amount")
    )
    return (
        journal.where(is_applied())
        .select(weighted_values.alias("values", "weight"))
        .where(F.isnotnull("values"))
        .select(
            "values.user_id",
            "values.type",
            "values.transaction_date",
            signed_amount,
            "weight",
        )
    )


def monthly_impact(ledger: Ledger, journal: DataFrame) -> DataFrame:
    """Return income and expense before and after the changes for each affected user and month.

    The changes are aggregated first, so only the affected months of the ledger are read.
    """
    group_keys = ["user_id", "year", "month"]

    def sum_by_month(entries: DataFrame, suffix: str) -> DataFrame:
        aggregates = (
            money.total(money.amount_for_type(t)).alias(f"{t}_{suffix}")
            for t in ENTRY_TYPES
        )
        return entries.groupBy(group_keys).agg(*aggregates)

    income_delta, expense_delta = (
        F.col(f"{entry_type}_shift") for entry_type in ENTRY_TYPES
    )
    deltas = sum_by_month(
        postings(journal).select("*", *year_and_month("transaction_date")), "shift"
    )
    deltas = materialize(
        deltas.where((income_delta != 0) | (expense_delta != 0)), "shifts"
    )
    baseline = sum_by_month(
        prefilter(ledger.transactions_in_months(deltas), deltas.select(group_keys)),
        "stored",
    )
    total_columns = []
    for entry_type, delta in zip(
        ENTRY_TYPES, (income_delta, expense_delta), strict=True
    ):
        before = money.total_or_zero(f"{entry_type}_stored")
        after = (before + delta).cast(TOTAL)
        total_columns += [
            before.alias(f"{entry_type}_before"),
            after.alias(f"{entry_type}_after"),
        ]
    net_change = (income_delta - expense_delta).cast(TOTAL).alias("net_change")
    return deltas.join(baseline, group_keys, "left").select(
        *group_keys, *total_columns, net_change
    )
