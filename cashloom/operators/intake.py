"""Convert incoming lines to ledger rows: validate, apply defaults, cast types and assign ids.

Validation keeps every line unchanged and adds its rejection ``reasons``. Valid lines are then
converted to typed rows with ids. The validated lines are materialized between the two steps,
since both the accepted rows and the quarantined rows are read from them.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from cashloom import schemas
from cashloom.errors import ArgumentError
from cashloom.functions import money, text
from cashloom.functions.periods import timestamp_literal
from cashloom.ledger import Ledger
from cashloom.operators import rules
from cashloom.operators.rules import REASONS, Rule, UniqueKey, is_valid, with_reasons
from cashloom.scale.graphs import climb
from cashloom.scale.joins import skew_join
from cashloom.scale.numbering import assign_ids
from cashloom.schemas import (
    TARGET_TABLES,
    INCOMING_CATEGORIES,
    INCOMING_TRANSACTIONS,
    INCOMING_USERS,
    TRANSACTIONS,
    Table,
)
from cashloom.sources.workspace import materialize


def to_incoming_lines(
    df: DataFrame, incoming: Table, now: datetime, actor: str
) -> DataFrame:
    """Conform a DataFrame with a subset of columns, typed or string, to an incoming table's schema.

    ``df`` needs a unique ``line_id`` for ordering. Missing timestamp and boolean columns get their
    defaults; explicit nulls in the provided columns are preserved.
    """
    unknown_columns = [name for name in df.columns if name not in incoming.columns]
    if unknown_columns or "line_id" not in df.columns:
        raise ArgumentError(
            f"Rows need line_id and may only have {', '.join(incoming.columns)}"
        )
    table = TARGET_TABLES[incoming]
    columns_with_defaults = [
        *table.columns_of(schemas.TIME),
        *table.columns_of(schemas.FLAG),
    ]
    values = dict.fromkeys(incoming.columns, F.lit(None))
    values |= dict.fromkeys(columns_with_defaults, F.lit(text.DEFAULT_MARKER))
    values |= {"received_at": timestamp_literal(now), "submitted_by": F.lit(actor)}
    values |= {"statement_id": F.lit(1)} | {name: F.col(name) for name in df.columns}
    for field in df.schema:
        if field.dataType == schemas.FLAG:
            values[field.name] = F.upper(F.col(field.name).cast("string"))
        elif field.name in columns_with_defaults and field.dataType != schemas.TEXT:
            values[field.name] = F.substring_index(
                F.col(field.name).cast("string"), ".", 1
            )
    return df.select(
        [values[f.name].cast(f.dataType).alias(f.name) for f in incoming.schema]
    )


def apply_defaults(lines: DataFrame, incoming: Table) -> DataFrame:
    """Parse lines to the target table's types and apply defaults. Unparseable values become null.

    Omitted booleans default to true, omitted required timestamps to ``received_at``, and all other
    omitted values to null. Explicit nulls are preserved.
    """

    def parse_field(field: StructField) -> Column:
        name, data_type = field.name, field.dataType
        is_timestamp = data_type == schemas.TIME
        default = (
            F.col("received_at") if is_timestamp and not field.nullable else F.lit(None)
        )
        if name not in incoming.columns:
            return default.cast(data_type)
        is_omitted = F.col(name) == text.DEFAULT_MARKER
        if is_timestamp:
            return F.when(is_omitted, default).otherwise(text.parse_time(name))
        if data_type == schemas.FLAG:
            return F.when(is_omitted, True).otherwise(text.parse_flag(name))
        if data_type == schemas.AMOUNT:
            return text.parse_amount(name)
        return F.lower(name) if name == "type" else F.col(name)

    return lines.withColumns(
        {field.name: parse_field(field) for field in TARGET_TABLES[incoming].schema}
    )


def validate_lines(ledger: Ledger, lines: DataFrame, incoming: Table) -> DataFrame:
    """Validate lines against all their table's rules and materialize them with ``reasons``."""
    validators = {
        INCOMING_USERS: screen_users,
        INCOMING_CATEGORIES: screen_categories,
        INCOMING_TRANSACTIONS: screen_transactions,
    }
    return materialize(validators[incoming](ledger, lines), "screened")


def screen_users(ledger: Ledger, lines: DataFrame) -> DataFrame:
    """Validate user lines. Only otherwise valid lines can reserve an id, username or email."""
    lines = with_reasons(lines, [*_value_rules(INCOMING_USERS), rules.email_pattern()])
    keys = [rules.USER_ID_KEY, rules.USERNAME_KEY, rules.EMAIL_KEY]
    return _with_key_reasons(lines, ledger.users, keys).select(
        *INCOMING_USERS.columns, REASONS
    )


def screen_categories(ledger: Ledger, lines: DataFrame) -> DataFrame:
    """Validate category lines. A parent must already exist or come from an earlier accepted line.

    Rejections therefore cascade to descendants at any depth, which are found by pointer jumping.
    """
    row_rules = [*_value_rules(INCOMING_CATEGORIES), rules.known_type()]
    lines = rules.with_user_found(lines, ledger.users)
    lines = with_reasons(
        lines, [*row_rules, rules.foreign_key("user_id", "user_found")]
    )
    keys = [rules.CATEGORY_ID_KEY, rules.CATEGORY_NAME_KEY]
    columns = [*INCOMING_CATEGORIES.columns, REASONS]
    lines = materialize(
        _with_key_reasons(lines, ledger.categories, keys).select(columns), "lines"
    )

    node_roots = climb(_parent_links(lines.where(is_valid()), ledger.categories)).ends
    orphans = node_roots.where("dangling").select(F.col("node").alias("top"))
    rejected = node_roots.join(orphans, "top").select(
        F.col("node").alias("line_id"), "steps"
    )
    parent_rules = [
        rules.self_parent(),
        Rule(
            "foreign_key",
            "parent_category_id",
            F.col("steps") == 0,
            "the parent is unknown",
        ),
        Rule(
            "rejected_parent",
            "parent_category_id",
            F.col("steps") > 0,
            "the parent is rejected",
        ),
    ]
    return with_reasons(lines.join(rejected, "line_id", "left"), parent_rules).select(
        columns
    )


def _parent_links(candidates: DataFrame, existing: DataFrame) -> DataFrame:
    """Return each line as a ``node``, with its ``parent`` line and a flag for a missing parent."""
    parent_id = F.col("category_id").alias("parent_category_id")
    incoming_parents = candidates.where(F.isnotnull("category_id"))
    incoming_parents = incoming_parents.select(
        parent_id, F.col("line_id").alias("offered_on")
    )
    parents = incoming_parents.unionByName(
        existing.select(parent_id, F.lit(True).alias("is_stored")),
        allowMissingColumns=True,
    )
    node = F.col("line_id").alias("node")
    parent_line_id = F.when(F.col("offered_on") < F.col("line_id"), F.col("offered_on"))
    is_orphan = parent_line_id.isNull() & F.isnull("is_stored")
    children = (
        candidates.where(F.isnotnull("parent_category_id"))
        .join(parents, "parent_category_id", "left")
        .select(node, parent_line_id.alias("parent"), is_orphan.alias("dangling"))
    )
    roots = candidates.where(F.isnull("parent_category_id")).select(node)
    return children.unionByName(roots, allowMissingColumns=True)


def screen_transactions(ledger: Ledger, lines: DataFrame) -> DataFrame:
    """Validate each transaction line independently, so streaming DataFrames are also supported."""
    row_rules = [*_value_rules(INCOMING_TRANSACTIONS), rules.known_type()]
    lines = with_reasons(lines, [*row_rules, rules.positive_amount_text()])
    return _with_insert_reasons(ledger, lines).select(
        *INCOMING_TRANSACTIONS.columns, REASONS
    )


def validate_existing_transactions(ledger: Ledger) -> DataFrame:
    """Return the ledger's transactions with any ``reasons`` for excluding them from a new ledger.

    A valid row has all required values, a unique id, a positive amount, an existing user and a
    category matching its type, which must be lowercase income or expense. Only distinct references
    are looked up, and the full table is joined only to the invalid references and duplicate ids.
    """
    reference_columns = ["user_id", "category_id", "type"]
    validated_refs = _with_insert_reasons(
        ledger, ledger.transactions.select(reference_columns).distinct()
    )
    invalid_refs = materialize(
        validated_refs.where(~is_valid()).select(*reference_columns, REASONS), "unsound"
    )
    flagged = skew_join(ledger.transactions, invalid_refs, reference_columns, "left")
    duplicate_ids = materialize(find_duplicate_ids(ledger, TRANSACTIONS), "repeated")
    row_rules = [
        *rules.not_null(TRANSACTIONS.required),
        rules.positive_amount(),
        Rule(
            "primary_key",
            "transaction_id",
            F.col("copies") > 1,
            "the id is on several rows",
        ),
        Rule(
            "lower_case",
            "type",
            F.col("type") != F.lower("type"),
            "type must be in lower case",
        ),
    ]
    return with_reasons(
        flagged.join(duplicate_ids, "transaction_id", "left"), row_rules
    ).drop("copies")


def find_duplicate_ids(ledger: Ledger, table: Table) -> DataFrame:
    """Return the table's duplicate ids, with the row count for each in ``copies``."""
    id_counts = ledger.table(table).groupBy(table.key).agg(F.count("*").alias("copies"))
    return id_counts.where(F.col("copies") > 1)


def prepare_inserts(ledger: Ledger, validated: DataFrame, incoming: Table) -> DataFrame:
    """Convert valid user or category lines to target table rows, keeping ``line_id``.

    Explicit ids are preserved. Other rows get consecutive ids in line order, above every id in use.
    """
    table = TARGET_TABLES[incoming]
    rows = apply_defaults(validated.where(is_valid()), incoming).select(
        "line_id", *table.columns
    )
    explicit_id_rows = rows.where(F.isnotnull(table.key))
    max_id = ledger.with_rows(table, explicit_id_rows).highest_id(table.key)
    generated_id_rows = assign_ids(
        rows.where(F.isnull(table.key)), table.key, "line_id", max_id
    )
    return explicit_id_rows.unionByName(generated_id_rows)


def prepare_transaction_inserts(ledger: Ledger, validated: DataFrame) -> DataFrame:
    """Convert valid lines to transactions, with ``line_id``, ``submitted_by`` and an ``audit_id``.

    New ids start above the ledger's high-water mark, so a deleted id is never reused.
    """
    max_id = ledger.highest_id("transaction_id")
    audit_id = F.col("transaction_id") - max_id + ledger.highest_id("audit_id")
    rows = apply_defaults(validated.where(is_valid()), INCOMING_TRANSACTIONS)
    return assign_ids(rows, "transaction_id", "line_id", max_id).select(
        "line_id", *TRANSACTIONS.columns, "submitted_by", audit_id.alias("audit_id")
    )


def summarize_statement_validation(validated: DataFrame) -> DataFrame:
    """Summarize validated transactions per statement: line counts, first error and commit status."""
    invalid_line_id = F.when(~is_valid(), F.col("line_id"))
    is_committed = F.count(invalid_line_id) == 0
    inserted_amount = F.when(is_committed, F.sum(text.parse_amount("amount")))
    return validated.groupBy("statement_id").agg(
        F.count("*").alias("line_count"),
        F.count(invalid_line_id).alias("bad_count"),
        F.min(invalid_line_id).alias("first_bad_line_id"),
        is_committed.alias("committed"),
        money.total_or_zero(inserted_amount).alias("inserted_amount"),
        F.min_by(REASONS, invalid_line_id).alias("first_error"),
    )


def _value_rules(incoming: Table) -> list[Rule]:
    return [*rules.required_values(incoming), *rules.strict_types(incoming)]


def _with_key_reasons(
    lines: DataFrame, existing: DataFrame, keys: list[UniqueKey]
) -> DataFrame:
    flagged = rules.flag_key_conflicts(lines, existing, keys, competing=is_valid())
    return with_reasons(flagged, [key.rule() for key in keys])


def _with_insert_reasons(ledger: Ledger, df: DataFrame) -> DataFrame:
    enriched = rules.with_references(df, ledger.users, ledger.categories)
    return with_reasons(enriched, [*rules.foreign_key_rules(), rules.type_match()])
