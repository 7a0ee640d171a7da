"""Ledger integrity rules, shared by checks, batch loads and streams."""

import operator
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cashloom import errors, schemas
from cashloom.functions import text
from cashloom.scale.joins import skew_join, union_all
from cashloom.schemas import TARGET_TABLES, MAX_LENGTHS, Table

# Column listing a row's violations as "column:rule,column:rule". Empty for a valid row.
REASONS = "reasons"


class Rule(NamedTuple):
    """A validation rule, violated where ``broken`` is true. Null is treated as false."""

    name: str
    column: str
    broken: Column
    message: str


def with_reasons(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Append each row's rule violations to its ``reasons`` column."""
    violations = [F.when(rule.broken, f"{rule.column}:{rule.name}") for rule in rules]
    existing_reasons = (
        [F.when(~is_valid(), F.col(REASONS))] if REASONS in df.columns else []
    )
    return df.withColumn(REASONS, F.concat_ws(",", *existing_reasons, *violations))


def any_violated(rules: Sequence[Rule]) -> Column:
    return reduce(operator.or_, (rule.broken for rule in rules))


def is_valid() -> Column:
    return F.col(REASONS) == ""


def require_valid_rows(df: DataFrame, id_col: str) -> None:
    """Raise ``RuleViolationError`` identifying the first invalid row, if any."""
    first_invalid = (
        df.where(~is_valid()).select(id_col, REASONS).orderBy(id_col).first()
    )
    if first_invalid:
        rule_messages = {
            ":self_parent": errors.SELF_PARENT,
            ":type_match": errors.TYPE_MISMATCH,
        }
        messages = [
            message
            for rule, message in rule_messages.items()
            if rule in first_invalid[REASONS]
        ]
        detail = ". ".join([first_invalid[REASONS], *messages])
        raise errors.RuleViolationError(
            f"Refused because of {id_col} {first_invalid[id_col]}: {detail}"
        )


def not_null(columns: Sequence[str]) -> list[Rule]:
    return [
        Rule("not_null", name, F.isnull(name), f"{name} is required")
        for name in columns
    ]


def required_values(source_table: Table) -> list[Rule]:
    """Build not-null rules for required target columns, except the id, which can be generated."""
    target_table = TARGET_TABLES[source_table]
    return not_null(
        [
            n
            for n in target_table.required
            if n in source_table.columns and n != target_table.key
        ]
    )


def max_lengths(columns: Sequence[str]) -> list[Rule]:
    return [
        Rule(
            "too_long",
            name,
            F.length(name) > limit,
            f"{name} has over {limit} characters",
        )
        for name, limit in MAX_LENGTHS.items()
        if name in columns
    ]


def strict_types(source_table: Table) -> list[Rule]:
    """Build rules requiring values to fit the target schema without truncation or coercion."""
    target_table = TARGET_TABLES[source_table]
    rules = max_lengths(source_table.columns)
    for field in target_table.schema:
        name = field.name
        if name not in source_table.columns:
            continue
        if field.dataType == schemas.AMOUNT:
            is_out_of_range = text.is_number(name) & text.parse_amount(name).isNull()
            rules.append(
                Rule("bad_number", name, ~text.is_number(name), f"{name} is no number")
            )
            rules.append(
                Rule("out_of_range", name, is_out_of_range, f"{name} is out of range")
            )
        elif field.dataType == schemas.TIME:
            is_malformed = (F.col(name) != text.DEFAULT_MARKER) & text.parse_time(
                name
            ).isNull()
            rules.append(
                Rule("bad_date", name, is_malformed, f"{name} is no real date")
            )
        elif field.dataType == schemas.FLAG:
            is_malformed = (F.col(name) != text.DEFAULT_MARKER) & text.parse_flag(
                name
            ).isNull()
            rules.append(
                Rule("bad_flag", name, is_malformed, f"{name} must be TRUE or FALSE")
            )
    return rules


def known_type() -> Rule:
    is_unknown = ~F.lower("type").isin(*schemas.ENTRY_TYPES)
    return Rule("enum_domain", "type", is_unknown, "type must be income or expense")


def known_operation(column: str = "op") -> Rule:
    is_unknown = ~F.upper(column).isin(*schemas.ACTIONS)
    return Rule(
        "enum_domain", column, is_unknown, f"{column} must be INSERT, UPDATE or DELETE"
    )


def email_pattern() -> Rule:
    is_malformed = ~F.col("email").like("%@%.%")
    return Rule(
        "email_pattern", "email", is_malformed, "email needs an @ and a dot after it"
    )


def positive_amount() -> Rule:
    return Rule(
        "positive_amount", "amount", F.col("amount") <= 0, "amount must be above zero"
    )


def positive_amount_text() -> Rule:
    """Build the ``positive_amount`` rule for string amounts, checked after rounding.

    Numbers too large to parse are checked by sign only.
    """
    is_negative = text.is_number("amount") & F.col("amount").startswith("-")
    return positive_amount()._replace(
        broken=is_negative | (text.parse_amount("amount") == 0)
    )


def self_parent() -> Rule:
    is_own_parent = F.col("parent_category_id") == F.col("category_id")
    return Rule("self_parent", "parent_category_id", is_own_parent, errors.SELF_PARENT)


def foreign_key(column: str, match_col: str) -> Rule:
    """Build a rule requiring a non-null foreign key to have a non-null ``match_col`` after a join."""
    is_orphan = F.isnotnull(column) & F.isnull(match_col)
    return Rule(
        "foreign_key",
        column,
        is_orphan,
        f"{column} refers to a row that does not exist",
    )


def type_match() -> Rule:
    """Build a rule requiring a transaction's type to match its category's.

    Requires ``with_category_type``. Enforced on inserts only, so updates can cause mismatches.
    """
    is_mismatch = F.lower("type") != F.col("category_type")
    return Rule("type_match", "type", is_mismatch, errors.TYPE_MISMATCH)


def with_user_found(df: DataFrame, users_df: DataFrame) -> DataFrame:
    known_users_df = users_df.select("user_id", F.lit(True).alias("user_found"))
    return skew_join(df, known_users_df, ["user_id"], "left")


def with_category_type(df: DataFrame, categories_df: DataFrame) -> DataFrame:
    types_df = categories_df.select("category_id", F.col("type").alias("category_type"))
    return df.join(types_df, "category_id", "left")


def with_references(
    df: DataFrame, users_df: DataFrame, categories_df: DataFrame
) -> DataFrame:
    """Enrich transactions with the columns required by ``foreign_key_rules`` and ``type_match``."""
    return with_user_found(with_category_type(df, categories_df), users_df)


def foreign_key_rules() -> list[Rule]:
    return [
        foreign_key("user_id", "user_found"),
        foreign_key("category_id", "category_type"),
    ]


class UniqueKey(NamedTuple):
    """A unique constraint. ``parts`` maps each key column to its normalization function."""

    name: str
    column: str
    parts: Mapping[str, Callable[[str], Column]]

    @property
    def flag(self) -> str:
        return f"{self.column}_taken"

    def rule(self) -> Rule:
        """Build the uniqueness rule. Requires the flag column added by ``flag_key_conflicts``."""
        return Rule(
            self.name, self.column, F.col(self.flag), f"{self.column} is already taken"
        )


USER_ID_KEY = UniqueKey("primary_key", "user_id", {"user_id": F.col})
CATEGORY_ID_KEY = UniqueKey("primary_key", "category_id", {"category_id": F.col})
USERNAME_KEY = UniqueKey("unique_user", "username", {"username": text.folded})
EMAIL_KEY = UniqueKey("unique_user", "email", {"email": text.folded})
CATEGORY_NAME_KEY = UniqueKey(
    "unique_category", "name", {"user_id": F.col, "type": F.lower, "name": text.folded}
)


def flag_key_conflicts(
    incoming_df: DataFrame,
    existing_df: DataFrame,
    keys: Sequence[UniqueKey],
    competing: Column,
) -> DataFrame:
    """Flag ``competing`` rows whose key is in ``existing_df`` or on an earlier ``competing`` row.

    The first occurrence of each key is found by aggregation and joined back on ``line_id``, which
    avoids skew when many rows share a placeholder value. Keys containing nulls never conflict.
    """
    flagged_df = incoming_df
    for key in keys:
        key_cols = [
            normalize(name).alias(name) for name, normalize in key.parts.items()
        ]
        is_candidate = reduce(operator.and_, map(F.isnotnull, key.parts), competing)
        conflict_free_df = (
            incoming_df.where(is_candidate)
            .groupBy(key_cols)
            .agg(F.min("line_id").alias("line_id"))
            .join(existing_df.select(key_cols), list(key.parts), "left_anti")
            .select("line_id", F.lit(False).alias(key.flag))
        )
        flagged_df = flagged_df.join(conflict_free_df, "line_id", "left")
        flagged_df = flagged_df.withColumn(key.flag, F.coalesce(key.flag, is_candidate))
    return flagged_df


def flag_update_key_conflicts(
    incoming_df: DataFrame,
    existing_df: DataFrame,
    key: UniqueKey,
    owner_col: str,
    competing: Column,
) -> DataFrame:
    """Flag update conflicts like ``flag_key_conflicts``, but let a record reuse its own key.

    ``owner_col`` identifies the record. Only the first two records to use a key value matter:
    the first may use it until the second appears.
    """
    key_value = F.struct(
        *(normalize(name).alias(name) for name, normalize in key.parts.items())
    ).alias("value")
    incoming_keys_df = incoming_df.where(competing).select(
        key_value, owner_col, "line_id"
    )
    all_keys_df = union_all(
        [existing_df.select(key_value, owner_col), incoming_keys_df]
    )
    # Existing rows have a null line_id, so they sort before all incoming rows.
    sort_key = F.struct("line_id")
    owner_window = Window.partitionBy("value").orderBy("since", owner_col)
    valid_until = F.max(F.when(F.col("turn") == 2, F.col("since"))).alias("end")
    ownership_df = (
        all_keys_df.groupBy("value", owner_col)
        .agg(F.min(sort_key).alias("since"))
        .withColumn("turn", F.row_number().over(owner_window))
        .where(F.col("turn") <= 2)
        .groupBy("value")
        .agg(
            F.min_by(owner_col, "turn").alias(owner_col),
            F.struct(valid_until).alias("tenure"),
        )
    )
    has_conflict = F.isnull("tenure") | (sort_key > F.col("tenure.end")).eqNullSafe(
        True
    )
    joined_df = skew_join(
        incoming_df.select("*", key_value), ownership_df, ["value", owner_col], "left"
    )
    return joined_df.select(
        *incoming_df.columns, (competing & has_conflict).alias(key.flag)
    )
