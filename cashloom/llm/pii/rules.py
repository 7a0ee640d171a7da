"""Deterministic PII detection rules, each consisting of a regex and a validator.

The patterns are possessive and only match from the start of a character run. This does not change
the matches, but prevents quadratic time and stack overflows on very long runs.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from cashloom.llm.pii.matching import let


class ExactKind(NamedTuple):
    """A PII rule. Texts must pass the ``clue`` prefilter, and matches must pass ``valid``."""

    name: str
    clue: str
    pattern: str
    valid: Callable[[Column], Column]


def build_prefilters(text: Column) -> Column:
    """Build a struct of cheap checks that let most texts skip most regex patterns."""
    has_obfuscated_email = (
        text.contains(" dot ") | text.contains("[at]") | text.contains("(at)")
    )
    return F.struct(
        F.lit(True).alias("any"),
        text.contains("@").alias("at_sign"),
        text.rlike("[0-9]").alias("digit"),
        has_obfuscated_email.alias("spelled_at"),
    )


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card_number(digits: Column) -> Column:
    """Return whether the value has 14 to 19 digits and passes the Luhn check."""

    def add_digit(acc: Column, pos_from_end: Column) -> Column:
        weighted = F.substring(digits, -pos_from_end, 1).cast("int") * (
            2 - pos_from_end % 2
        )
        return acc + F.when(weighted > 9, weighted - 9).otherwise(weighted)

    checksum = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add_digit)
    return F.when(F.length(digits).between(14, 19), checksum % 10 == 0).otherwise(False)


_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_OCTET = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

EXACT_KINDS = (
    ExactKind(
        "email",
        "at_sign",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    ExactKind(
        "ip",
        "digit",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        lambda value: F.forall(
            F.split(value, r"\."), lambda octet: octet.rlike(f"^{_OCTET}$")
        ),
    ),
    ExactKind(
        "card",
        "digit",
        "[0-9](?:[ -]?[0-9])++",
        lambda value: let(_extract_digits(value), _is_card_number),
    ),
    ExactKind(
        "phone",
        "digit",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(10, 15),
    ),
)
