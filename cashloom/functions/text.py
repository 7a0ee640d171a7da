"""Normalize text for comparison, and parse amounts, timestamps and booleans from raw input."""

import re
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from cashloom.schemas import AMOUNT, TIME

# Sentinel that marks an omitted value in an incoming timestamp or boolean column.
DEFAULT_MARKER = "DEFAULT"

# Validate the format first: Spark casts also accept padding, exponents, bare years and time zones.
_NUMBER_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3])(:[0-5][0-9]){2})?\z"
)

_COMBINING_ACCENTS = r"[\u0300-\u036f]"
_MARKS_ON_ASCII = r"(?<=\p{ASCII})\p{Mn}+"
# Latin, Greek and Cyrillic: the blocks in which letters are precomposed with those accents.
_ACCENTED_CODE_POINTS = range(0xC0, 0x2000)
# Letters whose stroke counts as an accent, although Unicode does not decompose them.
_STROKED_LETTERS = {"Đ": "D", "Ħ": "H", "Ł": "L", "Ø": "O"}


def folded(column: Column | str) -> Column:
    """Return a case- and accent-insensitive comparison key. Whitespace remains significant.

    All tasks on an executor contend for a single collator, so common accents are stripped first.
    Only values that remain non-ASCII, such as text in other scripts, are compared by collation.
    """

    def is_ascii(value: Column | str) -> Column:
        return F.octet_length(value) == F.length(value)

    uppercased = F.regexp_replace(F.upper(F.lower(column)), _COMBINING_ACCENTS, "")
    unaccented = F.regexp_replace(
        F.translate(uppercased, *_build_accent_table()), _MARKS_ON_ASCII, ""
    )
    normalized = F.when(is_ascii(column), F.upper(column)).otherwise(unaccented)
    return F.struct(
        F.when(is_ascii(normalized), normalized).alias("ascii"),
        alphabetical(F.when(~is_ascii(normalized), normalized)).alias("collated"),
    )


@cache
def _build_accent_table() -> tuple[str, str]:
    """Return accented uppercase letters and their unaccented equivalents for ``F.translate``."""
    translations = dict(_STROKED_LETTERS)
    for letter in map(chr, _ACCENTED_CODE_POINTS):
        base_letter = re.sub(
            _COMBINING_ACCENTS, "", unicodedata.normalize("NFD", letter)
        )
        if letter.isupper() and len(base_letter) == 1 and base_letter != letter:
            translations[letter] = base_letter
    return "".join(translations), "".join(translations.values())


def alphabetical(column: Column | str) -> Column:
    """Return a case- and accent-insensitive alphabetical sort key."""
    return F.collate(column, "UNICODE_CI_AI")


def lower_trim(column: Column | str) -> Column:
    """Lowercase text and trim leading and trailing spaces, preserving accents."""
    return F.lower(F.trim(column))


def is_number(column: str) -> Column:
    return F.col(column).rlike(_NUMBER_PATTERN)


def parse_amount(column: str) -> Column:
    """Parse an amount, rounding half up to cents. Return null if it is malformed or overflows."""
    return F.when(is_number(column), F.col(column).try_cast(AMOUNT))


def parse_time(column: str) -> Column:
    """Parse ``yyyy-MM-dd`` (as midnight) or ``yyyy-MM-dd HH:mm:ss``. Return null if invalid."""
    text = F.col(column)
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast(TIME))


def parse_flag(column: str) -> Column:
    """Parse exactly ``TRUE`` or ``FALSE`` as a boolean. Return null for any other value."""
    text = F.col(column)
    return F.when(text == "TRUE", True).when(text == "FALSE", False)
