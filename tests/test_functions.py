"""Tests that compare column expressions with Python's datetime, decimal and unicodedata modules.

The malformed strings are synthetic test data.
"""

import unicodedata
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cashloom.functions import periods, text


def evaluate(spark, expression, values) -> list:
    df = spark.createDataFrame(pa.table({"value": values}))
    return (
        df.select(expression("value").alias("result")).toArrow()["result"].to_pylist()
    )


def test_year_week_uses_sunday_week_start(spark):
    days = [date(1960, 1, 1) + timedelta(days=offset) for offset in range(30_000)]
    sundays = [day - timedelta(days=day.isoweekday() % 7) for day in days]
    assert evaluate(spark, periods.year_week, days) == [
        int(f"{day:%Y%U}") for day in sundays
    ]


@pytest.mark.parametrize(
    "step", periods.GRANULARITIES.values(), ids=periods.GRANULARITIES
)
def test_period_bounds_match_in_spark_and_python(spark, step):
    days = [date(1968, 1, 1) + timedelta(days=offset) for offset in range(1500)]
    start_dates = evaluate(spark, lambda day: step.first_day(step.index(day)), days)
    end_dates = evaluate(spark, lambda day: step.last_day(step.index(day)), days)
    assert list(zip(start_dates, end_dates, strict=True)) == [
        step.whole_periods(day, day) for day in days
    ]


NUMERIC_STRINGS = st.from_regex(
    r"[+-]?0{0,40}[0-9]{1,11}(\.[0-9]{1,50})?", fullmatch=True
)


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(NUMERIC_STRINGS, min_size=10, max_size=30))
def test_amounts_round_half_up_to_cents(spark, numbers):
    decimal_context = Context(prec=200, rounding=ROUND_HALF_UP)
    rounded = [
        Decimal(number).quantize(Decimal("0.01"), context=decimal_context)
        for number in numbers
    ]
    expected = [amount if abs(amount) < 10**10 else None for amount in rounded]
    assert evaluate(spark, text.parse_amount, numbers) == expected


def test_parse_amount_returns_null_for_malformed_input(spark):
    malformed = ["1e3", "1,000", " 5", "5\n", ".5", "5.", "٣", "NaN", "", "+-1", None]
    assert evaluate(spark, text.parse_amount, malformed) == [None] * len(malformed)


def test_parse_time_accepts_only_valid_complete_dates(spark):
    valid = ["2024-02-29", "0001-01-01", "1582-10-10", "9999-12-31 23:59:59"]
    invalid = [
        "2025-02-29",
        "0000-01-01",
        "2025-00-10",
        "2025",
        "2025-1-5",
        "2025-01-05 24:00:00",
    ]
    expected = [*map(datetime.fromisoformat, valid), *[None] * len(invalid)]
    assert evaluate(spark, text.parse_time, valid + invalid) == expected


def test_text_normalization_ignores_only_case_and_accents(spark):
    expected_groups = [
        ["cafe", "Café", "CAFÉ", unicodedata.normalize("NFD", "café")],
        ["cafe ", "Café "],
        ["ca-fe"],
        ["strasse", "Straße"],
        ["lodz", "Łódź"],
        ["viet", "Việt"],
        ["istanbul", "İstanbul"],
        ["ΟΔΟΣ", "οδός"],
        ["елка", "Ёлка"],
        ["家賃"],
        ["🧾"],
        ["💡"],
        ["\u304c", "\u304b\u3099"],
        ["\u0622", "\u0627\u0653"],
        ["\u0958", "\u0915\u093c"],
        ["\ud55c", "\u1112\u1161\u11ab"],
        ["e", "e\u1dc4"],
    ]
    df = spark.createDataFrame(
        pa.table({"name": [name for names in expected_groups for name in names]})
    )
    groups = df.groupBy(text.folded("name")).agg(F.collect_list("name")).collect()
    assert sorted(sorted(names) for _, names in groups) == sorted(
        map(sorted, expected_groups)
    )
