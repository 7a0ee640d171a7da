"""Approximate ledger-wide metrics from mergeable sketches. Only fixed-size sketches are shuffled."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashloom.functions.money import count_or_zero
from cashloom.functions.periods import year_and_month
from cashloom.functions.text import lower_trim

# 2 ** 14 registers give distinct counts a standard error of about 0.8%.
_DISTINCT_SKETCH_BITS = 14
# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1000
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def monthly_activity(transactions: DataFrame) -> DataFrame:
    """Estimate distinct users and categories per month, year (null month) and overall (null year).

    The table is scanned once. Yearly and overall estimates merge the monthly HyperLogLog sketches.
    """
    sketch_columns = {"active_users": "user_id", "active_categories": "category_id"}
    monthly_sketches = transactions.groupBy(year_and_month("transaction_date")).agg(
        F.count("*").alias("transaction_count"),
        *(
            F.hll_sketch_agg(c, _DISTINCT_SKETCH_BITS).alias(name)
            for name, c in sketch_columns.items()
        ),
    )
    aggregates = [
        count_or_zero(F.sum("transaction_count")).alias("transaction_count"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in sketch_columns
        ),
    ]
    by_period = monthly_sketches.groupingSets(
        [["year", "month"], ["year"]], "year", "month"
    ).agg(*aggregates)
    return by_period.unionByName(
        monthly_sketches.agg(*aggregates), allowMissingColumns=True
    )


def amount_percentiles(transactions: DataFrame) -> DataFrame:
    """Return approximate percentiles and the exact maximum of ``amount`` per type and month."""
    estimates = F.percentile_approx(
        "amount", list(PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    return transactions.groupBy("type", *year_and_month("transaction_date")).agg(
        F.count("*").alias("transaction_count"),
        *(estimates[i].alias(name) for i, name in enumerate(PERCENTILES)),
        F.max("amount").alias("max_amount"),
    )


def frequent_descriptions(
    transactions: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Find descriptions that make up at least ``min_share`` of their type's non-blank descriptions.

    There are no false negatives, and nothing below half that share is returned. The sketch is sized
    to keep the error within a quarter of ``min_share``, and the cutoff is midway between the two
    bounds.
    """
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(15 / min_share)
    top_items = F.call_function(
        "approx_top_k", F.col("description"), F.lit(top_k), F.lit(max_items_tracked)
    )
    return (
        transactions.select("type", lower_trim("description").alias("description"))
        .where(F.col("description") != "")
        .groupBy("type")
        .agg(top_items.alias("top"), F.count("*").alias("described_count"))
        .select(
            "type",
            F.inline("top").alias("description", "estimated_count"),
            "described_count",
        )
        .where(F.col("estimated_count") >= F.col("described_count") * min_share * 0.75)
    )
