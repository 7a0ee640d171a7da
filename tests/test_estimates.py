"""Tests that approximate aggregates stay within their documented error bounds."""

import pytest

from cashloom.plans import insights
from tests.support.comparing import run_sql


@pytest.fixture(params=["typical", "messy"])
def source(request, data_dir, messy_folder):
    return str(data_dir / "sf0.1") if request.param == "typical" else messy_folder


def test_distinct_counts_are_within_five_percent(spark, source):
    violations_sql = """
        WITH exact AS (
            SELECT year(transaction_date) AS year, month(transaction_date) AS month, count(*) AS n,
                   count(DISTINCT user_id) AS users, count(DISTINCT category_id) AS categories
            FROM ledger_transactions GROUP BY ROLLUP (year, month)
        )
        FROM exact x FULL JOIN estimated e
             ON x.year IS NOT DISTINCT FROM e.year AND x.month IS NOT DISTINCT FROM e.month
        WHERE n IS DISTINCT FROM transaction_count OR abs(active_users - users) > 0.05 * users
           OR abs(active_categories - categories) > 0.05 * categories
    """
    estimated_df = insights.approx_monthly_activity(spark, source)
    assert run_sql(source, violations_sql, estimated=estimated_df).to_pylist() == []


def test_percentiles_are_observed_amounts_within_half_percent_rank_error(spark, source):
    violations_sql = """
        WITH stated AS (
            SELECT *, unnest([0.5, 0.9, 0.99]) AS p, unnest([p50, p90, p99]) AS value FROM estimated
        ), amounts AS (
            SELECT type, year(transaction_date) AS year, month(transaction_date) AS month, amount
            FROM ledger_transactions
        )
        SELECT type, year, month, p, value, transaction_count, max_amount
        FROM amounts FULL JOIN stated USING (type, year, month) GROUP BY ALL
        HAVING count(*) IS DISTINCT FROM transaction_count
            OR max(amount) IS DISTINCT FROM max_amount OR count_if(amount = value) = 0
            OR count_if(amount < value) > ceil((p + 0.005) * count(*))
            OR count_if(amount <= value) < floor((p - 0.005) * count(*))
    """
    estimated_df = insights.approx_amount_percentiles(spark, source)
    assert run_sql(source, violations_sql, estimated=estimated_df).to_pylist() == []


def test_includes_all_frequent_descriptions_and_excludes_rare_ones(spark, source):
    violations_sql = """
        WITH exact AS (
            SELECT type, lower(trim(description, ' ')) AS description, count(*) AS n,
                   sum(count(*)) OVER (PARTITION BY type) AS described
            FROM ledger_transactions WHERE trim(description, ' ') <> '' GROUP BY 1, 2
        )
        FROM exact FULL JOIN estimated USING (type, description)
        WHERE if(estimated_count IS NULL, n >= 0.005 * described,
                 described IS DISTINCT FROM described_count OR n < 0.0025 * described
                 OR abs(estimated_count - n) > 0.0025 * described)
    """
    estimated_df = insights.approx_frequent_descriptions(spark, source)
    assert run_sql(source, violations_sql, estimated=estimated_df).to_pylist() == []
