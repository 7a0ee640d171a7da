"""Test that models beat their baselines on held-out data without leaking future data."""

import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from cashloom import read_ledger
from cashloom.learning.category_suggestion import suggest_categories
from cashloom.learning.expense_forecast import forecast_expense
from cashloom.learning.lapse_risk import score_lapse_risk
from cashloom.learning.regression import linear_score, log_odds
from cashloom.learning.spending_segments import compute_category_shares, segment_users
from cashloom.learning.unusual_transactions import flag_unusual
from cashloom.schemas import CATEGORIES, TRANSACTIONS
from tests.support.comparing import assert_same_rows, format_rows, run_sql
from tests.support.rows import category, transaction

APRIL, JUNE = date(2025, 4, 1), date(2025, 6, 1)


@pytest.fixture(scope="module")
def source(data_dir):
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="module")
def large(spark, source):
    return read_ledger(spark, source)


def with_transactions(ledger, transactions_df):
    """Return the ledger with the given transactions, repartitioned to change their row order."""
    return ledger.with_table(TRANSACTIONS, transactions_df.repartition(3))


def compute_metrics(source, query, predictions_df):
    (metrics,) = run_sql(source, query, predictions=predictions_df).to_pylist()
    return metrics


class TestCategorySuggestion:
    def test_beats_most_frequent_baseline_without_label_leakage(self, source, large):
        result = suggest_categories(large, APRIL)
        accuracy_sql = """
            SELECT avg((suggested_category_id IS NOT DISTINCT FROM t.category_id)::INT) AS share,
                   count_if(c.user_id <> t.user_id OR c.type <> t.type) AS ineligible
            FROM ledger_transactions t LEFT JOIN predictions USING (transaction_id)
            LEFT JOIN ledger_categories c ON c.category_id = suggested_category_id
            WHERE transaction_date >= '2025-04-01'
        """
        metrics = compute_metrics(source, accuracy_sql, result.predictions)
        evaluation = result.evaluation.first()
        assert metrics == {"share": pytest.approx(evaluation.model), "ineligible": 0}
        assert evaluation.model > evaluation.baseline + 0.15

        masked_label = F.expr("if(transaction_date < '2025-04-01', category_id, -1)")
        masked_ledger = with_transactions(
            large, large.transactions.withColumn("category_id", masked_label)
        )
        assert_same_rows(
            suggest_categories(masked_ledger, APRIL).predictions, result.predictions
        )

    def test_cold_start_learns_from_other_users_and_is_null_without_eligible_category(
        self, ledger_of
    ):
        categories = [
            category(1, name="Fuel"),
            category(2, 2),
            category(3, 2, name="fuel "),
        ]
        train_rows = [transaction(n, description="Petrol station") for n in range(5)]
        test_rows = [
            transaction(10, on="2025-05-01", user_id=2, description="PETROL 24"),
            transaction(11, on="2025-05-01", user_id=2, description=None),
            transaction(12, on="2025-05-01", user_id=2, type="income"),
        ]
        ledger = ledger_of(
            {CATEGORIES: categories, TRANSACTIONS: train_rows + test_rows}
        )
        predictions_df = suggest_categories(ledger, APRIL).predictions.orderBy(
            "transaction_id"
        )
        assert format_rows(predictions_df, "suggested_category_id") == [
            "3",
            "2",
            "None",
        ]


def test_forecast_beats_last_month_baseline_without_leakage(source, large):
    forecasts_df = forecast_expense(large.transactions, JUNE).predictions
    msle_sql = """
        WITH june AS (
            SELECT user_id, sum(amount) AS spent FROM ledger_transactions
            WHERE type = 'expense' AND strftime(transaction_date, '%Y%m') = '202506' GROUP BY ALL
        )
        SELECT avg((ln(1 + forecast_expense) - ln(1 + coalesce(spent, 0))) ^ 2) AS model,
               avg((ln(1 + last_month_expense) - ln(1 + coalesce(spent, 0))) ^ 2) AS baseline
        FROM predictions LEFT JOIN june USING (user_id)
    """
    metrics = compute_metrics(source, msle_sql, forecasts_df)
    assert metrics["model"] < metrics["baseline"]
    pre_cutoff_df = large.transactions.where(
        "transaction_date < '2025-06-01'"
    ).repartition(3)
    assert_same_rows(forecast_expense(pre_cutoff_df, JUNE).predictions, forecasts_df)


def test_lapse_risk_ranks_lapsed_users_higher_without_leakage(source, large):
    risks_df = score_lapse_risk(large, APRIL).predictions
    auc_sql = """
        WITH outcomes AS (
            SELECT risk, user_id IN (SELECT user_id FROM ledger_transactions
                                     WHERE transaction_date >= '2025-04-01'
                                       AND transaction_date < '2025-07-01') AS stays
            FROM predictions
        )
        SELECT avg((sign(gone.risk - kept.risk) + 1) / 2) AS share
        FROM outcomes gone JOIN outcomes kept ON gone.stays < kept.stays
    """
    assert compute_metrics(source, auc_sql, risks_df)["share"] >= 0.75
    pre_cutoff_ledger = with_transactions(
        large, large.transactions.where("transaction_date < '2025-04-01'")
    )
    assert_same_rows(score_lapse_risk(pre_cutoff_ledger, APRIL).predictions, risks_df)


def test_scores_stay_in_range_on_messy_rows(spark, messy_folder):
    messy_ledger = read_ledger(spark, messy_folder)
    forecasts = forecast_expense(messy_ledger.transactions, JUNE).predictions.collect()
    risks = score_lapse_risk(messy_ledger, APRIL).predictions.collect()
    assert forecasts and all(
        0 <= row.forecast_expense < float("inf") for row in forecasts
    )
    assert risks and all(0 <= row.risk <= 1 for row in risks)


class TestSegments:
    def test_segments_explain_variance_and_are_independent_of_partitioning(
        self, source, large
    ):
        segments_df = segment_users(large)
        unexplained_variance_sql = """
            WITH sized AS (
                SELECT *, count(*) OVER (PARTITION BY segment) AS members, count(*) OVER () AS users
                FROM predictions
            ), shares AS (
                SELECT t.user_id, segment, members, users, lower(trim(name, ' ')) AS kind,
                       count(*) / any_value(expense_count) AS share
                FROM ledger_transactions t JOIN ledger_categories USING (category_id)
                JOIN sized ON sized.user_id = t.user_id WHERE t.type = 'expense' GROUP BY ALL
            ), means AS (
                SELECT *, sum(share) OVER (PARTITION BY kind, segment) / members AS own,
                       sum(share) OVER (PARTITION BY kind) / users AS overall
                FROM shares
            )
            SELECT sum(share * (share - own)) / sum(share * (share - overall)) AS part,
                   count(DISTINCT segment) AS segments
            FROM means
        """
        metrics = compute_metrics(source, unexplained_variance_sql, segments_df)
        assert metrics["segments"] == 5 and metrics["part"] <= 0.85
        assert_same_rows(
            segment_users(with_transactions(large, large.transactions)), segments_df
        )

    def test_identical_profiles_share_a_segment_even_if_others_are_empty(
        self, ledger_of
    ):
        names = {1: "Rent", 2: " rent", 3: "Fuel"}
        categories = [
            category(category_id, name=name) for category_id, name in names.items()
        ]
        user_categories = [(1, 1), (2, 2), (2, 1), (3, 3), (4, 3)]
        transactions = [
            transaction(n, category_id, user_id=user_id)
            for n, (user_id, category_id) in enumerate(user_categories)
        ]
        segments_df = segment_users(
            ledger_of({CATEGORIES: categories, TRANSACTIONS: transactions})
        )
        first, second, third, fourth = format_rows(
            segments_df.orderBy("user_id"), "segment"
        )
        assert first == second != third == fourth


def test_category_shares_have_no_collisions_at_high_cardinality(ledger_of):
    ids = range(3000)
    transactions = [transaction(n, n) for n in ids]
    ledger = ledger_of({CATEGORIES: [*map(category, ids)], TRANSACTIONS: transactions})
    assert compute_category_shares(ledger).count() == 3000


@pytest.mark.parametrize("fit", [linear_score, log_odds])
def test_regression_moves_away_from_prior_as_training_data_grows(spark, fit):
    def fit_and_score(num_examples):
        train_df = spark.range(num_examples).selectExpr("1D AS x", "0D AS label")
        return (
            spark.sql("SELECT 1D AS x")
            .select(fit(train_df, ["x"], {"x": 2.0}))
            .first()[0]
        )

    scores = [fit_and_score(num_examples) for num_examples in (0, 1, 10, 1000)]
    assert scores[0] == 2 and scores[0] > scores[1] > scores[2] > scores[3] < 0.01


def test_flags_only_injected_anomalies(ledger_of):
    rng = random.Random(2)
    baseline_rows = [
        transaction(n, 1, f"{rng.uniform(30, 60):.2f}", "2025-01-15 13:00")
        for n in range(300)
    ]
    anomalous_rows = [
        transaction(1001, 1, "4500.00", "2025-01-15 13:00"),
        transaction(1002, 2, "45.00", "2025-01-15 13:00"),
        transaction(1003, 1, "45.00", "2025-01-15 03:00"),
    ]
    benign_rows = [
        transaction(1004, 1, "45.00"),
        transaction(1005, 1, "45.00", user_id=2),
    ]
    transactions = baseline_rows + anomalous_rows + benign_rows
    ledger = ledger_of(
        {CATEGORIES: [category(1), category(2)], TRANSACTIONS: transactions}
    )
    flagged_rows = sorted(
        format_rows(flag_unusual(ledger), "transaction_id", "reasons")
    )
    assert flagged_rows == ["1001 amount", "1002 category", "1003 timing"]
