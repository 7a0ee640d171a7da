"""Tests for category hierarchy traversal, with hand-computed expected results."""

from pyspark.sql import functions as F

from cashloom.operators import hierarchy
from cashloom.scale import graphs
from cashloom.schemas import CATEGORIES, TRANSACTIONS, USERS
from tests.support.comparing import assert_table
from tests.support.rows import category, transaction, user

# Covers a cross-user chain, an orphan with a child, a cycle with a descendant, and a self-parent.
PARENT_IDS = {1: None, 2: 1, 3: 2, 4: 99, 5: 4, 6: 7, 7: 6, 8: 7, 9: 9}
TABLES = {
    USERS: [user(user_id) for user_id in range(1, 5)],
    CATEGORIES: [
        category(
            category_id,
            2 if category_id == 3 else 1,
            name=f"c{category_id}",
            parent_category_id=parent_id,
        )
        for category_id, parent_id in PARENT_IDS.items()
    ],
    TRANSACTIONS: [
        transaction(1, 3, "5.00", "2025-06-30 23:59:59", user_id=3),
        transaction(2, 2, "7.00", type="income"),
        transaction(3, 6, "2.00"),
        transaction(4, 1, "9.00", "2025-07-01"),
    ],
}


def test_paths_stop_at_missing_parent_and_are_null_in_or_below_cycles(run_plan):
    expected = """
        1 1 1 0 c1
        2 1 1 1 c1 > c2
        3 2 1 2 c1 > c2 > c3
        4 1 4 0 c4
        5 1 4 1 c4 > c5
        6 1 None None None
        7 1 None None None
        8 1 None None None
        9 1 None None None
    """
    assert_table(
        run_plan("category_paths", TABLES), "bigint bigint bigint int string", expected
    )


def test_path_strings_are_not_built_for_long_cycle(spark, monkeypatch):
    original_climb, rows_with_paths = graphs.climb, []

    def climb_spy(links):
        rows_with_paths.extend(links.collect() if "trail" in links.columns else [])
        return original_climb(links)

    monkeypatch.setattr(graphs, "climb", climb_spy)
    cycle_df = spark.range(100_000).selectExpr("id", "(id + 1) % 100000", "1L", "'x'")
    cycle_df = cycle_df.toDF("category_id", "parent_category_id", "user_id", "name")
    paths_df = hierarchy.category_paths(cycle_df)
    assert (
        paths_df.agg(F.count("*"), F.count("path")).first() == (100_000, 0)
        and not rows_with_paths
    )


def test_detects_cycles_and_their_descendants(run_plan):
    expected = """
        6 1 6 2 0
        7 1 6 2 0
        8 1 6 2 1
        9 1 9 1 0
    """
    assert_table(
        run_plan("category_cycles", TABLES), "bigint bigint bigint int int", expected
    )


def test_rollups_count_each_category_once_even_on_a_cycle(run_plan):
    expected = """
        1 1 3 0.00 7.00 5.00 2
        2 1 2 7.00 7.00 5.00 2
        3 2 1 5.00 0.00 5.00 1
        4 1 2 0.00 0.00 0.00 0
        5 1 1 0.00 0.00 0.00 0
        6 1 3 2.00 0.00 2.00 1
        7 1 3 0.00 0.00 2.00 1
        8 1 1 0.00 0.00 0.00 0
        9 1 1 0.00 0.00 0.00 0
    """
    types = "bigint bigint bigint total total total bigint"
    assert_table(run_plan("category_rollup", TABLES), types, expected)


def test_cleanup_orders_children_first_and_excludes_cycles(run_plan):
    expected = """
        4 1 2
        5 1 1
        8 1 1
    """
    assert_table(
        run_plan("category_cleanup_order", TABLES), "bigint bigint int", expected
    )


def test_users_are_linked_by_parent_categories_and_transactions(run_plan):
    expected = """
        1 1 3 1
        2 1 3 2
        3 1 3 1
        4 4 1 0
    """
    assert_table(run_plan("linked_user_groups", TABLES), "bigint " * 4, expected)
