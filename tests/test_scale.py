"""Tests that the data skew helpers match naive implementations and balance partitions."""

import random
from collections import Counter
from itertools import pairwise
from unittest.mock import patch

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cashloom.catalog import PLANS
from cashloom.plans import sql
from cashloom.scale import graphs, joins, windows
from cashloom.scale.numbering import assign_ids
from cashloom.scale.pieces import MIN_ROWS_SETTING
from cashloom.sources.store import TableStore, Upsert
from tests.support.comparing import assert_same_rows, get_physical_plan, run_sql

ROWS = 30_000


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session with thresholds scaled down to mimic a cluster on test-sized data."""
    session = spark.newSession()
    for name, value in {
        MIN_ROWS_SETTING: 100,
        "spark.sql.shuffle.partitions": 16,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    }.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(scope="module")
def skewed(cluster):
    """Return a DataFrame where half the rows share a ``key``, and half of those a ``moment``."""
    return cluster.range(ROWS, numPartitions=8).selectExpr(
        "id",
        "if(id % 2 = 0, 0, id % 1001) AS key",
        "if(id % 4 = 0, 500, pmod(hash(id), 1000)) AS moment",
        "if(id % 701 = 0, id, NULL) AS rare",
    )


def largest_partition_share(df) -> float:
    partition_ids = (
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(Counter(partition_ids).values()) / len(partition_ids)


class TestWindows:
    def test_partitioned_scans_match_native_window_functions(self, skewed):
        groups = windows.OrderedGroups.of(skewed, ["key"], ["moment", "id"], "id")
        scanned_df = groups.scan(
            skewed,
            total=windows.running_sum(F.col("moment")),
            last_rare=windows.last_preceding_value(F.col("rare")),
            next_id=windows.lead_value(F.col("id")),
        )
        key_window = Window.partitionBy("key").orderBy("moment", "id")
        preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
        expected_columns = {
            "total": F.sum("moment").over(key_window),
            "last_rare": F.last("rare", ignorenulls=True).over(preceding_window),
            "next_id": F.lead("id").over(key_window),
        }
        assert_same_rows(scanned_df, skewed.withColumns(expected_columns))
        assert largest_partition_share(scanned_df) < 0.15

    def test_ranking_balances_partitions_when_a_quarter_of_rows_tie(self, skewed):
        groups = windows.OrderedGroups.of(skewed, ["key"], ["moment"], "id")
        ranked_df = groups.scan(skewed, rank=windows.rank_descending())
        rank = F.rank().over(Window.partitionBy("key").orderBy(F.desc("moment")))
        assert_same_rows(ranked_df, skewed.withColumn("rank", rank))
        assert largest_partition_share(ranked_df) < 0.15

    @pytest.mark.parametrize("value", ["moment", "rare"])
    def test_top_k_matches_filtered_rank(self, skewed, value):
        rank = F.rank().over(
            Window.partitionBy("key").orderBy(F.desc_nulls_last(value))
        )
        expected_df = skewed.withColumn("rank", rank).where("rank <= 3")
        assert_same_rows(
            windows.filter_top_k(skewed, ["key"], value, 3, "rank"), expected_df
        )


def test_join_with_per_key_aggregates_splits_skewed_partitions(skewed):
    counts_df = skewed.groupBy("key").count()
    joined_df = joins.skew_join(skewed, counts_df, ["key"], "inner")
    assert_same_rows(joined_df, skewed.join(counts_df, "key").select(joined_df.columns))
    assert "skew=true" in get_physical_plan(joined_df)


def test_reading_upserted_table_splits_skewed_partitions(cluster, skewed, tmp_path):
    version = TableStore(cluster, str(tmp_path)).latest()
    for _ in range(2):
        version = version.commit({"rows": Upsert(skewed, ("key",))})
    stored_df = version.read("rows")
    assert_same_rows(stored_df, skewed)
    assert "skew=true" in get_physical_plan(stored_df)


@pytest.mark.parametrize("name", [name for name in PLANS if name.startswith("serve_")])
def test_results_match_sql_when_queue_is_too_large_to_broadcast(
    spark, messy_folder, name
):
    with patch.object(joins, "MAX_FILTER_KEYS", 0):
        result_df = PLANS[name](spark, messy_folder)
    assert_same_rows(result_df, run_sql(messy_folder, sql.get_sql_statements()[name]))


def test_ids_are_consecutive_and_partitions_balanced_with_skewed_sort_key(cluster):
    df = cluster.range(ROWS).selectExpr(
        "id", "if(id < 100, id, 1000000000000 + id) AS line"
    )
    numbered_df = assign_ids(df, "number", "line", last_id=2**40)
    assert_same_rows(numbered_df, df.withColumn("number", F.col("id") + 2**40 + 1))
    assert largest_partition_share(numbered_df) < 0.2


class TestGraphs:
    def test_ancestor_traversal_finds_roots_cycles_and_subtrees_in_few_iterations(
        self, spark
    ):
        rng = random.Random(3)
        chain = rng.sample(range(1000), 1000)
        cycle = rng.sample(range(1000, 1070), 70)
        parents = {
            chain[-1]: None,
            **dict(pairwise(chain)),
            **dict(pairwise([*cycle, cycle[0]])),
        }
        parents |= {
            node: rng.choice([None, *range(1060, 1300)]) for node in range(1070, 1300)
        }

        expected, subtree_sizes = {}, Counter()
        for start in parents:
            hops, node = {}, start
            while node is not None and node not in hops:
                hops[node], node = len(hops), parents[node]
            path = list(hops)
            subtree_sizes.update(path)
            expected[start] = (
                (path[-1], len(hops) - 1) if node is None else min(path[hops[node] :])
            )

        ancestry = graphs.climb(
            spark.createDataFrame(parents.items(), "node long, parent long")
        )
        endpoints = ancestry.ends.collect()
        assert {
            row.node: row.cycle_id or (row.top, row.steps) for row in endpoints
        } == expected
        assert len(ancestry.jumps) <= 6
        sizes_df = ancestry.sum_subtrees(
            ancestry.ends.select("node", F.lit(1).alias("size"))
        )
        acyclic = sizes_df.join(ancestry.cycle_members(), "node", "left_anti").collect()
        assert len(acyclic) > 1200 and all(
            row.size == subtree_sizes[row.node] for row in acyclic
        )

    def test_connected_components_of_long_path_and_large_star(self, spark):
        path = random.Random(5).sample(range(200), 200)
        edges = [
            *pairwise(path),
            *((999, leaf) for leaf in range(300, 600)),
            (700, 701),
            (8, 8),
        ]
        edges_df = spark.createDataFrame(edges, "one long, other long")
        components_df = graphs.connected_components(
            graphs.undirected_edges(edges_df, "one", "other")
        )
        expected = dict.fromkeys(path, 0) | dict.fromkeys([*range(300, 600), 999], 300)
        assert dict(components_df.collect()) == expected | {700: 700, 701: 700}
