"""Category hierarchy queries at any depth. Parent edges may cross owners and types or form cycles."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashloom.functions import money
from cashloom.ledger import Ledger
from cashloom.operators.arguments import require_range
from cashloom.scale import graphs
from cashloom.scale.joins import skew_join, union_all
from cashloom.schemas import EXPENSE, INCOME
from cashloom.sources.workspace import materialize

PATH_SEPARATOR = " > "


def category_paths(categories: DataFrame) -> DataFrame:
    """Return each category's root, depth and name path, or nulls if its ancestry contains a cycle.

    Cycles are detected first by traversing the edges without names, so no cyclic path is built.
    """
    edges = materialize(
        _parent_edges(categories).select("node", "parent", "user_id", "name"), "links"
    )
    rootless_nodes = graphs.climb(edges.drop("name")).ends.where(
        F.isnotnull("cycle_id")
    )
    tree_edges = edges.join(rootless_nodes, "node", "left_anti").select(
        "node",
        "parent",
        "user_id",
        F.concat(F.lit(PATH_SEPARATOR), "name").alias("trail"),
    )
    names = categories.select(
        F.col("category_id").alias("top"), F.col("name").alias("top_name")
    )
    paths = (
        graphs.climb(tree_edges)
        .ends.join(names, "top")
        .select(
            "node",
            "user_id",
            F.col("top").alias("root_category_id"),
            F.col("steps").cast("int").alias("depth"),
            F.concat("top_name", "trail").alias("path"),
        )
    )
    all_nodes = union_all([paths, rootless_nodes.select("node", "user_id")])
    return all_nodes.withColumnRenamed("node", "category_id")


def category_cycles(categories: DataFrame) -> DataFrame:
    """Return categories that are in a cycle or descend from one, with their distance to it."""
    edges = _parent_edges(categories).select("node", "parent", "user_id")
    ancestry = graphs.climb(edges.withColumn("own_parent", F.col("parent")))
    cycle_members = ancestry.cycle_members()
    cycle_lengths = cycle_members.groupBy("cycle_id").agg(
        F.count("*").cast("int").alias("cycle_length")
    )

    # Treat cycle members as roots, so a node's depth equals its distance to the cycle.
    acyclic_edges = (
        ancestry.ends.where(F.isnotnull("cycle_id"))
        .join(
            cycle_members.select("node", F.lit(True).alias("is_member")), "node", "left"
        )
        .select(
            "node",
            F.when(F.isnull("is_member"), F.col("own_parent")).alias("parent"),
            "user_id",
            F.col("cycle_id").alias("leads_to"),
        )
    )
    distances = graphs.climb(acyclic_edges).ends.select(
        F.col("node").alias("category_id"),
        "user_id",
        F.col("leads_to").alias("cycle_id"),
        F.col("steps").cast("int").alias("steps_to_cycle"),
    )
    return skew_join(distances, cycle_lengths, ["cycle_id"], "inner").select(
        "category_id", "user_id", "cycle_id", "cycle_length", "steps_to_cycle"
    )


def lowest_cycle_members(categories: DataFrame) -> DataFrame:
    """Return the category with the lowest id in each cycle."""
    nodes = graphs.climb(_parent_edges(categories).select("node", "parent")).ends
    lowest_members = nodes.where(F.col("node") == F.col("cycle_id"))
    return categories.join(
        lowest_members, F.col("category_id") == F.col("node"), "left_semi"
    )


def with_ancestors(categories: DataFrame, selected_ids: DataFrame) -> DataFrame:
    """Return the ``category_id`` of the categories in ``selected_ids`` and all their ancestors."""
    ancestry = graphs.climb(_parent_edges(categories).select("node", "parent"))
    seeds = ancestry.ends.join(selected_ids.toDF("node"), "node", "left_semi")
    seeds = materialize(seeds.select("node", "cycle_id"), "seeds")
    ancestors = ancestry.sum_subtrees(seeds.select("node")).select("node")
    cycle_ids = seeds.select("cycle_id").distinct()
    cycle_members = skew_join(
        ancestry.cycle_members(), cycle_ids, ["cycle_id"], "left_semi"
    )
    return ancestors.union(cycle_members.select("node")).distinct().toDF("category_id")


def category_rollup(ledger: Ledger, start: date | str, end: date | str) -> DataFrame:
    """Return each category's totals over a date range, including all its descendants.

    The members of a cycle are all descendants of each other, so they share the totals of all
    categories that lead into that cycle.
    """
    transactions = ledger.transactions_between(*require_range(start, end))
    totals = transactions.groupBy(F.col("category_id").alias("node")).agg(
        F.sum("amount").alias("own_amount"),
        F.sum(money.amount_for_type(INCOME)).alias("subtree_income"),
        F.sum(money.amount_for_type(EXPENSE)).alias("subtree_expense"),
        F.count("*").alias("subtree_transactions"),
    )
    ancestry = graphs.climb(
        _parent_edges(ledger.categories).select("node", "parent", "user_id")
    )
    node_totals = ancestry.ends.select(
        "node", "user_id", "cycle_id", F.lit(1).alias("subtree_size")
    )
    node_totals = materialize(node_totals.join(totals, "node", "left"), "own-totals")

    measures = [
        "subtree_size",
        "subtree_income",
        "subtree_expense",
        "subtree_transactions",
    ]
    cycle_members = ancestry.cycle_members()
    tree_totals = ancestry.sum_subtrees(node_totals.select("node", *measures))
    cycle_totals = node_totals.where(F.isnotnull("cycle_id")).groupBy("cycle_id")
    cycle_totals = cycle_totals.agg(*(F.sum(name).alias(name) for name in measures))
    subtree_totals = union_all(
        [
            tree_totals.join(cycle_members, "node", "left_anti"),
            skew_join(cycle_members, cycle_totals, ["cycle_id"], "inner"),
        ]
    )
    return subtree_totals.join(
        node_totals.select("node", "user_id", "own_amount"), "node"
    ).select(
        F.col("node").alias("category_id"),
        "user_id",
        "subtree_size",
        *(
            money.total_or_zero(c).alias(c)
            for c in ("own_amount", "subtree_income", "subtree_expense")
        ),
        money.count_or_zero("subtree_transactions").alias("subtree_transactions"),
    )


def category_cleanup_order(ledger: Ledger) -> DataFrame:
    """Return categories whose subtree has no transactions, with the ``delete_round`` for each.

    Leaves are deleted first and parents after all their children, so the round is the subtree's
    height, counting from 1.
    """
    ancestry = graphs.climb(
        _parent_edges(ledger.categories).select("node", "parent", "user_id")
    )
    transaction_counts = ledger.transactions.groupBy(
        F.col("category_id").alias("node")
    ).count()
    owners = ancestry.ends.select("node", "user_id")
    return (
        ancestry.sum_subtrees(
            owners.select("node").join(transaction_counts, "node", "left")
        )
        .where(F.isnull("count"))
        .join(ancestry.cycle_members(), "node", "left_anti")
        .join(owners, "node")
        .select(
            F.col("node").alias("category_id"),
            "user_id",
            (F.col("height") + 1).cast("int").alias("delete_round"),
        )
    )


def linked_user_groups(ledger: Ledger) -> DataFrame:
    """Group users into connected components based on cross-user category references.

    Two users are linked if one uses the other's category in a transaction or as a parent category.
    """
    categories = ledger.categories
    parent_refs = categories.select(
        "user_id", F.col("parent_category_id").alias("category_id")
    )
    references = (
        ledger.transactions.select("user_id", "category_id")
        .unionByName(parent_refs)
        .distinct()
    )
    owners = categories.select("category_id", F.col("user_id").alias("owner_id"))
    edges = graphs.undirected_edges(
        references.join(owners, "category_id"), "user_id", "owner_id"
    )
    for endpoint in edges.columns:
        edges = edges.join(
            ledger.users, F.col(endpoint) == F.col("user_id"), "left_semi"
        )
    edges = materialize(edges, "edges")

    groups = materialize(graphs.connected_components(edges), "groups")
    group_sizes = groups.groupBy("group_id").agg(F.count("*").alias("group_size"))
    degrees = graphs.symmetrize_edges(edges).groupBy("node").count()
    linked_users = skew_join(groups, group_sizes, ["group_id"], "inner").join(
        degrees, "node"
    )
    return ledger.users.join(
        linked_users, F.col("user_id") == F.col("node"), "left"
    ).select(
        "user_id",
        F.coalesce("group_id", "user_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        money.count_or_zero("count").alias("direct_links"),
    )


def _parent_edges(categories: DataFrame) -> DataFrame:
    """Return categories as ``node`` and ``parent`` edges. A nonexistent parent becomes null."""
    parent_id = F.col("parent_category_id")
    # Most categories are roots. Use their own id as the join key to avoid skew from null keys.
    join_condition = (
        F.coalesce(parent_id, "node") == F.col("parent")
    ) & parent_id.isNotNull()
    nodes = categories.withColumnRenamed("category_id", "node")
    return nodes.join(
        categories.select(F.col("category_id").alias("parent")), join_condition, "left"
    )
