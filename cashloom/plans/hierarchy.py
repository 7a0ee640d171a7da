"""Reports on category hierarchies of any depth and the users connected through them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cashloom.operators import hierarchy
from cashloom.plans.defaults import END, START
from cashloom.sources.ledger_store import read_ledger
from cashloom.sources.tables import Source


def category_paths(spark: SparkSession, source: Source) -> DataFrame:
    """Return each category's root, depth and full path.

    The path, such as ``Housing > Rent``, is intended for display in a picker or an export.
    Categories in a cycle and their descendants have no root, so these columns are null.
    """
    return hierarchy.category_paths(read_ledger(spark, source).categories)


def category_cycles(spark: SparkSession, source: Source) -> DataFrame:
    """Find cycles of any length in the category hierarchy, along with their descendants.

    Validation rejects only direct self-references, so longer cycles can occur. Each cycle is
    identified by its lowest id, and ``steps_to_cycle`` is 0 for its members.
    """
    return hierarchy.category_cycles(read_ledger(spark, source).categories)


def category_rollup(
    spark: SparkSession, source: Source, start: date = START, end: date = END
) -> DataFrame:
    """Roll up each category's totals over a date range, including all descendants.

    For example, Housing includes Rent and Utilities, which other reports list separately. All
    members of a cycle share the same subtree.
    """
    return hierarchy.category_rollup(read_ledger(spark, source), start, end)


def category_cleanup_order(spark: SparkSession, source: Source) -> DataFrame:
    """Return deletable categories with a deletion order that preserves referential integrity.

    A category is deletable if its subtree has no transactions and it is not in a cycle. Delete in
    ascending ``delete_round``: leaves first, each parent after its last child.
    """
    return hierarchy.category_cleanup_order(read_ledger(spark, source))


def linked_user_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group users who share categories and must therefore be exported or closed together.

    Two users are linked if one has a transaction or subcategory in the other's category. Groups
    are the connected components of these links, each identified by its lowest user id.
    """
    return hierarchy.linked_user_groups(read_ledger(spark, source))
