"""Incremental aggregates over a stream of new transactions or audit entries.

Each micro-batch writes only the rows that it changes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cashloom.jobs.summary import summary_writes
from cashloom.operators import views
from cashloom.scale.windows import filter_top_k
from cashloom.sources.store import TableStore, Upsert, Version, Writes
from cashloom.sources.workspace import materialize
from cashloom.streaming import sink

BALANCES = "user_balances"
CATEGORY_TOTALS = "category_totals"
LOGGED_TOTALS = "logged_category_totals"
TOP_CATEGORIES = "top_categories"


def maintain_monthly_summary(
    transactions: DataFrame, store: TableStore, *, interval: str | None = None
) -> StreamingQuery:
    """Merge each micro-batch into the stored monthly summary.

    Streaming state would need an unbounded set of categories per user and month,
    so the stored tables of the batch refresh serve as state instead.
    """
    return sink.start(transactions, store, "monthly_summary", summary_writes, interval)


def maintain_balances(
    transactions: DataFrame,
    users: DataFrame,
    store: TableStore,
    *,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the balance and lifetime totals of each known user with transactions."""
    user_names = users.select("user_id", "username", "full_name")

    def build_writes(updated_totals: DataFrame, _: Version) -> Writes:
        totals = materialize(updated_totals, "balances")
        return {BALANCES: Upsert(user_names.join(totals, "user_id"), ("user_id",))}

    totals = transactions.groupBy("user_id").agg(*views.lifetime_totals())
    return sink.start(totals, store, BALANCES, build_writes, interval, stateful=True)


def maintain_logged_totals(
    audit_log: DataFrame, store: TableStore, *, interval: str | None = None
) -> StreamingQuery:
    """Maintain category totals from the audit log alone: add new amounts and subtract old ones."""
    deltas = audit_log.selectExpr(
        "stack(2, new_category_id, new_amount, 1, old_category_id, -old_amount, -1)"
        " AS (category_id, amount, weight)",
        "action_timestamp",
    )
    totals = (
        deltas.where(F.isnotnull("category_id") & F.isnotnull("amount"))
        .groupBy("category_id")
        .agg(
            F.sum("amount").alias("total_amount"),
            F.sum("weight").alias("transaction_count"),
            F.max("action_timestamp").alias("last_change"),
        )
    )

    def build_writes(updated_totals: DataFrame, _: Version) -> Writes:
        return {LOGGED_TOTALS: Upsert(updated_totals, ("category_id",))}

    return sink.start(
        totals, store, LOGGED_TOTALS, build_writes, interval, stateful=True
    )


def maintain_top_categories(
    transactions: DataFrame,
    categories: DataFrame,
    store: TableStore,
    *,
    k: int = views.TOP_CATEGORIES,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the top ``k`` used categories by total amount per user and type, including ties.

    Amounts are positive, so totals only increase. A category can therefore enter a ranking only in
    a batch that updates it, so only the previous top ``k`` and the updated categories are ranked.
    """
    group_keys = ["user_id", "category_type"]
    columns = [*group_keys, "category_id", "category_name", "total_amount"]

    def build_writes(updated_totals: DataFrame, latest: Version) -> Writes:
        staged = store.stage(CATEGORY_TOTALS, updated_totals)
        candidates = store.open(staged).join(
            views.select_category_labels(categories), "category_id"
        )
        candidates = candidates.select(columns)
        if TOP_CATEGORIES in latest.tables:
            previous_top_k = latest.read(
                TOP_CATEGORIES, matching=candidates.select(group_keys).distinct()
            )
            unchanged = previous_top_k.join(
                store.open(staged), "category_id", "left_anti"
            )
            candidates = candidates.unionByName(unchanged.select(columns))
        ranking = filter_top_k(
            candidates, group_keys, "total_amount", k, "category_rank"
        )
        return {
            CATEGORY_TOTALS: Upsert(staged, ("category_id",)),
            TOP_CATEGORIES: Upsert(ranking, tuple(group_keys)),
        }

    totals = transactions.groupBy("category_id").agg(
        F.sum("amount").alias("total_amount")
    )
    return sink.start(
        totals, store, TOP_CATEGORIES, build_writes, interval, stateful=True
    )
