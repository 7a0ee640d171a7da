"""Incrementally maintain the stored monthly summary without re-aggregating old transactions.

Sums are additive, but distinct category counts are not. Per-category totals are therefore also
stored, partitioned by month, and the user-months affected by a load are recomputed from those
totals.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashloom.functions import money
from cashloom.functions.periods import timestamp_literal, year_and_month, year_month
from cashloom.jobs.batches import row_hash
from cashloom.operators import views
from cashloom.operators.views import CATEGORY_USAGE_KEYS, USER_MONTH
from cashloom.schemas import MONTH_PARTITION_COLUMN
from cashloom.sources.store import Batch, Replace, TableStore, Upsert, Version, Writes
from cashloom.sources.workspace import materialize, scratch_space

SUMMARY_TABLE = "monthly_summary"
CATEGORY_USAGE_TABLE = "category_uses"
_CONTROL_TABLE = "merged_months"
_SUMMARY_INPUT_COLUMNS = ("user_id", "category_id", "type", "amount")
_USAGE_KEY = (MONTH_PARTITION_COLUMN, "user_id")


def merge_load(store: TableStore, load_id: str, transactions: DataFrame) -> Version:
    """Merge a load of new transactions from any month. A repeated ``load_id`` is a no-op."""
    return store.commit_once(
        Batch(load_id), lambda latest: summary_writes(transactions, latest)
    )


def refresh_summary(store: TableStore, transactions: DataFrame) -> Version:
    """Idempotently refresh the summary from the full transactions table.

    Only rows after the stored ``created_at`` high-water mark are merged. The store also keeps a
    checksum of each month's merged rows. If it no longer matches, because a row was updated,
    deleted or arrived late, only that month is recomputed.
    """
    latest = store.latest()
    month = year_month("transaction_date")
    stored_controls = latest.read(_CONTROL_TABLE).collect() if latest.number else []
    watermark = max(
        (control.entered_until for control in stored_controls), default=datetime.min
    )
    is_new = (
        F.col("created_at") > timestamp_literal(watermark)
        if stored_controls
        else F.lit(True)
    )
    with scratch_space(store.spark):
        controls = transactions.groupBy(month.alias("month")).agg(
            F.max("created_at").alias("entered_until"),
            F.sum(row_hash(_SUMMARY_INPUT_COLUMNS)).alias("checksum"),
            F.sum(F.when(~is_new, row_hash(_SUMMARY_INPUT_COLUMNS))).alias(
                "old_checksum"
            ),
        )
        controls = materialize(controls, "controls")
        current_controls = controls.collect()
        expected = {(row.month, row.checksum) for row in stored_controls}
        if latest.number and expected == {
            (row.month, row.checksum) for row in current_controls
        }:
            return latest
        actual = {
            (row.month, row.old_checksum)
            for row in current_controls
            if row.old_checksum is not None
        }
        stale_months = sorted({month_key for month_key, _ in expected ^ actual})
        deltas = _aggregate_by_category(
            transactions.where(is_new | month.isin(stale_months))
        )
        if stale_months:
            stale_usage = latest.read(
                CATEGORY_USAGE_TABLE,
                where=F.col(MONTH_PARTITION_COLUMN).isin(stale_months),
            )
            deltas = deltas.union(
                stale_usage.selectExpr(*CATEGORY_USAGE_KEYS, "-amount", "-entries")
            )
        return latest.commit(
            {**_merge_deltas(deltas, latest), _CONTROL_TABLE: Replace(controls)}
        )


def summary_writes(transactions: DataFrame, latest: Version) -> Writes:
    """Build the upserts for only the user-months affected by ``transactions``."""
    return _merge_deltas(_aggregate_by_category(transactions), latest)


def read_summary(version: Version) -> DataFrame:
    """Read the summary, with ``merge_action`` showing how this version's load affected each row."""
    action = (
        F.when(F.col("inserted_in") == version.number, "inserted")
        .when(F.col("updated_in") == version.number, "updated")
        .otherwise("unchanged")
    )
    summary = version.read(SUMMARY_TABLE).withColumn("merge_action", action)
    return summary.drop("inserted_in", "updated_in")


def _aggregate_by_category(transactions: DataFrame) -> DataFrame:
    with_month = transactions.select("*", *year_and_month("transaction_date"))
    return with_month.groupBy(CATEGORY_USAGE_KEYS).agg(
        F.sum("amount").alias("amount"), F.count("*").alias("entries")
    )


def _merge_deltas(deltas: DataFrame, latest: Version) -> Writes:
    """Build upserts that add ``deltas`` to the stored totals, reading only their month partitions.

    Each summary row records the versions in which it was inserted and last updated.
    """
    next_version = F.lit(latest.number + 1)
    metadata_columns = {
        MONTH_PARTITION_COLUMN: F.col("year") * 100 + F.col("month"),
        "since": next_version,
    }
    usage = materialize(deltas.withColumns(metadata_columns), "shifts")
    affected_keys = usage.select(MONTH_PARTITION_COLUMN, *USER_MONTH).distinct()
    affected_keys = latest.store.stage("keys", affected_keys, in_subfolders=False)
    if CATEGORY_USAGE_TABLE in latest.tables:
        keys = latest.store.open(affected_keys).select(*_USAGE_KEY)
        months = [
            month_key
            for (month_key,) in keys.select(MONTH_PARTITION_COLUMN).distinct().collect()
        ]
        merged = (
            usage.unionByName(
                latest.read(
                    CATEGORY_USAGE_TABLE,
                    keys,
                    F.col(MONTH_PARTITION_COLUMN).isin(months),
                )
            )
            .groupBy(MONTH_PARTITION_COLUMN, *CATEGORY_USAGE_KEYS)
            .agg(
                money.total("amount").alias("amount"),
                F.sum("entries").alias("entries"),
                F.min("since").alias("since"),
            )
        )
        usage = materialize(merged.where(F.col("entries") > 0), "uses")
    summary = usage.groupBy(USER_MONTH).agg(
        *views.monthly_aggregates(),
        F.min("since").alias("inserted_in"),
        next_version.alias("updated_in"),
    )
    return {
        CATEGORY_USAGE_TABLE: Upsert(usage, _USAGE_KEY, affected_keys),
        SUMMARY_TABLE: Upsert(summary, tuple(USER_MONTH), affected_keys),
    }
