"""Plans for repairing a stored ledger. Each has a matching report to preview the issues."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashloom.jobs import repairs
from cashloom.plans.defaults import RUN_TIME, output_ledger
from cashloom.schemas import AUDIT_LOG, CATEGORIES, SYSTEM_ACTOR
from cashloom.sources.tables import Source


def repair_audit_log(
    spark: SparkSession,
    source: Source,
    now: datetime = RUN_TIME,
    output: str | None = None,
    actor: str = SYSTEM_ACTOR,
) -> DataFrame:
    """Backfill the audit log to match the transactions table and return the new entries.

    Each discrepancy in ``audit_reconciliation`` gets one entry recording the change from the
    logged state to the stored state. The table is the source of truth, and existing entries are
    never modified.
    """
    version = repairs.repair_audit_log(output_ledger(spark, source, output), now, actor)
    return version.latest_write(AUDIT_LOG.name)


def remove_duplicate_entries(
    spark: SparkSession,
    source: Source,
    now: datetime = RUN_TIME,
    output: str | None = None,
    actor: str = SYSTEM_ACTOR,
) -> DataFrame:
    """Deduplicate transactions and return the new audit rows.

    The lowest id in each ``duplicate_entries`` group is kept. Review that report first: two
    legitimate purchases can look like duplicates.
    """
    version = repairs.deduplicate_transactions(
        output_ledger(spark, source, output), now, actor
    )
    return version.latest_write(AUDIT_LOG.name)


def rehome_shared_bookings(
    spark: SparkSession,
    source: Source,
    now: datetime = RUN_TIME,
    output: str | None = None,
    actor: str = SYSTEM_ACTOR,
) -> DataFrame:
    """Reassign cross-user transactions to their user's own categories and return the audit rows.

    This resolves discrepancies in ``ownership_reconciliation`` and decouples the users' ledgers.
    Categories are matched by name and type; transactions without a match are left unchanged.
    """
    version = repairs.rehome_shared_bookings(
        output_ledger(spark, source, output), now, actor
    )
    return version.latest_write(AUDIT_LOG.name).select(AUDIT_LOG.columns)


def break_category_cycles(
    spark: SparkSession,
    source: Source,
    now: datetime = RUN_TIME,
    output: str | None = None,
) -> DataFrame:
    """Remove one parent link from each cycle and return the categories that became roots.

    Afterwards ``category_cycles`` is empty and every category has a path.
    """
    version = repairs.break_category_cycles(output_ledger(spark, source, output), now)
    changed_df = version.read(CATEGORIES.name).where(F.col("applied_count") > 0)
    return changed_df.select(CATEGORIES.columns)
