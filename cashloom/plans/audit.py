"""Audit log reconciliation, integrity checks and history reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cashloom.operators import audit
from cashloom.sources.ledger_store import read_ledger
from cashloom.sources.tables import Source


def audit_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Find mismatches between the transaction table and the audit log.

    Each transaction is compared with its latest audit entry. The ``finding`` is unlogged,
    deleted_but_stored, missing_delete or values_differ; each means that a write bypassed the log.
    """
    return audit.reconcile(read_ledger(spark, source))


def audit_chain_breaks(spark: SparkSession, source: Source) -> DataFrame:
    """Find audit entries that conflict with the previous entry, indicating lost or altered history.

    Inserts, and only inserts, must start a transaction's history or follow a delete. Any other
    entry's old values must match the previous entry's new values.
    """
    return audit.find_chain_breaks(read_ledger(spark, source).audit_log)


def transaction_versions(spark: SparkSession, source: Source) -> DataFrame:
    """Build an SCD Type 2 history of transaction versions and their validity intervals.

    Each logged insert or update opens a version, and the transaction's next entry closes it. The
    current version has a null ``valid_to``.
    """
    return audit.transaction_versions(read_ledger(spark, source).audit_log)


def balances_as_of(
    spark: SparkSession, source: Source, moment: datetime = datetime(2025, 1, 1)
) -> DataFrame:
    """Reconstruct each user's balance just before ``moment`` from the audit log.

    These point-in-time balances exclude later corrections and deletions. The log does not record
    types, so each category's current type is used.
    """
    return audit.balances_as_of(read_ledger(spark, source), moment)


def audit_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize inserts, updates and deletes per actor and month, as a starting point for audits.

    Includes operation counts, the number of users affected, and the amounts changed by updates and
    removed by deletes.
    """
    return audit.summarize_actor_activity(read_ledger(spark, source).audit_log)
