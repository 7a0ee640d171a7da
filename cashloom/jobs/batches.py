"""Shared helpers for write jobs: batch identification for idempotency, and invalid row handling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cashloom.operators.arguments import require_choice
from cashloom.scale.joins import union_all
from cashloom.schemas import Table
from cashloom.sources.store import Batch

QUARANTINE, RAISE = "quarantine", "raise"


def is_strict(on_error: str) -> bool:
    """Return True if an invalid row fails the batch (``raise``), or False for ``quarantine``."""
    return require_choice(on_error, (QUARANTINE, RAISE)) == RAISE


def quarantine_table_name(table: Table) -> str:
    """Return the name of the table that stores an input's rejected rows."""
    return f"quarantined_{table.name}"


def row_hash(columns: Sequence[str]) -> Column:
    """Return a summable row hash. Null indicators are included because Spark's hash skips nulls."""
    return F.xxhash64(*columns, *map(F.isnull, columns)).cast("decimal(28)")


def identify_batch(job_name: str, batch_id: str | None, *inputs: DataFrame) -> Batch:
    """Identify a batch by ``batch_id``, falling back to a fingerprint of its rows.

    The fingerprint ignores row order and file layout, so duplicate input is detected even
    if it is redelivered under a different path.
    """
    if batch_id is None:
        hashes = union_all(
            df.select(row_hash(df.columns).alias("hash")) for df in inputs
        )
        count, digest = hashes.agg(F.count("*"), F.sum("hash")).first()
        batch_id = f"{count}/{digest}"
    return Batch(f"{job_name}:{batch_id}")
