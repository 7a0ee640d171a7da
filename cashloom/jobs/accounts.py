"""Jobs that modify users and categories in a stored ledger. Only changed rows are written."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashloom.jobs.batches import QUARANTINE, identify_batch, is_strict
from cashloom.operators import accounts
from cashloom.operators.accounts import DEACTIVATED, REMOVED, CategoryRename
from cashloom.operators.arguments import filter_by_user, require_user
from cashloom.operators.rules import REASONS, is_valid, require_valid_rows
from cashloom.schemas import AUDIT_LOG, CATEGORIES, TRANSACTIONS, USERS
from cashloom.sources.ledger_store import (
    LedgerStore,
    ledger_at,
    build_delete_write,
    retire_ids,
)
from cashloom.sources.store import Append, Batch, Upsert, Version, Writes
from cashloom.sources.workspace import materialize

QUARANTINED_USER_UPDATES = "quarantined_user_updates"
QUARANTINED_RENAMES = "quarantined_renames"
CLOSED_ACCOUNTS = "closed_accounts"


def update_users(
    store: LedgerStore,
    lines: DataFrame,
    on_error: str = QUARANTINE,
    batch_id: str | None = None,
) -> Version:
    """Update matching users from the incoming lines, and quarantine invalid lines."""
    strict = is_strict(on_error)

    def build_writes(latest: Version) -> Writes:
        users = ledger_at(latest).users
        validated = materialize(
            accounts.validate_user_updates(users, lines), "screened"
        )
        if strict:
            require_valid_rows(validated, "line_id")
        return {
            USERS.name: Upsert(
                accounts.apply_user_updates(users, validated), (USERS.key,)
            ),
            QUARANTINED_USER_UPDATES: Append(validated.where(~is_valid())),
        }

    return store.commit_once(
        identify_batch("user-updates", batch_id, lines), build_writes
    )


def rename_categories(
    store: LedgerStore,
    renames: Sequence[CategoryRename],
    now: datetime,
    user_id: int | None = None,
    on_error: str = QUARANTINE,
) -> Version:
    """Change category names or types for one or all users. Idempotent for the same ``now``."""
    strict = is_strict(on_error)

    def build_writes(latest: Version) -> Writes:
        ledger = ledger_at(latest)
        require_user(ledger, user_id)
        validated = accounts.validate_renames(
            filter_by_user(ledger.categories, user_id), renames
        )
        validated = materialize(validated, "screened")
        if strict:
            require_valid_rows(validated, "category_id")
        return {
            CATEGORIES.name: Upsert(
                validated.where(is_valid()).drop(REASONS), (CATEGORIES.key,)
            ),
            QUARANTINED_RENAMES: Append(validated.where(~is_valid())),
        }

    return store.commit_once(
        Batch(f"rename:{now}:{user_id}:{[*map(tuple, renames)]}"), build_writes
    )


def close_accounts(
    store: LedgerStore, requests: DataFrame, batch_id: str | None = None
) -> Version:
    """Purge the requested users' data from all four tables in one commit, without audit logging.

    Users still referenced by a remaining category or audit row are deactivated instead of deleted.
    """

    def build_writes(latest: Version) -> Writes:
        ledger = ledger_at(latest)
        is_retained = F.col("kept")
        closure = accounts.plan_account_closure(ledger, requests)
        affected_tables = zip(
            (USERS, TRANSACTIONS, AUDIT_LOG, CATEGORIES), closure, strict=True
        )
        deleted_ids = {
            table: df.where(~is_retained).select(table.key)
            for table, df in affected_tables
        }
        retained_users = ledger.users.join(
            closure.users.where(is_retained), "user_id", "left_semi"
        )
        retained_users = retained_users.withColumn("is_active", F.lit(False))
        outcome = F.when(is_retained, DEACTIVATED).otherwise(REMOVED)
        report = closure.users.withColumn("kept", outcome).withColumnRenamed(
            "kept", "outcome"
        )
        return {
            **{
                table.name: build_delete_write(ledger, table, ids)
                for table, ids in deleted_ids.items()
            },
            USERS.name: Upsert(
                retained_users, (USERS.key,), closure.users.select(USERS.key)
            ),
            CLOSED_ACCOUNTS: Append(report),
            **retire_ids(
                *deleted_ids.values(), closure.audit_rows.select(TRANSACTIONS.key)
            ),
        }

    return store.commit_once(
        identify_batch("close-accounts", batch_id, requests), build_writes
    )
