"""Fault injection helpers that simulate job crashes at commit boundaries."""

from itertools import count
from unittest.mock import patch

from cashloom.sources.store import TableStore


class Stopped(Exception):
    """Raised to simulate an application crash."""


def fail_before_commit():
    """Return a patch that fails a job after it writes its files but before it commits."""
    return patch.object(TableStore, "publish", side_effect=Stopped)


def fail_after_commit(commit_number: int):
    """Return a patch that fails a job immediately after commit ``commit_number`` (1-based)."""
    original_publish = TableStore.publish
    commit_counter = count(1)

    def publish_then_fail(store, version):
        original_publish(store, version)
        if next(commit_counter) == commit_number:
            raise Stopped

    return patch.object(TableStore, "publish", publish_then_fail)
