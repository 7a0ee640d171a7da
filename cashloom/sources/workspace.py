"""Materialization of intermediate tables in the shared checkpoint directory.

Results reused by several steps, and every iteration of an iterative job, are written there as
Parquet. This truncates their lineage in a way that survives executor loss, and gives downstream
steps accurate size statistics and column pruning.

Jobs that persist their results clean up their intermediate tables. A DataFrame returned to the
caller may still depend on them, so in that case they remain in the application's subdirectory.
"""

import tempfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import Context, ContextVar, copy_context
from functools import partial
from typing import TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from cashloom.errors import StorageError
from cashloom.sources.filesystem import FileSystem, join

CHECKPOINT_SETTING = "spark.checkpoint.dir"

Result = TypeVar("Result")

_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise StorageError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cashloom-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under this application's checkpoint subdirectory."""
    return join(_application_folder(spark), f"{purpose}-{uuid4().hex}")


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[Context]:
    """Materialize tables within the block to a temporary directory that is deleted on exit.

    Yields the outer context. Use its ``run`` method for results that must outlive the block.
    """
    app_dir = _application_folder(spark)
    outer_context = copy_context()
    with FileSystem(spark, app_dir).temporary_folder(app_dir) as scratch_dir:
        token = _scratch_folder.set(scratch_dir)
        try:
            yield outer_context
        finally:
            _scratch_folder.reset(token)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to the checkpoint directory and read them back to avoid recomputation."""
    spark = rows.sparkSession
    path = join(
        _scratch_folder.get() or _application_folder(spark), f"{purpose}-{uuid4().hex}"
    )
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_all(purpose: str, *dfs: DataFrame) -> list[DataFrame]:
    """Materialize several independent DataFrames concurrently."""
    actions = [partial(materialize, df, purpose) for df in dfs]
    return run_concurrently(dfs[0].sparkSession, actions)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run a few independent Spark actions concurrently in the caller's job group."""
    actions = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(copy_context().run, action) for action in actions]
        return [future.result() for future in futures]


def _application_folder(spark: SparkSession) -> str:
    return join(
        get_checkpoint_dir(spark), f"cashloom-{spark.sparkContext.applicationId}"
    )
