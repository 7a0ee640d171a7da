"""Structured Streaming sources backed by Parquet directories."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cashloom.errors import StorageError
from cashloom.schemas import LEDGER_TABLES, Table
from cashloom.sources.filesystem import FileSystem
from cashloom.sources.ledger_store import is_store, read_ledger
from cashloom.sources.store import Batch, Part, Replace, TableStore
from cashloom.sources.tables import Source, read_table, table_path

REPLAY_BATCHES = 3
_MAX_FILE_ROWS = 1_000_000


def read_stream(
    spark: SparkSession, path: str, table: Table, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files that arrive in ``path``, using the table's declared schema."""
    reader = spark.readStream.schema(table.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default Spark skips a file that is a week older than the newest one it has seen.
    return reader.option("maxFileAge", "36500d").parquet(path).select(table.columns)


def follow_table(source: Source, table: Table, store: TableStore) -> DataFrame:
    """Stream the existing and newly arriving files in a table's directory."""
    source_part = _source_table_part(store.spark, source, table)
    if (
        _get_or_pin_source(store, table, lambda: source_part).folder
        != source_part.folder
    ):
        raise StorageError(
            f"{store.root} was fed from other files, which would count twice"
        )
    return read_stream(store.spark, source_part.folder, table)


def replay_table(
    source: Source, table: Table, store: TableStore, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a stored table in about ``num_batches`` micro-batches to backfill ``store``."""
    part = _get_or_pin_source(
        store, table, lambda: _streamable_files(source, table, store, num_batches)
    )
    files_per_batch = max(round(len(store.open(part).inputFiles()) / num_batches), 1)
    return read_stream(store.spark, store.path(part), table, files_per_batch)


def _get_or_pin_source(
    store: TableStore, table: Table, get_source: Callable[[], Part]
) -> Part:
    """Return the store's stream source, pinned on first use so a restart reads the same files."""
    name = f"streamed_{table.name}"
    return store.commit_once(
        Batch(name), lambda _: {name: Replace(get_source())}
    ).tables[name][0]


def _source_table_part(spark: SparkSession, source: Source, table: Table) -> Part:
    path = table_path(source, table)
    return Part.outside_at(FileSystem(spark, path).absolute(path), table.schema)


def _streamable_files(
    source: Source, table: Table, store: TableStore, num_batches: int
) -> Part:
    """Return the table's directory if it is plain Parquet with enough files, or stage a copy.

    A stream cannot split a single file across micro-batches.
    """
    spark = store.spark
    if table in LEDGER_TABLES and is_store(spark, source):
        df = read_ledger(spark, source).table(table)
    else:
        df = read_table(spark, source, table)
        if len(df.inputFiles()) >= max(num_batches, 2):
            return _source_table_part(spark, source, table)
    rows_per_file = min(math.ceil(df.count() / num_batches), _MAX_FILE_ROWS)
    return store.stage(f"streamed_{table.name}", df, maxRecordsPerFile=rows_per_file)
