"""Read and write complete ledgers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cashloom.errors import StorageError
from cashloom.functions.periods import year_month
from cashloom.ledger import Ledger
from cashloom.scale.joins import union_all
from cashloom.schemas import (
    AUDIT_LOG,
    LEDGER_TABLES,
    MONTH_PARTITION_COLUMN,
    TRANSACTIONS,
    Table,
)
from cashloom.sources.filesystem import FileSystem, join
from cashloom.sources.store import (
    COMMITS,
    Append,
    Part,
    Replace,
    TableStore,
    Upsert,
    Version,
    Writes,
)
from cashloom.sources.tables import (
    Source,
    empty_table,
    resolve_folders,
    read_table,
    table_path,
)

RETIRED_IDS = "retired_ids"


class LedgerStore(TableStore):
    """A writable ledger whose transactions are partitioned by month.

    A ledger initialized from plain Parquet files stays unpartitioned until ``compact`` is
    called, which avoids a full-table shuffle.
    """

    @classmethod
    def continuing(cls, spark: SparkSession, root: str, source: Source) -> LedgerStore:
        """Open the ledger at ``root``, initializing it from ``source`` if it does not exist.

        Plain Parquet tables are referenced rather than copied, so they must stay in place. They
        are never modified. If the source has no audit log, the ledger starts with an empty one.
        """
        store = cls(spark, root)
        latest = store.latest()
        if latest.number:
            return store
        if is_store(spark, source):
            write_ledger(read_ledger(spark, source), root)
            return store
        ledger_dir = resolve_folders(source).ledger
        fs = FileSystem(spark, ledger_dir)
        paths = {
            table: fs.absolute(table_path(source, table)) for table in LEDGER_TABLES
        }
        if not any(map(fs.exists, paths.values())):
            raise StorageError(f"No ledger in {ledger_dir}")
        if not fs.exists(paths[AUDIT_LOG]):
            del paths[AUDIT_LOG]
        latest.commit(
            {t.name: Replace(Part.outside_at(paths[t], t.schema)) for t in paths}
        )
        return store

    def ledger(self) -> Ledger:
        return ledger_at(self.latest())

    def compact(self) -> Version:
        """Rewrite each ledger table as a single part, partitioning transactions by month."""
        return write_ledger(self.ledger(), self.root)

    def _layout(self, table: str, rows: DataFrame) -> tuple[DataFrame, list[str]]:
        if table == TRANSACTIONS.name and self._by_month():
            rows = _with_month_partition(rows)
        return super()._layout(table, rows)

    def _by_month(self) -> bool:
        parts = self.latest().tables.get(TRANSACTIONS.name)
        return (
            not parts
            or MONTH_PARTITION_COLUMN
            in StructType.fromJson(parts[0].schema).fieldNames()
        )


def ledger_at(version: Version) -> Ledger:
    """Return the ledger snapshot at ``version``. Tables that were never written are empty."""

    def load_table(table: Table) -> DataFrame:
        if table.name in version.tables:
            return version.read(table.name)
        return empty_table(version.store.spark, table.schema)

    retired_df = version.read(RETIRED_IDS) if RETIRED_IDS in version.tables else None
    return Ledger(
        load_table,
        retired_df,
        lambda table, column: version.highest(table.name, column),
    )


def build_delete_write(ledger: Ledger, table: Table, deleted_df: DataFrame) -> Upsert:
    """Build a write that deletes the rows whose primary keys appear in ``deleted_df``."""
    empty_df = ledger.table(table).where(F.lit(False))
    return Upsert(empty_df, (table.key,), deleted_df.select(table.key))


def retire_ids(*id_dfs: DataFrame) -> Writes:
    """Build a write that records the maximum of each column in ``id_dfs`` to prevent ID reuse."""
    max_id_dfs = (
        df.select(F.lit(name).alias("column_name"), F.max(name).alias("id"))
        for df in id_dfs
        for name in df.columns
    )
    return {RETIRED_IDS: Append(union_all(max_id_dfs))}


def read_ledger(spark: SparkSession, source: Source) -> Ledger:
    """Read a ledger from a ``LedgerStore`` or a directory of plain Parquet tables."""
    ledger_dir = resolve_folders(source).ledger
    if not is_store(spark, ledger_dir):
        return Ledger(lambda table: read_table(spark, ledger_dir, table))
    latest = LedgerStore(spark, ledger_dir).latest()
    if not latest.number:
        raise StorageError(f"No complete ledger in {ledger_dir}")
    return ledger_at(latest)


def write_ledger(ledger: Ledger, ledger_dir: str) -> Version:
    """Write the four tables and the retired IDs, replacing any ledger in ``ledger_dir``."""
    tables = {table.name: ledger.table(table) for table in LEDGER_TABLES}
    tables[TRANSACTIONS.name] = _with_month_partition(ledger.transactions)
    if ledger.retired_ids is not None:
        tables[RETIRED_IDS] = ledger.retired_ids.groupBy("column_name").agg(
            F.max("id").alias("id")
        )
    store = LedgerStore(ledger.users.sparkSession, ledger_dir)
    return store.latest().commit({name: Replace(df) for name, df in tables.items()})


def is_store(spark: SparkSession, source: Source) -> bool:
    """Return whether the source's ledger is a ``LedgerStore`` rather than plain files."""
    ledger_dir = resolve_folders(source).ledger
    return FileSystem(spark, ledger_dir).exists(join(ledger_dir, COMMITS))


def _with_month_partition(transactions: DataFrame) -> DataFrame:
    return transactions.withColumn(
        MONTH_PARTITION_COLUMN, year_month("transaction_date")
    )
