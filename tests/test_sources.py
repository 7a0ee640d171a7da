"""Tests for schema-validated reads, atomic commits, exports and the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from cashloom import LedgerStore, read_ledger, write_ledger
from cashloom.errors import SchemaError, StorageError
from cashloom.plans import loads
from cashloom.schemas import LEDGER_TABLES, USERS
from cashloom.sources import store as storage
from cashloom.sources import workspace
from cashloom.sources.exports import read_export, write_export
from cashloom.sources.store import Append, Replace, TableStore, Upsert
from cashloom.sources.tables import read_table, table_path
from tests.support.comparing import assert_same_rows, format_rows
from tests.support.failures import Stopped, fail_before_commit


class TestTypedScan:
    def test_error_reports_missing_and_mistyped_columns(self, spark, ledger, tmp_path):
        invalid_df = ledger.users.drop("email").withColumn("is_active", F.lit("yes"))
        invalid_df.write.parquet(table_path(tmp_path, USERS))
        with pytest.raises(
            SchemaError, match="email is missing.*is_active is string, not boolean"
        ):
            read_table(spark, tmp_path, USERS)

    def test_error_reports_missing_table(self, spark, tmp_path):
        with pytest.raises(StorageError, match="ledger_users"):
            read_table(spark, tmp_path, USERS)


class TestStoredLedger:
    def test_write_is_idempotent(self, spark, messy_folder, tmp_path):
        original = read_ledger(spark, messy_folder)
        for _ in range(2):
            write_ledger(original, str(tmp_path))
        tokyo_session = spark.newSession()
        tokyo_session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        stored = read_ledger(tokyo_session, str(tmp_path))
        for table in LEDGER_TABLES:
            assert_same_rows(stored.table(table), original.table(table))
        assert len(LedgerStore(spark, str(tmp_path)).unused_folders()) == len(
            LEDGER_TABLES
        )

    def test_reading_one_month_prunes_other_partitions(self, spark, ledger, tmp_path):
        write_ledger(ledger, str(tmp_path))
        other_month_files = list(tmp_path.glob("data/*/year_month=20250[13]/*.parquet"))
        for path in other_month_files:
            # Corrupt the file so the test fails if Spark reads it.
            path.write_bytes(b"not parquet")
        february_df = read_ledger(spark, str(tmp_path)).transactions_in_month(2025, 2)
        assert other_month_files and len(february_df.collect()) == 3

    def test_uncommitted_write_is_not_readable(self, spark, ledger, tmp_path):
        with fail_before_commit(), pytest.raises(Stopped):
            write_ledger(ledger, str(tmp_path))
        with pytest.raises(StorageError):
            read_ledger(spark, str(tmp_path)).users.count()

    def test_compaction_removes_dependency_on_source_files(self, ledger, store):
        store.compact()
        compacted_df = store.ledger().transactions
        assert_same_rows(compacted_df, ledger.transactions)
        assert all("/year_month=2025" in uri for uri in compacted_df.inputFiles())


class TestCommits:
    @pytest.fixture
    def tables(self, spark, tmp_path):
        return TableStore(spark, str(tmp_path))

    def test_second_concurrent_writer_fails(self, spark, tables):
        base_version = tables.latest()
        base_version.commit({"numbers": Replace(spark.range(1))})
        with pytest.raises(StorageError, match="Another job"):
            base_version.commit({"numbers": Replace(spark.range(2))})
        assert tables.latest().read("numbers").count() == 1

    def test_superseded_directories_are_listed_as_unused(self, spark, tables):
        v1 = tables.latest().commit({"numbers": Replace(spark.range(1))})
        v1.commit({"numbers": Replace(spark.range(2))})
        assert tables.unused_folders() == [tables.path(v1.tables["numbers"][0])]

    def test_max_id_is_cached_per_directory(self, spark, tables, monkeypatch):
        v1 = tables.latest().commit({"numbers": Replace(spark.range(8))})
        assert v1.highest("numbers", "id") == 7 and v1.highest("absent", "id") is None
        v1.commit({"others": Replace(spark.range(1))})
        monkeypatch.delattr(TableStore, "open")
        assert tables.latest().highest("numbers", "id") == 7

    def test_upsert_with_different_merge_key_is_rejected(self, spark, tables):
        df = spark.range(1).withColumn("label", F.lit("only"))
        for _ in range(2):
            tables.latest().commit({"numbers": Upsert(df, ("id",))})
        with pytest.raises(StorageError, match="another key"):
            tables.latest().commit({"numbers": Upsert(df, ("label",))})

    def test_compaction_preserves_upserts_and_deletes(self, spark, tables, monkeypatch):
        monkeypatch.setattr(storage, "MAX_PARTS", 3)

        def create_labeled_df(label, start, end):
            return spark.range(start, end, numPartitions=1).withColumn(
                "label", F.lit(label)
            )

        for write in (
            Replace(create_labeled_df("first", 0, 4)),
            Upsert(
                create_labeled_df("second", 1, 2), ("id",), touched=spark.range(1, 4)
            ),
            Append(create_labeled_df("third", 3, 5)),
            Upsert(create_labeled_df("fourth", 4, 6), ("id",)),
            Append(create_labeled_df("fifth", 6, 7)),
        ):
            version = tables.latest().commit({"numbers": write})
        expected = ["0 first", "1 second", "3 third", "4 fourth", "5 fourth", "6 fifth"]
        assert format_rows(version.read("numbers").orderBy("id")) == expected
        assert len(version.tables["numbers"]) == 3
        assert format_rows(tables.version(1).read("numbers"), "label") == ["first"] * 4


class TestExports:
    @pytest.mark.parametrize("text_format", ["json", "csv"])
    def test_export_round_trips(self, spark, messy_folder, tmp_path, text_format):
        original = read_ledger(spark, messy_folder)
        write_export(original, str(tmp_path), text_format)
        exported = read_export(spark, str(tmp_path), text_format)
        for table in LEDGER_TABLES:
            expected_df = original.table(table)
            if text_format == "csv":
                expected_df = expected_df.replace("\\N", None)
            assert_same_rows(exported.table(table), expected_df)

    def test_builds_ledger_from_csv(self, spark, ledger, tmp_path):
        export_dir = str(tmp_path / "dump")
        ledger_dir = str(tmp_path / "built")
        write_export(ledger, export_dir, "csv")
        loads.build_ledger(spark, export_dir, ledger_dir, text_format="csv")
        assert_same_rows(
            read_ledger(spark, ledger_dir).transactions, ledger.transactions
        )


class TestWorkFolder:
    def test_scratch_space_cleans_up_only_its_own_tables(self, spark):
        def get_input_paths(df):
            return [Path(uri.removeprefix("file:")) for uri in df.inputFiles()]

        durable_paths = get_input_paths(
            workspace.materialize(spark.range(3), "lasting")
        )
        with workspace.scratch_space(spark):
            (temp_df,) = workspace.materialize_all("passing", spark.range(3))
            temp_paths = get_input_paths(temp_df)
        checkpoint_dir = spark.conf.get(workspace.CHECKPOINT_SETTING)
        assert durable_paths and all(
            checkpoint_dir in str(p) and p.exists() for p in durable_paths
        )
        assert temp_paths and not any(p.exists() for p in temp_paths)

    def test_cluster_requires_configured_checkpoint_dir(self):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        with pytest.raises(StorageError, match="spark.checkpoint.dir"):
            workspace.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
