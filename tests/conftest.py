import os
from pathlib import Path

import pytest

from cashloom import LedgerStore, build_session, read_ledger
from cashloom.catalog import PLANS
from tests.support import households, messy
from tests.support.rows import write_tables

SMALL_TABLE_SETTINGS = {
    "spark.buffer.pageSize": "2m",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.maxMetadataStringLength": "1000",
    "spark.sql.shuffle.partitions": "2",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "8g",
        # Use a zone with daylight saving time to expose time zone dependencies.
        "spark.sql.session.timeZone": "America/Santiago",
    }
    session = build_session("local[*]", SMALL_TABLE_SETTINGS | settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def household_folder(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("households"), households.tables())


@pytest.fixture(scope="session")
def messy_folder(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("messy"), messy.tables())


@pytest.fixture(scope="session")
def ledger(spark, household_folder):
    return read_ledger(spark, household_folder)


@pytest.fixture
def store(spark, household_folder, tmp_path):
    """Return a writable ledger store seeded with the household dataset."""
    return LedgerStore.continuing(spark, str(tmp_path / "ledger"), household_folder)


@pytest.fixture
def ledger_of(spark, tmp_path_factory):
    """Return a factory that builds a ledger from lists of rows."""
    return lambda tables: read_ledger(
        spark, write_tables(tmp_path_factory.mktemp("built"), tables)
    )


@pytest.fixture
def run_plan(spark, tmp_path_factory):
    """Return a function that runs a plan on tables given as lists of rows."""

    def run(name, tables, **options):
        return PLANS[name](
            spark, write_tables(tmp_path_factory.mktemp("case"), tables), **options
        )

    return run
