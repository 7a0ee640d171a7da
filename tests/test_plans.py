"""Run every plan on typical, messy and empty tables and compare it with any reference SQL."""

from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pyarrow as pa
import pytest

from cashloom.catalog import PLANS
from cashloom.plans import sql
from cashloom.scale.pieces import MIN_ROWS_SETTING
from tests.support.comparing import assert_same_rows, get_physical_plan, run_sql
from tests.support.rows import write_tables

STATEMENTS = sql.get_sql_statements()
UNSCALABLE_STEPS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


class ExecutionResult(NamedTuple):
    rows: pa.Table
    physical_plan: str


@pytest.fixture(scope="module", params=["typical", "messy", "empty"])
def source(request, tmp_path_factory):
    if request.param == "typical":
        return str(request.getfixturevalue("data_dir") / "sf0.01")
    if request.param == "messy":
        return request.getfixturevalue("messy_folder")
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="module")
def outcomes(request, spark, source, messy_folder):
    """Yield a future per selected plan. Plans run concurrently because small ones mostly wait."""

    def execute_plan(name):
        session = spark.newSession()
        if source == messy_folder:
            # Low enough that the most skewed user and transaction keys are split.
            session.conf.set(MIN_ROWS_SETTING, 20)
        result_df = PLANS[name](session, source)
        return ExecutionResult(result_df.toArrow(), get_physical_plan(result_df))

    selected_tests = [
        item for item in request.session.items if "outcomes" in item.fixturenames
    ]
    plan_names = dict.fromkeys(test.callspec.params["name"] for test in selected_tests)
    pool = ThreadPoolExecutor(max_workers=8)
    yield {name: pool.submit(execute_plan, name) for name in plan_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", PLANS)
def test_plan_matches_sql_and_avoids_unscalable_operators(name, source, outcomes):
    rows, physical_plan = outcomes[name].result()
    assert not [step for step in UNSCALABLE_STEPS if step in physical_plan]
    if name in STATEMENTS:
        assert_same_rows(rows, run_sql(source, STATEMENTS[name]))


def test_every_sql_statement_has_a_plan():
    assert set(STATEMENTS) <= set(PLANS)


@pytest.mark.parametrize("name", STATEMENTS)
def test_sql_statement_returns_rows_on_messy_tables(name, messy_folder):
    assert run_sql(messy_folder, STATEMENTS[name]).num_rows
