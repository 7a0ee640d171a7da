"""Tests for the command-line interface."""

import inspect

import pytest

from cashloom import read_ledger
from cashloom.catalog import PLANS
from cashloom.cli import main
from cashloom.schemas import TRANSACTION_CHANGES
from tests.support.comparing import format_rows
from tests.support.rows import change, write_tables

pytestmark = pytest.mark.usefixtures("spark")


def test_every_plan_has_docstring():
    assert [name for name, plan in PLANS.items() if not inspect.getdoc(plan)] == []


def test_report_accepts_arguments_as_options(household_folder, capsys):
    options = ["--start", "2025-02-01", "--end", "2025-02-28", "--user-id", "1"]
    assert main(["balance_monthly", household_folder, *options]) == 0
    assert "7800.25" in capsys.readouterr().out


def test_validation_error_prints_one_line_and_exits_nonzero(household_folder, capsys):
    assert main(["monthly_report", household_folder, "--user-id", "999"]) == 1
    assert capsys.readouterr().err == "error: User does not exist\n"


def test_save_option_writes_result(spark, household_folder, tmp_path):
    output_path = str(tmp_path / "counts")
    assert (
        main(
            ["table_counts", household_folder, "--save", output_path, "--format", "csv"]
        )
        == 0
    )
    assert "Users 5" in format_rows(spark.read.csv(output_path, header=True))


def test_update_writes_to_output_ledger(spark, household_folder, tmp_path):
    options = ["--where", "transaction_id = 1", "--assignments", '{"amount": 0.1}']
    assert (
        main(
            [
                "update_transactions",
                household_folder,
                *options,
                "--output",
                str(tmp_path),
            ]
        )
        == 0
    )
    updated_df = read_ledger(spark, str(tmp_path)).transactions.where(
        "transaction_id = 1"
    )
    assert format_rows(updated_df, "amount") == ["0.10"]


def test_reads_inputs_from_separate_directory(store, tmp_path_factory, capsys):
    feed = {TRANSACTION_CHANGES: [change(1, "DELETE", 2)]}
    input_dir = write_tables(tmp_path_factory.mktemp("delivery"), feed)
    assert main(["audit_delete", store.root, "--inputs", input_dir]) == 0
    assert "1200.50" in capsys.readouterr().out


def test_update_requires_explicit_assignments(household_folder, capsys):
    with pytest.raises(SystemExit):
        main(["update_transactions", household_folder, "--where", "true"])
    assert "required: --assignments" in capsys.readouterr().err


def test_sql_error_prints_one_line(household_folder, capsys):
    assert (
        main(
            ["sql_views", household_folder, "--query", "SELECT amont FROM transactions"]
        )
        == 1
    )
    assert "Did you mean" in capsys.readouterr().err.splitlines()[-1]


def test_renames_option_accepts_json(household_folder, capsys):
    renames = '[["salary", "income", "Wages", "income"]]'
    options = ["--renames", renames, "--user-id", "2", "--show", "50"]
    assert main(["rename_categories", household_folder, *options]) == 0
    assert capsys.readouterr().out.count("Wages") == 1


def test_conditional_delete_records_actor_in_audit_log(household_folder, capsys):
    options = ["--where", "amount < 50", "--actor", "ops"]
    assert main(["delete_transactions", household_folder, *options]) == 0
    (entry,) = [
        line for line in capsys.readouterr().out.splitlines() if "DELETE" in line
    ]
    assert "25.99" in entry and "ops" in entry
