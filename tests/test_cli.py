"""Tests for the CLI commands, run in-process."""

import pytest

from orderloom.cli import CHECKS_FAILED, DELIVERY_REFUSED, DONE, JOB_FAILED, main
from tests.golden import write_delivery

PERIOD = ("--days", "30", "--as-of", "2024-04-01")


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        return main([str(arg) for arg in args]), capsys.readouterr().out

    return run_cli


def test_report_tables_can_be_queried_and_published(run, tmp_path):
    input_dir = write_delivery(tmp_path / "in", sellers="5,\n")
    output_dir = tmp_path / "out"
    exit_code, stdout = run(
        "report", "--input", input_dir, "--output", output_dir, *PERIOD
    )
    assert exit_code == CHECKS_FAILED
    assert (
        "sellers: 4 accepted, 1 missing_value" in stdout
        and "FAILED with 8 issues" in stdout
    )

    exit_code, stdout = run(
        "query", "channel_margin", "--input", output_dir / "tables", *PERIOD
    )
    assert exit_code == DONE and "160.5" in stdout

    (tmp_path / "count.sql").write_text("SELECT count(*) + :days AS n FROM orders")
    result_args = ("--result", tmp_path / "n", "--format", "csv")
    run(
        "sql",
        tmp_path / "count.sql",
        "--input",
        output_dir / "tables",
        *PERIOD,
        *result_args
    )
    assert next((tmp_path / "n").glob("part-*")).read_text() == "n\n43\n"

    last_day_args = ("--days", "1", "--as-of", "2024-04-01", "--checks", "qty_le_0")
    exit_code, stdout = run(
        "publish",
        "--input",
        output_dir / "tables",
        "--output",
        output_dir / "report",
        *last_day_args
    )
    assert (exit_code, stdout) == (DONE, "qty_le_0: 0\nPASSED\n")


def test_load_merge_and_compact(run, samples, tmp_path):
    io_args = ("--input", samples / "sf0.001", "--output", tmp_path)
    assert run("load", *io_args, "--strict")[0] == DELIVERY_REFUSED
    assert run("merge", *io_args)[0] == DONE
    assert "orders (has merged changes)" in run("tables", "--input", tmp_path)[1]
    assert run("compact", "--output", tmp_path)[0] == DONE
    assert "merged changes" not in run("tables", "--input", tmp_path)[1]


def test_refresh_and_archive(run, samples, tmp_path):
    input_args = ("--input", samples / "sf0.001")
    table_args = ("--tables", tmp_path / "tables")
    as_of_args = ("--as-of", "2025-07-02")
    assert run("load", *input_args, "--output", tmp_path / "tables")[0] == DONE
    exit_code, stdout = run(
        "refresh",
        *input_args,
        *table_args,
        *as_of_args,
        "--output",
        tmp_path / "report"
    )
    assert exit_code == CHECKS_FAILED and "FAILED with" in stdout
    assert len(list(tmp_path.glob("report/*/part-000000.csv"))) == 8
    assert "archived orders of 2025-01" in run("archive", *table_args, *as_of_args)[1]


def test_list_command_and_error_handling(run, tmp_path):
    assert run("publish", "--input", tmp_path, "--output", tmp_path)[0] == JOB_FAILED
    assert "sales_summary" in run("list")[1]
    with pytest.raises(SystemExit):
        run("report", "--input", "a", "--output", "b", "--days", "-1")
