"""Tests for the CLI and its README documentation."""

import re
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from leafledger import cli
from leafledger.schema import WORKERS
from tests.support import collect_rows, write_input_folder

README = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")


@pytest.fixture
def folder(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        cli, "session_builder", lambda: SimpleNamespace(getOrCreate=lambda: spark)
    )
    return write_input_folder(
        tmp_path / "input", {WORKERS: [(1, "Luz", "Capataz", "2020-02-29")]}
    )


def test_writes_result_for_as_of_date(spark, folder, tmp_path):
    result_path = str(tmp_path / "result")
    cli.main(
        ["tenure_report", folder, "--as-of", "2030-02-28", "--result", result_path]
    )
    assert collect_rows(spark.read.parquet(result_path)) == [("Luz", 9)]


def test_prints_result_when_no_output_path_is_given(folder, capsys):
    cli.main(["tenure_report", folder])
    assert "|Luz" in capsys.readouterr().out


def test_job_accepts_only_its_own_options():
    parser, today = cli.build_parser(), date.today()
    options = parser.parse_args(["full_run", "in", "--location", "out", "--seed", "7"])
    assert (options.folder, options.location, options.seed) == ("in", "out", 7)
    assert (today - options.as_of).days in (0, 1)
    with pytest.raises(SystemExit):
        parser.parse_args(["monthly_harvest", "in", "--seed", "7"])


def test_readme_lists_every_job():
    assert [name for name in cli.discover_jobs() if f"`{name}`" not in README] == []


def test_readme_example_runs(spark, small_folder, tmp_path, capsys):
    (example,) = re.findall(r"```python\n(.*?)```", README, re.DOTALL)
    exec(
        example,
        {"spark": spark, "input_folder": small_folder, "location": str(tmp_path)},
    )
    assert "future_date" in capsys.readouterr().out
