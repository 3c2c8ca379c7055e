"""Test the CLI using the shared test Spark session."""

from pathlib import Path

import pandas as pd
import pytest

from assaymill.cli import main
from assaymill.queries.catalog import QUERIES
from assaymill.sources.tables import table_location
from tests.tables import HEADER, raw_row, record, revision, write_tables


@pytest.fixture
def run(spark, capsys, monkeypatch):
    """Run a command, assert that it exits with ``status``, and return its output without spaces."""
    monkeypatch.setattr("assaymill.cli.build_session", lambda master: spark)

    def run_command(*args, status=0):
        assert main([str(arg) for arg in args]) == status
        return "".join(capsys.readouterr()).replace(" ", "")

    return run_command


@pytest.fixture
def table(tmp_path):
    data_dir = write_tables(
        tmp_path / "tables",
        raw_compounds=[raw_row(1, "new", pic50=9.0)],
        compound_registry=[record(1, pic50=9.0)],
        compound_revisions=[revision(1, 1, day=1, target="K7")],
    )
    return lambda name: table_location(data_dir, name)


def test_pipeline_steps_run_individually(run, tmp_path):
    # Synthetic submission file.
    source = tmp_path / "lab.csv"
    source.write_text(
        f"{HEADER}\na,CC,9,2,-3,400,80,5,2,K1\nb,CN,7,2,-3,600,80,5,2,K1\n"
    )
    raw, cleaned, warehouse, output = (
        tmp_path / name for name in ("raw", "cleaned", "dw", "out")
    )
    (tmp_path / "own.sql").write_text("SELECT name FROM compounds WHERE mw > 500")

    assert "|raw/1/lab.csv|" in run("land", source, raw)
    assert "|cleaned_rows|2|" in run("clean", raw, cleaned)
    summary = run("load", cleaned, warehouse, "--database", "cli")
    assert "|K1|2|8.0|2.0|-3.0|500.0|1|50.0|" in summary
    assert "|LipinskiCompliant|1|" in run("analyse", warehouse, output)
    sql_output = run("sql", "cli.compounds", output, "--script", tmp_path / "own.sql")
    assert "|1|statement_1|1|name|" in sql_output
    assert "|MOL_0002|b|" in run("export", warehouse, output)
    assert "|records|2|0|0|2|" in run("reconcile", cleaned, warehouse, output)


def test_consolidate_and_history_commands(run, table, tmp_path):
    assert "|1|new|CCO|9.0|" in run(
        "consolidate", table("raw_compounds"), tmp_path / "consensus"
    )
    sources = table("compound_revisions"), table("compound_registry")
    assert "|target,pic50|" in run("history", *sources, tmp_path / "copy")


def test_clean_with_estimates_requires_table_input(run, table, tmp_path):
    args = ("clean", table("raw_compounds"), tmp_path / "cleaned", "--estimate")
    assert "needs--kindtable" in run(*args, status=1)
    assert "|cleaned_rows|1|" in run(*args, "--kind", "table")


def test_append_and_upsert_update_registry(run, table, tmp_path):
    registry_paths = (table("compound_registry"), tmp_path / "copy")
    assert "|MOL_0002|new|" in run("append", table("raw_compounds"), *registry_paths)
    summary = run("upsert", table("compound_revisions"), *registry_paths, "--summary")
    assert "|K1|1|9.0|" in summary and "|K7|1|7.5|" in summary
    assert "|UniqueTargets|2|" in run(
        "analyse", tmp_path / "copy", tmp_path / "reports"
    )


def test_stream_stops_after_processing_available_data(run, table, tmp_path):
    args = ("stream", "screen", table("raw_compounds"), tmp_path / "job")
    assert "needs--registry" in run(*args, status=1)
    assert "|new|K1|new_candidate|" in run(
        *args, "--registry", table("compound_registry")
    )


def test_query_saves_all_rows_regardless_of_show_limit(run, table, tmp_path):
    run(
        "--show",
        1,
        "query",
        "missing_profile",
        tmp_path / "tables",
        "--output",
        tmp_path,
    )
    assert len(pd.read_parquet(tmp_path / "missing_profile")) == 11


def test_missing_input_reports_one_line_error(run, tmp_path):
    error_output = run("refresh", tmp_path / "none", tmp_path, status=1)
    assert "assaymill:submittedfilesnotfound" in error_output


def test_readme_lists_every_query_with_its_docstring():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    for name, query in QUERIES.items():
        assert f"| `{name}` | {query.__doc__} |" in readme
