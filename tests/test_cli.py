"""Tests for the CLI, run against the shared test SparkSession."""

import json

import pytest

from faregate import cli
from faregate.scratch import unique_name
from faregate.sources.dataset import read_table
from faregate.sources.jdbc import scratch_database_table, session_database
from tests.building import HEADER, make_export_line, make_df, write_lines


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)

    def invoke_cli(*args):
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return invoke_cli


def test_loads_updates_and_summarizes_table(
    run, spark, tmp_path, table_name, awkward_dir
):
    write_lines(tmp_path / "2015.csv", [HEADER, make_export_line("2015-02-30")])
    assert "bad_date" in run("load-with-warnings", tmp_path, table_name)
    assert "2017" in run(
        "merge-delivery", f"{awkward_dir}/ridership_staging.parquet", table_name
    )
    run("apply-edits", f"{awkward_dir}/ridership_edits.parquet", table_name)
    run("drop-year", table_name, 2016)
    assert {row.file_year for row in spark.table(table_name).collect()} == {2015, 2017}
    run("load-years", tmp_path, table_name)
    assert "has 20 rows" in run(
        "summarize", table_name, "--summary", f"{table_name}_summary"
    )


def test_upload_reports_rows_or_exits_when_files_are_missing(run, spark, tmp_path):
    manifest_path = tmp_path / "manifest.json"
    manifest_path.write_text(
        json.dumps({"file": {"a.csv": [{"source_col": "위도", "target_col": "lat"}]}})
    )
    args = (
        tmp_path,
        manifest_path,
        session_database(spark).url,
        "--table",
        unique_name("points"),
    )
    with pytest.raises(SystemExit, match="None of the manifest's files"):
        run("upload-coordinates", *args)
    write_lines(tmp_path / "a.csv", ["위도", "37.5"], "cp949")
    assert "lat=37.5" in run("upload-coordinates", *args)


def test_publishes_delivery_to_map_feed_and_commits_edits_to_database(
    run, spark, tmp_path, table_name, awkward_dir
):
    staging_path, edits_path = (
        f"{awkward_dir}/ridership_{name}.parquet" for name in ("staging", "edits")
    )
    write_lines(
        tmp_path / "in" / "2015.csv",
        [HEADER, make_export_line("2015-01-01", "987", "끝")],
    )
    run("load-years", tmp_path / "in", table_name)
    assert "2017" in run("take-delivery", staging_path, edits_path, table_name)

    coordinates_df = make_df(spark, "coordinates", [(1, 987, None, 1, 37.5, 127.0)])
    with scratch_database_table(coordinates_df) as (database, table):
        args = (
            f"{table_name}_timebands",
            database.url,
            tmp_path / "out",
            "--points",
            table,
        )
        assert run("publish-feed", *args).count("끝") == 20
    with scratch_database_table(read_table(spark, awkward_dir, "ridership")) as (
        database,
        table,
    ):
        initial_count = database.row_count(table)
        run("commit-edits", edits_path, database.url, table)
        assert database.row_count(table) < initial_count
