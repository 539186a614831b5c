"""Tests for loading yearly export files from disk. The malformed lines are synthetic."""

import gzip
from datetime import date

import pytest
from pyspark.sql import functions as F

from faregate.jobs import yearly_load
from faregate.session import session_settings
from faregate.sources.exports import read_exports, read_numbered_lines
from faregate.sources.tables import StoredTable
from tests.building import HEADER, make_export_line, write_lines
from tests.comparing import assert_same_rows


@pytest.fixture
def folder(tmp_path):
    dirty_line = make_export_line(
        '" 2015-01-01"', "0150", '"가""람 "', "승차", '"1,234"', width=25
    )
    write_lines(
        tmp_path / "2015.csv", [f"{HEADER},합계", dirty_line, "", "2015-01-02,7"]
    )
    write_lines(
        tmp_path / "2017 new+.csv",
        ["any,words", make_export_line("2015-12-31", "8", width=26)],
    )
    return tmp_path


def collect_station_keys(df):
    return sorted((row.file_year, row.station_no) for row in df.collect())


def test_load_is_idempotent_and_produces_typed_rows(spark, folder, table_name):
    yearly_load.load_years(spark, str(folder), table_name)
    loaded_df = yearly_load.load_years(spark, str(folder), table_name)
    assert_same_rows(
        loaded_df.select(
            "file_year", "service_date", "station_no", "station_name", "h05", "h24"
        ),
        [
            (2015, date(2015, 1, 1), 150, "가람", 1234, 1),
            (2015, date(2015, 1, 2), 7, None, None, None),
            (2017, date(2015, 12, 31), 8, "1", 1, 1),
        ],
    )


def test_total_column_is_detected_from_header_only(spark, folder, table_name):
    loaded_df = yearly_load.load_years_with_totals(spark, str(folder), table_name)
    assert dict(loaded_df.select("station_no", "total").collect()) == {
        150: 1,
        7: None,
        8: None,
    }


def test_load_fails_when_file_path_has_no_year(spark, tmp_path, table_name):
    write_lines(tmp_path / "latest.csv", [HEADER, make_export_line("2015-01-01")])
    with pytest.raises(Exception, match="which year"):
        yearly_load.load_years(spark, str(tmp_path), table_name)


def test_reload_leaves_other_year_partitions_untouched(spark, folder, table_name):
    table = StoredTable(spark, table_name)
    files_before = set(
        yearly_load.load_years(spark, str(folder), table_name).inputFiles()
    )
    yearly_load.append_year(table, str(folder), 2015)
    assert table.read().count() == 5

    write_lines(folder / "2015.csv", [HEADER, make_export_line("2015-06-01", "9")])
    for _ in range(2):
        assert collect_station_keys(
            yearly_load.reload_year(table, str(folder), 2015)
        ) == [(2015, 9), (2017, 8)]
    assert files_before & set(table.read().inputFiles()) == {
        p for p in files_before if "file_year=2017" in p
    }

    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        yearly_load.reload_year(table, str(folder / "mistyped"), 2015)
    assert table.read().count() == 2


def test_reload_preserves_totals_from_plain_and_compressed_files(
    spark, folder, table_name
):
    yearly_load.load_years_with_totals(spark, str(folder), table_name)
    csv_text = f"{HEADER},합계\r\n{make_export_line('2015-05-05', '9', width=25)}\r\n"
    (folder / "2015 more.csv.gz").write_bytes(gzip.compress(csv_text.encode()))
    reloaded_df = yearly_load.reload_year(
        StoredTable(spark, table_name), str(folder), 2015
    )
    totals = dict(reloaded_df.select("station_no", "total").collect())
    assert totals == {150: 1, 7: None, 8: None, 9: 1}


def test_reload_does_not_scan_files_from_other_years(spark, folder, table_name):
    yearly_load.load_years(spark, str(folder), table_name)
    # This intentionally corrupt file would fail the reload if it were scanned.
    (folder / "2016.csv.gz").write_bytes(b"not an archive")
    assert (
        yearly_load.reload_year(
            StoredTable(spark, table_name), str(folder), 2015
        ).count()
        == 3
    )


def test_same_file_name_in_different_directories_is_tracked_separately(
    spark, tmp_path, table_name
):
    load = yearly_load.ResumableLoad(spark, str(tmp_path), table_name)
    for year in (2015, 2016):
        write_lines(
            tmp_path / f"file_year={year}" / "all.csv",
            [HEADER, make_export_line("", "1")],
        )
        assert load.run() == [f"file_year={year}/all.csv"]
    loaded_df = load.table().read().select("file_name", "file_year")
    assert_same_rows(
        loaded_df, [(f"file_year={year}/all.csv", year) for year in (2015, 2016)]
    )


def test_resumed_load_rereads_only_unrecorded_files(spark, folder, table_name):
    interrupted_load = yearly_load.ResumableLoad(spark, str(folder), table_name)
    interrupted_load.write(interrupted_load.pending_files())
    interrupted_load.record(["2015.csv"])
    write_lines(folder / "2015.csv", [HEADER, make_export_line("2015-01-01", "999")])
    write_lines(folder / "2016.csv", [HEADER, make_export_line("2016-01-01", "5")])

    resumed_load = yearly_load.ResumableLoad(spark, str(folder), table_name)
    assert resumed_load.run(files_per_step=1) == ["2016.csv", "2017 new+.csv"]
    assert resumed_load.run() == []
    assert collect_station_keys(resumed_load.table().read()) == [
        (2015, 7),
        (2015, 150),
        (2016, 5),
        (2017, 8),
    ]


def test_table_partitioned_by_file_supports_delete_and_reload(
    spark, folder, table_name
):
    write_lines(
        folder / "late" / "2015 = 100%.csv",
        [HEADER, make_export_line("2015-03-01", "4")],
    )
    load = yearly_load.ResumableLoad(spark, str(folder), table_name)
    load.run()
    original_rows = load.table().read().collect()
    load.table().delete(F.col("station_no") == 7)
    assert_same_rows(
        spark.table(table_name), [row for row in original_rows if row.station_no != 7]
    )
    assert_same_rows(
        yearly_load.reload_year(load.table(), str(folder), 2015), original_rows
    )


def test_lines_are_numbered_across_splits(spark, tmp_path):
    for year in (2015, 2016):
        write_lines(
            tmp_path / f"{year}.csv", [str(line_no) for line_no in range(1, 1001)]
        )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        lines = read_numbered_lines(spark, str(tmp_path)).collect()
    assert_same_rows(
        lines,
        [(f"{y}.csv", y, n, str(n)) for y in (2015, 2016) for n in range(1, 1001)],
    )


@pytest.mark.parametrize(
    ("content", "names"),
    [
        (
            b'h\r\n,1,"A\nB",x,7\r\n,2,C\rD,x,7\r\n,3,E\nF,x,7\r\n',
            ["A\nB", "C\rD", "E\nF"],
        ),
        (b"\r\n,1,A,x,7\r\n  \r\n\r\n,2,B,x,7", ["A", "B"]),
        (b",0,H,x,7\r\n\t\r\n,0,H,x,7\r\n", [None, "H"]),
        (b"h\n,1,A,x,7\n,2,B\rC,x,7\n", ["A", "B\rC"]),
        (b"", []),
    ],
    ids=[
        "breaks in fields",
        "blank line 1",
        "tab and stray header",
        "LF only",
        "no bytes",
    ],
)
def test_each_data_line_produces_one_row(spark, tmp_path, table_name, content, names):
    for file_id in range(20):
        (tmp_path / f"2015 {file_id}.csv").write_bytes(content)
    loaded_df = yearly_load.load_years(spark, str(tmp_path), table_name)
    assert_same_rows(
        loaded_df.select("station_name", "h05"), [(n, n and 7) for n in names] * 20
    )


def test_large_file_is_split_across_tasks_and_only_header_is_skipped(spark, tmp_path):
    write_lines(
        tmp_path / "2015.csv", [f'"a\nb",{station_no}' for station_no in range(3000)]
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1001"}):
        df = read_exports(spark, str(tmp_path)).select(
            "station_no", F.spark_partition_id()
        )
        station_numbers, partition_ids = zip(*df.collect(), strict=True)
    assert sorted(map(int, station_numbers)) == list(range(1, 3000))
    assert len(set(partition_ids)) > 20


@pytest.mark.parametrize("stray", ["notes.txt", "2015 damaged.csv.gz"])
def test_failed_load_or_reload_leaves_table_unchanged(spark, folder, table_name, stray):
    original_rows = yearly_load.load_years(spark, str(folder), table_name).collect()
    # Truncate a synthetic gzip file so that only the task that reads it to the end fails.
    (folder / stray).write_bytes(gzip.compress(b"1,2,3\r\n" * 100_000)[:-20])
    table = StoredTable(spark, table_name)
    with pytest.raises(Exception, match="which year|FAILED_READ_FILE"):
        yearly_load.load_years(spark, str(folder), table_name)
    with pytest.raises(Exception, match="which year|FAILED_READ_FILE"):
        yearly_load.reload_year(table, str(folder), 2015)
    assert_same_rows(table.read().select(*yearly_load.YEARLY_COLUMNS), original_rows)
    tables_df = spark.sql(f"SHOW TABLES IN {table_name.split('.')[0]}")
    assert tables_df.filter("!isTemporary").count() == 1
