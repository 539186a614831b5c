"""Tests for stored table modifications: rewrite scope, atomicity and failure recovery."""

import shutil
from itertools import count
from unittest.mock import Mock
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from faregate.jobs import delivery_intake
from faregate.jobs.yearly_load import YEARLY_COLUMNS
from faregate.schema import BOARDING
from faregate.session import session_settings, create_local_df
from faregate.sources.tables import StoredTable, create_scratch_table
from tests.building import day, make_df, report
from tests.comparing import assert_same_rows

ROWS = [(1, 2015), (2, 2015), (3, 2016), (None, 2016), (5, 2017)]


@pytest.fixture
def table(spark):
    return create_scratch_table(create_local_df(spark, ROWS, "n int, file_year int"))


def inject_failure_at_statement(patch, statement_index):
    """Make the catalog statement at the given zero-based index raise InterruptedError."""
    original_alter = StoredTable._alter
    call_counter = count()

    def alter_or_fail(self, *args):
        if next(call_counter) == statement_index:
            raise InterruptedError
        original_alter(self, *args)

    patch.setattr(StoredTable, "_alter", alter_or_fail)


def test_delete_keeps_rows_with_null_predicate_and_can_empty_partition(table):
    untouched_files = {
        path for path in table.read().inputFiles() if "file_year=2017" in path
    }
    for _ in range(2):
        table.delete(F.col("n") < 4)
        assert_same_rows(table.read(), [(None, 2016), (5, 2017)])
    assert untouched_files <= set(table.read().inputFiles())


@pytest.mark.parametrize(
    ("assignments", "message"),
    [
        ({"n": "10 div (n - 3)"}, "DIVIDE_BY_ZERO"),
        ({"file_year": "2017"}, "other partitions"),
        ({"file_year": "NULL"}, "other partitions"),
        ({"m": "1"}, "no columns"),
    ],
)
def test_failed_update_leaves_table_unchanged(table, assignments, message):
    with pytest.raises(Exception, match=message):
        table.update(
            {name: F.expr(value) for name, value in assignments.items()}, F.col("n") < 4
        )
    assert_same_rows(table.read(), ROWS)


@pytest.mark.parametrize("statement", range(5))
def test_interrupted_partition_swap_is_atomic(spark, table, monkeypatch, statement):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_failure_at_statement(patch, statement)
        table.delete(F.col("n") < 4)
    expected = ROWS if statement == 0 else ROWS[3:]
    assert_same_rows(table.read(), expected)

    table.append(create_local_df(spark, [(2016, 9)], "file_year int, n int"))
    assert_same_rows(spark.table(table.name), [*expected, (9, 2016)])


def test_file_listing_is_cached_until_refresh(table):
    assert table.read().count() == len(ROWS)
    path = next(
        urlparse(uri).path
        for uri in table.read().inputFiles()
        if "file_year=2017" in uri
    )
    shutil.copy(path, f"{path}.copy")
    assert table.read([2017], refresh=False).count() == 1
    assert table.read([2017]).count() == 2


def test_multi_partition_swap_keeps_rows_in_original_partitions(spark):
    years = range(2000, 2013)
    partitioned_table = create_scratch_table(
        create_local_df(spark, [(y, y) for y in years], "n int, file_year int")
    )
    partitioned_table.update({"n": -F.col("n")})
    assert_same_rows(partitioned_table.read(), [(-year, year) for year in years])


def test_truncate_keeps_partition_and_drop_removes_it(spark, table):
    table.truncate_partition(2015)
    table.drop_partition(2016)
    table.drop_partition(1999)
    table.truncate_partition(1999)
    assert_same_rows(table.read(), [(5, 2017)])
    partitions_df = spark.sql(f"SHOW PARTITIONS {table.name}")
    assert_same_rows(partitions_df, [("file_year=2015",), ("file_year=2017",)])


@pytest.mark.parametrize("resent", [True, False])
def test_stale_summary_recovers_after_interrupted_delivery(spark, monkeypatch, resent):
    table = create_scratch_table(
        make_df(spark, "ridership", map(report, (1, 2, 500))), monthly=True
    )
    summary = delivery_intake.get_or_create_summary_table(
        table, f"{table.name}_summary"
    )
    delivery_df = make_df(
        spark, "ridership_staging", [(1, 2017, str(day(0)), "1", "가", BOARDING, "7")]
    )
    edits_df = make_df(spark, "ridership_edits", [(1, "delete", day(0), 500, BOARDING)])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            delivery_intake, "timeband_summary", Mock(side_effect=InterruptedError)
        )
        delivery_intake.take_delivery(delivery_df, edits_df, table, summary)

    retry_inputs = (
        (delivery_df, edits_df) if resent else (delivery_df.limit(0), edits_df.limit(0))
    )
    for _ in range(2):
        delivery_intake.take_delivery(*retry_inputs, table, summary)
        first_band_df = (
            summary.read().filter("band = '05~06'").select("station_name", "passengers")
        )
        assert_same_rows(first_band_df, [("가", 7), ("역2", 1)])


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
@pytest.mark.parametrize("monthly", [True, False])
def test_delivery_and_edits_are_applied_in_single_rewrite(
    spark, monkeypatch, monthly, broadcast_limit
):
    matched_rows = [report(1), report(1), report(1, file_year=2016), report(2)]
    unmatched_rows = [
        report(3),
        report(3),
        report(4, 62),
        report(5, 62),
        report(None),
        report(6, None),
    ]
    table = create_scratch_table(
        make_df(spark, "ridership", matched_rows + unmatched_rows), monthly
    )
    summary = delivery_intake.get_or_create_summary_table(
        table, f"{table.name}_summary"
    )
    incoming_counts = [
        ("1", "7"),
        ("1", "7"),
        ("1", "8"),
        ("2", "7"),
        ("7", None),
        (None, "7"),
    ]
    delivery = [
        (row_id, 2017, str(day(0)), station_no, None, BOARDING, h05)
        for row_id, (station_no, h05) in enumerate(incoming_counts)
    ]
    edits = [
        (1, "set", day(0), 1, BOARDING, "06~07", 9),
        (2, "delete", day(0), 2, BOARDING),
        (3, "set", day(0), 3, BOARDING, "05~06", None),
        (3, "set", day(0), 3, BOARDING, "05~06", None),
        (4, "delete", day(62), 4, BOARDING),
        (5, "delete", day(0), None, BOARDING),
        (6, "delete", None, 6, BOARDING),
    ]
    original_stage = StoredTable._stage
    rewritten_tables = []

    def stage_spy(self, *args):
        rewritten_tables.append(self.name)
        return original_stage(self, *args)

    monkeypatch.setattr(StoredTable, "_stage", stage_spy)
    inputs = make_df(spark, "ridership_staging", delivery), make_df(
        spark, "ridership_edits", edits
    )
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        delivery_intake.take_delivery(*inputs, table, summary)
    upserted_rows = [(1, 7, 9), (1, 8, 9), (7, None, None)]
    retained_rows = [(3, None, 1), (3, None, 1), (5, 1, 1), (None, 1, 1), (6, 1, 1)]
    assert_same_rows(
        table.read().select("station_no", "h05", "h06"), upserted_rows + retained_rows
    )
    assert_same_rows(spark.table(f"{table.name}_rejected").select("row_id"), [(5,)])
    assert rewritten_tables == [table.name, summary.name]


@pytest.mark.parametrize("station", [2, None])
def test_total_reconciliation_includes_stations_absent_from_delivery(spark, station):
    table = create_scratch_table(
        make_df(spark, "ridership", map(report, (1, 2))), monthly=True
    )
    summary = delivery_intake.get_or_create_summary_table(
        table, f"{table.name}_summary"
    )
    table.append(make_df(spark, "ridership", [report(station, 1)]))
    edits_df = make_df(
        spark, "ridership_edits", [(1, "set", day(0), 1, BOARDING, "05~06", 8)]
    )
    with pytest.raises(RuntimeError, match="67 passengers, its summary 47"):
        delivery_intake.take_delivery(
            make_df(spark, "ridership_staging", []), edits_df, table, summary
        )


def test_summary_file_count_is_bounded_with_many_stations(spark):
    table = create_scratch_table(
        make_df(spark, "ridership", [report(64 * n) for n in range(200)])
    )
    summary_df = delivery_intake.get_or_create_summary_table(
        table, f"{table.name}_summary"
    ).read()
    assert summary_df.count() == 200 * 20
    assert len(summary_df.inputFiles()) <= 64


def test_summary_preserves_existing_station_block_partitioning(spark, monkeypatch):
    table = create_scratch_table(
        make_df(spark, "ridership", map(report, (1, 5000))), monthly=True
    )
    with monkeypatch.context() as patch:
        patch.setattr(StoredTable, "blocks", lambda _: 4096)
        summary = delivery_intake.get_or_create_summary_table(
            table, f"{table.name}_summary"
        )
    edits_df = make_df(
        spark, "ridership_edits", [(1, "set", day(0), 5000, BOARDING, "05~06", 8)]
    )
    delivery_intake.take_delivery(
        make_df(spark, "ridership_staging", []), edits_df, table, summary
    )
    first_band_df = (
        summary.read().filter("band = '05~06'").select("station_block", "passengers")
    )
    assert_same_rows(first_band_df, [(0, 1), (78, 8)])


def test_large_partition_rewrite_is_split_across_tasks(spark, monkeypatch):
    monkeypatch.setattr("faregate.sources.tables.TASK_BYTES", 1 << 17, raising=False)
    df = spark.range(100_000, numPartitions=1).selectExpr("id", "xxhash64(id) AS n")
    table = create_scratch_table(df.withColumn("file_year", F.lit(2017)))
    for deleted_id in (1, 2):
        table.delete(F.col("id") == deleted_id)
        rows_per_file = [
            pq.read_metadata(urlparse(p).path).num_rows
            for p in table.read().inputFiles()
        ]
        assert sum(rows_per_file) == 100_000 - deleted_id
        assert max(rows_per_file) < 25_000
