"""Micro-batch tests for streaming jobs: late data, retractions and replay after a crash."""

import re
from dataclasses import replace
from functools import partial
from itertools import count
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from faregate.plans.streams import STREAM_TIMEBAND_SUMMARY_SQL, stream_timeband_summary
from faregate.schema import BOARDING, TABLE_SCHEMAS
from faregate.session import session_settings
from faregate.sources.tables import StoredTable
from faregate.streaming import ingest, lateness, sessions, totals
from faregate.streaming.replay import replay_table, watch_table
from faregate.streaming.sink import Sink
from tests.building import (
    HEADER,
    make_arrow_table,
    day,
    make_export_line,
    make_df,
    make_timestamp,
    report,
    write_data_set,
    write_lines,
)
from tests.comparing import assert_matches_sql, assert_same_rows


class CrashingSink(Sink):
    """Sink that fails after writing a batch but before the checkpoint commit, forcing a replay."""

    def start(self, stream, write):
        def write_and_crash(batch_df, batch_id):
            write(batch_df, batch_id)
            raise RuntimeError("planned crash")

        return super().start(stream, write_and_crash)


@pytest.fixture
def run_with_crash(spark, table_name, tmp_path):
    def run(job):
        sink_args = spark, table_name, str(tmp_path / "checkpoint")
        with pytest.raises(StreamingQueryException, match="planned crash"):
            job(CrashingSink(*sink_args)).awaitTermination()
        job(Sink(*sink_args)).awaitTermination()
        return Sink(*sink_args).result()

    return run


@pytest.fixture
def send(spark, tmp_path, run_with_crash):
    """Write one input batch, have the job process it twice, and return the job's output table."""
    input_dir, file_ids = tmp_path / "inbox", count()
    input_dir.mkdir()

    def write_and_process(job, table, rows):
        pq.write_table(
            make_arrow_table(table, rows), input_dir / f"{next(file_ids)}.parquet"
        )
        return run_with_crash(
            partial(job, watch_table(spark, str(input_dir), TABLE_SCHEMAS[table]))
        )

    return write_and_process


def test_each_new_file_is_ingested_exactly_once(tmp_path, run_with_crash):
    job = partial(ingest.ingest_exports, str(tmp_path / "inbox"))
    write_lines(
        tmp_path / "inbox" / "2015 a.csv",
        [HEADER, *[make_export_line("2015-01-01", "1")] * 2],
    )
    run_with_crash(job)
    write_lines(
        tmp_path / "inbox" / "2015 b.csv", [HEADER, make_export_line("2015-01-01", "2")]
    )
    result_df = run_with_crash(job).select("file_name", "station_no")
    assert_same_rows(
        result_df, [("2015 a.csv", 1), ("2015 a.csv", 1), ("2015 b.csv", 2)]
    )


def test_deduplicates_across_restarts(send):
    send_batch = partial(send, ingest.remove_repeats, "ridership")
    send_batch([report(None, None), report(None, None)])
    result_df = send_batch(
        [report(None, None, loaded_at=make_timestamp(9)), report(None, None, counts=2)]
    )
    assert_same_rows(result_df.select("h05"), [(1,), (2,)])


def test_late_row_does_not_shuffle_entire_month_partition(send, monkeypatch, capsys):
    send_batch = partial(send, ingest.remove_repeats, "ridership")
    send_batch(
        [
            report(station, day_offset)
            for station in range(20)
            for day_offset in range(20)
        ]
    )
    monkeypatch.setattr(StoredTable, "append", lambda _, df: df.explain())
    send_batch([report(3, 4)])
    plan_above_scan = capsys.readouterr().out.partition("FileScan")[0]
    assert re.search(
        "BroadcastHashJoin.*LeftSemi", plan_above_scan.split("Exchange")[-1]
    )


@pytest.mark.usefixtures("as_if_large")
def test_large_batch_scans_existing_month_partitions_once(send, monkeypatch, capsys):
    send_batch = partial(send, ingest.remove_repeats, "ridership")
    send_batch(
        [
            report(station, day_offset)
            for station in range(20)
            for day_offset in range(20)
        ]
    )
    hot_keys_mock = Mock(return_value={})
    monkeypatch.setattr("faregate.operators.skew._hot_keys", hot_keys_mock)
    monkeypatch.setattr(StoredTable, "append", lambda _, df: df.explain())
    send_batch([report(3, 4)])
    plan = capsys.readouterr().out.rpartition("== Physical Plan ==")[2]
    assert plan.count("FileScan") == 1
    hot_keys_mock.assert_not_called()


def test_new_month_is_deduplicated_without_join(send, monkeypatch, capsys):
    send_batch = partial(send, ingest.remove_repeats, "ridership")
    send_batch([report(1, 0)])
    monkeypatch.setattr(StoredTable, "append", lambda _, df: df.explain())
    send_batch([report(1, 40)])
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and not re.search("Join|FileScan", plan)


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_removes_only_exact_duplicates(spark, send, broadcast_limit):
    send_batch = partial(send, ingest.remove_repeats, "ridership")
    # Hashing skips nulls, so the first rows of the two batches have the same hash.
    first_batch = [
        report(counts=[None, 5]),
        report(station_name=None),
        report(None, None, None),
    ]
    later_batch = [
        report(counts=[5, None]),
        report(station_name=""),
        report(None),
        report(1, 40),
    ]
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        send_batch(first_batch * 2)
        send_batch([])
        result_df = send_batch(
            [
                row | {"loaded_at": make_timestamp(9)}
                for row in (first_batch + later_batch) * 2
            ]
        )
    expected_df = make_df(spark, "ridership", first_batch + later_batch).drop(
        "loaded_at"
    )
    assert_same_rows(result_df, expected_df.collect())


def test_late_row_retracts_surge_alert(send):
    send_batch = partial(send, totals.surge_alerts, "ridership")
    assert_same_rows(
        send_batch([report(1, 0, [5]), report(1, 7, [10])]), [(1, day(7), 10, 5)]
    )
    assert_same_rows(send_batch([report(1, 0, [1])]), [])


def test_delete_supersedes_older_updates_that_arrive_late(send):
    send_batch = partial(send, ingest.track_edits, "ridership_edits")
    key = day(0), 1, BOARDING
    send_batch([(5, "delete", *key)])
    result_df = send_batch(
        [(4, "set", *key, "05~06", 1), (6, "set", *key, "24~", None)]
    )
    assert_same_rows(result_df, [(*key, "24~", 6, None)])


def test_marker_totals_sum_latest_day_and_ignore_older_days(spark, send):
    coordinates_df = make_df(spark, "coordinates", [(9, 1, "가", 1, 37.5, 127.0)])
    send_batch = partial(
        send, partial(totals.marker_totals, coordinates=coordinates_df), "ridership"
    )
    send_batch([report(1, 3, [5])])
    assert_same_rows(
        send_batch([report(1, 3, [2]), report(1, 2, [90])]),
        [(9, 1, 37.5, 127.0, day(3), 7)],
    )


def test_splitting_load_across_batches_does_not_mark_its_rows_late(send):
    send_batch = partial(send, lateness.report_late_rows, "ridership")
    send_batch(
        [
            report(1, 3, loaded_at=make_timestamp(0)),
            report(1, 9, loaded_at=make_timestamp(1)),
        ]
    )
    late_df = send_batch(
        [
            report(1, day_offset, loaded_at=make_timestamp(minute))
            for day_offset, minute in [(5, 1), (2, 1), (5, 2)]
        ]
    )
    expected = [(day(2), day(3), 1), (day(5), day(9), 4)]
    assert_same_rows(
        late_df.select("service_date", "newest_date", "days_behind"), expected
    )


def test_late_click_splits_toggle_sequence_and_changes_selection(send):
    def make_action(action_id, kind, **fields):
        return {
            "action_id": action_id,
            "session_id": 1,
            "acted_at": make_timestamp(action_id),
            "kind": kind,
            **fields,
        }

    send_batch = partial(send, sessions.track_map_state, "map_actions")
    toggle_actions = [
        make_action(1, "category", category="CE7"),
        make_action(3, "category", category="CE7"),
    ]
    assert_same_rows(
        send_batch([*toggle_actions, make_action(4, "marker", place_id=8)]),
        [(1, "", 8, 3, make_timestamp(4))],
    )
    late_action = make_action(2, "category", category="CS2")
    assert_same_rows(
        send_batch([late_action, *toggle_actions]),
        [(1, "CE7", 8, 4, make_timestamp(4))],
    )


def test_single_station_batch_rewrites_only_one_file(send):
    send_batch = partial(send, totals.timeband_summary, "ridership")
    files_before = set(
        send_batch([report(station) for station in range(600)]).inputFiles()
    )
    files_after = set(send_batch([report(300)]).inputFiles())
    assert len(files_before - files_after) == 1 and len(files_before) >= 10


def test_last_loads_file_count_is_bounded_with_many_stations(spark, table_name, send):
    send_batch = partial(send, lateness.report_late_rows, "ridership")
    send_batch([report(64 * n, n) for n in range(200)])
    late_df = send_batch(
        [report(64 * n, 100, loaded_at=make_timestamp(1)) for n in (70, 134)]
    )
    assert_same_rows(late_df.select("station_no", "days_behind"), [(64 * 134, 34)])
    state_files = StoredTable(spark, f"{table_name}_last_loads").read().inputFiles()
    writer_task_ids = {re.search(r"/part-(\d+)-", path)[1] for path in state_files}
    assert len(state_files) <= 64
    assert len(writer_task_ids) >= min(2, spark.sparkContext.defaultParallelism)


def test_batch_output_file_count_is_bounded_with_many_stations(send):
    send_batch = partial(send, totals.timeband_summary, "ridership")
    send_batch([report(64 * n) for n in range(200)])
    result_df = send_batch([report(64 * n, counts=n) for n in range(200)])
    first_band_df = result_df.filter("band = '05~06'").select(
        "station_no", "passengers", "readings"
    )
    assert_same_rows(first_band_df, [(64 * n, n + 1, 2) for n in range(200)])
    assert len(result_df.inputFiles()) <= 64


def test_restart_preserves_existing_table_partitioning(send):
    def start_with_many_partitions(stream_df, sink):
        return totals.timeband_summary(stream_df, replace(sink, max_parts=4096))

    send(start_with_many_partitions, "ridership", [report(1), report(5000)])
    result_df = send(totals.timeband_summary, "ridership", [report(5000)])
    first_band_df = result_df.filter("band = '05~06'").select(
        "station_no", "passengers"
    )
    assert_same_rows(first_band_df, [(1, 1), (5000, 2)])


def test_summary_streams_directly_from_source_table_and_resumes_twice(
    spark, tmp_path, monkeypatch
):
    reports = [report(n % 4, counts=n, loaded_at=make_timestamp(n)) for n in range(9)]
    data_dir = write_data_set(tmp_path, ridership=reports)
    original_summary = totals.timeband_summary
    queries = []

    def summary_spy(stream_df, sink):
        queries.append(original_summary(stream_df, sink))
        return queries[-1]

    monkeypatch.setattr(totals, "timeband_summary", summary_spy)
    result_df = stream_timeband_summary(spark, data_dir)
    assert_matches_sql(result_df, STREAM_TIMEBAND_SUMMARY_SQL, data_dir)
    batch_progress = [query.lastProgress for query in queries]
    assert [progress.batchId for progress in batch_progress] == [0, 1, 2]
    assert all(
        data_dir in source.description
        for progress in batch_progress
        for source in progress.sources
    )


@pytest.mark.parametrize("layout", ["one file", "in order", "mixed", "by year"])
def test_in_place_and_copied_replays_produce_same_batches(spark, tmp_path, layout):
    minutes = [0, 1, 2, 2, 3, 4, 5, 6, 7, 8, 9, 9]
    reports = [
        report(
            minute or None,
            loaded_at=make_timestamp(minute),
            file_year=2015 + minute % 2,
        )
        for minute in minutes
    ]
    table = make_arrow_table("ridership", reports)
    path = tmp_path / "승차 100% a+b"
    if layout == "one file":
        pq.write_table(table, path)
    elif layout == "by year":
        pq.write_to_dataset(table, path, partition_cols=["file_year"])
    else:
        path.mkdir()
        for n in range(4):
            file_rows = (
                reports[3 * n : 3 * n + 3] if layout == "in order" else reports[n::4]
            )
            pq.write_table(
                make_arrow_table("ridership", file_rows), path / f"{n}.parquet"
            )
    source_df = spark.read.schema(TABLE_SCHEMAS["ridership"]).parquet(str(path))

    def collect_batches(checkpoint_name, source_path):
        batches = []
        sink = Sink(spark, "unused", str(tmp_path / checkpoint_name))
        job = partial(
            sink.start, write=lambda batch_df, _: batches.append(batch_df.collect())
        )
        replay_table(source_df, "loaded_at", job, stored_at=source_path)
        return batches

    in_place_batches = collect_batches("in_place", str(path))
    assert list(map(len, in_place_batches)) == [4, 4, 4]
    for batch, copied_batch in zip(
        in_place_batches, collect_batches("copied", None), strict=True
    ):
        assert_same_rows(batch, copied_batch)


def test_summary_caps_state_store_count_regardless_of_shuffle_partitions(
    spark, tmp_path, send, monkeypatch
):
    monkeypatch.setattr("faregate.streaming.sink.is_local", lambda _: False)
    num_stores = max(16, spark.sparkContext.defaultParallelism)
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(3 * num_stores)}):
        result_df = send(totals.timeband_summary, "ridership", [report(1), report(1)])
    assert_same_rows(result_df.select("passengers", "readings"), [(2, 2)] * 20)
    assert len(list(tmp_path.glob("checkpoint/state/0/[0-9]*"))) == num_stores


def test_restart_preserves_initial_state_store_count(tmp_path, send):
    def start_with_one_state_store(stream_df, sink):
        return totals.timeband_summary(stream_df, replace(sink, max_stores=1))

    send(start_with_one_state_store, "ridership", [report(n) for n in range(9)])
    result_df = send(
        totals.timeband_summary, "ridership", [report(n) for n in range(9)]
    )
    first_band_df = result_df.filter("band = '05~06'").select(
        "station_no", "passengers"
    )
    assert_same_rows(first_band_df, [(n, 2) for n in range(9)])
    assert len(list(tmp_path.glob("checkpoint/state/0/[0-9]*"))) == 1
