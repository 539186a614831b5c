"""Tests that approximate queries match the exact results within their error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

from faregate.plans import estimates
from faregate.schema import BAND_LABELS, BANDS
from faregate.session import session_settings
from tests.brute_force import size
from tests.building import read_rows, report, write_data_set
from tests.comparing import assert_same_rows


def check_active_stations(spark, data_dir):
    active_by_period = defaultdict(set)
    for row in read_rows(data_dir, "ridership"):
        station = row["station_no"]
        date = row["service_date"]
        if station is not None and date and any((row[band] or 0) > 0 for band in BANDS):
            period_starts = {
                "day": date,
                "month": date.replace(day=1),
                "year": date.replace(month=1, day=1),
            }
            for period in period_starts.items():
                active_by_period[period].add(station)
    actual = estimates.approx_active_stations(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(active_by_period)
    for grain, start, approx_count in actual:
        exact_count = len(active_by_period[grain, start])
        assert abs(approx_count - exact_count) <= max(3, 0.05 * exact_count)


def test_active_stations(spark, any_dir):
    check_active_stations(spark, any_dir)


def test_active_stations_with_sketch_in_estimation_mode(spark, tmp_path):
    rows = [report(station, station % 3) for station in range(60_000)]
    check_active_stations(spark, write_data_set(tmp_path, ridership=rows))


def test_band_quantiles(spark, any_dir):
    groups = defaultdict(list)
    for row in read_rows(any_dir, "ridership"):
        for band, label in zip(BANDS, BAND_LABELS, strict=True):
            if row[band] is not None:
                groups[row["file_year"], row["direction"], label].append(row[band])
    actual = estimates.approx_band_quantiles(spark, any_dir).collect()
    percentiles = (25, 50, 75, 90, 99)
    assert_same_rows(
        (row[:4] for row in actual),
        ((*key, pct) for key in groups for pct in percentiles),
    )
    for *key, pct, readings, passengers in actual:
        counts = sorted(groups[tuple(key)])
        min_rank = bisect_left(counts, passengers) + 1
        max_rank = bisect_right(counts, passengers)
        tolerance = 0.002 * readings + 1
        assert readings == len(counts)
        assert min_rank <= max_rank
        assert min_rank - tolerance <= readings * pct / 100 <= max_rank + tolerance


def check_popular_markers(spark, data_dir):
    marker_actions = (
        row for row in read_rows(data_dir, "map_actions") if row["kind"] == "marker"
    )
    clicks = Counter(
        row["place_id"] for row in marker_actions if row["place_id"] is not None
    )
    expected = [
        (place, n, clicks.total())
        for place, n in clicks.items()
        if n * 200 >= clicks.total()
    ]
    assert_same_rows(estimates.approx_popular_markers(spark, data_dir), expected)


def test_popular_markers(spark, any_dir):
    check_popular_markers(spark, any_dir)


def test_popular_markers_include_marker_at_threshold_with_long_tail(spark, tmp_path):
    clicks = [
        {"kind": "marker", "place_id": place} for place in [*[-1] * 50, *range(9950)]
    ]
    check_popular_markers(spark, write_data_set(tmp_path, map_actions=clicks))


def check_sampled_totals(spark, data_dir):
    groups = defaultdict(list)
    for row in read_rows(data_dir, "ridership"):
        groups[row["file_year"], row["direction"]].append(size(row))
    actual = estimates.sampled_year_totals(spark, data_dir).collect()
    assert_same_rows(
        (row[:3] for row in actual),
        ((*key, len(row_totals)) for key, row_totals in groups.items()),
    )
    for year, direction, row_count, sample_size, estimate in actual:
        row_totals = groups[year, direction]
        assert abs(sample_size - row_count / 10) <= 1.5 * math.sqrt(row_count) + 2
        assert abs(estimate - sum(row_totals)) <= 15 * math.hypot(*row_totals)
    return actual


def test_sampled_totals_are_within_bounds_and_deterministic(spark, any_dir):
    expected = check_sampled_totals(spark, any_dir)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "20000"}):
        assert_same_rows(estimates.sampled_year_totals(spark, any_dir), expected)


def test_duplicate_rows_are_sampled_independently(spark, tmp_path):
    check_sampled_totals(spark, write_data_set(tmp_path, ridership=[report()] * 5000))


def test_sample_is_independent_of_file_layout(spark, data_dir, tmp_path):
    repartitioned_df = spark.read.parquet(f"{data_dir}/ridership.parquet").repartition(
        3
    )
    repartitioned_df.write.parquet(str(tmp_path / "ridership.parquet"))
    expected = estimates.sampled_year_totals(spark, data_dir).collect()
    assert_same_rows(estimates.sampled_year_totals(spark, str(tmp_path)), expected)
