"""Tests for models using brute-force references, held-out data and simulated effects."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from fractions import Fraction
from itertools import pairwise
from operator import itemgetter
from statistics import mean

import numpy as np
import pytest

from faregate.models import (
    day_shapes,
    direction,
    flows,
    forecast,
    profiles,
    surroundings,
)
from faregate.plans import models
from faregate.plans.markers import marker_thinning
from faregate.schema import ALIGHTING, BANDS, BOARDING, DIRECTIONS
from faregate.sources.dataset import read_tables
from tests import brute_force
from tests.building import day, make_df, read_rows, report
from tests.comparing import assert_same_rows


def test_station_trend(spark, any_dir):
    expected = []
    for station, daily_totals in brute_force.day_totals(any_dir).items():
        is_weekend = [date.weekday() >= 5 for date in daily_totals]
        if len(daily_totals) >= 28 and 2 <= sum(is_weekend) <= len(daily_totals) - 2:
            design_matrix = np.column_stack(
                [
                    np.ones(len(daily_totals)),
                    [(date - min(daily_totals)).days for date in daily_totals],
                    is_weekend,
                ]
            )
            coefficients = np.linalg.lstsq(design_matrix, list(daily_totals.values()))[
                0
            ]
            expected.append((station, len(daily_totals), *coefficients.tolist()))
    assert_same_rows(models.station_trend(spark, any_dir), expected)


def test_level_shift(spark, any_dir):
    def compute_sse(segment):
        return sum(value * value for value in segment) - Fraction(
            sum(segment) ** 2, len(segment)
        )

    expected = []
    for station, daily_totals in brute_force.day_totals(any_dir).items():
        dates = [date for date in daily_totals if date.weekday() < 5]
        totals = [daily_totals[date] for date in dates]
        costs = [
            (compute_sse(totals[:k]) + compute_sse(totals[k:]), k)
            for k in range(10, len(totals) - 9)
        ]
        if costs:
            _, k = min(costs)
            expected.append(
                (station, dates[k], float(mean(totals[:k])), float(mean(totals[k:])))
            )
    assert_same_rows(models.level_shift(spark, any_dir), expected)


def test_network_demand_index(spark, any_dir):
    station_series = [
        series
        for series in brute_force.day_totals(any_dir).values()
        if max(series.values()) > 0
    ]
    dates = sorted(
        {date for series in station_series for date in series if series[date] > 0}
    )
    totals = np.array(
        [[max(series.get(date, 0), 0) for date in dates] for series in station_series]
    )
    index = np.ones(len(dates))
    for _ in range(15):
        station_levels = totals.sum(axis=1) / ((totals > 0) @ index)
        index = totals.sum(axis=0) / (station_levels @ (totals > 0))
    metrics = (totals > 0).sum(axis=0).tolist(), (index / index.mean()).tolist()
    assert_same_rows(
        models.network_demand_index(spark, any_dir), zip(dates, *metrics, strict=True)
    )


def test_route_trip_matrix(spark, any_dir):
    points = sorted(read_rows(any_dir, "coordinates"), key=lambda row: row["point_id"])
    route_by_station = {
        p["station_no"]: p["route_no"]
        for p in points
        if None not in (p["station_no"], p["route_no"])
    }
    monthly_totals = defaultdict(lambda: defaultdict(Counter))
    for row in read_rows(any_dir, "ridership"):
        if row["station_no"] in route_by_station and row["service_date"]:
            route_month = route_by_station[row["station_no"]], row[
                "service_date"
            ].replace(day=1)
            monthly_totals[route_month][row["station_no"]][
                row["direction"]
            ] += brute_force.size(row)

    expected = []
    for route_month, totals in monthly_totals.items():
        active_stations = [
            station
            for station in totals
            if min(totals[station][d] for d in DIRECTIONS) > 0
        ]
        if len(active_stations) >= 3:
            boardings, alightings = (
                np.array([totals[s][d] for s in active_stations]) for d in DIRECTIONS
            )
            trips = 1 - np.eye(len(active_stations))
            for _ in range(20):
                trips *= alightings / trips.sum(axis=0)
                trips *= (boardings / trips.sum(axis=1))[:, None]
            cells = np.ndenumerate(trips)
            expected += [
                (*route_month, active_stations[i], active_stations[j], float(n))
                for (i, j), n in cells
                if i != j
            ]
    assert_same_rows(models.route_trip_matrix(spark, any_dir), expected)


def test_trip_matrix_preserves_origin_totals_under_extreme_skew(spark):
    totals = {1: 10**15, 2: 3, 3: 5}
    rows = [
        report(s, 0, [n], direction=d) for s, n in totals.items() for d in DIRECTIONS
    ]
    coordinates_df = make_df(
        spark, "coordinates", [(station, station, "가", 1) for station in totals]
    )
    trips_df = flows.estimate_route_trip_matrix(
        make_df(spark, "ridership", rows), coordinates_df
    )
    assert dict(trips_df.groupBy("origin_no").sum("trips").collect()) == pytest.approx(
        totals
    )


def test_marker_thinning(spark, any_dir):
    passengers = Counter()
    for row in read_rows(any_dir, "ridership"):
        passengers[row["station_no"]] += brute_force.size(row)
    marker_by_station = brute_force.thin_points(
        brute_force.station_points(any_dir), passengers, 1500
    )
    expected = [
        (s, passengers[s], s == marker, marker)
        for s, marker in marker_by_station.items()
    ]
    assert_same_rows(marker_thinning(spark, any_dir), expected)


def test_profile_pca(spark, any_dir):
    stations, matrix = brute_force.profiles(any_dir)
    centred = matrix - matrix.mean(axis=0)
    axes = [
        axis * np.sign(max(axis, key=abs)) for axis in np.linalg.svd(centred).Vh[:2]
    ]
    expected = zip(stations, *((centred @ axis).tolist() for axis in axes), strict=True)
    assert_same_rows(models.profile_components(spark, any_dir), expected)


def test_profile_clusters(spark, any_dir):
    stations, matrix = brute_force.profiles(any_dir)
    actual = sorted(models.station_profile_clusters(spark, any_dir).collect())
    clusters = np.array([row.cluster_no for row in actual])
    assert [row.station_no for row in actual] == stations
    assert list(dict.fromkeys(clusters)) == [0, 1, 2, 3]

    centroids = np.array(
        [matrix[clusters == cluster_no].mean(axis=0) for cluster_no in range(4)]
    )
    distances = np.linalg.norm(matrix[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(actual)), clusters]
    assert np.allclose([row.distance for row in actual], assigned_distances)
    assert np.mean(distances.argmin(axis=1) == clusters) >= 0.98
    assert (assigned_distances**2).sum() <= 0.6 * (
        (matrix - matrix.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.usefixtures("as_if_large")
def test_clusters_do_not_depend_on_partitioning(spark, data_dir):
    [ridership_df] = read_tables(spark, data_dir, "ridership")
    expected = profiles.cluster_station_profiles(ridership_df).collect()
    assert_same_rows(
        profiles.cluster_station_profiles(ridership_df.repartition(5, "station_no")),
        expected,
    )


def test_few_distinct_profiles_yield_fewer_clusters_and_similar_stations(spark):
    rows = [
        report(5, 0, [1, 2]),
        report(6, 0, [2, 4]),
        report(4, 0, [3]),
        report(7, 0, 0),
    ]
    ridership_df = make_df(spark, "ridership", rows)
    assert_same_rows(
        profiles.cluster_station_profiles(ridership_df),
        [(4, 0, 0.0), (5, 1, 0.0), (6, 1, 0.0)],
    )
    expected_ranks = [(4, 1, 5), (4, 2, 6), (5, 1, 6), (5, 2, 4), (6, 1, 5), (6, 2, 4)]
    assert_same_rows(
        profiles.find_similar_stations(ridership_df).drop("similarity"), expected_ranks
    )


def test_similar_stations(spark, any_dir):
    stations, matrix = brute_force.profiles(any_dir)
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T - 3 * np.eye(len(unit_vectors))
    actual = sorted(models.approx_similar_stations(spark, any_dir).collect())
    assert [row[:2] for row in actual] == [
        (station, n) for station in stations for n in range(1, 6)
    ]

    similarities = np.reshape([row.similarity for row in actual], (-1, 5))
    neighbour_indices = np.searchsorted(
        stations, [row.similar_no for row in actual]
    ).reshape(-1, 5)
    assert np.allclose(
        similarities,
        np.take_along_axis(cosines, neighbour_indices, axis=1),
        rtol=0,
        atol=1e-11,
    )
    assert (np.diff(similarities) <= 0).all()
    assert np.mean(similarities >= np.sort(cosines)[:, [-5]] - 1e-9) >= 0.9


def test_forecast_is_no_worse_than_weekday_mean_baseline(spark, any_dir):
    totals = brute_force.day_totals(any_dir)
    cutoff_date = max(
        max(daily_totals) for daily_totals in totals.values()
    ) - timedelta(days=13)
    expected, baseline_error = [], 0
    for station, daily_totals in totals.items():
        history = {
            date: total for date, total in daily_totals.items() if date < cutoff_date
        }
        for date in daily_totals.keys() - history if len(history) >= 28 else ():
            same_weekday_totals = [
                total
                for past_date, total in history.items()
                if past_date.weekday() == date.weekday()
            ]
            baseline_error += abs(
                max(mean(same_weekday_totals or history.values()), 0)
                - daily_totals[date]
            )
            expected.append((station, date, daily_totals[date]))

    result = forecast.backtest(*read_tables(spark, any_dir, "ridership"))
    forecasts = result.forecasts.collect()
    assert_same_rows((row[:3] for row in forecasts), expected)
    assert min(row.predicted for row in forecasts) >= 0
    assert result.baseline_error == pytest.approx(baseline_error)
    assert result.model_error == pytest.approx(
        sum(abs(row.predicted - row.actual) for row in forecasts)
    )
    assert result.model_error <= 1.05 * baseline_error


def test_backtest_has_no_data_leakage(spark):
    def run_backtest(holdout_count):
        rows = [
            report(1, offset, [holdout_count if offset >= 42 else 100 + offset])
            for offset in range(56)
        ]
        return (
            forecast.backtest(make_df(spark, "ridership", rows))
            .forecasts.drop("actual")
            .collect()
        )

    assert_same_rows(run_backtest(1), run_backtest(9999))


def test_forecast_preserves_weekly_seasonality_of_active_stations(spark):
    rows = [report(1, offset, [10 + offset % 7]) for offset in range(70)] + [
        report(2, offset) for offset in range(30)
    ]
    forecast_df = forecast.forecast_ahead(
        make_df(spark, "ridership", [*rows, report(None, None)])
    )
    assert_same_rows(
        forecast_df, [(1, day(offset), 10.0 + offset % 7) for offset in range(70, 84)]
    )


def test_forecast_covers_two_weeks_for_each_active_station(spark, any_dir):
    totals = brute_force.day_totals(any_dir)
    last_date = max(max(daily_totals) for daily_totals in totals.values())
    active_stations = [
        s
        for s, daily_totals in totals.items()
        if (last_date - max(daily_totals)).days < 14
    ]
    expected = [
        (station, last_date + timedelta(days=n))
        for station in active_stations
        for n in range(1, 15)
    ]
    forecasts = models.ridership_outlook(spark, any_dir).collect()
    assert_same_rows((row[:2] for row in forecasts), expected)
    assert all(0 <= row.predicted < np.inf for row in forecasts)


def test_direction_recovery_predicts_held_out_and_unlabelled_rows(spark, any_dir):
    expected = [
        (
            row["service_date"],
            row["station_no"],
            row["direction"],
            brute_force.size(row),
        )
        for row in read_rows(any_dir, "ridership")
        if row["direction"] not in DIRECTIONS
        or (row["service_date"] and row["service_date"].day % 5 == 0)
    ]
    actual = models.direction_recovery(spark, any_dir).collect()
    assert_same_rows((row[:4] for row in actual), expected)
    assert {row.predicted for row in actual} == {BOARDING, ALIGHTING}


def test_direction_recovery_is_accurate_on_held_out_days(spark, data_dir):
    recovery = direction._NUM_FEATURES(*read_tables(spark, data_dir, "ridership"))
    held_out = [row for row in recovery.rows.collect() if row.direction in DIRECTIONS]
    assert recovery.accuracy == pytest.approx(
        mean(row.predicted == row.direction for row in held_out)
    )
    assert recovery.accuracy >= 0.88


def test_surroundings_place_counts_and_mean_ridership(spark, any_dir):
    places = list(
        filter(None, map(brute_force.valid_point, read_rows(any_dir, "places")))
    )
    means = {
        s: float(mean(daily_totals.values()))
        for s, daily_totals in brute_force.day_totals(any_dir).items()
    }
    expected = [
        (
            station,
            sum(
                brute_force.haversine_distance(point, place) <= 500 for place in places
            ),
            means.get(station),
        )
        for station, point in brute_force.station_points(any_dir).items()
    ]
    actual = models.ridership_from_surroundings(spark, any_dir).collect()
    assert_same_rows((row[:3] for row in actual), expected)
    assert min(row.predicted for row in actual) > 0


def test_surroundings_model_beats_mean_baseline_without_target_leakage(spark, data_dir):
    ridership_df, *location_dfs = read_tables(
        spark, data_dir, "ridership", "coordinates", "places"
    )
    predictions_df = surroundings.predict_ridership_from_surroundings(
        ridership_df, *location_dfs
    )
    labelled_rows = predictions_df.filter("mean_daily > 0").collect()
    actual, predicted = np.log(
        [(row.mean_daily, row.predicted) for row in labelled_rows]
    ).T
    assert np.mean((actual - predicted) ** 2) < actual.var()

    station_filter = f"station_no = {labelled_rows[0].station_no}"
    holdout_predictions_df = surroundings.predict_ridership_from_surroundings(
        ridership_df.filter(f"NOT {station_filter}"), *location_dfs
    )
    assert holdout_predictions_df.filter(
        station_filter
    ).first().predicted == pytest.approx(labelled_rows[0].predicted, rel=1e-12)


def test_daily_profile_anomaly_scores(spark, any_dir):
    def hellinger_transform(counts):
        return np.sqrt(counts / max(counts.sum(), 1))

    network_counts = Counter()
    station_counts = defaultdict(Counter)
    for row in read_rows(any_dir, "ridership"):
        station = row["station_no"]
        date = row["service_date"]
        if station is not None and date:
            stratum = (
                row["direction"] in DIRECTIONS and row["direction"],
                date.weekday() >= 5,
            )
            counts = np.array([max(row[band] or 0, 0) for band in BANDS])
            network_counts[stratum] += counts
            station_counts[station, stratum][date] += counts

    distances = {}
    log_medians = {}
    stratum_log_medians = defaultdict(list)
    for key, daily_counts in station_counts.items():
        vectors = np.array(
            [
                *map(hellinger_transform, daily_counts.values()),
                hellinger_transform(network_counts[key[1]]),
            ]
        )
        distances[key] = [
            np.linalg.norm(vectors[i] - np.delete(vectors, i, axis=0).mean(axis=0))
            / np.sqrt(2)
            for i in range(len(daily_counts))
        ]
        log_medians[key] = np.log(
            max(np.median(distances[key]), day_shapes.MIN_TYPICAL_DISTANCE)
        )
        stratum_log_medians[key[1]] += [log_medians[key]] * len(daily_counts)

    scores = Counter()
    for (station, stratum), daily_counts in station_counts.items():
        weights = len(daily_counts) - 1, day_shapes.NETWORK_DAYS
        typical_distance = np.exp(
            np.average(
                [log_medians[station, stratum], np.mean(stratum_log_medians[stratum])],
                weights=weights,
            )
        )
        for date, distance in zip(
            daily_counts, distances[station, stratum], strict=True
        ):
            scores[station, date] = max(
                scores[station, date], distance / typical_distance
            )
    actual_df = models.unusual_day_shapes(spark, any_dir).select(
        "station_no", "service_date", "score"
    )
    assert_same_rows(actual_df, ((*key, float(score)) for key, score in scores.items()))


def test_anomaly_scores_flag_spike_and_counter_outage_but_not_uniform_increase(spark):
    rng = random.Random(1)
    daily_counts = [[rng.randrange(90, 110) for _ in range(20)] for _ in range(42)]
    daily_counts[3][16] = 1500
    daily_counts[8][:6] = [None, -1, 0, 0, 0, 0]
    daily_counts[10] = [3 * count for count in daily_counts[10]]
    rows = [report(1, offset, counts) for offset, counts in enumerate(daily_counts)]
    edge_case_rows = [
        report(1, 3, 100, direction=ALIGHTING),
        report(1, None),
        report(1, 99, direction=None),
    ]
    scored = day_shapes.unusual_day_shapes(
        make_df(spark, "ridership", rows + edge_case_rows)
    ).collect()
    assert len(scored) == 43
    anomalies = {row.service_date: row for row in scored if row.score > 3}
    assert anomalies.keys() == {day(3), day(8)}
    spike = anomalies[day(3)]
    assert (spike.direction, spike.band) == (BOARDING, "21~22")
    assert (spike.share, spike.normal_share) == pytest.approx(
        (1500 / sum(daily_counts[3]), 0.05), abs=0.01
    )


def test_detects_anomalous_profile_at_station_with_one_day_of_data(spark):
    rows = [
        report(1, offset, [100 + (offset * band) % 9 for band in range(20)])
        for offset in range(30)
    ]
    ridership_df = make_df(
        spark, "ridership", [*rows, report(2, 0, [900, *[10] * 19]), report(3, 0)]
    )
    scored = (
        day_shapes.unusual_day_shapes(ridership_df).filter("station_no > 1").collect()
    )
    assert {row.station_no: row.score > 5 for row in scored} == {2: True, 3: False}


@pytest.mark.parametrize("origins_per_task", [256, 2])
def test_section_loads(spark, any_dir, monkeypatch, origins_per_task):
    monkeypatch.setattr(flows, "ORIGINS_PER_TASK", origins_per_task)
    adjacency = defaultdict(set)
    stops = sorted(
        read_rows(any_dir, "route_stops"), key=itemgetter("route_no", "stop_no")
    )
    for a, b in pairwise(map(itemgetter("route_no", "station_no"), stops)):
        if a[0] == b[0] and a != b:
            adjacency[a].add(b[1])
            adjacency[b].add(a[1])

    def find_shortest_paths(route, origin, destination):
        paths = [[origin]]
        while paths and all(path[-1] != destination for path in paths):
            paths = [
                [*p, stop]
                for p in paths
                for stop in adjacency[route, p[-1]]
                if stop not in p
            ]
        return [path for path in paths if path[-1] == destination]

    trips = models.route_trip_matrix(spark, any_dir).collect()
    loads = {
        (route, month, stop, next_stop): 0.0
        for route, month in {row[:2] for row in trips}
        for (stop_route, stop), next_stops in adjacency.items()
        for next_stop in next_stops
        if stop_route == route
    }
    for route, month, origin, destination, count in trips:
        paths = find_shortest_paths(route, origin, destination)
        for section in (section for path in paths for section in pairwise(path)):
            loads[route, month, *section] += count / len(paths)
    assert any(loads.values())
    expected = [(*key, passengers) for key, passengers in loads.items()]
    assert_same_rows(models.route_section_loads(spark, any_dir), expected)
