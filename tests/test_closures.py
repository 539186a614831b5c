"""Tests for closure diversion estimates: simulated closures and invariants on any dataset."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from faregate.analytics.totals import compute_daily_totals_from_gates
from faregate.models import closures
from faregate.models.closures import estimate_closure_diversion
from faregate.plans import models
from faregate.scratch import checkpoint
from faregate.session import session_settings, create_local_df
from tests import brute_force
from tests.building import DEGREES_PER_METRE, day, make_df

STATION_EAST_OFFSETS_M = {
    1: 0,
    2: 600,
    3: -1500,
    4: 900,
    **{station: 9000 * station for station in range(5, 30)},
}


def simulate_closure_diversions(
    spark, closure_days, diverted_by_station, noise=0.0, stops=None
):
    """Simulate closing station 1 and return the diversion estimates keyed by neighbour.

    The simulation covers 120 days, including one holiday with half the usual ridership.
    """
    rng = random.Random(1)

    def simulate_passengers(station, day_offset):
        mean_count = 1000 + (
            {1: -1000, **diverted_by_station}.get(station, 0)
            if day_offset in closure_days
            else 0
        )
        return round(mean_count * rng.gauss(1, noise) / (2 if day_offset == 16 else 1))

    station_days = [
        (station, offset)
        for station in STATION_EAST_OFFSETS_M
        for offset in range(120)
        if (station, offset) != (3, 2)
    ]
    rows = [
        (station, day(offset), simulate_passengers(station, offset))
        for station, offset in station_days
    ]
    totals_df = create_local_df(
        spark, rows, "station_no bigint, service_date date, passengers bigint"
    )
    points = [
        (s, s, "가", 1, 0.0, 10 + east_m * DEGREES_PER_METRE)
        for s, east_m in STATION_EAST_OFFSETS_M.items()
    ]
    diversions = estimate_closure_diversion(
        totals_df, make_df(spark, "coordinates", points), stops
    ).collect()
    assert {row.closed_no for row in diversions} == {1}
    return {row.neighbour_no: row for row in diversions}


@pytest.mark.parametrize("length", [3, 21, 60, 100])
def test_recovers_simulated_shares_for_any_closure_length(spark, length):
    diversions = simulate_closure_diversions(
        spark, range(15, 15 + length), {2: 600, 3: 200}
    )
    shares = {station: row.diverted_share for station, row in diversions.items()}
    assert shares == pytest.approx({2: 0.6, 3: 0.2, 4: 0}, abs=0.005)
    assert {row.closure_days for row in diversions.values()} == {length}
    assert diversions[2].lost_per_day == pytest.approx(1000 - 500 / length, rel=0.005)
    assert diversions[2].distance_m == pytest.approx(600)


def test_standard_error_distinguishes_effect_from_noise(spark):
    diversions = simulate_closure_diversions(spark, range(30, 60), {2: 400}, noise=0.05)
    assert [diversions[station].significant for station in (2, 3, 4)] == [
        True,
        False,
        False,
    ]
    assert (
        abs(diversions[2].diverted_share - 0.4) < 3 * diversions[2].standard_error < 0.1
    )


def test_total_diverted_share_is_capped_at_one(spark):
    diversions = simulate_closure_diversions(spark, range(30, 40), {2: 900, 3: 600})
    assert [
        diversions[station].diverted_share for station in (2, 3, 4)
    ] == pytest.approx([0.6, 0.4, 0])


def test_includes_adjacent_stops_regardless_of_distance(spark):
    stops = make_df(spark, "route_stops", [(7, 1, 2), (7, 2, 1), (7, 5, 9), (7, 6, 10)])
    diversions = simulate_closure_diversions(
        spark, range(30, 40), {9: 300}, stops=stops
    )
    assert diversions.keys() == {2, 3, 4, 9}
    assert (diversions[9].diverted_share, diversions[9].distance_m) == (
        pytest.approx(0.3),
        None,
    )


def largest_task(rows):
    return rows.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_partitions_scale_with_station_days_without_changing_shares(spark, monkeypatch):
    checkpointed_dfs = []

    def checkpoint_spy(rows):
        checkpointed_dfs.append(checkpoint(rows))
        return checkpointed_dfs[-1]

    monkeypatch.setattr(closures, "checkpoint", checkpoint_spy)
    monkeypatch.setattr("faregate.operators.skew.ROWS_PER_TASK", 400, raising=False)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        diversions = simulate_closure_diversions(spark, range(30, 40), {2: 600, 3: 200})
    assert [
        diversions[station].diverted_share for station in (2, 3, 4)
    ] == pytest.approx([0.6, 0.2, 0])
    assert max(map(largest_task, checkpointed_dfs)) < 1000


def test_large_gate_count_aggregation_uses_multiple_partitions(spark):
    gates_df = spark.range(900_000).selectExpr(
        "date_from_unix_date(int(id % 300)) AS service_date",
        "id div 300 AS station_no",
        "id div 300 AS gate_id",
        "1L AS passengers",
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        totals_df = checkpoint(
            compute_daily_totals_from_gates(
                gates_df.union(gates_df.filter("station_no = 0"))
            )
        )
    assert totals_df.selectExpr("count(*)", "sum(passengers)").first() == (
        900_000,
        900_000,
    )
    assert largest_task(totals_df) <= 400_000


def check_shares(diversions):
    assert len({row[:2] for row in diversions}) == len(diversions) > 0
    total_shares = Counter()
    for row in diversions:
        assert row.closed_no != row.neighbour_no
        assert 0 <= row.diverted_per_day <= row.lost_per_day
        total_shares[row.closed_no] += row.diverted_share
    assert max(total_shares.values()) <= 1 + 1e-12


def test_diversions_go_from_closed_stations_to_their_neighbours(spark, any_dir):
    totals = brute_force.day_totals(any_dir)
    points = brute_force.station_points(any_dir)
    diversions = models.closure_diversion(spark, any_dir).collect()
    check_shares(diversions)
    for row in diversions:
        daily_totals = totals[row.closed_no].values()
        distance_m = brute_force.haversine_distance(
            points[row.closed_no], points[row.neighbour_no]
        )
        assert min(daily_totals) < 0.1 * max(daily_totals)
        assert pytest.approx(distance_m) == row.distance_m <= 2000


def test_works_diversion_shares_are_valid(spark, any_dir):
    check_shares(models.works_diversion(spark, any_dir).collect())
