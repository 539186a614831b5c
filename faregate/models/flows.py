"""Passenger flow models: origin-destination trip matrices and section loads per route."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faregate.analytics.totals import filter_not_null, filter_known_directions
from faregate.functions.bands import band_total
from faregate.operators.ordering import assign_range_slices, with_preceding_aggregates
from faregate.operators.skew import repartition_for_compute, skew_join
from faregate.schema import ALIGHTING, BOARDING, STATION_DAY
from faregate.scratch import checkpoint

ORIGINS_PER_TASK = 256
MIN_STATIONS_ON_ROUTE = 3

_ROUTE_MONTH = ["route_no", "month_start"]


def estimate_route_trip_matrix(
    ridership: DataFrame, coordinates: DataFrame, iterations: int = 20
) -> DataFrame:
    """Estimate each route's monthly origin-destination matrix by iterative proportional fitting.

    The fit does not materialize station pairs: see :func:`fit_trip_factors`. Pairs are generated
    only for the output, and those of a long route are distributed across many tasks.
    """
    factors = checkpoint(fit_trip_factors(ridership, coordinates, iterations))
    origins = factors.selectExpr(*_ROUTE_MONTH, "station_no AS origin_no", "log_out")
    destinations = factors.selectExpr(
        *_ROUTE_MONTH, "station_no AS destination_no", "log_in"
    )
    return (
        skew_join(
            repartition_for_compute(origins, "origin_no"), destinations, _ROUTE_MONTH
        )
        .filter("origin_no != destination_no")
        .selectExpr(
            *_ROUTE_MONTH,
            "origin_no",
            "destination_no",
            "exp(log_out + log_in) AS trips",
        )
    )


def fit_trip_factors(
    ridership: DataFrame, coordinates: DataFrame, iterations: int = 20
) -> DataFrame:
    """Return the factorized trip matrix, with one row per station and month.

    Iterative proportional fitting only scales whole rows and columns, so each entry is the product
    of an origin factor and a destination factor, ``exp(log_out + log_in)``, and an iteration is
    linear in the number of stations. A task holds one route-month: n rows for an n-by-n matrix.
    """
    points_by_station = filter_not_null(coordinates, "station_no", "route_no").groupBy(
        "station_no"
    )
    monthly_totals = (
        filter_known_directions(filter_not_null(ridership, *STATION_DAY))
        .withColumn("passengers", band_total())
        .groupBy("station_no", F.trunc("service_date", "month").alias("month_start"))
        .agg(
            F.expr(
                f"sum(passengers) FILTER (WHERE direction = '{BOARDING}') AS boardings"
            ),
            F.expr(
                f"sum(passengers) FILTER (WHERE direction = '{ALIGHTING}') AS alightings"
            ),
        )
        .filter("boardings > 0 AND alightings > 0")
        .join(
            points_by_station.agg(F.max_by("route_no", "point_id").alias("route_no")),
            "station_no",
        )
    )
    return (
        repartition_for_compute(monthly_totals, *_ROUTE_MONTH)
        .withColumn("stations", F.count("*").over(Window.partitionBy(*_ROUTE_MONTH)))
        .filter(F.col("stations") >= MIN_STATIONS_ON_ROUTE)
        .groupBy(*_ROUTE_MONTH)
        .applyInArrow(
            lambda route: _fit_route(route, iterations),
            "route_no bigint, month_start date, station_no bigint, log_out double, log_in double",
        )
    )


def _fit_route(route: pa.Table, iterations: int) -> pa.Table:
    """Fit one route-month by alternately scaling to the alighting and boarding totals.

    With a large hub, the factors diverge by many orders of magnitude. For numerical stability they
    are kept in log space, and leave-one-out sums combine prefix and suffix sums instead of
    subtracting from a total.
    """

    def leave_one_out_logsumexp(log_values: np.ndarray) -> np.ndarray:
        prefix = np.logaddexp.accumulate(np.concatenate(([-np.inf], log_values[:-1])))
        suffix = np.logaddexp.accumulate(np.concatenate(([-np.inf], log_values[:0:-1])))
        return np.logaddexp(prefix, suffix[::-1])

    route = route.sort_by("station_no")
    log_boardings, log_alightings = np.log(
        [route["boardings"].to_numpy(), route["alightings"].to_numpy()]
    )
    log_out = log_in = np.zeros(len(route))
    for _ in range(iterations):
        log_in = log_alightings - leave_one_out_logsumexp(log_out)
        log_out = log_boardings - leave_one_out_logsumexp(log_in)
    keys = {name: route[name] for name in (*_ROUTE_MONTH, "station_no")}
    return pa.table({**keys, "log_out": log_out, "log_in": log_in})


def get_route_sections(route_stops: DataFrame) -> DataFrame:
    """Return each route's distinct consecutive stop pairs, ``from_no, to_no``, in both directions."""
    sliced = assign_range_slices(route_stops, ["route_no", "stop_no"])
    preceding_aggs = {"previous": (F.max, F.struct("stop_no", "station_no"))}
    both_directions = (
        "stack(2, previous.station_no, station_no, station_no, previous.station_no)"
    )
    return (
        with_preceding_aggregates(sliced, ["route_no"], ["stop_no"], preceding_aggs)
        .selectExpr("route_no", f"{both_directions} AS (from_no, to_no)")
        .filter("from_no != to_no")
        .distinct()
    )


def compute_section_loads(
    ridership: DataFrame, coordinates: DataFrame, stops: DataFrame
) -> DataFrame:
    """Compute the monthly passenger load on each route section, per direction.

    Trips are split equally among the shortest paths by section count. Trips without a path are
    excluded. Station pairs are never materialized: each task holds a route's sections and trip
    factors and assigns the trips of one block of origins, so a long route spans many tasks.
    """
    factors = checkpoint(fit_trip_factors(ridership, coordinates))
    tasks = checkpoint(
        factors.groupBy(*_ROUTE_MONTH)
        .agg(F.ceil(F.count("*") / ORIGINS_PER_TASK).alias("blocks"))
        .selectExpr("*", "explode(sequence(0L, blocks - 1)) AS block")
    )
    task_keys = [*_ROUTE_MONTH, "block"]
    sections = skew_join(get_route_sections(stops), tasks, ["route_no"])
    stations = skew_join(factors, tasks, _ROUTE_MONTH)
    return (
        sections.toDF(*sections.columns)
        .groupBy(*task_keys)
        .cogroup(stations.toDF(*stations.columns).groupBy(*task_keys))
        .applyInArrow(
            _assign_trips_to_sections,
            "route_no bigint, month_start date, from_no bigint, to_no bigint, passengers double",
        )
        .groupBy(*_ROUTE_MONTH, "from_no", "to_no")
        .agg(F.sum("passengers").alias("passengers"))
    )


def _assign_trips_to_sections(sections: pa.Table, stations: pa.Table) -> pa.Table:
    """Run a BFS from each origin, then accumulate trips backwards along the shortest paths."""
    edges = list(
        zip(sections["from_no"].to_pylist(), sections["to_no"].to_pylist(), strict=True)
    )
    adjacency, loads = defaultdict(list), Counter()
    for stop, next_stop in edges:
        adjacency[stop].append(next_stop)
    rows = stations.sort_by("station_no").to_pylist()
    log_in = {row["station_no"]: row["log_in"] for row in rows}

    for origin in rows[rows[0]["block"] :: rows[0]["blocks"]]:
        source = origin["station_no"]
        visited, depth, path_counts, path_edges = (
            [source],
            {source: 0},
            Counter([source]),
            [],
        )
        for stop in visited:
            for next_stop in adjacency[stop]:
                if next_stop not in depth:
                    depth[next_stop] = depth[stop] + 1
                    visited.append(next_stop)
                if depth[next_stop] > depth[stop]:
                    path_counts[next_stop] += path_counts[stop]
                    path_edges.append((stop, next_stop))
        flow = {
            stop: np.exp(origin["log_out"] + log_in.get(stop, -np.inf))
            for stop in visited
        }
        for stop, next_stop in reversed(path_edges):
            edge_flow = flow[next_stop] * (path_counts[stop] / path_counts[next_stop])
            loads[stop, next_stop] += edge_flow
            flow[stop] += edge_flow
    passengers = pa.array([loads[edge] for edge in edges], pa.float64())
    keys = sections.select([*_ROUTE_MONTH, "from_no", "to_no"])
    return keys.append_column("passengers", passengers)
