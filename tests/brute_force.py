"""Brute-force reference implementations for testing queries that have no SQL equivalent."""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from datetime import date

import numpy as np

from faregate.schema import BANDS, DIRECTIONS
from tests.building import read_rows

Point = tuple[float, float]


def size(row: Mapping) -> int:
    return sum(row[band] or 0 for band in BANDS)


def day_totals(data_dir: str) -> dict[int, dict[date, int]]:
    totals = defaultdict(Counter)
    for row in read_rows(data_dir, "ridership"):
        if row["station_no"] is not None and row["service_date"] is not None:
            totals[row["station_no"]][row["service_date"]] += size(row)
    return {
        station: dict(sorted(daily_totals.items()))
        for station, daily_totals in totals.items()
    }


def profiles(data_dir: str) -> tuple[list[int], np.ndarray]:
    sums = defaultdict(lambda: np.zeros((len(DIRECTIONS), len(BANDS))))
    for row in read_rows(data_dir, "ridership"):
        if row["station_no"] is not None and row["direction"] in DIRECTIONS:
            sums[row["station_no"]][DIRECTIONS.index(row["direction"])] += [
                row[band] or 0 for band in BANDS
            ]
    stations = sorted(station for station in sums if sums[station].sum() > 0)
    return stations, np.array(
        [sums[station].ravel() / sums[station].sum() for station in stations]
    )


def valid_point(row: Mapping) -> Point | None:
    point = row["lat"], row["lng"]
    in_bounds = None not in point and abs(point[0]) <= 90 and abs(point[1]) <= 180
    return point if in_bounds and point != (0, 0) else None


def station_points(data_dir: str) -> dict[int, Point]:
    rows = sorted(read_rows(data_dir, "coordinates"), key=lambda row: row["point_id"])
    station_rows = (row for row in rows if row["station_no"] is not None)
    return {
        row["station_no"]: point for row in station_rows if (point := valid_point(row))
    }


def haversine_distance(a: Point, b: Point) -> float:
    lat_a, lng_a, lat_b, lng_b = map(math.radians, (*a, *b))
    lng_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lng_b - lng_a) / 2) ** 2
    return (
        2
        * 6_371_000
        * math.asin(math.sqrt(min(1, math.sin((lat_b - lat_a) / 2) ** 2 + lng_term)))
    )


def components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    labels = {}
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in labels:
                labels[node] = start
                stack.extend(neighbours[node])
    return labels


def thin_points(
    points: Mapping[int, Point], weights: Mapping[int, int], radius_m: float
) -> dict[int, int]:
    representatives, assignments = [], {}
    for key in sorted(points, key=lambda key: (-weights[key], key)):
        assignments[key] = next(
            (
                r
                for r in representatives
                if haversine_distance(points[r], points[key]) <= radius_m
            ),
            key,
        )
        if assignments[key] == key:
            representatives.append(key)
    return assignments
