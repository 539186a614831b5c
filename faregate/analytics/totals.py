"""Base aggregates and filters shared by most reports.

Most use partial aggregation, which reduces a large station's per-gate rows before the shuffle.
The result has at most one row per station and date, so a window partitioned by station is bounded
by the number of dates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregate.functions.bands import band_total, per_band
from faregate.functions.geo import is_valid_point
from faregate.operators.skew import estimate_partition_count
from faregate.schema import ALIGHTING, BOARDING, DIRECTIONS, STATION_DAY


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``, using a predicate that can be pushed down."""
    return df.filter(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def filter_known_directions(ridership: DataFrame) -> DataFrame:
    """Keep rows whose direction exactly matches the boarding or alighting value."""
    return ridership.filter(F.col("direction").isin(*DIRECTIONS))


def compute_daily_totals(ridership: DataFrame) -> DataFrame:
    """Sum ``passengers`` per station and date. Unreported days are omitted, not zero-filled."""
    valid_rows = filter_not_null(ridership, *STATION_DAY)
    return valid_rows.groupBy(*STATION_DAY).agg(F.sum(band_total()).alias("passengers"))


def compute_daily_totals_from_gates(daily_gate_counts: DataFrame) -> DataFrame:
    """Like :func:`compute_daily_totals`, but from daily gate counts. Duplicate rows count once.

    Most days have one row, so partial aggregation before the shuffle would only waste task memory.
    """
    valid_rows = filter_not_null(daily_gate_counts, *STATION_DAY, "passengers")
    num_partitions = estimate_partition_count(valid_rows)
    deduped = valid_rows.repartition(num_partitions, *STATION_DAY, "gate_id").distinct()
    by_station_day = deduped.repartition(num_partitions, *STATION_DAY).groupBy(
        *STATION_DAY
    )
    return by_station_day.agg(F.sum("passengers").alias("passengers"))


def compute_station_totals(ridership: DataFrame) -> DataFrame:
    """Sum ``passengers`` per station across all of its rows."""
    valid_rows = filter_not_null(ridership, "station_no")
    return valid_rows.groupBy("station_no").agg(F.sum(band_total()).alias("passengers"))


def compute_control_totals(ridership: DataFrame, *keys: str) -> DataFrame:
    """Return ``row_count`` and ``passengers`` per group, as control totals for validating loads."""
    return ridership.groupBy(*keys).agg(
        F.count("*").alias("row_count"), F.sum(band_total()).alias("passengers")
    )


def sum_bands_by_direction(ridership: DataFrame, *keys: str) -> DataFrame:
    """Sum each band per group, e.g. as ``on_h05`` for boardings and ``off_h05`` for alightings."""
    sum_template = "coalesce(sum(if(direction = '{}', {{band}}, NULL)), 0)"
    return (
        filter_known_directions(ridership)
        .groupBy(*keys)
        .agg(
            *per_band(sum_template.format(BOARDING), prefix="on_"),
            *per_band(sum_template.format(ALIGHTING), prefix="off_"),
        )
    )


def get_distinct_station_points(coordinates: DataFrame) -> DataFrame:
    """Return the distinct valid points for each station."""
    valid_points = filter_not_null(coordinates, "station_no").filter(is_valid_point())
    return valid_points.select("station_no", "lat", "lng").distinct()


def get_latest_station_points(coordinates: DataFrame) -> DataFrame:
    """Return the latest valid point for each station."""
    valid_points = filter_not_null(coordinates, "station_no").filter(is_valid_point())
    return valid_points.groupBy("station_no").agg(
        F.max_by("lat", "point_id").alias("lat"),
        F.max_by("lng", "point_id").alias("lng"),
    )
