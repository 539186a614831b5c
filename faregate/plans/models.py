"""Queries that fit models to ridership data."""

from pyspark.sql import DataFrame, SparkSession

from faregate.analytics.totals import (
    compute_daily_totals,
    compute_daily_totals_from_gates,
)
from faregate.models import (
    closures,
    day_shapes,
    direction,
    flows,
    forecast,
    profiles,
    surroundings,
    trends,
)
from faregate.sources.dataset import read_table, read_tables


def approx_similar_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's five approximate nearest neighbours by daily profile, network-wide."""
    return profiles.find_similar_stations(read_table(spark, data_dir, "ridership"))


def station_profile_clusters(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Group stations into four clusters by their hourly boarding and alighting profiles."""
    return profiles.cluster_station_profiles(
        read_table(spark, data_dir, "ridership"), seed=seed
    )


def profile_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each station's daily profile onto the first two principal components."""
    return profiles.compute_profile_pca(read_table(spark, data_dir, "ridership"))


def daily_ridership_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each station's daily ridership forecast on the last two weeks of data."""
    return forecast.backtest(read_table(spark, data_dir, "ridership")).forecasts


def ridership_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each active station's daily ridership for the two weeks after the data ends."""
    return forecast.forecast_ahead(read_table(spark, data_dir, "ridership"))


def direction_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a boarding/alighting classifier and use it to impute missing directions."""
    return direction._NUM_FEATURES(read_table(spark, data_dir, "ridership")).rows


def ridership_from_surroundings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each station's daily ridership from nearby places."""
    tables = read_tables(spark, data_dir, "ridership", "coordinates", "places")
    return surroundings.predict_ridership_from_surroundings(*tables)


def station_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ridership trend per station, controlling for the weekend effect."""
    return trends.fit_station_trends(read_table(spark, data_dir, "ridership"))


def level_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the date of the strongest level shift in each station's weekday ridership."""
    return trends.detect_level_shifts(read_table(spark, data_dir, "ridership"))


def network_demand_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily demand index that is robust to changes in the set of reporting stations."""
    return trends.compute_network_demand_index(read_table(spark, data_dir, "ridership"))


def route_trip_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each route's monthly origin-destination matrix from boardings and alightings."""
    return flows.estimate_route_trip_matrix(
        *read_tables(spark, data_dir, "ridership", "coordinates")
    )


def route_section_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly passenger load between consecutive stops in each direction."""
    tables = read_tables(spark, data_dir, "ridership", "coordinates", "route_stops")
    return flows.compute_section_loads(*tables)


def closure_diversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many passengers divert to each neighbouring station during a closure."""
    ridership, coordinates = read_tables(spark, data_dir, "ridership", "coordinates")
    return closures.estimate_closure_diversion(
        compute_daily_totals(ridership), coordinates
    )


def works_diversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate construction-related diversion, including along routes, from daily gate counts."""
    gate_days, *network_tables = read_tables(
        spark, data_dir, "gate_days", "coordinates", "route_stops"
    )
    return closures.estimate_closure_diversion(
        compute_daily_totals_from_gates(gate_days), *network_tables
    )


def unusual_day_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each station-day's hourly profile for anomalies to identify events and faults."""
    return day_shapes.unusual_day_shapes(read_table(spark, data_dir, "ridership"))
