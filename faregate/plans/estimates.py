"""Approximate queries, which have error bounds instead of reference SQL."""

from pyspark.sql import DataFrame, SparkSession

from faregate.analytics import estimates
from faregate.scratch import scratch_folder
from faregate.sources.dataset import read_table, write_parquet


def approx_active_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct active stations per day, month and year from stored daily sketches."""
    sketches = estimates.build_daily_station_sketches(
        read_table(spark, data_dir, "ridership")
    )
    return estimates.estimate_active_stations(
        write_parquet(sketches, scratch_folder(spark, "sketches"))
    )


def approx_band_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate network-wide quantiles of the hourly counts, for example for a colour scale."""
    return estimates.estimate_band_quantiles(read_table(spark, data_dir, "ridership"))


def approx_popular_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequently clicked markers without maintaining a count for every place."""
    return estimates.find_popular_markers(read_table(spark, data_dir, "map_actions"))


def sampled_year_totals(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Write a reproducible 10% ridership sample and estimate yearly passenger totals from it."""
    ridership = read_table(spark, data_dir, "ridership")
    sample = estimates.sample_rows(ridership, seed=seed)
    stored_sample = write_parquet(sample, scratch_folder(spark, "sample"), "file_year")
    return estimates.estimate_yearly_totals(ridership, stored_sample)
