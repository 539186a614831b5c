"""Queries on the distribution of ridership across hourly time bands."""

from pyspark.sql import DataFrame, SparkSession

from faregate.analytics import timebands
from faregate.jobs.summaries import TIMEBAND_SUMMARY, write_timeband_summary
from faregate.plans.sql_parts import BAND_COUNTS, HAS_VALID_REPORT_KEY, HAS_REPORT_KEY
from faregate.sources.dataset import read_table
from faregate.sources.tables import scratch_table_name


def timeband_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the map's summary table of passengers by station, direction and time band."""
    table_name = scratch_table_name(spark, TIMEBAND_SUMMARY)
    return write_timeband_summary(read_table(spark, data_dir, "ridership"), table_name)


TIMEBAND_SUMMARY_SQL = f"""
SELECT station_no, station_name, direction, band, sum(n)::BIGINT AS passengers
FROM {BAND_COUNTS} GROUP BY ALL"""


def band_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the 20 hourly columns into one row per time band."""
    return timebands.long_form(read_table(spark, data_dir, "ridership"))


BAND_UNPIVOT_SQL = f"""
SELECT service_date, station_no, station_name, direction, band, n AS passengers FROM {BAND_COUNTS}"""


def day_period_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum passengers by year, station and direction, with one column per period of the day."""
    return timebands.day_period_summary(read_table(spark, data_dir, "ridership"))


DAY_PERIOD_SUMMARY_SQL = f"""
SELECT file_year, station_no, direction,
       coalesce(sum(n) FILTER (band < '07'), 0)::BIGINT AS early,
       coalesce(sum(n) FILTER (band BETWEEN '07' AND '10'), 0)::BIGINT AS morning_rush,
       coalesce(sum(n) FILTER (band BETWEEN '10' AND '17'), 0)::BIGINT AS daytime,
       coalesce(sum(n) FILTER (band BETWEEN '17' AND '20'), 0)::BIGINT AS evening_rush,
       coalesce(sum(n) FILTER (band > '20'), 0)::BIGINT AS night
FROM {BAND_COUNTS} GROUP BY ALL"""


def busiest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten busiest stations for each year, direction and time band."""
    return timebands.busiest_stations(read_table(spark, data_dir, "ridership"))


BUSIEST_STATIONS_SQL = f"""
SELECT service_year, direction, band,
       (row_number() OVER (PARTITION BY service_year, direction, band
                           ORDER BY passengers DESC, station_no))::INT AS ranking,
       station_no, passengers
FROM (SELECT year(service_date)::INT AS service_year, direction, band, station_no,
             coalesce(sum(n), 0)::BIGINT AS passengers
      FROM {BAND_COUNTS} WHERE {HAS_VALID_REPORT_KEY} GROUP BY ALL)
QUALIFY ranking <= 10"""


def station_peak_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent peak hour and the all-time busiest hour per station and direction."""
    return timebands.station_peak_band(read_table(spark, data_dir, "ridership"))


_LOADS = f"""(
    SELECT station_no, direction, service_date, band, sum(n)::BIGINT AS n
    FROM {BAND_COUNTS} WHERE {HAS_REPORT_KEY} GROUP BY ALL)"""

STATION_PEAK_BAND_SQL = f"""
WITH peaks AS (
    SELECT * FROM {_LOADS} WHERE n > 0
    QUALIFY row_number() OVER (PARTITION BY station_no, direction, service_date
                               ORDER BY n DESC, band) = 1)
SELECT station_no, direction, count(*) AS days,
       first(band ORDER BY times DESC, band) AS usual_band, max(times) AS usual_days,
       first(service_date ORDER BY n DESC, service_date) AS record_date,
       first(band ORDER BY n DESC, service_date) AS record_band, max(n) AS record_passengers
FROM (SELECT *, count(*) OVER (PARTITION BY station_no, direction, band) AS times FROM peaks)
GROUP BY ALL"""


def station_net_inflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's cumulative net inflow (alightings minus boardings) over the day."""
    return timebands.station_net_inflow(read_table(spark, data_dir, "ridership"))


STATION_NET_INFLOW_SQL = f"""
SELECT station_no, band, boardings, alightings,
       (sum(alightings - boardings) OVER so_far)::BIGINT AS net_so_far,
       (sum(alightings - boardings) OVER so_far) / days AS net_per_day
FROM (SELECT station_no, band, count(DISTINCT service_date) AS days,
             coalesce(sum(n) FILTER (direction = '승차'), 0)::BIGINT AS boardings,
             coalesce(sum(n) FILTER (direction = '하차'), 0)::BIGINT AS alightings
      FROM {BAND_COUNTS} WHERE {HAS_VALID_REPORT_KEY} GROUP BY ALL)
WINDOW so_far AS (PARTITION BY station_no ORDER BY band)"""


def weekday_weekend_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's average hourly ridership profile for weekdays and weekends."""
    return timebands.weekday_weekend_profile(read_table(spark, data_dir, "ridership"))


WEEKDAY_WEEKEND_PROFILE_SQL = f"""
SELECT *, mean_passengers / nullif(sum(mean_passengers) OVER curve, 0) AS share
FROM (SELECT station_no, direction, if(isodow(service_date) > 5, 'weekend', 'weekday') AS day_type,
             band, count(n) AS days, avg(n) AS mean_passengers
      FROM {_LOADS} GROUP BY ALL)
WINDOW curve AS (PARTITION BY station_no, direction, day_type)"""


def band_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median, 95th percentile and maximum of each station's hourly ridership."""
    return timebands.band_percentiles(read_table(spark, data_dir, "ridership"))


BAND_PERCENTILES_SQL = f"""
SELECT station_no, direction, band, count(*) AS days,
       min(n) FILTER (100 * place >= 50 * loads) AS p50,
       min(n) FILTER (100 * place >= 95 * loads) AS p95, max(n) AS highest
FROM (SELECT *, row_number() OVER (PARTITION BY station_no, direction, band ORDER BY n) AS place,
             count(*) OVER (PARTITION BY station_no, direction, band) AS loads
      FROM {_LOADS} WHERE n IS NOT NULL)
GROUP BY ALL"""
