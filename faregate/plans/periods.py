"""Queries that aggregate ridership by calendar period."""

from pyspark.sql import DataFrame, SparkSession

from faregate.analytics import periods
from faregate.plans.sql_parts import DAY_TOTALS, ROW_TOTAL
from faregate.sources.dataset import read_table


def calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up boardings, alightings and reporting stations by day, month, year and overall."""
    return periods.compute_calendar_rollup(read_table(spark, data_dir, "ridership"))


CALENDAR_ROLLUP_SQL = f"""
SELECT grain, date_trunc(nullif(grain, 'all'), service_date)::DATE AS period_start,
       sum(if(direction = '승차', n, 0))::BIGINT AS boardings,
       sum(if(direction = '하차', n, 0))::BIGINT AS alightings,
       sum(if(direction IN ('승차', '하차'), 0, n))::BIGINT AS unassigned,
       count(DISTINCT station_no) AS stations
FROM (SELECT *, {ROW_TOTAL} AS n, unnest(['day', 'month', 'year', 'all']) AS grain
      FROM ridership WHERE service_date IS NOT NULL)
GROUP BY ALL"""


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's mean daily ridership per month with the same month a year earlier."""
    return periods.compare_year_over_year(read_table(spark, data_dir, "ridership"))


YEAR_OVER_YEAR_SQL = f"""
WITH months AS (
    SELECT station_no, date_trunc('month', service_date)::DATE AS month_start, count(*) AS days,
           avg(passengers) AS mean_daily
    FROM {DAY_TOTALS} GROUP BY ALL)
SELECT m.*, p.mean_daily AS previous_mean, m.mean_daily / nullif(p.mean_daily, 0) AS ratio
FROM months m
LEFT JOIN months p
  ON p.station_no = m.station_no AND p.month_start + INTERVAL 1 YEAR = m.month_start"""


def rolling_day_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's rolling mean daily ridership over the last 7 and 28 calendar days."""
    return periods.compute_rolling_daily_means(read_table(spark, data_dir, "ridership"))


ROLLING_DAY_MEANS_SQL = f"""
SELECT d.station_no, d.service_date, d.passengers,
       count(*) FILTER (d.service_date - e.service_date < 7) AS days_7,
       avg(e.passengers) FILTER (d.service_date - e.service_date < 7) AS mean_7,
       count(*) AS days_28, avg(e.passengers) AS mean_28
FROM {DAY_TOTALS} d
JOIN {DAY_TOTALS} e
  ON d.station_no = e.station_no AND d.service_date - e.service_date BETWEEN 0 AND 27
GROUP BY ALL"""


def ridership_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stations by descending ridership per year and compute their cumulative share."""
    return periods.ridership_concentration(read_table(spark, data_dir, "ridership"))


RIDERSHIP_CONCENTRATION_SQL = f"""
SELECT *, row_number() OVER ranked AS ranking,
       sum(passengers) OVER ranked / sum(passengers) OVER (PARTITION BY service_year)
           AS cumulative_share
FROM (SELECT year(service_date)::INT AS service_year, station_no,
             sum(passengers)::BIGINT AS passengers
      FROM {DAY_TOTALS} GROUP BY ALL)
WHERE passengers > 0
WINDOW ranked AS (PARTITION BY service_year ORDER BY passengers DESC, station_no)"""
