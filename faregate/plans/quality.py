"""Data quality queries on stored ridership."""

from pyspark.sql import DataFrame, SparkSession

from faregate.analytics import edits, quality
from faregate.plans.sql_parts import (
    BAND_COUNTS,
    HAS_STATION_DAY,
    DAY_TOTALS,
    HAS_REPORT_KEY,
    ROW_TOTAL,
)
from faregate.schema import BAND_LABELS
from faregate.sources.dataset import read_table, read_tables


def band_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each row's bands and reconcile against the reported total, which only older years have."""
    return quality.check_totals(read_table(spark, data_dir, "ridership"))


BAND_TOTAL_SQL = f"""
SELECT file_year, service_date, station_no, direction, total AS stated_total,
       {ROW_TOTAL} AS band_total, total - {ROW_TOTAL} AS difference
FROM ridership"""


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges in which a station reported no data."""
    return quality.reporting_gaps(read_table(spark, data_dir, "ridership"))


REPORTING_GAPS_SQL = f"""
SELECT a.station_no, a.service_date + 1 AS gap_start, b.service_date - 1 AS gap_end,
       (b.service_date - a.service_date - 1)::INT AS missing_days
FROM {DAY_TOTALS} a
ASOF JOIN {DAY_TOTALS} b ON a.station_no = b.station_no AND a.service_date < b.service_date
WHERE b.service_date - a.service_date > 1"""


def counter_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect station closures and counter outages from consecutive hours with zero counts."""
    return quality.detect_counter_outages(read_table(spark, data_dir, "ridership"))


COUNTER_OUTAGES_SQL = f"""
WITH silent AS (
    SELECT station_no, service_date, band, (service_date - DATE '1970-01-01') * 20 + band_no AS slot
    FROM {BAND_COUNTS} WHERE {HAS_STATION_DAY}
    GROUP BY station_no, service_date, band, band_no HAVING bool_and(n = 0))
SELECT station_no, min(service_date) AS start_date, arg_min(band, slot) AS start_band,
       max(service_date) AS end_date, arg_max(band, slot) AS end_band, count(*)::INT AS slots
FROM (SELECT *, slot - row_number() OVER (PARTITION BY station_no ORDER BY slot) AS run FROM silent)
GROUP BY station_no, run HAVING count(*) >= 3"""


def missing_band_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing counts with the median for the same station, direction, hour and day of week."""
    return quality.impute_missing_bands(read_table(spark, data_dir, "ridership"))


MISSING_BAND_FILL_SQL = f"""
WITH counts AS (SELECT *, isodow(service_date) AS dow FROM {BAND_COUNTS} WHERE {HAS_REPORT_KEY})
SELECT station_no, service_date, direction, band, coalesce(donors, 0) AS donors, estimate
FROM (SELECT DISTINCT station_no, service_date, direction, band, dow FROM counts WHERE n IS NULL)
LEFT JOIN (SELECT station_no, direction, band, dow, count(*) AS donors, median(n) AS estimate
           FROM counts WHERE n >= 0 GROUP BY ALL) USING (station_no, direction, band, dow)"""


def daily_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag daily totals that are outliers relative to the station's day-of-week median."""
    return quality.detect_daily_anomalies(read_table(spark, data_dir, "ridership"))


DAILY_ANOMALIES_SQL = f"""
SELECT *, median(abs(passengers - usual)) OVER peers AS spread
FROM (SELECT *, median(passengers) OVER (PARTITION BY station_no, isodow(service_date)) AS usual
      FROM {DAY_TOTALS})
WINDOW peers AS (PARTITION BY station_no, isodow(service_date))
QUALIFY count(*) OVER peers >= 6 AND spread > 0 AND abs(passengers - usual) > 6 * spread"""


def edit_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a batch of edits, reporting which would have no effect and why."""
    return edits.edit_outcomes(
        *read_tables(spark, data_dir, "ridership", "ridership_edits")
    )


_SAME_KEY = """o.service_date = e.service_date AND o.station_no = e.station_no
    AND o.direction = e.direction"""

EDIT_OUTCOMES_SQL = f"""
SELECT edit_id,
       CASE WHEN usable IS NOT TRUE THEN 'unusable' WHEN hits = 0 THEN 'unmatched'
            WHEN outdone THEN 'overridden' ELSE 'effective' END AS outcome,
       if(usable, hits, 0) AS rows_matched
FROM (SELECT edit_id, {HAS_REPORT_KEY} AND (op = 'delete' OR op = 'set' AND band IN {BAND_LABELS}) AS usable,
             (SELECT count(*) FROM ridership o WHERE {_SAME_KEY}) AS hits,
             EXISTS (SELECT 1 FROM ridership_edits o WHERE {_SAME_KEY} AND if(
                 o.op = 'delete', e.op = 'set' OR o.edit_id < e.edit_id,
                 o.op = 'set' AND e.op = 'set' AND o.band = e.band AND o.edit_id > e.edit_id)
             ) AS outdone
      FROM ridership_edits e)"""
