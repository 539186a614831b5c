"""Queries that clean and profile a staged delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregate.analytics import deliveries
from faregate.functions import dates, text
from faregate.jobs.maintenance import split_delivery
from faregate.operators import cleaning
from faregate.plans.sql_parts import (
    CLEAN_STAGING,
    HAS_REPORT_KEY,
    parse_date_sql,
    parse_integer_sql,
    unpivot_bands_sql,
    format_columns,
    normalized_field_sql,
)
from faregate.schema import BANDS, EXPORT_FIELDS, ID_FIELDS
from faregate.scratch import scratch_folder
from faregate.sources.dataset import read_table


def _read_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ridership_staging")


def staging_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean staged rows and quarantine those without a valid date, station or direction."""
    output_dirs = scratch_folder(spark, "accepted"), scratch_folder(spark, "quarantine")
    return split_delivery(_read_staging(spark, data_dir), *output_dirs)


STAGING_VALIDATE_SQL = f"""
SELECT *, CASE WHEN service_date IS NULL THEN 'service_date'
               WHEN station_no IS NULL THEN 'station_no'
               WHEN direction IS NULL THEN 'direction' END AS fault
FROM {CLEAN_STAGING}"""


def staging_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw staging column by year to identify the cleaning it needs."""
    return deliveries.profile_columns(_read_staging(spark, data_dir))


STAGING_COLUMN_PROFILE_SQL = f"""
SELECT file_year, column_name, count(*) AS row_count,
       count(*) FILTER (v IS NULL) AS null_count,
       count(*) FILTER (trim(v, ' ') = '') AS blank_count,
       count(*) FILTER (contains(v, '"')) AS quoted_count,
       count(*) FILTER (contains(v, ',')) AS comma_count,
       count(DISTINCT v) AS distinct_count, max(length(v))::INT AS max_length
FROM (SELECT file_year, unnest({[*EXPORT_FIELDS, "total"]}) AS column_name,
             unnest([{", ".join(EXPORT_FIELDS)}, total]) AS v
      FROM ridership_staging)
GROUP BY ALL"""


def delivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify staged daily records as new, changed or unchanged against stored ridership."""
    ridership = read_table(spark, data_dir, "ridership")
    return deliveries.diff_delivery(ridership, _read_staging(spark, data_dir))


def _band_sums_sql(source: str) -> str:
    columns = f"service_date, station_no, direction, {', '.join(BANDS)}"
    return f"""(
        SELECT service_date, station_no, direction, band, sum(coalesce(n, 0)) AS n
        FROM {unpivot_bands_sql(f"(SELECT DISTINCT {columns} FROM {source} WHERE {HAS_REPORT_KEY})")} GROUP BY ALL)"""


DELIVERY_DIFF_SQL = f"""
SELECT service_date, station_no, direction,
       CASE WHEN count(kept.n) = 0 THEN 'new'
            WHEN bool_and(kept.n = sent.n) THEN 'unchanged' ELSE 'changed' END AS status,
       sum(kept.n)::BIGINT AS stored_passengers, sum(sent.n)::BIGINT AS staged_passengers,
       sum((kept.n <> sent.n)::INT)::INT AS changed_bands
FROM {_band_sums_sql(CLEAN_STAGING)} sent
LEFT JOIN {_band_sums_sql("ridership")} kept USING (service_date, station_no, direction, band)
GROUP BY ALL"""


def service_date_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse mixed-format service dates and flag those outside their file's year."""
    return cleaning.repair_service_dates(_read_staging(spark, data_dir))


_SENT_DATE = normalized_field_sql("service_date")
SERVICE_DATE_REPAIR_SQL = f"""
SELECT row_id, coalesce(dashes, dots, slashes, digits) AS service_date,
       CASE WHEN dashes IS NOT NULL THEN 'yyyy-MM-dd' WHEN dots IS NOT NULL THEN 'yyyy.MM.dd'
            WHEN slashes IS NOT NULL THEN 'yyyy/MM/dd' WHEN digits IS NOT NULL THEN 'yyyyMMdd'
       END AS date_format,
       year(coalesce(dashes, dots, slashes, digits)) = file_year AS in_file_year
FROM (SELECT row_id, file_year, {parse_date_sql(_SENT_DATE)} AS dashes, {parse_date_sql(_SENT_DATE, ".")} AS dots,
             {parse_date_sql(_SENT_DATE, "/")} AS slashes, {parse_date_sql(_SENT_DATE, "")} AS digits
      FROM ridership_staging)"""


def truthy_date_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw service dates that start with a non-zero number."""
    return filter_truthy(spark, data_dir, "service_date").select(
        "row_id", "service_date"
    )


def _truthy_sql(column: str) -> str:
    numeric_prefix = rf"regexp_extract({column}, '^[\t-\r ]*([+-]?[0-9]*\.?[0-9]*)', 1)"
    return f"regexp_matches({numeric_prefix}, '[1-9]')"


TRUTHY_DATE_FILTER_SQL = f"""
SELECT row_id, service_date FROM ridership_staging WHERE {_truthy_sql("service_date")}"""


def filter_truthy(
    spark: SparkSession, data_dir: str, column: str = "station_no"
) -> DataFrame:
    """Return the staged rows whose raw ``column`` value starts with a non-zero number."""
    return cleaning.filter_truthy(_read_staging(spark, data_dir), column)


FILTER_TRUTHY_SQL = f"SELECT * FROM ridership_staging WHERE {_truthy_sql('station_no')}"


def clean_on_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and cast staged rows as a load would, without writing them."""
    return cleaning.clean_fields(_read_staging(spark, data_dir))


CLEAN_ON_LOAD_SQL = f"SELECT * FROM {CLEAN_STAGING}"


def strip_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove double quotes from the staged fields."""
    fields = (text.strip_quotes(name).alias(name) for name in EXPORT_FIELDS)
    return _read_staging(spark, data_dir).select("row_id", *fields)


STRIP_QUOTES_SQL = f"""
SELECT row_id, {format_columns(EXPORT_FIELDS, "replace({0}, chr(34), '') AS {0}")} FROM ridership_staging"""


def trim_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing spaces from the staged identifier fields."""
    fields = (text.trim_text(name).alias(name) for name in ID_FIELDS)
    return _read_staging(spark, data_dir).select("row_id", *fields)


TRIM_TEXT_SQL = f"""
SELECT row_id, {format_columns(ID_FIELDS, "trim({0}, ' ') AS {0}")} FROM ridership_staging"""


def strip_thousands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove thousands separators from the staged counts."""
    fields = (text.strip_thousands(name).alias(name) for name in BANDS)
    return _read_staging(spark, data_dir).select("row_id", *fields)


STRIP_THOUSANDS_SQL = f"""
SELECT row_id, {format_columns(BANDS, "replace({0}, ',', '') AS {0}")} FROM ridership_staging"""


def coerce_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw station numbers and counts as integers. Values that need cleaning become null."""
    int_columns = (
        text.parse_integer(F.col(name)).alias(name) for name in ("station_no", *BANDS)
    )
    return _read_staging(spark, data_dir).select("row_id", *int_columns)


COERCE_INT_SQL = f"""
SELECT row_id, {format_columns(("station_no", *BANDS), parse_integer_sql("trim({0}, ' ')") + " AS {0}")}
FROM ridership_staging"""


def parse_service_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse staged dates in any supported format and derive the service year."""
    normalized = cleaning.normalize_fields(
        _read_staging(spark, data_dir).select("row_id", "service_date")
    )
    parsed = normalized.withColumn(
        "service_date", dates.parse_service_date(F.col("service_date"))
    )
    return parsed.withColumn("service_year", F.year("service_date"))


PARSE_SERVICE_DATE_SQL = f"""
SELECT row_id, service_date, year(service_date)::INT AS service_year
FROM ({SERVICE_DATE_REPAIR_SQL})"""
