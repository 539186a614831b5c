"""Queries that ingest the yearly ridership files."""

from pyspark.sql import DataFrame, SparkSession

from faregate.jobs import yearly_load
from faregate.operators.cleaning import clean_fields, parse_export_lines
from faregate.plans.sql_parts import (
    CLEAN_EXPORTS,
    FIELDS,
    HEADERS,
    PASSENGERS,
    RAW_EXPORTS,
    normalized_field_sql,
    typed_field_sql,
)
from faregate.schema import BANDS
from faregate.scratch import scratch_folder
from faregate.sources.archive import restore_exports
from faregate.sources.dataset import read_table, read_tables
from faregate.sources.exports import read_exports
from faregate.sources.tables import create_scratch_table, scratch_table_name


def restore_export_files(spark: SparkSession, data_dir: str) -> str:
    """Restore a dataset's yearly files to a scratch directory and return its path."""
    lines = read_table(spark, data_dir, "export_lines")
    return restore_exports(lines, scratch_folder(spark, "exports"))


def csv_scan_positional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the yearly CSV files as raw strings, mapping columns by position."""
    return read_exports(spark, restore_export_files(spark, data_dir))


CSV_SCAN_POSITIONAL_SQL = f"SELECT file_name, file_year, {FIELDS} FROM {RAW_EXPORTS}"


def csv_scan_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and cast each CSV line permissively, counting its extra or missing fields."""
    records = parse_export_lines(read_table(spark, data_dir, "export_lines"))
    return clean_fields(records.drop("line_text"))


CSV_SCAN_LENIENT_SQL = f"""
SELECT file_name, file_year, line_no, (width - coalesce(len(header), 24))::INT AS surplus, {FIELDS}
FROM {CLEAN_EXPORTS} LEFT JOIN {HEADERS} USING (file_name)"""


def yearly_ridership_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the yearly files into a cleaned, typed table partitioned by year."""
    table_name = scratch_table_name(spark, "ridership")
    return yearly_load.load_years(
        spark, restore_export_files(spark, data_dir), table_name
    )


YEARLY_RIDERSHIP_LOAD_SQL = f"SELECT file_year, {FIELDS} FROM {CLEAN_EXPORTS}"


def yearly_load_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all lines, including malformed ones, and return a warning for each issue."""
    table_name = scratch_table_name(spark, "ridership")
    lines = read_table(spark, data_dir, "export_lines")
    warnings = yearly_load.load_with_warnings(
        lines, table_name, f"{table_name}_warnings"
    )
    return warnings.drop("line_text")


def _invalid_field_count_sql(*names: str) -> str:
    return " + ".join(
        f"if({normalized_field_sql(name)} <> '' AND {typed_field_sql(name)} IS NULL, 1, 0)"
        for name in names
    )


YEARLY_LOAD_WARNINGS_SQL = f"""
SELECT file_name, line_no, warning, field_count::INT AS field_count
FROM (
    SELECT file_name, line_no,
           unnest(['short', 'long', 'bad_date', 'bad_station', 'bad_count', 'long_text'])
               AS warning,
           unnest([coalesce(len(header), 24) - width, width - coalesce(len(header), 24),
                   {_invalid_field_count_sql("service_date")}, {_invalid_field_count_sql("station_no")}, {_invalid_field_count_sql(*BANDS)},
                   if(length({normalized_field_sql("station_name")}) > 255, 1, 0)
                   + if(length({normalized_field_sql("direction")}) > 255, 1, 0)]) AS field_count
    FROM {RAW_EXPORTS} LEFT JOIN {HEADERS} USING (file_name))
WHERE field_count > 0"""


def year_reload(spark: SparkSession, data_dir: str, year: int = 2015) -> DataFrame:
    """Clear one year of the stored table and reload it from its source files."""
    ridership, lines = read_tables(spark, data_dir, "ridership", "export_lines")
    table = create_scratch_table(ridership.select(*yearly_load.YEARLY_COLUMNS))
    export_dir = restore_exports(
        lines.filter(lines.file_year == year), scratch_folder(spark, "exports")
    )
    return yearly_load.reload_year(table, export_dir, year).select(
        *yearly_load.YEARLY_COLUMNS
    )


YEAR_RELOAD_SQL = f"""
SELECT file_year, {FIELDS} FROM ridership WHERE file_year <> 2015
UNION ALL
SELECT file_year, {FIELDS} FROM {CLEAN_EXPORTS} WHERE file_year = 2015"""


def yearly_load_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a load between a write and its checkpoint, resume, and return per-file stats."""
    export_dir = restore_export_files(spark, data_dir)
    table_name = scratch_table_name(spark, "ridership")
    interrupted_load = yearly_load.ResumableLoad(spark, export_dir, table_name)
    pending = interrupted_load.pending_files()
    first_half = sorted(pending)[: (len(pending) + 1) // 2]
    interrupted_load.write({name: pending[name] for name in first_half})
    interrupted_load.record(first_half[:-1])

    resumed_load = yearly_load.ResumableLoad(spark, export_dir, table_name)
    resumed_load.run()
    if reprocessed_files := resumed_load.run():
        raise RuntimeError(f"A finished load read files again: {reprocessed_files}")
    return resumed_load.file_report()


YEARLY_LOAD_RESUME_SQL = f"""
SELECT file_name, count(*) AS row_count, {PASSENGERS} AS passengers,
       min(service_date) AS first_date, max(service_date) AS last_date
FROM {CLEAN_EXPORTS} GROUP BY ALL"""


def union_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the yearly files, with or without a total column, into one table."""
    table_name = scratch_table_name(spark, "ridership")
    return yearly_load.load_years_with_totals(
        spark, restore_export_files(spark, data_dir), table_name
    )


UNION_YEARS_SQL = f"""
SELECT file_year, {FIELDS}, if({normalized_field_sql("header[25]")} = '합계', total, NULL) AS total
FROM {CLEAN_EXPORTS} LEFT JOIN {HEADERS} USING (file_name)"""
