"""Queries that create a table, modify it and read it back."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregate.analytics.quality import deduplicate_loads
from faregate.analytics.totals import filter_not_null, compute_control_totals
from faregate.functions.bands import band_total
from faregate.functions.text import recode_with_default
from faregate.jobs import delivery_intake, maintenance, summaries
from faregate.jobs.yearly_load import YEARLY_COLUMNS
from faregate.operators.cleaning import clean_fields
from faregate.plans.loading import restore_export_files
from faregate.plans.sql_parts import (
    CLEAN_EXPORTS,
    CLEAN_STAGING,
    FIELDS,
    HAS_REPORT_KEY,
    PASSENGERS,
    ROW_TOTAL,
    unpivot_bands_sql,
    format_columns,
)
from faregate.schema import BAND_LABELS, BANDS
from faregate.scratch import scratch_folder
from faregate.sources.dataset import read_table, read_tables, write_parquet
from faregate.sources.exports import read_exports
from faregate.sources.tables import (
    StoredTable,
    create_scratch_table,
    scratch_table_name,
)
from faregate.streaming.replay import compute_arrival_boundaries


def _apply_to_scratch_table(
    operation: Callable[[StoredTable], object], rows: DataFrame
) -> DataFrame:
    """Write rows to a scratch table partitioned by year, apply ``operation``, and read it back."""
    table = create_scratch_table(rows)
    operation(table)
    return table.read().select(*rows.columns)


def table_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the ridership table, partitioned by year, and return control totals per year."""
    table = create_scratch_table(read_table(spark, data_dir, "ridership"))
    return compute_control_totals(table.read(), "file_year")


TABLE_CREATE_SQL = f"""
SELECT file_year, count(*) AS row_count, {PASSENGERS} AS passengers FROM ridership GROUP BY ALL"""


def table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the cleaned yearly exports to the existing ridership table."""
    table = create_scratch_table(
        read_table(spark, data_dir, "ridership").select(*YEARLY_COLUMNS)
    )
    table.append(
        clean_fields(read_exports(spark, restore_export_files(spark, data_dir)))
    )
    return table.read().select(*YEARLY_COLUMNS)


TABLE_LOAD_SQL = f"""
SELECT file_year, {FIELDS} FROM ridership
UNION ALL
SELECT file_year, {FIELDS} FROM {CLEAN_EXPORTS}"""


def table_truncate(spark: SparkSession, data_dir: str, year: int = 2016) -> DataFrame:
    """Truncate one year's partition, leaving it in place for a reload."""
    ridership = read_table(spark, data_dir, "ridership")
    return _apply_to_scratch_table(
        lambda table: table.truncate_partition(year), ridership
    )


TABLE_TRUNCATE_SQL = "SELECT * FROM ridership WHERE file_year <> 2016"


def table_drop(spark: SparkSession, data_dir: str, year: int = 2015) -> DataFrame:
    """Drop one year's partition and its data, and return the remaining rows."""
    ridership = read_table(spark, data_dir, "ridership")
    return _apply_to_scratch_table(lambda table: table.drop_partition(year), ridership)


TABLE_DROP_SQL = "SELECT * FROM ridership WHERE file_year <> 2015"


def year_drop(spark: SparkSession, data_dir: str, year: int = 2015) -> DataFrame:
    """Drop one year's partition and return control totals for the remaining years."""
    return compute_control_totals(table_drop(spark, data_dir, year), "file_year")


YEAR_DROP_SQL = f"SELECT * FROM ({TABLE_CREATE_SQL}) WHERE file_year <> 2015"


def table_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill null totals in place with the sum of the band columns."""
    ridership = read_table(spark, data_dir, "ridership")
    total_is_null = F.col("total").isNull()
    return _apply_to_scratch_table(
        lambda table: table.update({"total": band_total()}, total_is_null), ridership
    )


TABLE_UPDATE_SQL = (
    f"SELECT * REPLACE (coalesce(total, {ROW_TOTAL}) AS total) FROM ridership"
)


def band_quote_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove leftover double quotes from the staging table's band columns in place."""
    staging = read_table(spark, data_dir, "ridership_staging")
    return _apply_to_scratch_table(maintenance.remove_band_quotes, staging)


BAND_QUOTE_UPDATE_SQL = f"""
SELECT * REPLACE ({format_columns(BANDS, "replace({0}, chr(34), '') AS {0}")}) FROM ridership_staging"""


def table_mutate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append cleaned staging rows to the table, then delete rows with a negative count."""
    ridership, staging = read_tables(spark, data_dir, "ridership", "ridership_staging")
    table = create_scratch_table(ridership.select(*YEARLY_COLUMNS))
    table.append(clean_fields(staging))
    table.delete(F.least(*BANDS) < 0)
    return table.read().select(*YEARLY_COLUMNS)


TABLE_MUTATE_SQL = f"""
SELECT * FROM (SELECT file_year, {FIELDS} FROM ridership
               UNION ALL SELECT file_year, {FIELDS} FROM {CLEAN_STAGING})
WHERE ({format_columns(BANDS, "{0} < 0", " OR ")}) IS NOT TRUE"""


def table_conditional_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete rows whose reported total differs from the sum of their band columns."""
    ridership = read_table(spark, data_dir, "ridership")
    return _apply_to_scratch_table(maintenance.delete_wrong_totals, ridership)


TABLE_CONDITIONAL_DELETE_SQL = f"""
SELECT * FROM ridership WHERE (total <> {" + ".join(BANDS)}) IS NOT TRUE"""


def misfiled_year_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move rows in the wrong year partition to the one matching their service date."""
    ridership = read_table(spark, data_dir, "ridership")
    return _apply_to_scratch_table(maintenance.refile_by_date, ridership)


MISFILED_YEAR_REPAIR_SQL = """
SELECT * REPLACE (coalesce(year(service_date)::INT, file_year) AS file_year) FROM ridership"""


def batch_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch-update station names by key, using each station's latest named coordinate point."""
    ridership, coordinates = read_tables(spark, data_dir, "ridership", "coordinates")
    station_names = filter_not_null(coordinates, "station_name").select(
        "point_id", "station_no", "station_name"
    )
    rename_stations = partial(
        maintenance.update_by_key,
        parameters=station_names,
        keys=["station_no"],
        sequence="point_id",
    )
    return _apply_to_scratch_table(rename_stations, ridership)


BATCH_APPLY_SQL = """
SELECT ridership.* REPLACE (coalesce(new_name, station_name) AS station_name)
FROM ridership
LEFT JOIN (SELECT station_no, arg_max(station_name, point_id) AS new_name
           FROM coordinates WHERE station_name IS NOT NULL GROUP BY ALL) USING (station_no)"""


def batch_edit_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a batch of corrections and deletions to the table in one commit."""
    ridership, edits = read_tables(spark, data_dir, "ridership", "ridership_edits")
    table = create_scratch_table(ridership, monthly=True)
    maintenance.apply_edits(table, edits)
    return table.read().select(*ridership.columns)


_EDITS_OF_ROW = """FROM ridership_edits e WHERE e.service_date = r.service_date
    AND e.station_no = r.station_no AND e.direction = r.direction"""
_EDITED_BANDS = ", ".join(
    f"""coalesce((SELECT arg_max([passengers], edit_id) {_EDITS_OF_ROW}
                  AND op = 'set' AND band = '{label}'), [{band}])[1] AS {band}"""
    for band, label in zip(BANDS, BAND_LABELS, strict=True)
)
BATCH_EDIT_APPLY_SQL = f"""
SELECT * REPLACE ({_EDITED_BANDS}) FROM ridership r
WHERE NOT EXISTS (SELECT 1 {_EDITS_OF_ROW} AND op = 'delete')"""


def insert_with_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert ridership in yearly batches with surrogate keys, and report each batch's first key."""
    ridership = read_table(spark, data_dir, "ridership")
    schema = f"record_id bigint, {ridership.schema.toDDL()}"
    table = StoredTable(spark, scratch_table_name(spark, "ridership")).create(schema)
    sort_columns = ["service_date", "station_no", "direction", "loaded_at"]
    first_ids = {}
    for year in sorted(table.partitions_of(ridership)):
        batch = ridership.filter(ridership.file_year == year)
        first_ids[year] = maintenance.insert_with_keys(table, batch, sort_columns)
    first_id = recode_with_default(F.col("file_year"), first_ids, None).cast("bigint")
    return table.read().select(
        "record_id", first_id.alias("first_id"), "file_year", *sort_columns
    )


INSERT_WITH_KEYS_SQL = """
SELECT row_number() OVER (ORDER BY file_year, service_date NULLS FIRST, station_no NULLS FIRST,
                                   direction NULLS FIRST, loaded_at) AS record_id,
       rank() OVER (ORDER BY file_year) AS first_id,
       file_year, service_date, station_no, direction, loaded_at
FROM ridership"""


def staging_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert staging rows by report key, replacing matching rows and inserting new ones."""
    ridership, staging = read_tables(spark, data_dir, "ridership", "ridership_staging")
    table = create_scratch_table(ridership.select(*YEARLY_COLUMNS), monthly=True)
    maintenance.merge_delivery(table, staging, f"{table.name}_rejected")
    return table.read().select(*YEARLY_COLUMNS)


STAGING_UPSERT_SQL = f"""
WITH sent AS (SELECT DISTINCT file_year, {FIELDS} FROM {CLEAN_STAGING} WHERE {HAS_REPORT_KEY})
SELECT file_year, {FIELDS} FROM ridership ANTI JOIN sent USING (service_date, station_no, direction)
UNION ALL
SELECT * FROM sent"""


def delivery_to_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a delivery, apply its corrections and refresh the map's summary table."""
    tables = read_tables(
        spark, data_dir, "ridership", "ridership_staging", "ridership_edits"
    )
    ridership, staging, edits = tables
    table = create_scratch_table(ridership.select(*YEARLY_COLUMNS), monthly=True)
    summary = delivery_intake.get_or_create_summary_table(
        table, f"{table.name}_summary"
    )
    delivery_intake.take_delivery(staging, edits, table, summary)
    return summary.read().drop(summary.partition_column)


DELIVERY_TO_SUMMARY_SQL = f"""
WITH merged AS ({STAGING_UPSERT_SQL}),
     edited AS ({BATCH_EDIT_APPLY_SQL.replace("FROM ridership r", "FROM merged r")})
SELECT station_no, station_name, direction, band, sum(n)::BIGINT AS passengers
FROM {unpivot_bands_sql("edited")} GROUP BY ALL"""


def summary_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly station summary through incremental refreshes of newly loaded rows."""
    ridership = read_table(spark, data_dir, "ridership")
    summary = summaries.get_or_create_monthly_summary(
        spark, scratch_table_name(spark, "monthly_summary")
    )
    for loaded_until in (*compute_arrival_boundaries(ridership, "loaded_at"), None):
        summaries.refresh_monthly_summary(summary, ridership, loaded_until)
    return summary.read().drop(summary.partition_column)


SUMMARY_INCREMENTAL_REFRESH_SQL = f"""
SELECT station_no, date_trunc('month', service_date)::DATE AS month_start, direction,
       count(*) AS row_count, {PASSENGERS} AS passengers, max(loaded_at) AS last_loaded_at
FROM ridership GROUP BY ALL"""


def repeated_load_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate ridership rows from repeated loads and write the result to Parquet."""
    deduplicated_df = deduplicate_loads(read_table(spark, data_dir, "ridership"))
    return write_parquet(
        deduplicated_df, scratch_folder(spark, "ridership"), "file_year"
    )


REPEATED_LOAD_REMOVAL_SQL = f"""
SELECT {FIELDS}, total, file_year, min(loaded_at) AS loaded_at, count(*) AS copies
FROM ridership GROUP BY ALL"""
