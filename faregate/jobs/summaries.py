"""Materialized ridership summaries that let readers avoid full table scans."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregate.analytics.timebands import timeband_summary
from faregate.functions.bands import band_total
from faregate.functions.dates import timestamp_ntz_literal
from faregate.scratch import checkpoint
from faregate.sources.dataset import filter_with_file_pruning
from faregate.sources.tables import StoredTable

TIMEBAND_SUMMARY = "station_timeband_summary"

_MONTHLY_KEY = ("station_no", "month_start", "direction", "service_year")
_MONTHLY_SCHEMA = (
    "station_no bigint, month_start date, direction string, row_count bigint, passengers bigint, "
    "last_loaded_at timestamp_ntz, service_year int"
)


def write_timeband_summary(
    ridership: DataFrame, table_name: str = TIMEBAND_SUMMARY
) -> DataFrame:
    """Overwrite the time-band summary used by the map and return the stored table."""
    timeband_summary(ridership).write.saveAsTable(
        table_name, format="parquet", mode="overwrite"
    )
    return ridership.sparkSession.table(table_name)


def get_or_create_monthly_summary(spark: SparkSession, table_name: str) -> StoredTable:
    """Get or create the table of row and passenger counts per station, month and direction."""
    return StoredTable(spark, table_name, "service_year").create(_MONTHLY_SCHEMA)


def refresh_monthly_summary(
    summary: StoredTable, ridership: DataFrame, loaded_until: datetime | None = None
) -> None:
    """Merge in rows loaded since the last refresh, including late-arriving rows for past months.

    The high-water mark (the latest ``loaded_at`` summarized) is committed together with the new
    aggregates, so a repeated or restarted refresh never double-counts. Set ``loaded_until`` to
    exclude a load that may still be running.
    """
    new_rows = ridership
    if loaded_until:
        new_rows = new_rows.filter(
            F.col("loaded_at") <= timestamp_ntz_literal(loaded_until)
        )
    if high_water_mark := summary.progress():
        is_new = F.col("loaded_at") > timestamp_ntz_literal(
            datetime.fromisoformat(high_water_mark)
        )
        new_rows = filter_with_file_pruning(new_rows, is_new)
    summary_columns = {
        "month_start": F.trunc("service_date", "month"),
        "service_year": F.coalesce(F.year("service_date"), F.lit(0)),
        "row_count": F.lit(1),
        "passengers": band_total(),
        "last_loaded_at": F.col("loaded_at"),
    }
    increments = checkpoint(_merge_summary_rows(new_rows.withColumns(summary_columns)))
    latest_by_year = dict(
        increments.groupBy("service_year").agg(F.max("last_loaded_at")).collect()
    )
    if latest_by_year:
        years = list(latest_by_year)
        merged_rows = _merge_summary_rows(summary.read(years).unionByName(increments))
        summary.swap_partitions(
            years, merged_rows, progress=max(latest_by_year.values()).isoformat()
        )


def _merge_summary_rows(summary_rows: DataFrame) -> DataFrame:
    return summary_rows.groupBy(*_MONTHLY_KEY).agg(
        F.sum("row_count").alias("row_count"),
        F.sum("passengers").alias("passengers"),
        F.max("last_loaded_at").alias("last_loaded_at"),
    )
