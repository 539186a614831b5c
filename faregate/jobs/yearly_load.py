"""Load yearly ridership files into a typed table partitioned by year.

Reading, cleaning and writing happen in one pass without a shuffle.
"""

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregate.functions.bands import band_total
from faregate.operators.cleaning import (
    clean_fields,
    build_line_warnings,
    parse_export_lines,
)
from faregate.schema import EXPORT_FIELDS, TYPED_EXPORT_FIELDS
from faregate.session import create_local_df
from faregate.sources import files
from faregate.sources.exports import (
    list_export_paths,
    read_exports,
    read_exports_by_layout,
)
from faregate.sources.tables import StoredTable

logger = logging.getLogger(__name__)

YEARLY_COLUMNS = ("file_year", *EXPORT_FIELDS)


def load_years(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Rebuild a table from all files in a folder and return it.

    The existing table is dropped only after all new rows have been written.
    """
    cleaned_df = clean_fields(read_exports(spark, folder)).select(*YEARLY_COLUMNS)
    return (
        StoredTable(spark, table_name)
        .replace(cleaned_df)
        .read()
        .select(*YEARLY_COLUMNS)
    )


def load_years_with_totals(
    spark: SparkSession, folder: str, table_name: str
) -> DataFrame:
    """Load like :func:`load_years`, also keeping ``total`` from the files whose header has it."""
    cleaned_df = clean_fields(read_exports_by_layout(spark, folder)).select(
        *YEARLY_COLUMNS, "total"
    )
    return (
        StoredTable(spark, table_name)
        .replace(cleaned_df)
        .read()
        .select(*cleaned_df.columns)
    )


def append_year(table: StoredTable, folder: str, year: int) -> None:
    """Append one year's files to its partition. Loading a file twice duplicates its rows."""
    table.append(_read_year_rows(table, folder, year))


def reload_year(table: StoredTable, folder: str, year: int) -> DataFrame:
    """Overwrite one year's partition from its source files and return the table.

    The overwrite is a single commit, so a failed load leaves the partition unchanged.
    """
    table.swap_partitions([year], _read_year_rows(table, folder, year))
    return table.read()


def _read_year_rows(table: StoredTable, folder: str, year: int) -> DataFrame:
    """Read and clean one year's files to match the table schema. Other years are not scanned."""
    columns = table.columns()
    reader = read_exports_by_layout if "total" in columns else read_exports
    raw_df = reader(table.spark, folder, list_export_paths(table.spark, folder, year))
    return (
        clean_fields(raw_df)
        .withColumn("loaded_at", F.localtimestamp())
        .select(*columns)
    )


def load_with_warnings(
    lines_df: DataFrame, table_name: str, warnings_table: str
) -> DataFrame:
    """Load all numbered lines, including malformed ones, and return the warnings table."""
    spark = lines_df.sparkSession
    parsed_df = parse_export_lines(lines_df)
    StoredTable(spark, table_name).replace(
        clean_fields(parsed_df.select(*YEARLY_COLUMNS))
    )
    build_line_warnings(parsed_df).write.saveAsTable(
        warnings_table, format="parquet", mode="overwrite"
    )
    return spark.table(warnings_table)


@dataclass(frozen=True)
class ResumableLoad:
    """A multi-file load that can resume after any interruption and stores each file exactly once.

    The table is partitioned by year and file name, and a ledger table tracks completed files. If a
    file was written but not recorded in the ledger, the next run overwrites its partition.
    """

    spark: SparkSession
    folder: str
    table_name: str

    def run(self, files_per_step: int = 1000) -> list[str]:
        """Load the files that are not yet in the ledger and return their names."""
        pending = self.pending_files()
        file_names = sorted(pending)
        for start in range(0, len(file_names), files_per_step):
            batch = file_names[start : start + files_per_step]
            self.write({name: pending[name] for name in batch})
            self.record(batch)
            logger.info("Loaded %d of %d files", start + len(batch), len(file_names))
        return file_names

    def pending_files(self) -> dict[str, list[str]]:
        """Map each delivered file that is not yet in the ledger to the paths of its parts."""
        delivered = files.list_delivered_files(self.spark, self.folder)
        delivered_df = create_local_df(
            self.spark, [(name,) for name in delivered], "file_name string"
        )
        pending_rows = delivered_df.join(
            self._ledger(), "file_name", "left_anti"
        ).collect()
        return {name: delivered[name] for (name,) in pending_rows}

    def write(self, paths_by_file: Mapping[str, Sequence[str]]) -> None:
        """Write the given files idempotently, overwriting rows from any earlier attempt."""
        paths = [path for part_paths in paths_by_file.values() for path in part_paths]
        self.table().append_once(
            clean_fields(read_exports(self.spark, self.folder, paths))
        )

    def record(self, file_names: Iterable[str]) -> None:
        """Mark the given files as completed in the ledger."""
        entries_df = create_local_df(
            self.spark, [(name,) for name in file_names], "file_name string"
        )
        entries_df.coalesce(1).write.saveAsTable(
            self._ledger_name, format="parquet", mode="append"
        )

    def table(self) -> StoredTable:
        """Return the target table, creating it on first use."""
        schema = f"{TYPED_EXPORT_FIELDS}, file_year int, file_name string"
        return StoredTable(self.spark, self.table_name).create(
            schema, subdivide_by=["file_name"]
        )

    def file_report(self) -> DataFrame:
        """Return the row count, passenger total and date range of each loaded file."""
        grouped_by_file = self.table().read().groupBy("file_name")
        return grouped_by_file.agg(
            F.count("*").alias("row_count"),
            F.sum(band_total()).alias("passengers"),
            F.min("service_date").alias("first_date"),
            F.max("service_date").alias("last_date"),
        )

    def _ledger(self) -> DataFrame:
        if self.spark.catalog.tableExists(self._ledger_name):
            return self.spark.table(self._ledger_name)
        return create_local_df(self.spark, [], "file_name string")

    @property
    def _ledger_name(self) -> str:
        return f"{self.table_name}_finished_files"
