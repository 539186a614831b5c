"""Readers for the yearly ridership exports: UTF-8 CSV files with fields mapped by position.

A file's year comes from its ``file_year=<year>`` partition folder, falling back to the year
prefix of its name, as in ``2015.csv``.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faregate.functions.delimited import FIELD_PATTERN
from faregate.operators.columns import union_by_name
from faregate.operators.skew import skew_join
from faregate.schema import EXPORT_FIELDS, RAW_EXPORT_FIELDS
from faregate.scratch import checkpoint
from faregate.sources import files, lines

TOTAL_HEADING = "합계"

_PATH_YEAR_PATTERN = r".*/file_year=(-?[0-9]+)/|.*/([0-9]{4})[^/]*$"


def parse_file_year(path: str) -> int:
    """Parse the export year from a file path."""
    if match := re.match(_PATH_YEAR_PATTERN, path):
        return int(match[1] or match[2])
    raise ValueError(f"Cannot tell which year this file is for: {path}")


def list_export_paths(
    spark: SparkSession, folder: str, year: int | None = None
) -> list[str]:
    """List export files, optionally for one year. Raise ``ValueError`` if a path has no year."""
    paths = [
        path
        for parts in files.list_delivered_files(spark, folder).values()
        for path in parts
    ]
    return [path for path in paths if year in (parse_file_year(path), None)]


def read_exports(
    spark: SparkSession,
    folder: str,
    only: Sequence[str] | None = None,
    with_total: bool = False,
) -> DataFrame:
    """Read a folder into ``file_name``, ``file_year`` and the export fields as raw strings.

    ``only`` restricts the read to the given paths. The first line and blank lines are always
    skipped. Each remaining line produces one row, with missing fields null and extra ones dropped.
    """
    paths = list_export_paths(spark, folder) if only is None else only
    names = (*EXPORT_FIELDS, "total") if with_total else EXPORT_FIELDS
    records = lines.scan_records(spark, paths, *_source_file_columns(spark, folder))
    # Unpack with a generator to keep the generated code for later cleaning small enough to compile.
    fields = F.inline_outer(
        F.array(F.from_csv("line_text", RAW_EXPORT_FIELDS, {"escape": '"'}))
    )
    return records.select("file_name", "file_year", fields).select(
        "file_name", "file_year", *names
    )


def has_total_column(header: str) -> bool:
    """Return whether the header has a total column immediately after the last band."""
    extra_fields = re.findall(FIELD_PATTERN, f"{header},")[len(EXPORT_FIELDS) :]
    return (
        bool(extra_fields)
        and extra_fields[0].replace('"', "").strip(" ") == TOTAL_HEADING
    )


def read_exports_by_layout(
    spark: SparkSession, folder: str, only: Sequence[str] | None = None
) -> DataFrame:
    """Read a folder with one scan per layout. ``total`` is null for files without that column."""
    paths = list_export_paths(spark, folder) if only is None else only
    paths_by_layout: dict[bool, list[str]] = {True: [], False: []}
    for path, header in zip(paths, lines.first_lines(spark, paths), strict=True):
        paths_by_layout[has_total_column(header.decode("utf-8-sig", "replace"))].append(
            path
        )
    return union_by_name(
        read_exports(spark, folder, group, with_total)
        for with_total, group in paths_by_layout.items()
    )


def read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder into ``file_name``, ``file_year``, 1-based ``line_no`` and ``line_text``.

    Large files are still read in parallel: each task numbers its own split, and the line counts of
    preceding splits are then added as an offset. Each part file is numbered separately.
    """
    file_columns = (
        *_source_file_columns(spark, folder),
        F.col("_metadata.file_path").alias("path"),
    )
    lines_df = checkpoint(
        lines.scan_lines(spark, list_export_paths(spark, folder), *file_columns)
    )
    cumulative_window = Window.partitionBy("path").orderBy("split")
    offsets_df = (
        lines_df.groupBy("path", "split")
        .agg(F.count("*").alias("lines"), F.max("serial").alias("last_serial"))
        .withColumn(
            "shift", F.sum("lines").over(cumulative_window) - F.col("last_serial")
        )
    )
    return skew_join(lines_df, offsets_df, ["path", "split"]).select(
        "file_name",
        "file_year",
        (F.col("serial") + F.col("shift")).alias("line_no"),
        "line_text",
    )


def _source_file_columns(spark: SparkSession, folder: str) -> list[Column]:
    """Return the ``file_name`` and ``file_year`` columns for a scan of files under ``folder``."""
    year_from_name = F.regexp_extract("_metadata.file_name", r"\A[0-9]{4}", 0).try_cast(
        "int"
    )
    error_message = F.concat(
        F.lit("Cannot tell which year this file is for: "), "_metadata.file_path"
    )
    year_from_partition = files.path_partition_value("file_year").try_cast("int")
    year = F.coalesce(year_from_partition, year_from_name, F.raise_error(error_message))
    return [
        files.delivered_file_name(spark, folder).alias("file_name"),
        year.alias("file_year"),
    ]
