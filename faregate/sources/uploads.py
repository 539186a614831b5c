"""Readers for uploaded coordinate files: CP949-encoded CSVs, each with its own schema.

A manifest lists the files to load and their source-to-target column mappings. It is a
DataFrame of ``file_name`` and ``mappings``, an array of ``(source_col, target_col)``.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faregate.functions.delimited import split_fields, unquote
from faregate.functions.text import (
    empty_to_null,
    equals_ignoring_case,
    is_blank,
    strip_white_space,
)
from faregate.operators.skew import skew_join
from faregate.schema import TABLE_SCHEMAS
from faregate.scratch import checkpoint
from faregate.session import session_settings, create_local_df
from faregate.sources import files
from faregate.sources.lines import first_lines, scan_records

logger = logging.getLogger(__name__)

# Java's name for Windows code page 949. Its "cp949" and "EUC-KR" lack 8,822 Hangul syllables.
UPLOAD_CHARSET = "MS949"
STATUS_OK = "ok"

# Spark reads these configs when it resolves `decode`, so they are only needed during analysis.
_LENIENT_DECODING = {
    "spark.sql.legacy.javaCharsets": "true",
    "spark.sql.legacy.codingErrorAction": "true",
}
_REPLACEMENT_CHARACTER = "\ufffd"


@dataclass(frozen=True)
class MappedFiles:
    """The mapped columns as strings, the loaded file names, and the reasons others were skipped."""

    rows: DataFrame
    loaded: list[str]
    passed_over: dict[str, str]


def manifest_from_request(spark: SparkSession, request: Mapping) -> DataFrame:
    """Build a manifest from ``{"file": {name: [{"source_col": ..., "target_col": ...}]}}``."""
    return create_local_df(
        spark, list(request["file"].items()), TABLE_SCHEMAS["upload_manifest"]
    )


def read_headers(
    spark: SparkSession, paths_by_file: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return ``file_name`` and ``header_bytes`` for each delivered file, using its first part."""
    headers = first_lines(spark, [paths[0] for paths in paths_by_file.values()])
    return create_local_df(
        spark,
        list(zip(paths_by_file, headers, strict=True)),
        TABLE_SCHEMAS["upload_files"],
    )


def read_lines(
    spark: SparkSession, folder: str, paths_by_file: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return ``file_name`` and ``line_bytes`` for each line, skipping headers and blank lines."""
    paths = [path for part_paths in paths_by_file.values() for path in part_paths]
    records_df = scan_records(
        spark, paths, files.delivered_file_name(spark, folder).alias("file_name")
    )
    return records_df.selectExpr("file_name", "binary(line_text) AS line_bytes")


def decode(
    df: DataFrame, input_col: str, output_col: str, charset: str = UPLOAD_CHARSET
) -> DataFrame:
    """Decode a binary column into ``output_col``. Undecodable bytes become U+FFFD."""
    # Java maps unassigned codes to the Unicode Private Use Area.
    text = F.regexp_replace(
        F.decode(input_col, charset), r"[\uE000-\uF8FF]", _REPLACEMENT_CHARACTER
    )
    with session_settings(df.sparkSession, _LENIENT_DECODING):
        return df.withColumn(output_col, text)


def has_decoding_errors(decoded: Column) -> Column:
    """Return whether decoded text came from bytes that are not valid CP949."""
    return decoded.contains(_REPLACEMENT_CHARACTER)


def parse_headers(headers_df: DataFrame) -> DataFrame:
    """Parse each file's header into raw ``headings`` and whitespace-trimmed ``columns``."""
    headings = F.transform(split_fields("header", skip_spaces=True), unquote)
    return (
        decode(headers_df, "header_bytes", "header")
        .select("file_name", headings.alias("headings"))
        .withColumn("columns", F.transform("headings", strip_white_space))
    )


def drop_blank_lines(lines_df: DataFrame) -> DataFrame:
    """Drop lines that are empty or contain only spaces."""
    return lines_df.filter(~is_blank(F.col("line_bytes").cast("string")))


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Return ``file_name`` and the ``fields`` array for each non-blank line."""
    decoded_df = decode(drop_blank_lines(lines_df), "line_bytes", "line")
    return decoded_df.select(
        "file_name", split_fields("line", skip_spaces=True).alias("fields")
    )


def field_value(position: Column | int) -> Column:
    """Return the value at a zero-based position in ``fields``, or null if missing or empty."""
    return empty_to_null(unquote(F.get("fields", position)))


def parse_file_as_strings(
    lines_df: DataFrame, file_name: str, columns: Sequence[str]
) -> DataFrame:
    """Parse one file's lines into string columns with the given names."""
    records_df = parse_lines(lines_df.filter(F.col("file_name") == file_name))
    return records_df.select(
        *(field_value(i).alias(name) for i, name in enumerate(columns))
    )


def check_manifest(manifest_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Validate a manifest against the file headers.

    Returns one row per file in either input, with its ``mappings``, ``columns`` and ``status``.
    The status is the first validation failure, or ``ok`` if the file can be loaded.
    """
    file_name = F.col("file_name")

    def has_invalid_source(mapping: Column) -> Column:
        return (
            F.size(F.filter("columns", lambda column: column == mapping.source_col))
            != 1
        )

    def is_invalid_target(target: Column) -> Column:
        matches = F.filter(
            "mappings.target_col", lambda other: equals_ignoring_case(other, target)
        )
        return F.size(matches) != 1

    status = (
        F.when(F.col("mappings").isNull(), "unlisted")
        .when(file_name.startswith("/") | file_name.contains(".."), "unsafe_name")
        .when(F.col("columns").isNull(), "missing_file")
        .when(F.exists("mappings", has_invalid_source), "unknown_column")
        .when(F.exists("mappings.target_col", is_invalid_target), "bad_target")
        .otherwise(STATUS_OK)
    )
    entries_df = manifest_df.join(parse_headers(headers_df), "file_name", "full")
    return entries_df.select("file_name", status.alias("status"), "mappings", "columns")


def read_mapped_files(
    spark: SparkSession, folder: str, manifest_df: DataFrame
) -> MappedFiles:
    """Read the files listed in a manifest, selecting and renaming the mapped columns.

    All files are parsed in a single scan and checkpointed to shared storage. Target names are
    case-insensitive, and a target that a file does not map is null in that file's rows.
    """
    listed_files = {row.file_name for row in manifest_df.select("file_name").collect()}
    delivered_files = files.list_delivered_files(spark, folder)
    paths_by_file = {
        name: paths for name, paths in delivered_files.items() if name in listed_files
    }
    entries = sorted(
        check_manifest(manifest_df, read_headers(spark, paths_by_file)).collect()
    )
    valid_entries = [entry for entry in entries if entry.status == STATUS_OK]
    skip_reasons = {
        entry.file_name: entry.status for entry in entries if entry.status != STATUS_OK
    }
    for name, reason in skip_reasons.items():
        logger.warning("Not loading %s: %s", name, reason)

    layouts = {
        entry.file_name: {
            target: entry.columns.index(source) for source, target in entry.mappings
        }
        for entry in valid_entries
    }
    lines_df = read_lines(
        spark, folder, {e.file_name: paths_by_file[e.file_name] for e in valid_entries}
    )
    mapped_df = checkpoint(union_files(lines_df, layouts))
    return MappedFiles(mapped_df, list(layouts), skip_reasons)


def union_files(
    lines_df: DataFrame, layouts: Mapping[str, Mapping[str, int]]
) -> DataFrame:
    """Union files into string columns in a single scan, given each file's column positions.

    Column names are matched case-insensitively. Columns missing from a file are filled with null.
    """
    canonical_names: dict[str, str] = {}
    positions_by_file = {
        file_name: {
            canonical_names.setdefault(name.lower(), name): pos
            for name, pos in layout.items()
        }
        for file_name, layout in layouts.items()
    }
    columns = list(canonical_names.values())
    lookup_df = create_local_df(
        lines_df.sparkSession,
        [
            (file_name, [positions.get(name) for name in columns])
            for file_name, positions in positions_by_file.items()
        ],
        "file_name string, positions array<int>",
    )
    return skew_join(parse_lines(lines_df), lookup_df, ["file_name"]).select(
        *(
            field_value(F.col("positions")[i]).alias(name)
            for i, name in enumerate(columns)
        )
    )
