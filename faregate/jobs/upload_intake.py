"""Validation and conversion of uploaded files with arbitrary schemas.

These jobs take the files as two DataFrames: ``file_name`` with ``header_bytes``, and ``file_name``
with ``line_bytes``. :mod:`faregate.sources.uploads` reads both from a folder.
"""

from concurrent.futures import ThreadPoolExecutor
from itertools import groupby
from urllib.parse import quote

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from faregate.functions.delimited import unquote
from faregate.operators.columns import deduplicate_column_names
from faregate.operators.inference import apply_types, summarize_values
from faregate.scratch import checkpoint, scratch_folder
from faregate.sources import uploads
from faregate.sources.dataset import write_parquet

_CONCURRENT_WRITES = 4


def validate_manifest(
    manifest: DataFrame, headers: DataFrame, lines: DataFrame
) -> DataFrame:
    """Report whether each listed or uploaded file can be loaded, before anything is written."""
    line_counts = (
        uploads.drop_blank_lines(lines)
        .groupBy("file_name")
        .agg(F.count("*").alias("data_lines"))
    )
    return (
        uploads.check_manifest(manifest, headers)
        .join(line_counts, "file_name", "left")
        .fillna({"data_lines": 0})
        .select(
            "file_name",
            "status",
            F.array_size("mappings").alias("mapped_columns"),
            "data_lines",
        )
    )


def transcode(lines: DataFrame, text_folder: str, quarantine_folder: str) -> DataFrame:
    """Write CP949 lines as UTF-8 per source file, and quarantine corrupt lines with their bytes.

    Returns every line with ``line_text``, which is null where ``damaged`` is true.
    """
    decoded = uploads.decode(lines, "line_bytes", "line_text")
    flagged_lines = decoded.withColumn(
        "damaged", uploads.has_decoding_errors(F.col("line_text"))
    )
    valid_lines = flagged_lines.filter("NOT damaged").select("file_name", "line_text")
    valid_lines.write.partitionBy("file_name").text(text_folder)
    flagged_lines.filter("damaged").select(*lines.columns).write.parquet(
        quarantine_folder
    )
    valid_text = F.when(~F.col("damaged"), F.col("line_text"))
    return flagged_lines.withColumn("line_text", valid_text).drop("line_bytes")


def infer_column_types(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Infer each file's column types from all values in a single pass."""
    column_key = ["file_name", "position"]
    values = (
        uploads.parse_lines(lines)
        .select("file_name", F.posexplode_outer("fields").alias("position", "field"))
        .withColumn("value", unquote(F.col("field")))
    )
    return (
        uploads.parse_headers(headers)
        .select("file_name", F.posexplode("columns").alias("position", "column_name"))
        .join(summarize_values(values, column_key), column_key, "left")
        .fillna({"inferred_type": "string", "value_count": 0})
        .withColumn("column_no", F.col("position") + 1)
        .select("file_name", "column_no", "column_name", "inferred_type", "value_count")
    )


def write_typed_files(headers: DataFrame, lines: DataFrame, folder: str) -> DataFrame:
    """Write each file as a Parquet table with its inferred types, and return those types."""
    column_types = checkpoint(infer_column_types(headers, lines))
    # Partition the lines by file once, so that each write scans only its own partition.
    keyed_lines = lines.select(
        "file_name", "line_bytes", F.xxhash64("file_name").alias("file_key")
    )
    partitioned_lines = write_parquet(
        keyed_lines, scratch_folder(lines.sparkSession, "lines"), "file_key"
    )

    @inheritable_thread_target(lines.sparkSession)
    def write_file(columns: list[Row]) -> None:
        file_name = columns[0].file_name
        names = deduplicate_column_names(column.column_name for column in columns)
        file_lines = partitioned_lines.filter(
            F.col("file_key") == F.xxhash64(F.lit(file_name))
        )
        raw_rows = uploads.parse_file_as_strings(file_lines, file_name, names)
        inferred_types = {
            name: c.inferred_type for name, c in zip(names, columns, strict=True)
        }
        apply_types(raw_rows, inferred_types).write.parquet(
            typed_file_path(folder, file_name)
        )

    columns_by_file = groupby(
        sorted(column_types.collect()), lambda column: column.file_name
    )
    with ThreadPoolExecutor(_CONCURRENT_WRITES) as pool:
        list(pool.map(write_file, [list(columns) for _, columns in columns_by_file]))
    return column_types


def typed_file_path(folder: str, file_name: str) -> str:
    """Return a file's :func:`write_typed_files` output path, escaped to prevent path traversal."""
    return f"{folder}/table-{quote(file_name, safe='')}"
