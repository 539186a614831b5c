"""Helpers for building small test inputs. All names, numbers and coordinates are synthetic."""

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from faregate.schema import BAND_LABELS, BANDS, BOARDING, TABLE_SCHEMAS

MONDAY = date(2017, 1, 2)
HEADER = ",".join(["날짜", "역번호", "역명", "구분", *BAND_LABELS])
DEGREES_PER_METRE = math.degrees(1 / 6_371_000)


def day(number: int) -> date:
    return MONDAY + timedelta(days=number)


def make_timestamp(minutes: float) -> datetime:
    return datetime(2017, 6, 1) + timedelta(minutes=minutes)


def report(
    station: int | None = 1, on: int | None = 0, counts: object = 1, **fields: object
) -> dict:
    """Build a ridership row. ``counts`` is one value for all bands, or a list to pad with zeros."""
    band_values = (
        [*counts, *[0] * len(BANDS)]
        if isinstance(counts, list)
        else [counts] * len(BANDS)
    )
    return {
        "service_date": None if on is None else day(on),
        "station_no": station,
        "station_name": f"역{station}",
        "direction": BOARDING,
        **dict(zip(BANDS, band_values, strict=False)),
        "file_year": 2017,
        "loaded_at": make_timestamp(0),
        **fields,
    }


def make_export_line(*fields: str, width: int = 24) -> str:
    """Build a CSV line from the given fields, padded to ``width`` with counts of 1."""
    return ",".join([*fields, *["1"] * width][:width])


def make_arrow_table(table_name: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Build an Arrow table with the named table's schema. Missing columns are null."""
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
    records = [
        r if isinstance(r, Mapping) else dict(zip(schema.names, r, strict=False))
        for r in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows),
        StructType.fromDDL(TABLE_SCHEMAS[table_name]),
    )


def write_data_set(folder: Path, **tables: Iterable[Mapping | Sequence]) -> str:
    """Write a data set as Parquet files. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def write_lines(
    path: Path, lines: Iterable[str | bytes], encoding: str = "utf-8"
) -> Path:
    path.parent.mkdir(parents=True, exist_ok=True)
    encoded_lines = (
        line if isinstance(line, bytes) else line.encode(encoding) for line in lines
    )
    path.write_bytes(b"".join(line + b"\r\n" for line in encoded_lines))
    return path
