"""Compare the upload queries against Python's built-in CP949 codec and CSV reader."""

import csv
import json
import math
import re
from collections import Counter, defaultdict

import pytest

from faregate.jobs import upload_intake
from faregate.sources import uploads
from faregate.sources.dataset import read_tables
from tests.building import make_df, read_rows, write_lines
from tests.comparing import assert_same_rows


def parse_csv_line(line: bytes) -> list[str]:
    return next(csv.reader([line.decode("cp949", "replace")], skipinitialspace=True))


def integer(value: str | None) -> int | None:
    digits = (value or "").replace(",", "").strip(" ")
    return (
        int(digits)
        if re.fullmatch("[+-]?[0-9]+", digits) and abs(int(digits)) < 2**63
        else None
    )


def decimal(value: str | None) -> float | None:
    digits = (value or "").replace(",", "").strip(" ")
    try:
        return float(digits) if set(digits) <= set("0123456789+-.eE") else None
    except ValueError:
        return None


def boolean(value: str | None) -> bool | None:
    return {"true": True, "false": False}.get((value or "").strip(" ").lower())


def finite_or_none(number: float | None) -> float | None:
    return number if number is not None and math.isfinite(number) else None


PARSERS_BY_TYPE = {
    "bigint": integer,
    "double": decimal,
    "boolean": boolean,
    "string": lambda value: value,
}


def infer_column_type(values) -> str:
    non_empty_values = [value for value in values if value]
    compatible_types = (
        dtype
        for dtype, parse in PARSERS_BY_TYPE.items()
        if None not in map(parse, non_empty_values)
    )
    return next(compatible_types) if non_empty_values else "string"


def cast_records(records: list[dict], columns: list[str]) -> list[list]:
    parsers = {
        name: PARSERS_BY_TYPE[infer_column_type(record.get(name) for record in records)]
        for name in columns
    }
    return [
        [parse(record.get(name)) for name, parse in parsers.items()]
        for record in records
    ]


class ReferenceUpload:
    """Pure-Python reference implementation that parses a dataset's upload tables line by line."""

    def __init__(self, data_dir: str):
        self.manifest = {
            row["file_name"]: [
                (m["source_col"], m["target_col"]) for m in row["mappings"]
            ]
            for row in read_rows(data_dir, "upload_manifest")
        }
        self.headers = {
            row["file_name"]: [
                name.strip() for name in parse_csv_line(row["header_bytes"])
            ]
            for row in read_rows(data_dir, "upload_files")
        }
        self.lines = defaultdict(list)
        for row in read_rows(data_dir, "upload_lines"):
            if row["line_bytes"].strip(b" "):
                self.lines[row["file_name"]].append(
                    parse_csv_line(row["line_bytes"]) + [None] * 9
                )

    def status(self, file_name: str) -> str:
        if file_name not in self.manifest:
            return "unlisted"
        if file_name.startswith("/") or ".." in file_name:
            return "unsafe_name"
        if file_name not in self.headers:
            return "missing_file"
        if any(
            self.headers[file_name].count(source) != 1
            for source, _ in self.manifest[file_name]
        ):
            return "unknown_column"
        targets = {
            target.lower()
            for _, target in self.manifest[file_name]
            if target is not None
        }
        return "ok" if len(targets) == len(self.manifest[file_name]) else "bad_target"

    def mapped(self, use_target_names: bool = True) -> list[dict]:
        return [
            {
                mapping[use_target_names]: line[
                    self.headers[file_name].index(mapping[0])
                ]
                or None
                for mapping in mappings
            }
            for file_name, mappings in self.manifest.items()
            if self.status(file_name) == "ok"
            for line in self.lines[file_name]
        ]

    def stacked(self) -> list[dict]:
        records = []
        for file_name, header in self.headers.items():
            columns = [
                (
                    column
                    if column and column not in header[:i]
                    else f"{column or 'column'}_{i + 1}"
                )
                for i, column in enumerate(header)
            ]
            for line in self.lines[file_name]:
                records.append(
                    {column: line[i] or None for i, column in enumerate(columns)}
                )
        return records

    def coordinates(self) -> list[tuple]:
        return [
            (integer(row.get("station_no")), row.get("station_name"))
            + (
                finite_or_none(decimal(row.get("lat"))),
                finite_or_none(decimal(row.get("lng"))),
            )
            for row in self.mapped()
        ]


COORDINATE_COLUMNS = [
    ("station_no", "bigint"),
    ("station_name", "string"),
    ("lat", "double"),
    ("lng", "double"),
]


def decode_line(line_id: int, file_name: str, line_bytes: bytes) -> tuple:
    try:
        return line_id, file_name, line_bytes.decode("cp949"), False
    except UnicodeDecodeError:
        return line_id, file_name, None, True


def test_transcode_matches_python_codec_for_all_byte_pairs(spark, tmp_path):
    # Synthetic lines, about half of which are intentionally invalid CP949.
    byte_pairs = [
        bytes([lead, trail]) for lead in range(127, 256) for trail in range(32, 256)
    ]
    lines = [
        (line_id, "all.csv", line)
        for line_id, line in enumerate([*byte_pairs, b"cut \xb0"])
    ]
    text_dir = tmp_path / "text"
    quarantine_dir = str(tmp_path / "quarantine")
    result_df = upload_intake.transcode(
        make_df(spark, "upload_lines", lines), str(text_dir), quarantine_dir
    )
    assert_same_rows(result_df, (decode_line(*line) for line in lines))

    reencoded_output = b"".join(
        path.read_text("utf-8").encode("cp949") for path in text_dir.rglob("part-*")
    )
    quarantined_lines = [
        row.line_bytes for row in spark.read.parquet(quarantine_dir).collect()
    ]
    assert Counter(reencoded_output.splitlines() + quarantined_lines) == Counter(
        line for *_, line in lines
    )


def test_typed_files_preserve_commas_in_string_columns(spark, awkward_dir, tmp_path):
    upload_dfs = read_tables(spark, awkward_dir, "upload_files", "upload_lines")
    upload_intake.write_typed_files(*upload_dfs, str(tmp_path))
    result_df = spark.read.parquet(
        upload_intake.typed_file_path(str(tmp_path), "main.csv")
    )
    assert ("1", "똠뷁 ", "37.5", 127.0, True, "a,b") in result_df.collect()


@pytest.fixture
def folder(tmp_path):
    lines = [
        "번호, 이름 ,위도,경도,깊이",
        '1, 똠뷁,37.5,127.0, "1,200"',
        "",
        "2,가람,37.6,127.1,7",
    ]
    return str(write_lines(tmp_path / "uploads" / "역 [1].csv", lines, "cp949").parent)


def build_manifest(spark, *file_names):
    column_map = {
        "번호": "station_no",
        "이름": "station_name",
        "위도": "LAT",
        "경도": "lng",
        "깊이": "depth",
    }
    mappings = [
        {"source_col": source, "target_col": target}
        for source, target in column_map.items()
    ]
    return uploads.manifest_from_request(
        spark, {"file": dict.fromkeys(file_names, mappings)}
    )


def test_read_handles_embedded_newlines_and_undecodable_bytes(spark, tmp_path):
    # The byte sequence C9 A1 simulates corruption: it is unassigned in CP949.
    lines = [
        "번호,이름,위도,경도,깊이",
        '2,"P\nQ",37.5,127.0',
        b"3,\xc9\xa1,37.6",
        "\t",
    ]
    write_lines(tmp_path / "a.csv", lines, "cp949")
    result_df = uploads.read_mapped_files(
        spark, str(tmp_path), build_manifest(spark, "a.csv")
    ).rows
    assert_same_rows(
        result_df.select("station_no", "station_name", "lat"),
        [("2", "P\nQ", "37.5"), ("3", "\ufffd", "37.6"), ("\t", None, None)],
    )
