"""Tests for selecting, renaming and casting columns, and formatting rows for the map."""

import json
import math

import pytest

from faregate.analytics import markers
from faregate.operators import columns
from faregate.plans.markers import json_records
from faregate.session import create_local_df
from tests.building import read_rows
from tests.comparing import assert_same_rows


@pytest.fixture
def table(spark):
    return create_local_df(spark, [(1, 2, 3)], "a int, b int, c int").toDF(
        " a", "b\t", "x.`y"
    )


def test_rename_mapped_swaps_columns_and_treats_names_literally(table):
    mapping = [("x.`y", "z"), ("a", "b"), ("b", "a")]
    renamed_df = columns.rename_mapped(columns.trim_headers(table), mapping)
    assert list(renamed_df.first().asDict().items()) == [("z", 3), ("b", 1), ("a", 2)]


@pytest.mark.parametrize("mapping", [[("A", "a")], [("a", "lat"), ("b", "LAT")]])
def test_rename_mapped_rejects_unknown_source_or_duplicate_target(table, mapping):
    with pytest.raises(ValueError, match="sources|targets"):
        columns.rename_mapped(columns.trim_headers(table), mapping)


def test_deduplicate_column_names():
    assert columns.deduplicate_column_names(["a", "a_3", "A", ""]) == [
        "a",
        "a_3",
        "A_3_3",
        "column_4",
    ]


def test_union_by_name_fills_missing_columns_with_nulls(spark):
    df = create_local_df(spark, [(1, 9)], "h05 int, total int")
    union_df = columns.union_by_name([df, df.drop("total")])
    assert_same_rows(union_df, [(1, 9), (1, None)])


def test_markers_preserve_titles_and_assign_unique_ids_to_duplicates(spark):
    rows = [("b", "x", 1.0, 2.0), ("a", "y", math.nan, 2.0), ("b", "x", 1.0, 2.0)]
    locations_df = create_local_df(
        spark, rows, "title string, station_name string, lat double, lng double"
    )
    markers_df = markers.to_markers(locations_df).select("id", "title", "lat")
    assert_same_rows(
        markers_df,
        [("subway-0", "a", None), ("subway-1", "b", 1.0), ("subway-2", "b", 1.0)],
    )
    assert_same_rows(
        markers.lookup_markers(markers_df, ["subway-0", "other"]),
        [("subway-0", "a", None)],
    )


def test_json_records_round_trip(spark, any_dir):
    def to_row_values(record):
        point = {
            name: float(record[name])
            for name in ("lat", "lng")
            if record[name] is not None
        }
        return (record | point).values()

    records = (json.loads(row.record) for row in json_records(spark, any_dir).collect())
    assert_same_rows(
        map(to_row_values, records),
        (row.values() for row in read_rows(any_dir, "places")),
    )
