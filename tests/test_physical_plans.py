"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest
from faregate.operators.cleaning import clean_fields
from faregate.plans.catalog import all_queries
from faregate.plans.loading import restore_export_files
from faregate.session import session_settings
from faregate.sources.dataset import read_table
from faregate.sources.exports import read_exports
from faregate.sources.tables import create_scratch_table

# The JVM does not JIT-compile methods above this size, so larger generated methods run much slower.
JIT_LIMIT_BYTES = 8000


@pytest.fixture
def explain(spark, capsys):
    def capture_plan(df, mode="simple"):
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def plan(spark, awkward_dir, explain, monkeypatch):
    """Return a function that captures the plans of a query's checkpoints and final result."""
    checkpoint_plans = []
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_spy(df):
        checkpoint_plans.append(explain(df))
        return original_checkpoint(df)

    def capture_query_plans(name):
        result_df = all_queries()[name](spark, awkward_dir)
        return "".join([*checkpoint_plans, explain(result_df)])

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_spy)
    return capture_query_plans


def count_shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


def test_load_has_no_shuffle_and_stays_under_jit_limit(spark, awkward_dir, explain):
    df = clean_fields(
        read_exports(spark, restore_export_files(spark, awkward_dir), with_total=True)
    )
    assert count_shuffles(explain(df)) == 0
    generated_code = explain(df.sortWithinPartitions("file_year"), "codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code)))
        < JIT_LIMIT_BYTES
    )


def test_reading_one_year_prunes_other_partitions(spark, awkward_dir, explain):
    table = create_scratch_table(read_table(spark, awkward_dir, "ridership"))
    assert re.search(
        r"PartitionFilters: \[.*file_year#\d+ = 2016", explain(table.read([2016]))
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("reporting_gaps", "ReadSchema: struct<service_date:date,station_no:bigint>"),
        ("viewport_markers", "GreaterThanOrEqual(lat,37.5)"),
        ("marker_click_details", "EqualTo(kind,marker)"),
        ("busiest_stations", "10, Partial"),
    ],
)
def test_projections_filters_and_limits_are_pushed_down(plan, name, expected):
    assert expected in plan(name)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name",
    [
        "nearest_station",
        "station_catchment",
        "viewport_marker_counts",
        "category_search_in_view",
        "neighbour_correlation",
        "coordinate_name_match",
        "ridership_concentration",
        "marker_projection",
        "place_density_clusters",
        "approx_similar_stations",
        "works_diversion",
        "route_section_loads",
        "unusual_day_shapes",
    ],
)
def test_plan_has_no_cross_join_single_partition_or_python_udf(plan, name):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|SinglePartition|BatchEvalPython", plan(name)
    )
