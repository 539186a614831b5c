"""Edge-case tests for column expressions. The malformed text is synthetic."""

import math
import unicodedata
from datetime import date

import pytest
from pyspark.sql import functions as F

from faregate.analytics.markers import icon_order
from faregate.functions import dates, delimited, geo, names, text
from faregate.session import create_local_df


def fields_of(line, skip_spaces=False):
    return F.transform(delimited.split_fields(line, skip_spaces), delimited.unquote)


CASES = {
    "quotes": (
        text.strip_quotes,
        {'" 가 "': " 가 ", 'a""b': "ab", '""': "", None: None},
    ),
    "spaces": (text.trim_text, {" 가 나 ": "가 나", " \t가": "\t가", "  ": ""}),
    "commas": (text.strip_thousands, {"1,234,567": "1234567", ",": ""}),
    "white space": (
        text.strip_white_space,
        {"\t가 나\N{IDEOGRAPHIC SPACE}\n": "가 나"},
    ),
    "case": (
        lambda c: text.equals_ignoring_case(c, F.lit("É.lat(")),
        {"é.LAT(": True, "Éxlat(": False, "É.lat(s": False, None: None},
    ),
    "integers": (
        text.parse_integer,
        {" 150 ": 150, "0150": 150, "+7": 7, str(-(2**63)): -(2**63)}
        | dict.fromkeys(
            ["", "12x", "12.5", "1e3", "\t5", "5\n", "１２", "1,204", str(2**63), None]
        ),
    ),
    "decimals": (
        text.parse_decimal,
        {"37.5 ": 37.5, "-.5": -0.5, "5.": 5.0, "1E3": 1000.0, "7": 7.0}
        | dict.fromkeys(["NaN", "Infinity", "1d", "0x1p3", ".", "1e", ""]),
    ),
    "booleans": (
        text.parse_boolean,
        {"TRUE ": True, "false": False, "t": None, "1": None},
    ),
    "truthiness": (
        text.is_truthy,
        dict.fromkeys(["2015-01-01", " 7x", "0.5", "-1", "\t007", "+.01"], True)
        | dict.fromkeys(
            ["0000-00-00", "00-01", "", "날짜", '"2015"', "0.0.1", "0e5", "--1"], False
        ),
    ),
    "icons": (
        icon_order,
        {"CS2": 5, "MT1": 1, "BK9": 0, "SW8": 0, "cs2": 0, "": 0, None: 0},
    ),
    "fallbacks": (
        lambda c: text.first_non_empty(c, F.lit("a")),
        {"r": "r", " ": " ", "": "a", None: "a"},
    ),
    "dates": (
        dates.parse_service_date,
        dict.fromkeys(
            ["2016-02-29", "2016.02.29", "2016/02/29", "20160229"], date(2016, 2, 29)
        )
        | dict.fromkeys(
            ["2015-02-29", "2015-2-3", "2015-01.02", "0000-01-01", "2015-01-01 0", "x"]
        ),
    ),
    "own date format": (
        lambda c: dates.parse_date(c, "dd.MM.yyyy"),
        {"02.01.2017": date(2017, 1, 2)},
    ),
    "csv fields": (
        fields_of,
        {'1,"a,b","c""d",': ["1", "a,b", 'c"d', ""], " a , b": [" a ", " b"]},
    ),
    "csv fields after spaces": (
        lambda c: fields_of(c, True),
        {'1, \t가 , "1,2"': ["1", "\t가 ", "1,2"]},
    ),
    "matching names": (
        names.matching_name,
        {
            unicodedata.normalize("NFD", "가람역"): "가람",
            " Ab 나(임시)역": "ab나",
            "역역": "역",
            None: None,
        },
    ),
}


@pytest.mark.parametrize(("function", "cases"), CASES.values(), ids=CASES)
def test_text_expression(spark, function, cases):
    df = create_local_df(spark, [(value,) for value in cases], "value string")
    assert dict(df.select("value", function(F.col("value"))).collect()) == cases


def test_parse_date_rejects_incomplete_format(spark):
    with pytest.raises(ValueError, match="yyyy, MM and dd"):
        dates.parse_date(F.lit("2017-01"), "yyyy-MM")


def test_is_valid_point(spark):
    valid = [(37.5, 127.0), (0.0, 1.0), (-90.0, 180.0)]
    invalid = [
        (0.0, -0.0),
        (127.0, 37.5),
        (None, 1.0),
        (1.0, math.nan),
        (math.inf, 1.0),
    ]
    points_df = create_local_df(spark, valid + invalid, "lat double, lng double")
    actual = [row[0] for row in points_df.select(geo.is_valid_point()).collect()]
    assert actual == [True] * len(valid) + [False] * len(invalid)


def test_distance_handles_antimeridian_and_antipodal_points(spark):
    point_pairs = [
        (0.0, 179.5, 0.0, -179.5),
        (30.0, 20.0, -30.0, -160.0),
        (None, 1.0, 2.0, 3.0),
    ]
    df = create_local_df(spark, point_pairs, "a double, b double, c double, d double")
    antimeridian_m, antipodal_m, null_distance = (
        row[0] for row in df.select(geo.distance_m(*"abcd")).collect()
    )
    assert antimeridian_m == pytest.approx(math.radians(1) * geo.EARTH_RADIUS_M)
    assert antipodal_m == pytest.approx(math.pi * geo.EARTH_RADIUS_M)
    assert null_distance is None
