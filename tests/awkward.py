"""A small synthetic data set that covers the edge cases the table schemas allow.

It has deliberately malformed text, duplicate keys, a hot station key with a third of the rows, and
points near a pole and across the antimeridian as well as in a city.
"""

import math
import random
import unicodedata
from pathlib import Path

from faregate.schema import ALIGHTING, BAND_LABELS, BANDS, BOARDING, EXPORT_FIELDS
from tests.building import (
    HEADER,
    DEGREES_PER_METRE,
    day,
    make_timestamp,
    report,
    write_data_set,
)

DAYS = 70
STATIONS = [-5, 0, 1, 2, 3, 4, 5, 6, 7, 2**62]
# A cycle with a chord and a branch, a repeated stop and a stop without counts. Omits two stations.
ROUTE_STATIONS = [0, 1, 2, 2, 3, 60, 4, 0, 3, 5, 2**62, -5]
NAMES = [
    "가람",
    "가람역",
    "가람\t",
    unicodedata.normalize("NFD", "가람"),
    "나루(임시)",
    "나루터",
    "똠뷁",
    "Ab 나",
    "역",
    "",
    " ",
    "🚇길",
    "긴" * 255,
    None,
]
RAW_DATES = [
    *(f' "{day(n)}" ' for n in range(3)),
    *(
        "2017.01.02",
        "2017/01/03",
        "20170104",
        "2016-02-29",
        "2017-02-29",
        "2017-1-2",
        "0000-00-00",
    ),
    *(
        "0001-01-01",
        "2017-01-02 00:00",
        "\t2017-01-02",
        "2017-01.02",
        "00-01",
        "-.5",
        "0.0.1",
    ),
    *("날짜", "２０１７-01-02", "", "  ", None),
]
RAW_NUMBERS = [
    *(
        " 0150 ",
        "+7",
        "-3",
        "1,204",
        '"1,204"',
        '1"2',
        "12x",
        "7.5",
        "1e3",
        "１２",
        "\t5",
        "5\t",
    ),
    *("1 2", "9" * 19, "0" * 30 + "4", "\\N", "-", ",", '""', " , 5", "", " ", None),
]
CENTRES = [(37.55, 127.0), (37.55, 127.0), (-12.0, 180.0), (89.998, 10.0)]
BAD_POINTS = [
    (None, 127.0),
    (math.nan, 127.0),
    (37.5, math.inf),
    (0.0, 0.0),
    (127.0, 37.5),
]
CATEGORIES = ["CE7", "CE7", "CE7", "CS2", "ce7", "CE7 ", "", None]


def write_edge_case_data_set(folder: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    return write_data_set(
        folder,
        ridership=_generate_ridership(rng),
        ridership_staging=[
            (n, rng.choice([2016, 2017]), *_generate_raw_fields(rng))
            for n in range(400)
        ],
        ridership_edits=_generate_edits(rng),
        export_lines=_generate_export_lines(rng),
        coordinates=[
            (n, rng.choice([*STATIONS, *range(50, 90), *[None] * 9]), rng.choice(NAMES))
            + (rng.choice([1, 1, 1, 2, None]), *_generate_point(rng, 2500))
            for n in range(150)
        ],
        places=[
            (
                n,
                '"쉼터"\\\n🚇',
                rng.choice(CATEGORIES),
                rng.choice(["길 1", "", " ", None]),
            )
            + (rng.choice(["동 2", None]), None, "", *_generate_point(rng, 700))
            for n in range(600)
        ],
        map_actions=_generate_actions(rng),
        route_stops=[(1, 3 * n, station) for n, station in enumerate(ROUTE_STATIONS)]
        + [(2, n, station) for n, station in enumerate(STATIONS)],
        gate_days=[
            (day(n // 9), n % 9, 1, None if n % 31 == 0 else n % 13) for n in range(600)
        ]
        + [(None, 1, 1, 5), (day(0), None, 1, 5)] * 2,
        **_generate_uploads(),
    )


def _generate_ridership(rng: random.Random) -> list[dict]:
    def generate_row(
        station: int | None, day_offset: int | None, direction: str | None
    ) -> dict:
        counts = [
            rng.choice([rng.randrange(50)] * 12 + [0, 0, -4, None]) for _ in BANDS
        ]
        counts = rng.choice([counts] * 20 + [0, 0, None, 900])
        if station == 4:
            counts = 3
        return report(
            station,
            day_offset,
            counts,
            station_name=rng.choice(NAMES) if station in (0, 1, 2) else f"터{station}",
            direction=direction,
            total=rng.choice([None, 60, 0]),
            file_year=rng.choice([2015, 2016, 2017]),
            loaded_at=make_timestamp((day_offset or 0) // 5 + rng.choice([0, 0, 0, 3])),
        )

    rows = [
        generate_row(station, day_offset, direction)
        for station in STATIONS
        for day_offset in [*range(-365, -355), *range(DAYS)]
        for direction in (BOARDING, ALIGHTING)
        if station == 4 or rng.random() < 0.8
    ]
    directions = [BOARDING, ALIGHTING, "기타", f"{BOARDING} ", None]
    for _ in range(len(rows) // 2):
        day_offset = rng.choice([*range(DAYS), None])
        rows.append(
            generate_row(
                rng.choice([1] * 9 + [None]), day_offset, rng.choice(directions)
            )
        )
    rows += [
        {**row, "loaded_at": make_timestamp(99)}
        for row in rng.sample(rows, 40)
        if row["station_no"] != 4
    ]
    rng.shuffle(rows)
    return [
        *rows,
        *[generate_row(8, 0, BOARDING)] * 30,
        report(9, 0, None, station_name=None),
    ]


def _generate_raw_fields(rng: random.Random) -> list[str | None]:
    def sample_value(default: object, edge_cases: list) -> str | None:
        return rng.choice(edge_cases) if rng.random() < 0.3 else str(default)

    return [
        sample_value(day(rng.randrange(DAYS + 9)), RAW_DATES),
        sample_value(rng.choice(STATIONS), RAW_NUMBERS),
        sample_value("가람", [*NAMES, '" 가, 람 "', "긴" * 256]),
        sample_value(BOARDING, [f'"{ALIGHTING}"', " ", "\t", None]),
        *(sample_value(3, RAW_NUMBERS) for _ in range(len(BANDS) + 1)),
    ]


def _generate_export_lines(rng: random.Random) -> list[tuple]:
    def format_csv_field(value: str | None) -> str:
        text = value or ""
        needs_quotes = '"' in text or "," in text or rng.random() < 0.2
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    def generate_line() -> str:
        num_fields = rng.choice([len(EXPORT_FIELDS)] * 5 + [25] * 5 + [1, 4, 23, 27])
        record = ",".join(
            map(format_csv_field, [*_generate_raw_fields(rng), "8", "9"][:num_fields])
        )
        return rng.choice(
            [record] * 25 + ["", "   ", "\t", ",,,", '""', "# 끝", HEADER]
        )

    headers = {
        ("2015.csv", 2015): f'{HEADER}," 합계 "',
        ("b+ [1]%20.csv", 2015): HEADER,
        ("007", 2016): f"{HEADER},비고,합계",
        ("_머리 없음.csv", 2017): None,
        ("blank=header.csv", 2017): " ",
    }
    lines = [
        (*file_key, line_no, generate_line())
        for file_key in headers
        for line_no in range(2, 70)
    ]
    lines += [
        (*file_key, 1, header)
        for file_key, header in headers.items()
        if header is not None
    ]
    rng.shuffle(lines)
    return [*lines, ("only header.csv", 2016, 1, HEADER)]


def _generate_edits(rng: random.Random) -> list[tuple]:
    return [
        (
            edit_id,
            rng.choice(["set"] * 25 + ["delete", "SET"]),
            rng.choice([*map(day, (-360, 0, 1, 2, 40, 500)), None]),
            rng.choice([1, 1, 2, 3, None]),
            rng.choice([BOARDING, BOARDING, ALIGHTING, None]),
            rng.choice([*BAND_LABELS[:2], BAND_LABELS[-1], "24~25", None]),
            rng.choice([edit_id, None]),
            make_timestamp(rng.randrange(20)),
        )
        for edit_id in range(500)
    ]


def _generate_point(
    rng: random.Random, spread_m: float
) -> tuple[float | None, float | None]:
    lat, lng = rng.choice(CENTRES)
    if rng.random() < 0.15:
        return rng.choice(
            [*BAD_POINTS, (37.5, 126.9), (37.5, 126.9), (0.0, 5.0), (90.0, 0.0)]
        )
    lng += (
        rng.uniform(-spread_m, spread_m)
        * DEGREES_PER_METRE
        / math.cos(math.radians(lat))
    )
    lat += rng.uniform(-spread_m, spread_m) * DEGREES_PER_METRE
    return min(lat, 180 - lat), (lng + 180) % 360 - 180


def _generate_actions(rng: random.Random) -> list[tuple]:
    fixed_viewports = [
        (37.5, 126.9, 37.6, 127.1),
        (37.5, 126.9, 37.5, 126.9),
        (-math.inf, -math.inf, math.inf, math.inf),
        (-13.0, 179.0, -11.0, -179.0),
        (38.0, 126.0, 37.0, 128.0),
        (37.0, 126.0, math.nan, 128.0),
        (37.0, None, 38.0, 128.0),
    ]

    def generate_action(action_id: int) -> tuple:
        south = 37.54 + rng.random() / 100
        west = 126.99 + rng.random() / 100
        return (
            action_id,
            rng.choice([7] * 10 + [*range(20), 2**40]),
            make_timestamp(rng.randrange(40)),
            rng.choice(["move", "category", "category", "marker", "zoom"]),
            *rng.choice(
                [*fixed_viewports, *[(south, west, south + 0.01, west + 0.01)] * 7]
            ),
            rng.choice(CATEGORIES),
            rng.choice([1, 1, rng.randrange(700), None]),
            make_timestamp(rng.randrange(40)),
        )

    actions = [generate_action(action_id) for action_id in range(700)]
    return actions + rng.choices(actions, k=100)


def _generate_uploads() -> dict[str, list]:
    default_mapping = [("no", "station_no"), ("y", "lat"), ("x", "lng")]
    lines_by_file = {
        "main.csv": [
            '"번호", 이름\t,a.위도,경도 ,열림,비고',
            '1, 똠뷁 ,37.5, "127.0", TRUE ,"a,b"',
            '"1,204","가 ""람""",3.75e1,.5,false,' + '"' + '긴""' * 3000 + '"',
            "x2,\t탭,NaN,1e999,,7,extra",
            b"3,bad \xff byte \xb0,1,2",
            '2 ,"",,',
            "4",
            "",
            "   ",
        ],
        "swapped 1+1.csv": [
            "station_no,lat,lng,depth",
            "1,127.0,37.5,5",
            "1,127.0,37.5,5",
        ],
        "digits.csv": ["no,name", "5,007", "6,12"],
        "empty.csv": ["no,y,x"],
        "same header.csv": ["no,y, y,x,", "1,2,3,4,5"],
        "twice.csv": ["no,y,x", "1,2,3"],
        "no target.csv": ["no,y,x", "1,2,3"],
        "no source.csv": ["no,y,x", "1,2,3"],
        "a..b.csv": ["no,y,x", "1,2,3"],
        "unlisted.csv": ["no,y,x", "9" * 20 + ",2,3"],
    }
    manifest = {
        "main.csv": [
            ("번호", "station_no"),
            ("이름", "station_name"),
            ("a.위도", "lat"),
            ("경도", "lng"),
        ],
        "swapped 1+1.csv": [
            ("station_no",) * 2,
            ("lat", "lng"),
            ("lng", "lat"),
            ("depth", "깊이.m"),
        ],
        "digits.csv": [("no", "station_no"), ("name", "station_name")],
        "twice.csv": [("y", "lat"), ("x", "LAT")],
        "no target.csv": [("y", None)],
        "no source.csv": [(None, "lat")],
        **dict.fromkeys(
            ["empty.csv", "same header.csv", "a..b.csv", "/main.csv", "gone.csv"],
            default_mapping,
        ),
    }
    encoded_files = {
        name: [
            line if isinstance(line, bytes) else line.encode("cp949") for line in lines
        ]
        for name, lines in lines_by_file.items()
    }
    data_lines = [
        (name, line) for name, lines in encoded_files.items() for line in lines[1:]
    ]
    return {
        "upload_files": [(name, lines[0]) for name, lines in encoded_files.items()],
        "upload_lines": [
            (n * 10**12, *line)
            for n, line in enumerate([*data_lines, ("gone.csv", b"1")], -3)
        ],
        "upload_manifest": list(manifest.items()),
    }
