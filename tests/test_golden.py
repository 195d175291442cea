"""A small hand-checked fixture covering year ends, a leap day, a missing day,
threshold edges, NULL measures, a shared station and an unlinked station."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from stationlens.plans import analyses, cleaning
from stationlens.tables import MEASURES

D = dt.date
HEADER = ["station", "time", "tmax", "tmin", "rhum", "prcp", "snwd", "wspd", "tsun"]
# Made-up observation lines for the test.
LINES = """\
00001,2019-12-30,5.0,-1.0,95,0.0,0,4.9,300
00001,2019-12-31,6.0,-2.0,96,1.0,2,0.0,299
00001,2020-01-01,,,97,,3,1.0,
00001,2020-01-02,7.0,-3.0,98,0.0,,,400
00001,2020-01-04,7.0,0.0,,0.0,1,2.0,500
A0002,2020-02-28,9.0,1.0,94,1.1,0,1.0,300
A0002,2020-02-29,8.0,-3.0,95,0.5,0,5.0,301
A0002,2020-03-01,4.0,2.0,,2.0,0,1.0,600
00003,2020-01-01,1.0,-9.0,99,,,4.0,
99999,2020-01-01,50.0,-50.0,100,0.0,9,0.0,900"""


@pytest.fixture(scope="module")
def tables(spark):
    stamp = dt.datetime(2026, 1, 1, 12, 0, 0)
    rows = []
    for i, line in enumerate(LINES.splitlines()):
        cells = dict(zip(HEADER, [c if c != "" else None for c in line.split(",")]))
        rows.append(("weather_result/x/output-x-2010-2019.csv", i + 2, stamp, *[cells.get(c) for c in ["station", "time", *MEASURES]]))
    schema = "src_file string, line_no int, landed_at timestamp, station string, time string, " + ", ".join(
        f"{m} string" for m in MEASURES
    )
    landed = spark.createDataFrame(rows, schema)
    seed = spark.createDataFrame(
        [(1, "Alba"), (2, "Port Bel"), (3, "Cora"), (4, "Dun"), (5, "Elm")], "id bigint, capital string"
    )
    links = spark.createDataFrame(
        [("00001", "1"), ("A0002", "2"), ("00003", "3"), ("00003", "4"), ("00005", "5")], "id string, capital_id string"
    )
    curated = cleaning.curated_rows(landed)
    return curated, analyses.capital_days(curated, links, seed), links, seed


def rows(df):
    return [tuple(r) for r in df.collect()]


def dec(x):
    return None if x is None else Decimal(x)


def test_hottest_days(tables):
    _, days, _, _ = tables
    assert rows(analyses.hottest_days(days)) == [
        (D(2020, 2, 28), dec("9.00"), "Port Bel"), (D(2020, 2, 29), dec("8.00"), "Port Bel"),
        (D(2020, 1, 2), dec("7.00"), "Alba"), (D(2020, 1, 4), dec("7.00"), "Alba"),
        (D(2019, 12, 31), dec("6.00"), "Alba"), (D(2019, 12, 30), dec("5.00"), "Alba"),
        (D(2020, 3, 1), dec("4.00"), "Port Bel"), (D(2020, 1, 1), dec("1.00"), "Cora"),
        (D(2020, 1, 1), dec("1.00"), "Dun"), (D(2020, 1, 1), None, "Alba"),
    ]


def test_coldest_days(tables):
    _, days, _, _ = tables
    assert rows(analyses.coldest_days(days)) == [
        (D(2020, 1, 1), dec("-9.00"), "Cora"), (D(2020, 1, 1), dec("-9.00"), "Dun"),
        (D(2020, 1, 2), dec("-3.00"), "Alba"), (D(2020, 2, 29), dec("-3.00"), "Port Bel"),
        (D(2019, 12, 31), dec("-2.00"), "Alba"), (D(2019, 12, 30), dec("-1.00"), "Alba"),
        (D(2020, 1, 4), dec("0.00"), "Alba"), (D(2020, 2, 28), dec("1.00"), "Port Bel"),
        (D(2020, 3, 1), dec("2.00"), "Port Bel"),
    ]


@pytest.mark.parametrize(
    "name,expected",
    [
        ("sunny_streaks", [("Port Bel", D(2020, 2, 28), D(2020, 3, 1), 3), ("Alba", D(2019, 12, 30), D(2019, 12, 30), 1),
                           ("Alba", D(2020, 1, 2), D(2020, 1, 2), 1), ("Alba", D(2020, 1, 4), D(2020, 1, 4), 1)]),
        ("foggy_streaks", [("Alba", D(2019, 12, 30), D(2020, 1, 1), 3), ("Cora", D(2020, 1, 1), D(2020, 1, 1), 1),
                           ("Dun", D(2020, 1, 1), D(2020, 1, 1), 1)]),
        ("rainy_streaks", [("Port Bel", D(2020, 2, 28), D(2020, 3, 1), 3), ("Alba", D(2019, 12, 31), D(2019, 12, 31), 1)]),
        ("dry_streaks", [("Alba", D(2019, 12, 30), D(2019, 12, 30), 1), ("Alba", D(2020, 1, 2), D(2020, 1, 2), 1),
                         ("Alba", D(2020, 1, 4), D(2020, 1, 4), 1)]),
        ("snowy_streaks", [("Alba", D(2019, 12, 31), D(2020, 1, 1), 2), ("Alba", D(2020, 1, 4), D(2020, 1, 4), 1)]),
    ],
)
def test_streaks(tables, name, expected):
    _, days, _, _ = tables
    assert rows(getattr(analyses, name)(days)) == expected


def test_place_summaries(tables):
    _, days, _, _ = tables
    assert rows(analyses.foggiest_places(days)) == [
        ("Cora", 99, 1, None, 1, 100.0), ("Dun", 99, 1, None, 1, 100.0),
        ("Alba", 97, 3, dec("1.00"), 4, 75.0), ("Port Bel", 95, 0, dec("1.60"), 2, 0.0),
    ]
    assert rows(analyses.rainiest_places(days)) == [("Port Bel", dec("3.60"), 3), ("Alba", dec("1.00"), 1)]
    assert rows(analyses.snowiest_places(days)) == [("Alba", 3)]


def test_station_continuity(tables):
    curated, _, links, seed = tables
    assert rows(analyses.station_continuity(curated, links, seed)) == [
        ("Port Bel", D(2020, 2, 28), D(2020, 3, 1), 3), ("Alba", D(2020, 1, 4), D(2020, 1, 4), 1),
        ("Cora", D(2020, 1, 1), D(2020, 1, 1), 1), ("Dun", D(2020, 1, 1), D(2020, 1, 1), 1),
    ]
