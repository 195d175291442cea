"""Damaged landed text: typing nulls bad cells and keeps rows; repeats and header drift."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stationlens.functions.typing import parse_day, to_measure, to_whole
from stationlens.operators.runs import consecutive_runs
from stationlens.plans import cleaning
from stationlens.sources import landed_csv
from stationlens.tables import MEASURES


def typed(spark, col_fn, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(col_fn("v")).collect()]


def test_humidity_drops_fractions(spark):
    assert typed(spark, to_whole, ["87.0", "94.9", "87", " 60 ", "x", "NaN", "99999999999", "", "  ", None]) == [
        87, 94, 87, 60, None, None, None, None, None, None
    ]


def test_measures_round_half_up(spark):
    assert typed(spark, to_measure, ["1.005", "0.004", "-0.0", " 12.3", "x", "123456789.0", "NaN", "Infinity", ""]) == [
        Decimal("1.01"), Decimal("0.00"), Decimal("0.00"), Decimal("12.30"), None, None, None, None, None
    ]


def test_days_are_strict(spark):
    assert typed(spark, parse_day, ["2020-02-29", "2019-02-29", "2020-02-30", "2020-01-01 00:00:00", " 2020-01-01", "2020-1-1", None]) == [
        dt.date(2020, 2, 29), None, None, None, None, None, None
    ]


def test_bad_cells_null_rows_stay_and_quarantine_names_them(spark):
    stamp = dt.datetime(2026, 1, 1)
    cells = {m: None for m in MEASURES}
    # Made-up damaged lines for the test.
    lines = [
        ("f", 2, stamp, "00001", "2020-02-30", {**cells, "prcp": "0.004", "rhum": "94.9"}),
        ("f", 3, stamp, "00001", "2020-01-01", {**cells, "tmax": "x", "cldc": "sensor error: no reading available"}),
        ("f", 4, stamp, "417", "2020-01-02", {**cells, "temp": " 12.3", "wspd": "  "}),
    ]
    df = spark.createDataFrame(
        [(a, b, c, d, e, *[m[k] for k in MEASURES]) for a, b, c, d, e, m in lines],
        "src_file string, line_no int, landed_at timestamp, station string, time string, "
        + ", ".join(f"{m} string" for m in MEASURES),
    )
    out = cleaning.typed_observations(df).orderBy("line_no").collect()
    assert len(out) == 3 and out[0]["time"] is None and out[0]["prcp"] == Decimal("0.00") and out[0]["rhum"] == 94
    assert out[1]["tmax"] is None and out[2]["station"] == "417" and out[2]["temp"] == Decimal("12.30")
    bad = {r["line_no"]: r["bad_columns"] for r in cleaning.quarantine_bad_rows(df).collect()}
    assert bad == {2: ["time"], 3: ["tmax", "cldc"]}


def test_header_drift_fails_the_read(spark):
    root = tempfile.mkdtemp(prefix="drift-")
    os.makedirs(os.path.join(root, "weather_result", "A"))
    header = ",".join(landed_csv.OBSERVATION_HEADER)
    swapped = header.replace("tmax,tmin", "tmin,tmax")
    with open(os.path.join(root, "weather_result", "A", "output-A-2010-2019.csv"), "w") as f:
        f.write(header + "\n00001,2015-01-01,1,5,0,,,,,,,,\n")
    with open(os.path.join(root, "weather_result", "A", "output-A-2020-2025.csv"), "w") as f:
        f.write(swapped + "\n00001,2021-01-01,1,0,5,,,,,,,,\n")
    with pytest.raises(Exception):
        landed_csv.read_landed_files(spark, root).collect()


def runs_of(spark, days):
    base = dt.date(2020, 1, 1)
    df = spark.createDataFrame([("k", base + dt.timedelta(days=d)) for d in days], "k string, day date")
    return sorted(
        ((r["start_date"] - base).days, (r["end_date"] - base).days, r["duration_days"])
        for r in consecutive_runs(df, ["k"], "day").collect()
    )


def test_duplicated_days_count_once(spark):
    assert runs_of(spark, [1, 1, 2, 2, 3, 3, 4, 4]) == [(1, 4, 4)]
    assert runs_of(spark, [1, 2, 2, 4]) == [(1, 2, 2), (4, 4, 1)]


def brute_force_runs(days):
    out, cur = [], None
    for d in sorted(set(days)):
        if cur and d == cur[1] + 1:
            cur[1] = d
        else:
            if cur:
                out.append(cur)
            cur = [d, d]
    if cur:
        out.append(cur)
    return sorted((a, b, b - a + 1) for a, b in out)


@settings(max_examples=12, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=60), max_size=50))
def test_runs_match_brute_force(spark, days):
    got = runs_of(spark, days) if days else []
    assert got == brute_force_runs(days)
    assert sum(n for _, _, n in got) == len(set(days))


@pytest.mark.parametrize("job", ["clean_observations", "read_landed_observations", "typed_observations"])
def test_missing_column_fails_early(spark, sf001, job):
    from stationlens.plans import cleaning as c
    from stationlens.sources import landing
    from stationlens.tables import Inputs

    landed = Inputs(spark, sf001).landed_obs.drop("tmin")
    fn = {"clean_observations": c.clean_observations, "read_landed_observations": landing.read_landed_observations,
          "typed_observations": c.typed_observations}[job]
    with pytest.raises(ValueError, match="tmin"):
        fn(landed)
