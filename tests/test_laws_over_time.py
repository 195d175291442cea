"""Laws of the jobs that follow landings and lookups over time, on small made-up tables."""

from __future__ import annotations

import datetime as dt
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from stationlens import jobs
from stationlens.plans import analyses, cleaning, climate, history, neighbors, pipeline, places
from stationlens.sources import  landed_csv
from stationlens.tables import MEASURES, Inputs

LANDED = "src_file string, line_no int, landed_at timestamp, station string, time string, " + ", ".join(f"{m} string" for m in MEASURES)
CATALOG = "id string, name string, country string, region string, latitude double, longitude double, elevation double, timezone string"
ARCHIVE = "station string, time date, " + ", ".join(f"{m} double" for m in MEASURES)
UTC = dt.timezone.utc


def same(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def line(file: str, no: int, landed: int, station: str, day: str, tmax: str | None):
    return (file, no, dt.datetime(2026, 1, landed, tzinfo=UTC), station, day, None, tmax, *[None] * 9)


def stations(spark, *rows):
    return spark.createDataFrame([(i, i, "xx", None, lat, lon, None, None) for i, lat, lon in rows], CATALOG)


# The daily table and its history ---------------------------------------------

def test_history_holds_the_table_of_every_instant(spark, sf001):
    landed = Inputs(spark, sf001).landed_obs
    versions = jobs.station_day_history(spark, sf001).cache()
    low, high = landed.agg(F.min("landed_at"), F.max("landed_at")).first()
    for part in (0, 0.3, 0.7, 1):
        instant = low + (high - low) * part
        want = cleaning.upsert_observations(landed.where(F.col("landed_at") <= F.lit(instant))).drop("updated_at")
        assert same(history.as_of(versions, instant), want)


def test_values_that_return_start_a_new_version(spark):
    lines = [line("a", n, n, "00001", "2020-05-01", value) for n, value in enumerate(["1", "1.0", "2", None, None, "1"], start=1)]
    rows = history.station_day_history(spark.createDataFrame(lines + lines[:3], LANDED)).orderBy("valid_from").collect()
    assert [(r.tmax and int(r.tmax), r.valid_from.day, r.valid_to and r.valid_to.day) for r in rows] == [(1, 1, 3), (2, 3, 4), (None, 4, 6), (1, 6, None)]


def stamps(folder) -> dict[str, int]:
    return {str(p): os.stat(p).st_mtime_ns for p in Path(folder).rglob("*.parquet")}


def test_a_repair_moves_days_and_leaves_other_years_alone(spark, tmp_path):
    lines = [
        line("a", 1, 1, "00417", "1999-05-01", "5"), line("a", 2, 1, "00417", "2001-05-01", "5"), line("a", 3, 1, "00417", "2001-05-02", "5"),
        line("b", 1, 2, "417", "2001-05-01", "7"), line("b", 2, 2, "417", "2001-05-03", "8"),
        line("b", 3, 2, "00417", "2001-05-04 00:00:00", "9"), line("b", 4, 2, "00417", "2001-02-30 00:00:00", "9"),
        # Repairs that lose, and ids that no station explains.
        line("0", 1, 1, "417", "2001-05-02", "6"), line("b", 5, 2, "418", "2001-05-01", "1"), line("b", 6, 2, "12345", "1999-05-01", "1"),
    ]
    landed, known = spark.createDataFrame(lines, LANDED), stations(spark, ("00417", 1.0, 1.0), ("12345", 1.0, 1.0))
    out = str(tmp_path)
    pipeline.merge_landed_batch(spark, landed, out)
    before = stamps(tmp_path / "daily")
    won = pipeline.recover_lines(spark, landed, known, out).orderBy("time").collect()
    assert [(r.station, r.time.day, int(r.tmax)) for r in won] == [("00417", 1, 7), ("00417", 3, 8), ("00417", 4, 9)]
    table = {(r.station, r.time.isoformat()): int(r.tmax) for r in pipeline.daily_table(spark, out).collect()}
    assert table == {
        ("00417", "1999-05-01"): 5, ("12345", "1999-05-01"): 1, ("418", "2001-05-01"): 1, ("00417", "2001-05-01"): 7,
        ("00417", "2001-05-02"): 5, ("00417", "2001-05-03"): 8, ("00417", "2001-05-04"): 9,
    }
    after = stamps(tmp_path / "daily")
    assert {p: after[p] for p in before} == before
    assert all("year=2001" in p for p in set(after) - set(before))
    listed = {(r.old_station, r.old_time, r.station, r.time) for r in spark.read.parquet(f"{out}/repaired_lines/*").collect()}
    assert len(listed) == 4 and ("00417", "2001-05-04 00:00:00", "00417", "2001-05-04") in listed
    assert pipeline.recover_lines(spark, landed, known, out).isEmpty()


def test_a_year_without_rows_is_emptied(spark, tmp_path):
    known = stations(spark, ("00417", 1.0, 1.0))
    landed = spark.createDataFrame([line("a", 1, 1, "417", "2001-05-01", "7"), line("a", 2, 1, "417", "2002-05-01", "7")], LANDED)
    pipeline.merge_landed_batch(spark, landed, str(tmp_path))
    pipeline.merge_daily(spark, cleaning.typed_observations(landed).where("time < '2000-01-01'"), str(tmp_path))
    assert pipeline.daily_table(spark, str(tmp_path)).count() == 2
    pipeline.recover_lines(spark, landed, known, str(tmp_path))
    assert {r.station for r in pipeline.daily_table(spark, str(tmp_path)).collect()} == {"00417"}


def test_taking_landings_back_restores_what_the_others_say(spark, tmp_path):
    lines = [
        line("a", 1, 1, "s", "1999-05-01", "1"), line("a", 2, 1, "s", "2001-05-01", "1"),
        line("b", 1, 2, "s", "2001-05-01", "2"), line("b", 2, 2, "s", "2001-05-02", "2"), line("b", 3, 2, "s", "2002-05-02", "2"),
        line("c", 1, 3, "s", "2001-05-03", "3"),
    ]
    landed, out = spark.createDataFrame(lines, LANDED), str(tmp_path)
    pipeline.merge_landed_batch(spark, landed, out)
    second = [dt.datetime(2026, 1, day, tzinfo=UTC) for day in (2, 3)]
    found = pipeline.retract_landings(spark, landed, *second, out).orderBy("time").collect()
    assert [(r.time.isoformat(), r.change, r.tmax and int(r.tmax)) for r in found] == [
        ("2001-05-01", "restored", 1), ("2001-05-02", "removed", None), ("2002-05-02", "removed", None)
    ]
    assert same(pipeline.daily_table(spark, out), cleaning.upsert_observations(landed.where("src_file <> 'b'")))
    assert pipeline.retract_landings(spark, landed, *second, out).isEmpty()


# A folder of landed files -----------------------------------------------------

def landing(root: Path, **observations: str) -> str:
    """A made-up landing folder with the given observation files, one place and one station."""
    for name, text in observations.items():
        (root / "weather_result" / name).mkdir(parents=True, exist_ok=True)
        (root / "weather_result" / name / f"output-{name}-2020-2025.csv").write_text(text)
    (root / "seeds").mkdir(exist_ok=True)
    (root / pipeline.PLACES_FILE).write_text('iso2,"capital",id,country,lat,lon\nxx,"Here, there",1,y,1.5,2.5\n')
    (root / pipeline.STATIONS_FILE).write_text("id,name,country,region,latitude,longitude,elevation,timezone,distance,capital_id\n00001,n,y,,1,2,3,UTC,9.5,1\n")
    return str(root)


HEADER = ",".join(landed_csv.OBSERVATION_HEADER)


def test_columns_are_found_by_each_files_header(spark, tmp_path):
    turned = ",".join(["note", *reversed(landed_csv.OBSERVATION_HEADER)])
    folder = landing(
        tmp_path / "in",
        A=f"{HEADER}\n00001,2020-01-01,1,2,3,50,,,,,,,\n00001,2020-01-01,1,2,3,50,,,,,,,\n,2020-01-02,1,2,3,50,,,,,,,\n",
        B=f"﻿{turned}\nx,,,,,,,,50,3,2,1,2021-01-01,00001\n",
        Empty=f"{HEADER}\n",
    )
    rows = jobs.tables_from_landing_folder(spark, folder, str(tmp_path / "out")).orderBy("time").collect()
    assert [(r.id, r.station, r.time.isoformat(), int(r.temp), int(r.tmax), int(r.tmin), r.rhum) for r in rows] == [
        (1, "00001", "2020-01-01", 1, 2, 3, 50), (1, None, "2020-01-02", 1, 2, 3, 50), (2, "00001", "2021-01-01", 1, 2, 3, 50)
    ]
    assert spark.table("capitals").first().capital == "Here, there" and spark.table("stations").first().capital_id == 1

    smaller = landing(tmp_path / "next", A=f"{HEADER}\n00002,2022-01-01,1,2,3,50,,,,,,,\n")
    for _ in range(2):
        assert [r.station for r in jobs.tables_from_landing_folder(spark, smaller, str(tmp_path / "out")).collect()] == ["00002"]


def test_a_file_without_an_expected_column_stops_the_job(spark, tmp_path):
    folder = landing(tmp_path / "in", A=f"{HEADER}\n", B=HEADER.replace("prcp,", "") + "\n00001,2020-01-01,1,2,3,50,,,,,,\n")
    with pytest.raises(ValueError, match=r"output-B-2020-2025.csv lacks the column\(s\) prcp"):
        jobs.tables_from_landing_folder(spark, folder, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


# The report -------------------------------------------------------------------


def test_no_new_landings_change_nothing_in_the_report(spark, sf001):
    assert jobs.report_changes(spark, sf001, dt.datetime(2030, 1, 1, tzinfo=UTC)).isEmpty()


@pytest.mark.parametrize("values", [[None, 3, 3, 2, 2, 1], [None, None, 1], [5, 5, 5, 4, 3]])
def test_contenders_keep_all_that_can_rank(spark, values):
    days = spark.createDataFrame([(i % 4, v) for i, v in enumerate(values * 2)], "place int, v int")
    for highest in (True, False):
        order = [F.desc_nulls_last("v") if highest else F.asc_nulls_last("v"), F.asc("place")]
        want = days.distinct().orderBy(*order).limit(3).collect()
        assert analyses.contenders(days, "v", highest, k=3).orderBy(*order).limit(3).collect() == want


# Lookups and places -----------------------------------------------------------

def log(spark, *rows):
    """Made-up lookups: place, month of 2026 and station."""
    return spark.createDataFrame([(p, dt.datetime(2026, m, 1, tzinfo=UTC), s, 10.0) for p, m, s in rows], "capital_id long, looked_up_at timestamp, station string, distance double")


def test_a_farther_station_changes_no_value(spark):
    seed = spark.createDataFrame([(1, 10.0, 10.0), (2, 10.1, 10.0), (3, None, 10.0)], "id long, lat double, lon double")
    known = stations(spark, ("near", 10.0, 10.01), ("next", 10.0, 10.02), ("far", 10.3, 10.0), ("away", 20.0, 10.0))
    days = [("near", 1, 1.0, None), ("near", 2, float("nan"), None), ("next", 1, 2.0, 5.0), ("far", 1, 3.0, 6.0), ("far", 3, 4.0, None), ("away", 4, 1.0, 1.0)]
    archive = spark.createDataFrame([(s, dt.date(2020, 1, d), t, x, *[None] * 9) for s, d, t, x in days], ARCHIVE)

    def series(rows):
        return {(r.capital_id, r.time.day): (r.temp, r.tmax, r.stations) for r in neighbors.place_daily_series(seed, known, rows).collect()}

    everything, without = series(archive), series(archive.where("station <> 'far'"))
    assert {k: v for k, v in everything.items() if k[0] == 1} == {(1, 1): (1.0, 5.0, 2), (1, 2): (None, None, 0), (1, 3): (4.0, None, 1)}
    assert everything.keys() - without.keys() == {(1, 3), (2, 3)}
    assert all(everything[k] == v for k, v in without.items() if k[0] == 1)


def test_a_trend_is_free_of_seasons_and_constants(spark):
    first = dt.date(2001, 1, 1)
    days = [first + dt.timedelta(days=n) for n in range(0, 3652, 7)]
    seasonal = [(1, d, 10 * (d.month % 6) + (d - first).days // 365) for d in days]
    rows = spark.createDataFrame([*seasonal, (2, first, 5), (3, first, 5), (3, days[9], 5), (4, first, None)], "capital_id long, weather_date date, tmax int")

    def trends(add):
        daily = rows.withColumn("tmax", (F.col("tmax") + add).cast("decimal(10,2)"))
        return {r.capital_id: (r.days, r.trend) for r in climate.warming_trends(daily).collect()}

    found = trends(0)
    assert found == trends(17.25) and set(found) == {1, 2, 3}
    assert found[1][1] == pytest.approx(10, rel=0.02) and found[2] == (1, None) and found[3] == (2, 0.0)
