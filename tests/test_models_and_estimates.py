"""Checks for jobs without an exact answer: estimates within their bounds,
the forecast against persistence on held-out years, and the neighbour
search against brute force on rows built here."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from stationlens import jobs
from stationlens.plans import cleaning, modeling, neighbors
from stationlens.plans import duckdb_sql as q
from stationlens.tables import MEASURES, Inputs

from .conftest import assert_same_rows, duck


@pytest.fixture(scope="module")
def upserted(spark, sf001):
    return cleaning.upsert_observations(Inputs(spark, sf001).landed_obs).persist()


def test_forecast_beats_persistence_on_2020_2025(spark, sf001, upserted):
    pred = jobs.forecast_next_day_tmax(spark, sf001)
    truth = upserted.select("station", "time", F.col("tmax").cast("double").alias("tmax"))
    prev = upserted.select(
        "station", F.date_add("time", 1).alias("time"), F.col("tmax").cast("double").alias("prev")
    )
    joined = pred.join(truth, ["station", "time"]).join(prev, ["station", "time"])
    expected = (
        truth.where(F.col("time").between(dt.date(2020, 1, 1), dt.date(2025, 12, 31)) & F.col("tmax").isNotNull())
        .join(prev.where(F.col("prev").isNotNull()), ["station", "time"])
        .count()
    )
    row = joined.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(F.col("predicted_tmax") - F.col("tmax"))).alias("model"),
        F.avg(F.abs(F.col("prev") - F.col("tmax"))).alias("persistence"),
    ).first()
    assert row["n"] == expected == pred.count() > 0
    assert row["model"] < row["persistence"]
    again = jobs.forecast_next_day_tmax(spark, sf001)
    assert pred.exceptAll(again).count() == 0


def test_distinct_day_estimates_within_five_percent(spark, sf001):
    est = jobs.approx_distinct_days(spark, sf001)
    typed = cleaning.typed_observations(Inputs(spark, sf001).landed_obs).where(F.col("time").isNotNull())
    exact = typed.groupBy("station").agg(F.countDistinct("time").alias("n"))
    rows = est.join(exact, "station", "full").collect()
    assert rows and all(r["n"] is not None and r["est_days"] is not None for r in rows)
    assert all(abs(r["est_days"] - r["n"]) <= 0.05 * r["n"] for r in rows)


def test_quantiles_are_values_of_the_right_rank(spark, sf001):
    res = {r["capital_id"]: r for r in jobs.approx_temperature_quantiles(spark, sf001).collect()}
    con = duck(sf001)
    values = con.execute(f"WITH {q._BASE} SELECT capital_id, list(tmax::DOUBLE ORDER BY tmax) FROM daily WHERE tmax IS NOT NULL GROUP BY 1").fetchall()
    assert len(values) == len(res) > 0
    for cid, vals in values:
        n = len(vals)
        r = res[cid]
        assert r["n_values"] == n
        for qv, col in [(0.1, "p10"), (0.5, "p50"), (0.9, "p90")]:
            ranks = [i + 1 for i, v in enumerate(vals) if v == r[col]]
            assert ranks and min(abs(k - qv * n) for k in ranks) <= 0.01 * n + 1


def test_heavy_stations_bounds(spark, sf001):
    got = {r["station"]: r["est_share"] for r in jobs.approx_heavy_stations(spark, sf001).collect()}
    landed = Inputs(spark, sf001).landed_obs
    total = landed.count()
    exact = {r["station"]: r["count"] / total for r in landed.groupBy("station").count().collect()}
    assert all(s in got for s, share in exact.items() if share >= 0.01)
    assert all(exact[s] >= 0.009 and abs(v - exact[s]) <= 0.001 for s, v in got.items())


def test_approx_nearest_within_tolerance(spark, sf001):
    got = {r["capital_id"]: r for r in jobs.approx_nearest_stations(spark, sf001).collect()}
    best = dict(duck(sf001).execute(f"SELECT capital_id, distance_m FROM ({q.NEAREST_STATIONS_SQL})").fetchall())
    assert set(got) == set(best)
    for cid, d in best.items():
        assert got[cid]["distance_m"] <= d + max(1000.0, 0.01 * d) + 1e-6


def test_impute_matches_brute_force(spark, sf001):
    assert_same_rows(jobs.impute_from_neighbors(spark, sf001), duck(sf001), q.IMPUTE_FROM_NEIGHBORS_SQL)


def test_impute_on_built_rows(spark):
    # Made-up stations: A misses tmax; B (about 11 km away) and C (about 22 km)
    # report it; D is 200 km away; E has no coordinates.
    catalog = spark.createDataFrame(
        [("A", 50.0, 10.0), ("B", 50.1, 10.0), ("C", 50.2, 10.0), ("D", 51.8, 10.0), ("E", None, None)],
        "id string, latitude double, longitude double",
    )
    day = dt.date(2020, 1, 1)
    daily = spark.createDataFrame(
        [
            ("A", day, None),
            ("B", day, "3.50"),
            ("C", day, "9.00"),
            ("D", day, "1.00"),
            ("E", day, None),
            ("A", day + dt.timedelta(days=1), None),
            ("C", day + dt.timedelta(days=1), "7.25"),
            ("B", day + dt.timedelta(days=2), None),
        ],
        "station string, time date, tmax string",
    ).withColumn("tmax", F.col("tmax").cast("decimal(10,2)"))
    rows = {(r["station"], r["time"]): r for r in neighbors.impute_from_neighbors(daily, catalog).collect()}
    assert set(rows) == {("A", day), ("A", day + dt.timedelta(days=1))}
    assert rows[("A", day)]["donor"] == "B" and float(rows[("A", day)]["tmax"]) == 3.5
    assert rows[("A", day + dt.timedelta(days=1))]["donor"] == "C"
    assert math.isclose(rows[("A", day)]["donor_distance_m"], 11119.49, rel_tol=1e-4)


def test_anomalies_and_zones_run(spark, sf001, upserted):
    flags = jobs.anomaly_detection(spark, sf001)
    reasons = {r["reason"] for r in flags.select("reason").distinct().collect()}
    assert reasons <= {"range", "inconsistent", "history", "neighbours"}
    # Every range flag is a reading outside its plausible limits.
    for r in flags.where("reason = 'range'").collect():
        lo, hi = modeling.PLAUSIBLE[r["measure"]]
        assert r["value"] < lo or r["value"] > hi
    zones = jobs.climate_zones(spark, sf001).collect()
    assert zones and all(0 <= z["zone"] < 4 for z in zones)
    assert len({z["capital_id"] for z in zones}) == len(zones)


def test_each_anomaly_rule_on_built_rows(spark):
    # Made-up readings: stations A and B lie about 11 km apart, H is far from both.
    catalog = spark.createDataFrame(
        [("A", 50.0, 10.0), ("B", 50.1, 10.0), ("H", 10.0, 10.0)], "id string, latitude double, longitude double"
    )
    january = [dt.date(y, 1, d) for y in (2001, 2002) for d in range(1, 31)]
    rows = [("H", day, 10.0 + i % 2, 0.0, 50.0) for i, day in enumerate(january)]
    rows += [
        ("H", dt.date(2003, 1, 1), 40.0, 0.0, 50.0),  # far from the station's own Januaries
        ("H", dt.date(2003, 7, 1), 40.0, 0.0, 50.0),  # the only July value: no history to judge by
        ("A", dt.date(2003, 3, 1), 5.0, 7.0, 50.0),  # tmin above tmax
        ("A", dt.date(2003, 3, 2), 5.0, 1.0, 120.0),  # humidity above 100 %
        ("A", dt.date(2003, 3, 3), 25.0, 1.0, None),  # 15.0 above its neighbour; a day later only 14.9
        ("B", dt.date(2003, 3, 3), 10.0, None, None),
        ("A", dt.date(2003, 3, 4), 24.8, 1.0, None),
        ("B", dt.date(2003, 3, 4), 9.9, None, None),
    ]
    daily = spark.createDataFrame(rows, "station string, time date, tmax double, tmin double, rhum double")
    for m in MEASURES:
        if m not in daily.columns:
            daily = daily.withColumn(m, F.lit(None).cast("double"))
    got = {(r["station"], r["time"], r["measure"], r["reason"]): r["score"]
           for r in modeling.anomaly_detection(daily, catalog).collect()}
    assert set(got) == {
        ("H", dt.date(2003, 1, 1), "tmax", "history"),
        ("A", dt.date(2003, 3, 1), "tmin", "inconsistent"),
        ("A", dt.date(2003, 3, 2), "rhum", "range"),
        ("A", dt.date(2003, 3, 3), "tmax", "neighbours"),
        ("B", dt.date(2003, 3, 3), "tmax", "neighbours"),
    }
    assert got[("A", dt.date(2003, 3, 2), "rhum", "range")] == 20.0
    assert got[("A", dt.date(2003, 3, 3), "tmax", "neighbours")] == 15.0


def test_only_stations_with_days_are_paired_as_neighbours(spark, upserted, monkeypatch):
    # Made-up catalog: A and B report, the silent stations around them never do.
    catalog = spark.createDataFrame(
        [(name, 50.0 + i / 100, 10.0) for i, name in enumerate(["A", "B", *(f"silent {n}" for n in range(8))])],
        "id string, latitude double, longitude double",
    )
    paired, pairs = [], neighbors.station_pairs
    monkeypatch.setattr(neighbors, "station_pairs", lambda stations: paired.append(stations) or pairs(stations))
    days = upserted.limit(1).drop("station").crossJoin(catalog.where("id in ('A', 'B')").select(F.col("id").alias("station")))
    modeling.anomaly_detection(days, catalog)
    assert {r["id"] for r in paired[0].collect()} == {"A", "B"}


def test_forecast_without_history_keeps_the_last_value(spark):
    rows = [("A", dt.date(2021, 5, d), 12.0) for d in range(1, 5)]
    daily = spark.createDataFrame(rows, "station string, time date, tmax double")
    got = {r["time"]: r["predicted_tmax"] for r in modeling.forecast_next_day_tmax(daily).collect()}
    assert set(got) == {dt.date(2021, 5, d) for d in range(2, 5)}
    assert all(math.isclose(v, 12.0, abs_tol=0.1) for v in got.values())


def test_zones_cope_with_one_or_no_place(spark, upserted):
    few = upserted.where(F.col("time").between(dt.date(2010, 1, 1), dt.date(2010, 12, 31)) & F.col("tmax").isNotNull())
    one_place = (
        few.limit(20)
        .withColumn("capital_id", F.lit(1).cast("bigint"))
        .withColumn("capital", F.lit("A"))
        .withColumnRenamed("time", "weather_date")
    )
    assert len(modeling.climate_zones(one_place).collect()) == 1
    assert modeling.climate_zones(one_place.where("false")).collect() == []
