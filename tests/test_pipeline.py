"""Writing jobs: the fact table, dimensions, catalog tables, report and acquisition."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stationlens import jobs
from stationlens.plans import analyses, cleaning
from stationlens.plans import duckdb_sql as q
from stationlens.tables import Inputs

from .conftest import assert_same_rows, duck


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


def test_clean_observations_numbers_each_station_from_one(spark, sf001, con):
    fact = jobs.clean_observations(spark, sf001)
    assert_same_rows(fact.drop("id"), con, q.CURATED_ROWS_SQL)
    per_station = fact.groupBy("station").agg(
        F.min("id").alias("lo"), F.max("id").alias("hi"), F.count(F.lit(1)).alias("n"), F.countDistinct("id").alias("d")
    )
    assert per_station.where("lo != 1 OR hi != n OR d != n").count() == 0
    # Ids follow the day order, undated rows first.
    from pyspark.sql import Window

    w = Window.partitionBy("station").orderBy("id")
    ordered = fact.withColumn("prev", F.lag(F.coalesce(F.unix_date("time"), F.lit(-(2**31)))).over(w))
    assert ordered.where(F.col("prev") > F.coalesce(F.unix_date("time"), F.lit(-(2**31)))).count() == 0


def test_load_dimensions_types_the_station_list(spark, sf001, con):
    assert_same_rows(jobs.load_dimensions(spark, sf001), con, q.LOAD_DIMENSIONS_SQL)


def test_publish_twice_replaces(spark, sf001, con):
    first = jobs.publish_tables(spark, sf001)
    assert_same_rows(first, con, q.PUBLISH_TABLES_SQL)
    second = jobs.publish_tables(spark, sf001)
    assert_same_rows(second, con, q.PUBLISH_TABLES_SQL)
    assert spark.table("weather_data").count() == dict(con.execute(q.PUBLISH_TABLES_SQL).fetchall())["weather_data"]


def test_acquisition_lands_what_the_archive_holds(spark, sf001, con):
    assert_same_rows(jobs.acquire_observations(spark, sf001), con, q.ACQUIRE_OBSERVATIONS_SQL)


def test_report_holds_every_analysis_cell(spark, sf001):
    cells = jobs.weather_report(spark, sf001)
    rows = cells.collect()
    assert [r["section_no"] for r in rows] == sorted(r["section_no"] for r in rows)
    t = Inputs(spark, sf001)
    days = analyses.capital_days(cleaning.curated_rows(t.landed_obs), t.station_links, t.capital_seed)
    hottest = analyses.hottest_days(days).collect()
    section1 = [r for r in rows if r["section_no"] == 1]
    assert section1[0]["title"] == "Top 10 Highest Temperatures In Capitals"
    assert [r["header"] for r in section1[:3]] == ["Weather Date", "Tmax", "Capital"]
    assert len(section1) == 3 * len(hottest)
    assert section1[1]["value"] == str(hottest[0]["tmax"])
    assert {r["section_no"] for r in rows} == set(range(1, 12))
    # Each analysis is also published as a view.
    assert spark.table("dry_streaks").count() == analyses.dry_streaks(days).count()


def test_refresh_all_is_repeatable(spark, sf001):
    a = jobs.refresh_all(spark, sf001)
    b = jobs.refresh_all(spark, sf001)
    assert a.count() > 0 and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_upsert_merges_batches_in_any_cut(spark, sf001):
    from stationlens.plans import pipeline
    from stationlens.session import new_output_dir

    landed = Inputs(spark, sf001).landed_obs
    secs = F.unix_seconds("landed_at")
    lo, hi = landed.agg(F.min(secs), F.max(secs)).first()
    cut = lo + (hi - lo) // 3
    cut2 = lo + 2 * (hi - lo) // 3
    first = landed.where(secs <= cut)
    second = landed.where((secs > cut) & (secs <= cut2))
    third = landed.where(secs > cut2)
    out = new_output_dir(spark, "merge-test")
    pipeline.merge_landed_batch(spark, first, out)
    pipeline.merge_landed_batch(spark, second, out)
    pipeline.merge_landed_batch(spark, second, out)  # applied twice: no change
    pipeline.merge_landed_batch(spark, third, out)
    got = pipeline.daily_table(spark, out)
    want = jobs.upsert_observations(spark, sf001)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_report_over_published_tables_equals_report_over_landing(spark, sf001):
    from stationlens.plans import pipeline
    from stationlens.session import new_output_dir

    t = Inputs(spark, sf001)
    out = new_output_dir(spark, "published-report")
    pipeline.write_clean_observations(spark, t.landed_obs, out)
    pipeline.write_dimensions(spark, t.capital_seed, t.station_links, out)
    names = pipeline.publish_curated(spark, out)
    cells = pipeline.report_from_tables(
        spark, spark.table(names.weather_data), spark.table(names.capitals), spark.table(names.stations)
    )
    direct = jobs.weather_report(spark, sf001)
    assert cells.count() == direct.count() > 0
    assert cells.exceptAll(direct).count() == 0
