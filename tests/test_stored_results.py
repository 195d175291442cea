"""Jobs that store tables: a rerun leaves one current result, and an acquisition resumes where it stopped."""

from __future__ import annotations

import datetime as dt
import logging
import os
from pathlib import Path

import pytest

from stationlens import jobs
from stationlens.plans import acquire_flow
from stationlens.session import estimated_bytes
from stationlens.sources import files
from stationlens.tables import MEASURES, Inputs

CATALOG = "id string, name string, country string, region string, latitude double, longitude double, elevation double, timezone string"
ARCHIVE = "station string, time date, " + ", ".join(f"{m} double" for m in MEASURES)


@pytest.fixture
def world(spark):
    """Two places, one with an accent in its name, and archive days for two chunks of one and one of the other."""
    seed = spark.createDataFrame([(1, "x", "São Tomé", 0.3, 6.7, "xx"), (2, "y", "Oslo", 59.9, 10.7, "yy")], "id long, country string, capital string, lat double, lon double, iso2 string")
    catalog = spark.createDataFrame([("a", "A", "ST", None, 0.4, 6.7, 8.0, "UTC"), ("b", "B", "NO", None, 60.0, 10.7, 9.0, "UTC")], CATALOG)
    days = [("a", dt.date(1979, 12, 31)), ("a", dt.date(1980, 1, 1)), ("b", dt.date(2025, 12, 31)), ("b", dt.date(1969, 12, 31))]
    return seed, catalog, spark.createDataFrame([(*d, *[1.5] * len(MEASURES)) for d in days], ARCHIVE)


def stamps(folder) -> dict[str, int]:
    return {str(p): os.stat(p).st_mtime_ns for p in Path(folder).rglob("*.csv")}


def test_a_resumed_acquisition_rewrites_only_what_is_damaged(spark, world, tmp_path):
    out = str(tmp_path)
    done = acquire_flow.acquire(spark, *world, out)
    assert (done.files_landed, done.chunks_with_data, done.chunks) == (3, 3, 12)
    landed = acquire_flow.landed_rows(spark, world[0], out)
    assert landed.count() == 3 and done.covered.count() == 3
    before = stamps(out)
    assert len(before) == 5
    assert acquire_flow.acquire(spark, *world, out).files_landed == 0 and stamps(out) == before

    # A made-up stop: one chunk file ends after its header.
    hurt = next(p for p in before if p.endswith("Oslo-2020-2025.csv"))
    with open(hurt) as file:
        header = file.readline()
    files.write_bytes(spark, hurt, header.encode())
    assert acquire_flow.acquire(spark, *world, out).files_landed == 1
    assert {p for p, t in stamps(out).items() if t != before[p]} == {hurt}
    assert acquire_flow.landed_rows(spark, world[0], out).count() == 3


def test_acquired_rows_leave_out_chunks_without_data(spark, world, tmp_path):
    seed, catalog, archive = world
    root, landing = str(tmp_path / "tables"), str(tmp_path / "landing")
    seed.write.parquet(f"{root}/capital_seed.parquet")
    catalog.write.parquet(f"{root}/station_catalog.parquet")
    archive.write.parquet(f"{root}/provider_daily.parquet")
    assert jobs.acquire_observations(spark, root, landing).count() == 3
    archive.where("station = 'a'").write.mode("overwrite").parquet(f"{root}/provider_daily.parquet")
    assert jobs.acquire_observations(spark, root, landing).count() == 2


def test_places_that_would_share_a_folder_stop_the_acquisition(spark, world, tmp_path):
    seed, catalog, archive = world
    twice = spark.createDataFrame([(1, "x", "A B", 0.3, 6.7, "xx"), (2, "x", "A_B", 0.3, 6.7, "xx")], seed.schema)
    with pytest.raises(ValueError, match="share the landing folder A_B"):
        acquire_flow.acquire(spark, twice, catalog, archive, str(tmp_path))


def test_the_station_list_lands_as_one_file(spark, sf001, tmp_path):
    for _ in range(2):
        rows = jobs.station_list(spark, sf001, str(tmp_path)).count()
    lines = (tmp_path / "stations.csv").read_text().splitlines()
    assert len(lines) == rows + 1 and sum(line.startswith("id,name,") for line in lines) == 1


def test_the_log_tells_how_many_chunks_have_data(spark, sf001, caplog):
    with caplog.at_level(logging.INFO, logger="stationlens"):
        coverage = jobs.chunk_coverage(spark, sf001)
    assert f"{coverage.where('has_data').count()} of {coverage.count()} chunks have data" in caplog.text


def test_a_join_is_estimated_by_what_it_reads(spark, sf001):
    links = Inputs(spark, sf001).station_links
    assert estimated_bytes(links.join(links.select("id"), "id")) <= 2 * estimated_bytes(links)
