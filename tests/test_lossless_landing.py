"""Landing and stream logs keep every row: low record limits, unfinished attempts and shifted cells."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from stationlens.sources import files, landed_csv
from stationlens.tables import MEASURES


@pytest.fixture
def lines(spark):
    cells = [F.lit("1.5").alias(m) for m in MEASURES]
    return spark.range(40).select(F.lit("weather_result/A/output-A-1970-1979.csv").alias("path"), F.lit("00001").alias("station"), F.date_add(F.lit("1970-01-01"), F.col("id").cast("int")).alias("time"), *cells)


def test_a_low_record_limit_loses_no_landed_line(spark, lines, tmp_path):
    spark.conf.set("spark.sql.files.maxRecordsPerFile", 5)
    try:
        landed_csv.land_chunks(spark, lines, str(tmp_path))
        landed_csv.land_table(spark, lines.select("station", "time"), str(tmp_path), "stations")
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    assert landed_csv.read_landed_files(spark, str(tmp_path)).count() == 40
    assert spark.read.option("header", True).csv(str(tmp_path / "stations.csv")).count() == 40


def test_more_landed_files_need_no_more_file_system_lookups(spark, lines, tmp_path, monkeypatch):
    lookups, find = [], files._fs
    monkeypatch.setattr(files, "_fs", lambda spark, path: lookups.append(path) or find(spark, path))
    counts = []
    for n in (2, 12):
        lookups.clear()
        place = F.concat(F.lit("weather_result/A b/output-"), F.dayofyear("time") % n, F.lit(".csv"))
        assert landed_csv.land_chunks(spark, lines.withColumn("path", place), str(tmp_path / str(n))) == n
        counts.append(len(lookups))
        assert landed_csv.read_landed_files(spark, str(tmp_path / str(n))).count() == 40
    assert counts[0] == counts[1]


def test_a_value_in_the_neighbouring_cell_changes_the_checksum(lines):
    left = lines.withColumn("tmax", F.lit("7.0")).withColumn("tmin", F.lit(None).cast("string"))
    right = lines.withColumn("tmin", F.lit("7.0")).withColumn("tmax", F.lit(None).cast("string"))
    one, other = (landed_csv.content_digest(rows, ["path"]).first() for rows in (left, right))
    assert one["digest"] != other["digest"]
