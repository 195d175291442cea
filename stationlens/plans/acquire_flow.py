"""Acquisition as a restartable Spark job: land chunk files, the station list and the seed.

A run computes what should land (each distinct place's nearest station and
its archive days per ten-year chunk) and writes it. On a resume, landed files
are first compared with what should land, by row count and a cell checksum
per file, and only missing, partial or differing chunk files are written
again; complete files are left alone. Re-running a finished acquisition
therefore changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlens.plans import acquisition, pipeline
from stationlens.session import shared_dir, sized_broadcast
from stationlens.sources import files, landed_csv
from stationlens.tables import MEASURES

STATION_LIST = "stations"
PLACE_SEED = "capitals"


@dataclass(frozen=True)
class Acquisition:
    files_landed: int
    chunks_with_data: int
    chunks: int
    #: The landing paths (src_file) of all chunks with data.
    covered: DataFrame


def _table_is_whole(spark: SparkSession, path: str, expected: DataFrame) -> bool:
    """True when the landed CSV at `path` holds exactly the rows of `expected`."""
    if not files.exists(spark, path):
        return False
    text_cols = expected.columns
    landed = spark.read.option("header", True).option("nullValue", "").csv(path)
    if landed.columns != text_cols:
        return False

    def digest(df: DataFrame):
        cells = [F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in text_cols]
        return df.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*cells).cast("decimal(38,0)")).alias("h")).first()

    return tuple(digest(landed)) == tuple(digest(expected))


def acquire(
    spark: SparkSession,
    seed: DataFrame,
    catalog: DataFrame,
    archive: DataFrame,
    landing_root: str,
    resume: bool = True,
) -> Acquisition:
    """Land every place chunk with archive days, the station list and the seed.

    With `resume`, complete landed chunk files and a whole station list are
    kept and only what is missing or damaged is written.
    """
    shared_dir(spark)
    # The match is stored, as the chunks, the station list and the coverage all need it.
    matched = acquisition.place_stations(seed, catalog).checkpoint()
    for (clash,) in matched.groupBy("slug").agg(F.count("*").alias("n")).where("n > 1").select("slug").limit(1).collect():
        raise ValueError(f"several places would share the landing folder {clash}")
    expected = acquisition.archive_chunk_rows(archive, matched)
    chunks = acquisition.plan_chunks(seed)
    todo = acquisition.stale_chunks(spark, expected, chunks, landing_root) if resume else chunks
    to_land = expected.join(todo.select("capital_id", "y0", "path"), ["capital_id", "y0"])
    landed = landed_csv.land_chunks(spark, to_land, landing_root)

    stations = acquisition.station_list(matched, catalog)
    station_path = f"{landing_root.rstrip('/')}/{STATION_LIST}.csv"
    if not (resume and _table_is_whole(spark, station_path, stations)):
        landed_csv.land_table(spark, stations, landing_root, STATION_LIST)
    seed_path = f"{landing_root.rstrip('/')}/{PLACE_SEED}.csv"
    if not (resume and _table_is_whole(spark, seed_path, seed)):
        landed_csv.land_table(spark, seed, landing_root, PLACE_SEED)

    coverage = acquisition.chunk_coverage(seed, matched, archive).checkpoint()
    covered = chunks.join(coverage.where("has_data"), ["capital_id", "y0"]).select(F.col("path").alias("src_file"))
    return Acquisition(landed, *acquisition.report_coverage(coverage), covered)


def landed_rows(spark: SparkSession, seed: DataFrame, landing_root: str, only: DataFrame | None = None) -> DataFrame:
    """The landed chunk files read back, one row per data line, tagged with place and chunk.

    `only` may name the files that count, by their landing paths in src_file.
    """
    chunks = acquisition.plan_chunks(seed).select("capital_id", "slug", "y0", "y1", "path")
    if only is not None:
        chunks = chunks.join(only.select(F.col("src_file").alias("path")), "path", "left_semi")
    rows = landed_csv.read_landed_typed(spark, landing_root)
    return rows.join(chunks, "path").select(
        "capital_id", "slug", "y0", "y1", "station", "time", *MEASURES
    )


def landed_station_list(spark: SparkSession, landing_root: str) -> DataFrame:
    """The landed station list as raw text columns, as a station lookup."""
    return (
        spark.read.option("header", True)
        .option("nullValue", "")
        .csv(f"{landing_root.rstrip('/')}/{STATION_LIST}.csv")
    )


def clean_landing(spark: SparkSession, landing_root: str, curated_root: str, only: DataFrame | None = None) -> DataFrame:
    """Write the curated tables from the CSV files under `landing_root`; returns the fact table as written.

    `only` may name the chunk files to read, by their landing paths in src_file.
    """
    lines = landed_csv.read_landed_files(spark, landing_root)
    if only is not None:
        lines = lines.join(sized_broadcast(only), "src_file", "left_semi")
    seed = spark.read.option("header", True).option("nullValue", "").csv(f"{landing_root.rstrip('/')}/{PLACE_SEED}.csv")
    pipeline.write_dimensions(spark, seed, landed_station_list(spark, landing_root), curated_root)
    return pipeline.write_clean_observations(spark, lines, curated_root)


def refresh_all(
    spark: SparkSession,
    seed: DataFrame,
    catalog: DataFrame,
    archive: DataFrame,
    work_root: str,
    database: str | None = None,
) -> DataFrame:
    """The whole chain: acquire, clean, load dimensions, publish and report.

    Every stage reads what the previous stage wrote under `work_root`. The
    landing resumes (only missing or damaged files are written again) and
    every later stage writes a new complete version, so restarting after a
    stop anywhere, or running twice, gives the same tables and report.
    """
    root = work_root.rstrip("/")
    landing_root, curated_root, report_root = f"{root}/landing", f"{root}/curated", f"{root}/report"
    acquired = acquire(spark, seed, catalog, archive, landing_root, resume=True)
    # Files of an earlier run whose chunk no longer has data are left out.
    clean_landing(spark, landing_root, curated_root, acquired.covered)
    names = pipeline.publish_curated(spark, curated_root, database)
    cells = pipeline.report_from_tables(spark, spark.table(names.weather_data), spark.table(names.capitals), spark.table(names.stations))
    return pipeline.write_report(spark, cells, report_root)
