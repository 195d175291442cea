"""The batch flows that write: clean, load dimensions, publish and report.

Outputs are written as new versions under an output root (see
`sources.curated`) and read back, so every later stage reads the written
Parquet instead of re-parsing landed text, and lineage is cut at each stage.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlens.plans import acquisition, analyses, cleaning, dimensions, history, places, repairs, report
from stationlens.plans import lookups as lookups_plan
from stationlens.session import sized_broadcast
from stationlens.sources import catalog, curated, landed_csv, yearly
from stationlens.tables import LINK_COLUMNS, MEASURES, SEED_COLUMNS

FACT_TABLE = "weather_data"
CAPITALS_TABLE = "capitals"
STATIONS_TABLE = "stations"
REPORT_TABLE = "weather_report"
QUARANTINE_TABLE = "quarantine"


def write_clean_observations(spark: SparkSession, landed: DataFrame, out_root: str) -> DataFrame:
    """Clean landed lines into the fact table, write it, and return it as written.

    Each file is sorted by station and day, so Parquet row-group statistics let
    later reads that filter on a station or a date range skip most of the data.
    """
    return _write_fact(spark, cleaning.clean_observations(landed), out_root)


def _write_fact(spark: SparkSession, fact: DataFrame, out_root: str) -> DataFrame:
    return spark.read.parquet(curated.write_table(fact.sortWithinPartitions("station", "time"), out_root, FACT_TABLE))


PLACES_FILE = "seeds/capitals.csv"
STATIONS_FILE = "seeds/all_stations_data.csv"


def tables_from_folder(spark: SparkSession, folder: str, out_root: str, database: str | None = None) -> Published:
    """Write and publish the three curated tables from a folder of landed CSV files.

    The folder holds one observation file a place and period (see
    `landed_csv.LANDING_GLOB`), PLACES_FILE and STATIONS_FILE. Every file names
    its columns in its first line; if one lacks an expected column, nothing is
    written. A rerun with the same `out_root` replaces what readers find.
    """
    base = folder.rstrip("/")
    lines = landed_csv.read_by_header(spark, f"{base}/{landed_csv.LANDING_GLOB}", landed_csv.OBSERVATION_HEADER)
    seed = landed_csv.read_by_header(spark, f"{base}/{PLACES_FILE}", SEED_COLUMNS)
    links = landed_csv.read_by_header(spark, f"{base}/{STATIONS_FILE}", LINK_COLUMNS)
    _write_fact(spark, cleaning.clean_lines(lines), out_root)
    write_dimensions(spark, seed, links, out_root)
    return publish_curated(spark, out_root, database)


def write_quarantine(spark: SparkSession, landed: DataFrame, out_root: str) -> DataFrame:
    """Write the landed lines with unusable cells next to the curated tables; return them as written."""
    return spark.read.parquet(curated.write_table(cleaning.quarantine_bad_rows(landed), out_root, QUARANTINE_TABLE))


def write_dimensions(spark: SparkSession, seed: DataFrame, links: DataFrame, out_root: str) -> tuple[DataFrame, DataFrame]:
    """Write the curated capitals and stations tables, one file each; return both as written."""
    cap_path = curated.write_table(dimensions.curated_capitals(seed), out_root, CAPITALS_TABLE, files_out=1)
    st_path = curated.write_table(dimensions.curated_stations(links), out_root, STATIONS_TABLE, files_out=1)
    return spark.read.parquet(cap_path), spark.read.parquet(st_path)


@dataclass(frozen=True)
class Published:
    weather_data: str
    capitals: str
    stations: str


def publish_curated(spark: SparkSession, out_root: str, database: str | None = None) -> Published:
    """Publish the newest written versions as catalog tables, replacing earlier definitions."""
    prefix = f"{database}." if database else ""
    names = Published(f"{prefix}{FACT_TABLE}", f"{prefix}{CAPITALS_TABLE}", f"{prefix}{STATIONS_TABLE}")
    for name, table in [(names.weather_data, FACT_TABLE), (names.capitals, CAPITALS_TABLE), (names.stations, STATIONS_TABLE)]:
        path = curated.latest_version(spark, out_root, table)
        if path is None:
            raise FileNotFoundError(f"no written version of {table} under {out_root}")
        catalog.publish(spark, name, path)
    return names


def published_counts(spark: SparkSession, names: Published) -> DataFrame:
    """(table_name, row_count) as now readable from the catalog tables."""
    parts = [
        spark.table(n).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"), "row_count")
        for n, t in [(names.weather_data, FACT_TABLE), (names.capitals, CAPITALS_TABLE), (names.stations, STATIONS_TABLE)]
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def report_from_tables(spark: SparkSession, weather: DataFrame, capitals: DataFrame, stations: DataFrame) -> DataFrame:
    """The report over curated tables (fact rows, capitals and stations)."""
    links = stations.select("id", F.col("capital_id").cast("string").alias("capital_id"))
    seed = capitals.select("id", "capital")
    rows = weather.select("station", "time", *[c for c in weather.columns if c not in ("id", "station", "time")])
    days = analyses.capital_days(rows, links, seed)
    results = report.analysis_results(days, rows, links, seed)
    report.register_views(results)
    return report.weather_report(spark, results)


def write_report(spark: SparkSession, cells: DataFrame, out_root: str) -> DataFrame:
    """Write the report dataset and return it as written, in display order."""
    path = curated.write_table(cells, out_root, REPORT_TABLE, files_out=1)
    return spark.read.parquet(path).orderBy("section_no", "row_no", "col_no")


DAILY_TABLE = "daily"


def merge_landed_batch(spark: SparkSession, landed_batch: DataFrame, out_root: str) -> DataFrame:
    """Merge a batch of landed lines into the upserted daily table under `out_root`; return the table as stored.

    New station days are inserted and older versions replaced. Applying the
    same batch again, or the lines cut into any sequence of batches, gives
    the same table.
    """
    typed = cleaning.typed_observations(landed_batch).where(F.col("time").isNotNull())
    merge_daily(spark, typed, out_root)
    return yearly.read_years(spark, out_root, DAILY_TABLE, cleaning.UPSERT_STATE_SCHEMA)


def merge_daily(spark: SparkSession, typed: DataFrame, out_root: str, gone: DataFrame | None = None) -> None:
    """Merge typed lines into the stored daily table, rewriting only the years they touch.

    `gone` may name station ids whose stored days in these years are removed first.
    """
    # A first merge has no earlier years to look for.
    stored = yearly.stored_years(spark, out_root, DAILY_TABLE)
    years = [r.year for r in typed.select(F.year("time").alias("year")).distinct().collect()] if stored else []
    current = yearly.read_years(spark, out_root, DAILY_TABLE, cleaning.UPSERT_STATE_SCHEMA, years)
    if gone is not None:
        current = current.join(sized_broadcast(gone), "station", "left_anti")
    yearly.replace_years(spark, cleaning.merge_upsert(current, typed), years, out_root, DAILY_TABLE)


def daily_table(spark: SparkSession, out_root: str) -> DataFrame:
    """The upserted daily table as last merged: station, time, measures and updated_at."""
    if yearly.stored_years(spark, out_root, DAILY_TABLE) is None:
        raise FileNotFoundError(f"no daily table under {out_root}")
    return yearly.read_years(spark, out_root, DAILY_TABLE, cleaning.UPSERT_STATE_SCHEMA).drop("src_file", "line_no")


REPAIRS_TABLE = "repaired_lines"
RECOVERED_TABLE = "recovered_days"


def recover_lines(spark: SparkSession, landed: DataFrame, catalog: DataFrame, out_root: str) -> DataFrame:
    """Merge lines with a repairable station id or date into the stored daily table; return the days it gained or changed.

    Days stored under a repaired id move to the right station. Every repaired
    line is listed in REPAIRS_TABLE with its old and new text. A second run
    over the same table changes nothing and returns no days.
    """
    lines = spark.read.parquet(curated.write_table(repairs.repaired_lines(landed, catalog), out_root, REPAIRS_TABLE))
    typed = cleaning.typed_observations(lines).where(F.col("time").isNotNull())
    stored = yearly.read_years(spark, out_root, DAILY_TABLE, cleaning.UPSERT_STATE_SCHEMA)
    won = spark.read.parquet(curated.write_table(repairs.won_days(typed, stored), out_root, RECOVERED_TABLE))
    gone = lines.where(F.col("old_station") != F.col("station")).select(F.col("old_station").alias("station")).distinct()
    merge_daily(spark, typed, out_root, gone)
    return won


HISTORY_TABLE = "station_day_history"


def write_history(spark: SparkSession, landed: DataFrame, out_root: str) -> DataFrame:
    """Write the history of all station days, sorted by station and day; return it as written."""
    versions = history.station_day_history(landed).sortWithinPartitions("station", "time", "valid_from")
    return spark.read.parquet(curated.write_table(versions, out_root, HISTORY_TABLE))


LINKS_TABLE = "station_links"
LINK_CHANGES_TABLE = "link_changes"


def refresh_links(spark: SparkSession, links: DataFrame, lookups: DataFrame, catalog: DataFrame, out_root: str) -> DataFrame:
    """Replace the station list stored under `out_root` by one that follows the latest lookups; return what changed.

    The first run starts from `links`, later ones from the stored list.
    """
    stored = curated.latest_version(spark, out_root, LINKS_TABLE)
    links = links if stored is None else spark.read.parquet(stored)
    changes = curated.write_table(lookups_plan.link_changes(links, lookups), out_root, LINK_CHANGES_TABLE)
    curated.write_table(lookups_plan.refreshed_links(links, lookups, catalog), out_root, LINKS_TABLE, files_out=1)
    return spark.read.parquet(changes)


RETRACTED_TABLE = "retracted_days"


def retract_landings(spark: SparkSession, landed: DataFrame, start: dt.datetime, end: dt.datetime, out_root: str) -> DataFrame:
    """Take what landed from `start` up to `end` out of the stored daily table; return the days that this changed.

    Each such day gets back what the other landings say, or goes. All other
    days, and the files of years without such days, stay as they are.
    """

    def faulty(c: str) -> Column:
        return (F.col(c) >= F.lit(start)) & (F.col(c) < F.lit(end))

    typed = cleaning.typed_observations(landed).where(F.col("time").isNotNull())
    stored = yearly.read_years(spark, out_root, DAILY_TABLE, cleaning.UPSERT_STATE_SCHEMA)
    days = spark.read.parquet(curated.write_table(repairs.retracted_days(typed, stored, faulty), out_root, RETRACTED_TABLE))
    years = [r.year for r in days.select(F.year("time").alias("year")).distinct().collect()]
    kept = yearly.read_years(spark, out_root, DAILY_TABLE, cleaning.UPSERT_STATE_SCHEMA, years).where(~faulty("updated_at"))
    restored = days.where(F.col("change") == "restored").select(*kept.columns)
    yearly.replace_years(spark, kept.unionByName(restored), years, out_root, DAILY_TABLE)
    return days.drop("src_file", "line_no")


COVERED_TABLE = "covered_places"


def cover_places(spark: SparkSession, seed: DataFrame, links: DataFrame, catalog: DataFrame, archive: DataFrame, out_root: str) -> DataFrame:
    """Link each place without observations to the closest station that has some, and load that station's archive.

    Works on the daily table stored under `out_root` and the station list there,
    or `links` if none is stored. Archive days count as landed before all others,
    so they fill only what the table lacks. Returns the places with their stations.
    """
    stored = curated.latest_version(spark, out_root, LINKS_TABLE)
    links = links if stored is None else spark.read.parquet(stored)
    missing = places.unlinked_places(seed, links, daily_table(spark, out_root))
    found = acquisition.covering_stations(missing, seed, links, catalog, archive)
    covered = spark.read.parquet(curated.write_table(found, out_root, COVERED_TABLE))

    new = covered.where(F.col("new_station").isNotNull())
    days = archive.join(sized_broadcast(new.select(F.col("new_station").alias("station")).distinct()), "station", "left_semi")
    year = F.year("time")
    days = days.where((year >= acquisition.FIRST_YEAR) & (year <= acquisition.LAST_YEAR)).select(
        F.lit("").alias("src_file"), F.lit(0).alias("line_no"), F.timestamp_seconds(F.lit(0)).alias("landed_at"),
        "station", *[F.col(c).cast("string").alias(c) for c in ("time", *MEASURES)],
    )
    merge_daily(spark, cleaning.typed_observations(days), out_root)
    changes = new.select("capital_id", "new_station", F.round("distance_m", 1).alias("new_distance"))
    curated.write_table(lookups_plan.relinked(links, changes, catalog), out_root, LINKS_TABLE, files_out=1)
    return covered
