"""Entry points: one function per job, each taking (spark, root).

`root` is the folder holding the input tables as `<name>.parquet`. Each
function reads the tables it needs and returns a lazy DataFrame. Jobs that
write take a further argument `out`, the folder for their tables: a rerun with
the same folder replaces what readers see there, or merges into it or resumes
where the job says so. Without it they use a fresh folder of the session's
shared checkpoint directory. They return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlens.plans import (
    acquire_flow,
    acquisition,
    analyses,
    approx,
    cleaning,
    climate,
    lookups,
    modeling,
    neighbors,
    pipeline,
    places,
    report,
    stations,
)
from stationlens.session import new_output_dir, shared_dir
from stationlens.sources import landed_csv, landing, yearly
from stationlens.tables import MEASURES, Inputs


def _curated(t: Inputs) -> DataFrame:
    return cleaning.curated_rows(t.landed_obs)


def _capital_days(t: Inputs) -> DataFrame:
    return analyses.capital_days(_curated(t), t.station_links, t.capital_seed)


def _reported(t: Inputs) -> DataFrame:
    """Typed rows for jobs that count a day once, however many rows report it."""
    return cleaning.reported_rows(t.landed_obs)


def _reported_capital_days(t: Inputs) -> DataFrame:
    return analyses.capital_days(_reported(t), t.station_links, t.capital_seed)


def _upserted(t: Inputs, *measures: str) -> DataFrame:
    """The upserted daily table with only the measures a job reads."""
    return cleaning.upsert_observations(t.landed_obs, measures)


# Landing and cleaning ------------------------------------------------------

def read_landed_observations(spark: SparkSession, root: str) -> DataFrame:
    return landing.read_landed_observations(Inputs(spark, root).landed_obs)


def typed_observations(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.typed_observations(Inputs(spark, root).landed_obs)


def upsert_observations(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge the landed lines into the daily table stored in `out`; return the table."""
    out = out or new_output_dir(spark, "upsert_observations")
    pipeline.merge_landed_batch(spark, Inputs(spark, root).landed_obs, out)
    return pipeline.daily_table(spark, out)


def quarantine_bad_rows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the landed lines with unusable cells next to the curated tables in `out`."""
    return pipeline.write_quarantine(spark, Inputs(spark, root).landed_obs, out or new_output_dir(spark, "quarantine_bad_rows"))


def recover_damaged_lines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Repair damaged station ids and dates in the daily table stored in `out`, made first if there is none; return the days won."""
    t = Inputs(spark, root)
    out = out or new_output_dir(spark, "recover_damaged_lines")
    if yearly.stored_years(spark, out, pipeline.DAILY_TABLE) is None:
        pipeline.merge_landed_batch(spark, t.landed_obs, out)
    return pipeline.recover_lines(spark, t.landed_obs, t.station_catalog, out)


#: The landings that `retract_landings` takes back unless told otherwise: June 2026.
FAULTY_FROM, FAULTY_UNTIL = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc), dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


def retract_landings(
    spark: SparkSession, root: str, out: str | None = None, start: dt.datetime = FAULTY_FROM, end: dt.datetime = FAULTY_UNTIL
) -> DataFrame:
    """Take a period of faulty landings out of the daily table stored in `out`, made first if there is none; return the days changed."""
    landed = Inputs(spark, root).landed_obs
    out = out or new_output_dir(spark, "retract_landings")
    if yearly.stored_years(spark, out, pipeline.DAILY_TABLE) is None:
        pipeline.merge_landed_batch(spark, landed, out)
    return pipeline.retract_landings(spark, landed, start, end, out)


def station_day_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write every landed version of each station day with its period of validity; `plans.history.as_of` reads an instant."""
    return pipeline.write_history(spark, Inputs(spark, root).landed_obs, out or new_output_dir(spark, "station_day_history"))


def distinct_places(spark: SparkSession, root: str) -> DataFrame:
    return places.distinct_places(Inputs(spark, root).capital_seed)


def shared_stations(spark: SparkSession, root: str) -> DataFrame:
    t = Inputs(spark, root)
    return places.shared_stations(t.station_links, t.capital_seed)


def unlinked_places(spark: SparkSession, root: str) -> DataFrame:
    t = Inputs(spark, root)
    return places.unlinked_places(t.capital_seed, t.station_links, _reported(t))


# Report analyses -----------------------------------------------------------

def capital_days(spark: SparkSession, root: str) -> DataFrame:
    return _capital_days(Inputs(spark, root))


def day_conditions(spark: SparkSession, root: str) -> DataFrame:
    return analyses.day_conditions(_curated(Inputs(spark, root)))


def hottest_days(spark: SparkSession, root: str) -> DataFrame:
    return analyses.hottest_days(analyses.contenders(_reported_capital_days(Inputs(spark, root)), "tmax"))


def coldest_days(spark: SparkSession, root: str) -> DataFrame:
    return analyses.coldest_days(analyses.contenders(_reported_capital_days(Inputs(spark, root)), "tmin", highest=False))


def wettest_days(spark: SparkSession, root: str) -> DataFrame:
    return analyses.wettest_days(analyses.contenders(_reported_capital_days(Inputs(spark, root)), "prcp"))


def windiest_days(spark: SparkSession, root: str) -> DataFrame:
    return analyses.windiest_days(analyses.contenders(_reported_capital_days(Inputs(spark, root)), "wpgt"))


def sunny_streaks(spark: SparkSession, root: str) -> DataFrame:
    return analyses.sunny_streaks(_reported_capital_days(Inputs(spark, root)))


def foggy_streaks(spark: SparkSession, root: str) -> DataFrame:
    return analyses.foggy_streaks(_reported_capital_days(Inputs(spark, root)))


def rainy_streaks(spark: SparkSession, root: str) -> DataFrame:
    return analyses.rainy_streaks(_reported_capital_days(Inputs(spark, root)))


def dry_streaks(spark: SparkSession, root: str) -> DataFrame:
    return analyses.dry_streaks(_reported_capital_days(Inputs(spark, root)))


def snowy_streaks(spark: SparkSession, root: str) -> DataFrame:
    return analyses.snowy_streaks(_reported_capital_days(Inputs(spark, root)))


def foggiest_places(spark: SparkSession, root: str) -> DataFrame:
    return analyses.foggiest_places(_capital_days(Inputs(spark, root)))


def rainiest_places(spark: SparkSession, root: str) -> DataFrame:
    return analyses.rainiest_places(_capital_days(Inputs(spark, root)))


def snowiest_places(spark: SparkSession, root: str) -> DataFrame:
    return analyses.snowiest_places(_reported_capital_days(Inputs(spark, root)))


def station_continuity(spark: SparkSession, root: str) -> DataFrame:
    t = Inputs(spark, root)
    return analyses.station_continuity(_reported(t), t.station_links, t.capital_seed)


def all_condition_streaks(spark: SparkSession, root: str) -> DataFrame:
    return analyses.all_condition_streaks(_reported_capital_days(Inputs(spark, root)))


def longest_streak_per_place(spark: SparkSession, root: str) -> DataFrame:
    return analyses.longest_streak_per_place(_reported_capital_days(Inputs(spark, root)))


def dry_spells_per_year(spark: SparkSession, root: str) -> DataFrame:
    return analyses.dry_spells_per_year(_reported_capital_days(Inputs(spark, root)))


# Station audits --------------------------------------------------------------

def station_reporting_runs(spark: SparkSession, root: str) -> DataFrame:
    return stations.station_reporting_runs(_reported(Inputs(spark, root)))


def station_gaps(spark: SparkSession, root: str) -> DataFrame:
    return stations.station_gaps(_reported(Inputs(spark, root)))


def station_coverage(spark: SparkSession, root: str) -> DataFrame:
    return stations.station_coverage(_curated(Inputs(spark, root)))


def measure_completeness(spark: SparkSession, root: str) -> DataFrame:
    return stations.measure_completeness(cleaning.upsert_observations(Inputs(spark, root).landed_obs))


def observation_revisions(spark: SparkSession, root: str) -> DataFrame:
    return stations.observation_revisions(cleaning.typed_observations(Inputs(spark, root).landed_obs))


def orphan_observations(spark: SparkSession, root: str) -> DataFrame:
    t = Inputs(spark, root)
    return stations.orphan_observations(_curated(t), t.station_links, t.station_catalog)


def landing_inventory(spark: SparkSession, root: str) -> DataFrame:
    return stations.landing_inventory(Inputs(spark, root).landed_obs)


def archive_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    t = Inputs(spark, root)
    return stations.archive_reconciliation(cleaning.upsert_observations(t.landed_obs), t.provider_daily)


# The log of station lookups ----------------------------------------------------

def station_switches(spark: SparkSession, root: str) -> DataFrame:
    return lookups.station_switches(Inputs(spark, root).station_lookups)


def station_switch_bias(spark: SparkSession, root: str) -> DataFrame:
    t = Inputs(spark, root)
    return lookups.station_switch_bias(t.station_lookups, t.provider_daily)


def refresh_station_links(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Bring the station list stored in `out` up to date with the latest lookups; return the places that changed."""
    t = Inputs(spark, root)
    return pipeline.refresh_links(spark, t.station_links, t.station_lookups, t.station_catalog, out or new_output_dir(spark, "refresh_station_links"))


# Climate summaries -----------------------------------------------------------

def _daily(t: Inputs, *measures: str) -> DataFrame:
    """Daily rows of every place with only the measures a job reads."""
    return climate.daily_rows(_upserted(t, *measures), t.station_links, t.capital_seed)


def monthly_climate(spark: SparkSession, root: str) -> DataFrame:
    return climate.monthly_climate(_daily(Inputs(spark, root), "tmax", "tmin", "prcp", "snwd", "tsun"))


def wind_climate(spark: SparkSession, root: str) -> DataFrame:
    return climate.wind_climate(_daily(Inputs(spark, root), "wspd", "wpgt"))


def yearly_climate(spark: SparkSession, root: str) -> DataFrame:
    return climate.yearly_climate(_daily(Inputs(spark, root), "tmax", "tmin", "prcp", "snwd"))


def climate_normals(spark: SparkSession, root: str) -> DataFrame:
    return climate.climate_normals(_daily(Inputs(spark, root), "tmax", "tmin", "prcp"))


def record_extremes_per_place(spark: SparkSession, root: str) -> DataFrame:
    return climate.record_extremes_per_place(_daily(Inputs(spark, root), "tmax", "tmin"))


def calendar_day_records(spark: SparkSession, root: str) -> DataFrame:
    return climate.calendar_day_records(_daily(Inputs(spark, root), "tmax", "tmin"))


def heat_waves(spark: SparkSession, root: str) -> DataFrame:
    return climate.heat_waves(_daily(Inputs(spark, root), "tmax"))


def cold_waves(spark: SparkSession, root: str) -> DataFrame:
    return climate.cold_waves(_daily(Inputs(spark, root), "tmin"))


def monthly_anomaly_series(spark: SparkSession, root: str) -> DataFrame:
    return climate.monthly_anomaly_series(_daily(Inputs(spark, root), "tmax", "tmin", "prcp"))


def heavy_precipitation_days(spark: SparkSession, root: str) -> DataFrame:
    return climate.heavy_precipitation_days(_daily(Inputs(spark, root), "prcp"))


def warming_trends(spark: SparkSession, root: str) -> DataFrame:
    return climate.warming_trends(_daily(Inputs(spark, root), "tmax"))


def typical_year(spark: SparkSession, root: str) -> DataFrame:
    return climate.typical_year(_daily(Inputs(spark, root), *MEASURES))


def degree_days(spark: SparkSession, root: str) -> DataFrame:
    return climate.degree_days(_daily(Inputs(spark, root), "temp"))


def rolling_precipitation(spark: SparkSession, root: str) -> DataFrame:
    return climate.rolling_precipitation(_upserted(Inputs(spark, root), "prcp"))


def fog_share_by_month(spark: SparkSession, root: str) -> DataFrame:
    return climate.fog_share_by_month(_daily(Inputs(spark, root), "rhum", "prcp", "wspd"))


def hottest_place_per_year(spark: SparkSession, root: str) -> DataFrame:
    return climate.hottest_place_per_year(_daily(Inputs(spark, root), "tmax"))


def pressure_drops(spark: SparkSession, root: str) -> DataFrame:
    return climate.pressure_drops(_upserted(Inputs(spark, root), "pres"))


def temperature_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return climate.temperature_anomalies(_daily(Inputs(spark, root), "tmax", "tmin", "prcp"))


def snow_seasons(spark: SparkSession, root: str) -> DataFrame:
    return climate.snow_seasons(_daily(Inputs(spark, root), "snwd"))


def frost_dates(spark: SparkSession, root: str) -> DataFrame:
    return climate.frost_dates(_daily(Inputs(spark, root), "tmin"))


def fill_short_gaps(spark: SparkSession, root: str) -> DataFrame:
    return climate.fill_short_gaps(_upserted(Inputs(spark, root), "temp", "tmax", "tmin"))


# Stations and places ---------------------------------------------------------

def nearest_stations(spark: SparkSession, root: str) -> DataFrame:
    t = Inputs(spark, root)
    return acquisition.nearest_stations(t.capital_seed, t.station_catalog)


def k_nearest_stations(spark: SparkSession, root: str) -> DataFrame:
    t = Inputs(spark, root)
    return acquisition.k_nearest_stations(t.capital_seed, t.station_catalog)


def plan_chunks(spark: SparkSession, root: str) -> DataFrame:
    return acquisition.plan_chunks(Inputs(spark, root).capital_seed)


def station_list(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Land the station list as one CSV file in `out`; return its rows."""
    t = Inputs(spark, root)
    stations_df = acquisition.station_list(acquisition.place_stations(t.capital_seed, t.station_catalog), t.station_catalog)
    landed_csv.land_table(spark, stations_df, out or new_output_dir(spark, "station_list"), acquire_flow.STATION_LIST)
    return stations_df


def chunk_coverage(spark: SparkSession, root: str) -> DataFrame:
    """The archive days of every planned chunk; the log tells how many chunks have data out of all."""
    t = Inputs(spark, root)
    shared_dir(spark)
    matched = acquisition.place_stations(t.capital_seed, t.station_catalog)
    coverage = acquisition.chunk_coverage(t.capital_seed, matched, t.provider_daily).checkpoint()
    acquisition.report_coverage(coverage)
    return coverage


def acquisition_totals(spark: SparkSession, root: str) -> DataFrame:
    """One row: how many planned chunks have archive days, and how many are planned."""
    t = Inputs(spark, root)
    matched = acquisition.place_stations(t.capital_seed, t.station_catalog)
    coverage = acquisition.chunk_coverage(t.capital_seed, matched, t.provider_daily)
    return coverage.agg(F.count_if("has_data").alias("processed_chunks"), F.count(F.lit(1)).alias("total_chunks"))


def cover_missing_places(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Give every place without observations the closest station that has some, in the tables stored in `out`."""
    t = Inputs(spark, root)
    out = out or new_output_dir(spark, "cover_missing_places")
    if yearly.stored_years(spark, out, pipeline.DAILY_TABLE) is None:
        pipeline.merge_landed_batch(spark, t.landed_obs, out)
    return pipeline.cover_places(spark, t.capital_seed, t.station_links, t.station_catalog, t.provider_daily, out)


def link_distance_audit(spark: SparkSession, root: str) -> DataFrame:
    t = Inputs(spark, root)
    return acquisition.link_distance_audit(t.station_links, t.capital_seed, t.station_catalog)


# Writing jobs ----------------------------------------------------------------

def clean_observations(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the curated fact table; return it as written."""
    out = out or new_output_dir(spark, "clean_observations")
    return pipeline.write_clean_observations(spark, Inputs(spark, root).landed_obs, out)


def load_dimensions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write curated capitals and stations (one file each); return the stations table."""
    t = Inputs(spark, root)
    out = out or new_output_dir(spark, "load_dimensions")
    _, stations_df = pipeline.write_dimensions(spark, t.capital_seed, t.station_links, out)
    return stations_df


def publish_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the curated tables, publish them in the catalog and count what is readable."""
    t = Inputs(spark, root)
    out = out or new_output_dir(spark, "publish_tables")
    pipeline.write_clean_observations(spark, t.landed_obs, out)
    pipeline.write_dimensions(spark, t.capital_seed, t.station_links, out)
    names = pipeline.publish_curated(spark, out)
    counts = pipeline.published_counts(spark, names)
    return spark.createDataFrame(counts.collect(), counts.schema)


def weather_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run the eleven analyses, register them as views and write the report dataset."""
    t = Inputs(spark, root)
    out = out or new_output_dir(spark, "weather_report")
    # No cache: the report is one plan, and Spark reuses the shared exchanges
    # (curated rows, per-day summary, runs) across its sections.
    curated_df = _curated(t)
    days = analyses.capital_days(curated_df, t.station_links, t.capital_seed)
    results = report.analysis_results(days, curated_df, t.station_links, t.capital_seed)
    report.register_views(results)
    return pipeline.write_report(spark, report.weather_report(spark, results), out)


#: Landings from here on are what `report_changes` reports on.
PREVIOUS_RELEASE = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


def report_changes(spark: SparkSession, root: str, since: dt.datetime = PREVIOUS_RELEASE) -> DataFrame:
    """Report entries that landings from `since` on brought or removed."""
    t = Inputs(spark, root)

    def cells(landed: DataFrame) -> DataFrame:
        rows = cleaning.curated_rows(landed)
        days = analyses.capital_days(rows, t.station_links, t.capital_seed)
        return report.weather_report(spark, report.analysis_results(days, rows, t.station_links, t.capital_seed))

    return report.changed_entries(cells(t.landed_obs.where(F.col("landed_at") < F.lit(since))), cells(t.landed_obs))


def acquire_observations(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Land chunk files, the station list and the seed; return the landed rows read back."""
    t = Inputs(spark, root)
    out = out or new_output_dir(spark, "acquire_observations")
    acquired = acquire_flow.acquire(spark, t.capital_seed, t.station_catalog, t.provider_daily, out, resume=False)
    # Files of an earlier run whose chunk no longer has data are left out.
    return acquire_flow.landed_rows(spark, t.capital_seed, out, acquired.covered)


def clean_landed_files(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the curated tables from landed CSV files; here `root` is the landing folder that an acquisition filled."""
    return acquire_flow.clean_landing(spark, root, out or new_output_dir(spark, "clean_landed_files"))


def tables_from_landing_folder(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write and publish the three curated tables from the landed CSV files in `root`; return the published fact table."""
    return spark.table(pipeline.tables_from_folder(spark, root, out or new_output_dir(spark, "tables_from_landing_folder")).weather_data)


def refresh_all(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The whole chain from seed, catalog and archive to the report; in the same `out` it resumes after a stop."""
    t = Inputs(spark, root)
    out = out or new_output_dir(spark, "refresh_all")
    return acquire_flow.refresh_all(spark, t.capital_seed, t.station_catalog, t.provider_daily, out)


# Approximate summaries -------------------------------------------------------

def approx_distinct_days(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_days(cleaning.typed_observations(Inputs(spark, root).landed_obs))


def approx_temperature_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_temperature_quantiles(_daily(Inputs(spark, root), "tmax"))


def approx_heavy_stations(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_heavy_stations(Inputs(spark, root).landed_obs)


def approx_nearest_stations(spark: SparkSession, root: str) -> DataFrame:
    t = Inputs(spark, root)
    return approx.approx_nearest_stations(t.capital_seed, t.station_catalog)


# Neighbours and models -------------------------------------------------------

def place_daily_series(spark: SparkSession, root: str) -> DataFrame:
    t = Inputs(spark, root)
    return neighbors.place_daily_series(t.capital_seed, t.station_catalog, t.provider_daily)


def impute_from_neighbors(spark: SparkSession, root: str) -> DataFrame:
    t = Inputs(spark, root)
    return neighbors.impute_from_neighbors(_upserted(t, "tmax"), t.station_catalog)


def forecast_next_day_tmax(spark: SparkSession, root: str) -> DataFrame:
    return modeling.forecast_next_day_tmax(_upserted(Inputs(spark, root), "tmax"))


def climate_zones(spark: SparkSession, root: str) -> DataFrame:
    return modeling.climate_zones(_daily(Inputs(spark, root), "tmax", "tmin", "prcp"))


def anomaly_detection(spark: SparkSession, root: str) -> DataFrame:
    t = Inputs(spark, root)
    return modeling.anomaly_detection(cleaning.upsert_observations(t.landed_obs), t.station_catalog)
