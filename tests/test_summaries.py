"""Station audits, climate summaries and the geographic jobs agree with DuckDB.

The nearest-station formulations in SQL compare every place with every
station, a brute-force check of the grid search.
"""

from __future__ import annotations

import pytest

from stationlens import jobs
from stationlens.plans import duckdb_sql as q

from .conftest import assert_same_rows, duck

CASES = [
    ("station_reporting_runs", q.STATION_REPORTING_RUNS_SQL),
    ("station_gaps", q.STATION_GAPS_SQL),
    ("station_coverage", q.STATION_COVERAGE_SQL),
    ("measure_completeness", q.MEASURE_COMPLETENESS_SQL),
    ("observation_revisions", q.OBSERVATION_REVISIONS_SQL),
    ("orphan_observations", q.ORPHAN_OBSERVATIONS_SQL),
    ("landing_inventory", q.LANDING_INVENTORY_SQL),
    ("archive_reconciliation", q.ARCHIVE_RECONCILIATION_SQL),
    ("monthly_climate", q.MONTHLY_CLIMATE_SQL),
    ("yearly_climate", q.YEARLY_CLIMATE_SQL),
    ("climate_normals", q.CLIMATE_NORMALS_SQL),
    ("record_extremes_per_place", q.RECORD_EXTREMES_PER_PLACE_SQL),
    ("calendar_day_records", q.CALENDAR_DAY_RECORDS_SQL),
    ("heat_waves", q.HEAT_WAVES_SQL),
    ("degree_days", q.DEGREE_DAYS_SQL),
    ("rolling_precipitation", q.ROLLING_PRECIPITATION_SQL),
    ("fog_share_by_month", q.FOG_SHARE_BY_MONTH_SQL),
    ("hottest_place_per_year", q.HOTTEST_PLACE_PER_YEAR_SQL),
    ("pressure_drops", q.PRESSURE_DROPS_SQL),
    ("temperature_anomalies", q.TEMPERATURE_ANOMALIES_SQL),
    ("snow_seasons", q.SNOW_SEASONS_SQL),
    ("frost_dates", q.FROST_DATES_SQL),
    ("fill_short_gaps", q.FILL_SHORT_GAPS_SQL),
    ("nearest_stations", q.NEAREST_STATIONS_SQL),
    ("k_nearest_stations", q.K_NEAREST_STATIONS_SQL),
    ("distinct_places", q.DISTINCT_PLACES_SQL),
    ("plan_chunks", q.PLAN_CHUNKS_SQL),
    ("station_list", q.STATION_LIST_SQL),
    ("chunk_coverage", q.CHUNK_COVERAGE_SQL),
    ("link_distance_audit", q.LINK_DISTANCE_AUDIT_SQL),
    ("shared_stations", q.SHARED_STATIONS_SQL),
    ("unlinked_places", q.UNLINKED_PLACES_SQL),
    ("windiest_days", q.WINDIEST_DAYS_SQL),
    ("cold_waves", q.COLD_WAVES_SQL),
    ("monthly_anomaly_series", q.MONTHLY_ANOMALY_SERIES_SQL),
    ("heavy_precipitation_days", q.HEAVY_PRECIPITATION_DAYS_SQL),
    ("wind_climate", q.WIND_CLIMATE_SQL),
]


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name,sql", CASES, ids=[n for n, _ in CASES])
def test_matches_sql(spark, sf001, con, name, sql):
    df = getattr(jobs, name)(spark, sf001)
    assert assert_same_rows(df, con, sql) > 0
