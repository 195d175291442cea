"""The report's analyses agree with independent DuckDB formulations."""

from __future__ import annotations

import pytest

from stationlens import jobs
from stationlens.plans import duckdb_sql as q

from .conftest import assert_same_rows, duck

ORDERED = [
    ("hottest_days", q.HOTTEST_DAYS_SQL),
    ("coldest_days", q.COLDEST_DAYS_SQL),
    ("wettest_days", q.WETTEST_DAYS_SQL),
    ("sunny_streaks", q.SUNNY_STREAKS_SQL),
    ("foggy_streaks", q.FOGGY_STREAKS_SQL),
    ("rainy_streaks", q.RAINY_STREAKS_SQL),
    ("dry_streaks", q.DRY_STREAKS_SQL),
    ("snowy_streaks", q.SNOWY_STREAKS_SQL),
    ("foggiest_places", q.FOGGIEST_PLACES_SQL),
    ("rainiest_places", q.RAINIEST_PLACES_SQL),
    ("snowiest_places", q.SNOWIEST_PLACES_SQL),
    ("station_continuity", q.STATION_CONTINUITY_SQL),
]

UNORDERED = [
    ("read_landed_observations", q.READ_LANDED_OBSERVATIONS_SQL),
    ("typed_observations", q.TYPED_OBSERVATIONS_SQL),
    ("upsert_observations", q.UPSERT_OBSERVATIONS_SQL),
    ("capital_days", q.CAPITAL_DAYS_SQL),
    ("day_conditions", q.DAY_CONDITIONS_SQL),
    ("all_condition_streaks", q.ALL_CONDITION_STREAKS_SQL),
    ("longest_streak_per_place", q.LONGEST_STREAK_PER_PLACE_SQL),
    ("dry_spells_per_year", q.DRY_SPELLS_PER_YEAR_SQL),
    ("quarantine_bad_rows", q.QUARANTINE_BAD_ROWS_SQL),
]


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name,sql", ORDERED, ids=[n for n, _ in ORDERED])
def test_ranked_analysis_matches_sql(spark, sf001, con, name, sql):
    df = getattr(jobs, name)(spark, sf001)
    assert assert_same_rows(df, con, sql, ordered=True) > 0


@pytest.mark.parametrize("name,sql", UNORDERED, ids=[n for n, _ in UNORDERED])
def test_row_set_matches_sql(spark, sf001, con, name, sql):
    df = getattr(jobs, name)(spark, sf001)
    assert assert_same_rows(df, con, sql) > 0
