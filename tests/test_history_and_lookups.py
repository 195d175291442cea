"""Jobs that follow landings and lookups over time agree with independent DuckDB formulations."""

from __future__ import annotations

import pytest

from stationlens import jobs
from stationlens.plans import duckdb_sql as q

from .conftest import assert_same_rows, data_dir, duck

CASES = {
    "station_day_history": q.STATION_DAY_HISTORY_SQL,
    "place_daily_series": q.PLACE_DAILY_SERIES_SQL,
    "recover_damaged_lines": q.RECOVER_DAMAGED_LINES_SQL,
    "station_switches": q.STATION_SWITCHES_SQL,
    "station_switch_bias": q.STATION_SWITCH_BIAS_SQL,
    "refresh_station_links": q.REFRESH_STATION_LINKS_SQL,
    "warming_trends": q.WARMING_TRENDS_SQL,
    "cover_missing_places": q.COVER_MISSING_PLACES_SQL,
    "retract_landings": q.RETRACT_LANDINGS_SQL,
    "typical_year": q.TYPICAL_YEAR_SQL,
    "acquisition_totals": q.ACQUISITION_TOTALS_SQL,
}


@pytest.mark.parametrize("name", CASES)
def test_result_matches_sql(spark, name):
    root = data_dir("sf0.01")
    assert assert_same_rows(getattr(jobs, name)(spark, root), duck(root), CASES[name]) > 0
