"""Physical-plan checks: how the jobs execute, not only what they return."""

from __future__ import annotations

import pytest

from stationlens import jobs
from stationlens.plans import cleaning
from stationlens.tables import MEASURES, Inputs

LAZY_JOBS = [
    "read_landed_observations", "typed_observations", "upsert_observations", "quarantine_bad_rows",
    "distinct_places", "plan_chunks", "nearest_stations", "k_nearest_stations", "station_list",
    "chunk_coverage", "capital_days", "day_conditions", "hottest_days", "coldest_days", "sunny_streaks",
    "foggy_streaks", "foggiest_places", "rainiest_places", "rainy_streaks", "dry_streaks",
    "snowiest_places", "snowy_streaks", "station_continuity", "all_condition_streaks",
    "longest_streak_per_place", "station_reporting_runs", "station_gaps", "station_coverage",
    "measure_completeness", "observation_revisions", "shared_stations", "unlinked_places",
    "orphan_observations", "link_distance_audit", "monthly_climate", "yearly_climate", "climate_normals",
    "record_extremes_per_place", "calendar_day_records", "heat_waves", "degree_days",
    "rolling_precipitation", "fog_share_by_month", "hottest_place_per_year", "pressure_drops",
    "temperature_anomalies", "fill_short_gaps", "landing_inventory", "archive_reconciliation",
    "snow_seasons", "frost_dates", "wettest_days", "dry_spells_per_year", "windiest_days", "cold_waves",
    "monthly_anomaly_series", "heavy_precipitation_days", "wind_climate",
    "approx_distinct_days", "approx_temperature_quantiles", "approx_heavy_stations",
    "approx_nearest_stations", "impute_from_neighbors",
]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_pairwise_join_and_no_python_rows(spark, sf001, name):
    p = plan(getattr(jobs, name)(spark, sf001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in p, f"{name} plans {bad}"


@pytest.mark.parametrize("name", ["hottest_days", "dry_streaks", "foggiest_places", "wettest_days"])
def test_top_k_has_no_global_sort(spark, sf001, name):
    p = plan(getattr(jobs, name)(spark, sf001))
    assert "TakeOrderedAndProject" in p and "rangepartitioning" not in p


def test_latest_landing_is_a_broadcast_semi_join(spark, sf001):
    p = plan(jobs.read_landed_observations(spark, sf001))
    assert "BroadcastHashJoin" in p and "LeftSemi" in p
    assert "SortMergeJoin" not in p


def test_scan_reads_only_needed_columns(spark, sf001):
    df = jobs.landing_inventory(spark, sf001)
    scans = [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines() if "ReadSchema" in line]
    assert scans and all("tmax" not in s and "prcp" not in s for s in scans)


@pytest.mark.parametrize(
    ("name", "measures"),
    [("heat_waves", {"tmax"}), ("dry_streaks", {"prcp"}), ("frost_dates", {"tmin"}), ("station_gaps", set()),
     ("rolling_precipitation", {"prcp"}), ("fog_share_by_month", {"rhum", "prcp", "wspd"})],
)
def test_jobs_read_only_their_own_measures(spark, sf001, name, measures):
    df = getattr(jobs, name)(spark, sf001)
    text = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    schemas = [ln for ln in text.splitlines() if ln.startswith("ReadSchema")]
    read = {m for ln in schemas for m in MEASURES if f"{m}:" in ln}
    assert schemas and read == measures


def test_fact_table_rows_shuffle_once(spark, sf001):
    from stationlens.plans import cleaning
    from stationlens.tables import Inputs

    df = cleaning.clean_observations(Inputs(spark, sf001).landed_obs)
    df.collect()
    final = plan(df).split("== Initial Plan ==")[0]
    # The typed rows are repartitioned by (station, day) once; the per-day
    # counts reuse that exchange instead of shuffling the rows again.
    own = [ln for ln in final.splitlines() if "REPARTITION_BY_COL" in ln and "ReusedExchange" not in ln]
    assert len(own) == 1 and "ReusedExchange" in final


def test_large_estimate_side_is_materialised_then_broadcast(spark, sf001, monkeypatch):
    from stationlens import session
    from stationlens.sources import landing
    from stationlens.tables import Inputs

    monkeypatch.setattr(session, "BROADCAST_ESTIMATE_LIMIT", 0)
    landed = Inputs(spark, sf001).landed_obs
    rows = landing.keep_latest_landing(landed)
    p = plan(rows)
    assert "BroadcastHashJoin" in p and "LeftSemi" in p
    # The per-file side now reads checkpointed rows instead of re-scanning the landing.
    assert p.count("landed_obs.parquet") == 1
    assert rows.count() == landing.keep_latest_landing(landed).count()


def test_merged_lines_are_dealt_out_before_they_are_sorted(spark, sf001):
    merged = cleaning.merge_versions(cleaning.typed_observations(Inputs(spark, sf001).landed_obs))
    # The plan reads from the result down to the scan.
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert max(plan.rindex("Aggregate"), plan.rindex("Sort [")) < plan.index("Exchange hashpartitioning")
