"""The report's analyses over curated daily rows joined to their places.

Every analysis starts from `capital_days`: curated rows joined to the places
their station serves. Place dimensions are small and broadcast, so the fact
rows are never shuffled for the join. Rankings use a total order (the metric,
then the place name, then the day) so that every top-10 is deterministic.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlens.functions.conditions import CONDITIONS, condition, condition_flags
from stationlens.operators.ranking import top_k
from stationlens.operators.runs import consecutive_runs, latest_run, longest_run
from stationlens.plans.places import attach_places
from stationlens.tables import MEASURES

STREAK_COLUMNS = ["capital", "start_date", "end_date", "duration_days"]


def capital_days(curated: DataFrame, links: DataFrame, seed: DataFrame) -> DataFrame:
    """Curated rows joined to their places: one row per row and place it serves."""
    joined = attach_places(curated, links, seed)
    return joined.select(
        "capital_id", "capital", "station", F.col("time").alias("weather_date"), *MEASURES
    )


def day_conditions(curated: DataFrame) -> DataFrame:
    """Each dated curated row classified by the report's five day conditions."""
    return curated.where(F.col("time").isNotNull()).select("station", "time", *condition_flags())


# Extremes -----------------------------------------------------------------

def contenders(days: DataFrame, measure: str, highest: bool = True, k: int = 10) -> DataFrame:
    """The rows, repeats dropped, that can be among the k with the highest (or lowest) `measure`.

    Rows as good as the k-th best distinct value are at least k. Finding that
    value moves one row for each value, so repeats are looked for, which takes a
    shuffle over all columns, only among the few rows that reach it. With fewer
    than k values all rows stay.
    """
    values = days.select(measure).where(F.col(measure).isNotNull()).distinct()
    best = values.orderBy(F.desc(measure) if highest else F.asc(measure)).limit(k)
    last = F.min(measure) if highest else F.max(measure)
    bound = best.agg(F.when(F.count(F.lit(1)) == k, last)).scalar()
    # No measure is worse than this, so rows without one count only where the bound is open.
    worst = F.lit(Decimal("-99999999.99" if highest else "99999999.99"))
    value, bound = F.coalesce(measure, worst), F.coalesce(bound, worst)
    return days.where(value >= bound if highest else value <= bound).distinct()


def hottest_days(days: DataFrame, k: int = 10) -> DataFrame:
    """The k highest daily maxima; rows without tmax fill places only when needed."""
    order = [F.desc_nulls_last("tmax"), F.asc("capital"), F.asc_nulls_last("weather_date")]
    return top_k(days.select("weather_date", "tmax", "capital"), order, k)


def coldest_days(days: DataFrame, k: int = 10) -> DataFrame:
    """The k lowest daily minima among rows that report one."""
    order = [F.asc("tmin"), F.asc("capital"), F.asc_nulls_last("weather_date")]
    rows = days.where(F.col("tmin").isNotNull()).select("weather_date", "tmin", "capital")
    return top_k(rows, order, k)


def wettest_days(days: DataFrame, k: int = 10) -> DataFrame:
    """The k days with the most precipitation at any place."""
    order = [F.desc("prcp"), F.asc("capital"), F.asc_nulls_last("weather_date")]
    rows = days.where(F.col("prcp").isNotNull()).select("weather_date", "prcp", "capital")
    return top_k(rows, order, k)


def windiest_days(days: DataFrame, k: int = 10) -> DataFrame:
    """The k highest peak gusts at any place, in the style of the temperature rankings."""
    order = [F.desc("wpgt"), F.asc("capital"), F.asc_nulls_last("weather_date")]
    rows = days.where(F.col("wpgt").isNotNull()).select("weather_date", "wpgt", "capital")
    return top_k(rows, order, k)


# Spells -------------------------------------------------------------------

def condition_runs(days: DataFrame, name: str) -> DataFrame:
    """Every run of consecutive days meeting condition `name`, per place name.

    A day qualifies when at least one of its rows meets the condition; the
    filter runs before the day reduction, so it reaches the scan where it can.
    """
    rows = days.where(condition(name)).select("capital", "weather_date")
    return consecutive_runs(rows, ["capital"], "weather_date")


def top_streaks(runs: DataFrame, k: int = 10) -> DataFrame:
    order = [F.desc("duration_days"), F.asc("capital"), F.asc("start_date")]
    return top_k(runs.select(*STREAK_COLUMNS), order, k)


def sunny_streaks(days: DataFrame, k: int = 10) -> DataFrame:
    return top_streaks(condition_runs(days, "sunny"), k)


def foggy_streaks(days: DataFrame, k: int = 10) -> DataFrame:
    return top_streaks(condition_runs(days, "foggy"), k)


def rainy_streaks(days: DataFrame, k: int = 10) -> DataFrame:
    return top_streaks(condition_runs(days, "rainy"), k)


def dry_streaks(days: DataFrame, k: int = 10) -> DataFrame:
    return top_streaks(condition_runs(days, "dry"), k)


def snowy_streaks(days: DataFrame, k: int = 10) -> DataFrame:
    return top_streaks(condition_runs(days, "snowy"), k)


def place_day_summary(days: DataFrame) -> DataFrame:
    """One row per (place name, day): the condition flags and the sums the place
    summaries need. Rows are combined on the map side before the shuffle, so
    every day-based analysis can start from this one reduction."""
    rhum_rows = F.col("rhum").isNotNull()
    return days.groupBy("capital", "weather_date").agg(
        *[F.max(condition(c)).alias(c) for c in CONDITIONS],
        F.sum("rhum").alias("rhum_sum"),
        F.count("rhum").alias("rhum_n"),
        F.sum(F.when(rhum_rows, F.col("prcp"))).alias("humid_prcp_sum"),
        F.sum(F.when(F.col("prcp") > 0, F.col("prcp"))).alias("rain_sum"),
    )


def runs_from_summary(summary: DataFrame) -> DataFrame:
    """Every run of every condition per place name, from the per-day summary."""
    dated = summary.where(F.col("weather_date").isNotNull()).select("capital", "weather_date", *CONDITIONS)
    stacked = dated.unpivot(["capital", "weather_date"], CONDITIONS, "condition", "met").where("met")
    runs = consecutive_runs(stacked, ["condition", "capital"], "weather_date")
    return runs.select("condition", *STREAK_COLUMNS)


def all_condition_streaks(days: DataFrame) -> DataFrame:
    """Every run of every condition for every place name, in one pass.

    Rows are reduced to one flag set per (place name, day) first, then
    unpivoted into (condition, place, day) for the days that qualify, and the
    runs are found per (condition, place).
    """
    return runs_from_summary(place_day_summary(days))


def streaks_of(runs: DataFrame, name: str, k: int = 10) -> DataFrame:
    """The k longest runs of one condition from `all_condition_streaks` output."""
    return top_streaks(runs.where(F.col("condition") == name), k)


def longest_streak_per_place(days: DataFrame) -> DataFrame:
    """Each place name's longest run of each condition, ties to the earliest start."""
    best = longest_run(all_condition_streaks(days), ["capital", "condition"])
    return best.select("capital", "condition", "start_date", "end_date", "duration_days")


def dry_spells_per_year(days: DataFrame) -> DataFrame:
    """Each place name's longest dry spell starting in each calendar year."""
    runs = condition_runs(days, "dry").withColumn("year", F.year("start_date"))
    best = longest_run(runs, ["capital", "year"])
    return best.select("capital", "year", "start_date", "end_date", "duration_days")


# Place summaries ----------------------------------------------------------

def place_totals(summary: DataFrame) -> DataFrame:
    """Per place name, the totals behind the fog, rain and snow rankings, in one aggregate."""
    dated = F.col("weather_date").isNotNull()
    humid = F.col("rhum_n") > 0
    return summary.groupBy("capital").agg(
        F.max(humid).alias("has_humidity"),
        F.try_divide(F.sum("rhum_sum"), F.sum("rhum_n")).alias("mean_rhum"),
        F.count(F.when(dated & F.col("foggy"), F.lit(1))).alias("foggy_days"),
        F.sum(F.when(humid, F.col("humid_prcp_sum"))).cast("decimal(20,2)").alias("humid_precipitation"),
        F.count(F.when(dated & humid, F.lit(1))).alias("humid_days"),
        F.max("rainy").alias("has_rain"),
        F.sum("rain_sum").cast("decimal(20,2)").alias("rain_total"),
        F.count(F.when(dated & F.col("rainy"), F.lit(1))).alias("rain_days"),
        F.count(F.when(dated & F.col("snowy"), F.lit(1))).alias("snow_days"),
    )


def foggiest_from_totals(totals: DataFrame, k: int = 10) -> DataFrame:
    """Places ranked by their share of foggy days among days that report humidity."""
    share = F.round(F.try_divide(F.col("foggy_days"), F.col("humid_days")) * F.lit(100), 1)
    result = totals.where("has_humidity").select(
        "capital",
        F.round("mean_rhum").cast("long").alias("avg_rhum"),
        "foggy_days",
        F.col("humid_precipitation").alias("total_precipitation"),
        F.col("humid_days").alias("total_days"),
        share.cast("double").alias("foggy_days_percentage"),
    )
    return top_k(result, [F.desc_nulls_last("foggy_days_percentage"), F.asc("capital")], k)


def rainiest_from_totals(totals: DataFrame, k: int = 10) -> DataFrame:
    """Places ranked by total precipitation over their rainy rows."""
    result = totals.where("has_rain").select(
        "capital", F.col("rain_total").alias("total_precipitation"), F.col("rain_days").alias("total_days")
    )
    return top_k(result, [F.desc("total_precipitation"), F.asc("capital")], k)


def snowiest_from_totals(totals: DataFrame, k: int = 10) -> DataFrame:
    """Places ranked by their number of days with snow on the ground."""
    result = totals.where(F.col("snow_days") > 0).select("capital", "snow_days")
    return top_k(result, [F.desc("snow_days"), F.asc("capital")], k)


def foggiest_places(days: DataFrame, k: int = 10) -> DataFrame:
    """Places ranked by their share of foggy days among days that report humidity.

    Rows are first combined per (place name, day), so the two distinct-day
    counts become plain counts over the combined rows and no Expand of the
    input is needed.
    """
    return foggiest_from_totals(place_totals(place_day_summary(days.where(F.col("rhum").isNotNull()))), k)


def rainiest_places(days: DataFrame, k: int = 10) -> DataFrame:
    """Places ranked by total precipitation over their rainy rows."""
    return rainiest_from_totals(place_totals(place_day_summary(days.where(F.col("prcp") > 0))), k)


def snowiest_places(days: DataFrame, k: int = 10) -> DataFrame:
    """Places ranked by their number of days with snow on the ground."""
    return snowiest_from_totals(place_totals(place_day_summary(days.where(F.col("snwd") > 0))), k)


# Station continuity -------------------------------------------------------

def station_runs(curated: DataFrame) -> DataFrame:
    """Every unbroken run of reporting days per station text."""
    return consecutive_runs(curated.select("station", "time"), ["station"], "time")


def station_continuity(curated: DataFrame, links: DataFrame, seed: DataFrame) -> DataFrame:
    """Each linked station's most recent unbroken reporting run, longest first.

    The latest run is chosen per station before places are attached, so the
    join touches one row per station.
    """
    latest = latest_run(station_runs(curated), ["station"])
    return continuity_from_runs(latest, links, seed)


def continuity_from_runs(latest: DataFrame, links: DataFrame, seed: DataFrame) -> DataFrame:
    """Attach each station's latest run (station, start_date, end_date) to its places."""
    joined = attach_places(latest, links, seed)
    result = joined.select(
        "capital",
        "start_date",
        "end_date",
        (F.datediff("end_date", "start_date") + F.lit(1)).cast("long").alias("constantly_work_days"),
    )
    return result.orderBy(F.desc("constantly_work_days"), F.asc("capital"), F.asc("start_date"))
