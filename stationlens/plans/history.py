"""The history of the daily table: what it said of each station day, and when.

A version of a day holds from the landing that brought it until the landing
that changed it, so the table can be read as it stood at any instant.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlens.operators.runs import equal_runs
from stationlens.plans.cleaning import statements, typed_observations
from stationlens.tables import MEASURES


def station_day_history(landed: DataFrame) -> DataFrame:
    """Every version of every station day with its period, `valid_from` up to `valid_to`; the last has no end.

    Landings that repeat a day's measures extend its version; measures that
    return after others start a new one.
    """
    # One shuffle by station and day serves the choice of rows as well as the runs.
    typed = typed_observations(landed).where(F.col("time").isNotNull()).repartition("station", "time")
    said = statements(typed)
    versions = equal_runs(said, ["station", "time"], "landed_at", MEASURES)
    return versions.select("station", "time", *MEASURES, F.col("first").alias("valid_from"), F.col("next").alias("valid_to"))


def as_of(history: DataFrame, instant: dt.datetime) -> DataFrame:
    """The daily table as it stood at an instant: station, time and measures."""
    at = F.lit(instant)
    held = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return history.where(held).select("station", "time", *MEASURES)
