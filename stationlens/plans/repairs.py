"""Corrections to the stored daily table: damaged lines won back, and faulty landings taken back.

Two repairs of a line are safe: a station id that lost its leading zeros, and a
date that carries a midnight time. Everything else stays as landed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlens.plans.cleaning import merge_versions
from stationlens.session import sized_broadcast
from stationlens.tables import MEASURES

STATION_DIGITS = 5


def damaged_stations(landed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Landed ids of fewer digits that are no station, but become one with leading zeros: station and repaired."""
    short = landed.select("station").where(F.col("station").rlike(f"^[0-9]{{1,{STATION_DIGITS - 1}}}$")).distinct()
    ids = catalog.select("id").distinct()
    padded = short.join(ids, short.station == ids.id, "left_anti").withColumn("repaired", F.lpad("station", STATION_DIGITS, "0"))
    return padded.join(ids, padded.repaired == ids.id, "left_semi")


def repaired_lines(landed: DataFrame, catalog: DataFrame) -> DataFrame:
    """The lines that a repair changes, repaired, with the text they had in old_station and old_time."""
    midnight = F.regexp_extract("time", r"^([0-9]{4}-[0-9]{2}-[0-9]{2}) 00:00:00$", 1)
    day = F.when(midnight.try_cast("date").isNotNull(), midnight)
    rows = landed.join(sized_broadcast(damaged_stations(landed, catalog)), "station", "left")
    changed = rows.withColumn("day", day).where(F.col("repaired").isNotNull() | F.col("day").isNotNull())
    return changed.select(
        "src_file", "line_no", "landed_at", F.coalesce("repaired", "station").alias("station"), F.coalesce("day", "time").alias("time"), *MEASURES,
        F.col("station").alias("old_station"), F.col("time").alias("old_time"),
    )


def won_days(repaired: DataFrame, daily: DataFrame) -> DataFrame:
    """Station days that repaired lines add to the stored daily table, or whose measures or landing they change.

    `repaired` holds typed lines and `daily` the table as stored before, with
    each winner's file and line. A repaired line wins by the usual rule.
    """
    best = merge_versions(repaired.where(F.col("time").isNotNull()))
    order = ["landed_at", "src_file", "line_no"]
    said = [F.col("landed_at").alias("updated_at"), *MEASURES]
    new = best.select("station", "time", F.struct(*order).alias("rank"), F.struct(*said).alias("new"))
    old = daily.withColumn("landed_at", F.col("updated_at")).select("station", "time", F.struct(*order).alias("old_rank"), F.struct("updated_at", *MEASURES).alias("old"))
    both = new.join(old, ["station", "time"], "left")
    wins = F.col("old").isNull() | ((F.col("rank") > F.col("old_rank")) & ~F.col("new").eqNullSafe(F.col("old")))
    return both.where(wins).select("station", "time", *[F.col(f"new.{m}").alias(m) for m in MEASURES], F.col("new.updated_at").alias("updated_at"))


def retracted_days(typed: DataFrame, daily: DataFrame, faulty: Callable[[str], Column]) -> DataFrame:
    """What the other landings say of each station day that the daily table, as stored, took from a faulty landing.

    `faulty` tells, for a column of landing instants, which are faulty. change
    is `restored`, or `removed` where no other line holds the day; then the
    measures and the landing are null. Only lines of these days are compared.
    """
    won = daily.where(faulty("updated_at")).select("station", "time")
    left = merge_versions(typed.where(~faulty("landed_at")).join(won, ["station", "time"], "left_semi"))
    change = F.when(F.col("landed_at").isNull(), "removed").otherwise("restored").alias("change")
    return won.join(left, ["station", "time"], "left").select(
        "station", "time", change, *MEASURES, F.col("landed_at").alias("updated_at"), "src_file", "line_no"
    )
