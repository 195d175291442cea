"""Values from nearby stations: for a station's gaps, and for places that several stations surround."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlens.operators import nearest as nn
from stationlens.session import sized_broadcast
from stationlens.tables import MEASURES

# Largest distance to a donor station, in metres.
DONOR_RADIUS_M = 50_000.0


def station_pairs(catalog: DataFrame, radius_m: float = DONOR_RADIUS_M) -> DataFrame:
    """(station, donor, distance_m) for every two distinct catalog stations within `radius_m`."""
    pairs = nn.within_radius(catalog, "id", "latitude", "longitude", catalog, "id", "latitude", "longitude", radius_m)
    return pairs.where(F.col("qid") != F.col("pid")).select(
        F.col("qid").alias("station"), F.col("pid").alias("donor"), "distance_m"
    )


def impute_from_neighbors(daily: DataFrame, catalog: DataFrame, radius_m: float = DONOR_RADIUS_M) -> DataFrame:
    """Missing tmax of a station day filled from the closest station reporting it that day.

    Only rows that lack tmax meet the neighbour pairs, and only donors'
    reported days meet those, both by equi-joins on (station, day).
    """
    pairs = station_pairs(catalog, radius_m)
    missing = daily.where(F.col("tmax").isNull()).select("station", "time")
    offers = daily.where(F.col("tmax").isNotNull()).select(F.col("station").alias("donor"), "time", "tmax")
    cand = missing.join(pairs, "station").join(offers, ["donor", "time"])
    best = cand.groupBy("station", "time").agg(F.min(F.struct("distance_m", "donor", "tmax")).alias("_b"))
    return best.select(
        "station",
        "time",
        F.col("_b.donor").alias("donor"),
        F.col("_b.distance_m").alias("donor_distance_m"),
        F.col("_b.tmax").alias("tmax"),
    )


def place_daily_series(seed: DataFrame, catalog: DataFrame, archive: DataFrame, radius_m: float = 50_000.0) -> DataFrame:
    """One daily series per place, each measure from the closest station within `radius_m` that reports it that day.

    Ties go to the lowest station id. The archive meets the small table of
    places around each station, and one aggregate, combined before its shuffle,
    chooses all measures.
    """
    around = nn.within_radius(seed, "id", "lat", "lon", catalog, "id", "latitude", "longitude", radius_m)
    around = sized_broadcast(around.select(F.col("qid").alias("capital_id"), F.col("pid").alias("station"), "distance_m"))
    rows = archive.join(around, "station")

    def closest(m: str) -> Column:
        reported = F.col(m).isNotNull() & ~F.isnan(m)
        return F.min(F.when(reported, F.struct("distance_m", "station", F.col(m).alias("value")))).alias(m)

    chosen = rows.groupBy("capital_id", "time").agg(*map(closest, MEASURES))
    givers = F.array_distinct(F.array_compact(F.array(*[F.col(f"{m}.station") for m in MEASURES])))
    return chosen.select("capital_id", "time", *[F.col(f"{m}.value").alias(m) for m in MEASURES], F.size(givers).cast("long").alias("stations"))
