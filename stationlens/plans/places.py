"""Places and their station links.

A place (a row of the seed list) reaches observations through the landed
station lookup: a link row names a station id and, as text, the place id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlens.session import sized_broadcast


def link_capital_id(c: str = "capital_id") -> F.Column:
    """The place id of a link row, read as a 64-bit integer."""
    return F.trim(F.col(c)).try_cast("bigint")


def station_places(links: DataFrame, seed: DataFrame) -> DataFrame:
    """(station, capital_id, capital): which places each linked station serves.

    A station linked to two places appears twice; links to ids missing from
    the seed are dropped. The result is a dimension (one row per place at
    most) and is broadcast behind a size check wherever it is joined.
    """
    pairs = links.select(F.col("id").alias("station"), link_capital_id().alias("capital_id")).distinct()
    places = seed.select(F.col("id").alias("capital_id"), "capital")
    return pairs.join(places, "capital_id").select("station", "capital_id", "capital")


def attach_places(rows: DataFrame, links: DataFrame, seed: DataFrame, station: str = "station") -> DataFrame:
    """Join per-station rows to the places their station serves (exact station text)."""
    dim = sized_broadcast(station_places(links, seed).withColumnRenamed("station", station))
    return rows.join(dim, station)


def distinct_places(seed: DataFrame) -> DataFrame:
    """One seed row per exact place name, the lowest id winning."""
    first = F.min(F.struct("id", "country", "capital", "lat", "lon", "iso2")).alias("_p")
    return seed.groupBy("capital").agg(first).select(
        *[F.col(f"_p.{c}").alias(c) for c in ["id", "country", "capital", "lat", "lon", "iso2"]]
    )


def slug(c: str = "capital") -> F.Column:
    """Place name with every blank character replaced by an underscore."""
    return F.regexp_replace(F.col(c), r"\s", "_")


def shared_stations(links: DataFrame, seed: DataFrame) -> DataFrame:
    """Stations linked to two or more distinct places, with those places' names."""
    pairs = links.select(F.col("id").alias("station"), link_capital_id().alias("capital_id")).distinct()
    named = pairs.join(
        seed.select(F.col("id").alias("capital_id"), "capital"), "capital_id", "left"
    )
    return (
        named.groupBy("station")
        .agg(
            F.count("capital_id").alias("place_count"),
            F.sort_array(F.collect_list(F.struct(F.col("capital").isNull().alias("n"), "capital"))).alias("_c"),
        )
        .where(F.col("place_count") >= 2)
        .select("station", "place_count", F.transform("_c", lambda s: s["capital"]).alias("capitals"))
    )


def unlinked_places(seed: DataFrame, links: DataFrame, curated: DataFrame) -> DataFrame:
    """Seed places that reach no curated observation, with the reason."""
    pairs = links.select(F.col("id").alias("station"), link_capital_id().alias("capital_id")).distinct()
    dated = curated.where(F.col("time").isNotNull()).select("station").distinct()
    served = pairs.join(dated, "station", "left_semi").select("capital_id").distinct()
    linked = pairs.select("capital_id").distinct()
    places = seed.select(F.col("id").alias("capital_id"), "capital")
    no_link = places.join(linked, "capital_id", "left_anti").withColumn("reason", F.lit("no_link"))
    no_obs = (
        places.join(linked, "capital_id", "left_semi")
        .join(served, "capital_id", "left_anti")
        .withColumn("reason", F.lit("no_observations"))
    )
    return no_link.unionByName(no_obs)


