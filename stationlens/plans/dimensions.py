"""Curated dimension tables: places and the landed station list, typed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlens.plans.places import link_capital_id


def _decimal(c: str, scale: int) -> F.Column:
    return F.trim(F.col(c)).try_cast(f"decimal(10,{scale})")


def _whole_number(c: str) -> F.Column:
    text = F.trim(F.col(c))
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("int"))


def curated_stations(links: DataFrame) -> DataFrame:
    """The landed station list typed: one row per link row; bad cells become NULL."""
    return links.select(
        "id",
        "name",
        "country",
        "region",
        _decimal("latitude", 4).alias("latitude"),
        _decimal("longitude", 4).alias("longitude"),
        _whole_number("elevation").alias("elevation"),
        "timezone",
        _decimal("distance", 1).alias("distance"),
        link_capital_id().alias("capital_id"),
    )


def curated_capitals(seed: DataFrame) -> DataFrame:
    """The place seed typed: coordinates as DECIMAL(10,4), names unchanged."""
    return seed.select(
        F.col("id").try_cast("bigint").alias("id"),
        "country",
        "capital",
        F.col("lat").try_cast("double").try_cast("decimal(10,4)").alias("lat"),
        F.col("lon").try_cast("double").try_cast("decimal(10,4)").alias("lon"),
        "iso2",
    )
