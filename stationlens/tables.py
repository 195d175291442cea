"""The input tables and the names of their columns."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# The eleven daily measures, in table order.
MEASURES = ["temp", "tmax", "tmin", "rhum", "prcp", "snwd", "wspd", "wpgt", "pres", "tsun", "cldc"]

# Columns of a landed observation line.
LANDED_COLUMNS = ["src_file", "line_no", "landed_at", "station", "time", *MEASURES]

SEED_COLUMNS = ["id", "country", "capital", "lat", "lon", "iso2"]

CATALOG_COLUMNS = ["id", "name", "country", "region", "latitude", "longitude", "elevation", "timezone"]

# Columns of the landed station list.
LINK_COLUMNS = [*CATALOG_COLUMNS, "distance", "capital_id"]


@dataclass(frozen=True)
class Inputs:
    """Lazy handles on the input tables stored as `<root>/<name>.parquet`."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root.rstrip('/')}/{name}.parquet")

    @property
    def landed_obs(self) -> DataFrame:
        return self.table("landed_obs")

    @property
    def capital_seed(self) -> DataFrame:
        return self.table("capital_seed")

    @property
    def station_links(self) -> DataFrame:
        return self.table("station_links")

    @property
    def station_catalog(self) -> DataFrame:
        return self.table("station_catalog")

    @property
    def station_lookups(self) -> DataFrame:
        return self.table("station_lookups")

    @property
    def provider_daily(self) -> DataFrame:
        return self.table("provider_daily")
