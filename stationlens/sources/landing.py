"""The landing zone: raw observation lines as landed, one row per CSV data line.

A file may land several times; a later landing of the same `src_file`
replaces the earlier ones. The latest-landing filter is planned as a
per-file aggregate (one row per file, partially aggregated on the map side)
that is broadcast back into a semi-join, so the large line table is filtered
in place and never shuffled for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlens.session import require_columns, sized_broadcast
from stationlens.tables import LANDED_COLUMNS, MEASURES


def latest_landings(landed: DataFrame) -> DataFrame:
    """One row per landed file: `src_file` and its latest `landed_at`."""
    return landed.groupBy("src_file").agg(F.max("landed_at").alias("landed_at"))


def keep_latest_landing(landed: DataFrame) -> DataFrame:
    """Only the lines that carry the latest landing instant of their file."""
    require_columns(landed, LANDED_COLUMNS, "landed observations")
    latest = sized_broadcast(latest_landings(landed))
    return landed.join(latest, ["src_file", "landed_at"], "left_semi")


def read_landed_observations(landed: DataFrame) -> DataFrame:
    """The landing zone as it stands: each file's latest landing, cells as text."""
    return keep_latest_landing(landed).select("src_file", "line_no", "station", "time", *MEASURES)
