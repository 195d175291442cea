"""Day conditions of the weather report.

Each predicate is NULL-safe in the way the report defines it: a comparison
with a missing measure is false, except that fog treats missing rain as 0 mm
and missing wind as 999 km/h (so missing rain passes and missing wind fails).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Report thresholds: sunny from 300 sunshine minutes; fog from 95 % humidity
# with at most 1 mm rain and wind below 5 km/h.
SUNNY_MIN_TSUN = 300
FOG_MIN_RHUM = 95
FOG_MAX_PRCP = 1
FOG_WSPD_BELOW = 5

CONDITIONS = ["sunny", "foggy", "rainy", "dry", "snowy"]


def _flag(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def is_sunny(min_tsun: float = SUNNY_MIN_TSUN) -> Column:
    return _flag(F.col("tsun") >= F.lit(min_tsun))


def is_foggy(
    min_rhum: float = FOG_MIN_RHUM, max_prcp: float = FOG_MAX_PRCP, wspd_below: float = FOG_WSPD_BELOW
) -> Column:
    return _flag(
        (F.col("rhum") >= F.lit(min_rhum))
        & (F.coalesce(F.col("prcp"), F.lit(0)) <= F.lit(max_prcp))
        & (F.coalesce(F.col("wspd"), F.lit(999)) < F.lit(wspd_below))
    )


def is_rainy() -> Column:
    return _flag(F.col("prcp") > F.lit(0))


def is_dry() -> Column:
    return _flag(F.col("prcp") == F.lit(0))


def is_snowy() -> Column:
    return _flag(F.col("snwd") > F.lit(0))


def condition(name: str) -> Column:
    """The predicate of one named condition."""
    return {
        "sunny": is_sunny,
        "foggy": is_foggy,
        "rainy": is_rainy,
        "dry": is_dry,
        "snowy": is_snowy,
    }[name]()


def condition_flags() -> list[Column]:
    """All five conditions as non-null boolean columns named after them."""
    return [condition(n).alias(n) for n in CONDITIONS]
