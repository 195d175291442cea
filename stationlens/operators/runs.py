"""Runs of consecutive calendar days, and of equal values in a log (gaps and islands).

Rows are first reduced to distinct (key, day) pairs, an aggregate that Spark
combines on the map side, so a key with very many raw rows costs no more than
its number of distinct days. A key then holds at most one row per calendar
day, which bounds every window partition by the calendar (about 20,000 days
for 1970-2025). Within a key, day minus its rank among the distinct days is
constant along a run; grouping on that value collapses each run, reusing the
window's hash partitioning without another shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def distinct_days(rows: DataFrame, keys: list[str], day: str) -> DataFrame:
    """Distinct (keys, day) pairs with a non-null day."""
    return rows.where(F.col(day).isNotNull()).select(*keys, day).distinct()


def consecutive_runs(
    rows: DataFrame,
    keys: list[str],
    day: str = "day",
    length_name: str = "duration_days",
    peaks: dict[str, str] | None = None,
) -> DataFrame:
    """Maximal runs of consecutive days per key.

    Returns `keys, start_date, end_date, <length_name>` with the length as
    BIGINT `end_date - start_date + 1`. Repeated days count once, a missing day
    breaks a run, and runs cross month and year ends. `peaks` maps an output
    name to a column whose greatest value over the run is returned too.
    """
    peaks = peaks or {}
    if peaks:
        days = (
            rows.where(F.col(day).isNotNull())
            .groupBy(*keys, day)
            .agg(*[F.max(src).alias(name) for name, src in peaks.items()])
        )
    else:
        days = distinct_days(rows, keys, day)
    order = Window.partitionBy(*keys).orderBy(day)
    island = F.date_sub(F.col(day), F.row_number().over(order))
    return (
        days.withColumn("_island", island)
        .groupBy(*keys, "_island")
        .agg(
            F.min(day).alias("start_date"),
            F.max(day).alias("end_date"),
            *[F.max(name).alias(name) for name in peaks],
        )
        .select(
            *keys,
            "start_date",
            "end_date",
            (F.datediff("end_date", "start_date") + F.lit(1)).cast("long").alias(length_name),
            *peaks,
        )
    )


def latest_run(runs: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the run with the greatest end date (an aggregate, not a sort)."""
    best = F.max(F.struct("end_date", "start_date")).alias("_r")
    return runs.groupBy(*keys).agg(best).select(
        *keys, F.col("_r.start_date").alias("start_date"), F.col("_r.end_date").alias("end_date")
    )


def longest_run(runs: DataFrame, keys: list[str], length: str = "duration_days") -> DataFrame:
    """Per key, the longest run, ties to the earliest start date."""
    best = F.min(F.struct((-F.col(length)).alias("_neg"), "start_date", "end_date", length)).alias("_r")
    return runs.groupBy(*keys).agg(best).select(
        *keys,
        F.col("_r.start_date").alias("start_date"),
        F.col("_r.end_date").alias("end_date"),
        F.col(f"_r.{length}").alias(length),
    )


def equal_runs(rows: DataFrame, keys: list[str], at: str, values: list[str], by_month: bool = False) -> DataFrame:
    """Longest runs of successive rows per key, in order of `at`, that agree in `values`; nulls are equal.

    Returns `keys`, `values`, `first` and `last` (the run's own range of `at`),
    `next` (where the key's next run starts, null for the last) and `rows`. No
    key may have two rows with one `at`. With `by_month`, runs are first found
    within each month, which many tasks share, so that a key with very many rows
    reaches the second step with few rows a month, unless its values do change.
    """
    value = F.struct(*values)
    runs = rows.select(*keys, value.alias("_value"), F.col(at).alias("first"), F.col(at).alias("last"), F.lit(1).cast("long").alias("rows"))
    if by_month:
        runs = _joined_runs(runs.withColumn("_month", F.date_trunc("month", "first")), [*keys, "_month"])
    runs = _joined_runs(runs, keys)
    following = F.lead("first").over(Window.partitionBy(*keys).orderBy("first")).alias("next")
    return runs.select(*keys, *[F.col(f"_value.{v}").alias(v) for v in values], "first", "last", following, "rows")


def _joined_runs(runs: DataFrame, keys: list[str]) -> DataFrame:
    """Neighbouring runs of equal values made one."""
    order = Window.partitionBy(*keys).orderBy("first")
    # Before a key's first row lag gives no struct, which differs from a struct of nulls.
    starts = ~F.col("_value").eqNullSafe(F.lag("_value").over(order))
    numbered = runs.withColumn("_starts", starts.cast("int")).withColumn("_run", F.sum("_starts").over(order))
    return numbered.groupBy(*keys, "_run").agg(
        F.first("_value").alias("_value"), F.min("first").alias("first"), F.max("last").alias("last"), F.sum("rows").alias("rows")
    ).drop("_run")
