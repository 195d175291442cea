"""From landed text lines to typed and curated daily observations.

* `typed_observations`: every landed line typed, nothing dropped.
* `reported_rows`: each file's latest landing, typed.
* `curated_rows`: those rows with exact repeats dropped.
* `clean_observations`: curated rows numbered per station: the fact table.
* `upsert_observations`: one row per station and day, the latest landing wins.
* `quarantine_bad_rows`: lines holding present but unusable cells.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlens.functions.typing import parse_day, typed_measure
from stationlens.session import require_columns
from stationlens.sources.landing import keep_latest_landing
from stationlens.tables import LANDED_COLUMNS, MEASURES

TYPED_COLUMNS = ["station", "time", *MEASURES]
FACT_COLUMNS = ["id", *TYPED_COLUMNS]

# Sort key standing in for a NULL day, below every representable date, so that
# a station's undated rows are numbered first and can be joined on plain equality.
_NO_DAY = -(2**31)
# Stands in for a NULL station; no landed text holds it.
_NO_STATION = "\u0000"


def typed_columns() -> list:
    """station unchanged, time parsed strictly, the eleven measures typed."""
    return [F.col("station"), parse_day("time").alias("time"), *[typed_measure(m) for m in MEASURES]]


def typed_observations(landed: DataFrame) -> DataFrame:
    """Every landed line typed: unusable cells become NULL and the row stays."""
    require_columns(landed, LANDED_COLUMNS, "landed observations")
    return landed.select("src_file", "line_no", "landed_at", *typed_columns())


def reported_rows(landed: DataFrame) -> DataFrame:
    """Each file's latest landing, typed, repeats included.

    For jobs that count a day once however many rows report it: without the
    duplicate removal Spark reads and shuffles only the columns they use.
    """
    return keep_latest_landing(landed).select(*typed_columns())


def curated_rows(landed: DataFrame) -> DataFrame:
    """Each file's latest landing, typed, with rows equal in all typed columns kept once."""
    return reported_rows(landed).dropDuplicates(TYPED_COLUMNS)


def _with_keys(rows: DataFrame) -> DataFrame:
    """Add `_day` and `_station`, which also join where the day or the station is null."""
    return rows.withColumn("_day", F.coalesce(F.unix_date("time"), F.lit(_NO_DAY))).withColumn("_station", F.coalesce("station", F.lit(_NO_STATION)))


def number_station_rows(rows: DataFrame) -> DataFrame:
    """Add `id`: each station's rows numbered 1, 2, ... by day, undated rows first.

    Numbering is split so that no task ever holds a whole station: rows are
    hashed by (station, day), numbered within their day, and each day's offset
    comes from a running sum over the per-day counts, which has at most one row
    per calendar day of the station. `rows` may already carry the keys
    `_station` and `_day` and be hash-partitioned on them; the numbering then
    reuses that partitioning.
    """
    keyed = rows if "_day" in rows.columns else _with_keys(rows).repartition("_station", "_day")
    per_day = keyed.groupBy("_station", "_day").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_station").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_day.select("_station", "_day", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within_day = Window.partitionBy("_station", "_day").orderBy(*[F.col(m).asc_nulls_first() for m in MEASURES])
    numbered = keyed.withColumn("_k", F.row_number().over(within_day))
    return numbered.join(offsets, ["_station", "_day"]).select(
        (F.col("_offset") + F.col("_k")).cast("long").alias("id"), *TYPED_COLUMNS
    )


def clean_observations(landed: DataFrame) -> DataFrame:
    """The curated daily fact table of each file's latest landing: `id`, station, time and the typed measures."""
    return clean_lines(keep_latest_landing(landed))


def clean_lines(lines: DataFrame) -> DataFrame:
    """The curated daily fact table of lines that all count.

    Rows are hashed once on (station, day); the duplicate removal, the
    per-day numbering and the per-day counts all reuse that partitioning.
    """
    rows = _with_keys(lines.select(*typed_columns()))
    rows = rows.repartition("_station", "_day").dropDuplicates([*TYPED_COLUMNS, "_station", "_day"])
    return number_station_rows(rows)


def statements(typed: DataFrame) -> DataFrame:
    """What each landing says of each station and day: its row with the greatest `src_file`, then `line_no`."""
    said = F.max(F.struct("src_file", "line_no", *MEASURES)).alias("_w")
    return typed.groupBy("station", "time", "landed_at").agg(said).select("station", "time", "landed_at", *[F.col(f"_w.{m}").alias(m) for m in MEASURES])


def latest_version(typed: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """One row per station and day: the row with the latest `landed_at`, ties to
    the greater `src_file`, then the greater `line_no`.

    Planned as a single aggregate of a struct maximum, which Spark combines on
    the map side before shuffling, so a station with many landings costs no
    more than its number of distinct days after the combine. Only `measures`
    travel with the winner, so the scan reads no other measure.
    """
    winner = F.max(F.struct("landed_at", "src_file", "line_no", *measures)).alias("_w")
    return typed.groupBy("station", "time").agg(winner).select(
        "station", "time", *[F.col(f"_w.{m}").alias(m) for m in measures], F.col("_w.landed_at").alias("updated_at")
    )


def upsert_observations(landed: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Curated daily table keyed by station and day, with the given measures; the latest landing wins."""
    typed = typed_observations(landed).where(F.col("time").isNotNull())
    return latest_version(typed, measures)


def merge_versions(typed: DataFrame, *more: str) -> DataFrame:
    """The winning typed line of each station and day, with its landing, file and line, so that it can compete again.

    Lines are dealt out by station and day first. Spark sorts them to find the
    greatest, and would otherwise sort all that one task reads from a file.
    """
    order = ["landed_at", "src_file", "line_no", *MEASURES, *more]
    return typed.repartition("station", "time").groupBy("station", "time").agg(F.max(F.struct(*order)).alias("_w")).select("station", "time", "_w.*")


# Stored form of the upserted daily table: the winner's file and line are kept
# so that later merges can break ties between equal landing instants.
UPSERT_STATE_SCHEMA = (
    "station string, time date, "
    + ", ".join(f"{m} {'int' if m == 'rhum' else 'decimal(10,2)'}" for m in MEASURES)
    + ", updated_at timestamp, src_file string, line_no int"
)


def merge_upsert(current: DataFrame, typed: DataFrame) -> DataFrame:
    """Merge a batch of typed lines with a day into an existing upserted daily table.

    Existing rows carry their winning landing as `updated_at` together with the
    file and line that produced them (`src_file`, `line_no`); merging is the
    same latest-wins reduction over the union, so a batch applied twice, or the
    whole table cut into any sequence of batches, gives the same table.
    """
    existing = current.select(
        F.col("updated_at").alias("landed_at"), "src_file", "line_no", "station", "time", *MEASURES
    )
    merged = merge_versions(existing.unionByName(typed.select(*existing.columns)))
    return merged.select("station", "time", *MEASURES, F.col("landed_at").alias("updated_at"), "src_file", "line_no")


def bad_cell(name: str) -> F.Column:
    """True when the cell is present (not NULL, not empty or blank) but types to NULL."""
    raw = F.col(name)
    typed = parse_day(raw) if name == "time" else typed_measure(name, raw)
    present = raw.isNotNull() & ~raw.rlike(r"^\s*$")
    return present & typed.isNull()


def quarantine_bad_rows(landed: DataFrame) -> DataFrame:
    """Landed lines with at least one present but unusable cell, and those cells' names."""
    require_columns(landed, LANDED_COLUMNS, "landed observations")
    names = ["time", *MEASURES]
    bad = F.array_compact(F.array(*[F.when(bad_cell(n), F.lit(n)) for n in names]))
    return (
        landed.select("src_file", "line_no", "landed_at", "station", bad.alias("bad_columns"))
        .where(F.size("bad_columns") > 0)
    )
