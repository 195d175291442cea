"""Landed CSV files: chunk files per place and decade, and the dimension lists.

Chunk files are written by Spark in one pass: rows are hash-partitioned by
chunk, so each chunk's rows meet in one task and become exactly one file,
sorted by day. Spark names its own part files, so each one is then moved to
its landing name `weather_result/<slug>/output-<slug>-<y0>-<y1>.csv`; only
file names pass through the driver, never rows.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationlens.session import shared_dir, sized_broadcast
from stationlens.sources import files
from stationlens.tables import MEASURES

OBSERVATION_HEADER = ["station", "time", *MEASURES]
RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in OBSERVATION_HEADER])
TYPED_SCHEMA = T.StructType(
    [T.StructField("station", T.StringType()), T.StructField("time", T.DateType())]
    + [T.StructField(m, T.DoubleType()) for m in MEASURES]
)
LANDING_GLOB = "weather_result/*/*.csv"


def _staging(root: str) -> str:
    return f"{root.rstrip('/')}/_staging-{uuid.uuid4().hex[:12]}"


def land_chunks(spark: SparkSession, rows: DataFrame, landing_root: str) -> int:
    """Write one CSV file with a header per landing path that has rows; returns the number of files.

    `rows` holds the relative landing `path` of its chunk, station, time and
    the measures. The write is partitioned by that path, so each folder name
    carries its file's target (percent-escaped by Spark) and the files can be
    moved without any row or plan passing through the driver.
    """
    staging = _staging(landing_root)
    (
        rows.select(F.col("path").alias("_target"), *OBSERVATION_HEADER)
        .repartition("_target")
        .sortWithinPartitions("_target", "time")
        .write.partitionBy("_target")
        .option("maxRecordsPerFile", 0)
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(staging)
    )
    parts: dict[str, list[str]] = {}
    for path in files.matching(spark, f"{staging}/_target=*/*.csv"):
        parts.setdefault(unquote(path.rsplit("/", 2)[1].split("=", 1)[1]), []).append(path)
    for target, paths in parts.items():
        _only_one(paths, target)
    files.move_files(spark, {paths[0]: f"{landing_root.rstrip('/')}/{target}" for target, paths in parts.items()})
    files.remove_own(spark, staging)
    return len(parts)


def _only_one(parts: list[str], target: str) -> None:
    """Refuse to land a target that was written in several parts: the rest of its rows would be lost."""
    if len(parts) > 1:
        raise RuntimeError(f"{target} was written as {len(parts)} files instead of one")


def land_table(spark: SparkSession, df: DataFrame, landing_root: str, name: str) -> str:
    """Land `df` as one CSV file with one header line at `<landing_root>/<name>.csv`."""
    staging = _staging(landing_root)
    (
        df.repartition(1)
        .write.option("maxRecordsPerFile", 0)
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(staging)
    )
    part = [n for n, d, _ in files.list_dir(spark, staging) if not d and n.endswith(".csv")]
    target = f"{landing_root.rstrip('/')}/{name}.csv"
    _only_one(part, target)
    if part:
        files.move_file(spark, f"{staging}/{part[0]}", target)
    files.remove_own(spark, staging)
    return target


def _relative_path() -> F.Column:
    return F.regexp_extract(F.col("_metadata.file_path"), r"(weather_result/[^/]+/[^/]+\.csv)$", 1)


def read_landed_files(spark: SparkSession, landing_root: str, strict_header: bool = True) -> DataFrame:
    """Landed chunk files as observation lines: path, landing instant and text cells.

    With `strict_header`, a file whose header does not name the expected
    columns fails the read instead of being read by position.
    """
    reader = (
        spark.read.schema(RAW_SCHEMA)
        .option("header", True)
        .option("enforceSchema", not strict_header)
        .option("nullValue", "")
    )
    df = reader.csv(f"{landing_root.rstrip('/')}/{LANDING_GLOB}")
    return df.select(
        _relative_path().alias("src_file"),
        F.lit(None).cast("int").alias("line_no"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        *OBSERVATION_HEADER,
    )


def _headers(spark: SparkSession, pattern: str) -> DataFrame:
    """Each file's path and the column names in its first line."""
    lines = spark.read.text(pattern).select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
    # Within the part that starts a file, Spark numbers the lines in their order.
    first = lines.where("start = 0").select("file", "value", F.monotonically_increasing_id().alias("at"))
    names = F.transform(F.split("header", ","), lambda name: F.regexp_replace(name, r'^[\ufeff\s"]+|[\s"]+$', ""))
    return first.groupBy("file").agg(F.min_by("value", "at").alias("header")).select("file", names.alias("names"))


def read_by_header(spark: SparkSession, pattern: str, columns: list[str]) -> DataFrame:
    """The given columns of all CSV files that match `pattern`, as text, found by each file's own header.

    Files may order their columns differently and hold further ones. Empty
    cells are null. A file that lacks one of the columns stops the read.
    """
    shared_dir(spark)
    headers = _headers(spark, pattern).checkpoint()
    lacking = F.array_except(F.array(*map(F.lit, columns)), "names")
    for file, names in headers.select("file", lacking).where(F.size(lacking) > 0).limit(1).collect():
        raise ValueError(f"{file} lacks the column(s) {', '.join(names)}")
    width = headers.agg(F.max(F.size("names"))).first()[0] or len(columns)
    cells = [f"c{i}" for i in range(width)]
    rows = spark.read.schema(", ".join(f"{c} string" for c in cells)).option("header", True).option("nullValue", "").csv(pattern)
    places = headers.select("file", *[(F.array_position("names", c) - 1).cast("int").alias(c) for c in columns])
    found = rows.select(F.col("_metadata.file_path").alias("file"), F.array(*cells).alias("cells")).join(sized_broadcast(places), "file")
    return found.select(*[F.nullif(F.get("cells", F.col(c)), F.lit("")).alias(c) for c in columns])


def read_landed_typed(spark: SparkSession, landing_root: str) -> DataFrame:
    """Landed chunk files read with their typed schema, tolerant of damaged lines."""
    df = (
        spark.read.schema(TYPED_SCHEMA)
        .option("header", True)
        .option("nullValue", "")
        .option("mode", "PERMISSIVE")
        .csv(f"{landing_root.rstrip('/')}/{LANDING_GLOB}")
    )
    return df.select(_relative_path().alias("path"), *OBSERVATION_HEADER)


def content_digest(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: row count and an order-independent checksum of the observation cells."""
    cells = [F.col("station"), F.col("time").cast("string"), *[F.col(m).cast("string") for m in MEASURES]]
    # The hash skips nulls, so a marker keeps a value and its empty neighbour in their places.
    h = F.xxhash64(*(F.coalesce(c, F.lit("\u0000")) for c in cells)).cast("decimal(38,0)")
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"), F.sum(h).alias("digest"))
