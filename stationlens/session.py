"""Session-level helpers: where jobs write, and broadcasting behind a size check."""

from __future__ import annotations

import hashlib
import io
import os
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Dimension tables (places, station links, catalog) and per-file summaries
# are broadcast only when they hold at most this many rows; beyond it the join
# falls back to a shuffle join that Spark plans itself.
BROADCAST_ROW_LIMIT = 2_000_000
BROADCAST_BYTE_LIMIT = 512 * 1024 * 1024

# Below this optimizer size estimate (bytes, after allowing for a tenfold
# decompression) a side is small enough without counting it.
BROADCAST_ESTIMATE_LIMIT = 64 * 1024 * 1024
_DECOMPRESSION_ALLOWANCE = 10


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job outputs.

    Jobs that write intermediate or final tables put them under a fresh
    sub-folder of this directory, never in a machine-local temporary folder.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for "
            "checkpoints and job outputs"
        )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique output folder for one run of `job` under the shared dir."""
    return f"{shared_dir(spark).rstrip('/')}/stationlens/{job}-{uuid.uuid4().hex[:12]}"


def estimated_bytes(df: DataFrame) -> int:
    """The size in bytes of all that `df` reads (from file sizes; no job runs)."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size()))


def sized_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark `df` for broadcast only when it is provably small.

    A side that reads little, allowing for decompression, is broadcast
    straight away; it must not multiply its rows. Otherwise it is first
    materialised with a reliable checkpoint in the shared folder, so that
    counting it and using it read the stored rows instead of computing the
    side twice; it is broadcast if it holds at most `limit` rows of together
    at most BROADCAST_BYTE_LIMIT bytes as text, and joined by shuffle otherwise.
    """
    if estimated_bytes(df) * _DECOMPRESSION_ALLOWANCE <= BROADCAST_ESTIMATE_LIMIT:
        return F.broadcast(df)
    shared_dir(df.sparkSession)
    stored = df.checkpoint(eager=True)
    width = F.sum(F.octet_length(F.to_json(F.struct("*"))))
    n, size = stored.limit(limit + 1).agg(F.count(F.lit(1)), F.coalesce(width, F.lit(0))).first()
    return F.broadcast(stored) if n <= limit and size <= BROADCAST_BYTE_LIMIT else stored


def require_columns(df: DataFrame, columns: list[str], what: str) -> None:
    """Fail early, with a clear message, when an input lacks expected columns."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} is missing expected column(s): {', '.join(missing)}")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per application.

    Jobs that run Python on executors (grouped-map and stateful pandas
    functions) need the package there. It is zipped into the shared folder
    and added with `addPyFile`, as `--py-files` would do at submit time.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    from stationlens.sources import files

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, names in os.walk(pkg_dir):
            for name in sorted(names):
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.join("stationlens", os.path.relpath(full, pkg_dir)))
    data = buf.getvalue()
    path = f"{shared_dir(spark).rstrip('/')}/stationlens/pkg-{hashlib.sha1(data).hexdigest()[:16]}.zip"
    if not files.exists(spark, path):
        files.write_bytes(spark, path, data)
    spark.sparkContext.addPyFile(path)
    _SHIPPED.add(app)
