"""Nearest neighbours of stated query vectors among all vectors, by a block matrix join.

Queries and candidates are packed into tiles. A tile pair's cosines come first
from 8-bit codes, with a bound on the rounding error; only candidates that may
still be among the nearest are compared again in double precision. Small heaps
keep each query's best of a tile, and Spark merges them. The result is exact.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_FOUND = "query_row long, query_id long, vec_id long, copy int, score double"


def _usable(vectors: DataFrame) -> DataFrame:
    """Rows that can take part, once each, with the number of times they occur."""
    embedding = F.col("embedding").cast("array<double>")
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), embedding.alias("embedding"))
    rows = rows.where("vec_id is not null and embedding is not null").where(finite & F.exists("embedding", lambda x: x != 0))
    return rows.groupBy("vec_id", "embedding").agg(F.count("*").alias("copies")).withColumn("dim", F.size("embedding"))


def _tiles(rows: DataFrame, n_tiles: int, name: str) -> DataFrame:
    """The rows packed into one row per dimension and tile."""

    def pack(group: pa.Table) -> pa.Table:
        vectors = group["embedding"].combine_chunks().flatten().to_numpy()
        columns = {"dim": [group["dim"][0].as_py()], name: [group[name][0].as_py()]}
        for key, values in (("rows", group["row"]), ("ids", group["vec_id"]), ("copy", group["copy"])):
            columns[f"{name}_{key}"] = [values.to_numpy().astype("<i8").tobytes()]
        return pa.table(columns | {f"{name}_vectors": [vectors.tobytes()]}, pa.schema([("dim", pa.int32()), (name, pa.int64()), *((f"{name}_{k}", pa.binary()) for k in ("rows", "ids", "copy", "vectors"))]))

    row = F.xxhash64("vec_id", "embedding")
    rows = rows.select("*", row.alias("row"), F.pmod(row, F.lit(n_tiles)).alias(name))
    schema = f"dim int, {name} long, " + ", ".join(f"{name}_{k} binary" for k in ("rows", "ids", "copy", "vectors"))
    return rows.groupBy("dim", name).applyInArrow(pack, schema)


class _Codes:
    """Unit vectors of a tile as 8-bit codes, with each row's scale and the length of its rounding error."""

    def __init__(self, vectors: np.ndarray):
        # Scaled by the largest part first, so that squares neither overflow nor vanish.
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        self.units = scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))
        self.scale = np.abs(self.units).max(axis=1) / 127
        codes = np.rint(self.units / self.scale[:, None])
        self.error = np.linalg.norm(self.units - codes * self.scale[:, None], axis=1) + 1e-9
        self.codes = codes.astype(np.int8)


def _nearest_in_tile(queries: np.ndarray, rows: np.ndarray, vectors: np.ndarray, ids: np.ndarray, candidate_rows: np.ndarray, copy: np.ndarray, k: int) -> Iterator[tuple]:
    """For each query of a tile: the candidates that are its nearest there, as (query, -score, id, copy)."""
    query, other = _Codes(queries), _Codes(vectors)
    # Sums of code products are whole numbers; in this type they are exact.
    kind = np.float32 if queries.shape[1] <= 1000 else np.float64
    codes = other.codes.T.astype(kind)
    for first in range(0, len(queries), 256):
        last = min(first + 256, len(queries))
        near = (query.codes[first:last].astype(kind) @ codes) * query.scale[first:last, None] * other.scale
        error = query.error[first:last, None] + (1 + query.error[first:last, None]) * other.error
        low = near - error
        own = (candidate_rows == rows[first:last, None]) & (copy == 0)
        low[own] = -np.inf
        top = min(k, low.shape[1])
        least = np.partition(low, -top, axis=1)[:, -top]
        may = (near + error >= least[:, None]) & ~own
        for q in range(last - first):
            at = np.flatnonzero(may[q])
            scores = (other.units[at] * query.units[first + q]).sum(axis=1)
            for score, vec_id, nth in heapq.nsmallest(k, zip((-scores).tolist(), ids[at].tolist(), copy[at].tolist(), strict=True)):
                yield first + q, -score, vec_id, nth


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, tile_rows: int = 4096) -> DataFrame:
    """The k rows of largest cosine for each row that is_query selects, other than itself.

    Returns query_id, rank from 1, vec_id and score; ties go to the smaller
    vec_id. Rows without an id, and vectors that are null, zero, or hold a null
    or non-finite part, take no part. Vectors are compared with those of their
    own length. A row that occurs several times is as many candidates, but one
    query. tile_rows bounds what a task holds.
    """
    rows = _usable(vectors)
    n = rows.count()
    n_tiles, n_blocks = 1 + n // tile_rows, 1 + rows.where(is_query).count() // tile_rows
    # Of equal rows, more than k + 1 can never be wanted.
    candidates = _tiles(rows.withColumn("copy", F.explode(F.sequence(F.lit(0), F.least(F.col("copies") - 1, F.lit(k)).cast("int")))), n_tiles, "tile")
    queries = _tiles(rows.where(is_query).withColumn("copy", F.lit(0)), n_blocks, "block")
    # The queries' copies for all tiles are far larger than Spark's estimate of them, so they must not be broadcast.
    spread = queries.withColumn("tile", F.explode(F.sequence(F.lit(0), F.lit(n_tiles - 1)).cast("array<bigint>"))).hint("merge")
    pairs = candidates.join(spread, ["dim", "tile"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in range(batch.num_rows):
                part = {name: np.frombuffer(batch[name][pair].as_buffer(), float if name.endswith("vectors") else "<i8") for name in batch.schema.names if "_" in name}
                dim = batch["dim"][pair].as_py()
                found = _nearest_in_tile(
                    part["block_vectors"].reshape(-1, dim), part["block_rows"], part["tile_vectors"].reshape(-1, dim), part["tile_ids"], part["tile_rows"], part["tile_copy"], k
                )
                columns = list(zip(*found, strict=True)) or [()] * 4
                q = np.array(columns[0], int)
                types = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.float64())
                values = (part["block_rows"][q], part["block_ids"][q], columns[2], columns[3], columns[1])
                yield pa.record_batch([pa.array(v, t) for v, t in zip(values, types, strict=True)], names=["query_row", "query_id", "vec_id", "copy", "score"])

    best = Window.partitionBy("query_row", "query_id").orderBy(F.desc("score"), "vec_id", "copy")
    return pairs.mapInArrow(search, _FOUND).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
