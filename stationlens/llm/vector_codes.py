"""Short codes for vectors: each part of a vector becomes the number of the nearest entry of that part's codebook.

The codebooks are fitted to all vectors by Lloyd's rounds on whole numbers, so
that the result doesn't depend on the order of tasks. Each task keeps its
vectors in cover trees: a round gives a whole subtree to one entry where the
triangle inequality allows it, and compares points only where it doesn't.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlens.llm.cover_trees import CoverTree
from stationlens.llm.vectors import finite_vectors, matrices
from stationlens.session import shared_dir, ship_package, sized_broadcast

SCALE = 4096
TREE_ROWS = 4096

_FIELDS = ("points", "order", "nodes")
_TREES = "ids array<long>, labels array<string>, trees array<struct<points binary, order binary, nodes binary>>"
_CODES = pa.schema([("vec_id", pa.int64()), ("label", pa.string()), ("code", pa.string()), ("error", pa.int64())])


def _plant(rows: DataFrame, dim: int, parts: int) -> DataFrame:
    """The rows in blocks, each with one cover tree a part."""
    schema = pa.schema([("ids", pa.list_(pa.int64())), ("labels", pa.list_(pa.string())), ("trees", pa.list_(pa.struct([(name, pa.binary()) for name in _FIELDS])))])

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, vectors in matrices(batches, dim, TREE_ROWS):
            whole = np.floor(SCALE * vectors).astype(np.int64)
            trees = [CoverTree.of(part) for part in np.split(whole, parts, axis=1)]
            stored = [{name: getattr(tree, name).astype("<i8").tobytes() for name in _FIELDS} for tree in trees]
            yield pa.record_batch([[block["vec_id"].to_pylist()], [block["label"].to_pylist()], [stored]], schema=schema)

    return rows.mapInArrow(plant, _TREES)


def _trees(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[dict, list[CoverTree]]]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            arrays = [[np.frombuffer(tree[name], "<i8") for name in _FIELDS] for tree in row["trees"]]
            yield row, [CoverTree(points.reshape(-1, width), order, nodes.reshape(-1, 5 + 2 * width)) for points, order, nodes in arrays]


def _first_entries(rows: DataFrame, entries: int, parts: int) -> list[np.ndarray]:
    """Each part's codebook of the vectors with the smallest ids."""
    ids = [r.vec_id for r in rows.select("vec_id").distinct().orderBy("vec_id").limit(entries).collect()]
    first = rows.where(F.col("vec_id").isin(ids)).groupBy("vec_id").agg(F.min("embedding").alias("embedding")).orderBy("vec_id").collect()
    return np.split(np.floor(SCALE * np.array([r.embedding for r in first])).astype(np.int64), parts, axis=1)


def _improved(trees: DataFrame, books: list[np.ndarray]) -> list[np.ndarray]:
    """The codebooks after one more of Lloyd's rounds."""
    width = books[0].shape[1]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(books), len(books[0]), 1 + width), np.int64)
        for _, part_trees in _trees(batches, width):
            total += [tree.totals(book) for tree, book in zip(part_trees, books, strict=True)]
        part, entry, place = (axis.ravel() for axis in np.indices(total.shape))
        yield pa.record_batch([part, entry, place, total.ravel()], names=["part", "entry", "place", "total"])

    sums = trees.mapInArrow(add_up, "part long, entry long, place long, total long")
    # One row for each number of the codebooks, however many vectors there are.
    found = {(r.part, r.entry, r.place): int(r.total) for r in sums.groupBy("part", "entry", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()}
    out = [book.copy() for book in books]
    for part, book in enumerate(out):
        for entry in range(len(book)):
            if n := found[part, entry, 0]:
                book[entry] = [found[part, entry, 1 + place] // n for place in range(width)]
    return out


def _digest(books: list[np.ndarray]) -> str:
    return hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()


def vector_codes(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> DataFrame:
    """Each vector's code, its squared error, the error summed over its label, and the codebooks' digest.

    vectors holds vec_id, embedding and label; other columns are ignored.
    Components are compared as whole numbers, SCALE times their value rounded
    down. Each codebook starts as that part of the vectors with the smallest
    ids, all of them if there are fewer than entries; of rows that repeat an id
    the smallest vector counts there, but all are coded. A round gives each
    part to its nearest entry, ties to the lower one, and moves the entry to
    the mean, rounded down; an entry without parts stays. code holds two
    hexadecimal digits a part. Rows without an id take no part, and neither do
    vectors that are null or hold a null or non-finite component. Null labels
    count as one label. An empty table gives an empty result. The vectors'
    length must be a multiple of parts.
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    ship_package(spark)
    rows, dim = finite_vectors(vectors.where("vec_id is not null"), F.col("label").cast("string").alias("label"))
    if dim % parts:
        raise ValueError(f"vectors of {dim} components can't be cut into {parts} equal parts")
    if not dim:
        return spark.createDataFrame([], "vec_id long, code string, error long, label_error long, codebooks_sha256 string")
    trees = _plant(rows, dim, parts).checkpoint()
    books = _first_entries(rows, entries, parts)
    for _ in range(rounds):
        books = _improved(trees, books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, part_trees in _trees(batches, dim // parts):
            nearest = [tree.nearest(book) for tree, book in zip(part_trees, books, strict=True)]
            error = sum(((tree.points - book[at]) ** 2).sum(axis=1) for tree, book, at in zip(part_trees, books, nearest, strict=True))
            codes = [bytes(code).hex() for code in np.column_stack(nearest).astype(np.uint8)]
            yield pa.record_batch([row["ids"], row["labels"], codes, error], schema=_CODES)

    coded = trees.mapInArrow(encode, "vec_id long, label string, code string, error long").checkpoint()
    by_label = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "same_label")
    return coded.join(sized_broadcast(by_label), F.col("label").eqNullSafe(F.col("same_label")), "left").select(
        "vec_id", "code", "error", "label_error", F.lit(_digest(books)).alias("codebooks_sha256")
    )
