"""Embedding columns as matrices: what the operators that fit on all vectors share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Components below this size keep every sum of squares within 64 bits.
LARGEST = 2.0**14


def finite_vectors(vectors: DataFrame, *others: str | Column) -> tuple[DataFrame, int]:
    """vec_id, the columns named and the embedding as doubles, of rows with a finite vector; and the vectors' length.

    Rows whose vector is null, or holds a null or a component that is not
    finite, are left out. The rest must be of one length, with components
    smaller than LARGEST; otherwise a ValueError says what is wrong.
    """
    embedding = F.col("embedding").cast("array<double>")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), *others, embedding.alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("embedding").isNotNull() & finite)
    largest = F.aggregate("embedding", F.lit(0.0), lambda most, x: F.greatest(most, F.abs(x)))
    least, most, size = rows.agg(F.min(F.size("embedding")), F.max(F.size("embedding")), F.max(largest)).first()
    if least != most:
        raise ValueError(f"the vectors have different lengths, from {least} to {most}")
    if size is not None and size >= LARGEST:
        raise ValueError(f"a vector has a component of size {size}; {LARGEST:g} or more can't be added up exactly")
    return rows, least or 0


def matrices(batches: Iterator[pa.RecordBatch], dim: int, most_rows: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """The batches in slices of at most most_rows, each with its embeddings as a matrix."""
    for batch in batches:
        for first in range(0, batch.num_rows, most_rows):
            part = batch.slice(first, most_rows)
            yield part, part["embedding"].flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)
