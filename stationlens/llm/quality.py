"""Score documents for quality by the votes of their nearest labelled neighbours.

Each text becomes a vector of byte-trigram weights, projected onto the leading
latent-semantic axes of a labelled sample. The sample's vectors go to every
task; each document is compared with all of them, in blocks, and the most
similar ones vote with their similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationlens.llm.words import slices, utf8, word_hashes

TRIGRAMS = 2048
#: Further terms: the shares of words that repeat the word so many places before.
REPEATS = (1, 2, 3)
TERMS = TRIGRAMS + len(REPEATS)
AXES = 64
NEIGHBOURS = 15
#: Most labelled documents that the model is fitted on; the sent model grows with this alone.
MOST_LABELLED = 6000
#: Labelled documents that the driver works on at once.
FIT_ROWS = 256


def term_weights(texts: pa.Array) -> np.ndarray:
    """One row per text: square roots of the shares of its hashed byte trigrams and of its repeated words.

    An empty text is all zeros.
    """
    raw, bounds = utf8(texts)
    words, word_bounds = word_hashes(texts)
    out = np.zeros((len(texts), TERMS), np.float32)
    for row, (first, last) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
        for at in range(first, last - 2, 1 << 20):
            part = raw[at : min(at + (1 << 20) + 2, last)].astype(np.uint32)
            codes = (part[:-2] * np.uint32(0x9E3779B1) ^ part[1:-1] * np.uint32(0x85EBCA6B) ^ part[2:] * np.uint32(0xC2B2AE35)) >> np.uint32(21)
            out[row, :TRIGRAMS] += np.bincount(codes, minlength=TRIGRAMS)
        out[row] = np.sqrt(out[row] / max(1, last - first - 2))
        own = words[word_bounds[row] : word_bounds[row + 1]]
        for k, back in enumerate(REPEATS):
            if len(own) > back:
                out[row, TRIGRAMS + k] = np.sqrt(np.count_nonzero(own[back:] == own[:-back]) / len(own))
    return out


class NeighbourVote:
    """Labelled latent-semantic vectors, and the vote of those nearest to a text."""

    def __init__(self, weights: np.ndarray, labels: np.ndarray):
        """weights may hold half-precision numbers; only a block of rows at a time is widened."""
        self.rarity = np.log((1 + len(weights)) / (1 + np.count_nonzero(weights, axis=0))).astype(np.float32) + 1
        blocks = [weights[first : first + FIT_ROWS] for first in range(0, len(weights), FIT_ROWS)]
        products = np.zeros((weights.shape[1], weights.shape[1]), np.float32)
        for block in blocks:
            terms = block * self.rarity
            products += terms.T @ terms
        self.axes = np.ascontiguousarray(np.linalg.eigh(products)[1][:, -AXES:])
        self.labels = labels.astype(np.float32)
        self.vectors = np.concatenate([self._unit((block * self.rarity) @ self.axes) for block in blocks])

    @staticmethod
    def _unit(vectors: np.ndarray) -> np.ndarray:
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

    def scores(self, texts: pa.Array, block: int = 256) -> np.ndarray:
        """The similarity-weighted share of label 1 among each text's nearest labelled documents.

        A text without terms is near none of them and gets the share among all.
        """
        out = []
        for first in range(0, len(texts), block):
            weights = term_weights(texts[first : first + block])
            cosines = self._unit((weights * self.rarity) @ self.axes) @ self.vectors.T
            k = min(NEIGHBOURS, cosines.shape[1])
            nearest = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
            # The smallest votes are 0 in single precision.
            votes = np.maximum(np.take_along_axis(cosines, nearest, axis=1).astype(float), 1e-6) ** 8
            share = (votes * self.labels[nearest]).sum(axis=1) / votes.sum(axis=1)
            out.append(np.where(weights.any(axis=1), share, self.labels.mean(dtype=float)))
        return np.concatenate(out) if out else np.zeros(0)


def fit_quality(docs: DataFrame, labels: DataFrame, most_labelled: int = MOST_LABELLED) -> NeighbourVote | None:
    """Fit on at most most_labelled labelled documents, chosen by a hash of their ids.

    labels has doc_id and quality (1 good, 0 poor). Labels without an id or a
    value, and ids with contradicting labels, are left out; of documents that
    share an id one is used. Without any usable label there is no model.
    """
    usable = (
        labels.where("doc_id is not null and quality in (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), F.max("quality").alias("other"))
        .where("quality = other")
        .select("doc_id", "quality")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(most_labelled)
    )
    schema = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("quality", T.IntegerType()), T.StructField("weights", T.BinaryType())])

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = [row.tobytes() for first, last in slices(batch["text"]) for row in term_weights(batch["text"][first:last]).astype(np.float16)]
            yield pa.record_batch([batch["doc_id"], batch["quality"], pa.array(weights, pa.binary())], names=schema.names)

    found = (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .join(F.broadcast(usable), "doc_id")
        .select("doc_id", F.col("quality").cast("int"), "text")
        .mapInArrow(weigh, schema)
        .groupBy("doc_id")
        .agg(F.max("quality").alias("quality"), F.max("weights").alias("weights"))
        .orderBy("doc_id")
        .toArrow()
    )
    if not found.num_rows:
        return None
    # All weights are of one length, so the column's own memory is the matrix.
    column = found["weights"].combine_chunks()
    weights = np.frombuffer(column.buffers()[2], np.float16)[column.offset * TERMS :][: len(column) * TERMS].reshape(-1, TERMS)
    return NeighbourVote(weights, found["quality"].to_numpy())


def with_quality(docs: DataFrame, model: NeighbourVote | None, into: str = "score") -> DataFrame:
    """Add each document's score from 0 to 1; higher means that label 1 is likelier.

    A null text counts as empty; empty texts get a score like any other. Without
    a model every score is 0.5. An existing column named into is replaced.
    """
    docs = docs.drop(into)
    if model is None:
        return docs.withColumn(into, F.lit(0.5))
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text"))
            scores = [sent.value.scores(texts[first:last]) for first, last in slices(texts)]
            yield batch.append_column(into, pa.array(np.concatenate([np.zeros(0), *scores])))

    return docs.mapInArrow(score, T.StructType([*docs.schema, T.StructField(into, T.DoubleType())]))


def held_out(doc_id: str = "doc_id"):
    """Whether a document's label is kept for testing: a third of all ids, by checksum."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Each document's score from a model that never saw the held-out labels, and the class it stands for."""
    model = fit_quality(docs, labels.where(~held_out()))
    return with_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
