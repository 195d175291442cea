"""Group near-duplicate documents by consistent weighted sampling.

A document is the set of its five-word shingles; a shingle that comes back is a
further element each time. Elements weigh by their rarity over all documents.
Improved consistent weighted sampling picks elements so that two documents pick
the same one with a probability equal to their weighted Jaccard similarity.
Documents that agree on a band of picks are compared exactly, and links at or
above the threshold are gathered into classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlens.llm.components import connected
from stationlens.llm.words import mix, shingles, slices, word_hashes
from stationlens.session import shared_dir

#: Ten bands of three picks: documents of similarity 0.8 share a band with probability 0.999.
BANDS, PICKS = 10, 3
#: Shingles are counted by the first 16 bits of their hashes. Over any corpus the table has this size, and a shingle
#: stands out as common once more than about one in a hundred documents hold it.
BUCKETS = 1 << 16
_STEP = 0x9E3779B97F4A7C15
_ROUND = np.uint64(_STEP)


def elements(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct elements of each text and each row's bounds among them.

    Texts under five words are one shingle; texts without words have none.
    """
    words, bounds = word_hashes(texts)
    out, sizes = [np.zeros(0, np.uint64)], [0]
    for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        own = np.sort(shingles(words[first:last], min(5, max(1, last - first))))
        begins = np.flatnonzero(np.diff(own, prepend=own[:1] + np.uint64(1)))
        nth = (np.arange(len(own)) - np.repeat(begins, np.diff(begins, append=len(own)))).astype(np.uint64)
        # The first 16 bits, by which weights are looked up, stay those of the shingle.
        own ^= mix(nth * _ROUND) >> np.uint64(16)
        out.append(np.sort(own))
        sizes.append(len(own))
    return np.concatenate(out), np.cumsum(sizes)


def _bucket(own: np.ndarray) -> np.ndarray:
    return (own >> np.uint64(48)).astype(np.int64)


def shingle_rarity(docs: DataFrame) -> np.ndarray:
    """The weight of each bucket of shingles, from the number of documents over the whole table that hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = np.zeros(BUCKETS, np.int64), 0
        for batch in batches:
            rows += batch.num_rows
            for first, last in slices(batch["text"]):
                own, bounds = elements(batch["text"][first:last])
                row = np.repeat(np.arange(last - first), np.diff(bounds))
                held += np.bincount(np.unique(row * BUCKETS + _bucket(own)) % BUCKETS, minlength=BUCKETS)
        full = np.flatnonzero(held)
        yield pa.record_batch([pa.array([-1, *full]), pa.array([rows, *held[full]])], names=["bucket", "n"])

    counts = docs.select(F.col("text").cast("string")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    buckets, n = counts["bucket"].to_numpy(), counts["n"].to_numpy()
    held = np.zeros(BUCKETS + 1)
    held[buckets] = n
    return np.log((held[-1] + 1) / (held[:-1] + 1)).astype(np.float32) + np.float32(0.1)


class WeightedSampler:
    """Picks one element per place of the signature, by improved consistent weighted sampling."""

    def __init__(self, rarity: np.ndarray):
        random = np.random.default_rng(5)
        shape = (BANDS * PICKS, 1 << 12)
        self.rarity, self.log_weight = rarity, np.log(rarity)
        self.scale = random.gamma(2, 1, shape).astype(np.float32)
        self.log_size = np.log(random.gamma(2, 1, shape)).astype(np.float32)
        self.shift = random.random(shape, np.float32)

    def bands(self, own: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """One row per document with elements: a hash of each band's picks."""
        filled = np.flatnonzero(np.diff(bounds))
        starts, sizes = bounds[filled], np.diff(bounds)[filled]
        weight = self.log_weight[_bucket(own)]
        out = np.zeros((len(filled), BANDS), np.uint64)
        for k in range(BANDS * PICKS if len(filled) else 0):
            # A fresh hash per place and element gives a uniform draw; the tables turn it into the method's three variables.
            draw = mix(own ^ np.uint64(_STEP * (k + 1) % (1 << 64)))
            at = (draw >> np.uint64(52)).astype(np.int64)
            scale = self.scale[k][at]
            level = np.floor(weight / scale + self.shift[k][at])
            # The draw's low bits set elements of one table entry apart.
            spread = (draw & np.uint64(0xFFFFFF)).astype(np.float32) * np.float32(2**-24 / 4096)
            size = self.log_size[k][at] - scale * (level - self.shift[k][at] + 1) + spread
            least = np.repeat(np.minimum.reduceat(size, starts), sizes)
            places = np.flatnonzero(size == least)
            pick = places[np.searchsorted(places, starts)]
            band = k // PICKS
            out[:, band] = mix((out[:, band] + draw[pick] + level[pick].astype(np.int64).astype(np.uint64)) * _ROUND + np.uint64(k))
        return out


def _signed(docs: DataFrame, sampler) -> DataFrame:
    """Per document its id, a digest of its text, and its bands."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in slices(batch["text"]):
                own, bounds = elements(batch["text"][first:last])
                bands = [None] * (last - first)
                for row, band in zip(np.flatnonzero(np.diff(bounds)).tolist(), sampler.value.bands(own, bounds).view(np.int64).tolist(), strict=True):
                    bands[row] = band
                part = batch.slice(first, last - first)
                yield pa.record_batch([part["doc_id"], part["digest"], pa.array(bands, pa.list_(pa.int64()))], names=["doc_id", "digest", "bands"])

    return docs.select("doc_id", "text", _digest()).mapInArrow(sign, "doc_id long, digest binary, bands array<long>")


def _digest():
    return F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("digest")


def _banded(texts: DataFrame) -> DataFrame:
    return texts.select("digest", F.posexplode("bands").alias("band", "value"))


def _candidates(texts: DataFrame) -> DataFrame:
    """Pairs of texts that share a band: each text with the leader of its band.

    The leader is the text that shares most bands with others, as the original of
    many copies does. Each band has one, so a group of n texts gives n - 1 pairs a band.
    """
    banded = _banded(texts)
    groups = banded.groupBy("band", "value").agg(F.count("*").alias("n")).where("n > 1")
    shared = banded.join(groups, ["band", "value"]).checkpoint()
    central = shared.groupBy("digest").agg(F.sum("n").alias("met"))
    leaders = shared.join(central, "digest").groupBy("band", "value").agg(F.max_by("digest", F.struct("met", "digest")).alias("leader"))
    return shared.join(leaders, ["band", "value"]).where("digest != leader").select("leader", "digest").distinct()


def _unsettled(texts: DataFrame, roots: DataFrame) -> DataFrame:
    """Texts that share a band with a text of another class, as (digest, root)."""
    banded = _banded(texts).join(roots.withColumnRenamed("node", "digest"), "digest", "left").withColumn("root", F.coalesce("root", "digest"))
    mixed = banded.groupBy("band", "value").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high").select("band", "value")
    return banded.join(mixed, ["band", "value"]).select("digest", "root").distinct()


def _rare_partners(docs: DataFrame, texts: DataFrame, rarity, least: float) -> DataFrame:
    """All pairs of the texts (digest, root) that may be similar enough, but for those of one root.

    With the elements of all texts in one order, the rarest first, the first one
    that two similar texts share has most of either text's weight from it on. So
    each text is looked up by its first elements only, and no such pair is missed.
    """

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in slices(batch["text"], 1 << 20):
                own, bounds = elements(batch["text"][first:last])
                weight = rarity.value[_bucket(own)].astype(float)
                row = np.repeat(np.arange(last - first), np.diff(bounds))
                order = np.lexsort((own, -weight, row))
                own, weight = own[order], weight[order]
                sums = np.concatenate([[0], np.cumsum(weight)])
                whole, rest = (sums[bounds[1:]] - sums[bounds[:-1]])[row], sums[bounds[1:]][row] - sums[:-1]
                # The margin is for rounding.
                kept = np.flatnonzero(rest >= (least - 1e-4) * whole)
                part = batch.select(["digest", "root"]).slice(first, last - first).take(pa.array(row[kept]))
                yield pa.record_batch([pa.array(own[kept].view(np.int64)), *part.columns, pa.array(whole[kept]), pa.array(rest[kept])], names=["element", "digest", "root", "whole", "rest"])

    chosen = docs.select(_digest(), "text").join(texts, "digest").dropDuplicates(["digest"])
    begun = chosen.mapInArrow(begin, "element long, digest binary, root binary, whole double, rest double").checkpoint()
    # Texts of an element's largest class meet only the texts of others, so large classes make no pairs with themselves.
    classes = begun.groupBy("element", "root").agg(F.count("*").alias("n"))
    largest = classes.groupBy("element").agg(F.max_by("root", F.struct("n", "root")).alias("largest"), F.count("*").alias("classes")).where("classes > 1").drop("classes")
    begun = begun.join(largest, "element")
    others = begun.where("root != largest").select("element", *(F.col(c).alias(f"other_{c}") for c in ("digest", "root", "whole", "rest")))
    met = begun.join(others, "element").where("root != other_root and (root = largest or digest < other_digest)")
    met = met.where(F.least("rest", "other_rest") * (1 + least) >= (least - 1e-4) * (F.col("whole") + F.col("other_whole")))
    return met.select(F.least("digest", "other_digest").alias("leader"), F.greatest("digest", "other_digest").alias("digest")).distinct()


def _verified(docs: DataFrame, pairs: DataFrame, rarity, least: float) -> DataFrame:
    """The pairs whose weighted Jaccard similarity is at least so high."""
    wanted = pairs.select("digest").union(pairs.select("leader")).distinct()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in slices(batch["text"]):
                own, bounds = elements(batch["text"][first:last])
                packed = [(own[a:b] >> np.uint64(32)).astype(np.uint32).tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                yield pa.record_batch([batch["digest"][first:last], pa.array(packed, pa.binary())], names=["digest", "own"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = []
            for own, other in zip(batch["own"], batch["other"], strict=True):
                a, b = (np.frombuffer(x.as_buffer(), np.uint32) for x in (own, other))
                shared = rarity.value[np.intersect1d(a, b) >> np.uint32(16)].sum()
                every = rarity.value[a >> np.uint32(16)].sum() + rarity.value[b >> np.uint32(16)].sum() - shared
                near.append(bool(shared >= least * every))
            yield pa.record_batch([batch["leader"], batch["digest"]], names=["a", "b"]).filter(pa.array(near, pa.bool_()))

    sets = docs.select(_digest(), "text").join(wanted, "digest", "left_semi").mapInArrow(pack, "digest binary, own binary")
    sets = sets.groupBy("digest").agg(F.first("own").alias("own")).checkpoint()
    both = pairs.join(sets, "digest").join(sets.select(F.col("digest").alias("leader"), F.col("own").alias("other")), "leader")
    return both.mapInArrow(compare, "a binary, b binary")


def text_classes(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """Every document's doc_id, the digest of its text, and the root digest of its class of near-duplicate texts.

    Equal texts are always one class; a null text counts as empty. Texts are
    linked by weighted Jaccard similarity of at least so much, and links chain.
    """
    shared_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rarity = shingle_rarity(docs)
    sampler = docs.sparkSession.sparkContext.broadcast(WeightedSampler(rarity))
    signed = _signed(docs, sampler).checkpoint()
    texts = signed.where("bands is not null").groupBy("digest").agg(F.first("bands").alias("bands"))
    sent = docs.sparkSession.sparkContext.broadcast(rarity)
    roots = connected(_verified(docs, _candidates(texts).checkpoint(), sent, least))
    partners = _rare_partners(docs, _unsettled(texts, roots), sent, least).checkpoint()
    roots = connected(_verified(docs, partners, sent, least).union(roots.select("root", "node"))).withColumnRenamed("node", "digest")
    return signed.join(roots, "digest", "left").select("doc_id", "digest", F.coalesce("root", "digest").alias("root"))


def near_duplicate_classes(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """One row per document: doc_id, the class (its smallest doc_id) and how many documents the class has."""
    rows = text_classes(docs, least)
    classes = rows.groupBy("root").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("n_docs"))
    return rows.join(classes, "root").select("doc_id", "class_id", "n_docs")


def one_of_each_class(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """The documents without near-duplicates of one another: of each class, the one with the smallest doc_id stays.

    Rows repeated with the same id and text stay once. Columns are those of docs.
    """
    chosen = text_classes(docs, least).groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), F.col("doc_id"), "digest")).alias("kept"))
    chosen = chosen.select(F.coalesce("kept.doc_id", F.lit(0)).alias("id"), F.col("kept.doc_id").isNull().alias("no_id"), F.col("kept.digest").alias("digest"))
    row = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("own_id"), F.col("text").cast("string").alias("text"))
    row = row.select("row", F.coalesce("own_id", F.lit(0)).alias("id"), F.col("own_id").isNull().alias("no_id"), _digest())
    return row.dropDuplicates(["id", "no_id", "digest"]).join(chosen, ["id", "no_id", "digest"], "left_semi").select("row.*")
