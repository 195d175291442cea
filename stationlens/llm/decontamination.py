"""Find benchmark passages in documents with spaced seeds.

Fixed masks over the words pick a few of them and ignore the ones between, so a
seed still agrees where an ignored word was replaced. Every place of every
document is looked up among the benchmark's seeds; around each hit, the whole
benchmark item is laid over the document and the equal words are counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationlens.llm.words import mix, slices, word_hashes

#: Word positions that a seed reads. The two spaced masks find every item of 15 words with any 3 of them replaced;
#: the plain one is for items of 5 to 9 words.
MASKS = ((0, 1, 2, 5, 9), (0, 5, 6, 7, 8), (0, 1, 2, 3, 4))
#: For items under SHORT words: any four of five words in a row. With a fifth of its words replaced, such an item
#: still has five in a row with at most one replaced.
SHORT = 12
SHORT_MASKS = ((0, 1, 2, 3), (0, 1, 2, 4), (0, 1, 3, 4), (0, 2, 3, 4))
OVERLAP = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("first_word", T.LongType()),
    T.StructField("n_words", T.LongType()),
    T.StructField("share", T.DoubleType()),
])
_ARROW_OVERLAPS = pa.list_(pa.struct([("item_id", pa.int64()), ("first_word", pa.int64()), ("n_words", pa.int64()), ("share", pa.float64())]))


def _seeds(words: np.ndarray, mask: tuple[int, ...]) -> np.ndarray:
    n = max(0, len(words) - mask[-1])
    out = np.full(n, mask[-1], np.uint64)
    for offset in mask:
        out = out * np.uint64(0x9E3779B97F4A7C15) + words[offset : offset + n]
    return mix(out)


class SeedIndex:
    """Seeds of a bounded block of benchmark items, sorted for lookup."""

    def __init__(self, items: pa.Table):
        texts = items.column("text").combine_chunks()
        self.words, self.bounds = word_hashes(texts)
        self.ids = items.column("item_id").to_pylist()
        self.masks, self.seeds, self.places, self.seen = [], [], [], []
        item_of = np.repeat(np.arange(len(self.ids)), np.diff(self.bounds))
        sizes = np.diff(self.bounds)
        short = ((sizes >= 5) & (sizes < SHORT))[item_of]
        for mask in MASKS + SHORT_MASKS:
            seeds = _seeds(self.words, mask)
            whole = item_of[: len(seeds)] == item_of[mask[-1] :]
            places = np.flatnonzero(whole & short[: len(seeds)] if mask in SHORT_MASKS else whole)
            if not len(places):
                continue
            self.masks.append(mask)
            order = np.argsort(seeds[places], kind="stable")
            self.places.append(places[order])
            self.seeds.append(seeds[places][order])
            seen = np.zeros(1 << 22, bool)
            seen[self.seeds[-1] >> np.uint64(42)] = True
            self.seen.append(seen)

    def hits(self, words: np.ndarray) -> np.ndarray:
        """Pairs of (place in words, place among the items' words) whose seeds agree."""
        found = [np.zeros((0, 2), np.int64)]
        for mask, known, places, seen in zip(self.masks, self.seeds, self.places, self.seen, strict=True):
            seeds = _seeds(words, mask)
            at = np.flatnonzero(seen[seeds >> np.uint64(42)])
            low = np.searchsorted(known, seeds[at], "left")
            count = np.searchsorted(known, seeds[at], "right") - low
            first = np.repeat(np.cumsum(count) - count, count)
            nth = np.repeat(low, count) + np.arange(count.sum()) - first
            found.append(np.stack([np.repeat(at, count), places[nth]], axis=1))
        return np.concatenate(found)

    def overlaps(self, words: np.ndarray, row_bounds: np.ndarray, least_share: float) -> dict[int, list[dict]]:
        """The verified overlaps of each row that has one."""
        hits = self.hits(words)
        item = np.searchsorted(self.bounds, hits[:, 1], "right") - 1
        row = np.searchsorted(row_bounds, hits[:, 0], "right") - 1
        # Where the item would begin in the document; every seed of one copy gives the same place.
        copies = np.unique(np.stack([row, item, hits[:, 0] - hits[:, 1] + self.bounds[item]], axis=1), axis=0)
        out: dict[int, dict[int, dict]] = {}
        for r, i, begin in copies.tolist():
            own = self.words[self.bounds[i] : self.bounds[i + 1]]
            low, high = max(begin, row_bounds[r]), min(begin + len(own), row_bounds[r + 1])
            share = float(np.count_nonzero(own[low - begin : high - begin] == words[low:high]) / len(own))
            best = out.setdefault(r, {}).get(i)
            if share >= least_share and (best is None or share > best["share"]):
                out[r][i] = {"item_id": self.ids[i], "first_word": int(low - row_bounds[r]), "n_words": int(high - low), "share": share}
        return {r: list(found.values()) for r, found in out.items() if found}


def benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, into: str = "overlaps", least_share: float = 0.8, block_chars: int = 16_000_000
) -> DataFrame:
    """Add to each document the benchmark items that it holds, as an array column.

    An item is held where, laid over the document at one place, at least
    least_share of its words are equal to the document's. Its best place is
    given; first_word counts from 0. Items under five words and items without
    text are never found; documents without text hold none. An existing column
    named into is replaced. The benchmark is read in blocks of about
    block_chars characters: each block goes to every task, so memory stays
    bounded and the documents are neither shuffled nor joined by id.
    """
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text is not null")
    chars = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    n_blocks = 1 + chars // block_chars
    out = docs.withColumn(into, F.array().cast(T.ArrayType(OVERLAP)))
    for block in range(n_blocks):
        index = SeedIndex(items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block).toArrow())
        out = out.mapInArrow(_search(index, into, least_share), out.schema)
    return out


def _search(index: SeedIndex, into: str, least_share: float):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.schema.get_field_index(into)
            texts = batch.column(batch.schema.get_field_index("text"))
            held = batch.column(place).to_pylist()
            for first, last in slices(texts):
                words, bounds = word_hashes(texts[first:last])
                for row, found in index.overlaps(words, bounds, least_share).items():
                    held[first + row] = held[first + row] + found
            yield batch.set_column(place, batch.schema.field(place).name, pa.array(held, _ARROW_OVERLAPS))

    return search


def leaked_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and benchmark item that it holds."""
    found = benchmark_overlaps(docs.select("doc_id", "text"), benchmark)
    return found.select("doc_id", F.inline("overlaps"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with their own columns."""
    clear = "overlaps" + "_" * (1 + max((len(c) for c in docs.columns), default=0))
    return benchmark_overlaps(docs, benchmark, into=clear).where(F.size(clear) == 0).drop(clear)
