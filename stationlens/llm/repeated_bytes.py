"""Remove every byte that lies in a string of 200 bytes which also starts elsewhere.

Equal long strings hold the same smallest hash of their short pieces, so places
are grouped by such pieces first, and only groups with several places go on.
Where whole surroundings are equal nothing needs sorting. Groups too large for
one task are split by longer and longer pieces. For the rest, the suffixes of
the surroundings are ranked with a difference cover, and neighbours in that order
that agree over the whole length are repeats.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlens.llm.repeated_passages import _rolling
from stationlens.llm.suffixes import suffix_ranks
from stationlens.llm.words import mix, slices, utf8
from stationlens.session import shared_dir

PIECE = 64
CORES = 4
#: Surroundings are ranked together in blocks of about so many bytes; those of one piece stay together.
BLOCK_BYTES = 1 << 18
#: Pieces with more surroundings than this are split into longer ones.
MOST_TOGETHER = 1000
PARTS = 4
_BASE = 0x9E3779B97F4A7C15
_SURROUNDINGS = "piece long, large boolean, text_key long, start int, at int, bytes binary"
_PLACE = "piece long, text_key long, place int, around long"


def _piece_hashes(raw: np.ndarray) -> np.ndarray:
    """A hash of the PIECE bytes from each place on."""
    out, size, power = mix((raw.astype(np.uint64) + np.uint64(1)) * np.uint64(_BASE)), 1, _BASE
    while size < PIECE:
        out, size, power = out[:-size] * np.uint64(power) + out[size:], 2 * size, power * power % (1 << 64)
    return mix(out)


def _places(docs: DataFrame, length: int) -> DataFrame:
    """Places whose piece has the smallest hash of a string of this length, with a hash of all such strings' bytes and its place among them."""
    width = length - PIECE + 1

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in slices(batch["text"], 1 << 18):
                raw, bounds = utf8(batch["text"][first:last])
                raw, bounds = raw[bounds[0] : bounds[-1]], bounds - bounds[0]
                if len(raw) < length:
                    continue
                hashes = _piece_hashes(raw)
                # Pieces across two rows are larger than any other, and strings across two rows don't count.
                row = np.searchsorted(bounds, np.arange(len(raw)), "right") - 1
                hashes[row[: len(hashes)] != row[PIECE - 1 :]] = np.uint64(2**64 - 1)
                low = _rolling(hashes, width, np.minimum)
                low[row[: len(low)] != row[length - 1 :]] = 0
                none = np.zeros(width - 1, np.uint64)
                at = np.flatnonzero(hashes == _rolling(np.concatenate([none, low, none]), width, np.maximum))
                begin, end = np.maximum(at - width + 1, bounds[row[at]]), np.minimum(at + length, bounds[row[at] + 1])
                powers = np.full(len(raw) + 1, _BASE, np.uint64)
                inverse = np.full(len(raw) + 1, pow(_BASE, -1, 1 << 64), np.uint64)
                powers[0] = inverse[0] = 1
                powers, inverse = np.multiply.accumulate(powers), np.multiply.accumulate(inverse)
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix((raw.astype(np.uint64) + np.uint64(1)) * np.uint64(_BASE)) * powers[:-1])])
                around = mix((sums[end] - sums[begin]) * inverse[begin] + (end - begin + ((at - begin) << 32)).astype(np.uint64))
                keys = batch["text_key"][first:last].to_numpy()[row[at]]
                columns = (hashes[at].view(np.int64), keys, (at - bounds[row[at]]).astype(np.int32), around.view(np.int64))
                yield pa.record_batch([*map(pa.array, columns)], names=["piece", "text_key", "place", "around"])

    return docs.mapInArrow(find, _PLACE)


def _repeats_in(texts: list[bytes], length: int) -> np.ndarray:
    """Places in the joined texts, each with one byte after it, from which so many bytes also start elsewhere."""
    joined = np.frombuffer(b"\0".join([*texts, b""]), np.uint8)
    sizes = np.array([len(t) + 1 for t in texts])
    symbols = joined.astype(np.int64) + 2
    symbols[np.cumsum(sizes) - 1] = 1
    order = np.empty(len(symbols), np.int64)
    order[suffix_ranks(symbols)] = np.arange(len(symbols))
    left = np.repeat(np.cumsum(sizes) - 1, sizes) - np.arange(len(symbols))
    order = order[left[order] >= length]
    eight = np.concatenate([joined, np.zeros(8, np.uint8)]).astype(np.uint64)
    eight = sum(eight[k : k + len(joined)] << np.uint64(8 * k) for k in range(8))
    pair = np.arange(len(order) - 1) if len(order) else np.zeros(0, int)
    for offset in [*range(0, length - 7, 8), length - 8]:
        pair = pair[eight[order[pair] + offset] == eight[order[pair + 1] + offset]]
    same = np.zeros(len(order), bool)
    same[pair] = True
    return order, same


def _sorted_repeats(pieces: DataFrame, length: int) -> DataFrame:
    """Repeated strings among the surroundings of pieces, as spans of their texts.

    A surrounding has its text's key and place, and its piece begins at byte at.
    """
    step = (length - PIECE) // CORES

    def cores(at: int, text: bytes) -> list[int]:
        """Hashes of the piece with some of what is around it; any string of this length that holds the piece holds one of these."""
        ends = ((at - k * step, at + PIECE + (CORES - 1 - k) * step) for k in range(CORES))
        return [hash((k, text[begin:end])) for k, (begin, end) in enumerate(ends) if begin >= 0 and end <= len(text)]

    def search(rows: list[tuple[int, int, int, bytes]]) -> Iterator[pa.RecordBatch]:
        own = [cores(at, text) for _, _, at, text in rows]
        seen = Counter(core for each in own for core in each)
        rows = [row for row, each in zip(rows, own, strict=True) if any(seen[core] > 1 for core in each)]
        if rows:
            yield ranked([(key, start, text) for key, start, _, text in rows])

    def ranked(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        order, same = _repeats_in([r[2] for r in rows], length)
        sizes = np.array([len(r[2]) + 1 for r in rows])
        # Only strings next to an equal one can repeat.
        equal = same.copy()
        equal[1:] |= same[:-1]
        group = np.cumsum(~np.concatenate([[False], same[:-1]]))[equal] if len(order) else np.zeros(0, int)
        order = order[equal]
        row = np.repeat(np.arange(len(rows)), sizes)[order]
        keys, text = np.unique([r[0] for r in rows], return_inverse=True)
        starts = np.array([r[1] for r in rows])
        spot = (text[row] << 32) + order - (np.cumsum(sizes) - sizes)[row] + starts[row]
        # Surroundings of one text may overlap; a string repeats only if it starts at two different places.
        by_group = np.lexsort((spot, group))
        group, spot = group[by_group], spot[by_group]
        new = (np.diff(group, prepend=-1) != 0) | (np.diff(spot, prepend=-1) != 0)
        group, spot = group[new], spot[new]
        spot = np.sort(spot[np.bincount(group)[group] > 1])
        spot = spot[np.diff(spot, prepend=-1) != 0]
        breaks = np.diff(spot) != 1
        first, last = spot[np.concatenate([[True], breaks])[: len(spot)]], spot[np.concatenate([breaks, [True]])[: len(spot)]]
        place = (1 << 32) - 1
        columns = (keys[first >> 32], first & place, (last & place) + length)
        return pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["text_key", "first", "end"])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple[int, int, int, bytes]] = []
        size, piece = 0, None
        for batch in batches:
            for own, *row in zip(*(batch[c].to_pylist() for c in ("piece", "text_key", "start", "at", "bytes")), strict=True):
                if own != piece and size > BLOCK_BYTES:
                    yield from search(rows)
                    rows, size = [], 0
                piece = own
                rows.append(tuple(row))
                size += len(row[-1]) + 1
        yield from search(rows)

    return pieces.repartition("piece").sortWithinPartitions("piece").mapInArrow(find, "text_key long, first long, end long")


def _split(pieces: DataFrame, length: int) -> tuple[DataFrame, list[DataFrame]]:
    """Surroundings in groups that fit one task, and the spans found to repeat on the way.

    A string of the wanted length has from low to high bytes before its piece.
    Cut into parts, that range gives longer pieces: what all strings of a part
    hold. Surroundings that are equal over a whole part repeat there, and one of
    them stands for all from then on. A part of one place has only equal ones, so
    every group gets small.
    """
    reach, fitting, spans = length - PIECE, [], []
    columns = ["piece", "text_key", "start", "at", "bytes"]
    pieces = pieces.select(*columns, F.lit(0).alias("low"), F.lit(reach).alias("high"))
    step = reach + 1
    while step > 1:
        step = -(-step // PARTS)
        lows = F.sequence("low", "high", F.lit(step))
        parts = pieces.withColumn("low", F.explode(lows)).withColumn("high", F.least(F.col("high"), F.col("low") + step - 1))
        after = F.octet_length("bytes") - F.col("at") - PIECE
        parts = parts.where((F.col("at") >= F.col("low")) & (after >= reach - F.col("high")))
        core = F.substring("bytes", F.col("at") - F.col("low") + 1, F.col("low") + PIECE + reach - F.col("high"))
        skipped = F.greatest(F.col("at") - F.col("high"), F.lit(0))
        own = F.substring("bytes", skipped + 1, F.col("at") - skipped + PIECE + reach - F.col("low"))
        parts = parts.select(
            F.xxhash64("piece", "low", core).alias("piece"), "text_key", (F.col("start") + skipped).alias("start"), (F.col("at") - skipped).alias("at"), own.alias("bytes"), "low", "high"
        )
        parts = parts.where(F.octet_length("bytes") >= length).withColumn("around", F.xxhash64("at", "bytes")).checkpoint()
        kinds = parts.groupBy("piece", "around").agg(F.min(F.struct("text_key", "start", "at", "low", "high", "bytes")).alias("model"), F.max(F.struct("text_key", "start")).alias("last"))
        kinds = kinds.withColumn("repeats", F.struct("model.text_key", "model.start") != F.col("last")).checkpoint()
        equal = parts.join(kinds.where("repeats").select("piece", "around"), ["piece", "around"])
        spans.append(equal.select("text_key", F.col("start").cast("long").alias("first"), (F.col("start") + F.octet_length("bytes")).cast("long").alias("end")))
        groups = kinds.groupBy("piece").agg(F.count("*").alias("kinds")).where("kinds > 1")
        kinds = kinds.join(groups, "piece").select("piece", "model.*", "kinds")
        fitting.append(kinds.where(F.col("kinds") <= MOST_TOGETHER).select(columns))
        pieces = kinds.where(F.col("kinds") > MOST_TOGETHER).drop("kinds")
    return reduce(DataFrame.union, fitting), spans


def repeated_spans(docs: DataFrame, length: int = 200) -> DataFrame:
    """Byte spans (text_key, first, end) covered by strings of this length that also start elsewhere.

    docs has doc_id, text and text_key, a hash of the text. Spans of one text may overlap.
    """
    width = length - PIECE + 1
    texts = docs.groupBy("text_key").agg(F.min("doc_id").alias("keeper"), F.count("*").alias("n"), F.max(F.octet_length("text")).cast("long").alias("size"))
    copies = texts.where((F.col("n") > 1) & (F.col("size") >= length)).select("text_key", F.lit(0).cast("long").alias("first"), F.col("size").alias("end"))

    places = _places(docs, length).repartition("piece")
    spot = F.struct("text_key", "place")
    groups = places.groupBy("piece").agg(
        F.min(spot).alias("low"), F.max(spot).alias("high"), (F.min("around") == F.max("around")).alias("alike"), (F.count("*") > MOST_TOGETHER).alias("large")
    )
    several = places.join(groups.where("low != high"), "piece").select("piece", "text_key", "place", "around", "alike", "large").distinct().checkpoint()
    # Equal surroundings repeat as a whole; one of each kind is enough to compare with the others.
    kinds = several.groupBy("piece", "around").agg(F.min(spot).alias("model"), (F.count("*") > 1).alias("repeats"), F.first("alike").alias("alike"), F.first("large").alias("large"))
    whole = several.join(kinds.where("repeats").select("piece", "around"), ["piece", "around"])
    whole = whole.join(texts.select("text_key", "size"), "text_key").select(
        "text_key", F.greatest(F.col("place") - (width - 1), F.lit(0)).cast("long").alias("first"), F.least(F.col("place") + length, F.col("size")).alias("end")
    )
    models = kinds.where("not alike").select("piece", "large", "model.text_key", "model.place")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, bounds = utf8(batch["text"])
            starts = np.maximum(batch["place"].to_numpy() - width + 1, 0)
            ends = np.minimum(batch["place"].to_numpy() + length, np.diff(bounds))
            parts = [raw[b + s : b + e].tobytes() for b, s, e in zip(bounds[:-1], starts, ends, strict=True)]
            columns = [batch["piece"], batch["large"], batch["text_key"], pa.array(starts, pa.int32()), pa.array(batch["place"].to_numpy() - starts, pa.int32()), pa.array(parts, pa.binary())]
            yield pa.record_batch(columns, names=["piece", "large", "text_key", "start", "at", "bytes"])

    # One document stands for all that have its text.
    models = models.join(texts.select("text_key", F.col("keeper").alias("doc_id")), "text_key")
    pieces = docs.join(models, ["text_key", "doc_id"]).select("piece", "large", "text_key", "place", "text").mapInArrow(cut, _SURROUNDINGS).checkpoint()
    parts, equal = _split(pieces.where("large"), length)
    fitting = pieces.where("not large").select(parts.columns).union(parts)
    return reduce(DataFrame.union, [copies, whole, *equal, _sorted_repeats(fitting, length)])


def _merged(spans: DataFrame) -> DataFrame:
    """Each text's spans as one array, those that overlap or touch as one."""
    by_text = Window.partitionBy("text_key").orderBy("first", "end")
    spans = spans.withColumn("before", F.max("end").over(by_text.rowsBetween(Window.unboundedPreceding, -1)))
    spans = spans.withColumn("run", F.sum((F.coalesce("before", F.lit(-1)) < F.col("first")).cast("int")).over(by_text.rowsBetween(Window.unboundedPreceding, 0)))
    runs = spans.groupBy("text_key", "run").agg(F.min("first").alias("first"), F.max("end").alias("end"))
    return runs.groupBy("text_key").agg(F.collect_list(F.struct("first", "end")).alias("spans"))


def without_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """Each document's doc_id, n_bytes, kept (its bytes without the repeated ones), n_removed and n_spans.

    A null text counts as empty. Repeats are judged on the texts as given, and
    matches never cross from one document into another.
    """
    shared_dir(docs.sparkSession)
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    docs = docs.withColumn("text_key", F.xxhash64("text"))
    spans = _merged(repeated_spans(docs, length))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, bounds = utf8(batch["text"])
            out = []
            for begin, end, own in zip(bounds[:-1].tolist(), bounds[1:].tolist(), batch["spans"], strict=True):
                change = np.zeros(end - begin + 1, np.int64)
                if own.is_valid:
                    np.add.at(change, own.values.field("first").to_numpy(), 1)
                    np.add.at(change, own.values.field("end").to_numpy(), -1)
                gone = np.cumsum(change)[:-1] > 0
                out.append((end - begin, raw[begin:end][~gone].tobytes(), int(gone.sum()), int(np.count_nonzero(gone & ~np.concatenate([[False], gone[:-1]])))))
            columns = zip(*out, strict=True) if out else [[]] * 4
            types = (pa.int64(), pa.binary(), pa.int64(), pa.int64())
            yield pa.record_batch([batch["doc_id"], *(pa.array(c, t) for c, t in zip(columns, types, strict=True))], names=["doc_id", "n_bytes", "kept", "n_removed", "n_spans"])

    found = docs.join(spans, "text_key", "left").select("doc_id", "text", "spans").mapInArrow(remove, "doc_id long, n_bytes long, kept binary, n_removed long, n_spans long")
    return found.withColumn("doc_id", F.nullif("doc_id", F.lit(-(2**63))))


def repeated_bytes_report(docs: DataFrame) -> DataFrame:
    """For each document, how many bytes and spans repeat elsewhere, and a digest of the bytes that stay."""
    return without_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
