"""Score texts by a hidden Markov language model that is trained on part of them.

The words of all training texts are counted. Up to MOST_WORDS frequent ones are
symbols of their own; a rarer word is emitted as its ending, and then picks the
word among those with that ending by its count. So the model that tasks hold is
bounded, while every word's count, however rare, takes part in the score.
Baum-Welch rounds add up expected counts over all training texts; the forward
recursion then gives each text's exact probability.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlens.llm.markov import Model, Texts
from stationlens.llm.words import slices
from stationlens.session import shared_dir, ship_package

MOST_WORDS = 60_000
ENDINGS = 1024
#: More than any word's class of frequency.
FREQUENCIES = 64 * 16
#: A longer word is known by a blank and a digest, which no word can equal.
LONGEST_WORD = 64
#: Weight of the words' overall shares in each state, in tokens.
PRIOR = 100.0

_BLANK = re.compile(rb"[ \t-\r]")
_BLOCK_BYTES = 1 << 20
_COUNTS_AT_ONCE = 1 << 19


def _words(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text in lower case (A to Z only), in blocks that bound the memory a long text takes."""
    first = 0
    while blank := _BLANK.search(text, first + _BLOCK_BYTES):
        yield text[first : blank.start()].lower().split()
        first = blank.start()
    yield text[first:].lower().split()


def _key(word: bytes) -> bytes:
    return word if len(word) <= LONGEST_WORD else b" " + blake2b(word, digest_size=16).digest()


def _is_digest() -> Column:
    return F.substring("word", 1, 1) == F.lit(bytearray(b" "))


def _frequency() -> Column:
    """A class of words whose counts n differ by less than a twentieth."""
    return F.floor(F.log2("n") * 16)


def _ending(word: bytes) -> int:
    return zlib.crc32(word[-2:]) % ENDINGS


def _bytes(texts: pa.Array) -> pa.Array:
    return texts.cast(pa.large_string()).cast(pa.large_binary())


def count_words(texts: DataFrame) -> DataFrame:
    """How often each word occurs in the column text: word, ending and n."""
    schema = pa.schema([("word", pa.binary()), ("ending", pa.int32()), ("n", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()

        def rows() -> Iterator[pa.RecordBatch]:
            items = iter(seen.items())
            while part := list(islice(items, 100_000)):
                words, counts = zip(*part, strict=True)
                yield pa.record_batch([list(map(_key, words)), list(map(_ending, words)), list(counts)], schema=schema)
            seen.clear()

        for batch in batches:
            for text in _bytes(batch["text"]):
                for words in _words(text.as_py() or b""):
                    seen.update(words)
                if len(seen) > _COUNTS_AT_ONCE:
                    yield from rows()
        yield from rows()

    return texts.select("text").mapInArrow(count, "word binary, ending int, n long").groupBy("word", "ending").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """Symbol 0 ends a text, ENDINGS symbols stand for rare words, the others for one frequent word each."""

    symbols: dict[bytes, int]
    #: How often each symbol occurs, in training tokens; for endings one more, for words never seen.
    counts: np.ndarray
    #: The lowest class of frequency whose words are symbols.
    rarest: int
    tokens: int
    distinct: int

    @classmethod
    def of(cls, counts: DataFrame, texts: int, most_words: int = MOST_WORDS) -> Vocabulary:
        """The vocabulary of the word counts of so many texts.

        Words are ranked in classes of nearly equal counts, all or none of a
        class being symbols, so that no more than most_words reach the driver.
        """
        short = counts.where(~_is_digest())
        classes = short.groupBy(_frequency().alias("frequency")).count().orderBy(F.desc("frequency")).collect()
        words_from_here = np.cumsum([r["count"] for r in classes])
        rarest = min((r.frequency for r, n in zip(classes, words_from_here, strict=True) if n <= most_words), default=FREQUENCIES)
        frequent = sorted((-r.n, bytes(r.word)) for r in short.where(_frequency() >= rarest).select("word", "n").collect())
        symbols = {word: 1 + ENDINGS + at for at, (_, word) in enumerate(frequent)}
        tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
        endings = np.ones(ENDINGS)
        for r in counts.where(cls.is_rare(rarest)).groupBy("ending").agg(F.sum(F.col("n") + 1).alias("n")).collect():
            endings[r.ending] += r.n
        return cls(symbols, np.concatenate([[texts], endings, [-n for n, _ in frequent]]), rarest, tokens + texts, distinct + (texts > 0))

    @staticmethod
    def is_rare(rarest: int) -> Column:
        return (_frequency() < rarest) | _is_digest()

    def encode(self, text: bytes) -> tuple[np.ndarray, Counter[bytes]]:
        """The text's symbols, and its words that have none of their own."""
        parts, rare = [], Counter()
        for words in _words(text):
            ids = np.array([self.symbols.get(word, 0) for word in words], np.uint16)
            unknown = np.flatnonzero(ids == 0)
            others = [words[at] for at in unknown.tolist()]
            ids[unknown] = [1 + _ending(word) for word in others]
            rare.update(map(_key, others))
            parts.append(ids)
        return np.concatenate([*parts, np.zeros(1, np.uint16)]), rare


def _encoded(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Each text as symbols (two bytes each), with its rare words and how often it holds them."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in slices(batch["text"]):
                block = batch.slice(first, last - first)
                symbols, rare = zip(*(vocabulary.encode(text.as_py() or b"") for text in _bytes(block["text"])), strict=True)
                ends = np.cumsum([0, *map(len, rare)])
                words = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array([w for words in rare for w in words], pa.binary()))
                counts = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array([n for words in rare for n in words.values()], pa.int64()))
                columns = [block["doc_id"], block["held_out"], pa.array([s.astype("<u2").tobytes() for s in symbols]), words, counts]
                yield pa.record_batch(columns, names=["doc_id", "held_out", "symbols", "words", "counts"])

    return documents.mapInArrow(encode, "doc_id long, held_out boolean, symbols binary, words array<binary>, counts array<long>")


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    for batch in batches:
        sizes = np.diff(np.frombuffer(batch["symbols"].buffers()[1], np.int32)[batch["symbols"].offset :][: batch.num_rows + 1]) // 2
        first = 0
        for last in range(1, batch.num_rows + 1):
            # About a million symbols at once, or one text.
            if last == batch.num_rows or sizes[first : last + 1].sum() > 1 << 20:
                block = batch.slice(first, last - first)
                symbols = np.frombuffer(b"".join(block["symbols"].to_pylist()), "<u2")
                yield block, Texts(symbols, np.append(0, np.cumsum(sizes[first:last])))
                first = last


def _first_model(shares: np.ndarray, states: int) -> Model:
    """States that mostly stay, and whose words differ a little, in a fixed way, so that they can grow apart."""
    emits = shares[:, None] * np.random.default_rng(7).uniform(0.5, 1.5, (len(shares), states))
    return Model(np.full(states, 1 / states), 0.98 * np.eye(states) + 0.02 / states, emits / emits.sum(axis=0))


def _trained(encoded: DataFrame, model: Model, shares: np.ndarray) -> Model:
    """The model after one more Baum-Welch round over all texts."""
    states = len(model.start)
    names = [f"s{state}" for state in range(states)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1 + states + len(model.emits), states))
        for _, texts in _texts(batches):
            found = texts.expected_counts(model)
            total += np.vstack([found.start, found.moves, found.emits])
        rows = np.flatnonzero(total.any(axis=1))
        yield pa.record_batch([rows, *total[rows].T], names=["row", *names])

    sums = encoded.select("symbols").mapInArrow(count, "row long, " + ", ".join(f"{name} double" for name in names))
    # One row for each number of the model, which MOST_WORDS bounds.
    found = sums.groupBy("row").agg(*(F.sum(name).alias(name) for name in names)).toArrow()
    total = np.zeros((1 + states + len(model.emits), states))
    total[found["row"].to_numpy()] = np.column_stack([found[name].to_numpy() for name in names])
    start, moves, emits = total[0] + 1, total[1 : 1 + states] + 1, total[1 + states :] + PRIOR * shares[:, None]
    return Model(start / start.sum(), moves / moves.sum(axis=1, keepdims=True), emits / emits.sum(axis=0))


def language_scores(documents: DataFrame, held_out: Column, states: int = 8, rounds: int = 4, most_words: int = MOST_WORDS) -> DataFrame:
    """Each document's probability under a model learned from the documents that are not held_out.

    documents holds doc_id and text; other columns are ignored. Tokens are the
    words between blanks, A to Z in lower case, and one end for each text; a
    null text is empty and so has one token. Returns one row a document:
    doc_id, held_out (null counts as false), n_tokens, n_known (tokens that
    training texts hold), train_tokens, base_score (by the tokens' overall
    counts, one added to each) and score (by the model), both as base-10
    logarithms. Without any training text all words are unknown. Repeated rows
    count, and are returned, each time. An empty table gives an empty result.
    """
    spark = documents.sparkSession
    shared_dir(spark)
    ship_package(spark)
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("text").cast("string").alias("text"))
    training = rows.where(~F.col("held_out"))
    counts = count_words(training).checkpoint()
    vocabulary = Vocabulary.of(counts, training.count(), most_words)
    encoded = _encoded(rows, vocabulary).withColumn("row", F.monotonically_increasing_id()).checkpoint()

    all_tokens = vocabulary.tokens + vocabulary.distinct + 1
    shares = (vocabulary.counts + 1) / (vocabulary.counts + 1).sum()
    model = _first_model(shares, states)
    for _ in range(rounds):
        model = _trained(encoded.where(~F.col("held_out")), model, shares)

    known = vocabulary.counts > 0
    known[1 : 1 + ENDINGS] = False
    base = np.log10(vocabulary.counts + 1)
    base[1 : 1 + ENDINGS] = 0
    within_ending = np.zeros(len(base))
    within_ending[1 : 1 + ENDINGS] = np.log10(vocabulary.counts[1 : 1 + ENDINGS])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, texts in _texts(batches):
            first = texts.bounds[:-1]
            sums = [np.add.reduceat(values[texts.symbols], first) for values in (known.astype(int), base, within_ending)]
            chance = texts.log_likelihoods(model) / np.log(10) - sums[2]
            columns = [block["row"], block["doc_id"], block["held_out"], np.diff(texts.bounds), sums[0], sums[1], chance]
            yield pa.record_batch(columns, names=["row", "doc_id", "held_out", "n_tokens", "known", "base", "chance"])

    scored = encoded.select("row", "doc_id", "held_out", "symbols").mapInArrow(
        score, "row long, doc_id long, held_out boolean, n_tokens long, known long, base double, chance double"
    )
    rare = encoded.select("row", F.explode(F.arrays_zip("words", "counts")).alias("w")).select("row", "w.words", "w.counts")
    rare_counts = counts.where(Vocabulary.is_rare(vocabulary.rarest)).select(F.col("word").alias("words"), "n")
    rare = rare.join(rare_counts, "words", "left").groupBy("row").agg(
        F.sum(F.col("counts") * F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("rare_base"),
        F.sum(F.when(F.col("n").isNotNull(), F.col("counts"))).alias("rare_known"),
    )
    rare_base = F.coalesce("rare_base", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + rare_base - F.col("n_tokens") * F.log10(F.lit(float(all_tokens)))).alias("base_score"),
        (F.col("chance") + rare_base).alias("score"),
    )
