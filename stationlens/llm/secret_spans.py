"""Find secrets in texts: strict patterns, and a linear-chain conditional random field.

The field tags white-space tokens as outside a secret, its beginning or its
inside. It sees a token's shape, the shapes of both neighbours and how much of
the text looks like code. It learns from windows around what the strict patterns
find, so it also tags secrets that they miss: other key words, other prefixes,
broken forms. The best tags of a text come from Viterbi's algorithm.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationlens.llm.words import slices

KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_KEYWORD = re.compile("password|passwd|secret|token|api_?key", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile("AKIA[A-Z0-9]+")
_HEX = re.compile("[0-9a-f]{24,}")
_TOKEN = re.compile(r"\S+")

OUTSIDE, BEGIN, INSIDE = range(3)
SHAPES = 512
FILE_CLASSES = 4
WINDOW = 10
MOST_DOCUMENTS = 4000


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """What the patterns find, as (start, kind, end) by start."""
    found = []
    if _KEYWORD.search(text):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def shape(token: str) -> int:
    """A small number for the look of a token: its length, kinds of characters, mixture and key words."""
    if token.isalpha() and not _KEYWORD.search(token):
        return min(len(token), 31) // 8 + 4 * token.isupper()
    n = len(token)
    digits = sum(map(token.count, "0123456789"))
    size = 0 if n < 6 else 1 if n < 12 else 2 if n < 20 else 3
    share = 0 if not digits else 1 if 4 * digits < n else 2 if 4 * digits < 3 * n else 3
    sign = "=" in token or token.endswith(":")
    letters = token.lower() != token.upper()
    return 8 + size + 4 * (share + 4 * (sign + 2 * (letters + 2 * (bool(_KEYWORD.search(token)) + 2 * (token.upper() == token)))))


class SecretField:
    """The field's weights: per shape for a token and its neighbours, per class of text, and per pair of tags."""

    def __init__(self):
        self.parts = [np.zeros((SHAPES + 1, 3)) for _ in range(3)] + [np.zeros((FILE_CLASSES, 3))]
        self.moves = np.zeros((3, 3))
        self.known: dict[str, int] = {}

    def shapes(self, tokens: list[str]) -> np.ndarray:
        if len(self.known) > 400_000:
            self.known = {}
        new = set(tokens).difference(self.known)
        self.known.update(zip(new, map(shape, new), strict=True))
        return np.fromiter(map(self.known.__getitem__, tokens), np.int64, len(tokens))

    @staticmethod
    def features(shapes: np.ndarray) -> np.ndarray:
        """Rows of (own shape, shape before, shape after, class of text) for one text's tokens."""
        ends = np.array([SHAPES])
        padded = np.concatenate([ends, shapes, ends])
        odd = np.count_nonzero(shapes >= 8) / max(1, len(shapes))
        file_class = np.full(len(shapes), int(np.searchsorted([0.01, 0.05, 0.25], odd)))
        return np.stack([padded[1:-1], padded[:-2], padded[2:], file_class], axis=-1)

    def scores(self, features: np.ndarray) -> np.ndarray:
        return sum(part[features[..., k]] for k, part in enumerate(self.parts))

    def fit(self, features: np.ndarray, tags: np.ndarray, rounds: int = 150, rate: float = 0.3, decay: float = 1e-3) -> None:
        """Raise the likelihood of the tags of equally long windows, by their expected and their real counts."""
        n, length = tags.shape
        squares = [np.full_like(w, 1e-8) for w in (*self.parts, self.moves)]
        real = np.eye(3)[tags]
        for _ in range(rounds):
            score, moves = self.scores(features), self.moves
            ahead, back = np.zeros((length, n, 3)), np.zeros((length, n, 3))
            ahead[0] = score[:, 0]
            for t in range(1, length):
                ahead[t] = np.logaddexp.reduce(ahead[t - 1][:, :, None] + moves, axis=1) + score[:, t]
                back[-1 - t] = np.logaddexp.reduce(moves + (score[:, -t] + back[-t])[:, None, :], axis=2)
            total = np.logaddexp.reduce(ahead[-1], axis=1)
            over = real - np.exp(ahead + back - total[None, :, None]).transpose(1, 0, 2)
            step = np.zeros((3, 3))
            for t in range(1, length):
                pair = ahead[t - 1][:, :, None] + moves + (score[:, t] + back[t])[:, None, :] - total[:, None, None]
                step += real[:, t - 1].T @ real[:, t] - np.exp(pair).sum(axis=0)
            steps = []
            for k, part in enumerate(self.parts):
                out = np.zeros_like(part)
                np.add.at(out, features[..., k], over)
                steps.append(out)
            for weights, slope, square in zip((*self.parts, self.moves), (*steps, step), squares, strict=True):
                slope = slope / n - decay * weights
                square += slope**2
                weights += rate * slope / np.sqrt(square)

    def tags(self, features: np.ndarray) -> np.ndarray | None:
        """The best tags of one text, or None where all tokens are outside."""
        score = self.scores(features)
        # A secret gains at most this much from its moves per token, so some token of it must stand out by itself.
        gain = 2 * max(0.0, float((self.moves - self.moves[0, 0]).max()))
        if not len(score) or (score[:, 1:].max(axis=1) - score[:, 0]).max() + gain < 0:
            return None
        moves = self.moves.T.tolist()
        best, came = score[0].tolist(), []
        for own in score[1:].tolist():
            options = [[b + m for b, m in zip(best, into, strict=True)] for into in moves]
            chosen = [o.index(max(o)) for o in options]
            came.append(chosen)
            best = [o[c] + s for o, c, s in zip(options, chosen, own, strict=True)]
        tag = best.index(max(best))
        out = [tag]
        for chosen in reversed(came):
            tag = chosen[tag]
            out.append(tag)
        return np.array(out[::-1])

    def spans(self, text: str) -> list[tuple[int, int, int]]:
        """The tagged secrets of a text, as (start, kind, end), with the strict kind that they look most like."""
        tags = self.tags(self.features(self.shapes(text.split())))
        if tags is None or not tags.any():
            return []
        found: list[list[int]] = []
        for tag, token in zip(tags.tolist(), _TOKEN.finditer(text), strict=True):
            if tag == BEGIN or (tag == INSIDE and (not found or found[-1][1] != last)):
                found.append([token.start(), token.end()])
            elif tag == INSIDE:
                found[-1][1] = token.end()
            last = token.end() if tag else -1
        looks = [1 if "AKIA" in text[a:b] else 0 if re.search("[=:]", text[a:b]) else 2 for a, b in found]
        return [(a, kind, b) for (a, b), kind in zip(found, looks, strict=True)]


def _windows(text: str, field: SecretField) -> tuple[np.ndarray, np.ndarray]:
    """Features and tags of the windows around each strict span, and of one window without any regard to them."""
    tokens = list(_TOKEN.finditer(text))
    starts = np.array([t.start() for t in tokens], int)
    tags = np.zeros(len(tokens), int)
    middles = [len(tokens) // 2]
    for begin, _, end in strict_spans(text):
        first, last = np.searchsorted(starts, begin, "right") - 1, np.searchsorted(starts, end, "left")
        tags[first:last] = np.where(np.arange(first, last) == first, np.where(tags[first:last] > 0, tags[first:last], BEGIN), INSIDE)
        middles.append(int(first))
    features = field.features(field.shapes(text.split()))
    size = 2 * WINDOW + 1
    places = [min(max(0, m - WINDOW), len(tokens) - size) for m in middles[:20]] if len(tokens) >= size else []
    return np.array([features[p : p + size] for p in places], int).reshape(-1, size, 4), np.array([tags[p : p + size] for p in places], int).reshape(-1, size)


def fit_field(docs: DataFrame, most_documents: int = MOST_DOCUMENTS) -> SecretField:
    """Fit the field on at most most_documents texts, half of them with strict spans, chosen by a hash of the text."""

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field = SecretField()
        for batch in batches:
            out = [(f.astype("<i2").tobytes(), t.astype("i1").tobytes(), bool(t.any())) for f, t in (_windows(x or "", field) for x in batch["text"].to_pylist())]
            yield pa.record_batch([batch["chance"], *map(pa.array, zip(*out, strict=True))], names=["chance", "features", "tags", "positive"])

    texts = docs.select(F.col("text").cast("string")).where("text is not null").select(F.xxhash64("text").alias("chance"), "text")
    looks = F.col("text").rlike("(?i)password|passwd|secret|token|api_?key|AKIA|[0-9a-f]{24}")
    windows = []
    for held in (looks, ~looks):
        chances = texts.where(held).select("chance").distinct().orderBy("chance").limit(most_documents // 2)
        chosen = texts.join(F.broadcast(chances), "chance", "left_semi").dropDuplicates(["chance"])
        windows += chosen.mapInArrow(pick, "chance long, features binary, tags binary, positive boolean").orderBy("chance").select("features", "tags").collect()
    size = 2 * WINDOW + 1
    features = np.frombuffer(b"".join(bytes(w.features) for w in windows), "<i2").reshape(-1, size, 4).astype(int)
    tags = np.frombuffer(b"".join(bytes(w.tags) for w in windows), "i1").reshape(-1, size).astype(int)
    field = SecretField()
    if tags.any():
        field.fit(features, tags)
    else:
        field.parts[0][:, OUTSIDE] = 1
    field.known = {}
    return field


_SPANS = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("kind", T.IntegerType()), T.StructField("end", T.IntegerType())]))
_ARROW_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))


def secret_spans(docs: DataFrame, field: SecretField) -> DataFrame:
    """Add the columns strict_spans and added_spans, arrays of (start, kind, end) by start.

    kind is a place in KINDS; positions count characters from 0, the end is
    exclusive. Added spans touch no strict one. A null text has no spans.
    Existing columns of these names are replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(field)
    docs = docs.drop("strict_spans", "added_spans")
    names = ("start", "kind", "end")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text"))
            for first, last in slices(texts):
                strict, added = [], []
                for text in texts[first:last].to_pylist():
                    own = strict_spans(text or "")
                    more = [s for s in sent.value.spans(text or "") if all(s[2] <= o[0] or o[2] <= s[0] for o in own)]
                    strict.append([dict(zip(names, s, strict=True)) for s in own])
                    added.append([dict(zip(names, s, strict=True)) for s in more])
                part = batch.slice(first, last - first)
                yield part.append_column("strict_spans", pa.array(strict, _ARROW_SPANS)).append_column("added_spans", pa.array(added, _ARROW_SPANS))

    return docs.mapInArrow(scan, T.StructType([*docs.schema, T.StructField("strict_spans", _SPANS), T.StructField("added_spans", _SPANS)]))


def _listed(spans):
    name = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name[s["kind"]], s["start"], s["end"])), ",")


def _count(kind: int):
    """How many strict spans are of this kind."""
    return F.size(F.filter("strict_spans", lambda s: s["kind"] == kind)).cast("long")


def secrets_report(docs: DataFrame) -> DataFrame:
    """For each document, how many strict spans of each kind it has, their digest, and all spans as text."""
    found = secret_spans(docs.select("doc_id", "text"), fit_field(docs))
    counts = [_count(k).alias(f"n_{kind}") for k, kind in enumerate(KINDS)]
    return found.select(
        "doc_id", *counts, F.sha2(_listed(F.col("strict_spans")).cast("binary"), 256).alias("base_sha256"), _listed(F.array_sort(F.concat("strict_spans", "added_spans"))).alias("spans")
    )
