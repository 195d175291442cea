"""Token counts of documents that stay right under edits without encoding whole texts again.

A text is cut into leaves where the tokenizer's pattern always starts a new
pre-token: before a single blank between two visible characters. A segment tree
over the leaves sums their characters and tokens. An edit encodes only the
leaves it touches, and a neighbour where the edit spoils the cut between them.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from stationlens.llm.words import slices

#: Splits a text into pre-tokens, as the rank files' vocabularies expect.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 400
_CUT = re.compile(r"(?<=\S) (?=\S)")

TREE = T.StructType([T.StructField("chars", T.ArrayType(T.IntegerType())), T.StructField("tokens", T.ArrayType(T.IntegerType()))])
_ARROW_TREE = pa.struct([("chars", pa.list_(pa.int32())), ("tokens", pa.list_(pa.int32()))])


class Counter:
    """Counts tokens with the ranks of a .tiktoken file."""

    def __init__(self, ranks: bytes):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})

    def count(self, text: str) -> int:
        return len(self.encoding.encode_ordinary(text))


def leaves(text: str) -> list[str]:
    """The text in pieces of LEAF_CHARS characters or somewhat more, cut only where a pre-token surely starts."""
    out, first = [], 0
    while cut := _CUT.search(text, first + LEAF_CHARS):
        out.append(text[first : cut.start()])
        first = cut.start()
    return [*out, text[first:]]


class CountTree:
    """Sums over leaves: node n has the children 2n and 2n + 1, and the leaves are the second half of the nodes."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens = chars, tokens
        self.half = len(chars) // 2

    @classmethod
    def of(cls, text: str, counter: Counter) -> CountTree:
        parts = leaves(text)
        half = 1 << (len(parts) - 1).bit_length()
        tree = cls([0] * (2 * half), [0] * (2 * half))
        for leaf, part in enumerate(parts):
            tree.chars[half + leaf], tree.tokens[half + leaf] = len(part), counter.count(part)
        for node in range(half - 1, 0, -1):
            tree._sum(node)
        return tree

    def _sum(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    def find(self, place: int) -> tuple[int, int]:
        """The leaf that holds the character at place, and where the leaf starts."""
        node, start = 1, 0
        while node < self.half:
            node *= 2
            if place >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node - self.half, start

    def put(self, first: int, last: int, chars: int, tokens: int) -> None:
        """Let the leaf first stand for the leaves first to last, and renew the sums above them."""
        for leaf in range(first, last + 1):
            self.chars[self.half + leaf] = self.tokens[self.half + leaf] = 0
        self.chars[self.half + first], self.tokens[self.half + first] = chars, tokens
        low, high = (self.half + first) // 2, (self.half + last) // 2
        while low:
            for node in range(low, high + 1):
                self._sum(node)
            low, high = low // 2, high // 2

    def edit(self, text: str, start: int, end: int, new: str, counter: Counter) -> tuple[str, int]:
        """Replace text[start:end] by new. Returns the new text and how many characters were encoded for it."""
        n = len(text)
        start = min(max(start, 0), n)
        end = min(max(end, start), n)
        low, begin = self.find(min(start, max(n - 1, 0)))
        high, high_begin = self.find(min(max(end - 1, start), max(n - 1, 0)))
        stop = high_begin + self.chars[self.half + high] + len(new) - (end - start)
        text = text[:start] + new + text[end:]
        while begin > 0 and not _CUT.match(text, begin):
            low, begin = self.find(begin - 1)
        while stop < len(text) and not _CUT.match(text, stop):
            # Leaves after the edit still have their old places, which differ by the change of length.
            moved = len(text) - n
            high, high_begin = self.find(stop - moved)
            stop = high_begin + self.chars[self.half + high] + moved
        self.put(low, high, stop - begin, counter.count(text[begin:stop]))
        return text, stop - begin


def _counter(docs: DataFrame, ranks_path: str):
    with open(ranks_path, "rb") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


def with_count_trees(docs: DataFrame, ranks_path: str, into: str = "count_tree") -> DataFrame:
    """Add each document's tree of character and token sums; node 1 holds the whole text's. A null text counts as empty."""
    ranks, docs = _counter(docs, ranks_path), docs.drop(into)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(ranks.value)
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text"))
            for first, last in slices(texts):
                trees = [CountTree.of(t or "", counter) for t in texts[first:last].to_pylist()]
                yield batch.slice(first, last - first).append_column(into, pa.array([{"chars": t.chars, "tokens": t.tokens} for t in trees], _ARROW_TREE))

    return docs.mapInArrow(build, T.StructType([*docs.schema, T.StructField(into, TREE)]))


def apply_edits(docs: DataFrame, ranks_path: str, tree: str = "count_tree", edits: str = "edits", encoded: str = "n_encoded") -> DataFrame:
    """Apply each document's edits to its text and its tree, one after the other.

    edits is an array of (start, end, text) that replace characters start to end
    of the text as it stands by then; places beyond the text mean its end, and
    null edits or replacements are left out or empty. The column encoded tells
    how many characters were encoded again.
    """
    ranks, docs = _counter(docs, ranks_path), docs.drop(encoded)

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(ranks.value)
        for whole in batches:
            at = {name: whole.schema.get_field_index(name) for name in ("text", tree, edits)}
            for first, last in slices(whole.column(at["text"])):
                batch = whole.slice(first, last - first)
                texts, trees, work = [], [], []
                for text, sums, own in zip(*(batch.column(at[n]).to_pylist() for n in at), strict=True):
                    counts, total = CountTree(sums["chars"], sums["tokens"]), 0
                    for change in filter(None, own or []):
                        text, n = counts.edit(text or "", change["start"] or 0, change["end"] or 0, change["text"] or "", counter)
                        total += n
                    texts.append(text)
                    trees.append({"chars": counts.chars, "tokens": counts.tokens})
                    work.append(total)
                batch = batch.set_column(at["text"], "text", pa.array(texts, pa.string())).set_column(at[tree], tree, pa.array(trees, _ARROW_TREE))
                yield batch.append_column(encoded, pa.array(work, pa.int64()))

    return docs.mapInArrow(edit, T.StructType([*docs.schema, T.StructField(encoded, T.LongType())]))


def rank_file(name: str = "byte_bpe_50k.tiktoken", folder: str | None = None) -> str:
    """A rank file in folder, which defaults to the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
