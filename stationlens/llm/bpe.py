"""Byte-pair encoding of whole texts by forced boundaries, and decoding.

No merge crosses a pair of letters that stands inside no vocabulary token, and
none crosses white space. Texts are cut there, each distinct fragment is
encoded once on its own, and the fragments' ids are joined again. The result is
exactly what the tokenizer gives for the whole text.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from stationlens.llm.words import slices

#: Distinct fragments after which a task begins to forget those that it has not met for as many.
CACHED = 100_000
#: Texts are split into fragments, which take many times their space, in blocks of about so many bytes.
BLOCK_BYTES = 1 << 20
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Characters whose runs the tokenizer takes apart by kind alone: ASCII without the apostrophe, and Latin letters.
_PLAIN = "!-&(-~À-ÖØ-öø-ÿ"
_ODD_PIECE = re.compile(f"(?<![^{_SPACE}])([{_PLAIN}]*[^{_SPACE}{_PLAIN}][^{_SPACE}]*)")
_RUNS = re.compile(f"[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9{_SPACE}]+")


def forced_cuts(vocabulary: dict[str, int]) -> re.Pattern:
    """Finds the places between two small ASCII letters that stand side by side in no token."""
    letters = [chr(c) for c in range(ord("a"), ord("z") + 1)]
    joined = {token[i : i + 2] for token in vocabulary for i in range(len(token) - 1)}
    apart = {a: "".join(b for b in letters if a + b not in joined) for a in letters}
    return re.compile("|".join(f"(?<={a})(?=[{b}])" for a, b in apart.items() if b) or r"(?!)")


class FragmentEncoder:
    """Encodes texts with a tokenizer file of word-end byte pairs, keeping the ids of pieces met before."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        spec["truncation"] = spec["padding"] = None
        self.whole = Tokenizer.from_str(json.dumps(spec))
        self.special = {t["content"]: np.uint32(t["id"]).tobytes() for t in spec["added_tokens"]}
        self.at_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        ending = spec["model"]["end_of_word_suffix"]
        self.ends = np.zeros(self.whole.get_vocab_size(), bool)
        self.ends[[i for token, i in spec["model"]["vocab"].items() if token.endswith(ending)]] = True
        spec["model"]["end_of_word_suffix"] = None
        self.inner = Tokenizer.from_str(json.dumps(spec))
        self.cuts = forced_cuts(spec["model"]["vocab"])
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's token ids as little-endian unsigned 32-bit integers."""
        split = [self._split(text) for text in texts]
        if len(self.known) > CACHED:
            self.older, self.known = self.known, {}
        new = {f for own in split for f in own}.difference(self.known)
        self.known.update((f, self.older[f]) for f in new & self.older.keys())
        self._learn(new.difference(self.known))
        return [b"".join(map(self.known.__getitem__, own)) for own in split]

    def _split(self, text: str) -> list[str]:
        """Fragments: special tokens, pieces between white space with unusual characters, and runs of one kind of character."""
        if self.at_special and "<|" in text and self.at_special.search(text):
            parts = self.at_special.split(text)
            return [f for part in parts for f in ([part] if part in self.special else self._split(part))]
        parts = _ODD_PIECE.split(text)
        if len(parts) == 1:
            return _RUNS.findall(text.lower())
        return [f for i, part in enumerate(parts) for f in ([part] if i % 2 else _RUNS.findall(part.lower()))]

    def _learn(self, fragments: set[str]) -> None:
        """Encode new fragments; runs of letters are cut further at the forced cuts, and only the last part ends a word."""
        self.known.update((f, self.special[f]) for f in fragments & self.special.keys())
        fragments -= self.special.keys()
        odd = [f for f in fragments if _ODD_PIECE.match(f)]
        for fragment, coded in zip(odd, self.whole.encode_batch_fast(odd, add_special_tokens=False), strict=True):
            self.known[fragment] = np.array(coded.ids, "<u4").tobytes()
        runs = list(fragments.difference(odd))
        cut = {run: parts for run in runs if len(parts := self.cuts.split(run)) > 1}
        inner = list({part for parts in cut.values() for part in parts[:-1]})
        starts = {f: np.array(c.ids, "<u4").tobytes() for f, c in zip(inner, self.inner.encode_batch_fast(inner), strict=True)}
        self.known.update(zip(runs, self._word_ends([cut[run][-1] if run in cut else run for run in runs]), strict=True))
        for run, parts in cut.items():
            self.known[run] = b"".join([*map(starts.__getitem__, parts[:-1]), self.known[run]])

    def _word_ends(self, fragments: list[str]) -> list[bytes]:
        """Ids of fragments that each end a word, encoded together and parted after each word's last token."""
        out = []
        for first in range(0, len(fragments), 256):
            ids = np.array(self.whole.encode(" ".join(fragments[first : first + 256]), add_special_tokens=False).ids, "<u4")
            coded, begin = ids.tobytes(), 0
            for end in ((np.flatnonzero(self.ends[ids]) + 1) * 4).tolist():
                out.append(coded[begin:end])
                begin = end
        return out


class Decoder:
    """Turns ids back into text: the tokens, special ones too, with a blank between them."""

    def __init__(self, tokenizer_json: str):
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokens = np.array([tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())], object)

    def decode(self, ids: bytes) -> str:
        return " ".join(self.tokens[np.frombuffer(ids, "<u4")].tolist())


def encode_texts(docs: DataFrame, tokenizer_path: str, ids: str = "token_ids", decoded: str | None = None) -> DataFrame:
    """Add each document's token ids as binary (little-endian unsigned 32-bit integers).

    With decoded, a column of that name also holds the text decoded from those
    ids. A null text counts as empty: no ids, an empty decoded text. Existing
    columns of these names are replaced. tokenizer_path names a file of the
    tokenizers library with word-end byte pairs and no decoder, read on Spark's
    driver and sent to the tasks.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())
    docs = docs.drop(ids, *([decoded] if decoded else []))
    schema = T.StructType([*docs.schema, T.StructField(ids, T.BinaryType()), *([T.StructField(decoded, T.StringType())] if decoded else [])])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = FragmentEncoder(spec.value)
        decoder = Decoder(spec.value) if decoded else None
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text"))
            for first, last in slices(texts, BLOCK_BYTES):
                out = encoder.encode([t or "" for t in texts[first:last].to_pylist()])
                part = batch.slice(first, last - first).append_column(ids, pa.array(out, pa.binary()))
                yield part.append_column(decoded, pa.array(map(decoder.decode, out), pa.string())) if decoder else part

    return docs.mapInArrow(encode, schema)


def encoding_digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Each document's token count, and digests of its ids and of the text decoded from them."""
    coded = encode_texts(docs.select("doc_id", "text"), tokenizer_path, "token_ids", "decoded")
    return coded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
