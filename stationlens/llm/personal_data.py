"""Find and redact personal data with Spark's own expressions.

Strict patterns with format checks give the spans that are certain. Looser
patterns propose further, overlapping spans; boosted trees judge those by their
format and by the text around them, and a threshold calibrated on held-out
proposals selects the ones to add. The trees learn from the strict spans but
never see the checks that define those, so they find look-alikes: a phone number
without its plus sign, a card number with a mistyped digit, a masked address.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
#: Possessive forms of the patterns, with starts inside a failed run ruled out, so that long runs take linear time.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?(?:@|[(\[]at[)\]]) ?[A-Za-z0-9-]++(?: ?(?:\.|[(\[]dot[)\]]) ?[A-Za-z0-9-]++)++",
    "number": r"[+(]?[0-9](?:[ ().-]{0,3}+[0-9])++",
}
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
_MARK, _OTHER, _AFTER = "\u0001", "\u0002", "\u0003"
_SPAN = "struct<start:int,end:int,text:string,before:string,after:string>"
CONTEXT = 30
BLOCK_PARTS, BLOCK_CHARS = 256, 2048
#: Features that count characters or parts stop here, since no personal data is so long.
LARGEST_COUNT = 63


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with the value computed once, however often and deep inside it is read."""
    return F.transform(F.array(value), use)[0]


def matches(text: Column, pattern: str, keep: Callable[[Column], Column]) -> Column:
    """The leftmost matches that don't overlap and pass keep, as structs of _SPAN; positions count characters.

    before holds up to CONTEXT characters in front of a match, after the one behind
    it. Matches are gathered in blocks, so that the time grows with the text's length.
    """
    marked = F.regexp_replace(F.translate(text, _MARK + _AFTER, _OTHER * 2), f"({pattern})(?=((?s:.)?))", f"{_MARK}$1{_AFTER}$2{_MARK}")
    none = F.array().cast(f"array<{_SPAN}>")
    begin = F.struct(F.lit(0).alias("at"), F.lit(False).alias("inside"), F.lit("").alias("before"), none.alias("found"))

    def step(state: Column, part: Column) -> Column:
        own = F.when(state["inside"], F.substring_index(part, _AFTER, 1)).otherwise(part)
        span = F.struct(
            state["at"].alias("start"), (state["at"] + F.length(own)).alias("end"), own.alias("text"), state["before"].alias("before"), F.substring_index(part, _AFTER, -1).alias("after")
        )
        return _bound(
            span,
            lambda s: F.struct(
                s["end"].alias("at"),
                (~state["inside"]).alias("inside"),
                F.right(F.concat(state["before"], s["text"]), F.lit(CONTEXT)).alias("before"),
                F.when(state["inside"] & keep(s), F.concat(state["found"], F.array(s))).otherwise(state["found"]).alias("found"),
            ),
        )

    def joined(state: Column, block: Column) -> Column:
        def moved(s: Column) -> Column:
            return F.struct((s["start"] + state["at"]).alias("start"), (s["end"] + state["at"]).alias("end"), s["text"], s["before"], s["after"])

        return F.struct((state["at"] + block["at"]).alias("at"), F.concat(state["found"], F.transform(block["found"], moved)).alias("found"))

    def gathered(parts: Column) -> Column:
        # Parts are by turns outside and inside a match, and each block begins outside.
        firsts = F.sequence(F.lit(1), F.size(parts), F.lit(BLOCK_PARTS))
        blocks = F.transform(firsts, lambda first: F.aggregate(F.slice(parts, first, BLOCK_PARTS), _bound(_context(parts, first), lambda c: begin.withField("before", c)), step))
        return F.aggregate(blocks, F.struct(F.lit(0).alias("at"), none.alias("found")), joined, lambda state: state["found"])

    return _bound(F.split(marked, _MARK), gathered)


def _context(parts: Column, first: Column) -> Column:
    """The characters in front of a block of parts."""
    near = F.slice(parts, F.greatest(first - CONTEXT, F.lit(1)), F.least(first - 1, F.lit(CONTEXT)))
    inside = F.transform(near, lambda part: F.substring_index(part, _AFTER, 1))
    return F.right(F.array_join(inside, ""), F.lit(CONTEXT))


def _in_blocks(text: Column, spans: Column) -> Column:
    """The text in blocks of BLOCK_CHARS characters: where each begins, and the spans that reach into it."""

    def block(k: Column) -> Column:
        at = k * BLOCK_CHARS
        return F.struct(at.alias("at"), F.filter(spans, lambda s: (s["start"] < at + BLOCK_CHARS) & (s["end"] > at)).alias("spans"))

    return F.transform(F.sequence(F.lit(0), F.floor(F.length(text) / BLOCK_CHARS).cast("int")), block)


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _valid(kind: str, text: Column) -> Column:
    if kind == "ip":
        return text.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.length(_digits(text)).between(12, 19) & F.call_function("luhn_check", _digits(text))
    if kind == "phone":
        return F.length(_digits(text)).between(9, 15)
    return F.lit(True)


def _none() -> Column:
    return F.array().cast(f"array<{_SPAN}>")


def _strict_spans(text: Column, kind: str) -> Column:
    needs = {"email": text.contains("@"), "phone": text.contains("+")}.get(kind, text.rlike("[0-9]"))
    return F.when(needs, matches(text, STRICT[kind], lambda m: _valid(kind, m["text"]))).otherwise(_none())


def _kinded(spans: Column, kind: str) -> Column:
    return F.transform(spans, lambda s: F.struct(s["start"], F.lit(KINDS.index(kind)).alias("kind"), s["end"]))


def _all_strict(text: Column) -> Column:
    return F.array_sort(F.concat(*(_kinded(_strict_spans(text, kind), kind) for kind in KINDS)))


def _touches(blocks: Column, span: Column) -> Column:
    """Whether any of the spans in these blocks has a character in common with the span."""
    first, last = (F.floor(place / BLOCK_CHARS).cast("int") for place in (span["start"], span["end"] - 1))
    return F.exists(F.slice(blocks, first + 1, last - first + 1), lambda b: F.exists(b["spans"], lambda s: (s["start"] < span["end"]) & (span["start"] < s["end"])))


def _proposals(text: Column) -> Column:
    """Overlapping candidate spans, each with its features."""
    numbers = matches(text, LOOSE["number"], lambda m: F.length(_digits(m["text"])) >= 7)
    numbers = F.when(text.rlike("[0-9]"), numbers).otherwise(_none())
    emails = matches(text, LOOSE["email"], lambda m: F.lit(True))
    emails = F.when(text.contains("@") | text.rlike(r"[(\[]at[)\]]"), emails).otherwise(_none())

    def described(email: bool):
        def describe(m: Column) -> Column:
            before, after = F.lower(m["before"]), m["after"]
            n = F.length(_digits(m["text"]))
            counts = (n, F.length(m["text"]) - n, F.size(F.split(m["text"], "[^0-9]+")), F.length(F.regexp_replace(m["text"], "[^.]", "")))
            features = [
                F.lit(float(email)),
                *(F.least(count, F.lit(LARGEST_COUNT)) for count in counts),
                before.rlike(r"[\p{L}\p{N}_]$"),
                after.rlike(r"^[\p{L}\p{N}_]"),
                before.rlike("phone|tel|call|mobile|fax"),
                before.rlike("card|visa|credit|account"),
                before.rlike("mail|contact|write"),
                before.rlike("[=:#/\"'] ?$"),
            ]
            kind = F.lit(KINDS.index("email")) if email else F.when(n >= 12, KINDS.index("card")).otherwise(KINDS.index("phone"))
            return F.struct(m["start"], kind.alias("kind"), m["end"], F.array(*(f.cast("double") for f in features)).alias("features"))

        return describe

    return F.concat(F.transform(emails, described(True)), F.transform(numbers, described(False)))


class SpanJudge(NamedTuple):
    """Boosted trees as nested tuples (feature, threshold, low, high) or leaf values, their weights, and the threshold."""

    trees: list
    weights: list[float]
    threshold: float

    def probability(self, features: Column) -> Column:
        def grown(node) -> Column:
            if isinstance(node, float):
                return F.lit(node)
            feature, threshold, low, high = node
            return F.when(features[feature] <= threshold, grown(low)).otherwise(grown(high))

        margin = sum((grown(tree) * weight for tree, weight in zip(self.trees, self.weights, strict=True)), F.lit(0.0))
        return 1 / (1 + F.exp(-2 * margin))


def _parsed(lines: list[str]):
    """One tree of a model's printed form, read from the front of lines."""
    line = lines.pop(0).strip()
    if line.startswith("Predict:"):
        return float(line.split(":")[1])
    feature, threshold = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    low = _parsed(lines)
    lines.pop(0)
    return int(feature), float(threshold), low, _parsed(lines)


def labelled_proposals(docs: DataFrame) -> DataFrame:
    """All proposed spans as counts: features, label (1 where a strict span is touched), fitting and weight.

    Proposals that look the same are one row, so the table stays small however many
    there are. fitting parts them in two halves by a hash of text and place.
    """
    text = F.col("text")
    found = docs.select(F.col("text").cast("string").alias("text")).where("text is not null")
    found = found.select("text", _all_strict(text).alias("strict"), _proposals(text).alias("proposals")).where(F.size("proposals") > 0)
    judged = _bound(
        _in_blocks(text, F.col("strict")),
        lambda blocks: F.transform("proposals", lambda p: F.struct(p["features"], p["start"], _touches(blocks, p).cast("double").alias("label"))),
    )
    spans = found.select(F.xxhash64("text").alias("h"), F.explode(judged).alias("p"))
    spans = spans.select("p.features", "p.label", (F.xxhash64("h", "p.start") % 2 == 0).alias("fitting"))
    return spans.groupBy("features", "label", "fitting").agg(F.count("*").cast("double").alias("weight"))


def _grown(labelled: DataFrame) -> SpanJudge:
    """Trees fitted on counted proposals, with no threshold yet."""
    # Spark looks for splits in a sample where there are more rows than the square of maxBins.
    trees = GBTClassifier(maxIter=10, maxDepth=3, maxBins=4096, seed=1, featuresCol="vector", weightCol="weight").fit(labelled.withColumn("vector", array_to_vector("features")))
    lines = [line for line in trees.toDebugString.splitlines()[1:] if line.strip() and not line.strip().startswith("Tree ")]
    return SpanJudge([_parsed(lines) for _ in trees.treeWeights], list(trees.treeWeights), 1.0)


def fit_judge(docs: DataFrame, precision: float = 0.95) -> SpanJudge | None:
    """Fit the trees and their threshold on all proposed spans.

    The threshold is the lowest at which so large a share of the selected spans
    are strict ones, where each half is judged by trees fitted on the other. None
    if the proposals of a half are all of one kind or no threshold is precise
    enough; then nothing is added to the strict spans.
    """
    labelled = labelled_proposals(docs).orderBy("features", "label", "fitting").persist()
    try:
        if labelled.select("label", "fitting").distinct().count() < 4:
            return None
        bins: dict[int, tuple[float, float]] = {}
        for half, other in (("fitting", "not fitting"), ("not fitting", "fitting")):
            score = F.floor(_grown(labelled.where(half)).probability(F.col("features")) * 100)
            counts = labelled.where(other).groupBy(score.alias("bin")).agg(F.sum(F.col("label") * F.col("weight")), F.sum("weight"))
            for low, positive, count in counts.collect():
                right, total = bins.get(low, (0, 0))
                bins[low] = right + positive, total + count
        judge = _grown(labelled)
    finally:
        labelled.unpersist()
    right = total = 0
    threshold = None
    for low, (positive, count) in sorted(bins.items(), reverse=True):
        right, total = right + positive, total + count
        if right >= precision * total:
            threshold = low / 100
    return None if threshold is None else judge._replace(threshold=threshold)


def personal_spans(docs: DataFrame, judge: SpanJudge | None = None) -> DataFrame:
    """Add the columns strict_spans and added_spans, arrays of (start, kind, end) by start.

    kind is a place in KINDS; positions count characters from 0, the end is
    exclusive. A null text has no spans. Strict spans of different kinds may
    overlap; added ones touch no strict span. Existing columns of these names
    are replaced.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    out = docs.withColumn("strict_spans", _all_strict(text))
    if judge is None:
        return out.withColumn("added_spans", F.filter("strict_spans", lambda s: F.lit(False)))
    kept = _bound(
        _in_blocks(text, F.col("strict_spans")),
        lambda blocks: F.filter(_proposals(text), lambda p: ~_touches(blocks, p) & (judge.probability(p["features"]) >= judge.threshold)),
    )
    return out.withColumn("added_spans", F.array_sort(F.transform(kept, lambda p: F.struct(p["start"], p["kind"], p["end"]))))


def _listed(spans: Column) -> Column:
    name = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name[s["kind"]], s["start"], s["end"])), ",")


def _count(kind: int) -> Column:
    """How many strict spans are of this kind."""
    return F.size(F.filter("strict_spans", lambda s: s["kind"] == kind)).cast("long")


def personal_data_report(docs: DataFrame) -> DataFrame:
    """For each document, how many strict spans of each kind it has, their digest, and all spans as text."""
    found = personal_spans(docs.select("doc_id", "text"), fit_judge(docs))
    counts = [_count(k).alias(f"n_{kind}") for k, kind in enumerate(KINDS)]
    return found.select(
        "doc_id", *counts, F.sha2(_listed(F.col("strict_spans")).cast("binary"), 256).alias("base_sha256"), _listed(F.array_sort(F.concat("strict_spans", "added_spans"))).alias("spans")
    )


def redact(docs: DataFrame, judge: SpanJudge | None = None) -> DataFrame:
    """The documents with each span, or run of overlapping spans, replaced by its first kind in square brackets.

    n_chars, where there is one, follows the new text. Other columns stay; a null text stays null.
    """
    work = docs.select(F.struct("*").alias("row"), F.col("text").alias("text"))
    work = personal_spans(work, judge)
    name = F.array(*(F.lit(f"[{kind.upper()}]") for kind in KINDS))
    text = F.col("text")

    def clean_block(block: Column, own: Column) -> Column:
        start = F.struct(block["at"].alias("at"), F.lit("").alias("out"))

        def step(state: Column, span: Column) -> Column:
            piece = F.concat(F.substring(own, state["at"] - block["at"] + 1, span["start"] - state["at"]), name[span["kind"]])
            return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(span["start"] >= state["at"], F.concat(state["out"], piece)).otherwise(state["out"]).alias("out"))

        return F.aggregate(block["spans"], start, step, lambda s: F.concat(s["out"], F.substring(own, s["at"] - block["at"] + 1, F.lit(BLOCK_CHARS))))

    def cleaned(blocks: Column) -> Column:
        return F.array_join(F.transform(blocks, lambda b: _bound(F.substring(text, b["at"] + 1, F.lit(BLOCK_CHARS)), lambda own: clean_block(b, own))), "")

    spans = F.array_sort(F.concat("strict_spans", "added_spans"))
    clean = _bound(spans, lambda found: _bound(_in_blocks(text, found), cleaned))
    work = work.select("row", F.when(F.size(spans) > 0, clean).otherwise(F.col("text")).alias("clean"))
    return work.select(*(F.col("clean").alias(c) if c == "text" else F.length("clean").cast("long").alias(c) if c == "n_chars" else F.col("row")[c].alias(c) for c in docs.columns))
