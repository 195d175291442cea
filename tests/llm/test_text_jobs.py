"""Text operators on small rows, odd ones too, against brute force and the tokenizers' own results."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter
from itertools import combinations, islice, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stationlens.llm import bpe, decontamination, near_duplicates, nearest_vectors, personal_data, quality
from stationlens.llm import repeated_bytes, secret_spans, suffixes, token_counts
from stationlens.llm.words import word_hashes

DOCS = "doc_id long, text string, score double"
RNG = np.random.default_rng(3)
# Made-up words for the tests.
WORDS = [f"w{a}{b}" for a in "abcdefgh" for b in "klmnopqrstu"]


def prose(n: int, seed: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


LONG, OTHER = prose(120, 1), prose(130, 2)
NEAR = LONG.split()
NEAR[60] = "changed"
ODD = [None, "", " \n", "one", "don't DON'T ''s", "qzxjwv", "<|endoftext|>x", "é́ ΟΔΟΣ İ", "x" * 5000, "ab" * 400]


@pytest.fixture(scope="module")
def docs(spark):
    texts = [LONG, LONG, " ".join(NEAR), OTHER, f"{prose(70, 4)} {LONG} {prose(70, 5)}", *ODD]
    rows = [(i, t, 0.5) for i, t in enumerate(texts)] + [(None, "no id", None), (3, OTHER, 0.5)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_encoding_equals_the_tokenizer(docs, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    for row in bpe.encode_texts(docs, path, decoded="back").collect():
        want = tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == want
        assert row.back == tokenizer.decode(want, skip_special_tokens=False)
    assert bpe.encoding_digests(empty, path).count() == 0


def test_suffix_ranks_equal_a_plain_sort():
    for n in range(60):
        text = RNG.integers(1, 4, n)
        order = sorted(range(n), key=lambda i: text[i:].tolist())
        assert np.argsort(suffixes.suffix_ranks(text)).tolist() == order


def test_suffix_ranks_hold_for_large_symbols():
    for n in range(3, 60):
        text = RNG.choice([1, 2_500_000, 2_999_999, 2**31 - 2], n)
        order = sorted(range(n), key=lambda i: text[i:].tolist())
        assert np.argsort(suffixes.suffix_ranks(text)).tolist() == order


def without_repeated_strings(texts: list[bytes], length: int = 200) -> list[tuple[int, int, str]]:
    """By brute force: each text's size, how many bytes go, and a digest of the rest."""
    starts = Counter(text[i : i + length] for text in texts for i in range(len(text) - length + 1))
    out = []
    for text in texts:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if starts[text[i : i + length]] > 1:
                gone[i : i + length] = True
        out.append((len(text), int(gone.sum()), hashlib.sha256(np.frombuffer(text, np.uint8)[~gone].tobytes()).hexdigest()))
    return sorted(out)


def test_repeated_bytes_equal_brute_force(docs, empty):
    want = without_repeated_strings([(r.text or "").encode() for r in docs.collect()])
    got = [(r.n_bytes, r.n_removed, r.kept_sha256) for r in repeated_bytes.repeated_bytes_report(docs).collect()]
    assert sorted(got) == want
    assert repeated_bytes.repeated_bytes_report(empty).count() == 0


def test_a_passage_in_thousands_of_contexts_is_removed_from_all(spark):
    # Made-up texts around one passage; some cut it short, and some share a little more of what is around it.
    passage, before, after = prose(60, 21), prose(40, 22), prose(40, 23)
    texts = []
    for i in range(3000):
        left, right = (int(n) for n in np.random.default_rng(i).choice([0, 0, 0, 3, 40, 90], 2))
        middle = before[len(before) - left :] + passage[i % 7 * 8 if i % 5 == 0 else 0 :] + after[:right]
        texts.append(f"{prose(8, 20_000 + i)} {i}{middle}{i} {prose(8, 30_000 + i)}")
    texts += [texts[0], "x" * 330, "x" * 331, "xy" * 160, "x" * 100_000]
    rows = spark.createDataFrame([(i, t, 0.0) for i, t in enumerate([*texts, texts[1]])] + [(1, texts[1], 0.0)], DOCS).repartition(4)
    got = [(r.n_bytes, r.n_removed, r.kept_sha256) for r in repeated_bytes.repeated_bytes_report(rows).collect()]
    assert sorted(got) == without_repeated_strings([t.encode() for t in [*texts, texts[1], texts[1]]])


def test_near_duplicates_share_a_class(docs, empty):
    classes = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert classes[0] == classes[1] == classes[2] == 0 and classes[3] == 3 and classes[4] == 4
    kept = near_duplicates.one_of_each_class(docs)
    assert kept.columns == docs.columns
    assert {0, 3, 4} <= {r.doc_id for r in kept.collect()} and kept.where("doc_id in (1, 2)").count() == 0 and kept.where("doc_id = 3").count() == 1
    assert near_duplicates.near_duplicate_classes(empty).count() == 0


def test_copies_unlike_each_other_join_their_original(spark):
    # Made-up copies, each with four words changed: near the original, but less near each other.
    original = prose(604, 6).split()
    texts = [" ".join(original)]
    for i in range(1000):
        copy = list(original)
        for k, place in enumerate(np.random.default_rng(i).choice(np.arange(20, 580, 10), 4, replace=False)):
            copy[place] = f"e{i}x{k}"
        texts.append(" ".join(copy))
    rows = spark.createDataFrame([(i, t, 0.0) for i, t in enumerate(texts + [prose(8, 10_000 + i) for i in range(4000)])], DOCS).repartition(4)
    rarity = near_duplicates.shingle_rarity(rows)
    sets = [near_duplicates.elements(pa.array([t]))[0] for t in texts]

    def similarity(a: np.ndarray, b: np.ndarray) -> float:
        shared, every = (rarity[(s >> np.uint64(48)).astype(int)].sum() for s in (np.intersect1d(a, b), np.union1d(a, b)))
        return shared / every

    near = {i for i in range(1, 1001) if similarity(sets[0], sets[i]) >= 0.801}
    assert len(near) > 900 and similarity(sets[1], sets[2]) < 0.8
    classes = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(rows).collect()}
    assert {i for i in near if classes[i] != 0} == set()


def test_leaks_are_found_with_words_replaced(spark, docs, empty):
    item = LONG.split()[20:40]
    item[4] = item[11] = item[17] = "replaced"
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, prose(20, 9)), (10, "two words")], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.first_word) for r in decontamination.leaked_passages(docs, benchmark).collect()}
    assert found == {(0, 7, 20), (1, 7, 20), (2, 7, 20), (4, 7, 90)}
    assert decontamination.without_leaks(docs, benchmark).columns == docs.columns
    assert decontamination.without_leaks(docs, benchmark.limit(0)).count() == docs.count()
    assert decontamination.leaked_passages(empty, benchmark).count() == 0


def test_short_items_are_found_with_any_fifth_of_their_words_replaced():
    for n in range(5, 16):
        item = [f"item{k}" for k in range(n)]
        index = decontamination.SeedIndex(pa.table({"item_id": [7], "text": [" ".join(item)]}))
        for replaced in combinations(range(n), n // 5):
            text = ["before", *("new" if k in replaced else word for k, word in enumerate(item)), "after"]
            found = index.overlaps(*word_hashes(pa.array([" ".join(text)])), 0.8)
            assert [(f["item_id"], f["first_word"]) for f in found.get(0, [])] == [(7, 1)]
    four = decontamination.SeedIndex(pa.table({"item_id": [7], "text": ["only four words here"]}))
    assert four.overlaps(*word_hashes(pa.array(["only four words here too"])), 0.8) == {}


def test_nearest_vectors_equal_brute_force(spark):
    vectors = np.round(RNG.normal(size=(300, 8)), 1)
    vectors[200:] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(300, None), (350, [0.0] * 8), (400, [float("nan")] * 8), (450, [None] * 8), (None, [1.0] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = nearest_vectors.nearest_vectors(table, F.col("vec_id") % 50 == 0, tile_rows=64).collect()
    units = vectors.astype(np.float32).astype(float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    for query in range(0, 300, 50):
        scores = np.round(units @ units[query], 12)
        want = sorted((i for i in range(300) if i != query), key=lambda i: (-scores[i], i))[:5]
        assert [r.vec_id for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == query] == want
    assert len(got) == 30


def test_spread_queries_are_not_broadcast(spark):
    rows = spark.createDataFrame([(i, [1.0, float(i)]) for i in range(200)], "vec_id long, embedding array<float>")
    found = nearest_vectors.nearest_vectors(rows, F.col("vec_id") % 50 == 0, tile_rows=16)
    assert len(found.collect()) == 20
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_personal_data_spans_and_redaction(spark, empty):
    # Made-up personal data.
    text = "mail a.b@mail.example.com, ip 10.0.0.300 or 10.0.0.30, card 4111 1111 1111 1111, call +1 (555) 010-9999."
    rows = spark.createDataFrame([(1, text, 0.0), (2, None, None), (3, "1 " * 9000, 0.0)], DOCS)
    report = {r.doc_id: r for r in personal_data.personal_data_report(rows).collect()}
    parts = {"email": "a.b@mail.example.com", "ip": "10.0.0.30,", "card": "4111 1111 1111 1111", "phone": "+1 (555) 010-9999"}
    spans = [f"{kind}:{text.index(part)}:{text.index(part) + len(part.rstrip(','))}" for kind, part in parts.items()]
    assert report[1].base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest() and set(spans) <= set(report[1].spans.split(","))
    assert report[2].spans == "" and report[2].base_sha256 == hashlib.sha256(b"").hexdigest()
    clean = {r.doc_id: r.text for r in personal_data.redact(rows).collect()}
    assert clean[1] == "mail [EMAIL], ip 10.0.0.300 or [IP], card [CARD], call [PHONE]." and clean[2] is None
    assert personal_data.personal_data_report(empty).count() == 0


def test_all_proposals_take_part_in_the_fit(spark):
    # Made-up numbers.
    texts = [" x ".join(str(4_000_000 + i) for i in range(25_000)), "call +1 (555) 010-9999", None]
    rows = spark.createDataFrame([(i, t, 0.0) for i, t in enumerate(texts)], DOCS)
    table = personal_data.labelled_proposals(rows)
    counts = {r.label: r.n for r in table.groupBy("label").agg(F.sum("weight").alias("n")).collect()}
    assert counts == {0.0: 25_000, 1.0: 1} and table.count() < 20


def test_trees_and_threshold_come_from_all_proposals(spark, monkeypatch):
    fitted = []

    class Recorder(personal_data.GBTClassifier):
        def fit(self, rows):
            fitted.append(rows.agg(F.sum("weight")).first()[0])
            return super().fit(rows)

    monkeypatch.setattr(personal_data, "GBTClassifier", Recorder)
    # Made-up numbers.
    texts = [f"call +1 (555) 010-{i:04} now, order {5_550_000 + i} is here" for i in range(40)]
    judge = personal_data.fit_judge(spark.createDataFrame([(i, t, 0.0) for i, t in enumerate(texts)], DOCS))
    assert judge is not None
    assert fitted[0] + fitted[1] == 80 and fitted[2] == 80


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """Personal data by plain patterns: start, kind and end."""
    byte_parts = r"[0-9]+(?:\.[0-9]+){3}"
    patterns = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", byte_parts, r"[0-9](?:[ -]?[0-9])+", r"\+[0-9][ ().0-9-]+[0-9]")

    def valid(kind: int, found: str) -> bool:
        digits = [int(c) for c in found if c.isdigit()]
        if kind == 2:
            doubled = sum(sum(divmod(2 * d, 10)) for d in digits[-2::-2])
            return 12 <= len(digits) <= 19 and (sum(digits[-1::-2]) + doubled) % 10 == 0
        return [True, all(int(part) <= 255 for part in found.split(".")) if kind == 1 else True, True, 9 <= len(digits) <= 15][kind]

    return sorted((m.start(), kind, m.end()) for kind, pattern in enumerate(patterns) for m in re.finditer(pattern, text) if valid(kind, m.group()))


def test_personal_data_equals_plain_patterns(spark):
    # Made-up numbers and addresses, put together at random.
    parts = ["+", "1", "23", "4111 1111", " 1111-1111", "10.0.", "0.7", ".", "@", "a.b", "é", "\u0001", "\u0003", " ", "\n", "(55)", "mail.example", "-", "x", "😀"]
    texts = ["".join(np.random.default_rng(i).choice(parts, n)) for n in (5, 40, 3000) for i in range(60 if n < 3000 else 6)]
    texts.append(" x ".join(str(4_000_000 + i) for i in range(40_000)))
    rows = spark.createDataFrame([(i, t, 0.0) for i, t in enumerate(texts)], DOCS).repartition(8)
    judge = personal_data.SpanJudge([1.0], [1.0], 0.5)
    for row in personal_data.personal_spans(rows, judge).collect():
        strict = [(s["start"], s["kind"], s["end"]) for s in row.strict_spans]
        assert strict == plain_spans(row.text)
        covered = np.zeros(len(row.text) + 1, bool)
        for start, _, end in strict:
            covered[start:end] = True
        assert not any(covered[s["start"] : s["end"]].any() for s in row.added_spans)
    for row in personal_data.redact(rows).collect():
        want, at = "", 0
        for start, kind, end in plain_spans(texts[row.doc_id]):
            if start >= at:
                want += texts[row.doc_id][at:start] + f"[{personal_data.KINDS[kind].upper()}]"
            at = max(at, end)
        assert row.text == want + texts[row.doc_id][at:]


def test_personal_data_counts_each_kind_by_itself(spark):
    # Made-up addresses.
    rows = spark.createDataFrame([(1, "a@mail.example b@mail.example 10.0.0.1 c@mail.example", 0.0), (2, None, 0.0)], DOCS)
    counts = {r.doc_id: (r.n_email, r.n_ip, r.n_card, r.n_phone) for r in personal_data.personal_data_report(rows).collect()}
    assert counts == {1: (3, 1, 0, 0), 2: (0, 0, 0, 0)}


def test_secrets_count_each_kind_by_itself(spark):
    # Made-up keys.
    key = "0123456789abcdef" * 2
    rows = spark.createDataFrame([(1, f"{key} {key} AKIA{'X7' * 10} {key}", 0.0), (2, None, 0.0)], DOCS)
    counts = {r.doc_id: (r.n_assign, r.n_access, r.n_hex) for r in secret_spans.secrets_report(rows).collect()}
    assert counts == {1: (0, 1, 3), 2: (0, 0, 0)}


def test_secret_spans_and_field(spark, empty):
    # Made-up secrets.
    texts = [f'{prose(30, i)} password = "s3cr{i}tva1ue{i}" {prose(30, i + 99)}' for i in range(30)] + [prose(60, i) for i in range(30)]
    rows = spark.createDataFrame([(i, t, 0.0) for i, t in enumerate([*texts, None, ""])], DOCS)
    field = secret_spans.fit_field(rows)
    assert all(secret_spans.strict_spans(t) and field.spans(t) for t in texts[:30])
    assert not any(field.spans(t) for t in texts[30:])
    assert secret_spans.secrets_report(rows).where("n_assign = 1").count() == 30
    assert secret_spans.secrets_report(empty).count() == 0


def test_counts_stay_right_under_edits():
    with open(token_counts.rank_file(), "rb") as file:
        counter = token_counts.Counter(file.read())
    for text in ("", "a b " * 400, " " * 900, "x" * 900, LONG + "\n\n" + OTHER):
        tree = token_counts.CountTree.of(text, counter)
        for new in ("", " ", "'s", "two words", "\n ", "y" * 500):
            start = int(RNG.integers(0, len(text) + 2))
            text, _ = tree.edit(text, start, start + int(RNG.integers(0, 300)), new, counter)
            assert (tree.tokens[1], tree.chars[1]) == (counter.count(text), len(text))


def test_quality_learns_from_labels(spark, empty):
    texts = [prose(80, i) if i % 2 else " ".join(["again"] * 80) + f" {i}" for i in range(60)]
    rows = spark.createDataFrame([(i, t, 0.0) for i, t in enumerate([*texts, None])], DOCS)
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)] + [(None, 1), (3, None)], "doc_id long, quality int")
    scores = quality.quality_scores(rows, labels).collect()
    assert len(scores) == 61 and all(r.predicted == r.doc_id % 2 for r in scores if r.doc_id < 60)
    assert quality.quality_scores(rows, labels.limit(0)).select("score").distinct().collect()[0].score == 0.5
    assert quality.quality_scores(empty, labels).count() == 0


def test_texts_without_terms_get_the_labels_mean(spark):
    texts = [prose(80, i) if i % 4 else " ".join(["again"] * 80) + f" {i}" for i in range(60)]
    rows = spark.createDataFrame([(i, t, 0.0) for i, t in enumerate([*texts, None, "", "a", "ab"])], DOCS)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(60)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in quality.with_quality(rows, quality.fit_quality(rows, labels)).collect()}
    assert len(scores) == 64 and all(0 <= score <= 1 for score in scores.values())
    assert [scores[i] for i in range(60, 64)] == [0.25] * 4


def test_an_encoder_keeps_a_bounded_number_of_fragments():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = bpe.FragmentEncoder(file.read())
    letters = "abcdefghijklmnopqrstuvwxyz"
    words = ["".join(w) for w in islice(product(letters, repeat=4), 300_000)]
    for first in range(0, len(words), 20_000):
        text = " ".join(["often", *words[first : first + 20_000]])
        assert encoder.encode([text])[0] == np.array(encoder.whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    assert sum(len(kept) for kept in vars(encoder).values() if isinstance(kept, dict)) < 250_000
