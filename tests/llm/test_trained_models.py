"""Vector codes, whitening and the language model against plain computations, on small and odd rows."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationlens.llm.cover_trees import CoverTree
from stationlens.llm.language_model import language_scores
from stationlens.llm.markov import Model, Texts
from stationlens.llm.vector_codes import vector_codes
from stationlens.llm.whitening import principal_components, whitened_vectors

VECTORS = "vec_id long, embedding array<float>, label int, code string, n int"


@pytest.fixture(scope="module")
def rng():
    return np.random.default_rng(5)


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(6)
    usual = [(i, rng.normal(0, [2, 1.5] + [0.3] * 14).astype(np.float32).tolist(), int(rng.integers(0, 3)), "own", 1) for i in range(5, 300)]
    copies = [(i, usual[0][1], None, None, None) for i in range(300, 420)]
    odd = [(0, None, 1, "x", 1), (1, [None] + [0.5] * 15, 1, "x", 1), (2, [math.nan] + [0.5] * 15, 2, "x", 1), (3, [math.inf] * 16, 2, "x", 1)]
    return spark.createDataFrame(usual + copies + odd, VECTORS).repartition(3)


def kept(vectors):
    rows = [r for r in vectors.collect() if r.embedding and all(x is not None and math.isfinite(x) for x in r.embedding)]
    return sorted(rows, key=lambda r: r.vec_id)


@pytest.mark.parametrize(("n", "width"), [(1, 4), (17, 3), (17, 400), (900, 30), (900, 100_000)])
def test_cover_trees_find_the_nearest_entry(rng, n, width):
    points = rng.integers(-width, width, (n, 2))
    points[n // 2 :: 3] = points[0]
    entries = np.vstack([points[:7], points[:1]])
    want = ((points[:, None] - entries) ** 2).sum(axis=-1).argmin(axis=1)
    tree = CoverTree.of(points)
    assert tree.nearest(entries).tolist() == want.tolist()
    totals = tree.totals(entries)
    for entry in range(len(entries)):
        assert totals[entry].tolist() == [(want == entry).sum(), *points[want == entry].sum(axis=0)]


def test_codes_equal_plain_lloyd_rounds(vectors):
    rows = kept(vectors)
    whole = np.floor(4096 * np.array([r.embedding for r in rows], float)).astype(int)
    parts = np.split(whole, 8, axis=1)
    books = [part[:16].copy() for part in parts]

    def nearest(part, book):
        return ((part[:, None] - book) ** 2).sum(axis=-1).argmin(axis=1)

    for _ in range(6):
        for part, book in zip(parts, books):
            at = nearest(part, book)
            for entry in set(at.tolist()):
                book[entry] = part[at == entry].sum(axis=0) // (at == entry).sum()
    found = [nearest(part, book) for part, book in zip(parts, books)]
    errors = sum(((part - book[at]) ** 2).sum(axis=1) for part, book, at in zip(parts, books, found)).tolist()
    by_label = Counter()
    for row, error in zip(rows, errors):
        by_label[row.label] += error
    digest = hashlib.sha256(",".join(str(x) for book in books for x in book.ravel()).encode()).hexdigest()
    want = [(r.vec_id, "".join(f"{at[i]:02x}" for at in found), errors[i], by_label[r.label], digest) for i, r in enumerate(rows)]
    assert sorted(map(tuple, vector_codes(vectors).collect())) == want


def test_few_or_no_vectors_have_codes_too(spark, vectors):
    few = vectors.where("vec_id between 5 and 7")
    assert [r.code for r in vector_codes(few.unionByName(few)).orderBy("vec_id").collect()] == ["00" * 8] * 2 + ["01" * 8] * 2 + ["02" * 8] * 2
    assert vector_codes(vectors.where("vec_id < 5")).count() == 0
    with pytest.raises(ValueError, match="different lengths"):
        vector_codes(spark.createDataFrame([(1, [0.5] * 8, 1), (2, [0.5] * 16, 1)], "vec_id long, embedding array<float>, label int"))


def test_whitened_vectors_equal_a_plain_eigensystem(vectors):
    rows = kept(vectors)
    x = np.floor(1024 * np.array([r.embedding for r in rows], float)).astype(int) + 100_000
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    values, axes = values[::-1], axes[:, ::-1]
    want = centred @ axes[:, :8] / np.sqrt(values[:8])
    deviation = ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    place = {r.vec_id: i for i, r in enumerate(rows)}
    got = np.zeros((len(x), 8))
    for r in whitened_vectors(vectors).collect():
        got[place[r.vec_id], r.component - 1] = r.whitened
        assert (r.n, r.deviation) == (len(x), deviation[place[r.vec_id]])
        assert math.isclose(r.explained, values[r.component - 1] / values.sum(), rel_tol=1e-9)
        assert r.identity_error < 1e-9
    signs = np.sign((got * want).sum(axis=0))
    assert np.abs(got - want * signs).max() < 1e-8


def test_components_without_variance_are_null(spark, vectors):
    line = spark.createDataFrame([(i, [i / 4, -i / 2, 1.0]) for i in range(4)], "vec_id long, embedding array<double>")
    rows = whitened_vectors(line).orderBy("component", "vec_id").collect()
    assert [r.component for r in rows] == [1] * 4 + [2] * 4 + [3] * 4
    assert np.allclose(np.abs([r.whitened for r in rows[:4]]), np.abs(np.array([-3, -1, 1, 3]) / math.sqrt(5)))
    assert all(r.whitened is None and r.explained == 0 for r in rows[4:])
    assert {r.whitened for r in whitened_vectors(line.where("vec_id = 1")).collect()} == {None}
    assert whitened_vectors(vectors.where("vec_id < 5")).count() == 0


def test_components_of_nearly_equal_scales_are_at_right_angles(rng):
    factor = rng.normal(size=(12, 9)) * np.logspace(0, -6, 9)
    values, units = principal_components(factor @ factor.T)
    assert np.abs(units.T @ units - np.eye(len(values))).max() < 1e-12
    assert np.allclose(values[:5], np.linalg.eigvalsh(factor @ factor.T)[::-1][:5], rtol=1e-9)


def plain_counts(model, symbols):
    """Log-likelihood and expected counts of one text, step by step."""
    state, seen, total = model.start, [model.start], 0.0
    for s in symbols:
        state = (state @ model.moves) * model.emits[s]
        total += math.log(state.sum())
        state = state / state.sum()
        seen.append(state)
    later, moves, emits = np.ones(len(state)), np.zeros_like(model.moves), np.zeros_like(model.emits)
    for t in range(len(symbols) - 1, -1, -1):
        share = seen[t + 1] * later
        emits[symbols[t]] += share / share.sum()
        ahead = model.emits[symbols[t]] * later
        both = seen[t][:, None] * model.moves * ahead
        moves += both / both.sum()
        later = model.moves @ ahead / ahead.sum()
    share = seen[0] * later
    return total, share / share.sum(), moves, emits


def test_lanes_give_the_same_counts_as_single_steps(rng):
    def shares(*size, axis):
        values = rng.random(size)
        return values / values.sum(axis=axis, keepdims=True)

    model = Model(shares(3, axis=0), shares(3, 3, axis=1), shares(6, 3, axis=0))
    bounds = np.cumsum([0, 1, 64, 65, 300, 2, 128])
    symbols = rng.integers(0, 6, bounds[-1])
    texts = Texts(symbols, bounds)
    plain = [plain_counts(model, symbols[a:b]) for a, b in zip(bounds, bounds[1:])]
    assert np.allclose(texts.log_likelihoods(model), [p[0] for p in plain], rtol=1e-12)
    found = texts.expected_counts(model)
    for got, want in zip((found.start, found.moves, found.emits), map(sum, list(zip(*plain))[1:])):
        assert np.allclose(got, want, rtol=1e-4)


@pytest.fixture(scope="module")
def texts(spark):
    # Made-up words of two invented languages, which a text doesn't mix.
    rng = np.random.default_rng(8)
    words = [[f"{a}{b}{end}" for a in "bdfg" for b in "aeiou"] for end in ("lo", "zzt")]
    rows = [(i, " ".join(rng.choice(words[i % 2], 40)), None, i) for i in range(80)]
    odd = [None, "", " \t\n", "DALO dalo\x0bÉ é", "w" * 300, f"{'v' * 200} {'v' * 200}", "\x1crare\xa0word"]
    rows += [(100 + i, text, "x", 1) for i, text in enumerate(odd)] + [(100, "dalo", "x", 1), (None, "dalo", "x", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, row int").repartition(3)


@pytest.mark.parametrize("most_words", [5, 60_000])
def test_language_scores_count_all_words_and_use_context(texts, most_words):
    def words(text):
        lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
        return [*re.findall("[^\x20\x09-\x0d]+", lower), None]

    rows = texts.collect()
    held = {r.doc_id for r in rows if r.doc_id is not None and r.doc_id % 4 > 1}
    counts = Counter(w for r in rows if r.doc_id not in held for w in words(r.text))
    n = sum(counts.values())
    want = []
    for r in rows:
        own = words(r.text)
        base = sum(math.log10((counts[w] + 1) / (n + len(counts) + 1)) for w in own)
        want.append((r.doc_id or -1, r.doc_id in held, len(own), sum(w in counts for w in own), n, round(base, 6)))
    got = language_scores(texts, F.col("doc_id") % 4 > 1, states=2, most_words=most_words).collect()
    assert sorted((r.doc_id or -1, *r[1:5], round(r.base_score, 6)) for r in got) == sorted(want)
    assert all(r.score <= 0 for r in got)
    if most_words > 5:
        unseen = [r for r in got if r.held_out and r.doc_id < 80]
        assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen) + 5 * len(unseen)


def test_language_scores_without_training_texts(texts):
    assert language_scores(texts.where("doc_id < 0"), F.lit(True)).count() == 0
    rows = language_scores(texts, F.lit(True)).collect()
    assert len(rows) == texts.count()
    assert all(r.n_known == 0 and r.base_score == 0 and math.isfinite(r.score) for r in rows)
