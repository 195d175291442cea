"""The corpus pipeline from a small made-up document table to token ids."""

from __future__ import annotations

import numpy as np

import corpus_pipeline


def test_each_stage_takes_effect(spark, tmp_path):
    rng = np.random.default_rng(12)
    words = [f"{a}{b}{c}" for a in "bcdfg" for b in "aeiou" for c in ("lo", "ran", "tis")]

    def prose(n: int) -> str:
        return " ".join(rng.choice(words, n))

    good, junk = [prose(80) for _ in range(30)], ["$$ ## " * 40 + str(i) for i in range(30)]
    item = prose(20)
    near = good[0].split()
    near[40] = "changed"
    texts = [*good, *junk, good[1], " ".join(near), f"{prose(40)} {item} {prose(40)}", f"{prose(60)} mail made.up@example.org {prose(20)}", None]
    docs = [(i, text, "xx", "s", len(text or "")) for i, text in enumerate(texts)]
    root = str(tmp_path)
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, int(i < 30), 0) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")

    kept = {r.doc_id: r for r in corpus_pipeline.run(spark, root).collect()}
    assert not set(kept) & set(range(30, 60)), "poor documents go"
    assert set(range(2, 30)) <= set(kept) and 60 not in kept and len({0, 61} & set(kept)) == 1, "one of each group of copies stays"
    assert 62 not in kept, "documents with benchmark items go"
    assert "made.up@example.org" not in kept[63].text
    assert all(len(r.token_ids) > 0 for r in kept.values() if r.text)
