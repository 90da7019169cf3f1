"""The corpus pipeline as a whole: what each stage decides takes effect, and a stopped run goes on."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline

WORDS = "the of and river stone walks under bright morning light over seven quiet hills with small boats".split()


def prose(seed, n):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n)) + "."


def test_stopped_run_goes_on(spark, workdir, monkeypatch):
    passage = prose(99, 60)
    # Made-up address, to be replaced.
    texts = [prose(k, 80 + k) for k in range(30)] + [prose(1, 81), "too short", f"{prose(50, 60)} {passage}", f"{prose(51, 90)} mail jo@mail.example now", None]
    rows = [(k, t, "en", "web", len(t or "")) for k, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    ran = []

    def counted(name, stage):
        return name, lambda *a: ran.append(name) or stage(*a)

    def stopped(*_):
        raise RuntimeError("stopped")

    stages = [counted(*s) for s in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", [*stages[:3], (stages[3][0], stopped), stages[4]])
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, workdir, f"{workdir}/out")
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    mix = corpus_pipeline.run(spark, workdir, f"{workdir}/out").collect()
    assert ran == [name for name, _ in stages]
    kept = {r.doc_id for r in mix}
    # The copy, the short text, the benchmark passage and the missing text are gone.
    assert kept and not kept & {30, 31, 32, 34}
    assert all("jo@mail" not in r.text and r.n_chars == len(r.text) for r in mix)
