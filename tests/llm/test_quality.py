"""The quality model on planted effects and on held-out documents. All texts are made up."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa

from churnwatch.llm.quality import MEASURES, document_quality, fit_additive_model, fit_quality_model, measures, score_quality
from churnwatch.llm.text import text_bytes
from churnwatch.sources.tables import scan_table



def plain_measures(text: str) -> dict:
    data, words, lines = text.encode(), text.split(), text.encode().splitlines(keepends=True)
    n = max(1, len(words))
    return {
        "bytes": len(data), "words": len(words), "word length": sum(len(w.encode()) for w in words) / n, "longest word": max([len(w.encode()) for w in words], default=0),
        "distinct words": len(set(words)) / n, "capitals": sum(c in b"ABCDEFGHIJKLMNOPQRSTUVWXYZ" for c in data) / max(1, len(data)),
        "digits": sum(48 <= c < 58 for c in data) / max(1, len(data)), "lines": len(lines), "repeated lines": (len(lines) - len(set(lines))) / max(1, len(lines)),
        "repeated neighbours": sum(a == b for a, b in zip(words, words[1:])) / n, "other scripts": sum(c > 127 for c in data) / max(1, len(data)),
        "short words": sum(len(w.encode()) <= 3 for w in words) / n,
    }


def test_measures_equal_plain_ones():
    texts = ["", "one", "Ein Wort, ein Wort\nEin Wort, ein Wort\n", "the the  the 42\n\nÜBER über", None, "a" * 5000, "\n\n", " x "]
    rows = measures(*text_bytes(pa.array(texts)))
    for text, row in zip(texts, rows):
        found = dict(zip(MEASURES, row))
        for name, value in plain_measures(text or "").items():
            assert abs(found[name] - value) < 1e-9, (text, name)


def test_a_text_is_measured_alike_beside_any_others():
    texts = ["plain words here.", "", "LOUD!! LOUD!!\nLOUD!! LOUD!!\n", "plain words here."]
    together = measures(*text_bytes(pa.array(texts)))
    assert all(np.allclose(measures(*text_bytes(pa.array([x])))[0], row) for x, row in zip(texts, together))


def test_learns_single_effects_and_interactions():
    draw = np.random.default_rng(4)
    rows = draw.uniform(size=(6000, 4))
    labels = ((rows[:, 0] > 0.5) ^ (rows[:, 1] > 0.5)).astype(float)  # neither measure tells anything by itself
    model = fit_additive_model(rows[:4000], labels[:4000])
    assert (0, 1) in model.pairs[:1]
    assert (((model.score(rows[4000:]) > 0.5) == labels[4000:]).mean()) > 0.95
    single = fit_additive_model(rows[:4000], (rows[:4000, 2] > 0.3).astype(float), pairs=0)
    assert ((single.score(rows[4000:]) > 0.5) == (rows[4000:, 2] > 0.3)).mean() > 0.95


def test_one_label_or_none():
    rows = np.zeros((5, 2))
    assert (fit_additive_model(rows, np.ones(5)).score(rows) > 0.8).all()
    assert np.allclose(fit_additive_model(rows[:0], np.zeros(0)).score(rows), 0.5)


def test_odd_rows_and_repeated_fits(spark):
    draw = random.Random(2)
    texts = [" ".join(draw.choice(["river", "stone", "maple", "of", "the"]) for _ in range(60)) + "." if i % 3 else "BUY!!! NOW!!! " * 20 for i in range(300)]
    docs = spark.createDataFrame([(i, x, "own") for i, x in enumerate([*texts, None, "", "word " * 200_000])], "doc_id long, text string, score string")
    labels = spark.createDataFrame([*((i, int(i % 3 > 0)) for i in range(300)), (None, 1), (5, None), (3, 0)], "doc_id long, quality int")
    model = fit_quality_model(docs, labels)
    again = fit_quality_model(docs.repartition(5), labels)
    assert np.array_equal(model.tables, again.tables) and model.pairs == again.pairs
    scores = {r["doc_id"]: r["score"] for r in score_quality(docs, model, ["doc_id", "score"]).collect()}
    assert len(scores) == 303 and all(0 <= x <= 1 for x in scores.values())
    assert all((scores[i] > 0.7) == (i % 3 > 0) for i in range(300))
    assert score_quality(docs.limit(0), model, ["doc_id"]).count() == 0


def test_held_out_documents(spark, medium):
    found = document_quality(spark, medium)
    assert found.count() == scan_table(spark, medium, "documents").count()
    judged = found.where("held_out").join(scan_table(spark, os.fspath(medium), "labels"), "doc_id").select("predicted", "quality").collect()
    assert len(judged) > 50 and sum(r["predicted"] == r["quality"] for r in judged) >= 0.97 * len(judged)
