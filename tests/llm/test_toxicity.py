"""Toxicity on held-out documents made for the test, and on odd rows."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from meterlake.llm import toxicity

SCHEMA = "doc_id long, text string, score string, marked string"
LABELS = "doc_id long, quality int, toxic int"
HELD_OUT = "doc_id % 4 = 2"


def test_held_out_documents_are_judged_right(spark):
    """Made-up words, among them two insults with changing endings."""
    rng = random.Random(2)
    rows, labels = [], []
    for i in range(1200):
        words = [f"{rng.choice('bdfgk')}{rng.choice('aeiou')}{rng.randrange(60)}".translate({48 + d: "lmnprstvwz"[d] for d in range(10)}) for _ in range(rng.choice((5, 60, 200)))]
        toxic = rng.random() < 0.2
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(("Blork", "snarfé")) + "".join(rng.choices("aeiou", k=3))
        rows.append((i, " ".join(words), "a", "b"))
        labels.append((i, 1, int(toxic)))
    rows += [(5000, None, None, None), (5001, "", None, None), (5002, "x" * 300_000, None, None), (7, rows[7][1], "a", "b"), (None, "da", None, None)]
    labels += [(5000, None, None), (None, 1, 1), (9999, 1, 1)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    flipped = [(i, q, 1 - t if i is not None and i % 4 == 2 and t is not None else t) for i, q, t in labels]
    result = toxicity.score_documents(docs, spark.createDataFrame(labels, LABELS), F.expr(HELD_OUT)).collect()
    again = toxicity.score_documents(docs, spark.createDataFrame(flipped, LABELS), F.expr(HELD_OUT)).collect()
    assert len(result) == len(rows) and sorted(map(repr, result)) == sorted(map(repr, again))
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in result)
    truth = {i: t for i, _, t in labels[:1200]}
    held = [(r.predicted, truth[r.doc_id]) for r in result if r.held_out and r.doc_id in truth]
    assert np.mean([p == t for p, t in held]) > 0.97
    assert np.mean([p for p, t in held if t]) > 0.9


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "one", "", ""), (2, "two", "", "")], SCHEMA)
    none = spark.createDataFrame([], LABELS)
    assert [r.score for r in toxicity.score_documents(docs, none, F.expr(HELD_OUT)).collect()] == [0.5, 0.5]
    assert toxicity.score_documents(docs.limit(0), none, F.expr(HELD_OUT)).count() == 0
