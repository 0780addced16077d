"""The toxicity fit against plain calculations, on texts made up for these tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fraudlens.llm import toxicity


def _texts(n: int, n_words: int, seed: int) -> toxicity._Texts:
    draw = np.random.default_rng(seed)
    has = draw.random((n, n_words)) < 0.2
    labels = (draw.random(n) < 1 / (1 + np.exp(1 - has @ draw.standard_normal(n_words)))).astype(float)
    return toxicity._Texts(labels, *np.nonzero(has), n_words)


def test_fit_matches_dense_newton_steps():
    texts, mentions, ridge = _texts(400, 12, 1), [(0, 1), (1, 2), (2, 0)], 1e-3
    x = np.zeros((400, 13))
    x[texts.row, texts.word], x[:, -1] = 1, 1
    changes = []
    for a, b in mentions:
        swapped = x[x[:, a] == 1]
        change = np.zeros_like(swapped)
        change[:, a], change[:, b] = -1, 1 - swapped[:, b]
        changes.append(change)
    changed = np.concatenate(changes)
    penalty = toxicity.SWAP_PENALTY * changed.T @ changed + np.diag([ridge * 400] * 12 + [1e-6])
    w = np.zeros(13)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve(penalty + (x.T * (p * (1 - p))) @ x, penalty @ w + x.T @ (p - texts.labels))
    assert toxicity._solve(texts, mentions, ridge) == pytest.approx(w, abs=1e-5)


def test_cross_validation_picks_the_least_loss():
    texts, fold = _texts(300, 60, 2), np.arange(300) % 3
    losses = {}
    for ridge in toxicity.RIDGES:
        parts = [(texts.part(fold != k), texts.part(fold == k)) for k in range(3)]
        losses[ridge] = sum(asked.loss(toxicity._solve(known, [], ridge)) for known, asked in parts)
    assert toxicity._best_ridge(texts, fold, []) == min(losses, key=losses.get)


def test_every_word_that_separates_the_classes_counts(spark):
    # Each toxic text has its insults from a different part of 1,500 made-up words.
    draw = random.Random(5)
    rows = [(" ".join(f"{'bad' if i % 2 else 'fine'}{draw.randrange(1_500)}" for _ in range(150)), i % 2) for i in range(1_200)]
    weights, _ = toxicity.fit(spark.createDataFrame(rows, "text string, label int"))
    assert np.count_nonzero(weights) > 2_500


def test_labels_of_held_out_documents_change_nothing(spark):
    rows = [(i, f"word{i % 7} {'idiot' if i % 3 == 0 else 'friend'}", 5) for i in range(300)] + [(None, "idiot", 5), (900, None, 5), (901, "", 5), (902, "idiot " * 200_000, 5)]
    docs = spark.createDataFrame([*rows, rows[4]], "doc_id long, text string, score long")
    labels = docs.select("doc_id", F.expr("cast(text LIKE '%idiot%' AS int)").alias("toxic"))
    held_out = "crc32(cast(doc_id AS string)) % 5 = 0"
    turned = labels.withColumn("toxic", F.expr(f"if({held_out}, 1 - toxic, toxic)"))
    one, two = (sorted(map(str, toxicity.toxicity_report(docs, x).select("doc_id", "held_out", F.round("score", 6), "predicted").collect())) for x in (labels, turned))
    assert one == two and len(one) == docs.count()
    got = {r.doc_id: r.predicted for r in toxicity.toxicity_report(docs, labels).collect()}
    assert all(got[i] == (i % 3 == 0) for i in range(300)) and got[902] == 1
    assert toxicity.toxicity_report(docs.limit(0), labels.limit(0)).count() == 0
