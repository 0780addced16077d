"""Benchmark leaks against a plain search, on texts made up for these tests."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from fraudlens.llm import decontamination
from fraudlens.llm.text_arrays import words

ITEMS = "item_id long, text string"
DOCS = "doc_id long, text string"


def prose(n: int, seed: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice(["ka", "lo", "mi", "tu", "re", "so", "ne"]) for _ in range(4)) for _ in range(n))


def _covered(item: list[str], text: list[str]) -> float:
    """Greatest share of the item found in order in any stretch of twice its length."""
    best = 0
    for low in range(0, max(len(text) - 2 * len(item), 0) + 1):
        row = [0] * (len(item) + 1)
        for word in text[low : low + 2 * len(item)]:
            before = row[:]
            for i, own in enumerate(item):
                row[i + 1] = before[i] + 1 if own == word else max(before[i + 1], row[i])
        best = max(best, row[-1])
    return best / len(item)


def test_leaks_match_a_plain_search(spark):
    draw = random.Random(3)
    items = [(i, prose(draw.randint(12, 40), 100 + i)) for i in range(12)]
    docs = []
    for n in range(60):
        words = items[n % 12][1].split()
        for at in draw.sample(range(len(words)), len(words) * (n % 5) // 10):
            words[at] = prose(1, 5_000 + at)
        docs.append((n, f"{prose(draw.randint(0, 60), 900 + n)} {' '.join(words)} {prose(draw.randint(0, 60), 2_000 + n)}"))
    want = {(d, i) for d, text in docs for i, item in items if _covered(item.split(), text.split()) >= decontamination.COVERED}
    found = decontamination.benchmark_leaks(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS)).collect()
    got = {(r.doc_id, r.item_id) for r in found if r.covered >= decontamination.COVERED}
    assert got == want and len(want) >= 30
    assert all((r.doc_id % 12, r.item_id) == (r.item_id, r.item_id) for r in found)


def test_short_items_are_found_word_for_word(spark):
    items = spark.createDataFrame([(1, "Who wrote the first long poem"), (2, "yes"), (3, " "), (4, "who wrote the first long poem")], ITEMS)
    texts = ["so WHO wrote  the first long poem then", "who wrote the first poem long", "yes it is", "Yes", None, "", "who wrote the first long poem"]
    found = decontamination.benchmark_leaks(spark.createDataFrame(list(enumerate(texts)), DOCS), items).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 1), (0, 4), (3, 2), (6, 1), (6, 4)]


def test_words_spread_over_a_long_text_are_no_leak(spark):
    item, draw = prose(40, 1).split(), random.Random(4)
    text = " ".join(draw.choice(item) if i % 3 == 0 else prose(1, 10_000 + i) for i in range(3_000))
    docs = spark.createDataFrame([(1, text), (2, f"{text} {' '.join(item)} {text}")], DOCS)
    found = decontamination.benchmark_leaks(docs, spark.createDataFrame([(1, " ".join(item))], ITEMS)).collect()
    assert [(r.doc_id, r.covered) for r in found] == [(2, 1.0)]


def test_leading_directions_are_those_of_the_whole_matrix():
    draw = np.random.default_rng(1)
    rows = draw.standard_normal((300, 200)) * np.where(np.arange(200) < 40, 10, 0.01)
    gram, directions = rows.T @ rows, draw.standard_normal((200, decontamination.LATENT + decontamination.SPARE))
    found = decontamination._leading(gram @ directions, directions)
    assert found.shape == (200, decontamination.LATENT)
    wanted = np.linalg.svd(gram)[0][:, :40]
    assert np.linalg.norm(found @ (found.T @ wanted) - wanted) < 0.01


def test_latent_space_learns_from_every_text(spark):
    names = prose(200, 6).split()
    items = decontamination.Items(list(range(10)), [" ".join(names[20 * i : 20 * i + 20]) for i in range(10)])
    picked = np.random.default_rng(2).integers(0, 200, (25_000, 6)) ** 2 // 200
    texts = spark.createDataFrame([(" ".join(names[k] for k in row),) for row in picked.tolist()], "text string")
    number = items.numbers(words(pa.array(names))[0])
    counts = np.zeros((len(picked), len(items.vocabulary)))
    np.add.at(counts, (np.arange(len(picked))[:, None], number[picked]), 1)
    idf = np.log((len(picked) + 1) / ((counts > 0).sum(axis=0) + 1)) + 0.01
    directions = np.random.default_rng(0).standard_normal((len(idf), decontamination.LATENT + decontamination.SPARE), dtype=np.float32)
    reach = (counts * idf).T @ (counts * idf) @ directions
    own = items.reach(directions * idf[:, None]) * idf[:, None]
    basis = decontamination._leading(own / np.linalg.norm(own) + 0.1 * reach / np.linalg.norm(reach), directions)
    found = decontamination.latent_space(texts, items) / idf[:, None]
    assert np.linalg.norm(found @ found.T - basis @ basis.T) < 0.01
