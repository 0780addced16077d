"""Language identification against a plain calculation, on small rows made up for these tests."""

from __future__ import annotations

from collections import Counter
from math import exp, log

import numpy as np
import pyarrow as pa
import pytest

from fraudlens.llm import language_id

ASKED = "n long, text string, declared string, host string"
LABELLED = [("xx", "kalo mitu rena 12"), ("xx", "mitu"), ("yy", "zorb quax vlim"), ("yy", None), (None, "nothing")]


def _trigrams(text: str | None) -> list[str]:
    plain = "".join("0" if c.isdigit() else c for c in (text or "").lower())
    return [(plain + "  ")[i : i + 3] for i in range(len(plain))]


def _shrunk(own: list[int], rates: list[float]) -> list[float]:
    weight = language_id.PRIOR_WEIGHT
    return [(n + weight * r) / (sum(own) + weight) for n, r in zip(own, rates)]


def _plainly(rows: list[tuple], domains: dict[str, str]) -> dict[int, tuple[str, float]]:
    """Language and probability of every row, one after the other."""
    names = ["xx", "yy"]
    counts = [Counter(g for language, text in LABELLED if language == name for g in _trigrams(text)) for name in names]
    likely = {r[0]: [sum(log((c[g] + 1) / (c.total() + language_id.BUCKETS)) for g in _trigrams(r[1])) for c in counts] for r in rows}
    guess = {n: None if x[0] == x[1] else x.index(max(x)) for n, x in likely.items()}

    def votes(keep) -> list[int]:
        return [sum(guess[r[0]] == i and keep(r) for r in rows) for i in range(2)]

    total, out = votes(lambda r: True), {}
    for n, _, declared, host in rows:
        rates = [(t + 1) / (sum(total) + 2) for t in total]
        if host:
            for level in (lambda h: h.split(".")[-1], domains.get, lambda h: h):
                rates = _shrunk(votes(lambda r: r[3] is not None and level(r[3]) == level(host)), rates)
        said = [(v + 0.1) / (t + 1) for v, t in zip(votes(lambda r: r[2] == declared), total)] if declared else [1, 1]
        evidence = [a * language_id.TEXT_WEIGHT + log(b) + log(c) for a, b, c in zip(likely[n], rates, said)]
        best = evidence.index(max(evidence))
        out[n] = names[best], 1 / sum(exp(e - evidence[best]) for e in evidence)
    return out


def test_evidence_matches_a_plain_calculation(spark):
    domains = {"a.b.org": "b.org", "c.b.org": "b.org", "one.co.uk": "one.co.uk", "x.two.co.uk": "two.co.uk", "local": "local"}
    rows = [(i, ["kalo rena", "quax zorb", "mitu", None, "", "z"][i % 6], [None, "xx", "yy", "zz"][i % 4], [*domains, None][i * i % 6]) for i in range(60)]
    model = language_id.text_model(spark.createDataFrame(LABELLED, "lang string, text string"))
    got = {r.n: (r.language, r.probability) for r in language_id.identified(spark.createDataFrame(rows, ASKED), *model).collect()}
    want = _plainly(rows, domains)
    assert got.keys() == want.keys()
    for n, (language, probability) in want.items():
        assert got[n][0] == language and got[n][1] == pytest.approx(probability, rel=1e-4), rows[n]


def test_trigrams_end_with_their_text():
    alone = language_id._grams(pa.array(["ab"]))[0]
    for texts in (["ab", "zz"], ["ab", None, "", "a"], ["q", "ab"], ["ab"]):
        grams, begin = language_id._grams(pa.array(texts))
        at = begin[texts.index("ab")]
        assert np.array_equal(grams[at : at + 2], alone)


def test_without_labels_no_language_is_named(spark):
    model = language_id.text_model(spark.createDataFrame([(None, "text")], "lang string, text string"))
    assert [tuple(r) for r in language_id.identified(spark.createDataFrame([(1, "text", None, "a.org")], ASKED), *model).collect()] == [(1, None, "a.org", None, None)]


def test_carried_columns_keep_their_values(spark):
    model = language_id.text_model(spark.createDataFrame(LABELLED, "lang string, text string"))
    rows = spark.createDataFrame([(7, 8, 9, "old", "mitu kalo", None, "a.org")] * 2, "guess long, row long, host_rates long, language string, text string, declared string, host string")
    got = language_id.identified(rows, *model)
    assert got.columns == ["guess", "row", "host_rates", "declared", "host", "language", "probability"]
    assert [tuple(r)[:6] for r in got.collect()] == [(7, 8, 9, None, "a.org", "xx")] * 2
    assert language_id.identified(rows.limit(0), *model).count() == 0


def test_a_very_long_text_counts_whole(spark):
    model = language_id.text_model(spark.createDataFrame(LABELLED, "lang string, text string"))
    rows = [(1, "mitu " * 100_000 + "zorb " * 200_000, None, None), (2, "zorb " * 100_000 + "mitu " * 200_000, None, None)]
    assert {r.n: r.language for r in language_id.identified(spark.createDataFrame(rows, ASKED), *model).collect()} == {1: "yy", 2: "xx"}
