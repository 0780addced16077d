"""Fingerprints, filter audit and source divergence against brute force over whole tables."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest
import xxhash

from fraudlens.llm import filter_audit, simhash, source_divergence
from fraudlens.tables import load

SCHEMA = "doc_id long, text string, lang string, source string, fp string, part string, value int"
BLANK = re.compile(r"[\x20\x09-\x0D]+")


def words(text: str | None) -> list[str]:
    return [w for w in BLANK.split(text or "") if w]


def lowered(text: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def made_up() -> list[tuple]:
    """Invented texts: copies, near copies, empty and null ones, one very long, missing ids and repeated rows."""
    draw = random.Random(3)
    vocab = ["ka", "Lomi", "tu", "Résu", "ne#", "SO", "x1y", "don't", "Ünder", "日本"]
    rows = []
    for i in range(60):
        text = " ".join(draw.choice(vocab) + draw.choice(["", "a", "b"]) for _ in range(draw.choice([3, 40, 260])))
        rows.append((i, text, draw.choice(["en", "de", None]), draw.choice(["a", "b", "c", None])))
    rows += [(100 + i, rows[2][1], "en", "a") for i in range(5)]
    rows += [(200, None, "en", "a"), (201, "", "en", "only here"), (202, " \t\n", "fr", "a"), (203, "one", None, None), (204, "one two", "en", "b")]
    rows += [(205, " ".join(draw.choice(vocab) for _ in range(30_000)), "en", "b"), (None, rows[2][1], "en", "c"), (None, "no id", "de", "c"), rows[5], rows[5]]
    return [(*r, "x", "y", 7) for r in rows]


@pytest.fixture(scope="module", params=["made up", "sample"])
def docs(request, spark, data_dir):
    if request.param == "made up":
        return spark.createDataFrame(made_up(), SCHEMA)
    return load(spark, data_dir, "documents")


@pytest.fixture(scope="module")
def labels(docs, spark):
    ids = [r.doc_id for r in docs.select("doc_id").collect() if r.doc_id is not None]
    rows = [(i, i % 3 % 2, i % 5 % 2) for i in ids if i % 4] + [(ids[1], None, 1), (ids[1], 1, None), (None, 1, 1)]
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int")


def brute_fingerprint(text: str | None) -> int:
    found = words(lowered(text or ""))
    runs = [" ".join(found[i : i + 3]) for i in range(len(found) - 2)] or [" ".join(found)] * bool(found)
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_components(docs):
    rows = docs.select("doc_id", "text").collect()
    prints = {t: brute_fingerprint(t) for t in {r.text for r in rows}}
    group = {p: p for p in prints.values()}
    for _ in range(10):
        for p in group:
            group[p] = min(group[q] for q in group if (p ^ q).bit_count() <= 2)
    least = defaultdict(list)
    for r in rows:
        least[group[prints[r.text]]] += [r.doc_id] * (r.doc_id is not None)
    want = [(r.doc_id, f"{prints[r.text]:016x}", min(least[group[prints[r.text]]], default=None)) for r in rows]
    assert Counter(tuple(r) for r in simhash.simhash_components(docs).collect()) == Counter(want)


def test_close_fingerprints_in_large_groups(spark):
    """Thousands of fingerprints around few centres, in chains as well."""
    draw, values = random.Random(1), set()
    for centre in (0, 0x0F0F_1234_5678_9ABC, -1 & (1 << 64) - 1):
        for _ in range(1500):
            values.add(centre ^ draw.getrandbits(6) << 8 ^ draw.getrandbits(5) << 50)
        for _ in range(60):
            centre ^= 1 << draw.randrange(64) | 1 << draw.randrange(64)
            values.add(centre)
    values |= {draw.getrandbits(64) for _ in range(500)}
    signed = {v - (v >> 63 << 64) for v in values}
    links = [tuple(r) for r in simhash.close_fingerprints(spark.createDataFrame([(v,) for v in signed], "fp long")).collect()]

    def parts(edges):
        root = {v: v for v in signed}

        def top(v):
            while root[v] != v:
                v = root[v]
            return v

        for a, b in edges:
            root[max(top(a), top(b))] = min(top(a), top(b))
        return {v: top(v) for v in signed}

    near = [1 << i | 1 << j for i in range(64) for j in range(i + 1)]
    want = parts((v - (v >> 63 << 64), w - (w >> 63 << 64)) for v in values for f in near if (w := v ^ f) in values)
    assert parts(links) == want and len(links) <= 28 * len(signed)


def test_interaction_audit(docs, labels):
    rows = docs.select("doc_id", "text", "lang").collect()
    first = defaultdict(list)
    for r in rows:
        first[r.text or ""] += [r.doc_id] * (r.doc_id is not None)
    marks = labels.collect()
    good = {m.doc_id for m in marks if m.quality == 1 and m.doc_id is not None}
    toxic = {m.doc_id for m in marks if m.toxic == 1 and m.doc_id is not None}
    judged = []
    for r in rows:
        text, w = r.text or "", words(r.text)
        fails = {
            "A": len(w) < 200,
            "B": 100 * len(set(w)) < 50 * len(w),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text),
            "D": any(c in "#$%&*|" for c in text),
            "E": r.doc_id is not None and r.doc_id > min(first[text]),
        }
        judged.append((r.lang or "", "".join(k for k, v in fails.items() if v), r.doc_id in good, r.doc_id in toxic))
    cells = Counter(judged)
    want = {}
    for part in {j[0] for j in judged}:
        total = Counter()
        for order in map("".join, permutations("ABCDE")):
            left = {c: n for c, n in cells.items() if c[0] == part}
            gone = {}
            for step, letter in enumerate(order, 1):
                hit = {c: n for c, n in left.items() if letter in c[1]}
                again = sum(n for c, n in gone.items() if letter in c[1])
                left = {c: n for c, n in left.items() if c not in hit}
                gone |= hit
                alone = sum(n for c, n in cells.items() if c[:2] == (part, letter))
                want[part, order, step] = [sum(left.values()), sum(hit.values()), again, alone, sum(n for c, n in hit.items() if c[2]), sum(n for c, n in hit.items() if c[3])]
                total[letter] += sum(hit.values())
        for (p, order, step), counts in want.items():
            if p == part:
                counts.append(total[order[step - 1]])
    got = filter_audit.interaction_audit(docs, labels).collect()
    assert {tuple(r[:3]): list(r[3:]) for r in got} == want and len(got) == len(want)


def test_source_divergence(docs):
    uses, held = defaultdict(Counter), defaultdict(Counter)
    for r in docs.select("lang", "source", "text").collect():
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered(r.text or ""))
        uses[r.lang or "", r.source or ""].update(found)
        held[r.lang or ""].update(set(found))
    want = set()
    for lang, docs_with in held.items():
        kept = sorted(t for t, n in docs_with.items() if n >= 10)
        groups = {source: {t: c[t] for t in kept} for (x, source), c in uses.items() if x == lang}
        groups[None] = {t: sum(g[t] for g in groups.values()) for t in kept}
        p = {s: {t: 1 + 10**9 * (n + 2) // (sum(g.values()) + 2 * len(kept)) for t, n in g.items()} for s, g in groups.items()}
        gap = lambda a, b: (a - b) ** 2 // (a + b)
        for s in groups.keys() - {None}:
            pairs = [(-sum(gap(p[s][t], p[o][t]) for t in kept), o.encode()) for o in groups if o not in (s, None)]
            terms = [(-gap(p[s][t], p[None][t]), t.encode()) for t in kept if groups[s][t] and p[s][t] > p[None][t]]
            for part, found in (("pair", pairs), ("term", sorted(terms)[:10])):
                want |= {(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(sorted(found), 1)}
    got = source_divergence.source_divergence(docs).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_audits_of_empty_tables(docs, labels):
    none = docs.limit(0)
    assert simhash.simhash_components(none).count() == 0
    assert filter_audit.interaction_audit(none, labels.limit(0)).count() == 0
    assert source_divergence.source_divergence(none).count() == 0
