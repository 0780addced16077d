"""Quality rules against brute force, and host verdicts on made-up hosts."""

from __future__ import annotations

import random
import re
from collections import Counter

from fraudlens.llm import host_quality


def measures(text: str | None) -> tuple:
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated), failed


def test_measures_equal_brute_force(spark):
    draw = random.Random(6)
    texts = [None, "", " \n\t", "one two three one two three", "a#b <x>\n\na#b <x>\n a#b <x>"]
    texts += ["".join(draw.choice(["ka", "lo", "日本", "x&"]) + draw.choice(" \n\t ") for _ in range(draw.choice([20, 90, 400]))) for _ in range(40)]
    texts += [" ".join(str(draw.randrange(10**6)) for _ in range(40_000))]
    rows = [(i, t, None, "row") for i, t in enumerate(texts)] + [(3, texts[3], None, "row")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, host string")
    got = Counter(tuple(r)[:7] for r in host_quality.quality_report(df).collect())
    assert got == Counter((i, *measures(t)) for i, t, *_ in rows)
    assert host_quality.quality_report(df.limit(0)).count() == 0


def test_small_hosts_are_not_judged_by_chance(spark):
    """Small hosts that are all alike stay, a large bad one goes, and the columns stay as they were."""
    draw, good = random.Random(1), " ".join(map(str, range(60)))
    bad = good + " #" * 60
    rows = [(i, bad if draw.random() < 0.1 else good, f"small{i // 3}", 1) for i in range(3000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, kept int")
    rates = host_quality.host_rates(host_quality.with_measures(df))
    assert rates.where("n_broken = 3").count() > 0 or rates.where("n_broken = 2").count() > 0
    assert rates.where("fail_rate > 0.3").count() == 0
    worse = df.union(spark.createDataFrame([(9000 + i, good + " #" * 40 + " #" * (i % 3), "spam", 1) for i in range(600)], df.schema))
    left = host_quality.accepted(worse)
    assert left.columns == df.columns and left.where("source = 'spam'").count() == 0
