"""Cleaned rows against a least-squares fit per row, on made-up and given rows."""

from __future__ import annotations

import numpy as np
import pytest

from fraudlens.operators.cleaning import filled_rows, settled_rows
from fraudlens.plans.staging import cleaned_table
from fraudlens.schema import FEATURES
from fraudlens.sources import read_parquet
from fraudlens.tables import CARD_TXN, load


def test_cleaned_table_equals_separate_fits(spark, data_dir, out):
    latest = {}
    for r in load(spark, data_dir, CARD_TXN).select("id", "load_ts", "Class", *FEATURES).collect():
        x = tuple(v if v is not None and np.isfinite(v) else None for v in r[3:])
        at, rows = latest.get(r.id, (None, set()))
        if at is None or r.load_ts > at:
            at, rows = r.load_ts, set()
        if r.load_ts == at:
            rows.add((r.Class, x))
        latest[r.id] = at, rows
    good = {i: next(iter(rows)) for i, (_, rows) in latest.items() if len(rows) == 1 and next(iter(rows))[0] in (0, 1)}
    got = {r.id: r for r in cleaned_table(spark, data_dir, out).collect()}
    assert got.keys() == good.keys()
    reasons = {r.id: r.reason for r in read_parquet(spark, f"{out}/quarantine").collect()}
    assert reasons == {i: "conflicting rows" if len(rows) > 1 else "no valid label" for i, (_, rows) in latest.items() if i not in good}
    whole = np.array([x for _, x in good.values() if None not in x])
    for i, (label, x) in good.items():
        row, gaps = got[i], [k for k, v in enumerate(x) if v is None]
        assert (row.Class, row.n_filled) == (label, len(gaps))
        held = [k for k, v in enumerate(x) if v is not None]
        assert all(row[FEATURES[k]] == x[k] for k in held)
        if gaps and i % 3 == 0:
            known = np.column_stack([np.ones(len(whole)), whole[:, held]])
            fit = np.linalg.lstsq(known, whole[:, gaps], rcond=None)[0]
            assert [row[FEATURES[k]] for k in gaps] == pytest.approx([1, *[x[k] for k in held]] @ fit, rel=1e-6, abs=1e-6)


def test_undetermined_gaps_are_finite(spark):
    rows = [(1, 1, 1.0, 2.0, 0), (2, 1, None, 4.0, 1), (3, 1, None, None, 1), (3, 1, None, float("nan"), 1), (4, 1, 1.0, None, 0), (4, 1, None, 1.0, 0)]
    df = spark.createDataFrame(rows, "id long, load_ts long, a double, b double, Class int")
    settled = settled_rows(df, ["a", "b"])
    assert {r.id: r.reason for r in settled.collect()} == {1: None, 2: None, 3: None, 4: "conflicting rows"}
    got = {r.id: (r.a, r.b, r.n_filled) for r in filled_rows(settled, ["a", "b"]).collect()}
    assert got == {1: (1.0, 2.0, 0), 2: (1.0, 4.0, 1), 3: (1.0, 2.0, 2)}
    assert filled_rows(settled_rows(df.limit(0), ["a", "b"]), ["a", "b"]).count() == 0
