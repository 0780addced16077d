"""Rounding for display equals what printing the value gives."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from fraudlens.functions import round_as_printed


def test_rounds_by_the_exact_binary_value(spark):
    rng = random.Random(7)
    values = [0.0, 0.015, 0.125, 0.375, -0.125, 0.005, 0.29, 1.0, -1.0, 0.995, 1e-12, 0.03125, None]
    values += [k / 1000 for k in range(-999, 1000, 2)] + [rng.uniform(-1, 1) for _ in range(500)] + [k / 2**12 for k in range(0, 4096, 7)]
    rows = spark.createDataFrame([(v,) for v in values], "x double")
    for digits in (2, 4):
        for r in rows.select("x", round_as_printed(F.col("x"), digits).alias("got")).collect():
            assert r.got == (None if r.x is None else float(f"{r.x:.{digits}f}")), (r.x, digits)


def test_ties_can_go_away_from_zero(spark):
    rows = spark.createDataFrame([(0.125,), (-0.125,), (0.015,)], "x double")
    assert [r[0] for r in rows.select(round_as_printed("x", 2, ties_to_even=False)).collect()] == [0.13, -0.13, 0.01]
