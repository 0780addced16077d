"""Fragments for writing reference SQL (DuckDB dialect) over the named tables.

The reference SQL of each job states its result declaratively, so that tests
can run it in another engine and compare. Statements are built from these
fragments where a rule repeats over many columns.
"""

from __future__ import annotations

from fraudlens.schema import FEATURES, LABEL, VARIABLES


def is_nan(c: str) -> str:
    """True when the value is NaN.

    Written as a text test because DuckDB folds ``isnan`` of a Parquet column
    to false when the file's min/max statistics are finite, and Parquet
    statistics leave NaN out.
    """
    return f"(lower(CAST(CAST({c} AS DOUBLE) AS VARCHAR)) IN ('nan', '-nan'))"


def clean(c: str) -> str:
    """The column as a double with NaN turned into NULL."""
    return f"CASE WHEN {is_nan(c)} THEN NULL ELSE CAST({c} AS DOUBLE) END"


def usable(c: str) -> str:
    """True when the column is neither NULL nor NaN."""
    return f"({c} IS NOT NULL AND NOT {is_nan(c)})"


def all_usable(cols=VARIABLES) -> str:
    return " AND ".join(usable(c) for c in cols)


def unit_hash(salt: str, key: str = "id", seed: int = 42) -> str:
    """Uniform in [0, 1): first 8 hex digits of md5('<salt>:<seed>:<key>') / 2^32."""
    return f"(CAST(('0x' || left(md5('{salt}:{seed}:' || CAST({key} AS VARCHAR)), 8)) AS UBIGINT) / 4294967296.0)"


def pearson(x: str, y: str) -> str:
    """Pearson's r from co-moments, NULL under two pairs or without variance."""
    sxx, syy, sxy = f"regr_sxx({y}, {x})", f"regr_syy({y}, {x})", f"regr_sxy({y}, {x})"
    return (
        f"CASE WHEN regr_count({y}, {x}) >= 2 AND {sxx} > 0 AND {syy} > 0 "
        f"THEN greatest(-1.0, least(1.0, {sxy} / sqrt({sxx} * {syy}))) END"
    )


def label_correlations(table: str, features=FEATURES, label: str = LABEL) -> str:
    """``(feature, corr)`` of each feature with the label, pairwise deletion."""
    parts = [
        f"SELECT '{f}' AS feature, {pearson(clean(f), clean(label))} AS corr FROM {table}" for f in features
    ]
    return "\nUNION ALL\n".join(parts)


def matrix_cells(table: str, variables=VARIABLES) -> str:
    """``(feature_x, feature_y, corr)`` over listwise-complete rows; diagonal 1."""
    cols = ", ".join(f"CAST({v} AS DOUBLE) AS {v}" for v in variables)
    names = ", ".join(variables)
    return f"""
WITH complete AS (
  SELECT row_number() OVER () AS rid, {cols} FROM {table} WHERE {all_usable(variables)}
),
long AS (UNPIVOT complete ON {names} INTO NAME var VALUE val)
SELECT a.var AS feature_x, b.var AS feature_y,
       CASE WHEN a.var = b.var THEN 1.0 ELSE {pearson('a.val', 'b.val')} END AS corr
FROM long a JOIN long b ON a.rid = b.rid
GROUP BY a.var, b.var
UNION ALL
SELECT x.v, y.v, CASE WHEN x.v = y.v THEN 1.0 END
FROM (SELECT unnest([{', '.join(repr(v) for v in variables)}]) AS v) x,
     (SELECT unnest([{', '.join(repr(v) for v in variables)}]) AS v) y
WHERE NOT EXISTS (SELECT 1 FROM complete)
"""


def saved_label_slice(table: str = "corr_saved", label: str = LABEL, key: str = "Fitur") -> str:
    """``(feature, corr)``: the label column of a saved wide matrix, NaN as NULL."""
    return f"SELECT {key} AS feature, {clean(label)} AS corr FROM {table} WHERE {key} <> '{label}'"
