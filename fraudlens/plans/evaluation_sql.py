"""Reference SQL (DuckDB) for the evaluation of scoring runs and saved models.

AUC is stated by counting pairs: for every distinct margin, its negatives
times the positives above it, plus half the positives at it, over ``P * N``.
"""

from __future__ import annotations

from fraudlens.plans.sql_parts import is_nan
from fraudlens.schema import FEATURES

_CONFUSION = """
SELECT run_id,
  count(*) FILTER (WHERE Class = 0 AND prediction IS NOT NULL) AS n0,
  count(*) FILTER (WHERE Class = 1 AND prediction IS NOT NULL) AS n1,
  count(*) FILTER (WHERE prediction = 0 AND Class IN (0, 1)) AS pred0,
  count(*) FILTER (WHERE prediction = 1 AND Class IN (0, 1)) AS pred1,
  count(*) FILTER (WHERE prediction = 0 AND Class = 0) AS tp0,
  count(*) FILTER (WHERE prediction = 1 AND Class = 1) AS tp1
FROM txn_scores GROUP BY run_id
"""


def _ratio(num: str, den: str) -> str:
    return f"coalesce(CASE WHEN {den} <> 0 THEN CAST({num} AS DOUBLE) / {den} END, 0.0)"


def _f1(p: str, r: str) -> str:
    return f"coalesce(CASE WHEN ({p}) + ({r}) <> 0 THEN 2.0 * ({p}) * ({r}) / (({p}) + ({r})) END, 0.0)"


_P0, _P1 = _ratio("tp0", "pred0"), _ratio("tp1", "pred1")
_R0, _R1 = _ratio("tp0", "n0"), _ratio("tp1", "n1")


def _weighted(v0: str, v1: str) -> str:
    return f"CASE WHEN n0 + n1 > 0 THEN (n0 * ({v0}) + n1 * ({v1})) / CAST(n0 + n1 AS DOUBLE) END"


_WEIGHTED = f"""
SELECT run_id,
  {_weighted(_f1(_P0, _R0), _f1(_P1, _R1))} AS f1,
  {_weighted(_P0, _P1)} AS precision,
  {_weighted(_R0, _R1)} AS recall
FROM ({_CONFUSION}) c
"""

WEIGHTED_F1_SQL = f"SELECT run_id, f1 FROM ({_WEIGHTED}) w"

WEIGHTED_PRECISION_SQL = f"SELECT run_id, precision FROM ({_WEIGHTED}) w"

WEIGHTED_RECALL_SQL = f"SELECT run_id, recall FROM ({_WEIGHTED}) w"

CLASS_REPORT_SQL = f"""
SELECT run_id, 0 AS Class, CAST(n0 AS BIGINT) AS support, CAST(tp0 AS BIGINT) AS tp,
       CAST(pred0 - tp0 AS BIGINT) AS fp, CAST(n0 - tp0 AS BIGINT) AS fn,
       {_P0} AS precision, {_R0} AS recall, {_f1(_P0, _R0)} AS f1
FROM ({_CONFUSION}) c
UNION ALL
SELECT run_id, 1, CAST(n1 AS BIGINT), CAST(tp1 AS BIGINT), CAST(pred1 - tp1 AS BIGINT), CAST(n1 - tp1 AS BIGINT),
       {_P1}, {_R1}, {_f1(_P1, _R1)}
FROM ({_CONFUSION}) c
"""


def _auc(table: str, group: str, score: str) -> str:
    """Exact AUC per group, ties counted half; NULL without both classes."""
    return f"""
WITH s AS (
  SELECT {group} AS g, {score} AS score,
         count(*) FILTER (WHERE Class = 1) AS pos, count(*) FILTER (WHERE Class = 0) AS neg
  FROM {table} WHERE Class IN (0, 1) AND {score} IS NOT NULL GROUP BY 1, 2
),
c AS (
  SELECT g, pos, neg,
         sum(pos) OVER (PARTITION BY g ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_pos
  FROM s
),
a AS (
  SELECT g, sum(pos) AS p, sum(neg) AS n, sum(neg * (cum_pos - pos / 2.0)) AS area FROM c GROUP BY g
)
SELECT g, CASE WHEN p > 0 AND n > 0 THEN area / (CAST(p AS DOUBLE) * n) END AS auc FROM a
"""


_RUNS = "(SELECT DISTINCT run_id FROM txn_scores)"

ROC_AUC_SQL = f"""
SELECT r.run_id, a.auc FROM {_RUNS} r LEFT JOIN ({_auc('txn_scores', 'run_id', 'margin')}) a ON r.run_id = a.g
"""

ROC_CURVE_SQL = """
WITH s AS (
  SELECT run_id, margin,
         count(*) FILTER (WHERE Class = 1) AS pos, count(*) FILTER (WHERE Class = 0) AS neg
  FROM txn_scores WHERE Class IN (0, 1) AND margin IS NOT NULL GROUP BY 1, 2
),
c AS (
  SELECT run_id, margin,
    sum(neg) OVER (PARTITION BY run_id ORDER BY margin DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp,
    sum(pos) OVER (PARTITION BY run_id ORDER BY margin DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
    sum(neg) OVER (PARTITION BY run_id) AS n, sum(pos) OVER (PARTITION BY run_id) AS p
  FROM s
),
t AS (SELECT run_id, sum(neg) AS n, sum(pos) AS p FROM s GROUP BY run_id)
SELECT run_id, margin AS threshold, CAST(fp AS BIGINT) AS fp, CAST(tp AS BIGINT) AS tp,
       CASE WHEN n > 0 THEN fp / CAST(n AS DOUBLE) END AS fpr, CASE WHEN p > 0 THEN tp / CAST(p AS DOUBLE) END AS tpr
FROM c
UNION ALL
SELECT run_id, NULL, 0, 0, CASE WHEN n > 0 THEN 0.0 END, CASE WHEN p > 0 THEN 0.0 END FROM t
"""

PR_CURVE_SQL = f"""
WITH used AS (SELECT run_id, margin, Class FROM txn_scores WHERE Class IN (0, 1) AND margin IS NOT NULL AND NOT {is_nan('margin')}),
s AS (SELECT run_id, margin, sum(Class) AS pos, sum(1 - Class) AS neg FROM used GROUP BY 1, 2),
c AS (
  SELECT run_id, margin, pos, sum(pos) OVER (PARTITION BY run_id) AS p,
         sum(pos) OVER (PARTITION BY run_id ORDER BY margin DESC) AS tp,
         sum(neg) OVER (PARTITION BY run_id ORDER BY margin DESC) AS fp
  FROM s
)
SELECT run_id, margin AS threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp,
       tp / CAST(tp + fp AS DOUBLE) AS precision, CASE WHEN p > 0 THEN tp / CAST(p AS DOUBLE) END AS recall,
       CASE WHEN p > 0 THEN sum(tp / CAST(tp + fp AS DOUBLE) * pos / p) OVER (PARTITION BY run_id) END AS average_precision
FROM c
"""

THRESHOLD_REPORT_SQL = f"""
WITH t AS (SELECT CAST(unnest([0.01, 0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.95, 0.99]) AS DOUBLE) AS threshold),
used AS (SELECT run_id, CASE WHEN NOT {is_nan('probability')} THEN probability END AS p, Class FROM txn_scores),
c AS (
  SELECT run_id, threshold, count(*) FILTER (WHERE Class = 1 AND p > threshold) AS tp,
         count(*) FILTER (WHERE Class = 0 AND p > threshold) AS fp,
         count(*) FILTER (WHERE Class = 1 AND p <= threshold) AS fn,
         count(*) FILTER (WHERE Class = 0 AND p <= threshold) AS tn
  FROM used, t GROUP BY 1, 2
)
SELECT *, {_ratio('tp', '(tp + fp)')} AS precision, {_ratio('tp', '(tp + fn)')} AS recall FROM c
"""

CALIBRATION_TABLE_SQL = """
SELECT run_id, CAST(len(list_filter([0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]::DOUBLE[], lambda e: e <= probability)) AS INTEGER) AS bin,
       count(*) AS n, count(*) FILTER (WHERE Class = 1) AS n_pos,
       avg(probability) AS mean_probability, count(*) FILTER (WHERE Class = 1) / CAST(count(*) AS DOUBLE) AS fraud_share
FROM txn_scores WHERE Class IN (0, 1) AND probability BETWEEN 0 AND 1 GROUP BY 1, 2
"""

RUN_METRICS_SUMMARY_SQL = f"""
WITH counts AS (
  SELECT run_id, CAST(count(*) AS BIGINT) AS n_rows,
         CAST(count(*) FILTER (WHERE Class = 0 AND margin IS NOT NULL) AS BIGINT) AS n_neg,
         CAST(count(*) FILTER (WHERE Class = 1 AND margin IS NOT NULL) AS BIGINT) AS n_pos
  FROM txn_scores GROUP BY run_id
)
SELECT c.run_id, c.n_rows, c.n_neg, c.n_pos, a.auc, w.f1, w.precision, w.recall
FROM counts c
LEFT JOIN ({_auc('txn_scores', 'run_id', 'margin')}) a ON c.run_id = a.g
JOIN ({_WEIGHTED}) w ON c.run_id = w.run_id
"""


def _scored(model_filter: str) -> str:
    """Every card_txn row scored by every selected model, NULL when a used feature is missing."""
    feats = ", ".join(f"CAST({f} AS DOUBLE) AS {f}" for f in FEATURES)
    names = ", ".join(FEATURES)
    return f"""
WITH numbered AS (SELECT row_number() OVER () AS rid, id, Class, {feats} FROM card_txn),
long AS (FROM numbered UNPIVOT INCLUDE NULLS (val FOR term IN ({names}))),
terms AS (SELECT * FROM model_terms WHERE {model_filter}),
used AS (
  SELECT t.model_id, l.rid, any_value(l.id) AS id, any_value(l.Class) AS Class,
         sum(t.coefficient * l.val) AS s,
         bool_or(l.val IS NULL OR {is_nan('l.val')}) AS missing
  FROM long l JOIN terms t ON l.term = t.term GROUP BY 1, 2
),
icpt AS (SELECT model_id, coefficient AS b0 FROM terms WHERE term = 'intercept'),
m AS (
  SELECT u.model_id, u.rid, u.id, u.Class, CASE WHEN NOT u.missing THEN coalesce(i.b0, 0.0) + u.s END AS margin
  FROM used u LEFT JOIN icpt i ON u.model_id = i.model_id
)
SELECT model_id, rid, id, Class, margin, 1.0 / (1.0 + exp(-margin)) AS probability,
       CAST(CASE WHEN margin IS NOT NULL THEN CASE WHEN margin > 0 THEN 1 ELSE 0 END END AS INTEGER) AS prediction
FROM m
"""


_SAVED_MODEL = "model_id = 'cc-lr-weighted-v1'"

LOGISTIC_SCORE_SQL = f"SELECT id, margin, probability, prediction FROM ({_scored(_SAVED_MODEL)}) s"

_MODEL_SCORES = _scored("true")

SAVED_MODEL_EVALUATION_SQL = f"""
WITH s AS (SELECT * FROM ({_MODEL_SCORES}) x WHERE Class IN (0, 1) AND margin IS NOT NULL),
c AS (
  SELECT model_id AS run_id,
    count(*) FILTER (WHERE Class = 0) AS n0, count(*) FILTER (WHERE Class = 1) AS n1,
    count(*) FILTER (WHERE prediction = 0) AS pred0, count(*) FILTER (WHERE prediction = 1) AS pred1,
    count(*) FILTER (WHERE prediction = 0 AND Class = 0) AS tp0,
    count(*) FILTER (WHERE prediction = 1 AND Class = 1) AS tp1
  FROM s GROUP BY model_id
)
SELECT c.run_id AS model_id, CAST(n0 + n1 AS BIGINT) AS n, a.auc,
  {_weighted(_f1(_P0, _R0), _f1(_P1, _R1))} AS f1,
  {_weighted(_P0, _P1)} AS precision,
  {_weighted(_R0, _R1)} AS recall
FROM c LEFT JOIN ({_auc('s', 'model_id', 'margin')}) a ON c.run_id = a.g
"""
