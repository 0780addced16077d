"""Reference SQL (DuckDB) for the monitoring jobs, stated row by row."""

from __future__ import annotations

from fraudlens.plans.sql_parts import usable
from fraudlens.schema import FEATURES

MERCHANT_HISTORY_SQL = """
WITH payments AS (SELECT DISTINCT id, merchant_id, txn_ts FROM card_txn),
history AS (
  SELECT p.id, p.merchant_id, p.txn_ts, h.id AS other, h.Class,
         h.load_ts = max(h.load_ts) OVER (PARTITION BY p.id, p.merchant_id, p.txn_ts, h.id) AS latest
  FROM payments p JOIN card_txn h ON h.merchant_id = p.merchant_id AND h.id <> p.id AND h.load_ts < p.txn_ts
),
counts AS (
  SELECT id, merchant_id, txn_ts, count(DISTINCT other) FILTER (WHERE Class IN (0, 1)) AS n_known,
         count(DISTINCT other) FILTER (WHERE Class = 1) AS n_fraud
  FROM history WHERE latest GROUP BY ALL
)
SELECT p.id, p.merchant_id, p.txn_ts, coalesce(n_known, 0) AS n_known, coalesce(n_fraud, 0) AS n_fraud,
       CASE WHEN n_known > 0 THEN n_fraud / CAST(n_known AS DOUBLE) END AS fraud_share
FROM payments p LEFT JOIN counts c ON p.id = c.id AND p.txn_ts = c.txn_ts AND p.merchant_id = c.merchant_id
"""


def _weekly(feature: str) -> str:
    return f"""
SELECT w.week AS week_start, '{feature}' AS feature,
  (SELECT count(*) FROM base) AS n_base,
  (SELECT count(*) FROM vals v WHERE v.week = w.week) AS n_week,
  (SELECT max(abs(b - n)) FROM (
     SELECT sum(CASE WHEN week <> w.week THEN 1 ELSE 0 END) OVER o / CAST((SELECT count(*) FROM base) AS DOUBLE) AS b,
            sum(CASE WHEN week = w.week THEN 1 ELSE 0 END) OVER o / CAST((SELECT nullif(count(*), 0) FROM vals v WHERE v.week = w.week) AS DOUBLE) AS n
     FROM vals WHERE week IN (w.week, (SELECT min(week) FROM weeks)) WINDOW o AS (ORDER BY x))) AS ks
FROM weeks w WHERE w.week > (SELECT min(week) FROM weeks)
""".replace("FROM base", "FROM vals WHERE week = (SELECT min(week) FROM weeks)").replace("FROM vals", f"FROM (SELECT week, {feature} AS x FROM dated WHERE {usable(feature)})")


WEEKLY_DRIFT_SQL = f"""
WITH dated AS (SELECT *, CAST(txn_ts AS DATE) - CAST(dayofweek(txn_ts) AS INTEGER) AS week FROM card_txn),
weeks AS (SELECT DISTINCT week FROM dated)
{' UNION ALL '.join(_weekly(f) for f in FEATURES)}
"""

REVIEW_QUEUE_SQL = f"""
WITH model AS (SELECT term, coefficient FROM model_terms WHERE model_id = 'cc-lr-weighted-v1'),
last AS (SELECT * FROM card_txn t WHERE load_ts = (SELECT max(load_ts) FROM card_txn o WHERE o.id = t.id)),
margins AS (
  SELECT id, max(CAST(load_ts AS DATE)) AS day, max(CASE WHEN {' AND '.join(usable(f) for f in FEATURES)} THEN
    (SELECT coefficient FROM model WHERE term = 'intercept') + {' + '.join(f"(SELECT coefficient FROM model WHERE term = '{f}') * {f}" for f in FEATURES)} END) AS margin
  FROM last GROUP BY id
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY margin DESC, id) AS place FROM margins WHERE margin IS NOT NULL)
SELECT day, CAST(place AS INTEGER) AS rank, id, margin, 1 / (1 + exp(-margin)) AS probability FROM ranked WHERE place <= 50
"""
