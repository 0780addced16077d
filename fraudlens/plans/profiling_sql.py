"""Reference SQL (DuckDB) for the profiles and checks in :mod:`fraudlens.plans.profiling`.

Each constant states one job's result over the table ``card_txn``.
"""

from __future__ import annotations

from fraudlens.plans.sql_parts import all_usable, clean, is_nan, label_correlations, pearson
from fraudlens.schema import FEATURES, PROFILE_FEATURES, STAGED_SCHEMA

_ALL = ", ".join(f.name for f in STAGED_SCHEMA.fields)
_FEATURES = ", ".join(FEATURES)

PARQUET_SCAN_SQL = f"SELECT {_ALL} FROM card_txn"

FEATURE_PROJECTION_SQL = f"SELECT {_FEATURES}, Class FROM card_txn"

CLASS_FILTER_SQL = f"SELECT {_ALL} FROM card_txn WHERE Class = 1"

CLASS_NAMES_SQL = """
SELECT id, Class,
       CASE WHEN Class = 1 THEN 'Fraud (Class 1)' ELSE 'Normal (Class 0)' END AS class_name
FROM card_txn
"""

CLASS_DISTRIBUTION_SQL = "SELECT Class, CAST(count(*) AS BIGINT) AS n FROM card_txn GROUP BY Class"

CLASS_TOTALS_SQL = """
SELECT Class, false AS is_total, CAST(count(*) AS BIGINT) AS n FROM card_txn GROUP BY Class
UNION ALL
SELECT NULL, true, CAST(count(*) AS BIGINT) FROM card_txn
"""

BINARY_COUNTS_SQL = """
SELECT CAST(count(*) FILTER (WHERE Class = 0) AS BIGINT) AS n_neg,
       CAST(count(*) FILTER (WHERE Class = 1) AS BIGINT) AS n_pos,
       CAST(count(*) FILTER (WHERE Class IN (0, 1)) AS BIGINT) AS n
FROM card_txn
"""

CLASS_WEIGHTS_SQL = """
WITH c AS (SELECT Class, count(*) AS n FROM card_txn WHERE Class IN (0, 1) GROUP BY Class),
t AS (SELECT sum(n) AS total FROM c)
SELECT Class, CAST(n AS BIGINT) AS n, total / (2.0 * n) AS weight FROM c, t
"""

WEIGHTED_ROWS_SQL = f"""
WITH c AS (SELECT Class, count(*) AS n FROM card_txn WHERE Class IN (0, 1) GROUP BY Class),
w AS (SELECT Class, (SELECT sum(n) FROM c) / (2.0 * n) AS weight FROM c)
SELECT {", ".join("t." + f.name for f in STAGED_SCHEMA.fields)}, w.weight
FROM card_txn t JOIN w ON t.Class = w.Class
"""

PEARSON_PAIR_SQL = f"SELECT {pearson(clean('V4'), clean('Class'))} AS corr FROM card_txn"

PEARSON_PAIR_ZERO_FILL_SQL = f"""
SELECT CASE WHEN count(*) FILTER (WHERE {is_nan('V4')} OR {is_nan('Class')}) = 0
            THEN {pearson('coalesce(CAST(V4 AS DOUBLE), 0.0)', 'coalesce(CAST(Class AS DOUBLE), 0.0)')} END AS corr
FROM card_txn
"""

TARGET_CORRELATIONS_SQL = label_correlations("card_txn", PROFILE_FEATURES)

TARGET_CORRELATIONS_ALL_SQL = label_correlations("card_txn", FEATURES)

FEATURE_VECTOR_SQL = f"""
SELECT id, Class, [{", ".join(f"CAST({c} AS DOUBLE)" for c in FEATURES)}] AS features
FROM card_txn WHERE {all_usable(FEATURES)}
"""

_RATES = """
CAST(count(*) AS BIGINT) AS n,
CAST(count(*) FILTER (WHERE Class = 0) AS BIGINT) AS n_neg,
CAST(count(*) FILTER (WHERE Class = 1) AS BIGINT) AS n_pos,
CAST(count(*) FILTER (WHERE Class IS NULL OR Class NOT IN (0, 1)) AS BIGINT) AS n_other,
CASE WHEN count(*) FILTER (WHERE Class IN (0, 1)) > 0
     THEN count(*) FILTER (WHERE Class = 1) / CAST(count(*) FILTER (WHERE Class IN (0, 1)) AS DOUBLE) END
  AS fraud_share
"""

CLASS_RATE_BY_MERCHANT_SQL = f"SELECT merchant_id, {_RATES} FROM card_txn GROUP BY merchant_id"

CLASS_RATE_BY_DAY_SQL = f"""
SELECT CAST(timezone('UTC', txn_ts) AS DATE) AS day, {_RATES} FROM card_txn GROUP BY 1
"""

_ANY_NULL = " OR ".join(f"{c} IS NULL" for c in FEATURES)
_ANY_NAN = " OR ".join(is_nan(c) for c in FEATURES)

STAGED_ROW_VALIDATION_SQL = f"""
SELECT id, load_ts, src_file,
       CASE WHEN Class IS NULL OR Class NOT IN (0, 1) THEN 'unknown_class'
            WHEN {_ANY_NULL} THEN 'missing_feature'
            ELSE 'nan_feature' END AS reason
FROM card_txn
WHERE Class IS NULL OR Class NOT IN (0, 1) OR {_ANY_NULL} OR {_ANY_NAN}
"""

EXACT_DUPLICATE_ROWS_SQL = f"""
SELECT {_ALL}, CAST(count(*) AS BIGINT) AS copies FROM card_txn GROUP BY ALL HAVING count(*) >= 2
"""

ID_VERSION_CONFLICTS_SQL = """
WITH v AS (SELECT DISTINCT * FROM card_txn)
SELECT id, CAST(count(*) AS BIGINT) AS versions, min(load_ts) AS first_load_ts, max(load_ts) AS last_load_ts,
       (count(DISTINCT Class) + max(CASE WHEN Class IS NULL THEN 1 ELSE 0 END)) > 1 AS class_changed,
       (count(DISTINCT Amount) + max(CASE WHEN Amount IS NULL THEN 1 ELSE 0 END)) > 1 AS amount_changed
FROM v GROUP BY id HAVING count(*) >= 2
"""

LATE_ARRIVALS_SQL = """
SELECT id, txn_ts, load_ts, (epoch_us(load_ts) - epoch_us(txn_ts)) / 3600000000.0 AS delay_hours
FROM card_txn WHERE epoch_us(load_ts) - epoch_us(txn_ts) > 86400000000
"""


def _shift(f: str) -> str:
    value = f"CASE WHEN abs({clean(f)}) < CAST('infinity' AS DOUBLE) THEN CAST({f} AS DOUBLE) END"
    return f"""
SELECT '{f}' AS feature, *, CASE WHEN sd_neg + sd_pos > 0 THEN (mean_pos - mean_neg) / sqrt((sd_neg ** 2 + sd_pos ** 2) / 2) END AS std_diff
FROM (
  SELECT count(x) FILTER (WHERE Class = 0) AS n_neg, avg(x) FILTER (WHERE Class = 0) AS mean_neg, stddev_samp(x) FILTER (WHERE Class = 0) AS sd_neg,
         count(x) FILTER (WHERE Class = 1) AS n_pos, avg(x) FILTER (WHERE Class = 1) AS mean_pos, stddev_samp(x) FILTER (WHERE Class = 1) AS sd_pos
  FROM (SELECT Class, {value} AS x FROM card_txn) v
) s"""


FEATURE_SHIFT_BY_CLASS_SQL = "\nUNION ALL\n".join(_shift(f) for f in FEATURES)
