"""Reference SQL (DuckDB) for the keyed sampling and splitting jobs.

The uniform of a key is the first 8 hex digits of ``md5('<salt>:42:<id>')``
divided by 2^32, with salt ``sample`` for thinning and ``split`` for the
80/20 split.
"""

from __future__ import annotations

from fraudlens.plans.sql_parts import all_usable, unit_hash
from fraudlens.schema import FEATURES, STAGED_SCHEMA, VARIABLES

_ALL = ", ".join(f.name for f in STAGED_SCHEMA.fields)
_U_SAMPLE = unit_hash("sample")
_U_SPLIT = unit_hash("split")
_SPLIT = f"CASE WHEN {_U_SPLIT} < 0.8 THEN 'train' ELSE 'test' END"
_THINNED = f"Class = 0 OR (Class = 1 AND {_U_SAMPLE} < 0.05)"

BERNOULLI_SAMPLE_SQL = f"SELECT {_ALL} FROM card_txn WHERE {_U_SAMPLE} < 0.05"

CLASS_DOWNSAMPLE_SQL = f"SELECT {_ALL} FROM card_txn WHERE {_THINNED}"

TRAIN_TEST_SPLIT_SQL = f"SELECT {_ALL}, {_SPLIT} AS split FROM card_txn"

THINNED_CLASS_WEIGHTS_SQL = f"""
WITH c AS (SELECT Class, count(*) AS n FROM card_txn WHERE {_THINNED} GROUP BY Class)
SELECT Class, CAST(n AS BIGINT) AS n, (SELECT sum(n) FROM c) / (2.0 * n) AS weight FROM c
"""

THINNED_SPLIT_COUNTS_SQL = f"""
SELECT {_SPLIT} AS split, Class, CAST(count(*) AS BIGINT) AS n FROM card_txn WHERE {_THINNED} GROUP BY 1, 2
"""

WEIGHTED_SPLIT_TABLES_SQL = f"""
WITH thinned AS (
  SELECT * FROM card_txn WHERE Class IN (0, 1) AND {all_usable(FEATURES)} AND ({_THINNED})
),
c AS (SELECT Class, count(*) AS n FROM thinned GROUP BY Class)
SELECT t.id, {", ".join("t." + v for v in VARIABLES)}, (SELECT sum(n) FROM c) / (2.0 * c.n) AS weight,
       CASE WHEN {unit_hash("split", "t.id")} < 0.8 THEN 'train' ELSE 'test' END AS split
FROM thinned t JOIN c ON t.Class = c.Class
"""
