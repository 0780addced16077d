"""Reference SQL (DuckDB) for the matrix and ranking jobs in :mod:`fraudlens.plans.screening`.

Tables: ``card_txn`` (staged transactions) and ``corr_saved`` (a saved wide
matrix whose row labels are in ``Fitur``).
"""

from __future__ import annotations

from fraudlens.plans.sql_parts import clean, label_correlations, matrix_cells, saved_label_slice
from fraudlens.schema import FEATURES, VARIABLES

_VARS = ", ".join(VARIABLES)
_ORDER = "[" + ", ".join(repr(v) for v in VARIABLES) + "]"

CORRELATION_MATRIX_SQL = matrix_cells("card_txn")


def _wide(cells: str, key: str) -> str:
    cols = ", ".join(f"max(corr) FILTER (WHERE feature_y = '{v}') AS {v}" for v in VARIABLES)
    return f"WITH cells AS ({cells}) SELECT feature_x AS {key}, {cols} FROM cells GROUP BY feature_x"


MATRIX_WIDE_SQL = _wide(CORRELATION_MATRIX_SQL, "feature")

CORRELATION_REPORT_SQL = _wide(CORRELATION_MATRIX_SQL, "Fitur")

HEATMAP_CELLS_FROM_TABLE_SQL = f"""
WITH cells AS ({CORRELATION_MATRIX_SQL})
SELECT feature_x, feature_y,
       CAST(list_position({_ORDER}, feature_x) AS INTEGER) AS row_idx,
       CAST(list_position({_ORDER}, feature_y) AS INTEGER) AS col_idx,
       corr, (corr + 1.0) / 2.0 AS intensity
FROM cells
"""

HEATMAP_CELLS_SQL = f"""
WITH long AS (
  UNPIVOT (SELECT Fitur, {", ".join(f"CAST({v} AS DOUBLE) AS {v}" for v in VARIABLES)} FROM corr_saved)
  ON {_VARS} INTO NAME feature_y VALUE raw
)
SELECT Fitur AS feature_x, feature_y,
       CAST(list_position({_ORDER}, Fitur) AS INTEGER) AS row_idx,
       CAST(list_position({_ORDER}, feature_y) AS INTEGER) AS col_idx,
       {clean('raw')} AS corr, ({clean('raw')} + 1.0) / 2.0 AS intensity
FROM long
"""

MATRIX_CSV_SCAN_SQL = f"SELECT Fitur AS feature, {', '.join(f'CAST({v} AS DOUBLE) AS {v}' for v in VARIABLES)} FROM corr_saved"

CSV_REPORT_SINK_SQL = f"SELECT Fitur, {_VARS} FROM corr_saved"

MATRIX_TARGET_SLICE_SQL = saved_label_slice()

_SAVED = saved_label_slice()
_TABLE = label_correlations("card_txn", FEATURES)


def _ranked(corrs: str) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY corr DESC NULLS LAST, feature ASC) AS INTEGER) AS rank, feature, corr
FROM ({corrs}) c
"""


def _top(corrs: str, k: int = 5) -> str:
    return f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY abs(corr) DESC NULLS LAST, feature ASC) AS INTEGER) AS rank, feature, corr
  FROM ({corrs}) c
) WHERE rank <= {k}
"""


def _direction(c: str = "corr") -> str:
    return f"CASE WHEN {c} > 0 THEN 'positive' WHEN {c} <= 0 THEN 'non-positive' END"


FEATURE_RANKING_SQL = _ranked(_SAVED)

FEATURE_RANKING_FROM_TABLE_SQL = _ranked(_TABLE)

TOP_FEATURES_SQL = _top(_SAVED)

TOP_FEATURES_ENTRY_SQL = _top(_TABLE)

CORRELATION_DIRECTION_SQL = f"""
SELECT feature, corr, {_direction()} AS direction, CAST(format('{{:.2f}}', corr) AS DOUBLE) AS corr_2dp FROM ({_SAVED}) c
"""

ALL_FEATURES_BAR_DATA_SQL = f"""
SELECT rank, feature, corr, {_direction()} AS direction, CAST(format('{{:.2f}}', corr) AS DOUBLE) AS corr_2dp FROM ({_ranked(_SAVED)}) r
"""

TOP_FEATURES_BAR_DATA_SQL = f"""
SELECT rank, feature, corr, {_direction()} AS direction, CAST(format('{{:.4f}}', corr) AS DOUBLE) AS corr_4dp FROM ({_top(_TABLE)}) r
"""
