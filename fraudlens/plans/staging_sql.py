"""Reference SQL (DuckDB) for the staging jobs in :mod:`fraudlens.plans.staging`."""

from __future__ import annotations

from fraudlens.schema import STAGED_SCHEMA

_ALL = ", ".join(f.name for f in STAGED_SCHEMA.fields)

# The latest loaded version of every id; exact copies collapse first.
STAGE_UPSERT_SQL = f"""
SELECT {_ALL} FROM (SELECT DISTINCT * FROM card_txn)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY load_ts DESC) = 1
"""

# Appending every landed file once gives back every landed row.
INCREMENTAL_FILE_INGEST_SQL = f"SELECT {_ALL} FROM card_txn"
