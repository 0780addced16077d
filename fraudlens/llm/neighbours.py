"""Sort-and-compare: rows that share a key with another document.

A key can be as common as it likes: rows are range-partitioned by key, context
*and* document, so a hot key spreads over tasks, and each row is compared with
one neighbour only, never with all. Rows of one key are sorted by ``context``,
which should be equal where more than the key is shared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIELDS = ["key", "id", "at", "context"]
_OUT = [*FIELDS, "other", "other_at", "other_context"]


def _partners(rows: np.ndarray, skip: int, ended: bool) -> tuple[np.ndarray, np.ndarray]:
    """Rows of finished (key, id) groups with a neighbouring row of another id, and what to keep."""
    starts = np.flatnonzero(np.concatenate(([True], (rows[:2, 1:] != rows[:2, :-1]).any(axis=0))))
    group = np.repeat(np.arange(len(starts)), np.diff([*starts, rows.shape[1]]))
    before = starts[group] - 1
    after = np.append(starts[1:], 0)[group]
    near = np.where((before >= 0) & (rows[0, before] == rows[0]), before, after)
    found = (rows[0, near] == rows[0]) & (rows[1, near] != rows[1])
    end = rows.shape[1] if ended else starts[-1]
    found[:skip] = False
    found[end:] = False
    return np.concatenate((rows[:, found], rows[1:, near[found]])), max(end - 1, 0)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, skip, edges = np.empty((len(FIELDS), 0), np.int64), 0, []
    for batch in batches:
        if not batch.num_rows:
            continue
        new = np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])
        edges = [*edges[:1], new[:, :1], new[:, -1:]] if edges else [new[:, :1], new[:, -1:]]
        edges = [edges[0], edges[-1]]
        rows = np.concatenate((held, new), axis=1)
        found, keep = _partners(rows, skip, ended=False)
        yield _table(found)
        held, skip = rows[:, keep:], int(keep + 1 < rows.shape[1] and (rows[:2, keep] != rows[:2, keep + 1]).any())
    if held.shape[1]:
        yield _table(_partners(held, skip, ended=True)[0])
        yield _table(np.concatenate(edges, axis=1))


def _table(rows: np.ndarray) -> pa.RecordBatch:
    """Rows as a batch; those without a partner (the ends of a partition) have nulls."""
    columns = [pa.array(r) for r in rows] + [pa.nulls(rows.shape[1], pa.int64())] * (len(_OUT) - len(rows))
    return pa.RecordBatch.from_arrays(columns, names=_OUT)


def neighbours(table: DataFrame) -> DataFrame:
    """Each row of ``table`` whose key another id has too, with one such row.

    ``table`` is a written table of the integer columns ``FIELDS``. Rows at the
    ends of a partition are compared once more among themselves, since their
    neighbour may lie in the next partition.
    """
    order = ["key", "context", "id", "at"]
    rows = table.repartitionByRange(*order[:3]).sortWithinPartitions(*order).select(*[F.col(c).cast("bigint") for c in FIELDS])
    return rows.mapInArrow(_compare, ", ".join(f"{c} bigint" for c in _OUT))


def with_edges(pairs: DataFrame) -> DataFrame:
    """The pairs found, and those across partition ends; ``pairs`` is written."""
    ends = pairs.where("other IS NULL").select(*FIELDS)
    sides = ends.groupBy("key").agg(F.min(F.struct(*FIELDS[1:])).alias("one"), F.max(F.struct(*FIELDS[1:])).alias("two")).where("one.id != two.id")
    met = ends.join(sides, "key").withColumn("o", F.expr("if(id = one.id, two, one)"))
    met = met.select(*FIELDS, F.col("o.id").alias("other"), F.col("o.at").alias("other_at"), F.col("o.context").alias("other_context"))
    return pairs.where("other IS NOT NULL").union(met)
