"""Exact repeated passages across documents, by a sparse suffix array.

Of all suffixes only those at minimiser positions are retained: a position is
kept if its three-word hash is the smallest in some window of ``WINDOW``
positions. The choice depends on content alone, so two copies of a passage keep
the same positions. Every passage of ``MIN_WORDS`` words or more has a retained
suffix whose first ``HEAD`` words, its head, lie inside it.

A head can be far more common than the passages around it. So where another
document has the head too, all runs of ``MIN_WORDS`` words that the position
stands for are sorted by their hash, and each is compared with a neighbour that
has the same run. Matches are then extended word by word to the left and right
in the whole texts. No run that two documents share is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.links import written
from fraudlens.llm.neighbours import neighbours, with_edges
from fraudlens.llm.text_arrays import shingles, slices, words

MIN_WORDS = 50
WINDOW = 24
HEAD = MIN_WORDS - WINDOW
_SELECT = 3


def minimisers(values: np.ndarray, window: int) -> np.ndarray:
    """Positions that hold the smallest value of some window (the first, on ties)."""
    if len(values) < window:
        return np.empty(0, np.int64)
    views = np.lib.stride_tricks.sliding_window_view(values, window)
    return np.unique(views.argmin(axis=1) + np.arange(len(views)))


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo, hi in slices(batch.column(1)):
            hashes, first = words(batch.column(1).slice(lo, hi - lo))
            rows, places, keys = [], [], []
            for i in range(hi - lo):
                own = hashes[first[i] : first[i + 1]]
                if len(own) < MIN_WORDS:
                    continue
                at = minimisers(shingles(own, _SELECT), WINDOW)
                at = at[at + HEAD <= len(own)]
                rows.append(np.full(len(at), lo + i))
                places.append(at)
                keys.append(shingles(own, HEAD)[at])
            if rows:
                place = pa.array(np.concatenate(places).astype(np.int32))
                key = pa.array(np.concatenate(keys).view(np.int64))
                yield pa.RecordBatch.from_arrays([key, batch.column(0).take(pa.array(np.concatenate(rows))), place], names=["key", "id", "at"])


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every run of ``MIN_WORDS`` words whose retained position is among the places given."""
    for batch in batches:
        for lo, hi in slices(batch.column(1)):
            hashes, first = words(batch.column(1).slice(lo, hi - lo))
            rows, places, keys = [], [], []
            for i, heads in enumerate(batch.column(2).slice(lo, hi - lo)):
                own = hashes[first[i] : first[i + 1]]
                if len(own) < MIN_WORDS:
                    continue
                runs = shingles(own, MIN_WORDS)
                views = np.lib.stride_tricks.sliding_window_view(shingles(own, _SELECT), WINDOW)[: len(runs)]
                at = np.flatnonzero(np.isin(views.argmin(axis=1) + np.arange(len(runs)), heads.values.to_numpy()))
                rows.append(np.full(len(at), lo + i))
                places.append(at)
                keys.append(runs[at])
            if rows:
                place = pa.array(np.concatenate(places).astype(np.int32))
                key = pa.array(np.concatenate(keys).view(np.int64))
                yield pa.RecordBatch.from_arrays([key, batch.column(0).take(pa.array(np.concatenate(rows))), place], names=["key", "id", "at"])


def _same(one: np.ndarray, two: np.ndarray) -> int:
    """How many leading values agree."""
    n = min(len(one), len(two))
    step = 64
    for lo in range(0, n, step):
        differ = one[lo : min(lo + step, n)] != two[lo : min(lo + step, n)]
        if differ.any():
            return lo + int(differ.argmax())
    return n


def _extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        ids, others, places = (batch.column(i).to_pylist() for i in range(3))
        for row in range(batch.num_rows):
            one, two = words(batch.column(3).slice(row, 1))[0], words(batch.column(4).slice(row, 1))[0]
            done: dict[int, int] = {}
            for p, q in sorted((x["at"], x["other_at"]) for x in places[row]):
                if p < done.get(p - q, 0):
                    continue
                start = p - _same(one[:p][::-1], two[:q][::-1])
                end = p + _same(one[p:], two[q:])
                done[p - q] = end
                if end - start >= MIN_WORDS:
                    found.append((ids[row], start, end, others[row], start - p + q))
                    found.append((others[row], start - p + q, end - p + q, ids[row], start))
        columns = [pa.array(list(c), pa.int64()) for c in zip(*found)] if found else [pa.array([], pa.int64())] * 5
        yield pa.RecordBatch.from_arrays(columns, names=["id", "start_word", "end_word", "other", "other_start"])


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Passages of 50 words or more that another document has word for word.

    One row per passage and compared document: id, ``start_word`` and
    ``end_word`` (0-based, end excluded), ``other_doc_id`` and
    ``other_start_word``. Every document that repeats a passage of another is
    listed; it is compared with its neighbours in sort order, not with all
    copies. Case of A-Z and the kind of blank don't matter. Rows without id or
    text match nothing; rows that share an id aren't compared.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL AND text IS NOT NULL")
    kept = written(texts.mapInArrow(_suffixes, "key bigint, id bigint, at int"), "suffixes")
    common = kept.groupBy("key").agg(F.min("id").alias("one"), F.max("id").alias("two")).where("one != two").select("key")
    heads = kept.join(common, "key").groupBy("id").agg(F.collect_set("at").alias("heads"))
    runs = written(texts.join(heads, "id").select("id", "text", "heads").mapInArrow(_runs, "key bigint, id bigint, at int"), "runs", last_use_of=[kept])
    met = written(neighbours(runs.withColumn("context", F.lit(0))), "run-pairs", last_use_of=[runs])
    pairs = written(with_edges(met).groupBy("id", "other").agg(F.collect_list(F.struct("at", "other_at")).alias("places")), "passage-pairs", last_use_of=[met])
    needed = pairs.select(F.explode(F.array("id", "other")).alias("id")).distinct()
    texts = written(texts.join(needed, "id", "left_semi"), "passage-texts")
    both = pairs.join(texts, "id").join(texts.select(F.col("id").alias("other"), F.col("text").alias("other_text")), "other")
    spans = both.select("id", "other", "places", "text", "other_text").mapInArrow(_extend, "id bigint, start_word bigint, end_word bigint, other bigint, other_start bigint").distinct()
    return spans.select(F.col("id").alias(id_col), "start_word", "end_word", F.col("other").alias("other_doc_id"), F.col("other_start").alias("other_start_word"))
