"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

A document's fingerprint has a bit where most of its three-word shingles' hashes
have it, so texts that share most shingles differ in few bits. Two documents
link when their fingerprints differ in at most ``MAX_BITS`` bits.

Links are found by pigeonhole: a fingerprint has eight blocks of eight bits, and
two fingerprints that differ in two bits or fewer agree on at least six blocks.
Each distinct fingerprint is laid out once for every pair of blocks that may
differ, and joined with those that agree on the other six. Such a group holds at
most 2**16 fingerprints, whatever the corpus, so no key can grow hot: equal
fingerprints count once. Distances are verified inside the groups, which return
one link per member instead of all pairs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.links import components, written

WIDTH = 3
SEED = 42
MAX_BITS = 2

BLOCKS = 8
PART_BYTES = 1 << 20
SHORT_RUN = 64

_BLANK = re.compile(rb"[\x09-\x0D ]")
_AGREED = [~np.uint64(0xFF << 8 * i | 0xFF << 8 * j).astype(np.int64) for i, j in combinations(range(BLOCKS), 2)]
_FLIPS = np.array([1 << i | 1 << j for i in range(16) for j in range(i + 1)], dtype=np.int64)


def _parts(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text in parts of about ``PART_BYTES``, so a very long text stays small in memory."""
    at = 0
    while at < len(text):
        cut = _BLANK.search(text, at + PART_BYTES)
        end = cut.start() if cut else len(text)
        yield text[at:end].split()
        at = end


def _hashes(text: bytes) -> Iterator[np.ndarray]:
    """XXH64 of the shingles, part by part; a text of fewer words is one shingle."""
    held: list[bytes] = []
    whole = True
    digest = xxhash.xxh64_intdigest
    for part in _parts(text):
        held += part
        if len(held) >= WIDTH:
            whole = False
            runs = map(b" ".join, zip(*(held[i:] for i in range(WIDTH))))
            yield np.fromiter(map(digest, runs, repeat(SEED)), dtype=np.uint64, count=len(held) - WIDTH + 1)
            held = held[1 - WIDTH :]
    if whole and held:
        yield np.array([digest(b" ".join(held), SEED)], dtype=np.uint64)


def fingerprint(text: str | None) -> int:
    """The 64-bit fingerprint of a text as a signed integer; 0 without words.

    A-Z count as a-z. A bit is set if more than half of the shingles' hashes
    have it, repeated shingles included.
    """
    ones, n = np.zeros(64, dtype=np.int64), 0
    for hashes in _hashes((text or "").encode().lower()):
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        n += len(hashes)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def with_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``fp`` of every row."""

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py()) for t in batch.column(1)], dtype=np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found)], names=["id", "fp"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(prints, f"id {rows.schema['id'].dataType.simpleString()}, fp bigint").withColumnRenamed("id", id_col)


def _close(fps: np.ndarray, run: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of members of one run that differ in at most ``MAX_BITS`` bits.

    Short runs are compared member by member. In a long one, whose members
    differ in 16 bits only, each looks up the values that close members can have.
    """
    first = np.flatnonzero(np.concatenate(([True], run[1:] != run[:-1])))
    sizes = np.diff([*first, len(run)])
    short = np.repeat(sizes <= SHORT_RUN, sizes)
    for step in range(1, int(min(SHORT_RUN, sizes.max()))):
        a = np.flatnonzero(short[:-step] & (run[:-step] == run[step:]))
        a = a[np.bitwise_count((fps[a] ^ fps[a + step]).view(np.uint64)) <= MAX_BITS]
        yield a, a + step
    for lo, size in zip(first[sizes > SHORT_RUN], sizes[sizes > SHORT_RUN]):
        members = fps[lo : lo + size]
        spread = np.bitwise_or.reduce(members ^ members[0]).view(np.uint64)
        places = np.flatnonzero(np.unpackbits(np.array([spread]).view(np.uint8), bitorder="little"))
        low = np.zeros(size, dtype=np.int64)
        for i, place in enumerate(places):
            low |= (members >> np.int64(place) & 1) << i
        where = np.full(1 << 16, -1)
        where[low] = np.arange(size)
        for flip in _FLIPS:
            met = where[low ^ flip]
            a = np.flatnonzero(met > np.arange(size))
            yield lo + a, lo + met[a]


def _links(fps: np.ndarray, run: np.ndarray) -> pa.RecordBatch:
    """One link per member to the first member of its run that close members lead to."""
    same = run[1:] == run[:-1]
    again = np.concatenate((same, [False])) | np.concatenate(([False], same)) if len(run) else np.empty(0, bool)
    fps, run = fps[again], run[again]
    root = np.arange(len(fps))
    if len(fps):
        a, b = (np.concatenate(side) for side in zip(*_close(fps, run)))
        while (root[a] != root[b]).any():
            least = np.minimum(root[a], root[b])
            before = root.copy()
            for side in (a, b):
                np.minimum.at(root, before[side], least)
            root = root[root]
    led = root != np.arange(len(fps))
    return pa.RecordBatch.from_arrays([pa.array(fps[led]), pa.array(fps[root[led]])], names=["a", "b"])


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links among rows that are sorted by open blocks and the agreeing rest."""
    held = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.concatenate((held, [c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns]), axis=1)
        new = np.concatenate(([True], (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)))[: rows.shape[1]]
        last = int(np.flatnonzero(new)[-1]) if len(new) else 0
        yield _links(rows[2, :last], np.cumsum(new[:last]))
        held = rows[:, last:]
    yield _links(held[2], np.zeros(held.shape[1], np.int64))


def close_fingerprints(fps: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect the distinct fingerprints of column ``fp`` as all close pairs do."""
    keys = F.array(*[F.col("fp").bitwiseAND(F.lit(int(bits))) for bits in _AGREED])
    laid = fps.select(F.posexplode(keys).alias("open", "agreed"), "fp")
    order = ["open", "agreed"]
    return laid.repartition(*order).sortWithinPartitions(*order).mapInArrow(_joined, "a bigint, b bigint").distinct()


def simhash_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint and group of every document.

    Returns one row per row of ``docs``: ``id_col``, ``fingerprint`` (16
    lowercase hex digits) and ``component_id``, the smallest id that links
    reach. Texts without words, null ones too, have the fingerprint 0 and link
    with each other. Rows of equal text are one group, repeated rows included. A row
    without an id is linked like any other, but names a group only as null, when
    no member has an id. Other columns are ignored; an empty table gives none.
    """
    found = written(with_fingerprints(docs, id_col, text_col), "fingerprints")
    least = written(found.groupBy("fp").agg(F.min(id_col).alias("least")), "distinct-fingerprints")
    groups = components(close_fingerprints(least.select("fp")))
    placed = least.join(groups, F.col("fp") == F.col("node"), "left").select("fp", "least", F.coalesce("component", "fp").alias("component"))
    smallest = placed.groupBy("component").agg(F.min("least").alias("component_id"))
    named = placed.join(smallest, "component").select("fp", "component_id")
    return found.join(named, "fp").select(id_col, F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
