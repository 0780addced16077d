"""Benchmark decontamination by latent semantic retrieval.

Documents are read as overlapping passages of ``PASSAGE`` words, weighted by
TF-IDF over the benchmark's vocabulary; document frequencies come from all
documents. A randomised SVD of all texts and the items gives a latent space in which a passage and an item are close even when some words were
swapped. Every passage of every document is then searched: pairs with
a cosine of ``COSINE`` or more are candidates. A candidate is a leak if the
longest common subsequence with a stretch of the text about twice as long as the
item covers ``COVERED`` of the item, or ``PARTLY_COVERED`` with the item's answer
(its last sentence) intact.

Items of fewer than ``LEAST_WORDS`` words have no paraphrases to look for. They
are found word for word: anywhere in a text, or as the whole text if they have
fewer than ``LEAST_EXACT`` words, which any text may contain by chance.

The benchmark is the query set: ``BLOCK`` items at a time are held in every
task, against all documents. Only those items, their vocabulary and its latent
vectors are sent to the tasks, so what is sent doesn't grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.text_arrays import shingles, slices, words

BLOCK = 2_000
#: Matrices that the fit sends to the driver, whatever the number of its tasks.
FIT_SUMS = 8
LATENT = 64
#: Random directions beyond those kept, for a more exact decomposition.
SPARE = 8
PASSAGE = 32
STRIDE = 8
COSINE = 0.4
COVERED = 0.8
PARTLY_COVERED = 0.6
LEAST_WORDS = 8
LEAST_EXACT = 4
LEAST_ANSWER = 4

_SLOTS = 1 << 20


class Items:
    """Benchmark items as word numbers of their own vocabulary."""

    def __init__(self, ids: list[int], texts: list[str]):
        hashes, first = words(pa.array(texts, pa.string()))
        self.vocabulary, numbers = np.unique(hashes, return_inverse=True)
        kept = [i for i in range(len(ids)) if first[i + 1] - first[i] >= LEAST_WORDS]
        self.ids = np.array([ids[i] for i in kept], dtype=np.int64)
        self.words = [numbers[first[i] : first[i + 1]] for i in kept]
        self.answers = [_last_sentence(texts[i]) for i in kept]
        self.short: dict[int, dict[int, list[int]]] = {}
        for i in np.flatnonzero((np.diff(first) > 0) & (np.diff(first) < LEAST_WORDS)):
            own = hashes[first[i] : first[i + 1]]
            self.short.setdefault(len(own), {}).setdefault(int(shingles(own, len(own))[0]), []).append(ids[i])
        self._slots = np.zeros(_SLOTS, dtype=np.int32)
        self._slots[self.vocabulary >> np.uint64(44)] = np.arange(1, len(self.vocabulary) + 1)

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Word numbers, and -1 for words that no item has."""
        if not len(self.vocabulary):
            return np.full(len(hashes), -1)
        maybe = np.flatnonzero(self._slots[hashes >> np.uint64(44)])
        at = np.minimum(np.searchsorted(self.vocabulary, hashes[maybe]), len(self.vocabulary) - 1)
        found = np.full(len(hashes), -1, dtype=np.int64)
        found[maybe] = np.where(self.vocabulary[at] == hashes[maybe], at, -1)
        return found

    def reach(self, directions: np.ndarray) -> np.ndarray:
        """The product of the items' Gram matrix with directions over the vocabulary."""
        out = np.zeros_like(directions)
        for own in self.words:
            np.add.at(out, own, directions[own].sum(axis=0))
        return out

    def verbatim(self, hashes: np.ndarray) -> set[int]:
        """Ids of the short items that a text of these words holds word for word."""
        found = set()
        for size, known in self.short.items():
            if len(hashes) == size or len(hashes) > size >= LEAST_EXACT:
                runs = shingles(hashes, size)
                for run in runs[np.isin(runs, np.array(list(known), dtype=np.uint64))].tolist():
                    found.update(known[run])
        return found


def _last_sentence(text: str) -> int:
    """Number of words in the last sentence, 0 if it is too short to tell anything."""
    parts = [p for p in text.replace("\n", " ").replace(". ", ".\n").split("\n") if p.strip()]
    length = len(parts[-1].split()) if parts else 0
    return length if length >= LEAST_ANSWER else 0


def _rows(values: np.ndarray, first: np.ndarray, width: int) -> np.ndarray:
    """The values of each part in rows of ``width``; a part's last row is filled up with -1.

    Part ``i`` has the values ``values[first[i]:first[i + 1]]``.
    """
    sizes = np.diff(first)
    rows = -(-sizes // width)
    start = (np.cumsum(rows) - rows) * width
    laid = np.full(int(rows.sum()) * width, -1, dtype=np.int64)
    laid[np.arange(len(values)) + np.repeat(start - first[:-1], sizes)] = values
    return laid.reshape(-1, width)


def _row_sums(vectors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """For each row of vector numbers the sum of these vectors, and a last row of zeros.

    The last vector, which -1 names, is zero too.
    """
    sums = np.zeros((len(rows) + 1, vectors.shape[1]), dtype=np.float32)
    for column in np.ascontiguousarray(rows.T):
        sums[:-1] += vectors.take(column, axis=0, mode="wrap")
    return sums


def _passages(steps: np.ndarray) -> np.ndarray:
    """Latent sums of all passages of one text, one every ``STRIDE`` words, from those of its steps."""
    sums = np.concatenate((steps, np.zeros_like(steps, shape=(PASSAGE // STRIDE, steps.shape[1]))))
    return sum(sums[i : len(steps) + i] for i in range(PASSAGE // STRIDE))


def _frequencies(items: Items) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per task: how many texts hold each word; word -1 stands for all texts."""
    size = len(items.vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, often = 0, np.zeros(size, dtype=np.int64)
        for batch in batches:
            total += batch.num_rows
            for lo, hi in slices(batch.column(0)):
                hashes, first = words(batch.column(0).slice(lo, hi - lo))
                numbers = items.numbers(hashes)
                known = np.flatnonzero(numbers >= 0)
                row = np.searchsorted(first, known, side="right") - 1
                often += np.bincount(np.unique(row * size + numbers[known]) % max(size, 1), minlength=size)
        at = np.flatnonzero(often)
        yield pa.RecordBatch.from_arrays([pa.array([-1, *at], pa.int64()), pa.array([total, *often[at]], pa.int64())], names=["word", "n"])

    return count


def _leading(reach: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """The ``LATENT`` leading singular directions of a matrix known by its product with random ``directions``.

    The matrix is symmetric without negative eigenvalues, so this one product
    is enough (the Nystrom form of the randomised decomposition).
    """
    shift = 1e-5 * float(np.linalg.norm(reach)) + 1e-12
    raised = reach.astype(np.float64) + shift * directions
    inner = directions.T.astype(np.float64) @ raised
    values, vectors = np.linalg.eigh((inner + inner.T) / 2)
    root = vectors / np.sqrt(np.maximum(values, 1e-9 * values[-1]))
    return np.linalg.svd(raised @ root, full_matrices=False)[0][:, :LATENT]


def _fitter(items: Items, directions: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per task: the product of the passages' Gram matrix with the random directions."""
    known = np.concatenate((directions, np.zeros_like(directions, shape=(1, directions.shape[1]))))  # the last row takes unknown words

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reach = np.zeros(directions.shape)
        for batch in batches:
            for lo, hi in slices(batch.column(0)):
                hashes, first = words(batch.column(0).slice(lo, hi - lo))
                passages = _rows(items.numbers(hashes), first, PASSAGE)
                at = np.flatnonzero(passages >= 0)
                at = at[np.argsort(passages.ravel()[at].astype(np.int32), kind="stable")]
                if len(at):
                    word = passages.ravel()[at]
                    starts = np.flatnonzero(np.diff(word, prepend=-1))
                    held = _rows(at // PASSAGE, np.append(starts, len(at)), STRIDE)
                    parts = np.diff(starts, append=len(at))
                    parts = np.cumsum(-(-parts // STRIDE)) - -(-parts // STRIDE)
                    reach[word[starts]] += np.add.reduceat(_row_sums(_row_sums(known, passages), held)[:-1], parts, axis=0)
        yield _matrix(reach)

    return fit


def _matrix(values: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([values.tobytes()], pa.binary())], names=["reach"])


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of all matrices of a task."""
    total = None
    for batch in batches:
        for held in batch.column(0):
            one = np.frombuffer(held.as_buffer(), np.float64)
            total = one if total is None else total + one
    if total is not None:
        yield _matrix(total)


def latent_space(texts: DataFrame, items: Items) -> np.ndarray:
    """Latent vectors of the vocabulary, scaled by inverse document frequency.

    ``texts`` has the column ``text``. What reaches the driver is one count a
    word and ``FIT_SUMS`` matrices of vocabulary by ``LATENT``.
    """
    counts = texts.select("text").mapInArrow(_frequencies(items), "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")).toPandas()
    often = dict(zip(counts["word"], counts["n"]))
    total = int(often.get(-1, 0))
    idf = np.array([np.log((total + 1) / (often.get(i, 0) + 1)) + 0.01 for i in range(len(items.vocabulary))], dtype=np.float32)
    directions = np.random.default_rng(0).standard_normal((len(idf), LATENT + SPARE), dtype=np.float32)
    found = texts.select("text").mapInArrow(_fitter(items, directions * idf[:, None]), "reach binary")
    found = found.repartition(FIT_SUMS).mapInArrow(_summed, "reach binary").toArrow()
    reach = sum((np.frombuffer(x, np.float64).reshape(directions.shape) for x in found["reach"].to_pylist()), np.zeros(directions.shape)) * idf[:, None]
    own = items.reach(directions * idf[:, None]) * idf[:, None]
    norms = [max(float(np.linalg.norm(x)), 1e-9) for x in (reach, own)]
    basis = _leading(own / norms[1] + 0.1 * reach / norms[0], directions)
    return (basis * idf[:, None]).astype(np.float32)


def common_subsequence(item: np.ndarray, text: np.ndarray) -> int:
    """Length of the longest common subsequence, one item word per bit."""
    masks: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        masks[word] = masks.get(word, 0) | 1 << i
    full = (1 << len(item)) - 1
    row = full
    for word in text.tolist():
        if word in masks:
            hit = row & masks[word]
            row = ((row + hit) | (row - hit)) & full
    return len(item) - row.bit_count()


def _stretches(start: int, end: int, size: int) -> Iterator[tuple[int, int]]:
    """Parts of a region, each of about two item sizes; any 1.5 item sizes in a row lie in one of them."""
    step = max(size // 2, 1)
    for low in range(start, max(end - 2 * size, start) + step, step):
        yield low, min(low + 2 * size, end)


def _searcher(items: Items, latent: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    queries = np.stack([latent[own].sum(axis=0) for own in items.words]) if items.words else np.empty((0, latent.shape[1]), latent.dtype)
    queries /= np.linalg.norm(queries, axis=1, keepdims=True) + 1e-9
    known = np.concatenate((latent, np.zeros_like(latent, shape=(1, latent.shape[1]))))  # the last row takes unknown words

    seen = np.zeros(len(items.vocabulary) + 1, dtype=bool)  # the last place takes unknown words
    sizes = np.array([len(own) for own in items.words], dtype=np.int64)
    every, begin = np.concatenate([np.empty(0, np.int64), *items.words]), np.cumsum(sizes) - sizes

    def present(numbers: np.ndarray) -> np.ndarray:
        """Which items have enough of their words anywhere in a text for a leak."""
        seen[numbers] = True
        seen[-1] = False
        held = np.add.reduceat(seen[every], begin, dtype=np.int64) if len(every) else sizes
        seen[numbers] = False
        return held >= PARTLY_COVERED * sizes

    def covered(item: int, near: np.ndarray) -> float:
        """The share of an item that is found in order, 0 if too little for a leak."""
        own, answer = items.words[item], items.answers[item]
        seen[near] = True
        present = np.count_nonzero(seen[own])
        seen[near] = False
        if present < PARTLY_COVERED * len(own):
            return 0.0
        share = common_subsequence(own, near) / len(own)
        enough = share >= COVERED or share >= PARTLY_COVERED and answer and common_subsequence(own[-answer:], near) == answer
        return share if enough else 0.0

    def leaks(numbers: np.ndarray, steps: np.ndarray) -> Iterator[tuple[int, float]]:
        passages = _passages(steps)
        cosines = passages @ queries.T
        close = cosines >= COSINE * (np.sqrt(np.einsum("ij,ij->i", passages, passages))[:, None] + 1e-9)
        for item in np.flatnonzero(close.any(axis=0) & present(numbers)):
            size = len(items.words[item])
            at = np.flatnonzero(close[:, item]) * STRIDE
            best = 0.0
            for group in np.split(at, np.flatnonzero(np.diff(at) > PASSAGE) + 1):
                start, end = max(0, group[0] - size), min(group[-1] + PASSAGE + size, len(numbers))
                # No stretch covers more than the whole region does.
                if covered(item, numbers[start:end]) > best:
                    best = max(best, *(covered(item, numbers[low:high]) for low, high in _stretches(start, end, size)))
            if best:
                yield int(items.ids[item]), best

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for lo, hi in slices(batch.column(1)):
                hashes, first = words(batch.column(1).slice(lo, hi - lo))
                numbers = items.numbers(hashes)
                steps = _row_sums(known, _rows(numbers, first, STRIDE))
                step = np.append(0, np.cumsum(-(-np.diff(first) // STRIDE)))
                for i in range(hi - lo):
                    own = slice(first[i], first[i + 1])
                    verbatim = [(item, 1.0) for item in sorted(items.verbatim(hashes[own]))]
                    for leak in chain(verbatim, leaks(numbers[own], steps[step[i] : step[i + 1]])):
                        rows.append(lo + i)
                        found.append(leak)
            item, covered = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), pa.array(item, pa.int64()), pa.array(covered, pa.float64())], names=["row", "item_id", "covered"])

    return search


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents that contain a benchmark item, nearly or exactly: id, ``item_id``, ``covered``.

    ``covered`` is the share of the item's words found in order. Documents
    without a leak have no row. Items without words are in no document, and null
    texts leak nothing.
    """
    rows = docs.select(F.col(id_col).alias("row"), F.col(text_col).alias("text"))
    schema = f"row {rows.schema['row'].dataType.simpleString()}, item_id bigint, covered double"
    found = docs.sparkSession.createDataFrame([], schema)
    asked = benchmark.where("text IS NOT NULL").select("item_id", "text").distinct().orderBy("item_id", "text").toLocalIterator()
    while block := list(islice(asked, BLOCK)):
        items = Items([r.item_id for r in block], [r.text for r in block])
        if items.words or items.short:
            found = found.union(rows.mapInArrow(_searcher(items, latent_space(rows, items)), schema))
    return found.withColumnRenamed("row", id_col)


def without_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without a leak, unchanged."""
    return docs.join(benchmark_leaks(docs, benchmark, id_col, text_col).select(id_col).distinct(), id_col, "left_anti").select(*docs.columns)
