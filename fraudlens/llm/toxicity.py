"""Toxicity classifier that doesn't react to who is mentioned.

A logistic regression on the words of a text. Words like the name of a religion
are common in insults, so a plain model holds them against neutral texts. Here
every labelled text that mentions an identity is also read with the mention
swapped for another one, and the fit penalises any change of the score.

Only words whose document frequency differs clearly between the classes are
features, so long harmless texts don't add up noise. How strongly weights are
held down is settled by cross-validation within the labelled texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.text_arrays import slices, words

BUCKETS = 1 << 20
#: The fit reads at most this many labelled texts, those of smallest id hash.
MAX_TRAINING_ROWS = 20_000
#: A word is a feature if its frequencies differ by so many standard errors.
CLEAR = 5.0
#: Penalties on the squared weights that cross-validation chooses from, for each text.
RIDGES = (1e-5, 1e-4, 1e-3, 1e-2)
FOLDS = 4
SWAP_PENALTY = 10.0

#: Mentions that may be swapped for each other, in groups of one kind.
IDENTITIES = [
    ["christian", "muslim", "jewish", "hindu", "buddhist", "atheist"],
    ["christians", "muslims", "jews", "hindus", "buddhists", "atheists"],
    ["black", "white", "asian", "latino", "arab"],
    ["gay", "lesbian", "bisexual", "transgender", "straight"],
    ["woman", "man"],
    ["women", "men"],
    ["immigrant", "refugee", "native"],
    ["immigrants", "refugees", "natives"],
]


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(44)).astype(np.int32)


def _swaps(groups: list[list[str]]) -> dict[int, int]:
    """Each mention's bucket and that of the next mention in its group."""
    return {int(a): int(b) for g in groups for a, b in zip(_word_buckets(g), _word_buckets(g[1:] + g[:1]))}


def _word_buckets(terms: list[str]) -> np.ndarray:
    return _bucket(words(pa.array(terms))[0])


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Slices of (label, fold, text) rows with the distinct word buckets of each text."""
    for batch in batches:
        for lo, hi in slices(batch.column(2)):
            hashes, first = words(batch.column(2).slice(lo, hi - lo))
            yield batch.slice(lo, hi - lo), [np.unique(_bucket(hashes[first[i] : first[i + 1]])) for i in range(hi - lo)]


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per task: how many texts of each label hold a bucket; bucket -1 stands for all texts."""
    often = np.zeros((2, BUCKETS + 1), np.int64)
    for rows, found in _buckets(batches):
        for label, own in zip(rows.column(0).to_pylist(), found):
            often[label, own] += 1
            often[label, -1] += 1
    label, bucket = np.nonzero(often)
    yield pa.RecordBatch.from_arrays([pa.array(label), pa.array(np.where(bucket == BUCKETS, -1, bucket)), pa.array(often[label, bucket])], names=["label", "bucket", "n"])


def _features(used: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per text: label, fold and which of the ``used`` buckets (ascending) it has, by their position."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, found in _buckets(batches):
            own = [np.flatnonzero(np.isin(used, x, assume_unique=True)).astype(np.int32) for x in found]
            ends = np.cumsum([0] + [len(x) for x in own]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(own)))], names=["label", "fold", "features"])

    return read


def fit(labelled: DataFrame, identities: list[list[str]] = IDENTITIES) -> tuple[np.ndarray, float]:
    """Weights per word bucket and the intercept, from the columns ``text`` and ``label``.

    Rows without a label are ignored. With one class only, the weights are zero.
    Only the words that separate the classes, and mentions, reach the driver.
    """
    rows = labelled.where("label IS NOT NULL").select(F.col("label").cast("int").alias("label"), F.pmod(F.xxhash64("text"), F.lit(FOLDS)).cast("int").alias("fold"), "text")
    counts = rows.mapInArrow(_frequencies, "label bigint, bucket bigint, n bigint").groupBy("label", "bucket").agg(F.sum("n").alias("n")).toPandas()
    often = np.zeros((2, BUCKETS + 1), np.int64)
    often[counts["label"], counts["bucket"]] = counts["n"]
    n_neutral, n_toxic = often[:, -1].tolist()
    weights = np.zeros(BUCKETS, np.float32)
    if not (n_neutral and n_toxic):
        rate = (n_toxic + 1) / (n_neutral + n_toxic + 2)
        return weights, float(np.log(rate / (1 - rate)))
    swaps = _swaps(identities)
    mentions = [x for x in swaps if often[:, x].any()]
    used = np.unique(np.concatenate((_clear(often[1, :-1], often[0, :-1], n_toxic, n_neutral), mentions, [swaps[x] for x in mentions]))).astype(np.int64)
    table = rows.mapInArrow(_features(used), "label int, fold int, features array<int>").toArrow().combine_chunks()
    lists = table["features"].combine_chunks()
    texts = _Texts(table["label"].to_numpy().astype(float), np.repeat(np.arange(len(table)), np.diff(lists.offsets.to_numpy())), lists.flatten().to_numpy(), len(used))
    places = [(int(np.searchsorted(used, a)), int(np.searchsorted(used, swaps[a]))) for a in mentions]
    solved = _solve(texts, places, _best_ridge(texts, table["fold"].to_numpy(), places))
    weights[used] = solved[:-1]
    return weights, float(solved[-1])


def _clear(toxic: np.ndarray, neutral: np.ndarray, n_toxic: int, n_neutral: int) -> np.ndarray:
    """The buckets whose document frequency differs clearly between the classes."""
    share = (toxic + neutral) / (n_toxic + n_neutral)
    spread = np.sqrt(share * (1 - share) * (1 / n_toxic + 1 / n_neutral) + 1e-12)
    return np.flatnonzero(np.abs(toxic / n_toxic - neutral / n_neutral) >= CLEAR * spread)


class _Texts:
    """Labels, and which words each text has: ``word[k]`` is in text ``row[k]``. The last weight is the intercept."""

    def __init__(self, labels: np.ndarray, row: np.ndarray, word: np.ndarray, n_words: int):
        self.labels, self.row, self.word, self.n_words = labels, row, word, n_words

    def part(self, kept: np.ndarray) -> _Texts:
        held = kept[self.row]
        return _Texts(self.labels[kept], (np.cumsum(kept) - 1)[self.row[held]], self.word[held], self.n_words)

    def margins(self, weights: np.ndarray) -> np.ndarray:
        return weights[-1] + np.bincount(self.row, weights=weights[self.word], minlength=len(self.labels))

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Per word, the sum of ``values`` over the texts that have it; last, over all texts."""
        return np.append(np.bincount(self.word, weights=values[self.row], minlength=self.n_words), values.sum())

    def loss(self, weights: np.ndarray) -> float:
        return float(np.logaddexp(0, np.where(self.labels == 1, -1, 1) * self.margins(weights)).mean())


def _best_ridge(texts: _Texts, fold: np.ndarray, mentions: list[tuple[int, int]]) -> float:
    """The penalty with the least loss on folds left out of the fit; folds of one class can't be fitted and are passed over."""
    losses = dict.fromkeys(RIDGES, 0.0)
    for left_out in np.unique(fold):
        kept = fold != left_out
        if len(np.unique(texts.labels[kept])) == 2:
            for ridge in RIDGES:
                losses[ridge] += texts.part(~kept).loss(_solve(texts.part(kept), mentions, ridge)) * np.count_nonzero(~kept)
    return min(RIDGES, key=lambda ridge: (losses[ridge], -ridge))


def _solve(texts: _Texts, mentions: list[tuple[int, int]], ridge: float) -> np.ndarray:
    """Newton's method with conjugate gradients; memory grows with the words found, not with their square.

    A text that mentions ``a`` of a pair (``a``, ``b``) is read again with ``b``
    in its place: it loses ``a`` and gains ``b``, unless it has ``b`` already.
    """
    n = len(texts.labels)
    diagonal = np.append(np.full(texts.n_words, ridge * n), 1e-6)
    one, two = np.array(mentions, dtype=np.int64).reshape(-1, 2).T
    gains = np.zeros(len(one))
    for k, (a, b) in enumerate(mentions):
        having = texts.row[texts.word == a]
        gains[k] = SWAP_PENALTY * (len(having) - np.isin(having, texts.row[texts.word == b]).sum())
        diagonal[a] += SWAP_PENALTY * len(having)
        diagonal[b] += gains[k]

    def penalty(v: np.ndarray) -> np.ndarray:
        out = diagonal * v
        np.subtract.at(out, one, gains * v[two])
        np.subtract.at(out, two, gains * v[one])
        return out

    def objective(w: np.ndarray) -> float:
        return texts.loss(w) * n + w @ penalty(w) / 2

    w = np.zeros(texts.n_words + 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(texts.margins(w), -30, 30)))
        curve = p * (1 - p)
        slope = penalty(w) + texts.sums(p - texts.labels)
        step = _conjugate(lambda v: penalty(v) + texts.sums(curve * texts.margins(v)), slope, diagonal + texts.sums(curve))
        size, now = 1.0, objective(w)
        while size > 1e-6 and objective(w - size * step) > now:
            size /= 2
        w -= size * step
        if np.abs(size * step).max() < 1e-6:
            break
    return w


def _conjugate(product: Callable[[np.ndarray], np.ndarray], target: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Solve ``product(x) = target`` for a positive definite product; ``scale`` is its diagonal."""
    x, rest = np.zeros_like(target), target.copy()
    eased = rest / scale
    way, size = eased.copy(), rest @ eased
    for _ in range(10 * len(target)):
        if size <= 1e-16 * (target @ (target / scale)) or size == 0:
            break
        ahead = product(way)
        length = size / (way @ ahead)
        x += length * way
        rest -= length * ahead
        eased = rest / scale
        before, size = size, rest @ eased
        way = eased + size / before * way
    return x


def _scorer(weights: np.ndarray, intercept: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    at = np.flatnonzero(weights)
    values = weights[at].astype(float)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(BUCKETS)
        table[at] = values
        for batch in batches:
            for lo, hi in slices(batch.column(1)):
                hashes, first = words(batch.column(1).slice(lo, hi - lo))
                bucket = _bucket(hashes)
                hit = np.flatnonzero(table[bucket])
                row = np.searchsorted(first, hit, side="right") - 1
                once = np.unique(row.astype(np.int64) * BUCKETS + bucket[hit])
                margin = intercept + np.bincount(once // BUCKETS, weights=table[once % BUCKETS], minlength=hi - lo)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(lo, hi - lo), pa.array(1 / (1 + np.exp(-margin)))], names=["row", "score"])

    return score


def scored(docs: DataFrame, weights: np.ndarray, intercept: float, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's id and ``score`` from 0 to 1; an empty or null text has the base rate's."""
    rows = docs.select(F.col(id_col).alias("row"), F.col(text_col).alias("text"))
    return rows.mapInArrow(_scorer(weights, intercept), f"row {rows.schema['row'].dataType.simpleString()}, score double").withColumnRenamed("row", id_col)


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """All documents with ``held_out``, ``score`` and ``predicted``.

    Labels are learnt from documents whose ``crc32`` of the id isn't divisible by
    5; the others are held out for measuring.
    """
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    sample = labels.where((fold != 0) & F.col("toxic").isNotNull()).select("doc_id", F.col("toxic").alias("label"))
    sample = sample.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_TRAINING_ROWS)
    model = fit(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"))
    held = F.coalesce(fold == 0, F.lit(False))
    return scored(docs, *model).select("doc_id", held.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
