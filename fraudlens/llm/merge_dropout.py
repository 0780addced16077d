"""SentencePiece encoding with seeded merge-dropout, and lossless decoding.

A BPE model joins neighbouring pieces, best score first. Here each candidate
merge is skipped with chance ``dropout``, decided by a keyed hash, not by a
random generator: the same seed gives the same pieces on every run and machine.
The key holds the document and the word's place in it, so every occurrence of a
word is drawn anew. A worker keeps how a word is cut for given skips, which are
few. Whatever is skipped, decoding gives the text back exactly: characters
without a piece become bytes, a literal ``U+2581`` too.
"""

from __future__ import annotations

import heapq
import re
from array import array
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import chain, repeat
from math import inf
from operator import add

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudlens.llm.text_arrays import mix, slices

DROPOUT = 0.1
CACHED_WORDS = 900_000
#: Longer words are cut each time they occur.
CACHED_CHARS = 40
#: Candidate merges that one draw covers; if it skips none of them, another draw follows.
REACH = 512

SPACE = "\u2581"
_UNITS = re.compile(r" ?[^ \n]+|[ \n]")
#: Stands for a ``SPACE`` character that the text itself holds; no piece contains it.
_LITERAL = "\0\0"
_MASK = (1 << 64) - 1
_STEP = 0x9E3779B97F4A7C15


class Skips:
    """Which candidate merges of a word are skipped, each with chance ``dropout``.

    A draw is the number of candidates that pass before the next skipped one.
    """

    def __init__(self, dropout: float):
        chance, self.bounds = 1.0, []
        for _ in range(REACH):
            chance *= 1.0 - dropout
            self.bounds.append(-int(chance * (1 << 53)))
        self._bounds = np.array(self.bounds)

    def passed(self, mixed: np.ndarray) -> np.ndarray:
        """The draw of each key that was mixed before."""
        return np.searchsorted(self._bounds, -(mixed >> np.uint64(11)).astype(np.int64))

    def places(self, key: int, end: int) -> Iterator[int]:
        """The skipped ones of ``end`` candidates in order, then a number not below ``end``."""
        at = 0
        while at < end:
            key ^= key >> 30
            key = key * 0xBF58476D1CE4E5B9 & _MASK
            key ^= key >> 27
            key = key * 0x94D049BB133111EB & _MASK
            key ^= key >> 31
            passed = bisect_left(self.bounds, -(key >> 11))
            at += passed
            if passed < REACH:
                yield at
                at += 1
            key = key + _STEP & _MASK
        yield at


class Pieces:
    """The merge table of a SentencePiece BPE model with byte fallback."""

    def __init__(self, model: bytes):
        held = self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = held.get_piece_size()
        self.scores: dict[str, tuple[float, int]] = {}
        self.byte_ids = [0] * 256
        shown = []
        for i in range(size):
            piece = held.id_to_piece(i)
            if held.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                shown.append(bytes([int(piece[3:5], 16)]))
            elif held.is_control(i) or held.is_unknown(i) or held.is_unused(i):
                shown.append(b"")
            else:
                self.scores[piece] = (-held.get_score(i), i)
                shown.append(piece.replace(SPACE, " ").encode())
        self.ranks, self.numbers = ({piece: held[i] for piece, held in self.scores.items()} for i in (0, 1))
        self._sizes = np.array([len(x) for x in shown])
        self._starts = np.cumsum(self._sizes) - self._sizes
        self._bytes = np.frombuffer(b"".join(shown), dtype=np.uint8)

    def cut(self, unit: str, dropout: float, key: int) -> list[int]:
        """Ids of one word with its leading blank, merged best score first."""
        return self.merged(unit, Skips(dropout).places(key & _MASK, 3 * len(unit)))[0]

    def merged(self, unit: str, skips: Iterator[int]) -> tuple[list[int], int]:
        """Ids of one word without the merges of the numbers ``skips``, and how many came up.

        At most three merges come up for each character.
        """
        chars = [_LITERAL if c == SPACE else SPACE if c == " " else c for c in unit]
        seen = (self._merge_short if len(chars) <= CACHED_CHARS else self._merge_long)(chars, skips)
        ids = list(map(self.numbers.get, chars))
        if None not in ids:
            return ids, seen
        ids = []
        for piece in chars:
            if piece in self.numbers:
                ids.append(self.numbers[piece])
            elif piece:
                ids.extend(self.byte_ids[b] for b in (SPACE if piece == _LITERAL else " " if piece == SPACE else piece).encode())
        return ids, seen

    def _merge_short(self, chars: list[str], skips: Iterator[int]) -> int:
        """Merge ``chars`` in place and count the merges that came up.

        The agenda of a short word is a plain list, with a score for each two neighbours.
        """
        score = self.ranks.get
        # The end keeps the list from running empty.
        agenda = [*map(score, map(add, chars, chars[1:]), repeat(inf)), inf]
        last = len(agenda) - 1
        seen, skipped = 0, next(skips)
        while (best := min(agenda)) < inf:
            at = agenda.index(best)
            seen += 1
            if seen > skipped:
                skipped = next(skips)
                agenda[at] = inf
                continue
            chars[at] += chars.pop(at + 1)
            del agenda[at]
            last -= 1
            if at < last:
                agenda[at] = score(chars[at] + chars[at + 1], inf)
            if at:
                agenda[at - 1] = score(chars[at - 1] + chars[at], inf)
        return seen

    def _merge_long(self, chars: list[str], skips: Iterator[int]) -> int:
        """The same with a heap, for words of any length; merged places are left empty."""
        n, scores = len(chars), self.scores
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        agenda = []
        for i in range(n - 1):
            if held := scores.get(joined := chars[i] + chars[i + 1]):
                agenda.append((held[0], i, i + 1, joined))
        heapq.heapify(agenda)
        seen, skipped = 0, next(skips)
        while agenda:
            _, left, right, joined = heapq.heappop(agenda)
            if after[left] != right or chars[left] + chars[right] != joined:
                continue
            seen += 1
            if seen > skipped:
                skipped = next(skips)
                continue
            chars[left], chars[right] = joined, ""
            follower = after[left] = after[right]
            if follower < n:
                before[follower] = left
                if held := scores.get(longer := joined + chars[follower]):
                    heapq.heappush(agenda, (held[0], left, follower, longer))
            leader = before[left]
            if leader >= 0 and (held := scores.get(longer := chars[leader] + joined)):
                heapq.heappush(agenda, (held[0], leader, left, longer))
        return seen

    def decode(self, ids: np.ndarray) -> str:
        """The text that the ids were made from."""
        return self.decode_all(ids)[1:]

    def decode_all(self, ids: np.ndarray) -> str:
        """The texts that the ids of several texts were made from, each after a blank."""
        sizes = self._sizes[ids]
        ends = np.cumsum(sizes)
        at = np.repeat(self._starts[ids] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)
        return self._bytes[at].tobytes().decode()


class _Cuts:
    """Words cut so far. A cut is a word with the merges it was denied, and has a number.

    Most occurrences of a word repeat an earlier cut, so a slice of texts is
    encoded by looking cuts up: first every word without a skip, then, while
    draws still skip merges that come up, each distinct cut and next skip once.
    """

    def __init__(self, pieces: Pieces, dropout: float):
        self.pieces, self.skips = pieces, Skips(dropout)
        self.clear()

    def clear(self) -> None:
        self.made: list[tuple[str, tuple[int, ...]]] = []
        self.ids: list[bytes] = []
        self.seen: list[int] = []
        self.whole: dict[str, int] = {}
        self.further: dict[int, int] = {}

    def _cut(self, unit: str, skips: tuple[int, ...], places: Iterator[int] | None = None) -> int:
        ids, seen = self.pieces.merged(unit, places or iter((*skips, 3 * len(unit))))
        self.made.append((unit, skips))
        self.ids.append(array("i", ids).tobytes())
        self.seen.append(0 if places else seen)
        return len(self.ids) - 1

    def _add_plain(self, units: set[str]) -> None:
        """Cut new words of plain letters by the library's encoder, which skips nothing."""
        plain = [u for u in units if u[0] == " " and len(u) <= CACHED_CHARS and u.isascii() and u[1:].isalpha()]
        for unit, ids in zip(plain, self.pieces.library.encode([u[1:] for u in plain], num_threads=1)):
            self.whole[unit] = len(self.ids)
            self.made.append((unit, ()))
            self.ids.append(array("i", ids).tobytes())
            # Each merge leaves one piece less than there were letters.
            self.seen.append(len(unit) - len(ids))

    def _first(self, unit: str) -> int:
        """The number of a short word's cut without skips; -1 for a long one, which is cut each time."""
        if len(unit) > CACHED_CHARS:
            return -1
        self.whole[unit] = found = self._cut(unit, ())
        return found

    def _next(self, code: int) -> int:
        """The number of a cut that is denied one more merge."""
        unit, skips = self.made[code // REACH]
        self.further[code] = found = self._cut(unit, (*skips, code % REACH))
        return found

    def texts(self, texts: list[str], keys: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and how many each has; ``keys`` stand for the documents."""
        if len(self.ids) > CACHED_WORDS:
            self.clear()
        units = [_UNITS.findall(" " + t) if t else [] for t in texts]
        sizes = np.array([len(u) for u in units])
        units = list(chain.from_iterable(units))
        place = np.arange(1, len(units) + 1, dtype=np.uint64) - np.repeat(np.cumsum(sizes) - sizes, sizes).astype(np.uint64)
        own = place * np.uint64(_STEP) ^ np.repeat(mix(np.array([k & _MASK for k in keys], dtype=np.uint64)), sizes)

        whole = self.whole
        self._add_plain(set(units).difference(whole))
        cut = np.array([found if (found := whole.get(u)) is not None else self._first(u) for u in units], dtype=np.int64)
        for i in np.flatnonzero(cut < 0):
            cut[i] = self._cut(units[i], (), self.skips.places(int(own[i]), 3 * len(units[i])))
        # An occurrence stays open while its next skip comes before the last merge of its cut.
        opened, at = np.arange(len(units)), np.zeros(len(units), dtype=np.int64)
        while len(opened):
            own = mix(own)
            at = at + self.skips.passed(own)
            more = at < np.array(self.seen)[cut[opened]]
            opened, at, own = opened[more], at[more], own[more]
            codes, which = np.unique(cut[opened] * REACH + at, return_inverse=True)
            further = self.further
            cut[opened] = np.array([found if (found := further.get(c)) is not None else self._next(c) for c in codes.tolist()], dtype=np.int64)[which]
            at, own = at + 1, own + np.uint64(_STEP)

        used, which = np.unique(cut, return_inverse=True)
        held = [self.ids[i] for i in used.tolist()]
        lengths = np.array([len(x) // 4 for x in held], dtype=np.int64)
        starts, taken = np.cumsum(lengths) - lengths, lengths[which]
        ends = np.cumsum(taken)
        ids = np.frombuffer(b"".join(held), dtype=np.int32)[np.repeat(starts[which] - ends + taken, taken) + np.arange(ends[-1] if len(ends) else 0)]
        return ids, np.diff(np.concatenate(([0], ends))[np.concatenate(([0], np.cumsum(sizes)))])


def _encoder(model: bytes, dropout: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(model)
        cuts = _Cuts(pieces, dropout)
        for batch in batches:
            for lo, hi in slices(batch.column(2)):
                keys = batch.column(1).slice(lo, hi - lo).to_pylist()
                texts = [t or "" for t in batch.column(2).slice(lo, hi - lo).to_pylist()]
                ids, counts = cuts.texts(texts, keys)
                ends = np.concatenate(([0], np.cumsum(counts)))
                same = [True] * len(texts)
                if pieces.decode_all(ids) != "".join(" " + t for t in texts if t):
                    same = [pieces.decode(ids[a:b]) == t for a, b, t in zip(ends, ends[1:], texts)]
                lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(lo, hi - lo), lists, pa.array(same)], names=["row", "pieces", "lossless"])

    return encode


def decoded(rows: DataFrame, model: bytes, pieces_col: str = "pieces", text_col: str = "text") -> DataFrame:
    """``rows`` with the text that each row's pieces were made from as ``text_col``.

    A row without pieces gets an empty text, and one whose pieces are NULL a
    NULL. Other columns are kept; one named ``text_col`` is replaced.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(model)
        for batch in batches:
            texts = [None if ids.values is None else pieces.decode(ids.values.to_numpy()) for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["row", "text"])

    held = rows.select(F.struct(*[c for c in rows.columns if c != text_col]).alias("row"), F.col(pieces_col).alias("pieces"))
    found = held.mapInArrow(decode, T.StructType([held.schema["row"], T.StructField("text", T.StringType())]))
    return found.select("row.*", F.col("text").alias(text_col))


def encoded(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text", dropout: float = DROPOUT, seed: int = 0) -> DataFrame:
    """One row per document: its id, ``n_pieces``, ``pieces`` and ``lossless``.

    ``model`` is the content of a SentencePiece BPE model file. ``lossless``
    says that decoding the pieces gave the text back. A null or empty text has
    no pieces.
    """
    rows = docs.select(F.col(id_col).alias("row"), F.xxhash64(F.col(id_col), F.lit(seed)).alias("key"), F.col(text_col).alias("text"))
    kind = rows.schema["row"].dataType.simpleString()
    out = rows.mapInArrow(_encoder(model, dropout), f"row {kind}, pieces array<int>, lossless boolean")
    return out.select(F.col("row").alias(id_col), F.size("pieces").cast("bigint").alias("n_pieces"), "pieces", "lossless")
