"""N-gram Jaccard join by a token-group matrix.

Documents link when the sets of their five-word shingles have a Jaccard
similarity of 0.8 or more. Comparing all pairs is out of the question, so:

1. Equal sets collapse into one node, whatever the number of copies. Nodes that
   share next to nothing with any other node are done.
2. Nodes that share a band of minimal hashes are compared with one node of that
   band, chosen at random. Verified links make the *groups* of similar
   documents; inside a group nothing more needs comparing.
3. A *matrix* of (token, group) holds each group's token union. A node asks
   only about its rarest tokens, and only groups other than its own.
4. One random member of each group found is compared first, which joins most
   groups that belong together.
5. For each group still apart, the overlap of the node's tokens with the group's
   union bounds the similarity to every member. Only groups whose bound
   reaches the threshold are opened, and their members are compared exactly.

The matrix holds, of each node, the ``SKETCH`` smallest shingle hashes (all of
them in a short text). Two nodes that link share at least ``least_shared`` of
these but for a chance of ``CHANCE``, so the bound loses no link in practice;
short texts have no such chance at all. The more of a text its sketch holds, the
less is left to chance and the more the two must share. Step 1 looks at the
``PROBE`` smallest hashes in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.links import components, written
from fraudlens.llm.text_arrays import mix, shingle_sets

WIDTH = 5
PERCENT = 80
SKETCH = 256
PROBE = 16
CHANCE = 1e-9
BANDS = 8
BINS = 32
GROUP_SIZE = 64
STEPS = 16


@cache
def least_shared(size: int = SKETCH, percent: int = PERCENT, chance: float = CHANCE, population: int | None = None) -> int:
    """Hashes that the sketches of two linked sets share, but for ``chance``.

    A sketch is a draw of ``size`` hashes, without replacement, from the
    ``population``; without one, from a set of any size.
    """
    p, tail = percent / 100, 0.0
    common, draws = (population * percent // 100, comb(population, size)) if population else (0, 0)
    for k in range(size + 1):
        if population:
            tail += comb(common, k) * comb(population - common, size - k) / draws
        else:
            tail += comb(size, k) * p**k * (1 - p) ** (size - k)
        if tail > chance:
            return k
    return size


def _least_shared(size: int, population: Column, percent: Column | int = PERCENT) -> Column:
    """``least_shared`` for a population larger than ``size``, rounded up to a simple multiple of it.

    ``percent`` lies between the threshold and what two linked sets of equal size share.
    """
    populations = [None, *(-(-size * STEPS // i) for i in range(1, STEPS))]
    least = [[least_shared(size, p, population=n) for n in populations] for p in range(PERCENT, 200 * PERCENT // (100 + PERCENT) + 1)]
    return F.get(F.get(F.lit(least), percent - PERCENT), F.floor(size * STEPS / population).cast("int"))


def _bands(tokens: np.ndarray) -> np.ndarray:
    """Band keys: the smallest hash of each of ``BINS`` bins, ``BINS / BANDS`` to a key."""
    spread = np.sort(mix(tokens ^ np.uint64(0x5851F42D4C957F2D)))
    first = np.searchsorted(spread, np.arange(BINS, dtype=np.uint64) << np.uint64(64 - 5))
    low = spread[first % len(spread)]
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for part in low.reshape(BANDS, -1).T:
        keys = mix(keys * np.uint64(31) + part)
    return keys


def _list(parts: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0] + [len(p) for p in parts]).astype(np.int32)
    flat = np.concatenate(parts) if parts else np.empty(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.astype(np.uint64).view(np.int64)))


def _mark_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, a 128-bit key of the whole set, and its smallest hashes, per text."""
    for batch in batches:
        sizes, marks, probes = [], [], []
        for tokens in shingle_sets(batch.column(1), WIDTH):
            sizes.append(len(tokens))
            marks.append((np.add.reduce(mix(tokens)), np.bitwise_xor.reduce(mix(tokens + np.uint64(1)))))
            probes.append(tokens[:PROBE])
        mark = np.array(marks, dtype=np.uint64).reshape(-1, 2).view(np.int64)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(mark[:, 0]), pa.array(mark[:, 1]), _list(probes)], names=["id", "n", "set_a", "set_b", "probe"])


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, smallest hashes and band keys, per text."""
    for batch in batches:
        sets = list(shingle_sets(batch.column(1), WIDTH))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([len(x) for x in sets], pa.int64()), _list([x[:SKETCH] for x in sets]), _list([_bands(x) for x in sets])], names=["node", "n", "sketch", "bands"])


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        linked = []
        for one, two in zip(shingle_sets(batch.column(2), WIDTH), shingle_sets(batch.column(3), WIDTH)):
            both = len(np.intersect1d(one, two, assume_unique=True))
            linked.append(both > 0 and 100 * both >= PERCENT * (len(one) + len(two) - both))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(linked, pa.bool_()))


def verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) whose whole texts reach the similarity."""
    one = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    two = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(one, "a").join(two, "b").select("a", "b", "text_a", "text_b").mapInArrow(_verify, "a bigint, b bigint")


def _band_pairs(nodes: DataFrame) -> DataFrame:
    """Every node with one random node of each of its bands: a few pairs a node, never all."""
    keys = nodes.select("node", F.explode("bands").alias("key"))
    heads = keys.groupBy("key").agg(F.min_by("node", F.xxhash64("node", "key")).alias("head"), F.min("node").alias("low"), F.max("node").alias("high"))
    heads = heads.where("low != high").select("key", "head")
    return keys.join(heads, "key").where("node != head").select(F.greatest("node", "head").alias("a"), F.least("node", "head").alias("b")).distinct()


def _needed(size: int, smaller: bool = False) -> Column:
    """Hashes of a set's sketch of ``size`` that a linked set's sketch must hold.

    A link needs more of the ``smaller`` of two sets: twice the threshold over
    one plus the threshold, instead of the threshold. The other set can be larger
    by the threshold's inverse.
    """
    exact = F.ceil(F.col("n") * (2 * PERCENT / (100 + PERCENT) if smaller else PERCENT / 100) - 1e-6)
    return F.when(F.col("n") * 100 <= size * PERCENT, exact).otherwise(F.least(exact, _least_shared(size, F.col("n") * 100 / PERCENT))).cast("int")


def _can_link(one: Column, two: Column) -> Column:
    """Whether two nodes (``n``, ``sketch``) may link.

    Sketches that hold whole sets tell for sure. Of larger sets, the sizes tell how
    much of the larger one a link needs, and its sketch holds about as large a part.
    """
    n, larger = one["n"] + two["n"], F.greatest(one["n"], two["n"])
    both = F.size(F.array_intersect(one["sketch"], two["sketch"]))
    whole = (larger <= SKETCH) & ((100 + PERCENT) * both >= PERCENT * n)
    percent = F.floor(100 * PERCENT * n / ((100 + PERCENT) * larger)).cast("int")
    return whole | (larger > SKETCH) & (percent >= PERCENT) & (both >= _least_shared(SKETCH, larger, percent))


def _known_elsewhere(tokens: DataFrame) -> DataFrame:
    """Tokens that more than one group holds, and how often they occur."""
    known = tokens.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("often"))
    return known.where("low != high").select("token", "often")


def _likely(nodes: DataFrame) -> DataFrame:
    """The nodes whose smallest hashes occur in other nodes often enough for a link."""
    tokens = nodes.select("component", "n", F.explode("probe").alias("token"))
    return tokens.join(_known_elsewhere(tokens), "token").groupBy("component", "n").agg(F.count("*").alias("shared")).where(F.col("shared") >= _needed(PROBE)).select(F.col("component").alias("id"))


def _asked(nodes: DataFrame) -> DataFrame:
    """Each node's rarest tokens that other groups have too: ``node``, ``token``, ``smaller``.

    ``nodes`` has ``node``, ``component`` (its group), ``n`` and ``sketch``. Two nodes
    of different groups that link have one of these tokens in common, and it is
    marked ``smaller`` for the one with the smaller set.
    """
    tokens = nodes.select("node", "component", "n", F.explode("sketch").alias("token"))
    shared = tokens.join(_known_elsewhere(tokens), "token").groupBy("node", "n").agg(F.sort_array(F.collect_list(F.struct("often", "token"))).alias("shared"))
    shared = shared.withColumn("spare", F.size("shared") - _needed(SKETCH)).withColumn("spare_smaller", F.size("shared") - _needed(SKETCH, smaller=True))
    places = shared.where("spare >= 0").select("node", "spare_smaller", F.posexplode(F.expr("slice(shared, 1, spare + 1)")).alias("place", "t"))
    return places.select("node", "t.token", F.expr("place <= spare_smaller").alias("smaller"))


def _head_pairs(asked: DataFrame) -> DataFrame:
    """Every node with one random node of another group for each token asked about.

    A large family of copies that differ a little falls into many groups at
    first. These few comparisons a node join them before any group is opened.
    """
    order = F.xxhash64("node", "token")
    heads = asked.groupBy("token").agg(F.min_by("node", order).alias("head"), F.min_by("component", order).alias("other"))
    pairs = asked.join(heads, "token").where("component != other")
    return pairs.select(F.greatest("node", "head").alias("a"), F.least("node", "head").alias("b")).distinct()


def _opened_pairs(nodes: DataFrame, asked: DataFrame) -> DataFrame:
    """Pairs of nodes from different groups that pass the matrix and the overlap bound.

    A group of many members is held as several of about ``GROUP_SIZE``. Of two
    groups the one with fewer members asks.
    """
    sizes = nodes.groupBy("component").agg(F.count("*").alias("members"))
    parted = nodes.join(asked.select("component").distinct(), "component", "left_semi").join(sizes, "component")
    parted = written(parted.withColumn("part", F.expr(f"pmod(xxhash64(node), ceil(members / {GROUP_SIZE}))")), "group-members")
    groups = parted.groupBy("component", "part").agg(F.collect_list(F.struct("node", "n", "sketch")).alias("held"), F.array_distinct(F.flatten(F.collect_list("sketch"))).alias("tokens"))
    asking = asked.join(parted.select("node", "part", "members"), "node")
    matrix = asking.select("token", "smaller", F.col("component").alias("other"), "part", F.col("members").alias("other_members")).distinct()
    apart = "(members < other_members OR members = other_members AND component < other)"
    found = asking.drop("part").withColumnRenamed("smaller", "own").join(matrix, "token").where(f"{apart} AND (own OR smaller)").select("node", "other", "part").distinct()
    return (
        found.join(nodes.select("node", F.struct("n", "sketch").alias("own"), _needed(SKETCH).alias("need")), "node")
        .join(groups.withColumnRenamed("component", "other"), ["other", "part"])
        .where("size(array_intersect(own.sketch, tokens)) >= need")
        .select(F.col("node").alias("a"), F.explode(F.filter("held", lambda m: _can_link(F.col("own"), m))["node"]).alias("b"))
    )


def _grouped(rows: DataFrame, links: DataFrame | None = None, groups: DataFrame | None = None) -> DataFrame:
    """``rows`` with the ``component`` of their ``node``, itself where it has no link."""
    groups = components(links) if groups is None else groups
    return rows.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))


def jaccard_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id that links reach, the document itself
    included. A text of fewer than five words is one shingle; a text without
    words (null, empty, blank) has none and stands alone. Rows that share an id
    are one document for linking and each keep a row. Rows without an id link
    with nothing and have a null component. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    sets = written(texts.mapInArrow(_mark_sets, "id bigint, n bigint, set_a bigint, set_b bigint, probe array<bigint>"), "shingle-sets")
    filled = sets.where("id IS NOT NULL AND n > 0")
    first = filled.groupBy("set_a", "set_b", "n").agg(F.min("id").alias("component"))
    members = filled.join(first, ["set_a", "set_b", "n"])
    copies = members.where("id != component").select(F.col("id").alias("a"), F.col("component").alias("b"))
    texts = written(texts.join(_likely(members.where("id = component")), "id", "left_semi"), "likely-texts")
    nodes = written(texts.mapInArrow(_sketch, "node bigint, n bigint, sketch array<bigint>, bands array<bigint>"), "sketches")
    near = written(verified(_band_pairs(nodes), texts), "near-links")
    nodes = nodes.select("node", "n", "sketch")
    asked = written(_asked(_grouped(nodes, near)), "token-groups")
    near = near.union(written(verified(_head_pairs(_grouped(asked, near)), texts), "near-links"))
    groups = written(components(near), "groups")
    rest = verified(_opened_pairs(_grouped(nodes, groups=groups), written(_grouped(asked, groups=groups), "token-groups")), texts)
    final = components(near.union(rest).union(copies))
    out = sets.select("id", "n").join(final.withColumnRenamed("node", "id"), "id", "left")
    return out.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))
