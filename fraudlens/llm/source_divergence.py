"""How far the sources of a language differ in the words they use.

Terms are runs of letters and of all characters beyond ASCII, with A-Z as a-z.
One pass over a text's bytes lowers letters and blanks everything else, and a
counter per document gives how often each term occurs. Counters of one source
are merged inside the task up to a fixed size, so few rows leave it.

A term's share in a group is smoothed and kept as a whole number of billionths,
``1 + floor(10**9 * (count + 2) / (all counts + 2 * terms))``, and two shares p
and q differ by ``floor((p - q)**2 / (p + q))``. All arithmetic is exact.

Most terms are missing in most sources, where they have the source's base
share. Sums over all terms therefore start from two bases and are corrected
where a source, or both, hold a term; missing terms are never laid out.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.links import written

MIN_DOCS = 10
TOP_TERMS = 10

PART_BYTES = 1 << 20
HELD_COUNTS = 1_000_000

_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def term_counts(text: str) -> Counter:
    """How often each term occurs in a text; terms are UTF-8 bytes."""
    plain = text.encode().translate(_LETTERS)
    found: Counter = Counter()
    at = 0
    while at < len(plain):
        cut = plain.find(b" ", at + PART_BYTES)
        end = cut if cut >= 0 else len(plain)
        found.update(plain[at:end].split())
        at = end
    return found


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents per language, source and term, merged over many documents."""
    uses: dict[tuple, Counter] = defaultdict(Counter)
    docs: dict[tuple, Counter] = defaultdict(Counter)
    held = 0
    for batch in batches:
        for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
            found = term_counts(text)
            uses[lang, source].update(found)
            docs[lang, source].update(found.keys())
            held += len(found)
            if held > HELD_COUNTS:
                yield from _rows(uses, docs)
                held = 0
    yield from _rows(uses, docs)


def _rows(uses: dict, docs: dict) -> Iterator[pa.RecordBatch]:
    for (lang, source), found in uses.items():
        n = len(found)
        columns = [pa.repeat(lang, n), pa.repeat(source, n), pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())]
        yield pa.RecordBatch.from_arrays([*columns, pa.array([docs[lang, source][t] for t in found], pa.int64())], names=["lang", "source", "term", "n", "docs"])
    uses.clear()
    docs.clear()


def share(n: str, total: str) -> str:
    """SQL for the smoothed share of a term with ``n`` of ``total`` occurrences, in billionths."""
    return f"1 + CAST({n} + 2 AS DECIMAL(20, 0)) * 1000000000 DIV nullif({total} + 2 * terms, 0)"


def gap(p: str, q: str) -> str:
    """SQL for the difference of two shares."""
    return f"(({p} - {q}) * ({p} - {q}) DIV ({p} + {q}))"


def kept_terms(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """Terms in at least ``min_docs`` documents of a language: ``lang``, ``term``, ``lang_n`` and the ``sources`` with their ``n``."""
    counts = docs.mapInArrow(_counted, "lang string, source string, term string, n bigint, docs bigint")
    counts = counts.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    terms = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("sources"))
    return terms.where(F.col("docs") >= min_docs).drop("docs")


def source_divergence(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source", min_docs: int = MIN_DOCS, top: int = TOP_TERMS) -> DataFrame:
    """Differences between the sources of each language, and the terms that mark a source.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``. Part
    ``pair`` has a row for every other source of the language with the sum of
    differences over all kept terms. Part ``term`` has the source's ``top``
    terms that are more frequent there than in the language. Ranks run by
    falling value, ties by item.

    Null texts, languages and sources count as empty strings. Repeated rows
    count each time. A source without terms has pair rows too; where a language
    keeps no term, they are 0. No documents give no rows.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    kept = written(kept_terms(docs, min_docs), "kept-terms")
    long = kept.select("lang", "term", "lang_n", F.inline("sources"))

    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    totals = long.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = groups.na.fill(0, ["total", "terms", "lang_total"]).withColumn("base", F.expr(share("0", "total")))
    groups = written(groups.repartition("lang", "source"), "source-totals")

    cells = long.join(groups, ["lang", "source"]).select("lang", "source", "term", "base", F.expr(share("n", "total")).alias("p"), F.expr(share("lang_n", "lang_total")).alias("q"))
    cells = written(cells, "term-shares")
    marking = cells.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr(gap("p", "q")).alias("value"))
    result = pair_differences(groups, cells).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    rank = F.expr("row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, item)")
    return result.withColumn("rank", rank).union(marking.withColumn("rank", rank).where(F.col("rank") <= top))


def pair_differences(groups: DataFrame, cells: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``item`` (another source) and ``value``, summed over all kept terms."""
    other = groups.select("lang", F.col("source").alias("item"), F.col("base").alias("item_base"))
    pairs = groups.join(other, "lang").where("source != item")
    bases = pairs.where("source < item").select("lang", "source", "item", F.expr(f"coalesce(terms * {gap('base', 'item_base')}, 0L)").alias("value"))

    # Terms that one source holds, against the other's base share; equal shares are counted once.
    alike = cells.groupBy("lang", "source", "p").agg(F.count("*").alias("n"))
    held = alike.join(pairs, ["lang", "source"])
    held = held.select("lang", F.least("source", "item"), F.greatest("source", "item"), F.expr(f"n * ({gap('p', 'item_base')} - {gap('base', 'item_base')})"))

    # Terms that both hold: take back what the two lines above count for them.
    a, b = cells.alias("a"), cells.alias("b")
    both = a.join(b, ["lang", "term"]).where("a.source < b.source")
    both = both.select("lang", "a.source", "b.source", F.expr(f"{gap('a.p', 'b.p')} - {gap('a.p', 'b.base')} - {gap('a.base', 'b.p')} + {gap('a.base', 'b.base')}"))

    sums = [part.toDF("lang", "source", "item", "value").groupBy("lang", "source", "item").agg(F.sum("value").alias("value")) for part in (held, both)]
    total = bases.union(sums[0]).union(sums[1]).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    return total.select("lang", "value", F.inline(F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item")))))
