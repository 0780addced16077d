"""Language identification by Bayesian evidence fusion.

A text's likelihood under each language comes from its byte trigrams, counted
over all labelled documents. It is combined with what the page declares in its
markup and with a prior for its host. The host prior is smoothed up a
hierarchy: host, registered domain, address suffix, corpus. A host seen a
million times speaks for itself; a new one leans on its domain and suffix. All
these tables are grouped counts, so a host with a third of all pages is one row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.links import written
from fraudlens.llm.text_arrays import _LOWER, _binary, slices

BUCKETS = 1 << 16
#: Hosts with a greater share of all rows count as large.
LARGE_HOST = 1 / 1_000
PRIOR_WEIGHT = 10.0
#: Labels that stand before a two-letter country code where names are registered one level deeper.
SECOND_LEVELS = ["ac", "co", "com", "edu", "go", "gob", "gov", "mil", "ne", "net", "nom", "or", "org"]
#: Neighbouring trigrams overlap, so each counts as a third of an observation.
TEXT_WEIGHT = 1 / 3


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all byte trigrams (digits as one) and where each text's begin; a text ends in two blanks."""
    data, begin = _binary(texts)
    data = _LOWER[data].astype(np.uint32)
    data[(data >= 48) & (data <= 57)] = 48
    second, third = (np.concatenate((data[ahead:], np.full(ahead, 32, np.uint32)))[: len(data)] for ahead in (1, 2))
    last = begin[1:][np.diff(begin) > 0] - 1
    second[last] = third[last] = third[np.maximum(last - 1, 0)] = 32
    mixed = (data * np.uint32(0x9E3779B1)) ^ (second * np.uint32(0x85EBCA6B)) ^ (third * np.uint32(0xC2B2AE35))
    return (mixed * np.uint32(0x27D4EB2F)) >> np.uint32(16), begin


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for lo, hi in slices(batch.column(1)):
            grams, begin = _grams(batch.column(1).slice(lo, hi - lo))
            for i, language in enumerate(batch.column(0).slice(lo, hi - lo).to_pylist()):
                held = totals.setdefault(language, np.zeros(BUCKETS, np.int64))
                held += np.bincount(grams[begin[i] : begin[i + 1]], minlength=BUCKETS)
    for language, held in totals.items():
        at = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array([language] * len(at), pa.string()), pa.array(at), pa.array(held[at])], names=["language", "gram", "n"])


def text_model(labelled: DataFrame, language_col: str = "lang", text_col: str = "text") -> tuple[list[str], np.ndarray]:
    """Languages and their trigram log-likelihoods, from all labelled texts.

    The model has at most ``BUCKETS`` numbers a language, however large the corpus.
    """
    rows = labelled.where(F.col(language_col).isNotNull()).select(F.col(language_col).alias("language"), F.col(text_col).alias("text"))
    counts = rows.mapInArrow(_count, "language string, gram bigint, n bigint").groupBy("language", "gram").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["language"].unique())
    table = np.ones((len(languages), BUCKETS))
    for i, language in enumerate(languages):
        own = counts[counts["language"] == language]
        table[i, own["gram"]] += own["n"]
    return languages, np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32)


def _scorer(model: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [np.empty((0, len(model)))]
            for lo, hi in slices(batch.column(1)):
                grams, begin = _grams(batch.column(1).slice(lo, hi - lo))
                sums = np.zeros((hi - lo, len(model)))
                for i, row in enumerate(model):
                    total = np.concatenate(([0.0], np.cumsum(row[grams], dtype=np.float64)))
                    sums[:, i] = total[begin[1:]] - total[begin[:-1]]
                parts.append(sums)
            flat = np.concatenate(parts)
            ends = np.arange(0, flat.size + 1, len(model), dtype=np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.ravel()))], names=["row", "likelihood"])

    return score


def visible_text(html: F.Column) -> F.Column:
    """What a reader sees of a page: no scripts, styles, comments or tags."""
    return F.regexp_replace(html, r"(?is)<script\b.*?</script>|<style\b.*?</style>|<!--.*?-->|<[^>]*>", " ")


def page_evidence(pages: DataFrame) -> DataFrame:
    """``page_id``, visible ``text``, ``declared`` language and ``host`` of raw pages."""
    return pages.select(
        "page_id",
        visible_text(F.col("html")).alias("text"),
        F.nullif(F.lower(F.regexp_extract("html", r"(?i)<html[^>]*\blang\s*=\s*[\"']?([a-z]{2,3})", 1)), F.lit("")).alias("declared"),
        F.lower(F.expr("try_parse_url(url, 'HOST')")).alias("host"),
    )


def registered_domain(host: F.Column) -> F.Column:
    """The part of a host name that its owner registered: ``b.org`` of ``a.b.org``, ``b.co.uk`` of ``a.b.co.uk``."""
    found = F.regexp_extract(host, rf"[^.]+\.((?:{'|'.join(SECOND_LEVELS)})\.[a-z][a-z]|[^.]+)$", 0)
    return F.when(found == "", host).otherwise(found)


def _with_host_rates(rows: DataFrame, hosts: DataFrame, n_rows: float) -> DataFrame:
    """``rows`` with their host's rates, null where there is no host.

    At most ``1 / LARGE_HOST`` hosts can hold more than that share of all rows.
    They are broadcast, and the rows of all other hosts are shuffled.
    """
    large = hosts.where(F.col("n_rows") > n_rows * LARGE_HOST).select("host", "host_rates")
    met = rows.join(F.broadcast(large), "host", "left")
    apart = "host IS NOT NULL AND host_rates IS NULL"
    others = met.where(apart).drop("host_rates").join(hosts.select("host", "host_rates"), "host", "left")
    return met.where(f"NOT ({apart})").unionByName(others)


def identified(rows: DataFrame, languages: list[str], model: np.ndarray) -> DataFrame:
    """``rows`` with ``language`` and its ``probability``, text and other evidence combined.

    ``rows`` has ``text``, ``declared`` and ``host``, null where unknown; every
    other column is carried, but for columns named like the two results, which
    these replace. Without any evidence the corpus prior decides. Without any
    language to choose from, both results are null.
    """
    carried = [c for c in rows.columns if c not in ("text", "language", "probability")]
    if not languages:
        return rows.select(*carried, F.lit(None).cast("string").alias("language"), F.lit(None).cast("double").alias("probability"))
    held = rows.select(F.struct(*carried).alias("row"), "text")
    kind = held.schema["row"].dataType.simpleString()
    scored = written(held.mapInArrow(_scorer(model), f"row {kind}, likelihood array<double>"), "language-scores").select("row", "row.declared", "row.host", "likelihood")
    scored = scored.withColumn("guess", F.expr("if(array_min(likelihood) < array_max(likelihood), array_position(likelihood, array_max(likelihood)), NULL)"))
    counts = [F.count_if(F.col("guess") == i + 1).cast("double").alias(f"n{i}") for i in range(len(languages))]
    names = [f"n{i}" for i in range(len(languages))]
    hosts = scored.where("host IS NOT NULL").groupBy("host").agg(F.count("*").alias("n_rows"), *counts)
    hosts = hosts.withColumn("domain", registered_domain(F.col("host"))).withColumn("suffix", F.expr("substring_index(host, '.', -1)"))
    declared = written(scored.groupBy("declared").agg(F.count("*").alias("n_rows"), *counts), "declared-languages")
    *total, n_rows = declared.agg(*[F.coalesce(F.sum(c), F.lit(0.0)) for c in (*names, "n_rows")]).first()
    prior = [(n + 1) / (sum(total) + len(languages)) for n in total]
    rates = F.array(*[F.lit(p) for p in prior])
    for level in ("suffix", "domain", "host"):
        sums = hosts.groupBy(level).agg(*[F.sum(c).alias(f"{level}_{c}") for c in names])
        hosts = hosts.join(sums, level)
        own = [F.col(f"{level}_{c}") for c in names]
        everything = sum(own[1:], own[0])
        rates = F.array(*[(n + PRIOR_WEIGHT * rates[i]) / (everything + PRIOR_WEIGHT) for i, n in enumerate(own)])
        hosts = hosts.withColumn(f"{level}_rates", rates)
        rates = F.col(f"{level}_rates")
    said = declared.where("declared IS NOT NULL").select("declared", F.array(*[(F.col(c) + 0.1) / (total[i] + 1) for i, c in enumerate(names)]).alias("said"))
    found = _with_host_rates(scored, written(hosts.select("host", "host_rates", "n_rows"), "host-rates"), n_rows).join(said, "declared", "left")
    even = F.array(*[F.lit(1.0)] * len(languages))
    found = found.withColumn("host_rates", F.coalesce("host_rates", F.array(*[F.lit(p) for p in prior]))).withColumn("said", F.coalesce("said", even))
    found = found.withColumn("evidence", F.expr(f"transform(likelihood, (l, i) -> l * {TEXT_WEIGHT} + ln(host_rates[i]) + ln(said[i]))"))
    found = found.withColumn("best", F.expr("cast(array_position(evidence, array_max(evidence)) AS int)"))
    share = F.expr("1 / aggregate(evidence, 0D, (a, e) -> a + exp(e - array_max(evidence)))")
    named = F.array(*[F.lit(x) for x in languages])
    return found.select(*[F.col("row")[c].alias(c) for c in carried], F.get(named, F.col("best") - 1).alias("language"), share.alias("probability"))
