"""Quality rules for documents, with verdicts on whole hosts.

Each text is measured with column expressions only. A document that is too
short or mostly repeats itself fails on its own. Beyond that, the share of
documents that break any rule is taken per host and shrunk towards the corpus
mean by an empirical beta prior, so a host with three documents isn't judged on
three documents. A host whose shrunk rate reaches ``HOST_LIMIT`` is rejected
with everything on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.links import written

MIN_WORDS = 50
REPEAT_PERCENT = 50
SYMBOLS_PER_WORD = 0.3
DUP_LINE_PERCENT = 30
HOST_LIMIT = 0.5

BLANK = r"[\\x20\\x09-\\x0D]"


def with_measures(docs: DataFrame, text_col: str = "text", host_col: str = "source") -> DataFrame:
    """``docs`` as the struct ``row``, with ``host``, the text's measures and ``base_failed``.

    ``n_repeat_words`` counts the words inside any three-word window that occurs
    more than once in the text. Windows are compared by their 64-bit hashes:
    sorting puts equal ones side by side. A null text measures as an empty one.
    """
    out = docs.select(F.struct("*").alias("row"), F.col(host_col).cast("string").alias("host"), F.coalesce(text_col, F.lit("")).alias("text"))
    out = out.withColumn("words", F.expr(f"filter(split(text, '{BLANK}+'), w -> w != '')"))
    out = out.withColumn("lines", F.expr(f"filter(split(text, '\\n'), l -> l rlike '[^{BLANK[1:]}')"))
    out = out.withColumn("n_words", F.size("words").cast("bigint"))
    out = out.withColumn("hashes", F.expr("transform(words, w -> xxhash64(w))"))
    windows = "transform(slice(hashes, 1, greatest(n_words - 2, 0)), (h, i) -> named_struct('hash', xxhash64(h, hashes[i + 1], hashes[i + 2]), 'at', i))"
    out = out.withColumn("windows", F.sort_array(F.expr(windows)))
    again = "filter(windows, (w, i) -> w.hash = get(windows, i - 1).hash OR w.hash = get(windows, i + 1).hash)"
    out = out.withColumn("again", F.sort_array(F.expr(f"transform({again}, w -> w.at)")))
    out = out.withColumn("n_repeat_words", F.expr("aggregate(transform(again, (p, i) -> least(3, coalesce(get(again, i + 1) - p, 3))), 0L, (a, x) -> a + x)"))
    out = out.select(
        "row",
        "host",
        "n_words",
        F.expr("length(array_join(words, ''))").cast("bigint").alias("word_chars"),
        F.expr("length(regexp_replace(text, '[^#*$%&|<>]+', ''))").cast("bigint").alias("n_symbols"),
        F.expr("size(lines) - size(array_distinct(lines))").cast("bigint").alias("n_dup_lines"),
        "n_repeat_words",
        F.size("lines").alias("n_lines"),
    )
    return out.withColumn("base_failed", F.expr(f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {REPEAT_PERCENT} * n_words"))


def host_rates(measured: DataFrame) -> DataFrame:
    """Per host: documents, those that break any rule, and the shrunk rate ``fail_rate``.

    The prior's mean is the corpus rate and its strength comes from how much
    the hosts differ beyond chance (method of moments, hosts weighted by
    documents): rates of small hosts vary even where all hosts are alike. Equal
    hosts give a strong prior. Documents without a host aren't judged by one.
    """
    broken = F.expr(f"base_failed OR n_symbols > {SYMBOLS_PER_WORD} * n_words OR 100 * n_dup_lines > {DUP_LINE_PERCENT} * n_lines")
    hosts = measured.where("host IS NOT NULL").groupBy("host").agg(F.count("*").alias("n_docs"), F.count_if(broken).alias("n_broken"))
    hosts = written(hosts, "host-rates")
    n_hosts, docs, failed, squares = hosts.agg(F.count("*"), F.sum("n_docs"), F.sum("n_broken"), F.sum(F.col("n_broken") * F.col("n_broken") / F.col("n_docs"))).first()
    mean = (failed or 0) / (docs or 1)
    chance = n_hosts * mean * (1 - mean) / (docs or 1)
    spread = max((squares or 0.0) / (docs or 1) - mean * mean - chance, 1e-6)
    strength = max(mean * (1 - mean) / spread - 1, 1.0)
    return hosts.withColumn("fail_rate", (F.col("n_broken") + mean * strength) / (F.col("n_docs") + strength))


def judged(docs: DataFrame, text_col: str = "text", host_col: str = "source", columns: list[str] | None = None) -> DataFrame:
    """Measures and verdict per document: ``row``, the measures, ``base_failed``, ``kept``.

    ``columns`` names the columns of ``docs`` to carry in ``row`` (default: all).
    """
    measured = with_measures(docs, text_col, host_col)
    if columns is not None:
        measured = measured.withColumn("row", F.struct(*[F.col("row")[c].alias(c) for c in columns]))
    measured = written(measured, "measured")
    bad = host_rates(measured).where(f"fail_rate >= {HOST_LIMIT}").select("host", F.lit(True).alias("bad_host"))
    return measured.join(bad, "host", "left").withColumn("kept", F.expr("NOT base_failed AND bad_host IS NULL"))


def quality_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """One row per document: id, measures, ``base_failed`` and ``kept``."""
    found = judged(docs, text_col, host_col, [id_col])
    return found.select(F.col("row")[id_col].alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def accepted(docs: DataFrame, text_col: str = "text", host_col: str = "source") -> DataFrame:
    """The documents that are kept, with their own columns."""
    return judged(docs, text_col, host_col).where("kept").select("row.*")
