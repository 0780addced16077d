"""How corpus filters interact: what each removes, by the order they run in.

Five filters judge a text on its own:

- A: fewer than 200 words
- B: fewer than half of the words are distinct
- C: over 3 in 100 characters are capitals A-Z
- D: holds one of ``#$%&*|``
- E: equals the text of a document with a smaller id

Documents that fail the same filters behave alike in every order, so the corpus
is counted into at most 32 cells per part first. Each cell then folds over all
120 orders: at every step its documents are kept, removed, or were gone
already. The cells' results are added element by element.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.links import written

FILTERS = "ABCDE"
MIN_WORDS = 200
DISTINCT_PERCENT = 50
CAPITAL_PERCENT = 3

ORDERS = f"split('{','.join(map(''.join, permutations(FILTERS)))}', ',')"
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]

# One cell ``c`` through one order ``o``: a struct of counts per step.
STEPS = f"""
aggregate(
  transform(split(o, ''), f -> shiftleft(1, ascii(f) - ascii('A'))),
  named_struct('there', true, 'steps', cast(array() AS array<struct<{','.join(f'{x}:bigint' for x in COUNTS)}>>)),
  (a, f) -> named_struct(
    'there', a.there AND c.fails & f = 0,
    'steps', array_append(a.steps, named_struct(
      'kept', if(a.there AND c.fails & f = 0, c.n, 0L),
      'removed', if(a.there AND c.fails & f != 0, c.n, 0L),
      'redundant', if(NOT a.there AND c.fails & f != 0, c.n, 0L),
      'unique_fails', if(c.fails = f, c.n, 0L),
      'good_lost', if(a.there AND c.fails & f != 0, c.good, 0L),
      'toxic_lost', if(a.there AND c.fails & f != 0, c.toxic, 0L)))),
  a -> a.steps)
"""
NOTHING = f"array_repeat(named_struct({', '.join(f'{x!r}, 0L' for x in COUNTS)}), size({ORDERS}) * {len(FILTERS)})"
ADDED = f"named_struct({', '.join(f'{x!r}, x.{x} + y.{x}' for x in COUNTS)})"
FOLDED = f"aggregate(cells, {NOTHING}, (sums, c) -> zip_with(sums, flatten(transform({ORDERS}, o -> {STEPS})), (x, y) -> {ADDED}))"


def with_failures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """``id``, ``part`` and ``fails`` of every document: bit 0 for filter A up to bit 4 for E.

    Equal texts are found by their SHA-256 hash, so no text is shuffled. Copies
    are counted before the shuffle, and a document meets its text's smallest id
    by both values: a text on a third of all rows loads no single task.
    """
    out = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    out = out.withColumn("words", F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), ""))
    tests = [
        F.size("words") < MIN_WORDS,
        100 * F.size(F.array_distinct("words")) < DISTINCT_PERCENT * F.size("words"),
        100 * F.length(F.regexp_replace("text", "[^A-Z]+", "")) > CAPITAL_PERCENT * F.length("text"),
        F.col("text").rlike("[#$%&*|]"),
    ]
    bits = sum((F.when(test, 1 << i).otherwise(0) for i, test in enumerate(tests)), F.lit(0))
    out = written(out.select("id", "part", F.unhex(F.sha2("text", 256)).alias("digest"), bits.alias("own")), "filter-failures")
    first = out.groupBy("digest").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    copy = F.col("id").isNotNull() & F.col("first").isNull()
    return out.join(first, ["digest", "id"], "left").select("id", "part", (F.col("own") + F.when(copy, 1 << len(tests)).otherwise(0)).alias("fails"))


def interaction_audit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """What every filter does at every step of every order, per part.

    Returns a row per ``part``, ``filter_order`` and ``step``, zeros included:
    documents ``kept`` after the step, ``removed`` by it, ``redundant`` (failing
    it but gone before), ``unique_fails`` (failing this filter only), the
    removed ones labelled good or toxic, and ``shapley``, what the filter
    removes summed over all orders.

    Null texts and parts count as empty. A document without an id, or one
    delivered again under the same id, is no copy by filter E; every row counts.
    Of repeated labels, one that is set wins. No documents give no rows.
    """
    marks = labels.groupBy(F.col(id_col).alias("id")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    found = with_failures(docs, id_col, text_col, part_col).join(marks, "id", "left")
    cells = found.groupBy("part", "fails").agg(F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    parts = cells.groupBy("part").agg(F.collect_list(F.struct("fails", "n", "good", "toxic")).alias("cells"))
    steps = parts.select("part", F.posexplode(F.expr(FOLDED)).alias("at", "sums"))
    steps = steps.select("part", F.expr(f"{ORDERS}[at div {len(FILTERS)}]").alias("filter_order"), F.expr(f"at % {len(FILTERS)} + 1").alias("step"), "sums.*")
    return steps.withColumn("shapley", F.expr("sum(removed) OVER (PARTITION BY part, substr(filter_order, step, 1))"))
