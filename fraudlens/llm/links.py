"""Link tables: connected components by star contraction, and written steps.

Lineage is cut by writing a step as Parquet under the shared folder named by
``spark.checkpoint.dir``, so a lost executor costs a reread, not a rerun. The
shuffle files behind a step are of no more use then and are freed at once, and
so are earlier steps that nothing reads any more.
"""

from __future__ import annotations

from collections.abc import Iterable
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.session import run_dir
from fraudlens.sources.snapshots import file_system

#: Spark's setting that frees the shuffle files of a query as soon as it has ended.
FREES_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: The folders that ``written`` made, by the table it returned.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def written(df: DataFrame, name: str, last_use_of: Iterable[DataFrame] = ()) -> DataFrame:
    """Write ``df`` once to the shared work folder and return the table read back.

    ``last_use_of`` are tables that this function returned before and that are
    read by nothing but ``df``; their files are deleted once ``df`` is written.
    """
    path, conf = run_dir(df.sparkSession, name), df.sparkSession.conf
    before = conf.get(FREES_SHUFFLES, "false")
    conf.set(FREES_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(FREES_SHUFFLES, before)
    for table in last_use_of:
        files, folder = file_system(df.sparkSession, _folders.pop(table))
        files.delete(folder, True)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.select("a", "b").union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    others = down.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return others.union(least.select("a", F.col("m").alias("b"))).distinct()


def components(edges: DataFrame) -> DataFrame:
    """Each linked node with the smallest node that its links reach.

    ``edges`` has the orderable columns ``a`` and ``b``; direction, repeats and
    loops don't matter. Returns ``node`` and ``component`` for every node that
    is not its component's smallest one. The two star steps alternate until
    the links no longer change; every round is written, and only a count and a
    checksum reach the driver.
    """
    now = written(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    mark = _mark(now)
    while True:
        now = written(_small_star(_large_star(now)), "links", last_use_of=[now])
        before, mark = mark, _mark(now)
        if mark == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _mark(edges: DataFrame) -> tuple:
    key = F.xxhash64("a", "b")
    return tuple(edges.agg(F.count("*"), F.sum(F.shiftright(key, 20)), F.bit_xor(key)).first())
