"""The daily queue of the most suspicious payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.functions import clean
from fraudlens.operators.classes import utc_day
from fraudlens.operators.model import margin_expr, probability_expr
from fraudlens.schema import ID


def latest_margins(df: DataFrame, terms: dict[str, float], key: str = ID, load_ts: str = "load_ts") -> DataFrame:
    """One row per id: ``key``, the UTC ``day`` it last landed on, and its ``margin``.

    Only an id's latest records count, and of these the highest margin. The
    margin is NULL when none of them has all features the model uses. Copies
    collapse before the shuffle.
    """
    scored = df.select(key, load_ts, clean(margin_expr(terms)).alias("margin"))
    # Structs compare field by field, and NULL is below every margin.
    last = scored.groupBy(key).agg(F.max(F.struct(load_ts, "margin")).alias("last"))
    return last.select(key, utc_day(f"last.{load_ts}").alias("day"), "last.margin")


def review_queue(margins: DataFrame, places: int = 50, key: str = ID) -> DataFrame:
    """The ``places`` highest margins of each day, ranked; ties go to the lower id.

    Each task first cuts a day down to its own top ``places``, so a day with
    most of the rows sends few of them.
    """
    order = Window.partitionBy("day").orderBy(F.desc("margin"), key)
    ranked = margins.filter(F.col("margin").isNotNull()).withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= places).select("day", "rank", key, "margin", probability_expr(F.col("margin")).alias("probability"))
