"""Projections, label filters and per-row expressions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.functions import all_usable, class_name, direction, round_as_printed
from fraudlens.schema import FEATURES, ID, LABEL


def project(df: DataFrame, include=None, exclude=(ID,)) -> DataFrame:
    """Keep columns by name (in the given order) or drop them by exclusion.

    With ``include`` the listed columns are kept in that order; otherwise every
    column but those in ``exclude`` is kept, in table order. Excluded names
    that the table lacks are ignored.
    """
    if include is not None:
        return df.select(*[F.col(f"`{c}`") for c in include])
    drop = set(exclude or ())
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c not in drop])


def of_class(df: DataFrame, label: str = LABEL, value=1) -> DataFrame:
    """Rows whose label equals ``value``; NULL and other codes are dropped.

    The equality is a plain predicate, so it is pushed into a Parquet scan.
    """
    return df.filter(F.col(label) == F.lit(value))


def name_classes(df: DataFrame, label: str = LABEL, out: str = "class_name") -> DataFrame:
    """Add the display name of each row's label."""
    return df.withColumn(out, class_name(label))


def usable_rows(df: DataFrame, features=FEATURES, label: str = LABEL) -> DataFrame:
    """Rows a model can use: label 0 or 1 and every feature neither NULL nor NaN."""
    return df.filter(F.col(label).isin(0, 1) & all_usable(features))


def assemble(df: DataFrame, features=FEATURES, out: str = "features", keep=(ID, LABEL)) -> DataFrame:
    """Pack the features into one ordered ``array<double>`` column.

    Rows with a NULL or NaN feature are left out, since no model can use them.
    The kept columns (``id`` and the label by default) are carried unchanged.
    """
    keep_cols = [c for c in keep if c in df.columns]
    return df.filter(all_usable(features)).select(
        *keep_cols, F.array(*[F.col(c).cast("double") for c in features]).alias(out)
    )


def with_direction(corrs: DataFrame, digits: int = 2, corr: str = "corr", out: str | None = None, ties_to_even: bool = True) -> DataFrame:
    """Tag each correlation as 'positive' or 'non-positive' and add a rounded copy."""
    name = out or f"corr_{digits}dp"
    return corrs.withColumn("direction", direction(corr)).withColumn(name, round_as_printed(corr, digits, ties_to_even))
