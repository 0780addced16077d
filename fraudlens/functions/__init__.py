"""Column expressions shared by the operators. All are built-in Spark SQL
functions, so they stay inside whole-stage code generation."""

from fraudlens.functions.hashing import unit_hash
from fraudlens.functions.numeric import (
    all_usable,
    clean,
    guarded_ratio,
    is_finite,
    is_usable,
    pearson_from_moments,
    round_as_printed,
)
from fraudlens.functions.labels import class_name, direction

__all__ = [
    "unit_hash",
    "all_usable",
    "clean",
    "guarded_ratio",
    "is_finite",
    "is_usable",
    "pearson_from_moments",
    "round_as_printed",
    "class_name",
    "direction",
]
