"""Display labels used by the profile and chart data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fraudlens.schema import FRAUD_NAME, NORMAL_NAME


def class_name(label: Column | str) -> Column:
    """'Fraud (Class 1)' for label 1 and 'Normal (Class 0)' for anything else,
    NULL and unknown codes included, as the profile report prints them."""
    c = F.col(label) if isinstance(label, str) else label
    return F.when(c == 1, F.lit(FRAUD_NAME)).otherwise(F.lit(NORMAL_NAME))


def direction(corr: Column | str) -> Column:
    """'positive' when corr > 0, 'non-positive' otherwise, NULL for NULL."""
    c = F.col(corr) if isinstance(corr, str) else corr
    return F.when(c > 0, F.lit("positive")).when(c <= 0, F.lit("non-positive"))
