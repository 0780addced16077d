"""Repeatable per-key uniforms for sampling and splitting.

Seeded ``sample`` and ``randomSplit`` depend on how rows are partitioned, so
the same seed can keep different rows after a repartition. Hashing a key
instead gives every key one fixed uniform number: all rows of a key land on
the same side, and the result survives any partitioning or row order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = float(2**32)


def unit_hash(salt: str, key: Column | str, seed: int = 42) -> Column:
    """Uniform in [0, 1) from the md5 of ``"<salt>:<seed>:<key>"``.

    The first 8 hex digits of the digest, read as an unsigned 32-bit integer,
    are divided by 2^32. Use a different salt for each independent draw (for
    example ``"sample"`` to thin and ``"split"`` to split), otherwise the draws
    are the same number and every kept row would fall on one side.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    text = F.concat(F.lit(f"{salt}:{seed}:"), key_col.cast("string"))
    digits = F.substring(F.md5(text), 1, 8)
    return F.conv(digits, 16, 10).cast("double") / F.lit(_TWO_32)
