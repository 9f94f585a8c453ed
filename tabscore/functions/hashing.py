"""Partitioning-independent pseudo-random numbers for splits and mini-batches."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def unit_hash(seed: int, key: Column) -> Column:
    """u(seed, key) in [0, 1): the first 8 hex digits of md5('<seed>:<key>') / 2^32.

    It depends only on the seed and the key's text, so copies of a record always
    land together and results do not change with partitioning or retries.
    """
    text = F.concat(F.lit(f"{seed}:"), key.cast("string"))
    head = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    return head.cast("double") / F.lit(float(2 ** 32))
