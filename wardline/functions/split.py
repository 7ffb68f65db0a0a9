"""Seeded, hash-based assignment of rows to train and test."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TEST_FRACTION_PREFIX = "33333333"  # hex prefix that 20 % of MD5 values sort below


def hash_split(seed: int, *keys: Column | str, threshold: str = TEST_FRACTION_PREFIX) -> Column:
    """'test' when md5('seed:k1:k2...') sorts below ``threshold``, else 'train'.

    Membership depends only on the keys, so it is stable across runs, partitions
    and executor retries, and needs no shuffle.
    """
    text = F.concat_ws(":", F.lit(str(seed)), *[F.col(k) if isinstance(k, str) else k for k in keys])
    return F.when(F.md5(text) < F.lit(threshold), F.lit("test")).otherwise(F.lit("train"))
