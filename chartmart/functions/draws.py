"""Repeatable pseudo-random draws.

A draw is a 64-bit hash of (seed, purpose, draw keys), reduced modulo the number of choices.
The value depends only on those inputs, never on partitioning, task order or retries, so a
rerun or a lost executor reproduces exactly the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform_index(seed: int, purpose: str, keys: list[Column], choices: Column) -> Column:
    """An index in [0, choices) drawn uniformly from the hash of seed, purpose and keys."""
    digest = F.xxhash64(F.lit(int(seed)), F.lit(purpose), *keys)
    return F.pmod(digest, choices.cast("bigint"))
