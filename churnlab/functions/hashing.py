"""Seeded, partition-independent randomness.

A draw is a hash of (seed, purpose, key), so the same seed gives the same rows
whatever the partitioning, row order or executor that evaluates it.  MD5 is
used because other engines (for example DuckDB) can reproduce it exactly.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_32 = 4294967296.0
#: Chance of a Poisson(1) draw of at most 0, 1, ... 8.
_POISSON = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(9)])


def uniform(seed: int | str, purpose: str, key: Column | str) -> Column:
    """A value in (0, 1): (first 8 hex digits of md5(seed:purpose:key) + 0.5) / 2^32."""
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(purpose), key.cast("string")))
    head = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return (head + F.lit(0.5)) / F.lit(_TWO_POW_32)


def hash_rank_key(seed: int | str, purpose: str, key: Column | str) -> Column:
    """A 64-bit ordering key for seeded shuffles and samples."""
    key = F.col(key) if isinstance(key, str) else key
    return F.xxhash64(F.lit(str(seed)), F.lit(purpose), key)


def poisson_draws(hashes: np.ndarray, n: int) -> np.ndarray:
    """``n`` independent Poisson(1) draws (columns) for each 64-bit hash of a row's key."""
    steps = np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    h = hashes.view(np.uint64)[:, None] + steps
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)  # splitmix64
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    u = ((h ^ (h >> np.uint64(31))) >> np.uint64(11)).astype(np.float64) * 2.0 ** -53
    return np.searchsorted(_POISSON, u).astype(np.int64)
