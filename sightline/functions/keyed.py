"""Keyed random numbers.

Every random choice (splits, folds, augmentation gates, sampled pixels) is derived from a hash of
``seed:key:copy:purpose``, never from a sequential generator, so the result does not depend on
partitioning, task order or retries, and a SQL engine can recompute it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def keyed_uniform(seed, key, copy=0, purpose: str = "") -> Column:
    """Uniform number in [0, 1): first 8 hex digits of md5('seed:key:copy:purpose') / 2^32."""
    parts = [
        seed if isinstance(seed, Column) else F.lit(str(seed)),
        key if isinstance(key, Column) else F.col(key),
        copy if isinstance(copy, Column) else F.lit(str(copy)),
        purpose if isinstance(purpose, Column) else F.lit(purpose),
    ]
    digest = F.md5(F.concat_ws(":", *[p.cast("string") for p in parts]))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(TWO_POW_32)


def keyed_normal(seed, key, copy, purpose: str) -> Column:
    """Standard normal number by Box-Muller on two keyed uniforms."""
    u1 = keyed_uniform(seed, key, copy, purpose + ":a")
    u2 = keyed_uniform(seed, key, copy, purpose + ":b")
    return F.sqrt(-2.0 * F.log(F.greatest(u1, F.lit(1e-12)))) * F.cos(2.0 * 3.141592653589793 * u2)
