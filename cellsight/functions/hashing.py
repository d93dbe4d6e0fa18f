"""Repeatable pseudo-random values derived from keys.

A value depends only on the key columns and the seed, never on partitioning,
row order or retries, so recomputed tasks reproduce the same draws.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_RESOLUTION = 1 << 40


def unit_hash(*cols: Column | str, seed: int) -> Column:
    """A draw in [0, 1) from the key columns and the seed."""
    h = F.xxhash64(F.lit(f"seed:{seed}"), *cols)
    return F.pmod(h, F.lit(_RESOLUTION)).cast("double") / float(_RESOLUTION)


def in_share(*cols: Column | str, seed: int, share: float = 0.7) -> Column:
    """True for a repeatable ``share`` of keys (train part of a split)."""
    return unit_hash(*cols, seed=seed) < F.lit(share)


def fold_of(*cols: Column | str, seed: int, folds: int) -> Column:
    """Repeatable fold number 0..folds-1 of a key."""
    return F.floor(unit_hash(*cols, seed=seed + 7919) * folds).cast("int")
