"""Repeatable, unbiased sampling of whole groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_keys(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """Exactly min(n, distinct keys) keys: the n smallest seeded hashes.

    A seeded 64-bit hash orders keys uniformly at random and the same seed
    gives the same keys; the key itself breaks hash ties.  The sort is a
    distributed top-n (no full sort, nothing collected).
    """
    keys = df.select(key).distinct()
    return (keys.withColumn("_h", F.xxhash64(F.col(key), F.lit(seed)))
                .orderBy("_h", key).limit(n).select(key))


def sample_groups(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """All rows of the sampled keys (the n keys are broadcast: n is the bound)."""
    return df.join(F.broadcast(sample_keys(df, key, n, seed)), key, "left_semi")


def first_groups(df: DataFrame, key: str, n: int) -> DataFrame:
    """All rows of the n smallest keys (a fixed, reviewable subset; n is the broadcast bound)."""
    keys = df.select(key).distinct().orderBy(key).limit(n)
    return df.join(F.broadcast(keys), key, "left_semi")
