"""Null-preserving numeric helpers."""

from __future__ import annotations

from pyspark.sql import functions as F


def clip01(col):
    """Clip to [0, 1]; null stays null (least/greatest alone would not)."""
    return F.when(col.isNotNull(), F.greatest(F.lit(0.0), F.least(F.lit(1.0), col)))


def sigmoid(col):
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-col))
