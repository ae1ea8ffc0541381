"""Grouped aggregations used across the jobs.

All of them are single ``groupBy().agg()`` calls, so Spark combines partial
aggregates map-side before the shuffle and a hot key costs one small state
per task rather than one task holding all of its rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def mode_of(col: str | Column) -> Column:
    """Most frequent non-null value, ties to the smallest, null if none."""
    return F.mode(col, deterministic=True)


def group_modes(df: DataFrame, keys: list[str], cols: Iterable[str],
                extra: Iterable[Column] = ()) -> DataFrame:
    """One row per key with the mode of every column in ``cols``."""
    return df.groupBy(*keys).agg(*[mode_of(c).alias(c) for c in cols], *extra)


def argmax_row(df: DataFrame, keys: list[str], order: list[Column], cols: list[str],
               extra: Iterable[Column] = ()) -> DataFrame:
    """Per key, the columns of the row that is greatest by ``order``.

    ``order`` is compared left to right with nulls lowest; the remaining
    columns break ties so that the pick is deterministic.
    """
    rest = [c for c in cols if c not in keys]
    ordered = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                       *[F.col(c) for c in rest])
    out = df.groupBy(*keys).agg(F.max(ordered).alias("_best"), *extra)
    return out.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in rest],
                      *[c for c in out.columns if c not in keys and c != "_best"])


def argmin_row(df: DataFrame, keys: list[str], order: list[Column], cols: list[str],
               extra: Iterable[Column] = ()) -> DataFrame:
    """Per key, the columns of the row that is least by ``order`` (nulls first)."""
    rest = [c for c in cols if c not in keys]
    ordered = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                       *[F.col(c) for c in rest])
    out = df.groupBy(*keys).agg(F.min(ordered).alias("_best"), *extra)
    return out.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in rest],
                      *[c for c in out.columns if c not in keys and c != "_best"])


def key_probe(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows, distinct keys (null is a value), largest and repeated key counts."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.sum("_n").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_keys"),
        F.max("_n").cast("long").alias("max_rows_per_key"),
        F.count(F.when(F.col("_n") >= 2, 1)).alias("n_keys_repeated"),
    )


def approx_distinct(c: Column, log_registers: int = 14) -> Column:
    """Distinct count of c from a HyperLogLog sketch, with an error of about 0.8% by default.

    The sketch is merged map-side and never outgrows its 2**log_registers
    registers; it keeps few values as they are, so small counts are nearly exact.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, log_registers))
