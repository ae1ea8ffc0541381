"""Forecast error metrics as plain aggregates (one pass, map-side combined)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAPE_FLOOR = 1e-9


def error_metrics(fact: Column, pred: Column) -> list[Column]:
    """Errors over the rows that have a fact."""
    err = fact - pred
    n = F.count(fact)
    sst = F.var_pop(fact) * n
    return [
        n.alias("n"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err) / F.greatest(F.abs(fact), F.lit(MAPE_FLOOR))).alias("mape"),
        F.when(sst != 0, F.lit(1.0) - F.sum(err * err) / sst).alias("r2"),
    ]


def per_group_and_overall(df: DataFrame, group: str, aggs: list[Column]) -> DataFrame:
    """One row per group value plus one with the group null over all rows.

    ``rollup`` computes both in one aggregation; the overall row is pooled
    over rows, not a mean of the groups.
    """
    return df.rollup(group).agg(*aggs)
