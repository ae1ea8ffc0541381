"""Per-series window operators over ``Window.partitionBy(key).orderBy(date)``.

Every operator is a native window expression: rows of one series go to one
task after a single hash exchange on the key, and several expressions over
the same window spec share that exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

UNBOUNDED_PRECEDING = Window.unboundedPreceding
UNBOUNDED_FOLLOWING = Window.unboundedFollowing


def series_window(key: str | list[str] = "objectid", order: str | list[str] = "report_date") -> WindowSpec:
    keys = [key] if isinstance(key, str) else key
    orders = [order] if isinstance(order, str) else order
    return Window.partitionBy(*keys).orderBy(*orders)


def lag_rows(col: str | Column, k: int, w: WindowSpec) -> Column:
    """Value k rows before (null when fewer rows precede)."""
    return F.lag(col, k).over(w)


def trailing_mean(col: str | Column, w: WindowSpec, start: int, end: int) -> Column:
    """Mean over the frame [start, end] rows, null unless all of it is non-null."""
    c = F.col(col) if isinstance(col, str) else col
    frame = w.rowsBetween(start, end)
    return F.when(F.count(c).over(frame) == (end - start + 1), F.avg(c).over(frame))


def forward_fill(col: str | Column, w: WindowSpec) -> Column:
    return F.last(col, ignorenulls=True).over(w.rowsBetween(UNBOUNDED_PRECEDING, 0))


def backward_fill(col: str | Column, w: WindowSpec) -> Column:
    return F.first(col, ignorenulls=True).over(w.rowsBetween(0, UNBOUNDED_FOLLOWING))


def running_count_if(cond: Column, w: WindowSpec) -> Column:
    return F.sum(cond.cast("int")).over(w.rowsBetween(UNBOUNDED_PRECEDING, 0))


def running_max_capped(col: str | Column, w: WindowSpec, cap: float = 1.0) -> Column:
    """least(cap, running max up to this row) on non-null rows, null otherwise."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNotNull(), F.least(F.lit(cap), F.max(c).over(w.rowsBetween(UNBOUNDED_PRECEDING, 0))))


def interpolate_linear(df: DataFrame, value: str, out: str, key: str = "objectid",
                       order: str = "report_date") -> DataFrame:
    """Linear interpolation by row position within each series.

    Known values stay; a gap between two known rows is filled on the line
    between them; rows after the last known value hold it; rows before the
    first known value stay null.
    """
    w = series_window(key, order)
    rn = "_interp_rn"
    d = df.withColumn(rn, F.row_number().over(w))
    known_pos = F.when(F.col(value).isNotNull(), F.col(rn))
    before = w.rowsBetween(UNBOUNDED_PRECEDING, 0)
    after = w.rowsBetween(0, UNBOUNDED_FOLLOWING)
    prev_v = F.last(value, ignorenulls=True).over(before)
    prev_p = F.last(known_pos, ignorenulls=True).over(before)
    next_v = F.first(value, ignorenulls=True).over(after)
    next_p = F.first(known_pos, ignorenulls=True).over(after)
    d = d.select("*", prev_v.alias("_pv"), prev_p.alias("_pp"), next_v.alias("_nv"), next_p.alias("_np"))
    line = F.col("_pv") + (F.col("_nv") - F.col("_pv")) * (F.col(rn) - F.col("_pp")) / (F.col("_np") - F.col("_pp"))
    filled = (F.when(F.col(value).isNotNull(), F.col(value))
              .when(F.col("_pv").isNotNull() & F.col("_nv").isNotNull(), line)
              .when(F.col("_pv").isNotNull(), F.col("_pv")))
    return d.withColumn(out, filled).drop(rn, "_pv", "_pp", "_nv", "_np")


def position_features(w_order: WindowSpec, w_all: WindowSpec) -> dict[str, Column]:
    """Position of a row in its series: count, z-scored index from both ends, relative index.

    sd of 0..n-1 (sample) is sqrt(n(n+1)/12); all but months_num are null for n = 1.
    """
    n = F.count(F.lit(1)).over(w_all)
    i = (F.row_number().over(w_order) - 1).cast("double")
    nd = n.cast("double")
    sd = F.sqrt(nd * (nd + 1) / 12.0)
    centre = (nd - 1) / 2.0
    many = n > 1
    return {
        "months_num": n.cast("int"),
        "months_after_open": F.when(many, (i - centre) / sd),
        "months_before_close": F.when(many, (nd - 1 - i - centre) / sd),
        "share_months_to_close": F.when(many, i / (nd - 1)),
    }
