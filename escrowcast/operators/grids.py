"""Month grids: densifying series and expanding ranges to month rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from escrowcast.functions.dates import month_ends_between
from escrowcast.operators.windows import series_window


def densify_months(df: DataFrame, key: str, date: str, carry: list[str], measures: list[str],
                   flag: str = "is_filled") -> DataFrame:
    """One row per key and month end between the key's first and last month.

    Each existing row emits itself plus the months up to (not including) the
    next existing row; added rows carry ``carry`` columns of that earlier row
    and null ``measures``.  One window over the key, no join against a grid.
    """
    w = series_window(key, date)
    nxt = F.lead(date).over(w)
    gap = F.when(nxt.isNull(), F.array(F.last_day(F.col(date)))).otherwise(
        F.slice(month_ends_between(F.col(date), nxt), 1,
                F.greatest(F.lit(1), F.months_between(F.trunc(nxt, "MM"), F.trunc(F.col(date), "MM")).cast("int"))))
    d = df.withColumn("_months", gap)
    d = d.select("*", F.posexplode("_months").alias("_pos", "_month"))
    added = F.col("_pos") > 0
    cols = []
    for c in df.columns:
        if c == date:
            cols.append(F.when(added, F.col("_month")).otherwise(F.col(date)).alias(date))
        elif c in measures:
            cols.append(F.when(added, F.lit(None)).otherwise(F.col(c)).cast(df.schema[c].dataType).alias(c))
        else:
            cols.append(F.col(c))
    return d.select(*cols, added.alias(flag))


def expand_to_months(df: DataFrame, start: str, end: str, out: str = "report_date") -> DataFrame:
    """One row per month end from start's month to end's month inclusive.

    A reversed range gives no rows; a null start or end gives one row with a
    null month.
    """
    first, last = F.trunc(start, "MM"), F.trunc(end, "MM")
    months = (F.when(first.isNull() | last.isNull(), F.array(F.lit(None).cast("date")))
              .when(last >= first, F.sequence(first, last, F.expr("INTERVAL 1 MONTH")))
              .otherwise(F.array().cast("array<date>")))
    return df.withColumn(out, F.explode(months)).withColumn(out, F.last_day(out))
