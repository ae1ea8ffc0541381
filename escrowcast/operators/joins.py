"""Join helpers that keep large tables out of broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows we send to every executor as a broadcast side.
DEFAULT_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Broadcast df only when it has at most max_rows rows.

    The check is one count over the (small) side; beyond the bound the side
    is returned as is and Spark plans a shuffle join instead.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def shuffled(df: DataFrame) -> DataFrame:
    """df as a join side that is never broadcast.

    Spark judges a table by the size of its files, which can be a tenth of its
    rows in memory; the driver would collect all of them for the broadcast.
    """
    return df.hint("merge")
