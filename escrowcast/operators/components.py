"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _lowest(links: DataFrame) -> DataFrame:
    """Each node ``a`` with the smallest of itself and its neighbours ``b``."""
    return links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))


def _links(df: DataFrame, a, b) -> DataFrame:
    return df.select(a.alias("a"), b.alias("b"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every linked node but the smallest ones.

    ``links`` holds pairs of columns ``a`` and ``b``, numbers or texts.  Every round first
    links each node's larger neighbours to the smallest neighbour, then all its
    smaller neighbours and itself to the smallest (large-star and small-star),
    until no link changes; the number of rounds grows with the logarithm of
    the component size.  Rounds are cut by checkpoints in the shared folder.
    Links of a node to itself and repeated links are allowed; no links give no rows.
    """
    a, b, low = F.col("a"), F.col("b"), F.col("low")
    now = _links(links.where(a != b), F.greatest(a, b), F.least(a, b)).distinct().checkpoint()
    state = None
    while True:
        digest = now.agg(F.count(a), F.bit_xor(F.xxhash64(a, b))).first()
        if digest == state:
            return now.select(a.alias("node"), b.alias("component"))
        state = digest
        both = now.unionByName(_links(now, b, a))
        large = _links(both.join(_lowest(both), "a").where(b > a), b, low)
        small = large.join(_lowest(large), "a")
        now = (_links(small, b, low).unionByName(_links(small, a, low)).where(a != b)
               .distinct().checkpoint())
