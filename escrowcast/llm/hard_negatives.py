"""Hard negatives: rows of another label that score nearly as high as an anchor's positives.

All rows are divided by the length of their vectors into buckets of bounded
size.  An anchor with a least score to reach visits only buckets whose vectors
are long enough for it.  Within a bucket the score to reach becomes a greatest
angle to the anchor, and that angle leaves each coordinate a range of feasible
values.  The ranges of the anchor's largest coordinates, its focus, are read
from sorted coordinate lists and intersected; only what remains is scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from escrowcast.sources.tables import read_table

LONGEST = float(2**31)  # scores of shorter vectors fit 64 bits
FOCUS = 3
_SLACK = 1e-9  # for rounding of lengths and angles


class Bucket:
    """Vectors of a bucket with sorted lists of the values of each coordinate."""

    def __init__(self, rows: pd.DataFrame):
        rows = rows.sort_values("length", ascending=False)
        self.ids = rows["vec_id"].to_numpy()
        self.labels = rows["label"].to_numpy()
        self.vectors = np.stack(rows["vector"].to_numpy()).astype(np.int64)
        self.longest = float(rows["length"].iloc[0])
        self.unit = self.vectors / np.maximum(rows["length"].to_numpy(), 1.0)[:, None]
        self.lists: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def _range(self, coordinate: int, low: float, high: float) -> np.ndarray:
        if coordinate not in self.lists:
            order = np.argsort(self.unit[:, coordinate])
            self.lists[coordinate] = order, self.unit[order, coordinate]
        order, values = self.lists[coordinate]
        return order[np.searchsorted(values, low):np.searchsorted(values, high, "right")]

    def candidates(self, anchor: np.ndarray, length: float, least: int) -> np.ndarray:
        """Places of all vectors that may score ``least`` with ``anchor``, and of some others."""
        if least <= 0:
            return np.arange(len(self.ids))
        cosine = least / (length * self.longest) - _SLACK if length else 2.0
        if cosine > 1:
            return np.arange(0)
        widest = np.arccos(cosine)
        feasible = []
        for f in np.argsort(-np.abs(anchor))[:FOCUS]:
            angle = np.arccos(np.clip(anchor[f] / length, -1, 1))
            low, high = np.cos(min(np.pi, angle + widest)) - _SLACK, np.cos(max(0.0, angle - widest)) + _SLACK
            feasible.append((self._range(f, low, high), f, low, high))
        (found, *_), *others = sorted(feasible, key=lambda r: len(r[0]))
        for _, f, low, high in others:
            values = self.unit[found, f]
            found = found[(values >= low) & (values <= high)]
        return found

    def scores(self, places: np.ndarray, anchor: np.ndarray) -> np.ndarray:
        return self.vectors[places] @ anchor

    def best(self, places: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
        """Which of ``places`` have the ``k`` highest scores, ties by id."""
        if len(scores) > k:
            enough = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
            return enough[np.lexsort((self.ids[places[enough]], -scores[enough]))[:k]]
        return np.arange(len(scores))


def _anchors(asked: pd.DataFrame) -> Iterator[tuple]:
    for row in asked.itertuples(index=False):
        yield row, np.asarray(row.vector, np.int64)


def _positives(rows: pd.DataFrame, asked: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` highest scores of each anchor with other rows of its label in this bucket."""
    found = []
    groups = {label: Bucket(group) for label, group in rows[rows["label"].isin(asked["label"])].groupby("label")}
    for row, anchor in _anchors(asked):
        bucket = groups.get(row.label)
        if bucket is None:
            continue
        # The longest vectors set the score that the others have to reach.
        first = np.arange(min(len(bucket.ids), 32 * k))
        first = first[bucket.ids[first] != row.vec_id]
        known = bucket.scores(first, anchor)
        least = int(np.partition(known, -k)[-k]) if len(known) >= k else 0
        places = bucket.candidates(anchor, row.length, least)
        places = places[bucket.ids[places] != row.vec_id]
        scores = bucket.scores(places, anchor)
        for i in bucket.best(places, scores, k):
            found.append((row.vec_id, bucket.ids[places[i]], scores[i]))
    return pd.DataFrame(found, columns=["anchor_id", "positive_id", "positive_score"])


def _negatives(rows: pd.DataFrame, asked: pd.DataFrame, k: int, percent: int) -> pd.DataFrame:
    """For each positive of each anchor the ``k`` highest scores in its range with rows of other labels."""
    found = []
    bucket = Bucket(rows) if len(rows) and len(asked) else None
    for row, anchor in _anchors(asked if bucket else asked[:0]):
        places = bucket.candidates(anchor, row.length, int(row.least))
        places = places[bucket.labels[places] != row.label]
        scores = bucket.scores(places, anchor)
        for positive, score in zip(row.positive_ids, row.positive_scores):
            fits = np.flatnonzero((scores <= score) & (scores >= -(-percent * int(score) // 100)))
            for i in bucket.best(places[fits], scores[fits], k):
                found.append((row.vec_id, positive, score, bucket.ids[places[fits[i]]], scores[fits[i]]))
    return pd.DataFrame(found, columns=["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])


def _ranked(df: DataFrame, group: list[str], score: str, other: str, k: int) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc(score), other)
    return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80,
                   bucket_rows: int = 8_192) -> DataFrame:
    """Hard negatives of the rows of ``vectors`` (``vec_id``, ``label``, ``vector``) for which ``is_anchor`` holds.

    ``vector`` holds whole numbers; a row's score is its inner product with the anchor.
    Positives of an anchor are the ``positives`` other rows of its label that score
    highest.  For each, the ``negatives`` highest scores among rows of other labels are
    returned that are no higher than the positive's and reach ``percent`` of
    it: ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``.  Ties go to the smaller id.

    Rows with a null id, label or vector, an empty vector or a null or
    non-finite component take no part, nor do vectors of length 2^31 or more, whose
    scores could pass 64 bits.  Only vectors with equally many components are compared.  Of rows that
    share an id the one with the smallest label, then vector, counts.  No rows
    give no rows; further columns are ignored.
    """
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    whole = (vectors.select("vec_id", "label", F.col("vector").cast("array<double>").alias("vector"))
             .where("vec_id IS NOT NULL AND label IS NOT NULL AND size(vector) > 0")
             .where(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x)))
             .withColumn("length", length).where(F.col("length") < LONGEST)
             .select(F.col("vec_id").cast("long").alias("vec_id"), "label",
                     F.col("vector").cast("array<long>").alias("vector"), "length", F.size("vector").alias("size"))
             .groupBy("vec_id").agg(F.min(F.struct("label", "vector", "length", "size")).alias("row"))
             .select("vec_id", "row.*"))
    n_buckets = 1 + whole.count() // bucket_rows
    rows = (whole.repartitionByRange(n_buckets, "size", F.desc("length"), "vec_id")
            .withColumn("bucket", F.spark_partition_id()).checkpoint())
    # New columns, so that both sides of the joins below can be told apart.
    own = ["vec_id", "label", "vector", "length", "size"]
    anchors = rows.where(is_anchor).select(*[F.col(c).alias(c) for c in own])
    # Anchors are dealt into blocks, so that a task holds a bucket and about as many anchors.
    n_blocks = 1 + anchors.count() // bucket_rows
    blocks = rows.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
    block = F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int").alias("block")
    place = ["size", "bucket", "block"]

    homes = rows.select("size", "label", "bucket").distinct()
    of_label = anchors.join(homes, ["size", "label"]).select("*", block)
    near = (blocks.groupBy(*place).cogroup(of_label.groupBy(*place))
            .applyInPandas(lambda found, asked: _positives(found, asked, positives),
                           "anchor_id long, positive_id long, positive_score long"))
    # A positive below zero has no negative between a part of its score and the whole.
    chosen = (_ranked(near, ["anchor_id"], "positive_score", "positive_id", positives).where("positive_score >= 0")
              .groupBy(F.col("anchor_id").alias("vec_id"))
              .agg(F.collect_list("positive_id").alias("positive_ids"),
                   F.collect_list("positive_score").alias("positive_scores"),
                   F.ceil(F.min("positive_score") * (percent / 100) - 1).alias("least")))

    reach = rows.groupBy("size", "bucket").agg(F.max("length").alias("longest"))
    long_enough = F.col("longest") * F.col("length") * (1 + _SLACK) >= F.col("least")
    visiting = anchors.join(chosen, "vec_id").join(reach, "size").where(long_enough).drop("longest").select("*", block)
    found = (blocks.groupBy(*place).cogroup(visiting.groupBy(*place))
             .applyInPandas(lambda found, asked: _negatives(found, asked, negatives, percent),
                            "anchor_id long, positive_id long, positive_score long, "
                            "negative_id long, negative_score long"))
    return (_ranked(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))


def embedding_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding, with components in steps of 1/256.

    A seventh of the rows moves to the next of the ten labels, so that classes overlap.
    """
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    # Rounding down would turn a value that is no number into zero.
    steps = F.transform("embedding", lambda x: F.when(~F.isnan(x), F.floor(x.cast("double") * 256)))
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", moved.alias("label"), steps.alias("vector"))
    return hard_negatives(vectors, F.col("vec_id") % 100 == 0)
