"""Approximate nearest neighbours with a forest of random-projection trees.

The trees are fitted on a bounded sample: each node divides its sample at the
median of a random projection, down to leaves of bounded size.  Every vector
is then filed in one leaf of each tree.  A query walks all trees through one
shared priority queue: at each node it follows its own side and queues the
other at its distance to the boundary, so leaves of all trees are visited in
order of promise.  Vectors of the visited leaves are ranked by their exact
inner product.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from escrowcast.sources.tables import read_table


@dataclass(frozen=True)
class Forest:
    """Nodes of all trees; ``below`` and ``above`` are the children on either side of the threshold, or -1 - leaf."""
    roots: list[int]
    normals: np.ndarray
    thresholds: np.ndarray
    below: np.ndarray
    above: np.ndarray
    n_leaves: int

    def leaves_of(self, x: np.ndarray) -> np.ndarray:
        """The leaf of each row of ``x`` in each tree."""
        sides = x @ self.normals.T < self.thresholds
        at = np.tile(np.array(self.roots), (len(x), 1))
        rows = np.arange(len(x))[:, None]
        while (at >= 0).any():
            inner = np.maximum(at, 0)
            at = np.where(at >= 0, np.where(sides[rows, inner], self.below[inner], self.above[inner]), at)
        return -1 - at

    def search(self, query: np.ndarray, n_leaves: int) -> list[int]:
        """The ``n_leaves`` most promising leaves of all trees."""
        offsets = (self.normals @ query - self.thresholds).tolist()
        waiting = [(-np.inf, root) for root in self.roots]
        heapq.heapify(waiting)
        found: list[int] = []
        while waiting and len(found) < n_leaves:
            away, node = heapq.heappop(waiting)
            while node >= 0:
                offset = offsets[node]
                own, other = ((self.below, self.above) if offset < 0 else (self.above, self.below))
                heapq.heappush(waiting, (max(away, abs(offset)), int(other[node])))
                node = int(own[node])
            found.append(-1 - node)
        return found


def grow(sample: np.ndarray, trees: int, leaf_size: int, seed: int) -> Forest:
    draw = np.random.default_rng(seed)
    normals, thresholds, children, roots, leaves = [], [], [], [], 0
    for _ in range(trees):
        waiting: list[tuple[np.ndarray, int, int]] = [(np.arange(len(sample)), -1, 0)]
        while waiting:
            members, parent, side = waiting.pop()
            if len(members) <= leaf_size:
                node, leaves = -1 - leaves, leaves + 1
            else:
                node = len(normals)
                normal = draw.normal(size=sample.shape[1])
                normal /= np.linalg.norm(normal)
                places = sample[members] @ normal
                thresholds.append(float(np.median(places)))
                normals.append(normal)
                children.append([0, 0])
                low = places < thresholds[-1]
                # Equal vectors cannot be divided; they share a leaf.
                waiting += ([(members[low], node, 0), (members[~low], node, 1)] if low.any() else
                            [(members[:0], node, 0), (members[:leaf_size], node, 1)])
            if parent < 0:
                roots.append(node)
            else:
                children[parent][side] = node
    below, above = (np.array(children).reshape(-1, 2).T if children else np.zeros((2, 1), int))
    return Forest(roots, np.array(normals) if normals else np.zeros((1, sample.shape[1])),
                  np.array(thresholds or [0.0]), below, above, leaves)


def _usable(vector: str) -> Column:
    """True for vectors with finite components that are not all zero."""
    return (F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
            & F.exists(vector, lambda x: x != 0))


def _rank_leaf(key, rows: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best of a leaf's vectors for each query that visits it, and all that tie with the last."""
    out = {"query_id": [np.zeros(0, np.int64)], "vec_id": [np.zeros(0, np.int64)], "score": [np.zeros(0)]}
    if len(rows) and len(queries):
        ids, asked = rows["vec_id"].to_numpy(), queries["query_id"].to_numpy()
        vectors = np.stack(rows["vector"].to_numpy()).astype(np.float64)
        points = np.stack(queries["vector"].to_numpy()).astype(np.float64)
        for at in range(0, len(points), 256):
            block, own = points[at:at + 256], asked[at:at + 256, None] == ids
            scores = np.zeros(own.shape)
            for a, b in zip(block.T, vectors.T):  # one order of addition, so equal vectors get equal scores
                scores += a[:, None] * b
            scores[own] = -np.inf
            least = np.partition(scores, -k, axis=1)[:, -k][:, None] if len(ids) > k else -np.inf
            q, v = np.nonzero((scores >= least) & ~own)
            out["query_id"].append(asked[at + q])
            out["vec_id"].append(ids[v])
            out["score"].append(scores[q, v])
    return pd.DataFrame({c: np.concatenate(parts) for c, parts in out.items()})


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, trees: int = 6, leaf_size: int = 256,
            search_share: float = 0.17, sample_rows: int = 16_384, block_rows: int = 50_000, seed: int = 11) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product found for each row of ``queries``.

    Both have ``vec_id`` and ``vector`` (array of float or double).  Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner product in
    double precision; ties go to the smaller ``vec_id``.  A vector never
    finds its own id.  ``search_share`` of all leaves are visited; with more of them more of the true
    neighbours are found.  The forest is fitted on ``sample_rows`` vectors; all vectors are searched.

    Vectors that are null, empty, all zero or hold a null or non-finite
    component take no part, nor do those whose length is not the most common one.  Rows
    that repeat an id and vector count once.  Of equal vectors only the ``k + 1`` with the smallest ids can be
    among the nearest, so only these are searched.  No rows give no rows.
    """
    spark = vectors.sparkSession
    usable = vectors.select("vec_id", "vector").where("vec_id IS NOT NULL AND size(vector) > 0").where(_usable("vector"))
    sizes = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    length = sizes.n if sizes else 1
    copies = Window.partitionBy("vector").orderBy("vec_id")
    indexed = (usable.where(F.size("vector") == length).dropDuplicates(["vec_id", "vector"])
               .withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy"))
    sample = indexed.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("vector").collect()
    points = np.array([r.vector for r in sample], np.float64).reshape(len(sample), length)
    forest = grow(points, trees, leaf_size, seed)
    shared = spark.sparkContext.broadcast(forest)
    visits = max(trees, round(search_share * forest.n_leaves))

    def file(batches):
        for batch in batches:
            leaves = shared.value.leaves_of(np.stack(batch["vector"].to_numpy()).astype(np.float64)) if len(batch) else []
            yield batch.assign(leaf=[row.tolist() for row in leaves])

    def visit(batches):
        for batch in batches:
            yield batch.assign(leaf=[shared.value.search(np.asarray(v, np.float64), visits) for v in batch["vector"]])

    kind = dict(vectors.dtypes)["vector"]
    asked = (queries.select("vec_id", "vector").where("vec_id IS NOT NULL AND size(vector) > 0").where(_usable("vector"))
             .where(F.size("vector") == length).dropDuplicates(["vec_id", "vector"]))
    # Leaves and their visitors are dealt into blocks, so that a task holds block_rows of either at most on average.
    total, visitors = indexed.count(), asked.count()
    n_rows = 1 + total // (block_rows * max(1, forest.n_leaves // trees))
    n_queries = 1 + int(visitors * search_share) // block_rows
    schema = f"vec_id long, vector {kind}, leaf array<int>"
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    filed = (indexed.select(F.col("vec_id").cast("long"), "vector").mapInPandas(file, schema)
             .select("vec_id", "vector", F.explode("leaf").alias("leaf"))
             .withColumn("a", F.pmod(F.xxhash64("vec_id"), F.lit(n_rows)).cast("int")).withColumn("b", every(n_queries)))
    visiting = (asked.select(F.col("vec_id").cast("long"), "vector").mapInPandas(visit, schema)
                .select(F.col("vec_id").alias("query_id"), "vector", F.explode("leaf").alias("leaf"))
                .withColumn("b", F.pmod(F.xxhash64("query_id"), F.lit(n_queries)).cast("int")).withColumn("a", every(n_rows)))
    found = (filed.groupBy("leaf", "a", "b").cogroup(visiting.groupBy("leaf", "a", "b"))
             .applyInPandas(lambda key, rows, asking: _rank_leaf(key, rows, asking, k),
                            "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings found for every twentieth id."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
