"""Hard negatives against the scores of all pairs."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from escrowcast.llm import hard_negatives


def plain_negatives(ids, labels, x, every, k=5, percent=80):
    found = []
    for a in np.flatnonzero(ids % every == 0):
        scores = x @ x[a]
        order = np.lexsort((ids, -scores))
        positives = [i for i in order if labels[i] == labels[a] and i != a][:k]
        others = [i for i in order if labels[i] != labels[a]]
        for p in positives:
            fits = [i for i in others if percent * scores[p] <= 100 * scores[i] <= 100 * scores[p]][:k]
            found += [(ids[a], ids[p], rank, ids[i], scores[p], scores[i]) for rank, i in enumerate(fits, start=1)]
    return sorted(tuple(int(v) for v in row) for row in found)


@pytest.mark.parametrize("bucket_rows", [40, 8_192])
def test_negatives_of_made_up_vectors(spark, bucket_rows):
    draw = np.random.default_rng(8)
    centres = draw.normal(size=(12, 8))
    kind = draw.integers(12, size=700)
    x = np.floor(256 * (centres[kind] + 0.3 * draw.normal(size=(700, 8)))).astype(int)
    x[200:420] = x[7]  # a third of all vectors are equal
    x[430:435] = 0
    x[435:470] *= 100
    labels = np.where(draw.random(700) < 0.4, 0, kind % 5)
    labels[699] = 77  # a label of its own
    rows = [(i, int(labels[i]), v.tolist()) for i, v in enumerate(x)]
    odd = [(700, None, [1] * 8), (710, 1, None), (720, 1, []), (730, 1, [1, None] * 4), (740, 1, [5, 6]),
           (None, 1, [1] * 8), (750, 2, [2**40] * 8), rows[0], rows[3]]
    table = (spark.createDataFrame([*rows, *odd], "vec_id long, label int, vector array<long>")
             .selectExpr("*", "1 AS length", "'s' AS size").repartition(3))
    found = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0, bucket_rows=bucket_rows)
    want = plain_negatives(np.arange(700), labels, x, 10)
    assert len(want) > 500
    assert sorted(map(tuple, found.collect())) == want
    assert hard_negatives.hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_values_that_are_no_numbers_take_no_part(spark, tmp_path):
    rows = [(0, 1, [1.0, 0.5]), (1, 1, [1.0, 0.3]), (2, 2, [1.0, 0.4]), (3, 2, [1.0, float("nan")]),
            (4, 2, [1.0, float("inf")]), (5, 2, [1.0, 1e30]), (6, None, [1.0, 0.5])]
    (spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>")
     .write.parquet(f"{tmp_path}/embeddings.parquet"))
    found = hard_negatives.embedding_hard_negatives(spark, str(tmp_path)).collect()
    # The first row moves to label 2, where only the third is left; the second alone has another label.
    assert [tuple(r) for r in found] == [(0, 2, 1, 1, 256 * 256 + 128 * 102, 256 * 256 + 128 * 76)]


def test_negatives_of_all_embeddings(spark, sf_dir):
    table = pq.read_table(f"{sf_dir}/embeddings.parquet")
    ids, labels = table["vec_id"].to_numpy(), table["label"].to_numpy()
    x = np.floor(256 * np.stack(table["embedding"].to_numpy()).astype(np.float64)).astype(np.int64)
    labels = np.where(ids % 7 == 0, (labels + 1) % 10, labels)
    found = hard_negatives.embedding_hard_negatives(spark, sf_dir)
    assert sorted(map(tuple, found.collect())) == plain_negatives(ids, labels, x, 100)
