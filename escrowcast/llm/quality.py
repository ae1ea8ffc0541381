"""Quality scores of documents, learned from preferences between pairs.

Every labelled good document is preferred to every labelled bad one.  A
Bradley-Terry model gives each document the score ``w . x`` of its features x
and explains a preference by the logistic function of the score difference, so w
minimises the logistic loss on feature differences of pairs.  Every labelled
document takes part: they are dealt into groups, and all pairs within a group
count.  Documents above a quantile of the labelled documents' scores, the share
of bad ones among them, are predicted to be good.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from escrowcast.llm.corpus import documents, is_held_out
from escrowcast.sources.tables import read_table

# Groups of bytes whose share of a text is a feature: each punctuation mark, and kinds of characters.
_GROUPS = [m.encode() for m in string.punctuation] + [g.encode() for g in (
    string.ascii_lowercase, string.ascii_uppercase, string.digits, "\n", " \t")] + [bytes(range(128, 256))]
_GROUP_OF_BYTE = np.zeros((256, len(_GROUPS)))
for _i, _group in enumerate(_GROUPS):
    _GROUP_OF_BYTE[list(_group), _i] = 1
N_FEATURES = len(_GROUPS) + 5


def features(text: str | None) -> np.ndarray:
    """Shares of kinds of characters, and length, variety and layout of the words; a null text counts as empty."""
    raw = (text or "").encode("utf-8", "replace")
    words, lines = raw.split(), raw.count(b"\n") + 1
    shares = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ _GROUP_OF_BYTE / max(1, len(raw))
    n = max(1, len(words))
    rest = [np.log1p(len(words)), len(set(words)) / n, np.log1p(len(raw) / n), np.log1p(n / lines), float(not words)]
    return np.concatenate([np.sqrt(shares), rest])


@dataclass(frozen=True)
class PreferenceModel:
    """``weights`` of the features and the score ``threshold`` between bad and good."""
    weights: np.ndarray
    threshold: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """0 to 1; 0.5 at the threshold."""
        return 1 / (1 + np.exp(-np.clip(x @ self.weights - self.threshold, -30, 30)))


def _pair_sums(good: np.ndarray, bad: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slope and curvature of the logistic loss, summed over all pairs of a good and a bad document."""
    doubt = 1 / (1 + np.exp(np.clip((good @ weights)[:, None] - bad @ weights, -30, 30)))
    slope = good.T @ doubt.sum(axis=1) - bad.T @ doubt.sum(axis=0)
    bend = doubt * (1 - doubt)
    cross = good.T @ bend @ bad
    return slope, ((good.T * bend.sum(axis=1)) @ good + (bad.T * bend.sum(axis=0)) @ bad - cross - cross.T)


def _matrix(values: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(values)).reshape(-1, N_FEATURES)


def _groups(known: DataFrame, n_good: int, n_bad: int, group_size: int) -> DataFrame:
    """The features of the good and of the bad documents of each group.

    A document of the rarer label joins several groups if there are too few for all.
    """
    groups = max(1, (n_good + n_bad) // group_size)
    copies = min(groups, max(1, groups * group_size // 10 // min(n_good, n_bad)))
    times = F.when(F.col("good") == F.lit(n_good <= n_bad), copies).otherwise(1)
    group = F.pmod(F.pmod(F.xxhash64("doc_id"), F.lit(groups)) + F.col("copy"), F.lit(groups))
    part = lambda good: F.array_sort(F.collect_list(F.when(F.col("good") == F.lit(good), F.col("x"))))
    dealt = known.select("doc_id", "good", "x", F.explode(F.sequence(F.lit(0), times - 1)).alias("copy"))
    return dealt.groupBy(group.alias("group")).agg(
        part(True).alias("good"), part(False).alias("bad"))


def fit_on(docs: DataFrame, labels: DataFrame, group_size: int = 200, penalty: float = 1e-3,
           rounds: int = 25) -> PreferenceModel:
    """Fit on all of ``docs`` (``doc_id``, ``text``) that have ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Newton's method; each step sums slopes and curvatures over the groups in
    Spark tasks.  Null labels and labels without a document are not used.  If
    one of the two labels never occurs, all documents score 0.5.
    """
    def read(batches):
        for batch in batches:
            rows = [features(t.as_py()).tobytes() for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], ["doc_id", "x"])
    given = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.col("quality").cast("int") == 1).alias("good"))
    known = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
             .mapInArrow(read, "doc_id long, x binary").join(given, "doc_id").checkpoint())
    n_good, n_bad = known.agg(F.count_if("good"), F.count_if(~F.col("good"))).first()
    if not n_good or not n_bad:
        return PreferenceModel(np.zeros(N_FEATURES), 0.0)
    groups = _groups(known, n_good, n_bad, group_size).checkpoint()

    def total(sums, n_sums: int) -> np.ndarray:
        """Sum over all groups of the numbers that ``sums`` gives for one; each task returns one row."""
        def run(batches):
            added = np.zeros(n_sums)
            for batch in batches:
                for good, bad in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                    added += sums(_matrix(good), _matrix(bad))
            yield pa.RecordBatch.from_arrays([pa.array([added.tobytes()], pa.binary())], ["sums"])
        rows = groups.select("good", "bad").mapInArrow(run, "sums binary").collect()
        return np.sum([np.frombuffer(r.sums) for r in sorted(rows)], axis=0)

    def moments(good: np.ndarray, bad: np.ndarray) -> np.ndarray:
        x = np.concatenate([good, bad])
        return np.concatenate([[len(x), len(good) * len(bad)], x.sum(axis=0), (x**2).sum(axis=0)])
    n, pairs, *rest = total(moments, 2 + 2 * N_FEATURES)
    mean, square = np.array(rest).reshape(2, N_FEATURES) / n
    scale = np.sqrt(np.maximum(square - mean**2, 0)) + 1e-3
    weights = np.zeros(N_FEATURES)
    for _ in range(rounds):
        def step(good: np.ndarray, bad: np.ndarray, at: np.ndarray = weights) -> np.ndarray:
            slope, bend = _pair_sums(good / scale, bad / scale, at)
            return np.concatenate([slope, bend.ravel()])
        sums = total(step, N_FEATURES * (N_FEATURES + 1)) / max(pairs, 1)
        slope, bend = sums[:N_FEATURES] - penalty * weights, sums[N_FEATURES:].reshape(N_FEATURES, N_FEATURES)
        change = np.linalg.solve(bend + penalty * np.eye(N_FEATURES), slope)
        weights = weights + change
        if np.abs(change).max() < 1e-4:
            break
    weights = weights / scale

    def scores(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(_matrix(batch.column(0).to_pylist()) @ weights)], ["score"])
    scored = known.select("x").mapInArrow(scores, "score double")
    below = scored.agg(F.percentile_approx("score", n_bad / (n_good + n_bad), 100_000)).first()[0]
    above = scored.where(F.col("score") > below).agg(F.min("score")).first()[0]
    return PreferenceModel(weights, below if above is None else (below + above) / 2)


def score(docs: DataFrame, model: PreferenceModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every row of ``docs`` (``doc_id``, ``text``).

    Null and empty texts are scored like any other; texts are read whole;
    repeated rows are returned as they come; further columns are ignored.
    """
    def run(batches):
        for batch in batches:
            x = np.array([features(t.as_py()) for t in batch.column(1)]).reshape(batch.num_rows, N_FEATURES)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(x))], ["doc_id", "score"])
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(run, "doc_id long, score double"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, learned from the labels outside the held-out third."""
    docs = documents(spark, data_dir)
    labels = read_table(spark, data_dir, "labels").where(~is_held_out(F.col("doc_id")))
    return score(docs, fit_on(docs, labels)).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
