"""Language of whole texts by a string kernel.

Two texts are compared by the character n-grams of several lengths that occur
in them, however often: the blended-spectrum presence kernel, normalised to 1
for equal sets.  Kernel ridge regression, one language against the rest, is
fitted on the kernel values with a set of landmark texts (Nyström method).
N-grams are hashed to a fixed number of places, so a landmark is a row of a
matrix and the fitted model folds into one matrix with a column per language;
texts are scored in batches by a product with it.

A long text would hold nearly every place, whatever its language.  Texts are
therefore read in segments of bounded length that cover them whole, and the
scores of a text's segments are averaged by the number of their letters.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from escrowcast.llm.corpus import documents, is_held_out
from escrowcast.sources.tables import read_table

UNDETERMINED = "und"
_LENGTHS = (1, 2, 3, 4)
_PLACES = 1 << 15
_SEGMENT = 1 << 12  # characters whose n-grams are marked together
_BATCH = 128        # segments scored in one product


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def segments(text: str | None) -> list[str]:
    """The whole text in pieces of nearly equal length, none above the length of a segment."""
    text = text or ""
    n = -(-len(text) // _SEGMENT)
    return [text[len(text) * i // n:len(text) * (i + 1) // n] for i in range(n)]


def mark_grams(segment: str, places: np.ndarray) -> int:
    """Set 1 at the place of every n-gram of the segment's letters; returns the number of letters.

    Case is ignored, and everything between letters counts as one space.
    """
    codes = np.frombuffer(segment.lower().encode("utf-32-le", "replace"), "<u4")
    letter = _letters()[codes]
    if not letter.any():
        return 0
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    spaced = np.where(letter, codes, 32)[keep].astype(np.uint32)
    grams = np.zeros(len(spaced), np.uint32)
    for n in range(1, max(_LENGTHS) + 1):
        grams = (grams[:len(spaced) - n + 1] + spaced[n - 1:] + np.uint32(n)) * np.uint32(2654435761)
        if n in _LENGTHS:
            places[(grams ^ (grams >> np.uint32(15))) >> np.uint32(17)] = 1
    return int(letter.sum())


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` holds a column per language of ``languages``."""
    languages: list[str]
    weights: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        totals, letters = np.zeros((len(texts), max(1, len(self.languages)))), np.zeros(len(texts))
        pieces = ((i, segment) for i, text in enumerate(texts) for segment in segments(text))
        while self.languages and (part := list(islice(pieces, _BATCH))):
            grams = np.zeros((len(part), _PLACES), np.float32)
            n = np.array([mark_grams(segment, row) for (_, segment), row in zip(part, grams)])
            values = (grams @ self.weights) / np.sqrt(np.maximum(grams.sum(axis=1, keepdims=True), 1))
            owner = [i for i, _ in part]
            np.add.at(totals, owner, values * n[:, None])
            np.add.at(letters, owner, n)
        values = totals / np.maximum(letters, 1)[:, None]
        sure = np.clip((values.max(axis=1) + 1) / 2, 0, 1) if len(texts) else []
        return ([self.languages[best] if n else UNDETERMINED for best, n in zip(values.argmax(axis=1), letters)],
                [float(s) if n else 0.0 for s, n in zip(sure, letters)])


def fit(langs: list[str], grams: np.ndarray, landmarks: int = 256, ridge: float = 1e-2) -> LanguageModel:
    """Kernel ridge regression on rows of n-gram marks; landmarks are spread evenly over the rows."""
    languages = sorted(set(langs))
    if not languages:
        return LanguageModel([], np.zeros((_PLACES, 0), np.float32))
    rows = grams / np.sqrt(np.maximum(grams.sum(axis=1, keepdims=True), 1))
    marks = rows[np.unique(np.linspace(0, len(rows) - 1, min(landmarks, len(rows))).astype(int))]
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    good = values > 1e-6 * values.max()
    to_features = vectors[:, good] / np.sqrt(values[good])
    features = (rows @ marks.T).astype(np.float64) @ to_features
    targets = np.where(np.array(langs)[:, None] == np.array(languages), 1.0, -1.0)
    inner = features.T @ features + ridge * len(rows) / features.shape[1] * np.eye(features.shape[1])
    solved = np.linalg.solve(inner, features.T @ targets)
    return LanguageModel(languages, (marks.T @ (to_features @ solved)).astype(np.float32))


def fit_on(labelled: DataFrame, per_language: int = 300) -> LanguageModel:
    """Fit on rows (``doc_id``, ``text``, ``lang``): at most ``per_language`` of each language, picked by a hash of the id.

    A long text teaches by one of its segments, picked by its id.  Rows with a
    null language or a picked segment without letters are not used.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    picked = (labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "lang")
              .withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_language).select("doc_id").distinct())

    def grams(batches):
        for batch in batches:
            rows = []
            for doc_id, lang, text in zip(*(batch.column(c).to_pylist() for c in range(3))):
                places, parts = np.zeros(_PLACES, np.uint8), segments(text) or [""]
                known = mark_grams(parts[doc_id % len(parts)], places)
                rows.append((lang, np.packbits(places).tobytes() if known else None))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([r[0] for r in rows], pa.string()),
                                              pa.array([r[1] for r in rows], pa.binary())], ["doc_id", "lang", "grams"])

    # The picked ids are at most per_language for each language, so they are small enough to broadcast.
    sample = (labelled.where("lang IS NOT NULL").join(F.broadcast(picked), "doc_id", "left_semi")
              .select(F.col("doc_id").cast("long"), "lang", "text")
              .mapInArrow(grams, "doc_id long, lang string, grams binary").where("grams IS NOT NULL").collect())
    sample.sort(key=lambda r: (r.doc_id, r.lang))
    marks = np.array([np.unpackbits(np.frombuffer(r.grams, np.uint8)) for r in sample], np.float32)
    return fit([r.lang for r in sample], marks)


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every row of ``docs`` (``doc_id``, ``text``).

    A null text or one without letters is ``und`` with score 0, as is every
    text if the model knows no language.  Texts are read whole; repeated rows
    are returned as they come; further columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            names, scores = shared.value.predict(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()),
                                              pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(run, "doc_id long, lang_pred string, score double"))


def corpus_model(spark: SparkSession, data_dir: str) -> LanguageModel:
    """The model of the languages that documents outside the held-out third are marked with."""
    labelled = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return fit_on(labelled.where(~is_held_out(F.col("doc_id"))))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document."""
    found = predict(documents(spark, data_dir), corpus_model(spark, data_dir))
    return found.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
