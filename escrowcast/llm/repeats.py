"""Removing passages that repeat across documents, by hashing lines cut at sentence ends.

Units are lines, cut further behind full stops, exclamation and question marks, so that
a passage is found also where it stands inside a longer line.  A unit is
compared by the digest of its words in lower case, without the closing marks.  All but the earliest
occurrence (smallest ``doc_id``, then position) of a unit are repeats, and
neighbouring repeats form a passage.  A whole line that an earlier line equals unit
by unit is removed whatever its length; other passages below ``min_words`` words,
such as a short sentence within a longer line, stay in place.

Lines of program code repeat without being copies of each other.  A paragraph
with a line of nothing but brackets, or with an indented line, is therefore one unit.
"""

from __future__ import annotations

import re

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from escrowcast.llm.corpus import documents

_PARAGRAPH = re.compile(r"[^\n]+(?:\n[^\n]+)*")
_CODE = re.compile(r"^(?:\t| {4})|^[\s{}()\[\];,]*[{}()\[\]][\s{}()\[\];,]*$", re.MULTILINE)
_LINE = re.compile(r"[^\n]+")
_UNIT = re.compile(r"[^\n.!?]+[.!?]*")

UNITS_SCHEMA = "doc_id long, unit long, start long, end long, words long, line long, digest binary"


def _digest(words: str) -> bytes:
    return xxhash.xxh3_128_digest(words.encode("utf-8", "replace"))


def _line_rows(text: str, min_words: int):
    """The rows of ``units`` for one text, without its id."""
    number = 0
    for paragraph in _PARAGRAPH.finditer(text):
        if _CODE.search(paragraph[0]):
            words = paragraph[0].lower().split()
            if words:
                yield number, *paragraph.span(), len(words), 1, _digest(" ".join(words))
                number += 1
        else:
            for row in _prose_rows(text, paragraph, min_words, number):
                yield row
                number = max(number, row[0] + 1)


def _prose_rows(text: str, paragraph: re.Match, min_words: int, number: int):
    for line in _LINE.finditer(text, *paragraph.span()):
        found = []
        for match in _UNIT.finditer(text, line.start(), line.end()):
            words = match[0].lower().rstrip(".!?").split()
            if words:
                found.append((match.start(), match.end(), len(words), " ".join(words)))
        for i, (start, end, n, words) in enumerate(found):
            yield number + i, start, end, n, int(len(found) == 1), _digest(words)
        n_words = sum(n for _, _, n, _ in found)
        if len(found) > 1 and n_words < min_words:
            # No unit holds a full stop between words, so these digests are none of a unit.
            yield number, found[0][0], found[-1][1], n_words, len(found), _digest(".".join(f[3] for f in found))
        number += len(found)


def units(docs: DataFrame, min_words: int) -> DataFrame:
    """Every unit that has words: its number in the document, its span (end exclusive), words and digest.

    ``line`` is 1 for a unit that is a whole line, else 0.  A line of several units has a row of its own, with their
    number as ``line``, if it is below ``min_words`` words; the units of a longer one make a passage by themselves.
    """
    def run(batches):
        for batch in batches:
            columns = [], [], [], [], [], [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for row in _line_rows(text.as_py() or "", min_words):
                    for column, value in zip(columns, (doc_id, *row)):
                        column.append(value)
            types = [pa.int64()] * 6 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             ["doc_id", "unit", "start", "end", "words", "line", "digest"])
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .where("doc_id IS NOT NULL AND text IS NOT NULL").mapInArrow(run, UNITS_SCHEMA))


def repeated_passages(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """Passages of ``docs`` (``doc_id``, ``text``) that an earlier text already holds.

    Returns one row per passage to remove: ``doc_id``, ``start`` and ``end``
    (characters of the original text, end exclusive), ``n_words`` and
    ``first_doc_id``, the document that keeps the passage's first unit.

    Null and empty texts and rows without ``doc_id`` hold no passages.  Within
    a document the first of equal passages stays.  Rows that repeat a
    ``doc_id`` with the same text count once.  No rows give no passages;
    further columns are ignored.
    """
    all_units = units(docs, min_words).checkpoint()
    place = F.struct("doc_id", "unit")
    # One column for all places, so that every use below needs the same columns and shares one shuffle.
    places = F.struct(F.min(place).alias("first"), F.max(place).alias("last"),
                      F.min(F.when(F.col("line") > 0, place)).alias("first_line"))
    first = (all_units.groupBy("digest").agg(places.alias("places"), F.count("*").alias("n"))
             .where("places.first < places.last"))
    # Fewer than 2,000 digests can each hold over a 2,000th of all units; they are broadcast, so that
    # the rows of a very common unit stay where they are.
    is_common = F.col("n") * 2_000 > all_units.count()
    common = F.broadcast(first.where(is_common))
    others = all_units.join(common, "digest", "left_anti").join(first.where(~is_common), "digest")
    repeats = (all_units.join(common, "digest").unionByName(others).where(place > F.col("places.first"))
               .select("doc_id", "unit", "start", "end", "words", "line", F.col("places.first.doc_id").alias("first_doc_id"),
                       F.when((F.col("line") > 0) & (place > F.col("places.first_line")),
                              F.col("unit") + F.col("line")).alias("until"))
               .dropDuplicates(["doc_id", "unit", "line"]))
    in_document = Window.partitionBy("doc_id").orderBy("unit")
    run = F.col("unit") - F.row_number().over(in_document)
    # A repeated line covers its units; its own row has the number of the first of them.
    covered = F.coalesce(F.max("until").over(in_document) > F.col("unit"), F.lit(False))
    return (repeats.withColumn("covered", covered).where("line < 2").withColumn("run", run)
            .withColumn("run_words", F.sum("words").over(Window.partitionBy("doc_id", "run")))
            .where(F.col("covered") | (F.col("run_words") >= min_words)).withColumn("run", run)
            .groupBy("doc_id", "run")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("words").alias("n_words"),
                 F.min_by("first_doc_id", "unit").alias("first_doc_id")).drop("run"))


def without_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` with the given passages cut out of ``text`` and a column ``kept``.

    ``kept`` lists for every remaining stretch its ``start`` in the original text and in the new one
    (``new_start``) and its ``length``, so places in either text can be found
    in the other.  A null text stays null, with nothing kept.
    """
    cuts = passages.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("_cuts"))
    stretches = """
        filter(transform(array_append(_cuts, named_struct('start', bigint(length(text)), 'end', bigint(length(text)))),
                         (c, i) -> struct(if(i = 0, 0L, _cuts[i - 1].end) AS start, c.start AS stop)),
               s -> s.stop > s.start)"""
    kept = """
        transform(_stretches, (s, i) -> struct(s.start AS start,
            aggregate(slice(_stretches, 1, i), 0L, (n, p) -> n + p.stop - p.start) AS new_start,
            s.stop - s.start AS length))"""
    text = "array_join(transform(kept, k -> substring(text, int(k.start) + 1, int(k.length))), '')"
    no_cuts = F.expr("cast(array() as array<struct<start: bigint, end: bigint>>)")
    return (docs.join(cuts, "doc_id", "left").withColumn("_cuts", F.coalesce("_cuts", no_cuts))
            .withColumn("_stretches", F.expr(stretches))
            .withColumn("kept", F.expr(kept))
            .withColumn("text", F.when(F.col("text").isNotNull(), F.expr(text))).drop("_cuts", "_stretches"))


def repeated_document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of all documents that an earlier document, or an earlier place, already holds."""
    return repeated_passages(documents(spark, data_dir))
