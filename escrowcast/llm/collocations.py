"""Collocations: words that stand together more often than apart, mined with stripes.

Each task turns its texts into stripes: a prefix of up to three words keys the
counts of the words that follow it.  Stripes are merged element by element, so
a prefix as common as "the" is spread over all tasks.  The merged structure
holds everything a phrase is judged by: its count, the counts of its parts,
and, as the largest count among its extensions, whether a longer phrase
stands for it.

No phrase is more frequent than its parts.  Passes over the texts therefore count
hashes of single words first, then of pairs and of triples whose parts were
frequent, and only phrases whose parts all have a frequent hash enter the
stripes; the exact counts decide afterwards.
"""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from escrowcast.sources.tables import read_table

_ENDS = ".,;:!?\n\x0b\x0c\r"
_SEPARATOR = re.compile(rf"[ \t{_ENDS}]")
_END = b"\xff"  # in no UTF-8 text
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ" + _ENDS.encode(),
                         b"abcdefghijklmnopqrstuvwxyz" + _END * len(_ENDS))

PHRASE_WORDS = 4
HASH_BITS = 1 << 26  # size of the broadcast set of frequent hashes, whatever the corpus
CHUNK_WORDS = 1 << 20  # words that a task counts at a time
HELD_HASHES = 1 << 21  # hashes that a task gathers before it sends them
_STRIPES = "lang string, size int, prefix string, next array<string>, n array<long>"


def _slices(text: str, chars: int):
    """``text`` in parts of at least ``chars`` characters that end at a separator."""
    at = 0
    while at < len(text):
        cut = _SEPARATOR.search(text, at + chars)
        end = cut.end() if cut else len(text)
        yield text[at:end]
        at = end


class _Words:
    """Numbered words of many texts: place 0 ends a piece; ``langs`` numbers the language of each place."""

    def __init__(self):
        self.numbers: dict[bytes, int] = defaultdict(count().__next__)
        self.languages: dict[str, int] = defaultdict(count().__next__)
        self.ids: list[np.ndarray] = []
        self.langs: list[np.ndarray] = []
        self.held = self.numbers[_END]

    def add(self, lang: str, text: str) -> None:
        words = text.encode().translate(_PLAIN).replace(_END, b" \xff ").split()
        self.ids.append(np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words)))
        self.langs.append(np.full(len(words), self.languages[lang]))
        self.held += len(words)

    def arrays(self) -> tuple[np.ndarray, np.ndarray]:
        """Ids and languages of all places, with room behind the last for a whole phrase."""
        room = np.zeros(PHRASE_WORDS - 1, np.int64)
        return np.concatenate([*self.ids, room]), np.concatenate([*self.langs, room])

    def rest(self) -> "_Words":
        """The last places, whose phrases may go on in the next part of the same text."""
        ids, langs = (x[:1 - PHRASE_WORDS][1 - PHRASE_WORDS:] for x in self.arrays())
        kept = _Words()
        names, languages = list(self.numbers), list(self.languages)
        for i, lang in zip(ids, langs):
            kept.ids.append(np.array([kept.numbers[names[i]]]))
            kept.langs.append(np.array([kept.languages[languages[lang]]]))
        kept.held = len(ids)
        return kept

    def hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """A 64-bit hash of each word and of each language."""
        return (np.fromiter(map(xxhash.xxh3_64_intdigest, self.numbers), np.uint64, len(self.numbers)),
                np.fromiter((xxhash.xxh3_64_intdigest(x, 1) for x in self.languages), np.uint64, len(self.languages)))


class _Phrases:
    """Phrases that start at the first ``counted`` places of a chunk, judged by the hashes of their parts."""

    def __init__(self, words: _Words, counted: int, frequent: np.ndarray):
        self.ids, self.langs = words.arrays()
        self.counted, self.frequent = counted, frequent
        self.word, self.lang = words.hashes()

    def hashes(self, size: int, places: int) -> np.ndarray:
        """Hashes of the phrases of ``size`` words at the first ``places`` places, in 42 bits: ten name a group, the rest fits an int."""
        mixed = self.lang[self.langs[:places]]
        for i in range(size):
            mixed = (mixed ^ self.word[self.ids[i:i + places]]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        return mixed >> np.uint64(22)

    def stand(self, size: int) -> np.ndarray:
        """True where ``size`` words stand in one piece."""
        found = np.ones(self.counted, bool)
        for i in range(size):
            found &= self.ids[i:i + self.counted] > 0
        return found

    def _frequent(self, size: int, places: int) -> np.ndarray:
        bits = self.hashes(size, places) % np.uint64(HASH_BITS)
        return self.frequent[bits >> np.uint64(6)] >> (bits & np.uint64(63)) & np.uint64(1) > 0

    def promising(self, size: int) -> np.ndarray:
        """True where a phrase of ``size`` words stands whose parts, one word shorter, are frequent."""
        if size == 1:
            return self.stand(1)
        parts = self._frequent(size - 1, self.counted + 1)
        return self.stand(size) & parts[:-1] & parts[1:]

    def likely(self, size: int) -> np.ndarray:
        """True where a phrase of ``size`` words stands that is frequent as far as hashes tell."""
        return self.stand(size) & self._frequent(size, self.counted) if size < PHRASE_WORDS else self.promising(size)


def _chunks(batches, size: int):
    """Word numbers of all texts in chunks of ``size`` words, each with how many of its places are counted in it."""
    words = _Words()
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            for part in _slices(text.as_py(), size):
                words.add(lang, part)
                if words.held >= size:
                    yield words, max(0, len(words.arrays()[0]) - 2 * (PHRASE_WORDS - 1))
                    words = words.rest()
            words.add(lang, ".")
    if words.held:
        yield words, len(words.arrays()[0]) - PHRASE_WORDS + 1


def _packed(hashes: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    """Each hash once with its whole count, in one row per group of hashes.

    A hash takes four bytes this way, and equal counts side by side compress to almost nothing.
    """
    order = np.argsort(hashes)
    hashes, n = hashes[order], n[order]
    first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
    hashes, n = hashes[first], np.add.reduceat(n, first)
    order = np.lexsort((n, hashes >> np.uint64(32)))
    hashes, n = hashes[order], n[order]
    groups, starts = np.unique(hashes >> np.uint64(32), return_index=True)
    offsets = pa.array(np.append(starts, len(n)), pa.int32())
    low = pa.array(hashes.astype(np.uint32).view(np.int32))
    return pa.RecordBatch.from_arrays(
        [pa.array(groups.astype(np.int32)), pa.ListArray.from_arrays(offsets, low),
         pa.ListArray.from_arrays(offsets, pa.array(n, pa.int64()))], ["part", "hash", "n"])


def _hash_counts(batches, chunk_words: int, size: int, frequent: np.ndarray):
    held, n_held = [], 0
    for words, counted in _chunks(batches, chunk_words):
        phrases = _Phrases(words, counted, frequent)
        held.append(np.unique(phrases.hashes(size, counted)[phrases.promising(size)], return_counts=True))
        n_held += len(held[-1][0])
        if n_held >= HELD_HASHES:
            yield _packed(*map(np.concatenate, zip(*held)))
            held, n_held = [], 0
    if n_held:
        yield _packed(*map(np.concatenate, zip(*held)))


def _stripe_batch(size: int, langs: pa.Array, prefixes: pa.Array, starts: np.ndarray, words: pa.Array,
                  n: np.ndarray) -> pa.RecordBatch:
    offsets = pa.array(np.append(starts, len(n)), pa.int32())
    return pa.RecordBatch.from_arrays(
        [langs, pa.array(np.full(len(langs), size), pa.int32()), prefixes, pa.ListArray.from_arrays(offsets, words),
         pa.ListArray.from_arrays(offsets, pa.array(n, pa.int64()))], ["lang", "size", "prefix", "next", "n"])


def _stripes(batches, chunk_words: int, frequent: np.ndarray):
    """Stripes of each chunk by prefix length; the one of size 0 holds the number of all words."""
    for words, counted in _chunks(batches, chunk_words):
        found = _Phrases(words, counted, frequent)
        names = pa.array([b"", *list(words.numbers)[1:]], pa.binary()).cast(pa.string())
        languages = pa.array(list(words.languages), pa.string())
        # ``prefix`` numbers the words so far at each place; ``phrases`` and ``spoken`` have their text and language.
        phrases, spoken = pa.array([""] * len(languages), pa.string()), np.arange(len(languages))
        n_words = np.bincount(found.langs[:counted][found.stand(1)], minlength=len(languages))
        yield _stripe_batch(0, languages, phrases, spoken, phrases, n_words)
        at = np.flatnonzero(found.likely(1))
        prefix = found.langs[at]
        for size in range(1, PHRASE_WORDS + 1):
            extended = prefix * len(names) + found.ids[at + size - 1]
            keys, number, n = np.unique(extended, return_inverse=True, return_counts=True)
            before, last = keys // len(names), names.take(pa.array(keys % len(names)))
            owners, starts = np.unique(before, return_index=True)
            yield _stripe_batch(size, languages.take(pa.array(spoken[owners])), phrases.take(pa.array(owners)), starts,
                                last, n)
            if size == PHRASE_WORDS:
                break
            goes_on = found.likely(size + 1)[at]
            at, prefix, spoken = at[goes_on], number[goes_on], spoken[before]
            phrases = last if size == 1 else pc.binary_join_element_wise(phrases.take(pa.array(before)), last, " ")


def _frequent_hashes(texts: DataFrame, min_count: int, chunk_words: int) -> np.ndarray:
    """A set of ``HASH_BITS`` bits with those of all words, pairs and triples that occur ``min_count`` times."""
    found = np.zeros(HASH_BITS // 64, np.uint64)
    for size in range(1, PHRASE_WORDS):
        known = texts.sparkSession.sparkContext.broadcast(found)
        hashes = texts.mapInArrow(lambda batches: _hash_counts(batches, chunk_words, size, known.value),
                                  "part int, hash array<int>, n array<long>")
        # The groups are dealt out packed; all counts of a hash then lie in one partition.
        counts = (hashes.repartition("part").select("part", F.inline(F.arrays_zip("hash", "n")))
                  .groupBy("part", "hash").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))
        bit = F.col("hash").cast("long").bitwiseAND(HASH_BITS - 1)
        rows = (counts.select(F.shiftright(bit, 6).alias("at"), bit.bitwiseAND(63).alias("bit"))
                .groupBy("at").agg(F.bit_or(F.expr("shiftleft(1L, int(bit))")).alias("bits")).toPandas())
        found = found.copy()
        found[rows["at"].to_numpy(np.int64)] |= rows["bits"].to_numpy(np.int64).view(np.uint64)
    return found


def merged_stripes(docs: DataFrame, min_count: int, chunk_words: int = CHUNK_WORDS) -> DataFrame:
    """Every phrase of one to four words that occurs ``min_count`` times in its language.

    ``size`` is its number of words, ``prefix`` all but the last, ``next`` the
    last and ``n`` how often it occurs.  A row of size 0 has the number of all words.
    """
    texts = (docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                         F.col("text").cast("string").alias("text")).where("text IS NOT NULL"))
    shared = docs.sparkSession.sparkContext.broadcast(_frequent_hashes(texts, min_count, chunk_words))
    stripes = texts.mapInArrow(lambda batches: _stripes(batches, chunk_words, shared.value), _STRIPES)
    return (stripes.select("lang", "size", "prefix", F.inline(F.arrays_zip("next", "n")))
            .groupBy("lang", "size", "prefix", "next").agg(F.sum("n").alias("n"))
            .where((F.col("size") == 0) | (F.col("n") >= min_count)).checkpoint())


def find_collocations(docs: DataFrame, top: int = 2_000, min_count: int = 30, absorbed_percent: int = 80,
                      chunk_words: int = CHUNK_WORDS) -> DataFrame:
    """The ``top`` phrases of two to four words of each language of ``docs`` (``lang``, ``text``).

    Pieces of a text end at punctuation marks and line ends; words are what
    blanks and tabs part, with A-Z in lower case.  A phrase that occurs ``a`` times and can be
    cut into parts that occur ``l`` and ``r`` times scores
    ``2,000,000 * a / (l + r)``, rounded down, at its weakest cut (the first of equals).  It is
    left out if a longer phrase that holds it occurs at least ``absorbed_percent`` as
    often.  Returns ``lang``, ``rank`` from 1 (by score, ``a``, then phrase), ``phrase``, ``a``,
    ``l``, ``r``, ``n`` (all words of the language) and ``score``.

    Null texts hold no words; a null language counts as ``und``.  Repeated
    rows count as often as they stand there.  No rows, or no frequent phrases, give no rows;
    further columns are ignored.
    """
    exact = "decimal(38,0)"
    merged = merged_stripes(docs, min_count, chunk_words)
    phrases = merged.where("size > 0").select(
        "lang", "size", "prefix", F.ltrim(F.concat_ws(" ", "prefix", "next")).alias("phrase"), F.col("n").alias("a"))
    longer = phrases.where("size > 1")
    # A phrase two words longer is no more frequent than the one between, so the next size is enough.
    inner = F.explode(F.array("prefix", F.expr("substring_index(phrase, ' ', 1 - size)")))
    extended = (longer.select("lang", inner.alias("phrase"), "a").groupBy("lang", "phrase")
                .agg(F.max("a").cast(exact).alias("longest")))
    absorbed = F.coalesce(F.col("longest") * 100 >= F.col("a").cast(exact) * absorbed_percent, F.lit(False))
    cuts = (longer.join(extended, ["lang", "phrase"], "left").where(~absorbed)
            .select("lang", "phrase", "a", "size", F.explode(F.expr("sequence(1, size - 1)")).alias("k"))
            .withColumns({"left": F.expr("substring_index(phrase, ' ', k)"),
                          "right": F.expr("substring_index(phrase, ' ', k - size)")}))
    lefts, rights = (phrases.select("lang", F.col("phrase").alias(side), F.col("a").alias(name))
                     for side, name in (("left", "l"), ("right", "r")))
    scored = (cuts.join(lefts, ["lang", "left"]).join(rights, ["lang", "right"])
              .withColumn("score", F.expr(f"(cast(a AS {exact}) * 2000000) div (cast(l AS {exact}) + r)"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))

    def best(rows: DataFrame, *group) -> DataFrame:
        order = Window.partitionBy("lang", *group).orderBy(F.desc("score"), F.desc("a"), "phrase")
        return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)

    # Phrases are ranked in groups first, so that no task ranks all those of a large language.
    groups = 1 + merged.count() // 100_000
    ranked = best(best(scored, F.pmod(F.xxhash64("phrase"), F.lit(groups))))
    totals = merged.where("size = 0").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of each language over all documents."""
    return find_collocations(read_table(spark, data_dir, "documents"))
