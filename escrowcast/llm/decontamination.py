"""Finding passages of benchmark items in documents with a prefix-filtered set join.

An item is cut into windows of ``size`` consecutive words, a window into
shingles of up to three words.  A document holds a window only if it holds all
of its shingles, so it must hold the rarest one: the window's prefix.  Rarity
is counted over all documents, and windows with a shingle that no document has
are left out.  Documents and windows are joined on the prefix alone.  A
candidate is dropped if the window would start before or end after the document
(length and positional bounds), and what remains is compared word by word.

Documents and items are Spark tables throughout and may be of any size.  A
bitmap of fixed size keeps most shingles that no window has from being shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from escrowcast.llm.corpus import documents
from escrowcast.sources.tables import read_table

# Every byte below 0x80 but digits and letters separates words; A-Z become a-z.
_WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
_SHINGLE = 3            # words of a shingle; a shorter window is one shingle
_BUCKET_BITS = 1 << 15  # bits of one row of Spark's bitmap functions
_WINDOWS = 10_000       # windows of an item written at a time
_GROUP = 1 << 20        # characters of short texts that are hashed together


def words_of(text: str | None) -> list[bytes]:
    """The words of a text in lower case; none for null."""
    return (text or "").encode("utf-8", "replace").translate(_WORD_BYTES).split()


def shingle_hashes(words: list[bytes], length: int) -> np.ndarray:
    """A 64-bit hash of every ``length`` consecutive words."""
    own = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = max(0, len(words) - length + 1)
    hashes = np.full(n, length, np.uint64)
    for i in range(length):
        hashes = (hashes ^ own[i:i + n]) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    return hashes.view(np.int64)


def item_windows(items: DataFrame, size: int) -> DataFrame:
    """``item_id``, ``window`` (its words), ``n`` (their number) and ``shingles`` (hashes) of all windows.

    An item of fewer words is one window; one without words or id has none.
    """
    def cut(batches):
        for batch in batches:
            for item_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = words_of(text)
                n = min(size, len(words))
                per_window = n - min(_SHINGLE, n) + 1
                hashes = shingle_hashes(words, min(_SHINGLE, n)) if words else []
                starts = range(len(words) - n + 1 if words else 0)
                for part in (starts[i:i + _WINDOWS] for i in range(0, len(starts), _WINDOWS)):
                    yield pa.RecordBatch.from_arrays([
                        pa.array([item_id] * len(part), pa.string()),
                        pa.array([b" ".join(words[s:s + n]).decode() for s in part], pa.string()),
                        pa.array([n] * len(part), pa.int32()),
                        pa.array([hashes[s:s + per_window] for s in part], pa.list_(pa.int64())),
                    ], ["item_id", "window", "n", "shingles"])
    return (items.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
            .where("item_id IS NOT NULL")
            .mapInArrow(cut, "item_id string, window string, n int, shingles array<long>").distinct())


class ShingleFilter:
    """A bitmap of ``bits`` places that tells which shingles may be in a table; it has the same size for any table."""

    def __init__(self, shingles: DataFrame, bits: int):
        place = F.pmod("shingle", F.lit(bits)) + 1
        rows = (shingles.groupBy(F.bitmap_bucket_number(place).alias("bucket"))
                .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect())
        self.last = bits - 1
        self.bitmap = np.zeros((bits // _BUCKET_BITS, _BUCKET_BITS // 8), np.uint8)
        for row in rows:
            self.bitmap[row.bucket - 1] = np.frombuffer(row.bits, np.uint8)
        self.bitmap = self.bitmap.ravel()

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """Where ``hashes`` has shingles that may be in the table."""
        at = hashes & self.last
        return np.flatnonzero((self.bitmap[at >> 3] >> (at & 7).astype(np.uint8)) & 1)

    def search(self, texts: list[list[bytes]], lengths: list[int]) -> Iterator[tuple[int, np.ndarray, ...]]:
        """For each length: the length, and the text, place and hash of every shingle that may be in the table."""
        words = list(chain.from_iterable(texts))
        sizes = np.array([len(t) for t in texts])
        ends = np.cumsum(sizes)
        for length in lengths:
            hashes = shingle_hashes(words, length)
            at = self.places(hashes)
            owner = np.searchsorted(ends, at, side="right")
            whole = at + length <= ends[owner]  # does not reach into the next text
            at, owner = at[whole], owner[whole]
            yield length, owner, at - (ends - sizes)[owner], hashes[at]


def _groups(texts: list[str | None]) -> Iterator[list[list[bytes]]]:
    """The words of all texts, in groups of consecutive texts."""
    group, size = [], 0
    for text in texts:
        group.append(words_of(text))
        size += len(text or "")
        if size >= _GROUP:
            yield group
            group, size = [], 0
    if group:
        yield group


def shingle_counts(docs: DataFrame, wanted: ShingleFilter, lengths: list[int]) -> DataFrame:
    """``shingle`` and ``count``: how often the shingles that pass the filter occur in all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def count(batches):
        for batch in batches:
            found = [np.zeros(0, np.int64)]
            for group in _groups(batch.column(0).to_pylist()):
                found += [hashes for *_, hashes in shared.value.search(group, lengths)]
            shingles, n = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(shingles), pa.array(n, pa.int64())], ["shingle", "n"])
    return (docs.select("text").mapInArrow(count, "shingle long, n long")
            .groupBy("shingle").agg(F.sum("n").alias("count")))


def candidate_places(docs: DataFrame, prefixes: ShingleFilter, lengths: list[int], size: int) -> DataFrame:
    """Every document with its number of words and the places of possible prefixes.

    ``row_key`` stands for id and text.  A place has the words ``around`` it
    that a window with this prefix could cover, the first being word ``first``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(prefixes)
    place_type = pa.struct([("shingle", pa.int64()), ("place", pa.int32()), ("first", pa.int32()), ("around", pa.string())])

    def search(batches):
        for batch in batches:
            texts, n_words, places = batch.column(1).to_pylist(), [], []
            for group in _groups(texts):
                found = [[] for _ in group]
                for length, *shingles in shared.value.search(group, lengths):
                    before, after = (size - length, size) if length == _SHINGLE else (0, length)
                    for owner, place, shingle in zip(*(s.tolist() for s in shingles)):
                        first = max(0, place - before)
                        around = b" ".join(group[owner][first:place + after]).decode()
                        found[owner].append({"shingle": shingle, "place": place, "first": first, "around": around})
                n_words += map(len, group)
                places += found
            keys = [xxhash.xxh3_128_digest(f"{doc_id} {text}".encode("utf-8", "replace"))
                    for doc_id, text in zip(batch.column(0).to_pylist(), texts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(keys, pa.binary()), pa.array(n_words, pa.int64()),
                 pa.array(places, pa.list_(place_type))], ["doc_id", "row_key", "n_words", "places"])
    return docs.mapInArrow(search, "doc_id long, row_key binary, n_words long, "
                                   "places array<struct<shingle: long, place: int, first: int, around: string>>")


def find_items(docs: DataFrame, items: DataFrame, size: int = 10, filter_bits: int = 1 << 24) -> DataFrame:
    """Which benchmark items (``item_id``, ``text``) occur in each document (``doc_id``, ``text``).

    Returns one row per input row: ``doc_id``, ``n_words``, ``hits`` (sorted
    positions of the words inside any occurrence of a window) and ``items``
    (sorted ids of the items with occurring windows, as strings).

    Null and empty texts have no words and no hits; a null ``item_id`` is no
    item; repeated rows of either table count as they stand, and items with
    equal texts are all reported.  Without items nothing is hit; without
    documents the result is empty.  Further columns are ignored.
    ``filter_bits``, a power of two from 32,768 on, sets the size of the
    bitmaps; it changes the work, not the result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    held = item_windows(items, size).checkpoint()
    lengths = sorted(r.length for r in held.select(F.least("n", F.lit(_SHINGLE)).alias("length")).distinct().collect())
    shingles = held.dropDuplicates(["window"]).select("window", "n", F.posexplode("shingles").alias("at", "shingle"))
    counts = shingle_counts(docs, ShingleFilter(shingles, filter_bits), lengths)
    prefixes = (shingles.join(counts, "shingle", "left").groupBy("window", "n")
                .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "shingle", "at")).alias("rarest"))
                .where("rarest.count > 0").select("window", "n", "rarest.shingle", "rarest.at").checkpoint())
    searched = candidate_places(docs, ShingleFilter(prefixes, filter_bits), lengths, size).checkpoint()

    start = F.col("place") - F.col("at")
    covered = F.slice(F.split("around", " "), start - F.col("first") + 1, F.col("n"))
    runs = (searched.select("row_key", "n_words", F.inline("places")).join(prefixes, "shingle")
            .where((start >= 0) & (start + F.col("n") <= F.col("n_words")))
            .where(F.array_join(covered, " ") == F.col("window"))
            .select("row_key", "window", start.alias("start"), "n").distinct().checkpoint())
    words = F.flatten(F.transform("runs", lambda r: F.sequence(r["start"], r["start"] + r["n"] - 1)))
    hits = (runs.groupBy("row_key").agg(F.collect_list(F.struct("start", "n")).alias("runs"))
            .select("row_key", F.array_sort(F.array_distinct(words)).alias("hits")))
    found = (runs.select("row_key", "window").distinct().join(held.select("item_id", "window"), "window")
             .groupBy("row_key").agg(F.array_sort(F.collect_set("item_id")).alias("items")))
    return (searched.select("doc_id", "row_key", "n_words").join(hits.join(found, "row_key"), "row_key", "left")
            .select("doc_id", "n_words", F.coalesce("hits", F.array().cast("array<int>")).alias("hits"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the number of its words inside benchmark passages and the items they come from."""
    found = find_items(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.size("hits") > 0).alias("contaminated"))
