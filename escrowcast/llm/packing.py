"""Cost-balanced packing of tokenised documents into training sequences.

A sequence holds at most ``capacity`` tokens.  The work of a piece of n tokens
is estimated as ``n + quadratic * n**2`` (feed-forward part plus attention
within the piece).  Pieces are taken in descending length and go to the
cheapest sequence that has room for them; when none has room for the whole
piece it is cut, and its rest is placed like any other piece.

Packing needs no shuffle: every task tokenises its own documents and packs
them in buffers of bounded size.  What a buffer cannot place in full sequences
moves on to the next buffer, and the rest of a task is packed into sequences
whose lengths are powers of two, so nothing is padded.
"""

from __future__ import annotations

import heapq
import os
import string
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from escrowcast.llm.corpus import documents

PIECES_SCHEMA = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
                 "sequence_id long, offset long")

# Characters that str.split() takes for white space and the tokenizer does not.
_SEPARATORS = ("\x1c", "\x1d", "\x1e", "\x1f")


class _Memory(dict):
    """Answers of ``make`` by key; forgets everything when it holds ``size`` of them."""

    def __init__(self, make, size: int):
        super().__init__()
        self.make, self.size = make, size

    def __missing__(self, key: str) -> bytes:
        if len(self) >= self.size:
            self.clear()
        self[key] = made = self.make(key)
        return made


class WordTokenizer:
    """Token ids of whole texts from a tokenizer that ignores case and drops white space.

    Such a tokenizer treats every white-space-separated word on its own, so
    the ids of words, and of the runs of letters within them, are remembered.
    """

    def __init__(self, path: str, remember: int = 600_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.words = _Memory(self._word, remember)
        self.runs = _Memory(self._run, remember)

    def _run(self, run: str) -> bytes:
        if not run.isascii():
            plain = self.tokenizer.normalizer.normalize_str(run)
            return b"".join([self._ids(r) for r, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(plain)])
        return self._ids(run)

    def _ids(self, run: str) -> bytes:
        tokens = self.tokenizer.model.tokenize(run)
        return struct.pack(f"<{len(tokens)}I", *[t.id for t in tokens])

    def _any(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _word(self, word: str) -> bytes:
        letters = word.rstrip(string.punctuation)
        if letters and not letters.isalpha():
            return self._any(word)
        marks = word[len(letters):]
        run = letters.lower() if letters.isascii() else letters
        return (self.runs[run] if run else b"") + (self.runs[marks] if marks else b"")

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit numbers."""
        if any(c in text for c in _SEPARATORS):
            return self._any(text)
        return b"".join(map(self.words.__getitem__, text.split()))


def assign(lengths: list[int], capacities: np.ndarray, quadratic: float):
    """Places (item, start, length, sequence, offset), and what found no room as (item, start, length).

    Items are placed longest first, ties in their given order.
    """
    room = capacities.astype(np.int64)
    cost = np.zeros(len(room))
    waiting = [(-n, i, 0) for i, n in enumerate(lengths)]
    heapq.heapify(waiting)
    places, left = [], int(room.sum())
    while waiting and left:
        n, item, start = heapq.heappop(waiting)
        n = -n
        to = int(np.argmin(np.where(room >= n, cost, np.inf)))
        if room[to] < n:
            to = int(np.argmax(room))
        take = min(n, int(room[to]))
        places.append((item, start, take, to, int(capacities[to] - room[to])))
        room[to] -= take
        cost[to] += take + quadratic * take * take
        left -= take
        if take < n:
            heapq.heappush(waiting, (take - n, item, start + take))
    return places, [(i, s, -n) for n, i, s in sorted(waiting)]


def _capacities(tokens: int, capacity: int, last: bool) -> np.ndarray:
    """Full sequences; for the last buffer also powers of two that add up to the rest."""
    full, rest = divmod(tokens, capacity)
    tail = [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1] if last else []
    return np.array([capacity] * full + tail, np.int64)


def _pack_partition(batches: Iterator[pa.RecordBatch], tokenizer_path: str, capacity: int, end_id: int,
                    quadratic: float, buffer_tokens: int) -> Iterator[pa.RecordBatch]:
    tokenizer, end = WordTokenizer(tokenizer_path), np.array([end_id], "<u4").tobytes()
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    next_id = TaskContext.get().partitionId() << 33
    held: list[tuple] = []  # (doc_id, first token, ids, tokens of the document)

    def packed(last: bool) -> pa.RecordBatch:
        nonlocal next_id, held
        lengths = [len(ids) // 4 for _, _, ids, _ in held]
        capacities = _capacities(sum(lengths), capacity, last)
        places, rest = assign(lengths, capacities, quadratic)
        rows = [(held[i][0], held[i][1] + s, n, held[i][2][4 * s:4 * (s + n)], held[i][3], next_id + to, at)
                for i, s, n, to, at in places]
        held = [(held[i][0], held[i][1] + s, held[i][2][4 * s:4 * (s + n)], held[i][3]) for i, s, n in rest]
        next_id += len(capacities)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    waiting = 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids = tokenizer.encode(text.as_py() or "") + end
            held.append((doc_id, 0, ids, len(ids) // 4))
            waiting += len(ids) // 4
            if waiting >= buffer_tokens:
                yield packed(last=False)
                waiting = sum(len(ids) // 4 for _, _, ids, _ in held)
    if held:
        yield packed(last=True)


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 1,
         quadratic: float = 1 / 6144, buffer_tokens: int = 1 << 20) -> DataFrame:
    """Pack every row of ``docs`` (``doc_id``, ``text``) into sequences of at most ``capacity`` tokens.

    Returns one row per piece: the document, the piece's first token in it
    (``start``), ``length``, ``ids`` (little-endian unsigned 32-bit token
    ids), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.
    Every document ends with ``end_id``.  Sequences are full, except the last
    of each input partition, whose lengths are powers of two.

    A null text counts as empty and gives the end token alone; repeated rows
    are packed once per row; no rows give no pieces; further columns are
    ignored.  A text of any length is packed, cut over as many sequences as it
    needs.  ``capacity`` is a power of two and ``buffer_tokens`` at least as large.
    """
    def run(batches):
        yield from _pack_partition(batches, tokenizer_path, capacity, end_id, quadratic, buffer_tokens)
    return docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(run, PIECES_SCHEMA)


def default_tokenizer() -> str:
    """The word tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with a checksum in place of each piece's ids."""
    pieces = pack(documents(spark, data_dir), tokenizer_path or default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
