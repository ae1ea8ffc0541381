"""Near-duplicate documents by SimHash fingerprints searched in BK-trees.

Fingerprints that differ in at most ``max_bits`` bits agree in at least two of
``max_bits + 2`` blocks of their bits.  Every pair of blocks with its bits
therefore names a shard, and all links lie within shards.  Each shard is searched with
a BK-tree: children hang at their Hamming distance from the parent, and a
query follows only edges whose distance can still lead to a match.

Equal fingerprints are searched once.  A shard above ``shard_size`` is dealt
into blocks and searched one pair of blocks at a time, so no task holds more
than two blocks.  A shard reports each member's link to one representative, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from escrowcast.llm.corpus import documents
from escrowcast.operators.components import connected_components

_SEED = 42
_CHUNK = 100_000  # shingles hashed at a time


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of all word shingles of a text, repeats included; 0 for a text without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle, len(words))
    starts, ends = starts[:len(words) - size + 1], ends[size - 1:]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), _CHUNK):
        hashes = np.array([xxhash.xxh64_intdigest(line[a:b], _SEED) for a, b in
                           zip(starts[at:at + _CHUNK].tolist(), ends[at:at + _CHUNK].tolist())], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of every row."""
    def run(batches):
        for batch in batches:
            codes = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes.view(np.int64))],
                                             ["doc_id", "fingerprint"])
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(run, "doc_id long, fingerprint long"))


def tree_labels(codes: np.ndarray, radius: int) -> np.ndarray:
    """For each code the smallest index it is linked to through codes within ``radius`` bits.

    Each BK-tree node is split into its children while all queries that can
    match below it pass through, so a subtree no query follows is never built.
    """
    everyone = np.arange(len(codes))
    label = everyone.copy()
    waiting = [(everyone, everyone)]
    while waiting:
        members, queries = waiting.pop()
        node, rest = members[0], members[1:]
        away = np.bitwise_count(codes[queries] ^ codes[node])
        groups = np.unique(label[queries[away <= radius]])
        if len(groups) > 1:
            label[np.isin(label, groups)] = groups[0]
        apart = np.bitwise_count(codes[rest] ^ codes[node])
        for edge in np.unique(apart).tolist():
            follow = queries[np.abs(away.astype(np.int64) - edge) <= radius]
            if len(follow):
                waiting.append((rest[apart == edge], follow))
    return label


def _search_shards(batches: Iterator[pd.DataFrame], radius: int) -> Iterator[pd.DataFrame]:
    """Links within runs of equal shard in rows sorted by shard; a run may span batches."""
    held = None
    for batch in batches:
        held = batch if held is None else pd.concat([held, batch], ignore_index=True)
        last = (held[["shard", "part"]] != held[["shard", "part"]].iloc[-1]).any(axis=1).to_numpy()
        closed = int(last.sum())
        yield _linked(held[:closed], radius)
        held = held[closed:].reset_index(drop=True)
    if held is not None:
        yield _linked(held, radius)


def _linked(rows: pd.DataFrame, radius: int) -> pd.DataFrame:
    shard, part, ids = (rows[c].to_numpy() for c in ("shard", "part", "doc_id"))
    codes = rows["fingerprint"].to_numpy().view(np.uint64) if len(rows) else np.zeros(0, np.uint64)
    edges = np.flatnonzero((shard[1:] != shard[:-1]) | (part[1:] != part[:-1])) + 1
    a, b = [], []
    for start, end in zip([0, *edges.tolist()], [*edges.tolist(), len(rows)]):
        if end - start > 1:
            label = tree_labels(codes[start:end], radius)
            tied = np.flatnonzero(label != np.arange(end - start))
            a.append(ids[start + tied])
            b.append(ids[start + label[tied]])
    return pd.DataFrame({"a": np.concatenate(a) if a else np.zeros(0, np.int64),
                         "b": np.concatenate(b) if b else np.zeros(0, np.int64)})


def near_links(codes: DataFrame, max_bits: int = 3, shard_size: int = 20_000) -> DataFrame:
    """Links ``a``, ``b`` that connect all ``doc_id`` whose distinct ``fingerprint`` differ in at most ``max_bits``."""
    n_blocks = max_bits + 2
    bounds = [64 * i // n_blocks for i in range(n_blocks + 1)]
    code = F.col("fingerprint")
    block = [F.shiftrightunsigned(F.shiftleft(code, 64 - hi), 64 - hi + lo) for lo, hi in zip(bounds, bounds[1:])]
    shards = F.array(*[F.xxhash64(F.lit(i), F.lit(j), block[i], block[j])
                       for i, j in combinations(range(n_blocks), 2)])
    keyed = codes.select("doc_id", "fingerprint", F.explode(shards).alias("shard"))
    sizes = keyed.groupBy("shard").count().where("count > 1")
    parts = F.ceil(F.col("count") / shard_size)
    mine = F.pmod(F.xxhash64("fingerprint"), parts)
    other = F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("other")
    dealt = (keyed.join(sizes, "shard").select("shard", "doc_id", "fingerprint", mine.alias("mine"), other)
             .select("shard", "doc_id", "fingerprint",
                     (F.least("mine", "other") * (1 << 31) + F.greatest("mine", "other")).alias("part")))
    return (dealt.repartition("shard", "part").sortWithinPartitions("shard", "part", "doc_id")
            .mapInPandas(lambda batches: _search_shards(batches, max_bits), "a long, b long"))


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """Fingerprint and near-duplicate group of every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``fingerprint`` (signed long) and ``component_id``, the
    smallest ``doc_id`` reachable over fingerprints that differ in at most
    ``max_bits`` bits, the row's own id included.

    Null texts and texts without words have fingerprint 0 and are linked like
    any other.  Rows with a null ``doc_id`` keep it and get the smallest id of
    their group, or null if it has none.  Repeated rows are returned as often
    as they come; no rows give no rows; further columns are ignored.
    """
    codes = fingerprints(docs, shingle).checkpoint()
    distinct = codes.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    # Fingerprints are linked by themselves, so that one without any doc_id still joins its neighbours.
    links = near_links(distinct.select(F.col("fingerprint").alias("doc_id"), "fingerprint"), max_bits)
    groups = connected_components(links).withColumnRenamed("node", "fingerprint")
    linked = (distinct.join(groups, "fingerprint", "left")
              .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")))
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    component = linked.join(smallest, "component").select("fingerprint", "component_id")
    return codes.join(component, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint in hexadecimal and near-duplicate group of every document."""
    found = near_duplicates(documents(spark, data_dir))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
