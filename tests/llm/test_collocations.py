"""Collocations against a plain count of all phrases."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from escrowcast.llm import collocations


def plain_collocations(rows, top=2_000, min_count=30):
    """The same result for (lang, text) pairs, counted in one dictionary."""
    count, total = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            count.update((lang, *words[i:i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    candidates = {p: a for p, a in count.items() if len(p) > 2 and a >= min_count}
    dropped = set()
    for (lang, *words), a in candidates.items():
        for n in range(2, len(words)):
            for i in range(len(words) - n + 1):
                part = (lang, *words[i:i + n])
                if 100 * a >= 80 * count[part]:
                    dropped.add(part)
    found = []
    for phrase, a in candidates.items():
        if phrase not in dropped:
            lang, *words = phrase
            cuts = [(count[(lang, *words[:k])], count[(lang, *words[k:])]) for k in range(1, len(words))]
            score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(cuts))
            found.append((lang, -score, -a, " ".join(words).encode(), left, right))
    result, rank = [], Counter()
    for lang, score, a, phrase, left, right in sorted(found):
        rank[lang] += 1
        if rank[lang] <= top:
            result.append((lang, rank[lang], phrase.decode(), -a, left, right, total[lang], -score))
    return result


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_phrases_of_made_up_texts(spark):
    """Odd rows, a very common word, and texts that are cut between chunks and within phrases."""
    draw = random.Random(4)
    words = ["the", "The", "é", "Éa", "new", "york", "city", "x\x1cy", " ", "😀", "z" * 3_000]
    texts = [(draw.choice(["en", "fr", None, "und"]),
              "".join(draw.choice(words) + draw.choice([" ", " ", "  ", "\t", ", ", "\r\n"])
                      for _ in range(draw.randrange(90))))
             for _ in range(80)]
    texts += [("en", None), (None, ""), ("fr", " \n"), ("en", "new york city " * 4_000), ("xx", "lone words"), *texts[:9]]
    docs = (spark.createDataFrame(texts, "lang string, text string").selectExpr("*", "1 AS n", "'p' AS phrase")
            .repartition(3))
    want = plain_collocations(texts, top=25, min_count=6)
    assert len(want) > 60
    for size in (collocations.CHUNK_WORDS, 50):
        assert _rows(collocations.find_collocations(docs, top=25, min_count=6, chunk_words=size)) == sorted(want)


def test_a_task_sends_each_hash_once():
    """However many chunks a task reads, and with its whole count."""
    texts = pa.RecordBatch.from_pydict({"lang": ["en"] * 40, "text": ["new york city is a city"] * 40})
    nothing = np.zeros(collocations.HASH_BITS // 64, np.uint64)
    sent = pa.Table.from_batches(collocations._hash_counts([texts], 50, 1, nothing))
    hashes = [(part, low) for part, group in zip(sent["part"].to_pylist(), sent["hash"].to_pylist()) for low in group]
    assert len(hashes) == len(set(hashes)) == 5
    assert sorted(n for group in sent["n"].to_pylist() for n in group) == [40, 40, 40, 40, 80]


def test_no_rows_give_no_phrases(spark):
    assert collocations.find_collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_phrases_of_all_documents(spark, sf_dir, scale):
    folder = os.path.join(os.path.dirname(sf_dir), scale)
    table = pq.read_table(f"{folder}/documents.parquet", columns=["lang", "text"])
    want = plain_collocations(zip(*(c.to_pylist() for c in table.columns)))
    assert _rows(collocations.document_collocations(spark, folder)) == sorted(want)
