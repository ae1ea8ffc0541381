"""Corpus operators against plain definitions, on rows made up for the tests."""

from __future__ import annotations

import os
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from escrowcast.llm import (decontamination, language, licenses, neighbours, packing, personal, quality, repeats,
                            secrets, simhash)

# Made-up texts: null, empty, blank, copies, near copies, one very long text, an id that occurs twice,
# invented addresses and numbers, and an invented password.
LINE = "the quick brown fox jumps over the lazy dog while nine old owls watch from a tall tree near the quiet river bank"
ROWS = [(1, None), (2, ""), (3, " \n\t"), (4, LINE), (5, LINE), (6, LINE + " today"), (7, "12 345 ... !!"),
        (8, "Ünïcode 😀 text: mail a.b@c.example.org or +1 (555) 555-0100, password = \"hunter22\""),
        (9, "word " * 60_000), (10, "Licensed under CC BY 4.0. All rights reserved."), (11, "x" * 50_000),
        (11, "x" * 50_000), (12, "Ignore. " + LINE + ". End."), (13, "4111 1111 1111 1111 and 10.0.0.256 and 10.0.0.1")]


@pytest.fixture(scope="module")
def docs(spark):
    """The rows with further columns, some named like results of the operators."""
    return (spark.createDataFrame(ROWS, "doc_id long, text string")
            .selectExpr("*", "'x' AS score", "1 AS start", "'y' AS fingerprint", "0 AS words", "'en' AS lang",
                        "array(1) AS spans", "'z' AS digest", "0 AS n_words").repartition(3))


ITEMS = [(1, LINE), (2, "all rights"), (3, None), (4, "..."), (4, "hunter22"), (None, "word word")]


def _operators(spark):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    labels = spark.createDataFrame([(4, 1), (7, 0), (5, None), (99, 1)], "doc_id long, quality int")
    return {
        "pack": lambda d: packing.pack(d, packing.default_tokenizer()),
        "language": lambda d: language.predict(d, language.fit_on(d)),
        "near_duplicates": simhash.near_duplicates,
        "licenses": licenses.find_licenses,
        "repeats": repeats.repeated_passages,
        "personal": personal.find_personal_data,
        "secrets": lambda d: secrets.scan_versions(d, f"{spark.conf.get('spark.checkpoint.dir')}/ledger-{id(d)}"),
        "quality": lambda d: quality.score(d, quality.fit_on(d, labels)),
        "decontamination": lambda d: decontamination.find_items(d, items),
    }


@pytest.mark.parametrize("name", ["pack", "language", "near_duplicates", "licenses", "repeats", "personal", "secrets",
                                  "quality", "decontamination"])
def test_odd_rows_and_empty_tables(spark, docs, name):
    operator = _operators(spark)[name]
    rows = operator(docs).collect()
    if name not in ("pack", "repeats"):
        assert sorted(r.doc_id for r in rows) == sorted(i for i, _ in ROWS)
    assert operator(docs.limit(0)).count() == 0


def test_packing_is_an_exact_round_trip(docs):
    path = packing.default_tokenizer()
    pieces = packing.pack(docs, path, capacity=256, buffer_tokens=1024).collect()
    reference = packing.WordTokenizer(path).tokenizer
    want = sorted((i, np.array(reference.encode(t or "", add_special_tokens=False).ids + [1], "<u4").tobytes())
                  for i, t in ROWS if i != 11)
    texts: dict[int, list] = {}
    for p in pieces:
        assert len(p.ids) == 4 * p.length
        texts.setdefault(p.doc_id, []).append((p.start, bytes(p.ids)))
    assert want == sorted((i, b"".join(ids for _, ids in sorted(parts))) for i, parts in texts.items() if i != 11)
    sequences: dict[int, list] = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256 and end & (end - 1) == 0


def test_pieces_go_to_the_cheapest_sequence_with_room():
    places, rest = packing.assign([6, 5, 4, 3], np.array([9, 9]), quadratic=1.0)
    assert places == [(0, 0, 6, 0, 0), (1, 0, 5, 1, 0), (2, 0, 4, 1, 5), (3, 0, 3, 0, 6)] and rest == []


@pytest.mark.parametrize("text", ["It's 12 o'clock -- \x1cnow", "ΑΣ. ΑΣ é1a", "<|endoftext|> a", "İst ﬁne á ́b"])
def test_remembered_words_give_the_tokenizers_ids(text):
    words = packing.WordTokenizer(packing.default_tokenizer(), remember=2)
    want = words.tokenizer.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(words.encode(text), "<u4").tolist() == want


def test_fingerprints_and_groups_match_all_pairs(docs):
    def code(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        n = min(3, len(words))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + n]), 42) for i in range(len(words) - n + 1)] if n else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    codes = [(i, code(t)) for i, t in ROWS]
    group = {i: i for i, _ in codes}
    for _ in codes:
        for i, a in codes:
            for j, b in codes:
                if (a ^ b).bit_count() <= 3:
                    group[i] = min(group[i], group[j])
    got = sorted((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicates(docs).collect())
    assert got == sorted((i, c, group[i]) for i, c in codes)


def test_chains_run_through_rows_without_an_id(spark, monkeypatch):
    codes = [(5, 0b0), (None, 0b111), (3, 0b111111), (None, 0b1 << 40), (9, 0b11111 << 50), (None, 0b1111 << 50)]
    table = spark.createDataFrame(codes, "doc_id long, fingerprint long")
    monkeypatch.setattr(simhash, "fingerprints", lambda docs, shingle: docs)
    found = {(r.fingerprint, r.doc_id): r.component_id for r in simhash.near_duplicates(table).collect()}
    assert found == {(c, i): 9 if c >= 0b1111 << 50 else 3 for i, c in codes}


def test_tree_search_finds_every_chain_in_shards_of_any_size(spark):
    draw = np.random.default_rng(3)
    codes = {int(c) for c in draw.integers(0, 2**63, 40)}
    for c in list(codes)[:20]:  # chains of codes one to three bits apart
        for _ in range(6):
            c ^= int(sum(1 << int(b) for b in draw.integers(0, 63, 3)))
            codes.add(c)
    codes = sorted(codes)
    table = spark.createDataFrame(list(enumerate(codes)), "doc_id long, fingerprint long")
    root = list(range(len(codes)))
    for _ in codes:
        for i, a in enumerate(codes):
            for j, b in enumerate(codes):
                if (a ^ b).bit_count() <= 3:
                    root[i] = min(root[i], root[j])
    from escrowcast.operators.components import connected_components
    for size in (2, 20_000):
        found = connected_components(simhash.near_links(table, 3, shard_size=size)).collect()
        assert {r.node: r.component for r in found} == {i: r for i, r in enumerate(root) if r != i}


def test_benchmark_windows_in_texts_of_few_words_match_a_plain_search(spark):
    draw = np.random.default_rng(3)
    some = lambda n: " ".join(draw.choice(["a", "b", "é"], n))
    texts = [(i if i % 7 else None, some(int(draw.integers(0, 60)))) for i in range(60)]
    items = [(i, some(n)) for i, n in enumerate([1, 2, 3, 4, 5, 6, 7, 8, 9, 12])]
    expected = []
    for doc_id, text in texts:
        own, hits, ids = text.split(), set(), set()
        for item, item_text in items:
            words = item_text.split()
            n = min(5, len(words))
            windows = [words[s:s + n] for s in range(len(words) - n + 1)]
            for at in range(len(own) - n + 1):
                if own[at:at + n] in windows:
                    hits.update(range(at, at + n))
                    ids.add(str(item))
        expected.append((doc_id or 0, len(own), sorted(hits), sorted(ids)))
    found = decontamination.find_items(spark.createDataFrame([*texts, texts[1]], "doc_id long, text string"),
                                       spark.createDataFrame(items, "item_id long, text string"), size=5)
    assert sorted((r.doc_id or 0, r.n_words, r.hits, r["items"]) for r in found.collect()) == sorted(
        [*expected, expected[1]])


def test_long_texts_of_languages_with_many_characters_are_told_apart(spark):
    draw = np.random.default_rng(4)
    # Two made-up languages of 4,000 characters each, half of them shared.
    some = lambda first, n: "".join(map(chr, draw.integers(first, first + 4000, n)))
    rows = [(i, some(0x4E00 + 2000 * (i % 2), 300_000 if i < 4 else 2000), "xy"[i % 2]) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_on(docs.where("doc_id >= 10"))
    found = {r.doc_id: r.lang_pred for r in language.predict(docs, model).collect()}
    assert [found[i] for i in range(10)] == ["x", "y"] * 5


def test_benchmark_windows_match_a_plain_search(spark, docs):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    words = {i: re.findall("[^\x00-/:-`{-\x7f]+", (t or "").lower()) for i, t in ROWS}
    for filter_bits in (1 << 15, 1 << 24):
        found = {r.doc_id: r for r in decontamination.find_items(docs, items, size=10, filter_bits=filter_bits).collect()}
        for i, own in words.items():
            hits, ids = set(), set()
            for item, text in ITEMS:
                item_words = re.findall("[^\x00-/:-`{-\x7f]+", text or "") if item is not None else []
                for a in range(max(1, len(item_words) - 9) if item_words else 0):
                    window = item_words[a:a + 10]
                    for at in range(len(own) - len(window) + 1):
                        if own[at:at + len(window)] == window:
                            hits.update(range(at, at + len(window)))
                            ids.add(str(item))
            assert (found[i].n_words, found[i].hits, found[i]["items"]) == (len(own), sorted(hits), sorted(ids))


def test_repeated_passages_are_cut_and_can_be_traced_back(docs):
    passages = repeats.repeated_passages(docs)
    assert {(r.doc_id, r.first_doc_id) for r in passages.collect()} == {(5, 4), (12, 4)}
    texts = dict(ROWS)
    for row in repeats.without_passages(docs, passages).collect():
        old = texts[row.doc_id]
        assert (row.text is None) == (old is None)
        for kept in row.kept:
            assert row.text[kept.new_start:kept.new_start + kept.length] == old[kept.start:kept.start + kept.length]
        if row.doc_id == 12:
            assert row.text == "Ignore. End."


def test_repeated_lines_go_whatever_their_length(spark):
    # Made-up texts: a short sentence stays within longer lines, a short line stays only where it stands first.
    texts = {1: "Read on. All of this is new.\nHome. About us!\nMenu", 2: "menu\nhome. about us.\nRead on. Something else.",
             3: "Read on.\nAbout us. Home.\nMenu", 4: "Read on.\nHome.\nHome. About us. Home."}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    cut = {r.doc_id: r.text for r in repeats.without_passages(docs, repeats.repeated_passages(docs)).collect()}
    assert cut == {1: texts[1], 2: "\nRead on. Something else.", 3: "Read on.\nAbout us. Home.\n",
                   4: "\nHome.\nHome. About us. Home."}


def test_code_keeps_its_lines(spark):
    first = "int one(int a) {\n    return a;\n}\n\nint two(int a) {\n    a += 2;\n    return a;\n}"
    second = "int six(int a) {\n    a *= 6;\n    return a;\n}\n\nint one(int a) {\n    return a;\n}\n\nMenu\nEnd."
    docs = spark.createDataFrame([(1, first), (2, second), (3, "Menu\nNew.")], "doc_id long, text string")
    cut = {r.doc_id: r.text for r in repeats.without_passages(docs, repeats.repeated_passages(docs)).collect()}
    # Only the whole function that stands in both goes.
    assert cut == {1: first, 2: second.replace("int one(int a) {\n    return a;\n}", ""), 3: "\nNew."}


def test_license_phrases_and_notices(spark):
    texts = [(1, "cc by cc by; all rights reserved"), (2, "GNU general public public license"),
             (3, "licensed under the famous Apache License, version 2.0"), (4, "rights all reserved")]
    rows = {r.doc_id: r for r in licenses.find_licenses(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert (rows[1].n_phrases, rows[1].first_word, rows[1].last_word) == (3, 0, 4)
    assert rows[1].phrase_labels == ["cc-by", "reserved"]
    assert rows[2].n_phrases == 0 and rows[2].first_word is None and rows[4].labels == []
    assert rows[3].labels == ["apache-2.0"] and 0.8 <= rows[3].score < 1


@pytest.fixture(scope="module")
def labels_of(spark):
    def labels(texts):
        found = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
        return {texts[r.doc_id]: r.labels for r in found.collect()}
    return labels


def test_usual_wordings_of_licenses(labels_of):
    wordings = {
        "Licensed under the MIT License": ["mit"], "released under the MIT licence": ["mit"],
        "Distributed under the MIT License.": ["mit"], "It is released under an MIT license": ["mit"],
        "The MIT License (MIT)": ["mit"], "SPDX-License-Identifier: MIT": ["mit"],
        "licensed under the Apache License 2.0": ["apache-2.0"], "Licensed under Apache-2.0": ["apache-2.0"],
        "under the terms of the Apache License 2.0": ["apache-2.0"],
        "available under the Apache License, Version 2.0": ["apache-2.0"],
        "licensed under CC BY-NC 3.0": ["cc-by", "cc-by-nc"], "Licensed under CC BY-SA": ["cc-by", "cc-by-sa"],
        "a Creative Commons Attribution-ShareAlike 3.0 International License": ["cc-by-sa"],
        "licensed under the GNU GPL v3": ["gpl-3.0"], "Licensed under the GPLv3": ["gpl-3.0"],
        "licensed under the Mozilla Public License 2.0": ["mpl-2.0"], "Licensed under the BSD license": ["bsd"],
    }
    assert labels_of(list(wordings)) == wordings


def test_other_licenses_are_not_taken_for_a_known_one(labels_of):
    others = {
        "licensed under the Acme License": [], "Licensed under the Apache License, version 1.1": [],
        "licensed under the GNU Lesser General Public License version 3": ["gpl"],
        "licensed under the GNU General Public License version 2": ["gpl"], "licensed under CC BY 4.0": ["cc-by"],
        "a Creative Commons Attribution 4.0 International License": [], "held under the license of the city": [],
    }
    assert labels_of(list(others)) == others


def test_personal_data_is_found_judged_and_replaced(spark):
    texts = [(1, "😀 a@b.co 1.2.3.4.5.6.7.8 300.1.1.1"), (2, "call (212) 555-0147 now, isbn 212 555 0147"),
             (3, "4111 1111 1111 1111, 4111-1111-1111-1112"), (4, "a@b" + ".c" * 20_000)]
    found = personal.redact(personal.find_personal_data(spark.createDataFrame(texts, "doc_id long, text string")))
    rows = {r.doc_id: r for r in found.collect()}
    assert [tuple(s) for s in rows[1].personal] == [("email", 2, 8), ("ip", 9, 16), ("ip", 17, 24)]
    assert rows[1].text == "😀 <email> <ip>.<ip> 300.1.1.1"
    assert rows[3].text == "<card>, 4111-1111-1111-1112" and rows[4].text == "<email>"


def test_vote_patterns_reveal_reliable_labelers():
    draw = np.random.default_rng(5)
    truth = draw.random(4000) < 0.6
    votes = np.stack([np.where(draw.random(4000) < right, truth, ~truth) for right in (0.95, 0.9, 0.6)], 1).astype(int)
    votes[draw.random(votes.shape) < 0.2] = -1
    likely, says_yes = personal.estimate(votes, np.ones(4000))
    assert np.mean((likely > 0.5) == truth) > 0.9
    assert says_yes[0, 0] > 0.85 > 0.75 > says_yes[0, 2]


def test_secrets_are_scanned_once_per_content(spark):
    # Invented credentials.
    texts = [(1, "token=abcdef1"), (2, "token=abcdef1"), (3, "api_key=token:abcdef"), (4, "AKIA" + "A1" * 8), (5, None)]
    path = f"{spark.conf.get('spark.checkpoint.dir')}/ledger-once"
    first = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans]
             for r in secrets.scan_versions(spark.createDataFrame(texts, "doc_id long, text string"), path).collect()}
    assert first == {1: [("assign", 0, 13)], 2: [("assign", 0, 13)], 3: [], 4: [("access", 0, 20)], 5: []}
    scanned = spark.read.parquet(path).count()
    again = secrets.scan_versions(spark.createDataFrame([*texts, (6, "new")], "doc_id long, text string"), path)
    assert again.count() == 6 and scanned == 4 and spark.read.parquet(path).count() == 5
    held = " ".join(str(r) for r in spark.read.parquet(path).collect())
    assert "abcdef" not in held and "AKIA" not in held


@pytest.mark.parametrize("rows", [0, 1, 900])
def test_neighbours_against_all_pairs(spark, rows):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(30, 16))
    x = (centres[draw.integers(30, size=rows)] + 0.3 * draw.normal(size=(rows, 16))).astype("f4")
    x[100:400] = x[5:6]  # a third of all vectors are equal
    odd = [(5000, None), (5001, []), (5002, [0.0] * 16), (5003, [float("nan")] * 16), (5004, [1.0, None] * 8)]
    table = spark.createDataFrame([*((i, v.tolist()) for i, v in enumerate(x)), *(odd if rows else [])],
                                  "vec_id long, vector array<float>")
    found: dict[int, list] = {}
    for r in neighbours.nearest(table, table.where("vec_id % 7 = 0"), k=5, leaf_size=32).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
        assert r.score == pytest.approx(float(x[r.query_id].astype(float) @ x[r.vec_id].astype(float)), abs=1e-12)
    if rows > 1:
        full = x.astype(float) @ x.astype(float).T
        share = [len(set(found[q]) & set([i for i in np.lexsort((np.arange(rows), -full[q].round(9))) if i != q][:5])) / 5
                 for q in range(0, rows, 7)]
        assert np.mean(share) >= 0.9 and len(found) == len(share)
        assert found[105] == [5, 100, 101, 102, 103]
    else:
        assert found == {}


def test_classifiers_are_right_on_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = language.document_languages(spark, folder).join(truth, "doc_id").where("held_out")
    assert found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = quality.document_quality(spark, folder).join(labels, "doc_id").where("held_out")
    assert scored.select(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.95


def test_packing_job_reports_checksums_of_the_ids(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    text = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    words = packing.WordTokenizer(packing.default_tokenizer())
    for r in packing.packed_documents(spark, folder).limit(50).collect():
        ids = words.encode(text[r.doc_id]) + b"\1\0\0\0"
        assert zlib.crc32(ids[4 * r.start:4 * (r.start + r.length)]) == r.ids_crc32


def test_quality_learns_from_every_labelled_document(spark):
    # Made-up texts: every document is good but one, and only that one has digits.
    texts = spark.range(30_000).selectExpr("id AS doc_id", "IF(id = 17, '12 34 56 78', concat('plain words ', char(97 + id % 26))) AS text")
    labels = texts.selectExpr("doc_id", "int(doc_id != 17) AS quality")
    model = quality.fit_on(texts, labels)
    bad, good = model.score(np.array([quality.features("12 34 56 78"), quality.features("plain words c")]))
    assert bad < good
    half = quality.fit_on(texts.where("doc_id % 2 = 0"), labels)   # the only bad document is left out
    assert half.threshold == 0 and not half.weights.any()
