"""The pipeline from raw documents to packed sequences, on rows made up for the test."""

from __future__ import annotations

import tempfile

import corpus_pipeline

LINE = "the quick brown fox jumps over the lazy dog while nine old owls watch from a tall tree near the quiet river bank"
ITEM = "seven small boats sail across the wide bay at dawn before the wind turns north again"


def _folder(spark, rows) -> str:
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score string")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_decision_takes_effect(spark):
    # Made-up documents; the address is invented.
    texts = {1: LINE, 2: LINE, 3: "", 4: None, 5: "12 + 34", 6: f"Note that {ITEM}, they say.",
             7: "please write to a.person@mail.example.org about the old garden gate", 8: "une phrase courte en langue claire"}
    lang = {1: "en", 8: "fr"}
    folder = _folder(spark, [(i, t, lang.get(i), None, None, "x") for i, t in texts.items()])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == columns
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    assert set(kept["language"]) == {1, 2, 6, 7, 8}
    assert set(kept["near_duplicates"]) == {1, 6, 7, 8}
    assert set(kept["decontamination"]) == {1, 7, 8}
    assert kept["personal_data"][7] == "please write to <email> about the old garden gate"
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.collect()} == {1, 7, 8}


def test_documents_without_any_language_label_are_kept(spark):
    # Made-up documents.
    texts = {1: LINE, 2: LINE, 3: "", 4: None, 5: "12 + 34", 6: "une phrase courte en langue claire", 7: "短い文"}
    folder = _folder(spark, [(i, t, None, None, None, "x") for i, t in texts.items()])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, folder).collect()} == {1, 2, 6, 7}
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()} == {1, 6, 7}


def test_no_documents(spark):
    assert corpus_pipeline.run(spark, _folder(spark, [])).count() == 0
