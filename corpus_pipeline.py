"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept and calls one
operator; its result is written before the next stage reads it.

1. ``language``: documents without a determined language are dropped; if no document tells
   the model a language, only those without a letter.
2. ``near_duplicates``: of each group of near duplicates the smallest id stays.
3. ``decontamination``: documents that hold passages of the benchmark are dropped.
4. ``personal_data``: personal data in the texts is replaced by its kind.
5. ``packing``: the remaining texts become sequences of token ids.

All stages but the last return the columns of ``documents``.  Rows with a null
``doc_id`` can be in no later decision and are dropped by the first stage; no rows give no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from escrowcast.llm import decontamination, language, packing, personal, simhash
from escrowcast.sources.store import result_table
from escrowcast.sources.tables import read_table


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id is in ``kept`` (``doc_id``)."""
    return docs.join(kept.select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    model = language.corpus_model(spark, data_dir)
    if not model.languages:
        return docs.where(F.col("doc_id").isNotNull() & F.col("text").rlike(r"\p{L}"))
    found = language.predict(docs, model)
    return _only(docs, found.where(F.col("lang_pred") != language.UNDETERMINED))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    groups = simhash.near_duplicates(docs)
    return _only(docs, groups.where("doc_id = component_id")).dropDuplicates(["doc_id"])


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    found = decontamination.find_items(docs, read_table(spark, data_dir, "benchmark"))
    return _only(docs, found.where(F.size("hits") == 0))


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    redacted = personal.redact(personal.find_personal_data(docs))
    return redacted.withColumn("n_chars", F.length("text").cast(dict(docs.dtypes)["n_chars"])).select(docs.columns)


def pack_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return packing.pack(docs, packing.default_tokenizer())


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("packing", pack_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; each result is a table in the shared folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = result_table(spark, data_dir, f"corpus_{name}").write_and_read(stage(spark, docs, data_dir))
    return docs
