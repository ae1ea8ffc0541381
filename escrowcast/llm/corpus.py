"""Reading the corpus tables and the split of labelled rows shared by the classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from escrowcast.sources.tables import read_table


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id`` and ``text`` of every document; other columns are not read."""
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def is_held_out(doc_id: Column) -> Column:
    """True for the third of the ids that no classifier may learn from."""
    return F.crc32(doc_id.cast("string")) % 3 == 1
