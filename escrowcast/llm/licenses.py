"""License statements in documents by voting on diagonals.

Templates (phrases and notices) and documents are cut into all runs of two
neighbouring words.  Documents are joined to templates on the hash of a run;
each match votes for the diagonal ``place in document - place in template``.
Diagonals of a template that lie next to each other come from a word added or
left out and are merged.  A phrase stands where one diagonal has all its votes;
a notice is accepted when the merged diagonals cover enough of its runs.  Words in
brackets name the license and always have to stand, those of one pair of brackets
next to each other; a notice with such words may miss any one other word, which in
a short notice is more than the runs allow.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from escrowcast.llm.corpus import documents

# Phrases that count wherever their words stand next to each other, with their labels.
PHRASES = {"cc-by": ["cc by"], "gpl": ["general public license"], "reserved": ["all rights reserved"]}

# Notices that count when most of their words stand in a row, with their labels.
NOTICES = {
    "apache-2.0": ["licensed under the [apache] license version [2] 0", "licensed under the [apache] license [2] 0",
                   "under the terms of the [apache] license version [2] 0",
                   "licensed under [apache 2] 0", "license identifier [apache 2] 0"],
    "bsd": ["redistribution and use in source and binary forms with or without modification are permitted provided "
            "that the following conditions are met",
            "licensed under the [bsd] license", "licensed under the [bsd] 3 clause license",
            "under the terms of the [bsd] license", "license identifier [bsd] 3 clause"],
    "cc-by-nc": ["licensed under [cc by nc]", "license identifier [cc by nc]",
                 "creative commons [attribution noncommercial]", "creative commons [attribution non commercial]"],
    "cc-by-sa": ["licensed under [cc by sa]", "license identifier [cc by sa]",
                 "creative commons [attribution sharealike]", "creative commons [attribution share alike]"],
    "gpl-3.0": ["licensed under the [gnu general public] license version [3]",
                "licensed under the [gnu general public] license [v3]",
                "under the terms of the [gnu general public] license version [3]",
                "licensed under the [gnu gpl] version [3]", "licensed under the [gnu gpl v3]",
                "licensed under the [gpl v3]", "licensed under the [gplv3]", "license identifier [gpl 3] 0",
                "[gnu general public] license as published by the free software foundation either version [3] of the license"],
    "mit": ["released under the [mit] license", "licensed under the [mit] license",
            "under the terms of the [mit] license", "the [mit] license [mit]", "spdx license identifier [mit]",
            "permission is hereby granted free of charge to any person obtaining a copy of this software and "
            "associated documentation files"],
    "mpl-2.0": ["this source code form is subject to the terms of the [mozilla public] license v [2] 0",
                "licensed under the [mozilla public] license version [2] 0", "licensed under the [mpl 2] 0",
                "license identifier [mpl 2] 0"],
}

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Words in lower case (A-Z only); everything in ASCII but letters and digits separates them."""
    line = F.trim(F.regexp_replace(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), _BETWEEN_WORDS, " "))
    return F.when(line == "", F.array().cast("array<string>")).otherwise(F.split(line, " "))


def _names(template: str) -> tuple[list[str], list[list[int]]]:
    """The words of a template, and for its names groups of runs: one run of each group has to stand."""
    words, needed, start = [], [], 0
    for part in template.split():
        start = len(words) if part.startswith("[") else start
        words.append(part.strip("[]"))
        if part.endswith("]"):
            # A single word stands with either neighbour.
            needed += [[i] for i in range(start, len(words) - 1)] or [[start - 1, start]]
    return words, needed


def _templates(spark: SparkSession, phrases: Mapping[str, Sequence[str]], notices: Mapping[str, Sequence[str]]):
    """A row per run of two words of every template."""
    rows, number = [], 0
    for exact, group in ((True, phrases), (False, notices)):
        for label, texts in group.items():
            for words, needed in map(_names, texts):
                rows += [(number, label, exact, len(words) - 1, needed, i, [words[i], words[i + 1]])
                         for i in range(len(words) - 1)]
                number += 1
    runs = spark.createDataFrame(rows, "template int, label string, exact boolean, runs int, needed array<array<int>>, "
                                       "at int, run array<string>")
    return runs.withColumn("hash", F.xxhash64(F.col("run")[0], F.col("run")[1]))


def find_licenses(docs: DataFrame, phrases: Mapping[str, Sequence[str]] = PHRASES,
                  notices: Mapping[str, Sequence[str]] = NOTICES, coverage: float = 0.8, gap: int = 1) -> DataFrame:
    """License statements of every row of ``docs`` (``doc_id``, ``text``).

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_phrases`` (all
    places of phrases), ``first_word`` and ``last_word`` (their smallest and
    largest start, words counted from 0; null without a phrase),
    ``phrase_labels``, ``labels`` (also of notices; both distinct and sorted)
    and ``score``, the largest covered part of a template, 0 to 1.

    Templates have at least two words and are small enough to broadcast; only
    notices have words in brackets.  A word stands if a neighbour in the
    template stands beside it.  Null
    and empty texts have no words and no labels; repeated rows are judged one
    by one; no rows give no rows; further columns are ignored.
    """
    spark = docs.sparkSession
    runs = (docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", words_of(F.col("text")).alias("words"))
            .withColumn("hashes", F.transform("words", lambda w, i: F.xxhash64(w, F.get("words", i + 1))))
            .select("row", "doc_id", "words", F.posexplode_outer("hashes").alias("place", "hash")))
    verified = F.slice("words", F.col("place") + 1, 2) == F.col("run")
    # A document's first run is kept without a match too, so that every document is in the result.
    votes = (runs.join(F.broadcast(_templates(spark, phrases, notices)), "hash", "left")
             .withColumn("vote", F.coalesce(verified, F.lit(False)))
             .where("vote OR place IS NULL OR place = 0")
             .select("row", "doc_id", F.size("words").cast("long").alias("n_words"), "vote",
                     *[F.when(F.col("vote"), F.col(c)).alias(c) for c in ("template", "label", "exact", "runs", "needed", "at")],
                     F.when(F.col("vote"), F.col("place") - F.col("at")).alias("diagonal")))
    key = ["row", "doc_id", "n_words", "template", "label", "exact", "runs", "needed"]
    diagonals = votes.groupBy(*key, "diagonal").agg(F.collect_set("at").alias("covered"))
    along = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(along) > gap
    whole = F.col("exact") & (F.size("covered") == F.col("runs"))
    places = (diagonals.withColumn("new", F.coalesce(apart, F.lit(False)).cast("int"))
              .withColumn("statement", F.sum("new").over(along))
              .groupBy(*key, "statement")
              .agg(F.array_distinct(F.flatten(F.collect_list("covered"))).alias("covered"),
                   F.count_if(whole).alias("n"), F.min(F.when(whole, F.col("diagonal"))).alias("first"),
                   F.max(F.when(whole, F.col("diagonal"))).alias("last"))
              .withColumn("part", F.coalesce(F.size("covered") / F.col("runs"), F.lit(0.0))))
    phrase = F.col("n") > 0
    named = F.forall("needed", lambda runs: F.arrays_overlap(runs, "covered"))
    standing = F.size(F.array_union("covered", F.transform("covered", lambda i: i + 1)))
    one_missing = (F.size("needed") > 0) & (standing >= F.col("runs"))
    accepted = phrase | (~F.col("exact") & named & ((F.col("part") >= coverage) | one_missing))
    return (places.groupBy("row", "doc_id", "n_words")
            .agg(F.sum("n").alias("n_phrases"), F.min("first").cast("long").alias("first_word"),
                 F.max("last").cast("long").alias("last_word"),
                 F.array_sort(F.collect_set(F.when(phrase, F.col("label")))).alias("phrase_labels"),
                 F.array_sort(F.collect_set(F.when(accepted, F.col("label")))).alias("labels"),
                 F.coalesce(F.max(F.when(accepted, F.col("part"))), F.lit(0.0)).alias("score"))
            .drop("row"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of license phrases and the license labels of every document."""
    found = find_licenses(documents(spark, data_dir))
    return found.select("doc_id", "n_words", F.col("n_phrases").alias("n_base"), "first_word", "last_word",
                        F.array_join("phrase_labels", ",").alias("base_labels"),
                        F.array_join("labels", ",").alias("labels"), "score")
