"""Secrets in versions of files, scanned once per content.

Every text is addressed by the SHA-256 digest of its bytes.  A ledger in the
shared folder records which contents were scanned under which rules, with
their findings.  A run scans only contents the ledger lacks for the current rules, once
each however many versions hold them, appends them to the ledger, and joins
the findings back to all versions.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from escrowcast.llm.corpus import documents
from escrowcast.llm.spans import count_of, listed, with_spans
from escrowcast.sources.store import dataset_id, shared_root

_ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

# Kind and pattern of every rule, in the order in which kinds at the same place are listed.
RULES = {
    "assign": _ASSIGN,
    "access": r"AKIA[A-Z0-9]+",
    "hex": r"[0-9a-f]{24,}",
    "private_key": r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----",
    "code_host_token": r"gh[opsur]_[A-Za-z0-9]{36,}",
    "web_token": r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}",
}
_NEEDS = {"access": "AKIA", "private_key": "-----BEGIN", "code_host_token": "gh", "web_token": "eyJ"}
BASE_KINDS = ("assign", "access", "hex")

# The ledger is kept, so it says where secrets stand but never holds them.
PLACES = "array<struct<kind: string, start: int, end: int>>"


def _long_enough(span: Column) -> Column:
    """An assigned value has six characters at least, an access key twenty."""
    assigned = F.length(F.regexp_extract(span["value"], _ASSIGN, 2))
    return (F.when(span["kind"] == "assign", assigned >= 6)
            .when(span["kind"] == "access", F.length(span["value"]) >= 20).otherwise(True))


def rules_version() -> str:
    """Changes whenever a rule changes, so that contents are scanned anew."""
    return hashlib.sha256(repr((RULES, 6, 20)).encode()).hexdigest()[:16]


def scan(texts: DataFrame) -> DataFrame:
    """Replace ``text`` by ``spans``: the place of every match of the rules by start, then kind in the order of RULES."""
    found = texts
    for kind, pattern in RULES.items():
        found = with_spans(found, f"_{kind}", kind, pattern, before=0, needs=_NEEDS.get(kind, ""))
    order = F.create_map(*[F.lit(x) for item in enumerate(RULES) for x in reversed(item)])
    spans = F.filter(F.concat(*[F.col(f"_{k}") for k in RULES]), _long_enough)
    keyed = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("a"), order[s["kind"]].alias("b"),
                                                               s["kind"].alias("kind"), s["end"].alias("end"))))
    places = F.transform(keyed, lambda k: F.struct(k["kind"].alias("kind"), k["a"].alias("start"), k["end"].alias("end")))
    return (found.withColumn("spans", places)
            .drop("text", *[f"_{k}" for k in RULES]))


def scan_versions(versions: DataFrame, ledger_path: str) -> DataFrame:
    """Secrets of every row of ``versions`` (``doc_id``, ``text``).

    Returns one row per input row: ``doc_id``, ``blob`` (digest of the text)
    and ``spans`` (kind, start, end exclusive).  ``ledger_path`` names
    the ledger's folder, which is made when missing and only ever added to.

    A null text counts as empty and holds no secrets.  Repeated rows get the same
    findings; rows may have a null ``doc_id``; no rows give no rows; further
    columns are ignored.
    """
    spark = versions.sparkSession
    schema = f"blob string, spans {PLACES}, rules string"
    spark.createDataFrame([], schema).write.mode("append").partitionBy("rules").parquet(ledger_path)

    def ledger() -> DataFrame:
        return spark.read.schema(schema).parquet(ledger_path).where(F.col("rules") == rules_version())

    text = F.coalesce(F.col("text"), F.lit(""))
    held = versions.select("doc_id", text.alias("text"), F.sha2(text, 256).alias("blob"))
    # One version of each unseen content is scanned; rows that repeat its id are scanned along and read as one.
    unseen = (held.groupBy("blob").agg(F.min("doc_id").alias("doc_id")).join(ledger(), "blob", "left_anti")
              .select(F.col("blob").alias("_blob"), F.col("doc_id").alias("_doc_id")))
    fresh = held.join(unseen, (F.col("blob") == F.col("_blob")) & F.col("doc_id").eqNullSafe(F.col("_doc_id")),
                      "left_semi").select("blob", "text")
    (scan(fresh).select("blob", "spans", F.lit(rules_version()).alias("rules"))
     .write.mode("append").partitionBy("rules").parquet(ledger_path))
    findings = ledger().select("blob", "spans").dropDuplicates(["blob"])
    return held.select("doc_id", "blob").join(findings, "blob").select("doc_id", "blob", "spans")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document, with a checksum of the places the basic rules found."""
    path = f"{shared_root(spark)}/escrowcast/{dataset_id(data_dir)}/secret_places"
    found = scan_versions(documents(spark, data_dir), path)
    base = found.withColumn("base", F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS)))
    return base.select("doc_id", *[count_of("base", k) for k in BASE_KINDS],
                       F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))
