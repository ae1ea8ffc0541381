"""Building objects and their permits: snapshot collapse, the object-permit
base, and reports over permit keys.

Snapshots of one object disagree; each attribute takes its mode.  The base
pairs collapsed objects with permits issued on or before the planned
commissioning date, one row per (objectid, number).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from escrowcast.functions.permits import OBJECT_PATTERN_RE2, clean_object_number, sql_clean
from escrowcast.operators.aggregates import group_modes, mode_of
from escrowcast.operators.checks import assert_unique
from escrowcast.sources.store import result_table
from escrowcast.sources.tables import SQL_WHITE_SPACE, read_table

OBJECT_KEYS = ["objectid", "commissioning_plan_date"]

# Every attribute column of an object snapshot, in table order.
OBJECT_ATTRIBUTES = [
    "complex_id", "developer_id", "group_id", "address_additional_info", "address_building",
    "address_district", "address_domain", "address_house", "address_letter", "address_locality_name",
    "address_locality_type", "address_region_code", "address_region_name", "address_street_name",
    "address_street_type", "address_unit", "address_string", "build_region_code", "build_region_name",
    "latitude", "longitude", "living_area", "object_status_code", "object_status_name",
    "project_declaration_number",
]

# Object attributes carried into the object-permit base.
BASE_ATTRIBUTES = ["complex_id", "developer_id", "address_string", "build_region_code",
                   "latitude", "longitude", "living_area", "object_status_name"]


def collapse_object_snapshots(objects: DataFrame) -> DataFrame:
    """One row per (objectid, commissioning_plan_date) with modal attributes."""
    return group_modes(objects.filter(F.col("commissioning_plan_date").isNotNull()),
                       OBJECT_KEYS, OBJECT_ATTRIBUTES,
                       [F.count(F.lit(1)).alias("n_snapshots")])


def build_object_permit_base(objects: DataFrame, permits: DataFrame) -> DataFrame:
    """Collapsed objects x permits of the object issued by the plan date."""
    coll = collapse_object_snapshots(objects).select(*OBJECT_KEYS, *BASE_ATTRIBUTES)
    p = permits.filter(F.col("number").isNotNull()).select(
        "objectid", "number", "issuedate", "renewaldate", "issuedby")
    pairs = coll.join(p, "objectid", "inner").filter(F.col("issuedate") <= F.col("commissioning_plan_date"))
    return pairs.groupBy("objectid", "number").agg(
        F.max("commissioning_plan_date").alias("commissioning_plan_date"),
        F.min("issuedate").alias("issuedate"),
        F.max("renewaldate").alias("renewaldate"),
        mode_of("issuedby").alias("issuedby"),
        *[mode_of(c).alias(c) for c in BASE_ATTRIBUTES],
    )


def keyed_base(base: DataFrame) -> DataFrame:
    """Base rows with their object-rule permit key; empty keys dropped."""
    return base.withColumn("number_clean", clean_object_number(F.col("number"))).filter(
        F.col("number_clean") != "")


def permit_conflicts(base: DataFrame, top_n: int = 239) -> DataFrame:
    """Permit keys held by two or more objects, ranked by object count."""
    b = keyed_base(base)
    per_obj = b.groupBy("number_clean", "objectid").agg(mode_of("living_area").alias("_area"))
    per_key = per_obj.groupBy("number_clean").agg(
        F.count(F.lit(1)).alias("n_objects"), F.sum("_area").alias("total_living_area"))
    top = per_key.filter(F.col("n_objects") >= 2).orderBy(
        F.col("n_objects").desc(), F.col("number_clean")).limit(top_n)
    # Arrays are built for the top keys only.
    members = (b.join(F.broadcast(top.select("number_clean")), "number_clean", "left_semi")
                .groupBy("number_clean").agg(
                    F.sort_array(F.collect_set("objectid")).alias("objectids"),
                    F.sort_array(F.collect_set("number")).alias("raw_numbers")))
    ranked = top.withColumn("rank_desc", F.row_number().over(
        Window.orderBy(F.col("n_objects").desc(), F.col("number_clean"))))
    return ranked.join(members, "number_clean", "inner").select(
        "number_clean", "n_objects", "objectids", "raw_numbers", "total_living_area", "rank_desc")


def objects_with_many_keys(base: DataFrame) -> DataFrame:
    """Objects whose permits clean to two or more distinct keys."""
    b = keyed_base(base)
    per = b.groupBy("objectid", "number_clean").agg(F.count(F.lit(1)).alias("_n"))
    out = per.groupBy("objectid").agg(
        F.count(F.lit(1)).alias("n_keys"),
        F.sort_array(F.collect_list("number_clean")).alias("keys"),
        F.min(F.struct((-F.col("_n")).alias("n"), F.col("number_clean").alias("k"))).alias("_m"))
    return out.filter(F.col("n_keys") >= 2).select("objectid", "n_keys", "keys", F.col("_m.k").alias("mode_key"))


def permit_key_totals(base: DataFrame) -> DataFrame:
    """Per permit key: latest plan date, first issue, area over objects, dominant object."""
    b = keyed_base(base)
    per_obj = b.groupBy("number_clean", "objectid").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min(F.when(F.col("living_area").isNotNull(),
                     F.struct(F.col("number"), F.col("living_area")))).alias("_first"),
        F.max("commissioning_plan_date").alias("_plan"),
        F.min("issuedate").alias("_issue"))
    return per_obj.groupBy("number_clean").agg(
        F.max("_plan").alias("plan_date"),
        F.min("_issue").alias("issuedate"),
        F.sum(F.col("_first.living_area")).alias("living_area_total"),
        F.count(F.lit(1)).alias("n_objects"),
        F.min(F.struct((-F.col("_rows")).alias("r"), F.col("objectid").alias("o"))).getField("o").alias("dominant_objectid"))


def permit_suffix_profile(permits: DataFrame) -> DataFrame:
    """Distinct permit numbers counted by the length of their last '/' part."""
    d = permits.select("number").filter(F.col("number").isNotNull()).distinct()
    suffix = F.element_at(F.split(F.col("number"), "/", -1), -1)
    rtrimmed = F.regexp_replace(F.col("number"), r"(?U)\s+$", "")
    return (d.withColumn("suffix_length", F.length(suffix).cast("int"))
             .groupBy("suffix_length").agg(
                 F.count(F.lit(1)).alias("n_numbers"),
                 F.count(F.when(F.col("number").contains("/"), 1)).alias("n_with_slash"),
                 F.count(F.when(rtrimmed.rlike(r"[0-9]{4}\z"), 1)).alias("n_year_end")))


# ---- jobs over a data folder ------------------------------------------------

def object_attribute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    return collapse_object_snapshots(read_table(spark, data_dir, "build_objects"))


def object_permit_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, write and check the object-permit base; returns the written table."""
    base = build_object_permit_base(read_table(spark, data_dir, "build_objects"),
                                    read_table(spark, data_dir, "build_permits"))
    written = result_table(spark, data_dir, "object_permit_base").write_and_read(base)
    assert_unique(written, ["objectid", "number"], "object_permit_base")
    return written


def load_object_permit_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """The object-permit base of the inputs, as a lazy plan."""
    return build_object_permit_base(read_table(spark, data_dir, "build_objects"),
                                    read_table(spark, data_dir, "build_permits"))


def permit_conflict_report(spark: SparkSession, data_dir: str, top_n: int = 239) -> DataFrame:
    return permit_conflicts(load_object_permit_base(spark, data_dir), top_n)


def object_multi_permit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return objects_with_many_keys(load_object_permit_base(spark, data_dir))


def permit_area_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return permit_key_totals(load_object_permit_base(spark, data_dir))


def permit_suffix_length_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return permit_suffix_profile(read_table(spark, data_dir, "build_permits"))


# ---- SQL definitions (DuckDB, tables as views under their names) -----------

def _modes_sql(src: str, keys: list[str], cols: list[str], extra: str = "") -> str:
    """One row per key of ``src`` with each column's mode (most rows, ties smallest)."""
    k = ", ".join(keys)
    ctes = [f"src AS {src}", f"g AS (SELECT {k}{extra} FROM src GROUP BY {k})"]
    for i, c in enumerate(cols):
        ctes.append(f"m{i} AS (SELECT {k}, first({c} ORDER BY n DESC, {c}) AS {c} FROM "
                    f"(SELECT {k}, {c}, count(*) AS n FROM src WHERE {c} IS NOT NULL GROUP BY {k}, {c}) GROUP BY {k})")
    joins = " ".join(f"LEFT JOIN m{i} USING ({k})" for i in range(len(cols)))
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM g {joins}"


OBJECT_ATTRIBUTE_MODE_SQL = (
    "SELECT objectid, commissioning_plan_date, " + ", ".join(OBJECT_ATTRIBUTES) + ", n_snapshots FROM ("
    + _modes_sql("(SELECT * FROM build_objects WHERE commissioning_plan_date IS NOT NULL)",
                 OBJECT_KEYS, OBJECT_ATTRIBUTES, ", count(*) AS n_snapshots") + ")")

_PAIRS_SQL = ("(SELECT o.objectid, o.commissioning_plan_date, " + ", ".join(f"o.{c}" for c in BASE_ATTRIBUTES)
              + ", p.number, p.issuedate, p.renewaldate, p.issuedby FROM (" + OBJECT_ATTRIBUTE_MODE_SQL
              + ") o JOIN build_permits p ON o.objectid = p.objectid AND p.number IS NOT NULL"
              " AND p.issuedate <= o.commissioning_plan_date)")

OBJECT_PERMIT_BASE_SQL = (
    "SELECT objectid, number, commissioning_plan_date, issuedate, renewaldate, issuedby, "
    + ", ".join(BASE_ATTRIBUTES) + " FROM ("
    + _modes_sql(_PAIRS_SQL, ["objectid", "number"], ["issuedby", *BASE_ATTRIBUTES],
                 ", max(commissioning_plan_date) AS commissioning_plan_date, min(issuedate) AS issuedate,"
                 " max(renewaldate) AS renewaldate") + ")")

KEYED_BASE_SQL = (f"(SELECT * FROM (SELECT *, {sql_clean('number', OBJECT_PATTERN_RE2)} AS number_clean "
                  f"FROM ({OBJECT_PERMIT_BASE_SQL})) WHERE number_clean <> '')")

PERMIT_CONFLICT_REPORT_SQL = f"""
WITH b AS {KEYED_BASE_SQL},
oa AS (SELECT number_clean, objectid,
              first(living_area ORDER BY n DESC, living_area) FILTER (WHERE living_area IS NOT NULL) AS area
       FROM (SELECT number_clean, objectid, living_area, count(*) OVER (PARTITION BY number_clean, objectid, living_area) AS n FROM b)
       GROUP BY number_clean, objectid),
k AS (SELECT number_clean, count(*) AS n_objects, list_sort(list(objectid)) AS objectids, sum(area) AS total_living_area
      FROM oa GROUP BY number_clean HAVING count(*) >= 2),
r AS (SELECT number_clean, list_sort(list(DISTINCT number)) AS raw_numbers FROM b GROUP BY number_clean),
ranked AS (SELECT k.*, r.raw_numbers, CAST(row_number() OVER (ORDER BY n_objects DESC, number_clean) AS INT) AS rank_desc
           FROM k JOIN r USING (number_clean))
SELECT number_clean, n_objects, objectids, raw_numbers, total_living_area, rank_desc FROM ranked WHERE rank_desc <= 239
"""

OBJECT_MULTI_PERMIT_REPORT_SQL = f"""
WITH b AS {KEYED_BASE_SQL},
c AS (SELECT objectid, number_clean, count(*) AS n FROM b GROUP BY objectid, number_clean)
SELECT objectid, count(*) AS n_keys, list_sort(list(number_clean)) AS keys,
       first(number_clean ORDER BY n DESC, number_clean) AS mode_key
FROM c GROUP BY objectid HAVING count(*) >= 2
"""

PERMIT_AREA_TOTALS_SQL = f"""
WITH b AS {KEYED_BASE_SQL},
o AS (SELECT number_clean, objectid, count(*) AS n_rows,
             first(living_area ORDER BY number) FILTER (WHERE living_area IS NOT NULL) AS area
      FROM b GROUP BY number_clean, objectid),
k AS (SELECT number_clean, max(commissioning_plan_date) AS plan_date, min(issuedate) AS issuedate FROM b GROUP BY number_clean)
SELECT k.number_clean, plan_date, issuedate, sum(area) AS living_area_total, count(*) AS n_objects,
       first(objectid ORDER BY n_rows DESC, objectid) AS dominant_objectid
FROM k JOIN o USING (number_clean) GROUP BY k.number_clean, plan_date, issuedate
"""

PERMIT_SUFFIX_LENGTH_COUNTS_SQL = f"""
WITH d AS (SELECT DISTINCT number FROM build_permits WHERE number IS NOT NULL)
SELECT CAST(length(string_split(number, '/')[-1]) AS INT) AS suffix_length, count(*) AS n_numbers,
       count(*) FILTER (WHERE strpos(number, '/') > 0) AS n_with_slash,
       count(*) FILTER (WHERE regexp_matches(regexp_replace(number, '{SQL_WHITE_SPACE}+$', ''), '[0-9]{{4}}$')) AS n_year_end
FROM d GROUP BY 1
"""
