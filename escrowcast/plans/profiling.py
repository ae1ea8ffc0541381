"""Profiles of the raw tables: key uniqueness, column types, coordinates and
duplicated report rows.  Each is a handful of aggregations over full tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from escrowcast.operators.aggregates import key_probe
from escrowcast.sources.store import result_table
from escrowcast.sources.tables import SQL_ACCOUNTS_NO_HEADER, drop_header_rows, read_table, sql_unicode_trim, unicode_trim

# Natural key of each raw table.
NATURAL_KEYS = [
    ("build_objects", ["objectid", "commissioning_plan_date"]),
    ("build_permits", ["objectid", "number"]),
    ("escrow_accounts", ["account_no"]),
    ("market_listings", ["listing_id"]),
    ("sales_panel", ["objectid", "report_date"]),
]

# Coordinate columns per table.
COORDINATES = [
    ("build_objects", "latitude", "longitude"),
    ("market_listings", "lat", "lng"),
    ("sales_panel", "latitude", "longitude"),
]

# A decimal number in ASCII: sign, digits, optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _union(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), dfs)


def probe_keys(tables: dict[str, DataFrame]) -> DataFrame:
    rows = []
    for name, keys in NATURAL_KEYS:
        rows.append(key_probe(tables[name], keys).select(
            F.lit(name).alias("table_name"), F.lit(",".join(keys)).alias("key_columns"), "*"))
    return _union(rows)


def number_like(col):
    return unicode_trim(col).rlike(NUMBER_PATTERN)


def date_like(col):
    t = unicode_trim(col)
    return t.rlike(DATE_PATTERN) & F.try_to_timestamp(t, F.lit("yyyy-MM-dd")).isNotNull()


def profile_text_types(df: DataFrame) -> DataFrame:
    """Dominant value type of every string column, all columns in one pass."""
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    aggs = []
    for c in cols:
        v = F.col(c)
        aggs += [F.count(v).alias(f"{c}__nn"),
                 F.count(F.when(number_like(v), 1)).alias(f"{c}__num"),
                 F.count(F.when(date_like(v), 1)).alias(f"{c}__date")]
    wide = df.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__nn").alias("n_nonnull"),
                 F.col(f"{c}__num").alias("n_number"), F.col(f"{c}__date").alias("n_date"))
        for c in cols]))
    long = wide.select(stacked.alias("s")).select("s.*")
    chosen = (F.when(F.col("n_number") * 2 > F.col("n_nonnull"), "double")
               .when(F.col("n_date") * 2 > F.col("n_nonnull"), "date")
               .otherwise("string"))
    long = long.withColumn("chosen_type", chosen)
    coerced = (F.when(F.col("chosen_type") == "double", F.col("n_nonnull") - F.col("n_number"))
                .when(F.col("chosen_type") == "date", F.col("n_nonnull") - F.col("n_date"))
                .otherwise(F.lit(0)))
    return long.withColumn("n_coerced_null", coerced.cast("long")).select(
        "column_name", "n_nonnull", "n_number", "n_date", "chosen_type", "n_coerced_null")


def coerce_text_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast text columns to their chosen type; values not of that type become null."""
    out = []
    for f in df.schema.fields:
        t = types.get(f.name, "string")
        c = F.col(f.name)
        if t == "double":
            out.append(F.when(number_like(c), unicode_trim(c).try_cast("double")).alias(f.name))
        elif t == "date":
            out.append(F.when(date_like(c), F.try_to_timestamp(unicode_trim(c), F.lit("yyyy-MM-dd")).cast("date")).alias(f.name))
        else:
            out.append(c)
    return df.select(*out)


def describe_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Type, values, distinct values and range of each named column (text, number or date)."""
    types = dict(df.dtypes)

    def value(c, t):
        return (F.col(c) if types[c] == t else F.lit(None).cast(t)).alias(t)

    entries = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(types[c]).alias("written_type"), value(c, "string"),
                 value(c, "double"), value(c, "date")) for c in columns]))
    # Equal values are counted first, so that a frequent value is one row.
    per_value = df.select(entries.alias("e")).select("e.*").groupBy(
        "column_name", "written_type", "string", "double", "date").agg(F.count(F.lit(1)).alias("_n"))
    filled = F.coalesce("string", F.col("double").cast("string"), F.col("date").cast("string")).isNotNull()
    return per_value.groupBy("column_name", "written_type").agg(
        F.sum(F.when(filled, F.col("_n")).otherwise(0)).alias("n_values"), F.count(F.when(filled, 1)).alias("n_distinct"),
        F.min("double").alias("min_number"), F.max("double").alias("max_number"),
        F.min("date").alias("min_date"), F.max("date").alias("max_date"))


def coordinate_checks(tables: dict[str, DataFrame]) -> DataFrame:
    rows = []
    for name, la, lo in COORDINATES:
        lat, lng = F.col(la), F.col(lo)
        both = lat.isNotNull() & lng.isNotNull()
        rows.append(tables[name].agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count(F.when(lat.isNull(), 1)).alias("n_lat_null"),
            F.count(F.when(lng.isNull(), 1)).alias("n_lon_null"),
            F.count(F.when(lat.isNull() != lng.isNull(), 1)).alias("n_one_sided"),
            F.count(F.when(both & ((F.abs(lat) > 90) | (F.abs(lng) > 180)), 1)).alias("n_out_of_range"),
            F.count(F.when(both & (lat == 0) & (lng == 0), 1)).alias("n_zero"),
            F.count(F.when(both & (lat == lng), 1)).alias("n_equal"),
        ).select(F.lit(name).alias("table_name"), "*"))
    return _union(rows)


def repeated_accounts(accounts: DataFrame) -> DataFrame:
    """Accounts on two or more report rows and how their copies differ.

    Exact copies are folded first (one aggregation over all columns), so the
    per-account step sees each distinct row once with its multiplicity.
    """
    cols = accounts.columns
    distinct_rows = accounts.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    per_load = distinct_rows.groupBy("account_no", "loaded_at").agg(F.sum("_copies").alias("_copies"),
                                                                     F.count(F.lit(1)).alias("_rows"))
    loads = per_load.groupBy("account_no").agg(
        F.sum("_copies").alias("n_rows"), F.sum("_rows").alias("n_distinct_rows"),
        F.count("loaded_at").alias("_nl"), F.max(F.col("loaded_at").isNull().cast("int")).alias("_null_load"),
        F.min("loaded_at").alias("first_loaded_at"), F.max("loaded_at").alias("last_loaded_at"))
    sums = distinct_rows.groupBy("account_no").agg(
        F.count_distinct("contract_sum").alias("n_sums"),
        F.min("contract_sum").alias("min_sum"), F.max("contract_sum").alias("max_sum"))
    return (loads.filter(F.col("n_rows") >= 2).join(sums, "account_no", "inner")
            .select("account_no", F.col("n_rows").cast("long"), F.col("n_distinct_rows").cast("long"),
                    (F.col("_nl") + F.col("_null_load")).cast("long").alias("n_loads"), "n_sums",
                    "first_loaded_at", "last_loaded_at", "min_sum", "max_sum"))


def swapped_coordinates(objects: DataFrame, margin: float = 1.0) -> DataFrame:
    """Object snapshots whose latitude and longitude look swapped, with the repaired pair.

    Per object, snapshots are counted by orientation: latitude above
    longitude by more than ``margin`` degrees, or below by more than it
    (snapshots within the margin say nothing).  Where one orientation holds
    a strict majority, snapshots of the other one are swapped; an object
    with a tie is left alone.  One grouped count per object joined back, so
    no pair of snapshots is ever compared.  One row per distinct flagged
    (objectid, latitude, longitude) with its number of snapshot rows.
    """
    d = objects.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "objectid", "latitude", "longitude",
        F.when(F.col("latitude") > F.col("longitude") + margin, F.lit(1))
         .when(F.col("longitude") > F.col("latitude") + margin, F.lit(-1)).alias("_side"))
    votes = d.groupBy("objectid").agg(F.sum(F.when(F.col("_side") == 1, 1).otherwise(0)).alias("_up"),
                                      F.sum(F.when(F.col("_side") == -1, 1).otherwise(0)).alias("_down"))
    major = F.when(F.col("_up") > F.col("_down"), F.lit(1)).when(F.col("_down") > F.col("_up"), F.lit(-1))
    flagged = (d.join(votes, "objectid", "inner")
               .filter(F.col("_side").isNotNull() & (F.col("_side") == -major)))
    return flagged.groupBy("objectid", "latitude", "longitude", "_up", "_down").agg(
        F.count(F.lit(1)).alias("n_rows")).select(
        "objectid", "latitude", "longitude", F.col("longitude").alias("repaired_latitude"),
        F.col("latitude").alias("repaired_longitude"), "n_rows",
        (F.col("_up") + F.col("_down")).cast("long").alias("n_oriented"))


# ---- jobs over a data folder ------------------------------------------------

def key_uniqueness_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    return probe_keys({n: read_table(spark, data_dir, n) for n, _ in NATURAL_KEYS})


def column_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_text_types(read_table(spark, data_dir, "build_objects"))


def object_table_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the object snapshots with each text column in its dominant type; describe the written columns."""
    objects = read_table(spark, data_dir, "build_objects")
    types = {r.column_name: r.chosen_type for r in profile_text_types(objects).collect()}   # one row per column
    written = result_table(spark, data_dir, "objects_typed").write_and_read(coerce_text_columns(objects, types))
    return describe_columns(written, list(types))


def object_coordinate_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    return swapped_coordinates(read_table(spark, data_dir, "build_objects"))


def coordinate_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return coordinate_checks({n: read_table(spark, data_dir, n) for n, _, _ in COORDINATES})


def duplicated_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeated_accounts(drop_header_rows(read_table(spark, data_dir, "escrow_accounts")))


# ---- SQL definitions (DuckDB, tables as views under their names) -----------

def _probe_sql(table: str, keys: list[str]) -> str:
    k = ", ".join(keys)
    return (f"SELECT '{table}' AS table_name, '{','.join(keys)}' AS key_columns, CAST(sum(n) AS BIGINT) AS n_rows, "
            f"count(*) AS n_keys, max(n) AS max_rows_per_key, count(*) FILTER (WHERE n >= 2) AS n_keys_repeated "
            f"FROM (SELECT {k}, count(*) AS n FROM {table} GROUP BY {k})")


KEY_UNIQUENESS_PROBE_SQL = "\nUNION ALL\n".join(_probe_sql(t, k) for t, k in NATURAL_KEYS)

# String columns of the object snapshots.
OBJECT_TEXT_COLUMNS = [
    "complex_id", "developer_id", "group_id", "address_additional_info", "address_building",
    "address_district", "address_domain", "address_house", "address_letter", "address_locality_name",
    "address_locality_type", "address_region_code", "address_region_name", "address_street_name",
    "address_street_type", "address_unit", "address_string", "build_region_code", "build_region_name",
    "object_status_code", "object_status_name", "project_declaration_number",
]


def _type_counts_sql(c: str) -> str:
    t = sql_unicode_trim(c)
    return (f"SELECT '{c}' AS column_name, count({c}) AS n_nonnull, "
            f"count(*) FILTER (WHERE regexp_matches({t}, '{NUMBER_PATTERN}')) AS n_number, "
            f"count(*) FILTER (WHERE regexp_matches({t}, '{DATE_PATTERN}') AND try_strptime({t}, '%Y-%m-%d') IS NOT NULL) AS n_date "
            f"FROM build_objects")


COLUMN_TYPE_PROFILE_SQL = f"""
WITH c AS ({' UNION ALL '.join(_type_counts_sql(c) for c in OBJECT_TEXT_COLUMNS)}),
t AS (SELECT *, CASE WHEN n_number * 2 > n_nonnull THEN 'double' WHEN n_date * 2 > n_nonnull THEN 'date'
                     ELSE 'string' END AS chosen_type FROM c)
SELECT column_name, n_nonnull, n_number, n_date, chosen_type,
       CAST(CASE chosen_type WHEN 'double' THEN n_nonnull - n_number WHEN 'date' THEN n_nonnull - n_date
            ELSE 0 END AS BIGINT) AS n_coerced_null
FROM t
"""


def _coord_sql(table: str, la: str, lo: str) -> str:
    both = f"{la} IS NOT NULL AND {lo} IS NOT NULL"
    return (f"SELECT '{table}' AS table_name, count(*) AS n_rows, count(*) FILTER (WHERE {la} IS NULL) AS n_lat_null, "
            f"count(*) FILTER (WHERE {lo} IS NULL) AS n_lon_null, "
            f"count(*) FILTER (WHERE ({la} IS NULL) <> ({lo} IS NULL)) AS n_one_sided, "
            f"count(*) FILTER (WHERE {both} AND (abs({la}) > 90 OR abs({lo}) > 180)) AS n_out_of_range, "
            f"count(*) FILTER (WHERE {both} AND {la} = 0 AND {lo} = 0) AS n_zero, "
            f"count(*) FILTER (WHERE {both} AND {la} = {lo}) AS n_equal FROM {table}")


COORDINATE_CONSISTENCY_CHECK_SQL = "\nUNION ALL\n".join(_coord_sql(*c) for c in COORDINATES)

DUPLICATED_ACCOUNTS_SQL = f"""
WITH a AS {SQL_ACCOUNTS_NO_HEADER},
g AS (SELECT account_no, count(*) AS n_rows, count(DISTINCT loaded_at) AS n_loads,
             count(DISTINCT contract_sum) AS n_sums, min(loaded_at) AS first_loaded_at,
             max(loaded_at) AS last_loaded_at, min(contract_sum) AS min_sum, max(contract_sum) AS max_sum
      FROM a GROUP BY account_no HAVING count(*) >= 2),
d AS (SELECT account_no, count(*) AS n_distinct_rows FROM (SELECT DISTINCT * FROM a) GROUP BY account_no)
SELECT g.account_no, n_rows, n_distinct_rows, n_loads, n_sums, first_loaded_at, last_loaded_at, min_sum, max_sum
FROM g JOIN d USING (account_no)
"""


def _typed_sql(c: str) -> str:
    t = sql_unicode_trim(c)
    number = f"CASE WHEN regexp_matches({t}, '{NUMBER_PATTERN}') THEN TRY_CAST({t} AS DOUBLE) END"
    date = f"CASE WHEN regexp_matches({t}, '{DATE_PATTERN}') THEN TRY_CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) END"
    return (f"SELECT column_name, chosen_type AS written_type, CASE WHEN chosen_type = 'string' THEN {c} END AS s, "
            f"CASE WHEN chosen_type = 'double' THEN {number} END AS x, CASE WHEN chosen_type = 'date' THEN {date} END AS d "
            f"FROM build_objects, p WHERE column_name = '{c}'")


OBJECT_TABLE_TYPED_SQL = f"""
WITH p AS ({COLUMN_TYPE_PROFILE_SQL}),
v AS ({' UNION ALL '.join(_typed_sql(c) for c in OBJECT_TEXT_COLUMNS)})
SELECT column_name, written_type, count(s) + count(x) + count(d) AS n_values,
       count(DISTINCT s) + count(DISTINCT x) + count(DISTINCT d) AS n_distinct,
       min(x) AS min_number, max(x) AS max_number, min(d) AS min_date, max(d) AS max_date
FROM v GROUP BY column_name, written_type
"""
