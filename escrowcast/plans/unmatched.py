"""Finding the objects of accounts that no permit number could match.

Two ways: the permit number that was probably meant, and the building that the
account's address names.  Both compare distinct texts by equality joins on
parts that similar texts must share, never all pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from escrowcast.functions.permits import (ACCOUNT_PATTERN_RE2, OBJECT_PATTERN_RE2, OTHER_DIGITS, THEIR_VALUES,
                                          clean_account_number, clean_object_number, plain_digits, sql_clean)
from escrowcast.plans.accounts import LATEST_ACCOUNTS_SQL
from escrowcast.plans.matching import (PERMIT_ACCOUNT_MATCH_SQL, first_digits, matched_with_accounts, names_place,
                                       plain_text, sql_plain_text)
from escrowcast.plans.objects import OBJECT_PERMIT_BASE_SQL
from escrowcast.sources.tables import read_table

# Digits that a permit key needs to be compared with others.
LEAST_DIGITS = 10

# How two keys are related, in the order of preference.
RELATIONS = ["same", "one_digit", "contained"]


def _with_one_digit_out(keys: DataFrame) -> DataFrame:
    """Each key as it is, without each of its digits (``-``), and with each of them left open (``?`` and its place)."""
    at = F.explode(F.sequence(F.lit(0), F.length("key"))).alias("at")
    without = lambda mark: F.concat(F.expr("left(key, at - 1)"), F.lit(mark), F.expr("substring(key, at + 1)"))
    forms = (F.when(F.col("at") == 0, F.array(F.struct(F.lit("whole").alias("kind"), F.col("key").alias("form"))))
             .otherwise(F.array(F.struct(F.lit("shorter").alias("kind"), without("").alias("form")),
                                F.struct(F.lit("open").alias("kind"), without("?").alias("form")))))
    return keys.select("key", at).select("key", F.inline(forms)).distinct()


def _parts(keys: DataFrame, lengths: DataFrame) -> DataFrame:
    """All parts of the keys that are as long as one of ``lengths`` and shorter than the key."""
    return (keys.join(F.broadcast(lengths), F.length("key") > F.col("n"))
            .select("key", "n", F.explode(F.expr("sequence(1, length(key) - n + 1)")).alias("at"))
            .select("key", F.expr("substring(key, at, n)").alias("part")).distinct())


def related_keys(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs of similar keys of two tables (``key``, distinct): ``left_key``, ``right_key`` and ``relation``.

    Keys with fewer than ``LEAST_DIGITS`` digits have no partners.  Pairs differing by one digit share a
    form with that digit taken out or left open; a contained key equals a part of the other.
    """
    left, right = (d.where(F.length("key") >= LEAST_DIGITS) for d in (left, right))
    side = lambda d, name: d.withColumnRenamed("key", f"{name}_key")

    def pairs(a: DataFrame, b: DataFrame, on: str | list[str], relation: str) -> DataFrame:
        joined = side(a, "left").join(side(b, "right"), on)
        return joined.select("left_key", "right_key", F.lit(RELATIONS.index(relation)).alias("_order"))

    forms = [_with_one_digit_out(d) for d in (left, right)]
    as_form = lambda d, kind: d.where(F.col("kind") == kind).select("key", "form")
    whole = lambda d: d.select("key", F.col("key").alias("part"))
    # One row per length that occurs.
    lengths = [d.select(F.length("key").alias("n")).distinct() for d in (left, right)]
    found = [pairs(whole(left), whole(right), "part", "same"),
             *[pairs(as_form(forms[0], a), as_form(forms[1], b), "form", "one_digit")
               for a, b in (("open", "open"), ("whole", "shorter"), ("shorter", "whole"))],
             pairs(_parts(left, lengths[1]), whole(right), "part", "contained"),
             pairs(whole(left), _parts(right, lengths[0]), "part", "contained")]
    every = found[0]
    for d in found[1:]:
        every = every.unionByName(d)
    names = F.array(*map(F.lit, RELATIONS))
    return (every.groupBy("left_key", "right_key").agg(F.min("_order").alias("_order"))
            .select("left_key", "right_key", names[F.col("_order")].alias("relation")))


def _texts_of(d: DataFrame, text: str, name: str) -> DataFrame:
    """Per ``key`` its distinct texts in order; repeated texts are dropped before they are gathered."""
    return (d.where(F.col(text).isNotNull()).select("key", text).distinct()
            .groupBy("key").agg(F.array_sort(F.collect_list(text)).alias(name)))


def permit_candidates(unmatched: DataFrame, base: DataFrame) -> DataFrame:
    """For each permit key of the unmatched accounts the similar keys of objects, with the addresses of both."""
    none = F.array().cast("array<string>")
    accounts = unmatched.withColumn("key", F.coalesce(plain_digits(clean_account_number(F.col("permit_no"))), F.lit("")))
    objects = base.withColumn("key", plain_digits(clean_object_number(F.col("number"))))
    totals = accounts.groupBy("key").agg(F.count(F.lit(1)).alias("n_accounts"), F.sum("contract_sum").alias("total_sum"))
    pairs = related_keys(totals.select("key"), objects.select("key").distinct()).select(
        F.col("left_key").alias("key"), F.col("right_key").alias("object_key"), "relation")
    of_objects = _texts_of(objects, "address_string", "object_addresses").withColumnRenamed("key", "object_key")
    return (totals.join(_texts_of(accounts, "address", "account_addresses"), "key", "left").join(pairs, "key", "left")
            .join(of_objects, "object_key", "left")
            .select(F.col("key").alias("account_key"), "object_key", "relation", "n_accounts", "total_sum",
                    F.coalesce("account_addresses", none).alias("account_addresses"),
                    F.when(F.col("object_key").isNotNull(), F.coalesce("object_addresses", none)).alias("object_addresses")))


def _words(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(text, F.lit(r"([\p{L}\p{N}]+)"), F.lit(1)))


def address_matches(unmatched: DataFrame, snapshots: DataFrame) -> DataFrame:
    """The object that an account names by town, street and house, if it names exactly one.

    A named street has its longest word among the words of the address, so
    accounts meet only objects with that word and their house number.
    Addresses are compared once per distinct address and building.
    """
    by_length = F.transform(_words(F.col("street")), lambda w: F.struct(F.length(w).alias("n"), w.alias("word")))
    named_by = (snapshots.select("objectid", plain_text(F.col("address_locality_name")).alias("town"),
                                 plain_text(F.col("address_street_name")).alias("street"),
                                 first_digits(F.col("address_house")).alias("house"))
                .where("town != '' AND street != '' AND house != ''").distinct()
                .withColumn("word", F.coalesce(F.array_max(by_length)["word"], F.lit(""))))
    place = ["address", "building_no"]
    places = unmatched.select(*place).distinct().withColumns({
        "_address": plain_text(F.col("address")), "house": first_digits(F.col("building_no"))})
    words = places.select("*", F.explode(F.array_union(_words(F.col("_address")), F.array(F.lit("")))).alias("word"))
    named = (words.join(named_by, ["house", "word"])
             .where(names_place(F.col("_address"), F.col("town")) & names_place(F.col("_address"), F.col("street")))
             .groupBy(*place).agg(F.count_distinct("objectid").alias("n"), F.min("objectid").alias("_object")))
    return unmatched.join(named, place, "left").select(
        "account_no", F.when(F.col("n") == 1, F.col("_object")).alias("objectid"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n_candidates"), "permit_no", "contract_sum")


# ---- jobs over a data folder ------------------------------------------------

def _unmatched(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    base, accounts, matched = matched_with_accounts(spark, data_dir)
    return base, accounts.join(matched.select("account_no"), "account_no", "left_anti")


def unmatched_permit_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    base, unmatched = _unmatched(spark, data_dir)
    return permit_candidates(unmatched.checkpoint(), base)


def account_address_match(spark: SparkSession, data_dir: str) -> DataFrame:
    _, unmatched = _unmatched(spark, data_dir)
    return address_matches(unmatched, read_table(spark, data_dir, "build_objects"))


# ---- SQL definitions (DuckDB, tables as views under their names) -----------

_UNMATCHED_SQL = f"""
SELECT * FROM ({LATEST_ACCOUNTS_SQL}) WHERE account_no NOT IN (SELECT account_no FROM ({PERMIT_ACCOUNT_MATCH_SQL}))
"""


def _sql_key(expr: str, pattern: str) -> str:
    return f"translate({sql_clean(expr, pattern)}, '{OTHER_DIGITS}', '{THEIR_VALUES}')"


# All pairs of keys are compared here.
UNMATCHED_PERMIT_CANDIDATES_SQL = f"""
WITH a AS (SELECT *, coalesce({_sql_key('permit_no', ACCOUNT_PATTERN_RE2)}, '') AS k FROM ({_UNMATCHED_SQL})),
o AS (SELECT *, {_sql_key('number', OBJECT_PATTERN_RE2)} AS k FROM ({OBJECT_PERMIT_BASE_SQL})),
ka AS (SELECT k AS account_key, count(*) AS n_accounts, sum(contract_sum) AS total_sum,
              coalesce(list_sort(list(DISTINCT address) FILTER (WHERE address IS NOT NULL)), []) AS account_addresses
       FROM a GROUP BY k),
ko AS (SELECT k AS object_key,
              coalesce(list_sort(list(DISTINCT address_string) FILTER (WHERE address_string IS NOT NULL)), [])
              AS object_addresses FROM o GROUP BY k),
p AS (SELECT account_key, object_key, CASE WHEN account_key = object_key THEN 'same'
             WHEN levenshtein(account_key, object_key) = 1 THEN 'one_digit' ELSE 'contained' END AS relation
      FROM ka, ko WHERE length(account_key) >= {LEAST_DIGITS} AND length(object_key) >= {LEAST_DIGITS}
        AND (levenshtein(account_key, object_key) <= 1 OR contains(account_key, object_key)
             OR contains(object_key, account_key)))
SELECT account_key, object_key, relation, n_accounts, total_sum, account_addresses, object_addresses
FROM ka LEFT JOIN p USING (account_key) LEFT JOIN ko USING (object_key)
"""

_NAMED = r"regexp_matches(a, '(^|[^\pL\pN])' || regexp_escape({}) || '($|[^\pL\pN])')"
ACCOUNT_ADDRESS_MATCH_SQL = f"""
WITH u AS (SELECT *, {sql_plain_text('address')} AS a, regexp_extract(building_no, '[0-9]+') AS h FROM ({_UNMATCHED_SQL})),
o AS (SELECT DISTINCT objectid, {sql_plain_text('address_locality_name')} AS town,
             {sql_plain_text('address_street_name')} AS street, regexp_extract(address_house, '[0-9]+') AS h
      FROM build_objects),
n AS (SELECT a, h, count(DISTINCT objectid) AS n, min(objectid) AS o FROM (SELECT DISTINCT a, h FROM u) JOIN o USING (h)
      WHERE h <> '' AND town <> '' AND street <> '' AND contains(a, town) AND contains(a, street)
        AND {_NAMED.format('town')} AND {_NAMED.format('street')} GROUP BY a, h)
SELECT account_no, CASE WHEN n = 1 THEN o END AS objectid, coalesce(n, 0) AS n_candidates, permit_no, contract_sum
FROM u LEFT JOIN n USING (a, h)
"""
