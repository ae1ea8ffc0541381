"""Matching escrow accounts to building objects through permit numbers.

Four passes compare digit keys of the permit texts: pass 1 the plain keys,
then, for accounts still unmatched, keys whose leading 2-5 characters and a
letter (or ':', ';', '"') were deleted first: on both sides (pass 2), on the
object side only (pass 3), on the account side only (pass 4).

All passes run as ONE equi-join: every object row and every account row
carries both of its keys (plain and prefix-stripped), pairs are tagged with
the pass their key kinds belong to, and each account keeps the pairs of its
smallest pass.  This equals running the passes one after another on the
accounts left over, with one join instead of four joins and three
anti-joins.

A permit text held by a large share of all accounts is a hot join key.  The
object side (a few keys per permit) is broadcast after a row-count check,
so accounts are never shuffled by key and the hot key costs nothing extra;
past the bound the join is a shuffle join whose hot partition adaptive
execution splits.  Per-key account counts are partially aggregated before
their shuffle, so the hot key reaches the reducer as one row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from escrowcast.functions import permits as P
from escrowcast.functions.dates import add_month_ends
from escrowcast.functions.permits import clean_account_number, clean_object_number, sql_clean
from escrowcast.operators.grids import expand_to_months
from escrowcast.operators.joins import broadcast_if_small
from escrowcast.operators.windows import series_window
from escrowcast.plans.accounts import LATEST_ACCOUNTS_SQL, latest_accounts
from escrowcast.plans.objects import (OBJECT_PERMIT_BASE_SQL, PERMIT_AREA_TOTALS_SQL, load_object_permit_base,
                                     permit_key_totals)
from escrowcast.sources.store import result_table
from escrowcast.sources.tables import (SQL_ACCOUNTS_NO_HEADER, SQL_WHITE_SPACE, drop_header_rows, read_table,
                                      unicode_trim)

# Most object-key rows (two per object and permit) sent to every executor;
# past it the match is a shuffle join.
OBJECT_KEYS_BROADCAST_ROWS = 5_000_000

# Pass number for (object key kind, account key kind).
PASS_OF_KINDS = {("plain", "plain"): 1, ("prefix", "prefix"): 2, ("prefix", "plain"): 3, ("plain", "prefix"): 4}

# Each account's values come once for every month.  A dictionary with room for them all
# stores them once, which makes the panel quicker to write and to read.
PANEL_OPTIONS = {"parquet.dictionary.page.size": str(8 * 2**20)}

OUTCOMES = ["pass_1", "pass_2", "pass_3", "pass_4", "unmatched"]


def clean_numbers(permits: DataFrame, accounts: DataFrame) -> DataFrame:
    """Distinct raw permit texts of both sides with their digit keys."""
    obj = permits.select(F.col("number").alias("raw")).filter(F.col("raw").isNotNull()).distinct()
    acc = accounts.select(F.col("permit_no").alias("raw")).filter(F.col("raw").isNotNull()).distinct()
    return (obj.select(F.lit("object").alias("side"), "raw", clean_object_number(F.col("raw")).alias("number_clean"))
            .unionByName(acc.select(F.lit("account").alias("side"), "raw",
                                    clean_account_number(F.col("raw")).alias("number_clean"))))


def _object_keys(base: DataFrame) -> DataFrame:
    kinds = F.explode(F.array(
        F.struct(F.lit("plain").alias("kind"), clean_object_number(F.col("number")).alias("key")),
        F.struct(F.lit("prefix").alias("kind"), clean_object_number(F.col("number"), prefix=True).alias("key"))))
    return (base.select("objectid", kinds.alias("k"))
            .select("objectid", F.col("k.kind").alias("o_kind"), F.col("k.key").alias("object_key"))
            .filter(F.col("object_key").isNotNull() & (F.col("object_key") != ""))
            .distinct())


def _text_keys(accounts: DataFrame) -> DataFrame:
    """Digit keys of each distinct permit text, so a text is cleaned once however many accounts share it."""
    kinds = F.explode(F.array(
        F.struct(F.lit("plain").alias("kind"), clean_account_number(F.col("permit_no")).alias("key")),
        F.struct(F.lit("prefix").alias("kind"), clean_account_number(F.col("permit_no"), prefix=True).alias("key"))))
    return (accounts.select("permit_no").distinct().select("permit_no", kinds.alias("k"))
            .select("permit_no", F.col("k.kind").alias("a_kind"), F.col("k.key").alias("account_key"))
            .filter(F.col("account_key").isNotNull() & (F.col("account_key") != "")))


def text_pairs(base: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every (permit text, object, pass) pair of the first pass that matched the text."""
    # Materialised once: the size check and the join then read the same rows.
    ok = broadcast_if_small(_object_keys(base).checkpoint(), OBJECT_KEYS_BROADCAST_ROWS)
    ak = _text_keys(accounts)
    pairs = ak.join(ok, ak.account_key == ok.object_key, "inner")
    pass_no = F.lit(None).cast("int")
    for (o, a), p in PASS_OF_KINDS.items():
        pass_no = F.when((F.col("o_kind") == o) & (F.col("a_kind") == a), F.lit(p)).otherwise(pass_no)
    pairs = pairs.withColumn("match_pass", pass_no)
    first = F.min("match_pass").over(Window.partitionBy("permit_no"))
    return (pairs.withColumn("_first", first).filter(F.col("match_pass") == F.col("_first"))
            .select("permit_no", "objectid", "match_pass", "object_key", "account_key")
            .distinct())


def cascade_pairs(base: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every (account, object, pass) pair of the first pass that matched the account's permit text."""
    return accounts.select("account_no", "permit_no").join(text_pairs(base, accounts), "permit_no").select(
        "account_no", "objectid", "match_pass", "object_key", "account_key")


def resolve_matches(base: DataFrame, accounts: DataFrame) -> DataFrame:
    """One object per account: the candidate with most accounts on the key,
    ties to the smallest objectid.

    All accounts with the same permit text get the same object, so the object
    is chosen per text and joined back to the accounts.
    """
    best = chosen_objects(text_pairs(base, accounts).checkpoint(), accounts)
    return accounts.select("account_no", "permit_no", "contract_sum", "opened", "planned_end").join(
        broadcast_if_small(best, OBJECT_KEYS_BROADCAST_ROWS), "permit_no").select(
        "account_no", "objectid", "number_clean", "match_pass", "permit_no", "contract_sum", "opened", "planned_end")


def chosen_objects(pairs: DataFrame, accounts: DataFrame) -> DataFrame:
    """The object chosen for each permit text, with its key and pass.

    ``pairs`` feed both the counts and the scoring and should be checkpointed.
    """
    texts = accounts.groupBy("permit_no").agg(F.count(F.lit(1)).alias("_n_text"))
    counts = pairs.join(texts, "permit_no").groupBy("object_key", "objectid").agg(F.sum("_n_text").alias("_n_acc"))
    scored = pairs.join(broadcast_if_small(counts, OBJECT_KEYS_BROADCAST_ROWS), ["object_key", "objectid"], "inner")
    best = scored.groupBy("permit_no").agg(F.max(F.struct(
        F.col("_n_acc"), (-F.col("objectid")).alias("_neg"), F.col("objectid"),
        F.col("object_key"), F.col("match_pass"))).alias("b"))
    return best.select("permit_no", F.col("b.objectid").alias("objectid"),
                       F.col("b.object_key").alias("number_clean"), F.col("b.match_pass").alias("match_pass"))


def plain_text(c):
    """Lower case, ё as е, outer white space cut and inner runs as one space."""
    return F.regexp_replace(unicode_trim(F.translate(F.lower(c), "ё", "е")), r"(?U)\s+", " ")


def first_digits(c):
    return F.regexp_extract(c, "[0-9]+", 0)


def names_place(address, name):
    """True if the name stands in the address with no letter or digit directly before or after it."""
    # \Q...\E takes the name literally; the lookarounds keep it from being part of a longer word.
    whole = F.concat(F.lit(r"(?<![\p{L}\p{N}])\Q"), name, F.lit(r"\E(?![\p{L}\p{N}])"))
    return F.contains(address, name) & F.regexp_like(address, whole)


def house_matches(base: DataFrame, accounts: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Accounts whose permit covers several objects, with the object that their address names.

    An account names an object if a street of the object stands as whole
    words in the account's address and the house numbers agree.  If it names
    exactly one, that object is taken; otherwise the one chosen by permit.
    Addresses are compared once per distinct permit text, address and building.
    """
    pairs = text_pairs(base, accounts).checkpoint()
    candidates = pairs.select("permit_no", "objectid").distinct()
    several = candidates.groupBy("permit_no").agg(F.count(F.lit(1)).alias("n_candidates")).where("n_candidates > 1")
    houses = snapshots.select("objectid", plain_text(F.col("address_street_name")).alias("street"),
                              first_digits(F.col("address_house")).alias("house")).where(
        "street != '' AND house != ''").distinct()
    place = ["permit_no", "address", "building_no"]
    places = accounts.select(*place).distinct().join(several, "permit_no", "left_semi").withColumns({
        "house": first_digits(F.col("building_no")), "_address": plain_text(F.col("address"))})
    named = (places.join(candidates.join(houses, "objectid"), ["permit_no", "house"])
             .where(names_place(F.col("_address"), F.col("street")))
             .groupBy(*place).agg(F.count_distinct("objectid").alias("n_named"), F.min("objectid").alias("_named")))
    by_permit = chosen_objects(pairs, accounts).select("permit_no", F.col("objectid").alias("_by_permit"))
    by_address = F.coalesce(F.col("n_named") == 1, F.lit(False))
    return (accounts.select("account_no", *place).join(several.join(by_permit, "permit_no"), "permit_no")
            .join(named, place, "left")
            .select("account_no", F.when(by_address, F.col("_named")).otherwise(F.col("_by_permit")).alias("objectid"),
                    by_address.alias("by_address"), "n_candidates",
                    F.coalesce("n_named", F.lit(0)).cast("long").alias("n_named")))


def unmatched_by_text(matched: DataFrame, accounts: DataFrame) -> DataFrame:
    left = accounts.join(matched.select("account_no"), "account_no", "left_anti")
    return (left.groupBy("permit_no").agg(F.count(F.lit(1)).alias("n_accounts"),
                                          F.sum("contract_sum").alias("total_sum"))
            .select("permit_no", clean_account_number(F.col("permit_no")).alias("account_key"),
                    "n_accounts", "total_sum"))


def coverage(matched: DataFrame, accounts: DataFrame) -> DataFrame:
    outcome = F.coalesce(F.concat(F.lit("pass_"), F.col("match_pass").cast("string")), F.lit("unmatched"))
    tagged = accounts.select("account_no", "contract_sum").join(
        matched.select("account_no", "objectid", "match_pass"), "account_no", "left")
    per = tagged.groupBy(outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("n_accounts"), F.count_distinct("objectid").alias("n_objects"),
        F.sum("contract_sum").alias("total_sum"))
    spark = accounts.sparkSession
    labels = spark.createDataFrame([(o,) for o in OUTCOMES], "outcome string")
    total = accounts.agg(F.count(F.lit(1)).alias("_all"))
    return (labels.join(per, "outcome", "left").crossJoin(F.broadcast(total))
            .select("outcome", F.coalesce("n_accounts", F.lit(0)).cast("long").alias("n_accounts"),
                    F.coalesce("n_objects", F.lit(0)).cast("long").alias("n_objects"), "total_sum",
                    F.try_divide(F.coalesce("n_accounts", F.lit(0)).cast("double"), F.col("_all")).alias("share_accounts")))


def account_terms(matched: DataFrame, key_totals: DataFrame) -> DataFrame:
    """Each matched account with the dates of permit issue and completion.

    Accounts join the per-key dates on the permit key, the hot key of the
    report; the key side (one row per permit key) is materialised and
    broadcast behind a row-count check, so accounts are not shuffled by key.
    """
    dates = broadcast_if_small(key_totals.select("number_clean", "plan_date", "issuedate").checkpoint(),
                               OBJECT_KEYS_BROADCAST_ROWS)
    return matched.join(dates, "number_clean", "left").select(
        "account_no", "objectid", "contract_sum", "opened", F.col("issuedate").alias("start_date"),
        F.coalesce(F.col("plan_date"), F.col("planned_end")).alias("end_date"))


def account_months(terms: DataFrame) -> DataFrame:
    """Each account expanded to month ends from permit issue to completion."""
    return expand_to_months(terms, "start_date", "end_date").select(
        "account_no", "objectid", "report_date", "contract_sum", "opened", "start_date", "end_date")


def object_balances(matched: DataFrame, key_totals: DataFrame, panel: DataFrame) -> DataFrame:
    """Monthly escrow balance of each object from its accounts, beside the balance stored in the panel.

    An account is held at every month end from its opening to its end, or for
    good without an end.  Accounts are first summed by object, opening month
    and end month; each sum then enters in one month and leaves in another,
    so no account is expanded to months.  Sums are decimals, so that money
    which has left leaves exactly nothing.
    """
    ends = key_totals.select("number_clean", "plan_date")
    d = matched.where("opened IS NOT NULL AND contract_sum IS NOT NULL").join(ends, "number_clean", "left")
    terms = d.groupBy("objectid", F.last_day("opened").alias("_from"),
                      F.last_day(F.coalesce("plan_date", "planned_end")).alias("_until")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.col("contract_sum").cast("decimal(28,6)")).alias("_sum"))
    held = F.col("_until").isNull() | (F.col("_until") >= F.col("_from"))
    none = F.lit(0)
    change = F.explode(F.array(
        F.struct(F.col("_from").alias("report_date"), F.col("_n").alias("n_opened"), F.col("_sum").alias("inflow"),
                 F.when(held, F.col("_n")).otherwise(none).alias("_dn"),
                 F.when(held, F.col("_sum")).otherwise(none).alias("_dsum")),
        F.struct(F.when(held, add_month_ends(F.col("_until"), 1)).alias("report_date"), none.alias("n_opened"),
                 none.alias("inflow"), (-F.col("_n")).alias("_dn"), (-F.col("_sum")).alias("_dsum"))))
    changes = (terms.select("objectid", change.alias("c")).select("objectid", "c.*").where("report_date IS NOT NULL")
               .groupBy("objectid", "report_date")
               .agg(*[F.sum(c).alias(c) for c in ("n_opened", "inflow", "_dn", "_dsum")]))
    last = panel.where("escrow_volume IS NOT NULL").agg(F.max("report_date").alias("_last"))   # one row
    months = expand_to_months(terms.groupBy("objectid").agg(F.min("_from").alias("_from")).join(F.broadcast(last)),
                              "_from", "_last").where("report_date IS NOT NULL").select("objectid", "report_date")
    so_far = series_window().rowsBetween(Window.unboundedPreceding, 0)
    return (months.join(changes, ["objectid", "report_date"], "left")
            .join(panel.select("objectid", "report_date", "escrow_volume"), ["objectid", "report_date"], "left")
            .select("objectid", "report_date", F.coalesce("n_opened", none).cast("long").alias("n_opened"),
                    F.round(F.coalesce("inflow", none), 2).cast("double").alias("inflow"),
                    F.coalesce(F.sum("_dn").over(so_far), none).cast("long").alias("n_accounts"),
                    F.round(F.coalesce(F.sum("_dsum").over(so_far), none), 2).cast("double").alias("balance"),
                    "escrow_volume"))


def monthly_totals(terms: DataFrame) -> DataFrame:
    """Per month from permit issue to completion: absolute contract money, accounts and objects.

    Accounts of an object with the same first and last month are summed
    before they are expanded to months.
    """
    sums = terms.groupBy("objectid", F.last_day("start_date").alias("_from"), F.last_day("end_date").alias("_until")).agg(
        F.sum(F.abs("contract_sum")).alias("abs_sum"), F.count(F.lit(1)).alias("n_accounts"))
    return (expand_to_months(sums, "_from", "_until").where("report_date IS NOT NULL").groupBy("report_date").agg(
        F.sum("abs_sum").alias("abs_sum"), F.sum("n_accounts").alias("n_accounts"),
        F.count_distinct("objectid").alias("n_objects")))


# ---- jobs over a data folder ------------------------------------------------

def _inputs(spark: SparkSession, data_dir: str):
    """The object-permit base and the latest state of each account, which is written once for all its uses."""
    base = load_object_permit_base(spark, data_dir)
    latest = latest_accounts(drop_header_rows(read_table(spark, data_dir, "escrow_accounts")))
    return base, result_table(spark, data_dir, "latest_accounts").write_and_read(latest)


def matched_with_accounts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The object-permit base, all accounts and those of them that match an object."""
    base, accounts = _inputs(spark, data_dir)
    return base, accounts, resolve_matches(base, accounts)


def matched_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    base, accounts = _inputs(spark, data_dir)
    return resolve_matches(base, accounts)


def permit_number_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_numbers(read_table(spark, data_dir, "build_permits"),
                         drop_header_rows(read_table(spark, data_dir, "escrow_accounts")))


def cascade_match_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    base, accounts = _inputs(spark, data_dir)
    return cascade_pairs(base, accounts)


def permit_account_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the matched accounts, the unmatched report and the pass counters."""
    base, accounts = _inputs(spark, data_dir)
    matched = result_table(spark, data_dir, "matched_accounts").write_and_read(
        resolve_matches(base, accounts))
    result_table(spark, data_dir, "unmatched_accounts").write(unmatched_by_text(matched, accounts))
    result_table(spark, data_dir, "match_coverage").write(coverage(matched, accounts))
    return matched


def unmatched_accounts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    base, accounts = _inputs(spark, data_dir)
    return unmatched_by_text(resolve_matches(base, accounts), accounts)


def match_coverage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    base, accounts = _inputs(spark, data_dir)
    return coverage(resolve_matches(base, accounts), accounts)


def account_monthly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly account panel and return it."""
    base, accounts = _inputs(spark, data_dir)
    matched = resolve_matches(base, accounts)
    panel = account_months(account_terms(matched, permit_key_totals(base)))
    return result_table(spark, data_dir, "account_monthly_panel").write_and_read(panel, options=PANEL_OPTIONS)


def monthly_contract_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    base, accounts = _inputs(spark, data_dir)
    matched = resolve_matches(base, accounts)
    return monthly_totals(account_terms(matched, permit_key_totals(base)))


def account_house_match(spark: SparkSession, data_dir: str) -> DataFrame:
    base, accounts = _inputs(spark, data_dir)
    return house_matches(base, accounts, read_table(spark, data_dir, "build_objects"))


def object_balance_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly balances of the objects and return them."""
    base, accounts = _inputs(spark, data_dir)
    balances = object_balances(resolve_matches(base, accounts), permit_key_totals(base),
                               read_table(spark, data_dir, "sales_panel"))
    return result_table(spark, data_dir, "object_balance_panel").write_and_read(balances)


# ---- SQL definitions (DuckDB, tables as views under their names) -----------
# The passes are written out one after another here, as the definition the
# single-join form above must equal.

def _clean(expr: str, pattern: str) -> str:
    return f"nullif({sql_clean(expr, pattern)}, '')"


PERMIT_NUMBER_CLEAN_SQL = f"""
SELECT 'object' AS side, raw, {sql_clean('raw', P.OBJECT_PATTERN_RE2)} AS number_clean
FROM (SELECT DISTINCT number AS raw FROM build_permits WHERE number IS NOT NULL)
UNION ALL
SELECT 'account' AS side, raw, {sql_clean('raw', P.ACCOUNT_PATTERN_RE2)} AS number_clean
FROM (SELECT DISTINCT permit_no AS raw FROM {SQL_ACCOUNTS_NO_HEADER} WHERE permit_no IS NOT NULL)
"""

_CASCADE_CTES = f"""
base AS ({OBJECT_PERMIT_BASE_SQL}),
acc AS ({LATEST_ACCOUNTS_SQL}),
objs AS (SELECT DISTINCT objectid, {_clean('number', P.OBJECT_PATTERN_RE2)} AS k1,
                {_clean('number', P.OBJECT_PREFIX_PATTERN_RE2)} AS k2 FROM base),
accs AS (SELECT account_no, {_clean('permit_no', P.ACCOUNT_PATTERN_RE2)} AS k1,
                {_clean('permit_no', P.ACCOUNT_PREFIX_PATTERN_RE2)} AS k2 FROM acc),
p1 AS (SELECT a.account_no, o.objectid, 1 AS match_pass, o.k1 AS object_key, a.k1 AS account_key
       FROM accs a JOIN objs o ON a.k1 = o.k1),
p2 AS (SELECT a.account_no, o.objectid, 2 AS match_pass, o.k2 AS object_key, a.k2 AS account_key
       FROM accs a JOIN objs o ON a.k2 = o.k2 WHERE a.account_no NOT IN (SELECT account_no FROM p1)),
p3 AS (SELECT a.account_no, o.objectid, 3 AS match_pass, o.k2 AS object_key, a.k1 AS account_key
       FROM accs a JOIN objs o ON a.k1 = o.k2
       WHERE a.account_no NOT IN (SELECT account_no FROM p1 UNION ALL SELECT account_no FROM p2)),
p4 AS (SELECT a.account_no, o.objectid, 4 AS match_pass, o.k1 AS object_key, a.k2 AS account_key
       FROM accs a JOIN objs o ON a.k2 = o.k1
       WHERE a.account_no NOT IN (SELECT account_no FROM p1 UNION ALL SELECT account_no FROM p2
                                  UNION ALL SELECT account_no FROM p3)),
pairs AS (SELECT DISTINCT * FROM (SELECT * FROM p1 UNION ALL SELECT * FROM p2 UNION ALL SELECT * FROM p3
                                  UNION ALL SELECT * FROM p4)),
cnt AS (SELECT object_key, objectid, count(*) AS n FROM pairs GROUP BY object_key, objectid),
best AS (SELECT account_no, first(objectid ORDER BY n DESC, objectid) AS objectid,
                first(object_key ORDER BY n DESC, objectid) AS number_clean,
                first(match_pass ORDER BY n DESC, objectid) AS match_pass
         FROM pairs JOIN cnt USING (object_key, objectid) GROUP BY account_no),
matched AS (SELECT b.account_no, b.objectid, b.number_clean, b.match_pass, a.permit_no, a.contract_sum,
                   a.opened, a.planned_end FROM best b JOIN acc a USING (account_no))
"""

CASCADE_MATCH_PAIRS_SQL = f"WITH {_CASCADE_CTES} SELECT account_no, objectid, match_pass, object_key, account_key FROM pairs"

PERMIT_ACCOUNT_MATCH_SQL = f"WITH {_CASCADE_CTES} SELECT * FROM matched"

UNMATCHED_ACCOUNTS_REPORT_SQL = f"""
WITH {_CASCADE_CTES}
SELECT permit_no, {sql_clean('permit_no', P.ACCOUNT_PATTERN_RE2)} AS account_key, count(*) AS n_accounts,
       sum(contract_sum) AS total_sum
FROM acc WHERE account_no NOT IN (SELECT account_no FROM matched) GROUP BY permit_no
"""

MATCH_COVERAGE_COUNTS_SQL = f"""
WITH {_CASCADE_CTES},
outcomes AS (SELECT * FROM (VALUES ('pass_1'), ('pass_2'), ('pass_3'), ('pass_4'), ('unmatched')) t(outcome)),
t AS (SELECT coalesce('pass_' || CAST(m.match_pass AS VARCHAR), 'unmatched') AS outcome, a.account_no, m.objectid,
             a.contract_sum FROM acc a LEFT JOIN matched m USING (account_no)),
g AS (SELECT outcome, count(*) AS n_accounts, count(DISTINCT objectid) AS n_objects, sum(contract_sum) AS total_sum
      FROM t GROUP BY outcome)
SELECT o.outcome, coalesce(n_accounts, 0) AS n_accounts, coalesce(n_objects, 0) AS n_objects, total_sum,
       coalesce(n_accounts, 0) / (SELECT count(*) FROM acc) AS share_accounts
FROM outcomes o LEFT JOIN g USING (outcome)
"""

ACCOUNT_MONTHLY_PANEL_SQL = f"""
WITH {_CASCADE_CTES},
kt AS ({PERMIT_AREA_TOTALS_SQL}),
d AS (SELECT m.account_no, m.objectid, m.contract_sum, m.opened, kt.issuedate AS start_date,
             coalesce(kt.plan_date, m.planned_end) AS end_date
      FROM matched m LEFT JOIN kt USING (number_clean))
SELECT account_no, objectid,
       unnest(CASE WHEN start_date IS NULL OR end_date IS NULL THEN [NULL::DATE]
              ELSE list_transform(generate_series(date_trunc('month', start_date)::TIMESTAMP,
                                                  date_trunc('month', end_date)::TIMESTAMP, INTERVAL 1 MONTH),
                                  lambda x: last_day(x)::DATE) END) AS report_date,
       contract_sum, opened, start_date, end_date
FROM d
"""

MONTHLY_CONTRACT_TOTALS_SQL = f"""
SELECT report_date, sum(abs(contract_sum)) AS abs_sum, count(DISTINCT account_no) AS n_accounts,
       count(DISTINCT objectid) AS n_objects
FROM ({ACCOUNT_MONTHLY_PANEL_SQL}) WHERE report_date IS NOT NULL GROUP BY report_date
"""

# Each candidate's address is compared with each account here, one account at a time.
def sql_plain_text(column: str) -> str:
    return f"trim(regexp_replace(replace(lower({column}), 'ё', 'е'), '{SQL_WHITE_SPACE}+', ' ', 'g'))"


ACCOUNT_HOUSE_MATCH_SQL = f"""
WITH {_CASCADE_CTES},
c AS (SELECT DISTINCT account_no, objectid FROM pairs),
n AS (SELECT account_no, count(*) AS n_candidates FROM c GROUP BY account_no HAVING count(*) > 1),
h AS (SELECT DISTINCT objectid, {sql_plain_text('address_street_name')} AS street,
             regexp_extract(address_house, '[0-9]+') AS house FROM build_objects),
named AS (SELECT account_no, count(DISTINCT objectid) AS n_named, min(objectid) AS objectid
          FROM c JOIN n USING (account_no) JOIN acc USING (account_no) JOIN h USING (objectid)
          WHERE street <> '' AND house <> '' AND house = regexp_extract(building_no, '[0-9]+')
            AND regexp_matches({sql_plain_text('address')},
                               '(^|[^\\pL\\pN])' || regexp_escape(street) || '($|[^\\pL\\pN])')
          GROUP BY account_no)
SELECT account_no, CASE WHEN n_named = 1 THEN named.objectid ELSE b.objectid END AS objectid,
       coalesce(n_named = 1, false) AS by_address, n_candidates, coalesce(n_named, 0) AS n_named
FROM n JOIN best b USING (account_no) LEFT JOIN named USING (account_no)
"""

# Every account is compared with every month of its object here.
OBJECT_BALANCE_PANEL_SQL = f"""
WITH {_CASCADE_CTES},
kt AS ({PERMIT_AREA_TOTALS_SQL}),
a AS (SELECT m.objectid, m.contract_sum, last_day(m.opened) AS d0, last_day(coalesce(kt.plan_date, m.planned_end)) AS d1
      FROM matched m LEFT JOIN kt USING (number_clean) WHERE m.opened IS NOT NULL AND m.contract_sum IS NOT NULL),
s AS (SELECT objectid, unnest(generate_series(date_trunc('month', min(d0))::TIMESTAMP,
             (SELECT max(report_date) FROM sales_panel WHERE escrow_volume IS NOT NULL)::TIMESTAMP, INTERVAL 1 MONTH)) AS m
      FROM a GROUP BY objectid),
g AS (SELECT objectid, last_day(m)::DATE AS report_date FROM s),
b AS (SELECT g.objectid, g.report_date, count(*) FILTER (WHERE d0 = g.report_date) AS n_opened,
             round(coalesce(sum(contract_sum) FILTER (WHERE d0 = g.report_date), 0), 2) AS inflow,
             count(*) FILTER (WHERE d0 <= g.report_date AND (d1 IS NULL OR d1 >= g.report_date)) AS n_accounts,
             round(coalesce(sum(contract_sum) FILTER (WHERE d0 <= g.report_date AND (d1 IS NULL OR d1 >= g.report_date)), 0), 2)
               AS balance
      FROM g JOIN a USING (objectid) GROUP BY ALL)
SELECT b.*, p.escrow_volume FROM b LEFT JOIN sales_panel p USING (objectid, report_date)
"""
