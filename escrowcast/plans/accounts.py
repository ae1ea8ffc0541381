"""The escrow account report: ingest with quarantine, latest state per
account, address parts, and approximate monitoring counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from escrowcast.operators.aggregates import approx_distinct, argmax_row
from escrowcast.sources.store import result_table
from escrowcast.sources.tables import (SQL_ACCOUNTS_NO_HEADER, SQL_WHITE_SPACE, drop_header_rows,
                                      read_bank_reports, read_table, sql_unicode_trim, unicode_trim)

__all__ = ["drop_header_rows", "read_table"]

ACCOUNT_COLUMNS = ["account_no", "permit_no", "planned_end", "contract_sum", "opened",
                   "address", "building_no", "loaded_at"]


def normalise_accounts(raw: DataFrame) -> DataFrame:
    """Drop header lines, trim texts and flag rows that cannot be used."""
    d = drop_header_rows(raw)
    permit = unicode_trim(F.col("permit_no"))
    d = d.select(
        unicode_trim(F.col("account_no")).alias("account_no"),
        F.when(permit != "", permit).alias("permit_no"),
        "planned_end", "contract_sum", "opened",
        F.regexp_replace(unicode_trim(F.col("address")), r"(?U)\s+", " ").alias("address"),
        "building_no", "loaded_at")
    valid = (F.col("account_no").rlike(r"^[0-9]{20}\z") & F.col("contract_sum").isNotNull()
             & F.col("opened").isNotNull())
    return d.withColumn("valid", F.coalesce(valid, F.lit(False)))


def latest_accounts(accounts: DataFrame) -> DataFrame:
    """One row per account: the greatest loaded_at, then greatest contract_sum
    and permit_no (nulls lowest); remaining columns break further ties."""
    return argmax_row(accounts, ["account_no"],
                      [F.col("loaded_at"), F.col("contract_sum"), F.col("permit_no")],
                      ACCOUNT_COLUMNS)


def latest_with_versions(accounts: DataFrame) -> DataFrame:
    """Latest row per account and its number of distinct exports."""
    best = argmax_row(accounts, ["account_no"],
                      [F.col("loaded_at"), F.col("contract_sum"), F.col("permit_no")],
                      ACCOUNT_COLUMNS, [F.count_distinct("loaded_at").alias("n_versions")])
    return best.select(*ACCOUNT_COLUMNS, "n_versions")


def change_history(accounts: DataFrame) -> DataFrame:
    """Every state of each account with the time it was valid.

    A report row starts a new state if any value but ``loaded_at`` differs from
    the account's row before.  ``changed`` names the values that differ from the
    previous state; it is empty for the first one.
    """
    values = [c for c in ACCOUNT_COLUMNS if c not in ("account_no", "loaded_at")]
    by_time = Window.partitionBy("account_no").orderBy("loaded_at", *values)
    before = F.lag(F.struct(*values)).over(by_time)
    differing = F.filter(F.array(*[F.when(~F.col(c).eqNullSafe(F.col("_before")[c]), F.lit(c)) for c in values]),
                         lambda c: c.isNotNull())
    changed = F.when(F.col("_before").isNull(), F.array().cast("array<string>")).otherwise(differing)
    states = (accounts.select(ACCOUNT_COLUMNS).distinct().withColumn("_before", before).withColumn("changed", changed)
              .where("_before IS NULL OR size(changed) > 0"))
    return states.select("account_no", F.row_number().over(by_time).alias("version"), *values,
                         F.col("loaded_at").alias("valid_from"), F.lead("loaded_at").over(by_time).alias("valid_to"),
                         "changed")


# Street types as they are abbreviated in the report, and house number parts.
# Street-type words of Russian addresses, abbreviated and in full; longer
# spellings come before their prefixes so the alternation takes them whole.
STREET_TYPES = ["ул.", "улица", "пер.", "переулок", "ш.", "шоссе", "б-р", "бульвар", "пр-кт", "пр-т", "просп.",
                "проспект", "пр.", "наб.", "набережная", "пл.", "площадь", "проезд", "туп.", "тупик", "аллея",
                "мкр.", "микрорайон"]
_STREET_TYPE_RE = "(" + "|".join(t.replace(".", r"\.") for t in STREET_TYPES) + ")"


def address_parts(accounts: DataFrame) -> DataFrame:
    """Locality, street type, street, house number and building from account texts.

    The address has no house number ("г. Город, ул. Улица"); building_no holds
    "д. 12", "д. 12а, корп. 2", "стр. 3" and the like.  Parts not found are null.
    """
    addr = F.regexp_replace(unicode_trim(F.col("address")), r"(?U)\s+", " ")
    bld = F.regexp_replace(unicode_trim(F.col("building_no")), r"(?U)\s+", " ")

    def grab(col, pattern, group=1):
        v = F.regexp_extract(col, pattern, group)
        return F.when(v != "", v)

    locality = grab(addr, r"(?U)(?:^|,\s*)(?:г\.|гор\.|пос\.|п\.|с\.|д\.)\s*([^,]+)")
    street_type = grab(addr, r"(?U)(?:^|,\s*)" + _STREET_TYPE_RE + r"\s")
    street = grab(addr, r"(?U)(?:^|,\s*)" + _STREET_TYPE_RE + r"\s*([^,]+)", 2)
    house = grab(bld, r"(?Ui)(?:д\.|дом)\s*(\d+[а-яa-z]?(?:/\d+)?)")
    house = F.coalesce(house, grab(bld, r"^(\d+[а-яА-Яa-zA-Z]?)\b"))
    korpus = grab(bld, r"(?Ui)(?:корп\.|к\.|корпус)\s*([0-9а-яa-z]+)")
    structure = grab(bld, r"(?Ui)(?:стр\.|строение)\s*([0-9а-яa-z]+)")
    return accounts.select(
        "account_no", "address", "building_no",
        F.trim(locality).alias("locality"), street_type.alias("street_type"),
        F.trim(street).alias("street"), house.alias("house"), korpus.alias("korpus"),
        structure.alias("structure"))


def opened_per_month(accounts: DataFrame) -> DataFrame:
    """Approximate distinct accounts and permit texts per month of opening."""
    d = accounts.filter(F.col("opened").isNotNull())
    return d.groupBy(F.last_day("opened").alias("report_date")).agg(
        approx_distinct(F.col("account_no")).alias("n_accounts"),
        approx_distinct(F.col("permit_no")).alias("n_permit_texts"))


# ---- jobs over a data folder ------------------------------------------------

def account_report_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean account table and the quarantine of invalid rows."""
    clean = normalise_accounts(read_table(spark, data_dir, "escrow_accounts"))
    written = result_table(spark, data_dir, "accounts_clean").write_and_read(clean)
    result_table(spark, data_dir, "accounts_quarantine").write(written.filter(~F.col("valid")))
    return written


def import_bank_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Write the accounts of all text reports below a folder as one typed table."""
    return result_table(spark, folder, "reported_accounts").write_and_read(read_bank_reports(spark, folder))


def account_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every state that each account has had and return the table."""
    history = change_history(drop_header_rows(read_table(spark, data_dir, "escrow_accounts")))
    return result_table(spark, data_dir, "account_history").write_and_read(history)


def account_address_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return address_parts(drop_header_rows(read_table(spark, data_dir, "escrow_accounts")))


def approx_accounts_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return opened_per_month(drop_header_rows(read_table(spark, data_dir, "escrow_accounts")))


# ---- SQL definitions (DuckDB, tables as views under their names) -----------


_T = sql_unicode_trim

ACCOUNT_REPORT_INGEST_SQL = f"""
SELECT {_T('account_no')} AS account_no,
       nullif({_T('permit_no')}, '') AS permit_no,
       planned_end, contract_sum, opened,
       regexp_replace({_T('address')}, '{SQL_WHITE_SPACE}+', ' ', 'g') AS address,
       building_no, loaded_at,
       coalesce(regexp_matches({_T('account_no')}, '^[0-9]{{20}}$') AND contract_sum IS NOT NULL
                AND opened IS NOT NULL, false) AS valid
FROM {SQL_ACCOUNTS_NO_HEADER}
"""

LATEST_ACCOUNTS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY account_no ORDER BY loaded_at DESC NULLS LAST,
         contract_sum DESC NULLS LAST, permit_no DESC NULLS LAST, planned_end DESC NULLS LAST,
         opened DESC NULLS LAST, address DESC NULLS LAST, building_no DESC NULLS LAST) AS rn
  FROM {SQL_ACCOUNTS_NO_HEADER}) WHERE rn = 1
"""

ACCOUNT_CHANGE_HISTORY_SQL = f"""
WITH r AS (
  SELECT DISTINCT account_no, loaded_at, permit_no, planned_end, contract_sum, opened, address, building_no
  FROM {SQL_ACCOUNTS_NO_HEADER}),
p AS (SELECT *, lag(loaded_at) OVER w IS NULL AS is_first,
             [x FOR x IN [
               CASE WHEN permit_no IS DISTINCT FROM lag(permit_no) OVER w THEN 'permit_no' END,
               CASE WHEN planned_end IS DISTINCT FROM lag(planned_end) OVER w THEN 'planned_end' END,
               CASE WHEN contract_sum IS DISTINCT FROM lag(contract_sum) OVER w THEN 'contract_sum' END,
               CASE WHEN opened IS DISTINCT FROM lag(opened) OVER w THEN 'opened' END,
               CASE WHEN address IS DISTINCT FROM lag(address) OVER w THEN 'address' END,
               CASE WHEN building_no IS DISTINCT FROM lag(building_no) OVER w THEN 'building_no' END]
              IF x IS NOT NULL] AS differing
      FROM r WINDOW w AS (PARTITION BY account_no ORDER BY loaded_at))
SELECT account_no, row_number() OVER v AS version, permit_no, planned_end, contract_sum, opened, address, building_no,
       loaded_at AS valid_from, lead(loaded_at) OVER v AS valid_to,
       CASE WHEN is_first THEN [] ELSE differing END AS changed
FROM p WHERE is_first OR len(differing) > 0 WINDOW v AS (PARTITION BY account_no ORDER BY loaded_at)
"""

ACCOUNT_LATEST_SNAPSHOT_SQL = f"""
WITH l AS ({LATEST_ACCOUNTS_SQL}),
v AS (SELECT account_no, count(DISTINCT loaded_at) AS n_versions FROM {SQL_ACCOUNTS_NO_HEADER} GROUP BY account_no)
SELECT l.*, v.n_versions FROM l JOIN v USING (account_no)
"""
