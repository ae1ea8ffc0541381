"""When escrow money becomes free: planned completions per month and developer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from escrowcast.operators.aggregates import mode_of
from escrowcast.operators.windows import UNBOUNDED_PRECEDING
from escrowcast.plans.accounts import LATEST_ACCOUNTS_SQL
from escrowcast.plans.matching import PERMIT_ACCOUNT_MATCH_SQL, matched_with_accounts
from escrowcast.plans.objects import PERMIT_AREA_TOTALS_SQL, permit_key_totals
from escrowcast.sources.store import result_table
from escrowcast.sources.tables import read_table

UNKNOWN_DEVELOPER = "unknown"


def release_calendar(accounts: DataFrame, matched: DataFrame, key_totals: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Money released per month of planned completion, per developer and, with a null developer, in total.

    A matched account is released when the objects of its permit key are
    complete, any other at its own planned end.  ``remaining`` is what the
    developer's later releases and accounts without an end still hold.  Sums
    are decimals, so that released and remaining money add up exactly.
    """
    developers = snapshots.groupBy("objectid").agg(mode_of("developer_id").alias("developer_id"))
    assigned = (matched.select("account_no", "objectid", "number_clean")
                .join(key_totals.select("number_clean", "plan_date"), "number_clean", "left")
                .join(developers, "objectid", "left").select("account_no", "objectid", "plan_date", "developer_id"))
    d = accounts.select("account_no", "planned_end", "contract_sum").join(assigned, "account_no", "left").select(
        F.last_day(F.coalesce("plan_date", "planned_end")).alias("release_date"),
        F.coalesce("developer_id", F.lit(UNKNOWN_DEVELOPER)).alias("developer_id"), "objectid",
        F.col("contract_sum").cast("decimal(28,6)").alias("_sum"))
    per_month = d.groupingSets([["release_date", "developer_id"], ["release_date"]], "release_date", "developer_id").agg(
        F.count(F.lit(1)).alias("n_accounts"), F.count_distinct("objectid").alias("n_objects"),
        F.coalesce(F.sum("_sum"), F.lit(0)).alias("_amount"))
    developer = Window.partitionBy("developer_id")
    so_far = developer.orderBy(F.asc_nulls_last("release_date")).rowsBetween(UNBOUNDED_PRECEDING, 0)
    later = F.when(F.col("release_date").isNotNull(), F.sum("_amount").over(developer) - F.sum("_amount").over(so_far))
    return per_month.withColumn("_later", later).select(
        "release_date", "developer_id", "n_accounts", "n_objects", F.round("_amount", 2).cast("double").alias("amount"),
        F.round("_later", 2).cast("double").alias("remaining"))


def escrow_release_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the release calendar and return it."""
    base, accounts, matched = matched_with_accounts(spark, data_dir)
    calendar = release_calendar(accounts, matched, permit_key_totals(base), read_table(spark, data_dir, "build_objects"))
    return result_table(spark, data_dir, "release_calendar").write_and_read(calendar)


# ---- SQL definition (DuckDB, tables as views under their names) ------------

ESCROW_RELEASE_CALENDAR_SQL = f"""
WITH dev AS (
  SELECT objectid, developer_id FROM (
    SELECT objectid, developer_id, row_number() OVER (PARTITION BY objectid ORDER BY count(*) DESC, developer_id) AS rn
    FROM build_objects WHERE developer_id IS NOT NULL GROUP BY objectid, developer_id) WHERE rn = 1),
m AS (SELECT account_no, objectid, plan_date, developer_id FROM ({PERMIT_ACCOUNT_MATCH_SQL})
      LEFT JOIN ({PERMIT_AREA_TOTALS_SQL}) USING (number_clean) LEFT JOIN dev USING (objectid)),
d AS (SELECT last_day(coalesce(plan_date, planned_end)) AS release_date, coalesce(developer_id, 'unknown') AS developer_id,
             objectid, CAST(contract_sum AS DECIMAL(28,6)) AS s FROM ({LATEST_ACCOUNTS_SQL}) LEFT JOIN m USING (account_no)),
g AS (SELECT release_date, developer_id, count(*) AS n_accounts, count(DISTINCT objectid) AS n_objects,
             coalesce(sum(s), 0) AS amount FROM d GROUP BY GROUPING SETS ((release_date, developer_id), (release_date)))
SELECT release_date, developer_id, n_accounts, n_objects, CAST(round(amount, 2) AS DOUBLE) AS amount,
       CASE WHEN release_date IS NOT NULL THEN CAST(round(coalesce(
           (SELECT sum(o.amount) FROM g o WHERE o.developer_id IS NOT DISTINCT FROM g.developer_id
            AND (o.release_date > g.release_date OR o.release_date IS NULL)), 0), 2) AS DOUBLE) END AS remaining
FROM g
"""
