"""Jobs that keep results between runs take up what was added since."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from escrowcast.plans.market import price_panel_update
from escrowcast.sources.tables import read_table
from escrowcast.streaming.account_snapshot import account_latest_snapshot


def test_account_report_as_a_growing_folder(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = read_table(spark, small_dir, "escrow_accounts")
    early = F.pmod(F.xxhash64("account_no"), F.lit(2)) == 0
    rows.where(early).repartition(3).write.parquet(f"{folder}/escrow_accounts.parquet")
    first = account_latest_snapshot(spark, folder).count()
    rows.where(~early).repartition(2).write.mode("append").parquet(f"{folder}/escrow_accounts.parquet")
    both = account_latest_snapshot(spark, folder)
    assert 0 < first < both.count()
    assert sorted(both.drop("n_versions").collect(), key=str) == sorted(
        account_latest_snapshot(spark, small_dir).drop("n_versions").collect(), key=str)


def test_price_panel_takes_up_new_months(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.symlink(os.path.join(small_dir, "market_listings.parquet"), f"{folder}/market_listings.parquet")
    panel = read_table(spark, small_dir, "sales_panel")
    old = F.col("report_date") < "2024-01-01"
    panel.where(old).write.parquet(f"{folder}/sales_panel.parquet")
    price_panel_update(spark, folder)
    panel.where(~old).write.mode("append").parquet(f"{folder}/sales_panel.parquet")
    keys = ["objectid", "report_date"]
    updated = price_panel_update(spark, folder).where("report_date IS NOT NULL")
    assert sorted(updated.select(keys).collect()) == sorted(panel.select(keys).collect())
