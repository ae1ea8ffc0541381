"""The streamed account state equals the batch definition for any split of
the report into micro-batches, and across a restart."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from escrowcast.plans.accounts import latest_with_versions
from escrowcast.sources.tables import drop_header_rows, read_table
from escrowcast.streaming.account_snapshot import (AccountStateTable, account_state, run_snapshot_stream, state_rows,
                                                   upsert)

from sql_compare import rows_of


def _split_report(spark, src_dir, out_dir, parts):
    rows = read_table(spark, src_dir, "escrow_accounts")
    # Rows land in parts in a scrambled order, so that later exports may arrive first.
    tagged = rows.withColumn("_part", F.pmod(F.xxhash64("account_no", "loaded_at", "contract_sum"), F.lit(parts)))
    for p in range(parts):
        tagged.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(
            os.path.join(out_dir, f"staging/part{p}"))
    return sorted(os.path.join(out_dir, "staging", d) for d in os.listdir(os.path.join(out_dir, "staging")))


def _publish(part_dir, feed_dir, name):
    files = [f for f in os.listdir(part_dir) if f.endswith(".parquet")]
    os.link(os.path.join(part_dir, files[0]), os.path.join(feed_dir, f"{name}.parquet"))


def _collect(df):
    cols = ["account_no", "permit_no", "planned_end", "contract_sum", "opened", "address", "building_no",
            "loaded_at", "n_versions"]
    return rows_of([r.asDict() for r in df.select(*cols).collect()], cols)


def _stream_in_two_runs(spark, small_dir, compact_every):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    parts = _split_report(spark, small_dir, work, 6)
    feed = os.path.join(work, "feed")
    os.makedirs(feed)
    schema = read_table(spark, small_dir, "escrow_accounts").schema
    state_root, ckpt = os.path.join(work, "state"), os.path.join(work, "ckpt")
    for i, p in enumerate(parts[:3]):
        _publish(p, feed, f"report{i}")
    run_snapshot_stream(spark, feed, "report*.parquet", schema, state_root, ckpt, max_files_per_trigger=1,
                        compact_every=compact_every)
    for i, p in enumerate(parts[3:], start=3):
        _publish(p, feed, f"report{i}")
    # A second run with the same checkpoint resumes after the files already seen.
    run_snapshot_stream(spark, feed, "report*.parquet", schema, state_root, ckpt, max_files_per_trigger=2,
                        compact_every=compact_every)
    return AccountStateTable(spark, state_root, compact_every)


def test_stream_equals_batch_across_restart(spark, small_dir):
    table = _stream_in_two_runs(spark, small_dir, compact_every=100)
    assert len(table.changes.versions()) == 5   # 3 + ceil(3 / 2) micro-batches
    assert table.base.versions() == []
    want = latest_with_versions(drop_header_rows(read_table(spark, small_dir, "escrow_accounts")))
    assert _collect(table.read()) == _collect(want)


def test_compacted_state_equals_batch(spark, small_dir):
    table = _stream_in_two_runs(spark, small_dir, compact_every=2)
    assert len(table.base.versions()) == 2      # after batches 1 and 3 of 0..4
    want = latest_with_versions(drop_header_rows(read_table(spark, small_dir, "escrow_accounts")))
    assert _collect(table.read()) == _collect(want)


def test_replayed_batch_is_applied_once(spark, small_dir):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = AccountStateTable(spark, os.path.join(work, "state"))
    rows = read_table(spark, small_dir, "escrow_accounts")
    updates = state_rows(account_state(rows))
    upsert(table, updates, 0)
    upsert(table, updates, 0)
    assert len(table.changes.versions()) == 1
    assert table.read().count() == drop_header_rows(rows).select("account_no").distinct().count()
