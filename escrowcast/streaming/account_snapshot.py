"""Current state of every escrow account, kept up to date from a stream of
report rows.

The report is read with ``readStream``; a streaming aggregation per account
keeps, in Spark's checkpointed state store, the greatest row by (loaded_at,
contract_sum, permit_no) and the set of export times.  In update mode every
micro-batch emits the full new state of the accounts it touched.

The state table is kept merge-on-read, so a micro-batch costs what it
changed, not the size of the table: ``foreachBatch`` appends the emitted
rows as one committed change version tagged with the batch id, and every
``compact_every`` batches a compacted base (the full state as of that batch)
is written.  The current state is the latest base plus the change versions
after it, each account taking its row of the greatest batch.

Exactly once: a batch whose change version is already published is skipped,
so replaying a batch after a restart neither loses nor applies an update
twice; a compaction is idempotent the same way.  The result is the same for
any arrival order or batch split, because max and set union are order-free.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from escrowcast.sources.store import VersionedTable, dataset_id, shared_root
from escrowcast.sources.tables import is_header_row, table_path

ACCOUNT_COLUMNS = ["account_no", "permit_no", "planned_end", "contract_sum", "opened",
                   "address", "building_no", "loaded_at"]
STATE_COLUMNS = ACCOUNT_COLUMNS + ["n_versions"]
STATE_SCHEMA = ("account_no string, permit_no string, planned_end date, contract_sum double, opened date, "
                "address string, building_no string, loaded_at timestamp_ntz, n_versions bigint")


def account_state(rows: DataFrame) -> DataFrame:
    """Per account: the winning row and its distinct export times (works on a stream)."""
    best = F.max(F.struct(F.col("loaded_at").alias("o0"), F.col("contract_sum").alias("o1"),
                          F.col("permit_no").alias("o2"), *[F.col(c) for c in ACCOUNT_COLUMNS[1:]]))
    return rows.filter(~is_header_row()).groupBy("account_no").agg(
        best.alias("best"), F.collect_set("loaded_at").alias("loads"))


def state_rows(state: DataFrame) -> DataFrame:
    return state.select("account_no", *[F.col(f"best.{c}").alias(c) for c in ACCOUNT_COLUMNS[1:]],
                        F.size("loads").cast("long").alias("n_versions"))


def _tag(batch_id: int) -> str:
    return f"b{batch_id:012d}"


def _batch_of(version: str) -> int:
    return int(version.split("-", 1)[0][1:])


class AccountStateTable:
    """Merge-on-read account state: compacted bases plus per-batch change versions."""

    def __init__(self, spark: SparkSession, root: str, compact_every: int = 20):
        self.spark = spark
        self.changes = VersionedTable(spark, f"{root}/changes")
        self.base = VersionedTable(spark, f"{root}/base")
        self.compact_every = compact_every

    def is_empty(self) -> bool:
        return not self.changes.versions() and not self.base.versions()

    def read(self) -> DataFrame:
        """The current state: latest base and the changes after it, latest batch winning per account."""
        bases = self.base.versions()
        b0 = _batch_of(bases[-1]) if bases else -1
        parts = []
        if bases:
            parts.append(self.spark.read.parquet(f"{self.base.root}/v={bases[-1]}")
                         .withColumn("_batch", F.lit(b0).cast("long")))
        later = [v for v in self.changes.versions() if _batch_of(v) > b0]
        if later:
            parts.append(self.spark.read.parquet(*[f"{self.changes.root}/v={v}" for v in later]))
        if not parts:
            return self.spark.createDataFrame([], STATE_SCHEMA)
        rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        latest = F.max_by(F.struct(*[F.col(c) for c in STATE_COLUMNS[1:]]), F.col("_batch"))
        return rows.groupBy("account_no").agg(latest.alias("s")).select(
            "account_no", *[F.col(f"s.{c}").alias(c) for c in STATE_COLUMNS[1:]])

    def upsert(self, updates: DataFrame, batch_id: int) -> None:
        """Publish one batch's new account rows (idempotent per batch), compacting every N batches."""
        tag = _tag(batch_id)
        if not self.changes.has_tag(tag):
            self.changes.write(updates.select(*STATE_COLUMNS).withColumn("_batch", F.lit(batch_id).cast("long")),
                               tag=tag)
        if (batch_id + 1) % self.compact_every == 0 and not self.base.has_tag(tag):
            self.base.write(self.read(), tag=tag)


def upsert(table: AccountStateTable, updates: DataFrame, batch_id: int) -> None:
    """Replace the touched accounts' rows in the state table (idempotent per batch)."""
    table.upsert(updates, batch_id)


def run_snapshot_stream(spark: SparkSession, source_dir: str, file_glob: str | None, schema: str,
                        state_root: str, checkpoint: str, max_files_per_trigger: int | None = None,
                        compact_every: int = 20) -> None:
    """Process every file present in source_dir now, then stop (resumable).

    ``file_glob`` restricts the file names; a later run takes up the files
    that were added since.
    """
    table = AccountStateTable(spark, state_root, compact_every)
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    src = reader.parquet(source_dir)

    def sink(batch: DataFrame, batch_id: int) -> None:
        upsert(table, state_rows(batch), batch_id)

    q = (account_state(src).writeStream.outputMode("update")
         .option("checkpointLocation", checkpoint)
         .foreachBatch(sink).trigger(availableNow=True).start())
    q.awaitTermination()


def account_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the account report into the account state table and return the current state.

    The report is one file or a folder of part files; exports added to the
    folder later are taken up by the next run.
    """
    root = f"{shared_root(spark)}/escrowcast/{dataset_id(data_dir)}"
    report = table_path(data_dir, "escrow_accounts")
    # As a pattern the path may be one file as well as a folder of files.
    pattern = f"{data_dir.rstrip('/')}/{{escrow_accounts.parquet}}"
    run_snapshot_stream(spark, pattern, None, spark.read.parquet(report).schema,
                        f"{root}/account_state", f"{root}/_streams/account_state")
    return AccountStateTable(spark, f"{root}/account_state").read()
