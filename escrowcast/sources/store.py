"""Versioned tables in the shared folder of the cluster.

Result tables are written to ``<shared>/escrowcast/<dataset>/<table>/v=<id>``.
A version becomes visible to readers only after its write finished and a
``_COMMITTED`` marker was added, so a reader never sees a half-written
version and a writer never overwrites the path it is reading from.

The shared folder is the session's ``spark.checkpoint.dir`` (or the
checkpoint folder set on the SparkContext).  Nothing here removes files.
"""

from __future__ import annotations

import hashlib
import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

_MARKER = "_COMMITTED"


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "No shared folder: set spark.checkpoint.dir (or "
            "SparkContext.setCheckpointDir) to a folder all executors can reach")
    return root.rstrip("/")


def dataset_id(data_dir: str) -> str:
    """Short stable id of an input folder, so results of inputs never mix."""
    norm = os.path.abspath(data_dir) if "://" not in data_dir else data_dir
    return hashlib.sha1(norm.rstrip("/").encode()).hexdigest()[:12]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _new_version() -> str:
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + f"{time.time_ns() % 10**9:09d}" + uuid.uuid4().hex[:6]


class VersionedTable:
    """A parquet table whose every write is a new, atomically published version."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def versions(self) -> list[str]:
        p, fs = _fs(self.spark, self.root)
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if st.isDirectory() and name.startswith("v="):
                marker, _ = _fs(self.spark, f"{self.root}/{name}/{_MARKER}")
                if fs.exists(marker):
                    out.append(name[2:])
        return sorted(out)

    def has_tag(self, tag: str) -> bool:
        return any(v.startswith(tag + "-") for v in self.versions())

    def latest_path(self) -> str | None:
        vs = self.versions()
        return f"{self.root}/v={vs[-1]}" if vs else None

    def new_path(self, tag: str | None = None) -> str:
        """A path for a new version, which readers do not see before it is published."""
        return f"{self.root}/v={tag + '-' if tag else ''}{_new_version()}"

    def write(self, df: DataFrame, partition_by: list[str] | None = None, tag: str | None = None,
              options: dict[str, str] | None = None) -> str:
        """Write df as a new version, then publish it; returns its path.

        ``tag`` prefixes the version id (versions sort by it), e.g. a stream's
        batch id, so that ``has_tag`` can tell whether that write was published.
        ``options`` are passed to Spark's writer.
        """
        path = self.new_path(tag)
        w = df.write.mode("errorifexists").options(**(options or {}))
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(path)
        self.publish(path)
        return path

    def publish(self, path: str) -> None:
        """Show a version to readers whose files are complete."""
        marker, fs = _fs(self.spark, f"{path}/{_MARKER}")
        fs.create(marker, False).close()

    def read(self) -> DataFrame:
        path = self.latest_path()
        if path is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        return self.spark.read.parquet(path)

    def write_and_read(self, df: DataFrame, partition_by: list[str] | None = None,
                       options: dict[str, str] | None = None) -> DataFrame:
        return self.spark.read.parquet(self.write(df, partition_by, options=options))


def result_table(spark: SparkSession, data_dir: str, name: str) -> VersionedTable:
    """The versioned result table ``name`` derived from the inputs in data_dir."""
    return VersionedTable(spark, f"{shared_root(spark)}/escrowcast/{dataset_id(data_dir)}/{name}")
