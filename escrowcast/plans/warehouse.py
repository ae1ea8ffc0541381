"""The raw tables and the object-permit base as named tables of the session's catalog.

A load writes each table as a new version in the shared folder and then
points the table's name at it, so readers of the old version are not
disturbed and loading again replaces a table instead of adding to it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from escrowcast.operators.aggregates import key_probe
from escrowcast.plans.objects import OBJECT_PERMIT_BASE_SQL, load_object_permit_base
from escrowcast.sources.store import result_table
from escrowcast.sources.tables import CATALOG, read_table

RAW_TABLES = ["build_objects", "build_permits", "index_quotes", "market_listings", "agency_listings"]


def publish(df: DataFrame, data_dir: str, database: str, name: str) -> None:
    """Make ``database.name`` the rows of ``df``.

    Only names of external tables are taken over: dropping one leaves its files.
    """
    spark = df.sparkSession
    table = f"{database}.{name}"
    if spark.catalog.tableExists(table) and spark.catalog.getTable(table).tableType != "EXTERNAL":
        raise ValueError(f"{table} exists and holds its own data; load into another database")
    path = result_table(spark, data_dir, f"warehouse_{name}").write(df)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.catalog.createTable(table, path=path, source="parquet")


def warehouse_load(spark: SparkSession, data_dir: str, database: str = "escrow") -> DataFrame:
    """Load the raw tables, build the object-permit base from them by name, and count all rows."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name in RAW_TABLES:
        publish(read_table(spark, data_dir, name), data_dir, database, name)
    publish(load_object_permit_base(spark, CATALOG + database), data_dir, database, "object_permit_base")
    tables = {name: spark.table(f"{database}.{name}") for name in [*RAW_TABLES, "object_permit_base"]}
    return reduce(DataFrame.unionByName, [
        key_probe(table, table.columns).select(
            F.lit(name).alias("table_name"), F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
            F.col("n_keys").alias("n_distinct_rows"))
        for name, table in tables.items()])


# ---- SQL definitions (DuckDB, tables as views under their names) -----------

WAREHOUSE_LOAD_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {rows}) AS n_rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {rows})) AS n_distinct_rows"
    for name, rows in [*((t, t) for t in RAW_TABLES), ("object_permit_base", f"({OBJECT_PERMIT_BASE_SQL})")])
