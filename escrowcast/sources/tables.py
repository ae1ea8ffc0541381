"""Readers for the raw input tables.

Every table is one parquet dataset named ``<name>.parquet`` under a data
folder, or a named table if the place is ``catalog://<database>``.  Reads go
through Spark's parquet scan so that Catalyst prunes columns and pushes
filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Text of the spreadsheet header line that recurs inside the account report.
ACCOUNT_HEADER_TEXT = "Номер счета эскроу"

# Unicode white space (what Java's (?U)\s matches) at either end of a text.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


# Start of a data place that names a database of the session's catalog.
CATALOG = "catalog://"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    if data_dir.startswith(CATALOG):
        return spark.table(f"{data_dir.removeprefix(CATALOG)}.{name}")
    return spark.read.parquet(table_path(data_dir, name))


def unicode_trim(col):
    """Strip Unicode white space and line ends from both ends of a text."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def is_header_row(account_no_col=None):
    c = F.col("account_no") if account_no_col is None else account_no_col
    return unicode_trim(c) == F.lit(ACCOUNT_HEADER_TEXT)


def drop_header_rows(accounts: DataFrame) -> DataFrame:
    """Remove the report's repeated header lines (account_no never null)."""
    return accounts.filter(~is_header_row())


# Columns of the bank's account report, in file order.
ACCOUNT_REPORT_SCHEMA = ("account_no string, permit_no string, planned_end date, contract_sum double, "
                         "opened date, address string, building_no string, loaded_at timestamp_ntz")


def read_account_report_csv(spark: SparkSession, path: str, schema: str = ACCOUNT_REPORT_SCHEMA) -> DataFrame:
    """The account report exported as delimited text, read with a fixed schema.

    Every column is typed by the schema rather than inferred, so a column of
    dates never turns into numbers; quoted fields may span lines (permit
    numbers carry line ends), white space at field ends is kept (the cleaning
    steps decide what to trim), and the repeated header lines come through
    as rows for ``drop_header_rows``.
    """
    return (spark.read.schema(schema).option("header", True).option("multiLine", True)
            .option("quote", '"').option("escape", '"').option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False).option("mode", "PERMISSIVE").csv(path))


# Escapes of the export format: code after the backslash, character it stands for.
TEXT_ESCAPES = {"n": "\n", "r": "\r", "t": "\t"}
TEXT_NULL = r"\N"


def read_bank_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Account reports from tab-separated text files, in any folder depth.

    A file has a title line, a line of captions, and one line for each
    account, led by a running number.  Within a field a backslash escapes tab,
    line ends and itself, and ``\\N`` alone is null, as database exports write
    it.  A record is thus one line, so large files are read in splits.  A
    numbered line with missing fields or unreadable values is an error.
    """
    fields = F.split("value", "\t", -1)
    lines = (spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(folder)
             .select(fields.alias("f")).where(F.col("f")[0].rlike(r"^[0-9]+\z")))
    columns = [c.strip().split(" ") for c in ACCOUNT_REPORT_SCHEMA.split(",")]
    return lines.select(*[_unescape(F.col("f")[i]).cast(t).alias(c) for i, (c, t) in enumerate(columns, start=1)])


def _unescape(field):
    text = field
    for code, char in TEXT_ESCAPES.items():
        # An odd run of backslashes before the code: all but the last are escaped backslashes.
        text = F.regexp_replace(text, rf"(?<!\\)((?:\\\\)*)\\{code}", "$1" + char)
    return F.when(field != TEXT_NULL, F.replace(text, F.lit("\\\\"), F.lit("\\")))


# ---- the same definitions for DuckDB in the SQL definitions -----------------
# Unicode white space in RE2: tab..carriage return, next line, separators.
SQL_WHITE_SPACE = r"[\x{9}-\x{d}\x{85}\p{Z}]"


def sql_unicode_trim(expr: str) -> str:
    return f"regexp_replace({expr}, '^{SQL_WHITE_SPACE}+|{SQL_WHITE_SPACE}+$', '', 'g')"


SQL_ACCOUNTS_NO_HEADER = (f"(SELECT * FROM escrow_accounts WHERE {sql_unicode_trim('account_no')} "
                          f"<> '{ACCOUNT_HEADER_TEXT}')")
