"""Market rate series: the key rate by month and daily index quotes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from escrowcast.functions.dates import add_month_ends, month_text_to_month_end
from escrowcast.operators.joins import broadcast_if_small
from escrowcast.operators.windows import trailing_mean
from escrowcast.plans.accounts import LATEST_ACCOUNTS_SQL, latest_accounts
from escrowcast.sources.tables import drop_header_rows, read_table

KEY_RATE_GAP_PERIODS = (3, 6, 12)

# Series picked by default: primary-market mortgage rates (a LIKE pattern per column).
DEFAULT_SERIES_FILTER = {"index_group_name": "mortgage%", "type_name_eng": "%_primary"}


def key_rate_series(key_rates: DataFrame, extend_months: int = 0) -> DataFrame:
    """Month-end key rate, optionally held for ``extend_months`` more months."""
    d = key_rates.select(month_text_to_month_end(F.col("month")).alias("report_date"),
                         F.col("key_rate").cast("double").alias("key_rate")).filter(
        F.col("report_date").isNotNull())
    if extend_months > 0:
        last = d.orderBy(F.col("report_date").desc()).limit(1)
        ext = last.select(F.explode(F.sequence(F.lit(1), F.lit(extend_months))).alias("_k"),
                          "report_date", "key_rate")
        d = d.unionByName(ext.select(add_month_ends(F.col("report_date"), F.col("_k")).alias("report_date"),
                                     "key_rate"))
    return d


def key_rate_features(key_rates: DataFrame, extend_months: int = 0) -> DataFrame:
    """Key rate, its change, and its gap to the mean of the 3, 6, 12 rows before.

    The series has one row per calendar month (a few hundred rows however
    large the panel is), so one ordered window over it is a single small task.
    """
    d = key_rate_series(key_rates, extend_months)
    w = Window.orderBy("report_date")
    out = d.select(
        "report_date", "key_rate",
        F.coalesce(F.col("key_rate") - F.lag("key_rate", 1).over(w), F.lit(0.0)).alias("key_rate_diff"),
        *[(F.col("key_rate") - trailing_mean("key_rate", w, -p, -1)).alias(f"key_rate_gap_{p}")
          for p in KEY_RATE_GAP_PERIODS])
    return out


def filter_series(quotes: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """Rows whose named columns all match their SQL LIKE pattern (null never matches)."""
    if not patterns:
        return quotes
    cond = reduce(lambda a, b: a & b, [F.col(c).like(p) for c, p in patterns.items()])
    return quotes.filter(F.coalesce(cond, F.lit(False)))


def monthly_resample(quotes: DataFrame) -> DataFrame:
    """Monthly mean of each daily series, latest publication of each day winning."""
    q = quotes.filter(F.col("value").isNotNull())
    per_load = q.groupBy("type_name_eng", "date", "loaded_at").agg(
        F.sum("value").alias("_s"), F.count(F.lit(1)).alias("_c"))
    per_day = per_load.groupBy("type_name_eng", "date").agg(
        F.max(F.struct("loaded_at", "_s", "_c")).alias("_last"), F.count(F.lit(1)).alias("_loads"))
    daily = per_day.select("type_name_eng", "date", (F.col("_last._s") / F.col("_last._c")).alias("_v"),
                           (F.col("_loads") > 1).cast("int").alias("_rev"))
    monthly = daily.groupBy("type_name_eng", F.last_day("date").alias("report_date")).agg(
        F.avg("_v").alias("value"), F.count(F.lit(1)).alias("n_days"), F.sum("_rev").cast("long").alias("n_revised"))
    groups = q.groupBy("type_name_eng").agg(F.min("index_group_name").alias("index_group_name"))
    return monthly.join(groups, "type_name_eng", "inner").select(
        "type_name_eng", "report_date", "index_group_name", "value", "n_days", "n_revised")


# Series of the wide rate matrix: one LIKE-pattern set per rate group; a
# series is taken when it matches every pattern of any one set.
DEFAULT_RATE_GROUPS = [{"index_group_name": "mortgage%"}, {"index_group_name": "deposit%"},
                       {"index_group_name": "interbank%"}, {"index_group_name": "bond%"},
                       {"index_group_name": "consumer%"}]


def _matches(column: str, pattern) -> Column:
    """A LIKE pattern, or a list of exact values (a subset of series picked by name)."""
    if isinstance(pattern, (list, tuple)):
        return F.col(column).isin(list(pattern))
    return F.col(column).like(pattern)


def filter_any_series(quotes: DataFrame, configs: list[dict]) -> DataFrame:
    """Rows matching at least one of the conjunctive pattern sets.

    A set maps column names to a LIKE pattern or to a list of exact values,
    e.g. ``{"type_name_eng": ["rate_a", "rate_b"]}`` keeps two series of a
    group; the choice is part of the filter, so it reaches the scan and the
    pivot never sees the other series.
    """
    conds = [reduce(lambda a, b: a & b, [_matches(c, p) for c, p in cfg.items()]) for cfg in configs if cfg]
    if not conds:
        return quotes
    return quotes.filter(F.coalesce(reduce(lambda a, b: a | b, conds), F.lit(False)))


def market_rate_matrix(quotes: DataFrame, configs: list[dict], since: str = "2014-01-01") -> DataFrame:
    """Wide monthly matrix: one column per selected series, month ends since ``since``.

    The date filter runs before the resample (months never straddle the
    cut, which is a month start), so it reaches the scan.  Column names are
    the distinct series names: a list of a few dozen strings, the only thing
    read back to the driver, which the pivot needs to fix its schema.
    """
    cut = F.lit(since).cast("date")
    picked = filter_any_series(quotes, configs).filter(F.col("date") >= cut)
    m = monthly_resample(picked)
    names = [r[0] for r in m.select("type_name_eng").distinct().orderBy("type_name_eng").collect()]
    return m.groupBy("report_date").pivot("type_name_eng", names).agg(F.first("value"))


def rate_drivers(quotes: DataFrame, panel: DataFrame, max_lag: int = 12) -> DataFrame:
    """Correlation of each rate's monthly change with the area sold 0 to ``max_lag`` months later.

    Series and months are few once resampled, however many quotes there are.
    """
    w = Window.partitionBy("type_name_eng").orderBy("report_date")
    follows = F.lag("report_date").over(w) == add_month_ends(F.col("report_date"), -1)
    changes = (monthly_resample(quotes)
               .select("type_name_eng", "report_date", F.when(follows, F.col("value") - F.lag("value").over(w)).alias("change"))
               .where("change IS NOT NULL")
               .withColumn("lag", F.explode(F.sequence(F.lit(0), F.lit(max_lag))))
               .withColumn("report_date", add_month_ends(F.col("report_date"), F.col("lag"))))
    sold = panel.groupBy("report_date").agg(F.sum("s_inflow").alias("sold")).where("sold IS NOT NULL")
    varies = (F.min("change") < F.max("change")) & (F.min("sold") < F.max("sold"))
    spread = F.stddev_pop("change") * F.stddev_pop("sold")
    pairs = changes.join(sold, "report_date").groupBy("type_name_eng", "lag").agg(
        F.count(F.lit(1)).alias("n_months"),
        F.when(varies, F.try_divide(F.covar_pop("change", "sold"), spread)).alias("correlation")).where("n_months >= 3")
    closest = Window.partitionBy("type_name_eng").orderBy(F.abs("correlation").desc_nulls_last(), "lag")
    return pairs.withColumn("is_best", (F.row_number().over(closest) == 1) & F.col("correlation").isNotNull())


# ---- jobs over a data folder ------------------------------------------------

def key_rate_features_job(spark: SparkSession, data_dir: str, n: int = 0) -> DataFrame:
    return key_rate_features(read_table(spark, data_dir, "key_rates"), n)


def index_monthly_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_resample(read_table(spark, data_dir, "index_quotes"))


def market_rates(spark: SparkSession, data_dir: str, configs: list[dict] | None = None,
                 since: str = "2014-01-01") -> DataFrame:
    return market_rate_matrix(read_table(spark, data_dir, "index_quotes"),
                              DEFAULT_RATE_GROUPS if configs is None else configs, since)


def index_series_filter(spark: SparkSession, data_dir: str, patterns: dict[str, str] | None = None) -> DataFrame:
    p = DEFAULT_SERIES_FILTER if patterns is None else patterns
    return filter_series(read_table(spark, data_dir, "index_quotes"), p).select(
        "date", "type_name_eng", "index_group_name", "value", "loaded_at")


def rates_known_at_opening(accounts: DataFrame, quotes: DataFrame) -> DataFrame:
    """Each account with the latest quote of every series that was known before the day it was opened.

    What was known changes from day to day, not from account to account.  The
    latest known quote is therefore carried along the days on which accounts were
    opened, and accounts take that of their day.  Revisions count from the day after they were
    loaded.  An account keeps its row for a series without a known quote.
    """
    opened = accounts.where("opened IS NOT NULL")
    # One row per day and series, however many accounts and quotes there are.
    series = quotes.select("type_name_eng").distinct()
    asked = opened.select(F.col("opened").alias("day")).distinct().join(F.broadcast(series))
    quote = F.struct("date", "loaded_at", "value")
    news = (quotes.where("value IS NOT NULL")
            .groupBy("type_name_eng", F.date_add(F.to_date("loaded_at"), 1).alias("day")).agg(F.max(quote).alias("_quote")))
    known = F.max("_quote").over(Window.partitionBy("type_name_eng").orderBy("day"))
    states = (asked.withColumn("_quote", F.lit(None)).unionByName(news.withColumn("_asked", F.lit(False)), True)
              .withColumn("_known", known).where("_asked IS NULL")
              .select(F.col("day").alias("opened"), "type_name_eng", F.col("_known.date").alias("quote_date"),
                      F.col("_known.value").alias("value")))
    return opened.select("account_no", "opened").join(broadcast_if_small(states), "opened").select(
        "account_no", "type_name_eng", "opened", "quote_date", "value",
        F.date_diff("opened", "quote_date").alias("days_old"))


def account_opening_rates(spark: SparkSession, data_dir: str, group: str = "mortgage_rates") -> DataFrame:
    accounts = latest_accounts(drop_header_rows(read_table(spark, data_dir, "escrow_accounts")))
    quotes = read_table(spark, data_dir, "rate_archive").where(F.col("index_group_name") == group)
    return rates_known_at_opening(accounts, quotes)


def market_rate_drivers(spark: SparkSession, data_dir: str, max_lag: int = 12) -> DataFrame:
    return rate_drivers(read_table(spark, data_dir, "rate_archive"), read_table(spark, data_dir, "sales_panel"), max_lag)


# ---- SQL definitions (DuckDB, tables as views under their names) -----------

def _gap_sql(p: int) -> str:
    frame = f"(w ROWS BETWEEN {p} PRECEDING AND 1 PRECEDING)"
    return (f"key_rate - CASE WHEN count(key_rate) OVER {frame} = {p} THEN avg(key_rate) OVER {frame} END "
            f"AS key_rate_gap_{p}")


KEY_RATE_FEATURES_SQL = f"""
WITH k AS (SELECT CAST(last_day(try_strptime('01.' || month, '%d.%m.%Y')) AS DATE) AS report_date,
                  CAST(key_rate AS DOUBLE) AS key_rate FROM key_rates)
SELECT report_date, key_rate, coalesce(key_rate - lag(key_rate) OVER w, 0) AS key_rate_diff,
       {', '.join(_gap_sql(p) for p in KEY_RATE_GAP_PERIODS)}
FROM k WHERE report_date IS NOT NULL
WINDOW w AS (ORDER BY report_date)
"""

INDEX_MONTHLY_RESAMPLE_SQL = """
WITH q AS (SELECT * FROM index_quotes WHERE value IS NOT NULL),
mx AS (SELECT type_name_eng, date, max(loaded_at) AS ml, count(DISTINCT loaded_at) AS nl FROM q GROUP BY ALL),
daily AS (SELECT q.type_name_eng, q.date, avg(q.value) AS v, any_value(mx.nl) AS nl FROM q
          JOIN mx ON q.type_name_eng = mx.type_name_eng AND q.date = mx.date AND q.loaded_at = mx.ml GROUP BY ALL),
m AS (SELECT type_name_eng, last_day(date) AS report_date, avg(v) AS value, count(*) AS n_days,
             count(*) FILTER (WHERE nl > 1) AS n_revised FROM daily GROUP BY ALL),
g AS (SELECT type_name_eng, min(index_group_name) AS index_group_name FROM q GROUP BY ALL)
SELECT m.type_name_eng, report_date, index_group_name, value, n_days, n_revised FROM m JOIN g USING (type_name_eng)
"""

INDEX_SERIES_FILTER_SQL = ("SELECT date, type_name_eng, index_group_name, value, loaded_at FROM index_quotes WHERE "
                           + " AND ".join(f"{c} LIKE '{p}'" for c, p in DEFAULT_SERIES_FILTER.items()))

_RATE_GROUPS_SQL = " OR ".join(
    "(" + " AND ".join(f"{c} LIKE '{p}'" for c, p in cfg.items()) + ")" for cfg in DEFAULT_RATE_GROUPS)

MARKET_RATE_MATRIX_SQL = """
WITH m AS ({resample})
SELECT * FROM (PIVOT (SELECT report_date, type_name_eng, value FROM m) ON type_name_eng USING first(value)
               GROUP BY report_date)
""".format(resample=INDEX_MONTHLY_RESAMPLE_SQL.replace(
    "FROM index_quotes WHERE value IS NOT NULL",
    f"FROM index_quotes WHERE value IS NOT NULL AND ({_RATE_GROUPS_SQL}) AND date >= DATE '2014-01-01'"))

MARKET_RATE_DRIVERS_SQL = f"""
WITH m AS ({INDEX_MONTHLY_RESAMPLE_SQL.replace('index_quotes', 'rate_archive')}),
c AS (SELECT a.type_name_eng, a.report_date, a.value - b.value AS change
      FROM m a JOIN m b ON a.type_name_eng = b.type_name_eng AND b.report_date = last_day(a.report_date - INTERVAL 1 MONTH)),
s AS (SELECT report_date, sum(s_inflow) AS sold FROM sales_panel GROUP BY report_date HAVING sum(s_inflow) IS NOT NULL),
p AS (SELECT type_name_eng, CAST(lag AS INT) AS lag, count(*) AS n_months,
             CASE WHEN min(change) < max(change) AND min(sold) < max(sold) THEN corr(change, sold) END AS correlation
      FROM c, range(13) l(lag), s WHERE s.report_date = last_day(date_trunc('month', c.report_date) + to_months(CAST(lag AS INT)))
      GROUP BY ALL HAVING count(*) >= 3)
SELECT *, correlation IS NOT NULL
          AND row_number() OVER (PARTITION BY type_name_eng ORDER BY abs(correlation) DESC NULLS LAST, lag) = 1 AS is_best
FROM p
"""

ACCOUNT_OPENING_RATES_SQL = f"""
WITH q AS (SELECT * FROM rate_archive WHERE index_group_name = 'mortgage_rates'),
days AS (SELECT DISTINCT opened, type_name_eng FROM ({LATEST_ACCOUNTS_SQL}), (SELECT DISTINCT type_name_eng FROM q)
         WHERE opened IS NOT NULL),
known AS (SELECT d.opened, d.type_name_eng, max(q.date) AS quote_date, arg_max(q.value, (q.date, q.loaded_at)) AS value
          FROM days d LEFT JOIN q ON q.type_name_eng = d.type_name_eng AND q.value IS NOT NULL
               AND CAST(q.loaded_at AS DATE) < d.opened GROUP BY ALL)
SELECT account_no, type_name_eng, opened, quote_date, value, date_diff('day', quote_date, opened) AS days_old
FROM ({LATEST_ACCOUNTS_SQL}) JOIN known USING (opened)
"""
