"""Backtest metrics of stored share and price model runs, and the balance
rebuilt from share and price by rolling the opening balance forward."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from escrowcast.functions.dates import add_month_ends
from escrowcast.functions.numeric import clip01, sigmoid
from escrowcast.operators.metrics import error_metrics, per_group_and_overall
from escrowcast.operators.windows import UNBOUNDED_PRECEDING
from escrowcast.sources.tables import read_table


def share_runs_with_facts(runs: DataFrame, panel: DataFrame) -> DataFrame:
    """Test rows of the share runs with their fact (s_share) and area."""
    p = panel.select("objectid", "report_date", F.col("s_share").alias("fact"), "s_total")
    return (runs.filter(~F.col("train_flg")).join(p, ["objectid", "report_date"], "inner")
            .filter(F.col("fact").isNotNull()))


def share_metrics(runs: DataFrame, panel: DataFrame) -> DataFrame:
    d = share_runs_with_facts(runs, panel).withColumn("pred", clip01(F.col("pred_share")))
    return per_group_and_overall(d, "step", error_metrics(F.col("fact"), F.col("pred"))).select(
        "step", "n", "mae", "rmse", "mape", "r2")


def overfit_report(share_runs: DataFrame, price_runs: DataFrame, panel: DataFrame) -> DataFrame:
    """Errors on training months beside those on test months, per model and fold and over all folds."""
    keys = ["objectid", "report_date"]
    share = share_runs.join(panel, keys).select(
        F.lit("share").alias("model"), "step", "train_flg", F.col("s_share").alias("fact"), clip01(F.col("pred_share")).alias("pred"))
    price = price_runs.join(panel, keys).select(
        F.lit("price").alias("model"), "step", "train_flg", F.col("mean_price_per_metr").alias("fact"),
        F.col("pred_price").alias("pred"))
    metrics = []
    for part, rows in (("train", F.col("train_flg")), ("test", ~F.col("train_flg"))):
        names = [f"{part}_{m}" for m in ("n", "mae", "rmse", "mape", "r2")]
        metrics += [m.alias(n) for m, n in zip(error_metrics(F.when(rows, F.col("fact")), F.col("pred")), names)]
    d = share.unionByName(price).where("fact IS NOT NULL")
    return (d.groupingSets([["model", "step"], ["model"]], "model", "step").agg(*metrics)
            .withColumn("mae_ratio", F.try_divide("test_mae", "train_mae")))


def object_fits(runs: DataFrame, panel: DataFrame) -> DataFrame:
    """Each object's test months as aligned lists of dates, facts and predictions, with its errors.

    A list holds one entry for each fold and test month of the object.
    """
    d = share_runs_with_facts(runs, panel).withColumn("pred", clip01(F.col("pred_share")))
    miss = F.abs(F.col("fact") - F.col("pred"))
    g = d.groupBy("objectid").agg(
        F.count(F.lit(1)).alias("n"),
        F.sort_array(F.collect_list(F.struct("report_date", "step", "fact", "pred"))).alias("_rows"),
        F.round(F.avg(miss), 9).alias("mae"), F.round(F.avg(F.col("pred") - F.col("fact")), 9).alias("bias"),
        F.avg(F.col("s_total") * miss).alias("area_mae"),
        F.min(F.struct((-F.round(miss, 9)).alias("m"), F.col("report_date"))).alias("_worst"))
    return g.select("objectid", "n", F.col("_rows.report_date").alias("report_dates"), F.col("_rows.fact").alias("facts"),
                    F.col("_rows.pred").alias("preds"), "mae", "bias", "area_mae",
                    F.col("_worst.report_date").alias("worst_date"))


def portfolio_metrics(runs: DataFrame, panel: DataFrame) -> DataFrame:
    d = share_runs_with_facts(runs, panel).withColumn("pred", clip01(F.col("pred_share")))
    monthly = d.groupBy("step", "report_date").agg(
        F.sum(F.col("s_total") * F.col("fact")).alias("fact_total"),
        F.sum(F.col("s_total") * F.col("pred")).alias("pred_total"))
    err = F.abs(F.col("fact_total") - F.col("pred_total"))
    out = per_group_and_overall(monthly, "step", [
        F.count(F.lit(1)).alias("n_months"), F.avg(err).alias("mae"),
        F.avg(F.when(F.col("fact_total") != 0, err / F.col("fact_total"))).alias("mape")])
    return out.select("step", "n_months", F.round("mae", 4).alias("mae"), F.round("mape", 4).alias("mape"))


def sigmoid_score(runs: DataFrame, panel: DataFrame) -> DataFrame:
    d = share_runs_with_facts(runs, panel).withColumn("w", F.lit(1.0))
    return d.groupBy("step").agg(
        F.count(F.lit(1)).alias("n"),
        (F.sum(F.col("w") * F.abs(F.col("fact") - sigmoid(F.col("pred_share")))) / (F.sum("w") + F.lit(1e-38))).alias("score"))


def enrich_runs(share_runs: DataFrame, price_runs: DataFrame, panel: DataFrame) -> DataFrame:
    """Share and price runs side by side with facts, prior share and opening balance."""
    runs = share_runs.join(price_runs.select("objectid", "report_date", "step", "pred_price"),
                           ["objectid", "report_date", "step"], "inner")
    p = panel.select("objectid", "report_date", F.col("s_share").alias("fact_share"), "s_total",
                     F.col("mean_price_per_metr").alias("fact_price"), "escrow_volume")
    d = runs.join(p, ["objectid", "report_date"], "left")
    first = F.min("report_date").over(Window.partitionBy("objectid", "step"))
    d = d.withColumn("_prev_month", add_month_ends(first, -1))
    prev = panel.select("objectid", F.col("report_date").alias("_prev_month"),
                        F.col("s_share").alias("_prev_share"), F.col("escrow_volume").alias("_prev_balance"))
    d = d.join(prev, ["objectid", "_prev_month"], "left")
    return d.select("objectid", "report_date", "step", "train_flg", "fact_share",
                    clip01(F.col("pred_share")).alias("pred_share"), "fact_price", "pred_price", "s_total",
                    "escrow_volume", F.coalesce("_prev_share", F.lit(0.0)).alias("share_prev"),
                    F.coalesce("_prev_balance", F.lit(0.0)).alias("balance_open"))


def rebuild_balances(enriched: DataFrame) -> DataFrame:
    """balance = opening + running sum of (share change x price x area), per object and fold."""
    d = enriched.filter(~F.col("train_flg"))
    w = Window.partitionBy("objectid", "step").orderBy("report_date")
    run = w.rowsBetween(UNBOUNDED_PRECEDING, 0)
    out = d
    for x, share, price in (("fact", "fact_share", "fact_price"), ("pred", "pred_share", "pred_price")):
        prev = F.lag(share, 1).over(w)
        delta = F.col(share) - F.when(F.row_number().over(w) == 1, F.col("share_prev")).otherwise(prev)
        out = out.withColumn(f"_d_{x}", F.coalesce(delta * F.col(price) * F.col("s_total"), F.lit(0.0)))
        out = out.withColumn(f"balance_{x}", F.col("balance_open") + F.sum(f"_d_{x}").over(run))
    return out.select("objectid", "report_date", "step", "balance_fact", "balance_pred", "escrow_volume")


def balance_metrics(balances: DataFrame) -> DataFrame:
    monthly = balances.groupBy("step", "report_date").agg(
        F.sum("escrow_volume").alias("fact_total"), F.sum("balance_fact").alias("rebuilt_total"),
        F.sum("balance_pred").alias("pred_total"))
    err = F.abs(F.col("fact_total") - F.col("pred_total"))
    out = per_group_and_overall(monthly, "step", [
        F.count(F.lit(1)).alias("n_months"),
        (F.avg(err) / 1e9).alias("mae_bn"),
        F.avg(F.when(F.col("fact_total") != 0, err / F.col("fact_total"))).alias("mape"),
        (F.avg(F.abs(F.col("fact_total") - F.col("rebuilt_total"))) / 1e9).alias("rebuild_mae_bn")])
    return out.select("step", "n_months", "mae_bn", "mape", "rebuild_mae_bn")


# ---- jobs over a data folder ------------------------------------------------

def _t(spark, data_dir, name):
    return read_table(spark, data_dir, name)


def share_backtest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return share_metrics(_t(spark, data_dir, "share_model_runs"), _t(spark, data_dir, "sales_panel"))


def share_portfolio_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio_metrics(_t(spark, data_dir, "share_model_runs"), _t(spark, data_dir, "sales_panel"))


def share_sigmoid_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return sigmoid_score(_t(spark, data_dir, "share_model_runs"), _t(spark, data_dir, "sales_panel"))


def model_overfit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return overfit_report(_t(spark, data_dir, "share_model_runs"), _t(spark, data_dir, "price_model_runs"),
                          _t(spark, data_dir, "sales_panel"))


def object_fit_review(spark: SparkSession, data_dir: str) -> DataFrame:
    return object_fits(_t(spark, data_dir, "share_model_runs"), _t(spark, data_dir, "sales_panel"))


def share_backtest_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich_runs(_t(spark, data_dir, "share_model_runs"), _t(spark, data_dir, "price_model_runs"),
                       _t(spark, data_dir, "sales_panel"))


def compose_backtest_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return rebuild_balances(share_backtest_enrich(spark, data_dir))


def compose_backtest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return balance_metrics(compose_backtest_balance(spark, data_dir))


# ---- SQL definitions (DuckDB, tables as views under their names) -----------

_CLIP = "CASE WHEN pred_share IS NOT NULL THEN greatest(0.0, least(1.0, pred_share)) END"

_SHARE_TEST_SQL = f"""
t AS (SELECT r.step, r.objectid, r.report_date, p.s_share AS fact, p.s_total, r.pred_share, {_CLIP} AS pred
      FROM share_model_runs r JOIN sales_panel p USING (objectid, report_date)
      WHERE NOT r.train_flg AND p.s_share IS NOT NULL)
"""


def _metrics_select(group: str) -> str:
    return (f"SELECT {group} AS step, count(*) AS n, avg(abs(fact - pred)) AS mae, "
            f"sqrt(avg((fact - pred) * (fact - pred))) AS rmse, "
            f"avg(abs(fact - pred) / greatest(abs(fact), 1e-9)) AS mape, "
            f"CASE WHEN sum((fact - mf) * (fact - mf)) <> 0 THEN 1 - sum((fact - pred) * (fact - pred)) / "
            f"sum((fact - mf) * (fact - mf)) END AS r2")


SHARE_BACKTEST_METRICS_SQL = f"""
WITH {_SHARE_TEST_SQL},
a AS (SELECT t.*, avg(fact) OVER (PARTITION BY step) AS mf FROM t),
b AS (SELECT t.*, avg(fact) OVER () AS mf FROM t)
{_metrics_select('step')} FROM a GROUP BY step
UNION ALL
{_metrics_select('CAST(NULL AS INTEGER)')} FROM b
"""

SHARE_PORTFOLIO_METRICS_SQL = f"""
WITH {_SHARE_TEST_SQL},
m AS (SELECT step, report_date, sum(s_total * fact) AS ft, sum(s_total * pred) AS pt FROM t GROUP BY ALL)
SELECT step, count(*) AS n_months, round(avg(abs(ft - pt)), 4) AS mae,
       round(avg(CASE WHEN ft <> 0 THEN abs(ft - pt) / ft END), 4) AS mape FROM m GROUP BY step
UNION ALL
SELECT NULL, count(*), round(avg(abs(ft - pt)), 4), round(avg(CASE WHEN ft <> 0 THEN abs(ft - pt) / ft END), 4) FROM m
"""

SHARE_SIGMOID_SCORE_SQL = f"""
WITH {_SHARE_TEST_SQL}
SELECT step, count(*) AS n, sum(1.0 * abs(fact - 1.0 / (1.0 + exp(-pred_share)))) / (count(*) * 1.0 + 1e-38) AS score
FROM t GROUP BY step
"""

_ENRICH_CTES = f"""
r AS (SELECT s.objectid, s.report_date, s.step, s.train_flg, s.pred_share, pr.pred_price
      FROM share_model_runs s JOIN price_model_runs pr USING (objectid, report_date, step)),
f AS (SELECT objectid, step, min(report_date) AS first_month FROM r GROUP BY ALL),
e AS (SELECT r.objectid, r.report_date, r.step, r.train_flg, p.s_share AS fact_share,
             CASE WHEN r.pred_share IS NOT NULL THEN greatest(0.0, least(1.0, r.pred_share)) END AS pred_share,
             p.mean_price_per_metr AS fact_price, r.pred_price, p.s_total, p.escrow_volume,
             coalesce(pv.s_share, 0) AS share_prev, coalesce(pv.escrow_volume, 0) AS balance_open
      FROM r LEFT JOIN sales_panel p USING (objectid, report_date)
      JOIN f USING (objectid, step)
      LEFT JOIN sales_panel pv ON pv.objectid = r.objectid
           AND pv.report_date = last_day(f.first_month - INTERVAL 1 MONTH))
"""

SHARE_BACKTEST_ENRICH_SQL = f"WITH {_ENRICH_CTES} SELECT * FROM e"

_BALANCE_CTES = _ENRICH_CTES + """,
t AS (SELECT *, row_number() OVER w AS rn, lag(fact_share) OVER w AS pf, lag(pred_share) OVER w AS pp FROM e
      WHERE NOT train_flg WINDOW w AS (PARTITION BY objectid, step ORDER BY report_date)),
d AS (SELECT *, coalesce((fact_share - CASE WHEN rn = 1 THEN share_prev ELSE pf END) * fact_price * s_total, 0) AS df,
             coalesce((pred_share - CASE WHEN rn = 1 THEN share_prev ELSE pp END) * pred_price * s_total, 0) AS dp
      FROM t),
bal AS (SELECT objectid, report_date, step,
               balance_open + sum(df) OVER w AS balance_fact, balance_open + sum(dp) OVER w AS balance_pred, escrow_volume
        FROM d WINDOW w AS (PARTITION BY objectid, step ORDER BY report_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
"""

COMPOSE_BACKTEST_BALANCE_SQL = f"WITH {_BALANCE_CTES} SELECT * FROM bal"

COMPOSE_BACKTEST_METRICS_SQL = f"""
WITH {_BALANCE_CTES},
m AS (SELECT step, report_date, sum(escrow_volume) AS ft, sum(balance_fact) AS rt, sum(balance_pred) AS pt
      FROM bal GROUP BY ALL)
SELECT step, count(*) AS n_months, avg(abs(ft - pt)) / 1e9 AS mae_bn,
       avg(CASE WHEN ft <> 0 THEN abs(ft - pt) / ft END) AS mape, avg(abs(ft - rt)) / 1e9 AS rebuild_mae_bn
FROM m GROUP BY step
UNION ALL
SELECT NULL, count(*), avg(abs(ft - pt)) / 1e9, avg(CASE WHEN ft <> 0 THEN abs(ft - pt) / ft END), avg(abs(ft - rt)) / 1e9
FROM m
"""

_PART_METRICS = ", ".join(
    f"count(*) FILTER (WHERE {w}) AS {p}_n, avg(abs(fact - pred)) FILTER (WHERE {w}) AS {p}_mae, "
    f"sqrt(avg((fact - pred) ** 2) FILTER (WHERE {w})) AS {p}_rmse, "
    f"avg(abs(fact - pred) / greatest(abs(fact), 1e-9)) FILTER (WHERE {w}) AS {p}_mape, "
    f"1 - sum((fact - pred) ** 2) FILTER (WHERE {w}) / nullif(var_pop(fact) FILTER (WHERE {w}) * "
    f"count(*) FILTER (WHERE {w}), 0) AS {p}_r2" for p, w in (("train", "train_flg"), ("test", "NOT train_flg")))

MODEL_OVERFIT_REPORT_SQL = f"""
WITH t AS (
  SELECT 'share' AS model, step, train_flg, s_share AS fact, {_CLIP} AS pred
  FROM share_model_runs JOIN sales_panel USING (objectid, report_date)
  UNION ALL
  SELECT 'price', step, train_flg, mean_price_per_metr, pred_price
  FROM price_model_runs JOIN sales_panel USING (objectid, report_date)),
m AS (SELECT model, step, {_PART_METRICS} FROM t WHERE fact IS NOT NULL GROUP BY GROUPING SETS ((model, step), (model)))
SELECT *, test_mae / nullif(train_mae, 0) AS mae_ratio FROM m
"""

OBJECT_FIT_REVIEW_SQL = f"""
WITH {_SHARE_TEST_SQL}
SELECT objectid, count(*) AS n, list(report_date ORDER BY report_date, step) AS report_dates,
       list(fact ORDER BY report_date, step) AS facts, list(pred ORDER BY report_date, step) AS preds,
       round(avg(abs(fact - pred)), 9) AS mae, round(avg(pred - fact), 9) AS bias, avg(s_total * abs(fact - pred)) AS area_mae,
       first(report_date ORDER BY round(abs(fact - pred), 9) DESC, report_date) AS worst_date
FROM t GROUP BY objectid
"""
