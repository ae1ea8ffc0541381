"""The share model as a linear regression with one exact solution per fold.

Sums of products are all a least-squares fit needs, and they add up over
partitions.  One aggregation therefore gives every fold's variances and
covariances, and the small system of equations that they make is solved for
each fold.  A fitted model is a Spark ML pipeline with one SQL expression, so
it can be stored and used wherever the tree model of the share is.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from escrowcast.functions.numeric import clip01
from escrowcast.plans.features import build_share_features
from escrowcast.plans.modelling import SHARE_MODEL_FEATURES, SHARE_TARGET, predict_target
from escrowcast.plans.panel import expanding_folds_table
from escrowcast.sources.store import result_table
from escrowcast.sources.tables import read_table

LINEAR_FEATURES = ["s_total", "december_nums", "key_rate", "key_rate_gap_3", "key_rate_gap_12", "months_num",
                   "months_after_open", "months_before_close", "share_months_to_close", "s_share_shift3",
                   "s_share_shift3_diff", "s_share_shift3_diff2", "s_share_shift3_diff_mean3"]


def moments(rows: DataFrame, features: list[str], label: str) -> DataFrame:
    """Per ``step``: count, means and population covariances of the features and the label, null features as 0."""
    values = {f: F.coalesce(F.col(f).cast("double"), F.lit(0.0)) for f in features} | {label: F.col(label)}
    names = list(values)
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    return rows.groupBy("step").agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(values[f]).alias(f"mean_{f}") for f in names],
        *[F.covar_pop(values[a], values[b]).alias(f"cov_{a}_{b}") for a, b in pairs])


def solve(row: Row, features: list[str], label: str,
          penalty: float) -> tuple[float, np.ndarray, np.ndarray, np.ndarray]:
    """Intercept, coefficients of the standardised features, and the features' means and deviations.

    The squared coefficients, times ``penalty``, are added to the squared errors.
    Constant features have deviation 0 and coefficient 0.
    """
    cov = np.array([[row[f"cov_{min(a, b, key=features.index)}_{max(a, b, key=features.index)}"] for b in features]
                    for a in features])
    with_label = np.array([row[f"cov_{f}_{label}"] for f in features])
    deviation = np.sqrt(np.diag(cov))
    varying = deviation > 0
    scale = deviation[varying]
    b = np.zeros(len(features))
    if varying.any():
        products = row["n"] * cov[np.ix_(varying, varying)] / np.outer(scale, scale)
        b[varying] = np.linalg.lstsq(products + penalty * np.eye(len(scale)), row["n"] * with_label[varying] / scale)[0]
    return row[f"mean_{label}"], b, np.array([row[f"mean_{f}"] for f in features]), deviation


def as_share_model(intercept: float, b: np.ndarray, means: np.ndarray, deviations: np.ndarray,
                   features: list[str]) -> PipelineModel:
    """A stored form of the model that ``modelling.predict_target`` takes like a tree model of the share."""
    terms = [f"{float(c)!r}D * (coalesce({f}, 0) - {float(m)!r}D) / {float(s)!r}D"
             for f, c, m, s in zip(features, b, means, deviations) if s > 0]
    share = " + ".join([f"{float(intercept)!r}D", *terms])
    # Share models give the change since the last known share, on the scale of the target.
    change = f"({share} - coalesce({SHARE_TARGET.base}, 0)) * {SHARE_TARGET.scale}D"
    return PipelineModel([SQLTransformer(statement=f"SELECT *, {change} AS _prediction FROM __THIS__")])


def fit_folds(rows: DataFrame, features: list[str] = LINEAR_FEATURES, penalty: float = 1.0):
    """Coefficients and models per step of ``rows`` (``step``, ``train_flg``, ``s_share`` and the features)."""
    fitted = {row["step"]: solve(row, features, "s_share", penalty)
              for row in moments(rows.where("train_flg"), features, "s_share").collect()}   # one row per fold
    return fitted, {step: as_share_model(*fit, features) for step, fit in fitted.items()}


def fold_report(rows: DataFrame, penalty: float = 1.0) -> tuple[DataFrame, dict[int, PipelineModel]]:
    """Coefficients per step and feature with the step's test error, and the models."""
    spark = rows.sparkSession
    fitted, models = fit_folds(rows, penalty=penalty)
    listed = [(step, name, float(value)) for step, (a, b, *_) in fitted.items()
              for name, value in [("intercept", a), *zip(LINEAR_FEATURES, b)]]
    coefficients = spark.createDataFrame(listed, "step int, feature string, coefficient double")
    error = F.abs(F.col("s_share") - clip01(F.col("prediction"))).alias("e")
    tested = [predict_target(model, rows.where((F.col("step") == step) & ~F.col("train_flg")), SHARE_MODEL_FEATURES,
                             SHARE_TARGET).select("step", error) for step, model in models.items()]
    errors = reduce(DataFrame.unionByName, tested).groupBy("step").agg(F.avg("e").alias("test_mae"))
    return coefficients.join(F.broadcast(errors), "step", "left"), models


# ---- jobs over a data folder ------------------------------------------------

def share_linear_model(spark: SparkSession, data_dir: str, penalty: float = 1.0) -> DataFrame:
    """Fit and store the linear share model of every fold; returns its coefficients and test error.

    The models are the versions of ``share_linear_model_<step>`` among the result tables;
    ``share_forecast`` takes the path of one as ``model_path``.
    """
    panel = read_table(spark, data_dir, "sales_panel")
    features = build_share_features(panel, read_table(spark, data_dir, "key_rates"))
    rows = expanding_folds_table(panel).join(features, ["objectid", "report_date"]).checkpoint()
    report, models = fold_report(rows, penalty)
    for step, model in models.items():
        stored = result_table(spark, data_dir, f"share_linear_model_{step}")
        path = stored.new_path()
        model.save(path)
        stored.publish(path)
    return report
