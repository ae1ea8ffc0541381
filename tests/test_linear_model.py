"""The linear share model against an independent solution."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from escrowcast.plans import linear


def test_coefficients_of_an_exact_line(spark):
    """A share that is a line in two features, with the rest constant, is found exactly without penalty."""
    rows = [(1, True, 0.1 + 0.02 * a - 0.03 * b, float(a), b) for a in range(6) for b in range(4)]
    rows += [(1, False, 0.5, 3.0, None)]
    d = spark.createDataFrame(rows, "step int, train_flg boolean, s_share double, s_total double, december_nums int")
    fitted, models = linear.fit_folds(d, ["s_total", "december_nums"], penalty=0.0)
    intercept, b, means, deviations = fitted[1]
    assert means.tolist() == [2.5, 1.5]
    assert np.allclose(b / deviations, [0.02, -0.03]) and intercept == pytest.approx(0.1 + 0.05 - 0.045)
    got = models[1].transform(d.where("NOT train_flg").withColumn("s_share_shift3", F.lit(0.4))).first()
    assert got["_prediction"] == pytest.approx((0.1 + 0.06 - 0.4) * 100)   # a missing feature counts as 0


def test_folds_match_a_plain_ridge_solution(spark):
    draw = np.random.default_rng(1)
    names = linear.LINEAR_FEATURES
    x = draw.normal(size=(300, len(names))) * [1e4, 3, 5, 1, 1, 20, 1, 1, 0.3, 0.3, 0.1, 0.1, 0.1] + 7
    x[:, 4] = 2.5
    y = np.clip(0.5 + 0.1 * draw.normal(size=300) + 0.02 * (x[:, 1] - 7), 0, 1)
    step, train = np.arange(300) % 2 + 1, np.arange(300) < 220
    others = [f for f in linear.SHARE_MODEL_FEATURES if f not in names]
    d = (spark.createDataFrame([(int(s), bool(t), float(v), *map(float, r)) for s, t, v, r in zip(step, train, y, x)],
                               ["step", "train_flg", "s_share", *names])
         .select("*", *[F.lit(0.0).alias(f) for f in others]).repartition(5))
    report, _ = linear.fold_report(d, penalty=2.0)
    rows = {(r.step, r.feature): r for r in report.collect()}
    assert len(rows) == 2 * (len(names) + 1)
    for s in (1, 2):
        mine, held = (step == s) & train, (step == s) & ~train
        sd = x[mine].std(0)
        z = lambda part: np.where(sd > 1e-12, (x[part] - x[mine].mean(0)) / np.where(sd > 1e-12, sd, 1), 0)
        b = np.linalg.solve(z(mine).T @ z(mine) + 2 * np.eye(len(names)), z(mine).T @ (y[mine] - y[mine].mean()))
        assert np.allclose([rows[s, f].coefficient for f in names], b, rtol=1e-6, atol=1e-9)
        error = np.abs(y[held] - np.clip(y[mine].mean() + z(held) @ b, 0, 1)).mean()
        assert rows[s, "intercept"].coefficient == pytest.approx(y[mine].mean())
        assert rows[s, names[0]].test_mae == pytest.approx(error)
