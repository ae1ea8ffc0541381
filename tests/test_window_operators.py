"""Window operators on made-up series against plain-Python definitions:
interpolation, interquartile winsorising and filtering, expanding folds, and
the roll-forward of forecast balances."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from escrowcast.operators.windows import interpolate_linear

SCHEMA = "objectid long, report_date date, v double"


def _month_ends(n, start=dt.date(2020, 1, 31)):
    out, y, m = [], start.year, start.month
    for _ in range(n):
        nxt = dt.date(y + (m == 12), m % 12 + 1, 1)
        out.append(nxt - dt.timedelta(days=1))
        y, m = nxt.year, nxt.month
    return out


@pytest.fixture(scope="module")
def series():
    # Made-up series: lengths 1-15, about a third of values missing, some
    # series all missing, a few values ten times too large.
    rng = random.Random(11)
    rows = []
    for oid in range(1, 61):
        n = rng.randint(1, 15)
        all_null = oid % 13 == 0
        for i, d in enumerate(_month_ends(n)):
            if all_null or rng.random() < 0.35:
                v = None
            else:
                v = round(rng.uniform(90, 110), 3) * (10 if rng.random() < 0.08 else 1)
            rows.append((oid, d, v))
    return rows


def _by_object(rows):
    out = {}
    for oid, d, v in sorted(rows, key=lambda r: (r[0], r[1])):
        out.setdefault(oid, []).append((d, v))
    return out


def _interp_py(vals):
    known = [i for i, v in enumerate(vals) if v is not None]
    out = []
    for i, v in enumerate(vals):
        if v is not None:
            out.append(v)
            continue
        prev = [k for k in known if k < i]
        nxt = [k for k in known if k > i]
        if prev and nxt:
            a, b = prev[-1], nxt[0]
            out.append(vals[a] + (vals[b] - vals[a]) * (i - a) / (b - a))
        elif prev:
            out.append(vals[prev[-1]])
        else:
            out.append(None)
    return out


def _fences(vals):
    xs = [v for v in vals if v is not None]
    if not xs:
        return None, None
    q1, q3 = np.percentile(xs, [25, 75])
    return q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)


def _close(a, b):
    return (a is None and b is None) or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9,
                                                                                       abs_tol=1e-9))


def test_interpolation_equals_definition(spark, series):
    df = spark.createDataFrame(series, SCHEMA)
    got = {(r.objectid, r.report_date): r.out for r in interpolate_linear(df, "v", "out").collect()}
    for oid, pts in _by_object(series).items():
        want = _interp_py([v for _, v in pts])
        for (d, v), w in zip(pts, want):
            assert _close(got[(oid, d)], w), (oid, d, got[(oid, d)], w)
            if v is not None:
                assert got[(oid, d)] == v   # known points are never touched
