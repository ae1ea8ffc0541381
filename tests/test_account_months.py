"""Monthly totals of accounts, on rows made up for the test."""

from __future__ import annotations

import datetime as dt

from escrowcast.plans.matching import monthly_totals


def test_accounts_are_summed_before_they_are_expanded(spark):
    day = dt.date
    terms = spark.createDataFrame([
        ("a", 1, -10.0, day(2024, 1, 31), day(2024, 2, 1)), ("b", 1, 5.0, day(2024, 1, 2), day(2024, 2, 29)),
        ("c", 2, None, day(2024, 2, 1), day(2024, 2, 2)), ("d", 3, 1.0, None, day(2024, 2, 2)),
        ("e", 3, 1.0, day(2024, 3, 1), day(2024, 2, 2))],
        "account_no string, objectid long, contract_sum double, start_date date, end_date date")
    totals = monthly_totals(terms)
    assert sorted(tuple(r) for r in totals.collect()) == [(day(2024, 1, 31), 15.0, 2, 1), (day(2024, 2, 29), 15.0, 3, 2)]
    plan = totals._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.rindex("Aggregate")
