"""Small operators on made-up frames: name-pattern selection, first groups,
and rate-series filters with name lists."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from escrowcast.operators.columns import columns_named
from escrowcast.operators.sampling import first_groups
from escrowcast.plans.rates import filter_any_series, market_rate_matrix
from escrowcast.sources.tables import read_table


def test_columns_named_keeps_keys_first_and_table_order(spark):
    df = spark.createDataFrame([(1, 2, 3, 4, 5, 6)],
                               "objectid int, key_rate int, months_num int, x int, s_shift3 int, label int")
    assert columns_named(df, ("key_rate",), ("months", "shift"), keep=("objectid", "label")) == \
        ["objectid", "label", "key_rate", "months_num", "s_shift3"]


def test_first_groups_are_the_smallest_keys_with_all_rows(spark, small_dir):
    pan = read_table(spark, small_dir, "sales_panel")
    got = first_groups(pan, "objectid", 4)
    want_ids = sorted(r.objectid for r in pan.select("objectid").distinct().collect())[:4]
    assert sorted(r.objectid for r in got.select("objectid").distinct().collect()) == want_ids
    assert got.count() == pan.filter(F.col("objectid").isin(want_ids)).count()


def test_rate_filter_with_pattern_and_name_list(spark):
    # Made-up daily quotes of three series in two groups.
    d = dt.date(2015, 1, 5)
    ts = dt.datetime(2015, 2, 1)
    rows = [(d, "rate_a", "grp_one", 1.0, ts), (d, "rate_b", "grp_one", 2.0, ts), (d, "rate_c", "grp_one", 3.0, ts),
            (d, "other", "grp_two", 4.0, ts), (dt.date(2013, 5, 6), "rate_a", "grp_one", 9.0, ts)]
    q = spark.createDataFrame(rows, "date date, type_name_eng string, index_group_name string, value double, "
                                    "loaded_at timestamp")
    cfg = [{"index_group_name": "grp_one", "type_name_eng": ["rate_a", "rate_c"]}, {"index_group_name": "grp_t%"}]
    assert sorted(r.type_name_eng for r in filter_any_series(q, cfg).collect()) == ["other", "rate_a", "rate_a",
                                                                                    "rate_c"]
    wide = market_rate_matrix(q, cfg).collect()
    assert len(wide) == 1 and wide[0].asDict() == {"report_date": dt.date(2015, 1, 31), "other": 4.0,
                                                   "rate_a": 1.0, "rate_c": 3.0}
