"""Jobs whose result SQL cannot state exactly: checked against a brute-force
definition, a stated error bound, or held-out accuracy."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
from escrowcast.plans import accounts, market, profiling
from escrowcast.sources.tables import read_account_report_csv, read_table


# ---- exact k-nearest listings ----------------------------------------------

def _knn_rows(df):
    return sorted((r.objectid, r.year, r.quarter, r.listing_id, round(r.dist, 6), r.dist_rank) for r in df.collect())


# ---- approximate aggregates within their stated bounds ----------------------

def test_listing_quartiles_within_rank_error(spark, sf_dir):
    got = {(r.lat_cell, r.lng_cell, r.year, r.quarter): r
           for r in market.listing_price_quartiles_approx(spark, sf_dir).collect()}
    exact = duckdb.sql(f"""
        SELECT CAST(floor(lat) AS INT) AS a, CAST(floor(lng) AS INT) AS b, year(creationdate) AS y,
               quarter(creationdate) AS q, list(offer_price_sqm_amt ORDER BY offer_price_sqm_amt) AS v
        FROM read_parquet('{sf_dir}/market_listings.parquet')
        WHERE offer_price_sqm_amt IS NOT NULL AND lat IS NOT NULL AND lng IS NOT NULL GROUP BY ALL""").fetchall()
    assert len(got) == len(exact)
    for a, b, y, q, v in exact:
        row = got[(a, b, y, q)]
        n = len(v)
        assert row.n == n
        for p, val in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            lo = min(n, max(1, math.floor(math.ceil(p * n) - 0.01 * n)))
            hi = min(n, max(1, math.ceil(math.ceil(p * n) + 0.01 * n)))
            assert v[lo - 1] <= val <= v[hi - 1], (a, b, y, q, p, val, v[lo - 1], v[hi - 1])


def test_approx_accounts_per_month_within_five_percent(spark, sf_dir):
    got = {r.report_date: r for r in accounts.approx_accounts_per_month(spark, sf_dir).collect()}
    exact = duckdb.sql(f"""
        SELECT CAST(last_day(opened) AS DATE), count(DISTINCT account_no), count(DISTINCT permit_no)
        FROM read_parquet('{sf_dir}/escrow_accounts.parquet')
        WHERE opened IS NOT NULL AND trim(account_no) <> 'Номер счета эскроу' GROUP BY ALL""").fetchall()
    assert set(got) == {m for m, _, _ in exact}
    for month, n_acc, n_txt in exact:
        assert abs(got[month].n_accounts - n_acc) <= 0.05 * n_acc
        assert abs(got[month].n_permit_texts - n_txt) <= 0.05 * max(n_txt, 1)


# ---- address parts -----------------------------------------------------------

def test_address_parts_on_made_up_rows(spark):
    # Made-up addresses in the spelling of the bank report.
    rows = [("1", "г. Москва, ул. Ленина ", "д. 12а, корп. 2"),
            ("2", "г. Казань,  пр-кт  Победы", "д. 7, стр. 3"),
            ("3", "пос. Лесной, ш. Киевское", "15"),
            ("4", "Москва", "корп. 4")]
    df = spark.createDataFrame(rows, "account_no string, address string, building_no string")
    got = {r.account_no: r for r in accounts.address_parts(df).collect()}
    assert (got["1"].locality, got["1"].street, got["1"].house, got["1"].korpus) == ("Москва", "Ленина", "12а", "2")
    assert (got["2"].locality, got["2"].street, got["2"].house, got["2"].structure) == ("Казань", "Победы", "7", "3")
    assert (got["3"].locality, got["3"].street, got["3"].house) == ("Лесной", "Киевское", "15")
    assert got["4"].street is None and got["4"].house is None and got["4"].korpus == "4"


# ---- repeatable sample of whole objects --------------------------------------


# ---- models: held-out accuracy and importances --------------------------------


# ---- recursive share forecast laws -------------------------------------------


# ---- distance hook of the nearest-listing join --------------------------------


# ---- delimited account report: exact round trip --------------------------------

def test_account_report_csv_round_trip(spark, small_dir):
    src = read_table(spark, small_dir, "escrow_accounts")
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "report_csv")
    # Written without trimming: addresses keep their trailing blanks, as in the bank's export.
    (src.write.option("header", True).option("quote", '"').option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(out))
    back = read_account_report_csv(spark, out)
    cols = src.columns
    assert back.columns == cols
    assert back.exceptAll(src.select(*cols)).count() == 0
    assert src.select(*cols).exceptAll(back).count() == 0


# ---- price slips in listings -------------------------------------------------------

def test_price_slips_found_exactly_on_made_up_listings(spark):
    # Made-up listings: one busy cell-quarter with prices around 150,000 and
    # three slipped prices, one repeated row, and a quiet cell judged by the median of all listings.
    day = dt.date(2022, 5, 10)
    rows = [(i, day, 55.5, 37.5, 40.0, 150_000.0 + 1_000.0 * (i % 7)) for i in range(1, 31)]
    rows += [(101, day, 55.6, 37.4, 40.0, 1_510.0), (102, day, 55.6, 37.4, 40.0, 1_520_000.0),
             (103, day, 55.6, 37.4, 40.0, 15_300_000.0), (103, day, 55.6, 37.4, 40.0, 15_300_000.0),
             (104, day, 55.6, 37.4, 40.0, 450_000.0)]
    rows += [(200 + i, day, 60.5, 30.5, 40.0, 1_500.0 if i == 0 else 150_000.0) for i in range(5)]
    df = spark.createDataFrame(rows, "listing_id long, creationdate date, lat double, lng double, "
                                     "total_area_part double, offer_price_sqm_amt double")
    got = {r.listing_id: (r.factor, round(r.corrected_price, 6)) for r in market.price_slips(df).collect()}
    assert got == {101: (0.01, 151_000.0), 102: (10.0, 152_000.0), 103: (100.0, 153_000.0), 200: (0.01, 150_000.0)}


# ---- swapped object coordinates -------------------------------------------------

def _swapped_brute_force(rows, margin=1.0):
    by_obj = {}
    for oid, lat, lng in rows:
        if lat is None or lng is None:
            continue
        side = 1 if lat > lng + margin else (-1 if lng > lat + margin else 0)
        by_obj.setdefault(oid, []).append((lat, lng, side))
    out = {}
    for oid, snaps in by_obj.items():
        up = sum(1 for s in snaps if s[2] == 1)
        down = sum(1 for s in snaps if s[2] == -1)
        if up == down:
            continue
        minority = -1 if up > down else 1
        for lat, lng, side in snaps:
            if side == minority:
                out[(oid, lat, lng)] = out.get((oid, lat, lng), 0) + 1
    return out


def test_swapped_coordinates_equal_brute_force(spark, small_dir):
    folder = os.path.join(os.path.dirname(small_dir), "odd")
    rows = duckdb.sql(f"SELECT objectid, latitude, longitude FROM read_parquet('{folder}/build_objects.parquet')"
                      ).fetchall()
    got = {(r.objectid, r.latitude, r.longitude): r.n_rows
           for r in profiling.swapped_coordinates(read_table(spark, folder, "build_objects")).collect()}
    assert got == _swapped_brute_force(rows)


def test_swapped_coordinates_on_made_up_snapshots(spark):
    # Made-up snapshots: object 1 has one swapped row among three, object 2 a
    # tie (left alone), object 3 a row within the margin beside a clear
    # majority (within-margin rows are never flagged).
    rows = [(1, 55.7, 37.6), (1, 55.71, 37.61), (1, 37.6, 55.7), (2, 55.0, 37.0), (2, 37.0, 55.0),
            (3, 50.0, 49.5), (3, 48.0, 60.0), (3, 49.0, 60.0)]
    df = spark.createDataFrame(rows, "objectid long, latitude double, longitude double")
    got = [(r.objectid, r.repaired_latitude, r.repaired_longitude) for r in profiling.swapped_coordinates(df).collect()]
    assert got == [(1, 55.7, 37.6)]
