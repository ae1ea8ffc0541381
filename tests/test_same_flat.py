"""Groups of listings against the links between all pairs."""

from __future__ import annotations

import math
import random

import pytest

from escrowcast.plans import same_flat
from escrowcast.plans.market import repair_coordinates


def _metres(a, b):
    (p1, l1), (p2, l2) = (map(math.radians, x) for x in (a, b))
    h = math.sin((p2 - p1) / 2)**2 + math.cos(p1) * math.cos(p2) * math.sin((l2 - l1) / 2)**2
    return 2 * 6372795 * math.asin(math.sqrt(min(1, h)))


def plain_groups(rows):
    """The smallest key linked to each of the rows (key, lat, lng, area, price)."""
    flat = {r[0]: r[0] for r in rows}

    def root(k):
        while flat[k] != k:
            k = flat[k]
        return k
    by_area = {}
    for r in rows:
        if None not in r and r[3] > 0 and (r[1], r[2]) != (0, 0):
            by_area.setdefault(r[3], []).append(r)
    for group in by_area.values():
        for i, a in enumerate(group):
            for b in group[:i]:
                if abs(a[4] - b[4]) <= 0.03 * max(a[4], b[4]) and _metres(a[1:3], b[1:3]) <= 100:
                    low, high = sorted((root(a[0]), root(b[0])))
                    flat[high] = low
    return {k: root(k) for k in flat}


def _check(listings):
    rows = [(f"{r.source}:{r.listing_id}", r.lat, r.lng, r.total_area_part, r.offer_price_sqm_amt) for r in listings.collect()]
    want = plain_groups(rows)
    found = {f"{r.source}:{r.listing_id}": r for r in same_flat.group_flats(listings).collect()}
    assert {k: r.flat_id for k, r in found.items()} == want
    members = {}
    for key, flat in want.items():
        members.setdefault(flat, []).append(key)
    assert all((r.n_listings, r.n_sources) == (len(members[r.flat_id]), len({k.split(":")[0] for k in members[r.flat_id]}))
               for r in found.values())
    return members


def test_chains_copies_and_odd_places(spark):
    draw = random.Random(6)
    rows = []
    for at in ((55.75, 37.6), (65.0, 180.0), (89.9999, 10.0), (0.0, 0.0)):
        for _ in range(150):
            lat, lng = at[0] + draw.gauss(0, 0.0015), at[1] + draw.gauss(0, 0.0015)
            rows.append((lat, lng if lng <= 180 else lng - 360, draw.choice([40.0, 41.5]), 1e5 * 1.02**draw.randrange(12)))
    rows += [rows[3]] * 200 + [(0.0, 0.0, 40.0, 1e5)] * 2 + [(55.75, 37.6, 0.0, 1e5)] * 2
    rows += [(55.75, None, 40.0, 1e5), (55.75, 37.6, 40.0, None), (55.75, 37.6, 40.0, 0.0), (55.75, 37.6, 40.0, 0.0)]
    table = spark.createDataFrame([(draw.choice(["market", "agency"]), i, *r) for i, r in enumerate(rows)],
                                  "source string, listing_id long, lat double, lng double, total_area_part double, "
                                  "offer_price_sqm_amt double")
    sizes = sorted(map(len, _check(table).values()))
    assert sizes[-1] > 200 and sizes[0] == 1


@pytest.mark.parametrize("table", ["small_dir", "sf_dir"])
def test_groups_of_the_listing_tables(spark, request, table):
    folder = request.getfixturevalue(table)
    _check(repair_coordinates({s: spark.read.parquet(f"{folder}/{s}_listings.parquet") for s in ("market", "agency")}))
