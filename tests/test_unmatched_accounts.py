"""Similar permit numbers and named buildings against plain Python."""

from __future__ import annotations

import random

from escrowcast.plans import unmatched


def _one_digit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_related_keys_match_all_pairs(spark):
    draw = random.Random(2)
    keys = {"".join(draw.choice("01") for _ in range(draw.randrange(8, 16))) for _ in range(260)} | {"", "1" * 40}
    left, right = sorted(keys)[::2], sorted(keys)[1::3] + sorted(keys)[::4]
    table = lambda values: spark.createDataFrame([(k,) for k in set(values)], "key string")
    want = set()
    for a in set(left):
        for b in set(right):
            if min(len(a), len(b)) >= unmatched.LEAST_DIGITS:
                relation = "same" if a == b else "one_digit" if _one_digit(a, b) else "contained" if a in b or b in a else None
                if relation:
                    want.add((a, b, relation))
    found = [tuple(r) for r in unmatched.related_keys(table(left), table(right)).collect()]
    assert {r for *_, r in want} == set(unmatched.RELATIONS)
    assert len(found) == len(want) and set(found) == want


def test_candidates_of_mistyped_permits(spark):
    # Made-up permits and addresses.
    accounts = spark.createDataFrame(
        [("1", "RU50-501000-0012345-2020", 10.0, "b"), ("2", "RU50-501000-001234-2020", 5.0, "c"),
         ("3", "RU50-501000-001234-2020", None, "a"), ("4", None, None, "x"), ("5", "٣0501000001234529", 1.0, None)],
        "account_no string, permit_no string, contract_sum double, address string")
    objects = spark.createDataFrame([("50-501000-0012345-2020", "B"), ("50-501000-0012345-2020", "A"), ("305010000012345291", "C")],
                                    "number string, address_string string")
    rows = {(r.account_key, r.object_key): tuple(r)[2:] for r in unmatched.permit_candidates(accounts, objects).collect()}
    key = "5050100000123452020"
    assert rows == {(key, key): ("same", 1, 10.0, ["b"], ["A", "B"]),
                    ("505010000012342020", key): ("one_digit", 2, 5.0, ["a", "c"], ["A", "B"]),
                    ("", None): (None, 1, None, ["x"], None),
                    ("30501000001234529", "305010000012345291"): ("one_digit", 1, 1.0, [], ["C"])}


def test_buildings_named_by_accounts(spark):
    # Made-up addresses.
    objects = spark.createDataFrame(
        [(1, "Лесогорье", "Вишнёвая", "12"), (1, "Лесогорье", "Новая", "3"), (2, "Лесогорье", "Садовая", "12"),
         (3, "Речинск", "Вишневая", "12а"), (4, "Речинск", "Большая  Садовая", "7"), (5, "Речинск", "Садовая", "7"),
         (6, "Речинск", None, "7"), (7, "Речинск", "--", "8")],
        "objectid long, address_locality_name string, address_street_name string, address_house string")
    accounts = spark.createDataFrame(
        [("a", "г. ЛЕСОГОРЬЕ, ул.  вишневая", "д. 12, корп. 2"), ("b", "г. Речинск, ул. Большая Садовая ", "7"),
         ("c", "Речинск Вишнёвая", "д. 12"), ("d", "г. Лесогорье, Вишнёвая-2", "13"), ("e", "г. Заречинск, Вишнёвая", "12"),
         ("f", "Речинск, --", "8"), ("g", "г. Лесогорье, Садоваяя", "12"), ("h", None, None)],
        "account_no string, address string, building_no string").selectExpr("*", "'p' AS permit_no", "1.0D AS contract_sum")
    found = {r.account_no: (r.objectid, r.n_candidates) for r in unmatched.address_matches(accounts, objects).collect()}
    assert found == {"a": (1, 1), "b": (None, 2), "c": (3, 1), "d": (None, 0), "e": (None, 0), "f": (7, 1), "g": (None, 0),
                     "h": (None, 0)}
