"""Verdicts on URLs against a plain search through all listed sites."""

from __future__ import annotations

import re

import duckdb
import pytest

from escrowcast.llm import url_filter

# Made-up URLs and sites, with odd ones among them.
URLS = [None, "", "no url", "://", "http://", "http://A.Example.NET/en/x", "http://a.example.net/EN/x",
        "HTTP://example.net", "https://example.net?x=/en/", "https://net/", "https://subnet/x", "http://x.org/fr/",
        "http://x.org/fr", "http://org/fr/a#b", "ftp://www.example.com/de/a?b", "http://example.com.evil/de/",
        "http://cheap-pills.test/", "http://pills.net/a", "http://spamnet.test/http://example.net/en/", "http://a..net//",
        "http://news.test/page.html", "http://news.test/page.html5", "http://x.news.test/deep/er/one?a",
        "http://news.test:80/page.html", "x\ny://b.net/\n?", "http://" + "a." * 3_000 + "net/b",
        "http://net/" + "a/" * 3_000]
SITES = [*url_filter.SITES, ("news.test", "/page.html", "block"), ("news.test", "/deep/er/", "block"),
         ("test", None, "allow"), (None, "/", "block"), ("", "/", "block"), ("news.test", "", None),
         ("pills.net", "/", "block"), ("pills.net", "/", "allow")]


def plain_verdict(url, sites, words):
    place = re.match("[^?#]*", url.split("://", 1)[1])[0] if url and "://" in url else ""
    host = re.sub("[A-Z]", lambda m: m[0].lower(), place.split("/")[0])
    path = place[len(host):]
    fitting = []
    for site, start, verdict in sites:
        start = start or ""
        below = path.startswith(start) if start in ("", "/") or start.endswith("/") else path == start
        if site and verdict and f".{host}".endswith(f".{site}") and below:
            fitting.append((len(site + start), site + start, verdict))
    if fitting:
        longest = max(fitting)[:2]
        return host, path, longest[1], min(v for *rule, v in fitting if tuple(rule) == longest)
    return host, path, None, "block" if set(re.split("[.-]", host)) & set(words) else "allow"


@pytest.mark.parametrize("blocks", [1, url_filter.MAX_BLOCKS])
def test_verdicts_match_a_plain_search(spark, blocks):
    rows = [*enumerate(URLS), (3, "://"), (None, "http://x.net/")]
    pages = (spark.createDataFrame(rows, "page_id long, url string")
             .selectExpr("*", "'h' AS host", "'r' AS rule", "1 AS form"))
    sites = spark.createDataFrame(SITES, "host string, path string, verdict string")
    found = url_filter.judge_urls(pages, sites, url_filter.UNWANTED_WORDS, max_blocks=blocks)
    key = lambda r: tuple((x is not None, x) for x in r)
    want = [(i, *plain_verdict(u, SITES, url_filter.UNWANTED_WORDS)) for i, u in rows]
    assert sorted(map(tuple, found.collect()), key=key) == sorted(want, key=key)
    assert url_filter.judge_urls(pages.limit(0), sites).count() == 0
    assert {r.verdict for r in url_filter.judge_urls(pages, sites.limit(0)).collect()} == {"allow"}


def test_filter_drops_nearly_all_forms_that_are_not_listed(spark):
    listed = spark.range(20_000).selectExpr("concat('a', id) AS form")
    others = spark.range(20_000).selectExpr("concat('b', id) AS form")
    blocks = 20_000 * 16 // 512
    bits = url_filter.bloom_filter(listed, blocks)
    passed = " AND ".join(f"word{i} & bit{i} != 0" for i in range(url_filter.WORDS_IN_BLOCK))
    hits = lambda forms: forms.select(*url_filter._hashes("form", blocks)).join(bits, "block").where(passed).count()
    assert hits(listed) == 20_000
    assert hits(others) < 200


def test_verdicts_on_all_pages_match_sql(spark, sf_dir):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW pages AS SELECT * FROM read_parquet('{sf_dir}/pages.parquet')")
    found = url_filter.page_verdicts(spark, sf_dir)
    want = con.execute(f"SELECT {', '.join(found.columns)} FROM ({url_filter.PAGE_VERDICTS_SQL})").fetchall()
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, want))
    assert {v for *_, v in want} == {"allow", "block"}
