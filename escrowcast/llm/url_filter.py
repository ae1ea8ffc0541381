"""Verdicts on URLs by lists of sites and of words in host names.

Listed sites are canonical: a host in lower case and a path, without scheme,
query and fragment.  A site covers its host with all subdomains, and there the
one page of its path or, if the path is empty or ends in a slash, everything
below it.  A URL therefore has only a few forms under which it can be listed.
A blocked Bloom filter of the whole list, broadcast with a bounded size, drops
nearly all forms that are not listed; a hash join on the exact form removes
its false positives.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from escrowcast.sources.tables import read_table

# Host, path and verdict of sites; of those that cover a URL, the longest decides.
SITES = [("net", "/", "block"), ("example.net", "/en/", "allow"),
         ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]

# Words in host names of advertising, adult, gambling and spam sites.
UNWANTED_WORDS = ["adult", "ads", "bets", "betting", "casino", "escorts", "gambling", "pills", "poker", "porn", "sex",
                  "slots", "spam", "viagra", "warez", "xxx"]

WORDS_IN_BLOCK = 8  # of 64 bits; a listed form sets one bit in each
MAX_BLOCKS = 1 << 19  # 32 MB of bits; a longer list passes more false positives on to the join


def with_url_parts(pages: DataFrame) -> DataFrame:
    """Add ``host`` (A-Z in lower case) and ``path``; both are empty for null and for texts without ``://``."""
    place = F.expr("regexp_extract(if(contains(url, '://'), substring(url, locate('://', url) + 3), ''), '^[^?#]*', 0)")
    return (pages.withColumn("_place", F.coalesce(place, F.lit("")))
            .withColumn("host", F.translate(F.regexp_extract("_place", "^[^/]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                                            "abcdefghijklmnopqrstuvwxyz"))
            .withColumn("path", F.expr("substring(_place, length(host) + 1)")).drop("_place"))


def _forms(labels: int, slashes: int) -> Column:
    """All forms under which ``host`` and ``path`` can be listed.

    Listed hosts have at most ``labels`` labels and listed paths ``slashes``
    slashes.  A word of the host has a star in front, which no host holds.
    """
    return F.expr(f"""
        array_union(
            flatten(transform(
                sequence(1, least({labels}, size(split(host, '[.]')))),
                i -> transform(
                    array_append(transform(sequence(0, least({slashes}, length(path) - length(replace(path, '/')))),
                                           k -> if(k = 0, '', concat(substring_index(path, '/', k), '/'))), path),
                    start -> concat(substring_index(host, '.', -i), start)))),
            transform(split(host, '[.-]'), word -> concat('*', word)))""")


def _hashes(form: str, blocks: int) -> list[Column]:
    """The block of a form and the bit that it sets in each word of the block."""
    places = F.xxhash64(F.lit("bit"), form)
    bits = [F.call_function("shiftleft", F.lit(1).cast("long"),
                            F.shiftrightunsigned(places, 6 * i).bitwiseAND(63).cast("int")).alias(f"bit{i}")
            for i in range(WORDS_IN_BLOCK)]
    return [F.pmod(F.xxhash64(form), F.lit(blocks)).alias("block"), *bits]


def bloom_filter(listed: DataFrame, blocks: int) -> DataFrame:
    """A blocked Bloom filter of the column ``form``: at most ``blocks`` rows of ``word0``, ``word1`` and so on."""
    return listed.select(*_hashes("form", blocks)).groupBy("block").agg(
        *[F.bit_or(f"bit{i}").alias(f"word{i}") for i in range(WORDS_IN_BLOCK)])


def judge_urls(pages: DataFrame, sites: DataFrame, unwanted_words: Sequence[str] = (),
               max_blocks: int = MAX_BLOCKS) -> DataFrame:
    """Judge every row of ``pages`` (``page_id``, ``url``) by ``sites`` (``host``, ``path``, ``verdict``).

    Returns one row per input row: ``page_id``, ``host``, ``path``, ``rule``
    (host and path of the longest site that covers the URL, of equally long ones the greatest
    text, else null) and ``verdict``: that of the site; without one ``block`` if a word of the
    host is unwanted, else ``allow``.

    A null URL and one without ``://`` have an empty host and path, which no site covers.  Null
    ids and repeated rows are judged like others.  Sites with a null host or verdict are left out, a null
    path counts as empty, and of repeated sites the smallest verdict counts.  No rows give no rows; further
    columns are ignored.
    """
    spark = pages.sparkSession
    entries = (sites.where("host != '' AND verdict IS NOT NULL").withColumn("path", F.coalesce("path", F.lit("")))
               .groupBy("host", "path").agg(F.min("verdict").alias("verdict"))
               .withColumn("form", F.concat("host", "path")))
    size = entries.agg(F.count("*").alias("n"), F.max(F.size(F.split("host", "[.]"))).alias("labels"),
                       F.max(F.expr("length(path) - length(replace(path, '/'))")).alias("slashes")).first()
    words = spark.createDataFrame([(f"*{w}", (-1, None, "block")) for w in unwanted_words],
                                  "form string, entry struct<length: int, rule: string, verdict: string>")
    entry = F.struct(F.length("form").alias("length"), F.col("form").alias("rule"), "verdict").alias("entry")
    listed = entries.select("form", entry).unionByName(words)
    # 16 bits for each listed form, as long as the filter stays within its bound.
    blocks = min(max_blocks, 1 + (size.n + len(unwanted_words)) * 16 // (64 * WORDS_IN_BLOCK))
    judged = with_url_parts(pages.select("page_id", F.col("url").cast("string").alias("url")))
    # Pages of one host and path share a verdict, so each pair is looked up once.
    places = judged.where("host != ''").select("host", "path").distinct()
    forms = places.select("host", "path", F.explode(_forms(size.labels or 1, size.slashes or 0)).alias("form"))
    probes = forms.select("host", "path", "form", *_hashes("form", blocks))
    all_set = F.lit(True)
    for i in range(WORDS_IN_BLOCK):
        all_set &= F.col(f"word{i}").bitwiseAND(F.col(f"bit{i}")) != 0
    possible = probes.join(F.broadcast(bloom_filter(listed, blocks)), "block").where(all_set)
    found = (possible.select("host", "path", "form").join(listed, "form")
             .groupBy("host", "path").agg(F.max("entry").alias("entry")))
    return (judged.join(found, ["host", "path"], "left")
            .select("page_id", "host", "path", "entry.rule",
                    F.coalesce("entry.verdict", F.lit("allow")).alias("verdict")))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts on the URLs of all pages."""
    sites = spark.createDataFrame(SITES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, data_dir, "pages"), sites, UNWANTED_WORDS)


# The same verdicts for DuckDB.
PAGE_VERDICTS_SQL = f"""
    WITH places AS (
        SELECT page_id, CASE WHEN contains(url, '://') THEN regexp_extract(url[strpos(url, '://') + 3:], '^[^?#]*')
                             ELSE '' END AS place FROM pages),
    parts AS (
        SELECT page_id, translate(regexp_extract(place, '^[^/]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                  'abcdefghijklmnopqrstuvwxyz') AS host,
               place[length(regexp_extract(place, '^[^/]*')) + 1:] AS path FROM places),
    sites(site, start, verdict) AS (VALUES {', '.join(map(str, SITES))})
    SELECT page_id, host, path, max_by(site || start, length(site || start)) AS rule,
           coalesce(max_by(verdict, length(site || start)),
                    CASE WHEN list_has_any(regexp_split_to_array(host, '[.-]'), {UNWANTED_WORDS}) THEN 'block'
                         ELSE 'allow' END) AS verdict
    FROM parts LEFT JOIN sites ON ends_with('.' || host, '.' || site) AND starts_with(path, start)
    GROUP BY page_id, host, path"""
