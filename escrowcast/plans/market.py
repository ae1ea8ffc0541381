"""Local market prices from flat listings near each object.

Listings are de-duplicated, the k nearest listings of each object and
quarter are found without an all-pairs join (see operators.knn), each
listing is weighted by its distance relative to the spread of distances
around the object, and the weighted mean price per square metre is merged
into the stored monthly price panel as a new version.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from escrowcast.functions.geo import GEODESIC_SLACK, geodesic_m, haversine_m
from escrowcast.operators.aggregates import argmin_row, mode_of
from escrowcast.operators.joins import broadcast_if_small
from escrowcast.operators.knn import nearest_listings as knn_join
from escrowcast.sources.store import result_table
from escrowcast.sources.tables import read_table

DEFAULT_K = 50
LISTING_COLUMNS = ["listing_id", "creationdate", "lat", "lng", "total_area_part", "offer_price_sqm_amt"]


def dedupe_listings(listings: DataFrame) -> DataFrame:
    """One row per listing_id: the smallest (creationdate, price, area) row, nulls first."""
    return argmin_row(listings, ["listing_id"],
                      [F.col("creationdate"), F.col("offer_price_sqm_amt"), F.col("total_area_part")],
                      LISTING_COLUMNS, [F.count(F.lit(1)).alias("n_copies")])


def object_quarters(panel: DataFrame) -> DataFrame:
    """One row per object and quarter with its modal coordinates (nulls dropped)."""
    d = panel.select("objectid", F.year("report_date").alias("year"), F.quarter("report_date").alias("quarter"),
                     "latitude", "longitude")
    g = d.groupBy("objectid", "year", "quarter").agg(mode_of("latitude").alias("lat"),
                                                      mode_of("longitude").alias("lng"))
    return g.filter(F.col("lat").isNotNull() & F.col("lng").isNotNull())


def usable_listings(listings: DataFrame) -> DataFrame:
    """Distinct listings with coordinates and price, tagged with their quarter."""
    d = listings.distinct().filter(F.col("lat").isNotNull() & F.col("lng").isNotNull()
                                   & F.col("offer_price_sqm_amt").isNotNull())
    return d.select("listing_id", F.year("creationdate").alias("year"), F.quarter("creationdate").alias("quarter"),
                    "lat", "lng", "total_area_part", "offer_price_sqm_amt")


def find_nearest(panel: DataFrame, listings: DataFrame, k: int = DEFAULT_K, distance=haversine_m,
                 guard_slack: float = 0.0) -> DataFrame:
    """k nearest listings per object-quarter; ``distance`` may replace the haversine metres."""
    return knn_join(object_quarters(panel), usable_listings(listings), k,
                    listing_cols=("total_area_part", "offer_price_sqm_amt"), distance=distance,
                    guard_slack=guard_slack)


def distance_weights(pairs: DataFrame) -> DataFrame:
    """weight = 1 / ((dist - m)/s + 1) per object-quarter.

    m is the least distance, s the sample standard deviation of distances up
    to the upper fence q3 + 1.5 IQR.  s null (one distance) gives 1; s = 0
    gives 1 at m and 0 elsewhere.
    """
    w = Window.partitionBy("objectid", "year", "quarter")
    q = F.percentile(F.col("dist"), F.array(F.lit(0.25), F.lit(0.75))).over(w)
    d = pairs.withColumn("_q", q)
    hi = F.col("_q")[1] + 1.5 * (F.col("_q")[1] - F.col("_q")[0])
    d = (d.withColumn("_s", F.stddev_samp(F.when(F.col("dist") <= hi, F.col("dist"))).over(w))
          .withColumn("_m", F.min("dist").over(w)))
    weight = (F.when(F.col("_s").isNull(), F.lit(1.0))
               .when(F.col("_s") == 0, F.when(F.col("dist") == F.col("_m"), F.lit(1.0)).otherwise(F.lit(0.0)))
               .otherwise(F.lit(1.0) / ((F.col("dist") - F.col("_m")) / F.col("_s") + 1.0)))
    return d.withColumn("weight", weight).drop("_q", "_s", "_m")


def weighted_prices(weighted: DataFrame) -> DataFrame:
    aw = F.col("total_area_part") * F.col("weight")
    return weighted.groupBy("objectid", "year", "quarter").agg(
        F.try_divide(F.sum(aw * F.col("offer_price_sqm_amt")), F.sum(aw)).alias("_mp"),
        F.sum(aw).alias("_den"),
        F.count(F.lit(1)).alias("n_listings")).select(
        "objectid", "year", "quarter",
        F.when(F.col("_den") != 0, F.col("_mp")).alias("mean_price"), "n_listings")


def compare_distances(panel: DataFrame, listings: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Local prices by distances on the earth's ellipsoid beside those by the sphere.

    ``n_new`` counts listings that are among the nearest only on the ellipsoid.
    Latitudes beyond the poles have no place on it and are left out there.
    """
    place = ["objectid", "year", "quarter"]
    on_earth = lambda d, latitude: d.where(F.col(latitude).isNull() | (F.abs(latitude) <= 90))
    sphere = find_nearest(panel, listings, k)
    pairs = knn_join(on_earth(object_quarters(panel), "lat"), on_earth(usable_listings(listings), "lat"), k,
                     listing_cols=("total_area_part", "offer_price_sqm_amt"), distance=geodesic_m,
                     guard_slack=GEODESIC_SLACK)
    also = sphere.select(*place, "listing_id").distinct().withColumn("_also", F.lit(True))
    news = pairs.join(also, [*place, "listing_id"], "left").groupBy(*place).agg(
        F.count(F.when(F.col("_also").isNull(), 1)).alias("n_new"), F.min("dist").alias("nearest_dist"))
    by_sphere = weighted_prices(distance_weights(sphere)).select(*place, F.col("mean_price").alias("price_sphere"))
    return (weighted_prices(distance_weights(pairs)).withColumnRenamed("mean_price", "price_geodesic")
            .join(news, place).join(by_sphere, place, "left")
            .select(*place, "price_geodesic", "price_sphere", "n_listings", "n_new", "nearest_dist"))


def stored_price_panel(panel: DataFrame) -> DataFrame:
    """First version of the price panel: the sales panel by quarter, no coordinates."""
    return panel.select("objectid", "report_date", F.year("report_date").alias("year"),
                        F.quarter("report_date").alias("quarter"), "s_share", "mean_price_per_metr",
                        "escrow_volume")


def with_new_months(stored: DataFrame, panel: DataFrame) -> DataFrame:
    """The stored price panel and the rows of objects and months it does not hold yet."""
    kept = stored.where("report_date IS NOT NULL").select(panel.columns)
    return kept.unionByName(panel.join(kept.select("objectid", "report_date"), ["objectid", "report_date"], "left_anti"))


def merge_local_prices(price_panel: DataFrame, local: DataFrame) -> DataFrame:
    """Full outer merge on (objectid, year, quarter); object-quarters without
    panel rows come out once with a null report_date."""
    base = price_panel.filter(F.col("report_date").isNotNull()).drop("mean_price")
    return base.join(local.select("objectid", "year", "quarter", "mean_price"),
                     ["objectid", "year", "quarter"], "full").select(
        "objectid", "report_date", "year", "quarter", "s_share", "mean_price_per_metr", "escrow_volume",
        "mean_price")


def price_quartiles_by_cell(listings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p25/p50/p75 of price per whole-degree cell and quarter.

    ``percentile_approx`` keeps a bounded summary per group (rank error about
    n/accuracy) and merges partial summaries map-side, so a dense city cell
    is never one task holding all its rows.
    """
    d = listings.filter(F.col("offer_price_sqm_amt").isNotNull() & F.col("lat").isNotNull()
                        & F.col("lng").isNotNull())
    g = d.groupBy(F.floor("lat").cast("int").alias("lat_cell"), F.floor("lng").cast("int").alias("lng_cell"),
                  F.year("creationdate").alias("year"), F.quarter("creationdate").alias("quarter")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("offer_price_sqm_amt", [0.25, 0.5, 0.75], accuracy).alias("_p"))
    return g.select("lat_cell", "lng_cell", "year", "quarter", "n",
                    F.col("_p")[0].alias("p25"), F.col("_p")[1].alias("p50"), F.col("_p")[2].alias("p75"))


# Typing slips of a price per square metre: the factor the true price was
# multiplied by.
PRICE_SLIP_FACTORS = (0.01, 10.0, 100.0)

# Most cell-quarter medians sent to every executor; past it the join shuffles.
CELL_STATS_BROADCAST_ROWS = 2_000_000


def price_slips(listings: DataFrame, min_listings: int = 20, tolerance: float = 0.35,
                accuracy: int = 10000) -> DataFrame:
    """Listings whose price looks like a typing slip, with the corrected price.

    Listings (exact repeats once, with price and coordinates) are grouped by
    whole-degree cell and quarter, as in the market overview.  A listing is
    flagged when the ratio of its price to the approximate median of its
    cell-quarter lies within a factor of 10**tolerance of one of
    PRICE_SLIP_FACTORS.  A cell-quarter with fewer than ``min_listings``
    listings is judged by the median of its cell over all quarters, and if
    that has too few as well, by the median of all listings; ``n_cell`` counts
    the listings behind the median.  The median is a bounded
    ``percentile_approx`` summary merged map-side, so a dense city cell never
    lands in one task.
    """
    d = (listings.distinct()
         .filter(F.col("offer_price_sqm_amt").isNotNull() & F.col("lat").isNotNull() & F.col("lng").isNotNull())
         .select("listing_id", "creationdate", "offer_price_sqm_amt",
                 F.floor("lat").cast("int").alias("lat_cell"), F.floor("lng").cast("int").alias("lng_cell"),
                 F.year("creationdate").alias("year"), F.quarter("creationdate").alias("quarter")))
    cell = ["lat_cell", "lng_cell", "year", "quarter"]
    summary = F.struct(F.count(F.lit(1)).alias("n"), F.percentile_approx("offer_price_sqm_amt", 0.5, accuracy).alias("median"))
    by_quarter = d.groupBy(*cell).agg(summary.alias("_quarter"))
    by_cell = d.groupBy("lat_cell", "lng_cell").agg(summary.alias("_cell"))
    everywhere = d.agg(summary.alias("_all"))   # one row
    enough = [F.when(F.col(c)["n"] >= min_listings, F.col(c)) for c in ("_quarter", "_cell")]
    stats = (by_quarter.join(by_cell, ["lat_cell", "lng_cell"]).crossJoin(F.broadcast(everywhere))
             .withColumn("_used", F.coalesce(*enough, "_all"))
             .select(*cell, F.col("_used.n").alias("n_cell"), F.col("_used.median").alias("cell_median"))
             .where("cell_median > 0"))
    j = d.join(broadcast_if_small(stats, CELL_STATS_BROADCAST_ROWS), cell).withColumn(
        "ratio", F.col("offer_price_sqm_amt") / F.col("cell_median"))
    lr = F.log10(F.col("ratio"))
    factor = F.lit(None).cast("double")
    for f in PRICE_SLIP_FACTORS:
        factor = F.when((F.col("ratio") > 0) & (F.abs(lr - F.lit(math.log10(f))) < tolerance), F.lit(f)).otherwise(factor)
    return (j.withColumn("factor", factor).filter(F.col("factor").isNotNull())
            .select("listing_id", "creationdate", *cell, "offer_price_sqm_amt", "cell_median", "n_cell", "ratio",
                    "factor", (F.col("offer_price_sqm_amt") / F.col("factor")).alias("corrected_price")))


def without_slips(listings: DataFrame) -> DataFrame:
    """The listings with the corrected price where it looks like a typing slip."""
    slips = price_slips(listings).select("listing_id", "offer_price_sqm_amt", "corrected_price").distinct()
    price = F.coalesce("corrected_price", "offer_price_sqm_amt").alias("offer_price_sqm_amt")
    return listings.join(slips, ["listing_id", "offer_price_sqm_amt"], "left").select(
        *[price if c == "offer_price_sqm_amt" else c for c in listings.columns])


def repair_coordinates(listings: dict[str, DataFrame]) -> DataFrame:
    """Listings of all sources, with latitude and longitude exchanged where they were typed in the wrong order.

    A listing votes for the whole-degree cell of its coordinates as delivered.
    It is swapped if the cell of the exchanged pair has more votes than its own.
    """
    all_sources = reduce(DataFrame.unionByName, [
        d.select(F.lit(source).alias("source"), *LISTING_COLUMNS).dropDuplicates(["listing_id"])
        for source, d in listings.items()])
    lat, lng = F.col("lat"), F.col("lng")
    located = F.coalesce((lat != 0) | (lng != 0), F.lit(False)) & lat.isNotNull() & lng.isNotNull()
    d = all_sources.withColumns({"_i": F.when(located, F.floor(lat)), "_j": F.when(located, F.floor(lng))})
    votes = d.where("_i IS NOT NULL").groupBy("_i", "_j").agg(F.count(F.lit(1)).alias("_own"))
    exchanged = votes.select(F.col("_i").alias("_j"), F.col("_j").alias("_i"), F.col("_own").alias("_other"))
    swapped = F.coalesce((F.abs(lat - lng) > 1) & (F.col("_other") > F.col("_own")), F.lit(False))
    return (d.join(votes, ["_i", "_j"], "left").join(exchanged, ["_i", "_j"], "left").withColumn("swapped", swapped)
            .select("source", "listing_id", "creationdate", F.when(F.col("swapped"), lng).otherwise(lat).alias("lat"),
                    F.when(F.col("swapped"), lat).otherwise(lng).alias("lng"), "total_area_part", "offer_price_sqm_amt",
                    "swapped"))


# ---- jobs over a data folder ------------------------------------------------

def _inputs(spark, data_dir):
    return read_table(spark, data_dir, "sales_panel"), read_table(spark, data_dir, "market_listings")


def listing_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe_listings(read_table(spark, data_dir, "market_listings"))


def nearest_listings(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    panel, listings = _inputs(spark, data_dir)
    return find_nearest(panel, listings, k)


def listing_distance_weights(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    panel, listings = _inputs(spark, data_dir)
    return distance_weights(find_nearest(panel, listings, k)).select(
        "objectid", "year", "quarter", "listing_id", "dist", "weight")


def local_prices(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    panel, listings = _inputs(spark, data_dir)
    return weighted_prices(distance_weights(find_nearest(panel, listings, k)))


def corrected_local_prices(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Local prices with typing slips of the listings put right, for models to learn from."""
    panel, listings = _inputs(spark, data_dir)
    return weighted_prices(distance_weights(find_nearest(panel, without_slips(listings), k)))


def local_price_geodesic(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    panel, listings = _inputs(spark, data_dir)
    return compare_distances(panel, listings, k)


def local_market_price(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Write the local price table and return it."""
    return result_table(spark, data_dir, "local_market_price").write_and_read(local_prices(spark, data_dir, k))


def price_panel_update(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Merge fresh local prices into the stored price panel as a new version.

    The new version is written beside the old one and published only after
    the write succeeded; readers of the old version are never disturbed.
    """
    store = result_table(spark, data_dir, "price_panel")
    current = stored_price_panel(read_table(spark, data_dir, "sales_panel"))
    if store.latest_path() is not None:
        current = with_new_months(store.read(), current)
    return store.write_and_read(merge_local_prices(current, local_prices(spark, data_dir, k)))


def listing_coordinate_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    return repair_coordinates({"market": read_table(spark, data_dir, "market_listings"),
                               "agency": read_table(spark, data_dir, "agency_listings")})


def listing_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_slips(read_table(spark, data_dir, "market_listings"))


def listing_price_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_quartiles_by_cell(read_table(spark, data_dir, "market_listings"))


# ---- SQL definitions (DuckDB, tables as views under their names) -----------
# The nearest listings are ranked over ALL pairs of a quarter here: the
# definition the pruned join must equal.

def _haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    sp = f"sin((radians({lat2}) - radians({lat1})) / 2)"
    sl = f"sin((radians({lon2}) - radians({lon1})) / 2)"
    a = f"{sp} * {sp} + cos(radians({lat1})) * cos(radians({lat2})) * ({sl} * {sl})"
    return f"{2 * 6372795.0} * asin(sqrt(least(1.0, {a})))"


LISTING_DEDUPE_SQL = """
SELECT listing_id, creationdate, lat, lng, total_area_part, offer_price_sqm_amt, n_copies FROM (
  SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY creationdate NULLS FIRST,
         offer_price_sqm_amt NULLS FIRST, total_area_part NULLS FIRST, lat NULLS FIRST, lng NULLS FIRST) AS rn,
         count(*) OVER (PARTITION BY listing_id) AS n_copies
  FROM market_listings) WHERE rn = 1
"""

NEAREST_PRICE_CTES_SQL = f"""
pq AS (SELECT objectid, CAST(year(report_date) AS INT) AS year, CAST(quarter(report_date) AS INT) AS quarter,
              latitude, longitude FROM sales_panel),
la AS (SELECT objectid, year, quarter, first(latitude ORDER BY n DESC, latitude) AS lat
       FROM (SELECT objectid, year, quarter, latitude, count(*) AS n FROM pq WHERE latitude IS NOT NULL GROUP BY ALL)
       GROUP BY ALL),
lo AS (SELECT objectid, year, quarter, first(longitude ORDER BY n DESC, longitude) AS lng
       FROM (SELECT objectid, year, quarter, longitude, count(*) AS n FROM pq WHERE longitude IS NOT NULL GROUP BY ALL)
       GROUP BY ALL),
oq AS (SELECT la.objectid, la.year, la.quarter, la.lat, lo.lng FROM la JOIN lo USING (objectid, year, quarter)),
l AS (SELECT listing_id, CAST(year(creationdate) AS INT) AS year, CAST(quarter(creationdate) AS INT) AS quarter,
             lat, lng, total_area_part, offer_price_sqm_amt
      FROM (SELECT DISTINCT * FROM market_listings)
      WHERE lat IS NOT NULL AND lng IS NOT NULL AND offer_price_sqm_amt IS NOT NULL),
pr AS (SELECT o.objectid, o.year, o.quarter, l.listing_id, {_haversine_sql('o.lat', 'o.lng', 'l.lat', 'l.lng')} AS dist,
              l.total_area_part, l.offer_price_sqm_amt
       FROM oq o JOIN l ON o.year = l.year AND o.quarter = l.quarter),
nl AS (SELECT * FROM (SELECT *, CAST(dense_rank() OVER (PARTITION BY objectid, year, quarter ORDER BY dist) AS INT)
                             AS dist_rank FROM pr) WHERE dist_rank <= {DEFAULT_K}),
st AS (SELECT objectid, year, quarter, quantile_cont(dist, 0.25) AS q1, quantile_cont(dist, 0.75) AS q3,
              min(dist) AS m FROM nl GROUP BY ALL),
sd AS (SELECT nl.objectid, nl.year, nl.quarter, stddev_samp(dist) FILTER (WHERE dist <= q3 + 1.5 * (q3 - q1)) AS s, any_value(m) AS m
       FROM nl JOIN st USING (objectid, year, quarter) GROUP BY ALL),
wt AS (SELECT nl.*, CASE WHEN s IS NULL THEN 1.0 WHEN s = 0 THEN CASE WHEN dist = m THEN 1.0 ELSE 0.0 END
                         ELSE 1.0 / ((dist - m) / s + 1.0) END AS weight
       FROM nl JOIN sd USING (objectid, year, quarter)),
lp AS (SELECT objectid, year, quarter,
              CASE WHEN sum(total_area_part * weight) <> 0
                   THEN sum(total_area_part * weight * offer_price_sqm_amt) / sum(total_area_part * weight) END AS mean_price,
              count(*) AS n_listings
       FROM wt GROUP BY ALL),
pp AS (SELECT objectid, report_date, year, quarter, s_share, mean_price_per_metr, escrow_volume, lp.mean_price
       FROM (SELECT objectid, report_date, CAST(year(report_date) AS INT) AS year,
                    CAST(quarter(report_date) AS INT) AS quarter, s_share, mean_price_per_metr, escrow_volume
             FROM sales_panel) p
       FULL OUTER JOIN lp USING (objectid, year, quarter))
"""

NEAREST_LISTINGS_SQL = f"""WITH {NEAREST_PRICE_CTES_SQL}
SELECT objectid, year, quarter, listing_id, dist, dist_rank, total_area_part, offer_price_sqm_amt FROM nl"""

LISTING_DISTANCE_WEIGHTS_SQL = f"""WITH {NEAREST_PRICE_CTES_SQL}
SELECT objectid, year, quarter, listing_id, dist, weight FROM wt"""

LOCAL_MARKET_PRICE_SQL = f"WITH {NEAREST_PRICE_CTES_SQL} SELECT * FROM lp"

PRICE_PANEL_UPDATE_SQL = f"WITH {NEAREST_PRICE_CTES_SQL} SELECT * FROM pp"

LISTING_COORDINATE_REPAIR_SQL = """
WITH u AS (SELECT 'market' AS source, * FROM (SELECT DISTINCT * FROM market_listings) UNION ALL BY NAME
           SELECT 'agency' AS source, * FROM (SELECT DISTINCT * FROM agency_listings)),
v AS (SELECT floor(lat) AS i, floor(lng) AS j, count(*) AS n FROM u
      WHERE lat IS NOT NULL AND lng IS NOT NULL AND NOT (lat = 0 AND lng = 0) GROUP BY ALL),
s AS (SELECT u.*, coalesce(abs(lat - lng) > 1 AND NOT (lat = 0 AND lng = 0) AND b.n > a.n, false) AS swapped
      FROM u LEFT JOIN v a ON a.i = floor(lat) AND a.j = floor(lng) LEFT JOIN v b ON b.i = floor(lng) AND b.j = floor(lat))
SELECT source, listing_id, creationdate, CASE WHEN swapped THEN lng ELSE lat END AS lat,
       CASE WHEN swapped THEN lat ELSE lng END AS lng, total_area_part, offer_price_sqm_amt, swapped FROM s
"""
