"""Grouping listings of all sources that look like offers of the same flat.

Listings are linked if they lie close together, have the same area and nearly
the same price; links chain.  Equal offers first become one.  Offers in a
small cube are all close to each other, so that the links between neighbours
in price connect them.  Offers in different cubes meet in a grid over place
and price whose cells reach as far as a link can.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from escrowcast.functions.geo import EARTH_RADIUS_M, haversine_m
from escrowcast.operators.components import connected_components
from escrowcast.plans.market import listing_coordinate_repair

MAX_METRES = 100.0
MAX_PRICE_GAP = 0.03   # of the greater price

_SMALL_CUBE = MAX_METRES / 3**0.5 * 0.999   # its diagonal is shorter than a link
_GRID_REACHES = 4   # side of a grid cell, in lengths of a link


def _close_in_price(a, b):
    return F.abs(a - b) <= MAX_PRICE_GAP * F.greatest(a, b)


def _with_places(offers: DataFrame) -> DataFrame:
    """Add the axes of the grid in lengths of a link: the place in space and the logarithm of the price."""
    lat, lng = F.radians("lat"), F.radians("lng")
    radius = EARTH_RADIUS_M / MAX_METRES
    # Free offers are linked to each other only.
    log_price = F.when(F.col("price") > 0, F.log("price")).otherwise(-1000.0)
    return offers.withColumns({"x0": F.cos(lat) * F.cos(lng) * radius, "x1": F.cos(lat) * F.sin(lng) * radius,
                               "x2": F.sin(lat) * radius, "x3": log_price / (-F.log1p(F.lit(-MAX_PRICE_GAP)))})


def flat_links(offers: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between keys of ``offers`` (``key``, ``lat``, ``lng``, ``area``, ``price``) that connect every group."""
    what = ["lat", "lng", "area", "price"]
    usable = offers.where("price >= 0 AND area > 0 AND lat IS NOT NULL AND lng IS NOT NULL AND (lat != 0 OR lng != 0)")
    distinct = usable.groupBy(*what).agg(F.min("key").alias("first"))
    copies = usable.join(distinct, what).where("key != first").select(F.col("first").alias("a"), F.col("key").alias("b"))

    placed = _with_places(distinct).checkpoint()
    cube = [F.floor(F.col(f"x{i}") * MAX_METRES / _SMALL_CUBE) for i in range(3)]
    by_price = Window.partitionBy("area", *cube).orderBy("price", "first")
    in_cube = (placed.select("first", "price", F.lag(F.struct("first", "price")).over(by_price).alias("before"))
               .where(_close_in_price(F.col("price"), F.col("before.price")))
               .select(F.col("before.first").alias("a"), F.col("first").alias("b")))

    cells = [f"c{i}" for i in range(4)]
    own = placed.select("area", *[F.floor(F.col(f"x{i}") / _GRID_REACHES).alias(c) for i, c in enumerate(cells)],
                        F.struct("first", "lat", "lng", "price", F.struct(*cube).alias("cube")).alias("p"))
    near = placed.select("area", F.struct("first", "lat", "lng", "price", F.struct(*cube).alias("cube")).alias("q"),
                         *[f"x{i}" for i in range(4)])
    for i, c in enumerate(cells):
        # A little more than the reach makes up for rounding.
        low, high = (F.floor((F.col(f"x{i}") + reach) / _GRID_REACHES) for reach in (-1.001, 1.001))
        near = near.withColumn(c, F.explode(F.sequence(low, high)))
    metres = haversine_m(F.col("p.lat"), F.col("p.lng"), F.col("q.lat"), F.col("q.lng"))
    between = (own.join(near, ["area", *cells]).where("p.first < q.first AND p.cube != q.cube")
               .where(_close_in_price(F.col("p.price"), F.col("q.price")) & (metres <= MAX_METRES))
               .select(F.col("p.first").alias("a"), F.col("q.first").alias("b")))
    return copies.unionByName(in_cube).unionByName(between)


def group_flats(listings: DataFrame) -> DataFrame:
    """Each listing (``source``, ``listing_id`` and its values) with its flat: the smallest ``source:listing_id`` linked to it."""
    keyed = listings.select("source", "listing_id", F.concat_ws(":", "source", "listing_id").alias("key"), "lat", "lng",
                            F.col("total_area_part").alias("area"), F.col("offer_price_sqm_amt").alias("price")).checkpoint()
    groups = connected_components(flat_links(keyed)).select(F.col("node").alias("key"), F.col("component").alias("_flat"))
    d = keyed.join(groups, "key", "left").select("source", "listing_id", F.coalesce("_flat", "key").alias("flat_id"))
    sizes = d.groupBy("flat_id").agg(F.count(F.lit(1)).alias("n_listings"),
                                     F.count_distinct("source").cast("int").alias("n_sources"))
    return d.join(sizes, "flat_id").select("source", "listing_id", "flat_id", "n_listings", "n_sources")


def listing_same_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    return group_flats(listing_coordinate_repair(spark, data_dir))
