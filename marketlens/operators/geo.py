"""Zip-prefix geography: a representative point, state and city per zip prefix, and a robust
point that discards far-off coordinates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.numbers import ratio
from marketlens.functions.times import parse_time, zoneless_seconds
from marketlens.operators.cleaning import drop_exact_duplicates
from marketlens.operators.quantiles import group_medians
from marketlens.sources.workspace import checkpoint_root

ZIP = "geolocation_zip_code_prefix"
EARTH_RADIUS_KM = 6371


def zip_centroids(geolocation: DataFrame) -> DataFrame:
    """Per zip prefix over distinct rows: points, mean latitude and longitude, modal state and
    city (most frequent text; ties to the smallest text in binary order).

    One linear pipeline: distinct rows are reduced to counts and coordinate sums per
    (zip, state, city), the state and city frequencies are windows over those few rows, and a
    last aggregation per zip picks the modes, so the distinct rows are computed once.
    """
    points = drop_exact_duplicates(geolocation)
    cells = points.groupBy(ZIP, "geolocation_state", "geolocation_city").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("geolocation_lat").alias("_lat"),
        F.sum("geolocation_lng").alias("_lng"),
    )
    counted = cells.withColumn(
        "_state_n", F.sum("_n").over(Window.partitionBy(ZIP, "geolocation_state"))
    ).withColumn("_city_n", F.sum("_n").over(Window.partitionBy(ZIP, "geolocation_city")))
    return counted.groupBy(F.col(ZIP).alias("zip_code_prefix")).agg(
        F.sum("_n").alias("points"),
        (F.sum("_lat") / F.sum("_n")).alias("lat"),
        (F.sum("_lng") / F.sum("_n")).alias("lng"),
        F.min_by("geolocation_state", F.struct(-F.col("_state_n"), F.col("geolocation_state"))).alias("state"),
        F.min_by("geolocation_city", F.struct(-F.col("_city_n"), F.col("geolocation_city"))).alias("city"),
    )


def zip_centroid_trimmed(geolocation: DataFrame, tolerance: float = 0.5) -> DataFrame:
    """Per zip prefix, repeatedly keep the points within ``tolerance`` degrees (both axes) of
    the median point until nothing more is dropped or nothing would remain.

    Each round is one distributed pass over the zips still changing; the loop runs on the
    driver and only asks whether any zip is still changing. Each round's rows are checkpointed
    to the shared folder, so lineage stays short and a lost executor recomputes one round at
    most; zips that settle are set aside and not touched again. Medians of a zip with very many
    points are found by many tasks. A zip's point set shrinks in
    every round it changes, so the loop ends.
    """
    checkpoint_root(geolocation.sparkSession)
    active = drop_exact_duplicates(geolocation).select(
        F.col(ZIP).alias("zip"),
        F.col("geolocation_lat").alias("lat"),
        F.col("geolocation_lng").alias("lng"),
        F.lit(True).alias("kept"),
    )
    settled = []
    while True:
        medians = group_medians(active.where("kept"), "zip", ["lat", "lng"]).toDF("zip", "_mlat", "_mlng")
        near = (
            F.col("kept")
            & (F.abs(F.col("lat") - F.col("_mlat")) <= tolerance)
            & (F.abs(F.col("lng") - F.col("_mlng")) <= tolerance)
        )
        rated = active.join(medians, "zip").withColumn("_near", near)
        counts = rated.groupBy("zip").agg(
            F.count_if("_near").alias("_n_new"), F.count_if("kept").alias("_n_old")
        )
        changing = (F.col("_n_new") > 0) & (F.col("_n_new") < F.col("_n_old"))
        stepped = (
            rated.join(counts, "zip")
            .select(
                "zip",
                "lat",
                "lng",
                F.when(changing, F.col("_near")).otherwise(F.col("kept")).alias("kept"),
                changing.alias("_changing"),
            )
            .checkpoint()
        )
        settled.append(stepped.where(~F.col("_changing")).drop("_changing"))
        active = stepped.where("_changing").drop("_changing")
        if active.isEmpty():
            break
    points = reduce(lambda x, y: x.unionByName(y), settled)
    return points.groupBy(F.col("zip").alias("zip_code_prefix")).agg(
        F.count_if("kept").alias("points_kept"),
        F.count_if(~F.col("kept")).alias("points_dropped"),
        F.avg(F.when(F.col("kept"), F.col("lat"))).alias("lat"),
        F.avg(F.when(F.col("kept"), F.col("lng"))).alias("lng"),
    )


def great_circle_km(lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column) -> Column:
    """Distance in km between two points given in degrees, along the surface of a sphere."""
    across, along = F.radians(lat_b - lat_a) / 2, F.radians(lng_b - lng_a) / 2
    part = F.sin(across) ** 2 + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * F.sin(along) ** 2
    # Rounding can lift opposite points above 1; a missing coordinate must stay missing.
    return 2 * EARTH_RADIUS_KM * F.asin(F.when(part > 1, 1.0).otherwise(F.sqrt(part)))


def shipping_distance(
    items: DataFrame, orders: DataFrame, customers: DataFrame, sellers: DataFrame, points: DataFrame, band_km: int = 250
) -> DataFrame:
    """Order lines, mean freight and mean shipping time by distance between seller and buyer.

    ``points`` has ``zip_code_prefix, lat, lng``. Returns ``distance_from_km`` (null for lines that lack
    a point at either end), ``lines, avg_freight, avg_shipping_days``; the latter covers delivered
    orders with valid carrier and delivery times. Every order line counts in one band. Lines are
    added up per order and seller before they meet the other tables.
    """
    handed, arrived = parse_time("order_delivered_carrier_date"), parse_time("order_delivered_customer_date")
    buyers = customers.join(points, F.col("customer_zip_code_prefix") == F.col("zip_code_prefix")).select(
        "customer_id", F.col("lat").alias("to_lat"), F.col("lng").alias("to_lng")
    )
    shipped = orders.select(
        "order_id", "customer_id", F.when(F.col("order_status") == "delivered", zoneless_seconds(arrived) - zoneless_seconds(handed)).alias("seconds")
    ).join(buyers, "customer_id", "left")
    senders = sellers.join(points, F.col("seller_zip_code_prefix") == F.col("zip_code_prefix")).select(
        "seller_id", F.col("lat").alias("from_lat"), F.col("lng").alias("from_lng")
    )
    parcels = items.groupBy("order_id", "seller_id").agg(F.count(F.lit(1)).alias("lines"), F.sum("freight_value").alias("freight"))
    distance = great_circle_km(F.col("from_lat"), F.col("from_lng"), F.col("to_lat"), F.col("to_lng"))
    return (
        parcels.join(shipped, "order_id", "left")
        .join(senders, "seller_id", "left")
        .groupBy((F.floor(distance / band_km) * band_km).cast("int").alias("distance_from_km"))
        .agg(
            F.sum("lines").alias("lines"),
            ratio(F.sum("freight"), F.sum("lines")).alias("avg_freight"),
            (F.sum(F.col("seconds") * F.col("lines")) / F.sum(F.when(F.col("seconds").isNotNull(), F.col("lines"))) / 86_400).alias("avg_shipping_days"),
        )
        .orderBy("distance_from_km")
    )


# DuckDB statement of what zip_centroids returns, used by the tests.
ZIP_CENTROIDS_SQL = """
WITH d AS (SELECT DISTINCT * FROM shop_geolocation),
m AS (SELECT geolocation_zip_code_prefix AS z, count(*) AS points, avg(geolocation_lat) AS lat,
             avg(geolocation_lng) AS lng FROM d GROUP BY 1),
s AS (SELECT z, v FROM (SELECT geolocation_zip_code_prefix AS z, geolocation_state AS v,
        row_number() OVER (PARTITION BY geolocation_zip_code_prefix ORDER BY count(*) DESC,
                           geolocation_state) AS rn FROM d GROUP BY 1, 2) WHERE rn = 1),
c AS (SELECT z, v FROM (SELECT geolocation_zip_code_prefix AS z, geolocation_city AS v,
        row_number() OVER (PARTITION BY geolocation_zip_code_prefix ORDER BY count(*) DESC,
                           geolocation_city) AS rn FROM d GROUP BY 1, 2) WHERE rn = 1)
SELECT m.z AS zip_code_prefix, CAST(points AS BIGINT) AS points, lat, lng, s.v AS state, c.v AS city
FROM m JOIN s USING (z) JOIN c USING (z)
"""
