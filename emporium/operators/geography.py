"""Distances between sellers and customers, from the mean coordinates of their zips."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.functions.measures import half_up, lead_days
from emporium.operators.cleaning import clean_geolocation

EARTH_RADIUS_KM = 6371.0
# Lower bounds, in km, of the distance bands.
BAND_STARTS_KM = (0, 100, 500, 1000)


def zip_centres(geolocation: DataFrame) -> DataFrame:
    """One mean position per zip prefix over all its readings (every spelling together)."""
    return clean_geolocation(geolocation, keys=("geolocation_zip_code_prefix",))


def haversine_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    dlat = F.radians(lat2 - lat1)
    dlng = F.radians(lng2 - lng1)
    a = (F.sin(dlat / 2) ** 2
         + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.sin(dlng / 2) ** 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def distance_band(km: Column) -> Column:
    """Label of the band holding ``km``, such as '100-500 km' or '1000+ km'; null stays null."""
    label = None
    for lower, upper in zip(BAND_STARTS_KM, BAND_STARTS_KM[1:] + (None,)):
        text = f"{lower}-{upper} km" if upper is not None else f"{lower}+ km"
        condition = km >= lower if upper is None else (km >= lower) & (km < upper)
        label = F.when(condition, text) if label is None else label.when(condition, text)
    return label


def delivery_distance_bands(base: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Delivered order-seller rows, mean distance and mean lead time per distance band.

    Each distinct (order, seller) of the wide item table with a delivery and
    a purchase time is placed by the distance between the centres of the
    seller's and the customer's zips; rows with either centre unknown (or
    not a number) form the null band.
    """
    rows = (base.where(F.col("order_delivered_customer_date").isNotNull()
                       & F.col("order_purchase_timestamp").isNotNull())
            .select("order_id", "seller_id", "seller_zip_code_prefix", "customer_zip_code_prefix",
                    "order_purchase_timestamp", "order_delivered_customer_date")
            .distinct())
    # The distance depends on the two zips alone, so rows are counted per pair first.
    pairs = (rows.groupBy("seller_zip_code_prefix", "customer_zip_code_prefix")
             .agg(F.count(F.lit(1)).alias("_rows"), F.sum(lead_days()).alias("_days")))
    centres = zip_centres(geolocation)
    seller_centre = centres.select(
        F.col("geolocation_zip_code_prefix").alias("seller_zip_code_prefix"),
        F.col("geolocation_lat").alias("_seller_lat"), F.col("geolocation_lng").alias("_seller_lng"))
    customer_centre = centres.select(
        F.col("geolocation_zip_code_prefix").alias("customer_zip_code_prefix"),
        F.col("geolocation_lat").alias("_customer_lat"),
        F.col("geolocation_lng").alias("_customer_lng"))
    placed = (pairs.join(seller_centre, "seller_zip_code_prefix", "left")
              .join(customer_centre, "customer_zip_code_prefix", "left"))
    distance = haversine_km(F.col("_seller_lat"), F.col("_seller_lng"),
                            F.col("_customer_lat"), F.col("_customer_lng"))
    # A NaN coordinate makes the distance unknown rather than the largest.
    km = F.when(~F.isnan(distance), distance)
    return (placed.select(distance_band(km).alias("distance_band"), km.alias("_km"), "_rows", "_days")
            .groupBy("distance_band")
            .agg(F.sum("_rows").alias("delivered_rows"),
                 (F.sum(F.col("_km") * F.col("_rows")) / F.sum(F.when(F.col("_km").isNotNull(), F.col("_rows"))))
                 .alias("mean_distance_km"),
                 half_up(F.sum("_days") / F.sum("_rows"), 1).alias("delai_moyen_jours")))
