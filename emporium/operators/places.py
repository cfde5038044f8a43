"""One agreed city, state and position per zip prefix, from readings that spell and place it differently."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

ZIP = "geolocation_zip_code_prefix"


def plain_name(text: str) -> str:
    """``text`` in lower case, without accents and needless white space: 'São  Paulo ' is 'sao paulo'."""
    letters = unicodedata.normalize("NFD", text.lower())
    return " ".join("".join(c for c in letters if not unicodedata.category(c).startswith("M")).split())


@F.pandas_udf(StringType())
def _plain_names(texts: pd.Series) -> pd.Series:
    return texts.map(plain_name, na_action="ignore")


def _median(readings: DataFrame, column: str) -> DataFrame:
    """(zip, column): the exact median per zip, null and NaN ignored.

    Equal values are counted before the shuffle, and the running count per zip spills
    to disk, so a zip with very many readings needs no memory in proportion.
    """
    counts = (readings.where(F.col(column).isNotNull() & ~F.isnan(column)).groupBy(ZIP, column)
              .agg(F.count(F.lit(1)).alias("_n")))
    totals = counts.groupBy(ZIP).agg(F.sum("_n").alias("_total"))
    upto = F.sum("_n").over(Window.partitionBy(ZIP).orderBy(column))
    # The middle readings, by number from 1: one, or two that are averaged.
    low, high = F.floor((F.col("_total") + 1) / 2), F.floor(F.col("_total") / 2) + 1
    ranked = counts.withColumn("_upto", upto).join(totals, ZIP)
    return ranked.groupBy(ZIP).agg(((F.min(F.when(F.col("_upto") >= low, F.col(column)))
                                     + F.min(F.when(F.col("_upto") >= high, F.col(column)))) / 2).alias(column))


def zip_directory(geolocation: DataFrame) -> DataFrame:
    """(zip, city, state, lat, lng), one row per zip prefix that has a reading.

    Spellings that differ in case, accents or spaces name one city; the city with the most
    readings is taken, in its most frequent spelling. Ties go to the first by code point.
    Values that no reading has are null.
    """
    readings = geolocation.where(F.col(ZIP).isNotNull())
    spelled = (readings.where("geolocation_city is not null").groupBy(ZIP, "geolocation_city")
               .agg(F.count(F.lit(1)).alias("_n")))
    cities = (spelled.withColumn("_plain", _plain_names("geolocation_city")).groupBy(ZIP, "_plain")
              .agg(F.sum("_n").alias("_readings"), F.min(F.struct(-F.col("_n"), "geolocation_city")).alias("_spelling"))
              .groupBy(ZIP).agg(F.min(F.struct(-F.col("_readings"), "_plain", "_spelling")).alias("_city"))
              .select(ZIP, F.col("_city._spelling.geolocation_city").alias("geolocation_city")))
    states = (readings.where("geolocation_state is not null").groupBy(ZIP, "geolocation_state")
              .agg(F.count(F.lit(1)).alias("_n"))
              .groupBy(ZIP).agg(F.min(F.struct(-F.col("_n"), "geolocation_state")).alias("_state"))
              .select(ZIP, F.col("_state.geolocation_state").alias("geolocation_state")))
    directory = readings.select(ZIP).distinct()
    for part in (cities, states, _median(readings, "geolocation_lat"), _median(readings, "geolocation_lng")):
        directory = directory.join(part, ZIP, "left")
    return directory
