"""What orders hold together: categories bought at once, and amounts that should agree."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.measures import exact_sum, money
from emporium.operators.cleaning import UNKNOWN


def categories_together(items: DataFrame, products: DataFrame) -> DataFrame:
    """Pairs of categories found in one order, with how often, and how much more often than by chance.

    Pairs are made of an order's distinct known categories, never of its items, so
    one order adds at most one row for each two categories that exist.
    """
    known = products.where(F.col("product_category_name") != UNKNOWN).select("product_id", "product_category_name")
    held = (items.select("order_id", "product_id").distinct().join(known, "product_id")
            .select("order_id", F.col("product_category_name").alias("category")).distinct())
    orders = held.groupBy("category").agg(F.count(F.lit(1)).alias("orders"))
    total = held.agg(F.count_distinct("order_id").alias("_total"))
    other = held.withColumnRenamed("category", "category_b")
    pairs = (held.withColumnRenamed("category", "category_a").join(other, "order_id")
             .where("category_a < category_b")
             .groupBy("category_a", "category_b").agg(F.count(F.lit(1)).alias("orders_together")))
    return (pairs.join(orders.select(F.col("category").alias("category_a"), F.col("orders").alias("_a")), "category_a")
            .join(orders.select(F.col("category").alias("category_b"), F.col("orders").alias("_b")), "category_b")
            .crossJoin(total)
            .select("category_a", "category_b", "orders_together",
                    (F.col("orders_together") * F.col("_total") / (F.col("_a") * F.col("_b"))).alias("lift")))


def payment_differences(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders whose payments differ from the price and freight of their items by a cent or more.

    Both sides are summed before they meet, so no amount counts twice. An order that
    one side lacks has a null total there, which counts as 0.
    """
    billed = items.groupBy("order_id").agg(F.sum(money("price") + money("freight_value")).alias("billed"))
    paid = payments.groupBy("order_id").agg(exact_sum("payment_value").alias("paid"))
    both = billed.join(paid, "order_id", "full").select(
        "order_id", F.round("billed", 2).alias("items_total"), F.round("paid", 2).alias("paid_total"))
    zero = F.lit(0).cast("decimal(20,2)")
    difference = F.coalesce("paid_total", zero) - F.coalesce("items_total", zero)
    return (both.withColumn("difference", difference).where("difference <> 0")
            .select("order_id", *[F.col(c).cast("double").alias(c) for c in ("items_total", "paid_total", "difference")]))
