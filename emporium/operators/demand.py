"""How many items of each category will be ordered in the coming months.

A month's count per category is small and jumps about, so the forecast works from the
top down: the latest level of all orders together, dealt by each category's share of a
whole year.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.measures import month_start

FIRST_MONTH = date(2023, 10, 1)
MONTHS = 3
# Months before the first forecast month that tell the level, and each category's share.
LEVEL_MONTHS = 3
SHARE_MONTHS = 12


def category_forecast(items: DataFrame, orders: DataFrame, products: DataFrame, first_month: date = FIRST_MONTH,
                      months: int = MONTHS) -> DataFrame:
    """(product_category_name, mois, forecast_items) for ``months`` months from ``first_month`` on.

    Learns only from orders bought before ``first_month``. Categories not sold in the last
    year get 0; categories never sold before have no row.
    """
    first = F.lit(first_month)
    bought = (orders.select("order_id", month_start().alias("_month")).where(F.col("_month") < first))
    # Items are counted per product before the category is looked up.
    sold = (items.select("order_id", "product_id").join(bought, "order_id")
            .groupBy("product_id", "_month").agg(F.count(F.lit(1)).alias("_n"))
            .join(products.select("product_id", "product_category_name"), "product_id")
            .where("product_category_name is not null"))
    recent = F.col("_month") >= F.add_months(first, -LEVEL_MONTHS)
    last_year = F.col("_month") >= F.add_months(first, -SHARE_MONTHS)
    categories = sold.groupBy("product_category_name").agg(
        F.sum(F.when(recent, F.col("_n")).otherwise(0)).alias("_recent"),
        F.sum(F.when(last_year, F.col("_n")).otherwise(0)).alias("_year"))
    totals = categories.agg((F.sum("_recent") / LEVEL_MONTHS).alias("_level"), F.sum("_year").alias("_all"))
    expected = F.when(F.col("_all") > 0, F.col("_level") * F.col("_year") / F.col("_all")).otherwise(0.0)
    ahead = F.explode(F.array(*[F.add_months(first, i) for i in range(months)]))
    return categories.crossJoin(totals).select("product_category_name", ahead.alias("mois"), expected.alias("forecast_items"))
