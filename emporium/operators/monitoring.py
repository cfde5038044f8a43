"""Data quality by month: the defects of each month, and an alert where they clearly exceed those before.

Each table is grouped once by month and logical key, which gives repeated keys and all
other counts together; the groups are then added up per month.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.measures import lenient_int, month_start
from emporium.tables import LOGICAL_KEYS

# The column that dates a row of each watched table.
DATED_BY = {"market_orders": "order_purchase_timestamp", "order_items": "shipping_limit_date",
            "order_reviews": "review_creation_date"}
# An alert needs a share this many standard errors above that of all earlier months.
ALERT_ERRORS = 3


def _defects(name: str) -> dict[tuple[str, str], Column]:
    """Conditions of a defective row, by (check_name, column_name), besides nulls."""
    if name == "market_orders":
        return {("date_order", "order_delivered_customer_date"):
                F.col("order_delivered_customer_date") < F.col("order_purchase_timestamp")}
    if name == "order_items":
        return {("negative_values", c): F.col(c) < 0 for c in ("price", "freight_value")}
    score = lenient_int("review_score")
    return {("score_range", "review_score"): (score < 1) | (score > 5)}


def monthly_defects(df: DataFrame, name: str) -> DataFrame:
    """(table_name, mois, check_name, column_name, violations, total_rows) of a watched table; undated rows are left out."""
    key = LOGICAL_KEYS[name]
    conditions = {("nulls", c): F.col(c).isNull() for c in df.columns} | _defects(name)
    dated = df.withColumn("_month", month_start(DATED_BY[name])).where("_month is not null")
    # Keys get names of their own, so that the checks can still read the columns.
    groups = dated.groupBy("_month", *[F.col(c).alias(f"_key{i}") for i, c in enumerate(key)]).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(condition).alias(f"_n{i}") for i, condition in enumerate(conditions.values())])
    months = groups.groupBy("_month").agg(
        F.sum("_rows").alias("total_rows"), F.sum(F.col("_rows") - 1).alias("_repeats"),
        *[F.sum(f"_n{i}").alias(f"_n{i}") for i in range(len(conditions))])
    counted = {("duplicate_keys", ",".join(key)): "_repeats"} | {c: f"_n{i}" for i, c in enumerate(conditions)}
    rows = F.array(*[F.struct(F.lit(check).alias("check_name"), F.lit(column).alias("column_name"),
                              F.col(count).alias("violations")) for (check, column), count in counted.items()])
    return months.select(F.lit(name).alias("table_name"), F.col("_month").alias("mois"), F.inline(rows), "total_rows")


def quality_by_month(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every check of every month with rows, and whether it raises an ``alert``.

    The alert compares the month's share of defects with the share over all earlier
    months of the table; a first month has none to compare with. Nothing is dropped.
    """
    found = reduce(DataFrame.unionByName, [monthly_defects(tables[name], name) for name in DATED_BY])
    # One row per month and check: small at any number of raw rows.
    earlier = Window.partitionBy("table_name", "check_name", "column_name").orderBy("mois").rowsBetween(
        Window.unboundedPreceding, -1)
    usual = F.sum("violations").over(earlier) / F.sum("total_rows").over(earlier)
    limit = F.col("_usual") + ALERT_ERRORS * F.sqrt(F.col("_usual") * (1 - F.col("_usual")) / F.col("total_rows"))
    return found.withColumn("_usual", usual).select(
        "table_name", "mois", "check_name", "column_name", "violations", "total_rows",
        F.coalesce(F.col("violations") / F.col("total_rows") > limit, F.lit(False)).alias("alert"))
