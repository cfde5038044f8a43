"""How far revenue depends on a few sellers: exact ranks and running totals over any number of them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.measures import exact_percent, exact_sum
from emporium.session import run_folder


def with_running_totals(df: DataFrame, order: Sequence[Column], value: str) -> DataFrame:
    """``df`` with ``position`` (from 1) and ``running``, the sum of ``value`` down to each row, in ``order``.

    ``order`` has to tell all rows apart. Rows are sorted into ranges, numbered and summed
    within each, and stored; then each range adds what the earlier ones hold. Only one
    row per range passes through a single task.
    """
    spark = df.sparkSession
    folder = run_folder(spark, "ranges")
    (df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).write.parquet(folder))
    ranges = spark.read.parquet(folder)
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = (ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"), F.sum(value).alias("_sum"))
              .select("_range", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rows_before"),
                      F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_sum_before")))
    within = Window.partitionBy("_range").orderBy(*order)
    running = F.sum(value).over(within.rowsBetween(Window.unboundedPreceding, 0))
    return (ranges.withColumn("position", F.row_number().over(within)).withColumn("running", running)
            .join(before, "_range")
            .withColumn("position", F.col("position") + F.col("_rows_before"))
            .withColumn("running", F.col("running") + F.col("_sum_before"))
            .drop("_range", "_rows_before", "_sum_before"))


def seller_concentration(sales: DataFrame) -> DataFrame:
    """Every seller by revenue, with the share of all revenue earned down to that rank."""
    sellers = sales.groupBy("seller_id").agg(F.round(exact_sum("price"), 2).alias("ca"))
    ranked = with_running_totals(sellers, [F.desc("ca"), F.asc("seller_id")], "ca")
    total = ranked.agg(F.max_by("running", "position").alias("_total"))
    return ranked.crossJoin(total).select(
        F.col("position").alias("seller_rank"), "seller_id", F.col("ca").cast("double").alias("ca"),
        exact_percent(F.col("running"), F.col("_total"), 2).alias("cumulative_pct"))
