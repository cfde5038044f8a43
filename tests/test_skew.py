"""Joins with a hot key: spread over several tasks, and the same rows."""

from __future__ import annotations

from collections import Counter
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from emporium.operators.marts import shuffled_anew
from emporium.plans import indicators, marts
from emporium.plans.reference_sql import REFERENCE_SQL
from tests.conftest import assert_same_rows, data_dir, duck, rows_of_duck, rows_of_spark


@contextmanager
def settings(spark, **conf):
    old = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


# As on large tables: no side is small enough to send whole, and a few rows make a partition large.
AT_SCALE = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false"}


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("how", ["inner", "left"])
def test_hot_key_is_spread_over_tasks(spark, how):
    # Made-up items: one seller holds a third of them.
    items = spark.range(0, 60_000, 1, 12).select(
        "id", F.when(F.col("id") % 3 == 0, "hot").otherwise(F.concat(F.lit("s"), F.col("id") % 4000)).alias("seller_id"))
    sellers = items.select("seller_id").distinct().withColumn("seller_state", F.lit("SP"))
    with settings(spark, **AT_SCALE):
        joined = items.join(shuffled_anew(sellers, "seller_id"), "seller_id", how).withColumn("task", F.spark_partition_id())
        rows = joined.collect()
        assert "SortMergeJoin(skew=true)" in plan(joined)
    per_task = Counter(row.task for row in rows if row.seller_id == "hot")
    assert sum(per_task.values()) == 20_000 and len(per_task) > 4 and max(per_task.values()) < 8_000


REPORTS = ["items_base", "mart_geo", "mart_delivery", "top_sellers", "top_categories", "score_by_category",
           "state_scorecard", "revenue_by_seller_state", "products_with_sales", "delivery_distance_bands"]


@pytest.mark.parametrize("name", REPORTS)
def test_reports_planned_as_at_scale_match_reference_sql(spark, name):
    source = data_dir("sf0.01")
    report = getattr(marts, name, None) or getattr(indicators, name)
    with settings(spark, **AT_SCALE):
        df = report(spark, source)
        actual = rows_of_spark(df)
        if name == "items_base":
            assert "SortMergeJoin(skew=true)" in plan(df)
    con = duck(source)
    expected = rows_of_duck(con, REFERENCE_SQL[name])
    con.close()
    assert_same_rows(actual, expected, ordered=name.startswith("top") or "revenue_by" in name
                     or name == "score_by_category")
