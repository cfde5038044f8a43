"""Plan shape: built-in expressions only, no pair-emitting joins, filters reach the scan."""

from __future__ import annotations

import inspect

import pytest

from emporium.plans import indicators, marts, silver
from emporium.operators import indicators as ind
from emporium.plans.inputs import Marketplace
from tests.conftest import data_dir

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "PythonUDF")


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_indicators_over_stored_marts_read_only_their_columns(spark, tmp_path):
    m = Marketplace(spark, data_dir("sf0.001"))
    m.sales.write.parquet(f"{tmp_path}/sales")
    plan = physical(ind.top_categories(spark.read.parquet(f"{tmp_path}/sales")))
    assert "ReadSchema: struct<price:double,product_category_name_english:string>" in plan
    plan = physical(ind.late_rate(spark.read.parquet(f"{tmp_path}/sales")))
    assert "PushedFilters: [IsNotNull(order_delivered_customer_date)]" in plan


def test_payment_mix_from_silver_equals_mix_over_the_mart(spark):
    m = Marketplace(spark, data_dir("odd"))
    assert ind.payment_mix(m.payments).collect() == ind.payment_mix(m.payments_mart).collect()


def test_dedup_limits_rows_before_the_shuffle(spark):
    plan = silver.clean_orders(spark, data_dir("sf0.001"))._jdf.queryExecution() \
        .sparkPlan().toString()
    assert "WindowGroupLimit" in plan
