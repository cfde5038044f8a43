"""Laws between reports: totals add up, grains hold, repartitioning changes nothing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from emporium.functions.measures import exact_sum, month_start
from emporium.operators import indicators as ind
from emporium.plans.inputs import Marketplace
from tests.conftest import data_dir

DATASETS = [d for d in ("sf0.01", "odd") if os.path.isdir(data_dir(d))]


@pytest.fixture(scope="module", params=DATASETS)
def m(spark, request):
    return Marketplace(spark, data_dir(request.param))


def test_monthly_and_category_revenue_add_up_to_the_total(m):
    total = m.sales.agg(exact_sum("price")).collect()[0][0]
    monthly = m.sales.groupBy(month_start()).agg(exact_sum("price").alias("v"))
    assert monthly.agg(F.sum("v")).collect()[0][0] == total
    by_pair = m.sales.groupBy(month_start().alias("mois"), "product_category_name_english").agg(
        exact_sum("price").alias("v"))
    assert by_pair.agg(F.sum("v")).collect()[0][0] == total


def test_item_revenue_is_at_least_as_inclusive(m):
    assert m.items.count() >= m.sales.count()
    assert m.sales.count() == m.items_base.count()


def test_mart_grains(m):
    assert m.payments_mart.count() == m.payments.count()
    delivery = m.delivery
    assert delivery.count() == delivery.select("order_id", "seller_id").distinct().count()
    assert m.geo.count() >= m.items_base.count()


def test_payments_by_state_add_up_to_the_mix(m):
    mix = {r.payment_type: r.nb_commandes for r in ind.payment_mix(m.payments_mart).collect()}
    per_state = {}
    for r in ind.payments_by_state(m.payments_mart).collect():
        per_state[r.payment_type] = per_state.get(r.payment_type, 0) + r.nb_paiements
    assert per_state == mix


def test_results_survive_repartitioning(m):
    sales, delivery = m.sales, m.delivery
    for report in (ind.revenue_total, ind.top_categories, ind.average_basket):
        assert report(sales.repartition(7)).collect() == report(sales).collect()
    assert ind.late_rate(delivery.repartition(5, "customer_state")).collect() == \
        ind.late_rate(delivery).collect()


def test_checkpointed_marts_give_the_same_reports(spark):
    lazy = Marketplace(spark, data_dir("sf0.001"))
    cut = Marketplace(spark, data_dir("sf0.001")).checkpoint_marts()
    assert "Scan ExistingRDD" in cut.sales._jdf.queryExecution().executedPlan().toString()
    assert ind.state_scorecard(cut.sales, cut.delivery).orderBy("customer_state").collect() == \
        ind.state_scorecard(lazy.sales, lazy.delivery).orderBy("customer_state").collect()
    assert ind.payment_mix(cut.payments_mart).collect() == ind.payment_mix(lazy.payments_mart).collect()
