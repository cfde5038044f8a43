"""Alerts on new defects, one agreed place per zip, forecasts that beat last month's counts, and erased buyers."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from emporium.operators import demand, monitoring, places
from emporium.operators.audit import cleaning_audit
from emporium.plans import buyers
from emporium.plans.erasure import STORED, erase_buyers
from emporium.plans.inputs import Marketplace
from emporium.plans.layers import full_refresh, remaining
from emporium.session import run_folder
from emporium.sources.lake import Lake
from emporium.tables import RAW_SCHEMAS
from tests.conftest import data_dir


def test_a_new_defect_raises_an_alert(spark):
    item = ("p", "s", datetime(2022, 1, 5), 1.0, 1.0)
    rows = [(str(i), 1, *item) for i in range(50)] + [("0", 1, *item)]
    # Made-up defects: one negative price in February, one repeated key a month as before.
    later = ("p", "s", datetime(2022, 2, 5), 1.0, 1.0)
    rows += [(str(i), 1, *later) for i in range(50)] + [("0", 1, "p", "s", datetime(2022, 2, 28, 23), -1.0, None)]
    rows += [("x", 1, "p", "s", None, -5.0, -5.0)]
    m = Marketplace(spark, data_dir("sf0.001"))
    tables = {**m.raw_tables(), "order_items": spark.createDataFrame(rows, RAW_SCHEMAS["order_items"])}
    judged = {(r.mois, r.check_name, r.column_name): (r.violations, r.total_rows, r.alert) for r in
              monitoring.quality_by_month(tables).where("table_name = 'order_items'").collect()}
    january, february = date(2022, 1, 1), date(2022, 2, 1)
    assert judged[january, "duplicate_keys", "order_id,order_item_id"] == (1, 51, False)
    assert judged[february, "duplicate_keys", "order_id,order_item_id"] == (1, 51, False)
    assert judged[january, "negative_values", "price"] == (0, 51, False)
    assert judged[february, "negative_values", "price"] == (1, 51, True)
    assert judged[february, "nulls", "freight_value"] == (1, 51, True)
    assert len(judged) == 2 * 10


def test_spellings_of_a_city_count_together(spark):
    nan = float("nan")
    rows = [(1, 1.0, 5.0, "São Paulo", "SP"), (1, 2.0, nan, "sao  paulo ", "SP"), (1, 4.0, None, "sao  paulo ", None),
            (1, 9.0, 7.0, "Campinas", "RJ"), (1, None, None, "Campinas", "RJ"),
            (2, nan, None, None, None), (3, 1.0, 1.0, "b", "B"), (3, 1.0, 3.0, "a", "A"), (None, 1.0, 1.0, "c", "C")]
    found = places.zip_directory(spark.createDataFrame(rows, RAW_SCHEMAS["geolocation"])).collect()
    assert sorted(tuple(r) for r in found) == [
        (1, "sao  paulo ", "RJ", 3.0, 6.0), (2, None, None, None, None), (3, "a", "A", 1.0, 2.0)]


@pytest.mark.parametrize("text,plain", [("  SÃO\tPaulo\n", "sao paulo"), ("São Paulo", "sao paulo"), ("", "")])
def test_plain_names(text, plain):
    assert places.plain_name(text) == plain


def test_forecast_beats_the_last_known_month(spark):
    m = Marketplace(spark, data_dir("sf0.1"))
    counts = (m.items.join(m.orders, "order_id").join(m.products, "product_id")
              .groupBy("product_category_name", F.trunc("order_purchase_timestamp", "month").alias("mois")).count().toPandas())
    actual = {(r.product_category_name, r.mois): r["count"] for _, r in counts.iterrows()}
    for first in (date(2023, 10, 1), date(2023, 7, 1), date(2023, 1, 1)):
        forecast = demand.category_forecast(m.items, m.orders, m.products, first).collect()
        last = (first - timedelta(days=1)).replace(day=1)
        ours = sum(abs(r.forecast_items - actual.get((r.product_category_name, r.mois), 0)) for r in forecast)
        repeated = sum(abs(actual.get((r.product_category_name, last), 0) - actual.get((r.product_category_name, r.mois), 0))
                       for r in forecast)
        assert len(forecast) % 3 == 0 and ours < 0.95 * repeated


def test_forecast_ignores_later_orders(spark):
    m = Marketplace(spark, data_dir("sf0.01"))
    earlier = m.orders.where("order_purchase_timestamp < '2023-10-01'")
    known = {tuple(r) for r in demand.category_forecast(m.items, earlier, m.products).collect()}
    assert known == {tuple(r) for r in buyers.category_demand_forecast(spark, data_dir("sf0.01")).collect()}
    assert demand.category_forecast(m.items, m.orders.limit(0), m.products).count() == 0


def test_erased_buyers_leave_every_layer_and_stay_out(spark):
    raw = Marketplace(spark, data_dir("sf0.001")).raw_tables()
    tables = {name: df.toPandas() for name, df in raw.items()}
    lake, expected = (Lake(spark, run_folder(spark, "erasure-test")) for _ in range(2))
    full_refresh(lake, raw)
    cleaning_audit(lake, raw)
    asked = raw["customers"].where("customer_unique_id < '4'")
    ids = {r.customer_unique_id for r in asked.collect()}
    # The rows that should remain, worked out without Spark.
    gone = tables["customers"].customer_unique_id.isin(ids)
    accounts = set(tables["customers"].customer_id[gone].dropna())
    orders = tables["market_orders"]
    order_ids = set(orders.order_id[orders.customer_id.isin(accounts)].dropna())
    assert ids and order_ids
    others = {
        **raw, "customers": raw["customers"].where(~F.coalesce(F.col("customer_unique_id").isin(ids), F.lit(False))),
        "market_orders": raw["market_orders"].where(~F.coalesce(
            F.col("customer_id").isin(accounts) | F.col("order_id").isin(order_ids), F.lit(False)))}
    for name in ("order_items", "order_payments", "order_reviews"):
        others[name] = raw[name].where(~F.coalesce(F.col("order_id").isin(order_ids), F.lit(False)))
    full_refresh(expected, others)

    report = {(r.layer, r.table_name): (r.rows_before, r.rows_after) for r in erase_buyers(lake, raw, asked).collect()}
    assert set(report) == set(STORED)
    for layer, name in STORED:
        left, right = lake.read(layer, name), expected.read(layer, name)
        assert left.exceptAll(right).count() == right.exceptAll(left).count() == 0
        assert report[layer, name][1] == right.count()
    assert report["bronze", "customers"] == (len(gone), len(gone) - gone.sum())
    for name in ("order_items", "market_orders"):
        assert not order_ids & {r.order_id for r in lake.read("quarantine", name).collect()}
    # A later run from the same raw tables leaves them out too.
    for name, df in remaining(lake, raw).items():
        assert df.count() == report["bronze", name][1]
    assert lake.read("erasures", "buyers").count() == len(ids)
