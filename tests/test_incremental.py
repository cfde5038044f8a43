"""Tables kept current by batches equal those built from all raw rows at once."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from emporium.operators import indicators
from emporium.plans import incremental
from emporium.plans.incremental import IncrementalStore
from emporium.plans.inputs import Marketplace
from emporium.session import run_folder
from tests.conftest import assert_same_rows, data_dir, rows_of_spark

FOLDER = "odd" if os.path.isdir(data_dir("odd")) else "sf0.001"


def assert_current(store, m):
    for name, df in m.silver().items():
        assert_same_rows(rows_of_spark(store.silver_tables()[name].select(df.columns)), rows_of_spark(df))
    for name, df in (("items_base", m.items_base), ("mart_sales", m.sales), ("mart_delivery", m.delivery),
                     ("mart_payments", m.payments_mart), ("mart_geo", m.geo)):
        assert_same_rows(rows_of_spark(store.mart(name).select(df.columns)), rows_of_spark(df))
    for kpi in indicators.KPI_INPUTS:
        assert_same_rows(rows_of_spark(store.lake.read("gold", kpi)), rows_of_spark(indicators.kpi(kpi, m.marts())))


def test_rows_split_anyhow_in_any_order_with_repeats_and_a_stop(spark, monkeypatch):
    m = Marketplace(spark, data_dir(FOLDER))
    raw = {name: df.withColumn("_id", F.monotonically_increasing_id()).checkpoint() for name, df in m.raw_tables().items()}
    parts = [{name: df.where(F.col("_id") % 3 == part).drop("_id") for name, df in raw.items()} for part in range(3)]
    store = IncrementalStore(spark, run_folder(spark, "incremental-test"))
    assert store.apply("c", parts[2]) and not store.apply("c", parts[2])

    # A run that stops before its last table; another batch then takes its place.
    with monkeypatch.context() as patch:
        patch.setattr(incremental.indicators, "kpi", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            store.apply("a", parts[0])
    assert store.applied() == ["c"]
    assert store.apply("b", parts[1]) and store.apply("a", parts[0]) and not store.apply("b", parts[1])
    assert IncrementalStore(spark, store.root).applied() == ["c", "b", "a"]
    assert_current(store, m)


def test_parents_after_their_orders(spark):
    m = Marketplace(spark, data_dir("sf0.001"))
    late = {"customers": 1, "products": 1, "sellers": 2, "category_translation": 2, "geolocation": 2, "market_orders": 1}
    store = IncrementalStore(spark, run_folder(spark, "incremental-test"))
    for part in range(3):
        store.apply(str(part), {name: df if late.get(name, 0) == part else df.limit(0) for name, df in m.raw_tables().items()})
    assert_current(store, m)
