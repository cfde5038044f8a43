"""The layered job: stored tables equal the lazy plans, reruns leave the same tables."""

from __future__ import annotations

from collections import Counter

import pytest

from emporium.operators import indicators
from emporium.plans import layers
from emporium.plans.inputs import Marketplace
from emporium.sources.lake import Lake
from emporium.sources.raw import read_raw_tables
from tests.conftest import data_dir, rows_of_spark


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    source = data_dir("odd")
    lake = Lake(spark, str(tmp_path_factory.mktemp("lake")))
    first = sorted(tuple(r) for r in
                   layers.full_refresh(lake, read_raw_tables(spark, source)).collect())
    return source, lake, first


def test_full_refresh_reports_every_table(run):
    _, _, first = run
    layers = Counter(layer for layer, _, _ in first)
    assert layers == {"bronze": 9, "silver": 10, "gold": 4 + 15}


def test_layers_equal_their_plans(spark, run):
    source, lake, _ = run
    m = Marketplace(spark, source)
    for name, df in m.raw_tables().items():
        assert Counter(rows_of_spark(lake.read("bronze", name))) == Counter(rows_of_spark(df))
    for name, df in m.silver().items():
        assert Counter(rows_of_spark(lake.read("silver", name).select(*df.columns))) == \
            Counter(rows_of_spark(df)), name
    assert Counter(rows_of_spark(lake.read("gold", "mart_delivery"))) == \
        Counter(rows_of_spark(m.delivery))
    marts = m.marts()
    for name in indicators.KPI_INPUTS:
        assert Counter(rows_of_spark(lake.read("gold", name))) == \
            Counter(rows_of_spark(indicators.kpi(name, marts))), name


def test_rerun_after_a_partial_run_gives_the_same_output(spark, run):
    source, lake, first = run
    raw = read_raw_tables(spark, source)
    layers.write_bronze(lake, raw)  # a run stopped after its first layer
    again = sorted(tuple(r) for r in layers.full_refresh(lake, raw).collect())
    assert again == first


def test_load_report(spark):
    out = {r.table_name: (r.row_count, r.column_count) for r in
           layers.load_report(read_raw_tables(spark, data_dir("sf0.001"))).collect()}
    assert out["category_translation"] == (74, 2)
    assert out["market_orders"][1] == 8


def test_stored_marketplace_gives_the_same_reports(spark, run):
    from emporium.operators import indicators as ind
    from emporium.plans.inputs import StoredMarketplace

    source, lake, _ = run
    stored, lazy = StoredMarketplace(lake), Marketplace(spark, source)
    assert rows_of_spark(ind.state_scorecard(stored.sales, stored.delivery).orderBy("customer_state")) \
        == rows_of_spark(ind.state_scorecard(lazy.sales, lazy.delivery).orderBy("customer_state"))
    assert Counter(rows_of_spark(stored.orders)) == Counter(rows_of_spark(lazy.orders))


def test_raw_rows_are_counted_from_their_stored_copies(spark, tmp_path, monkeypatch):
    counted, count = {}, layers.load_report
    monkeypatch.setattr(layers, "load_report", lambda raw: counted.update(raw) or count(raw))
    lake = Lake(spark, str(tmp_path))
    layers.full_refresh(lake, read_raw_tables(spark, data_dir("sf0.001")))
    assert len(counted) == 9
    assert all("/bronze/" in file for df in counted.values() for file in df.inputFiles())
