"""Rejected rows and defaults add up; late deliveries are foreseen from what is known at purchase."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from emporium.operators import audit, cleaning, lateness
from emporium.plans.inputs import Marketplace
from emporium.session import run_folder
from emporium.sources.lake import Lake
from tests.conftest import data_dir

FOLDERS = [name for name in ("sf0.01", "odd") if os.path.isdir(data_dir(name))]


@pytest.mark.parametrize("folder", FOLDERS)
def test_every_raw_row_is_accounted_for(spark, folder):
    raw = Marketplace(spark, data_dir(folder)).raw_tables()
    lake = Lake(spark, run_folder(spark, "audit"))
    found = audit.cleaning_audit(lake, raw).collect()
    for name, df in raw.items():
        left_out = sum(r.row_count for r in found if r.table_name == name and r.column_name is None)
        quarantine = lake.read("quarantine", name)
        assert quarantine.count() == left_out and quarantine.columns == [*df.columns, "finding"]
        # Every rejected row is a raw row, as often as there.
        assert quarantine.drop("finding").exceptAll(df).count() == 0
        if name != "geolocation":
            assert df.count() == cleaning.CLEANERS[name](df).count() + left_out


def test_findings_name_the_first_step_that_drops_a_row(spark):
    t = "2022-01-01 00:00:00"
    late = "2022-01-05 00:00:00"
    rows = [("1", "c", None, t, None, None, None, None), ("1", "c", None, t, None, None, None, None),
            ("1", "d", None, t, None, None, None, None), (None, "c", "x", t, None, None, None, None),
            ("2", None, "x", late, None, None, t, None), ("3", "c", "x", late, None, t, t, None),
            ("4", "c", "x", t, None, None, late, None), ("5", "c", "x", t, t, t, late, None)]
    raw = Marketplace(spark, data_dir("sf0.001")).raw("market_orders")
    orders = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in raw.columns)).select(
        *[F.col(f.name).cast(f.dataType) for f in raw.schema])
    rejected, defaults = audit.audit_table(orders.withColumn("_row", F.monotonically_increasing_id()), "market_orders")
    assert {r.finding: r["count"] for r in rejected.groupBy("finding").count().collect()} == {
        "repeated": 2, "missing_id": 2, "impossible_dates": 2}
    assert [tuple(r) for r in defaults.collect()] == [("order_status", 1)]


@pytest.fixture(scope="module")
def scored(spark):
    m = Marketplace(spark, data_dir("sf0.1"))
    tables = [df.checkpoint() for df in (m.orders, m.items, m.customers, m.sellers)]
    model = lateness.train_late_model(*tables, f"{run_folder(spark, 'models')}/{uuid.uuid4().hex}")
    return model, tables, lateness.score_orders(model, *tables).checkpoint()


def test_late_orders_score_higher(scored):
    _, (orders, *_), scores = scored
    judged = scores.join(orders.where("order_delivered_customer_date is not null"), "order_id").select(
        "p_late", (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")).alias("late")).toPandas()
    ranks = judged.p_late.rank()
    late = judged.late.sum()
    assert late > 20
    assert (ranks[judged.late].sum() - late * (late + 1) / 2) / (late * (~judged.late).sum()) > 0.8


def test_what_happens_after_purchase_does_not_matter(scored):
    model, (orders, *others), scores = scored
    newer = F.col("order_purchase_timestamp") >= F.lit(lateness.CUT_OFF)
    changed = orders.withColumns({
        "order_status": F.when(newer, "canceled").otherwise(F.col("order_status")),
        **{c: F.when(~newer, F.col(c)) for c in ("order_approved_at", "order_delivered_carrier_date",
                                                 "order_delivered_customer_date")}})
    again = lateness.score_orders(model, changed, *others)
    both = scores.join(again.withColumnRenamed("p_late", "again"), "order_id", "full")
    assert both.where("p_late is null or again is null or abs(p_late - again) > 1e-12").count() == 0 < both.count()


def test_nothing_to_learn_from(spark):
    m = Marketplace(spark, data_dir("sf0.001"))
    none = m.orders.limit(0), m.items, m.customers, m.sellers
    assert lateness.train_late_model(*none, f"{run_folder(spark, 'models')}/none") is None
    assert {r.p_late for r in lateness.score_orders(None, m.orders, *none[1:]).collect()} == {0.5}
