"""Quality checks: laws on the test tables and exact counts on made-up rows."""

from __future__ import annotations

from collections import Counter

from emporium.operators import quality
from emporium.plans.inputs import Marketplace
from tests.conftest import data_dir


def test_null_keys_count_as_one_value(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), (None, 3), (None, 4)], "k string, v int")
    out = quality.dq_duplicate_keys({"t": df}, {"t": ["k"]}).collect()
    assert [tuple(r) for r in out] == [("t", "k", 2, 4)]
    pairs = spark.createDataFrame([("a", None), ("a", None), (None, None), ("b", 1)],
                                  "k string, j int")
    out = quality.dq_duplicate_keys({"t": pairs}, {"t": ["k", "j"]}).collect()
    assert [tuple(r) for r in out] == [("t", "k,j", 1, 4)]


def test_duplicate_rows_treat_nan_and_null_as_equal(spark):
    df = spark.createDataFrame([(1, float("nan"), None), (1, float("nan"), None), (1, 1.0, "x"),
                                (1, 1.0, "X")], "a int, b double, c string")
    out = quality.dq_duplicate_rows({"t": df}).collect()
    assert [tuple(r) for r in out] == [("t", 1, 4)]


def test_nulls_skip_nan_and_empty_text(spark):
    df = spark.createDataFrame([(None, float("nan"), ""), (1, None, None), (2, 1.0, "x")],
                               "a int, b double, c string")
    out = sorted(tuple(r) for r in quality.dq_nulls({"t": df}).collect())
    assert out == [("t", "a", 1, 33.3, 3), ("t", "b", 1, 33.3, 3), ("t", "c", 1, 33.3, 3)]


def test_join_fanout_matches_brute_force(spark):
    source = data_dir("odd")
    m = Marketplace(spark, source)
    pairs = (m.items.select("order_id", "order_item_id")
             .join(m.payments.select("order_id"), "order_id")
             .groupBy("order_id", "order_item_id").count().where("count > 1"))
    expected = Counter(tuple(r) for r in pairs.collect())
    actual = Counter(tuple(r) for r in quality.join_fanout(m.items, m.payments).collect())
    assert actual == expected


def test_quality_report_on_silver_never_drops_and_counts_checks(spark):
    source = data_dir("odd")
    m = Marketplace(spark, source)
    report = quality.quality_report(m.silver()).collect()
    checks = Counter((r.table_name, r.check_name) for r in report)
    assert checks[("orders", "duplicate_keys")] == 1
    assert checks[("order_items", "negative_values")] == 2
    assert checks[("orders", "date_order")] == 1
    assert checks[("reviews", "score_range")] == 1
    keys = {(r.table_name, r.column_name): r.violations for r in report
            if r.check_name == "duplicate_keys"}
    assert keys == {("orders", "order_id"): 0, ("customers", "customer_id"): 0,
                    ("products", "product_id"): 0}
    totals = {r.table_name: r.total_rows for r in report}
    assert totals["orders"] == m.orders.count()


def test_quality_report_scans_each_table_once(spark):
    m = Marketplace(spark, data_dir("sf0.001"))
    silver = {name: df for name, df in m.silver().items()}
    plan = quality.quality_report(silver)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") <= len(silver)


def test_multiset_mismatch(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x"), (2, None)], "a int, b string")
    b = spark.createDataFrame([(1, "x"), (2, None), (3, "z")], "a int, b string")
    assert quality.multiset_mismatch(a, b).collect()[0][0] == 2
    assert quality.multiset_mismatch(a, a).collect()[0][0] == 0


def test_score_range_counts_integers_only(spark):
    df = spark.createDataFrame([("7",), ("0",), ("4.0",), ("oops",), (None,), (" 5 ",), ("-1",)],
                               "review_score string")
    assert [tuple(r) for r in quality.dq_score_range(df).collect()] == [(3, 7)]


def test_value_domain_keeps_spacing(spark):
    df = spark.createDataFrame([("4",), (" 4 ",), ("4",), (None,)], "review_score string")
    out = dict(tuple(r) for r in quality.dq_value_domain(df).collect())
    assert out == {"4": 2, " 4 ": 1, None: 1}


def test_preview_shows_some_rows_of_each_table(spark):
    tables = {"a": spark.createDataFrame([(i, None) for i in range(9)], "x int, y string"),
              "b": spark.createDataFrame([], "z int")}
    shown = quality.table_preview(tables).collect()
    assert len(shown) == 5 and {r.table_name for r in shown} == {"a"}
    assert all('"y":null' in r.row for r in shown)
