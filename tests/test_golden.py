"""A hand-checkable marketplace, small enough to work every indicator out by hand.

All rows are made up for this test; dates are midnight in 2020.
"""

from __future__ import annotations

from datetime import date, datetime

import pytest
from emporium.plans import indicators, marts
from emporium.tables import RAW_SCHEMAS


def d(month, day):
    return datetime(2020, month, day)


TABLES = {
    "market_orders": [
        ("o1", "c1", "delivered", d(1, 10), d(1, 10), d(1, 10), d(1, 15), d(1, 20)),
        ("o2", "c2", "delivered", d(2, 1), d(2, 1), d(2, 1), d(2, 12), d(2, 10)),
        ("o3", "c1", "canceled", d(2, 5), d(2, 5), None, None, d(2, 20)),
    ],
    "order_items": [
        ("o1", 1, "p1", "s1", d(1, 11), 100.0, 10.0), ("o1", 2, "p1", "s1", d(1, 11), 100.0, 10.0),
        ("o1", 3, "p2", "s2", d(1, 11), 50.0, 5.0), ("o2", 1, "p2", "s2", d(2, 2), 30.0, 3.0),
        ("o3", 1, "p1", "s1", d(2, 6), 20.0, 2.0), ("o9", 1, "p1", "s1", d(3, 1), 999.0, 9.0),
    ],
    "customers": [("c1", "u1", 1, "sao paulo", "SP"), ("c2", "u2", 2, "rio", "RJ")],
    "sellers": [("s1", 10, "campinas", "SP"), ("s2", 20, "belo horizonte", "MG")],
    "products": [("p1", "livros", 10, 100, 1, 500, 10, 10, 10),
                 ("p2", None, 10, 100, 1, 500, 10, 10, 10)],
    "category_translation": [("livros", "books")],
    "order_reviews": [("r1", "o1", "5", None, "otimo", d(1, 16), d(1, 17)),
                      ("r2", "o2", "2", None, "atrasou", d(2, 13), d(2, 14))],
    "geolocation": [(1, -23.5, -46.6, "sao paulo", "SP"), (1, -23.7, -46.8, "são paulo", "SP")],
    "order_payments": [("o1", 1, "credit_card", 1, 200.0), ("o1", 2, "voucher", 1, 50.0),
                       ("o2", 1, "credit_card", 2, 30.0), ("o9", 1, "boleto", 1, 999.0)],
}


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("golden")
    for name, rows in TABLES.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_mart_grains(spark, source):
    assert marts.mart_sales(spark, source).count() == 5
    assert marts.mart_delivery(spark, source).count() == 4
    assert marts.mart_payments(spark, source).count() == 4
    assert marts.mart_geo(spark, source).count() == 9


def test_revenue(spark, source):
    assert rows(indicators.revenue_total(spark, source)) == [(300.0,)]
    assert rows(indicators.item_revenue_total(spark, source)) == [(1299.0,)]
    assert rows(indicators.revenue_monthly(spark, source)) == [
        (date(2020, 1, 1), 250.0), (date(2020, 2, 1), 50.0)]
    assert rows(indicators.average_basket(spark, source)) == [(100.0,)]
    assert rows(indicators.top_categories(spark, source)) == [("books", 220.0), (None, 80.0)]
    assert rows(indicators.top_sellers(spark, source)) == [("s1", 220.0), ("s2", 80.0)]
    assert rows(indicators.revenue_by_seller_state(spark, source)) == [
        ("s1", "SP", 220.0), ("s2", "MG", 80.0)]
    assert rows(indicators.revenue_by_state(spark, source)) == [("SP", 270.0), ("RJ", 30.0)]
    assert rows(indicators.status_counts(spark, source)) == [("delivered", 4), ("canceled", 1)]


def test_delivery(spark, source):
    assert rows(indicators.lead_time_mean(spark, source)) == [(7.0,)]
    assert rows(indicators.late_rate(spark, source)) == [(33.33,)]
    assert rows(indicators.review_score_mean(spark, source)) == [(4.0,)]
    assert rows(indicators.all_reviews_mean(spark, source)) == [(3.5,)]
    assert sorted(rows(indicators.score_by_lateness(spark, source))) == [
        ("a_temps", 5.0), ("retard", 2.0)]
    assert rows(indicators.score_by_category(spark, source)) == [("books", 5.0), (None, 4.0)]
    assert rows(indicators.lead_time_by_state(spark, source)) == [("RJ", 11.0), ("SP", 5.0)]


def test_payments(spark, source):
    assert rows(indicators.payment_mix(spark, source)) == [
        ("credit_card", 2, 230.0), ("boleto", 1, 999.0), ("voucher", 1, 50.0)]
    assert rows(indicators.payment_share(spark, source)) == [
        ("credit_card", 50.0, 18.0), ("boleto", 25.0, 78.1), ("voucher", 25.0, 3.9)]


def test_masked_ranking(spark, source):
    assert rows(indicators.top_sellers_masked(spark, source)) == [
        ("Vendeur 1", 220.0), ("Vendeur 2", 80.0)]


def test_scorecards(spark, source):
    assert sorted(rows(indicators.state_scorecard(spark, source))) == [
        ("RJ", 30.0, 1, 1, 11.0, 100.0, 2.0), ("SP", 270.0, 4, 2, 5.0, 0.0, 5.0)]
    assert sorted(rows(indicators.seller_scorecard(spark, source))) == [
        ("s1", 220.0, 3, 2, 0.0, 5.0), ("s2", 80.0, 2, 2, 50.0, 3.5)]
