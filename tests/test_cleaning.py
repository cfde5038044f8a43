"""Edge cases of the cleaners, on small made-up rows."""

from __future__ import annotations

from datetime import datetime as dt

import pytest

from emporium.operators import cleaning
from emporium.tables import RAW_SCHEMAS


def frame(spark, table, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS[table])


def order(oid, cust="c", status="delivered", bought=dt(2022, 1, 1), approved=None, carrier=None,
          delivered=None, promised=None):
    return (oid, cust, status, bought, approved, carrier, delivered, promised)


def test_orders_date_rules(spark):
    t = dt(2022, 1, 10)
    rows = [
        order("before_purchase", delivered=dt(2021, 12, 31), carrier=dt(2021, 12, 30)),
        order("before_carrier", carrier=dt(2022, 1, 5), delivered=dt(2022, 1, 4)),
        order("approved_early", approved=dt(2021, 12, 1)),
        order("no_carrier", delivered=dt(2022, 1, 9)),
        order("all_equal", bought=t, approved=t, carrier=t, delivered=t),
        order("no_dates", bought=None),
        order("approved_no_purchase", bought=None, approved=t),
        order("no_customer", cust=None),
        order(None),
    ]
    out = {r.order_id for r in cleaning.clean_orders(frame(spark, "market_orders", rows)).collect()}
    assert out == {"all_equal", "no_dates"}


def test_orders_survivor_is_first_in_name_order_and_not_replaced(spark):
    rows = [
        order("o1", cust="b"),
        order("o1", cust="a", delivered=dt(2020, 1, 1)),  # first by customer_id, fails dates
        order("o2", cust=None),                           # nulls last: 'z' survives
        order("o2", cust="z", status=None),
    ]
    out = cleaning.clean_orders(frame(spark, "market_orders", rows)).collect()
    assert [(r.order_id, r.customer_id, r.order_status) for r in out] == [("o2", "z", "unknown")]


def test_status_text_kept_as_given(spark):
    rows = [order("o1", status=" delivered "), order("o2", status="DELIVERED")]
    out = sorted(r.order_status for r in
                 cleaning.clean_orders(frame(spark, "market_orders", rows)).collect())
    assert out == [" delivered ", "DELIVERED"]


def test_items_defaults_after_distinct(spark):
    s = dt(2022, 1, 1)
    rows = [("o", 1, "p", "s", s, None, 1.0), ("o", 1, "p", "s", s, 0.0, 1.0),
            ("o", 1, "p", "s", s, 0.0, 1.0), ("o", 2, "p", "s", s, float("nan"), None),
            ("o", 3, "p", "s", s, -5.0, -1.0), ("o", 4, None, "s", s, 1.0, 1.0)]
    out = sorted((r.order_item_id, r.price, r.freight_value) for r in
                 cleaning.clean_order_items(frame(spark, "order_items", rows)).collect())
    assert out == [(1, 0.0, 1.0), (1, 0.0, 1.0), (2, 0.0, 0.0), (3, -5.0, -1.0)]


def test_payments_defaults(spark):
    rows = [("o", 1, None, None, None), ("o", 1, None, None, None), (None, 1, "boleto", 1, 2.0),
            ("o", 2, "voucher", 0, -3.0)]
    out = sorted(tuple(r) for r in
                 cleaning.clean_payments(frame(spark, "order_payments", rows)).collect())
    assert out == [("o", 1, "unknown", 1, 0.0), ("o", 2, "voucher", 0, -3.0)]


@pytest.mark.parametrize("text,score", [
    ("5", 5), (" 4 ", 4), ("4.0", 3), ("oops", 3), (None, 3), ("7", 7), ("", 3), ("0", 0),
    ("+2", 2), ("2023-08-14 14:46:14", 3), ("99999999999", 3), ("4\n", 3)])
def test_lenient_score(spark, text, score):
    rows = [("r", "o", text, None, None, dt(2022, 1, 1), None)]
    out = cleaning.clean_reviews(frame(spark, "order_reviews", rows)).collect()
    assert [(r.review_score, r.review_comment_title, r.review_comment_message) for r in out] == [
        (score, "", "")]


def test_review_survivor_uses_raw_text(spark):
    c = dt(2022, 1, 1)
    rows = [("r", "o", "5", None, "b", c, None), ("r", "o", "1", None, "a", c, None),
            ("r", None, "1", None, "a", c, None)]
    out = cleaning.clean_reviews(frame(spark, "order_reviews", rows)).collect()
    assert [(r.review_score, r.review_comment_message) for r in out] == [(1, "a")]


def test_score_guard(spark):
    c = dt(2022, 1, 1)
    texts = ["1", "5", " 4 ", "4.0", "7", "0", "", None, "3\n", "x"]
    rows = [(f"r{i}", "o", t, None, None, c, None) for i, t in enumerate(texts)]
    out = dict((r.review_id, r.review_score) for r in
               cleaning.review_score_guard(frame(spark, "order_reviews", rows)).collect())
    assert [out[f"r{i}"] for i in range(len(texts))] == ["1", "5"] + [None] * 8


def test_products_defaults(spark):
    rows = [("p", None, None, None, None, None, None, None, None),
            ("p", "b", 1, 1, 1, 1, 1, 1, 1), (None, "a", 1, 1, 1, 1, 1, 1, 1)]
    out = cleaning.clean_products(frame(spark, "products", rows)).collect()
    assert [tuple(r) for r in out] == [("p", "b", 1, 1, 1, 1, 1, 1, 1)]
    out = cleaning.clean_products(frame(spark, "products", rows[:1])).collect()
    assert [tuple(r) for r in out] == [("p", "unknown", None, None, None, 0, 0, 0, 0)]


def test_customers_and_sellers_defaults(spark):
    customers = frame(spark, "customers", [("c", "u", 1, None, None), ("c", "u", 1, "x", None)])
    assert [tuple(r) for r in cleaning.clean_customers(customers).collect()] == [
        ("c", "u", 1, "x", "unknown")]
    sellers = frame(spark, "sellers", [("s", 1, None, "SP"), (None, 1, "a", "b")])
    assert [tuple(r) for r in cleaning.clean_sellers(sellers).collect()] == [
        ("s", 1, "unknown", "SP")]


def test_geolocation_groups_by_spelling(spark):
    rows = [(1, -10.0, -40.0, "a", "SP"), (1, -12.0, -42.0, "a", "SP"), (1, None, -50.0, "A", "SP"),
            (None, 0.0, 0.0, "a", "SP"), (2, None, None, "b", None)]
    out = sorted(tuple(r) for r in
                 cleaning.clean_geolocation(frame(spark, "geolocation", rows)).collect())
    assert out == [(1, "A", "SP", None, -50.0), (1, "a", "SP", -11.0, -41.0),
                   (2, "b", None, None, None)]


def test_category_keeps_two_translations(spark):
    rows = [("a", "x"), ("a", "x"), ("a", "y"), (None, "z")]
    out = sorted(tuple(r) for r in
                 cleaning.clean_category(frame(spark, "category_translation", rows)).collect())
    assert out == [("a", "x"), ("a", "y")]
