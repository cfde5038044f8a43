"""DuckDB statements that state what each report returns, for testing the Spark plans.

Each statement runs against the raw tables registered as views under their
own names (market_orders, customers, order_items, ...). The silver tables
and marts are spelled out once as common table expressions and prefixed to
the statements that read them.

Rounding is done on exact values: money as DECIMAL, and means or shares of
integer counts with integer arithmetic, half away from zero:
round(s / n, d) = sign(s) * ((2 * |s| * 10^d + n) // (2 * n)) / 10^d.
"""

from __future__ import annotations

from emporium.tables import RAW_SCHEMAS


def _half_up(s: str, n: str, digits: int) -> str:
    """SQL for s / n rounded half up to ``digits`` decimals (s, n integers, n > 0)."""
    scale = 10 ** digits
    return (f"(CASE WHEN ({n}) > 0 THEN sign({s}) * ((2 * abs(CAST({s} AS HUGEINT)) * {scale} "
            f"+ ({n})) // (2 * ({n}))) / {float(scale)} END)")


_SILVER = """
silver_orders AS (
  SELECT order_id, customer_id, coalesce(order_status, 'unknown') AS order_status,
         order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
         order_delivered_customer_date, order_estimated_delivery_date
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY
          customer_id ASC NULLS LAST, order_approved_at ASC NULLS LAST,
          order_delivered_carrier_date ASC NULLS LAST, order_delivered_customer_date ASC NULLS LAST,
          order_estimated_delivery_date ASC NULLS LAST, order_purchase_timestamp ASC NULLS LAST,
          order_status ASC NULLS LAST) AS rn
        FROM market_orders)
  WHERE rn = 1 AND order_id IS NOT NULL AND customer_id IS NOT NULL
    AND (order_delivered_customer_date IS NULL
         OR (order_delivered_customer_date >= order_purchase_timestamp
             AND order_delivered_customer_date >= order_delivered_carrier_date))
    AND (order_approved_at IS NULL OR order_approved_at >= order_purchase_timestamp)
),
silver_customers AS (
  SELECT customer_id, customer_unique_id, customer_zip_code_prefix,
         coalesce(customer_city, 'unknown') AS customer_city,
         coalesce(customer_state, 'unknown') AS customer_state
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY
          customer_city ASC NULLS LAST, customer_state ASC NULLS LAST,
          customer_unique_id ASC NULLS LAST, customer_zip_code_prefix ASC NULLS LAST) AS rn
        FROM customers)
  WHERE rn = 1 AND customer_id IS NOT NULL
),
silver_items AS (
  SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date,
         CASE WHEN price IS NULL OR isnan(price) THEN 0.0 ELSE price END AS price,
         CASE WHEN freight_value IS NULL OR isnan(freight_value) THEN 0.0 ELSE freight_value END
           AS freight_value
  FROM (SELECT DISTINCT * FROM order_items)
  WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND seller_id IS NOT NULL
),
silver_payments AS (
  SELECT order_id, payment_sequential, coalesce(payment_type, 'unknown') AS payment_type,
         coalesce(payment_installments, 1) AS payment_installments,
         CASE WHEN payment_value IS NULL OR isnan(payment_value) THEN 0.0 ELSE payment_value END
           AS payment_value
  FROM (SELECT DISTINCT * FROM order_payments)
  WHERE order_id IS NOT NULL
),
silver_reviews AS (
  SELECT review_id, order_id,
         coalesce(CASE WHEN regexp_full_match(review_score, ' *[+-]?[0-9]+ *')
                       THEN TRY_CAST(trim(review_score) AS INTEGER) END, 3) AS review_score,
         coalesce(review_comment_title, '') AS review_comment_title,
         coalesce(review_comment_message, '') AS review_comment_message,
         review_creation_date, review_answer_timestamp
  FROM (SELECT *, row_number() OVER (PARTITION BY review_id, order_id ORDER BY
          review_answer_timestamp ASC NULLS LAST, review_comment_message ASC NULLS LAST,
          review_comment_title ASC NULLS LAST, review_creation_date ASC NULLS LAST,
          review_score ASC NULLS LAST) AS rn
        FROM order_reviews)
  WHERE rn = 1 AND review_id IS NOT NULL AND order_id IS NOT NULL
),
silver_products AS (
  SELECT product_id, coalesce(product_category_name, 'unknown') AS product_category_name,
         product_name_lenght, product_description_lenght, product_photos_qty,
         coalesce(product_weight_g, 0) AS product_weight_g,
         coalesce(product_length_cm, 0) AS product_length_cm,
         coalesce(product_height_cm, 0) AS product_height_cm,
         coalesce(product_width_cm, 0) AS product_width_cm
  FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY
          product_category_name ASC NULLS LAST, product_description_lenght ASC NULLS LAST,
          product_height_cm ASC NULLS LAST, product_length_cm ASC NULLS LAST,
          product_name_lenght ASC NULLS LAST, product_photos_qty ASC NULLS LAST,
          product_weight_g ASC NULLS LAST, product_width_cm ASC NULLS LAST) AS rn
        FROM products)
  WHERE rn = 1 AND product_id IS NOT NULL
),
silver_sellers AS (
  SELECT seller_id, seller_zip_code_prefix,
         coalesce(seller_city, 'unknown') AS seller_city,
         coalesce(seller_state, 'unknown') AS seller_state
  FROM (SELECT *, row_number() OVER (PARTITION BY seller_id ORDER BY
          seller_city ASC NULLS LAST, seller_state ASC NULLS LAST,
          seller_zip_code_prefix ASC NULLS LAST) AS rn
        FROM sellers)
  WHERE rn = 1 AND seller_id IS NOT NULL
),
silver_geolocation AS (
  SELECT geolocation_zip_code_prefix, geolocation_city, geolocation_state,
         avg(geolocation_lat) AS geolocation_lat, avg(geolocation_lng) AS geolocation_lng
  FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL
  GROUP BY geolocation_zip_code_prefix, geolocation_city, geolocation_state
),
silver_category AS (
  SELECT DISTINCT product_category_name, product_category_name_english
  FROM category_translation WHERE product_category_name IS NOT NULL
)"""

_MARTS = """,
items_base AS (
  SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.shipping_limit_date, i.price,
         i.freight_value, o.customer_id, o.order_status, o.order_purchase_timestamp,
         o.order_approved_at, o.order_delivered_carrier_date, o.order_delivered_customer_date,
         o.order_estimated_delivery_date, p.product_category_name, p.product_name_lenght,
         p.product_description_lenght, p.product_photos_qty, p.product_weight_g,
         p.product_length_cm, p.product_height_cm, p.product_width_cm, s.seller_zip_code_prefix,
         s.seller_city, s.seller_state, c.customer_unique_id, c.customer_zip_code_prefix,
         c.customer_city, c.customer_state, t.product_category_name_english
  FROM silver_items i
  JOIN silver_orders o ON i.order_id = o.order_id
  JOIN silver_products p ON i.product_id = p.product_id
  JOIN silver_sellers s ON i.seller_id = s.seller_id
  JOIN silver_customers c ON o.customer_id = c.customer_id
  LEFT JOIN silver_category t ON p.product_category_name = t.product_category_name
),
mart_sales AS (
  SELECT order_id, order_item_id, product_id, seller_id, seller_state, price, freight_value,
         order_status, order_purchase_timestamp, order_delivered_customer_date,
         order_estimated_delivery_date, product_category_name_english, customer_id,
         customer_state
  FROM items_base
),
chosen_review AS (
  SELECT order_id, review_score, review_comment_message FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY
             review_answer_timestamp DESC NULLS LAST, review_id ASC) AS rn
    FROM silver_reviews) WHERE rn = 1
),
mart_delivery AS (
  SELECT d.*, r.review_score, r.review_comment_message FROM (
    SELECT DISTINCT order_id, seller_id, customer_state, order_purchase_timestamp,
           order_delivered_customer_date, order_estimated_delivery_date, order_status
    FROM items_base) d
  LEFT JOIN chosen_review r ON d.order_id = r.order_id
),
delivered AS (
  SELECT *, date_diff('day', CAST(order_purchase_timestamp AS DATE),
                      CAST(order_delivered_customer_date AS DATE)) AS lead_days,
         coalesce(order_delivered_customer_date > order_estimated_delivery_date, false) AS late
  FROM mart_delivery WHERE order_delivered_customer_date IS NOT NULL
),
mart_payments AS (
  SELECT p.order_id, p.payment_type, p.payment_value, p.payment_installments,
         p.payment_sequential, o.order_status, o.order_purchase_timestamp, c.customer_state
  FROM silver_payments p
  LEFT JOIN silver_orders o ON p.order_id = o.order_id
  LEFT JOIN silver_customers c ON o.customer_id = c.customer_id
)"""


def _with(body: str, marts: bool = False) -> str:
    return "WITH " + _SILVER + (_MARTS if marts else "") + "\n" + body


def _money(expr: str, digits: int = 2) -> str:
    return f"CAST(round(sum(CAST({expr} AS DECIMAL(20,8))), {digits}) AS DOUBLE)"


_UNROUNDED = "CAST(sum(CAST(price AS DECIMAL(20,8))) AS DOUBLE)"

CLEAN_ORDERS = _with("SELECT * FROM silver_orders")
CLEAN_CUSTOMERS = _with("SELECT * FROM silver_customers")
CLEAN_ORDER_ITEMS = _with("SELECT * FROM silver_items")
CLEAN_PAYMENTS = _with("SELECT * FROM silver_payments")
CLEAN_REVIEWS = _with("SELECT * FROM silver_reviews")
CLEAN_PRODUCTS = _with("SELECT * FROM silver_products")
CLEAN_GEOLOCATION = _with("SELECT * FROM silver_geolocation")
CLEAN_SELLERS = _with("SELECT * FROM silver_sellers")
CLEAN_CATEGORY = _with("SELECT * FROM silver_category")

REVIEW_SCORE_GUARD = """
SELECT review_id, order_id,
       CASE WHEN regexp_full_match(review_score, '[1-5]') THEN review_score END AS review_score,
       review_comment_title, review_comment_message, review_creation_date, review_answer_timestamp
FROM order_reviews"""

ITEMS_BASE = _with("SELECT * FROM items_base", marts=True)
MART_SALES = _with("SELECT * FROM mart_sales", marts=True)
MART_DELIVERY = _with("SELECT * FROM mart_delivery", marts=True)
MART_PAYMENTS = _with("SELECT * FROM mart_payments", marts=True)
MART_GEO = _with("""
SELECT b.order_id, b.price, b.freight_value, b.order_purchase_timestamp,
       b.product_category_name_english, b.customer_state, b.customer_city, b.seller_state,
       b.seller_city, g.geolocation_lat, g.geolocation_lng
FROM items_base b LEFT JOIN silver_geolocation g
  ON b.customer_zip_code_prefix = g.geolocation_zip_code_prefix""", marts=True)

ORDERS_WITH_CUSTOMERS = _with("""
SELECT o.order_id, o.customer_id, c.customer_city, o.order_status
FROM silver_orders o LEFT JOIN silver_customers c ON o.customer_id = c.customer_id""")
ORDERS_WITH_ITEMS = _with("""
SELECT o.order_id, i.product_id, i.price, i.freight_value
FROM silver_orders o LEFT JOIN silver_items i ON o.order_id = i.order_id""")
PRODUCTS_WITH_SALES = _with("""
SELECT p.product_id, p.product_category_name, i.price
FROM silver_products p LEFT JOIN silver_items i ON p.product_id = i.product_id""")
ORDERS_WITH_REVIEWS = _with("""
SELECT o.order_id, r.review_score, o.order_status
FROM silver_orders o LEFT JOIN silver_reviews r ON o.order_id = r.order_id""")

ORPHAN_ROWS_REPORT = _with("""
SELECT 'items_without_order' AS check_name,
       CAST(count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM silver_orders)) AS BIGINT)
         AS violations, CAST(count(*) AS BIGINT) AS total_rows FROM silver_items
UNION ALL
SELECT 'payments_without_order',
       count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM silver_orders)), count(*)
FROM silver_payments
UNION ALL
SELECT 'reviews_without_order',
       count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM silver_orders)), count(*)
FROM silver_reviews
UNION ALL
SELECT 'items_without_product',
       count(*) FILTER (WHERE product_id NOT IN (SELECT product_id FROM silver_products)), count(*)
FROM silver_items
UNION ALL
SELECT 'items_without_seller',
       count(*) FILTER (WHERE seller_id NOT IN (SELECT seller_id FROM silver_sellers)), count(*)
FROM silver_items
UNION ALL
SELECT 'orders_without_customer',
       count(*) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM silver_customers)),
       count(*)
FROM silver_orders""")

REVENUE_TOTAL = _with(f"SELECT {_money('price')} AS ca_total FROM mart_sales", marts=True)
REVENUE_MONTHLY = _with(f"""
SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS mois,
       {_money('price')} AS ca_mensuel
FROM mart_sales GROUP BY 1""", marts=True)
AVERAGE_BASKET = _with(f"""
SELECT {_half_up('sum(cents)', 'count(*)', 0)} / 100.0 AS panier_moyen FROM (
  SELECT order_id, CAST(sum(CAST(price AS DECIMAL(20,8))) * 100 AS HUGEINT) AS cents
  FROM mart_sales GROUP BY order_id)""", marts=True)
TOP_CATEGORIES = _with(f"""
SELECT product_category_name_english, {_money('price')} AS ca
FROM mart_sales GROUP BY 1
ORDER BY ca DESC, product_category_name_english ASC NULLS LAST LIMIT 10""", marts=True)
TOP_SELLERS = _with(f"""
SELECT seller_id, {_money('price')} AS ca
FROM mart_sales GROUP BY 1 ORDER BY ca DESC, seller_id ASC NULLS LAST LIMIT 10""", marts=True)
LEAD_TIME_MEAN = _with(f"""
SELECT {_half_up('sum(lead_days)', 'count(lead_days)', 1)} AS delai_moyen_jours
FROM delivered""", marts=True)
LATE_RATE = _with(f"""
SELECT {_half_up('100 * count(*) FILTER (WHERE late)', 'count(*)', 2)} AS taux_retard_pct
FROM delivered""", marts=True)
REVIEW_SCORE_MEAN = _with(f"""
SELECT {_half_up('sum(review_score)', 'count(review_score)', 2)} AS note_moyenne
FROM mart_delivery""", marts=True)
SCORE_BY_LATENESS = _with(f"""
SELECT CASE WHEN late THEN 'retard' ELSE 'a_temps' END AS en_retard,
       {_half_up('sum(review_score)', 'count(review_score)', 2)} AS note_moyenne
FROM delivered GROUP BY 1""", marts=True)
PAYMENT_MIX = _with(f"""
SELECT payment_type, CAST(count(*) AS BIGINT) AS nb_commandes,
       {_money('payment_value')} AS montant_total
FROM mart_payments GROUP BY 1""", marts=True)
REVENUE_BY_STATE = _with(f"""
SELECT customer_state, {_money('price')} AS ca
FROM mart_sales GROUP BY 1 ORDER BY ca DESC, customer_state ASC NULLS LAST LIMIT 10""",
                         marts=True)
STATUS_COUNTS = _with("""
SELECT order_status, CAST(count(*) AS BIGINT) AS nb_commandes
FROM mart_sales GROUP BY 1""", marts=True)
SCORE_BY_CATEGORY = _with(f"""
SELECT product_category_name_english,
       {_half_up('sum(d.review_score)', 'count(d.review_score)', 2)} AS note_moyenne
FROM mart_delivery d
LEFT JOIN (SELECT DISTINCT order_id, product_category_name_english FROM mart_sales) p
  ON d.order_id = p.order_id
GROUP BY 1
ORDER BY note_moyenne DESC NULLS LAST, product_category_name_english ASC NULLS LAST
LIMIT 10""", marts=True)
LEAD_TIME_BY_STATE = _with(f"""
SELECT customer_state,
       {_half_up('sum(lead_days)', 'count(lead_days)', 1)} AS delai_moyen_jours
FROM delivered GROUP BY 1
ORDER BY delai_moyen_jours DESC NULLS LAST, customer_state ASC NULLS LAST LIMIT 10""",
                           marts=True)
REVENUE_BY_SELLER_STATE = _with(f"""
SELECT seller_id, seller_state, {_money('price')} AS ca
FROM mart_sales GROUP BY 1, 2
ORDER BY ca DESC, seller_id ASC NULLS LAST, seller_state ASC NULLS LAST LIMIT 10""", marts=True)

_DELIVERY_MEASURES = f"""
  SELECT {{key}},
         CAST(count(*) FILTER (WHERE order_delivered_customer_date IS NOT NULL) AS BIGINT)
           AS delivered_rows,
         {_half_up('sum(CASE WHEN order_delivered_customer_date IS NOT NULL THEN lead_days END)',
                   'count(CASE WHEN order_delivered_customer_date IS NOT NULL THEN lead_days END)',
                   1)} AS delai_moyen_jours,
         {_half_up('100 * count(*) FILTER (WHERE order_delivered_customer_date IS NOT NULL AND late)',
                   'count(*) FILTER (WHERE order_delivered_customer_date IS NOT NULL)', 2)}
           AS taux_retard_pct,
         {_half_up('sum(review_score)', 'count(review_score)', 2)} AS note_moyenne
  FROM (SELECT *, date_diff('day', CAST(order_purchase_timestamp AS DATE),
                            CAST(order_delivered_customer_date AS DATE)) AS lead_days,
               coalesce(order_delivered_customer_date > order_estimated_delivery_date, false)
                 AS late
        FROM mart_delivery)
  GROUP BY {{key}}"""

STATE_SCORECARD = _with(f"""
SELECT s.customer_state, s.ca, s.item_rows, coalesce(d.delivered_rows, 0) AS delivered_rows,
       d.delai_moyen_jours, d.taux_retard_pct, d.note_moyenne
FROM (SELECT customer_state, {_money('price')} AS ca, CAST(count(*) AS BIGINT) AS item_rows
      FROM mart_sales GROUP BY 1) s
LEFT JOIN ({_DELIVERY_MEASURES.format(key='customer_state')}) d
  ON s.customer_state IS NOT DISTINCT FROM d.customer_state""", marts=True)
SELLER_SCORECARD = _with(f"""
SELECT s.seller_id, s.ca, s.item_rows, s.order_count, d.taux_retard_pct, d.note_moyenne
FROM (SELECT seller_id, {_money('price')} AS ca, CAST(count(*) AS BIGINT) AS item_rows,
             CAST(count(DISTINCT order_id) AS BIGINT) AS order_count
      FROM mart_sales GROUP BY 1) s
LEFT JOIN ({_DELIVERY_MEASURES.format(key='seller_id')}) d ON s.seller_id = d.seller_id""",
                         marts=True)
LATE_RATE_MONTHLY = _with(f"""
SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS mois,
       CAST(count(*) AS BIGINT) AS delivered_rows,
       {_half_up('100 * count(*) FILTER (WHERE late)', 'count(*)', 2)} AS taux_retard_pct
FROM delivered GROUP BY 1""", marts=True)
PAYMENTS_BY_STATE = _with(f"""
SELECT customer_state, payment_type, CAST(count(*) AS BIGINT) AS nb_paiements,
       {_money('payment_value')} AS montant_total
FROM mart_payments GROUP BY 1, 2""", marts=True)
CATEGORY_MONTHLY_REVENUE = _with(f"""
SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS mois,
       product_category_name_english, {_money('price')} AS ca
FROM mart_sales GROUP BY 1, 2""", marts=True)
TOP_SELLERS_MASKED = _with(f"""
SELECT 'Vendeur ' || CAST(row_number() OVER (ORDER BY ca DESC, seller_id ASC) AS VARCHAR)
         AS seller_id, ca AS revenue
FROM (SELECT seller_id, {_money('price')} AS ca FROM mart_sales GROUP BY 1
      ORDER BY ca DESC, seller_id ASC NULLS LAST LIMIT 10)""", marts=True)
PAYMENT_SHARE = _with(f"""
SELECT payment_type,
       {_half_up('100 * nb', 'sum(nb) OVER ()', 1)} AS count_pct,
       {_half_up('100 * cents', 'sum(cents) OVER ()', 1)} AS value_pct
FROM (SELECT payment_type, count(*) AS nb,
             CAST(round(sum(CAST(payment_value AS DECIMAL(20,8))), 2) * 100 AS HUGEINT) AS cents
      FROM mart_payments GROUP BY 1)""", marts=True)

ITEM_REVENUE_TOTAL = _with(f"SELECT {_UNROUNDED} AS CA_total FROM silver_items")
ITEM_REVENUE_MONTHLY = _with(f"""
SELECT strftime(o.order_purchase_timestamp, '%Y-%m') AS month, {_UNROUNDED} AS CA_mensuel
FROM silver_items i LEFT JOIN silver_orders o ON i.order_id = o.order_id GROUP BY 1""")
ITEM_TOP_CATEGORIES = _with(f"""
SELECT p.product_category_name, {_UNROUNDED} AS CA_categorie
FROM silver_items i LEFT JOIN silver_products p ON i.product_id = p.product_id
GROUP BY 1 ORDER BY CA_categorie DESC, p.product_category_name ASC NULLS LAST LIMIT 10""")
ITEM_TOP_SELLERS = _with(f"""
SELECT seller_id, {_UNROUNDED} AS CA_vendeur FROM silver_items
GROUP BY 1 ORDER BY CA_vendeur DESC, seller_id ASC NULLS LAST LIMIT 10""")
ALL_REVIEWS_MEAN = _with("SELECT avg(review_score) AS note_moyenne FROM silver_reviews")
ORDER_DELAY_IMPACT = _with("""
SELECT CAST(o.order_delivered_customer_date > o.order_estimated_delivery_date AS INTEGER)
         AS is_late,
       avg(r.review_score) AS note_moyenne
FROM silver_orders o LEFT JOIN silver_reviews r ON o.order_id = r.order_id
WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
  AND o.order_estimated_delivery_date IS NOT NULL
GROUP BY 1""")

DQ_DATE_ORDER = """
SELECT CAST(count(*) FILTER (WHERE order_delivered_customer_date < order_purchase_timestamp)
            AS BIGINT) AS violations, CAST(count(*) AS BIGINT) AS total_rows
FROM market_orders"""
DQ_SCORE_RANGE = """
SELECT CAST(count(*) FILTER (WHERE s < 1 OR s > 5) AS BIGINT) AS violations,
       CAST(count(*) AS BIGINT) AS total_rows
FROM (SELECT CASE WHEN regexp_full_match(review_score, ' *[+-]?[0-9]+ *')
                  THEN TRY_CAST(trim(review_score) AS INTEGER) END AS s
      FROM order_reviews)"""
DQ_NEGATIVE_VALUES = """
SELECT 'order_items' AS table_name, 'price' AS column_name,
       CAST(count(*) FILTER (WHERE price < 0) AS BIGINT) AS violations,
       CAST(count(*) AS BIGINT) AS total_rows FROM order_items
UNION ALL
SELECT 'order_items', 'freight_value', count(*) FILTER (WHERE freight_value < 0), count(*)
FROM order_items
UNION ALL
SELECT 'order_payments', 'payment_value', count(*) FILTER (WHERE payment_value < 0), count(*)
FROM order_payments"""
DQ_VALUE_DOMAIN = """
SELECT review_score, CAST(count(*) AS BIGINT) AS row_count FROM order_reviews GROUP BY 1"""

_KEYS = [("market_orders", ["order_id"]), ("customers", ["customer_id"]),
         ("order_items", ["order_id", "order_item_id"]),
         ("order_payments", ["order_id", "payment_sequential"]),
         ("order_reviews", ["review_id", "order_id"]), ("products", ["product_id"]),
         ("sellers", ["seller_id"]), ("category_translation", ["product_category_name"])]
DQ_DUPLICATE_KEYS = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{','.join(k)}' AS key_columns, "
    f"CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT {', '.join(k)} FROM {t})) AS BIGINT)"
    f" AS violations, CAST(count(*) AS BIGINT) AS total_rows FROM {t}"
    for t, k in _KEYS)
_ALL_RAW = ["market_orders", "customers", "order_items", "order_payments", "order_reviews",
            "products", "sellers", "geolocation", "category_translation"]
DQ_DUPLICATE_ROWS = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * "
    f"FROM {t})) AS BIGINT) AS duplicate_rows, CAST(count(*) AS BIGINT) AS total_rows FROM {t}"
    for t in _ALL_RAW)
DQ_JOIN_FANOUT = _with("""
SELECT i.order_id, i.order_item_id, CAST(count(*) AS BIGINT) AS joined_rows
FROM silver_items i JOIN silver_payments p ON i.order_id = p.order_id
GROUP BY 1, 2 HAVING count(*) > 1""")
ZIP_SPELLING_CONFLICTS = _with("""
SELECT geolocation_zip_code_prefix, CAST(count(*) AS BIGINT) AS group_count,
       list_sort(list_distinct(list(geolocation_city))) AS cities
FROM silver_geolocation GROUP BY 1 HAVING count(*) > 1""")


def _null_rows(table: str, columns: list[str]) -> str:
    counts = ", ".join(f"count(*) FILTER (WHERE \"{c}\" IS NULL) AS \"{c}\"" for c in columns)
    names = ", ".join(f"'{c}'" for c in columns)
    values = ", ".join(f'"{c}"' for c in columns)
    return (f"SELECT '{table}' AS table_name, column_name, CAST(null_count AS BIGINT) AS null_count,"
            f" CAST(total AS BIGINT) AS total_rows FROM (SELECT count(*) AS total, {counts} "
            f"FROM {table}) UNPIVOT (null_count FOR column_name IN ({values}))")


def _raw_columns(table: str) -> list[str]:
    return [part.strip().split(" ")[0] for part in RAW_SCHEMAS[table].split(",")]


def _raw_types(table: str) -> dict[str, str]:
    return dict(part.strip().split(" ", 1) for part in RAW_SCHEMAS[table].split(","))


DQ_NULLS = "\nUNION ALL\n".join(
    f"SELECT table_name, column_name, null_count, "
    f"{_half_up('1000 * null_count', 'total_rows', 0)} / 10.0 AS null_pct, total_rows "
    f"FROM ({_null_rows(t, _raw_columns(t))}) WHERE null_count > 0"
    for t in RAW_SCHEMAS)

TABLE_PROFILE = "\nUNION ALL\n".join(
    f"SELECT table_name, column_name, CASE column_name "
    + " ".join(f"WHEN '{c}' THEN '{ty}'" for c, ty in _raw_types(t).items())
    + f" END AS data_type, total_rows - null_count AS non_null_count, null_count "
    f"FROM ({_null_rows(t, _raw_columns(t))})"
    for t in RAW_SCHEMAS)

RAW_LOAD_REPORT = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count, "
    f"CAST({len(_raw_columns(t))} AS INTEGER) AS column_count FROM {t}"
    for t in RAW_SCHEMAS)

_SILVER_VIEWS = {"orders": ("silver_orders", "market_orders"),
                 "customers": ("silver_customers", "customers"),
                 "order_items": ("silver_items", "order_items"),
                 "payments": ("silver_payments", "order_payments"),
                 "reviews": ("silver_reviews", "order_reviews"),
                 "products": ("silver_products", "products")}


def _silver_nulls(name: str) -> str:
    view, raw = _SILVER_VIEWS[name]
    return (f"SELECT table_name, 'nulls' AS check_name, column_name, null_count AS violations, "
            f"total_rows FROM ({_null_rows(view, _raw_columns(raw)).replace(repr(view), repr(name), 1)})"
            f" WHERE null_count > 0")


def _silver_check(name: str, check: str, column: str, condition: str) -> str:
    view = _SILVER_VIEWS[name][0]
    return (f"SELECT '{name}', '{check}', '{column}', "
            f"CAST(count(*) FILTER (WHERE {condition}) AS BIGINT), CAST(count(*) AS BIGINT) "
            f"FROM {view}")


def _silver_duplicates(name: str, key: str) -> str:
    view = _SILVER_VIEWS[name][0]
    return (f"SELECT '{name}', 'duplicate_keys', '{key}', CAST(count(*) - (SELECT count(*) FROM "
            f"(SELECT DISTINCT {key} FROM {view})) AS BIGINT), CAST(count(*) AS BIGINT) FROM {view}")


QUALITY_REPORT = _with("\nUNION ALL\n".join(
    [_silver_nulls(n) for n in _SILVER_VIEWS]
    + [_silver_duplicates("orders", "order_id"), _silver_duplicates("customers", "customer_id"),
       _silver_duplicates("products", "product_id"),
       _silver_check("order_items", "negative_values", "price", "price < 0"),
       _silver_check("order_items", "negative_values", "freight_value", "freight_value < 0"),
       _silver_check("payments", "negative_values", "payment_value", "payment_value < 0"),
       _silver_check("orders", "date_order", "order_delivered_customer_date",
                     "order_delivered_customer_date < order_purchase_timestamp"),
       _silver_check("reviews", "score_range", "review_score",
                     "review_score < 1 OR review_score > 5")]))

REVIEW_TERM_COUNTS = _with("""
SELECT review_score, word, CAST(sum(n) AS BIGINT) AS occurrences, CAST(count(*) AS BIGINT) AS reviews
FROM (SELECT review_id, order_id, review_score, lower(word) AS word, count(*) AS n
      FROM (SELECT review_id, order_id, review_score,
                   unnest(regexp_extract_all(review_comment_message, '\\p{L}+')) AS word
            FROM silver_reviews)
      GROUP BY ALL)
GROUP BY review_score, word""")


DELIVERY_VS_ESTIMATE_BY_STATE = _with(f"""
SELECT customer_state, CAST(count(*) AS BIGINT) AS delivered_rows,
       {_half_up('sum(date_diff(\'day\', CAST(order_delivered_customer_date AS DATE), '
                 'CAST(order_estimated_delivery_date AS DATE)))', 'count(*)', 1)}
         AS mean_days_early,
       {_half_up('100 * count(*) FILTER (WHERE NOT late)', 'count(*)', 2)} AS on_time_pct
FROM delivered WHERE order_estimated_delivery_date IS NOT NULL
GROUP BY 1""", marts=True)
FREIGHT_SHARE_BY_CATEGORY = _with("""
SELECT product_category_name_english, CAST(count(*) AS BIGINT) AS item_rows,
       CASE WHEN sum(CAST(price AS DECIMAL(20,8))) <> 0 THEN
         CAST(round(CAST(sum(CAST(freight_value AS DECIMAL(20,8))) * 100 AS DECIMAL(38,10))
                    / sum(CAST(price AS DECIMAL(20,8))), 2) AS DOUBLE) END AS freight_pct
FROM mart_sales GROUP BY 1""", marts=True)
SELLER_LEAD_TIME_RANKING = _with(f"""
SELECT seller_id, CAST(count(*) AS BIGINT) AS delivered_rows,
       {_half_up('sum(lead_days)', 'count(*)', 1)} AS delai_moyen_jours
FROM delivered WHERE order_purchase_timestamp IS NOT NULL
GROUP BY 1 HAVING count(*) >= 5
ORDER BY delai_moyen_jours DESC NULLS LAST, seller_id ASC LIMIT 10""", marts=True)
REPEAT_BUYER_SHARE_MONTHLY = _with(f"""
SELECT mois, CAST(count(*) AS BIGINT) AS buyers, CAST(sum(r) AS BIGINT) AS returning_buyers,
       {_half_up('100 * sum(r)', 'count(*)', 2)} AS returning_pct
FROM (SELECT CAST(date_trunc('month', b.order_purchase_timestamp) AS DATE) AS mois,
             b.customer_unique_id,
             max(CAST(b.order_purchase_timestamp > f.first_purchase AS INTEGER)) AS r
      FROM (SELECT o.order_purchase_timestamp, c.customer_unique_id
            FROM silver_orders o JOIN silver_customers c ON o.customer_id = c.customer_id
            WHERE o.order_purchase_timestamp IS NOT NULL) b
      JOIN (SELECT c.customer_unique_id, min(o.order_purchase_timestamp) AS first_purchase
            FROM silver_orders o JOIN silver_customers c ON o.customer_id = c.customer_id
            WHERE o.order_purchase_timestamp IS NOT NULL GROUP BY 1) f
        ON b.customer_unique_id = f.customer_unique_id
      GROUP BY 1, 2)
GROUP BY mois""")


STATE_TRADE_FLOWS = _with(f"""
SELECT seller_state, customer_state, CAST(count(*) AS BIGINT) AS item_rows,
       {_money('price')} AS ca
FROM mart_sales GROUP BY 1, 2""", marts=True)
REVIEW_ANSWER_DELAY = _with(f"""
SELECT review_score, CAST(count(*) AS BIGINT) AS reviews, CAST(count(s) AS BIGINT) AS answered,
       avg(s) / 86400.0 AS mean_answer_days,
       {_half_up('100 * count(*) FILTER (WHERE s BETWEEN 0 AND 172800)', 'count(s)', 2)}
         AS within_2_days_pct,
       CAST(count(*) FILTER (WHERE s < 0) AS BIGINT) AS answered_before_creation
FROM (SELECT review_score,
             date_diff('second', review_creation_date, review_answer_timestamp) AS s
      FROM silver_reviews)
GROUP BY 1""")
DELIVERY_DISTANCE_BANDS = _with(f"""
SELECT band AS distance_band, CAST(count(*) AS BIGINT) AS delivered_rows,
       avg(km) AS mean_distance_km, {_half_up('sum(days)', 'count(days)', 1)} AS delai_moyen_jours
FROM (SELECT CASE WHEN km >= 0 AND km < 100 THEN '0-100 km'
                  WHEN km >= 100 AND km < 500 THEN '100-500 km'
                  WHEN km >= 500 AND km < 1000 THEN '500-1000 km'
                  WHEN km >= 1000 THEN '1000+ km' END AS band, km, days
      FROM (SELECT CASE WHEN NOT isnan(d) THEN d END AS km, days FROM (SELECT 2 * 6371.0 * asin(sqrt(
                     pow(sin(radians(c.lat - s.lat) / 2), 2)
                     + cos(radians(s.lat)) * cos(radians(c.lat))
                       * pow(sin(radians(c.lng - s.lng) / 2), 2))) AS d,
                   date_diff('day', CAST(r.order_purchase_timestamp AS DATE),
                             CAST(r.order_delivered_customer_date AS DATE)) AS days
            FROM (SELECT DISTINCT order_id, seller_id, seller_zip_code_prefix,
                         customer_zip_code_prefix, order_purchase_timestamp,
                         order_delivered_customer_date
                  FROM items_base
                  WHERE order_delivered_customer_date IS NOT NULL
                    AND order_purchase_timestamp IS NOT NULL) r
            LEFT JOIN (SELECT geolocation_zip_code_prefix AS zip, avg(geolocation_lat) AS lat,
                              avg(geolocation_lng) AS lng
                       FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL
                       GROUP BY 1) s ON r.seller_zip_code_prefix = s.zip
            LEFT JOIN (SELECT geolocation_zip_code_prefix AS zip, avg(geolocation_lat) AS lat,
                              avg(geolocation_lng) AS lng
                       FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL
                       GROUP BY 1) c ON r.customer_zip_code_prefix = c.zip)))
GROUP BY band""", marts=True)


def _count_of(name: str, statement: str, label_columns: str) -> str:
    """One row of labels and the row count of ``statement``."""
    return f"SELECT {label_columns}, CAST(count(*) AS BIGINT) AS row_count FROM ({statement}) AS {name}"


_PURCHASES = """
purchases AS (SELECT o.order_id, c.customer_unique_id, o.order_purchase_timestamp
              FROM silver_orders o JOIN silver_customers c ON o.customer_id = c.customer_id
              WHERE o.order_purchase_timestamp IS NOT NULL)"""
BUYER_COHORT_RETENTION = _with("").rstrip() + "," + _PURCHASES + f""",
active AS (SELECT DISTINCT customer_unique_id, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month
           FROM purchases),
cohorts AS (SELECT *, min(month) OVER (PARTITION BY customer_unique_id) AS cohort_month FROM active),
counts AS (SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since,
                  count(*) AS buyers FROM cohorts GROUP BY 1, 2)
SELECT c.*, {_half_up('100 * c.buyers', 's.buyers', 2)} AS retention_pct
FROM counts c JOIN counts s ON c.cohort_month = s.cohort_month AND s.months_since = 0"""
BUYER_RFM_SCORES = _with("").rstrip() + "," + _PURCHASES + """,
spent AS (SELECT order_id, sum(CAST(price AS DECIMAL(20,8))) AS spent FROM silver_items GROUP BY 1),
persons AS (SELECT customer_unique_id, CAST(max(order_purchase_timestamp) AS DATE) AS last_purchase, count(*) AS orders,
                   CAST(round(coalesce(sum(spent), 0), 2) AS DOUBLE) AS spent
            FROM purchases LEFT JOIN spent USING (order_id) GROUP BY 1)
SELECT *,
       CAST(1 + (5 * (rank() OVER (ORDER BY last_purchase) - 1)) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + (5 * (rank() OVER (ORDER BY orders) - 1)) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + (5 * (rank() OVER (ORDER BY spent) - 1)) // count(*) OVER () AS INTEGER) AS value_score
FROM persons"""
CATEGORIES_BOUGHT_TOGETHER = _with("").rstrip() + """,
held AS (SELECT DISTINCT i.order_id, p.product_category_name AS category
         FROM silver_items i JOIN silver_products p ON i.product_id = p.product_id
         WHERE p.product_category_name <> 'unknown'),
sizes AS (SELECT category, count(*) AS n FROM held GROUP BY 1)
SELECT a.category AS category_a, b.category AS category_b, count(*) AS orders_together,
       count(*) * (SELECT count(DISTINCT order_id) FROM held) / (any_value(x.n) * any_value(y.n)) AS lift
FROM held a JOIN held b ON a.order_id = b.order_id AND a.category < b.category
JOIN sizes x ON x.category = a.category JOIN sizes y ON y.category = b.category
GROUP BY 1, 2"""
PAYMENT_RECONCILIATION = _with("").rstrip() + """,
billed AS (SELECT order_id, round(sum(CAST(price AS DECIMAL(20,8)) + CAST(freight_value AS DECIMAL(20,8))), 2) AS t
           FROM silver_items GROUP BY 1),
paid AS (SELECT order_id, round(sum(CAST(payment_value AS DECIMAL(20,8))), 2) AS t FROM silver_payments GROUP BY 1)
SELECT coalesce(b.order_id, p.order_id) AS order_id, CAST(b.t AS DOUBLE) AS items_total,
       CAST(p.t AS DOUBLE) AS paid_total, CAST(coalesce(p.t, 0) - coalesce(b.t, 0) AS DOUBLE) AS difference
FROM billed b FULL JOIN paid p ON b.order_id = p.order_id
WHERE coalesce(p.t, 0) <> coalesce(b.t, 0)"""
SELLER_REVENUE_CONCENTRATION = _with("", marts=True).rstrip() + f""",
sums AS (SELECT seller_id, round(sum(CAST(price AS DECIMAL(20,8))), 2) AS ca FROM mart_sales GROUP BY 1),
ranked AS (SELECT row_number() OVER by_ca AS seller_rank, seller_id, ca,
                  CAST(100 * sum(ca) OVER by_ca AS BIGINT) AS down_to, CAST(100 * sum(ca) OVER () AS BIGINT) AS total
           FROM sums WINDOW by_ca AS (ORDER BY ca DESC, seller_id ROWS UNBOUNDED PRECEDING))
SELECT seller_rank, seller_id, CAST(ca AS DOUBLE) AS ca, {_half_up('100 * down_to', 'total', 2)} AS cumulative_pct
FROM ranked"""
REVIEW_REPEATED_COMMENTS = _with("""
SELECT trim(regexp_replace(lower(review_comment_message), '[ \\t\\r\\n]+', ' ', 'g')) AS comment,
       count(*) AS reviews, count(DISTINCT order_id) AS orders
FROM silver_reviews GROUP BY 1 HAVING comment <> '' AND orders >= 2""")

_RAW_TABLES = list(RAW_SCHEMAS)
_SILVER_OF = {"market_orders": ("orders", "silver_orders"),
              "customers": ("customers", "silver_customers"),
              "order_items": ("order_items", "silver_items"),
              "order_payments": ("payments", "silver_payments"),
              "order_reviews": ("reviews", "silver_reviews"),
              "products": ("products", "silver_products"),
              "sellers": ("sellers", "silver_sellers"),
              "geolocation": ("geolocation", "silver_geolocation"),
              "category_translation": ("product_category_translation", "silver_category")}

BRONZE_COPY = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows_written FROM {t}"
    for t in _RAW_TABLES)

SILVER_BUILD = _with("\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM {raw}) AS raw_rows, "
    f"CAST(count(*) AS BIGINT) AS silver_rows FROM {view}"
    for raw, (name, view) in _SILVER_OF.items()))

_MART_QUERIES = {"items_base": ("silver", ITEMS_BASE), "mart_sales": ("gold", MART_SALES),
                 "mart_delivery": ("gold", MART_DELIVERY),
                 "mart_payments": ("gold", MART_PAYMENTS), "mart_geo": ("gold", MART_GEO)}

MARTS_BUILD = "\nUNION ALL\n".join(
    _count_of(name, statement, f"'{name}' AS mart_name, '{layer}' AS layer")
    for name, (layer, statement) in _MART_QUERIES.items())

_KPI_QUERIES = {
    "revenue_total": REVENUE_TOTAL, "revenue_monthly": REVENUE_MONTHLY,
    "average_basket": AVERAGE_BASKET, "top_categories": TOP_CATEGORIES,
    "top_sellers": TOP_SELLERS, "lead_time_mean": LEAD_TIME_MEAN, "late_rate": LATE_RATE,
    "review_score_mean": REVIEW_SCORE_MEAN, "score_by_lateness": SCORE_BY_LATENESS,
    "payment_mix": PAYMENT_MIX, "revenue_by_state": REVENUE_BY_STATE,
    "status_counts": STATUS_COUNTS, "score_by_category": SCORE_BY_CATEGORY,
    "lead_time_by_state": LEAD_TIME_BY_STATE, "revenue_by_seller_state": REVENUE_BY_SELLER_STATE,
}

KPI_TABLES_BUILD = "\nUNION ALL\n".join(
    _count_of(name, statement, f"'{name}' AS kpi_name") for name, statement in _KPI_QUERIES.items())

FULL_REFRESH_RUN = "\nUNION ALL\n".join(
    [f"SELECT 'bronze' AS layer, table_name, rows_written AS row_count FROM ({BRONZE_COPY})"]
    + [f"SELECT 'silver', table_name, silver_rows FROM ({SILVER_BUILD})"]
    + [f"SELECT layer, mart_name, row_count FROM ({MARTS_BUILD})"]
    + [f"SELECT 'gold', kpi_name, row_count FROM ({KPI_TABLES_BUILD})"])


def _monthly_checks(table: str, dated_by: str, key: str, conditions: dict[tuple[str, str], str]) -> str:
    """SQL for the defects of a table by month: nulls, repeated keys and rows meeting ``conditions``."""
    columns = [field.split()[0] for field in RAW_SCHEMAS[table].split(", ")]
    counts = {("nulls", c): f"count(*) FILTER (WHERE {c} IS NULL)" for c in columns}
    counts |= {check: f"count(*) FILTER (WHERE {condition})" for check, condition in conditions.items()}
    counts["duplicate_keys", key] = f"count(*) - count(DISTINCT row({key}))"
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, CAST(date_trunc('month', {dated_by}) AS DATE) AS mois, '{check}' AS check_name, "
        f"'{column}' AS column_name, {count} AS violations, count(*) AS total_rows "
        f"FROM {table} WHERE {dated_by} IS NOT NULL GROUP BY ALL"
        for (check, column), count in counts.items())


_SCORE = ("(CASE WHEN regexp_full_match(review_score, ' *[+-]?[0-9]+ *') "
          "THEN TRY_CAST(trim(review_score) AS INTEGER) END)")

QUALITY_MONITORING_RUN = f"""
WITH monthly AS (
{_monthly_checks("market_orders", "order_purchase_timestamp", "order_id",
                 {("date_order", "order_delivered_customer_date"): "order_delivered_customer_date < order_purchase_timestamp"})}
UNION ALL
{_monthly_checks("order_items", "shipping_limit_date", "order_id,order_item_id",
                 {("negative_values", c): f"{c} < 0" for c in ("price", "freight_value")})}
UNION ALL
{_monthly_checks("order_reviews", "review_creation_date", "review_id,order_id",
                 {("score_range", "review_score"): f"{_SCORE} NOT BETWEEN 1 AND 5"})}
), usual AS (
  SELECT *, sum(violations) OVER earlier / sum(total_rows) OVER earlier AS p0
  FROM monthly
  WINDOW earlier AS (PARTITION BY table_name, check_name, column_name ORDER BY mois
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT table_name, mois, check_name, column_name, violations, total_rows,
       coalesce(violations / total_rows > p0 + 3 * sqrt(p0 * (1 - p0) / total_rows), false) AS alert
FROM usual"""

ZIP_DIRECTORY_BUILD = r"""
WITH readings AS (SELECT * FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL),
spelled AS (
  SELECT geolocation_zip_code_prefix AS zip, geolocation_city AS city, count(*) AS n,
         trim(regexp_replace(strip_accents(lower(geolocation_city)), '\s+', ' ', 'g')) AS plain
  FROM readings WHERE geolocation_city IS NOT NULL GROUP BY ALL),
cities AS (
  SELECT zip, city, row_number() OVER (PARTITION BY zip ORDER BY readings DESC, plain, n DESC, city) AS place
  FROM (SELECT *, sum(n) OVER (PARTITION BY zip, plain) AS readings FROM spelled)),
states AS (
  SELECT zip, state, row_number() OVER (PARTITION BY zip ORDER BY n DESC, state) AS place
  FROM (SELECT geolocation_zip_code_prefix AS zip, geolocation_state AS state, count(*) AS n
        FROM readings WHERE geolocation_state IS NOT NULL GROUP BY ALL))
SELECT geolocation_zip_code_prefix, any_value(city) AS geolocation_city, any_value(state) AS geolocation_state,
       median(geolocation_lat) FILTER (WHERE NOT isnan(geolocation_lat)) AS geolocation_lat,
       median(geolocation_lng) FILTER (WHERE NOT isnan(geolocation_lng)) AS geolocation_lng
FROM readings
LEFT JOIN cities ON cities.zip = geolocation_zip_code_prefix AND cities.place = 1
LEFT JOIN states ON states.zip = geolocation_zip_code_prefix AND states.place = 1
GROUP BY geolocation_zip_code_prefix"""


# Statement of each report, by report name.
REFERENCE_SQL: dict[str, str] = {
    name.lower(): value for name, value in dict(globals()).items()
    if name.isupper() and not name.startswith("_") and isinstance(value, str)
    and name != "RAW_SCHEMAS"
}
