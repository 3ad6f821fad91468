"""Independent DuckDB formulations of the loyalty answers (tables registered as views)."""

TOTAL_SPEND = """
SELECT p.customer_id, CAST(SUM(m.price) AS BIGINT) AS total_price
FROM purchases p JOIN menu m ON p.product_id = m.product_id
GROUP BY p.customer_id
"""

VISIT_DAYS = """
SELECT customer_id, COUNT(DISTINCT order_date) AS visit_days FROM purchases GROUP BY customer_id
"""

FIRST_ITEM = """
WITH f AS (SELECT customer_id, MIN(order_date) AS d FROM purchases GROUP BY customer_id)
SELECT f.customer_id,
       (SELECT MIN(p.product_id) FROM purchases p
         WHERE p.customer_id = f.customer_id AND p.order_date = f.d) AS product_id
FROM f
"""

TOP_ITEM_PURCHASES = """
WITH top AS (
  SELECT p.product_id FROM purchases p JOIN menu m ON p.product_id = m.product_id
  GROUP BY p.product_id ORDER BY COUNT(*) DESC, p.product_id LIMIT 1)
SELECT p.customer_id, p.product_id, COUNT(*) AS purchases
FROM purchases p JOIN top t ON p.product_id = t.product_id
GROUP BY p.customer_id, p.product_id
"""

FAVOURITE_ID = """
WITH c AS (SELECT customer_id, product_id, COUNT(*) AS cnt FROM purchases
           WHERE product_id IS NOT NULL GROUP BY customer_id, product_id)
SELECT customer_id, product_id, cnt FROM c
WHERE cnt = (SELECT MAX(cnt) FROM c c2 WHERE c2.customer_id = c.customer_id)
"""

FAVOURITE_NAME = """
WITH c AS (SELECT p.customer_id, m.product_name, COUNT(*) AS cnt
           FROM purchases p JOIN menu m ON p.product_id = m.product_id
           GROUP BY p.customer_id, m.product_name)
SELECT customer_id, product_name, cnt FROM c
WHERE cnt = (SELECT MAX(cnt) FROM c c2 WHERE c2.customer_id = c.customer_id)
"""

FIRST_AFTER_JOIN = """
WITH d AS (SELECT p.customer_id, MIN(p.order_date) AS d FROM purchases p
           JOIN members b ON p.customer_id = b.customer_id
           WHERE p.order_date > b.join_date GROUP BY p.customer_id)
SELECT p.customer_id, p.product_id, m.product_name
FROM purchases p JOIN d ON p.customer_id = d.customer_id AND p.order_date = d.d
JOIN menu m ON p.product_id = m.product_id
"""

_LAST_BEFORE = """
WITH d AS (SELECT p.customer_id, MAX(p.order_date) AS d FROM purchases p
           JOIN members b ON p.customer_id = b.customer_id
           WHERE p.order_date < b.join_date GROUP BY p.customer_id)
SELECT p.customer_id, p.product_id, m.product_name{extra}
FROM purchases p JOIN d ON p.customer_id = d.customer_id AND p.order_date = d.d
JOIN menu m ON p.product_id = m.product_id
JOIN members b ON p.customer_id = b.customer_id
"""

LAST_BEFORE_JOIN = _LAST_BEFORE.format(extra="")
LAST_BEFORE_JOIN_DATED = _LAST_BEFORE.format(extra=", p.order_date, b.join_date")

PRE_JOIN_TOTALS = """
SELECT p.customer_id, COUNT(*) AS total_items, CAST(SUM(m.price) AS BIGINT) AS amount_spent
FROM purchases p JOIN menu m ON p.product_id = m.product_id
JOIN members b ON p.customer_id = b.customer_id
WHERE p.order_date < b.join_date
GROUP BY p.customer_id
"""

POINTS = """
SELECT p.customer_id,
       CAST(SUM(CASE WHEN p.product_id = 1 THEN m.price * 20 ELSE m.price * 10 END) AS BIGINT) AS total_points
FROM purchases p JOIN menu m ON p.product_id = m.product_id
GROUP BY p.customer_id
"""

MEMBER_POINTS = """
WITH r AS (
  SELECT p.customer_id, p.product_id, m.price, p.order_date, b.join_date,
         (b.join_date IS NULL OR p.order_date < b.join_date) AS is_before
  FROM purchases p JOIN menu m ON p.product_id = m.product_id
  LEFT JOIN members b ON p.customer_id = b.customer_id),
bef AS (SELECT customer_id,
               SUM(CASE WHEN product_id = 3 THEN price * 20 ELSE price * 10 END) AS pts
        FROM r WHERE is_before GROUP BY customer_id),
aft AS (SELECT customer_id, SUM(price * 20) AS pts FROM r
        WHERE order_date >= join_date GROUP BY customer_id)
SELECT bef.customer_id, CAST(bef.pts AS BIGINT) AS before_member_points,
       CAST(COALESCE(aft.pts, 0) AS BIGINT) AS after_member_points,
       CAST(bef.pts + COALESCE(aft.pts, 0) AS BIGINT) AS total_points
FROM bef LEFT JOIN aft ON bef.customer_id = aft.customer_id
"""

MEMBER_POINTS_FIXED = """
SELECT p.customer_id,
       CAST(SUM(CASE WHEN p.order_date BETWEEN b.join_date AND b.join_date + INTERVAL 6 DAY THEN m.price * 20
                     WHEN p.product_id = 1 THEN m.price * 20
                     ELSE m.price * 10 END) AS BIGINT) AS total_points
FROM purchases p JOIN menu m ON p.product_id = m.product_id
JOIN members b ON p.customer_id = b.customer_id
WHERE p.order_date <= DATE '2021-01-31'
GROUP BY p.customer_id
"""

LOAD = """
SELECT 'purchases' AS table_name, COUNT(*) AS row_count FROM purchases
UNION ALL SELECT 'menu', COUNT(*) FROM menu
UNION ALL SELECT 'members', COUNT(*) FROM members
"""

# Purchases per customer of the highest (non-null) product id sold.
TOP_ID_PURCHASES = """
SELECT customer_id, COUNT(product_id) AS purchases FROM purchases
WHERE product_id = (SELECT max(product_id) FROM purchases) GROUP BY customer_id
"""

DISH_PAIRS = """
WITH v AS (SELECT DISTINCT customer_id, order_date, product_name FROM purchases JOIN menu USING (product_id)),
t AS (SELECT CAST(COUNT(*) AS DOUBLE) AS n FROM (SELECT DISTINCT customer_id, order_date FROM v)),
d AS (SELECT product_name, COUNT(*) AS c FROM v GROUP BY 1),
p AS (SELECT a.product_name AS dish_a, b.product_name AS dish_b, COUNT(*) AS visits
      FROM v a JOIN v b ON a.customer_id = b.customer_id AND a.order_date = b.order_date AND a.product_name < b.product_name
      GROUP BY 1, 2)
SELECT dish_a, dish_b, visits, visits / t.n AS support, (visits / t.n) / ((da.c / t.n) * (db.c / t.n)) AS lift
FROM p JOIN d da ON da.product_name = dish_a JOIN d db ON db.product_name = dish_b, t
"""
