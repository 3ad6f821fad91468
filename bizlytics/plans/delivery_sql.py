"""Independent DuckDB formulations of the delivery answers (tables registered as views)."""


def _ids(col: str) -> str:
    """DuckDB: integer tokens of a comma list, trimmed, in order, non-integers dropped."""
    return (f"list_filter(list_transform(string_split(coalesce({col}, ''), ','), "
            f"lambda t: CASE WHEN regexp_full_match(trim(t), '[+-]?[0-9]+') THEN CAST(trim(t) AS BIGINT) END), "
            f"lambda v: v IS NOT NULL)")


def _present(col: str) -> str:
    return f"({col} IS NOT NULL AND {col} NOT IN ('', 'null'))"


# Typed dispatch rows.
_DISPATCH = r"""
dispatch AS (
  SELECT order_id, runner_id,
         TRY_CAST(CASE WHEN trim(pickup_time) LIKE '____-__-__ __:__:__' THEN trim(pickup_time) END AS TIMESTAMP) AS pickup_time,
         TRY_CAST(trim(regexp_replace(trim(distance), '\s*(km)\s*$', '')) AS DECIMAL(18,4)) AS distance_km,
         TRY_CAST(trim(regexp_replace(trim(duration), '\s*(minutes|minute|mins)\s*$', '')) AS DECIMAL(18,4)) AS duration_min,
         CASE WHEN trim(cancellation) NOT IN ('', 'null') THEN cancellation END AS cancellation,
         NOT coalesce(cancellation LIKE '%Cancellation%', false) AS delivered
  FROM runner_orders)
"""

_LINES = f"""
lines AS (
  SELECT order_id, customer_id, pizza_id, {_ids('exclusions')} AS exclusions,
         {_ids('extras')} AS extras, order_time
  FROM customer_orders)
"""

CLEAN_RUNNER_ORDERS = "WITH" + _DISPATCH + "SELECT * FROM dispatch"
CLEAN_CUSTOMER_ORDERS = "WITH" + _LINES + "SELECT * FROM lines"

ITEM_COUNT = "SELECT COUNT(*) AS number_of_pizzas FROM customer_orders"
UNIQUE_CUSTOMERS = "SELECT COUNT(DISTINCT customer_id) AS number_of_customers FROM customer_orders"
UNIQUE_ORDERS = "SELECT COUNT(DISTINCT order_id) AS number_of_orders FROM customer_orders"

BY_RUNNER = "WITH" + _DISPATCH + """
SELECT runner_id, COUNT(*) AS successful_deliveries FROM dispatch WHERE delivered GROUP BY runner_id
"""

BY_ITEM = "WITH" + _DISPATCH + """
SELECT c.pizza_id, COUNT(*) AS delivered FROM customer_orders c
JOIN dispatch d ON c.order_id = d.order_id WHERE d.delivered GROUP BY c.pizza_id
"""

CUSTOMER_ITEMS = """
SELECT c.customer_id, r.pizza_name, COUNT(*) AS ordered FROM customer_orders c
JOIN pizza_recipes r ON c.pizza_id = r.pizza_id GROUP BY c.customer_id, r.pizza_name
"""

LARGEST_ORDER = "WITH" + _DISPATCH + """
SELECT c.order_id, MIN(c.customer_id) AS customer_id, COUNT(*) AS pizza_count
FROM customer_orders c JOIN dispatch d ON c.order_id = d.order_id WHERE d.delivered
GROUP BY c.order_id ORDER BY pizza_count DESC, c.order_id LIMIT 1
"""

CHANGES = "WITH" + _DISPATCH + f"""
SELECT c.customer_id,
       SUM(CASE WHEN {_present('exclusions')} OR {_present('extras')} THEN 1 ELSE 0 END)::BIGINT AS changes,
       SUM(CASE WHEN {_present('exclusions')} OR {_present('extras')} THEN 0 ELSE 1 END)::BIGINT AS no_changes
FROM customer_orders c JOIN dispatch d ON c.order_id = d.order_id WHERE d.delivered
GROUP BY c.customer_id
"""

BOTH_CHANGES = "WITH" + _DISPATCH + f"""
SELECT c.pizza_id,
       SUM(CASE WHEN {_present('exclusions')} AND {_present('extras')} THEN 1 ELSE 0 END)::BIGINT AS changes
FROM customer_orders c JOIN dispatch d ON c.order_id = d.order_id WHERE d.delivered
GROUP BY c.pizza_id
"""

HOURLY_VOLUME = """
SELECT CAST(hour(order_time) AS INTEGER) AS hours, COUNT(*) AS pizzas FROM customer_orders GROUP BY 1
"""

WEEKDAY_VOLUME = """
SELECT rpad(strftime(order_time, '%A'), 9, ' ') AS day_of_week, COUNT(DISTINCT order_id) AS total_orders
FROM customer_orders GROUP BY 1
"""

RUNNER_SIGNUPS = """
SELECT CAST(trunc((registration_date - DATE '2021-01-01') / 7) + 1 AS INTEGER) AS week, COUNT(*) AS runners
FROM runners GROUP BY 1
"""

PICKUP_TIME_BY_LINE = "WITH" + _DISPATCH + """
SELECT d.runner_id, AVG(date_diff('second', c.order_time, d.pickup_time))::DOUBLE AS avg_pickup_time
FROM customer_orders c JOIN dispatch d ON c.order_id = d.order_id
WHERE d.pickup_time IS NOT NULL GROUP BY d.runner_id
"""

PICKUP_TIME = "WITH" + _DISPATCH + """,
o AS (SELECT order_id, MIN(order_time) AS order_time FROM customer_orders GROUP BY order_id)
SELECT d.runner_id, AVG(date_diff('second', o.order_time, d.pickup_time))::DOUBLE AS avg_pickup_time
FROM o JOIN dispatch d ON o.order_id = d.order_id
WHERE d.pickup_time IS NOT NULL GROUP BY d.runner_id
"""

PREP_TIME_BY_SIZE = "WITH" + _DISPATCH + """,
o AS (SELECT order_id, COUNT(*) AS pizza_count, MIN(order_time) AS order_time FROM customer_orders GROUP BY order_id),
w AS (SELECT o.pizza_count, date_diff('second', o.order_time, d.pickup_time) AS wait
      FROM o JOIN dispatch d ON o.order_id = d.order_id WHERE d.pickup_time IS NOT NULL)
SELECT pizza_count, COUNT(*) AS orders, AVG(wait)::DOUBLE AS avg_prep_seconds,
       (SELECT corr(pizza_count, wait) FROM w)::DOUBLE AS prep_size_corr
FROM w GROUP BY pizza_count
"""

CUSTOMER_DISTANCE_BY_LINE = "WITH" + _DISPATCH + """
SELECT c.customer_id, AVG(d.distance_km)::DOUBLE AS avg_distance
FROM customer_orders c JOIN dispatch d ON c.order_id = d.order_id
WHERE d.distance_km IS NOT NULL GROUP BY c.customer_id
"""

CUSTOMER_DISTANCE = "WITH" + _DISPATCH + """,
o AS (SELECT DISTINCT order_id, customer_id FROM customer_orders)
SELECT o.customer_id, AVG(d.distance_km)::DOUBLE AS avg_distance
FROM o JOIN dispatch d ON o.order_id = d.order_id
WHERE d.distance_km IS NOT NULL GROUP BY o.customer_id
"""

DISTANCE_RANGE = "WITH" + _DISPATCH + """
SELECT MAX(distance_km)::DOUBLE AS max_distance, MIN(distance_km)::DOUBLE AS min_distance FROM dispatch
"""

DURATION_RANGE = "WITH" + _DISPATCH + """
SELECT (MAX(duration_min) - MIN(duration_min))::DOUBLE AS duration_range FROM dispatch
"""

SPEED = "WITH" + _DISPATCH + """
SELECT runner_id, AVG(60.0 * distance_km::DOUBLE / duration_min::DOUBLE) AS avg_speed
FROM dispatch WHERE distance_km IS NOT NULL AND duration_min > 0 GROUP BY runner_id
"""

SPEED_PER_ORDER = "WITH" + _DISPATCH + """
SELECT runner_id, order_id, distance_km::DOUBLE AS distance_km, duration_min::DOUBLE AS duration_min,
       60.0 * distance_km::DOUBLE / duration_min::DOUBLE AS speed_kmh
FROM dispatch WHERE distance_km IS NOT NULL AND duration_min > 0
"""

SUCCESS_RATE = "WITH" + _DISPATCH + """
SELECT runner_id, COUNT(*) AS assigned, COUNT(*) FILTER (WHERE delivered) AS delivered,
       (100 * COUNT(*) FILTER (WHERE delivered)) // COUNT(*) AS delivery_percentage
FROM dispatch GROUP BY runner_id
"""

RECIPES = f"""
WITH e AS (SELECT pizza_id, unnest({_ids('toppings')}) AS topping_id,
                  generate_subscripts({_ids('toppings')}, 1) AS pos FROM pizza_recipes),
n AS (SELECT e.pizza_id, string_agg(t.topping_name, ', ' ORDER BY e.topping_id, e.pos) AS toppings
      FROM e JOIN pizza_toppings t ON e.topping_id = t.topping_id GROUP BY e.pizza_id)
SELECT r.pizza_id, n.toppings FROM pizza_recipes r LEFT JOIN n ON r.pizza_id = n.pizza_id
"""

_RAW_TOP = """
WITH t AS (SELECT unnest(string_split({col}, ',')) AS token FROM customer_orders
           WHERE {col} IS NOT NULL AND {col} NOT IN ('', 'null'))
SELECT token AS {out}{times} FROM t GROUP BY token ORDER BY COUNT(*) DESC, token COLLATE C LIMIT 1
"""

TOP_EXTRA_TOKEN = _RAW_TOP.format(col="extras", out="extra_id", times="")
TOP_EXCLUSION_TOKEN = _RAW_TOP.format(col="exclusions", out="exclusion_id", times=", COUNT(*) AS times")

_ID_TOP = """
WITH t AS (SELECT unnest({ids}) AS topping_id FROM customer_orders),
c AS (SELECT topping_id, COUNT(*) AS times FROM t GROUP BY topping_id)
SELECT c.topping_id, p.topping_name, c.times FROM c LEFT JOIN pizza_toppings p ON c.topping_id = p.topping_id
WHERE c.times = (SELECT MAX(times) FROM c)
"""

TOP_EXTRA = _ID_TOP.format(ids=_ids("extras"))
TOP_EXCLUSION = _ID_TOP.format(ids=_ids("exclusions"))

ITEM_LABELS = f"""
WITH l AS (SELECT order_id, customer_id, pizza_id, {_ids('exclusions')} AS ex, {_ids('extras')} AS xt
           FROM customer_orders)
SELECT l.order_id, l.customer_id, l.pizza_id,
       CASE WHEN r.pizza_name IS NOT NULL THEN
         r.pizza_name
         || coalesce(' - Exclude ' || (SELECT string_agg(t.topping_name, ', ' ORDER BY t.topping_id)
                                       FROM pizza_toppings t WHERE list_contains(l.ex, t.topping_id)), '')
         || coalesce(' - Extra ' || (SELECT string_agg(t.topping_name, ', ' ORDER BY t.topping_id)
                                     FROM pizza_toppings t WHERE list_contains(l.xt, t.topping_id)), '')
       END AS label
FROM l LEFT JOIN pizza_recipes r ON l.pizza_id = r.pizza_id
"""

# Group-level expansion: recipe once per line, exclusions of any line of the
# (order, customer, pizza) group removed from the whole group, extras added per token.
_GROUP_EXPANSION = f"""
l AS (SELECT order_id, customer_id, pizza_id, {_ids('exclusions')} AS ex, {_ids('extras')} AS xt
      FROM customer_orders {{where}}),
rec AS (SELECT pizza_id, unnest({_ids('toppings')}) AS topping_id FROM pizza_recipes),
base AS (SELECT l.order_id, l.customer_id, l.pizza_id, rec.topping_id FROM l JOIN rec ON l.pizza_id = rec.pizza_id),
excl AS (SELECT DISTINCT order_id, customer_id, pizza_id, unnest(ex) AS topping_id FROM l),
kept AS (SELECT * FROM base b WHERE NOT EXISTS (
           SELECT 1 FROM excl e WHERE e.order_id = b.order_id AND e.customer_id = b.customer_id
             AND e.pizza_id = b.pizza_id AND e.topping_id = b.topping_id)),
extra AS (SELECT order_id, customer_id, pizza_id, unnest(xt) AS topping_id FROM l),
allr AS (SELECT * FROM kept UNION ALL SELECT * FROM extra),
named AS (SELECT a.order_id, a.customer_id, a.pizza_id, t.topping_name, COUNT(*) AS n
          FROM allr a JOIN pizza_toppings t ON a.topping_id = t.topping_id
          GROUP BY a.order_id, a.customer_id, a.pizza_id, t.topping_name)
"""

INGREDIENT_LIST_BY_GROUP = "WITH " + _GROUP_EXPANSION.format(where="") + """
SELECT customer_id, order_id, pizza_id,
       string_agg(n || 'x ' || topping_name, ',' ORDER BY topping_name COLLATE C) AS ingredients
FROM named GROUP BY customer_id, order_id, pizza_id
"""

INGREDIENT_USAGE_BY_ORDER = "WITH" + _DISPATCH + ", " + _GROUP_EXPANSION.format(
    where="WHERE order_id IN (SELECT order_id FROM dispatch WHERE delivered)") + """
SELECT order_id, topping_name, SUM(n)::BIGINT AS quantity FROM named GROUP BY order_id, topping_name
"""

# Per-line quantities: recipe occurrences (zero when the line excludes the topping) plus extras.
_LINE_QTY = f"""
l AS (SELECT order_id, customer_id, pizza_id, {_ids('exclusions')} AS ex, {_ids('extras')} AS xt,
             row_number() OVER () AS line_no
      FROM customer_orders {{where}}),
rec AS (SELECT pizza_id, unnest({_ids('toppings')}) AS topping_id FROM pizza_recipes),
q AS (
  SELECT l.line_no, t.topping_id, t.topping_name,
         (SELECT COUNT(*) FROM rec WHERE rec.pizza_id = l.pizza_id AND rec.topping_id = t.topping_id
             AND NOT list_contains(l.ex, t.topping_id))
         + len(list_filter(l.xt, lambda x: x = t.topping_id)) AS qty
  FROM l CROSS JOIN pizza_toppings t)
"""

INGREDIENT_LIST = "WITH " + _LINE_QTY.format(where="") + """,
txt AS (SELECT line_no,
               string_agg(CASE WHEN qty >= 2 THEN qty || 'x' || topping_name ELSE topping_name END, ', '
                          ORDER BY topping_name COLLATE C, topping_id) AS items
        FROM q WHERE qty > 0 GROUP BY line_no)
SELECT l.order_id, l.customer_id, l.pizza_id, r.pizza_name || ': ' || coalesce(txt.items, '') AS ingredients
FROM l LEFT JOIN txt ON l.line_no = txt.line_no LEFT JOIN pizza_recipes r ON l.pizza_id = r.pizza_id
"""

INGREDIENT_USAGE = "WITH" + _DISPATCH + ", " + _LINE_QTY.format(
    where="WHERE order_id IN (SELECT order_id FROM dispatch WHERE delivered)") + """
SELECT topping_id, topping_name, SUM(qty)::BIGINT AS quantity FROM q
GROUP BY topping_id, topping_name HAVING SUM(qty) > 0
"""

LOAD = """
SELECT 'customer_orders' AS table_name, COUNT(*) AS row_count FROM customer_orders
UNION ALL SELECT 'runner_orders', COUNT(*) FROM runner_orders
UNION ALL SELECT 'runners', COUNT(*) FROM runners
UNION ALL SELECT 'pizza_recipes', COUNT(*) FROM pizza_recipes
UNION ALL SELECT 'pizza_toppings', COUNT(*) FROM pizza_toppings
"""

ORDER_REVENUE = "WITH" + _DISPATCH + "," + _LINES + """,
k AS (SELECT list(topping_id) AS known FROM pizza_toppings),
x AS (SELECT order_id, pizza_id, len(list_filter(extras, lambda e: list_contains(known, e))) AS extras FROM lines, k)
SELECT x.order_id, COUNT(*) AS pizzas, CAST(SUM(x.extras) AS BIGINT) AS extras,
       CAST(coalesce(SUM(p.price + x.extras * p.extra_charge), 0) AS DECIMAL(18,2)) AS revenue
FROM x JOIN dispatch d ON d.order_id = x.order_id AND d.delivered LEFT JOIN pizza_prices p ON p.pizza_id = x.pizza_id
GROUP BY x.order_id
"""

RUNNER_RATINGS = "WITH" + _DISPATCH + """
SELECT r.runner_id, COUNT(d.order_id) AS delivered, COUNT(g.rating) AS rated, AVG(g.rating) AS avg_rating
FROM runners r LEFT JOIN dispatch d ON d.runner_id = r.runner_id AND d.delivered
LEFT JOIN runner_ratings g ON g.order_id = d.order_id GROUP BY r.runner_id
"""


def _unknown(col: str) -> str:
    """DuckDB: a comma list holds a token that is not in the list ``known`` of topping ids."""
    return (f"({_present(col)} AND len(list_filter(string_split({col}, ','), lambda t: trim(t) <> '' AND NOT coalesce("
            f"list_contains(known, TRY_CAST(trim(t) AS BIGINT)), false))) > 0)")


QUALITY_AUDIT = "WITH" + _DISPATCH + f""",
k AS (SELECT list(topping_id) AS known FROM pizza_toppings),
o AS (SELECT order_id, MIN(order_time) AS t FROM customer_orders GROUP BY 1),
d AS (SELECT d.*, o.t, r.registration_date FROM dispatch d LEFT JOIN o USING (order_id) LEFT JOIN runners r USING (runner_id))
SELECT 'not dispatched' AS rule, COUNT(*) AS bad_rows FROM customer_orders WHERE order_id NOT IN (SELECT order_id FROM runner_orders)
UNION ALL SELECT 'unknown pizza', COUNT(*) FROM customer_orders WHERE pizza_id NOT IN (SELECT pizza_id FROM pizza_recipes)
UNION ALL SELECT 'unknown topping', COUNT(*) FROM customer_orders, k WHERE {_unknown('exclusions')} OR {_unknown('extras')}
UNION ALL SELECT 'no order', COUNT(*) FROM dispatch WHERE order_id NOT IN (SELECT order_id FROM customer_orders)
UNION ALL SELECT 'unknown runner', COUNT(*) FROM dispatch WHERE runner_id NOT IN (SELECT runner_id FROM runners)
UNION ALL SELECT 'unreadable measure', COUNT(*) FROM d
          WHERE delivered AND (pickup_time IS NULL OR distance_km IS NULL OR duration_min IS NULL)
UNION ALL SELECT 'early pickup', COUNT(*) FROM d WHERE pickup_time < t
UNION ALL SELECT 'unregistered runner', COUNT(*) FROM d WHERE registration_date > CAST(t AS DATE)
"""

# The load at every start, by comparing trips with each other; the fleet is a runner without an id.
RUNNER_LOAD = "WITH" + _DISPATCH + """
, t AS (SELECT runner_id, pickup_time AS s, pickup_time + to_microseconds(CAST(duration_min * 60000000 AS BIGINT)) AS e FROM dispatch
        WHERE delivered AND pickup_time IS NOT NULL AND duration_min > 0),
own AS (SELECT a.runner_id, a.s, COUNT(*) AS n FROM (SELECT DISTINCT runner_id, s FROM t) a
        JOIN t b ON a.runner_id = b.runner_id AND b.s <= a.s AND b.e > a.s GROUP BY 1, 2),
fleet AS (SELECT CAST(NULL AS BIGINT) AS runner_id, a.s, COUNT(*) AS n FROM (SELECT DISTINCT s FROM t) a
          JOIN t b ON b.s <= a.s AND b.e > a.s GROUP BY 1, 2),
l AS (SELECT * FROM own UNION ALL SELECT * FROM fleet),
k AS (SELECT runner_id, COUNT(*) AS deliveries FROM t GROUP BY 1 UNION ALL SELECT NULL, COUNT(*) FROM t),
p AS (SELECT runner_id, MAX(n) AS peak FROM l GROUP BY 1)
SELECT p.runner_id, k.deliveries, p.peak, MIN(l.s) AS peak_start
FROM p JOIN k ON k.runner_id IS NOT DISTINCT FROM p.runner_id JOIN l ON l.runner_id IS NOT DISTINCT FROM p.runner_id AND l.n = p.peak
GROUP BY 1, 2, 3
"""

TIME_FORECAST = "WITH" + _DISPATCH + """
, o AS (SELECT order_id, MIN(order_time) AS t FROM customer_orders GROUP BY 1),
a AS (SELECT order_id, t, CAST(distance_km AS DOUBLE) AS km,
             CASE WHEN delivered THEN pickup_time + to_microseconds(CAST(duration_min * 60000000 AS BIGINT)) END AS back
      FROM o LEFT JOIN dispatch USING (order_id)),
m AS (SELECT *, date_diff('microsecond', t, back) / 60e6::DOUBLE AS minutes FROM a),
f AS (SELECT regr_slope(minutes, km) AS s, regr_intercept(minutes, km) AS i, AVG(minutes) AS mean FROM m
      WHERE t < TIMESTAMP '2022-10-01' AND back < TIMESTAMP '2022-10-01')
SELECT order_id, minutes, greatest(coalesce(i + s * km, mean, 0), 0)::DOUBLE AS forecast FROM m, f WHERE t >= TIMESTAMP '2022-10-01'
"""
