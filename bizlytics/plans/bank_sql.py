"""Independent DuckDB formulations of the bank answers (tables registered as views).

Balances here are computed the direct way - daily calendars and row-by-row windows - to check
the Spark jobs, which avoid expanding calendars.
"""

def _round_ratio(a: str, b: str, s: int) -> str:
    """DuckDB: a / b rounded half away from zero to s places, on exact integers, as a double."""
    p = 10 ** s
    return (f"(CASE WHEN ({b}) <> 0 THEN CAST(sign({a}) * sign({b}) * ((2 * abs(CAST({a} AS HUGEINT)) * {p} + abs({b}))"
            f" // (2 * abs({b}))) AS DOUBLE) / {p} END)")


_SIGNED = "CASE WHEN txn_type IN ('purchase', 'withdrawal') THEN -txn_amount ELSE txn_amount END"
_CLOSED = "end_date IS NOT NULL AND end_date <> DATE '9999-12-31'"

UNIQUE_NODES = "SELECT COUNT(DISTINCT node_id) AS unique_nodes FROM customer_nodes"
REGION_NODES = "SELECT region_id, COUNT(DISTINCT node_id) AS nodes FROM customer_nodes GROUP BY region_id"
REGION_CUSTOMERS = """
SELECT region_id, COUNT(DISTINCT customer_id) AS customers FROM customer_nodes GROUP BY region_id
"""

AVG_REALLOCATION = f"""
SELECT AVG(end_date - start_date)::DOUBLE AS reallocation_days FROM customer_nodes WHERE {_CLOSED}
"""

# Discrete percentile: smallest length v such that at least p of the lengths are <= v.
_PCT_STATS = """
, s AS (SELECT region_id, length, COUNT(*) OVER (PARTITION BY region_id) AS tot,
               COUNT(*) OVER (PARTITION BY region_id ORDER BY length RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
        FROM lens)
SELECT region_id, (SELECT AVG(length) FROM lens l WHERE l.region_id = s.region_id)::DOUBLE AS avg_days,
       CAST(MIN(CASE WHEN cum * 100 >= 50 * tot THEN length END) AS INTEGER) AS p_50,
       CAST(MIN(CASE WHEN cum * 100 >= 80 * tot THEN length END) AS INTEGER) AS p_80,
       CAST(MIN(CASE WHEN cum * 100 >= 95 * tot THEN length END) AS INTEGER) AS p_95
FROM s GROUP BY region_id
"""

REALLOCATION_STATS = f"""
WITH lens AS (SELECT region_id, CAST(end_date - start_date AS BIGINT) AS length FROM customer_nodes WHERE {_CLOSED})
""" + _PCT_STATS

REALLOCATION_STATS_BY_STAY = """
WITH d AS (SELECT DISTINCT * FROM customer_nodes),
f AS (SELECT *, CASE WHEN lag(node_id) OVER (PARTITION BY customer_id ORDER BY start_date, end_date, node_id, region_id) = node_id
                     THEN 0 ELSE 1 END AS new_stay FROM d),
g AS (SELECT *, SUM(new_stay) OVER (PARTITION BY customer_id ORDER BY start_date, end_date, node_id, region_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stay FROM f),
st AS (SELECT customer_id, stay, MIN(region_id) AS region_id, MIN(start_date) AS s, MAX(end_date) AS e
       FROM g GROUP BY customer_id, stay),
lens AS (SELECT region_id, CAST(e - s AS BIGINT) AS length FROM st WHERE e <> DATE '9999-12-31')
""" + _PCT_STATS

# Moves to a different node: every stay after a customer's first, by the new stay's region and month.
NODE_MOVES = """
WITH d AS (SELECT DISTINCT * FROM customer_nodes),
f AS (SELECT *, CASE WHEN lag(node_id) OVER (PARTITION BY customer_id ORDER BY start_date, end_date, node_id, region_id) = node_id
                     THEN 0 ELSE 1 END AS new_stay FROM d),
g AS (SELECT *, SUM(new_stay) OVER (PARTITION BY customer_id ORDER BY start_date, end_date, node_id, region_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stay FROM f),
st AS (SELECT customer_id, stay, MIN(region_id) AS region_id, MIN(start_date) AS s FROM g GROUP BY customer_id, stay)
SELECT region_id, CAST(date_trunc('month', s) AS DATE) AS month_start, COUNT(*) AS moves,
       COUNT(DISTINCT customer_id) AS customers
FROM st WHERE stay > 1 GROUP BY 1, 2
"""

TXN_SUMMARY = """
SELECT txn_type, COUNT(*) AS txn_count, SUM(txn_amount)::BIGINT AS total_amount
FROM customer_transactions GROUP BY txn_type
"""

AVG_DEPOSITS_PER_DAY = """
SELECT AVG(n)::DOUBLE AS avg_deposit_count FROM (
  SELECT txn_date, COUNT(*) AS n FROM customer_transactions WHERE txn_type = 'deposit' GROUP BY txn_date)
"""

AVG_DEPOSITS = """
SELECT AVG(n)::DOUBLE AS avg_deposit_count, AVG(a)::DOUBLE AS avg_deposit_amount FROM (
  SELECT customer_id, COUNT(*) AS n, SUM(txn_amount) AS a FROM customer_transactions
  WHERE txn_type = 'deposit' GROUP BY customer_id)
"""

ACTIVE_BY_MONTH_NUMBER = """
SELECT CAST(m AS INTEGER) AS month, COUNT(*) AS customers FROM (
  SELECT month(txn_date) AS m, customer_id, COUNT(*) AS n FROM customer_transactions GROUP BY 1, 2)
WHERE n >= 2 GROUP BY m
"""

ACTIVE_CUSTOMERS = """
SELECT ms AS month_start, COUNT(*) AS customers FROM (
  SELECT CAST(date_trunc('month', txn_date) AS DATE) AS ms, customer_id,
         COUNT(*) FILTER (WHERE txn_type = 'deposit') AS dep,
         COUNT(*) FILTER (WHERE txn_type IN ('purchase', 'withdrawal')) AS deb
  FROM customer_transactions GROUP BY 1, 2)
WHERE dep >= 2 AND deb >= 1 GROUP BY ms
"""

CLOSING_BY_MONTH_NUMBER = f"""
WITH m AS (SELECT customer_id, CAST(month(txn_date) AS INTEGER) AS txn_month, SUM({_SIGNED}) AS net
           FROM customer_transactions GROUP BY 1, 2)
SELECT customer_id, txn_month,
       CAST(SUM(net) OVER (PARTITION BY customer_id ORDER BY txn_month) AS BIGINT) AS closing_balance
FROM m
"""

# Every month from each customer's first to the table's last, with the month-end balance.
_MONTH_END = f"""
bounds AS (SELECT CAST(MAX(date_trunc('month', txn_date)) AS DATE) AS last_m,
                  (SELECT CAST(MIN(date_trunc('month', txn_date)) AS DATE) FROM customer_transactions
                   WHERE date_trunc('month', txn_date) > (SELECT MIN(date_trunc('month', txn_date)) FROM customer_transactions))
                    AS second_m FROM customer_transactions),
firsts AS (SELECT customer_id, CAST(MIN(date_trunc('month', txn_date)) AS DATE) AS fm
           FROM customer_transactions GROUP BY customer_id),
grid AS (SELECT customer_id, CAST(unnest(generate_series(fm, (SELECT last_m FROM bounds), INTERVAL 1 MONTH)) AS DATE) AS month_start
         FROM firsts),
net AS (SELECT customer_id, CAST(date_trunc('month', txn_date) AS DATE) AS month_start, SUM({_SIGNED}) AS net
        FROM customer_transactions GROUP BY 1, 2),
me AS (SELECT g.customer_id, g.month_start,
              CAST(SUM(COALESCE(n.net, 0)) OVER (PARTITION BY g.customer_id ORDER BY g.month_start) AS BIGINT) AS closing_balance
       FROM grid g LEFT JOIN net n ON g.customer_id = n.customer_id AND g.month_start = n.month_start)
"""

CLOSING_BALANCE = "WITH " + _MONTH_END + "SELECT customer_id, month_start, closing_balance FROM me"

GROWTH_BY_MONTH_NUMBER = "WITH c AS (" + CLOSING_BY_MONTH_NUMBER + """),
p AS (SELECT customer_id, closing_balance,
             COALESCE(lag(closing_balance) OVER (PARTITION BY customer_id ORDER BY txn_month), 0) AS prev FROM c)
SELECT (100 * COUNT(*) FILTER (WHERE closing_balance * 100 > prev * 105)) // COUNT(DISTINCT customer_id) AS percentage
FROM p
"""

BALANCE_GROWTH = "WITH " + _MONTH_END + f""",
p AS (SELECT customer_id, closing_balance,
             lag(closing_balance) OVER (PARTITION BY customer_id ORDER BY month_start) AS prev FROM me),
r AS (SELECT customer_id, MAX(CASE WHEN prev IS NOT NULL AND (closing_balance - prev) * 100 > abs(prev) * 5
                                   THEN 1 ELSE 0 END) AS up FROM p GROUP BY customer_id)
SELECT SUM(up)::BIGINT AS increased_customers, COUNT(*) AS total_customers,
       {_round_ratio('100 * SUM(up)', 'COUNT(*)', 2)} AS percentage FROM r
"""

_DAILY = f"""
daily AS (SELECT customer_id, txn_date, SUM({_SIGNED}) AS net FROM customer_transactions GROUP BY 1, 2),
run AS (SELECT customer_id, txn_date,
               CAST(SUM(net) OVER (PARTITION BY customer_id ORDER BY txn_date) AS BIGINT) AS balance FROM daily)
"""

RUNNING_BALANCE = "WITH " + _DAILY + "SELECT customer_id, txn_date, balance FROM run"

BALANCE_STATS = "WITH " + _DAILY + """
SELECT customer_id, MIN(balance) AS min_balance, AVG(balance)::DOUBLE AS avg_balance, MAX(balance) AS max_balance
FROM run GROUP BY customer_id
"""

ALLOCATION_PRIOR_MONTH = "WITH " + _MONTH_END + """
SELECT CAST(month_start + INTERVAL 1 MONTH AS DATE) AS month_start,
       SUM(greatest(closing_balance, 0))::BIGINT AS allocation
FROM me WHERE month_start + INTERVAL 1 MONTH BETWEEN (SELECT second_m FROM bounds) AND (SELECT last_m FROM bounds)
GROUP BY 1
"""

ALLOCATION_REALTIME = "WITH " + _MONTH_END + ", " + _DAILY + """,
mx AS (SELECT customer_id, CAST(date_trunc('month', txn_date) AS DATE) AS month_start, MAX(balance) AS mx
       FROM run GROUP BY 1, 2),
pk AS (SELECT me.customer_id, me.month_start,
              lag(me.closing_balance) OVER (PARTITION BY me.customer_id ORDER BY me.month_start) AS opening,
              mx.mx, me.closing_balance FROM me LEFT JOIN mx ON me.customer_id = mx.customer_id AND me.month_start = mx.month_start)
SELECT month_start,
       SUM(greatest(CASE WHEN opening IS NULL THEN mx WHEN mx IS NULL THEN opening ELSE greatest(opening, mx) END, 0))::BIGINT
         AS allocation
FROM pk GROUP BY month_start
"""

ALLOCATION_TRAILING_AVG = "WITH " + _MONTH_END + ", " + _DAILY + """,
start AS (SELECT customer_id, MIN(txn_date) AS d0 FROM daily GROUP BY customer_id),
cal AS (SELECT s.customer_id, CAST(unnest(generate_series(s.d0, (SELECT last_m FROM bounds) - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS day
        FROM start s),
bal AS (SELECT c.customer_id, c.day,
               SUM(COALESCE(d.net, 0)) OVER (PARTITION BY c.customer_id ORDER BY c.day) AS balance
        FROM cal c LEFT JOIN daily d ON c.customer_id = d.customer_id AND c.day = d.txn_date),
months AS (SELECT CAST(unnest(generate_series((SELECT second_m FROM bounds),
                                              (SELECT last_m FROM bounds), INTERVAL 1 MONTH)) AS DATE) AS month_start),
per AS (SELECT m.month_start, b.customer_id, AVG(b.balance) AS mean_balance
        FROM months m JOIN bal b ON b.day BETWEEN m.month_start - INTERVAL 30 DAY AND m.month_start - INTERVAL 1 DAY
        GROUP BY m.month_start, b.customer_id)
SELECT month_start, SUM(greatest(mean_balance, 0))::DOUBLE AS allocation FROM per GROUP BY month_start
"""

LOAD = """
SELECT 'customer_nodes' AS table_name, COUNT(*) AS row_count FROM customer_nodes
UNION ALL SELECT 'customer_transactions', COUNT(*) FROM customer_transactions
"""

LIVE_BALANCE = f"""
SELECT customer_id, SUM({_SIGNED})::BIGINT AS balance FROM customer_transactions GROUP BY customer_id
"""

NODE_STORAGE = "WITH " + _MONTH_END + """
SELECT month_start, region_id, node_id, COUNT(DISTINCT customer_id) AS customers,
       CAST(SUM(greatest(closing_balance, 0)) AS BIGINT) AS allocation
FROM me JOIN (SELECT DISTINCT customer_id, region_id, node_id, month_start FROM customer_nodes n
              JOIN (SELECT DISTINCT month_start FROM me) x ON last_day(x.month_start) BETWEEN n.start_date AND n.end_date) h
     USING (customer_id, month_start)
GROUP BY 1, 2, 3
"""

# Every day on which the number of covering nodes can change, and that number by comparing with all rows.
NODE_OVERLAPS = """
WITH r AS (SELECT * FROM customer_nodes WHERE end_date >= start_date),
p AS (SELECT customer_id, start_date AS d FROM r UNION SELECT customer_id, end_date + 1 FROM r),
c AS (SELECT p.customer_id, p.d, COUNT(DISTINCT r.region_id * 1000 + r.node_id) AS n
      FROM p LEFT JOIN r ON r.customer_id = p.customer_id AND p.d BETWEEN r.start_date AND r.end_date GROUP BY 1, 2),
f AS (SELECT *, lag(n) OVER (PARTITION BY customer_id ORDER BY d) AS before FROM c),
s AS (SELECT *, lead(d) OVER (PARTITION BY customer_id ORDER BY d) AS next FROM f WHERE n IS DISTINCT FROM before)
SELECT customer_id, CAST(d AS DATE) AS from_date, CAST(next - 1 AS DATE) AS to_date, n AS nodes FROM s WHERE n <> 1 AND next IS NOT NULL
"""

WITHDRAWAL_ALERTS = """
WITH w AS (SELECT customer_id, txn_date, SUM(txn_amount) AS a FROM customer_transactions WHERE txn_type = 'withdrawal' GROUP BY 1, 2)
SELECT x.customer_id, x.txn_date, CAST(SUM(y.a) AS BIGINT) AS withdrawn
FROM w x JOIN w y ON x.customer_id = y.customer_id AND y.txn_date BETWEEN x.txn_date - 6 AND x.txn_date
GROUP BY 1, 2 HAVING SUM(y.a) > 2000
"""
