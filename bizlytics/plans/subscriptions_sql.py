"""Independent DuckDB formulations of the subscription answers (tables registered as views)."""

_NAMES = ("CASE plan_id WHEN 0 THEN 'trial' WHEN 1 THEN 'basic monthly' WHEN 2 THEN 'pro monthly' "
          "WHEN 3 THEN 'pro annual' WHEN 4 THEN 'churn' END")

def _round_ratio(a: str, b: str, s: int) -> str:
    """DuckDB: a / b rounded half away from zero to s places, on exact integers, as a double."""
    p = 10 ** s
    return (f"(CASE WHEN ({b}) <> 0 THEN CAST(sign({a}) * sign({b}) * ((2 * abs(CAST({a} AS HUGEINT)) * {p} + abs({b}))"
            f" // (2 * abs({b}))) AS DOUBLE) / {p} END)")


def _pct(a: str, b: str, s: int) -> str:
    return _round_ratio(f"100 * ({a})", b, s)


CUSTOMER_COUNT = "SELECT COUNT(DISTINCT customer_id) AS customers FROM subscriptions"

MONTHLY_TRIALS = """
SELECT CAST(date_trunc('month', start_date) AS DATE) AS month_start, COUNT(*) AS total_customers
FROM subscriptions WHERE plan_id = 0 GROUP BY 1
"""

EVENTS_AFTER = """
SELECT plan_id, COUNT(*) AS events FROM subscriptions WHERE start_date >= DATE '2021-01-01' GROUP BY plan_id
"""

EVENTS_AFTER_NAMED = f"""
SELECT plan_id, {_NAMES} AS plan_name, COUNT(*) AS events FROM subscriptions
WHERE start_date >= DATE '2021-01-01' GROUP BY plan_id
"""

CHURN_RATE = """
SELECT 100.0::DOUBLE * (SELECT COUNT(DISTINCT customer_id) FROM subscriptions WHERE plan_id = 4)
       / (SELECT COUNT(DISTINCT customer_id) FROM subscriptions) AS churn_percentage
"""

CHURN_RATE_ROUNDED = f"""
WITH c AS (SELECT (SELECT COUNT(DISTINCT customer_id) FROM subscriptions WHERE plan_id = 4) AS a,
                  (SELECT COUNT(DISTINCT customer_id) FROM subscriptions) AS b)
SELECT a AS churn_count, {_pct('a', 'b', 1)} AS churn_percentage FROM c
"""

_FIRST_TWO = """
r AS (SELECT customer_id, plan_id,
             row_number() OVER (PARTITION BY customer_id ORDER BY start_date, plan_id) AS rn FROM {src}),
f AS (SELECT customer_id, MAX(CASE WHEN rn = 1 THEN plan_id END) AS p1,
             MAX(CASE WHEN rn = 2 THEN plan_id END) AS p2 FROM r GROUP BY customer_id)
"""

CHURN_AFTER_TRIAL = "WITH " + _FIRST_TWO.format(src="subscriptions") + """
SELECT COUNT(*) FILTER (WHERE p1 = 0 AND p2 = 4) AS churn_count,
       (100 * COUNT(*) FILTER (WHERE p1 = 0 AND p2 = 4)) // COUNT(*) AS churn_percentage FROM f
"""

CHURN_AFTER_TRIAL_ROUNDED = "WITH " + _FIRST_TWO.format(src="(SELECT DISTINCT * FROM subscriptions)") + f"""
SELECT COUNT(*) FILTER (WHERE p1 = 0 AND p2 = 4) AS churn_count,
       CAST({_pct('COUNT(*) FILTER (WHERE p1 = 0 AND p2 = 4)', 'COUNT(*)', 0)} AS BIGINT) AS churn_percentage FROM f
"""

PLAN_AFTER_TRIAL = "WITH " + _FIRST_TWO.format(src="subscriptions") + """
SELECT COUNT(*) FILTER (WHERE p1 = 0 AND p2 = 1) AS basic_monthly,
       COUNT(*) FILTER (WHERE p1 = 0 AND p2 = 2) AS pro_monthly,
       COUNT(*) FILTER (WHERE p1 = 0 AND p2 = 3) AS pro_annually,
       COUNT(*) FILTER (WHERE p1 = 0 AND p2 = 4) AS churn FROM f
"""

PLAN_AFTER_TRIAL_SHARES = f"""
WITH d AS (SELECT DISTINCT * FROM subscriptions),
o AS (SELECT customer_id, plan_id, start_date,
             row_number() OVER (PARTITION BY customer_id ORDER BY start_date, plan_id) AS rn FROM d),
firsts AS (SELECT customer_id FROM o WHERE rn = 1 AND plan_id = 0),
nxt AS (SELECT o.customer_id, MIN(o.rn) AS rn FROM o JOIN firsts USING (customer_id)
        WHERE o.plan_id <> 0 GROUP BY o.customer_id),
moved AS (SELECT o.plan_id FROM o JOIN nxt ON o.customer_id = nxt.customer_id AND o.rn = nxt.rn),
tot AS (SELECT COUNT(DISTINCT customer_id) AS n FROM subscriptions)
SELECT plan_id, {_NAMES} AS plan_name, COUNT(*) AS customers,
       {_pct('COUNT(*)', '(SELECT n FROM tot)', 1)} AS percentage
FROM moved GROUP BY plan_id
"""

_CURRENT = """
cur AS (SELECT customer_id, plan_id FROM (
          SELECT customer_id, plan_id, row_number() OVER (PARTITION BY customer_id
                 ORDER BY start_date DESC, plan_id DESC) AS rn
          FROM subscriptions WHERE start_date <= DATE '2020-12-31') WHERE rn = 1)
"""

PLAN_SNAPSHOT = "WITH " + _CURRENT + """
SELECT COUNT(*) FILTER (WHERE plan_id = 0) AS trial, COUNT(*) FILTER (WHERE plan_id = 1) AS basic_monthly,
       COUNT(*) FILTER (WHERE plan_id = 2) AS pro_monthly, COUNT(*) FILTER (WHERE plan_id = 3) AS pro_annualy,
       COUNT(*) FILTER (WHERE plan_id = 4) AS churn FROM cur
"""

PLAN_SNAPSHOT_SHARES = "WITH " + _CURRENT + f""",
plans AS (SELECT CAST(plan_id AS INTEGER) AS plan_id FROM range(0, 5) t(plan_id)),
c AS (SELECT plan_id, COUNT(*) AS n FROM cur GROUP BY plan_id),
tot AS (SELECT COUNT(*) AS n FROM cur)
SELECT p.plan_id, {_NAMES.replace('plan_id', 'p.plan_id')} AS plan_name, COALESCE(c.n, 0) AS customers,
       COALESCE(CASE WHEN (SELECT n FROM tot) > 0 THEN {_pct('COALESCE(c.n, 0)', '(SELECT n FROM tot)', 1)} END, 0.0)
         AS percentage
FROM plans p LEFT JOIN c ON p.plan_id = c.plan_id
"""

ANNUAL_UPGRADES = """
SELECT COUNT(DISTINCT customer_id) AS customers FROM subscriptions
WHERE plan_id = 3 AND start_date BETWEEN DATE '2020-01-01' AND DATE '2020-12-31'
"""

_PAIRS = """
pairs AS (SELECT a.customer_id, CAST(b.start_date - a.start_date AS BIGINT) AS days
          FROM subscriptions a JOIN subscriptions b ON a.customer_id = b.customer_id
          WHERE a.plan_id = 0 AND b.plan_id = 3)
"""

DAYS_TO_ANNUAL = "WITH " + _PAIRS + "SELECT AVG(days)::DOUBLE AS avg_days FROM pairs"

DAYS_TO_ANNUAL_BUCKETS = "WITH " + _PAIRS + """
SELECT CASE WHEN days BETWEEN 0 AND 30 THEN '0-30 days' WHEN days BETWEEN 31 AND 60 THEN '31-60 days'
            WHEN days BETWEEN 61 AND 90 THEN '61-90 days' WHEN days BETWEEN 91 AND 120 THEN '91-120 days'
            ELSE '121+ days' END AS period,
       AVG(days)::DOUBLE AS avg_days, COUNT(*) AS customer_count
FROM pairs GROUP BY 1
"""

_YEAR = "start_date BETWEEN DATE '2020-01-01' AND DATE '2020-12-31'"

BASIC_TO_PRO_PAIRS = f"""
SELECT COUNT(*) AS downgrade_count FROM subscriptions a JOIN subscriptions b ON a.customer_id = b.customer_id
WHERE a.plan_id = 1 AND b.plan_id = 2 AND a.start_date < b.start_date
  AND a.{_YEAR} AND b.{_YEAR}
"""

DOWNGRADES = f"""
SELECT COUNT(DISTINCT a.customer_id) AS downgrade_count
FROM subscriptions a JOIN subscriptions b ON a.customer_id = b.customer_id
WHERE a.plan_id = 2 AND b.plan_id = 1 AND a.start_date < b.start_date AND a.{_YEAR} AND b.{_YEAR}
"""

TRANSITION_DETAIL = f"""
SELECT a.customer_id, a.plan_id AS plan1, b.plan_id AS plan2, a.start_date AS date1, b.start_date AS date2
FROM subscriptions a JOIN subscriptions b ON a.customer_id = b.customer_id
WHERE a.plan_id = 1 AND b.plan_id = 2 AND a.start_date < b.start_date AND a.{_YEAR} AND b.{_YEAR}
"""

LOAD = "SELECT 'subscriptions' AS table_name, COUNT(*) AS row_count FROM subscriptions"

# A month-end calendar and, per customer and month end, the latest row on or before it by
# (start_date, plan_id), encoded as days * 10 + plan_id (plan ids are single digits).
PAID_CUSTOMERS_MONTHLY = """
WITH b AS (SELECT min(date_trunc('month', start_date)) AS lo, max(date_trunc('month', start_date)) AS hi
           FROM subscriptions),
cal AS (SELECT CAST(last_day(m) AS DATE) AS e FROM (SELECT unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS m FROM b)),
cur AS (SELECT cal.e, s.customer_id,
               max(CAST(s.start_date - DATE '1970-01-01' AS BIGINT) * 10 + s.plan_id) % 10 AS plan
        FROM cal JOIN subscriptions s ON s.start_date <= cal.e GROUP BY 1, 2)
SELECT e AS month_end, count(*) FILTER (WHERE plan = 0) AS trial_customers,
       count(*) FILTER (WHERE plan IN (1, 2, 3)) AS paid_customers,
       count(*) FILTER (WHERE plan = 4) AS churned_customers
FROM cur GROUP BY e
"""

# Charges are looked up among the start day plus 0, 1, 2 .. months of every plan.
PAYMENTS_2020 = """
WITH d AS (SELECT customer_id, start_date, MAX(plan_id) AS plan_id FROM subscriptions GROUP BY 1, 2),
r AS (SELECT *, lag(plan_id) OVER (PARTITION BY customer_id ORDER BY start_date) AS before FROM d),
s AS (SELECT customer_id, start_date, plan_id,
             lead(start_date) OVER w AS until, lag(start_date) OVER w AS old_start, lag(plan_id) OVER w AS old_plan
      FROM r WHERE before IS DISTINCT FROM plan_id WINDOW w AS (PARTITION BY customer_id ORDER BY start_date)),
c AS (SELECT s.*, CAST(start_date + to_months(CAST(k AS INTEGER)) AS DATE) AS payment_date, k,
             old_plan IN (1, 2) AND NOT list_contains(list_transform(range(0, 240),
                 lambda m: CAST(old_start + to_months(CAST(m AS INTEGER)) AS DATE)), start_date) AS early
      FROM s, range(0, 240) t(k) WHERE plan_id IN (1, 2) OR (plan_id = 3 AND k = 0)),
a AS (SELECT c.customer_id, c.payment_date, c.plan_id, p.plan_name,
             CASE WHEN c.k = 0 AND c.early AND coalesce(p.price, 0) > coalesce(o.price, 0)
                  THEN p.price - coalesce(o.price, 0) ELSE p.price END AS amount
      FROM c JOIN plans p ON p.plan_id = c.plan_id LEFT JOIN plans o ON o.plan_id = c.old_plan
      WHERE c.payment_date BETWEEN DATE '2020-01-01' AND DATE '2020-12-31'
        AND (c.until IS NULL OR c.payment_date < c.until))
SELECT * FROM a WHERE amount > 0
"""

# The plan of every customer at every month's end, from a calendar of months.
_MONTH_PLANS = """
b AS (SELECT CAST(date_trunc('month', MIN(start_date)) AS DATE) AS a, CAST(date_trunc('month', MAX(start_date)) AS DATE) AS z
      FROM subscriptions),
m AS (SELECT CAST(unnest(generate_series(a, z, INTERVAL 1 MONTH)) AS DATE) AS month_start FROM b),
firsts AS (SELECT customer_id, CAST(date_trunc('month', MIN(start_date)) AS DATE) AS cohort_month FROM subscriptions GROUP BY 1),
plan_at AS (SELECT f.customer_id, f.cohort_month, m.month_start,
                   arg_max(s.plan_id, (s.start_date, s.plan_id)) AS plan_id
            FROM firsts f JOIN m ON m.month_start >= f.cohort_month
            JOIN subscriptions s ON s.customer_id = f.customer_id AND s.start_date <= last_day(m.month_start)
            GROUP BY 1, 2, 3)
"""

REVENUE_MOVEMENTS = "WITH" + _MONTH_PLANS + """,
v AS (SELECT customer_id, month_start, coalesce(CASE WHEN t.plan_id IN (1, 2) THEN p.price::DOUBLE
                                                     WHEN t.plan_id = 3 THEN p.price::DOUBLE / 12 END, 0) AS v
      FROM plan_at t LEFT JOIN plans p ON p.plan_id = t.plan_id),
c AS (SELECT month_start, v, coalesce(lag(v) OVER w, 0) AS o,
             coalesce(MAX(v) OVER (PARTITION BY customer_id ORDER BY month_start
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS best
      FROM v WINDOW w AS (PARTITION BY customer_id ORDER BY month_start)),
s AS (SELECT month_start, SUM(o) AS opening,
             coalesce(SUM(v) FILTER (WHERE o = 0 AND best = 0), 0) AS started,
             coalesce(SUM(v) FILTER (WHERE o = 0 AND best > 0), 0) AS returned,
             coalesce(SUM(v - o) FILTER (WHERE o > 0 AND v > o), 0) AS expanded,
             coalesce(SUM(o - v) FILTER (WHERE v > 0 AND v < o), 0) AS contracted,
             coalesce(SUM(o) FILTER (WHERE o > 0 AND v = 0), 0) AS churned, SUM(v) AS closing
      FROM c GROUP BY month_start)
SELECT * FROM s
"""

COHORT_RETENTION = "WITH" + _MONTH_PLANS + """
SELECT cohort_month, CAST(date_diff('month', cohort_month, month_start) AS INTEGER) AS months_since,
       COUNT(*) AS customers, COUNT(*) FILTER (WHERE plan_id IN (1, 2, 3)) AS paying,
       100.0::DOUBLE * COUNT(*) FILTER (WHERE plan_id IN (1, 2, 3)) / COUNT(*) AS retention
FROM plan_at GROUP BY cohort_month, month_start
"""

SURVIVAL = """
WITH o AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY start_date, plan_id) AS k FROM subscriptions),
f AS (SELECT customer_id, MIN(k) AS k FROM o WHERE plan_id IN (1, 2, 3) GROUP BY 1),
a AS (SELECT o.* FROM o JOIN f USING (customer_id, k)),
e AS (SELECT a.customer_id, a.plan_id, a.start_date, MIN(o.start_date) AS ended FROM a
      LEFT JOIN o ON o.customer_id = a.customer_id AND o.k > a.k AND o.plan_id = 4 GROUP BY 1, 2, 3),
l AS (SELECT plan_id, ended IS NOT NULL AS over, coalesce(ended, (SELECT MAX(start_date) FROM subscriptions)) - start_date AS len FROM e),
d AS (SELECT plan_id, len, count_if(over) AS ended FROM l GROUP BY 1, 2),
r AS (SELECT d.*, (SELECT COUNT(*) FROM l WHERE l.plan_id = d.plan_id AND l.len >= d.len) AS at_risk FROM d),
s AS (SELECT DISTINCT plan_id, CAST(30 * n AS INTEGER) AS days FROM l, range(1, 200) t(n) WHERE len >= 30 * n)
SELECT plan_id, days, (SELECT COUNT(*) FROM l WHERE l.plan_id = s.plan_id AND l.len >= s.days) AS at_risk,
       (SELECT product(1 - CAST(ended AS DOUBLE) / at_risk) FROM r WHERE r.plan_id = s.plan_id AND r.len <= s.days) AS surviving
FROM s
"""
