"""Independent DuckDB formulations of the mart answers (tables registered as views)."""

# 'd/M/yy' text as a date in 20yy; null when the text is not such a date.
_DATE = ("CASE WHEN regexp_full_match(week_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN "
         "try(make_date(2000 + CAST(split_part(week_date, '/', 3) AS INTEGER), "
         "CAST(split_part(week_date, '/', 2) AS INTEGER), CAST(split_part(week_date, '/', 1) AS INTEGER))) END")

_DATED = f"d AS (SELECT *, {_DATE} AS wd FROM weekly_sales)"
_SEG = "CASE WHEN segment IS NULL OR segment = 'null' THEN 'unknown' ELSE segment END"
_AGE = ("CASE WHEN right(seg, 1) = '1' THEN 'Young Adults' WHEN right(seg, 1) = '2' THEN 'Middle Aged' "
        "WHEN right(seg, 1) IN ('3', '4') THEN 'Retirees' ELSE 'unknown' END")
_DEMO = ("CASE WHEN left(seg, 1) = 'C' THEN 'Couples' WHEN left(seg, 1) = 'F' THEN 'Families' "
         "ELSE 'unknown' END")


def _round_ratio(a: str, b: str, s: int) -> str:
    """DuckDB: a / b rounded half away from zero to s places, on exact integers, as a double."""
    p = 10 ** s
    return (f"(CASE WHEN ({b}) <> 0 THEN CAST(sign({a}) * sign({b}) * ((2 * abs(CAST({a} AS HUGEINT)) * {p} + abs({b}))"
            f" // (2 * abs({b}))) AS DOUBLE) / {p} END)")


def _pct(a: str, b: str) -> str:
    return _round_ratio(f"100 * ({a})", b, 2)


CLEANED_AS_GIVEN = "WITH " + _DATED + """
SELECT wd AS week_date, CAST(weekofyear(wd) AS INTEGER) AS week_number, CAST(month(wd) AS INTEGER) AS month,
       CAST(year(wd) AS INTEGER) AS year,
       CASE WHEN segment LIKE '%1' THEN 'Young Adults' WHEN segment LIKE '%2' THEN 'Middle Aged'
            WHEN segment LIKE '%3' THEN 'Retirees' ELSE 'Unknown' END AS age_band,
       CASE WHEN segment LIKE 'C%' THEN 'Couples' WHEN segment LIKE 'F%' THEN 'Families' ELSE 'Unknown' END AS demographic,
       CASE WHEN transactions <> 0 THEN sales // transactions END AS avg_transaction
FROM d
"""

CLEANED = "WITH " + _DATED + f""", s AS (SELECT *, {_SEG} AS seg FROM d)
SELECT wd AS week_date, CAST((dayofyear(wd) - 1) // 7 + 1 AS INTEGER) AS week_number,
       CAST(month(wd) AS INTEGER) AS month_number, CAST(year(wd) AS INTEGER) AS calendar_year,
       region, platform, seg AS segment, {_AGE} AS age_band, {_DEMO} AS demographic, customer_type,
       transactions, sales,
       {_round_ratio('sales', 'transactions', 2)} AS avg_transaction
FROM s
"""

WEEKDAYS = "WITH " + _DATED + """
SELECT DISTINCT CAST(dayofweek(wd) AS INTEGER) AS dow FROM d WHERE wd IS NOT NULL
"""

MISSING_WEEKS = "WITH " + _DATED + """
SELECT CAST(w AS INTEGER) AS total_weeks FROM range(1, 54) t(w)
WHERE w NOT IN (SELECT weekofyear(wd) FROM d WHERE wd IS NOT NULL)
"""

YEARLY_TRANSACTIONS = "WITH " + _DATED + """
SELECT CAST(year(wd) AS INTEGER) AS year, SUM(transactions)::BIGINT AS transactions FROM d GROUP BY 1
"""

TRANSACTIONS_BY_MONTH_NUMBER_REGION = "WITH " + _DATED + """
SELECT CAST(month(wd) AS INTEGER) AS month, region, SUM(transactions)::BIGINT AS transactions FROM d GROUP BY 1, 2
"""

SALES_BY_REGION_MONTH = "WITH " + _DATED + """
SELECT region, CAST(date_trunc('month', wd) AS DATE) AS month_start, SUM(sales)::BIGINT AS sales FROM d GROUP BY 1, 2
"""

TRANSACTIONS_BY_MONTH_NUMBER_PLATFORM = "WITH " + _DATED + """
SELECT CAST(month(wd) AS INTEGER) AS month, platform, SUM(transactions)::BIGINT AS transactions FROM d GROUP BY 1, 2
"""

TRANSACTIONS_BY_PLATFORM = """
SELECT platform, SUM(transactions)::BIGINT AS transactions FROM weekly_sales GROUP BY platform
"""

PLATFORM_SHARE = "WITH " + _DATED + f""",
g AS (SELECT CAST(date_trunc('month', wd) AS DATE) AS month_start, platform, SUM(sales)::BIGINT AS sales
      FROM d GROUP BY 1, 2)
SELECT month_start, platform, sales,
       {_pct('sales', 'SUM(sales) OVER (PARTITION BY month_start)')} AS percentage FROM g
"""

DEMOGRAPHIC_SHARE = "WITH " + _DATED + f""", s AS (SELECT *, segment AS seg FROM d),
g AS (SELECT CAST(year(wd) AS INTEGER) AS year, {_DEMO} AS demographic, SUM(sales)::BIGINT AS sales
      FROM s GROUP BY 1, 2)
SELECT year, demographic, sales, {_pct('sales', 'SUM(sales) OVER (PARTITION BY year)')} AS percentage FROM g
"""

RETAIL_CONTRIBUTORS = f"""
WITH s AS (SELECT *, segment AS seg FROM weekly_sales WHERE platform = 'Retail'),
g AS (SELECT {_AGE} AS age_band, {_DEMO} AS demographic, SUM(sales)::BIGINT AS sales FROM s GROUP BY 1, 2)
SELECT age_band, demographic, sales, {_pct('sales', 'SUM(sales) OVER ()')} AS percentage,
       CAST(dense_rank() OVER (ORDER BY sales DESC) AS INTEGER) AS sales_rank
FROM g
"""

AVG_TRANSACTION = "WITH " + _DATED + """
SELECT CAST(year(wd) AS INTEGER) AS year, platform,
       SUM(sales)::DOUBLE / SUM(transactions) AS avg_transaction_size,
       AVG(CASE WHEN transactions > 0 THEN sales::DOUBLE / transactions END) AS avg_of_row_averages
FROM d GROUP BY 1, 2
"""

# Sales in the n weeks before week 23 and the n weeks from it, per year, for n in 4 and 12.
BEFORE_AFTER = "WITH " + _DATED + f""",
w AS (SELECT CAST(year(wd) AS INTEGER) AS calendar_year, (dayofyear(wd) - 1) // 7 + 1 AS wk, sales, n AS weeks
      FROM d, (SELECT unnest([4, 12]) AS n) spans WHERE wd IS NOT NULL),
s AS (SELECT calendar_year, weeks,
             CAST(SUM(CASE WHEN wk < 23 THEN sales ELSE 0 END) AS BIGINT) AS before_sales,
             CAST(SUM(CASE WHEN wk >= 23 THEN sales ELSE 0 END) AS BIGINT) AS after_sales
      FROM w WHERE wk >= 23 - weeks AND wk < 23 + weeks GROUP BY 1, 2)
SELECT calendar_year, CAST(weeks AS INTEGER) AS weeks, before_sales, after_sales, after_sales - before_sales AS sales_change,
       {_pct("after_sales - before_sales", "before_sales")} AS change_percentage
FROM s
"""

# The same comparison per region, platform and demographic of the cleaned table.
BEFORE_AFTER_BY_REGION = "WITH c AS (" + CLEANED + f"""),
p AS (SELECT 'region' AS dimension, region AS value, calendar_year, week_number AS wk, sales FROM c WHERE week_date IS NOT NULL
      UNION ALL SELECT 'platform', platform, calendar_year, week_number, sales FROM c WHERE week_date IS NOT NULL
      UNION ALL SELECT 'demographic', demographic, calendar_year, week_number, sales FROM c WHERE week_date IS NOT NULL),
w AS (SELECT p.*, n AS weeks FROM p, (SELECT unnest([4, 12]) AS n) spans),
s AS (SELECT dimension, value, calendar_year, weeks,
             CAST(SUM(CASE WHEN wk < 23 THEN sales ELSE 0 END) AS BIGINT) AS before_sales,
             CAST(SUM(CASE WHEN wk >= 23 THEN sales ELSE 0 END) AS BIGINT) AS after_sales
      FROM w WHERE wk >= 23 - weeks AND wk < 23 + weeks GROUP BY 1, 2, 3, 4)
SELECT dimension, value, calendar_year, CAST(weeks AS INTEGER) AS weeks, before_sales, after_sales,
       after_sales - before_sales AS sales_change,
       {_pct("after_sales - before_sales", "before_sales")} AS change_percentage
FROM s
"""

YEARLY_GROWTH = "WITH c AS (" + CLEANED + """),
s AS (SELECT calendar_year, region, platform, demographic, CAST(SUM(sales) AS BIGINT) AS sales
      FROM c GROUP BY calendar_year, CUBE (region, platform, demographic))
SELECT s.*, p.sales AS previous_sales,
       CASE WHEN p.sales <> 0 THEN 100.0::DOUBLE * (s.sales - p.sales) / p.sales END AS growth
FROM s LEFT JOIN s p ON p.calendar_year = s.calendar_year - 1 AND p.region IS NOT DISTINCT FROM s.region
     AND p.platform IS NOT DISTINCT FROM s.platform AND p.demographic IS NOT DISTINCT FROM s.demographic
"""
