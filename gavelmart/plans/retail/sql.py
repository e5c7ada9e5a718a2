"""DuckDB SQL reference queries, used to verify the retail Spark jobs independently."""

HOLIDAY_SALES_EXTREMES = """
SELECT store, sum(weeklysales)::DECIMAL(28, 2) AS hol_sales
FROM weekly_sales JOIN holidays USING (weekdate)
WHERE isholiday AND weeklysales IS NOT NULL
GROUP BY store
QUALIFY hol_sales IN (min(hol_sales) OVER (), max(hol_sales) OVER ())
"""

HIGH_UNEMPLOYMENT_LOW_FUEL = """
SELECT store FROM stores
INTERSECT SELECT store FROM store_weeks WHERE unemploymentrate > 10
INTERSECT SELECT store FROM store_weeks WHERE fuelprice IS NOT NULL
EXCEPT SELECT store FROM store_weeks WHERE fuelprice >= 4
"""

WEEKS_ABOVE_HOLIDAY_AVG = """
WITH weeks AS (
    SELECT isholiday, sum(weeklysales) AS total
    FROM weekly_sales JOIN holidays USING (weekdate)
    GROUP BY weekdate, isholiday
)
SELECT count(*) AS week_count
FROM weeks
WHERE NOT isholiday
  AND total * (SELECT count(total) FROM weeks WHERE isholiday)
      > (SELECT sum(total) FROM weeks WHERE isholiday)
"""

MONTHLY_SHARE_BY_TYPE = """
SELECT month(weekdate)::INT AS month_no, store_type,
       sum(weeklysales)::DECIMAL(28, 2) AS total_sales,
       100 * total_sales::DOUBLE
           / nullif(sum(total_sales) OVER (PARTITION BY store_type), 0)::DOUBLE AS contribution
FROM weekly_sales JOIN stores USING (store)
WHERE store_type IS NOT NULL
GROUP BY month_no, store_type
ORDER BY store_type, month_no
"""

FULL_COVERAGE_STORES = """
WITH carried AS (SELECT store, count(DISTINCT dept) AS departments FROM weekly_sales GROUP BY store)
SELECT store, year(weekdate)::INT AS yr
FROM weekly_sales JOIN carried USING (store)
WHERE year(weekdate) BETWEEN 2010 AND 2012
GROUP BY store, yr, departments
HAVING count(DISTINCT (dept, month(weekdate))) = 12 * departments
"""

FULL_COVERAGE_STORES_AS_WRITTEN = (
    f"SELECT 12::BIGINT AS store FROM ({FULL_COVERAGE_STORES})"
)

SALES_CORRELATIONS = """
WITH pairs AS (
    SELECT weeklysales::DOUBLE AS sold,
           unnest(['Temperature', 'FuelPrice', 'CPI', 'UnemploymentRate']) AS attribute,
           unnest([temperature, fuelprice, cpi, unemploymentrate]) AS reading
    FROM weekly_sales JOIN store_weeks USING (store, weekdate)
), found AS (
    SELECT attribute, corr(reading, sold) AS correlation
    FROM pairs
    WHERE reading IS NOT NULL AND sold IS NOT NULL
    GROUP BY attribute
    HAVING min(reading) < max(reading) AND min(sold) < max(sold)
)
SELECT attribute, if(correlation >= 0, '+', '-') AS corr_sign, correlation
FROM (VALUES ('Temperature'), ('FuelPrice'), ('CPI'), ('UnemploymentRate')) AS names(attribute)
LEFT JOIN found USING (attribute)
"""

SALES_CORRELATIONS_AS_WRITTEN = SALES_CORRELATIONS.replace("cpi", "fuelprice")

MAJOR_DEPARTMENTS = """
WITH parts AS (
    SELECT dept, sum(weeklysales) AS own, sum(own) OVER (PARTITION BY store) AS whole
    FROM weekly_sales
    GROUP BY store, dept
)
SELECT dept, avg(own::DOUBLE / whole::DOUBLE) AS avg_share
FROM parts
WHERE own IS NOT NULL AND whole <> 0
GROUP BY dept
HAVING count(*) FILTER (20 * own * sign(whole) >= abs(whole)) >= 3
"""

TOP_DEPARTMENTS_BY_AREA = """
SELECT dept, fsum(weeklysales::DOUBLE / nullif(store_size, 0)) AS normsales
FROM weekly_sales JOIN stores USING (store)
GROUP BY dept
ORDER BY normsales DESC NULLS LAST, dept
LIMIT 10
"""

DEPARTMENT_MONTHLY_TREND = f"""
WITH months AS (
    SELECT dept, year(weekdate)::INT AS yr, month(weekdate)::INT AS mo,
           sum(weeklysales)::DECIMAL(28, 2) AS monthlysales,
           (100 * monthlysales)::HUGEINT AS own,
           sum(own) OVER (PARTITION BY dept) AS whole
    FROM weekly_sales SEMI JOIN ({TOP_DEPARTMENTS_BY_AREA}) USING (dept)
    GROUP BY dept, yr, mo
)
SELECT dept, yr, mo, monthlysales,
       (sign(own) * sign(whole) * ((20000 * abs(own) + abs(whole)) // nullif(2 * abs(whole), 0))
           * 0.01)::DECIMAL(28, 2) AS contribution,
       (sum(monthlysales) OVER (PARTITION BY dept ORDER BY yr, mo))::DECIMAL(28, 2)
           AS cumulative_sales,
       (SELECT sum(past.monthlysales) FROM months AS past
        WHERE past.dept = months.dept AND past.yr <= months.yr AND past.mo <= months.mo
       )::DECIMAL(28, 2) AS cumulative_as_written
FROM months
ORDER BY dept, yr, mo
"""

QUARTERLY_SALES_BY_TYPE = """
WITH dated AS (
    SELECT year(weekdate)::INT AS yr, quarter(weekdate) AS part, store_type, weeklysales
    FROM weekly_sales JOIN stores USING (store)
)
SELECT yr, coalesce(part::VARCHAR, ' ') AS qtr,
       (sum(weeklysales) FILTER (store_type = 'A'))::DECIMAL(28, 2) AS store_a_sales,
       (sum(weeklysales) FILTER (store_type = 'B'))::DECIMAL(28, 2) AS store_b_sales,
       (sum(weeklysales) FILTER (store_type = 'C'))::DECIMAL(28, 2) AS store_c_sales
FROM dated
GROUP BY yr, ROLLUP (part)
ORDER BY yr, part NULLS LAST
"""

RETAIL_REPORT_SUITE = " UNION ALL ".join(
    f"SELECT '{name}' AS report, count(*) AS row_count, sum({column})::DOUBLE AS control_total"
    f" FROM ({query})"
    for name, column, query in (
        ("holiday_sales_extremes", "hol_sales", HOLIDAY_SALES_EXTREMES),
        ("high_unemployment_low_fuel", "store", HIGH_UNEMPLOYMENT_LOW_FUEL),
        ("weeks_above_holiday_avg", "week_count", WEEKS_ABOVE_HOLIDAY_AVG),
        ("monthly_share_by_type", "total_sales", MONTHLY_SHARE_BY_TYPE),
        ("full_coverage_stores", "yr", FULL_COVERAGE_STORES),
        ("sales_correlations", "correlation", SALES_CORRELATIONS),
        ("major_departments", "avg_share", MAJOR_DEPARTMENTS),
        ("top_departments_by_area", "normsales", TOP_DEPARTMENTS_BY_AREA),
        ("department_monthly_trend", "cumulative_sales", DEPARTMENT_MONTHLY_TREND),
        ("quarterly_sales_by_type", "store_a_sales", QUARTERLY_SALES_BY_TYPE),
    )
)

_WEEK_TOTALS = """
SELECT store, dept, weekdate, sum(weeklysales)::DECIMAL(28, 2) AS week_sales
FROM weekly_sales
WHERE weeklysales IS NOT NULL
GROUP BY ALL
"""

RUNNING_STORE_SALES = f"""
SELECT store, dept, weekdate, week_sales,
       week_sales::DOUBLE / nullif(sum(week_sales) OVER (PARTITION BY store, weekdate), 0)::DOUBLE
           AS store_share,
       (sum(week_sales) OVER series)::DECIMAL(28, 2) AS running_sales,
       avg(week_sales) OVER (series RANGE INTERVAL 27 DAYS PRECEDING) AS four_week_avg
FROM ({_WEEK_TOTALS})
WINDOW series AS (PARTITION BY store, dept ORDER BY weekdate)
"""

HOLIDAY_UPLIFT_BY_DEPARTMENT = f"""
SELECT store_type, dept,
       avg(week_sales) FILTER (isholiday) AS holiday_avg,
       avg(week_sales) FILTER (NOT isholiday) AS ordinary_avg,
       holiday_avg / nullif(ordinary_avg, 0) AS uplift
FROM ({_WEEK_TOTALS}) JOIN stores USING (store) JOIN holidays USING (weekdate)
WHERE store_type IS NOT NULL AND isholiday IS NOT NULL
GROUP BY store_type, dept
"""

SAME_STORE_GROWTH = """
WITH months AS (
    SELECT store, dept, year(weekdate)::INT AS yr, month(weekdate)::INT AS mo,
           sum(weeklysales) AS sales
    FROM weekly_sales
    WHERE weeklysales IS NOT NULL
    GROUP BY ALL
)
SELECT dept, yr, mo, count(*) AS store_count,
       sum(sales)::DECIMAL(28, 2) AS current_sales,
       sum(earlier)::DECIMAL(28, 2) AS prior_sales,
       if(prior_sales > 0, (current_sales - prior_sales)::DOUBLE / prior_sales::DOUBLE, NULL)
           AS growth
FROM months
JOIN (SELECT store, dept, yr + 1 AS yr, mo, sales AS earlier FROM months)
    USING (store, dept, yr, mo)
GROUP BY dept, yr, mo
"""

DEPARTMENT_SALES_GAPS = """
WITH steps AS (
    SELECT store, dept, weekdate AS last_seen,
           lead(weekdate) OVER (PARTITION BY store, dept ORDER BY weekdate) AS next_seen
    FROM (SELECT DISTINCT store, dept, weekdate FROM weekly_sales)
)
SELECT store, dept, last_seen, next_seen, count(*) AS missing_weeks
FROM steps JOIN holidays ON weekdate > last_seen AND weekdate < next_seen
GROUP BY ALL
"""

AUDIT_RETAIL_TABLES = """
SELECT store, store IN (SELECT store FROM stores) AS listed,
       count(*) AS sales_rows,
       count(*) - count(DISTINCT (dept, weekdate)) AS extra_rows,
       count(*) - count(weeklysales) AS null_amounts,
       count(*) - count(isholiday) AS off_calendar,
       count(*) - count(measured) AS no_conditions
FROM weekly_sales
LEFT JOIN holidays USING (weekdate)
LEFT JOIN (SELECT DISTINCT store, weekdate, true AS measured FROM store_weeks)
    USING (store, weekdate)
GROUP BY store
"""

BUILD_SALES_MART = """
SELECT totals.*, store_type, store_size, isholiday, temperature, fuelprice, cpi, unemploymentrate
FROM (
    SELECT store, dept, weekdate, count(*) AS sales_rows,
           sum(weeklysales)::DECIMAL(28, 2) AS week_sales
    FROM weekly_sales GROUP BY ALL
) AS totals
LEFT JOIN stores USING (store)
LEFT JOIN holidays USING (weekdate)
LEFT JOIN (
    SELECT DISTINCT ON (store, weekdate) * FROM store_weeks
    ORDER BY temperature, fuelprice, cpi, unemploymentrate
) USING (store, weekdate)
"""

PUBLISH_RETAIL_SCHEMA = """
WITH totals AS (
    SELECT store, weekdate, sum(weeklysales)::DECIMAL(28, 2) AS week_sales
    FROM weekly_sales SEMI JOIN (FROM holidays WHERE isholiday) USING (weekdate)
    GROUP BY store, weekdate
), coldest AS (
    SELECT store, weekdate, min(temperature) AS temperature FROM store_weeks GROUP BY ALL
)
SELECT store, weekdate, store_type, week_sales,
       if(week_sales IS NULL, NULL, rank() OVER among_rivals)::INTEGER AS sales_rank, temperature
FROM totals LEFT JOIN stores USING (store) LEFT JOIN coldest USING (store, weekdate)
WINDOW among_rivals AS (PARTITION BY weekdate, store_type ORDER BY week_sales DESC NULLS LAST)
"""
