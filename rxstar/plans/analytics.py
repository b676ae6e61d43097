"""Named analytics jobs over the tables at a location, with their default parameters.

The as-of date of every default window is AS_OF; a caller passes its own. The SQL
constants state the same answers for DuckDB over the same tables, as a test of each job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from rxstar.operators import composite, dashboard, performance, trends
from rxstar.sources.tables import Tables

AS_OF = dt.date(2025, 6, 30)


def sales_in_range(spark: SparkSession, location: str, start=None, end=None, include_end_day: bool = False) -> DataFrame:
    """Active sales in [start, end] (each bound optional) with their sale date."""
    t = Tables(spark, location)
    return performance.sales_in_range(t.sale_records, start, end, include_end_day).select("id", "sale_date")


SALES_IN_RANGE_SQL = "SELECT id, sale_date FROM sale_records WHERE is_active"


def sales_by_period(spark: SparkSession, location: str, period: str = "monthly", start=None, end=None, as_of: dt.date = AS_OF) -> DataFrame:
    """Revenue, units, orders and average order value per bucket of a range."""
    t = Tables(spark, location)
    return performance.sales_by_period(t.sale_records, period, start, end, as_of)


SALES_BY_PERIOD_SQL = """
SELECT CAST(date_trunc('month', sale_date) AS DATE) AS period_start,
       CAST(SUM(final_amount) AS DECIMAL(20,2)) AS revenue,
       CAST(SUM(quantity) AS BIGINT) AS quantity,
       COUNT(*) AS orders,
       CAST(SUM(final_amount) AS DOUBLE) / COUNT(*) AS average_order_value
FROM sale_records
WHERE is_active AND sale_date >= TIMESTAMP '2024-06-30' AND sale_date <= TIMESTAMP '2025-06-30'
GROUP BY 1
"""


def latest_period_growth(
    spark: SparkSession, location: str, period: str = "monthly", start=None, end=None, compare_previous: bool = True, as_of: dt.date = AS_OF
) -> DataFrame:
    """Total revenue of a range and growth between its last two non-empty buckets."""
    periods = sales_by_period(spark, location, period, start, end, as_of)
    return performance.latest_period_growth(periods, compare_previous)


LATEST_PERIOD_GROWTH_SQL = f"""
WITH b AS ({SALES_BY_PERIOD_SQL}),
l AS (SELECT revenue, LAG(revenue) OVER (ORDER BY period_start) AS prev, period_start FROM b)
SELECT CAST(COALESCE((SELECT SUM(revenue) FROM b), 0) AS DECIMAL(20,2)) AS total_revenue,
       (SELECT CASE WHEN prev > 0 THEN (CAST(revenue AS DOUBLE) - CAST(prev AS DOUBLE)) / CAST(prev AS DOUBLE) * 100 END
        FROM l ORDER BY period_start DESC LIMIT 1) AS growth_rate
"""


def top_products(spark: SparkSession, location: str, start=None, end=None, k: int = 5, as_of: dt.date = AS_OF) -> DataFrame:
    """The k products with most revenue in a range (monthly default range)."""
    t = Tables(spark, location)
    start, end = performance.resolve_range("monthly", start, end, as_of)
    return performance.top_products(t.sale_records, t.products, start, end, k)


TOP_PRODUCTS_SQL = """
WITH a AS (
  SELECT product_id, CAST(SUM(final_amount) AS DECIMAL(20,2)) AS revenue, CAST(SUM(quantity) AS BIGINT) AS quantity
  FROM sale_records
  WHERE is_active AND sale_date >= TIMESTAMP '2024-06-30' AND sale_date <= TIMESTAMP '2025-06-30'
  GROUP BY product_id)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY a.revenue DESC, a.product_id) AS INTEGER) AS rank,
       a.product_id, p.name, p.code, a.revenue, a.quantity
FROM a JOIN products p ON p.id = a.product_id
ORDER BY a.revenue DESC, a.product_id LIMIT 5
"""


def top_pharmacies(spark: SparkSession, location: str, start=None, end=None, k: int = 5, as_of: dt.date = AS_OF) -> DataFrame:
    """The k pharmacies with most revenue in a range (monthly default range)."""
    t = Tables(spark, location)
    start, end = performance.resolve_range("monthly", start, end, as_of)
    return performance.top_pharmacies(t.sale_records, t.pharmacies, start, end, k)


TOP_PHARMACIES_SQL = """
WITH a AS (
  SELECT pharmacy_id, CAST(SUM(final_amount) AS DECIMAL(20,2)) AS revenue, COUNT(*) AS orders
  FROM sale_records
  WHERE is_active AND sale_date >= TIMESTAMP '2024-06-30' AND sale_date <= TIMESTAMP '2025-06-30'
  GROUP BY pharmacy_id)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY a.revenue DESC, a.pharmacy_id) AS INTEGER) AS rank,
       a.pharmacy_id, p.name, p.city AS location, a.revenue, a.orders
FROM a JOIN pharmacies p ON p.id = a.pharmacy_id
ORDER BY a.revenue DESC, a.pharmacy_id LIMIT 5
"""


def sales_performance(
    spark: SparkSession, location: str, period: str = "monthly", start=None, end=None, compare_previous: bool = True, as_of: dt.date = AS_OF
) -> DataFrame:
    """Periods, total, growth, and top five products and pharmacies of one range, as one row."""
    t = Tables(spark, location)
    return composite.sales_performance(
        t.sale_records, t.products, t.pharmacies, period, start, end, compare_previous, as_of
    )


SALES_PERFORMANCE_SQL = f"""
WITH p AS ({SALES_BY_PERIOD_SQL}), g AS ({LATEST_PERIOD_GROWTH_SQL}), tp AS ({TOP_PRODUCTS_SQL}), tf AS ({TOP_PHARMACIES_SQL})
SELECT (SELECT COALESCE(list({{'period_start': period_start, 'revenue': revenue, 'quantity': quantity, 'orders': orders,
                               'average_order_value': average_order_value}} ORDER BY period_start), []) FROM p) AS periods,
       g.total_revenue, g.growth_rate,
       (SELECT COALESCE(list({{'product_id': product_id, 'name': name, 'code': code, 'revenue': revenue, 'quantity': quantity}}
                             ORDER BY rank), []) FROM tp) AS top_products,
       (SELECT COALESCE(list({{'pharmacy_id': pharmacy_id, 'name': name, 'location': location, 'revenue': revenue, 'orders': orders}}
                             ORDER BY rank), []) FROM tf) AS top_pharmacies
FROM g
"""


def sales_summary(
    spark: SparkSession, location: str, viewer_id: int | None = None, viewer_role: str = "admin", start=None, end=None, as_of: dt.date = AS_OF
) -> DataFrame:
    """Headline totals of the sales a viewer may see, with best sellers by name."""
    t = Tables(spark, location)
    return performance.sales_summary(
        t.sale_records, t.products, t.pharmacies, viewer_id, viewer_role, start, end, as_of
    )


SALES_SUMMARY_SQL = """
WITH s AS (SELECT * FROM sale_records WHERE is_active),
p AS (SELECT p.name, SUM(s.final_amount) AS r FROM s JOIN products p ON p.id = s.product_id GROUP BY 1),
f AS (SELECT f.name, SUM(s.final_amount) AS r FROM s JOIN pharmacies f ON f.id = s.pharmacy_id GROUP BY 1)
SELECT COUNT(*) AS total_sales, CAST(COALESCE(SUM(final_amount), 0) AS DECIMAL(20,2)) AS total_revenue,
       CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS total_quantity,
       CASE WHEN COUNT(*) > 0 THEN CAST(SUM(final_amount) AS DOUBLE) / COUNT(*) ELSE 0.0 END AS average_order_value,
       (SELECT name FROM p ORDER BY r DESC, name LIMIT 1) AS top_product,
       (SELECT name FROM f ORDER BY r DESC, name LIMIT 1) AS top_pharmacy,
       COALESCE(CAST(MIN(sale_date) AS DATE), DATE '2025-06-30') AS period_start,
       COALESCE(CAST(MAX(sale_date) AS DATE), DATE '2025-06-30') AS period_end
FROM s
"""


def best_seller_by_name(
    spark: SparkSession, location: str, dimension: str = "product", viewer_id: int | None = None,
    viewer_role: str = "admin", start=None, end=None,
) -> DataFrame:
    """The product (or pharmacy) name with most revenue, merging namesakes."""
    t = Tables(spark, location)
    return performance.best_seller_by_name(
        t.sale_records, t.products, t.pharmacies, dimension, viewer_id, viewer_role, start, end
    )


BEST_SELLER_BY_NAME_SQL = """
SELECT p.name, CAST(SUM(s.final_amount) AS DECIMAL(20,2)) AS revenue
FROM sale_records s JOIN products p ON p.id = s.product_id
WHERE s.is_active
GROUP BY p.name ORDER BY revenue DESC, p.name LIMIT 1
"""


def category_revenue(
    spark: SparkSession, location: str, start=None, end=None, category: str | None = None,
    region: str | None = None, assumed_share: float = 0.4, as_of: dt.date = AS_OF
) -> DataFrame:
    """Revenue and orders per category in a window, with an assumed market size."""
    t = Tables(spark, location)
    return performance.category_revenue(
        t.sale_records, t.products, t.product_categories, start, end, category, region, assumed_share, as_of
    )


CATEGORY_REVENUE_SQL = """
SELECT c.name AS category, CAST(SUM(s.final_amount) AS DECIMAL(20,2)) AS revenue, COUNT(*) AS orders,
       CAST(SUM(s.final_amount) * 2.5 AS DECIMAL(23,3)) AS total_market_size
FROM sale_records s JOIN products p ON p.id = s.product_id JOIN product_categories c ON c.id = p.category_id
WHERE s.is_active AND s.sale_date >= TIMESTAMP '2025-04-01' AND s.sale_date <= TIMESTAMP '2025-06-30'
GROUP BY c.name
"""


def period_comparison(spark: SparkSession, location: str, days: int = 30, as_of: dt.date = AS_OF) -> DataFrame:
    """Revenue and orders of the last `days` days against the `days` before."""
    return dashboard.period_comparison(Tables(spark, location).sale_records, as_of, days)


PERIOD_COMPARISON_SQL = """
WITH w AS (
  SELECT final_amount, sale_date >= TIMESTAMP '2025-05-31' AS cur FROM sale_records
  WHERE is_active AND sale_date >= TIMESTAMP '2025-05-01' AND sale_date <= TIMESTAMP '2025-06-30'),
t AS (
  SELECT CAST(COALESCE(SUM(final_amount) FILTER (WHERE cur), 0) AS DECIMAL(20,2)) AS current_revenue,
         CAST(COALESCE(SUM(final_amount) FILTER (WHERE NOT cur), 0) AS DECIMAL(20,2)) AS previous_revenue,
         COUNT(*) FILTER (WHERE cur) AS current_orders, COUNT(*) FILTER (WHERE NOT cur) AS previous_orders
  FROM w)
SELECT current_revenue, previous_revenue,
       CASE WHEN previous_revenue > 0 THEN (CAST(current_revenue AS DOUBLE) - CAST(previous_revenue AS DOUBLE))
            / CAST(previous_revenue AS DOUBLE) * 100 ELSE 0.0 END AS revenue_growth,
       current_orders, previous_orders,
       CASE WHEN previous_orders > 0 THEN (CAST(current_orders AS DOUBLE) - CAST(previous_orders AS DOUBLE))
            / CAST(previous_orders AS DOUBLE) * 100 ELSE 0.0 END AS orders_growth
FROM t
"""


def sales_alerts(spark: SparkSession, location: str, days: int = 30, as_of: dt.date = AS_OF) -> DataFrame:
    """Alerts on revenue or order volume that dropped against the previous period."""
    return dashboard.sales_alerts(period_comparison(spark, location, days, as_of))


SALES_ALERTS_SQL = f"""
WITH c AS ({PERIOD_COMPARISON_SQL})
SELECT 'Revenue declined by more than 10% compared to previous period' AS alert, revenue_growth AS value
FROM c WHERE revenue_growth < -10
UNION ALL
SELECT 'Order volume is significantly lower than previous period' AS alert, orders_growth AS value
FROM c WHERE current_orders < 0.8 * previous_orders
"""


def monthly_revenue(spark: SparkSession, location: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Revenue per yyyy-MM from 180 days before as_of onwards."""
    return dashboard.monthly_revenue(Tables(spark, location).sale_records, as_of)


MONTHLY_REVENUE_SQL = """
SELECT strftime(sale_date, '%Y-%m') AS month, CAST(SUM(final_amount) AS DECIMAL(20,2)) AS revenue
FROM sale_records WHERE is_active AND sale_date >= TIMESTAMP '2025-01-01' GROUP BY 1
"""


def dashboard_top_products(spark: SparkSession, location: str, days: int = 30, as_of: dt.date = AS_OF) -> DataFrame:
    """Top five products by revenue since `days` before as_of, with no upper bound."""
    t = Tables(spark, location)
    return dashboard.dashboard_top_products(t.sale_records, t.products, as_of, days)


DASHBOARD_TOP_PRODUCTS_SQL = """
WITH a AS (SELECT product_id, CAST(SUM(final_amount) AS DECIMAL(20,2)) AS revenue FROM sale_records
           WHERE is_active AND sale_date >= TIMESTAMP '2025-05-31' GROUP BY product_id)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY a.revenue DESC, a.product_id) AS INTEGER) AS rank, a.product_id, p.name, a.revenue
FROM a JOIN products p ON p.id = a.product_id ORDER BY a.revenue DESC, a.product_id LIMIT 5
"""


def recent_sales(spark: SparkSession, location: str, k: int = 10) -> DataFrame:
    """The k most recently recorded active sales."""
    return dashboard.recent_sales(Tables(spark, location).sale_records, k)


RECENT_SALES_SQL = """
SELECT id, final_amount, sale_date, lower(trim(status)) AS status, created_at FROM sale_records
WHERE is_active ORDER BY created_at DESC NULLS LAST, id LIMIT 10
"""


def dimension_counts(spark: SparkSession, location: str) -> DataFrame:
    """Active and total pharmacies and products."""
    t = Tables(spark, location)
    return dashboard.dimension_counts(t.pharmacies, t.products)


DIMENSION_COUNTS_SQL = """
SELECT (SELECT COUNT(*) FILTER (WHERE is_active) FROM pharmacies) AS active_pharmacies,
       (SELECT COUNT(*) FROM pharmacies) AS total_pharmacies,
       (SELECT COUNT(*) FROM products) AS total_products,
       (SELECT COUNT(*) FILTER (WHERE is_active) FROM products) AS active_products,
       (SELECT COUNT(*) FILTER (WHERE NOT is_active) FROM products) AS inactive_products
"""


def dashboard_summary(spark: SparkSession, location: str, days: int = 30, as_of: dt.date = AS_OF) -> DataFrame:
    """The whole dashboard answer as one row."""
    t = Tables(spark, location)
    return composite.dashboard_summary(t.sale_records, t.products, t.pharmacies, as_of, days)


def month_over_month_units(spark: SparkSession, location: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Units this month against last month, all-time units, product counts and quotas in force."""
    t = Tables(spark, location)
    return dashboard.month_over_month_units(t.sale_records, t.products, t.product_quotas, as_of)


MONTH_OVER_MONTH_UNITS_SQL = """
WITH s AS (SELECT quantity, COALESCE(sale_date, created_at) AS d FROM sale_records WHERE is_active),
u AS (SELECT CAST(COALESCE(SUM(quantity) FILTER (WHERE d >= TIMESTAMP '2025-06-01' AND d < TIMESTAMP '2025-07-01'), 0) AS BIGINT) AS c,
             CAST(COALESCE(SUM(quantity) FILTER (WHERE d >= TIMESTAMP '2025-05-01' AND d < TIMESTAMP '2025-06-01'), 0) AS BIGINT) AS p,
             CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS t FROM s)
SELECT c AS current_units, p AS previous_units,
       CASE WHEN p = 0 THEN 0.0 ELSE CAST(round(CAST(c - p AS DECIMAL(38,10)) * 100 / p, 1) AS DOUBLE) END AS growth,
       t AS total_units,
       (SELECT COUNT(*) FILTER (WHERE is_active) FROM products) AS active_products,
       (SELECT COUNT(*) FROM products) AS total_products,
       (SELECT COUNT(DISTINCT product_id) FROM product_quotas
        WHERE quota_month >= DATE '2025-06-01' AND quota_month < DATE '2025-07-01') AS current_quotas
FROM u
"""


def units_evolution(spark: SparkSession, location: str, grain: str = "month", as_of: dt.date = AS_OF) -> DataFrame:
    """Units in each of the last six months (or thirty days) to as_of, zero-filled."""
    return dashboard.units_evolution(Tables(spark, location).sale_records, as_of, grain)


UNITS_EVOLUTION_SQL = """
WITH b AS (SELECT CAST(unnest(generate_series(DATE '2025-01-01', DATE '2025-06-01', INTERVAL 1 MONTH)) AS DATE) AS bucket_start),
s AS (SELECT CAST(date_trunc('month', COALESCE(sale_date, created_at)) AS DATE) AS m, SUM(quantity) AS u
      FROM sale_records WHERE is_active GROUP BY 1)
SELECT b.bucket_start, CAST(COALESCE(s.u, 0) AS BIGINT) AS units FROM b LEFT JOIN s ON s.m = b.bucket_start
"""


def units_by_month_of_year(spark: SparkSession, location: str) -> DataFrame:
    """Units per calendar month number, pooling all years."""
    return dashboard.units_by_month_of_year(Tables(spark, location).sale_records)


UNITS_BY_MONTH_OF_YEAR_SQL = """
WITH m AS (SELECT CAST(range AS INTEGER) AS month FROM range(1, 13)),
s AS (SELECT month(COALESCE(sale_date, created_at)) AS month, SUM(quantity) AS u FROM sale_records
      WHERE is_active AND COALESCE(sale_date, created_at) IS NOT NULL GROUP BY 1)
SELECT m.month, CAST(COALESCE(s.u, 0) AS BIGINT) AS units FROM m LEFT JOIN s USING (month)
"""


def units_by_season(spark: SparkSession, location: str) -> DataFrame:
    """Units per southern-hemisphere season, pooling all years."""
    return dashboard.units_by_season(Tables(spark, location).sale_records)


UNITS_BY_SEASON_SQL = """
WITH n AS (SELECT * FROM (VALUES (0, 'Verão'), (1, 'Outono'), (2, 'Inverno'), (3, 'Primavera')) v(i, season)),
s AS (SELECT (month(COALESCE(sale_date, created_at)) % 12) // 3 AS i, SUM(quantity) AS u FROM sale_records
      WHERE is_active AND COALESCE(sale_date, created_at) IS NOT NULL GROUP BY 1)
SELECT n.season, CAST(COALESCE(s.u, 0) AS BIGINT) AS units FROM n LEFT JOIN s USING (i)
"""


def top_products_by_units(spark: SparkSession, location: str, k: int = 6) -> DataFrame:
    """The products with most units sold of all time."""
    t = Tables(spark, location)
    return dashboard.top_products_by_units(t.sale_records, t.products, k)


TOP_PRODUCTS_BY_UNITS_SQL = """
WITH a AS (SELECT product_id, CAST(SUM(quantity) AS BIGINT) AS units FROM sale_records WHERE is_active GROUP BY 1)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY a.units DESC, a.product_id) AS INTEGER) AS rank, a.product_id,
       COALESCE(p.name, 'Desconhecido') AS name, a.units
FROM a LEFT JOIN products p ON p.id = a.product_id ORDER BY a.units DESC, a.product_id LIMIT 6
"""


def gross_sales_totals(spark: SparkSession, location: str) -> DataFrame:
    """Rows, units and gross revenue over all active sales."""
    return dashboard.gross_sales_totals(Tables(spark, location).sale_records)


GROSS_SALES_TOTALS_SQL = """
SELECT COUNT(*) AS sales, CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS units,
       CAST(COALESCE(SUM(COALESCE(quantity, 0) * COALESCE(unit_price, 0)), 0) AS DECIMAL(38,2)) AS gross_revenue
FROM sale_records WHERE is_active
"""


def resample_sales(spark: SparkSession, location: str, metric: str = "revenue", period: str = "monthly", as_of: dt.date = AS_OF) -> DataFrame:
    """Gap-free series of a metric per bucket over the look-back window to as_of."""
    return trends.resample_sales(Tables(spark, location).sale_records, metric, period, as_of)


RESAMPLE_SALES_SQL = """
WITH a AS (SELECT CAST(date_trunc('month', sale_date) AS DATE) AS b, SUM(final_amount) AS v FROM sale_records
           WHERE is_active AND sale_date >= TIMESTAMP '2024-06-30' AND sale_date <= TIMESTAMP '2025-06-30' GROUP BY 1),
s AS (SELECT CAST(unnest(generate_series(MIN(b), MAX(b), INTERVAL 1 MONTH)) AS DATE) AS b FROM a HAVING COUNT(*) > 0)
SELECT s.b AS bucket_start, CAST(COALESCE(a.v, 0) AS DECIMAL(20,2)) AS value FROM s LEFT JOIN a USING (b)
"""


def trend_summary(spark: SparkSession, location: str, metric: str = "revenue", period: str = "monthly", as_of: dt.date = AS_OF) -> DataFrame:
    """Direction and strength of the resampled series from its endpoint slope."""
    return trends.trend_summary(resample_sales(spark, location, metric, period, as_of)).select(
        "n", "slope", "direction", "strength"
    )


TREND_SUMMARY_SQL = f"""
WITH s AS ({RESAMPLE_SALES_SQL}),
t AS (SELECT COUNT(*) AS n, arg_min(CAST(value AS DOUBLE), bucket_start) AS f, arg_max(CAST(value AS DOUBLE), bucket_start) AS l,
             COALESCE(SUM(CAST(value AS DOUBLE)), 0) AS total FROM s),
k AS (SELECT n, total, l, CASE WHEN n > 2 THEN (l - f) / (n - 1) ELSE 0.0 END AS slope FROM t)
SELECT CAST(n AS INTEGER) AS n, slope,
       CASE WHEN slope > 0 THEN 'increasing' WHEN slope < 0 THEN 'decreasing' ELSE 'stable' END AS direction,
       CASE WHEN n > 2 AND total > 0 THEN abs(slope) / (total / n) ELSE 0.0 END AS strength
FROM k
"""


def trend_forecast(
    spark: SparkSession, location: str, metric: str = "revenue", period: str = "monthly", periods: int = 3, as_of: dt.date = AS_OF
) -> DataFrame:
    """The resampled series extended `periods` buckets along its endpoint slope."""
    return trends.trend_forecast(resample_sales(spark, location, metric, period, as_of), periods)


TREND_FORECAST_SQL = f"""
WITH s AS ({RESAMPLE_SALES_SQL}),
t AS (SELECT COUNT(*) AS n, arg_min(CAST(value AS DOUBLE), bucket_start) AS f, arg_max(CAST(value AS DOUBLE), bucket_start) AS l FROM s),
k AS (SELECT n, l, CASE WHEN n > 2 THEN (l - f) / (n - 1) ELSE 0.0 END AS slope FROM t)
SELECT CAST(r.i AS INTEGER) AS period, greatest(0.0, k.l + k.slope * r.i) AS forecasted_value
FROM k, range(1, 4) r(i) WHERE k.n > 0
"""


def sales_trend_analysis(
    spark: SparkSession, location: str, metric: str = "revenue", period: str = "monthly", periods: int = 3, as_of: dt.date = AS_OF
) -> DataFrame:
    """Name, direction, strength, seasonal flag and forecast of one metric's trend."""
    return trends.sales_trend_analysis(resample_sales(spark, location, metric, period, as_of), metric, period, periods)


def product_trends(spark: SparkSession, location: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Endpoint-slope trend and forecast of every product's monthly revenue over the trailing year."""
    return trends.product_trends(Tables(spark, location).sale_records, as_of)


PRODUCT_TRENDS_SQL = """
WITH m AS (SELECT product_id, CAST(date_trunc('month', sale_date) AS DATE) AS month, CAST(SUM(final_amount) AS DOUBLE) AS r
           FROM sale_records
           WHERE is_active AND sale_date >= TIMESTAMP '2024-06-30' AND sale_date <= TIMESTAMP '2025-06-30' GROUP BY 1, 2),
a AS (SELECT product_id, datediff('month', MIN(month), MAX(month)) + 1 AS n, arg_min(r, month) AS f, arg_max(r, month) AS l,
             SUM(r) AS total FROM m GROUP BY 1),
b AS (SELECT *, CASE WHEN n > 2 THEN (l - f) / (n - 1) ELSE 0.0 END AS slope FROM a)
SELECT product_id, CAST(n AS INTEGER) AS n, slope,
       CASE WHEN slope > 0 THEN 'increasing' WHEN slope < 0 THEN 'decreasing' ELSE 'stable' END AS direction,
       CASE WHEN n > 2 AND total > 0 THEN abs(slope) / (total / n) ELSE 0.0 END AS strength,
       greatest(0.0, l + slope * 1) AS forecast_1, greatest(0.0, l + slope * 2) AS forecast_2, greatest(0.0, l + slope * 3) AS forecast_3
FROM b
"""


def trend_regression(spark: SparkSession, location: str) -> DataFrame:
    """Least-squares line, fit and next value of every product's monthly revenue."""
    return trends.trend_regression(Tables(spark, location).sale_records)


TREND_REGRESSION_SQL = """
WITH m AS (SELECT product_id, CAST(date_trunc('month', sale_date) AS DATE) AS month, SUM(final_amount) AS y
           FROM sale_records WHERE is_active AND sale_date IS NOT NULL GROUP BY 1, 2),
b AS (SELECT product_id, MIN(month) AS lo, MAX(month) AS hi FROM m GROUP BY 1),
g AS (SELECT b.product_id, CAST(unnest(generate_series(b.lo, b.hi, INTERVAL 1 MONTH)) AS DATE) AS month, b.lo FROM b),
s AS (SELECT g.product_id, CAST(datediff('month', g.lo, g.month) AS DOUBLE) AS x,
             CAST(COALESCE(m.y, 0) AS DOUBLE) AS y FROM g LEFT JOIN m USING (product_id, month)),
r AS (SELECT product_id, COUNT(*) AS n, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
             var_pop(y) AS vy, corr(y, x) AS c, regr_r2(y, x) AS r2, AVG(y) AS my FROM s GROUP BY 1)
SELECT product_id, CAST(n AS INTEGER) AS n,
       CASE WHEN n > 1 THEN slope END AS slope,
       CASE WHEN n > 1 THEN intercept ELSE my END AS intercept,
       CASE WHEN n > 1 AND vy > 0 THEN r2 END AS r2,
       CASE WHEN n > 1 AND vy > 0 THEN c END AS correlation,
       CASE WHEN n > 1 THEN intercept + slope * n END AS next_value
FROM r
"""


def seasonal_index(spark: SparkSession, location: str, threshold: float = 0.2) -> DataFrame:
    """Each calendar month's mean revenue against the mean month, flagging strong seasonality."""
    return trends.seasonal_index(Tables(spark, location).sale_records, threshold)


SEASONAL_INDEX_SQL = """
WITH m AS (SELECT CAST(date_trunc('month', sale_date) AS DATE) AS ms, SUM(final_amount) AS r FROM sale_records
           WHERE is_active AND sale_date IS NOT NULL GROUP BY 1),
g AS (SELECT CAST(unnest(generate_series(MIN(ms), MAX(ms), INTERVAL 1 MONTH)) AS DATE) AS ms FROM m),
s AS (SELECT g.ms, CAST(COALESCE(m.r, 0) AS DOUBLE) AS r FROM g LEFT JOIN m USING (ms)),
o AS (SELECT AVG(r) AS om FROM s),
p AS (SELECT CAST(month(ms) AS INTEGER) AS month, AVG(r) AS mm FROM s GROUP BY 1)
SELECT p.month, CASE WHEN o.om <> 0 THEN p.mm / o.om END AS seasonal_index,
       abs(CASE WHEN o.om <> 0 THEN p.mm / o.om END - 1) > 0.2 AS flagged
FROM p, o
"""


DASHBOARD_SUMMARY_SQL = f"""
WITH c AS ({PERIOD_COMPARISON_SQL}), tp AS ({DASHBOARD_TOP_PRODUCTS_SQL}), rs AS ({RECENT_SALES_SQL}),
mr AS ({MONTHLY_REVENUE_SQL}), al AS ({SALES_ALERTS_SQL})
SELECT c.*, (SELECT COUNT(*) FILTER (WHERE is_active) FROM pharmacies) AS active_pharmacies,
       (SELECT COALESCE(list({{'product_id': product_id, 'name': name, 'revenue': revenue}} ORDER BY rank), []) FROM tp) AS top_products,
       (SELECT COALESCE(list({{'id': id, 'final_amount': final_amount, 'sale_date': sale_date, 'status': status}}
                             ORDER BY created_at DESC NULLS LAST, id), []) FROM rs) AS recent_sales,
       (SELECT COALESCE(list({{'month': month, 'revenue': revenue}} ORDER BY month), []) FROM mr) AS monthly_revenue,
       (SELECT COALESCE(list(alert ORDER BY CASE WHEN alert LIKE 'Revenue%' THEN 0 ELSE 1 END), []) FROM al) AS alerts
FROM c
"""

SALES_TREND_ANALYSIS_SQL = f"""
WITH s AS ({RESAMPLE_SALES_SQL}),
t AS (SELECT COUNT(*) AS n, arg_min(CAST(value AS DOUBLE), bucket_start) AS f, arg_max(CAST(value AS DOUBLE), bucket_start) AS l,
             COALESCE(SUM(CAST(value AS DOUBLE)), 0) AS total FROM s),
k AS (SELECT *, CASE WHEN n > 2 THEN (l - f) / (n - 1) ELSE 0.0 END AS slope FROM t)
SELECT 'Revenue Trend Analysis' AS analysis_name,
       CASE WHEN slope > 0 THEN 'increasing' WHEN slope < 0 THEN 'decreasing' ELSE 'stable' END AS trend_direction,
       CASE WHEN n > 2 AND total > 0 THEN abs(slope) / (total / n) ELSE 0.0 END AS trend_strength,
       false AS seasonal_pattern,
       CASE WHEN n > 0 THEN [{{'period': 1, 'forecasted_value': greatest(0.0, l + slope * 1)}},
                             {{'period': 2, 'forecasted_value': greatest(0.0, l + slope * 2)}},
                             {{'period': 3, 'forecasted_value': greatest(0.0, l + slope * 3)}}] END AS forecast,
       'monthly' AS analysis_period
FROM k
"""
