"""Named jobs for metrics by dimension, market share, customer refresh, quotas, sectors,
hierarchy roll-ups, sketch estimates and the demand forecast."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from rxstar.operators import estimates, hierarchy, metrics
from rxstar.plans.analytics import AS_OF
from rxstar.sources.tables import Tables, job_output_path, write_table


def sales_metrics(spark: SparkSession, location: str, grain: str = "monthly", dimension: str = "product") -> DataFrame:
    """Period metrics per product, category, pharmacy, territory or region."""
    t = Tables(spark, location)
    return metrics.sales_metrics(t.sale_records, t.products, t.product_categories, grain, dimension)


def _metrics_sql(key: str) -> str:
    """DuckDB SQL of monthly metrics for one dimension key expression over `s`."""
    return f"""
WITH s AS (SELECT s.*, p.cost_price AS cost, c.name AS category_name FROM sale_records s
           LEFT JOIN products p ON p.id = s.product_id LEFT JOIN product_categories c ON c.id = p.category_id
           WHERE s.is_active AND s.sale_date IS NOT NULL),
a AS (SELECT CAST(date_trunc('month', sale_date) AS DATE) AS period_start, {key} AS dim_key,
             CAST(SUM(final_amount) AS DECIMAL(20,2)) AS revenue, CAST(SUM(quantity) AS BIGINT) AS quantity,
             COUNT(*) AS orders, COUNT(DISTINCT pharmacy_id) AS customers,
             SUM(final_amount) FILTER (WHERE cost IS NOT NULL) AS cr, SUM(cost * quantity) FILTER (WHERE cost IS NOT NULL) AS ct
      FROM s GROUP BY 1, 2),
b AS (SELECT *, SUM(revenue) OVER (PARTITION BY period_start) AS pt,
             LAG(period_start) OVER (PARTITION BY dim_key ORDER BY period_start) AS pp,
             LAG(revenue) OVER (PARTITION BY dim_key ORDER BY period_start) AS pr FROM a)
SELECT period_start, dim_key, revenue, quantity, orders, customers,
       CAST(revenue AS DOUBLE) / orders AS average_order_value,
       CASE WHEN quantity <> 0 THEN CAST(revenue AS DOUBLE) / quantity END AS average_selling_price,
       CASE WHEN cr <> 0 THEN CAST((cr - ct) * 100 / cr AS DOUBLE) END AS gross_margin,
       CASE WHEN pt <> 0 THEN CAST(revenue AS DOUBLE) * 100 / CAST(pt AS DOUBLE) END AS share,
       CASE WHEN pp = period_start - INTERVAL 1 MONTH AND pr > 0
            THEN (CAST(revenue AS DOUBLE) - CAST(pr AS DOUBLE)) / CAST(pr AS DOUBLE) * 100 END AS revenue_growth
FROM b
"""


# Key of each dimension in the DuckDB statements.
_SQL_KEYS = {
    "product": "CAST(product_id AS VARCHAR)",
    "category": "category_name",
    "pharmacy": "CAST(pharmacy_id AS VARCHAR)",
    "territory": "lower(trim(territory))",
    "region": "lower(trim(region))",
}

SALES_METRICS_SQL = _metrics_sql(_SQL_KEYS["product"])


def market_share(spark: SparkSession, location: str) -> DataFrame:
    """Our share, rank and competitor count per month, category and region."""
    t = Tables(spark, location)
    return metrics.market_share(t.sale_records, t.products, t.product_categories, t.competitor_revenue)


MARKET_SHARE_SQL = """
WITH o AS (SELECT CAST(date_trunc('month', s.sale_date) AS DATE) AS month, lower(trim(c.name)) AS category,
                  lower(trim(s.region)) AS region, SUM(s.final_amount) AS ours
           FROM sale_records s JOIN products p ON p.id = s.product_id JOIN product_categories c ON c.id = p.category_id
           WHERE s.is_active AND s.sale_date IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT CAST(date_trunc('month', period) AS DATE) AS month, lower(trim(category)) AS category,
             lower(trim(region)) AS region, competitor, arg_max(revenue, reported_at) AS revenue
      FROM competitor_revenue GROUP BY 1, 2, 3, 4),
k AS (SELECT * FROM r WHERE revenue IS NOT NULL),
m AS (SELECT month, category, region FROM o UNION SELECT month, category, region FROM k),
j AS (SELECT m.month, m.category, m.region, COALESCE(o.ours, 0) AS ours,
             (SELECT COALESCE(SUM(revenue), 0) FROM k WHERE k.month = m.month AND k.category = m.category
                AND k.region IS NOT DISTINCT FROM m.region) AS theirs,
             (SELECT COUNT(*) FROM k WHERE k.month = m.month AND k.category = m.category
                AND k.region IS NOT DISTINCT FROM m.region) AS competitors,
             (SELECT COUNT(*) FROM k WHERE k.month = m.month AND k.category = m.category
                AND k.region IS NOT DISTINCT FROM m.region AND k.revenue > COALESCE(o.ours, 0)) AS above
      FROM m LEFT JOIN o ON o.month = m.month AND o.category = m.category AND o.region IS NOT DISTINCT FROM m.region),
x AS (SELECT month, category, region, CAST(ours AS DECIMAL(20,2)) AS our_revenue,
             CAST(ours + theirs AS DECIMAL(38,2)) AS market_size,
             CASE WHEN ours + theirs > 0 THEN CAST(ours AS DOUBLE) * 100 / CAST(ours + theirs AS DOUBLE) END AS share,
             competitors, CAST(above + 1 AS INTEGER) AS rank FROM j)
SELECT x.*, p.share AS previous_share, x.share - p.share AS share_change
FROM x LEFT JOIN x p ON p.category = x.category AND p.region IS NOT DISTINCT FROM x.region
                     AND p.month = x.month - INTERVAL 1 MONTH
"""


def pharmacy_performance(spark: SparkSession, location: str, output: str | None = None, as_of: dt.date = AS_OF) -> DataFrame:
    """Refresh each pharmacy's trailing-year volume, average order value and last order date.

    Writes the refreshed pharmacies table to `output` (by default under the shared
    checkpoint folder) and answers from what was written.
    """
    t = Tables(spark, location)
    perf = metrics.pharmacy_performance(t.pharmacies, t.sale_records, as_of)
    out = output or job_output_path(spark, "pharmacy_performance", location)
    write_table(perf, f"{out}/performance")
    written = spark.read.parquet(f"{out}/performance")
    write_table(metrics.refresh_pharmacies(t.pharmacies, written), f"{out}/pharmacies")
    return written


PHARMACY_PERFORMANCE_SQL = """
SELECT p.id AS pharmacy_id,
       CAST(COALESCE(SUM(s.final_amount) FILTER (WHERE s.sale_date >= TIMESTAMP '2024-06-30' AND s.sale_date <= TIMESTAMP '2025-06-30'), 0) AS DECIMAL(20,2)) AS annual_volume,
       CASE WHEN COUNT(s.id) FILTER (WHERE s.sale_date >= TIMESTAMP '2024-06-30' AND s.sale_date <= TIMESTAMP '2025-06-30') > 0
            THEN CAST(SUM(s.final_amount) FILTER (WHERE s.sale_date >= TIMESTAMP '2024-06-30' AND s.sale_date <= TIMESTAMP '2025-06-30') AS DOUBLE)
                 / COUNT(s.id) FILTER (WHERE s.sale_date >= TIMESTAMP '2024-06-30' AND s.sale_date <= TIMESTAMP '2025-06-30')
            ELSE 0.0 END AS average_order_value,
       MAX(s.sale_date) AS last_order_date
FROM pharmacies p LEFT JOIN sale_records s ON s.pharmacy_id = p.id AND s.is_active
GROUP BY p.id
"""


def quota_attainment(spark: SparkSession, location: str) -> DataFrame:
    """Units sold against each product's monthly unit target in force."""
    t = Tables(spark, location)
    return metrics.quota_attainment(t.product_quotas, t.sale_records)


QUOTA_ATTAINMENT_SQL = """
WITH q AS (SELECT product_id, CAST(date_trunc('month', quota_month) AS DATE) AS month,
                  arg_max(target_quantity, (set_at, target_quantity)) AS target
           FROM product_quotas WHERE target_quantity >= 1 GROUP BY 1, 2),
u AS (SELECT product_id, CAST(date_trunc('month', COALESCE(sale_date, created_at)) AS DATE) AS month, SUM(quantity) AS units
      FROM sale_records WHERE is_active GROUP BY 1, 2)
SELECT q.product_id, q.month, CAST(q.target AS INTEGER) AS target, CAST(COALESCE(u.units, 0) AS BIGINT) AS units,
       CAST(COALESCE(u.units, 0) AS DOUBLE) / q.target * 100 AS attainment
FROM q LEFT JOIN u USING (product_id, month)
"""


def sector_summary(spark: SparkSession, location: str) -> DataFrame:
    """Sales, revenue and pharmacy counts per sales territory."""
    t = Tables(spark, location)
    return metrics.sector_summary(t.sale_records, t.pharmacies)


SECTOR_SUMMARY_SQL = """
WITH s AS (SELECT lower(trim(territory)) AS sector, COUNT(*) AS sales, SUM(final_amount) AS revenue FROM sale_records
           WHERE is_active AND COALESCE(lower(trim(territory)), '') <> '' GROUP BY 1),
p AS (SELECT lower(trim(territory)) AS sector, COUNT(*) AS pharmacies FROM pharmacies
      WHERE is_active AND COALESCE(lower(trim(territory)), '') <> '' GROUP BY 1)
SELECT COALESCE(s.sector, p.sector) AS sector, COALESCE(s.sales, 0) AS sales,
       CAST(COALESCE(s.revenue, 0) AS DECIMAL(20,2)) AS revenue, COALESCE(p.pharmacies, 0) AS pharmacies
FROM s FULL JOIN p ON s.sector = p.sector
"""


def category_rollup(spark: SparkSession, location: str) -> DataFrame:
    """Revenue of each category including its descendants, with depth and root."""
    t = Tables(spark, location)
    return hierarchy.category_rollup(t.product_categories, t.products, t.sale_records)


CATEGORY_ROLLUP_SQL = """
WITH RECURSIVE walk(start, node, nxt, depth, path) AS (
  SELECT id, id, parent_id, 0, [id] FROM product_categories
  UNION ALL
  SELECT w.start, c.id, c.parent_id, w.depth + 1, list_append(w.path, c.id)
  FROM walk w JOIN product_categories c ON c.id = w.nxt WHERE NOT list_contains(w.path, c.id)
),
last AS (SELECT start, arg_max(node, depth) AS node, arg_max_null(nxt, depth) AS nxt, arg_max(path, depth) AS path, MAX(depth) AS depth
         FROM walk GROUP BY start),
own AS (SELECT c.id, COALESCE(SUM(s.final_amount), 0) AS r FROM product_categories c
        LEFT JOIN products p ON p.category_id = c.id LEFT JOIN sale_records s ON s.product_id = p.id AND s.is_active GROUP BY c.id),
below AS (SELECT w.node AS id, SUM(o.r) AS r FROM walk w JOIN own o ON o.id = w.start WHERE w.depth >= 1 GROUP BY 1)
SELECT l.start AS category_id,
       CASE WHEN NOT COALESCE(list_contains(l.path, l.nxt), false) THEN CAST(l.depth AS INTEGER) END AS depth,
       CASE WHEN NOT COALESCE(list_contains(l.path, l.nxt), false) THEN l.node END AS root_id,
       CAST(o.r AS DECIMAL(20,2)) AS own_revenue, CAST(o.r + COALESCE(b.r, 0) AS DECIMAL(20,2)) AS total_revenue
FROM last l JOIN own o ON o.id = l.start LEFT JOIN below b ON b.id = l.start
"""


def manager_rollup(spark: SparkSession, location: str) -> DataFrame:
    """Revenue of each user and of everyone reporting to them."""
    t = Tables(spark, location)
    return hierarchy.manager_rollup(t.users, t.sale_records)


MANAGER_ROLLUP_SQL = """
WITH RECURSIVE walk(start, node, nxt, depth, path) AS (
  SELECT id, id, manager_id, 0, [id] FROM users
  UNION ALL
  SELECT w.start, u.id, u.manager_id, w.depth + 1, list_append(w.path, u.id)
  FROM walk w JOIN users u ON u.id = w.nxt WHERE NOT list_contains(w.path, u.id)
),
last AS (SELECT start, arg_max_null(nxt, depth) AS nxt, arg_max(path, depth) AS path, MAX(depth) AS depth FROM walk GROUP BY start),
own AS (SELECT u.id, COALESCE(SUM(s.final_amount), 0) AS r FROM users u
        LEFT JOIN sale_records s ON s.sales_rep_id = u.id AND s.is_active GROUP BY u.id),
below AS (SELECT w.node AS id, COUNT(*) AS members, SUM(o.r) AS r FROM walk w JOIN own o ON o.id = w.start WHERE w.depth >= 1 GROUP BY 1)
SELECT l.start AS user_id,
       CASE WHEN NOT COALESCE(list_contains(l.path, l.nxt), false) THEN CAST(l.depth AS INTEGER) END AS depth,
       COALESCE(b.members, 0) AS team_size,
       CAST(o.r AS DECIMAL(20,2)) AS own_revenue, CAST(o.r + COALESCE(b.r, 0) AS DECIMAL(20,2)) AS team_revenue
FROM last l JOIN own o ON o.id = l.start LEFT JOIN below b ON b.id = l.start
"""


def approx_distinct_customers(spark: SparkSession, location: str) -> DataFrame:
    """Estimated distinct buying pharmacies per month and product."""
    return estimates.approx_distinct_customers(Tables(spark, location).sale_records)


def approx_order_value_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimated median and 90th percentile of sale final amount per product."""
    return estimates.approx_order_value_quantiles(Tables(spark, location).sale_records)


def forecast_product_demand(spark: SparkSession, location: str, cutoff: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Units forecast per product for the three months from the cutoff."""
    return estimates.forecast_product_demand(Tables(spark, location).sale_records, cutoff)


def sales_metrics_all_dimensions(spark: SparkSession, location: str, grain: str = "monthly") -> DataFrame:
    """Period metrics for product, category, pharmacy, territory and region from one aggregation."""
    t = Tables(spark, location)
    return metrics.sales_metrics_all_dimensions(t.sale_records, t.products, t.product_categories, grain)


SALES_METRICS_ALL_DIMENSIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{d}' AS dimension, * FROM ({_metrics_sql(k)})" for d, k in _SQL_KEYS.items()
)
