"""Named lookup and listing jobs: catalogue search, labels, sales listings and the report manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxstar.operators import catalog, reports, sales_views
from rxstar.sources.tables import Tables, job_output_path, schema_of, write_table


def search_products(spark: SparkSession, location: str, search: str | None = None, category_id: int | None = None,
                    available: bool | None = True) -> DataFrame:
    """Active catalogue products by text, category and availability, in name order."""
    return catalog.search_products(Tables(spark, location).products, search, category_id, available)


SEARCH_PRODUCTS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY name, id) AS INTEGER) AS position, id, code, name, category_id
FROM products WHERE is_active AND is_available
"""


def search_pharmacies(spark: SparkSession, location: str, search: str | None = None, pharmacy_type: str | None = None,
                      customer_type: str | None = None, state: str | None = None) -> DataFrame:
    """Active pharmacies by text, type and state, in name order."""
    return catalog.search_pharmacies(Tables(spark, location).pharmacies, search, pharmacy_type, customer_type, state)


SEARCH_PHARMACIES_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY name, id) AS INTEGER) AS position, id, name, city, state
FROM pharmacies WHERE is_active
"""


def filter_users(spark: SparkSession, location: str, role: str | None = None, is_active: bool | None = None) -> DataFrame:
    """Staff accounts by role and active flag."""
    return catalog.filter_users(Tables(spark, location).users, role, is_active)


FILTER_USERS_SQL = "SELECT id, username, email, lower(role) AS role, is_active FROM users"


def lookup_users_by_handle(spark: SparkSession, location: str) -> DataFrame:
    """Every sign-in handle of the log resolved to the account it names."""
    t = Tables(spark, location)
    return catalog.lookup_users_by_handle(t.login_attempts, t.users)


LOOKUP_USERS_BY_HANDLE_SQL = """
SELECT h.handle, u.id AS user_id, u.is_active
FROM (SELECT DISTINCT handle FROM login_attempts) h
LEFT JOIN users u ON (CASE WHEN contains(h.handle, '@') THEN u.email ELSE u.username END) = h.handle
"""


def suggest_products(spark: SparkSession, location: str, query: str = "med", k: int = 10) -> DataFrame:
    """Type-ahead product suggestions for a short query."""
    return catalog.suggest_products(Tables(spark, location).products, query, k)


SUGGEST_PRODUCTS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY name, id) AS INTEGER) AS position, id, code, name, brand,
       name || CASE WHEN COALESCE(dosage, '') <> '' THEN ' (' || dosage || ')' ELSE '' END
            || CASE WHEN COALESCE(package_size, '') <> '' THEN ' - ' || package_size ELSE '' END AS full_description,
       unit_price
FROM products
WHERE is_active AND is_available AND (name ILIKE '%med%' OR code ILIKE '%med%' OR brand ILIKE '%med%')
ORDER BY name, id LIMIT 10
"""


def suggest_pharmacies(spark: SparkSession, location: str, query: str = "farm", k: int = 10) -> DataFrame:
    """Type-ahead pharmacy suggestions for a short query."""
    return catalog.suggest_pharmacies(Tables(spark, location).pharmacies, query, k)


SUGGEST_PHARMACIES_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY name, id) AS INTEGER) AS position, id, code, name, city || ', ' || state AS location,
       lower(trim(pharmacy_type)) AS pharmacy_type, lower(trim(customer_type)) AS customer_type
FROM pharmacies
WHERE is_active AND (name ILIKE '%farm%' OR code ILIKE '%farm%' OR city ILIKE '%farm%')
ORDER BY name, id LIMIT 10
"""


def list_categories(spark: SparkSession, location: str, skip: int = 0, limit: int = 100) -> DataFrame:
    """One page of active product categories in name order."""
    return catalog.list_categories(Tables(spark, location).product_categories, skip, limit)


LIST_CATEGORIES_SQL = """
SELECT * FROM (SELECT CAST(ROW_NUMBER() OVER (ORDER BY name, id) AS INTEGER) AS position, id, name, parent_id
               FROM product_categories WHERE is_active) WHERE position <= 100
"""


def enrich_products(spark: SparkSession, location: str) -> DataFrame:
    """Every product with its category name and full description."""
    t = Tables(spark, location)
    return catalog.enrich_products(t.products, t.product_categories)


ENRICH_PRODUCTS_SQL = """
SELECT p.id, c.name AS category_name,
       p.name || CASE WHEN COALESCE(p.dosage, '') <> '' THEN ' (' || p.dosage || ')' ELSE '' END
              || CASE WHEN COALESCE(p.package_size, '') <> '' THEN ' - ' || p.package_size ELSE '' END AS full_description
FROM products p LEFT JOIN product_categories c ON c.id = p.category_id
"""


def pharmacy_labels(spark: SparkSession, location: str) -> DataFrame:
    """Location and full postal address labels of every pharmacy."""
    return catalog.pharmacy_labels(Tables(spark, location).pharmacies)


PHARMACY_LABELS_SQL = """
SELECT id, city || ', ' || state AS location,
       concat_ws(', ', address_line1, NULLIF(address_line2, ''), city, state, NULLIF(zip_code, '')) AS full_address
FROM pharmacies
"""


def enrich_sales(spark: SparkSession, location: str) -> DataFrame:
    """Every active sale with labels and discount and margin ratios."""
    t = Tables(spark, location)
    return sales_views.enrich_sales(t.sale_records, t.products, t.pharmacies, t.users)


ENRICH_SALES_SQL = """
SELECT s.id, p.name AS product_name, p.code AS product_code, f.name AS pharmacy_name,
       f.city || ', ' || f.state AS pharmacy_location, u.first_name || ' ' || u.last_name AS sales_rep_name,
       CASE WHEN s.total_price > 0 THEN CAST(COALESCE(s.discount_amount, 0) AS DOUBLE) * 100 / CAST(s.total_price AS DOUBLE) ELSE 0.0 END
         AS discount_percentage,
       CASE WHEN p.cost_price IS NULL OR p.cost_price = 0 THEN NULL WHEN s.final_amount <= 0 THEN 0.0
            ELSE (CAST(s.final_amount AS DOUBLE) - CAST(p.cost_price AS DOUBLE) * s.quantity) * 100 / CAST(s.final_amount AS DOUBLE) END
         AS profit_margin
FROM sale_records s LEFT JOIN products p ON p.id = s.product_id LEFT JOIN pharmacies f ON f.id = s.pharmacy_id
LEFT JOIN users u ON u.id = s.sales_rep_id
WHERE s.is_active
"""


def sale_margins(spark: SparkSession, location: str) -> DataFrame:
    """Discount percentage and profit margin of every sale."""
    t = Tables(spark, location)
    return sales_views.sale_margins(t.sale_records, t.products)


SALE_MARGINS_SQL = """
SELECT s.id,
       CASE WHEN s.total_price > 0 THEN CAST(COALESCE(s.discount_amount, 0) AS DOUBLE) * 100 / CAST(s.total_price AS DOUBLE) ELSE 0.0 END
         AS discount_percentage,
       CASE WHEN p.cost_price IS NULL OR p.cost_price = 0 THEN NULL WHEN s.final_amount <= 0 THEN 0.0
            ELSE (CAST(s.final_amount AS DOUBLE) - CAST(p.cost_price AS DOUBLE) * s.quantity) * 100 / CAST(s.final_amount AS DOUBLE) END
         AS profit_margin
FROM sale_records s LEFT JOIN products p ON p.id = s.product_id
"""


def scope_sales_by_role(spark: SparkSession, location: str, viewer_id: int = 3) -> DataFrame:
    """The active sales a viewer may see, by the viewer's stored role."""
    t = Tables(spark, location)
    return sales_views.scope_sales_by_role(t.sale_records, t.users, viewer_id)


SCOPE_SALES_BY_ROLE_SQL = """
SELECT s.id, s.sales_rep_id FROM sale_records s, (SELECT lower(trim(role)) AS r FROM users WHERE id = 3) v
WHERE s.is_active AND (v.r IN ('admin', 'analyst') OR (v.r = 'sales_rep' AND s.sales_rep_id = 3))
"""


def filter_sales(spark: SparkSession, location: str, viewer_id: int | None = None, viewer_role: str = "admin",
                 product_id=None, pharmacy_id=None, sales_rep_id=None, status=None, start=None, end=None) -> DataFrame:
    """The active sales a viewer may see under optional filters, newest first."""
    filtered = sales_views.filter_sales(
        Tables(spark, location).sale_records, viewer_id, viewer_role, product_id, pharmacy_id, sales_rep_id,
        status, start, end,
    )
    return sales_views.list_filtered_sales(filtered)


FILTER_SALES_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY created_at DESC NULLS LAST, id) AS position, id, created_at
FROM sale_records WHERE is_active
"""


def paginate_sales(spark: SparkSession, location: str, viewer_id: int | None = None, viewer_role: str = "admin",
                   product_id=None, pharmacy_id=None, sales_rep_id=None, status=None, start=None, end=None,
                   skip: int = 0, limit: int = 100) -> DataFrame:
    """One page of the filtered sales listing with total and page arithmetic."""
    filtered = sales_views.filter_sales(
        Tables(spark, location).sale_records, viewer_id, viewer_role, product_id, pharmacy_id, sales_rep_id,
        status, start, end,
    )
    return sales_views.paginate(filtered, sales_views.sales_listing_order(), skip, limit)


PAGINATE_SALES_SQL = """
SELECT (SELECT list(id ORDER BY created_at DESC NULLS LAST, id) FROM
          (SELECT id, created_at FROM sale_records WHERE is_active ORDER BY created_at DESC NULLS LAST, id LIMIT 100)) AS ids,
       (SELECT COUNT(*) FROM sale_records WHERE is_active) AS total, 1 AS page, 100 AS size,
       CAST(ceil((SELECT COUNT(*) FROM sale_records WHERE is_active) / 100.0) AS BIGINT) AS pages
"""


def text_search_sales(spark: SparkSession, location: str, term: str = "urgente") -> DataFrame:
    """Active sales whose product name, pharmacy name or notes contain the term literally."""
    t = Tables(spark, location)
    return sales_views.text_search_sales(t.sale_records, t.products, t.pharmacies, term)


TEXT_SEARCH_SALES_SQL = """
SELECT s.id FROM sale_records s LEFT JOIN products p ON p.id = s.product_id LEFT JOIN pharmacies f ON f.id = s.pharmacy_id
WHERE s.is_active AND (contains(lower(p.name), 'urgente') OR contains(lower(f.name), 'urgente') OR contains(lower(s.notes), 'urgente'))
"""


def sales_history(spark: SparkSession, location: str, term: str | None = None) -> DataFrame:
    """All active sales newest first by effective date, with gross line totals."""
    t = Tables(spark, location)
    return sales_views.sales_history(t.sale_records, t.products, t.pharmacies, term)


SALES_HISTORY_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY COALESCE(sale_date, created_at) DESC NULLS LAST, id) AS position, id,
       COALESCE(sale_date, created_at) AS effective_date, CAST(quantity * unit_price AS DECIMAL(21,2)) AS gross_total
FROM sale_records WHERE is_active
"""


def filter_sales_extended(spark: SparkSession, location: str, **filters) -> DataFrame:
    """Active sales by payment method, territory, region, amount range and id lists."""
    t = Tables(spark, location)
    return sales_views.filter_sales_extended(t.sale_records, t.products, **filters)


FILTER_SALES_EXTENDED_SQL = "SELECT id FROM sale_records WHERE is_active"


def filter_reports(spark: SparkSession, location: str, viewer_id: int | None = None, viewer_role: str = "admin",
                   report_type: str | None = None, status: str | None = None) -> DataFrame:
    """Manifest rows a viewer may see, newest first."""
    return reports.filter_reports(Tables(spark, location).report_generations, viewer_id, viewer_role, report_type, status)


FILTER_REPORTS_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY generation_date DESC NULLS LAST, id) AS position, id, generation_date
FROM report_generations
"""


def report_activity_summary(spark: SparkSession, location: str) -> DataFrame:
    """Per user and report type: requests, outcomes, mean generation time and downloads."""
    return reports.report_activity_summary(Tables(spark, location).report_generations)


REPORT_ACTIVITY_SUMMARY_SQL = """
SELECT generated_by_user_id AS user_id, lower(trim(report_type)) AS report_type, COUNT(*) AS reports,
       COUNT(*) FILTER (WHERE lower(trim(status)) = 'completed') AS completed,
       COUNT(*) FILTER (WHERE lower(trim(status)) = 'failed') AS failed,
       COUNT(*) FILTER (WHERE lower(trim(status)) = 'pending') AS pending,
       AVG(generation_duration) FILTER (WHERE lower(trim(status)) = 'completed') AS mean_duration,
       CAST(COALESCE(SUM(download_count), 0) AS BIGINT) AS downloads
FROM report_generations GROUP BY 1, 2
"""


def purge_reports(spark: SparkSession, location: str, ids: list[int] | None = None,
                  viewer_id: int = 13, viewer_role: str = "analyst", output: str | None = None) -> DataFrame:
    """Hard-delete the listed manifest rows the viewer may delete; writes the new manifest.

    By default every report of the manifest is requested, so the viewer's own reports are
    removed and all others refused.

    The rewritten manifest and the refused ids go to `output` (by default a folder under the
    session's shared checkpoint directory); the answer is read back from what was written.
    """
    t = Tables(spark, location)
    remaining, refused = reports.purge_reports(t.report_generations, ids, viewer_id, viewer_role)
    out = output or job_output_path(spark, "purge_reports", location)
    write_table(remaining, f"{out}/report_generations")
    write_table(refused, f"{out}/refused_ids")
    written = spark.read.parquet(f"{out}/report_generations")
    return written.select("id", "generated_by_user_id", "report_type", "status")


PURGE_REPORTS_SQL = """
SELECT id, generated_by_user_id, report_type, status FROM report_generations
WHERE generated_by_user_id <> 13
"""


def text_search_products(spark: SparkSession, location: str, term: str = "ol") -> DataFrame:
    """Catalogue products whose name, description or manufacturer contain a term literally."""
    return catalog.text_search_products(Tables(spark, location).products, term)


TEXT_SEARCH_PRODUCTS_SQL = """
SELECT id, code, name FROM products
WHERE contains(lower(name), 'ol') OR contains(lower(description), 'ol') OR contains(lower(manufacturer), 'ol')
"""


def text_search_pharmacies(spark: SparkSession, location: str, term: str = "central") -> DataFrame:
    """Pharmacies whose name, first address line or city contain a term literally."""
    return catalog.text_search_pharmacies(Tables(spark, location).pharmacies, term)


TEXT_SEARCH_PHARMACIES_SQL = """
SELECT id, name, city FROM pharmacies
WHERE contains(lower(name), 'central') OR contains(lower(address_line1), 'central') OR contains(lower(city), 'central')
"""


def lookup_by_id(spark: SparkSession, location: str, keys: DataFrame | None = None, viewer_id: int | None = None,
                 viewer_role: str = "admin", output: str | None = None) -> DataFrame:
    """Look up sales, products, pharmacies, users and reports by id; the rows found are stored in full.

    `keys` holds entity and id; by default the targets of all entity requests and sale patches.
    """
    t = Tables(spark, location)
    out = output or job_output_path(spark, "lookup_by_id", location)
    if keys is None:
        keys = t.entity_requests.select("entity", F.col("target_id").alias("id")).unionByName(
            t.sale_patches.select(F.lit("sale").alias("entity"), F.col("sale_id").alias("id"))
        )
    hits = {}
    for entity, (name, _, _) in catalog.LOOKUPS.items():
        write_table(catalog.rows_by_id(keys, entity, getattr(t, name), viewer_id, viewer_role), f"{out}/{name}")
        hits[entity] = spark.read.schema(schema_of(name)).parquet(f"{out}/{name}")
    return catalog.lookup_by_id(keys, hits)


LOOKUP_BY_ID_SQL = """
WITH k AS (SELECT entity, target_id AS id FROM entity_requests UNION SELECT 'sale', sale_id FROM sale_patches),
h AS (SELECT 'sale' AS entity, id, order_number AS label FROM sale_records WHERE is_active
      UNION ALL SELECT 'product', id, name FROM products WHERE is_active
      UNION ALL SELECT 'pharmacy', id, name FROM pharmacies WHERE is_active
      UNION ALL SELECT 'user', id, username FROM users
      UNION ALL SELECT 'report', id, report_name FROM report_generations)
SELECT k.entity, k.id, h.id IS NOT NULL AS found, h.label
FROM k LEFT JOIN h ON h.entity = k.entity AND h.id = k.id
WHERE k.id IS NOT NULL AND k.entity IN ('sale', 'product', 'pharmacy', 'user', 'report')
"""
