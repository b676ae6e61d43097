"""Named upkeep jobs: compaction, audits, sale patches and sign-in times.

Each job that must leave a new version of a table writes it under `output` (by default a
folder under the session's shared checkpoint directory), never over the table it read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxstar.operators import maintenance
from rxstar.sources.tables import Tables, job_output_path, schema_of, write_table


def compact_sale_records(spark: SparkSession, location: str, output: str | None = None, partitions: int | None = None) -> DataFrame:
    """Store the sales extract, normalised, partitioned by sale month; a rerun replaces it.

    The scan uses the declared schema, so a file whose column types differ fails the job.
    """
    t = Tables(spark, location)
    out = output or job_output_path(spark, "compact_sale_records", location)
    maintenance.write_compacted(maintenance.compact_sale_records(t.sale_records), out, partitions)
    return spark.read.parquet(out).select(*maintenance.COMPACT_COLUMNS)


COMPACT_SALE_RECORDS_SQL = """
SELECT id, product_id, pharmacy_id, sales_rep_id, quantity, unit_price, total_price,
       CAST(COALESCE(discount_amount, 0) AS DECIMAL(10,2)) AS discount_amount,
       CAST(COALESCE(tax_amount, 0) AS DECIMAL(10,2)) AS tax_amount, final_amount,
       lower(trim(payment_method)) AS payment_method, lower(trim(status)) AS status, sale_date,
       COALESCE(sale_date, created_at) AS effective_date,
       CAST(date_trunc('month', COALESCE(sale_date, created_at)) AS DATE) AS sale_month, order_number, is_active
FROM sale_records
"""


def audit_sale_records(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Flag stored sales with broken arithmetic, invalid values or dangling references; quarantine them."""
    t = Tables(spark, location)
    flagged = maintenance.audit_sale_records(t.sale_records, t.products, t.pharmacies, t.users)
    out = output or job_output_path(spark, "audit_sale_records", location)
    write_table(flagged, f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine").select("id", "reasons")


AUDIT_SALE_RECORDS_SQL = """
WITH s AS (SELECT s.*, p.id IS NOT NULL AS pk, f.id IS NOT NULL AS fk, u.id IS NOT NULL AS uk
           FROM sale_records s LEFT JOIN products p ON p.id = s.product_id LEFT JOIN pharmacies f ON f.id = s.pharmacy_id
           LEFT JOIN users u ON u.id = s.sales_rep_id),
r AS (SELECT id, list_sort(list_filter([
        CASE WHEN total_price <> quantity * unit_price THEN 'total_mismatch' END,
        CASE WHEN final_amount <> total_price - COALESCE(discount_amount, 0) + COALESCE(tax_amount, 0) THEN 'final_mismatch' END,
        CASE WHEN quantity <= 0 THEN 'quantity_invalid' END,
        CASE WHEN unit_price <= 0 THEN 'unit_price_invalid' END,
        CASE WHEN discount_amount < 0 THEN 'discount_invalid' END,
        CASE WHEN tax_amount < 0 THEN 'tax_invalid' END,
        CASE WHEN payment_method IS NOT NULL AND lower(trim(payment_method)) NOT IN
             ('cash', 'credit_card', 'debit_card', 'check', 'wire_transfer', 'net_terms') THEN 'payment_method_invalid' END,
        CASE WHEN status IS NOT NULL AND lower(trim(status)) NOT IN
             ('pending', 'confirmed', 'shipped', 'delivered', 'cancelled', 'returned') THEN 'status_invalid' END,
        CASE WHEN NOT pk THEN 'product_unknown' END,
        CASE WHEN NOT fk THEN 'pharmacy_unknown' END,
        CASE WHEN sales_rep_id IS NOT NULL AND NOT uk THEN 'rep_unknown' END,
        CASE WHEN created_at < sale_date - INTERVAL 1 DAY THEN 'date_order' END
      ], lambda x: x IS NOT NULL)) AS reasons FROM s)
SELECT id, reasons FROM r WHERE len(reasons) > 0
"""


def apply_sale_patches(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Merge partial sale updates in arrival order; answer one row per sale.

    Writes under `output`: the judged patches, the quarantine of rejected ones (patch_id,
    sale_id, reason) and `sale_records_changed`, the new full rows of the patched sales. The
    stored fact table is not rewritten; `maintenance.merge_changed_sales` reads the new
    version.
    """
    t = Tables(spark, location)
    out = output or job_output_path(spark, "apply_sale_patches", location)
    judged = maintenance.judge_patches(t.sale_records, t.sale_patches, t.users)
    write_table(judged.select(*schema_of("sale_patches").fieldNames(), "reason"), f"{out}/judged_patches")
    judged = spark.read.parquet(f"{out}/judged_patches")
    write_table(judged.filter(F.col("reason").isNotNull()).select("patch_id", "sale_id", "reason"), f"{out}/quarantine")
    patched = maintenance.apply_sale_patches(t.sale_records, judged)
    write_table(maintenance.changed_sales(t.sale_records, patched), f"{out}/sale_records_changed")
    return patched


def record_last_login(spark: SparkSession, location: str) -> DataFrame:
    """Each user's last login time refreshed from the sign-in log."""
    t = Tables(spark, location)
    return maintenance.record_last_login(t.users, t.login_attempts)


RECORD_LAST_LOGIN_SQL = """
WITH m AS (SELECT u.id, MAX(l.attempted_at) AS latest FROM login_attempts l
           JOIN users u ON (CASE WHEN contains(l.handle, '@') THEN u.email ELSE u.username END) = l.handle
           WHERE l.succeeded AND u.is_active GROUP BY u.id)
SELECT u.id AS user_id, CASE WHEN u.is_active THEN greatest(u.last_login, m.latest) ELSE u.last_login END AS last_login
FROM users u LEFT JOIN m ON m.id = u.id
"""
