"""Named jobs of the sale insert path over the raw submissions at a location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxstar.operators import ingest
from rxstar.sources.storage import append_new
from rxstar.sources.tables import Tables, job_output_path, write_table


def validate_sale_submissions(spark: SparkSession, location: str) -> DataFrame:
    """Field rules of a new sale over every distinct submission."""
    return ingest.validate_sale_submissions(Tables(spark, location).sale_submissions)


VALIDATE_SALE_SUBMISSIONS_SQL = """
WITH s AS (SELECT DISTINCT ON (seq) * FROM sale_submissions),
d AS (SELECT seq, product_id, pharmacy_id, quantity, unit_price,
             COALESCE(discount_amount, 0) AS disc, COALESCE(tax_amount, 0) AS tax,
             COALESCE(payment_method, 'net_terms') AS pm, COALESCE(status, 'pending') AS st,
             promotion_code, order_number, po_number, campaign_id, territory, region FROM s),
r AS (SELECT seq, list_sort(list_filter([
        CASE WHEN product_id IS NULL THEN 'product_missing' END,
        CASE WHEN pharmacy_id IS NULL THEN 'pharmacy_missing' END,
        CASE WHEN quantity IS NULL OR quantity <= 0 THEN 'quantity_invalid' END,
        CASE WHEN unit_price IS NULL OR unit_price <= 0 THEN 'unit_price_invalid' END,
        CASE WHEN disc < 0 THEN 'discount_invalid' END,
        CASE WHEN tax < 0 THEN 'tax_invalid' END,
        CASE WHEN pm NOT IN ('cash', 'credit_card', 'debit_card', 'check', 'wire_transfer', 'net_terms') THEN 'payment_method_invalid' END,
        CASE WHEN st NOT IN ('pending', 'confirmed', 'shipped', 'delivered', 'cancelled', 'returned') THEN 'status_invalid' END,
        CASE WHEN length(promotion_code) > 20 OR length(order_number) > 50 OR length(po_number) > 50
               OR length(campaign_id) > 50 OR length(territory) > 50 OR length(region) > 50 THEN 'text_too_long' END
      ], lambda x: x IS NOT NULL)) AS reasons FROM d)
SELECT seq, len(reasons) = 0 AS valid, reasons FROM r
"""


def fill_sale_defaults(spark: SparkSession, location: str) -> DataFrame:
    """Defaults of a new sale for every distinct submission."""
    return ingest.fill_sale_defaults(ingest.distinct_submissions(Tables(spark, location).sale_submissions))


FILL_SALE_DEFAULTS_SQL = """
SELECT DISTINCT ON (seq) seq, COALESCE(sales_rep_id, submitted_by) AS sales_rep_id,
       CAST(COALESCE(discount_amount, 0) AS DECIMAL(10,2)) AS discount_amount,
       CAST(COALESCE(tax_amount, 0) AS DECIMAL(10,2)) AS tax_amount,
       COALESCE(payment_method, 'net_terms') AS payment_method, COALESCE(status, 'pending') AS status,
       COALESCE(sale_date, received_at) AS sale_date, received_at AS created_at, true AS is_active
FROM sale_submissions
"""


def fill_list_price(spark: SparkSession, location: str) -> DataFrame:
    """Entered, catalogue or zero starting price of every distinct submission."""
    t = Tables(spark, location)
    return ingest.fill_list_price(ingest.distinct_submissions(t.sale_submissions), t.products)


FILL_LIST_PRICE_SQL = """
SELECT s.seq, CAST(COALESCE(s.unit_price, p.unit_price, 0) AS DECIMAL(10,2)) AS unit_price,
       CASE WHEN s.unit_price IS NOT NULL THEN 'entered' WHEN p.unit_price IS NOT NULL THEN 'catalogue' ELSE 'none' END AS price_source
FROM (SELECT DISTINCT ON (seq) * FROM sale_submissions) s LEFT JOIN products p ON p.id = s.product_id
"""


def price_sales(spark: SparkSession, location: str) -> DataFrame:
    """Line total and final amount of every distinct submission, exactly."""
    return ingest.price_sales(ingest.distinct_submissions(Tables(spark, location).sale_submissions))


PRICE_SALES_SQL = """
WITH s AS (SELECT DISTINCT ON (seq) seq, quantity, unit_price,
                  CAST(quantity AS DECIMAL(38,2)) * unit_price AS t,
                  CAST(quantity AS DECIMAL(38,2)) * unit_price - COALESCE(discount_amount, 0) + COALESCE(tax_amount, 0) AS f
           FROM sale_submissions),
k AS (SELECT *, quantity IS NOT NULL AND unit_price IS NOT NULL AS known,
             abs(t) < 100000000 AND abs(f) < 100000000 AS fits FROM s)
SELECT seq, CASE WHEN known AND fits THEN CAST(t AS DECIMAL(10,2)) END AS total_price,
       CASE WHEN known AND fits THEN CAST(f AS DECIMAL(10,2)) END AS final_amount,
       known AND NOT fits AS overflow
FROM k
"""


def find_orphan_sales(spark: SparkSession, location: str) -> DataFrame:
    """Submissions naming a product or pharmacy that does not exist."""
    t = Tables(spark, location)
    return ingest.find_orphan_sales(t.sale_submissions, t.products, t.pharmacies)


FIND_ORPHAN_SALES_SQL = """
SELECT s.seq, s.product_id, s.pharmacy_id,
       CASE WHEN p.id IS NULL THEN 'product' ELSE 'pharmacy' END AS reason
FROM (SELECT DISTINCT ON (seq) * FROM sale_submissions) s
LEFT JOIN products p ON p.id = s.product_id LEFT JOIN pharmacies f ON f.id = s.pharmacy_id
WHERE p.id IS NULL OR f.id IS NULL
"""


def find_duplicate_order_numbers(spark: SparkSession, location: str) -> DataFrame:
    """Submissions whose own order number is already used."""
    t = Tables(spark, location)
    return ingest.find_duplicate_order_numbers(t.sale_submissions, t.sale_records)


FIND_DUPLICATE_ORDER_NUMBERS_SQL = """
WITH s AS (SELECT DISTINCT ON (seq) seq, order_number FROM sale_submissions WHERE order_number IS NOT NULL AND order_number <> ''),
f AS (SELECT order_number, MIN(seq) AS first FROM s GROUP BY 1)
SELECT s.seq, s.order_number,
       CASE WHEN EXISTS (SELECT 1 FROM sale_records r WHERE r.order_number = s.order_number) THEN 'exists' ELSE 'repeated' END AS reason
FROM s JOIN f USING (order_number)
WHERE EXISTS (SELECT 1 FROM sale_records r WHERE r.order_number = s.order_number) OR s.seq > f.first
"""


def assign_order_numbers(spark: SparkSession, location: str) -> DataFrame:
    """Order numbers for every distinct submission, generated in seq order where missing."""
    t = Tables(spark, location)
    return ingest.assign_order_numbers(t.sale_submissions, t.sale_records)


ASSIGN_ORDER_NUMBERS_SQL = """
WITH s AS (SELECT DISTINCT ON (seq) seq, received_at, order_number FROM sale_submissions),
r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY seq) AS rk FROM s)
SELECT seq,
       CASE WHEN order_number IS NULL OR order_number = ''
            THEN 'ORD-' || strftime(received_at, '%Y%m%d') || '-' || printf('%06d', (SELECT COUNT(*) FROM sale_records) + rk)
            ELSE order_number END AS order_number,
       order_number IS NULL OR order_number = '' AS generated
FROM r
"""


def ingest_sale_submissions(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Run the insert path over every submission; append accepted sales, quarantine the rest.

    Writes under `output` (by default a folder under the shared checkpoint directory): the
    evaluated batch (so the three outputs below come from one computation), new sales rows
    appended once per seq, and rejected submissions with reasons. A rerun appends nothing.
    """
    t = Tables(spark, location)
    out = output or job_output_path(spark, "ingest_sale_submissions", location)
    numbered = ingest.ingest_batch(t.sale_submissions, t.products, t.pharmacies, t.sale_records)
    write_table(numbered, f"{out}/evaluated")
    evaluated = spark.read.parquet(f"{out}/evaluated")
    append_new(spark, ingest.accepted_sales(evaluated), f"{out}/sale_records_appended", "seq")
    append_new(spark, ingest.rejected_rows(evaluated), f"{out}/quarantine", "seq")
    return ingest.ingest_result(evaluated)


INGEST_SALE_SUBMISSIONS_SQL = """
WITH s AS (SELECT DISTINCT ON (seq) * FROM sale_submissions),
d AS (SELECT s.seq, s.received_at, s.product_id, s.pharmacy_id, COALESCE(s.sales_rep_id, s.submitted_by) AS sales_rep_id,
             s.quantity, COALESCE(s.unit_price, p.unit_price) AS unit_price,
             CAST(COALESCE(s.discount_amount, 0) AS DECIMAL(10,2)) AS discount_amount,
             CAST(COALESCE(s.tax_amount, 0) AS DECIMAL(10,2)) AS tax_amount,
             COALESCE(s.payment_method, 'net_terms') AS payment_method, COALESCE(s.status, 'pending') AS status,
             COALESCE(s.sale_date, s.received_at) AS sale_date, s.order_number, s.promotion_code, s.po_number,
             s.campaign_id, s.territory, s.region, p.id IS NOT NULL AS pk, f.id IS NOT NULL AS fk
      FROM s LEFT JOIN products p ON p.id = s.product_id LEFT JOIN pharmacies f ON f.id = s.pharmacy_id),
c AS (SELECT *, CAST(quantity AS DECIMAL(38,2)) * unit_price AS t,
             CAST(quantity AS DECIMAL(38,2)) * unit_price - discount_amount + tax_amount AS fa FROM d),
o AS (SELECT *, list_sort(list_filter([
        CASE WHEN product_id IS NULL THEN 'product_missing' END,
        CASE WHEN product_id IS NOT NULL AND NOT pk THEN 'product_unknown' END,
        CASE WHEN pharmacy_id IS NULL THEN 'pharmacy_missing' END,
        CASE WHEN pharmacy_id IS NOT NULL AND NOT fk THEN 'pharmacy_unknown' END,
        CASE WHEN quantity IS NULL OR quantity <= 0 THEN 'quantity_invalid' END,
        CASE WHEN unit_price IS NULL OR unit_price <= 0 THEN 'unit_price_invalid' END,
        CASE WHEN discount_amount < 0 THEN 'discount_invalid' END,
        CASE WHEN tax_amount < 0 THEN 'tax_invalid' END,
        CASE WHEN payment_method NOT IN ('cash', 'credit_card', 'debit_card', 'check', 'wire_transfer', 'net_terms') THEN 'payment_method_invalid' END,
        CASE WHEN status NOT IN ('pending', 'confirmed', 'shipped', 'delivered', 'cancelled', 'returned') THEN 'status_invalid' END,
        CASE WHEN length(promotion_code) > 20 OR length(order_number) > 50 OR length(po_number) > 50
               OR length(campaign_id) > 50 OR length(territory) > 50 OR length(region) > 50 THEN 'text_too_long' END,
        CASE WHEN t IS NOT NULL AND (abs(t) >= 100000000 OR abs(fa) >= 100000000) THEN 'amount_overflow' END
      ], lambda x: x IS NOT NULL)) AS other FROM c),
firsts AS (SELECT order_number, MIN(seq) AS first_ok FROM o WHERE order_number <> '' AND len(other) = 0 GROUP BY 1),
r AS (SELECT o.*, list_sort(o.other || CASE WHEN o.order_number <> '' AND (
              EXISTS (SELECT 1 FROM sale_records x WHERE x.order_number = o.order_number) OR o.seq > f.first_ok)
            THEN ['order_number_taken'] ELSE [] END) AS reasons
      FROM o LEFT JOIN firsts f USING (order_number)),
a AS (SELECT *, len(reasons) = 0 AS accepted FROM r),
k AS (SELECT seq, ROW_NUMBER() OVER (ORDER BY seq) AS rk FROM a WHERE accepted)
SELECT a.seq, a.accepted, a.reasons,
       CASE WHEN accepted THEN product_id END AS product_id, CASE WHEN accepted THEN pharmacy_id END AS pharmacy_id,
       CASE WHEN accepted THEN sales_rep_id END AS sales_rep_id, CASE WHEN accepted THEN quantity END AS quantity,
       CASE WHEN accepted THEN unit_price END AS unit_price, CASE WHEN accepted THEN discount_amount END AS discount_amount,
       CASE WHEN accepted THEN tax_amount END AS tax_amount, CASE WHEN accepted THEN CAST(t AS DECIMAL(10,2)) END AS total_price,
       CASE WHEN accepted THEN CAST(fa AS DECIMAL(10,2)) END AS final_amount,
       CASE WHEN accepted THEN payment_method END AS payment_method, CASE WHEN accepted THEN status END AS status,
       CASE WHEN accepted THEN sale_date END AS sale_date,
       CASE WHEN NOT accepted THEN NULL
            WHEN order_number IS NULL OR order_number = ''
            THEN 'ORD-' || strftime(received_at, '%Y%m%d') || '-' || printf('%06d', (SELECT COUNT(*) FROM sale_records) + k.rk)
            ELSE order_number END AS order_number
FROM a LEFT JOIN k USING (seq)
"""
