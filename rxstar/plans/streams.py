"""Named streaming jobs: each consumes everything available, then answers from its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxstar.plans.ingestion import INGEST_SALE_SUBMISSIONS_SQL
from rxstar.sources.tables import Tables, job_output_path
from rxstar.streaming import ingest as ingest_stream
from rxstar.streaming import logins as login_stream
from rxstar.streaming.sources import stream_table


def _run_ingest(spark: SparkSession, location: str, output: str | None, files_per_batch: int | None, job: str) -> str:
    t = Tables(spark, location)
    out = output or job_output_path(spark, job, location)
    submissions = stream_table(spark, location, "sale_submissions", files_per_batch)
    ingest_stream.run_ingest_stream(
        spark, submissions, t.products, t.pharmacies, t.sale_records, out, f"{out}/checkpoint"
    )
    return out


def stream_ingest_sales(spark: SparkSession, location: str, output: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Apply the sale insert path to submissions as they arrive; answer per seq.

    The accepted sales (each seq once) and the quarantine are the ledger's accepted and
    rejected rows under `output`; the checkpoint there lets a stopped stream resume.
    """
    out = _run_ingest(spark, location, output, files_per_batch, "stream_ingest_sales")
    return ingest_stream.ingest_stream_result(spark, out)


def stream_daily_revenue(spark: SparkSession, location: str, output: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Revenue and orders per sale day of the submissions the stream accepted, late ones included."""
    out = _run_ingest(spark, location, output, files_per_batch, "stream_daily_revenue")
    return ingest_stream.daily_revenue(spark, out)


def stream_last_login(spark: SparkSession, location: str, output: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Each account's latest successful sign-in, maintained from the sign-in log as a stream."""
    t = Tables(spark, location)
    out = output or job_output_path(spark, "stream_last_login", location)
    logins = stream_table(spark, location, "login_attempts", files_per_batch)
    login_stream.run_last_login_stream(spark, logins, t.users, f"{out}/last_login", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/last_login")


STREAM_LAST_LOGIN_SQL = """
SELECT u.id AS user_id, MAX(l.attempted_at) AS last_login FROM login_attempts l
JOIN users u ON (CASE WHEN contains(l.handle, '@') THEN u.email ELSE u.username END) = l.handle
WHERE l.succeeded AND u.is_active GROUP BY u.id
"""


# The stream's final answer equals the batch insert path over the whole table.
STREAM_INGEST_SALES_SQL = INGEST_SALE_SUBMISSIONS_SQL

STREAM_DAILY_REVENUE_SQL = f"""
WITH r AS ({INGEST_SALE_SUBMISSIONS_SQL})
SELECT CAST(sale_date AS DATE) AS sale_day, CAST(SUM(final_amount) AS DECIMAL(20,2)) AS revenue, COUNT(*) AS orders
FROM r WHERE accepted GROUP BY 1
"""
