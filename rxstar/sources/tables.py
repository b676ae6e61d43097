"""Typed scans and writes of the pharmaceutical sales star schema.

Every table has a declared schema, so a scan never infers types and a file whose
column types drift fails at read time instead of producing silently wrong money.
Scans are lazy: Catalyst prunes columns and pushes filters into the Parquet reader.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Declared schemas of the stored extracts and raw inputs, as Spark DDL.
SCHEMAS_DDL: dict[str, str] = {
    "product_categories": (
        "id BIGINT, parent_id BIGINT, name STRING, description STRING, is_active BOOLEAN, "
        "created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"
    ),
    "products": (
        "id BIGINT, category_id BIGINT, code STRING, name STRING, brand STRING, manufacturer STRING, "
        "description STRING, active_ingredient STRING, dosage STRING, package_size STRING, "
        "therapeutic_class STRING, ndc_number STRING, unit_price DECIMAL(10,2), "
        "suggested_retail_price DECIMAL(10,2), cost_price DECIMAL(10,2), controlled_substance BOOLEAN, "
        "prescription_required BOOLEAN, expiry_monitoring BOOLEAN, is_active BOOLEAN, is_available BOOLEAN, "
        "approval_date TIMESTAMP_NTZ, created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"
    ),
    "pharmacies": (
        "id BIGINT, name STRING, code STRING, email STRING, phone STRING, address_line1 STRING, "
        "address_line2 STRING, city STRING, state STRING, zip_code STRING, country STRING, "
        "pharmacy_type STRING, customer_type STRING, chain_name STRING, license_number STRING, "
        "credit_limit DECIMAL(12,2), annual_volume DECIMAL(12,2), average_order_value DECIMAL(10,2), "
        "market_segment STRING, territory STRING, notes STRING, is_active BOOLEAN, is_verified BOOLEAN, "
        "last_order_date TIMESTAMP_NTZ, created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"
    ),
    "users": (
        "id BIGINT, email STRING, username STRING, first_name STRING, last_name STRING, phone STRING, "
        "department STRING, role STRING, manager_id BIGINT, is_active BOOLEAN, is_verified BOOLEAN, "
        "created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ, last_login TIMESTAMP_NTZ"
    ),
    "product_quotas": (
        "product_id BIGINT, quota_month DATE, target_quantity INT, set_by BIGINT, set_at TIMESTAMP_NTZ"
    ),
    "competitor_revenue": (
        "period DATE, category STRING, region STRING, competitor STRING, revenue DECIMAL(15,2), "
        "reported_at TIMESTAMP_NTZ"
    ),
    "sale_records": (
        "id BIGINT, product_id BIGINT, pharmacy_id BIGINT, sales_rep_id BIGINT, quantity INT, "
        "unit_price DECIMAL(10,2), total_price DECIMAL(10,2), discount_amount DECIMAL(10,2), "
        "tax_amount DECIMAL(10,2), final_amount DECIMAL(10,2), payment_method STRING, status STRING, "
        "sale_date TIMESTAMP_NTZ, delivery_date TIMESTAMP_NTZ, order_number STRING, invoice_number STRING, "
        "po_number STRING, campaign_id STRING, promotion_code STRING, referral_source STRING, "
        "territory STRING, region STRING, market_segment STRING, notes STRING, internal_notes STRING, "
        "created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ, is_active BOOLEAN"
    ),
    "sale_submissions": (
        "seq BIGINT, received_at TIMESTAMP_NTZ, submitted_by BIGINT, product_id BIGINT, pharmacy_id BIGINT, "
        "sales_rep_id BIGINT, quantity INT, unit_price DECIMAL(10,2), discount_amount DECIMAL(10,2), "
        "tax_amount DECIMAL(10,2), payment_method STRING, status STRING, sale_date TIMESTAMP_NTZ, "
        "delivery_date TIMESTAMP_NTZ, order_number STRING, po_number STRING, campaign_id STRING, "
        "promotion_code STRING, territory STRING, region STRING, notes STRING"
    ),
    "sale_patches": (
        "patch_id BIGINT, sale_id BIGINT, patched_by BIGINT, patched_at TIMESTAMP_NTZ, "
        "set_fields ARRAY<STRING>, quantity INT, unit_price DECIMAL(10,2), discount_amount DECIMAL(10,2), "
        "tax_amount DECIMAL(10,2), payment_method STRING, status STRING, delivery_date TIMESTAMP_NTZ, "
        "po_number STRING, notes STRING"
    ),
    "entity_requests": (
        "request_id BIGINT, entity STRING, action STRING, target_id BIGINT, body STRING, "
        "requested_by BIGINT, requested_at TIMESTAMP_NTZ"
    ),
    "login_attempts": (
        "attempt_id BIGINT, handle STRING, succeeded BOOLEAN, attempted_at TIMESTAMP_NTZ, "
        "client_ip STRING, user_agent STRING"
    ),
    "report_generations": (
        "id BIGINT, generated_by_user_id BIGINT, report_name STRING, report_type STRING, "
        "format_type STRING, status STRING, date_range_start DATE, date_range_end DATE, "
        "filters_applied STRING, file_path STRING, file_size BIGINT, total_records BIGINT, "
        "generation_duration DOUBLE, download_count BIGINT, error_message STRING, "
        "generation_date TIMESTAMP_NTZ, created_at TIMESTAMP_NTZ, expires_at TIMESTAMP_NTZ"
    ),
}


def schema_of(name: str) -> StructType:
    """The declared StructType of a table."""
    return StructType.fromDDL(SCHEMAS_DDL[name])


def table_path(location: str, name: str) -> str:
    """Where a table lives under a location: one Parquet dataset per table."""
    return os.path.join(location, f"{name}.parquet")


def load_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Typed scan of one table; a type mismatch with the declared schema fails the read."""
    return spark.read.schema(schema_of(name)).parquet(table_path(location, name))


# Text columns holding enum member names, lower-cased when read from the operational database.
ENUM_COLUMNS = {
    "sale_records": ["payment_method", "status"],
    "pharmacies": ["pharmacy_type", "customer_type"],
    "users": ["role"],
    "report_generations": ["report_type", "format_type", "status"],
}


def scan_ranges(name: str, low: object, high: object, partitions: int) -> dict[str, str]:
    """JDBC options that split a scan into ranges of the table's first column, a number or a date.

    Without bounds (an empty table) the scan is left whole.
    """
    if low is None or high is None:
        return {}
    return {"partitionColumn": schema_of(name).fieldNames()[0], "lowerBound": str(low), "upperBound": str(high), "numPartitions": str(partitions)}


def load_table_jdbc(
    spark: SparkSession, url: str, name: str, properties: dict[str, str], partitions: int = 64
) -> DataFrame:
    """Typed parallel scan of one table of the operational database over JDBC.

    The read is split into `partitions` ranges of the table's first column between its current
    minimum and maximum (fetched with one small pushed-down query), so executors read in parallel.
    Columns are cast to the declared types and enum text is lower-cased.
    """
    schema = schema_of(name)
    key = schema.fieldNames()[0]
    low, high = spark.read.jdbc(url, f"(SELECT MIN({key}) AS low, MAX({key}) AS high FROM {name}) b", properties=properties).first()
    raw = spark.read.options(url=url, dbtable=name, **properties, **scan_ranges(name, low, high, partitions)).format("jdbc").load()
    enums = set(ENUM_COLUMNS.get(name, []))
    cols = []
    for field in schema.fields:
        c = F.col(field.name).cast(field.dataType)
        cols.append((F.lower(c) if field.name in enums else c).alias(field.name))
    return raw.select(*cols)


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Persist a table as Parquet, optionally partitioned (the fact table by sale month)."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


class Tables:
    """The bundle of tables at one location, each scanned lazily on first use.

    A bundle may stand wherever a job that only reads takes a location. That lets callers substitute
    an updated version of one table (see `rxstar.plans.current`) without rewriting it.
    """

    def __init__(self, spark: SparkSession, location: str | Tables | None = None, **frames: DataFrame):
        if isinstance(location, Tables):
            location, frames = location.location, location._frames | frames
        self.spark = spark
        self.location = location
        self._frames: dict[str, DataFrame] = dict(frames)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS_DDL:
            raise AttributeError(name)
        if name not in self._frames:
            if self.location is None:
                raise AttributeError(f"table {name} was not supplied")
            self._frames[name] = load_table(self.spark, self.location, name)
        return self._frames[name]

    def replace(self, **frames: DataFrame) -> "Tables":
        """A new bundle with some tables swapped for other DataFrames."""
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.location, **merged)


def shared_root(spark: SparkSession) -> str:
    """The cluster-shared folder for written tables: the session's checkpoint directory.

    On a cluster `spark.checkpoint.dir` must name shared storage. Only a local-mode
    session without that setting (a test) gets a folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder for job outputs")
        root = tempfile.mkdtemp(prefix="rxstar-")
        spark.sparkContext.setCheckpointDir(root)
    return root


def output_path(spark: SparkSession, *parts: str) -> str:
    """A path for a job's written tables under the shared folder."""
    return os.path.join(shared_root(spark), "rxstar", *parts)


# Layout version of job outputs; a change of layout starts new output folders.
OUTPUT_LAYOUT = "4"


def job_output_path(spark: SparkSession, job: str, location: str) -> str:
    """The output folder of a job run over the tables at `location`.

    Keyed by the input location (and the output layout), so reruns over the same input find
    their own earlier output (appends stay idempotent, streams resume) and different inputs
    never mix.
    """
    where = location if "://" in location else os.path.abspath(location)
    key = hashlib.sha1(f"{OUTPUT_LAYOUT}:{where}".encode()).hexdigest()[:16]
    return output_path(spark, job, key)