"""The tables at a location as the writing jobs left them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxstar.operators.maintenance import current_sales
from rxstar.plans.refresh import version_log
from rxstar.sources.storage import read_if_exists
from rxstar.sources.tables import SCHEMAS_DDL, Tables, job_output_path, schema_of

# Which job writes which changes to the sales table, in its default output folder.
SALES_CHANGES = {
    "appended": ("ingest_sale_submissions", "sale_records_appended"),
    "changed": ("apply_sale_patches", "sale_records_changed"),
    "deleted": ("soft_delete_entities", "sale_records_deleted"),
}
# Sales that the stream accepted; it gives them the same ids as the batch job does.
STREAMED = ("stream_ingest_sales", "sale_records_appended")


def current_tables(spark: SparkSession, location: str) -> Tables:
    """The tables at `location` as jobs left them; pass the result to any reading job in place of the location.

    After `refresh_all_tables` or `refresh_sales_table` that is the version they published last.
    Before, it is the stored tables with the new, patched and deleted sales of single jobs merged in
    on read. Writing jobs judge their input against the stored tables, so they take the location.
    """
    stored = Tables(spark, location)
    version = version_log(spark, location).latest()
    if version:
        return stored.replace(**{name: spark.read.schema(schema_of(name)).parquet(path) for name, path in version.tables.items() if name in SCHEMAS_DDL})

    def written(job: str, table: str) -> DataFrame | None:
        return read_if_exists(spark, f"{job_output_path(spark, job, location)}/{table}")

    changes = {kind: written(*where) for kind, where in SALES_CHANGES.items()}
    streamed = written(*STREAMED)
    if streamed is not None:
        columns = stored.sale_records.columns
        batch = changes["appended"]
        changes["appended"] = streamed.select(*columns) if batch is None else batch.select(*columns).unionByName(
            streamed.select(*columns).join(batch.select("id"), "id", "left_anti"))
    return stored.replace(sale_records=current_sales(stored.sale_records, **changes))
