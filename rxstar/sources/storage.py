"""Reading back and appending to tables written by jobs, idempotently."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def read_if_exists(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet table at `path`, or None when nothing has been written there yet."""
    try:
        reader = spark.read.schema(schema) if schema else spark.read
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def append_new(spark: SparkSession, rows: DataFrame, path: str, key: str) -> None:
    """Append the rows whose `key` is not yet in the table at `path`, so a rerun adds nothing."""
    existing = read_if_exists(spark, path)
    if existing is not None:
        rows = rows.join(existing.select(key), key, "left_anti")
    rows.write.mode("append").parquet(path)
