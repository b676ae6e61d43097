"""Building small typed tables for tests: rows name only the columns they care about."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from rxstar.sources.tables import schema_of


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """A DataFrame with the declared schema of `name`; unnamed columns are null."""
    schema = schema_of(name)
    defaults = {"is_active": True}
    full = [tuple(r.get(f.name, defaults.get(f.name)) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def d(x: str) -> Decimal:
    return Decimal(x)


def ts(x: str) -> dt.datetime:
    return dt.datetime.fromisoformat(x)
