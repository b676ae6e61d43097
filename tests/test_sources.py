"""Typed scans: the declared schema is enforced when a table is read."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from rxstar.sources.tables import SCHEMAS_DDL, job_output_path, load_table, scan_ranges, schema_of


def test_every_table_has_a_declared_schema(spark):
    for name in SCHEMAS_DDL:
        assert schema_of(name).fieldNames()[0] in ("id", "product_id", "period", "seq", "patch_id", "request_id", "attempt_id")


def test_type_mismatch_fails_the_read(spark, scratch_dir):
    # A made-up sales extract whose quantity column holds text instead of integers.
    bad = spark.createDataFrame([(1, "three")], "id bigint, quantity string")
    bad.write.parquet(os.path.join(scratch_dir, "sale_records.parquet"))
    with pytest.raises(Exception):
        load_table(spark, scratch_dir, "sale_records").select("id", "quantity").collect()


def test_matching_types_read_with_missing_columns_as_null(spark, scratch_dir):
    ok = spark.createDataFrame([(1, 3)], "id bigint, quantity int")
    ok.write.parquet(os.path.join(scratch_dir, "sale_records.parquet"))
    row = load_table(spark, scratch_dir, "sale_records").first()
    assert (row.id, row.quantity, row.final_amount) == (1, 3, None)


def test_outputs_are_keyed_by_input_location(spark):
    a = job_output_path(spark, "job", "/data/one")
    b = job_output_path(spark, "job", "/data/two")
    assert a != b and a == job_output_path(spark, "job", "/data/one")
    assert job_output_path(spark, "job", "s3a://bucket/data") != job_output_path(spark, "job", "s3a://bucket/other")


def test_database_scans_are_split_by_a_number_or_a_date():
    for name in SCHEMAS_DDL:
        column = scan_ranges(name, 1, 9, 4)["partitionColumn"]
        assert schema_of(name)[column].dataType.typeName() in ("long", "date"), name
    assert scan_ranges("product_quotas", 3, 900, 64) == {"partitionColumn": "product_id", "lowerBound": "3", "upperBound": "900", "numPartitions": "64"}
    assert scan_ranges("competitor_revenue", dt.date(2023, 1, 1), dt.date(2025, 6, 1), 8)["lowerBound"] == "2023-01-01"
    assert scan_ranges("products", None, None, 8) == {}
