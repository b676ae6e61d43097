"""Physical plans: no Python in the hot path, filters and columns pushed to the scan,
no unpartitioned window over sales, numbering without a single-task window."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import inspect
import os
from decimal import Decimal

import pytest

from rxstar.functions.frames import with_positions
from rxstar.operators import  metrics, performance
from rxstar.plans import analytics, ingestion, insights, upkeep, views
from rxstar.plans.current import SALES_CHANGES, current_tables
from rxstar.sources.tables import Tables, job_output_path
from tests.frames import table
from tests.oracle import assert_same_rows

READ_ONLY = [analytics, views, insights, ingestion]


def plan_text(df) -> str:
    """The formatted physical plan, as `explain("formatted")` prints it."""
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def read_only_jobs():
    for module in READ_ONLY:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_") and "output" not in inspect.signature(fn).parameters:
                yield pytest.param(fn, id=name)


@pytest.mark.parametrize("job", list(read_only_jobs()))
def test_no_python_evaluation(spark, data_root, job):
    text = plan_text(job(spark, os.path.join(data_root, "sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def test_date_filter_and_columns_reach_the_scan(spark, data_root):
    df = analytics.sales_in_range(spark, os.path.join(data_root, "sf0.001"), dt.date(2025, 1, 1), dt.date(2025, 3, 31))
    text = plan_text(df)
    assert "GreaterThanOrEqual(sale_date,2025-01-01T00:00)" in text
    assert "LessThanOrEqual(sale_date,2025-03-31T00:00)" in text
    assert "ReadSchema: struct<id:bigint,sale_date:timestamp_ntz,is_active:boolean>" in text
    assert "EqualTo(is_active,true)" in text


def test_aggregates_are_partial_before_the_shuffle(spark, data_root):
    text = plan_text(analytics.top_products(spark, os.path.join(data_root, "sf0.001")))
    assert "partial_sum" in text


def test_positions_are_dense_and_ordered(spark):
    df = spark.range(0, 5000, 1, 7).selectExpr("id", "(id * 7919) % 5000 AS k")
    numbered = with_positions(df, ["k", "id"])
    rows = numbered.orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, 5001))
    assert [r.k for r in rows] == sorted(r.k for r in rows)


def test_results_do_not_depend_on_partitioning(spark, data_root):
    location = os.path.join(data_root, "sf0.01")
    t = Tables(spark, location)
    few = performance.sales_by_period(t.sale_records.coalesce(1), "monthly", None, None).collect()
    many = performance.sales_by_period(t.sale_records.repartition(37), "monthly", None, None).collect()
    assert sorted(few) == sorted(many)


def test_period_buckets_sum_to_range_totals(spark, data_root):
    location = os.path.join(data_root, "sf0.01")
    by_period = analytics.sales_by_period(spark, location).collect()
    total = analytics.latest_period_growth(spark, location).first().total_revenue
    assert sum(r.revenue for r in by_period) == total
    seasons = sum(r.units for r in analytics.units_by_season(spark, location).collect())
    months = sum(r.units for r in analytics.units_by_month_of_year(spark, location).collect())
    assert seasons == months


def test_every_submission_is_accepted_or_rejected(spark, data_root, scratch_dir):
    location = os.path.join(data_root, "odd")
    result = ingestion.ingest_sale_submissions(spark, location, output=scratch_dir)
    distinct = Tables(spark, location).sale_submissions.select("seq").distinct().count()
    assert result.count() == distinct
    accepted = result.filter("accepted").count()
    ingestion.ingest_sale_submissions(spark, location, output=scratch_dir)
    appended = spark.read.parquet(os.path.join(scratch_dir, "sale_records_appended"))
    quarantine = spark.read.parquet(os.path.join(scratch_dir, "quarantine"))
    assert appended.count() == accepted
    assert appended.count() + quarantine.count() == distinct


def test_compaction_is_partitioned_and_replaced_on_rerun(spark, data_root, scratch_dir):
    location = os.path.join(data_root, "sf0.001")
    first = upkeep.compact_sale_records(spark, location, output=scratch_dir).count()
    second = upkeep.compact_sale_records(spark, location, output=scratch_dir).count()
    assert first == second == Tables(spark, location).sale_records.count()
    assert any(name.startswith("sale_month=") for name in os.listdir(scratch_dir))
    pruned = spark.read.parquet(scratch_dir).filter("sale_month = DATE'2024-01-01'")
    assert "PartitionFilters: [isnotnull(sale_month" in plan_text(pruned)


def test_month_partitions_are_pruned_on_compacted_sales(spark, data_root, scratch_dir):
    location = os.path.join(data_root, "sf0.001")
    upkeep.compact_sale_records(spark, location, output=scratch_dir)
    compacted = spark.read.parquet(scratch_dir)
    rows = performance.sales_in_range(compacted, dt.date(2025, 1, 10), dt.date(2025, 3, 5))
    text = plan_text(rows)
    assert "PartitionFilters: [isnotnull(sale_month" in text and "2025-01-01" in text and "2025-03-01" in text
    plain = performance.sales_in_range(Tables(spark, location).sale_records, dt.date(2025, 1, 10), dt.date(2025, 3, 5))
    assert sorted(r.id for r in rows.collect()) == sorted(r.id for r in plain.collect())


def test_jobs_read_sales_as_earlier_jobs_left_them(spark, scratch_dir):
    # Made-up sales: the first is patched and the second deleted; the third is new.
    sale = {"product_id": 1, "pharmacy_id": 1, "quantity": 1, "sale_date": dt.datetime(2025, 5, 2)}
    stored = table(spark, "sale_records", [{**sale, "id": k, "final_amount": Decimal(10 * k)} for k in (1, 2)])
    stored.write.parquet(f"{scratch_dir}/sale_records.parquet")
    assert analytics.sales_by_period(spark, current_tables(spark, scratch_dir)).first().revenue == 30
    written = {
        "appended": table(spark, "sale_records", [{**sale, "id": 3, "final_amount": Decimal(500)}]),
        "changed": table(spark, "sale_records", [{**sale, "id": 1, "final_amount": Decimal(4000)}]),
        "deleted": spark.createDataFrame([(2, dt.datetime(2025, 6, 1))], "id bigint, deleted_at timestamp_ntz"),
    }
    for kind, (job, name) in SALES_CHANGES.items():
        written[kind].write.parquet(f"{job_output_path(spark, job, scratch_dir)}/{name}")
    row = analytics.sales_by_period(spark, current_tables(spark, scratch_dir)).first()
    assert (row.revenue, row.orders) == (4500, 2)
    assert analytics.sales_by_period(spark, scratch_dir).first().revenue == 30


def test_composite_answers_read_sales_once(spark, data_root):
    location = os.path.join(data_root, "sf0.001")
    # All sums come from one aggregation that is stored before the plan is built; only recent sales are read again.
    assert plan_text(analytics.sales_performance(spark, location)).count("final_amount") == 0
    summary = plan_text(analytics.dashboard_summary(spark, location))
    assert len([line for line in summary.splitlines() if line.startswith("ReadSchema") and "final_amount" in line]) == 1


def test_recommended_settings_scale_with_input():
    from rxstar.sources.session import recommended_conf

    small = recommended_conf(10 * 1024**2, 8)
    large = recommended_conf(100 * 1024**4, 8000)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert int(large["spark.sql.shuffle.partitions"]) == 409600
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_all_dimension_metrics_equal_the_single_dimension_ones(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "odd"))
    together = metrics.sales_metrics_all_dimensions(t.sale_records, t.products, t.product_categories, "quarterly")
    for dimension in metrics.DIMENSIONS:
        alone = metrics.sales_metrics(t.sale_records, t.products, t.product_categories, "quarterly", dimension).collect()
        mine = together.filter(together.dimension == dimension).drop("dimension").collect()
        assert_same_rows(mine, alone)


def test_copies_per_dimension_are_dealt_over_tasks_before_they_are_summed(spark, data_root):
    tree = plan_text(insights.sales_metrics_all_dimensions(spark, os.path.join(data_root, "sf0.001"))).split("\n\n")[0].splitlines()
    copied = next(i for i, line in enumerate(tree) if "Expand" in line or "Generate" in line)
    above = next(line for line in reversed(tree[:copied]) if "Exchange" in line or "Aggregate" in line)
    assert "Exchange" in above


def test_jobs_look_back_from_a_given_date(spark, data_root):
    location = os.path.join(data_root, "sf0.01")
    sales = Tables(spark, location).sale_records
    for as_of in (dt.date(2024, 3, 31), dt.date(2025, 1, 31)):
        row = analytics.period_comparison(spark, location, as_of=as_of).first()
        recent = sales.filter("is_active").filter(f"sale_date >= date'{as_of}' - interval 30 days and sale_date <= date'{as_of}'")
        assert row.current_orders == recent.count() > 0
