"""Sketch estimates stay within their stated error and the forecast beats repeating last month."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from rxstar.plans import insights


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_customers_within_bounds(spark, data_root, scale):
    location = os.path.join(data_root, scale)
    exact = dict(
        ((str(m), p), c)
        for m, p, c in duckdb.connect().execute(
            f"SELECT CAST(date_trunc('month', sale_date) AS DATE), product_id, COUNT(DISTINCT pharmacy_id) "
            f"FROM read_parquet('{location}/sale_records.parquet') WHERE is_active AND sale_date IS NOT NULL GROUP BY 1, 2"
        ).fetchall()
    )
    got = {(str(r.month), r.product_id): r.customers_estimate for r in insights.approx_distinct_customers(spark, location).collect()}
    assert set(got) == set(exact)
    for key, count in exact.items():
        if count <= 10:
            assert got[key] == count
        assert abs(got[key] - count) <= 0.05 * count


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quantile_ranks_within_tolerance(spark, data_root, scale):
    location = os.path.join(data_root, scale)
    amounts = {}
    for pid, amount in duckdb.connect().execute(
        f"SELECT product_id, final_amount FROM read_parquet('{location}/sale_records.parquet') WHERE is_active"
    ).fetchall():
        amounts.setdefault(pid, []).append(amount)
    got = insights.approx_order_value_quantiles(spark, location).collect()
    assert {r.product_id for r in got} == set(amounts)
    for r in got:
        values = sorted(amounts[r.product_id])
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= max(1, 0.01 * n)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_forecast_beats_last_month(spark, data_root, scale):
    location = os.path.join(data_root, scale)
    con = duckdb.connect()
    actual = {
        (p, str(m)): u
        for p, m, u in con.execute(
            f"SELECT product_id, CAST(date_trunc('month', sale_date) AS DATE), SUM(quantity) "
            f"FROM read_parquet('{location}/sale_records.parquet') WHERE is_active AND sale_date IS NOT NULL GROUP BY 1, 2"
        ).fetchall()
    }
    rows = insights.forecast_product_demand(spark, location).collect()
    assert rows and all(r.predicted_units >= 0 for r in rows)
    model = sum(abs(r.predicted_units - actual.get((r.product_id, str(r.month)), 0)) for r in rows)
    naive = sum(abs(actual.get((r.product_id, "2024-12-01"), 0) - actual.get((r.product_id, str(r.month)), 0)) for r in rows)
    assert model <= naive
