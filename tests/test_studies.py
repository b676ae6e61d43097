"""Studies of sales against row-by-row versions, with sales and requests made up for the tests."""

from __future__ import annotations

import json
import os
import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from rxstar.operators import outliers, studies
from rxstar.sources.tables import Tables
from tests.frames import d, table, ts


@pytest.mark.parametrize("width", [0, 1.5, 3])
def test_unusual_sales_equal_exact_quartiles(spark, width):
    rng = random.Random(7)
    rows = [{"id": k, "product_id": 1 if k % 3 else k % 20, "quantity": int(rng.expovariate(0.1)), "unit_price": d(str(rng.choice([1, 2, 2.5, 2.51, 9.99, 50])))} for k in range(600)]
    rows += [{"id": 900 + k, "product_id": 99, "quantity": q, "unit_price": d("1.00")} for k, q in enumerate([0, 4, 4, 8, 20, -12])]  # on a limit
    expected = {}
    for product in {r["product_id"] for r in rows}:
        own = [r for r in rows if r["product_id"] == product]
        for measure, column in (("price", "unit_price"), ("quantity", "quantity")):
            values = sorted(Fraction(r[column]) for r in own)

            def quartile(k):
                place = Fraction((len(values) - 1) * k, 4)
                low = int(place)
                return values[low] + (place - low) * (values[min(low + 1, len(values) - 1)] - values[low])

            far = Fraction(width) * (quartile(3) - quartile(1))
            for r in own:
                if r[column] > quartile(3) + far:
                    expected.setdefault(r["id"], []).append(f"{measure}_high")
                if r[column] < quartile(1) - far:
                    expected.setdefault(r["id"], []).append(f"{measure}_low")
    got = {r.id: r.reasons for r in outliers.flag_unusual_sales(table(spark, "sale_records", rows), width).collect()}
    assert got == {k: sorted(v) for k, v in expected.items()} and got


def test_campaigns_without_a_baseline(spark):
    sale = {"final_amount": d("1.00"), "pharmacy_id": 1}
    sales = table(spark, "sale_records", [
        {**sale, "id": 1, "product_id": 1, "quantity": 2}, {**sale, "id": 2, "product_id": 1, "quantity": 4, "campaign_id": " "},
        {**sale, "id": 3, "product_id": 1, "quantity": 6, "campaign_id": " Spring"}, {**sale, "id": 4, "product_id": 2, "quantity": 5, "campaign_id": "SPRING "},
        {**sale, "id": 5, "product_id": 2, "quantity": 5, "campaign_id": "new", "discount_amount": d("0.50")},
    ])
    got = {r.campaign: tuple(r)[1:] for r in studies.campaign_uplift(sales).collect()}
    assert got == {"spring": (2, Decimal(2), Decimal(0), 1, 11, 6, 3.0, 100.0), "new": (1, Decimal(1), d("0.50"), 1, 5, 0, 0.0, None)}


def test_retention_counts_every_sale_once(spark, data_root):
    sales = Tables(spark, os.path.join(data_root, "odd")).sale_records
    rows = studies.pharmacy_retention(sales).collect()
    assert all(r.retention == 100 for r in rows if r.months_since == 0)
    assert sum(r.revenue for r in rows) == sales.filter("is_active and sale_date is not null").agg(F.sum("final_amount")).first()[0]
    assert studies.pharmacy_retention(sales.limit(0)).collect() == []


def test_effects_add_up_and_round_away_from_zero(spark):
    sold = [(1, "2024-02-01", 3, "10.00"), (1, "2025-02-01", 2, "7.00"), (2, "2025-02-01", 1, "5.00"), (3, "2024-02-01", 8, "0.04"), (3, "2025-02-01", 1, "0.00")]
    sales = table(spark, "sale_records", [{"id": k, "product_id": p, "sale_date": ts(at), "quantity": q, "final_amount": d(a)} for k, (p, at, q, a) in enumerate(sold)])
    got = {r.product_id: (r.volume_effect, r.price_effect) for r in studies.explain_revenue_change(sales, ("2025-01-01", "2025-06-30"), ("2024-01-01", "2024-06-30")).collect()}
    # 7 - 2 * 10 / 3 = 0.333; 0 - 1 * 0.04 / 8 = -0.005, half a cent.
    assert got == {1: (d("-3.33"), d("0.33")), 2: (d("5.00"), d("0.00")), 3: (d("-0.03"), d("-0.01"))}
