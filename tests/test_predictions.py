"""Predictions beat a plain guess on what really happened, and never read it."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from rxstar.operators import predictions
from rxstar.sources.tables import Tables
from tests.frames import d, table, ts

CUTOFF = dt.date(2025, 1, 1)


@pytest.fixture(scope="module")
def tables(spark, data_root) -> Tables:
    return Tables(spark, os.path.join(data_root, "sf0.01"))


@pytest.fixture(scope="module")
def sold(tables) -> dict[str, list]:
    rows = tables.sale_records.filter("is_active").select("pharmacy_id", "product_id", "sale_date").collect()
    return {"before": [r for r in rows if r.sale_date and r.sale_date.date() < CUTOFF], "after": [r for r in rows if r.sale_date and r.sale_date.date() >= CUTOFF]}


def with_other_future(sales, known):
    """The sales with half of those that are not yet `known` gone and the rest at other amounts."""
    kept = sales.filter(known | (F.col("id") % 2 == 0))
    return kept.withColumn("final_amount", F.when(known, F.col("final_amount")).otherwise(d("1.00")))


def test_churn_beats_the_mean_outcome(tables, sold):
    got = {r.pharmacy_id: r.churn_probability for r in predictions.predict_churn(tables.sale_records, CUTOFF).collect()}
    year = dt.timedelta(days=365)
    assert got.keys() == {r.pharmacy_id for r in sold["before"] if r.sale_date >= dt.datetime(2025, 1, 1) - year}
    came = {r.pharmacy_id for r in sold["after"] if r.sale_date < dt.datetime(2025, 4, 1)}
    outcome = {p: float(p not in came) for p in got}
    mean = sum(outcome.values()) / len(outcome)
    assert all(0 <= p <= 1 for p in got.values())
    assert sum((got[p] - outcome[p]) ** 2 for p in got) < 0.95 * sum((mean - o) ** 2 for o in outcome.values())


def test_churn_does_not_read_later_sales(tables):
    other = with_other_future(tables.sale_records, F.coalesce(F.col("sale_date") < F.lit(CUTOFF), F.lit(False)))
    known, blind = (dict(map(tuple, predictions.predict_churn(sales, CUTOFF).collect())) for sales in (tables.sale_records, other))
    assert known == pytest.approx(blind)


def test_churn_with_one_outcome_or_no_sales(spark):
    sale = {"pharmacy_id": 1, "product_id": 1, "quantity": 1, "final_amount": d("5.00")}
    steady = table(spark, "sale_records", [{**sale, "id": k, "sale_date": ts("2023-01-01") + dt.timedelta(days=20 * k)} for k in range(36)])
    assert [tuple(r) for r in predictions.predict_churn(steady, CUTOFF).collect()] == [(1, 0.0)]
    assert predictions.predict_churn(table(spark, "sale_records", []), CUTOFF).collect() == []


def test_recommendations_hit_nearly_as_often_as_the_most_popular(tables, sold):
    got = predictions.recommend_products(tables.sale_records, tables.products, tables.pharmacies, CUTOFF, 10).collect()
    bought = {(r.pharmacy_id, r.product_id) for r in sold["before"]}
    later = {(r.pharmacy_id, r.product_id) for r in sold["after"]}
    offered = {r.id for r in tables.products.filter("is_active and is_available").collect()}
    buyers = {r.id for r in tables.pharmacies.filter("is_active").collect()} & {p for p, _ in bought}
    popularity = {}
    for _, product in bought:
        popularity[product] = popularity.get(product, 0) + 1
    order = sorted(offered, key=lambda p: (-popularity.get(p, 0), p))
    rival = 0
    lists = {p: [] for p in buyers}
    for r in sorted(got, key=lambda r: r["rank"]):
        lists[r.pharmacy_id].append(r.product_id)
        assert r["rank"] == len(lists[r.pharmacy_id])
    for pharmacy, mine in lists.items():
        candidates = [p for p in order if (pharmacy, p) not in bought]
        assert len(mine) == len(set(mine)) == min(10, len(candidates)) and set(mine) <= set(candidates)
        rival += sum((pharmacy, p) in later for p in candidates[:10])
    assert rival >= 100 and sum((r.pharmacy_id, r.product_id) in later for r in got) >= 0.8 * rival


def test_few_candidates_are_all_recommended(spark):
    products = table(spark, "products", [{"id": k, "is_available": k != 4} for k in range(1, 5)])
    pharmacies = table(spark, "pharmacies", [{"id": 1}, {"id": 2}, {"id": 3, "is_active": False}])
    sales = table(spark, "sale_records", [{"id": k, "pharmacy_id": p, "product_id": q, "sale_date": ts("2024-05-01")} for k, (p, q) in enumerate([(1, 1), (1, 1), (3, 2), (2, 9)])])
    got = {(r.pharmacy_id, r["rank"]): r.product_id for r in predictions.recommend_products(sales, products, pharmacies, CUTOFF).collect()}
    assert set(got) == {(1, 1), (1, 2), (2, 1), (2, 2), (2, 3)} and {got[1, 1], got[1, 2]} == {2, 3}


def test_final_revenue_is_estimated_from_what_was_known(tables):
    rows = tables.sale_records.filter("is_active and sale_date is not null and created_at is not null").select("sale_date", "created_at", "final_amount").collect()
    got = predictions.estimate_final_revenue(tables.sale_records, CUTOFF).collect()
    assert [r.month for r in sorted(got)] == [dt.date(2024, m, 1) for m in range(7, 13)]
    recorded_error = estimated_error = 0
    for r in got:
        month = [s for s in rows if s.sale_date.date().replace(day=1) == r.month]
        final = sum(s.final_amount for s in month)
        assert r.recorded_revenue == sum(s.final_amount for s in month if s.created_at.date() < CUTOFF)
        recorded_error += abs(float(final - r.recorded_revenue))
        estimated_error += abs(float(final) - r.estimated_revenue)
    assert estimated_error <= 0.7 * recorded_error
    other = with_other_future(tables.sale_records, F.coalesce(F.col("created_at") < F.lit(CUTOFF), F.lit(False)))
    assert sorted(predictions.estimate_final_revenue(other, CUTOFF).collect()) == sorted(got)
    assert [(r.recorded_revenue, r.estimated_revenue) for r in predictions.estimate_final_revenue(tables.sale_records.limit(0), CUTOFF).collect()] == [(0, 0.0)] * 6
