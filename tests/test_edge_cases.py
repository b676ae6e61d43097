"""A six-sale fixture whose expected answers follow from the operator definitions by hand.

Products 1 to 4 cost 1.80, 6.20, 8.50 and nothing; products 3 and 4 share a name; sale 6
is soft-deleted, leaving February without active sales.
"""

from __future__ import annotations

import datetime as dt

import pytest

from rxstar.operators import dashboard, performance, trends
from tests.frames import d, table, ts

START, END = dt.date(2024, 1, 1), dt.date(2024, 3, 31)


@pytest.fixture(scope="module")
def fixture(spark):
    def sale(i, p, f, r, q, price, disc, tax, final, when, status, active=True):
        return {
        "id": i, "product_id": p, "pharmacy_id": f, "sales_rep_id": r, "quantity": q, "unit_price": d(price),
        "total_price": d(price) * q, "discount_amount": d(disc), "tax_amount": d(tax), "final_amount": d(final),
        "sale_date": ts(when), "status": status, "is_active": active, "created_at": ts(when),
        }

    sales = table(spark, "sale_records", [
        sale(1, 3, 1, 3, 10, "15.99", "1.50", "1.44", "159.84", "2024-01-15 10:00", "pending"),
        sale(2, 1, 1, 3, 40, "2.50", "0", "0", "100.00", "2024-01-21 23:00", "cancelled"),
        sale(3, 2, 2, None, 20, "8.75", "0", "0", "175.00", "2024-03-01 00:00", "delivered"),
        sale(4, 4, 2, 1, 2, "10.00", "0", "0", "20.00", "2024-03-31 00:00", "delivered"),
        sale(5, 1, 2, 3, 4, "2.50", "12.00", "0", "-2.00", "2024-03-31 09:00", "returned"),
        sale(6, 2, 1, 3, 100, "8.75", "0", "0", "875.00", "2024-02-10 12:00", "confirmed", False),
    ])
    products = table(spark, "products", [
        {"id": 1, "name": "Analgesic", "code": "P1", "cost_price": d("1.80"), "category_id": 1},
        {"id": 2, "name": "Antibiotic", "code": "P2", "cost_price": d("6.20"), "category_id": 1, "is_active": False},
        {"id": 3, "name": "Aspirin", "code": "P3", "cost_price": d("8.50"), "category_id": 1},
        {"id": 4, "name": "Aspirin", "code": "P4", "cost_price": None, "category_id": 1},
    ])
    pharmacies = table(spark, "pharmacies", [
        {"id": 1, "name": "Farmácia Um", "city": "São Paulo", "state": "SP"},
        {"id": 2, "name": "Farmácia Dois", "city": "São Paulo", "state": "SP"},
    ])
    return sales, products, pharmacies


def test_range_excludes_later_sales_on_end_day(fixture):
    sales, _, _ = fixture
    def ids(df):
        return sorted(r.id for r in df.collect())

    assert ids(performance.sales_in_range(sales, START, END)) == [1, 2, 3, 4]
    assert ids(performance.sales_in_range(sales, START, END, include_end_day=True)) == [1, 2, 3, 4, 5]


def test_monthly_buckets_skip_empty_months(fixture):
    sales, _, _ = fixture
    rows = performance.sales_by_period(sales, "monthly", START, END).orderBy("period_start").collect()
    assert [(r.period_start, r.revenue, r.quantity, r.orders) for r in rows] == [
        (dt.date(2024, 1, 1), d("259.84"), 50, 2),
        (dt.date(2024, 3, 1), d("195.00"), 22, 2),
    ]
    assert [round(r.average_order_value, 2) for r in rows] == [129.92, 97.5]


def test_weeks_start_on_monday(fixture):
    sales, _, _ = fixture
    rows = performance.sales_by_period(sales, "weekly", START, END).orderBy("period_start").collect()
    assert [r.period_start for r in rows] == [dt.date(2024, 1, 15), dt.date(2024, 2, 26), dt.date(2024, 3, 25)]


def test_summary_and_growth(fixture):
    sales, products, pharmacies = fixture
    s = performance.sales_summary(sales, products, pharmacies, None, "admin", START, END).first()
    assert (s.total_sales, s.total_revenue, s.total_quantity) == (4, d("454.84"), 72)
    assert s.average_order_value == pytest.approx(113.71)
    assert s.top_product == "Aspirin"
    g = performance.latest_period_growth(performance.sales_by_period(sales, "monthly", START, END)).first()
    assert g.growth_rate == pytest.approx(-24.9538, abs=1e-4)


def test_resampled_series_fills_gaps_and_trends(fixture):
    sales, _, _ = fixture
    revenue = trends.resample_sales(sales, "revenue", "monthly", END).orderBy("bucket_start")
    assert [r.value for r in revenue.collect()] == [d("259.84"), d("0.00"), d("195.00")]
    customers = trends.resample_sales(sales, "customers", "monthly", END).orderBy("bucket_start")
    assert [int(r.value) for r in customers.collect()] == [1, 0, 1]
    summary = trends.trend_summary(revenue).first()
    assert summary.slope == pytest.approx(-32.42)
    assert summary.direction == "decreasing"
    assert summary.strength == pytest.approx(0.2138, abs=1e-4)
    forecast = [r.forecasted_value for r in trends.trend_forecast(revenue, 3).orderBy("period").collect()]
    assert forecast == pytest.approx([162.58, 130.16, 97.74])


def test_period_comparison_and_alerts(fixture):
    sales, _, _ = fixture
    comparison = dashboard.period_comparison(sales, END, 45)
    c = comparison.first()
    assert c.revenue_growth == pytest.approx(-24.9538, abs=1e-4)
    assert c.orders_growth == 0.0
    alerts = [r.alert for r in dashboard.sales_alerts(comparison).collect()]
    assert alerts == [dashboard.REVENUE_ALERT]


def test_top_by_id_against_top_by_name(fixture):
    sales, products, pharmacies = fixture
    top = performance.top_products(sales, products, START, END, 1).first()
    assert (top.product_id, top.revenue) == (2, d("175.00"))
    best = performance.best_seller_by_name(sales, products, pharmacies, "product", None, "admin", START, END).first()
    assert (best.name, best.revenue) == ("Aspirin", d("179.84"))


def test_seasons_always_four_rows(fixture):
    sales, _, _ = fixture
    got = {r.season: r.units for r in dashboard.units_by_season(sales).collect()}
    assert got == {"Verão": 50, "Outono": 26, "Inverno": 0, "Primavera": 0}
    empty = sales.limit(0)
    assert dashboard.units_by_season(empty).count() == 4
    assert dashboard.units_by_month_of_year(empty).count() == 12
    assert dashboard.units_evolution(empty, END, "month").count() == 6
    assert dashboard.units_evolution(empty, END, "day").count() == 30


def test_empty_input_gives_one_row(fixture):
    sales, products, pharmacies = fixture
    empty = sales.limit(0)
    s = performance.sales_summary(empty, products, pharmacies, None, "admin", None, None, END).first()
    assert (s.total_sales, s.total_revenue, s.top_product, s.period_start) == (0, d("0.00"), None, END)
    g = performance.latest_period_growth(performance.sales_by_period(empty, "monthly", START, END)).first()
    assert (g.total_revenue, g.growth_rate) == (d("0.00"), None)
    assert trends.trend_summary(trends.resample_sales(empty)).first().n == 0
    assert trends.trend_forecast(trends.resample_sales(empty)).count() == 0
