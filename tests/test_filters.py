"""Each filter of the listings and searches, on made-up rows where removing it would change the answer."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from rxstar.operators import catalog, performance
from tests.frames import table

SALES = [
    {"id": 1, "product_id": 0, "pharmacy_id": 3, "sales_rep_id": 7, "status": "PENDING", "sale_date": dt.datetime(2025, 1, 5)},
    {"id": 2, "product_id": 2, "pharmacy_id": 0, "sales_rep_id": 8, "status": "shipped", "sale_date": dt.datetime(2025, 2, 5)},
    {"id": 3, "product_id": 2, "pharmacy_id": 3, "sales_rep_id": None, "status": None, "sale_date": dt.datetime(2025, 3, 5)},
    {"id": 4, "product_id": 0, "pharmacy_id": 0, "sales_rep_id": 7, "status": "PENDING", "sale_date": dt.datetime(2025, 1, 5), "is_active": False},
]


@pytest.mark.parametrize("options,ids", [
    ({"search": "ASPI"}, {1}),
    ({"search": "50%"}, {1, 2}),
    ({"search": "c-2"}, {2}),
    ({"category_id": 0}, {2}),
    ({"available": None}, {1, 2, 3}),
])
def test_product_search_filters(spark, options, ids):
    rows = [
        {"id": 1, "name": "Aspirin 50% gel", "code": "C-1", "category_id": 4, "is_available": True},
        {"id": 2, "name": "Cream 500", "code": "C-2", "category_id": 0, "is_available": True},
        {"id": 3, "name": "Drops", "code": "C-3", "category_id": 4, "is_available": False},
        {"id": 4, "name": "Aspirin 50", "code": "C-2", "category_id": 0, "is_available": True, "is_active": False},
    ]
    found = catalog.search_products(table(spark, "products", rows), **options).collect()
    assert {r.id for r in found} == ids


@pytest.mark.parametrize("options,ids", [
    ({}, {1, 2, 3}),
    ({"search": "lake"}, {1, 2}),
    ({"search": "p-3"}, {3}),
    ({"search": "a_b"}, {3}),
    ({"pharmacy_type": "Hospital"}, {2}),
    ({"customer_type": "PREMIUM"}, {1}),
    ({"state": "t_"}, {1, 3}),
])
def test_pharmacy_search_filters(spark, options, ids):
    rows = [
        {"id": 1, "name": "Lakeside", "code": "P-1", "city": "Austin", "state": "TX", "pharmacy_type": "retail", "customer_type": "premium"},
        {"id": 2, "name": "Corner", "code": "P-2", "city": "Salt Lake City", "pharmacy_type": "HOSPITAL", "customer_type": "standard"},
        {"id": 3, "name": "Hill", "code": "P-3", "city": "Memphis", "state": "TN", "chain_name": "AxB", "pharmacy_type": "retail"},
        {"id": 4, "name": "Lakeside", "code": "P-3", "state": "TX", "pharmacy_type": "hospital", "customer_type": "premium", "is_active": False},
    ]
    assert {r.id for r in catalog.search_pharmacies(table(spark, "pharmacies", rows), **options).collect()} == ids


PRODUCTS = [{"id": 0, "category_id": 5}, {"id": 2, "category_id": 0}]
AMOUNTS = [
    {"id": 1, "product_id": 0, "pharmacy_id": 3, "payment_method": " CASH", "territory": "North ", "region": "East", "final_amount": Decimal("10.00")},
    {"id": 2, "product_id": 2, "pharmacy_id": 0, "payment_method": "check", "territory": "south", "region": "west", "final_amount": Decimal("20.00")},
    {"id": 3, "product_id": 2, "pharmacy_id": 3, "final_amount": Decimal("30.00")},
    {"id": 4, "product_id": 2, "pharmacy_id": 3, "final_amount": Decimal("20.00"), "is_active": False},
]
AMOUNTS = [{"sale_date": dt.datetime(2025, row["id"], 5), **row} for row in AMOUNTS]


@pytest.mark.parametrize("options,revenue", [
    ({}, {"Creams": 50, "Drops": 10}),
    ({"category": "cre"}, {"Creams": 50}),
    ({"region": "EAS"}, {"Drops": 10}),
    ({"start": dt.date(2025, 3, 1)}, {"Creams": 30}),
])
def test_category_revenue_filters(spark, options, revenue):
    categories = table(spark, "product_categories", [{"id": 0, "name": "Creams"}, {"id": 5, "name": "Drops"}])
    options = {"start": dt.date(2025, 1, 1), "end": dt.date(2025, 6, 30), **options}
    rows = performance.category_revenue(table(spark, "sale_records", AMOUNTS), table(spark, "products", PRODUCTS), categories, **options)
    assert {r.category: r.revenue for r in rows.collect()} == revenue


def test_lookups_by_id_respect_the_viewer(spark):
    keys = spark.createDataFrame([("sale", k) for k in (1, 2, 3, 4, 9)] + [("product", 1), ("category", 1)], "entity string, id bigint")
    sales = table(spark, "sale_records", SALES)
    every = catalog.lookup_by_id(keys, {"sale": catalog.rows_by_id(keys, "sale", sales)}).collect()
    assert {(r.entity, r.id) for r in every if r.found} == {("sale", 1), ("sale", 2), ("sale", 3)} and len(every) == 6
    assert [r.id for r in catalog.rows_by_id(keys, "sale", sales, 7, "sales_rep").collect()] == [1]
