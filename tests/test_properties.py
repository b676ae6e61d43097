"""Properties over generated inputs: numbering, pricing and period totals."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rxstar.functions.frames import with_positions
from rxstar.operators import performance
from tests.frames import table

SLOW = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(keys=st.lists(st.integers(min_value=-5, max_value=5), min_size=0, max_size=60), parts=st.integers(1, 7))
def test_positions_number_every_row_once_in_order(spark, keys, parts):
    df = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "id bigint, k int").repartition(parts)
    rows = with_positions(df, ["k", "id"]).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, len(keys) + 1))
    assert [(r.k, r.id) for r in rows] == sorted((k, i) for i, k in enumerate(keys))


money = st.decimals(min_value=Decimal("-99999999.99"), max_value=Decimal("99999999.99"), places=2)


@SLOW
@given(days=st.lists(st.integers(0, 700), min_size=0, max_size=40), period=st.sampled_from(["daily", "weekly", "monthly", "quarterly"]))
def test_period_buckets_sum_to_the_range(spark, days, period):
    # Made-up sales spread over two years.
    base = dt.datetime(2023, 7, 1, 12)
    sales = table(spark, "sale_records", [
        {"id": i, "product_id": 1, "pharmacy_id": 1, "quantity": 1 + i % 3, "unit_price": Decimal("1.00"),
         "total_price": Decimal("1.00"), "final_amount": Decimal(i) + Decimal("0.25"), "sale_date": base + dt.timedelta(days=n)}
        for i, n in enumerate(days)
    ])
    start, end = dt.date(2023, 9, 1), dt.date(2025, 3, 31)
    buckets = performance.sales_by_period(sales, period, start, end).collect()
    in_range = [i for i, n in enumerate(days) if dt.datetime(2023, 9, 1) <= base + dt.timedelta(days=n) <= dt.datetime(2025, 3, 31)]
    assert sum(r.orders for r in buckets) == len(in_range)
    assert sum((r.revenue for r in buckets), Decimal(0)) == sum((Decimal(i) + Decimal("0.25") for i in in_range), Decimal(0))
