"""One-row answers that bundle several operators over the same tables.

Each part is an aggregate (bounded by the number of periods, the top-k size or the
months of a window) and is packed into an ordered array with a global aggregate, so no
list is assembled on the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxstar.functions.frames import combine_single_rows
from rxstar.operators import dashboard as dash
from rxstar.operators import performance as perf


def packed(df: DataFrame, order_key: str, fields: list[str], alias: str) -> DataFrame:
    """One row with `alias` = the rows of `df` as structs of `fields`, ordered by `order_key`.

    Sorting structs whose first field is the order key orders the array; an empty input
    gives an empty array.
    """
    keyed = F.struct(F.col(order_key).alias("k"), F.struct(*fields).alias("v"))
    return df.agg(F.transform(F.sort_array(F.collect_list(keyed)), lambda e: e["v"]).alias(alias))


def sales_performance(
    sales: DataFrame,
    products: DataFrame,
    pharmacies: DataFrame,
    period: str = "monthly",
    start: dt.date | None = None,
    end: dt.date | None = None,
    compare_previous: bool = True,
    as_of: dt.date = dt.date(2025, 6, 30),
    k: int = 5,
) -> DataFrame:
    """Revenue per period, total and growth, and top products and pharmacies for one range, from one scan."""
    start, end = perf.resolve_range(period, start, end, as_of)
    sums = perf.range_sums(sales, period, start, end)
    periods = perf.with_average(sums["period_start"])
    growth = perf.latest_period_growth(periods, compare_previous)
    return combine_single_rows(
        packed(periods, "period_start", ["period_start", "revenue", "quantity", "orders", "average_order_value"], "periods"),
        growth,
        packed(perf.best_products(sums["product_id"], products, k), "rank",
               ["product_id", "name", "code", "revenue", "quantity"], "top_products"),
        packed(perf.best_pharmacies(sums["pharmacy_id"], pharmacies, k), "rank",
               ["pharmacy_id", "name", "location", "revenue", "orders"], "top_pharmacies"),
    ).select("periods", "total_revenue", "growth_rate", "top_products", "top_pharmacies")


def dashboard_summary(
    sales: DataFrame, products: DataFrame, pharmacies: DataFrame, as_of: dt.date = dt.date(2025, 6, 30), days: int = 30
) -> DataFrame:
    """The dashboard as one row: comparison, active pharmacies, top products, recent sales,
    monthly revenue and alerts. One scan gives all sums, a second one the recent sales."""
    comparison, per_product, monthly = dash.dashboard_sums(sales, as_of, days)
    counts = dash.dimension_counts(pharmacies, products).select("active_pharmacies")
    alerts = dash.sales_alerts(comparison).withColumn(
        "order", F.when(F.col("alert") == dash.REVENUE_ALERT, F.lit(0)).otherwise(F.lit(1))
    )
    recent = dash.recent_sales(sales, 10).withColumn(
        "position", F.row_number().over(Window.orderBy(F.col("created_at").desc_nulls_last(), F.asc("id")))
    )
    recent_packed = packed(recent, "position", ["id", "final_amount", "sale_date", "status"], "recent_sales")
    return combine_single_rows(
        comparison,
        counts,
        packed(dash.best_products(per_product, products), "rank", ["product_id", "name", "revenue"], "top_products"),
        recent_packed,
        packed(monthly, "month", ["month", "revenue"], "monthly_revenue"),
        alerts.agg(F.transform(F.sort_array(F.collect_list(F.struct("order", "alert"))), lambda e: e["alert"]).alias("alerts")),
    )
