"""The dashboard: period comparison, alerts, monthly revenue, recent sales, unit calendars.

Fixed calendars (six months, thirty days, four seasons, twelve months) are spines of
literal dates left-joined to an aggregate, so they have their exact number of rows even
when no sale falls inside them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxstar.functions.columns import (
    MONEY_SUM,
    active_sales,
    day_start,
    effective_date,
    growth_pct,
    norm_text,
    zero_sum,
)
from rxstar.functions.frames import combine_single_rows
from rxstar.functions.periods import add_months, month_start
from rxstar.sources.tables import shared_root

MONTHLY_DAYS = 180  # look-back of the revenue per month
REVENUE_ALERT = "Revenue declined by more than 10% compared to previous period"
ORDERS_ALERT = "Order volume is significantly lower than previous period"

# Southern-hemisphere seasons by index floor((month % 12) / 3): Dec-Feb, Mar-May, Jun-Aug, Sep-Nov.
SEASONS = ["Verão", "Outono", "Inverno", "Primavera"]
# Label of a product id that is not in the catalogue.
UNKNOWN_PRODUCT = "Desconhecido"


def comparison_days(as_of: dt.date, days: int) -> tuple[dt.date, dt.date]:
    """The first days of the previous and of the current period."""
    if not 1 <= days <= 365:
        raise ValueError("days must be between 1 and 365")
    split = as_of - dt.timedelta(days=days)
    return split - dt.timedelta(days=days), split


def comparison_sums(as_of: dt.date, days: int) -> list[Column]:
    """Revenue and orders of [as_of - days, as_of] and of the `days` before."""
    first, split = comparison_days(as_of, days)
    sd = F.col("sale_date")
    current = (sd >= day_start(split)) & (sd <= day_start(as_of))
    previous = (sd >= day_start(first)) & (sd < day_start(split))
    return [
        zero_sum(F.sum(F.when(current, F.col("final_amount")))).alias("current_revenue"),
        zero_sum(F.sum(F.when(previous, F.col("final_amount")))).alias("previous_revenue"),
        F.count_if(current).alias("current_orders"),
        F.count_if(previous).alias("previous_orders"),
    ]


def with_growth(totals: DataFrame) -> DataFrame:
    """Growth is (current - previous) / previous * 100, or 0 when previous <= 0."""
    return totals.select(
        "current_revenue",
        "previous_revenue",
        growth_pct(F.col("current_revenue"), F.col("previous_revenue"), F.lit(0.0)).alias("revenue_growth"),
        "current_orders",
        "previous_orders",
        growth_pct(F.col("current_orders"), F.col("previous_orders"), F.lit(0.0)).alias("orders_growth"),
    )


def period_comparison(sales: DataFrame, as_of: dt.date, days: int = 30) -> DataFrame:
    """Revenue and orders of [as_of - days, as_of] against the `days` before, in one scan."""
    first, _ = comparison_days(as_of, days)
    window = active_sales(sales).filter((F.col("sale_date") >= day_start(first)) & (F.col("sale_date") <= day_start(as_of)))
    return with_growth(window.agg(*comparison_sums(as_of, days)))


def dashboard_sums(sales: DataFrame, as_of: dt.date, days: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The period comparison, revenue per product and revenue per month of a dashboard, from one scan."""
    first, split = comparison_days(as_of, days)
    since = as_of - dt.timedelta(days=MONTHLY_DAYS)
    rows = active_sales(sales).filter(F.col("sale_date") >= day_start(min(first, since))).withColumn("month", F.date_format("sale_date", "yyyy-MM"))
    shown = {"product_id": F.col("sale_date") >= day_start(split), "month": F.col("sale_date") >= day_start(since)}
    sums = [F.sum(F.when(cond, F.col("final_amount"))).cast(MONEY_SUM).alias(f"{key}_revenue") for key, cond in shown.items()]
    counts = [F.count_if(cond).alias(f"{key}_count") for key, cond in shown.items()]
    shared_root(sales.sparkSession)
    grouped = rows.groupingSets([["product_id"], ["month"]], "product_id", "month").agg(
        *comparison_sums(as_of, days), *sums, *counts, F.grouping("product_id").alias("_by_month")
    ).checkpoint()
    by_month = grouped.filter("_by_month = 1")
    totals = by_month.agg(*[
        (zero_sum(F.sum(c)).cast(MONEY_SUM) if c.endswith("revenue") else F.coalesce(F.sum(c), F.lit(0))).alias(c)
        for c in ("current_revenue", "previous_revenue", "current_orders", "previous_orders")
    ])
    per_product = grouped.filter("_by_month = 0 and product_id_count > 0").select("product_id", F.col("product_id_revenue").alias("revenue"))
    return with_growth(totals), per_product, by_month.filter("month_count > 0").select("month", F.col("month_revenue").alias("revenue"))


def sales_alerts(comparison: DataFrame) -> DataFrame:
    """Zero to two alerts over a period comparison: revenue growth < -10, orders < 80% of before."""
    alerts = F.array(
        F.when(
            F.col("revenue_growth") < -10,
            F.struct(F.lit(REVENUE_ALERT).alias("alert"), F.col("revenue_growth").alias("value")),
        ),
        F.when(
            F.col("current_orders") < F.col("previous_orders") * F.lit(0.8),
            F.struct(F.lit(ORDERS_ALERT).alias("alert"), F.col("orders_growth").alias("value")),
        ),
    )
    return comparison.select(F.explode(F.filter(alerts, lambda a: a.isNotNull())).alias("a")).select("a.*")


def monthly_revenue(sales: DataFrame, as_of: dt.date) -> DataFrame:
    """Revenue per yyyy-MM from as_of - 180 days onwards, with no upper bound."""
    since = as_of - dt.timedelta(days=MONTHLY_DAYS)
    recent = active_sales(sales).filter(F.col("sale_date") >= day_start(since))
    return recent.groupBy(F.date_format("sale_date", "yyyy-MM").alias("month")).agg(
        F.sum("final_amount").cast(MONEY_SUM).alias("revenue")
    )


def dashboard_top_products(sales: DataFrame, products: DataFrame, as_of: dt.date, days: int = 30, k: int = 5) -> DataFrame:
    """Top products by revenue since as_of - days, including sales after as_of."""
    since = as_of - dt.timedelta(days=days)
    per_product = (
        active_sales(sales)
        .filter(F.col("sale_date") >= day_start(since))
        .groupBy("product_id")
        .agg(F.sum("final_amount").cast(MONEY_SUM).alias("revenue"))
    )
    return best_products(per_product, products, k)


def best_products(per_product: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """The k products with most revenue among their sums."""
    order = [F.desc("revenue"), F.asc("product_id")]
    named = per_product.join(products.select(F.col("id").alias("product_id"), "name"), "product_id", "inner")
    top = named.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "product_id", "name", "revenue"
    )


def recent_sales(sales: DataFrame, k: int = 10) -> DataFrame:
    """The k most recently recorded active sales (created_at descending, nulls last, then id)."""
    return (
        active_sales(sales)
        .orderBy(F.col("created_at").desc_nulls_last(), F.asc("id"))
        .limit(k)
        .select("id", "final_amount", "sale_date", norm_text("status").alias("status"), "created_at")
    )


def dimension_counts(pharmacies: DataFrame, products: DataFrame) -> DataFrame:
    """Active and total pharmacies; total, active and inactive products, as one row."""
    ph = pharmacies.agg(
        F.count_if(F.col("is_active")).alias("active_pharmacies"), F.count(F.lit(1)).alias("total_pharmacies")
    )
    pr = products.agg(
        F.count(F.lit(1)).alias("total_products"),
        F.count_if(F.col("is_active")).alias("active_products"),
        F.count_if(~F.col("is_active")).alias("inactive_products"),
    )
    return combine_single_rows(ph, pr)


def _effective_between(sales: DataFrame, first: dt.date, stop: dt.date) -> DataFrame:
    """Active sales whose effective date is in [first, stop), pre-filtered on the raw columns."""
    lo, hi = day_start(first), day_start(stop)
    sd, ca = F.col("sale_date"), F.col("created_at")
    raw = ((sd >= lo) & (sd < hi)) | (sd.isNull() & (ca >= lo) & (ca < hi))
    return active_sales(sales).filter(raw)


def month_over_month_units(
    sales: DataFrame, products: DataFrame, quotas: DataFrame, as_of: dt.date
) -> DataFrame:
    """Units this calendar month against last month, all-time units, product and quota counts."""
    cur = month_start(as_of)
    prev, nxt = add_months(cur, -1), add_months(cur, 1)
    eff = effective_date()
    in_cur = (eff >= day_start(cur)) & (eff < day_start(nxt))
    in_prev = (eff >= day_start(prev)) & (eff < day_start(cur))
    units = active_sales(sales).agg(
        F.coalesce(F.sum(F.when(in_cur, F.col("quantity"))), F.lit(0)).cast("bigint").alias("current_units"),
        F.coalesce(F.sum(F.when(in_prev, F.col("quantity"))), F.lit(0)).cast("bigint").alias("previous_units"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("total_units"),
    )
    prods = products.agg(
        F.count_if(F.col("is_active")).alias("active_products"), F.count(F.lit(1)).alias("total_products")
    )
    q = quotas.filter((F.col("quota_month") >= F.lit(cur)) & (F.col("quota_month") < F.lit(nxt))).agg(
        F.count_distinct("product_id").alias("current_quotas")
    )
    c, p = F.col("current_units"), F.col("previous_units")
    exact = (c - p).cast("decimal(38,0)") * F.lit(100) / p.cast("decimal(38,0)")
    growth = F.when(p == 0, F.lit(0.0)).otherwise(F.round(exact, 1).cast("double"))
    return combine_single_rows(units, prods, q).select(
        "current_units",
        "previous_units",
        growth.alias("growth"),
        "total_units",
        "active_products",
        "total_products",
        "current_quotas",
    )


def units_evolution(sales: DataFrame, as_of: dt.date, grain: str = "month") -> DataFrame:
    """Units in each of the last six calendar months or thirty days, zero-filled, oldest first."""
    spark = sales.sparkSession
    if grain == "month":
        first = add_months(as_of, -5)
        stop = add_months(as_of, 1)
        buckets = [add_months(as_of, -i) for i in range(5, -1, -1)]
        key = F.trunc(F.to_date(effective_date()), "month")
    elif grain == "day":
        first = as_of - dt.timedelta(days=29)
        stop = as_of + dt.timedelta(days=1)
        buckets = [first + dt.timedelta(days=i) for i in range(30)]
        key = F.to_date(effective_date())
    else:
        raise ValueError(f"unknown grain {grain!r}")
    per_bucket = (
        _effective_between(sales, first, stop)
        .groupBy(key.alias("bucket_start"))
        .agg(F.sum("quantity").cast("bigint").alias("units"))
    )
    spine = spark.createDataFrame([(b,) for b in buckets], "bucket_start date")
    return spine.join(per_bucket, "bucket_start", "left").select(
        "bucket_start", F.coalesce(F.col("units"), F.lit(0)).cast("bigint").alias("units")
    )


def units_by_month_of_year(sales: DataFrame) -> DataFrame:
    """Units per calendar month number 1-12, pooling all years; always twelve rows."""
    spark = sales.sparkSession
    per_month = (
        active_sales(sales)
        .filter(effective_date().isNotNull())
        .groupBy(F.month(effective_date()).alias("month"))
        .agg(F.sum("quantity").cast("bigint").alias("units"))
    )
    spine = spark.range(1, 13).select(F.col("id").cast("int").alias("month"))
    return spine.join(per_month, "month", "left").select(
        "month", F.coalesce(F.col("units"), F.lit(0)).cast("bigint").alias("units")
    )


def units_by_season(sales: DataFrame) -> DataFrame:
    """Units per southern-hemisphere season, pooling all years; always four rows."""
    spark = sales.sparkSession
    per_season = (
        active_sales(sales)
        .filter(effective_date().isNotNull())
        .groupBy(F.floor((F.month(effective_date()) % 12) / 3).cast("int").alias("season_index"))
        .agg(F.sum("quantity").cast("bigint").alias("units"))
    )
    spine = spark.createDataFrame(list(enumerate(SEASONS)), "season_index int, season string")
    return spine.join(per_season, "season_index", "left").select(
        "season", F.coalesce(F.col("units"), F.lit(0)).cast("bigint").alias("units")
    )


def top_products_by_units(sales: DataFrame, products: DataFrame, k: int = 6) -> DataFrame:
    """All-time units per product, highest first; unknown ids are labelled Desconhecido."""
    per_product = active_sales(sales).groupBy("product_id").agg(F.sum("quantity").cast("bigint").alias("units"))
    order = [F.desc("units"), F.asc("product_id")]
    top = per_product.orderBy(*order).limit(k)
    named = top.join(products.select(F.col("id").alias("product_id"), "name"), "product_id", "left")
    return named.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "product_id",
        F.coalesce(F.col("name"), F.lit(UNKNOWN_PRODUCT)).alias("name"),
        "units",
    )


def gross_sales_totals(sales: DataFrame) -> DataFrame:
    """Rows, units and gross revenue (quantity * unit price, before discount and tax)."""
    gross = F.coalesce(F.col("quantity"), F.lit(0)).cast("decimal(10,0)") * F.coalesce(
        F.col("unit_price"), F.lit(0).cast("decimal(10,2)")
    )
    return active_sales(sales).agg(
        F.count(F.lit(1)).alias("sales"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
        zero_sum(F.sum(gross), "decimal(38,2)").alias("gross_revenue"),
    )
