"""Sales performance over a date range: period buckets, growth, top sellers and summaries.

Every aggregate groups on a key first and joins dimension labels afterwards, so the join
sees one row per product or pharmacy instead of one per sale, and the partial (map-side)
aggregation absorbs hot products and pharmacies before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxstar.functions.columns import (
    MONEY_SUM,
    active_sales,
    as_date,
    date_range_condition,
    growth_pct,
    ilike_pattern,
    zero_sum,
)
from rxstar.functions.periods import bucket_start, performance_start
from rxstar.sources.tables import shared_root

def sales_in_range(
    sales: DataFrame, start: dt.date | None = None, end: dt.date | None = None, include_end_day: bool = False
) -> DataFrame:
    """Active sales (any status) whose sale date lies in [start, end], each bound optional.

    The end bound is midnight of the end day unless `include_end_day`. The filter compares
    the raw column with literals so that it reaches the Parquet scan. On a table stored
    partitioned by `sale_month` (see compact_sale_records) the implied month bounds are
    added as well, so whole month directories outside the range are never listed or read.
    """
    rows = active_sales(sales).filter(date_range_condition(F.col("sale_date"), start, end, include_end_day))
    if "sale_month" in sales.columns:
        start, end = as_date(start), as_date(end)
        if start is not None:
            rows = rows.filter(F.col("sale_month") >= F.lit(start.replace(day=1)))
        if end is not None:
            rows = rows.filter(F.col("sale_month") <= F.lit(end.replace(day=1)))
    return rows


def resolve_range(period: str, start: dt.date | None, end: dt.date | None, as_of: dt.date) -> tuple[dt.date, dt.date]:
    """Default end is as_of; default start looks back 30, 84, 365 or 730 days by period."""
    end = as_date(end) or as_of
    start = as_date(start) or performance_start(end, period)
    return start, end


def sales_by_period(
    sales: DataFrame, period: str = "monthly", start: dt.date | None = None, end: dt.date | None = None,
    as_of: dt.date = dt.date(2025, 6, 30),
) -> DataFrame:
    """Revenue, units, orders and average order value per day, week, month or quarter.

    One row per bucket holding a sale; empty buckets are absent. A bucket is labelled by
    its first day (Monday for weeks).
    """
    start, end = resolve_range(period, start, end, as_of)
    in_range = sales_in_range(sales, start, end)
    return with_average(in_range.groupBy(bucket_start(F.col("sale_date"), period).alias("period_start")).agg(*sale_sums()))


def sale_sums() -> list[Column]:
    """Revenue, units and orders of a group of sales."""
    return [
        F.sum("final_amount").cast(MONEY_SUM).alias("revenue"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.count(F.lit(1)).alias("orders"),
    ]


def with_average(sums: DataFrame) -> DataFrame:
    return sums.withColumn("average_order_value", F.col("revenue").cast("double") / F.col("orders"))


def range_sums(sales: DataFrame, period: str, start: dt.date, end: dt.date) -> dict[str, DataFrame]:
    """Sums per `period_start`, per `product_id` and per `pharmacy_id`, from one scan of the range."""
    keys = ["period_start", "product_id", "pharmacy_id"]
    rows = sales_in_range(sales, start, end).withColumn("period_start", bucket_start(F.col("sale_date"), period))
    shared_root(sales.sparkSession)
    sums = rows.groupingSets([[k] for k in keys], *keys).agg(*sale_sums(), *[F.grouping(k).alias(f"_not_{k}") for k in keys]).checkpoint()
    return {k: sums.filter(F.col(f"_not_{k}") == 0).select(k, "revenue", "quantity", "orders") for k in keys}


def latest_period_growth(periods: DataFrame, compare_previous: bool = True) -> DataFrame:
    """Total revenue and growth between the last two non-empty buckets, as exactly one row.

    `periods` is a sales_by_period result: one row per bucket, so the ordered window below
    runs over at most a few hundred aggregated rows, never over sales.
    """
    prev = F.lag("revenue").over(Window.orderBy("period_start"))
    growth = growth_pct(F.col("revenue"), F.col("prev_revenue"))
    ranked = periods.select("period_start", "revenue", prev.alias("prev_revenue")).withColumn("growth", growth)
    out = ranked.agg(
        zero_sum(F.sum("revenue")).cast("decimal(20,2)").alias("total_revenue"),
        F.max_by("growth", "period_start").alias("growth_rate"),
    )
    if not compare_previous:
        out = out.withColumn("growth_rate", F.lit(None).cast("double"))
    return out


def _top_k(df: DataFrame, order: list[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """First k rows of an order with ranks 1..k; the ordered limit runs as a per-partition top-k."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)))


def top_products(
    sales: DataFrame, products: DataFrame, start: dt.date | None, end: dt.date | None, k: int = 5
) -> DataFrame:
    """The k products with most revenue in range, grouped by product id; ties by ascending id."""
    return best_products(sales_in_range(sales, start, end).groupBy("product_id").agg(*sale_sums()), products, k)


def best_products(per_product: DataFrame, products: DataFrame, k: int) -> DataFrame:
    """The k products with most revenue among their sums."""
    labelled = per_product.join(
        products.select(F.col("id").alias("product_id"), "name", "code"), "product_id", "inner"
    )
    top = _top_k(labelled, [F.desc("revenue"), F.asc("product_id")], k)
    return top.select(F.col("rank").cast("int"), "product_id", "name", "code", "revenue", "quantity")


def top_pharmacies(
    sales: DataFrame, pharmacies: DataFrame, start: dt.date | None, end: dt.date | None, k: int = 5
) -> DataFrame:
    """The k pharmacies with most revenue in range; location is the city as stored."""
    return best_pharmacies(sales_in_range(sales, start, end).groupBy("pharmacy_id").agg(*sale_sums()), pharmacies, k)


def best_pharmacies(per_pharmacy: DataFrame, pharmacies: DataFrame, k: int) -> DataFrame:
    """The k pharmacies with most revenue among their sums."""
    labelled = per_pharmacy.join(
        pharmacies.select(F.col("id").alias("pharmacy_id"), "name", F.col("city").alias("location")),
        "pharmacy_id",
        "inner",
    )
    top = _top_k(labelled, [F.desc("revenue"), F.asc("pharmacy_id")], k)
    return top.select(F.col("rank").cast("int"), "pharmacy_id", "name", "location", "revenue", "orders")


def scope_to_viewer(sales: DataFrame, viewer_id: int | None, viewer_role: str | None) -> DataFrame:
    """A sales rep sees only sales they made; analysts and admins see all."""
    if (viewer_role or "").strip().lower() == "sales_rep":
        return sales.filter(F.col("sales_rep_id") == F.lit(viewer_id).cast("bigint"))
    return sales


def _revenue_by_name(scoped: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    per_key = scoped.groupBy(key).agg(F.sum("final_amount").cast(MONEY_SUM).alias("revenue"))
    named = per_key.join(dimension.select(F.col("id").alias(key), "name"), key, "inner")
    return named.groupBy("name").agg(F.sum("revenue").cast(MONEY_SUM).alias("revenue"))


def best_seller_by_name(
    sales: DataFrame,
    products: DataFrame,
    pharmacies: DataFrame,
    dimension: str = "product",
    viewer_id: int | None = None,
    viewer_role: str | None = "admin",
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """The product or pharmacy name with most revenue, merging rows that share a stored name.

    Sales are aggregated per id first, then per name, so the join carries one row per id.
    Ties go to the smallest name in binary order; no row when nothing qualifies.
    """
    scoped = scope_to_viewer(sales_in_range(sales, start, end), viewer_id, viewer_role)
    if dimension == "product":
        by_name = _revenue_by_name(scoped, products, "product_id")
    elif dimension == "pharmacy":
        by_name = _revenue_by_name(scoped, pharmacies, "pharmacy_id")
    else:
        raise ValueError(f"unknown dimension {dimension!r}")
    return by_name.orderBy(F.desc("revenue"), F.asc("name")).limit(1)


def sales_summary(
    sales: DataFrame,
    products: DataFrame,
    pharmacies: DataFrame,
    viewer_id: int | None = None,
    viewer_role: str | None = "admin",
    start: dt.date | None = None,
    end: dt.date | None = None,
    as_of: dt.date = dt.date(2025, 6, 30),
) -> DataFrame:
    """Headline totals of the sales a viewer may see in a range, as exactly one row."""
    start, end = as_date(start), as_date(end)
    scoped = scope_to_viewer(sales_in_range(sales, start, end), viewer_id, viewer_role)
    # One scan: sales per product, per pharmacy and in all, told apart by the grouping flags.
    sums = scoped.groupingSets([["product_id"], ["pharmacy_id"], []], "product_id", "pharmacy_id").agg(
        F.sum("final_amount").cast(MONEY_SUM).alias("revenue"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.count(F.lit(1)).alias("orders"),
        F.min("sale_date").alias("first_sale"),
        F.max("sale_date").alias("last_sale"),
        F.when(F.grouping("product_id") == 0, F.lit("product")).when(F.grouping("pharmacy_id") == 0, F.lit("pharmacy"))
        .otherwise(F.lit("all")).alias("part"),
    )
    names = products.select(F.lit("product").alias("part"), "id", "name").unionByName(
        pharmacies.select(F.lit("pharmacy").alias("part"), "id", "name")
    )
    named = sums.withColumn("id", F.coalesce("product_id", "pharmacy_id")).join(names, ["part", "id"], "left")
    by_name = named.groupBy("part", "name").agg(
        F.sum("revenue").cast(MONEY_SUM).alias("revenue"), F.sum("quantity").alias("quantity"), F.sum("orders").alias("orders"),
        F.min("first_sale").alias("first_sale"), F.max("last_sale").alias("last_sale"),
    )
    whole = F.col("part") == "all"

    def best(part: str) -> Column:
        """The name with most revenue, null revenue last; ties go to the smallest name."""
        named_part = (F.col("part") == part) & F.col("name").isNotNull()
        return F.min(F.when(named_part, F.struct(F.col("revenue").isNull(), -F.col("revenue"), "name")))["name"]

    totals = by_name.agg(
        F.coalesce(F.max(F.when(whole, F.col("orders"))), F.lit(0)).alias("total_sales"),
        zero_sum(F.max(F.when(whole, F.col("revenue")))).alias("total_revenue"),
        F.coalesce(F.max(F.when(whole, F.col("quantity"))), F.lit(0)).alias("total_quantity"),
        F.min(F.when(whole, F.col("first_sale"))).alias("first_sale"),
        F.max(F.when(whole, F.col("last_sale"))).alias("last_sale"),
        best("product").alias("top_product"),
        best("pharmacy").alias("top_pharmacy"),
    )
    start_col = F.lit(start) if start is not None else F.coalesce(F.to_date("first_sale"), F.lit(as_of))
    end_col = F.lit(end) if end is not None else F.coalesce(F.to_date("last_sale"), F.lit(as_of))
    return totals.select(
        "total_sales",
        "total_revenue",
        "total_quantity",
        F.when(F.col("total_sales") > 0, F.col("total_revenue").cast("double") / F.col("total_sales"))
        .otherwise(F.lit(0.0))
        .alias("average_order_value"),
        "top_product",
        "top_pharmacy",
        start_col.cast("date").alias("period_start"),
        end_col.cast("date").alias("period_end"),
    )


def category_revenue(
    sales: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    start: dt.date | None = None,
    end: dt.date | None = None,
    category: str | None = None,
    region: str | None = None,
    assumed_share: float = 0.4,
    as_of: dt.date = dt.date(2025, 6, 30),
) -> DataFrame:
    """Revenue and orders per category name in a window, with an assumed total market size.

    Region filters the sale's own region. Sales are reduced to (category_id, revenue,
    orders) before the category names are joined, so the fact side never meets a string key.
    """
    end = as_date(end) or as_of
    start = as_date(start) or end - dt.timedelta(days=90)
    in_range = sales_in_range(sales, start, end)
    if region is not None:
        in_range = in_range.filter(F.coalesce(F.col("region").ilike(ilike_pattern(region)), F.lit(False)))
    per_product = in_range.groupBy("product_id").agg(
        F.sum("final_amount").cast(MONEY_SUM).alias("revenue"), F.count(F.lit(1)).alias("orders")
    )
    cats = categories.select(F.col("id").alias("category_id"), F.col("name").alias("category"))
    if category is not None:
        cats = cats.filter(F.coalesce(F.col("category").ilike(ilike_pattern(category)), F.lit(False)))
    joined = per_product.join(products.select(F.col("id").alias("product_id"), "category_id"), "product_id").join(
        cats, "category_id"
    )
    share = F.lit(str(assumed_share)).cast("decimal(10,4)")
    return (
        joined.groupBy("category")
        .agg(F.sum("revenue").cast(MONEY_SUM).alias("revenue"), F.sum("orders").cast("bigint").alias("orders"))
        .withColumn("total_market_size", (F.col("revenue") / share).cast("decimal(23,3)"))
    )
