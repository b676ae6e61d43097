"""Period metrics by dimension, market share, customer refresh, quotas and sectors.

Each metric aggregates sales on its grouping keys first; windows run per key or per
period over those aggregates, never over raw sales.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxstar.functions.columns import (
    MONEY_SUM,
    active_sales,
    date_range_condition,
    effective_date,
    growth_pct,
    norm_text,
    zero_sum,
)
from rxstar.functions.periods import bucket_start

DIMENSIONS = ("product", "category", "pharmacy", "territory", "region")
_STEP_MONTHS = {"monthly": 1, "quarterly": 3, "yearly": 12}


def previous_bucket(period_start: Column, grain: str) -> Column:
    """The start of the bucket immediately before a bucket start."""
    if grain == "daily":
        return F.date_sub(period_start, 1)
    if grain == "weekly":
        return F.date_sub(period_start, 7)
    return F.add_months(period_start, -_STEP_MONTHS[grain])


def sales_metrics(
    sales: DataFrame, products: DataFrame, categories: DataFrame, grain: str = "monthly", dimension: str = "product"
) -> DataFrame:
    """Revenue, units, orders, customers, prices, margin, share and growth per period and key.

    The key is the product or pharmacy id as text, the category name, or the sale's
    territory or region trimmed and lower-cased; a null key is a key of its own.
    """
    if dimension not in DIMENSIONS:
        raise ValueError(f"unknown dimension {dimension!r}")
    return sales_metrics_all_dimensions(sales, products, categories, grain, (dimension,)).drop("dimension")


def latest_competitor_revenue(competitors: DataFrame) -> DataFrame:
    """The latest restatement of each (month, category, region, competitor), null revenue dropped."""
    keyed = competitors.select(
        F.trunc("period", "month").alias("month"),
        norm_text("category").alias("category"),
        norm_text("region").alias("region"),
        "competitor",
        "revenue",
        "reported_at",
    )
    latest = keyed.groupBy("month", "category", "region", "competitor").agg(
        F.max_by("revenue", "reported_at").alias("revenue")
    )
    return latest.filter(F.col("revenue").isNotNull())


def market_share(sales: DataFrame, products: DataFrame, categories: DataFrame, competitors: DataFrame) -> DataFrame:
    """Our share, rank and competitor count per (month, category, region) market.

    Ours and the competitors' revenues are aggregated per market separately and met by a
    full outer join on the market key (null region matched as a value), so each market is
    one row no matter how many sales or competitors it has.
    """
    cats = categories.select(F.col("id").alias("category_id"), F.col("name").alias("_category"))
    per_product = (
        active_sales(sales)
        .filter(F.col("sale_date").isNotNull())
        .groupBy(F.trunc(F.to_date("sale_date"), "month").alias("month"), "product_id", norm_text("region").alias("region"))
        .agg(F.sum("final_amount").alias("revenue"))
    )
    ours = (
        per_product.join(products.select(F.col("id").alias("product_id"), "category_id"), "product_id")
        .join(cats, "category_id")
        .groupBy("month", norm_text("_category").alias("category"), "region")
        .agg(F.sum("revenue").cast(MONEY_SUM).alias("our_revenue"))
    )
    comp = latest_competitor_revenue(competitors)
    theirs = comp.groupBy("month", "category", "region").agg(
        F.sum("revenue").alias("_competitor_revenue"), F.count(F.lit(1)).alias("competitors")
    )
    key = ["month", "category", "region"]
    cond = [ours[c].eqNullSafe(theirs[c]) for c in key]
    markets = ours.join(theirs, cond, "full").select(
        *[F.coalesce(ours[c], theirs[c]).alias(c) for c in key],
        zero_sum(ours["our_revenue"]).alias("our_revenue"),
        F.coalesce(theirs["_competitor_revenue"], F.lit(0)).alias("_competitor_revenue"),
        F.coalesce(theirs["competitors"], F.lit(0)).cast("bigint").alias("competitors"),
    )
    # Competitors out-selling us, counted per market: rank = 1 + that count.
    m = markets.select(*[F.col(c).alias(f"_m_{c}") for c in key], F.col("our_revenue").alias("_ours"))
    above = (
        comp.join(m, [comp[c].eqNullSafe(m[f"_m_{c}"]) for c in key])
        .filter(F.col("revenue") > F.col("_ours"))
        .groupBy(*[F.col(f"_m_{c}") for c in key])
        .agg(F.count(F.lit(1)).alias("_above"))
    )
    ranked = markets.join(above, [markets[c].eqNullSafe(above[f"_m_{c}"]) for c in key], "left").select(
        *[markets[c] for c in markets.columns], F.coalesce(F.col("_above"), F.lit(0)).alias("_above")
    )
    size = (F.col("our_revenue") + F.col("_competitor_revenue")).cast("decimal(38,2)")
    share = F.when(size > 0, F.col("our_revenue").cast("double") * 100 / size.cast("double"))
    with_share = ranked.select(
        *key, "our_revenue", size.alias("market_size"), share.alias("share"), "competitors",
        (F.col("_above") + 1).cast("int").alias("rank"),
    )
    prev = Window.partitionBy("category", "region").orderBy("month")
    prev_share = F.when(F.lag("month").over(prev) == F.add_months(F.col("month"), -1), F.lag("share").over(prev))
    return with_share.withColumn("previous_share", prev_share).withColumn(
        "share_change", F.col("share") - F.col("previous_share")
    )


def pharmacy_performance(pharmacies: DataFrame, sales: DataFrame, as_of: dt.date) -> DataFrame:
    """Trailing-year volume, its mean per order, and all-time last order date of every pharmacy."""
    in_year = date_range_condition(F.col("sale_date"), as_of - dt.timedelta(days=365), as_of)
    per_pharmacy = active_sales(sales).groupBy("pharmacy_id").agg(
        F.sum(F.when(in_year, F.col("final_amount"))).cast(MONEY_SUM).alias("_volume"),
        F.count_if(in_year).alias("_orders"),
        F.max("sale_date").alias("last_order_date"),
    )
    joined = pharmacies.select(F.col("id").alias("pharmacy_id")).join(per_pharmacy, "pharmacy_id", "left")
    volume = zero_sum(F.col("_volume"))
    return joined.select(
        "pharmacy_id",
        volume.alias("annual_volume"),
        F.when(F.coalesce(F.col("_orders"), F.lit(0)) > 0, volume.cast("double") / F.col("_orders"))
        .otherwise(F.lit(0.0))
        .alias("average_order_value"),
        "last_order_date",
    )


def refresh_pharmacies(pharmacies: DataFrame, performance: DataFrame) -> DataFrame:
    """The pharmacies table with its three sales-derived columns replaced by fresh values.

    A value too large for its column becomes null instead of failing the whole table.
    """
    fresh = performance.select(
        F.col("pharmacy_id").alias("id"),
        F.col("annual_volume").try_cast("decimal(12,2)").alias("_annual_volume"),
        F.col("average_order_value").try_cast("decimal(10,2)").alias("_average_order_value"),
        F.col("last_order_date").alias("_last_order_date"),
    )
    cols = [
        F.col(f"_{c}").alias(c) if c in ("annual_volume", "average_order_value", "last_order_date") else F.col(c)
        for c in pharmacies.columns
    ]
    return pharmacies.join(fresh, "id", "left").select(*cols)


def quotas_in_force(quotas: DataFrame) -> DataFrame:
    """Per product and calendar month, the latest target of at least 1 (ties: the larger target)."""
    valid = quotas.filter(F.col("target_quantity") >= 1)
    return valid.groupBy("product_id", F.trunc("quota_month", "month").alias("month")).agg(
        F.max_by("target_quantity", F.struct("set_at", "target_quantity")).alias("target")
    )


def quota_attainment(quotas: DataFrame, sales: DataFrame) -> DataFrame:
    """Units sold against each product's monthly target in force."""
    targets = quotas_in_force(quotas)
    units = (
        active_sales(sales)
        .filter(effective_date().isNotNull())
        .groupBy("product_id", F.trunc(F.to_date(effective_date()), "month").alias("month"))
        .agg(F.sum("quantity").cast("bigint").alias("units"))
    )
    joined = targets.join(units, ["product_id", "month"], "left")
    units_col = F.coalesce(F.col("units"), F.lit(0)).cast("bigint")
    return joined.select(
        "product_id",
        "month",
        F.col("target").cast("int").alias("target"),
        units_col.alias("units"),
        (units_col.cast("double") / F.col("target") * 100).alias("attainment"),
    )


def sector_summary(sales: DataFrame, pharmacies: DataFrame) -> DataFrame:
    """Active sales, revenue and active pharmacies per sector (territory, trimmed and lower-cased)."""
    sector = norm_text("territory")
    sold = (
        active_sales(sales)
        .filter(sector != "")
        .groupBy(sector.alias("sector"))
        .agg(F.count(F.lit(1)).alias("sales"), F.sum("final_amount").cast(MONEY_SUM).alias("revenue"))
    )
    customers = (
        pharmacies.filter(F.col("is_active") & (sector != ""))
        .groupBy(sector.alias("sector"))
        .agg(F.count(F.lit(1)).alias("pharmacies"))
    )
    return sold.join(customers, "sector", "full").select(
        "sector",
        F.coalesce(F.col("sales"), F.lit(0)).cast("bigint").alias("sales"),
        zero_sum(F.col("revenue")).alias("revenue"),
        F.coalesce(F.col("pharmacies"), F.lit(0)).cast("bigint").alias("pharmacies"),
    )


def sales_metrics_all_dimensions(
    sales: DataFrame, products: DataFrame, categories: DataFrame, grain: str = "monthly",
    dimensions: tuple[str, ...] = DIMENSIONS,
) -> DataFrame:
    """sales_metrics for several dimensions together, told apart by `dimension`.

    Sales are first summed per period, product and customer, which absorbs hot products before
    any join. Each of those rows then counts once per dimension. These copies are dealt over tasks
    before they are summed: summing them where they are made would hold all copies of a task's
    rows in memory, as few of them share a key and customer. Each dimension divides the same
    sales, so one small table of period totals gives every share.
    """
    rows = active_sales(sales).filter(F.col("sale_date").isNotNull()).withColumn("period_start", bucket_start(F.col("sale_date"), grain))
    stored_keys = {d: norm_text(d).alias(f"_{d}") for d in ("territory", "region") if d in dimensions}
    sold = rows.groupBy("period_start", "product_id", "pharmacy_id", *stored_keys.values()).agg(
        F.sum("final_amount").alias("_revenue"), F.sum("quantity").alias("_quantity"), F.count(F.lit(1)).alias("_orders")
    )
    prod = products.select(F.col("id").alias("product_id"), F.col("cost_price").alias("_cost"), "category_id")
    cats = categories.select(F.col("id").alias("category_id"), F.col("name").alias("_category"))
    keys = {
        "product": F.col("product_id").cast("string"),
        "category": F.col("_category"),
        "pharmacy": F.col("pharmacy_id").cast("string"),
        "territory": F.col("_territory"),
        "region": F.col("_region"),
    }
    named = sold.join(prod, "product_id", "left").join(cats, "category_id", "left")
    copies = F.inline(F.array(*[F.struct(F.lit(d).alias("dimension"), keys[d].alias("dim_key")) for d in dimensions]))
    has_cost = F.col("_cost").isNotNull()
    keyed = named.select(
        "period_start", "pharmacy_id", "_revenue", "_quantity", "_orders",
        F.when(has_cost, F.col("_revenue")).alias("_costed"), F.when(has_cost, F.col("_cost") * F.col("_quantity")).alias("_spent"), copies,
    )
    per_key = keyed.repartition("period_start", "dimension", "dim_key").groupBy("period_start", "dimension", "dim_key").agg(
        F.sum("_revenue").cast(MONEY_SUM).alias("revenue"),
        F.sum("_quantity").cast("bigint").alias("quantity"),
        F.sum("_orders").alias("orders"),
        F.count_distinct("pharmacy_id").alias("customers"),
        F.sum("_costed").alias("_costed_revenue"),
        F.sum("_spent").alias("_cost_total"),
    )
    totals = rows.groupBy("period_start").agg(F.sum("final_amount").cast("double").alias("_total"))
    labelled = per_key.join(totals, "period_start")
    prev = Window.partitionBy("dimension", "dim_key").orderBy("period_start")
    prev_revenue = F.when(
        F.lag("period_start").over(prev) == previous_bucket(F.col("period_start"), grain), F.lag("revenue").over(prev)
    )
    margin = (F.col("_costed_revenue") - F.col("_cost_total")).cast("double") * 100 / F.col("_costed_revenue").cast("double")
    return labelled.select(
        "dimension",
        "period_start",
        "dim_key",
        "revenue",
        "quantity",
        "orders",
        "customers",
        (F.col("revenue").cast("double") / F.col("orders")).alias("average_order_value"),
        F.when(F.col("quantity") != 0, F.col("revenue").cast("double") / F.col("quantity")).alias("average_selling_price"),
        F.when(F.col("_costed_revenue") != 0, margin).alias("gross_margin"),
        F.when(F.col("_total") != 0, F.col("revenue").cast("double") * 100 / F.col("_total")).alias("share"),
        growth_pct(F.col("revenue"), prev_revenue).alias("revenue_growth"),
    )
