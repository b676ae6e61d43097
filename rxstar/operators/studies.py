"""Studies of what was sold: categories by month, campaigns, retention, causes of change, products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxstar.functions.columns import MONEY_SUM, active_sales, date_range_condition, money_or_zero, norm_text
from rxstar.functions.frames import with_scalars
from rxstar.operators.performance import sales_in_range
from rxstar.operators.reports import UNKNOWN_NAME


def _month(column: str) -> F.Column:
    return F.trunc(F.to_date(column), "month")


def sales_by_category_period(
    sales: DataFrame, products: DataFrame, categories: DataFrame, start=None, end=None,
    product_ids: list[int] | None = None, pharmacy_ids: list[int] | None = None,
) -> DataFrame:
    """Revenue and units per calendar month and category of the sold product, over the sales of a detail report."""
    rows = sales_in_range(sales, start, end)
    for column, ids in (("product_id", product_ids), ("pharmacy_id", pharmacy_ids)):
        if ids is not None:
            rows = rows.filter(F.col(column).isin(list(ids)) if ids else F.lit(False))
    sold = rows.groupBy(_month("sale_date").alias("month"), "product_id").agg(F.sum("final_amount").alias("revenue"), F.sum("quantity").alias("units"))
    sold = sold.join(products.select(F.col("id").alias("product_id"), "category_id"), "product_id", "left")
    per_category = sold.groupBy("month", "category_id").agg(F.sum("revenue").cast(MONEY_SUM).alias("revenue"), F.sum("units").alias("units"))
    names = categories.select(F.col("id").alias("category_id"), F.col("name").alias("_name"))
    return per_category.join(names, "category_id", "left").select(
        "month", "category_id", F.coalesce("_name", F.lit(UNKNOWN_NAME)).alias("category"), "revenue", "units"
    )


def campaign_uplift(sales: DataFrame) -> DataFrame:
    """Per campaign: sales, discounts, and how much larger its orders were than usual for their products.

    Sales are first summed per campaign, product and pharmacy, so neither a large campaign nor a hot
    product meets in one task. A product that was never sold outside campaigns has no usual quantity.
    """
    campaign = F.nullif(norm_text("campaign_id"), F.lit(""))
    parts = active_sales(sales).groupBy(campaign.alias("campaign"), "product_id", "pharmacy_id").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("final_amount").alias("revenue"), F.sum(money_or_zero("discount_amount")).alias("discount"), F.sum("quantity").alias("units"),
    )
    usual = parts.filter("campaign is null").groupBy("product_id").agg((F.sum("units").cast("double") / F.sum("sales")).alias("usual"))
    rows = parts.filter("campaign is not null").join(usual, "product_id", "left")
    known = F.col("usual").isNotNull()
    totals = rows.groupBy("campaign").agg(
        F.sum("sales").alias("sales"), F.sum("revenue").cast(MONEY_SUM).alias("revenue"), F.sum("discount").cast(MONEY_SUM).alias("discount"),
        F.count_distinct("pharmacy_id").alias("pharmacies"), F.sum("units").alias("units"),
        F.coalesce(F.sum(F.when(known, F.col("units"))), F.lit(0)).alias("matched_units"),
        F.coalesce(F.sum(F.col("usual") * F.col("sales")), F.lit(0.0)).alias("expected_units"),
    )
    uplift = (F.col("matched_units") - F.col("expected_units")) / F.col("expected_units") * 100
    return totals.withColumn("uplift", F.when(F.col("expected_units") > 0, uplift))


def pharmacy_retention(sales: DataFrame) -> DataFrame:
    """Per cohort of pharmacies with the same first month, and each month since: how many bought, and for how much."""
    monthly = active_sales(sales).filter("sale_date is not null").groupBy("pharmacy_id", _month("sale_date").alias("month")).agg(F.sum("final_amount").alias("revenue"))
    bought = monthly.withColumn("cohort", F.min("month").over(Window.partitionBy("pharmacy_id")))
    active = bought.groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("pharmacies"), F.sum("revenue").alias("revenue"))
    sizes = active.filter("month = cohort").select("cohort", F.col("pharmacies").alias("cohort_size"))
    # One row per cohort and month: the size of a calendar, whatever the number of sales.
    grid = with_scalars(sizes, active.agg(F.max("month").alias("_last"))).select(
        "cohort", "cohort_size", F.explode(F.sequence("cohort", "_last", F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    none = F.lit(0)
    pharmacies = F.coalesce("pharmacies", none)
    return grid.join(active, ["cohort", "month"], "left").select(
        "cohort", F.months_between("month", "cohort").cast("int").alias("months_since"), "cohort_size", pharmacies.alias("pharmacies"),
        (pharmacies / F.col("cohort_size") * 100).alias("retention"), F.coalesce("revenue", none).cast(MONEY_SUM).alias("revenue"),
    )


def explain_revenue_change(sales: DataFrame, current: tuple, previous: tuple) -> DataFrame:
    """Per product, how much of the revenue change between two date ranges came from units and how much from price."""
    ranges = {"previous": date_range_condition(F.col("sale_date"), *previous), "current": date_range_condition(F.col("sale_date"), *current)}
    rows = active_sales(sales).filter(ranges["previous"] | ranges["current"])

    def total(column: str, name: str, kind: str) -> F.Column:
        return F.coalesce(F.sum(F.when(ranges[name], F.col(column))), F.lit(0)).cast(kind)

    sums = rows.groupBy("product_id").agg(*[total("final_amount", n, MONEY_SUM).alias(f"{n}_revenue") for n in ranges],
                                          *[total("quantity", n, "bigint").alias(f"{n}_units") for n in ranges])
    # Exact cents: the effect is above / previous_units, rounded half away from zero.
    cents = lambda name: (F.col(f"{name}_revenue") * 100).cast("decimal(20,0)")
    above = cents("current") * F.col("previous_units") - F.col("current_units") * cents("previous")
    parts = sums.withColumn("_above", above.cast("decimal(38,0)"))
    rounded = F.expr("sign(_above) * ((2 * abs(_above) + previous_units) div (2 * previous_units))").cast("decimal(20,0)")
    price = F.when((F.col("current_units") > 0) & (F.col("previous_units") > 0), rounded / 100).otherwise(0).cast(MONEY_SUM)
    effects = parts.withColumn("price_effect", price)
    return effects.select(
        "product_id", "previous_revenue", "current_revenue", "previous_units", "current_units",
        (F.col("current_revenue") - F.col("previous_revenue") - F.col("price_effect")).cast(MONEY_SUM).alias("volume_effect"), "price_effect",
    )


def products_bought_together(sales: DataFrame, one_in: int = 5000) -> DataFrame:
    """Pairs of products that share at least one basket in every `one_in`, with confidence and lift.

    A basket is what one pharmacy bought on one day. A pair can't be in more baskets than its rarer
    product, so products in too few baskets are dropped before any pairs are made.
    """
    basket = [F.col("pharmacy_id"), F.to_date("sale_date").alias("day")]
    items = active_sales(sales).filter("sale_date is not null").select(*basket, "product_id").distinct()
    baskets = items.select("pharmacy_id", "day").distinct().agg(F.count(F.lit(1)).alias("_all"))
    held = with_scalars(items.groupBy("product_id").count(), baskets).filter(F.col("count") * one_in >= F.col("_all"))
    frequent = items.join(held.select("product_id"), "product_id", "left_semi")
    a, b = frequent.withColumnRenamed("product_id", "product_a"), frequent.withColumnRenamed("product_id", "product_b")
    pairs = a.join(b, ["pharmacy_id", "day"]).filter("product_a < product_b").groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets"))
    side = lambda name: held.select(F.col("product_id").alias(f"product_{name}"), F.col("count").alias(f"_{name}"))
    known = with_scalars(pairs.join(side("a"), "product_a").join(side("b"), "product_b"), baskets)
    shared = F.col("baskets")
    return known.filter(shared * one_in >= F.col("_all")).select(
        "product_a", "product_b", "baskets", (shared / F.col("_a")).alias("a_then_b"), (shared / F.col("_b")).alias("b_then_a"),
        (shared.cast("double") * F.col("_all") / (F.col("_a").cast("double") * F.col("_b"))).alias("lift"),
    )
