"""Sketch-based estimates and a learned demand forecast.

Distinct customers use mergeable HLL sketches (exact while a sketch is still a coupon
list, so small counts are exact), quantiles use Spark's mergeable percentile sketch, and
both combine map-side, so a hot product never sends its raw rows through one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxstar.functions.columns import active_sales
from rxstar.functions.periods import add_months

HLL_LG_K = 14  # 2^14 buckets: relative standard error about 0.8%
QUANTILE_ACCURACY = 10_000  # rank error at most n / 10000


def approx_distinct_customers(sales: DataFrame) -> DataFrame:
    """Estimated distinct buying pharmacies per calendar month and product."""
    return (
        active_sales(sales)
        .filter(F.col("sale_date").isNotNull())
        .groupBy(F.trunc(F.to_date("sale_date"), "month").alias("month"), "product_id")
        .agg(F.hll_sketch_agg("pharmacy_id", HLL_LG_K).alias("_sketch"))
        .select("month", "product_id", F.hll_sketch_estimate("_sketch").cast("double").alias("customers_estimate"))
    )


def approx_order_value_quantiles(sales: DataFrame) -> DataFrame:
    """Exact count and estimated median and 90th percentile of final amount per product."""
    return active_sales(sales).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("final_amount", [0.5, 0.9], QUANTILE_ACCURACY).alias("_q"),
    ).select("product_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


# Candidate forecasters: the mean of the last k months before the forecast origin.
CANDIDATE_WINDOWS = (1, 2, 3, 4, 6, 9, 12)
HORIZON = 3


def monthly_units(sales: DataFrame, first: dt.date, stop: dt.date) -> DataFrame:
    """Zero-filled units per product and month in [first, stop), for products sold in that span."""
    sold = (
        active_sales(sales)
        .filter((F.col("sale_date") >= F.lit(first).cast("timestamp_ntz")) & (F.col("sale_date") < F.lit(stop).cast("timestamp_ntz")))
        .groupBy("product_id", F.trunc(F.to_date("sale_date"), "month").alias("month"))
        .agg(F.sum("quantity").cast("double").alias("units"))
    )
    months = sold.select("product_id").distinct().select(
        "product_id",
        F.explode(F.sequence(F.lit(first), F.lit(add_months(stop, -1)), F.expr("INTERVAL 1 MONTH"))).alias("month"),
    )
    return months.join(sold, ["product_id", "month"], "left").select(
        "product_id", "month", F.coalesce(F.col("units"), F.lit(0.0)).alias("units")
    )


def _trailing_mean(k: int, lag: int) -> F.Column:
    """Mean of the k months ending `lag` months before the current row (zero-filled series)."""
    w = Window.partitionBy("product_id").orderBy("month").rowsBetween(-(lag + k - 1), -lag)
    return F.avg("units").over(w)


def choose_window(history: DataFrame, start: dt.date, cutoff: dt.date) -> int:
    """Pick the trailing-mean window with the least absolute error when backtested on history.

    Every month from `start` on that has the longest window before it, or the last one if none has, is
    forecast at each horizon from data that precedes its origin; the errors of all products are summed
    per candidate, and only that small table of sums reaches the driver.
    """
    first_target = min(add_months(start, max(CANDIDATE_WINDOWS)), add_months(cutoff, -1))
    scored = []
    for k in CANDIDATE_WINDOWS:
        for h in range(1, HORIZON + 1):
            scored.append(F.abs(F.col("units") - F.coalesce(_trailing_mean(k, h), F.lit(0.0))).alias(f"e_{k}_{h}"))
    errors = history.select("month", *scored).filter(F.col("month") >= F.lit(first_target))
    totals = errors.agg(*[
        sum((F.sum(f"e_{k}_{h}") for h in range(1, HORIZON + 1)), F.lit(0.0)).alias(f"k{k}") for k in CANDIDATE_WINDOWS
    ]).first()
    return min(CANDIDATE_WINDOWS, key=lambda k: (totals[f"k{k}"], k))


def forecast_product_demand(sales: DataFrame, cutoff: dt.date = dt.date(2025, 1, 1), history_start: dt.date | None = None) -> DataFrame:
    """Units forecast for the three months from `cutoff` for every product sold in the year before.

    The model is a trailing mean whose window is learned by backtesting on all months before the
    cutoff, or those from `history_start` on; nothing from the cutoff on is read.
    """
    first = history_start or active_sales(sales).agg(F.to_date(F.min("sale_date"))).first()[0] or cutoff
    # The last year must be covered, for which products to forecast.
    start = min(first.replace(day=1), add_months(cutoff, -12))
    history = monthly_units(sales, start, cutoff)
    k = choose_window(history, first, cutoff)
    last_year = add_months(cutoff, -12)
    recent = history.filter(F.col("month") >= F.lit(add_months(cutoff, -k)))
    level = recent.groupBy("product_id").agg(F.avg("units").alias("level"))
    sold_last_year = (
        history.filter(F.col("month") >= F.lit(last_year)).groupBy("product_id").agg(F.sum("units").alias("_u"))
        .filter(F.col("_u") > 0)
        .select("product_id")
    )
    targets = [add_months(cutoff, i) for i in range(HORIZON)]
    return level.join(sold_last_year, "product_id", "left_semi").select(
        "product_id",
        F.explode(F.array(*[F.lit(m) for m in targets])).alias("month"),
        F.greatest(F.lit(0.0), F.col("level")).alias("predicted_units"),
    )
