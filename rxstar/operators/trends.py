"""Resampled series, endpoint-slope trends, forecasts, regressions and seasonality.

Series are aggregates (one row per bucket, or per product and month), so the only
windows here run over aggregated rows. Per-product trends never build the zero-filled
series: zero months add nothing to the sums, and the sums over x = 0..n-1 have closed
forms, so one grouped aggregate per product gives the exact answer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxstar.functions.columns import MONEY_SUM, active_sales, date_range_condition
from rxstar.functions.frames import with_scalars
from rxstar.functions.periods import RESAMPLE_LOOKBACK_DAYS, bucket_start, spine

def _metric_value(metric: str) -> Column:
    if metric == "revenue":
        return F.sum("final_amount").cast(MONEY_SUM)
    if metric == "orders":
        return F.count(F.lit(1)).cast(MONEY_SUM)
    if metric == "customers":
        return F.count_distinct("pharmacy_id").cast(MONEY_SUM)
    raise ValueError(f"unknown metric {metric!r}")


def resample_sales(sales: DataFrame, metric: str = "revenue", period: str = "monthly", as_of: dt.date = dt.date(2025, 6, 30)) -> DataFrame:
    """Gap-free series of revenue, orders or distinct customers per day, week or month.

    Covers the buckets from the first to the last one holding a sale in the look-back
    window (90 days, 52 weeks or 365 days before as_of); empty buckets get 0.
    """
    if period not in RESAMPLE_LOOKBACK_DAYS:
        raise ValueError(f"unknown period {period!r}")
    start = as_of - dt.timedelta(days=RESAMPLE_LOOKBACK_DAYS[period])
    window = active_sales(sales).filter(date_range_condition(F.col("sale_date"), start, as_of))
    per_bucket = window.groupBy(bucket_start(F.col("sale_date"), period).alias("bucket_start")).agg(
        _metric_value(metric).alias("value")
    )
    bounds = per_bucket.agg(F.min("bucket_start").alias("lo"), F.max("bucket_start").alias("hi"))
    buckets = bounds.filter(F.col("lo").isNotNull()).select(
        F.explode(spine(F.col("lo"), F.col("hi"), period)).alias("bucket_start")
    )
    return buckets.join(per_bucket, "bucket_start", "left").select(
        "bucket_start", F.coalesce(F.col("value"), F.lit(0).cast(MONEY_SUM)).alias("value")
    )


def _direction(slope: Column) -> Column:
    return F.when(slope > 0, F.lit("increasing")).when(slope < 0, F.lit("decreasing")).otherwise(F.lit("stable"))


def _endpoint_trend(n: Column, first: Column, last: Column, total: Column) -> dict[str, Column]:
    """Endpoint slope (last - first) / (n - 1), direction and strength abs(slope) / mean."""
    slope = F.when(n > 2, (last - first) / (n - F.lit(1))).otherwise(F.lit(0.0))
    strength = F.when((n > 2) & (total > 0), F.abs(slope) / (total / n)).otherwise(F.lit(0.0))
    return {"slope": slope, "direction": _direction(slope), "strength": strength}


def trend_summary(series: DataFrame) -> DataFrame:
    """Direction and strength of a series (bucket_start, value) from its endpoint slope; one row."""
    v = F.col("value").cast("double")
    stats = series.agg(
        F.count(F.lit(1)).cast("int").alias("n"),
        F.min_by(v, "bucket_start").alias("first"),
        F.max_by(v, "bucket_start").alias("last"),
        F.coalesce(F.sum(v), F.lit(0.0)).alias("total"),
    )
    t = _endpoint_trend(F.col("n"), F.col("first"), F.col("last"), F.col("total"))
    return stats.select(
        "n",
        t["slope"].alias("slope"),
        t["direction"].alias("direction"),
        t["strength"].alias("strength"),
        "last",
    )


def trend_forecast(series: DataFrame, periods: int = 3) -> DataFrame:
    """max(0, last + slope * i) for i in 1..periods after the last bucket; no rows for no series."""
    if not 1 <= periods <= 12:
        raise ValueError("periods must be between 1 and 12")
    summary = trend_summary(series).filter(F.col("n") > 0)
    return summary.select(F.explode(F.sequence(F.lit(1), F.lit(periods))).alias("period"), "last", "slope").select(
        "period", F.greatest(F.lit(0.0), F.col("last") + F.col("slope") * F.col("period")).alias("forecasted_value")
    )


def sales_trend_analysis(series: DataFrame, metric: str, period: str, periods: int = 3) -> DataFrame:
    """The trend answer for one series: name, direction, strength, seasonal flag, forecast; one row."""
    summary = trend_summary(series)
    forecast = F.transform(
        F.sequence(F.lit(1), F.lit(periods)),
        lambda i: F.struct(
            i.alias("period"), F.greatest(F.lit(0.0), F.col("last") + F.col("slope") * i).alias("forecasted_value")
        ),
    )
    name = metric[:1].upper() + metric[1:] + " Trend Analysis"
    return summary.select(
        F.lit(name).alias("analysis_name"),
        F.col("direction").alias("trend_direction"),
        F.col("strength").alias("trend_strength"),
        F.lit(False).alias("seasonal_pattern"),
        F.when(F.col("n") > 0, forecast).alias("forecast"),
        F.lit(period).alias("analysis_period"),
    )


def _product_months(sales: DataFrame) -> DataFrame:
    """Revenue per product and calendar month of sale date, over the given sales."""
    return sales.filter(F.col("sale_date").isNotNull()).groupBy(
        "product_id", F.trunc(F.to_date("sale_date"), "month").alias("month")
    ).agg(F.sum("final_amount").cast(MONEY_SUM).alias("revenue"))


def product_trends(sales: DataFrame, as_of: dt.date = dt.date(2025, 6, 30)) -> DataFrame:
    """Endpoint-slope trend and three-month forecast of every product's monthly revenue.

    Each product's series runs from its own first to last sold month in the trailing year,
    zero-filled; only its first, last and total values matter, so no spine is built.
    """
    window = active_sales(sales).filter(
        date_range_condition(F.col("sale_date"), as_of - dt.timedelta(days=365), as_of)
    )
    v = F.col("revenue").cast("double")
    stats = _product_months(window).groupBy("product_id").agg(
        (F.months_between(F.max("month"), F.min("month")).cast("int") + 1).alias("n"),
        F.min_by(v, "month").alias("first"),
        F.max_by(v, "month").alias("last"),
        F.sum(v).alias("total"),
    )
    t = _endpoint_trend(F.col("n"), F.col("first"), F.col("last"), F.col("total"))
    out = stats.select(
        "product_id", "n", t["slope"].alias("slope"), t["direction"].alias("direction"),
        t["strength"].alias("strength"), "last",
    )
    for i in (1, 2, 3):
        out = out.withColumn(
            f"forecast_{i}", F.greatest(F.lit(0.0), F.col("last") + F.col("slope") * F.lit(float(i)))
        )
    return out.drop("last")


def trend_regression(sales: DataFrame) -> DataFrame:
    """Least-squares line of each product's zero-filled monthly revenue on x = 0..n-1.

    Sums are exact decimals: the sums over x have closed forms, zero months add nothing to
    the sums over y, and n-scaled centred moments are formed before any division, so a
    constant series is recognised exactly (r2 and correlation null) and large revenues do
    not lose precision to cancellation.
    """
    months = _product_months(active_sales(sales))
    # x of a month is its distance from the product's first month: x = idx - min(idx).
    idx = (F.year("month") * 12 + F.month("month")).cast("bigint")
    y = F.col("revenue").cast("decimal(38,2)")
    raw = months.groupBy("product_id").agg(
        F.min(idx).alias("lo"),
        F.max(idx).alias("hi"),
        F.sum(y).alias("sy"),
        F.sum(y * idx).alias("siy"),
        F.sum(y * y).alias("syy"),
    )
    stats = raw.select(
        "product_id",
        (F.col("hi") - F.col("lo") + 1).alias("n"),
        "sy",
        (F.col("siy") - F.col("lo").cast("decimal(20,0)") * F.col("sy")).alias("sxy"),
        "syy",
    )
    n = F.col("n")
    sx = n * (n - 1) / 2
    sxx = (n - 1) * n * (n * 2 - 1) / 6
    nsxx = (n * sxx - sx * sx).cast("decimal(38,0)")
    nsxy = n.cast("decimal(20,0)") * F.col("sxy") - sx.cast("decimal(20,0)") * F.col("sy")
    nsyy = n.cast("decimal(20,0)") * F.col("syy") - F.col("sy") * F.col("sy")
    slope = F.when(n > 1, nsxy.cast("double") / nsxx.cast("double"))
    intercept = F.when(n > 1, (F.col("sy").cast("double") - slope * sx.cast("double")) / n).otherwise(
        F.col("sy").cast("double")
    )
    varying = (n > 1) & (nsyy != 0)
    r2 = F.when(varying, (nsxy.cast("double") * nsxy.cast("double")) / (nsxx.cast("double") * nsyy.cast("double")))
    corr = F.when(varying, nsxy.cast("double") / F.sqrt(nsxx.cast("double") * nsyy.cast("double")))
    return stats.select(
        "product_id",
        n.cast("int").alias("n"),
        slope.alias("slope"),
        intercept.alias("intercept"),
        r2.alias("r2"),
        corr.alias("correlation"),
        (intercept + slope * n).alias("next_value"),
    )


def seasonal_index(sales: DataFrame, threshold: float = 0.2) -> DataFrame:
    """Mean revenue of each calendar month number over the zero-filled span, against the overall mean.

    The span runs from the first to the last month with a sale; its length is bounded by
    the calendar, not by the data, so its spine is small.
    """
    monthly = (
        active_sales(sales)
        .filter(F.col("sale_date").isNotNull())
        .groupBy(F.trunc(F.to_date("sale_date"), "month").alias("month_start"))
        .agg(F.sum("final_amount").cast(MONEY_SUM).alias("revenue"))
    )
    bounds = monthly.agg(F.min("month_start").alias("lo"), F.max("month_start").alias("hi"))
    months = bounds.filter(F.col("lo").isNotNull()).select(
        F.explode(spine(F.col("lo"), F.col("hi"), "monthly")).alias("month_start")
    )
    series = months.join(monthly, "month_start", "left").select(
        "month_start", F.coalesce(F.col("revenue"), F.lit(0).cast(MONEY_SUM)).cast("double").alias("revenue")
    )
    overall = series.agg(F.avg("revenue").alias("overall_mean"))
    per_number = series.groupBy(F.month("month_start").alias("month")).agg(F.avg("revenue").alias("month_mean"))
    si = F.when(F.col("overall_mean") != 0, F.col("month_mean") / F.col("overall_mean"))
    return with_scalars(per_number, overall).select(
        F.col("month").cast("int"), si.alias("seasonal_index"), (F.abs(si - 1) > F.lit(threshold)).alias("flagged")
    )
