"""Predictions learned from the sales before a cutoff: churn, next purchases, final revenue.

No function here reads a sale from its cutoff on, neither to learn nor to predict.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxstar.functions.columns import MONEY_SUM, active_sales, day_start
from rxstar.functions.periods import add_months

QUIET_DAYS = 90
YEAR_DAYS = 365
SNAPSHOTS = 6
FEATURES = ["recency", "rhythm", "tenure", "orders_90", "orders_180", "orders_365", "revenue_365"]


def buyers_at(days: DataFrame, dates: list[dt.date]) -> DataFrame:
    """What is known at each date `at` about each pharmacy that bought in the year before it.

    `days` holds one row per pharmacy and day with orders. Counts and sums enter as logarithms, since
    a large buyer's hundredth order tells less than a small one's second. `label` is 1 for a pharmacy
    that bought nothing in the 90 days from the date on.
    """
    rows = days.withColumn("at", F.explode(F.array(*[F.lit(d) for d in dates])))
    age = F.date_diff("at", "day")
    rows = rows.withColumn("age", age).filter((F.col("age") > -QUIET_DAYS) & (F.col("age") <= 2 * YEAR_DAYS))
    before = F.when(F.col("age") > 0, F.col("age"))
    recent = lambda column, span: F.coalesce(F.sum(F.when(before <= span, F.col(column))), F.lit(0)).cast("double")
    known = rows.groupBy("pharmacy_id", "at").agg(
        F.min(before).alias("_last"), F.max(before).alias("_first"), F.count(before).alias("_days"),
        F.min((F.col("age") > 0).cast("double")).alias("label"),
        *[F.log1p(recent("orders", span)).alias(f"orders_{span}") for span in (90, 180, 365)],
        F.log1p(F.greatest(recent("revenue", 365), F.lit(0.0))).alias("revenue_365"),
    )
    gap = (F.col("_first") - F.col("_last")) / F.greatest(F.col("_days") - 1, F.lit(1))
    return known.filter(F.col("_last") <= YEAR_DAYS).select(
        "pharmacy_id", "at", "label", F.log1p("_last").alias("recency"), F.log1p(F.col("_last") / (gap + 7)).alias("rhythm"),
        F.log1p("_first").alias("tenure"), *FEATURES[3:],
    )


def predict_churn(sales: DataFrame, cutoff: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """The chance that each pharmacy of the last year buys nothing in the 90 days from `cutoff`.

    A logistic regression learns from the same question asked at earlier dates, 90 days apart, whose
    answers are known by the cutoff. Where all earlier answers are alike, it predicts their share.
    """
    rows = active_sales(sales).filter(F.col("sale_date") < day_start(cutoff))
    days = rows.groupBy("pharmacy_id", F.to_date("sale_date").alias("day")).agg(F.count(F.lit(1)).alias("orders"), F.sum("final_amount").alias("revenue"))
    dates = [cutoff - dt.timedelta(days=QUIET_DAYS * k) for k in range(SNAPSHOTS + 1)]
    known = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(buyers_at(days, dates)).select("pharmacy_id", "at", "label", "features").persist()
    now, past = known.filter(F.col("at") == F.lit(cutoff)), known.filter(F.col("at") < F.lit(cutoff))
    count, quiet = past.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if not 0 < quiet < count:
        return now.select("pharmacy_id", F.lit(quiet / count if count else 0.5).alias("churn_probability"))
    model = LogisticRegression(regParam=0.01, maxIter=30).fit(past)
    return model.transform(now).select("pharmacy_id", vector_to_array("probability")[1].alias("churn_probability"))


POPULAR_MARGIN = 20  # candidates beyond k that may move up
AFFINITIES = (0.0, 0.25, 0.5, 1.0)


def ranked_candidates(history: DataFrame, products: DataFrame, buyers: DataFrame, k: int) -> DataFrame:
    """(pharmacy_id, product_id, popularity, affinity): the most popular products each buyer lacks, at least k if there are.

    A buyer of m products finds k others among the first k + m of the list of products by buyers. So the
    work grows with the purchases, not with pharmacies times products. `affinity` is how much more of
    its products a buyer takes from the product's category than others do.
    """
    bought = history.select("pharmacy_id", "product_id").distinct().persist()
    counts = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("popularity"))
    on_offer = products.filter("is_active and is_available").select(F.col("id").alias("product_id"), "category_id")
    listed = on_offer.join(counts, "product_id", "left").fillna(0, ["popularity"])
    # The catalogue is a dimension; one task can rank it.
    listed = listed.withColumn("place", F.row_number().over(Window.orderBy(F.desc("popularity"), "product_id")))
    reach = bought.join(buyers, "pharmacy_id", "left_semi").groupBy("pharmacy_id").agg(F.count(F.lit(1)).alias("m"))
    places = reach.select("pharmacy_id", "m", F.explode(F.sequence(F.lit(1), (F.col("m") + k + POPULAR_MARGIN).cast("int"))).alias("place"))
    lacking = places.join(listed, "place").join(bought, ["pharmacy_id", "product_id"], "left_anti")

    categories = products.select(F.col("id").alias("product_id"), "category_id")
    taken = bought.join(categories, "product_id").groupBy("pharmacy_id", "category_id").agg(F.count(F.lit(1)).alias("_mine"))
    shares = taken.groupBy("category_id").agg(F.sum("_mine").alias("_all"))
    total = shares.agg(F.sum("_all").alias("_total"))
    scored = lacking.join(taken, ["pharmacy_id", "category_id"], "left").join(shares, "category_id", "left").crossJoin(F.broadcast(total))
    expected = F.col("m") * F.coalesce("_all", F.lit(0)) / F.col("_total")
    affinity = (F.coalesce("_mine", F.lit(0)) + 5) / (expected + 5)
    return scored.select("pharmacy_id", "product_id", "popularity", "place", affinity.alias("affinity"))


def best_candidates(candidates: DataFrame, weight: float, k: int) -> DataFrame:
    """The k best candidates of each pharmacy, ranked from 1; ties go to the more popular, then the lower id."""
    score = (F.col("popularity") + 1) * F.pow("affinity", F.lit(weight))
    order = Window.partitionBy("pharmacy_id").orderBy(F.desc(score), "place")
    return candidates.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("pharmacy_id", "rank", "product_id")


def recommend_products(sales: DataFrame, products: DataFrame, pharmacies: DataFrame, cutoff: dt.date = dt.date(2025, 1, 1), k: int = 10) -> DataFrame:
    """The k products each active pharmacy has never bought and is most likely to buy next.

    Products that many pharmacies buy come first, moved up or down by the pharmacy's own leaning to
    their category. How much that leaning counts is learned: candidates from the sales up to 90
    days before the cutoff are compared with what was bought in those 90 days.
    """
    rows = active_sales(sales).filter(F.col("sale_date") < day_start(cutoff)).select("pharmacy_id", "product_id", "sale_date")
    buyers = pharmacies.filter("is_active").select(F.col("id").alias("pharmacy_id"))
    earlier = day_start(cutoff - dt.timedelta(days=QUIET_DAYS))
    next_bought = rows.filter(F.col("sale_date") >= earlier).select("pharmacy_id", "product_id").distinct()
    trial = ranked_candidates(rows.filter(F.col("sale_date") < earlier), products, buyers, k).persist()
    hits = {weight: best_candidates(trial, weight, k).join(next_bought, ["pharmacy_id", "product_id"], "left_semi").count() for weight in AFFINITIES}
    weight = max(AFFINITIES, key=lambda w: (hits[w], -w))
    return best_candidates(ranked_candidates(rows, products, buyers, k), weight, k)


REVENUE_MONTHS = 6


def month_number(moment: Column) -> Column:
    return F.year(moment) * 12 + F.month(moment)


def estimate_final_revenue(sales: DataFrame, cutoff: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """What each of the six months before `cutoff` will have sold once all late sales are recorded.

    Revenue is added up by sale month and by how many months later it was recorded. From one month of
    delay to the next, revenue grows by a factor that older months have already shown; a month's
    estimate is its recorded revenue times the factors it still has ahead.
    """
    known = active_sales(sales).filter((F.col("created_at") < day_start(cutoff)) & F.col("sale_date").isNotNull())
    month = F.trunc(F.to_date("sale_date"), "month")
    delay = F.greatest(month_number(F.col("created_at")) - month_number(F.col("sale_date")), F.lit(0))
    sums = known.groupBy(month.alias("month"), delay.alias("delay")).agg(F.sum("final_amount").cast(MONEY_SUM).alias("revenue"))
    # One number per calendar month and month of delay: the size of a calendar.
    by_month: dict[dt.date, dict[int, float]] = {}
    for r in sums.collect():
        by_month.setdefault(r["month"], {})[r["delay"]] = r["revenue"]
    age = {m: (cutoff.year - m.year) * 12 + cutoff.month - m.month - 1 for m in by_month}
    within = lambda m, delay: float(sum(v for d, v in by_month[m].items() if d <= delay))
    rows = []
    for back in range(REVENUE_MONTHS, 0, -1):
        start = add_months(cutoff, -back)
        recorded = sum(by_month.get(start, {}).values())
        factor = 1.0
        for delay in range(back - 1, max(age.values(), default=0)):
            older = [m for m in by_month if age[m] > delay]
            before, after = sum(within(m, delay) for m in older), sum(within(m, delay + 1) for m in older)
            factor *= after / before if before > 0 else 1.0
        rows.append((start, recorded, float(recorded) * factor))
    found = sales.sparkSession.createDataFrame([(m, str(r), e) for m, r, e in rows], "month date, recorded_revenue string, estimated_revenue double")
    return found.withColumn("recorded_revenue", F.col("recorded_revenue").cast(MONEY_SUM))
