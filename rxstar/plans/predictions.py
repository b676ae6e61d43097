"""Named predictions over the tables at a location, learned from the sales before a cutoff."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from rxstar.operators import predictions
from rxstar.sources.tables import Tables

CUTOFF = dt.date(2025, 1, 1)


def predict_pharmacy_churn(spark: SparkSession, location: str, cutoff: dt.date = CUTOFF) -> DataFrame:
    """How likely each pharmacy is to buy nothing in the 90 days from the cutoff."""
    return predictions.predict_churn(Tables(spark, location).sale_records, cutoff)


def recommend_products(spark: SparkSession, location: str, cutoff: dt.date = CUTOFF, k: int = 10) -> DataFrame:
    """The products each pharmacy is most likely to buy next for the first time."""
    t = Tables(spark, location)
    return predictions.recommend_products(t.sale_records, t.products, t.pharmacies, cutoff, k)


def estimate_final_revenue(spark: SparkSession, location: str, cutoff: dt.date = CUTOFF) -> DataFrame:
    """Recorded and expected final revenue of the six months before the cutoff."""
    return predictions.estimate_final_revenue(Tables(spark, location).sale_records, cutoff)
