"""Sales whose quantity or unit price is far from what is normal for their product."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxstar.functions.columns import active_sales, reasons

MEASURES = {"price": "unit_price", "quantity": "quantity"}
EXACT = "decimal(20,2)"


def quartiles(sales: DataFrame) -> DataFrame:
    """(product_id, measure, q1, q3): exact quartiles times four, interpolated between neighbours.

    Equal values are counted before anything is brought together, so a product with a large share of all
    sales is a list of its different values. A quartile at position p = (n - 1) / 4 * k lies between the
    values that cover the positions below and above; four times as large, it needs no rounding.
    """
    values = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(c).cast(EXACT).alias("value")) for m, c in MEASURES.items()])
    counts = sales.select("product_id", F.explode(values).alias("v")).select("product_id", "v.*").groupBy("product_id", "measure", "value").count()
    order = Window.partitionBy("product_id", "measure").orderBy("value")
    covered = counts.withColumn("end", F.sum("count").over(order)).withColumn(
        "n", F.sum("count").over(Window.partitionBy("product_id", "measure"))
    )

    def at(position: Column) -> Column:
        """The value at a position counted from 0."""
        return F.min(F.when(F.col("end") > position, F.col("value")))

    def quartile(k: int) -> Column:
        steps = (F.col("n") - 1) * k
        below, above = at(F.floor(steps / 4)), at(F.ceil(steps / 4))
        return (below * 4 + (above - below) * F.max(steps % 4).cast("decimal(1,0)")).cast(EXACT)

    return covered.groupBy("product_id", "measure").agg(quartile(1).alias("q1"), quartile(3).alias("q3"))


def flag_unusual_sales(sales: DataFrame, width: float | Decimal = 3) -> DataFrame:
    """Active sales with a quantity or price more than `width` quartile distances outside the quartiles."""
    rows = active_sales(sales)
    far = F.lit(Decimal(str(width))) * (F.col("q3") - F.col("q1"))
    limits = quartiles(rows).withColumns({"low": F.col("q1") - far, "high": F.col("q3") + far})
    wide = limits.groupBy("product_id").agg(*[
        F.max(F.when(F.col("measure") == m, F.col(side))).alias(f"_{m}_{side}") for m in MEASURES for side in ("low", "high")
    ])
    checks = []
    for measure, column in MEASURES.items():
        value = F.col(column).cast(EXACT) * 4
        checks += [(f"{measure}_high", value > F.col(f"_{measure}_high")), (f"{measure}_low", value < F.col(f"_{measure}_low"))]
    flagged = rows.join(wide, "product_id").select("id", "product_id", reasons(checks).alias("reasons"))
    return flagged.filter(F.size("reasons") > 0)
