"""Roll-ups along parent links: the category tree and the reporting line of staff.

Ancestors are found by pointer doubling: each round doubles how far up every node has looked, so a tree
of depth 1000 takes ten rounds. A loop ends once its nodes have all been seen (and is reported), and a
link to a missing row ends the line. The tables walked are dimensions (categories, users), and the
per-node revenues are aggregated from sales before they meet them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxstar.functions.columns import MONEY_SUM, active_sales, zero_sum
from rxstar.sources.tables import shared_root


def parent_links(nodes: DataFrame) -> DataFrame:
    """(start, node): the parent of each node of (id, parent) whose parent exists."""
    known = nodes.select(F.col("id").alias("node"))
    return nodes.select(F.col("id").alias("start"), F.col("parent").alias("node")).join(known, "node", "left_semi").select("start", "node")


def ancestors(links: DataFrame) -> DataFrame:
    """(start, node, depth): every other node above each node, and how many links lie between them."""
    shared_root(links.sparkSession)
    jumps = links.checkpoint()  # to the node `span` links above
    found = jumps.filter("start != node").withColumn("depth", F.lit(1)).checkpoint()
    span, count = 1, found.count()
    while True:
        above = found.select(F.col("start").alias("node"), F.col("node").alias("_above"), "depth")
        further = jumps.join(above, "node").select("start", F.col("_above").alias("node"), (F.col("depth") + span).alias("depth"))
        found = found.unionByName(further.filter("start != node")).groupBy("start", "node").agg(F.min("depth").alias("depth")).checkpoint()
        before, count = count, found.count()
        if count == before:
            return found
        following = jumps.select(F.col("start").alias("node"), F.col("node").alias("_above"))
        jumps = jumps.join(following, "node").select("start", F.col("_above").alias("node")).checkpoint()
        span *= 2


def line_summary(nodes: DataFrame, links: DataFrame, above: DataFrame) -> DataFrame:
    """Per node: its depth and the root of its tree, both null where the way up never ends."""
    circle = links.filter("start = node").select("start").union(
        links.join(above.select(F.col("start").alias("node"), F.col("node").alias("start")), ["start", "node"]).select("start")
    ).distinct()
    looped = circle.union(above.join(circle.select(F.col("start").alias("node")), "node", "left_semi").select("start")).distinct()
    top = above.groupBy("start").agg(F.max("depth").alias("depth"), F.max_by("node", "depth").alias("root_id"))
    ids = nodes.select(F.col("id").alias("start")).join(looped.withColumn("_looped", F.lit(True)), "start", "left").join(top, "start", "left")
    ends = F.col("_looped").isNull()
    return ids.select(
        F.col("start").alias("id"), F.when(ends, F.coalesce("depth", F.lit(0))).cast("int").alias("depth"),
        F.when(ends, F.coalesce("root_id", "start")).alias("root_id"),
    )


def descendant_totals(above: DataFrame, own: DataFrame) -> DataFrame:
    """Per node: count and summed `own_revenue` of every node having it as an ancestor."""
    below = above.select(F.col("node").alias("id"), F.col("start").alias("member"))
    return below.join(own.select(F.col("id").alias("member"), F.col("own_revenue").alias("_r")), "member", "left").groupBy(
        "id"
    ).agg(F.count(F.lit(1)).alias("members"), F.sum("_r").cast(MONEY_SUM).alias("members_revenue"))


def category_rollup(categories: DataFrame, products: DataFrame, sales: DataFrame) -> DataFrame:
    """Each category's own revenue, revenue including all descendants, depth and root."""
    per_product = active_sales(sales).groupBy("product_id").agg(F.sum("final_amount").alias("_r"))
    per_category = per_product.join(
        products.select(F.col("id").alias("product_id"), F.col("category_id").alias("id")), "product_id"
    ).groupBy("id").agg(F.sum("_r").cast(MONEY_SUM).alias("own_revenue"))
    nodes = categories.select("id", F.col("parent_id").alias("parent"))
    own = nodes.select("id").join(per_category, "id", "left").select("id", zero_sum(F.col("own_revenue")).alias("own_revenue"))
    links = parent_links(nodes)
    above = ancestors(links)
    summary = line_summary(nodes, links, above)
    below = descendant_totals(above, own)
    return own.join(summary, "id", "left").join(below, "id", "left").select(
        F.col("id").alias("category_id"),
        "depth",
        "root_id",
        "own_revenue",
        (F.col("own_revenue") + zero_sum(F.col("members_revenue"))).cast(MONEY_SUM).alias("total_revenue"),
    )


def manager_rollup(users: DataFrame, sales: DataFrame) -> DataFrame:
    """Each user's own revenue, the size and revenue of everyone reporting to them, and depth."""
    per_rep = (
        active_sales(sales)
        .filter(F.col("sales_rep_id").isNotNull())
        .groupBy(F.col("sales_rep_id").alias("id"))
        .agg(F.sum("final_amount").cast(MONEY_SUM).alias("own_revenue"))
    )
    nodes = users.select("id", F.col("manager_id").alias("parent"))
    own = nodes.select("id").join(per_rep, "id", "left").select("id", zero_sum(F.col("own_revenue")).alias("own_revenue"))
    links = parent_links(nodes)
    above = ancestors(links)
    summary = line_summary(nodes, links, above)
    below = descendant_totals(above, own)
    return own.join(summary, "id", "left").join(below, "id", "left").select(
        F.col("id").alias("user_id"),
        "depth",
        F.coalesce(F.col("members"), F.lit(0)).cast("bigint").alias("team_size"),
        "own_revenue",
        (F.col("own_revenue") + zero_sum(F.col("members_revenue"))).cast(MONEY_SUM).alias("team_revenue"),
    )
