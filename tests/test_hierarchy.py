"""Tree roll-ups: loops, links to missing rows and descendant sums, checked by walking in Python."""

from __future__ import annotations

from rxstar.operators import hierarchy
from tests.frames import d, table


def walk(parents: dict):
    """Ancestors of every node and whether its walk met a loop."""
    out = {}
    for n in parents:
        path, cur, loop = [n], n, False
        while True:
            p = parents[cur]
            if p is None or p not in parents:
                break
            if p in path:
                loop = True
                break
            path.append(p)
            cur = p
        out[n] = (path[1:], loop)
    return out


def test_category_rollup_with_loop_and_missing_parent(spark):
    # Made-up tree: 1 <- 2 <- 3, a loop 4 -> 5 -> 6 -> 5, and 7 pointing at a missing 99.
    parents = {1: None, 2: 1, 3: 2, 4: 5, 5: 6, 6: 5, 7: 99}
    cats = table(spark, "product_categories", [{"id": k, "parent_id": v, "name": f"c{k}"} for k, v in parents.items()])
    products = table(spark, "products", [{"id": 100 + k, "category_id": k, "name": "p", "code": f"P{k}"} for k in parents])
    own = {1: "1.00", 2: "2.00", 3: "4.00", 4: "8.00", 5: "16.00", 6: "32.00", 7: "64.00"}
    sales = table(spark, "sale_records", [
        {"id": k, "product_id": 100 + k, "pharmacy_id": 1, "quantity": 1, "unit_price": d(v), "total_price": d(v), "final_amount": d(v)}
        for k, v in own.items()
    ] + [{"id": 50, "product_id": 101, "pharmacy_id": 1, "quantity": 1, "unit_price": d("1"), "total_price": d("1"),
          "final_amount": d("500.00"), "is_active": False}])
    got = {r.category_id: r for r in hierarchy.category_rollup(cats, products, sales).collect()}
    for n, (ancestors, loop) in walk(parents).items():
        r = got[n]
        descendants = [m for m, (a, _) in walk(parents).items() if n in a]
        assert r.own_revenue == d(own[n])
        assert r.total_revenue == d(own[n]) + sum((d(own[m]) for m in descendants), d("0"))
        assert r.depth == (None if loop else len(ancestors))
        assert r.root_id == (None if loop else (ancestors[-1] if ancestors else n))


def test_manager_rollup_counts_whole_team(spark):
    # Made-up reporting lines: 1 manages 2 and 3, 3 manages 4; 5 and 6 manage each other.
    managers = {1: None, 2: 1, 3: 1, 4: 3, 5: 6, 6: 5}
    users = table(spark, "users", [{"id": k, "manager_id": v, "role": "sales_rep"} for k, v in managers.items()])
    sales = table(spark, "sale_records", [
        {"id": k, "product_id": 1, "pharmacy_id": 1, "sales_rep_id": k, "quantity": 1, "unit_price": d("1"),
         "total_price": d("1"), "final_amount": d(str(k * 10))}
        for k in managers
    ])
    got = {r.user_id: r for r in hierarchy.manager_rollup(users, sales).collect()}
    assert (got[1].team_size, got[1].team_revenue, got[1].depth) == (3, d("100.00"), 0)
    assert (got[3].team_size, got[3].team_revenue, got[3].depth) == (1, d("70.00"), 1)
    assert (got[4].team_size, got[4].depth) == (0, 2)
    assert got[5].depth is None and got[5].team_size == 1


def test_reporting_line_deeper_than_the_default_recursion_cap(spark):
    # Made-up chain of 120 users, each managed by the previous one.
    users = table(spark, "users", [{"id": i, "manager_id": i - 1 if i > 1 else None, "role": "sales_rep"} for i in range(1, 121)])
    sales = table(spark, "sale_records", [
        {"id": 1, "product_id": 1, "pharmacy_id": 1, "sales_rep_id": 120, "quantity": 1, "unit_price": d("1"),
         "total_price": d("1"), "final_amount": d("5.00")}
    ])
    got = {r.user_id: r for r in hierarchy.manager_rollup(users, sales).collect()}
    assert (got[120].depth, got[1].team_size, got[1].team_revenue) == (119, 119, d("5.00"))


def test_depth_takes_few_rounds(spark, monkeypatch):
    # Made-up chain of 1000 nodes.
    links = spark.createDataFrame([(i, i - 1) for i in range(1, 1000)], "start bigint, node bigint")
    rounds = []
    count = type(links).count
    monkeypatch.setattr(type(links), "count", lambda df: rounds.append(1) or count(df))
    above = hierarchy.ancestors(links)
    assert len(rounds) <= 12
    assert above.filter("depth != start - node").isEmpty() and count(above) == 999 * 1000 // 2
