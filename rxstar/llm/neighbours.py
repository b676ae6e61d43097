"""Approximate nearest neighbours by cosine, with a robust-pruned directed graph per shard.

Vectors are dealt to shards of bounded size. In each shard a graph is grown: a greedy search for
every vector proposes its neighbours, and pruning keeps a few that point in different directions.
A neighbour is dropped only if a nearer one is closer to it by the relaxation factor, which leaves
some long edges that keep searches short. Queries run a beam search in every shard.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD_VECTORS = 10_000
QUERY_BLOCK = 8_192
DEGREE = 24
BUILD_BEAM = 48
SEARCH_BEAM = 128
RELAXATION = 1.2
BATCH = 512

GRAPH_DDL = "ids array<bigint>, length int, shard bigint, node int, near array<int>, first boolean"
GRAPH_SCHEMA = pa.schema([
    ("ids", pa.list_(pa.int64())), ("length", pa.int32()), ("shard", pa.int64()), ("node", pa.int32()), ("near", pa.list_(pa.int32())), ("first", pa.bool_()),
])


def beam_search(vectors: np.ndarray, graph: np.ndarray, queries: np.ndarray, start: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The `width` nearest nodes that a greedy search finds for each query: (nodes, distances), nearest first.

    Vectors are of unit length and distances are 1 - cosine. Unused places hold node -1.
    """
    count = len(queries)
    nodes = np.full((count, width), -1, dtype=np.int32)
    away = np.full((count, width), np.inf, dtype=np.float32)
    done = np.zeros((count, width), dtype=bool)
    nodes[:, 0] = start
    away[:, 0] = 1 - queries @ vectors[start]
    while True:
        open_away = np.where(done, np.inf, away)
        pick = open_away.argmin(axis=1)
        rows = np.flatnonzero(np.isfinite(open_away[np.arange(count), pick]))
        if not len(rows):
            return nodes, away
        done[rows, pick[rows]] = True
        near = graph[nodes[rows, pick[rows]]]
        gap = 1 - np.einsum("bd,brd->br", queries[rows], vectors[near])
        gap[(near < 0) | (near[:, :, None] == nodes[rows][:, None, :]).any(axis=2)] = np.inf
        all_away = np.concatenate([away[rows], gap], axis=1)
        best = np.argsort(all_away, axis=1, kind="stable")[:, :width]
        nodes[rows] = np.take_along_axis(np.concatenate([nodes[rows], near], axis=1), best, axis=1)
        done[rows] = np.take_along_axis(np.concatenate([done[rows], np.zeros_like(near, dtype=bool)], axis=1), best, axis=1)
        away[rows] = np.take_along_axis(all_away, best, axis=1)
        done[rows] |= ~np.isfinite(away[rows])


def prune(vectors: np.ndarray, points: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Choose up to `DEGREE` diverse neighbours for each point from its candidates (-1: none)."""
    found = vectors[candidates]
    away = 1 - np.einsum("bd,bcd->bc", vectors[points], found)
    same = candidates[:, :, None] == candidates[:, None, :]
    repeated = np.tril(same, -1).any(axis=2)
    away[(candidates < 0) | (candidates == points[:, None]) | repeated] = np.inf
    alive = away.copy()
    rows = np.arange(len(points))
    chosen = np.full((len(points), DEGREE), -1, dtype=np.int32)
    for k in range(DEGREE):
        pick = alive.argmin(axis=1)
        ok = np.isfinite(alive[rows, pick])
        if not ok.any():
            break
        chosen[ok, k] = candidates[rows, pick][ok]
        between = 1 - np.einsum("bd,bcd->bc", found[rows, pick], found)
        # Distances here are half the squared ones, so the factor is squared too.
        alive[RELAXATION**2 * between <= away] = np.inf
        alive[rows, pick] = np.inf
    return chosen


def grow_graph(vectors: np.ndarray) -> tuple[np.ndarray, int]:
    """The neighbour lists of unit vectors, and the node where searches start: the one nearest the mean."""
    count = len(vectors)
    start = int((vectors @ vectors.mean(axis=0)).argmax())
    order = np.random.default_rng(0).permutation(count).astype(np.int32)
    # Lists have spare room, so that most edges back can be added without pruning at once.
    graph = np.full((count, 2 * DEGREE), -1, dtype=np.int32)
    for k in range(1, 5):
        graph[order, k - 1] = np.roll(order, k * k)
    # Vectors of one batch do not see each other, so a second round lets them meet.
    for at in [*range(0, count, BATCH)] * 2:
        points = order[at : at + BATCH]
        nodes, _ = beam_search(vectors, graph, vectors[points], start, BUILD_BEAM)
        chosen = prune(vectors, points, np.concatenate([nodes, graph[points]], axis=1))
        graph[points, :DEGREE], graph[points, DEGREE:] = chosen, -1
        add_back(vectors, graph, np.repeat(points, DEGREE), chosen.ravel())
    return graph, start


def add_back(vectors: np.ndarray, graph: np.ndarray, sources: np.ndarray, targets: np.ndarray) -> None:
    """Add an edge back to the source for every (source, target); lists that overflow are pruned."""
    new = (targets >= 0) & (graph[targets] != sources[:, None]).all(axis=1)
    sources, targets = sources[new], targets[new]
    order = np.argsort(targets, kind="stable")
    sources, targets = sources[order], targets[order]
    nodes, first, counts = np.unique(targets, return_index=True, return_counts=True)
    used = (graph[nodes] >= 0).sum(axis=1)
    fits = used + counts <= graph.shape[1]
    rank = np.arange(len(targets)) - np.repeat(first, counts)
    place = np.repeat(used, counts) + rank
    easy = np.repeat(fits, counts)
    graph[targets[easy], place[easy]] = sources[easy]
    for node, begin, size in zip(nodes[~fits], first[~fits], counts[~fits]):
        new = sources[begin : begin + size]
        kept = prune(vectors, np.array([node]), np.concatenate([graph[node], new])[None, :])[0]
        graph[node, :DEGREE], graph[node, DEGREE:] = kept, -1


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as a matrix of doubles."""
    flat = column.combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)


def unit(rows: np.ndarray) -> np.ndarray:
    scaled = rows / np.abs(rows).max(axis=1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def build_shard(shard: pa.Table) -> pa.Table:
    graph, start = grow_graph(unit(matrix(shard["embedding"])))
    nodes = np.arange(len(graph))
    columns = [*(shard[name] for name in ("ids", "length", "shard")), pa.array(nodes), pa.array([row[row >= 0] for row in graph]), pa.array(nodes == start)]
    return pa.table(columns, names=GRAPH_SCHEMA.names).cast(GRAPH_SCHEMA).append_column("embedding", shard["embedding"])


def search_shard(count: int):
    """Search one block of queries in one shard: rows (query_id, vec_id, score)."""
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])

    def search(shard: pa.Table, asked: pa.Table) -> pa.Table:
        if not shard.num_rows or not asked.num_rows:
            return schema.empty_table()
        shard = shard.sort_by("node")
        vectors, queries = matrix(shard["embedding"]), matrix(asked["embedding"])
        graph = np.full((len(vectors), 2 * DEGREE), -1, dtype=np.int32)
        for node, near in enumerate(shard["near"].to_pylist()):
            graph[node, : len(near)] = near
        start = shard["first"].to_pylist().index(True)
        ids = shard["ids"].to_pylist()
        rows = []
        small, small_queries = unit(vectors), unit(queries)
        for at in range(0, len(queries), BATCH):
            nodes, _ = beam_search(small, graph, small_queries[at : at + BATCH], start, SEARCH_BEAM)
            for query_id, query, found in zip(asked["query_id"].to_pylist()[at : at + BATCH], queries[at : at + BATCH], nodes):
                near = np.unique(found[found >= 0])
                scores = (vectors[near] * query).sum(axis=1) / (np.linalg.norm(vectors[near], axis=1) * np.linalg.norm(query))
                hits = [(-s, i) for s, node in zip(scores.tolist(), near) for i in ids[node] if i != query_id]
                rows += [(query_id, i, -s) for s, i in sorted(hits)[:count]]
        return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(list(zip(*rows)) or [[], [], []], schema)], schema=schema)

    return search


def usable(vectors: DataFrame) -> DataFrame:
    """Distinct (vec_id, embedding) that have a direction: no null, NaN or infinite part, not all zero."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return (
        vectors.select("vec_id", "embedding")
        .filter("vec_id is not null and size(embedding) > 0")
        .filter(finite & F.exists("embedding", lambda x: x != 0))
        .distinct()
    )


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, count: int = 5) -> DataFrame:
    """The `count` nearest vectors found for each query: query_id, rank, vec_id, score (the cosine).

    `vectors` and `queries` hold vec_id and embedding. A query does not find rows with its own id.
    Ties go to the smaller vec_id. Rows without a usable vector take no part, repeated rows count
    once, and a query meets only vectors of its own length. Equal vectors are one node of the graph that
    carries the `count` + 1 smallest ids; others could never be among the nearest.
    """
    by_vector = Window.partitionBy("embedding").orderBy("vec_id")
    nodes = (
        usable(vectors).withColumn("place", F.row_number().over(by_vector)).filter(F.col("place") <= count + 1)
        .groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
        .withColumn("length", F.size("embedding"))
        .checkpoint()
    )
    asked = usable(queries).select(F.col("vec_id").alias("query_id"), "embedding", F.size("embedding").alias("length")).checkpoint()
    shards, blocks = nodes.count() // SHARD_VECTORS + 1, asked.count() // QUERY_BLOCK + 1
    graph = (
        nodes.withColumn("shard", F.pmod(F.xxhash64("embedding"), F.lit(shards)))
        .groupBy("length", "shard")
        .applyInArrow(build_shard, f"{GRAPH_DDL}, embedding {nodes.schema['embedding'].dataType.simpleString()}")
        .checkpoint()
    )
    keys = ["length", "shard", "block"]
    spread = graph.withColumn("block", F.explode(F.expr(f"sequence(0L, {blocks - 1}L)")))
    dealt = asked.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks))).withColumn(
        "shard", F.explode(F.expr(f"sequence(0L, {shards - 1}L)"))
    )
    found = spread.groupBy(*keys).cogroup(dealt.groupBy(*keys)).applyInArrow(search_shard(count), "query_id bigint, vec_id bigint, score double")
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).filter(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def neighbour_report(vectors: DataFrame) -> DataFrame:
    """The nearest neighbours of every fiftieth vector by id, among all vectors."""
    return nearest_neighbours(vectors, vectors.filter("vec_id % 50 = 0"))
