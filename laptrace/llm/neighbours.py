"""Nearest vectors from one navigable small-world graph per shard.

Distinct vectors are spread over shards of bounded size.  Each shard builds a
hierarchical navigable small-world graph and stores it as flat arrays: the
vectors, and for every level a row of neighbour numbers per vector.  Queries
visit all shards in blocks, and the shards' results are merged.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laptrace.llm.staging import staged

SHARD_VECTORS = 4096
QUERY_BLOCK = 8192  # about as many bytes as a shard, so that neither is copied more than needed
LINKS = 12  # per vector and level; twice as many on the ground level
BUILD_WIDTH = 48
SEARCH_WIDTH = 96


class Graph(NamedTuple):
    vectors: np.ndarray  # (vectors, dimensions)
    links: np.ndarray  # (levels, vectors, 2 * LINKS) neighbour numbers, -1 where there are fewer
    entry: int


def _distances(vectors: np.ndarray, to: np.ndarray) -> np.ndarray:
    gap = vectors - to
    return np.einsum("ij,ij->i", gap, gap)


def _search_level(vectors: np.ndarray, links: np.ndarray, to: np.ndarray, entries: list[tuple[float, int]], width: int) -> list[tuple[float, int]]:
    """Best-first walk over one level: up to ``width`` nearest vectors found, with squared distances."""
    seen = np.zeros(len(vectors), bool)
    seen[[v for _, v in entries]] = True
    frontier = list(entries)
    heapq.heapify(frontier)
    found = [(-d, v) for d, v in entries]
    heapq.heapify(found)
    while frontier:
        distance, at = heapq.heappop(frontier)
        if distance > -found[0][0] and len(found) >= width:
            break
        near = links[at]
        near = near[near >= 0]
        near = near[~seen[near]]
        if not len(near):
            continue
        seen[near] = True
        for d, v in zip(_distances(vectors[near], to).tolist(), near.tolist()):
            if len(found) < width:
                heapq.heappush(found, (-d, v))
                heapq.heappush(frontier, (d, v))
            elif d < -found[0][0]:
                heapq.heapreplace(found, (-d, v))
                heapq.heappush(frontier, (d, v))
    return sorted((-d, v) for d, v in found)


def _spread_out(vectors: np.ndarray, near: list[tuple[float, int]], most: int) -> list[int]:
    """Neighbours that are closer to the vector than to any neighbour already chosen; the nearest others fill up."""
    numbers = np.array([v for _, v in near])
    own = vectors[numbers]
    squares = np.einsum("ij,ij->i", own, own)
    between = squares[:, None] + squares[None, :] - 2 * (own @ own.T)
    to = np.array([d for d, _ in near])
    shaded = np.zeros(len(near), bool)
    chosen = []
    for k in range(len(near)):
        if not shaded[k]:
            chosen.append(k)
            if len(chosen) == most:
                break
            shaded |= between[k] < to
    taken = set(chosen)
    spare = [k for k in range(len(near)) if k not in taken][: most - len(chosen)]
    return numbers[chosen + spare].tolist()


def build_graph(vectors: np.ndarray, seed: int = 0) -> Graph:
    """Insert the vectors one by one; levels are drawn from a seeded generator."""
    n = len(vectors)
    levels = (-np.log(1 - np.random.default_rng(seed).random(n)) / math.log(LINKS)).astype(int)
    links = np.full((int(levels.max(initial=0)) + 1, n, 2 * LINKS), -1, np.int32)
    entry, top = 0, int(levels[0]) if n else 0
    for new in range(1, n):
        to, level = vectors[new], int(levels[new])
        near = [(float(_distances(vectors[entry : entry + 1], to)[0]), entry)]
        for at in range(top, level, -1):
            near = _search_level(vectors, links[at], to, near[:1], 1)
        for at in range(min(top, level), -1, -1):
            most = LINKS if at else 2 * LINKS
            near = _search_level(vectors, links[at], to, near, BUILD_WIDTH)
            chosen = _spread_out(vectors, near, LINKS)
            links[at, new, : len(chosen)] = chosen
            for other in chosen:
                row = links[at, other]
                free = int(np.count_nonzero(row >= 0))
                if free < most:
                    row[free] = new
                else:
                    both = np.append(row[:most], new)
                    gaps = _distances(vectors[both], vectors[other])
                    order = np.argsort(gaps, kind="stable")
                    kept = _spread_out(vectors, list(zip(gaps[order].tolist(), both[order].tolist())), most)
                    row[: len(kept)] = kept
        if level > top:
            entry, top = new, level
    return Graph(vectors, links, entry)


def search_graph(graph: Graph, to: np.ndarray, k: int) -> list[tuple[float, int]]:
    """About the ``k`` nearest vectors, as squared distance and number."""
    if not len(graph.vectors):
        return []
    near = [(float(_distances(graph.vectors[graph.entry : graph.entry + 1], to)[0]), graph.entry)]
    for level in range(len(graph.links) - 1, 0, -1):
        near = _search_level(graph.vectors, graph.links[level], to, near[:1], 1)
    return _search_level(graph.vectors, graph.links[0], to, near, max(SEARCH_WIDTH, k))[:k]


def usable(vector: Column) -> Column:
    """Whether a vector is not null, not all zero, and has only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """For each query its ``k`` nearest vectors other than itself, nearest first, ties to the smaller id.

    Both tables have ``vec_id`` and ``embedding``; vectors of one length are
    compared with each other.  Null, zero and non-finite vectors take no part.
    Equal vectors are one node of a graph and keep their ``k + 1`` smallest
    ids, more than any query can use.  Returns ``query_id``, ``rank``,
    ``vec_id`` and ``score``, the Euclidean distance in double precision.
    """
    clean = vectors.where(usable(F.col("embedding"))).select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    salted = clean.groupBy("vector", F.pmod(F.xxhash64("vec_id"), F.lit(64)).alias("salt"))  # a common vector meets in steps
    smallest = salted.agg(F.slice(F.array_sort(F.collect_set("vec_id")), 1, k + 1).alias("ids")).groupBy("vector")
    nodes = staged(smallest.agg(F.slice(F.array_sort(F.flatten(F.collect_list("ids"))), 1, k + 1).alias("ids")), "distinct-vectors")
    shards = max(1, math.ceil(nodes.count() / SHARD_VECTORS))
    sharded = nodes.withColumn("shard", F.pmod(F.xxhash64(F.lit("shard"), "vector"), F.lit(shards)).cast("int"))

    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        matrix = np.stack(rows["vector"].to_numpy())
        graph = build_graph(matrix)
        ids = rows["ids"]
        return pd.DataFrame(
            {
                "shard": [key[0]], "size": [key[1]], "entry": [graph.entry], "levels": [len(graph.links)],
                "vectors": [matrix.tobytes()], "links": [graph.links.tobytes()],
                "ids": [np.concatenate(ids.to_list()).astype(np.int64).tobytes()], "n_ids": [ids.map(len).to_numpy(np.int64).tobytes()],
            }
        )

    index_schema = "shard int, size int, entry int, levels int, vectors binary, links binary, ids binary, n_ids binary"
    spread = sharded.withColumn("size", F.size("vector")).repartition(shards, "shard", "size")  # else small shards share a task
    index = staged(spread.groupBy("shard", "size").applyInPandas(build, index_schema), "graph-index")

    asked = queries.where(usable(F.col("embedding"))).select(F.col("vec_id").alias("query_id"), F.col("embedding").cast("array<double>").alias("vector"))
    blocks = staged(asked, "queries")
    n_blocks = max(1, math.ceil(blocks.count() / QUERY_BLOCK))
    blocks = (
        blocks.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(n_blocks)))
        .groupBy("block", F.size("vector").alias("size"))
        .agg(F.collect_list(F.struct("query_id", "vector")).alias("asked"))
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    )

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                matrix = np.frombuffer(row.vectors, np.float64).reshape(-1, row.size)
                graph = Graph(matrix, np.frombuffer(row.links, np.int32).reshape(row.levels, len(matrix), 2 * LINKS), row.entry)
                ends = np.cumsum(np.frombuffer(row.n_ids, np.int64))
                ids = np.split(np.frombuffer(row.ids, np.int64), ends[:-1])
                for first in range(0, len(row.asked), 512):
                    out = []
                    for query in row.asked[first : first + 512]:
                        to = np.asarray(query["vector"], np.float64)
                        for squared, node in search_graph(graph, to, k + 1):
                            out += [(query["query_id"], int(i), math.sqrt(squared)) for i in ids[node] if i != query["query_id"]]
                    yield pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    # The blocks are small until they are repeated for every shard, so the planner would broadcast them.
    pairs = blocks.join(index.hint("merge"), ["shard", "size"])
    found = pairs.repartitionById(shards * n_blocks, (F.col("shard") * n_blocks + F.col("block")).cast("int")).mapInPandas(
        search, "query_id bigint, vec_id bigint, score double"
    )
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
