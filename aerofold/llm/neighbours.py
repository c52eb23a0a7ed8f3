"""Approximate nearest neighbours by cosine, with one small-world graph per shard.

Vectors are dealt by hash into shards of bounded size.  Each shard builds a
hierarchical navigable small-world graph over its distinct vectors, stored as
one row of flat arrays: ids, vectors, and a neighbour table per level.  Queries
visit every shard in blocks, and the shards' answers merge into the nearest.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from heapq import heappop, heappush, heappushpop

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerofold.llm.tables import read, stored

SHARD_VECTORS = 6_000
BLOCK_QUERIES = 1_000
LINKS = 16          # of a vector on the upper levels; twice as many on the lowest
BUILD_WIDTH = 60    # candidates kept while a vector is inserted
SEARCH_WIDTH = 100  # candidates kept while a query is answered
INDEX = "shard long, shards long, ids binary, first binary, vectors binary, levels int, links binary, entry int"


class Graph:
    """Unit vectors and, per level, each one's neighbours as a row of positions, -1 where there is none."""

    def __init__(self, vectors: np.ndarray, links: np.ndarray, entry: int):
        self.vectors, self.links, self.entry = vectors, links, entry

    def search(self, query: np.ndarray, start: list[int], level: int, width: int) -> list[tuple[float, int]]:
        """Up to ``width`` vectors near ``query`` on a level, as (likeness, position), nearest first."""
        seen = np.zeros(len(self.vectors), bool)
        seen[start] = True
        likeness = (self.vectors[start] @ query).tolist()
        best = sorted(zip(likeness, start))[-width:]  # a heap, its least first
        todo = [(-s, i) for s, i in best]
        todo.sort()
        while todo:
            near, i = heappop(todo)
            if len(best) == width and -near < best[0][0]:
                break
            around = self.links[level, i]
            around = around[around >= 0]
            around = around[~seen[around]]
            if len(around):
                seen[around] = True
                for s, j in zip((self.vectors[around] @ query).tolist(), around.tolist()):
                    if len(best) < width:
                        heappush(best, (s, j))
                        heappush(todo, (-s, j))
                    elif s > best[0][0]:
                        heappushpop(best, (s, j))
                        heappush(todo, (-s, j))
        return sorted(best, reverse=True)

    def descend(self, query: np.ndarray, top: int, bottom: int) -> list[int]:
        at = [self.entry]
        for level in range(top, bottom, -1):
            at = [self.search(query, at, level, 1)[0][1]]
        return at


def _spread(vectors: np.ndarray, found: list[tuple[float, int]], most: int) -> list[int]:
    """Neighbours in different directions: each nearer to the new vector than to those chosen before."""
    chosen: list[int] = []
    rest = []
    for likeness, i in found:
        if len(chosen) == most:
            break
        if not chosen or (vectors[chosen] @ vectors[i]).max() < likeness:
            chosen.append(i)
        else:
            rest.append(i)
    return chosen + rest[:most - len(chosen)]


def build(vectors: np.ndarray) -> Graph:
    """Insert unit vectors one by one; levels are drawn with a fixed seed, so equal input gives an equal graph."""
    n = len(vectors)
    draws = np.random.default_rng(7).random(n)
    height = np.minimum((-np.log(1 - draws) / math.log(LINKS)).astype(int), 8)
    graph = Graph(vectors, np.full((int(height.max(initial=0)) + 1, n, 2 * LINKS), -1, np.int32), 0)
    top = int(height[0]) if n else 0
    for i in range(1, n):
        query, own = vectors[i], int(height[i])
        at = graph.descend(query, top, own)
        for level in range(min(top, own), -1, -1):
            found = graph.search(query, at, level, BUILD_WIDTH)
            most = LINKS if level else 2 * LINKS
            chosen = _spread(vectors, found, LINKS)
            graph.links[level, i, :len(chosen)] = chosen
            for j in chosen:
                row = graph.links[level, j]
                used = int((row >= 0).sum())
                if used < most:
                    row[used] = i
                else:
                    around = [*row[:used].tolist(), i]
                    near = sorted(zip((vectors[around] @ vectors[j]).tolist(), around), reverse=True)
                    row[:] = -1
                    kept = _spread(vectors, near, most)
                    row[:len(kept)] = kept
            at = [k for _, k in found]
        if own > top:
            top, graph.entry = own, i
    return graph


def _usable(vectors: DataFrame) -> DataFrame:
    """Rows whose vector is neither null nor zero nor holds null or non-finite components."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    values = F.col("embedding").cast("array<double>")
    return vectors.select(F.col("vec_id").cast("long"), values.alias("embedding")).where(
        F.col("vec_id").isNotNull() & values.isNotNull() & F.forall(values, finite) & F.exists(values, lambda x: x != 0))


def index(vectors: DataFrame, shards: int) -> DataFrame:
    """One row per shard: its graph and, for each distinct vector, all ids that have it.

    Of rows with the same id only the one with the least vector counts.
    """

    def shard(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        ids = group["vec_id"].to_numpy(np.int64)
        distinct, which = np.unique(np.stack(group["embedding"].to_numpy()), axis=0, return_inverse=True)
        order = np.lexsort((which, ids))
        once = order[np.unique(ids[order], return_index=True)[1]]
        ids, which = ids[once], which[once]
        order = np.argsort(which, kind="stable")
        first = np.concatenate([[0], np.cumsum(np.bincount(which, minlength=len(distinct)))])
        graph = build((distinct / np.linalg.norm(distinct, axis=1, keepdims=True)).astype(np.float32))
        return pd.DataFrame([{
            "shard": key[0], "shards": shards, "ids": ids[order].tobytes(), "first": first.astype(np.int64).tobytes(),
            "vectors": distinct.tobytes(), "levels": len(graph.links), "links": graph.links.tobytes(), "entry": graph.entry}])

    # Vectors of other lengths cannot be compared and get shards of their own.
    dealt = vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)) + shards * F.size("embedding"))
    return dealt.groupBy("shard").applyInPandas(shard, INDEX)


def search(indexed: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest other vectors of each query, ties to the smaller id.

    ``indexed`` comes from :func:`index`, ``queries`` has ``vec_id, embedding``.
    Queries with the same id are one query, with the least of their vectors.
    """
    queries = queries.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    block = F.pmod(F.xxhash64("vec_id"), F.lit(queries.count() // BLOCK_QUERIES + 1))
    blocks = queries.groupBy(F.size("embedding").alias("size"), block.alias("block")).agg(
        F.collect_list(F.struct("vec_id", "embedding")).alias("queries"))
    # Shards are numbered by vector length, so each block knows the ones to visit.
    dealt = indexed.select("shards").first()
    shards = F.lit(dealt.shards if dealt else 1).cast("long")
    visits = blocks.select(F.explode(F.sequence(shards * F.col("size"), shards * F.col("size") + shards - 1)).alias("shard"), "queries")

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids, first = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["first"], np.int64)
                n = len(first) - 1
                vectors = np.frombuffer(row["vectors"], np.float64).reshape(n, -1)
                norms = np.sqrt((vectors * vectors).sum(axis=1))
                unit = (vectors / norms[:, None]).astype(np.float32)
                graph = Graph(unit, np.frombuffer(row["links"], np.int32).reshape(row["levels"], n, -1), row["entry"])
                out = []
                for query in row["queries"]:
                    exact = np.array(query["embedding"])
                    norm = math.sqrt((exact * exact).sum())
                    wanted = (exact / norm).astype(np.float32)
                    near = [j for _, j in graph.search(wanted, graph.descend(wanted, row["levels"] - 1, 0), 0, SEARCH_WIDTH)]
                    scores = (vectors[near] * exact).sum(axis=1) / (norms[near] * norm)
                    # Of equal vectors only the k + 1 smallest ids can matter, one of which may be the query itself.
                    found = [(-s, v) for s, j in zip(scores.tolist(), near) for v in ids[first[j]:min(first[j + 1], first[j] + k + 1)].tolist()
                             if v != query["vec_id"]]
                    out += [(query["vec_id"], v, -s) for s, v in sorted(found)[:k]]
                columns = zip(*out) if out else [[]] * 3
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, [pa.int64(), pa.int64(), pa.float64()])], ["query_id", "vec_id", "score"])

    # Every shard gets its own copy of each block: far more than the queries' size, by which Spark might choose a broadcast.
    found = indexed.join(visits.hint("merge"), "shard").select(
        "ids", "first", "vectors", "levels", "links", "entry", "queries").mapInArrow(answer, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The five nearest others of every ``embeddings`` row whose id is divisible by 50, among all rows."""
    vectors = _usable(read(spark, data_dir, "embeddings"))
    indexed = stored(index(vectors, vectors.count() // SHARD_VECTORS + 1), "graphs")
    return search(indexed, vectors.where("vec_id % 50 = 0"), k)
