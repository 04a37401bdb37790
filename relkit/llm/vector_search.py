"""Exact top-k inner-product search: a ball tree in each shard, searched best node first."""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEAF = 128
SHARD_ROWS = 65_536
QUERY_BLOCK = 4_096


@dataclass
class Node:
    rows: slice
    center: np.ndarray
    radius: float
    least_id: int
    children: tuple[int, ...] = ()


class BallTree:
    """Integer vectors in nested balls; each node knows its center, radius and least id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.order = np.arange(len(ids))
        self.points = vectors.astype(np.float64)
        self.ids, self.nodes = ids, []
        self._split(0, len(ids))
        self.ids, self.vectors = ids[self.order], vectors[self.order]
        self.centers = np.stack([n.center for n in self.nodes])
        self.radii = np.array([n.radius for n in self.nodes])

    def _split(self, first: int, last: int) -> int:
        rows = self.order[first:last]
        points = self.points[rows]
        center = points.mean(axis=0)
        far = np.linalg.norm(points - center, axis=1)
        place = len(self.nodes)
        self.nodes.append(Node(slice(first, last), center, float(far.max()), int(self.ids[rows].min())))
        if last - first > LEAF and far.max() > 0:
            one = points[far.argmax()]
            other = points[np.linalg.norm(points - one, axis=1).argmax()]
            by = np.argsort(points @ (other - one), kind="stable")
            self.order[first:last] = rows[by]
            middle = (first + last) // 2
            self.nodes[place].children = (self._split(first, middle), self._split(middle, last))
        return place

    def search(self, query_id: int, query: np.ndarray, k: int, floor: int | None) -> list[tuple[int, int]]:
        """The k best (score, id), none below ``floor``; ties go to the smaller id.

        A node's score is at most query . center + |query| radius. Nodes are opened in
        that order until none can enter the current k."""
        point = query.astype(np.float64)
        bounds = self.centers @ point + np.linalg.norm(point) * self.radii
        bounds += 1e-6 * (1 + np.abs(bounds))
        best: list[tuple[int, int]] = []  # a heap of (score, -id), the worst on top
        queue = [(-bounds[0], 0)]
        while queue:
            bound, place = heapq.heappop(queue)
            worst = best[0][0] if len(best) == k else floor
            if worst is not None and -bound < worst:
                break
            node = self.nodes[place]
            if len(best) == k and -bound < worst + 1 and node.least_id > -best[0][1]:
                continue  # at best a tie with the kth, and its ids are larger
            if node.children:
                for child in node.children:
                    heapq.heappush(queue, (-bounds[child], child))
                continue
            ids, scores = self.ids[node.rows], self.vectors[node.rows] @ query
            take = ids != query_id
            if worst is not None:
                take &= scores >= worst
            ids, scores = ids[take], scores[take]
            for i in np.lexsort((ids, -scores))[:k]:
                entry = (int(scores[i]), -int(ids[i]))
                if len(best) < k:
                    heapq.heappush(best, entry)
                elif entry > best[0]:
                    heapq.heapreplace(best, entry)
        return [(score, -negative) for score, negative in best]


def _search_shard(k: int):
    def search(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(vectors) and len(queries):
            vectors = vectors.sort_values("vec_id")
            tree = BallTree(vectors["vec_id"].to_numpy(), np.stack(vectors["vector"]).astype(np.int64))
            for query_id, query, floor in zip(queries["query_id"], queries["vector"], queries["floor"]):
                floor = None if pd.isna(floor) else int(floor)
                hits = tree.search(query_id, np.asarray(query, dtype=np.int64), k, floor)
                found += [(query_id, vec_id, score) for score, vec_id in hits]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype("int64")

    return search


def top_inner_products(embeddings: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """For each query row, the ``k`` other rows with the highest inner product.

    Components become floor(scale * x). Returns ``query_id``, ``rank``, ``vec_id`` and
    ``score``; ties go to the smaller ``vec_id``. Vectors that are null, empty or hold a
    null or non-finite component take no part, and vectors of different lengths aren't
    compared. The result is exact: rows are spread over shards of about ``SHARD_ROWS``,
    queries go to every shard in blocks, and the kth score found in a first shard lets
    the others prune.
    """
    x = F.col("embedding")
    finite = lambda v: v.isNotNull() & ~F.isnan(v.cast("double")) & (F.abs(v.cast("double")) < float("inf"))
    usable = x.isNotNull() & (F.size(x) > 0) & F.forall(x, finite) & F.col("vec_id").isNotNull()
    vectors = embeddings.where(usable).select(
        "vec_id", F.transform(x, lambda v: F.floor(v.cast("double") * scale)).alias("vector"), is_query.alias("_query")
    )
    size = vectors.agg(F.count("*").alias("rows"), F.count_if("_query").alias("queries")).first()
    shards, blocks = -(-size["rows"] // SHARD_ROWS) or 1, -(-size["queries"] // QUERY_BLOCK) or 1
    spread = lambda column, n: F.pmod(F.xxhash64(column), F.lit(n)).cast("int")
    every = lambda first, n: F.explode(F.sequence(F.lit(first), F.lit(n - 1)))
    rows = vectors.select("vec_id", "vector", F.size("vector").alias("width"), spread("vec_id", shards).alias("shard"))
    queries = vectors.where("_query").select(
        F.col("vec_id").alias("query_id"), "vector", F.size("vector").alias("width"), spread("vec_id", blocks).alias("block")
    )

    def searched(rows: DataFrame, queries: DataFrame) -> DataFrame:
        keys = ["shard", "block", "width"]
        rows = rows.withColumn("block", every(0, blocks))
        return (
            rows.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInPandas(_search_shard(k), "query_id long, vec_id long, score long")
        )

    no_floor = F.lit(None).cast("long")
    found = searched(rows.where("shard = 0"), queries.withColumns({"shard": F.lit(0), "floor": no_floor}))
    if shards > 1:
        found = found.checkpoint()
        # With fewer than k hits so far there is no kth score to share.
        floors = found.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("floor"))
        later = queries.join(floors, "query_id", "left").withColumn("shard", every(1, shards))
        later = later.toDF(*later.columns)
        found = found.unionByName(searched(rows.where("shard > 0"), later))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
