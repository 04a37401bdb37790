"""Hard negatives for contrastive training, mined with the threshold algorithm.

Each shard of vectors keeps one list per dimension, sorted by that component. An anchor
reads all lists at once, from the top where its own component is positive and from the
bottom where it is negative, and scores every row it meets. What it hasn't met can't score
more than the components it has reached, so it stops as soon as that threshold is strictly
below every score that could still change.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 16_384
LEAST_SHARDS = 12
ANCHOR_BLOCK = 4_096
FIRST_DEPTH = 16
EXACT_FLOAT = 2**53


class SortedLists:
    """The vectors of one shard with a sorted list of rows for each dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.largest = max(int(vectors.max()), -int(vectors.min()))
        self.points = vectors.astype(np.float64)
        self.order = np.argsort(vectors, axis=0, kind="stable")
        self.sorted = np.take_along_axis(vectors, self.order, axis=0)

    def scores(self, rows: np.ndarray, anchor: np.ndarray) -> np.ndarray:
        """Integer inner products; floats are used only where they are exact."""
        if int(np.abs(anchor).sum()) * self.largest < EXACT_FLOAT:
            return (self.points[rows] @ anchor.astype(np.float64)).astype(np.int64)
        return self.vectors[rows] @ anchor

    def read(self, anchor: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int | None]]:
        """(rows not met before, their scores, the most that any other row can score).

        Each step reads the lists twice as deep; the last has no threshold."""
        n, up, down = len(self.ids), np.flatnonzero(anchor < 0), np.flatnonzero(anchor > 0)
        met, depth, last = np.zeros(n, dtype=bool), 0, min(FIRST_DEPTH, n)
        while True:
            fresh = np.zeros(n, dtype=bool)
            fresh[self.order[depth:last, up]] = True
            fresh[self.order[n - last : n - depth, down]] = True
            if last == n:
                fresh[:] = True  # an anchor of zeros has no list to read
            rows = np.flatnonzero(fresh & ~met)
            met |= fresh
            if met.all():
                yield rows, self.scores(rows, anchor), None
                return
            threshold = int(self.sorted[last - 1, up] @ anchor[up] + self.sorted[n - last, down] @ anchor[down])
            yield rows, self.scores(rows, anchor), threshold
            depth, last = last, min(2 * last, n)

    def best(
        self, wanted: np.ndarray, anchor: np.ndarray, windows: list[tuple[int | None, int | None]], k: int
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window of scores, (ids, scores) of its k best ``wanted`` rows.

        Windows include both ends; None leaves one open. Ties go to the smaller id."""
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in windows]
        for rows, scores, threshold in self.read(anchor):
            keep = wanted[rows]
            rows, scores, settled = rows[keep], scores[keep], True
            for place, (low, high) in enumerate(windows):
                inside = np.ones(len(rows), dtype=bool)
                if low is not None:
                    inside &= scores >= low
                if high is not None:
                    inside &= scores <= high
                ids = np.concatenate([found[place][0], self.ids[rows[inside]]])
                values = np.concatenate([found[place][1], scores[inside]])
                top = np.lexsort((ids, -values))[:k]
                ids, values = found[place] = ids[top], values[top]
                least = int(values[-1]) if len(ids) == k else low
                settled &= threshold is not None and least is not None and threshold < least
            if settled:
                break
        return found


def _stack(column: pd.Series) -> np.ndarray:
    return np.stack(column).astype(np.int64)


def _per_shard(search: Callable[[SortedLists, pd.DataFrame], Iterator[tuple]], columns: list[str]):
    """Run ``search`` over the shard's lists and its block of anchors."""

    def run(rows: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple] = []
        if len(rows) and len(anchors):
            lists = SortedLists(rows["vec_id"].to_numpy(), rows["label"].to_numpy(), _stack(rows["vector"]))
            found = list(search(lists, anchors))
        return pd.DataFrame(found, columns=columns).astype("int64")

    return run


def _best_positives(k: int):
    def search(lists: SortedLists, anchors: pd.DataFrame) -> Iterator[tuple]:
        for anchor_id, label, anchor in zip(anchors["anchor_id"], anchors["label"], _stack(anchors["vector"])):
            wanted = (lists.labels == label) & (lists.ids != anchor_id)
            ((ids, scores),) = lists.best(wanted, anchor, [(None, None)], k)
            yield from ((anchor_id, i, s) for i, s in zip(ids, scores))

    return _per_shard(search, ["anchor_id", "positive_id", "positive_score"])


def _best_negatives(k: int, low_percent: int, high_percent: int):
    def search(lists: SortedLists, anchors: pd.DataFrame) -> Iterator[tuple]:
        vectors = _stack(anchors["vector"])
        for anchor_id, label, anchor, positives in zip(anchors["anchor_id"], anchors["label"], vectors, anchors["positives"]):
            wanted = (lists.labels != label) & (lists.ids != anchor_id)
            best = [(p["positive_id"], p["positive_score"]) for p in positives]
            windows = [(-(-low_percent * score // 100), high_percent * score // 100) for _, score in best]
            for positive, (ids, scores) in zip(best, lists.best(wanted, anchor, windows, k)):
                yield from ((anchor_id, *positive, i, s) for i, s in zip(ids, scores))

    return _per_shard(search, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])


def _ranked(found: DataFrame, groups: list[str], score: str, ties: str, k: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy(*groups).orderBy(F.desc(score), ties))
    return found.withColumn("rank", place).where(F.col("rank") <= k)


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    low_percent: int = 30,
    high_percent: int = 90,
    scale: int = 256,
) -> DataFrame:
    """For each anchor and each of its positives, rows of other labels that score nearly as much.

    Takes ``vec_id``, ``embedding`` and ``label``; components become floor(scale * x) and a
    score is the inner product with the anchor. An anchor's positives are its best other rows
    of the same label. Its negatives for one positive are the best rows of other labels whose
    score lies between ``low_percent`` and ``high_percent`` of the positive's, so they are hard
    but unlikely to be positives that nobody labelled. Ties go to the smaller id.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``; an anchor without positives, or a positive without such negatives,
    has no rows. Rows with a null id or label, or a vector that is null, empty or holds a null
    or non-finite component, take no part, and vectors of different lengths aren't compared.
    Rows that repeat a vec_id each count as candidates, but are one anchor: the one with the
    smallest label and vector.

    Rows are spread over shards by their id, so the size of a label doesn't matter, and
    anchors go to every shard in blocks.
    """
    x = F.col("embedding")
    finite = lambda v: v.isNotNull() & ~F.isnan(v.cast("double")) & (F.abs(v.cast("double")) < float("inf"))
    usable = x.isNotNull() & (F.size(x) > 0) & F.forall(x, finite) & F.col("vec_id").isNotNull() & F.col("label").isNotNull()
    rows = embeddings.where(usable).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("label").cast("long").alias("label"),
        F.transform(x, lambda v: F.floor(v.cast("double") * scale)).alias("vector"),
        is_anchor.alias("_anchor"),
    )
    size = rows.agg(F.count("*").alias("rows"), F.count_if("_anchor").alias("anchors")).first()
    shards, blocks = max(LEAST_SHARDS, -(-size["rows"] // SHARD_ROWS)), -(-size["anchors"] // ANCHOR_BLOCK) or 1
    spread = lambda column, n: F.pmod(F.xxhash64(column), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    keys = ["shard", "block", "width"]

    width = F.size("vector").alias("width")
    anchors = (
        rows.where("_anchor")
        .groupBy(F.col("vec_id").alias("anchor_id"))
        .agg(F.min(F.struct("label", "vector")).alias("row"))
        .select("anchor_id", "row.*")
        .select("anchor_id", "label", "vector", width, spread("anchor_id", blocks).alias("block"))
    )
    candidates = rows.select("vec_id", "label", "vector", width, spread("vec_id", shards).alias("shard")).withColumn("block", every(blocks))

    def searched(anchors: DataFrame, search, schema: str) -> DataFrame:
        everywhere = anchors.withColumn("shard", every(shards))
        return candidates.groupBy(*keys).cogroup(everywhere.groupBy(*keys)).applyInPandas(search, schema)

    found = searched(anchors, _best_positives(positives), "anchor_id long, positive_id long, positive_score long")
    best = _ranked(found, ["anchor_id"], "positive_score", "positive_id", positives)
    listed = F.sort_array(F.collect_set(F.struct("positive_id", "positive_score"))).alias("positives")
    listed = best.groupBy("anchor_id").agg(listed).checkpoint()
    found = searched(
        anchors.join(listed, "anchor_id"),
        _best_negatives(negatives, low_percent, high_percent),
        "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long",
    )
    ranked = _ranked(found, ["anchor_id", "positive_id", "positive_score"], "negative_score", "negative_id", negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
