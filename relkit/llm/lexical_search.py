"""Ranked word search: posting lists in blocks of similar documents, skipped by exact bounds.

Documents are spread over shards. In a shard, the posting list of each term is clustered into
blocks of documents that are alike, and each block keeps the largest impact of every term in
it. No document of a block can score more than the query does against that summary, so a
block is skipped when its bound is below the current kth score, and only then.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relkit.llm.buffers import CHUNK_BYTES, chunks, run_hashes, words
from relkit.sources.storage import fresh_dir

SHARD_DOCS = 16_384
LEAST_SHARDS = 12
BLOCK_DOCS = 128
QUERY_TERMS = 1_000_000  # (item, term) pairs searched for in one pass over the documents
CACHED_ENTRIES = 4_000_000  # summary entries that a shard keeps
SKETCH = 16

# Letters and digits as they compare: A-Z in lower case, everything beyond ASCII as it is.
TERM_BYTES = np.full(256, 0x20, dtype=np.uint8)
TERM_BYTES[0x30:0x3A] = np.arange(0x30, 0x3A)
TERM_BYTES[0x41:0x5B] = TERM_BYTES[0x61:0x7B] = np.arange(0x61, 0x7B)
TERM_BYTES[0x80:] = np.arange(0x80, 0x100)


def _pieces(data: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(bytes, offsets) of a chunk; one that is a single long text is cut between its terms."""
    first = 0
    while len(ends) == 2 and len(data) - first > 2 * CHUNK_BYTES:
        gaps = np.flatnonzero(data[first + CHUNK_BYTES :] == 0x20)
        if not len(gaps):
            break
        last = first + CHUNK_BYTES + int(gaps[0])
        yield data[first:last], np.array([0, last - first])
        first = last
    yield data[first:], np.maximum(ends - first, 0)


def hashed_terms(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row, 64-bit hash) of every term in the texts, about a megabyte of text at a time."""
    for first, data, ends in chunks(column):
        for piece, offsets in _pieces(TERM_BYTES[data], ends):
            begin, end = words(piece, offsets)
            rows = np.searchsorted(offsets, begin, side="right") - 1
            yield first + rows, run_hashes(piece, begin, end)


def _summed(keys: Sequence[np.ndarray], counts: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    if not keys:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    return distinct, np.bincount(place, np.concatenate(counts), len(distinct)).astype(np.int64)


def _index(vocabulary: np.ndarray):
    """Each document's length in terms and how often it has each term of the vocabulary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, counts = np.zeros(batch.num_rows, np.int64), [], []
            for rows, hashes in hashed_terms(batch.column("text")):
                sizes += np.bincount(rows, minlength=batch.num_rows)
                place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                known = vocabulary[place] == hashes
                key, count = np.unique(rows[known] * len(vocabulary) + place[known], return_counts=True)
                keys.append(key)
                counts.append(count)
            key, count = _summed(keys, counts)
            offsets = pa.array(np.searchsorted(key, np.arange(batch.num_rows + 1) * len(vocabulary)), pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(v, pa.int32())) for v in (key % len(vocabulary), count)]
            yield pa.record_batch([batch.column("doc_id"), pa.array(sizes), *lists], ["doc_id", "size", "terms", "counts"])

    return run


class Shard:
    """The postings of some documents, by document and by term."""

    def __init__(self, ids: np.ndarray, starts: np.ndarray, terms: np.ndarray, impacts: np.ndarray, vocabulary: int):
        self.ids, self.starts, self.terms, self.impacts = ids, starts, terms, impacts
        rows = np.repeat(np.arange(len(ids)), np.diff(starts))
        by_term = np.argsort(terms, kind="stable")
        self.lists, self.list_starts = rows[by_term], np.searchsorted(terms[by_term], np.arange(vocabulary + 1))
        self.most = np.zeros(vocabulary, np.int64)
        np.maximum.at(self.most, terms, impacts)
        directions = np.random.default_rng(0).normal(size=(4096, SKETCH)).astype(np.float32)
        self.sketch = np.zeros((len(ids), SKETCH), np.float32)
        for axis in range(SKETCH):
            self.sketch[:, axis] = np.bincount(rows, directions[terms % 4096, axis] * impacts, len(ids))
        self.sketch /= np.maximum(np.linalg.norm(self.sketch, axis=1, keepdims=True), 1e-9)
        self.query = np.zeros(vocabulary, np.int64)
        self.blocks: dict[int, tuple[np.ndarray, ...]] = {}
        self.cached = 0

    def entries(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of all postings of these documents, and where each document's begin."""
        sizes = self.starts[rows + 1] - self.starts[rows]
        begins = np.cumsum(sizes) - sizes
        return np.arange(sizes.sum()) + np.repeat(self.starts[rows] - begins, sizes), begins

    def list_blocks(self, term: int) -> tuple[np.ndarray, ...]:
        """The term's documents by block, where blocks begin, and the blocks' summaries.

        Documents go to the nearest of some evenly spaced ones of the list."""
        if term in self.blocks:
            return self.blocks[term]
        rows = self.lists[self.list_starts[term] : self.list_starts[term + 1]]
        centers = self.sketch[rows[::BLOCK_DOCS]]
        nearest = (self.sketch[rows] @ centers.T).argmax(axis=1)
        by_block = np.argsort(nearest, kind="stable")
        rows, nearest = rows[by_block], nearest[by_block]
        begins = np.flatnonzero(np.r_[True, nearest[1:] != nearest[:-1]])
        places, document = self.entries(rows)
        block = np.repeat(np.repeat(np.arange(len(begins)), np.diff(np.r_[begins, len(rows)])), np.diff(np.r_[document, len(places)]))
        key = block * len(self.query) + self.terms[places]
        order = np.argsort(key, kind="stable")
        key = key[order]
        first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        largest, key = np.maximum.reduceat(self.impacts[places][order], first), key[first]
        summaries = np.searchsorted(key, np.arange(len(begins)) * len(self.query))
        if self.cached + len(key) > CACHED_ENTRIES:
            self.blocks, self.cached = {}, 0
        self.cached += len(key)
        self.blocks[term] = (rows, np.r_[begins, len(rows)], key % len(self.query), largest, summaries)
        return self.blocks[term]

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids, scores) of the k best documents with a score above 0.

        Terms are read from the one that can add most. A document not met so far has none
        of the earlier terms, so bounds count only those still to come."""
        reach = weights * self.most[terms]
        order = np.argsort(-reach, kind="stable")[: np.count_nonzero(reach)]
        terms, weights, reach = terms[order], weights[order], reach[order]
        rest = np.cumsum(reach[::-1])[::-1]
        met = np.zeros(len(self.ids), dtype=bool)
        ids, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        coming = self.query  # weights of the terms still to come, zero again at the end
        coming[terms] = weights
        whole = coming.copy()

        def meet(rows: np.ndarray) -> None:
            nonlocal ids, scores
            rows = rows[~met[rows]]
            if len(rows):
                met[rows] = True
                places, begins = self.entries(rows)
                found = np.add.reduceat(whole[self.terms[places]] * self.impacts[places], begins)
                ids, scores = np.r_[ids, self.ids[rows]], np.r_[scores, found]
                top = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[top], scores[top]

        for term, most in zip(terms, rest):
            if len(ids) == k and most < scores[-1]:
                break
            if self.list_starts[term + 1] - self.list_starts[term] <= BLOCK_DOCS:
                meet(self.lists[self.list_starts[term] : self.list_starts[term + 1]])
            else:
                rows, begins, summary_terms, largest, summaries = self.list_blocks(int(term))
                bounds = np.add.reduceat(coming[summary_terms] * largest, summaries)
                best_first, opened, step = np.argsort(-bounds, kind="stable"), 0, 1
                while opened < len(best_first):
                    group = best_first[opened : opened + step]
                    if len(ids) == k:
                        group = group[bounds[group] >= scores[-1]]
                    if not len(group):
                        break
                    meet(np.concatenate([rows[begins[b] : begins[b + 1]] for b in group]))
                    opened, step = opened + step, 2 * step
            coming[term] = 0
        coming[terms] = 0
        return ids[scores > 0], scores[scores > 0]


def _search(
    items: np.ndarray, starts: np.ndarray, terms: np.ndarray, weights: np.ndarray, n_docs: int, n_terms: int, vocabulary: int, k: int
) -> Callable[[pa.Table], pa.Table]:
    """Search one shard for every item; ``weights`` holds each term's weight times its count."""

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        lists, counts = (table.column(c).combine_chunks() for c in ("terms", "counts"))
        sizes = np.diff(lists.offsets.to_numpy())
        values, counts = lists.flatten().to_numpy().astype(np.int64), counts.flatten().to_numpy().astype(np.int64)
        length = 75 + 25 * table.column("size").to_numpy() * n_docs // n_terms
        impacts = 1_000_000_000 * counts // (1000 * counts + 12 * np.repeat(length, sizes))
        shard = Shard(table.column("doc_id").to_numpy(), np.r_[0, np.cumsum(sizes)], values, impacts, vocabulary)
        found = [shard.search(terms[a:b], weights[a:b], k) for a, b in zip(starts[:-1], starts[1:])]
        columns = [np.repeat(items, [len(ids) for ids, _ in found]), *[np.concatenate(c) for c in zip(*found)]]
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["item_id", "doc_id", "score"])

    return run


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, hashes in hashed_terms(batch.column("text")):
            ids = batch.column("item_id").take(pa.array(rows))
            yield pa.record_batch([ids, pa.array(hashes.view(np.int64))], ["item_id", "term"])


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents that match each item's text best: ``item_id``, ``rank``, ``doc_id``, ``score``.

    Terms are runs of letters and digits, and all characters beyond ASCII count as letters; only
    A-Z are lower-cased. A term weighs more the fewer documents have it, repeats in a document
    count less and less, and long documents are held back, all in whole numbers:
    with N documents that have a term, L terms in all, n in the document, a term found tf times
    there and in df documents adds floor(1000 ln((2N+2)/(2df+1))) * (10^9 tf div (1000 tf + 12 m)),
    where m = 75 + (25 n N div L). Ties go to the smaller doc_id, and documents that score 0 are
    left out, so an item without known terms has no rows.

    Null and empty texts have no terms. Rows without an id take no part; rows that repeat an
    item_id are one item with the terms of its different texts, and rows that repeat a doc_id are
    documents of their own. Terms are told apart by 64-bit hashes.

    Items are searched for in parts of about ``QUERY_TERMS`` terms, each with a pass over the documents.
    """
    spark = docs.sparkSession
    items = items.where("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("long"), "text").distinct()
    wanted = items.mapInArrow(_item_terms, "item_id long, term long").groupBy("item_id", "term").count()
    wanted = wanted.checkpoint()
    parts = -(-wanted.count() // QUERY_TERMS)
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    found = [_rank_part(docs, wanted.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part), k) for part in range(parts)]
    empty = spark.createDataFrame([], "item_id long, doc_id long, score long")
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    ranked = reduce(DataFrame.unionByName, found, empty).withColumn("rank", place).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")


def _rank_part(docs: DataFrame, wanted: DataFrame, k: int) -> DataFrame:
    spark = docs.sparkSession
    query = wanted.toPandas().sort_values(["item_id", "term"])
    if query.empty:
        return spark.createDataFrame([], "item_id long, doc_id long, score long")
    vocabulary, terms = np.unique(query["term"].to_numpy().view(np.uint64), return_inverse=True)
    folder = fresh_dir(spark, "postings")
    docs.mapInArrow(_index(vocabulary), "doc_id long, size long, terms array<int>, counts array<int>").write.parquet(folder)
    index = spark.read.parquet(folder)
    total = index.where("size > 0").agg(F.count("*").alias("docs"), F.coalesce(F.sum("size"), F.lit(0)).alias("terms")).first()
    holders = np.zeros(len(vocabulary), np.int64)
    counted = index.select(F.explode("terms").alias("term")).groupBy("term").count().toPandas()
    holders[counted["term"]] = counted["count"]
    weight = np.array([math.floor(1000 * math.log((2 * total["docs"] + 2) / (2 * df + 1))) for df in holders.tolist()])
    items, starts = np.unique(query["item_id"].to_numpy(), return_index=True)
    search = _search(
        items, np.r_[starts, len(query)], terms, weight[terms] * query["count"].to_numpy(), total["docs"], total["terms"], len(vocabulary), k
    )
    shards = max(LEAST_SHARDS, -(-total["docs"] // SHARD_DOCS))
    by_shard = index.where(F.size("terms") > 0).groupBy(F.pmod(F.xxhash64("doc_id"), F.lit(shards)).alias("shard"))
    return by_shard.applyInArrow(search, "item_id long, doc_id long, score long")
