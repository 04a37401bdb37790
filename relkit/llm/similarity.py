"""Similarity join of documents: which share most of their word n-grams.

Adaptive multi-match prefixes. Shingles are put in one order, rare ones first. Two sets
that are alike enough share at least ``l`` of the first ``size - least overlap + l``
shingles, for any ``l``. A document whose first shingles are common would meet many
candidates, so its prefix is lengthened, and a candidate must then share more of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relkit.llm.buffers import LOWER, chunks, in_parts, mix, run_hashes, words
from relkit.llm.components import components
from relkit.llm.joins import join_narrow
from relkit.sources.storage import shuffles_freed

GRAM = 5
PERCENT = 80
MOST_MATCHES = 4
COUNTERS = 1 << 20  # hashed shingle counts: 4 MB, whatever the input
SLICES = 64
PART_BYTES = 1 << 18  # of text at a time; its arrays take some sixty times as much
VERIFY_COST = 8  # comparing two sets, in reads of a candidate from a list

_U = np.uint64


def shingle_sets(column: pa.Array, gram: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    Words are runs without white space, A-Z in lower case. A text of fewer than ``gram``
    words has its whole sequence as one shingle, one without words none."""
    for _, data, ends in chunks(column):
        data = LOWER[data]
        start, end = words(data, ends)
        word = run_hashes(data, start, end)
        joined = word.copy()
        for i in range(1, gram):
            joined = joined[: len(word) - i] * _U(0x9E3779B97F4A7C15) + word[i:] if len(word) > i else joined[:0]
        joined = mix(joined)
        cuts = np.searchsorted(start, ends)
        for first, last in zip(cuts[:-1], cuts[1:]):
            if last - first >= gram:
                yield np.unique(joined[first : last - gram + 1])
            elif last > first:
                short = _U(last - first)
                for value in word[first:last]:
                    short = mix(np.array([short ^ value]))[0]
                yield np.array([short])
            else:
                yield word[:0]


def shingle_counts(docs: DataFrame, gram: int) -> np.ndarray:
    """How many documents have a shingle, in ``COUNTERS`` counters that shingles share."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, group, size = np.zeros(COUNTERS, dtype=np.int64), [], 0
        for batch in in_parts(batches, PART_BYTES):
            for shingles in shingle_sets(batch.column("text"), gram):
                group.append(shingles >> _U(44))
                size += len(shingles)
                if size > COUNTERS:
                    total += np.bincount(np.concatenate(group).astype(np.int64), minlength=COUNTERS)
                    group, size = [], 0
        if group:
            total += np.bincount(np.concatenate(group).astype(np.int64), minlength=COUNTERS)
        parts = [part.tobytes() for part in total.astype(np.float32).reshape(SLICES, -1)]
        yield pa.record_batch([pa.array(range(SLICES), pa.int32()), pa.array(parts)], ["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, part = np.zeros(COUNTERS // SLICES, dtype=np.float32), 0
        for batch in batches:
            part = batch.column("part")[0].as_py()
            for counts in batch.column("counts"):
                total += np.frombuffer(counts.as_buffer(), dtype=np.float32)
        yield pa.record_batch([pa.array([part], pa.int32()), pa.array([total.tobytes()])], ["part", "counts"])

    schema = "part int, counts binary"
    parts = docs.select("text").mapInArrow(count, schema).groupBy("part").applyInArrow(add, schema).collect()
    total = np.zeros((SLICES, COUNTERS // SLICES), dtype=np.float32)
    for row in parts:
        total[row["part"]] = np.frombuffer(row["counts"], dtype=np.float32)
    return total.reshape(-1)


def _prefixes(docs: DataFrame, key: str, gram: int, percent: int) -> DataFrame:
    """Each document's set size, a key of its whole set, and its adaptive prefix."""
    counts = shingle_counts(docs, gram)
    common = float(counts.mean())  # what unrelated shingles add to a counter

    def prefix(shingles: np.ndarray) -> tuple[int, np.ndarray]:
        seen = counts[(shingles >> _U(44)).astype(np.int64)]
        order = np.argsort((np.minimum(seen, 2**23).astype(_U) << _U(40)) | (shingles >> _U(24)), kind="stable")
        overlap = -(-percent * len(shingles) // 100)
        most = min(MOST_MATCHES, overlap)
        listed = np.cumsum(np.maximum(seen[order[: len(shingles) - overlap + most]] - common, 0) + 1)
        matches = np.arange(1, most + 1)
        reads = listed[len(shingles) - overlap + matches - 1]
        best = int(np.argmin(reads + VERIFY_COST * reads / matches)) + 1
        return best, shingles[order[: len(shingles) - overlap + best]]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, PART_BYTES):
            sizes, keys, matches, prefixes = [], [], [], []
            for shingles in shingle_sets(batch.column("text"), gram):
                need, first = prefix(shingles) if len(shingles) else (0, shingles)
                sizes.append(len(shingles))
                keys.append(int(mix(shingles + _U(1)).sum(dtype=_U).astype(np.int64)))
                matches.append(need)
                prefixes.append(first.astype(np.int64))
            ends = np.concatenate([[0], np.cumsum([len(p) for p in prefixes])]).astype(np.int32)
            lists = pa.ListArray.from_arrays(ends, np.concatenate([*prefixes, np.zeros(0, np.int64)]))
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.array(matches, pa.int32()), lists]
            yield pa.record_batch(columns, ["id", "size", "whole", "matches", "prefix"])

    schema = "id long, size long, whole long, matches int, prefix array<long>"
    return docs.select(F.col(key).cast("long").alias("id"), "text").mapInArrow(describe, schema)


def whole_sets(batches: Iterator[pa.RecordBatch], gram: int) -> Iterator[pa.RecordBatch]:
    """``id`` and ``shingles`` of each text, a part of a batch at a time: together they outweigh the texts."""
    for batch in in_parts(batches, PART_BYTES):
        found = [s.astype(np.int64) for s in shingle_sets(batch.column("text"), gram)]
        yield pa.record_batch([batch.column(0), pa.array(found, pa.list_(pa.int64()))], ["id", "shingles"])


def _linked(pairs: DataFrame, single: DataFrame, docs: DataFrame, key: str, gram: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose whole sets are alike enough.

    Whole sets are only made for pairs that share as much of their prefixes as both ask for."""

    def members(pairs: DataFrame) -> DataFrame:
        return pairs.select(F.col("a").alias("id")).unionByName(pairs.select(F.col("b").alias("id"))).distinct()

    pairs = pairs.distinct().checkpoint()
    prefixes = join_narrow(single.select("id", "matches", "prefix"), members(pairs), "id", "left_semi")
    both = pairs.join(prefixes.toDF("a", "_need_a", "_a"), "a").join(prefixes.toDF("b", "_need_b", "_b"), "b")
    pairs = both.where(F.size(F.array_intersect("_a", "_b")) >= F.least("_need_a", "_need_b")).select("a", "b").checkpoint()
    texts = join_narrow(docs.select(F.col(key).cast("long").alias("id"), "text"), members(pairs), "id", "left_semi")
    shingles = texts.mapInArrow(lambda batches: whole_sets(batches, gram), "id long, shingles array<long>").checkpoint()
    both = pairs.join(shingles.toDF("a", "_a"), "a").join(shingles.toDF("b", "_b"), "b")
    shared, total = F.size(F.array_intersect("_a", "_b")), F.size("_a") + F.size("_b")
    return both.where((100 + percent) * shared >= percent * total).select("a", "b")


def link_similar(docs: DataFrame, key: str = "doc_id", gram: int = GRAM, percent: int = PERCENT) -> DataFrame:
    """The set size and component of every document, linked where sets are alike enough.

    Two documents link when their shingle sets' intersection holds at least ``percent``
    hundredths of their union. Returns ``key``, ``n_shingles`` and ``component_id``, the
    smallest key in reach over links. Null and blank texts have no shingles and no links.
    Keys are integers; rows that repeat one count as one document each.

    Equal sets are one candidate. Candidates are first compared with one document of each
    list of a shingle; that joins most large groups of near copies. What is still apart in
    a list is then compared pair by pair, so no link between components is missed, though
    links within one may never be looked at.
    """
    with shuffles_freed(docs.sparkSession):
        described = _prefixes(docs, key, gram, percent).checkpoint()
        whole = described.where("size > 0").groupBy("whole", "size").agg(F.min("id").alias("id"))
        single = join_narrow(described, whole.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"]).checkpoint()
        entries = single.select("id", "size", F.posexplode("prefix").alias("place", "shingle"))
        # Only shingles that can be the first shared one find candidates; the rest of a prefix confirms them.
        entries = entries.where(100 * (F.col("size") - F.col("place")) >= percent * F.col("size"))
        lists = entries.groupBy("shingle").count().where("count > 1").select("shingle")
        entries = join_narrow(entries, lists, "shingle", "left_semi").checkpoint()

        # The first shingle that two linked documents share is in both prefixes. So nothing before
        # a document's first listed shingle is shared, which bounds its overlap with any other.
        reach = entries.groupBy("id").agg((F.first("size") - F.min("place")).alias("reach"))
        entries = join_narrow(entries, reach, "id", "inner").where(100 * F.col("reach") >= percent * F.col("size"))

        def may_link(reach_a: Column, size_a: Column, reach_b: Column, size_b: Column) -> Column:
            return (100 + percent) * F.least(reach_a, reach_b) >= percent * (size_a + size_b)

        center = F.min(F.struct((F.col("size") - F.col("reach")).alias("alone"), "id", "size", "reach")).alias("hub")
        hubs = entries.groupBy("shingle").agg(center)
        hub = F.col("hub")
        near = entries.join(hubs, "shingle").where((F.col("id") != hub["id"]) & may_link(F.col("reach"), F.col("size"), hub["reach"], hub["size"]))
        first = near.select(F.least("id", hub["id"]).alias("a"), F.greatest("id", hub["id"]).alias("b"))
        links = _linked(first, single, docs, key, gram, percent).checkpoint()

        joined = components(links)
        entries = join_narrow(entries, joined, "id", "left").withColumn("component", F.coalesce("component", "id"))
        usual = entries.groupBy("shingle").agg(
            F.min(F.struct((F.col("size") - F.col("reach")).alias("alone"), "id", "component"))["component"].alias("usual"),
            (F.min("component") < F.max("component")).alias("mixed"),
        )
        entries = entries.join(usual.where("mixed").drop("mixed"), "shingle").checkpoint()
        left, right = entries.where("component <> usual").alias("l"), entries.alias("r")
        once = (F.col("r.component") == F.col("r.usual")) | (F.col("l.id") < F.col("r.id"))
        apart = F.col("l.component") != F.col("r.component")
        # Nothing before the first shared shingle is shared, so a linked pair passes this there.
        fits = may_link(F.col("l.size") - F.col("l.place"), F.col("l.size"), F.col("r.size") - F.col("r.place"), F.col("r.size"))
        rest = left.join(right, (F.col("l.shingle") == F.col("r.shingle")) & apart & once & fits)
        rest = rest.select(F.least("l.id", "r.id").alias("a"), F.greatest("l.id", "r.id").alias("b"))
        more = _linked(rest, single, docs, key, gram, percent)
        joined = components(links.unionByName(more).checkpoint())

    classes = whole.join(joined, "id", "left").select(
        F.col("whole").alias("_whole"), F.col("size").alias("_size"), F.coalesce("component", "id").alias("component_id")
    )
    same = (F.col("whole") == F.col("_whole")) & (F.col("size") == F.col("_size"))
    return described.join(classes, same, "left").select(
        F.col("id").alias(key), F.col("size").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )
