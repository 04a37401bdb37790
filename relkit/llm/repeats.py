"""Removal of repeated passages: every byte in a string that an earlier document also has.

The texts are cut where a rare-looking byte n-gram leads a window, so equal windows always
meet in one shard. There a suffix array and its Burrows-Wheeler transform give the common
prefixes: starting from the empty string, all intervals of suffixes are extended backwards
together, one character a level, and the search ends at the least length that counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relkit.llm.buffers import chunks, mix, run_hashes
from relkit.llm.joins import join_lists, join_narrow

LENGTH = 50
GRAM = 16  # bytes of the n-gram that leads a window
BUCKET_BYTES = 32 << 20
SHARD_BYTES = 1 << 19  # the search is fastest while its arrays fit a core's cache

_U = np.uint64
_PACKED = "part long, docs binary, starts binary, sizes binary, data binary"
_NAMES = ["part", "docs", "starts", "sizes", "data"]
_RANGES = "array<struct<start:long,end:long>>"
_ARROW_RANGES = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def window_runs(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with the same leading n-gram: first and last window, and its hash.

    A window is ``length`` bytes of one text; the n-gram in it with the smallest hash leads,
    the leftmost if several do. Equal windows have equal leaders."""
    none = np.zeros(0, dtype=np.int64)
    if len(data) < length:
        return none, none, none.astype(_U)
    n = len(data) - GRAM + 1
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    eight = np.lib.stride_tricks.sliding_window_view(padded, 8)[: len(data)]
    eight = np.ascontiguousarray(eight).view(_U).reshape(-1)
    grams = mix(eight[:n] * _U(0x9E3779B97F4A7C15) + eight[8 : 8 + n])
    least = (grams & _U(0xFFFFFFFF00000000)) | np.arange(n, dtype=_U)
    width, reach = length - GRAM + 1, 1
    while reach < width:
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    leader = (least & _U(0xFFFFFFFF)).astype(np.int64)
    inside = np.zeros(len(leader) + 1, dtype=np.int32)
    first, last = ends[:-1], ends[1:] - length + 1
    whole = last > first
    np.add.at(inside, first[whole], 1)
    np.add.at(inside, last[whole], -1)
    inside = np.cumsum(inside[:-1]) > 0
    opens = inside.copy()
    opens[1:] &= (leader[1:] != leader[:-1]) | ~inside[:-1]
    opens[first[whole]] = True
    start = np.flatnonzero(opens)
    closes = inside.copy()
    closes[:-1] &= opens[1:] | ~inside[1:]
    return start, np.flatnonzero(closes), grams[leader[start]]


def equal_windows(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of ``data`` in order, and where among them a new ``length``-prefix begins."""
    n = len(data)
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    key = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, 8)[:n]).view(">u8").reshape(-1)
    # Seven bytes, then how many of them are there: the text's end sorts before any byte.
    key = (key.astype(_U) & ~_U(255)) | np.minimum(np.arange(n, 0, -1), 7).astype(_U)
    reach = 7
    while True:  # sort by twice as many bytes each time
        suffixes = np.argsort(key)
        ordered = key[suffixes]
        rank = np.empty(n, dtype=_U)
        rank[suffixes] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])]).astype(_U) + _U(1)
        if reach >= length:
            break
        key = rank << _U(32)
        key[:-reach] |= rank[reach:]
        reach *= 2

    suffixes = np.concatenate([[n], suffixes])  # the empty one comes first
    before = np.append(data.astype(np.int16), np.int16(-1))[suffixes - 1]  # the transform: what precedes each suffix
    tail = np.argsort(before, kind="stable")  # the place of each suffix without its first character
    character = before[tail]
    changes = np.concatenate([[True], character[1:] != character[:-1]])
    first = np.zeros(n + 1, dtype=bool)  # begins of intervals; at first that of the empty string alone
    first[0] = True
    for _ in range(length):
        interval = np.cumsum(first, dtype=np.int32)[tail]
        first = changes.copy()
        first[1:] |= interval[1:] != interval[:-1]
    return suffixes[1:], np.flatnonzero(first[1:])


def _pack(part: np.ndarray, docs: np.ndarray, starts: np.ndarray, sizes: np.ndarray, pieces: list[bytes] | None) -> pa.RecordBatch:
    """One row for each part, with its entries as arrays."""
    order = np.argsort(part, kind="stable")
    cuts = np.flatnonzero(np.diff(part[order], prepend=part[order][:1] - 1)) if len(order) else order
    groups = np.split(order, cuts[1:]) if len(order) else []
    columns = [
        pa.array([int(part[g[0]]) for g in groups], pa.int64()),
        *[pa.array([values[g].astype(np.int64).tobytes() for g in groups], pa.binary()) for values in (docs, starts, sizes)],
        pa.array([b"".join(pieces[i] for i in g) if pieces else b"" for g in groups], pa.binary()),
    ]
    return pa.record_batch(columns, _NAMES)


def _unpack(table: pa.Table, name: str, kind: type = np.int64) -> np.ndarray:
    return np.frombuffer(b"".join(table[name].to_pylist()), dtype=kind)


def _later_copies(content: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Which pieces an earlier document has as a whole; the rest must still be searched."""
    order = np.lexsort((doc, content))
    content, doc = content[order], doc[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = content[1:] != content[:-1]
    earliest = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0)) if len(order) else order
    later = np.zeros(len(order), dtype=bool)
    later[order] = doc != doc[earliest]
    return later


def _shared_runs(docs: DataFrame, length: int, buckets: int) -> DataFrame:
    """The window runs whose leader another document has too: ``id`` and ``start``."""

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_numpy()
            found = []
            for row, data, ends in chunks(batch.column("text")):
                start, _, leader = window_runs(data, ends, length)
                text = np.searchsorted(ends, start, side="right") - 1
                found.append((leader, ids[row + text], start - ends[text]))
            leader, doc, start = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, _U), ids[:0], ids[:0])
            # A leader of several documents here is shared for sure. Of its runs one goes on to
            # meet other batches; the rest only pass through, spread over all parts.
            order = np.lexsort((doc, leader))
            leader, doc, start = leader[order], doc[order], start[order]
            new = np.concatenate([[True], leader[1:] != leader[:-1]]) if len(leader) else np.zeros(0, bool)
            group = np.cumsum(new) - 1
            firsts = np.flatnonzero(new)
            several = doc[np.append(firsts[1:], len(doc)) - 1] != doc[firsts] if len(firsts) else new
            known = several[group] if len(group) else new
            part = (leader % _U(buckets)).astype(np.int64)
            passing = known & ~new
            part[passing] = -1 - np.arange(passing.sum()) % buckets
            sure = np.where(known, leader | _U(1), leader & ~_U(1)).astype(np.int64)
            yield _pack(part, doc, start, sure, None)

    def meet(table: pa.Table) -> pa.Table:
        leader, doc, start = (_unpack(table, name) for name in ("sizes", "docs", "starts"))
        if table["part"][0].as_py() >= 0:
            order = np.lexsort((doc, leader | 1))
            leader, doc, start = leader[order], doc[order], start[order]
            firsts = np.flatnonzero(np.diff(leader | 1, prepend=~(leader[0] | 1)))
            lasts = np.append(firsts[1:], len(doc)) - 1
            shared = (doc[firsts] != doc[lasts]) | (np.maximum.reduceat(leader & 1, firsts) == 1)
            keep = np.repeat(shared, lasts - firsts + 1)
            doc, start = doc[keep], start[keep]
        return pa.table({"id": doc, "start": start.astype(np.int32)})  # a text has less than 2**31 bytes

    packed = docs.mapInArrow(lead, _PACKED)
    return packed.groupBy("part").applyInArrow(meet, "id long, start int")


def _covered(docs: DataFrame, runs: DataFrame, length: int, shards: int) -> DataFrame:
    """Byte ranges (``id``, ``start``, ``end``) that an earlier document has too."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, wanted = batch.column("id").to_numpy(), batch.column("runs")
            found = []
            for row, data, ends in chunks(batch.column("text")):
                start, last, leader = window_runs(data, ends, length)
                text = np.searchsorted(ends, start, side="right") - 1
                marks = [np.asarray(wanted[row + i].values) + ends[i] for i in range(len(ends) - 1)]
                keep = np.isin(start, np.concatenate(marks))
                start, end, leader, text = start[keep], last[keep] + length, leader[keep], text[keep]
                raw = data.tobytes()
                pieces = [raw[a:b] for a, b in zip(start.tolist(), end.tolist())]
                found.append((run_hashes(data, start, end), leader, ids[row + text], start - ends[text], end - start, np.array(pieces, dtype=object)))
            if not found:
                continue
            content, leader, doc, start, size, piece = (np.concatenate(x) for x in zip(*found))
            covered = _later_copies(content, doc)
            part = (leader % _U(shards)).astype(np.int64)
            part[covered] = -1 - np.arange(covered.sum()) % shards
            yield _pack(part, doc, start, size, [b"" if c else p for c, p in zip(covered, piece)])

    def search(table: pa.Table) -> pa.Table:
        doc, start, size = (_unpack(table, name) for name in ("docs", "starts", "sizes"))
        if table["part"][0].as_py() < 0:
            return pa.table({"id": doc, "start": start, "end": start + size})
        data = _unpack(table, "data", np.uint8)
        ends = np.cumsum(size)
        later = _later_copies(run_hashes(data, ends - size, ends), doc)
        settled = {"id": doc[later], "start": start[later], "end": (start + size)[later]}
        data, doc, start, size = data[np.repeat(~later, size)], doc[~later], start[~later], size[~later]
        ends = np.cumsum(size)
        suffixes, firsts = equal_windows(data, length)
        owner = np.repeat(np.arange(len(size)), size)
        whole = np.arange(len(data)) + length <= ends[owner]  # else the window runs into the next piece
        holder = np.where(whole, doc[owner], np.iinfo(np.int64).max)[suffixes]
        earliest = np.repeat(np.minimum.reduceat(holder, firsts), np.diff(np.append(firsts, len(data))))
        covered = np.zeros(len(data) + 1, dtype=bool)
        covered[suffixes] = (holder > earliest) & whole[suffixes]
        opens = np.flatnonzero(covered[:-1] & ~np.concatenate([[False], covered[:-2]]))
        closes = np.flatnonzero(covered[:-1] & ~covered[1:])
        shift = (start - (ends - size))[owner[opens]]
        found = {"id": doc[owner[opens]], "start": opens + shift, "end": closes + length + shift}
        return pa.table({name: np.concatenate([settled[name], found[name]]) for name in found})

    marked = join_lists(docs, runs.groupBy("id").agg(F.collect_list("start").alias("runs")), "runs", 4, "id", "inner")
    return marked.select("id", "text", "runs").mapInArrow(cut, _PACKED).groupBy("part").applyInArrow(search, "id long, start long, end long")


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the sorted ranges of each row that touch or overlap."""
    for batch in batches:
        rows = []
        for ranges in batch.column("ranges").to_pylist():
            merged = []
            for span in ranges:
                if merged and span["start"] <= merged[-1]["end"]:
                    merged[-1]["end"] = max(merged[-1]["end"], span["end"])
                else:
                    merged.append(span)
            rows.append(merged)
        yield pa.record_batch([batch.column("id"), pa.array(rows, _ARROW_RANGES)], ["id", "ranges"])


def remove_repeats(docs: DataFrame, key: str = "doc_id", length: int = LENGTH) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts in an earlier document.

    Earlier means a smaller ``key``, an integer. Texts are judged as they came, not as what
    is left of them. Returns ``key``, ``n_bytes``, ``spans`` (the removed byte ranges, merged,
    ends exclusive) and ``kept`` (the other bytes, joined). Null texts are empty; texts
    shorter than ``length`` stay whole. Of rows that share a key, none counts as earlier.
    ``length`` must be at least twice ``GRAM``.
    """
    docs = docs.select(F.col(key).cast("long").alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    # Copies of a whole text are settled at once and needn't be searched.
    texts = docs.select("id", F.md5(F.col("text").cast("binary")).alias("digest"), F.octet_length("text").cast("long").alias("end"))
    texts = texts.checkpoint()
    firsts = texts.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    copies = texts.join(firsts, "digest").where("id > first").select("id", F.lit(0).cast("long").alias("start"), "end").checkpoint()
    single = join_narrow(docs, copies.select("id").distinct(), "id", "left_anti")

    size = texts.agg(F.coalesce(F.sum("end"), F.lit(0))).first()[0]
    runs = _shared_runs(single, length, size // BUCKET_BYTES + 1).checkpoint()
    shards = math.ceil(runs.count() * 1.5 * length / SHARD_BYTES) + 1
    covered = _covered(single, runs, length, shards).unionByName(copies.where(F.col("end") >= length))
    spans = covered.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("ranges"))
    spans = spans.mapInArrow(_merge, f"id long, ranges {_RANGES}").checkpoint()

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, ranges in zip(batch.column("text"), batch.column("ranges")):
                raw, merged, rest, at = text.as_py().encode("utf-8"), ranges.as_py() or [], [], 0
                for span in merged:
                    rest.append(raw[at : span["start"]])
                    at = span["end"]
                sizes.append(len(raw))
                removed.append(merged)
                kept.append(b"".join([*rest, raw[at:]]))
            spans = pa.array(removed, _ARROW_RANGES)
            yield pa.record_batch([batch.column("id"), pa.array(sizes, pa.int64()), spans, pa.array(kept, pa.binary())], names)

    names = [key, "n_bytes", "spans", "kept"]
    schema = f"`{key}` long, n_bytes long, spans {_RANGES}, kept binary"
    return join_lists(docs, spans, "ranges", 32, "id", "left").mapInArrow(remove, schema)
