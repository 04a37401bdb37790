"""Packing token sequences: cutting-stock patterns found by column generation."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relkit.llm.buffers import LOWER, SPACE, chunks, run_hashes, words
from relkit.llm.running import running_sum

SEQUENCE = 2048
STEP = 8  # lengths are planned in steps of this many tokens, rounded up
END_ID = 1
BUCKETS = 64
CACHED_WORDS = 1_000_000

_KIND = np.zeros(256, dtype=np.uint8)  # 0: never cut beside it
_KIND[[b for b in range(33, 127) if b != 39]] = 3
_KIND[48:58] = 2
_KIND[97:123] = 1


def _tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


class WordEncoder:
    """Token ids of whole texts, encoding each distinct piece of a word once.

    The tokenizer never merges across white space, nor between ASCII letters, digits and
    punctuation, except at apostrophes. Texts are cut there, and the ids of pieces seen
    before come from a cache of bounded size. Texts that may hold a special token are
    encoded as they are."""

    def __init__(self, path: str):
        self.tokenizer = _tokenizer(path)
        self.clear()

    def clear(self) -> None:
        # Hashes of pieces, sorted, and each piece's number.
        self.known, self.numbers = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
        self.ids, self.ends = [np.zeros(0, dtype=np.uint32)], [np.zeros(1, dtype=np.int64)]

    def _pieces(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        start, end = words(data, ends)
        kind = _KIND[data]
        inner = np.flatnonzero((kind[1:] != kind[:-1]) & (kind[1:] > 0) & (kind[:-1] > 0)) + 1
        inner = inner[~np.isin(inner, ends, assume_unique=False)]
        return np.sort(np.concatenate([start, inner])), np.sort(np.concatenate([end, inner]))

    def encode(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and each text's offsets into them."""
        data = LOWER[data]
        start, end = self._pieces(data, ends)
        distinct, first, place = np.unique(run_hashes(data, start, end), return_index=True, return_inverse=True)
        if len(self.known) + len(distinct) > CACHED_WORDS:
            self.clear()
        at = np.searchsorted(self.known, distinct)
        new = np.ones(len(distinct), dtype=bool)
        inside = at < len(self.known)
        new[inside] = self.known[at[inside]] != distinct[inside]
        new = np.flatnonzero(new)
        if len(new):
            raw = data.tobytes()
            texts = [raw[start[i] : end[i]].decode("utf-8") for i in first[new]]
            found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            self.numbers = np.insert(self.numbers, at[new], len(self.known) + np.arange(len(new)))
            self.known = np.insert(self.known, at[new], distinct[new])
            self.ids.append(np.array([x for ids in found for x in ids], dtype=np.uint32))
            self.ends.append(self.ends[-1][-1] + np.cumsum([len(ids) for ids in found]))
            self.ids, self.ends = [np.concatenate(self.ids)], [np.concatenate(self.ends)]
        ids, offsets = self.ids[0], self.ends[0]
        number = self.numbers[np.searchsorted(self.known, distinct)][place]
        length = offsets[number + 1] - offsets[number]
        before = np.concatenate([[0], np.cumsum(length)])
        source = np.repeat(offsets[number] - before[:-1], length) + np.arange(before[-1])
        return ids[source], before[np.searchsorted(start, ends)]

    def texts(self, column: pa.Array) -> Iterator[np.ndarray]:
        """The ids of every text in a column; a null text has none."""
        for _, data, ends in chunks(column):
            raw = data.tobytes()
            special = raw.find(b"<|") >= 0
            ids, cuts = self.encode(data, ends)
            for i in range(len(ends) - 1):
                text = raw[ends[i] : ends[i + 1]] if special else b""
                if b"<|" in text:
                    yield np.array(self.tokenizer.encode(text.decode("utf-8"), add_special_tokens=False).ids, dtype=np.uint32)
                else:
                    yield ids[cuts[i] : cuts[i + 1]]


_encoders: dict[str, WordEncoder] = {}


def token_pieces(docs: DataFrame, tokenizer: str, key: str = "doc_id") -> DataFrame:
    """Each document's ids, then ``END_ID``, cut into full sequences and a rest.

    Returns the key, ``start``, ``length``, ``ids_crc32`` and ``doc_tokens`` of every piece."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer not in _encoders:  # kept for the worker's later tasks
            _encoders[tokenizer] = WordEncoder(tokenizer)
        for batch in batches:
            rows = []
            for row, ids in enumerate(_encoders[tokenizer].texts(batch.column("text"))):
                raw = np.append(ids, np.uint32(END_ID)).astype("<u4")
                for start in range(0, len(raw), SEQUENCE):
                    piece = raw[start : start + SEQUENCE]
                    rows.append((row, start, len(piece), zlib.crc32(piece), len(raw)))
            table = np.array(rows, dtype=np.int64).reshape(-1, 5)
            keys = batch.column(key).take(pa.array(table[:, 0]))
            yield pa.record_batch([keys, *[pa.array(table[:, i]) for i in range(1, 5)]], [key, *names])

    names = ["start", "length", "ids_crc32", "doc_tokens"]
    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, "text").mapInArrow(cut, f"`{key}` {kind}, " + ", ".join(f"{n} long" for n in names))


def _best_pattern(price: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The most valuable filling of ``room`` steps; item i takes i + 1 steps, at any number."""
    value, last = np.zeros(room + 1), np.zeros(room + 1, dtype=int)
    for size in range(1, room + 1):
        options = value[size - 1 :: -1][:size] + price[:size]
        best = int(options.argmax())
        if options[best] > value[size - 1] + 1e-12:
            value[size], last[size] = options[best], best + 1
        else:
            value[size] = value[size - 1]
    pattern, size = np.zeros(room, dtype=int), room
    while size > 0:
        if last[size]:
            pattern[last[size] - 1] += 1
            size -= last[size]
        else:
            size -= 1
    return float(value[room]), pattern


def packing_patterns(demand: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """How often to use which pattern, so that all of ``demand`` is packed.

    demand[i] pieces take i + 1 steps, and a pattern holds len(demand) steps. A linear
    program over patterns is grown by the one that a knapsack finds most valuable at
    the current prices, until none improves it. Its solution is rounded down; what that
    leaves, less than a pattern for each length, is packed largest first."""
    room = len(demand)
    items = np.flatnonzero(demand)
    basis = np.diag(room // (items + 1)).astype(float)  # at first one length in each pattern
    need = demand[items].astype(float)
    inverse = np.diag(1 / np.diag(basis)) if len(items) else basis
    use = inverse @ need
    for _ in range(40 * len(items)):
        price = np.full(room, -1.0)
        price[items] = inverse.sum(axis=0)
        value, pattern = _best_pattern(price, room)
        if value <= 1 + 1e-7:
            break
        enter = inverse @ pattern[items]
        ratio = np.where(enter > 1e-9, use / np.where(enter > 1e-9, enter, 1), np.inf)
        leave = int(ratio.argmin())
        basis[:, leave] = pattern[items]
        inverse[leave] /= enter[leave]
        others = np.arange(len(items)) != leave
        inverse[others] -= np.outer(enter[others], inverse[leave])
        use = np.maximum(inverse @ need, 0)
    plan, left = [], demand.astype(np.int64).copy()
    for column, times in zip(basis.T, use):
        pattern = np.zeros(room, dtype=np.int64)
        pattern[items] = np.rint(column)
        used = pattern > 0
        times = min(int(times + 1e-6), int((left[used] // pattern[used]).min()))
        if times:
            plan.append((times, pattern))
            left -= times * pattern
    while left.any():
        pattern, free = np.zeros(room, dtype=np.int64), room
        for size in np.flatnonzero(left)[::-1] + 1:
            take = min(int(left[size - 1]), free // size)
            pattern[size - 1] += take
            free -= take * size
        used = pattern > 0
        times = int((left[used] // pattern[used]).min())
        plan.append((times, pattern))
        left -= times * pattern
    return plan


def _slots(spark: SparkSession, plan: list[tuple[int, np.ndarray]]) -> DataFrame:
    """For each length and pattern: the ranks it takes, and its first sequence.

    At most a row for each length in each pattern, whatever the number of documents."""
    rows, taken, sequence = [], np.zeros(SEQUENCE // STEP, dtype=np.int64), 0
    for times, pattern in plan:
        for i in np.flatnonzero(pattern):
            count = int(pattern[i])
            rows.append((int(i) + 1, int(taken[i]), int(taken[i]) + times * count, count, sequence))
            taken[i] += times * count
        sequence += times
    return spark.createDataFrame(rows, "_steps int, _from long, _to long, _each long, _sequence long")


def pack_documents(docs: DataFrame, tokenizer: str, key: str = "doc_id") -> DataFrame:
    """Pack every document into sequences of at most ``SEQUENCE`` tokens with little padding.

    Returns a row for each piece: the key, ``start``, ``length``, ``ids_crc32``,
    ``doc_tokens``, ``sequence_id`` and ``offset``. Documents longer than a sequence are
    cut into full sequences and a rest; the rests are packed by :func:`packing_patterns`
    over the histogram of their lengths, which has at most ``SEQUENCE`` / ``STEP`` entries.
    A null or empty text is its end id alone. Repeated rows are packed one by one. An empty
    table gives no rows.
    """
    spark = docs.sparkSession
    pieces = token_pieces(docs, tokenizer, key).withColumn("_steps", F.ceil(F.col("length") / STEP).cast("int")).checkpoint()
    demand = np.zeros(SEQUENCE // STEP, dtype=np.int64)
    for row in pieces.groupBy("_steps").count().collect():
        demand[row["_steps"] - 1] = row["count"]
    if not demand.any():
        return pieces.drop("_steps").withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")})
    slots = _slots(spark, packing_patterns(demand))
    # Twins (equal rows) get their own ranks through a number that the checkpoint fixes.
    pieces = pieces.withColumn("_row", F.monotonically_increasing_id()).withColumn("_one", F.lit(1))
    ranked = running_sum(pieces, ["_steps"], ["_row"], F.col("_one"), "_rank", BUCKETS)
    here = (ranked["_steps"] == slots["_steps"]) & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to"))
    placed = ranked.join(F.broadcast(slots), here).drop(slots["_steps"])
    placed = placed.withColumn("sequence_id", (F.col("_sequence") + F.floor((F.col("_rank") - F.col("_from")) / F.col("_each"))).cast("long"))
    before = Window.partitionBy("sequence_id").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)).cast("long")).select(
        key, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
