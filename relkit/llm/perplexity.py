"""Quality filter: perplexity under a Kneser-Ney character model of trusted text.

The n-grams of all trusted text are a table that grows with the text. Each has one number,
and the numbers of a document's n-grams add up to its log-probability. The most frequent
n-grams go to every task; a document's other ones are joined with the table by n-gram.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relkit.llm.buffers import chunks, mix
from relkit.sources.storage import fresh_dir, shuffles_freed

ORDER = 5
FREQUENT_BITS = 22  # places for n-grams that every task holds: 48 MB, whatever the input
KNOWN_BITS = 26  # two filters of so many bits, 8 MB each, tell most unseen n-grams without a join
KEEP_QUANTILE = 0.998
PRIOR_CHARS = 60  # a text's perplexity is drawn to its language's as if it had so many more characters

CHUNK_BYTES = 1 << 18  # of text at a time; its arrays take a few hundred times as much

START, END = 2, 3  # stand around each text; as characters of a text they count as spaces
_U = np.uint64
_BASE = _U(0x9E3779B97F4A7C15)
_CHARACTERS = [f"c{i}" for i in range(ORDER, 0, -1)]  # c1 is the last of an n-gram


def _symbols(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The characters of all texts, and where each text begins.

    A text has ``ORDER`` - 1 start marks before it and an end mark after it. A character is
    the number that its UTF-8 bytes form; all digits are one, as numbers aren't language."""
    leads = np.flatnonzero((data & 0xC0) != 0x80)
    padded = np.concatenate([data, np.zeros(3, dtype=np.uint8)]).astype(np.int64)
    value, inside = padded[leads], np.ones(len(leads), dtype=bool)
    for i in (1, 2, 3):
        following = padded[leads + i]
        inside &= (following & 0xC0) == 0x80
        value = np.where(inside, value << 8 | following, value)
    value[value <= END] = 32
    value[(value >= 48) & (value < 58)] = 48
    cuts = np.searchsorted(leads, ends)
    begins = cuts + ORDER * np.arange(len(ends))
    symbols = np.full(begins[-1], START, dtype=np.int64)
    symbols[np.arange(len(leads)) + ORDER - 1 + np.repeat(ORDER * np.arange(len(ends) - 1), np.diff(cuts))] = value
    symbols[begins[1:] - 1] = END
    return symbols, begins


def _codes(characters: list[np.ndarray], lang: np.ndarray) -> Iterator[np.ndarray]:
    """Hashes of the n-grams of 1, 2 and more characters, given from the last one back.

    The upper bits depend on all characters, so places are taken from there."""
    total, power = lang.astype(_U), _BASE
    for character in characters:
        total = total + (character.astype(_U) + _U(1)) * power
        power = _U(int(power) * int(_BASE) % 2**64)
        yield total


def count_grams(texts: DataFrame) -> DataFrame:
    """``n`` of every n-gram of ``ORDER`` characters in the texts (``row``, ``tongue``, ``text``).

    ``low`` and ``high`` are the smallest and the largest ``row`` that has it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, tongues = (batch.column(name).to_numpy() for name in ("row", "tongue"))
            for first, data, ends in chunks(batch.column("text"), CHUNK_BYTES):
                symbols, begins = _symbols(data, ends)
                text = np.repeat(np.arange(first, first + len(ends) - 1), np.diff(begins))
                last = np.flatnonzero(symbols != START)
                *_, code = _codes([symbols[last - i] for i in range(ORDER)], tongues[text[last]])
                order = np.argsort(code, kind="stable")
                firsts = np.flatnonzero(np.diff(code[order], prepend=~code[order][:1]))
                at, owner = last[order[firsts]], rows[text[last[order]]]
                columns = [tongues[text[at]], *[symbols[at - i] for i in range(ORDER - 1, -1, -1)], np.diff(np.append(firsts, len(order)))]
                columns += [np.minimum.reduceat(owner, firsts), np.maximum.reduceat(owner, firsts)]
                yield pa.record_batch([pa.array(c) for c in columns], names)

    names = ["tongue", *_CHARACTERS, "n", "low", "high"]
    counted = texts.select("row", "tongue", "text").mapInArrow(count, ", ".join(f"{n} long" for n in names))
    return counted.groupBy("tongue", *_CHARACTERS).agg(F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"))


def _stored(df: DataFrame) -> DataFrame:
    """The rows, written to the shared folder; columns of small numbers take little room there."""
    folder = fresh_dir(df.sparkSession, "quality")
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def kneser_ney(grams: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``value`` of every n-gram by its ``code``, and ``floor``, an unseen character's, by ``tongue``.

    Interpolated modified Kneser-Ney: the highest order uses counts, lower ones the number
    of distinct characters seen before an n-gram; three discounts, for counts of 1, 2 and
    more, come from the counts of counts. An n-gram's value is what it adds to the
    log-probability of its last character over the shorter n-gram's, and what it takes from
    the next character's as its context. One never seen adds nothing. ``uses`` is how often
    an n-gram occurs; ``alone`` tells that a single row has it."""
    tables = [_stored(grams.withColumn("uses", F.col("n")))]
    for size in range(ORDER - 1, 0, -1):
        shorter = tables[-1].groupBy("tongue", *_CHARACTERS[-size:])
        sums = (F.count("*").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"), F.sum("uses").alias("uses"))
        tables.append(_stored(shorter.agg(*sums)))
    counted = lambda i: F.greatest(F.count_if(F.col("n") == i), F.lit(1))
    bounded = lambda off, most: F.least(F.greatest(off, F.lit(0.05)), F.lit(most))
    parts, lower, floor = [], None, None
    for size, table in enumerate(reversed(tables), 1):
        characters = _CHARACTERS[-size:]
        steps = table.groupBy("tongue").agg(*[counted(i).alias(f"n{i}") for i in (1, 2, 3, 4)], F.count("*").alias("kinds"))
        y = F.col("n1") / (F.col("n1") + 2 * F.col("n2"))
        offs = [bounded(i - (i + 1) * y * F.col(f"n{i + 1}") / F.col(f"n{i}"), most) for i, most in ((1, 0.95), (2, 1.9), (3, 2.9))]
        steps = steps.select("tongue", "kinds", *[off.alias(f"off{i}") for i, off in enumerate(offs, 1)])
        table = table.join(F.broadcast(steps), "tongue")
        table = table.withColumn("off", F.when(F.col("n") == 1, F.col("off1")).when(F.col("n") == 2, F.col("off2")).otherwise(F.col("off3")))
        context = ["tongue", *characters[:-1]]
        sums = (F.sum("n").alias("total"), (F.sum("off") / F.sum("n")).alias("rest"), F.min("low").alias("_low"), F.max("high").alias("_high"), F.sum("uses").alias("_uses"))
        contexts = table.groupBy(*context).agg(*sums)
        table = table.join(contexts.drop("_low", "_high", "_uses"), context)
        table = table.withColumn("lower", 1 / (F.col("kinds") + 1)) if lower is None else table.join(lower, ["tongue", *characters[1:]])
        table = table.withColumn("chance", (F.col("n") - F.col("off")) / F.col("total") + F.col("rest") * F.col("lower"))
        table = _stored(table.select("tongue", *characters, "rest", "lower", "chance", "low", "high", "uses"))
        if lower is None:
            floor = table.groupBy("tongue").agg(F.first(F.log(F.col("rest") * F.col("lower"))).alias("floor"))
        else:
            # As a context, an n-gram's last character is the one before the predicted one.
            moved = [F.col(c).alias(f"c{int(c[1:]) - 1}") for c in characters[:-1]]
            parts.append((size - 1, contexts.select("tongue", *moved, F.log("rest").alias("value"), F.col("_low").alias("low"), F.col("_high").alias("high"), F.col("_uses").alias("uses"))))
        parts.append((size, table.withColumn("value", F.log(F.col("chance") / (F.col("rest") * F.col("lower"))))))
        lower = table.select("tongue", *characters, F.col("chance").alias("lower"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.zeros(batch.num_rows, dtype=_U)
            sizes = batch.column("size").to_numpy()
            characters = [batch.column(c).to_numpy() for c in reversed(_CHARACTERS)]
            for size, code in enumerate(_codes(characters, batch.column("tongue").to_numpy()), 1):
                found[sizes == size] = code[sizes == size]
            yield pa.record_batch([pa.array(found.astype(np.int64)), *[batch.column(n) for n in kept]], ["code", *kept])

    kept = ["value", "low", "high", "uses"]
    every = None
    for size, part in parts:
        characters = [(F.col(c) if c in part.columns else F.lit(0).cast("long")).alias(c) for c in _CHARACTERS]
        part = part.select(F.lit(size).alias("size"), "tongue", *characters, *kept)
        every = part if every is None else every.unionByName(part)
    coded = every.mapInArrow(encode, "code long, value double, low long, high long, uses long").groupBy("code")
    alone = (F.min("low") == F.max("high")).alias("alone")
    return _stored(coded.agg(F.sum("value").alias("value"), alone, F.max("uses").alias("uses"))), _stored(floor)


def _frequent(values: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Codes and values of the most used n-gram for each of the places."""
    place = F.shiftrightunsigned("code", 64 - FREQUENT_BITS)
    best = values.where("NOT alone").groupBy(place.alias("place")).agg(F.max(F.struct("uses", "code", "value")).alias("best"))
    found = best.select("place", "best.code", F.col("best.value").cast("float").alias("value")).toArrow()
    codes, numbers = np.zeros(1 << FREQUENT_BITS, dtype=_U), np.zeros(1 << FREQUENT_BITS, dtype=np.float32)
    codes[found["place"].to_numpy()] = found["code"].to_numpy().astype(_U)
    numbers[found["place"].to_numpy()] = found["value"].to_numpy()
    return codes, numbers


def _known(values: DataFrame) -> np.ndarray:
    """A bit for each place that an n-gram's code falls on, 64 to a number."""
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(code, {64 - KNOWN_BITS}) & 63 AS int))")
    found = values.groupBy(F.shiftrightunsigned("code", 70 - KNOWN_BITS).alias("place")).agg(F.bit_or(bit).alias("bits")).toArrow()
    known = np.zeros(1 << (KNOWN_BITS - 6), dtype=_U)
    known[found["place"].to_numpy()] = found["bits"].to_numpy().astype(_U)
    return known


def _add_up(docs: DataFrame, values: DataFrame) -> DataFrame:
    """``chars`` and the sum of the n-grams' values, for each ``row`` of (``row``, ``tongue``, ``trusted``, ``text``).

    N-grams that only a trusted document itself has count as unseen there, as they would in
    a document that the model hasn't learnt from. Equal rows give one."""
    codes, numbers = _frequent(values)
    known = np.concatenate([_known(values), _known(values.where("NOT alone"))])
    # Every machine keeps a copy of these tables on its disk; their empty places needn't take room there.
    packed = [(zlib.compress(table.tobytes(), 1), table.dtype) for table in (codes, numbers, known)]
    del codes, numbers, known

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, numbers, known = (np.frombuffer(zlib.decompress(table), dtype) for table, dtype in packed)
        for batch in batches:
            rows, tongues, trusted = (batch.column(n).to_numpy(zero_copy_only=False) for n in ("row", "tongue", "trusted"))
            for first, data, ends in chunks(batch.column("text"), CHUNK_BYTES):
                symbols, begins = _symbols(data, ends)
                n = len(ends) - 1
                text = np.repeat(np.arange(n), np.diff(begins))
                # The last start mark is only a context, so it ends no n-gram of full length.
                last = np.flatnonzero((symbols != START) | (np.append(symbols[1:], START) != START))
                text, sums, missed = text[last], np.zeros(len(last)), []
                filters = trusted[first : first + n].astype(np.int64) << (KNOWN_BITS - 6)
                for size, code in enumerate(_codes([symbols[np.maximum(last - i, 0)] for i in range(ORDER)], tongues[first + text]), 1):
                    place = (code >> _U(64 - FREQUENT_BITS)).astype(np.int64)
                    hit = codes[place] == code
                    sums += numbers[place] * hit
                    miss = np.flatnonzero(~hit)
                    place = code[miss] >> _U(64 - KNOWN_BITS)
                    bits = known[(place >> _U(6)).astype(np.int64) + filters[text[miss]]]
                    miss = miss[(bits >> (place & _U(63))) & _U(1) > 0]
                    missed.append((text[miss], code[miss]))
                sums = np.bincount(text, sums, minlength=n)
                owner, code = (np.concatenate(x) for x in zip(*missed))
                _, at, times = np.unique(mix(code + owner.astype(_U) * _BASE), return_index=True, return_counts=True)
                owner, code = owner[at], code[at]
                own, whole = rows[first : first + n], np.arange(n + len(at)) < n
                yield pa.record_batch(
                    [
                        pa.array(np.concatenate([own, rows[first + owner]])),
                        pa.array(np.concatenate([own, code.astype(np.int64)])),
                        pa.array(np.concatenate([trusted[first : first + n], trusted[first + owner]])),
                        pa.array(np.concatenate([np.zeros(n, np.int32), times.astype(np.int32)])),
                        pa.array(np.append(sums, np.zeros(len(at))), mask=~whole),
                        pa.array(np.concatenate([np.diff(begins) - ORDER, np.zeros(len(at), np.int64)])),
                    ],
                    ["row", "code", "trusted", "times", "sum", "chars"],
                )

    found = docs.select("row", "tongue", "trusted", "text").mapInArrow(look_up, "row long, code long, trusted boolean, times int, sum double, chars long")
    found = found.join(values.select("code", "value", "alone"), "code", "left").where("sum IS NOT NULL OR (value IS NOT NULL AND NOT (alone AND trusted))")
    total = F.sum(F.coalesce("sum", F.col("times") * F.col("value"))) / F.count("sum")
    return found.groupBy("row").agg(total.alias("over_floor"), F.max("chars").alias("chars"))


def judge_quality(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """``perplexity`` and ``keep`` for each row of (``key``, ``lang``, ``text``, ``trusted``).

    The model learns from the rows marked ``trusted``. A document stays if its perplexity
    is at most the ``KEEP_QUANTILE`` of its language's trusted documents. Perplexity is per
    character; a short text's is drawn to the language's mean, as a few words say little. A
    null language is one of its own. Documents of a language without trusted text stay, with
    a null perplexity. Null and empty texts don't stay. Repeated rows are judged one by one.

    Returns ``key``, ``lang``, ``perplexity``, ``keep``.
    """
    docs = docs.select(key, "lang", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("trusted", F.lit(False)).alias("trusted"))
    docs = docs.withColumns({"row": F.xxhash64(key, "lang", "trusted", "text"), "tongue": F.xxhash64("lang")})
    with shuffles_freed(docs.sparkSession):
        values, floor = kneser_ney(count_grams(docs.where("trusted")))
        scored = docs.drop("text").join(_add_up(docs, values), "row").join(F.broadcast(floor), "tongue", "left")
        scored = scored.withColumn("log_chance", F.col("over_floor") + F.col("floor") * (F.col("chars") + 1)).checkpoint()

    means = scored.groupBy("tongue").agg((F.sum("log_chance") / F.sum("chars")).alias("_mean"))
    drawn = F.exp(-(F.col("log_chance") + PRIOR_CHARS * F.col("_mean")) / (F.col("chars") + PRIOR_CHARS))
    judged = scored.join(means, "tongue").withColumn("perplexity", drawn)
    limits = judged.where("trusted").groupBy("tongue").agg(F.percentile_approx("perplexity", F.lit(KEEP_QUANTILE), F.lit(10_000)).alias("_most"))
    fits = F.coalesce(F.col("perplexity") <= F.col("_most"), F.lit(True)) & (F.col("chars") > 0)
    return judged.join(limits, "tongue", "left").select(key, "lang", "perplexity", fits.alias("keep"))
