"""Document fingerprints by winnowing, in Spark expressions only.

Hashes of overlapping k-grams are taken along the text; from each window of consecutive
hashes the smallest is kept, the rightmost if several are. Any run of WINDOW + GRAM - 1
tokens that two texts share therefore leaves at least one common hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GRAM = 3
WINDOW = 8  # a power of two
# Scripts that don't put spaces between words: each character is a token.
_UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
# Other tokens are runs without white space, cut after 16 characters.
TOKEN = rf"[{_UNSPACED}]|[^\s{_UNSPACED}]{{1,16}}+"
RANGE_BYTES = 32 << 20
_PLACES = 2**31 - 1


def _hashes(tokens: Column) -> Column:
    """The hash of each k-gram with its place, as one number: hash above, place below.

    Places count down, so that of equal hashes the rightmost is the smallest number.
    With fewer than GRAM tokens the whole sequence is one gram."""
    gram = lambda i: F.xxhash64(*[F.get(tokens, i + j) for j in range(GRAM)])
    packed = lambda i: F.shiftleft(F.shiftrightunsigned(gram(i), 33), 31).bitwiseOR(F.lit(_PLACES).cast("long") - i)
    last = F.greatest(F.size(tokens) - GRAM, F.lit(0))
    return F.when(F.size(tokens) > 0, F.transform(F.sequence(F.lit(0), last), packed)).otherwise(F.array().cast("array<bigint>"))


def add_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``name``: the winnowed hashes of a text as an array of (hash, position).

    Positions count tokens from 0. Texts of every length have the same tokens and the same
    window; windows that reach past the start or the end count too, so that a short text
    keeps several hashes. Null, empty and blank texts have an empty fingerprint."""
    df = df.withColumn("_tokens", F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(TOKEN), F.lit(0)))
    df = df.withColumn("_hashes", _hashes(F.col("_tokens")))
    before = F.array_repeat(F.lit(2**63 - 1), WINDOW - 1)
    df = df.withColumn("_hashes", F.when(F.size("_hashes") > 0, F.concat(before, "_hashes")).otherwise(F.col("_hashes")))
    # Each pass doubles the window whose smallest hash an entry holds.
    reach = 1
    while reach < WINDOW:
        wider = lambda x, i: F.least(x, F.get(F.col("_hashes"), i + reach))
        df = df.withColumn("_hashes", F.transform("_hashes", wider))
        reach *= 2
    unpacked = lambda x: F.struct(
        F.shiftright(x, 31).alias("hash"), (F.lit(_PLACES) - x.bitwiseAND(F.lit(_PLACES))).cast("int").alias("position")
    )
    return df.withColumn(name, F.transform(F.array_distinct("_hashes"), unpacked)).drop("_tokens", "_hashes")


def likeness(left: Column, right: Column) -> Column:
    """Shared hashes over the mean number of hashes of two fingerprints, from 0 to 1.

    Two empty fingerprints are alike, an empty one and another aren't."""
    a, b = (F.array_distinct(F.transform(x, lambda e: e["hash"])) for x in (left, right))
    total = F.size(a) + F.size(b)
    return F.when(total == 0, 1.0).otherwise(2 * F.size(F.array_intersect(a, b)) / total)


def with_next(docs: DataFrame, key: str, columns: list[str], size: Column, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Add ``next_<column>`` from the row that follows by ``key``; the first follows the last.

    Keys are cut into ranges of about ``range_bytes`` at existing keys, where ``size`` is a
    row's bytes. The first row of a range is also given to
    the range before, so each range finds its followers alone and one shuffle does."""
    first, total = docs.agg(F.min(key), F.sum(size)).first()
    partitions = max(256, (total or 0) // range_bytes)
    cuts = sorted(set(docs.approxQuantile(key, [i / partitions for i in range(partitions)], 0.2 / partitions)))
    if not cuts:
        return docs.withColumns({f"next_{c}": F.col(c) for c in columns})
    cuts = [first, *[int(c) for c in cuts if c > first]]
    edges = F.array(*[F.lit(c).cast("long") for c in cuts])
    here = F.size(F.filter(edges, lambda c: c <= F.col(key)))
    before = F.when(F.col(key) == first, len(cuts)).otherwise(here - 1)
    lent = F.array_contains(edges, F.col(key).cast("long"))
    places = F.array(F.struct(here.alias("_range"), F.lit(False).alias("_lent")))
    places = F.when(lent, F.concat(places, F.array(F.struct(before.alias("_range"), F.lit(True).alias("_lent"))))).otherwise(places)
    order = Window.partitionBy("_range").orderBy("_lent", key)
    return (
        docs.select("*", F.inline(places))
        .withColumns({f"next_{c}": F.lead(c).over(order) for c in columns})
        .where(~F.col("_lent"))
        .drop("_range", "_lent")
    )
