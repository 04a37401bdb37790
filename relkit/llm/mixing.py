"""Mixing sources to target weights along a curriculum that changes over training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relkit.llm.running import running_sum

WORD = r"[^\x20\x09-\x0D]+"
BUCKETS = 64


def source_targets(sizes: DataFrame, most_repeats: int = 3) -> DataFrame:
    """``target`` tokens for each row of (``source``, ``weight``, ``source_size``).

    The targets share the sum of all sizes by weight. None exceeds ``most_repeats``
    times its source; what that cuts off is shared by weight among the others. The
    common rate that does this is found from the order in which sources reach their
    limit. Sources without text get 0.
    """
    whole = Window.partitionBy()
    order = Window.orderBy("_full", "source").rowsBetween(Window.unboundedPreceding, -1)
    capacity = F.col("source_size") * most_repeats
    out = sizes.withColumn("_full", capacity / F.col("weight"))
    left = F.sum("source_size").over(whole) - F.coalesce(F.sum(capacity).over(order), F.lit(0))
    weight_left = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(order), F.lit(0))
    out = out.withColumn("_rate", left / weight_left)
    # The first source that isn't filled at the rate left for it and all later ones sets that rate.
    unfilled = F.when(F.col("_rate") <= F.col("_full"), F.struct("_full", "source", "_rate"))
    rate = F.min(unfilled).over(whole)["_rate"]
    target = F.least(capacity.cast("double"), F.coalesce(rate, F.lit(float("inf"))) * F.col("weight"))
    return out.withColumn("target", target).drop("_full", "_rate")


def _position(demand: Column, slope: Column) -> Column:
    """The training position in [0, 1] at which a source has used ``demand`` of its share.

    A source's weight changes linearly from 1 - slope to 1 + slope, so its cumulative
    demand is (1 - slope) t + slope t^2; this is the inverse.
    """
    start = 1 - slope
    root = F.sqrt(F.greatest(start * start + 4 * slope * demand, F.lit(0.0)))
    return F.when(start + root > 0, 2 * demand / (start + root)).otherwise(0.0)


def mix_sources(docs: DataFrame, key: str = "doc_id", size: Column | None = None, drift: float = 0.5) -> DataFrame:
    """The training mix: each use of a document as a row, range-sorted by ``position``.

    Sources, by code point and a null one last, weigh 1, 2, 3, 1, 2, 3 and so on. A
    source's schedule drifts over training by up to ``drift`` of its weight: light
    sources fade, heavy ones grow. Every use takes ``taken`` words from the document's
    start: all of them, but for the document where the source's target is met. Documents
    repeat only after all of their source were used, three times at most. A document that
    isn't used has one row with ``taken`` 0 and a null ``position``.

    Added columns: ``size``, ``source_size``, ``target``, ``use``, ``taken``, ``position``.
    A null text has no words. The order within a source is a fixed shuffle by ``key``, so
    reruns agree; rows that are repeated count one by one.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long") if size is None else size
    sized = docs.withColumn("size", size).drop("source_size", "target", "use", "taken", "position")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = source_targets(sources.withColumn("weight", turn % 3 + 1))
    sources = sources.withColumn("_slope", (F.col("weight") - 2) * F.lit(float(drift))).drop("weight")
    sources = sources.withColumnRenamed("source", "_source")
    placed = running_sum(sized, ["source"], [key, "size"], F.col("size"), "_before", BUCKETS)
    placed = placed.join(sources, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")

    wanted = F.floor("target")

    def use(i: int) -> Column:
        begin = F.col("_before") + F.col("source_size") * i
        taken = F.greatest(F.least(F.col("size"), wanted - begin), F.lit(0)).cast("long")
        at = _position(F.when(wanted > 0, begin / wanted).otherwise(0.0), F.col("_slope"))
        return F.struct(F.lit(i).alias("use"), taken.alias("taken"), F.when(taken > 0, at).alias("position"))

    uses = F.array(*[use(i) for i in range(3)])
    kept = F.filter(uses, lambda u: (u["taken"] > 0) | (u["use"] == 0))
    out = placed.select(*[c for c in placed.columns if c not in ("_before", "_slope")], F.inline(kept))
    return out.repartitionByRange(F.col("position"), F.col(key)).sortWithinPartitions("position", key)


def mixed_documents(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """The documents as training reads them: in order of position, repeated as often as used.

    Columns stay as they are. A document that is taken in part keeps its first words only."""
    mix = mix_sources(docs.select(key, "source", "text", F.struct("*").alias("_row")), key).where("taken > 0")
    gap, word = r"[\\x20\\x09-\\x0D]", r"[^\\x20\\x09-\\x0D]"
    first_words = F.expr(f"regexp_extract(text, concat('^{gap}*+(?:{word}++{gap}*+){{', taken, '}}+'), 0)")
    text = F.when(F.col("taken") < F.col("size"), first_words).otherwise(F.col("text"))
    return mix.select(*[text.alias(c) if c == "text" else F.col("_row")[c].alias(c) for c in docs.columns])
