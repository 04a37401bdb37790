"""Distinct counts in windows that slide by a day, without a copy of each row per window."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sliding_counts(measures: Mapping[str, tuple[DataFrame, str | None]], date: str, days: int) -> DataFrame:
    """One row per window of ``days`` days that holds any row: ``window_start``, ``window_end`` and each measure.

    A measure counts the rows of its frame by ``date`` or, with a column, that column's distinct
    values other than null. A date lies in the windows that start on it or up to ``days`` - 1
    days earlier. For each value these stretches of starts are merged, so that only where one
    begins and ends has to be counted; sums of those over the calendar give every window.
    The calendar has one row per day, however many rows the tables hold."""
    changes = []
    for name, (df, column) in measures.items():
        df = df.where(F.col(date).isNotNull())
        begin = F.date_sub(date, days - 1)
        if column:
            df = df.where(F.col(column).isNotNull()).select(column, date).distinct()
            before = F.lag(date).over(Window.partitionBy(column).orderBy(date))
            begin = F.greatest(begin, F.date_add(before, 1))
        edge = lambda day, by: F.struct(day.alias("window_start"), F.lit(by).cast("long").alias(name))
        stretches = df.select(begin.alias("_begin"), F.date_add(date, 1).alias("_end"))
        edges = stretches.select(F.inline(F.array(edge(F.col("_begin"), 1), edge(F.col("_end"), -1))))
        changes.append(edges.groupBy("window_start").agg(F.sum(name).alias(name)))
    merged = changes[0]
    for other in changes[1:]:
        merged = merged.join(other, "window_start", "full")
    so_far = Window.orderBy("window_start").rowsBetween(Window.unboundedPreceding, 0)
    next_day = F.lead("window_start").over(Window.orderBy("window_start"))
    running = [F.coalesce(F.sum(name).over(so_far), F.lit(0)).alias(name) for name in measures]
    totals = merged.select("window_start", next_day.alias("_next"), *running)
    # Nothing changes between two rows, so the days between them repeat the first.
    filled = totals.where(F.greatest(*measures, F.lit(0)) > 0).withColumn(
        "window_start", F.explode(F.sequence("window_start", F.date_sub("_next", 1)))
    )
    return filled.select("window_start", F.date_add("window_start", days - 1).alias("window_end"), *measures)
