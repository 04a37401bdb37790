"""The difference between two versions of a table, repeats counted."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def table_difference(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """One row per distinct row that one table has more often: ``side``, ``surplus``, ``reason`` and its columns.

    Whole rows are compared, null equal to null, and equal rows cancel out one for one. The
    reason looks at all rows of the same ``key``: ``added`` or ``removed`` if only one table has
    it, ``repeat`` if both have the same rows and only their numbers differ, else ``altered``.

    Both tables are counted together before anything is compared, so copies of a row cost no
    more than one, and it takes one shuffle by row and one by key."""
    columns = before.columns
    counted = lambda df, old, new: df.select(*columns, F.lit(old).alias("_before"), F.lit(new).alias("_after"))
    both = counted(before, 1, 0).unionByName(counted(after, 0, 1)).groupBy(*columns)
    both = both.agg(F.sum("_before").alias("_before"), F.sum("_after").alias("_after"))
    same_key = Window.partitionBy(key)
    in_both = F.min(F.least("_before", "_after")).over(same_key) > 0
    reason = (
        F.when(F.sum("_before").over(same_key) == 0, "added")
        .when(F.sum("_after").over(same_key) == 0, "removed")
        .when(in_both, "repeat")
        .otherwise("altered")
    )
    surplus = F.col("_before") - F.col("_after")
    return both.withColumn("reason", reason).where(surplus != 0).select(
        F.when(surplus > 0, "before").otherwise("after").alias("side"), F.abs(surplus).alias("surplus"), "reason", *columns
    )
