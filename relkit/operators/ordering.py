"""Ordering operators that stay distributed.

SQL ``RANK() OVER (ORDER BY ...)`` with no partition runs in a single task in Spark.
``rank_by`` computes the same place (1 + rows strictly before) in parallel: it counts
rows per distinct sort key (a partial aggregate, so a hot key costs one row), range
partitions those keys, numbers them inside each range, and adds the row total of all
earlier ranges (a table with one row per range, so its broadcast is bounded by the
partition count).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sort_key(name: str, descending: bool = False, nulls_first: bool | None = None) -> Column:
    """A sort expression; nulls default to first ascending and last descending."""
    col = F.col(name)
    if nulls_first is None:
        nulls_first = not descending
    if descending:
        return col.desc_nulls_first() if nulls_first else col.desc_nulls_last()
    return col.asc_nulls_first() if nulls_first else col.asc_nulls_last()


def _partitions(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "8")))


def rank_by(
    df: DataFrame,
    keys: Sequence[tuple[str, bool, bool | None]],
    rank_col: str = "place",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``rank_col`` = 1 + number of rows sorting strictly before the row.

    ``keys`` lists ``(column, descending, nulls_first)``; rows equal on every key
    share a place. The count table is checkpointed so that its range partition ids
    stay fixed while they are used twice."""
    from relkit.sources.storage import work_root

    work_root(df.sparkSession)
    names = [k[0] for k in keys]
    order = [sort_key(*k) for k in keys]
    n_parts = partitions or _partitions(df)
    counts = (
        df.groupBy(*names)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .repartitionByRange(n_parts, *order)
        .withColumn("_range", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    local = counts.withColumn("_before", F.coalesce(F.sum("_rows").over(within), F.lit(0)))
    offsets = (
        counts.groupBy("_range")
        .agg(F.sum("_rows").alias("_range_rows"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_range_rows").over(
                    Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .select("_range", "_offset")
    )
    places = local.join(F.broadcast(offsets), "_range").select(
        *[F.col(n).alias(f"_k{i}") for i, n in enumerate(names)],
        (F.col("_offset") + F.col("_before") + 1).cast("int").alias(rank_col),
    )
    cond = [df[n].eqNullSafe(places[f"_k{i}"]) for i, n in enumerate(names)]
    return df.join(places, cond, "inner").drop(*[f"_k{i}" for i in range(len(names))])


def rank_small(
    df: DataFrame, keys: Sequence[tuple[str, bool, bool | None]], rank_col: str = "place"
) -> DataFrame:
    """SQL RANK over the whole frame in one window; only for tables of fixed,
    small size (the country table holds a fixed 239 rows)."""
    return df.withColumn(rank_col, F.rank().over(Window.orderBy(*[sort_key(*k) for k in keys])))


def top_rows(df: DataFrame, order: Sequence[Column], k: int, offset: int = 0) -> DataFrame:
    """ORDER BY ... LIMIT k OFFSET offset; planned as a take-ordered top-k."""
    ordered = df.orderBy(*order)
    if offset:
        ordered = ordered.offset(offset)
    return ordered.limit(k)
