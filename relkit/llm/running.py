"""Running sums over groups of any size, without a window over a whole group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_sum(
    df: DataFrame, groups: Sequence[str], order: Sequence[str], value: Column, name: str, buckets: int
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows before this one in its group.

    The order is a fixed shuffle: by bucket of a hash of ``order``, then by the hash and
    by ``order`` itself. Each bucket is summed alone and the sums of earlier buckets are
    added, so one large group spreads over ``buckets`` tasks.
    """
    place = F.xxhash64(*order)
    df = df.withColumns(
        {"_value": value, "_place": place, "_bucket": F.shiftrightunsigned(place, 1) % F.lit(buckets)}
    )
    keys = [*groups, "_bucket"]
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        df.groupBy(*keys)
        .agg(F.sum("_value").alias("_sum"))
        .select(*[F.col(k).alias(f"_start{k}") for k in keys], F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    )
    within = Window.partitionBy(*keys).orderBy("_place", *order).rowsBetween(Window.unboundedPreceding, -1)
    summed = df.withColumn("_within", F.coalesce(F.sum("_value").over(within), F.lit(0)))
    same = [F.col(k).eqNullSafe(F.col(f"_start{k}")) for k in keys]
    return (
        summed.join(starts, same)
        .withColumn(name, F.col("_start") + F.col("_within"))
        .drop("_value", "_place", "_bucket", "_within", "_start", *[f"_start{k}" for k in keys])
    )
