"""File layouts that stand in for secondary indexes.

* lookup: bucket and sort a table on a key, so an equality filter reads one bucket
* range: range-partition and sort on columns, so Parquet min/max statistics let a
  range filter skip files and row groups
* interleaved: order rows by the bits of several columns in turn, so a filter on any one
  of them skips most files
* co-located join: bucket two tables on the join key into the same number of
  buckets, so the join needs no shuffle
* reset: rewrite a table plainly (no buckets, no sort)
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_bucketed(df: DataFrame, table: str, keys: Sequence[str], buckets: int, sort: bool = True) -> DataFrame:
    """Replace ``table`` with ``df`` bucketed (and sorted) on ``keys``."""
    spark = df.sparkSession
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    writer = df.repartition(buckets, *keys).write.format("parquet").mode("overwrite").bucketBy(buckets, *keys)
    if sort:
        writer = writer.sortBy(*keys)
    writer.saveAsTable(table)
    return spark.table(table)


def write_range_sorted(df: DataFrame, table: str, keys: Sequence[str], partitions: int) -> DataFrame:
    """Replace ``table`` with ``df`` range-partitioned and sorted on ``keys``."""
    df.sparkSession.sql(f"DROP TABLE IF EXISTS {table}")
    ordered = [F.col(k) for k in keys]
    spread = df.repartitionByRange(partitions, *ordered).sortWithinPartitions(*ordered)
    spread.write.format("parquet").mode("overwrite").saveAsTable(table)
    return df.sparkSession.table(table)


def interleaved(df: DataFrame, keys: Sequence[str], bits: int = 6) -> Column:
    """A number made of the bits of each key's bucket in turn, highest first.

    Each key, a number or date, is cut into up to 2**``bits`` buckets of about equally many rows;
    nulls are a bucket of their own."""
    shares = [i / 2**bits for i in range(1, 2**bits)]
    as_number = {k: (F.unix_date(k) if dict(df.dtypes)[k] == "date" else F.col(k)).cast("double") for k in keys}
    cuts = df.select(*[F.percentile_approx(number, shares, 10_000).alias(k) for k, number in as_number.items()]).first()
    place = F.lit(0).cast("long")
    for n, (key, number) in enumerate(as_number.items()):
        above = sorted(set(cuts[key] or []))
        bucket = _count_below(number, above)
        for bit in range(bits):
            place = place + F.shiftleft(F.shiftright(bucket, bit).bitwiseAND(F.lit(1)).cast("long"), bit * len(keys) + n)
    return place


def _count_below(number: Column, cuts: Sequence[float]) -> Column:
    """How many of the sorted ``cuts`` lie below ``number``, by halving; 0 for null."""
    if not cuts:
        return F.lit(0)
    middle = len(cuts) // 2
    above = _count_below(number, cuts[middle + 1 :]) + middle + 1
    return F.when(number > cuts[middle], above).otherwise(_count_below(number, cuts[:middle]))


def write_interleaved(df: DataFrame, table: str, keys: Sequence[str], partitions: int) -> DataFrame:
    """Replace ``table`` with ``df`` in files that each hold a narrow range of every key."""
    df.sparkSession.sql(f"DROP TABLE IF EXISTS {table}")
    placed = df.withColumn("_place", interleaved(df, keys)).repartitionByRange(partitions, "_place", *keys)
    placed.sortWithinPartitions("_place", *keys).drop("_place").write.format("parquet").mode("overwrite").saveAsTable(table)
    return df.sparkSession.table(table)


def write_plain(df: DataFrame, table: str) -> DataFrame:
    """Replace ``table`` with ``df`` stored without buckets or sort order. The rows
    are staged first, since ``df`` may read the table being replaced."""
    spark = df.sparkSession
    staging = table.rstrip("`") + "__plain`" if table.endswith("`") else table + "__plain"
    spark.sql(f"DROP TABLE IF EXISTS {staging}")
    files = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.repartition(files).write.format("parquet").mode("overwrite").saveAsTable(staging)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"ALTER TABLE {staging} RENAME TO {table}")
    return spark.table(table)
