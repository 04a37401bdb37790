"""As-of join: for each row, what another table knew of its key at that time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relkit.sources.storage import work_root


def join_as_of(
    rows: DataFrame, known: DataFrame, key: str, time: str, known_time: str, tie: str, name: str = "known", partitions: int | None = None
) -> DataFrame:
    """Add ``name`` to ``rows``: the newest row of ``known`` with the same key and no later time.

    It is a struct of the columns of ``known``, null where there is none. Of rows with the same
    time that with the largest ``tie`` is newest, and a null time comes before all others.
    A null key matches nothing; every row of ``rows`` appears once.

    Both tables are merged in order of key and time over ranges of about equal size, so a key
    may hold any share of the rows. Within a range the last known row is carried forward; for a
    key that goes on into later ranges, one row a range carries it across.
    """
    spark = rows.sparkSession
    work_root(spark)
    order = ["_at", "_asks", "_tie"]
    value_type = known.select(F.struct("*").alias("v")).schema["v"].dataType
    row_type = rows.select(F.struct("*").alias("v")).schema["v"].dataType
    asked = rows.select(
        F.col(key).alias("_key"), F.col(time).alias("_at"), F.lit(True).alias("_asks"), F.lit(None).cast(known.schema[tie].dataType).alias("_tie"),
        F.lit(None).cast(value_type).alias("_value"), F.struct("*").alias("_row"),
    )
    told = known.where(F.col(key).isNotNull()).select(
        F.col(key).alias("_key"), F.col(known_time).alias("_at"), F.lit(False).alias("_asks"), F.col(tie).alias("_tie"),
        F.struct("*").alias("_value"), F.lit(None).cast(row_type).alias("_row"),
    )
    ranges = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    merged = asked.unionByName(told).repartitionByRange(ranges, "_key", *order)
    merged = merged.withColumn("_range", F.spark_partition_id()).checkpoint()

    # Keys that end one range and begin a later one; there are fewer than ranges.
    edges = merged.groupBy("_range").agg(F.min("_key").alias("first"), F.max("_key").alias("last"))
    begin, end = edges.alias("begin"), edges.alias("end")
    across = end.join(begin, F.expr("end.last = begin.first AND end._range < begin._range")).select(F.col("end.last").alias("_key")).distinct()
    newest = F.max_by("_value", F.when(~F.col("_asks"), F.struct(*order))).alias("_value")
    by_range = merged.join(F.broadcast(across), "_key").groupBy("_key", "_range").agg(newest)
    earlier = Window.partitionBy("_key").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = by_range.select("_key", "_range", F.last("_value", ignorenulls=True).over(earlier).alias("_carried"))

    so_far = Window.partitionBy("_range", "_key").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    here = merged.withColumn("_value", F.last("_value", ignorenulls=True).over(so_far)).where("_asks")
    joined = here.join(F.broadcast(carried), ["_key", "_range"], "left")
    return joined.select("_row.*", F.coalesce("_value", "_carried").alias(name))
