"""Writing job results as catalog tables.

What has to change in one step, like which version of several tables is current, is
appended to a small log table as one file: readers see all of it or nothing.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def append_table(df: DataFrame, database: str, table: str) -> DataFrame:
    """Append rows to a catalog table (created on first use) and return the rows
    just written, read back from the table."""
    qualified = f"`{database}`.`{table}`"
    df.write.mode("append").format("parquet").saveAsTable(qualified)
    return df.sparkSession.table(qualified)


def replace_table(df: DataFrame, database: str, table: str) -> DataFrame:
    """Replace a catalog table's contents. The rows are first written to a staging
    table, so the source of ``df`` may be the table being replaced."""
    spark = df.sparkSession
    qualified = f"`{database}`.`{table}`"
    staging = f"`{database}`.`{table}__staging`"
    df.write.mode("overwrite").format("parquet").saveAsTable(staging)
    spark.sql(f"DROP TABLE IF EXISTS {qualified}")
    spark.sql(f"ALTER TABLE {staging} RENAME TO {qualified}")
    return spark.table(qualified)


def _note(spark: SparkSession, database: str, log: str, values: dict[str, str]) -> None:
    """Append the newest value of each name to a log table, in one file."""
    now = time.time_ns()
    rows = spark.createDataFrame([(name, value, now) for name, value in values.items()], "name string, value string, at long")
    rows.coalesce(1).write.mode("append").format("parquet").saveAsTable(f"`{database}`.`{log}`")


def _noted(spark: SparkSession, database: str, log: str, name: str) -> str | None:
    if not spark.catalog.tableExists(f"`{database}`.`{log}`"):
        return None
    return spark.table(f"`{database}`.`{log}`").where(F.col("name") == name).agg(F.max_by("value", "at")).first()[0]


def record_high_water(spark: SparkSession, database: str, table: str, value: int) -> None:
    """Store the largest key issued for ``table``."""
    _note(spark, database, "key_counters", {table: str(value)})


def high_water(spark: SparkSession, database: str, table: str) -> int:
    """The largest key ever issued for ``table`` since its counter was reset, 0 if none."""
    return int(_noted(spark, database, "key_counters", table) or 0)


def publish_together(database: str, frames: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write several tables so that readers get all new versions or none.

    Each table is written under a new version name. One note then makes the version current
    for all of them, so a failure at any point leaves the old versions in use. Read them
    with :func:`published`. Earlier versions stay for readers that still use them."""
    if not frames:
        return {}
    spark = next(iter(frames.values())).sparkSession
    version = uuid.uuid4().hex[:12]
    for table, df in frames.items():
        df.write.format("parquet").saveAsTable(f"`{database}`.`{table}_{version}`")
    _note(spark, database, "published", dict.fromkeys(frames, version))
    return {table: published(spark, database, table) for table in frames}


def published(spark: SparkSession, database: str, table: str) -> DataFrame:
    """The current version of a table written by :func:`publish_together`."""
    return spark.table(f"`{database}`.`{table}_{_noted(spark, database, 'published', table)}`")
