"""Catalog tables: typed loads, rebuilds, renames and profiles."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relkit.sources.storage import ensure_database
from relkit.sources.tables import read_declared


def null_cells(df: DataFrame) -> object:
    """Column expression: number of null values summed over all columns."""
    return reduce(
        lambda a, b: a + b,
        [F.count(F.lit(1)) - F.count(F.col(f"`{c}`")) for c in df.columns],
    ).cast("bigint")


def table_exists(spark: SparkSession, qualified: str) -> bool:
    return spark.catalog.tableExists(qualified)


def load_declared_tables(
    spark: SparkSession, base: str, names: Sequence[str], database: str
) -> DataFrame:
    """Check every raw file against its declared schema, then write each as a
    catalog table (replacing any earlier version) and report what was written:
    ``table_name``, ``row_count`` and ``null_cells``, read back from the tables."""
    frames = {name: read_declared(spark, base, name) for name in names}
    ensure_database(spark, database)
    reports = []
    for name, df in frames.items():
        qualified = f"`{database}`.`{name}`"
        df.write.mode("overwrite").format("parquet").saveAsTable(qualified)
        written = spark.table(qualified)
        reports.append(
            written.agg(
                F.lit(name).alias("table_name"),
                F.count(F.lit(1)).alias("row_count"),
                null_cells(written).alias("null_cells"),
            )
        )
    return reduce(DataFrame.unionByName, reports)


def rebuild_tables(
    spark: SparkSession, base: str, database: str, drop_order: Sequence[str], create_order: Sequence[str]
) -> DataFrame:
    """Drop tables children first (skipping absent ones), then recreate them from
    the raw files with declared types; report ``table_name`` and ``row_count``."""
    ensure_database(spark, database)
    for name in drop_order:
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
    reports = []
    for name in create_order:
        qualified = f"`{database}`.`{name}`"
        read_declared(spark, base, name).write.mode("overwrite").format("parquet").saveAsTable(qualified)
        reports.append(
            spark.table(qualified).agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
        )
    return reduce(DataFrame.unionByName, reports)


def profile(df: DataFrame, table_name: str) -> DataFrame:
    """Column profile of one table in a single aggregate pass: position, Spark type
    name, null count and row count per column."""
    fields = df.schema.fields
    agg = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[(F.count(F.lit(1)) - F.count(F.col(f"`{f.name}`"))).alias(f"_n{i}") for i, f in enumerate(fields)],
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(i + 1).alias("position"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"_n{i}").alias("null_count"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return agg.select(F.lit(table_name).alias("table_name"), F.col("_rows").alias("row_count"), F.inline(entries)).select(
        "table_name", "column_name", "position", "data_type", "null_count", "row_count"
    )
