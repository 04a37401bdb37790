"""Changes to a stored table that rewrite only the parts they touch."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relkit.operators.changes import update_where


def write_parts(df: DataFrame, folder: str, part: str) -> None:
    """Write ``df`` to ``folder`` with a sub-folder for each value of ``part``, replacing those it has.

    Rows are dealt out by part in shares of about equal size, so a large part is written by many tasks."""
    writer = df.hint("rebalance", part).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(part).parquet(folder)


def update_parts(
    spark: SparkSession, folder: str, part: str, condition: Column, assignments: Mapping[str, Column]
) -> list:
    """Update the rows for which ``condition`` holds and return the parts rewritten.

    First only the condition's columns are read, to find the parts with such rows; then these are
    read whole, changed and replaced. All other parts keep their files. If replacing them is cut
    short, some parts are old and some new, and the same update finishes the work: so it should
    leave no row that still fulfils its condition."""
    table = spark.read.parquet(folder)
    touched = sorted((r[0] for r in table.where(condition).select(part).distinct().collect()), key=lambda v: (v is not None, v))
    if touched:
        wanted = F.col(part).isin([v for v in touched if v is not None])
        if None in touched:
            wanted = wanted | F.col(part).isNull()
        write_parts(update_where(table.where(wanted), condition, assignments), folder, part)
    return touched
