"""Row changes as bulk transforms.

Parquet tables take no UPDATE or DELETE, so each change takes the table's rows as a
DataFrame and returns its new contents; callers write the result to a new location
(``publish``), never over the files they are reading.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relkit.operators.keys import number_rows


def update_where(df: DataFrame, condition: Column, changes: Mapping[str, Column]) -> DataFrame:
    """UPDATE ... SET col = value WHERE condition. All assignments see the old row;
    a null condition changes nothing."""
    hit = F.coalesce(condition, F.lit(False))
    return df.withColumns(
        {c: F.when(hit, v.cast(df.schema[c].dataType)).otherwise(F.col(c)) for c, v in changes.items()}
    )


def update_all(df: DataFrame, changes: Mapping[str, Column]) -> DataFrame:
    """UPDATE without WHERE."""
    return df.withColumns({c: v.cast(df.schema[c].dataType) for c, v in changes.items()})


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """DELETE ... WHERE condition: rows where the condition is null stay."""
    return df.where(~F.coalesce(condition, F.lit(False)))


def insert_by_name(target: DataFrame, batch: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """INSERT INTO t (cols) ...: columns match by name; columns the batch leaves out
    take their declared default (null without one); explicit nulls stay null."""
    fill = {
        f.name: F.lit(defaults.get(f.name)).cast(f.dataType)
        for f in target.schema.fields
        if f.name not in batch.columns
    }
    completed = batch.withColumns(fill) if fill else batch
    typed = completed.select(*[F.col(f.name).cast(f.dataType) for f in target.schema.fields])
    return target.unionByName(typed)


def insert_by_position(target: DataFrame, batch: DataFrame) -> DataFrame:
    """INSERT INTO t VALUES ...: the i-th batch column fills the i-th table column."""
    if len(batch.columns) != len(target.columns):
        raise ValueError(f"batch has {len(batch.columns)} columns, table has {len(target.columns)}")
    typed = batch.select(
        *[F.col(f"`{b}`").cast(f.dataType).alias(f.name) for b, f in zip(batch.columns, target.schema.fields)]
    )
    return target.union(typed)


def reload_with_new_keys(batch: DataFrame, key: str, start: Column | int, columns: list[str]) -> DataFrame:
    """Insert every batch row with a new key ``start + 1 .. start + n``."""
    return number_rows(batch, start, key).select(*columns)


def cascade_delete(children: DataFrame, fk: str, deleted_parents: DataFrame, parent_key: str) -> DataFrame:
    """Children that survive deleting ``deleted_parents`` through a cascading link.
    An anti join against the deleted keys keeps children whose link is null or
    names no parent at all."""
    gone = deleted_parents.select(F.col(parent_key).alias("_gone")).distinct()
    return children.join(gone, F.col(fk) == F.col("_gone"), "left_anti")


def blocking_parents(parents: DataFrame, parent_key: str, children: DataFrame, fk: str) -> DataFrame:
    """Parents that a restricting link protects: those referenced by a child, with
    the number of referencing child rows. Children are counted per key first."""
    refs = children.where(F.col(fk).isNotNull()).groupBy(F.col(fk).alias("_ref")).agg(
        F.count(F.lit(1)).alias("referencing_rows")
    )
    return parents.join(refs, F.col(parent_key) == F.col("_ref"), "inner").drop("_ref")
