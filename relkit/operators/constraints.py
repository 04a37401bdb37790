"""Declared constraints as data-quality jobs that find the breaking rows.

Parquet tables cannot enforce NOT NULL, keys, checks or links, so each rule is a
query. Rules over one table are evaluated together in one aggregate pass; key and
link rules aggregate per key before any join, so a hot key costs one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The e-mail shape the members table declares: something, '@', two or more
# characters, '.', two or more characters.
EMAIL_PATTERN = "%_@__%.__%"


def rule_counts(df: DataFrame, table: str, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """One pass over ``df``: per rule the rows where the breaking test is true,
    plus the table's row count. Columns: rule, table_name, violations, rows_checked."""
    agg = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.when(test, F.lit(1))).alias(f"_r{i}") for i, (_, test) in enumerate(rules)],
    )
    entries = F.array(
        *[F.struct(F.lit(name).alias("rule"), F.col(f"_r{i}").alias("violations")) for i, (name, _) in enumerate(rules)]
    )
    return agg.select(F.lit(table).alias("table_name"), F.col("_rows").alias("rows_checked"), F.inline(entries)).select(
        "rule", "table_name", "violations", "rows_checked"
    )


def not_null_counts(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """Nulls per declared NOT NULL column: table_name, column_name, violations."""
    counts = rule_counts(df, table, [(c, F.col(c).isNull()) for c in columns])
    return counts.select("table_name", F.col("rule").alias("column_name"), "violations")


def repeated_key_rows(df: DataFrame, key: str, include_null: bool) -> DataFrame:
    """Per key value held by two or more rows (and null when asked): its row count."""
    src = df if include_null else df.where(F.col(key).isNotNull())
    return (
        src.groupBy(key)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where((F.col("rows") > 1) | (F.col(key).isNull() if include_null else F.lit(False)))
    )


def missing_parents(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Link values naming no parent, with the child rows holding each. Children are
    counted per value first; the anti join then meets one row per value."""
    per_value = child.where(F.col(fk).isNotNull()).groupBy(F.col(fk).alias("_v")).agg(
        F.count(F.lit(1)).alias("child_rows")
    )
    keys = parent.select(F.col(pk).alias("_k")).where(F.col("_k").isNotNull())
    return per_value.join(keys, F.col("_v") == F.col("_k"), "left_anti")


def out_of_range(col: str, low: int, high: int) -> Column:
    """True when a non-null value lies outside [low, high] (CHECK semantics)."""
    return F.coalesce(~F.col(col).between(low, high), F.lit(False))


def pattern_broken(col: str, pattern: str) -> Column:
    """True when a non-null value does not match a LIKE pattern (ignoring case)."""
    return F.coalesce(~F.col(col).ilike(pattern), F.lit(False))
