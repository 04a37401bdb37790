"""Joins of wide tables with narrow ones that are often, but not always, small."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 2_000_000
BROADCAST_BYTES = 64 << 20


def join_narrow(wide: DataFrame, narrow: DataFrame, key: str | Column, how: str) -> DataFrame:
    """Join on ``key``, sparing the wide side its shuffle if the narrow one is small.

    ``narrow`` has few columns of fixed size. It is counted first, and broadcast only up
    to ``BROADCAST_ROWS`` rows; beyond that both sides are shuffled."""
    small = narrow.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    return wide.join(F.broadcast(narrow) if small else narrow, key, how)


def join_lists(wide: DataFrame, narrow: DataFrame, items: str, item_bytes: int, key: str, how: str) -> DataFrame:
    """Join on ``key`` with a ``narrow`` that has an array ``items`` of any length in each row.

    It is broadcast only if all its arrays and rows together take up to ``BROADCAST_BYTES``;
    beyond that both sides are shuffled."""
    row_bytes = 64
    total = narrow.agg(F.sum(F.size(items).cast("long") * item_bytes + row_bytes)).first()[0] or 0
    return wide.join(F.broadcast(narrow) if total <= BROADCAST_BYTES else narrow, key, how)
