"""Adjacency-list hierarchies (``id`` and ``parent_id`` in one table).

Both operators iterate joins on Spark and checkpoint each step, so lineage stays
short and a lost executor recomputes one step, not the whole chain.

* ``chain_roots`` follows parent links to the top by pointer jumping: every step a
  pending row jumps to its pointer's pointer, so chains of length L resolve in about
  log2(L) steps. Chains that run into a loop never resolve and stay null.
* ``descendant_counts`` adds up subtrees by the same jumps: when a row's pointer leads
  2**k links up, what lies within 2**k links below it is added there. No pair of a row
  and an ancestor is ever listed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _links(nodes: DataFrame, id_col: str, parent_col: str) -> DataFrame:
    """(id, ptr): ptr is the parent when that parent exists as a node, else null."""
    ids = nodes.select(F.col(id_col).alias("_pid")).where(F.col("_pid").isNotNull()).distinct()
    return (
        nodes.select(F.col(id_col).alias("id"), F.col(parent_col).alias("parent"))
        .join(ids, F.col("parent") == F.col("_pid"), "left")
        .select("id", F.col("_pid").alias("ptr"))
    )


def chain_roots(nodes: DataFrame, id_col: str = "id", parent_col: str = "parent_id") -> DataFrame:
    """One row per node: ``id``, ``root_id`` and ``depth`` (links to the root).

    A root is a node whose parent is null or names no node. Nodes whose chain
    enters a loop get null root and depth."""
    links = _links(nodes, id_col, parent_col).checkpoint(eager=True)
    state = links.select(
        "id",
        "ptr",
        F.lit(1).cast("int").alias("dist"),
        F.when(F.col("ptr").isNull(), F.col("id")).alias("root_id"),
        F.when(F.col("ptr").isNull(), F.lit(0)).cast("int").alias("depth"),
    ).checkpoint(eager=True)
    while True:
        pending = state.where(F.col("root_id").isNull())
        done = state.where(F.col("root_id").isNotNull())
        target = state.select(
            F.col("id").alias("t_id"),
            F.col("ptr").alias("t_ptr"),
            F.col("dist").alias("t_dist"),
            F.col("root_id").alias("t_root"),
            F.col("depth").alias("t_depth"),
        )
        stepped = pending.join(target, F.col("ptr") == F.col("t_id"), "inner")
        resolved = F.col("t_root").isNotNull()
        moved = stepped.select(
            "id",
            F.when(resolved, F.lit(None)).otherwise(F.col("t_ptr")).alias("ptr"),
            F.when(resolved, F.col("dist")).otherwise(F.col("dist") + F.col("t_dist")).alias("dist"),
            F.col("t_root").alias("root_id"),
            F.when(resolved, F.col("dist") + F.col("t_depth")).cast("int").alias("depth"),
        )
        state = done.unionByName(moved).checkpoint(eager=True)
        newly = state.where(F.col("root_id").isNotNull()).count() - done.count()
        if newly == 0:
            break
    return state.select("id", "root_id", "depth")


def descendant_counts(nodes: DataFrame, id_col: str = "id", parent_col: str = "parent_id") -> DataFrame:
    """One row per node: ``id``, ``descendants`` and ``max_generation``, the links to the lowest of them.

    A node on a loop has all that lies on the loop or below it as descendants, itself included,
    and no lowest generation; neither has a node without descendants."""
    links = _links(nodes, id_col, parent_col).checkpoint(eager=True)
    state = links.select("id", "ptr", F.lit(1).cast("long").alias("size"), F.lit(0).alias("height"))
    reached, step = links.count(), 1
    while True:
        targets = state.select("ptr").where("ptr IS NOT NULL").distinct()
        still_reached = targets.count()
        if still_reached in (0, reached):  # jumps lead nowhere any more, or only round the loops
            break
        below = state.where("ptr IS NOT NULL").groupBy(F.col("ptr").alias("_to")).agg(
            F.sum("size").alias("_size"), F.max("height").alias("_height")
        )
        jump = state.select(F.col("id").alias("_via"), F.col("ptr").alias("_next"))
        state = (
            state.join(below, F.col("id") == F.col("_to"), "left")
            .join(jump, F.col("ptr") == F.col("_via"), "left")
            .select(
                "id",
                F.col("_next").alias("ptr"),
                (F.col("size") + F.coalesce("_size", F.lit(0))).alias("size"),
                F.greatest("height", F.col("_height") + step).alias("height"),
            )
            .checkpoint(eager=True)
        )
        reached, step = still_reached, 2 * step
    in_trees = state.select("id", (F.col("size") - 1).alias("descendants"), F.when(F.col("height") > 0, F.col("height")).alias("max_generation"))
    if not still_reached:
        return in_trees
    on_loops = targets.select(F.col("ptr").alias("id"))
    hanging = (
        in_trees.join(on_loops, "id", "left_anti")
        .join(links, "id")
        .groupBy(F.col("ptr").alias("id"))
        .agg(F.sum(F.col("descendants") + 1).alias("_hanging"))
    )
    members = _loops(links.join(on_loops, "id", "left_semi")).join(hanging, "id", "left")
    totals = members.groupBy("loop_id").agg(F.sum(F.coalesce("_hanging", F.lit(0)) + 1).alias("descendants"))
    looped = members.join(totals, "loop_id").select("id", "descendants", F.lit(None).cast("int").alias("max_generation"))
    return in_trees.join(on_loops, "id", "left_anti").unionByName(looped)


def _loops(links: DataFrame) -> DataFrame:
    """``id`` and ``loop_id``, the smallest id on its loop, of links that all lie on loops.

    Each step doubles how far along the loop a node looks, until all have looked around it."""
    state = links.select("id", "ptr", F.col("id").alias("loop_id")).checkpoint(eager=True)
    while True:
        ahead = state.select(F.col("id").alias("_via"), F.col("ptr").alias("_next"), F.col("loop_id").alias("_least"))
        state = (
            state.join(ahead, F.col("ptr") == F.col("_via"))
            .select("id", F.col("_next").alias("ptr"), F.least("loop_id", "_least").alias("loop_id"), (F.col("_least") < F.col("loop_id")).alias("_changed"))
            .checkpoint(eager=True)
        )
        if state.where("_changed").isEmpty():
            return state.select("id", "loop_id")
