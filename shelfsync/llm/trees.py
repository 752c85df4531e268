"""Sums over every subtree of a forest, by parallel tree contraction.

Each round removes all leaves (rake), adding their totals to their parents, and takes nodes with one
child out of the chains they lie in (compress).  Long chains shrink by about a third a round, so the
number of rounds grows with the logarithm of the forest's size, not with its depth.  Afterwards the
removed nodes are put back in reverse order, which gives each its total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsync.session import work_root


def subtree_sums(nodes: DataFrame, values: list[str]) -> DataFrame:
    """``id`` and, under the names of ``values``, their sums over the node and all below it.

    ``nodes`` has ``id``, ``parent`` (null for a root) and the whole-numbered ``values``.  Ids are
    unique, of a type that can be ordered, and parents are among them.  Every round is written to
    ``spark.checkpoint.dir``.  An empty table gives an empty one.
    """
    work_root(nodes.sparkSession)
    up = [f"_up_{v}" for v in values]  # what a node adds to its parent beside its own total
    both = list(zip(values, up))
    counts = nodes.where("parent is not null").groupBy(F.col("parent").alias("id")).agg(F.count("*").alias("kids"))
    live = nodes.join(counts, "id", "left").select(
        "id", "parent", F.coalesce("kids", F.lit(0)).alias("kids"), *values, *(F.lit(0).cast("bigint").alias(u) for u in up)
    ).checkpoint()

    removed = []
    while not live.isEmpty():
        leaf = F.col("kids") == 0
        below = live.where("parent is not null").groupBy(F.col("parent").alias("id")).agg(
            F.count_if(~leaf).alias("kids"), F.min(F.when(~leaf, F.col("id"))).alias("child"),
            *(F.sum(F.when(leaf, F.col(v) + F.col(u)).otherwise(0)).alias(f"_add{v}") for v, u in both),
        )
        order = lambda x: F.xxhash64(x, F.lit(len(removed)))
        # Of two neighbours in a chain, at most one comes before both of its own neighbours.
        spliced = (F.col("kids") == 1) & F.col("parent").isNotNull() & (order("id") > order("parent")) & (order("id") > order("child"))
        inner = live.where(~leaf).drop("kids").join(below, "id").select(
            "id", "parent", "kids", "child", *((F.col(v) + F.col(f"_add{v}")).alias(v) for v in values), *up,
            F.coalesce(spliced, F.lit(False)).alias("spliced"),
        ).checkpoint()
        over = inner.where("spliced").select(
            F.col("child").alias("id"), F.col("id").alias("above"), F.col("parent").alias("next"),
            *(F.col(v).alias(f"_add{v}") for v in values), *(F.col(u).alias(f"_add{u}") for u in up),
        )
        moved = inner.where("not spliced").drop("spliced", "child").join(over, "id", "left").checkpoint()
        chained = moved.where("above is not null").select(
            F.col("above").alias("node"), "id", *((F.col(f"_add{v}") + F.col(u)).alias(f"_add{v}") for v, u in both))
        removed.append((live.where(leaf).select("id", *values), chained))
        more = lambda v, u: F.coalesce(F.col(f"_add{v}") + F.col(f"_add{u}"), F.lit(0))
        live = moved.select("id", F.coalesce("next", "parent").alias("parent"), "kids", *values, *((F.col(u) + more(v, u)).alias(u) for v, u in both))

    sums = live.select("id", *values)
    for leaves, chained in reversed(removed):
        back = chained.join(sums, "id").select(F.col("node").alias("id"), *((F.col(v) + F.col(f"_add{v}")).alias(v) for v in values))
        sums = sums.unionByName(leaves).unionByName(back).checkpoint()
    return sums
