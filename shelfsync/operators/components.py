"""Connected components of a graph given as a table of links.

Links are rewired in turns until every node points at the smallest node of its component: first the
larger neighbours of a node are tied to the smallest one, then the smaller ones.  The number of turns
grows with the logarithm of a component's length, and no task ever holds a whole component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsync.session import work_root


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked to over any number of steps.

    ``links`` has the columns ``a`` and ``b`` of one type, numbers or text.  A node that is linked to
    itself alone, or to nothing, is not returned; nor are roots.  The links and each turn are
    written to ``spark.checkpoint.dir``, so links are computed once.
    """
    work_root(links.sparkSession)
    stars = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct().checkpoint()
    before = None
    while True:
        both = stars.union(stars.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("to")).withColumn("to", F.least("to", "node"))
        wide = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("to").alias("root")).distinct()
        least = wide.groupBy("node").agg(F.min("root").alias("to"))
        rest = wide.join(least, "node").where("root <> to").select("root", "to")
        stars = rest.union(least).toDF("node", "root").distinct().checkpoint()
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before:
            return stars
        before = state
