"""Surrogate keys for rows new to a dimension.

New ids continue the existing ones densely in the order of the external key:

    id = base + row_number() over (order by key)

where base is the largest id in use.  A window over one global order would
pull every new row into one task, so the same numbers are computed in
parallel: the new rows are range-partitioned on the key, each range is
numbered on its own, and each range's offset is the number of rows in the
ranges before it.  Only one count per range passes through a broadcast, a
table whose size is bounded by the number of shuffle partitions.  The
ranged rows are checkpointed to the shared folder first, so that both uses
see the same ranges even if an executor is lost.  Ids are stable for the
same input and never collide.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfsync.session import work_root


def max_id(dim: DataFrame, column: str = "id") -> int:
    """Largest surrogate id in use, 0 for an empty dimension (one scalar)."""
    row = dim.agg(F.max(column).alias("m")).first()
    return int(row["m"]) if row and row["m"] is not None else 0


def assign_ids(rows: DataFrame, key: str, base: int, column: str = "id", size: str | None = None) -> DataFrame:
    """Add ``column`` holding ``base`` plus the rank of each row's ``key``.

    With ``size``, a row takes as many ids as that column says, and gets the first of them.
    """
    taken = F.col(size) if size else F.lit(1)
    # Materialized once, so the counts and the numbering see the same ranges.
    work_root(rows.sparkSession)
    ranged = rows.repartitionByRange(key).withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)
    counts = ranged.groupBy("_range").agg(F.sum(taken).alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    earlier = Window.partitionBy("_range").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    local = F.coalesce(F.sum(taken).over(earlier), F.lit(0)) + 1
    numbered = ranged.withColumn("_local", local).join(F.broadcast(offsets), "_range")
    new_id = (F.lit(base) + F.col("_offset") + F.col("_local")).cast("bigint")
    return numbered.withColumn(column, new_id).drop("_range", "_local", "_offset")
