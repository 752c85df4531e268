"""Mixing of sources to target weights by systematic sampling.

Every document of a source is expected as often as the source's target is times its size.  The
expected copies are summed up along the source's documents, one random offset is added, and a
document is taken once for each whole number that the sum passes at it.

Documents lie in order of size, so that short and long ones are taken evenly and the words taken stay
near the target.  A document's place comes from counts per small cell of a source: no task sorts a
whole source, however large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Size bands for each doubling of the size, and cells of one source and band.
_BANDS, _CELLS = 16, 128


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """Share the total of ``sizes`` (``source``, ``size``) out among the sources by weight.

    Sources take the weights in turn, in order of code points, null last.  A target stops at ``most``
    times its source's size, and what is left over is shared again by weight until none is above.
    Returns ``source``, ``source_size`` and ``target``, a row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # One row per source from here on.
    turn = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights)
    totals = totals.withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), turn + 1))
    # Sources that stop come first.  The level, target per weight, is right once no further one stops;
    # with fewer or more stopped it would be lower.
    by_limit = Window.orderBy(F.col("source_size") / F.col("weight"), F.asc_nulls_last("source"))
    stopped = F.coalesce(F.sum("source_size").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) * most
    others = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    every = Window.partitionBy()
    level = (F.sum("source_size").over(every) - stopped) / others
    totals = totals.withColumn("level", level).withColumn("level", F.max("level").over(every))
    return totals.select("source", "source_size", F.least(F.col("source_size") * most, F.col("level") * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, size: Column, weights: tuple[float, ...] = (1, 2, 3), most: float = 3.0, seed: int = 0,
                id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """How often the mix takes each document.

    Returns ``row`` (a struct of the document's own columns), ``size``, ``source_size``, ``target``
    and ``copies``.  A document is taken at most ``most`` times, rounded up.  The same rows and seed
    give the same mix; equal rows may swap places.  Documents without a source are a source of their
    own, and a source without any size has no copies.
    """
    key = F.xxhash64(F.col(id_col), F.lit(seed))
    source = F.col(source_col)
    # Sources are told apart by a hash that is never null, so that one exchange serves window and join.
    rows = docs.select(F.struct("*").alias("row"), source.alias("source"), F.xxhash64(source, source.isNull()).alias("lane"), size.cast("bigint").alias("size"), key.alias("key"))
    rows = rows.withColumn("band", F.floor(_BANDS * F.log2(F.col("size") + 1.0)).cast("int")).withColumn("cell", F.pmod("key", F.lit(_CELLS)).cast("int"))
    small = ["lane", "band", "cell"]

    cells = rows.groupBy("source", *small).agg(F.count("*").alias("n"), F.sum("size").alias("size"))
    targets = source_targets(cells.select("source", "size"), weights, most)
    targets = targets.select(F.xxhash64("source", F.col("source").isNull()).alias("lane"), "source_size", "target")
    before = Window.partitionBy("lane").orderBy("band", "cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.select(*small, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")).join(targets, "lane")

    place = F.row_number().over(Window.partitionBy(*small).orderBy("size", "key"))
    placed = rows.drop("source").withColumn("place", place).join(cells, small).withColumn("place", F.col("place") + F.col("before"))
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64("lane", F.lit(seed + 1)), F.lit(1 << 30)) / (1 << 30)
    passed = lambda place: F.floor(offset + expected * place)
    copies = passed(F.col("place")) - passed(F.col("place") - 1)
    return placed.select("row", "size", "source_size", "target", copies.alias("copies"))


def repeat_rows(mixed: DataFrame) -> DataFrame:
    """The mix itself: each document's own columns, once for every copy."""
    return mixed.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy")).select("row.*")
