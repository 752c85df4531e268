"""Sharding into contiguous ranges with the smallest possible largest shard.

Equal texts stay together.  Texts are gathered by hash into groups, a list of fixed length whatever
the input, and the list is cut: a binary search finds the smallest capacity with which filling shard
after shard gets by with the shards there are.  Within that capacity, each cut is then placed where
the shards come out most even.

The search runs in one SQL expression over the list of group sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Groups of texts: a shard's size is off by a few of these at most, unless one text is larger.
GROUPS = 16_384
#: Parts of a shard that are numbered on their own.
_PARTS = 256


def _shards_needed(sizes: Column, capacity: Column) -> Column:
    """Shards that are filled one after the other, each up to the capacity."""
    start = F.struct(F.lit(1).alias("used"), F.lit(0).cast("bigint").alias("load"))
    full = lambda s, x: s["load"] + x > capacity
    return F.aggregate(sizes, start, lambda s, x: F.struct(
        (s["used"] + F.when(full(s, x), 1).otherwise(0)).alias("used"), F.when(full(s, x), x).otherwise(s["load"] + x).alias("load")), lambda s: s["used"])


def smallest_capacity(sizes: Column, shards: int) -> Column:
    """The smallest size of the largest shard over all ways to cut an array of sizes into ranges."""
    total = F.aggregate(sizes, F.lit(0).cast("bigint"), lambda s, x: s + x)
    least = F.greatest(F.array_max(sizes), F.ceil(total / shards))
    bounds = F.struct(least.alias("low"), (F.array_max(sizes) + F.ceil(total / shards)).alias("high"))

    def halve(s: Column, _step: Column) -> Column:
        middle = F.shiftright(s["low"] + s["high"], 1)
        fits = _shards_needed(sizes, middle) <= shards
        half = F.when(fits, F.struct(s["low"].alias("low"), middle.alias("high"))).otherwise(F.struct((middle + 1).alias("low"), s["high"].alias("high")))
        return F.when(s["low"] < s["high"], half).otherwise(s)

    return F.aggregate(F.sequence(F.lit(1), F.lit(63)), bounds, halve, lambda s: s["high"])


def _cuts(sizes: Column, capacity: Column, total: Column, shards: int) -> Column:
    """Sums of the sizes before each shard but the first, even as far as the capacity allows."""
    zero = F.lit(0).cast("bigint")
    none = F.array().cast("array<bigint>")
    # What the last shard, the last two, and so on can hold.
    back = F.struct(zero.alias("load"), zero.alias("sum"), none.alias("held"))

    def from_end(s: Column, x: Column) -> Column:
        full = s["load"] + x > capacity
        return F.struct(F.when(full, x).otherwise(s["load"] + x).alias("load"), (s["sum"] + x).alias("sum"),
                        F.when(full, F.concat(s["held"], F.array(s["sum"]))).otherwise(s["held"]).alias("held"))

    held = F.aggregate(F.reverse(sizes), back, from_end, lambda s: s["held"])
    start = F.struct(zero.alias("load"), zero.alias("sum"), none.alias("cuts"))

    def from_start(held: Column):
        def step(s: Column, x: Column) -> Column:
            after = F.lit(shards - 1) - F.size(s["cuts"])  # shards after this one
            rest = total - s["sum"]
            even = (rest + s["load"]) / (after + 1)
            enough = (rest <= F.coalesce(F.get(held, after - 1), total)) & (2 * s["load"] + x > 2 * even)
            cut = (s["load"] > 0) & (after > 0) & ((s["load"] + x > capacity) | enough)
            return F.struct(F.when(cut, x).otherwise(s["load"] + x).alias("load"), (s["sum"] + x).alias("sum"),
                            F.when(cut, F.concat(s["cuts"], F.array(s["sum"]))).otherwise(s["cuts"]).alias("cuts"))

        return step

    # The array of one element hands `held` to the fold as a value, so that it is computed once.
    return F.element_at(F.transform(F.array(held), lambda h: F.aggregate(sizes, start, from_start(h), lambda s: s["cuts"])), 1)


def group_shards(groups: DataFrame, shards: int) -> DataFrame:
    """``group`` and ``shard`` for a table of at most GROUPS rows of ``group`` and ``size``.

    Groups that hold over an eighth of an even shard come first, largest first, so that they don't
    leave a gap; the others are in order.
    """
    every = Window.partitionBy()
    large = F.when(8 * shards * F.col("size") > F.sum("size").over(every), F.col("size")).otherwise(0)
    listed = groups.withColumn("large", -large)
    one = listed.agg(F.array_sort(F.collect_list(F.struct("large", "group", "size"))).alias("groups")).withColumn("sizes", F.col("groups.size"))
    one = one.withColumn("capacity", smallest_capacity(F.col("sizes"), shards))
    total = F.aggregate("sizes", F.lit(0).cast("bigint"), lambda s, x: s + x)
    one = one.withColumn("total", total).withColumn("cuts", _cuts(F.col("sizes"), F.col("capacity"), F.col("total"), shards))
    each = one.select("cuts", F.posexplode("groups").alias("at", "g")).select("cuts", "at", "g.group", "g.size")
    before = F.coalesce(F.sum("size").over(Window.orderBy("at").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return each.withColumn("before", before).select("group", F.size(F.filter("cuts", lambda c: c <= F.col("before"))).alias("shard"))


def shard_documents(docs: DataFrame, shards: int, size: Column, group: Column, id_col: str = "doc_id") -> DataFrame:
    """Put each document into one of ``shards`` shards of nearly equal size.

    ``group`` is a 64-bit hash of what must stay together, ``size`` a positive number.  Returns
    ``row`` (a struct of the document's own columns), ``shard`` and ``slot``, which counts the shard's
    documents from 0 without gaps.  With fewer groups than shards, the last shards stay empty.
    """
    grouped = F.pmod(group, F.lit(GROUPS)).cast("int")
    rows = docs.select(F.struct("*").alias("row"), size.cast("bigint").alias("size"), grouped.alias("group"), F.xxhash64(F.col(id_col)).alias("key"))
    placed = group_shards(rows.groupBy("group").agg(F.sum("size").alias("size")), shards)
    # GROUPS rows at most, so they may be broadcast whatever the input.
    rows = rows.join(F.broadcast(placed), "group").withColumn("part", F.pmod("key", F.lit(_PARTS)).cast("int"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("shard", "part").agg(F.count("*").alias("n")).select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("key", "group", "size"))
    return rows.withColumn("place", place).join(F.broadcast(parts), ["shard", "part"]).select("row", "shard", (F.col("before") + F.col("place") - 1).alias("slot"))
