"""What the submission log tells over time: batches, changes between snapshots, stock-outs.

Each snapshot (one warehouse_id and snapshot_ts) is a warehouse's full stock at that time.  Within a
snapshot, the row with the highest seq gives an item's quantity, so rows delivered twice change
nothing.

Nearly every log row is an item of its own, so combining rows before a shuffle saves little.  Jobs that
follow an article over time therefore shuffle the log once, by warehouse and article, and do all further
steps where the rows are.  Rows without an article, which may be many, are combined first instead.

Whether an article was missing from a snapshot is told by the places of its listings among all snapshots
of the warehouse.  For that, one row per article meets one row per warehouse; no log row is joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfsync.operators.snapshots import latest_snapshot, stamped
from shelfsync.schemas import STOCK_KEY


def snapshot_items(submissions: DataFrame, *together: str) -> DataFrame:
    """One row per snapshot and item (article and batch, null equal to null) with its quantity.

    Rows that agree in the columns ``together``, if given, are in one partition afterwards.
    """
    rows = stamped(submissions)
    rows = rows.repartition(*together) if together else rows
    return rows.groupBy(*STOCK_KEY, "snapshot_ts").agg(F.max_by("qty", "seq").alias("qty"))


def with_places(series: DataFrame, submissions: DataFrame) -> DataFrame:
    """Add all snapshot ``times`` of the warehouse, and ``places``: where among them each of ``listed`` is, from 0.

    ``listed`` is a sorted array of structs that start with a snapshot time.  Both arrays are merged by
    sorting, so long ones cost no search for each element.
    """
    snaps = stamped(submissions).select("warehouse_id", "snapshot_ts").distinct()
    times = snaps.groupBy("warehouse_id").agg(F.sort_array(F.collect_list("snapshot_ts")).alias("times"))
    tagged = lambda ts, listed: F.struct(ts.alias("ts"), F.lit(listed).alias("listed"))
    merged = F.sort_array(F.concat(F.transform("times", lambda t: tagged(t, False)), F.transform("listed.snapshot_ts", lambda t: tagged(t, True))))
    found = F.filter(F.transform(merged, lambda x, i: F.when(x["listed"], i)), lambda i: i.isNotNull())
    return series.join(times, "warehouse_id").withColumn("places", F.transform(found, lambda i, before: i - before - 1))


def batch_trace(submissions: DataFrame) -> DataFrame:
    """Per named batch and warehouse: first and last snapshot that list it, how many do, and what is left.

    ``qty_left`` is 0 once the warehouse's latest snapshot no longer lists the batch.
    """
    named = submissions.where(F.col("article_id").isNotNull() & (F.col("stock_batch") != ""))
    traced = snapshot_items(named).groupBy("article_id", "stock_batch", "warehouse_id").agg(
        F.min("snapshot_ts").alias("first_ts"),
        F.max("snapshot_ts").alias("last_ts"),
        F.count(F.lit(1)).alias("snapshot_count"),
        F.max_by("qty", "snapshot_ts").alias("qty"),
    )
    latest = latest_snapshot(submissions).withColumnRenamed("snapshot_ts", "_latest")
    left = F.when(F.col("last_ts") == F.col("_latest"), F.col("qty")).otherwise(F.lit(0.0))
    return traced.join(latest, "warehouse_id").select(
        "article_id", "stock_batch", "warehouse_id", "first_ts", "last_ts", "snapshot_count", left.alias("qty_left")
    )


def snapshot_changes(submissions: DataFrame) -> DataFrame:
    """Items that each snapshot added, removed, changed and kept against the warehouse's previous one.

    Every item looks up its own previous snapshot.  The latest of these times within a snapshot is
    the warehouse's previous snapshot, unless the two have no item in common; so counts per pair of
    times are enough, and no snapshot is joined with another.
    """
    own = Window.partitionBy(*STOCK_KEY).orderBy("snapshot_ts")
    same = F.col("qty").eqNullSafe(F.lag("qty").over(own))
    known, unnamed = submissions.where("article_id is not null"), submissions.where("article_id is null")
    items, more = (found.select(
        "warehouse_id", "snapshot_ts", F.lag("snapshot_ts").over(own).alias("item_ts"), same.alias("same")
    ) for found in (snapshot_items(known, *STOCK_KEY), snapshot_items(unnamed)))
    items = items.unionByName(more)
    pairs = items.groupBy("warehouse_id", "snapshot_ts", "item_ts").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("same").alias("kept")
    )
    snaps = pairs.groupBy("warehouse_id", "snapshot_ts").agg(
        F.sum("n").alias("n"), F.max(F.struct("item_ts", "n", "kept")).alias("last")
    )
    order = Window.partitionBy("warehouse_id").orderBy("snapshot_ts")
    snaps = snaps.withColumn("previous_ts", F.lag("snapshot_ts").over(order)).withColumn(
        "previous_n", F.lag("n", 1, 0).over(order)
    )
    common = F.coalesce(F.col("last.item_ts") == F.col("previous_ts"), F.lit(False))
    both, kept = (F.when(common, F.col(f"last.{c}")).otherwise(F.lit(0)) for c in ("n", "kept"))
    return snaps.select(
        "warehouse_id", "snapshot_ts", "previous_ts",
        (F.col("n") - both).alias("added"),
        (F.col("previous_n") - both).alias("removed"),
        (both - kept).alias("changed"),
        kept.alias("kept"),
    )


def stockout_periods(submissions: DataFrame) -> DataFrame:
    """Runs of snapshots in which a warehouse is out of an article it had in stock just before.

    Only snapshots with stock are looked at: a run lies between two of them that are not neighbours,
    or after the last one.  ``back_ts`` is null while the article is still out.
    """
    filled = (F.col("qty") > 0) & ~F.isnan("qty")
    stocked = snapshot_items(submissions.where(F.col("article_id").isNotNull()), "warehouse_id", "article_id").where(filled)
    series = stocked.groupBy("warehouse_id", "article_id").agg(F.sort_array(F.collect_set(F.struct("snapshot_ts"))).alias("listed"))

    def run(place: Column, i: Column) -> Column:
        back = F.get("places", i + 1)
        return F.struct(
            F.get("times", place + 1).alias("out_ts"), F.get("times", place).alias("last_in_ts"), F.get("times", back).alias("back_ts"),
            (F.coalesce(back, F.size("times")) - place - 1).cast("bigint").alias("snapshot_count"),
        )

    runs = F.filter(F.transform("places", run), lambda r: r["snapshot_count"] > 0)
    return with_places(series, submissions).select("warehouse_id", "article_id", F.inline(runs))
