"""How stock moves between snapshots: rate of use, transfers between warehouses, and totals on any day.

A snapshot lists only what is there, so an item's stock falls to nothing when the warehouse's next
snapshot lacks it.  Each item's listings are therefore put in order and placed among all snapshots of
the warehouse (see :mod:`shelfsync.operators.history`); no snapshot is joined with another.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfsync.operators.history import snapshot_items, with_places
from shelfsync.schemas import STOCK_KEY


def _next(amount: str) -> Callable[[Column, Column], Column]:
    """What the warehouse's next snapshot has of an item, given the place of a listing and its number: 0 if it lacks it."""
    return lambda place, i: F.when(F.get("places", i + 1) == place + 1, F.get(f"listed.{amount}", i + 1)).otherwise(F.lit(0))


def stock_cover(submissions: DataFrame) -> DataFrame:
    """Per warehouse and article: stock now, daily use since the first snapshot, and days until it is used up.

    Use is the sum of all falls from one snapshot to the next; rises are deliveries.
    """
    items = snapshot_items(submissions.where("article_id is not null"), "warehouse_id", "article_id")
    stock = F.greatest(F.coalesce(F.sum("qty").try_cast("decimal(18,3)"), F.lit(0)), F.lit(0)).cast("decimal(18,3)")
    totals = items.groupBy("warehouse_id", "article_id", "snapshot_ts").agg(stock.alias("stock"))
    series = totals.groupBy("warehouse_id", "article_id").agg(F.sort_array(F.collect_list(F.struct("snapshot_ts", "stock"))).alias("listed"))
    last = F.size("times") - 1
    fall = lambda place, i: F.when(place < last, F.greatest(F.get("listed.stock", i) - _next("stock")(place, i), F.lit(0))).otherwise(F.lit(0))
    used = F.aggregate(F.transform("places", fall), F.lit(0).cast("decimal(38,3)"), lambda total, x: (total + x).cast("decimal(38,3)"))
    now = F.when(F.element_at("places", -1) == last, F.element_at("listed", -1)["stock"]).otherwise(F.lit(0))
    days = (F.unix_micros(F.element_at("times", -1)) - F.unix_micros(F.element_at("times", 1))) / 86_400e6
    out = with_places(series, submissions).select("warehouse_id", "article_id", now.cast("double").alias("stock"),
                                                  F.try_divide(used.cast("double"), days).alias("daily_use"))
    return out.withColumn("days_left", F.try_divide("stock", "daily_use"))


def batch_flows(submissions: DataFrame) -> DataFrame:
    """What left and reached each warehouse, batch by batch: ``amount`` in thousandths, negative if it left.

    A fall is timed at the snapshot before it, a rise at the one after it.
    """
    named = submissions.where(F.col("article_id").isNotNull() & (F.col("stock_batch") != ""))
    usable = F.col("qty").between(0, 1e14) & ~F.isnan("qty")
    amount = (F.when(usable, F.col("qty")).otherwise(0.0).cast("decimal(18,3)") * 1000).cast("bigint")
    items = snapshot_items(named, *STOCK_KEY).select(*STOCK_KEY, F.struct("snapshot_ts", amount.alias("amount")).alias("item"))
    series = items.groupBy(*STOCK_KEY).agg(F.sort_array(F.collect_list("item")).alias("listed"))
    flow = lambda ts, amount: F.struct(ts.alias("ts"), amount.cast("bigint").alias("amount"))

    def changes(place: Column, i: Column) -> Column:
        """What a listing gained when it follows a snapshot without the item, and the change up to the next snapshot."""
        listed = F.get("listed.amount", i)
        is_new = (place > 0) & ~F.get("places", i - 1).eqNullSafe(place - 1)
        change = F.when(place < F.size("times") - 1, _next("amount")(place, i) - listed).otherwise(F.lit(0))
        return F.array(flow(F.get("times", F.when(change > 0, place + 1).otherwise(place)), change),
                       flow(F.get("times", place), F.when(is_new, listed).otherwise(F.lit(0))))

    flows = F.filter(F.flatten(F.transform("places", changes)), lambda f: f["amount"] != 0)
    return with_places(series, submissions).select("article_id", "stock_batch", "warehouse_id", F.inline(flows))


_MATCHES = pa.schema([("article_id", pa.string()), ("stock_batch", pa.string()), ("from_warehouse_id", pa.string()), ("out_ts", pa.int64()),
                      ("to_warehouse_id", pa.string()), ("in_ts", pa.int64()), ("amount", pa.int64())])


def _match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Match flows that come in order of batch and time; only outflows with a rest are held."""
    batch_key, left = None, []
    for batch in batches:
        rows = []
        for *key, warehouse, ts, amount in zip(*(column.to_pylist() for column in batch.columns)):
            if key != batch_key:
                rows += [(*batch_key, w, t, None, None, rest) for w, t, rest in left]
                batch_key, left = key, []
            if amount < 0:
                left.append([warehouse, ts, -amount])
                continue
            for out in left:
                if out[0] != warehouse and out[1] < ts and amount:
                    taken = min(out[2], amount)
                    rows.append((*key, out[0], out[1], warehouse, ts, taken))
                    out[2] -= taken
                    amount -= taken
            left = [out for out in left if out[2]]
            if amount:
                rows.append((*key, None, None, warehouse, ts, amount))
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * 7, _MATCHES)], schema=_MATCHES)
    if left:
        rows = [(*batch_key, w, t, None, None, rest) for w, t, rest in left]
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _MATCHES)], schema=_MATCHES)


def batch_transfers(submissions: DataFrame) -> DataFrame:
    """What left one warehouse matched with what later reached another, first in first out for each batch.

    Unmatched rests have nulls for the other side.  An inflow can't be matched with what left its own
    warehouse, so the order decides and flows are walked through one batch after the other, streamed
    from sorted partitions.
    """
    flows = batch_flows(submissions).select("article_id", "stock_batch", "warehouse_id", F.unix_micros("ts").alias("ts"), "amount")
    ordered = flows.repartition("article_id", "stock_batch").sortWithinPartitions("article_id", "stock_batch", "ts", "warehouse_id")
    found = ordered.mapInArrow(_match, "article_id string, stock_batch string, from_warehouse_id string, out_ts bigint, to_warehouse_id string, in_ts bigint, amount bigint")
    return found.select("article_id", "stock_batch", "from_warehouse_id", F.timestamp_micros("out_ts").alias("out_ts"), "to_warehouse_id",
                        F.timestamp_micros("in_ts").alias("in_ts"), (F.col("amount").cast("decimal(18,0)") / 1000).cast("decimal(18,3)").alias("qty"))


def article_balance(facts: DataFrame) -> DataFrame:
    """Each article's total stock over all warehouses, one row per run of days with the same total.

    A fact holds until its warehouse's next date.  So it adds its volume on its own date and takes it
    away on that one, and running sums over these changes give every day's total without a calendar.
    """
    order = Window.partitionBy("warehouse").orderBy("stock_date")
    dates = facts.select("warehouse", "stock_date").distinct().withColumn("until", F.lead("stock_date").over(order))
    volume = F.coalesce("volume", F.lit(0)).cast("bigint")
    held = facts.select("warehouse", "stock_date", "article", volume.alias("volume")).join(dates, ["warehouse", "stock_date"])
    steps = F.array(F.struct(F.col("stock_date").alias("day"), F.col("volume").alias("change")), F.struct(F.col("until").alias("day"), (-F.col("volume")).alias("change")))
    changes = held.select("article", F.explode(steps).alias("s")).where("s.day is not null").groupBy("article", F.col("s.day").alias("from_date")).agg(F.sum("s.change").alias("change"))
    days = Window.partitionBy("article").orderBy("from_date")
    totals = changes.select("article", "from_date", "change", F.sum("change").over(days).alias("total_volume"), F.row_number().over(days).alias("n"))
    return totals.where("n = 1 or change <> 0").select("article", "from_date", F.date_sub(F.lead("from_date").over(days), 1).alias("to_date"), "total_volume")


def space_history(submissions: DataFrame, history: DataFrame) -> DataFrame:
    """Space taken at every snapshot, by the piece volumes known then, and how many items had none yet.

    Quantities are summed per article first, so what is looked up has one row per article and snapshot.
    """
    def asked(items: DataFrame) -> DataFrame:
        totals = items.groupBy("warehouse_id", "snapshot_ts", "article_id").agg(
            F.coalesce(F.sum("qty"), F.lit(0.0)).alias("qty"), F.count("*").alias("items"))
        return totals.select("article_id", F.col("snapshot_ts").alias("ts"), F.struct("warehouse_id", "qty", "items").alias("item"))

    listed = asked(snapshot_items(submissions.where("article_id is not null"), "article_id"))
    known = history.repartition("id").groupBy("id", "written_at").agg(F.max_by(F.struct("piece_volume"), "seq").alias("measure"))
    both = listed.unionByName(known.select(F.col("id").alias("article_id"), F.col("written_at").alias("ts"), "measure"), allowMissingColumns=True)
    so_far = Window.partitionBy("article_id").orderBy("ts").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    measured = both.withColumn("measure", F.last("measure", ignorenulls=True).over(so_far)).where("item is not null")
    measured = measured.unionByName(asked(snapshot_items(submissions.where("article_id is null"))), allowMissingColumns=True)
    space = F.col("item.qty") * F.coalesce("measure.piece_volume", F.lit(0.0))
    return measured.groupBy(F.col("item.warehouse_id").alias("warehouse_id"), F.col("ts").alias("snapshot_ts")).agg(
        F.coalesce(F.sum(F.when(F.col("measure").isNotNull(), space)), F.lit(0.0)).alias("space"),
        F.coalesce(F.sum(F.when(F.col("measure").isNull(), F.col("item.items"))), F.lit(0)).cast("bigint").alias("unmeasured_count"))
