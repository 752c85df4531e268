"""Bursts of sync triggers: runs in which each trigger comes less than a gap after the one before.

A run is known by its first and last time and its number of triggers, and runs can be merged in any
order.  So triggers are first summed up in short cells of time, then cells are merged within periods, and
only runs that touch a period's edge are looked at again in longer ones.  No task sees all of a watcher.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_UNIT_MICROS = {
    "microsecond": 1, "millisecond": 1_000, "second": 1_000_000,
    "minute": 60_000_000, "hour": 3_600_000_000, "day": 86_400_000_000,
}


def gap_micros(gap: str) -> int:
    """Microseconds of a gap written as '<n> <unit>', e.g. '5 seconds'."""
    amount, unit = gap.split()
    return int(float(amount) * _UNIT_MICROS[unit.lower().rstrip("s")])


def trigger_runs(triggers: DataFrame, gap: str) -> DataFrame:
    """Triggers summed up in cells one gap long, whose triggers always belong together."""
    cell = F.floor(F.unix_micros("event_ts") / gap_micros(gap))
    return triggers.groupBy("watcher", cell.alias("cell")).agg(
        F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts"), F.count("*").alias("change_count")
    ).withColumn("day", F.to_date("first_ts")).drop("cell")


def merge_runs(runs: DataFrame, gap: str, *by: str) -> DataFrame:
    """Runs of which no two with the same watcher (and ``by``) are less than a gap apart; given ones may overlap."""
    size, keys = gap_micros(gap), ["watcher", *by]
    runs = runs.select(*keys, F.unix_micros("first_ts").alias("start"), F.unix_micros("last_ts").alias("end"), "change_count", F.lit(True).alias("edge"))
    for width in (size * 1000, size * 1000**2, None):
        period = F.floor(F.col("start") / width) if width else F.lit(0)
        # A run away from the edges is complete, and a group of its own.
        runs = runs.withColumn("group", F.when(F.col("edge"), period).otherwise(F.col("start")))
        order = Window.partitionBy(*keys, "edge", "group").orderBy("start", "end")
        reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
        runs = runs.withColumn("new", F.coalesce(F.col("start") - reached >= size, F.lit(True)).cast("int"))
        runs = runs.withColumn("run", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        runs = runs.groupBy(*keys, "edge", "group", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("change_count").alias("change_count"))
        if width:
            near = (F.col("start") - F.col("group") * width < size) | ((F.col("group") + 1) * width - F.col("end") < size)
            runs = runs.withColumn("edge", F.col("edge") & near)
    return runs.select(*keys, F.timestamp_micros("start").alias("first_ts"), F.timestamp_micros("end").alias("last_ts"), "change_count")


def fired(runs: DataFrame, gap: str) -> DataFrame:
    """Bursts with the time at which each fires, one gap after its last trigger."""
    return runs.select("watcher", "first_ts", (F.col("last_ts") + F.expr(f"INTERVAL {gap}")).alias("fire_ts"), "change_count")
