"""Streaming queries over the change feed.

Feed and triggers go to Parquet sinks, which together with the stream
checkpoint give exactly-once output: a restarted query continues after the
last committed micro-batch.  Bursts are published as a table, since a late
trigger can change one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsync.operators import bursts as bs
from shelfsync.schemas import TABLES
from shelfsync.sources.published import read_record
from shelfsync.sources.store import Draft
from shelfsync.sources.tables import read_table
from shelfsync.streaming import feeds
from shelfsync.streaming.requests import stream_id

DEFAULT_GAP = "5 seconds"
#: Table of runs, and the name under which the time up to which bursts have fired is published.
RUNS, FIRED = "trigger_runs", "bursts_fired"


def _start(df: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool, processing_time: str | None):
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(
        availableNow=available_now
    )
    return writer.start()


def start_change_feed(spark: SparkSession, root: str, out_dir: str, checkpoint_dir: str,
                      available_now: bool = True, processing_time: str | None = None,
                      redelivery_horizon: str | None = None):
    """Subscribe to stock, article and checkpoint changes; one row per event."""
    feed = feeds.change_feed(feeds.read_stream(spark, root, "changes"), redelivery_horizon)
    return _start(feed, out_dir, checkpoint_dir, available_now, processing_time)


def start_sync_triggers(spark: SparkSession, root: str, out_dir: str, checkpoint_dir: str,
                        available_now: bool = True, processing_time: str | None = None,
                        redelivery_horizon: str | None = None):
    """The events that should start a sync; one row per event."""
    triggers = feeds.sync_triggers(feeds.read_stream(spark, root, "changes"), redelivery_horizon)
    return _start(triggers, out_dir, checkpoint_dir, available_now, processing_time)


def start_bursts(spark: SparkSession, root: str, out_dir: str, checkpoint_dir: str, gap: str = DEFAULT_GAP,
                 available_now: bool = True, processing_time: str | None = None):
    """Debounced bursts of sync triggers; :func:`read_bursts` gives those that have fired.

    Each micro-batch merges its triggers into the runs of their days, however late they come, and
    replaces only those days.  A clock ticks in the stream beside the feed, so a burst fires one gap
    after its last trigger even if nothing follows.
    """
    clock = spark.readStream.format("rate").option("rowsPerSecond", 1).load()
    triggers = feeds.sync_triggers(feeds.read_stream(spark, root, "changes")).select("watcher", "event_ts")
    ticks = clock.select(F.lit(None).cast("string").alias("watcher"), F.lit(None).cast("timestamp").alias("event_ts"))
    waiting: list[dt.datetime | None] = []  # when the next burst fires, once known

    def handle(batch: DataFrame, batch_id: int) -> None:
        stream = stream_id(spark, checkpoint_dir)
        with Draft(spark, out_dir, "bursts") as out:
            now = dt.datetime.now(dt.timezone.utc)
            new = out.stage("new", bs.trigger_runs(batch.where("watcher is not null"), gap))
            days = [r["day"] for r in new.select("day").distinct().collect()]
            if days and out.streams.get(stream, -1) < batch_id:
                known = read_table(spark, out_dir, RUNS, record=out.record) if RUNS in out.tables else new.limit(0)
                runs = known.where(F.col("day").isin(days)).unionByName(new)
                out.replace(RUNS, bs.merge_runs(runs, gap, "day"), "day")
                waiting.clear()
            elif waiting and (waiting[0] is None or waiting[0] > now):
                return
            out.streams |= {stream: batch_id, FIRED: now.isoformat()}
            out.publish()
        later = bs.fired(read_table(spark, out_dir, RUNS), gap).where(F.col("fire_ts") > F.lit(now)) if RUNS in out.tables else None
        waiting[:] = [later.agg(F.unix_micros(F.min("fire_ts"))).first()[0] if later else None]
        waiting[:] = [w and dt.datetime.fromtimestamp(w / 1e6, dt.timezone.utc) for w in waiting]

    writer = triggers.unionByName(ticks).writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(
        availableNow=available_now
    )
    return writer.start()


def read_bursts(spark: SparkSession, out_dir: str, gap: str = DEFAULT_GAP) -> DataFrame:
    """The bursts that :func:`start_bursts` has fired so far, late triggers counted where they belong."""
    record = read_record(spark, out_dir)
    if RUNS not in record["tables"]:
        return bs.fired(spark.createDataFrame([], TABLES[RUNS]), gap)
    bursts = bs.fired(bs.merge_runs(read_table(spark, out_dir, RUNS, record=record), gap), gap)
    return bursts.where(F.col("fire_ts") <= F.lit(dt.datetime.fromisoformat(record["streams"][FIRED])))
