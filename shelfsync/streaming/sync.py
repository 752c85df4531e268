"""Continuous sync: catch up at start, then sync after every burst of work.

One streaming query watches both the change feed (sync triggers) and the
upload requests.  Its micro-batches are the debounce: every trigger and
request that arrives within one trigger interval (five seconds by default)
lands in the same micro-batch, and each micro-batch runs at most one whole
sync, after ingesting the batch's requests into the stock collection.  A
single query runs one micro-batch at a time, so syncs never overlap.  Both
the intake and the sync publish their tables at once, so a micro-batch that
fails leaves them as they were before either, and is replayed on restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsync.operators import stock as st
from shelfsync.plans.intake import stage_parsed
from shelfsync.plans.run import SyncRun, run_inventory_sync
from shelfsync.sources import requests as rq
from shelfsync.sources.store import Draft, Retired
from shelfsync.sources.tables import load
from shelfsync.streaming import feeds
from shelfsync.streaming.requests import request_stream, stream_id, take_in

REQUEST, CHANGE = "request", "change"


def catch_up(spark: SparkSession, tables_root: str, *read_roots: str) -> SyncRun:
    """Merge the submission log into stock, then run one whole sync."""
    with Draft(spark, tables_root, "catch-up") as out:
        t = load(spark, tables_root, *read_roots)
        out.write_stock(t.ranked_stock(), st.ranked_log(t.stock_submissions))
        out.publish()
    return run_inventory_sync(spark, tables_root, *read_roots)


def work_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Sync triggers and new requests in one stream, tagged by kind."""
    triggers = feeds.sync_triggers(feeds.read_stream(spark, root, "changes", max_files_per_trigger)).select(
        F.lit(CHANGE).alias("kind"),
        F.lit(None).cast("string").alias("request_id"),
        F.lit(None).cast("timestamp").alias("received_at"),
        F.lit(None).cast("string").alias("body"),
    )
    requests = request_stream(spark, root, max_files_per_trigger).select(
        F.lit(REQUEST).alias("kind"), "request_id", "received_at", "body"
    )
    return triggers.unionByName(requests)


def start_continuous_sync(
    spark: SparkSession,
    root: str,
    tables_root: str,
    checkpoint_dir: str,
    interval: str = "5 seconds",
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
):
    """Catch up, then start the continuous sync; returns the StreamingQuery.

    Sources and the feed are read from ``root``; the tables the sync keeps
    (stock, dimensions, facts, checkpoints, rejects, run counts) live in
    ``tables_root``.  With ``available_now`` the query handles what is there
    and stops, which suits scheduled runs.
    """
    catch_up(spark, tables_root, root)
    retired = Retired()

    def handle(batch: DataFrame, batch_id: int) -> None:
        stream = stream_id(spark, checkpoint_dir)
        with Draft(spark, tables_root, "request-batch") as out:
            # Read once and in full, as the stream only then keeps what it has seen.
            work = stage_parsed(out, rq.parse_bodies(batch))
            if work.isEmpty():
                return
            requests = work.where(F.col("kind") == REQUEST).drop("kind")
            # A micro-batch whose sync failed is replayed, but its requests are in already.
            if out.streams.get(stream, -1) < batch_id and not requests.isEmpty():
                take_in(out, load(spark, tables_root, root), requests, upsert=True)
                out.streams[stream] = batch_id
                out.publish()
        retired.sweep(out)
        retired.sweep(run_inventory_sync(spark, tables_root, root).draft)

    writer = work_stream(spark, root, max_files_per_trigger).writeStream.foreachBatch(handle).option(
        "checkpointLocation", checkpoint_dir
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
