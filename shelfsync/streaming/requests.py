"""Continuous intake of upload requests.

Requests are read as a stream under their declared schema and de-duplicated
by ``request_id`` in the state store, so a retried request that shows up in a
later micro-batch is not taken again.  Each micro-batch is then handled by a
batch job (``foreachBatch``):

* rejected requests are added to the quarantine table ``request_rejects``;
* stamped items are added to ``request_items`` and to the submission log;
* for the upsert, the items are added to the buckets of the stock collection
  that hold their keys; no other bucket is read or written.

All of this is published at once, together with the number of the micro-batch.
One that is replayed after a failure is known by it, so no item is lost or
taken twice.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from shelfsync.operators import stock as st
from shelfsync.plans.intake import add_to_log, stage_parsed
from shelfsync.sources import requests as rq
from shelfsync.sources.store import Draft, Retired
from shelfsync.sources.tables import Tables, has_table, load
from shelfsync.streaming.feeds import read_stream

ITEM_COLUMNS = ["request_id", "seq", "warehouse_id", "article_id", "stock_batch", "qty", "snapshot_ts"]


def request_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Upload requests as a stream, each request id once.

    The state store keeps only the request ids seen, never the bodies.
    """
    return read_stream(spark, root, "stock_requests", max_files_per_trigger).dropDuplicates(["request_id"])


def stream_id(spark: SparkSession, checkpoint_dir: str) -> str:
    """The id of the stream that a checkpoint folder belongs to."""
    return json.loads(spark.read.text(f"{checkpoint_dir}/metadata").first()[0])["id"]


def take_in(out: Draft, t: Tables, parsed: DataFrame, upsert: bool) -> None:
    """Add one micro-batch of parsed requests to the rejects, items, log and, with ``upsert``, stock of a draft."""
    out.append("request_rejects", rq.rejected(parsed))
    items = out.append("request_items", rq.accepted(parsed).select(*ITEM_COLUMNS))
    add_to_log(out, t, parsed)
    if upsert and "stock" in out.tables:
        out.add_stock(st.ranked_requests(items))
    elif upsert:
        logged = [st.ranked_log(t.stock_submissions)] if has_table(t.spark, t.roots[-1], "stock_submissions") else []
        out.write_stock(t.ranked_stock(), *logged, st.ranked_requests(items))


def _start(spark: SparkSession, root: str, out_dir: str, checkpoint_dir: str, upsert: bool, available_now: bool,
           processing_time: str | None, max_files_per_trigger: int | None):
    retired = Retired()

    def handle(batch: DataFrame, batch_id: int) -> None:
        stream = stream_id(spark, checkpoint_dir)
        with Draft(spark, out_dir, "request-batch") as out:
            # Read once and in full, as the stream only then keeps which requests it has seen.
            parsed = stage_parsed(out, rq.parse_bodies(batch))
            if out.streams.get(stream, -1) >= batch_id:
                return
            take_in(out, load(spark, out_dir, root), parsed, upsert)
            out.streams[stream] = batch_id
            out.publish()
        retired.sweep(out)

    writer = (
        request_stream(spark, root, max_files_per_trigger)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(
        availableNow=available_now
    )
    return writer.start()


def start_request_ingest(spark: SparkSession, root: str, out_dir: str, checkpoint_dir: str, available_now: bool = True,
                         processing_time: str | None = None, max_files_per_trigger: int | None = None):
    """Start the continuous ingest; returns the StreamingQuery.

    Publishes ``request_rejects``, ``request_items`` and the submission log under ``out_dir``.
    """
    return _start(spark, root, out_dir, checkpoint_dir, False, available_now, processing_time, max_files_per_trigger)


def start_stock_upsert(spark: SparkSession, root: str, out_dir: str, checkpoint_dir: str, available_now: bool = True,
                       processing_time: str | None = None, max_files_per_trigger: int | None = None):
    """Start the continuous upsert of requests into the stock collection under ``out_dir``.

    If that folder has none, it starts from the stock and the submission log under ``root``.  Rows keep
    the rank of their winning write, so the result doesn't depend on how requests fall into micro-batches.
    """
    return _start(spark, root, out_dir, checkpoint_dir, True, available_now, processing_time, max_files_per_trigger)
