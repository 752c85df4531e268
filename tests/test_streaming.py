"""Streaming jobs: burst boundaries, exactly-once intake across restarts."""

from __future__ import annotations

import datetime as dt
import random
import time
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from shelfsync import schemas
from shelfsync.jobs import ingest, streams
from shelfsync.operators import bursts as bs
from shelfsync.operators import stock as st
from shelfsync.sources import requests as rq
from shelfsync.sources import store
from shelfsync.sources.tables import load, read_table, table_path
from shelfsync.streaming import changes as ch
from shelfsync.streaming import requests as rs
from shelfsync.streaming.sync import start_continuous_sync

T0 = dt.datetime(2024, 3, 15, 8, 0, 0)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def test_bursts_split_at_exactly_one_gap(spark, scratch):
    rows = [
        (1, "w1", "Stock", "update", "d1", at(0)),
        (2, "w1", "Article", "insert", "d2", at(3)),
        (2, "w1", "Article", "insert", "d2", at(3)),        # redelivered copy
        (3, "w1", "Stock", "update", "d3", at(7)),
        (4, "w1", "Stock", "update", "d4", at(12)),         # exactly one gap later
        (5, "w1", "Stock", "delete", "d5", at(20)),
        (6, "w1", "Warehouse", "update", "d6", at(1)),      # not a trigger
        (7, "w1", "Processing", "update", "d7", at(2)),     # checkpoint write: not a trigger
        (8, "w2", "Processing", "delete", "d8", at(40)),
    ]
    changes = spark.createDataFrame(
        [(*r, r[5] + dt.timedelta(seconds=1)) for r in rows], schemas.CHANGES
    )
    changes.write.parquet(table_path(scratch, "changes"))
    got = sorted(tuple(r) for r in streams.debounced_change_bursts(spark, scratch).collect())
    assert got == [
        ("w1", at(0), at(12), 3),
        ("w1", at(12), at(17), 1),
        ("w1", at(20), at(25), 1),
        ("w2", at(40), at(45), 1),
    ]
    triggers = {r["event_id"] for r in streams.sync_trigger_union(spark, scratch).collect()}
    assert triggers == {1, 2, 3, 4, 5, 8}
    feed = Counter(r["event_id"] for r in streams.change_feed_scan(spark, scratch).collect())
    assert set(feed) == {1, 2, 3, 4, 5, 7, 8} and max(feed.values()) == 1


# Upload bodies made up for the test; r3 is deliberately not JSON.
FIRST = [
    ("r1", at(0), '[{"warehouseId":"w1","articleId":"a1","stockBatch":"b1","qty":1}]'),
    ("r2", at(5), '{"warehouseId":"w1","articleId":"a1","stockBatch":"b1","qty":"2"}'),
    ("r3", at(6), '{"warehouseId":'),
]
SECOND = [
    ("r1", at(0), '[{"warehouseId":"w1","articleId":"a1","stockBatch":"b1","qty":1}]'),   # retried
    ("r4", at(5), '[{"warehouseId":"w1","articleId":"a1","stockBatch":"b1","qty":9},'
                  ' {"warehouseId":"w2","articleId":"a2","stockBatch":null,"qty":4}]'),
]


def _append(spark, root, rows):
    spark.createDataFrame(rows, schemas.STOCK_REQUESTS).coalesce(1).write.mode("append").parquet(
        table_path(root, "stock_requests")
    )


def test_request_ingest_survives_restart_without_repeats(spark, scratch):
    src, out, cp = f"{scratch}/src", f"{scratch}/out", f"{scratch}/cp"
    _append(spark, src, FIRST)
    rs.start_request_ingest(spark, src, out, cp).awaitTermination()
    _append(spark, src, SECOND)
    rs.start_request_ingest(spark, src, out, cp).awaitTermination()

    got = Counter(tuple(r) for r in read_table(spark, out, "request_items").collect())
    every = spark.createDataFrame(FIRST + SECOND, schemas.STOCK_REQUESTS)
    want = Counter(tuple(r) for r in rq.stamped_items(every).select(*rs.ITEM_COLUMNS).collect())
    assert got == want and max(got.values()) == 1
    assert [r["request_id"] for r in read_table(spark, out, "request_rejects").collect()] == ["r3"]
    logged = Counter(tuple(r)[:5] for r in read_table(spark, out, "stock_submissions").collect())
    assert logged == Counter(r[2:] for r in want.elements())


def test_stream_upsert_equals_batch_ingest_over_micro_batches(spark, scratch):
    src, out, cp = f"{scratch}/src", f"{scratch}/out", f"{scratch}/cp"
    stock = spark.createDataFrame([("w1", "a1", "b1", 7.0, at(5)), ("w3", "a3", "", 1.0, at(-9))], schemas.STOCK)
    log = spark.createDataFrame(
        [(1, "w1", "a1", "b1", 8.0, at(5))],
        "seq bigint, warehouse_id string, article_id string, stock_batch string, qty double, snapshot_ts timestamp",
    )
    stock.write.parquet(table_path(src, "stock"))
    log.write.parquet(table_path(src, "stock_submissions"))
    _append(spark, src, FIRST)
    rs.start_stock_upsert(spark, src, out, cp).awaitTermination()
    _append(spark, src, SECOND)
    rs.start_stock_upsert(spark, src, out, cp).awaitTermination()

    got = {tuple(r) for r in read_table(spark, out, "stock").collect()}
    every = spark.createDataFrame(FIRST + SECOND, schemas.STOCK_REQUESTS)
    want = {tuple(r) for r in st.stock_ingest(stock, log, rq.stamped_items(every)).collect()}
    assert got == want
    # r2 and r4 were received at the same time; r4's item at position 0 and r2's
    # lone item tie on time and position, and the request id breaks the tie.
    assert ("w1", "a1", "b1", 9.0, at(5)) in got


@pytest.mark.parametrize("after_publish", [False, True])
def test_replayed_micro_batch_takes_items_in_once(spark, scratch, monkeypatch, after_publish):
    """The stream stops before or after the tables are published, but before it notes the micro-batch as done."""
    src, out, cp = f"{scratch}/src", f"{scratch}/out", f"{scratch}/cp"
    _append(spark, src, FIRST)
    real = store.Draft.publish

    def publish_then_fail(self):
        if after_publish:
            real(self)
        raise RuntimeError("injected failure")

    monkeypatch.setattr(store.Draft, "publish", publish_then_fail)
    with pytest.raises(StreamingQueryException):
        rs.start_request_ingest(spark, src, out, cp).awaitTermination()
    monkeypatch.undo()
    rs.start_request_ingest(spark, src, out, cp).awaitTermination()
    got = Counter(tuple(r) for r in read_table(spark, out, "request_items").collect())
    want = Counter(tuple(r) for r in rq.stamped_items(
        spark.createDataFrame(FIRST, schemas.STOCK_REQUESTS)).select(*rs.ITEM_COLUMNS).collect())
    assert got == want and read_table(spark, out, "stock_submissions").count() == want.total()


def test_small_upsert_touches_only_its_buckets(spark, scratch):
    """Eleven micro-batches on two keys: other buckets keep their files, and added files are merged in time."""
    items = lambda n: spark.createDataFrame(
        [(f"r{n}", i, "w", f"a{i}", "b", float(n), at(n)) for i in range(2)],
        "request_id string, seq bigint, warehouse_id string, article_id string, stock_batch string, qty double, snapshot_ts timestamp")
    stock = spark.createDataFrame([("w", f"a{i}", "b", 0.0, at(-1)) for i in range(40)], schemas.STOCK)
    with store.Draft(spark, scratch, "made-up") as out:
        out.write_stock(st.ranked_stored(stock))
        out.publish()
    first = set(out.tables["stock"])
    assert len(first) == 4
    for n in range(11):
        with store.Draft(spark, scratch, "made-up") as out:
            out.add_stock(st.ranked_requests(items(n)))
            out.publish()
        assert len(first - set(out.tables["stock"])) <= 2 and len(out.tables["stock"]) <= 4 + 2 * store.MERGE
    want = {(f"a{i}", 10.0 if i < 2 else 0.0) for i in range(40)}
    assert {(r["article_id"], r["qty"]) for r in read_table(spark, scratch, "stock").collect()} == want
    unused = store.unused_files(spark, scratch)
    assert unused and not any(part.split("/")[0] in path for path in unused for part in out.tables["stock"])


def test_large_upsert_is_merged_at_once(spark, scratch):
    """So that reads need not merge it again and again."""
    rows = lambda qty, day: spark.createDataFrame([("w", f"a{i}", "b", qty, at(day)) for i in range(40)], schemas.STOCK)
    for qty in (1.0, 2.0):
        with store.Draft(spark, scratch, "made-up") as out:
            (out.add_stock if "stock" in out.tables else out.write_stock)(st.ranked_stored(rows(qty, qty)))
            out.publish()
        assert len(out.tables["stock"]) == 4
    assert {r["qty"] for r in read_table(spark, scratch, "stock").collect()} == {2.0}


def test_stream_writes_no_request_body(spark, scratch, monkeypatch):
    """Bodies are parsed as they are read; only their items are kept."""
    _append(spark, f"{scratch}/src", FIRST)
    staged, real = [], store.stage
    monkeypatch.setattr(store, "stage", lambda spark, df, *args: staged.append(df.columns) or real(spark, df, *args))
    rs.start_request_ingest(spark, f"{scratch}/src", f"{scratch}/out", f"{scratch}/cp").awaitTermination()
    assert staged and not any("body" in columns for columns in staged)


def _changes(spark, root, times, first_id):
    rows = [(first_id + i, "w1", "Stock", "update", "d", t, t) for i, t in enumerate(times)]
    spark.createDataFrame(rows, schemas.CHANGES).coalesce(1).write.mode("append").parquet(table_path(root, "changes"))


def test_late_triggers_count_by_event_time_after_a_restart(spark, scratch):
    src, out, cp = f"{scratch}/src", f"{scratch}/out", f"{scratch}/cp"
    day = 86_400
    bursts = lambda: sorted(tuple(r)[1:] for r in ch.read_bursts(spark, out).collect())
    _changes(spark, src, [at(0), at(4), at(day), at(12 * day), at(57_598), at(57_603)], 1)   # the last two around midnight
    ch.start_bursts(spark, src, out, cp).awaitTermination()
    assert bursts() == [(at(0), at(9), 2), (at(57_598), at(57_603), 1), (at(57_603), at(57_608), 1), (at(day), at(day + 5), 1), (at(12 * day), at(12 * day + 5), 1)]
    _changes(spark, src, [at(8), at(-day), at(57_600)], 10)
    ch.start_bursts(spark, src, out, cp).awaitTermination()
    assert bursts() == [(at(-day), at(5 - day), 1), (at(0), at(13), 3), (at(57_598), at(57_608), 3), (at(day), at(day + 5), 1), (at(12 * day), at(12 * day + 5), 1)]


def test_burst_fires_on_silence(spark, scratch):
    src, out, cp = f"{scratch}/src", f"{scratch}/out", f"{scratch}/cp"
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    _changes(spark, src, [now + dt.timedelta(seconds=s) for s in (8, 10)], 1)
    query = ch.start_bursts(spark, src, out, cp, processing_time="1 second")
    try:
        seen = 0
        while time.time() < now.replace(tzinfo=dt.timezone.utc).timestamp() + 60 and not seen:
            time.sleep(0.5)
            seen = ch.read_bursts(spark, out).count()
        assert seen == 1 and time.time() >= now.replace(tzinfo=dt.timezone.utc).timestamp() + 15
    finally:
        query.stop()


def test_merged_runs_equal_a_walk_over_all_triggers(spark):
    rng = random.Random(1)
    times = {w: sorted(rng.choice([0, 3_000, 5_000_000]) + rng.randrange(400) + rng.random() for _ in range(300)) for w in "ab"}
    times["c"] = [4_990 + i * 4.9 for i in range(2_500)]      # one burst over several periods
    want = set()
    for watcher, each in times.items():
        run = [each[0], each[0], 0]
        for t in [*each, float("inf")]:
            if t - run[1] >= 5:
                want.add((watcher, round(run[0], 3), round(run[1], 3), run[2]))
                run = [t, t, 0]
            run = [run[0], t, run[2] + 1]
    rows = [(w, dt.datetime.fromtimestamp(t, dt.timezone.utc)) for w, each in times.items() for t in each]
    runs = bs.trigger_runs(spark.createDataFrame(rows, "watcher string, event_ts timestamp"), "5 seconds")
    got = bs.merge_runs(runs.unionByName(runs.withColumn("change_count", F.lit(0).cast("bigint"))), "5 seconds")
    got = got.select("watcher", F.unix_micros("first_ts"), F.unix_micros("last_ts"), "change_count").collect()
    assert {(w, round(a / 1e6, 3), round(b / 1e6, 3), n) for w, a, b, n in got} == want


def test_continuous_sync_that_fails_loses_no_stock(spark, data_dir, scratch, monkeypatch):
    src, tables, cp = str(data_dir / "sf0.001"), f"{scratch}/tables", f"{scratch}/cp"
    real = store.Draft._write

    def write(self, name, *args, **kw):
        parts = real(self, name, *args, **kw)
        if name == "stock" and "stock" in self.record["tables"]:
            raise RuntimeError("injected failure")
        return parts

    monkeypatch.setattr(store.Draft, "_write", write)
    with pytest.raises(StreamingQueryException):
        start_continuous_sync(spark, src, tables, cp, available_now=True).awaitTermination()
    monkeypatch.undo()
    assert {tuple(r) for r in read_table(spark, tables, "stock").collect()} == {tuple(r) for r in ingest.stock_upsert(spark, src).collect()}
    start_continuous_sync(spark, src, tables, cp, available_now=True).awaitTermination()
    assert {tuple(r) for r in read_table(spark, tables, "stock").collect()} == {tuple(r) for r in ingest.stock_ingest(spark, src).collect()}
    items = rq.stamped_items(read_table(spark, src, "stock_requests")).count()
    assert read_table(spark, tables, "stock_submissions").count() == read_table(spark, src, "stock_submissions").count() + items


def test_continuous_sync_ingests_requests_and_restarts_cleanly(spark, data_dir, scratch):
    src = str(data_dir / "sf0.001")
    tables, cp = f"{scratch}/tables", f"{scratch}/cp"
    start_continuous_sync(spark, src, tables, cp, available_now=True).awaitTermination()
    t = load(spark, tables)
    want = {tuple(r) for r in ingest.stock_ingest(spark, src).collect()}
    assert {tuple(r) for r in t.stock.collect()} == want
    facts = t.warehouse_stock
    assert facts.count() == facts.dropDuplicates(["stock_date", "warehouse", "article"]).count()

    before = sorted(r for r in t.warehouse_stock.collect())
    start_continuous_sync(spark, src, tables, cp, available_now=True).awaitTermination()
    assert sorted(r for r in load(spark, tables).warehouse_stock.collect()) == before
    assert load(spark, tables).checkpoints.count() > 0
