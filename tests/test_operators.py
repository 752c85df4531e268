"""Operators on small hand-built tables, odd rows included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shelfsync import schemas
from shelfsync.functions import barcodes_json, integer_volume, newer_than
from shelfsync.operators import articles as ar
from shelfsync.operators import checkpoints as ck
from shelfsync.operators import facts as fx
from shelfsync.operators import keys
from shelfsync.operators import snapshots as sn
from shelfsync.operators import stock as st
from shelfsync.sources import requests as rq

T0 = dt.datetime(2024, 3, 1, 6, 0)


def ts(minutes: int) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def test_newer_than_ranks_null_lowest(spark):
    df = spark.createDataFrame(
        [(ts(2), ts(1)), (ts(1), ts(1)), (ts(1), None), (None, ts(1)), (None, None)],
        "a timestamp, b timestamp",
    )
    got = [r[0] for r in df.select(newer_than("a", "b")).collect()]
    assert got == [True, False, True, False, False]


def test_barcodes_json_measures_json_text(spark):
    df = spark.createDataFrame([(["123456"],), (["12", "34"],), (None,), ([],)], "b array<string>")
    got = [r[0] for r in df.select(barcodes_json("b")).collect()]
    assert got == [None, '["12","34"]', None, None]


def test_integer_volume_truncates_and_nulls_out_of_range(spark):
    df = spark.createDataFrame([(2.9,), (-2.9,), (3e9,), (float("nan"),), (None,)], "q double")
    assert [r[0] for r in df.select(integer_volume("q")).collect()] == [2, -2, None, None, None]


def test_pending_snapshots_and_slice(spark):
    stock = spark.createDataFrame(
        [
            ("w1", "a1", "b1", 1.0, ts(10)),
            ("w1", "a1", "b2", None, ts(10)),
            ("w1", "a2", "b1", 4.0, ts(5)),     # stale batch, older stamp
            ("w2", "a1", "b1", 2.0, ts(3)),
            ("w3", "a1", "b1", 2.0, None),      # never stamped
            ("w4", "a9", "b1", 7.0, ts(8)),
        ],
        schemas.STOCK,
    )
    checkpoints = spark.createDataFrame(
        [("w1", "Stock", ts(9)), ("w2", "Stock", ts(3)), ("w4", "Stock", None)], schemas.CHECKPOINTS
    )
    jobs = {r["warehouse_id"]: r["snapshot_ts"] for r in sn.pending_snapshots(stock, checkpoints).collect()}
    assert jobs == {"w1": ts(10), "w4": ts(8)}
    totals = sn.pending_totals(stock, checkpoints).collect()
    by_key = {(r["warehouse_id"], r["article_id"]): (r["qty"], r["batch_count"]) for r in totals}
    assert by_key == {("w1", "a1"): (1.0, 2), ("w4", "a9"): (7.0, 1)}


def test_all_null_quantities_sum_to_zero(spark):
    rows = spark.createDataFrame([("w1", "a1", "b1", None, ts(1)), ("w1", "a1", "b2", None, ts(1))], schemas.STOCK)
    assert sn.stock_by_article(rows).first()["qty"] == 0.0


def test_stock_upsert_keeps_last_write_and_is_batching_independent(spark):
    stored = spark.createDataFrame(
        [("w1", "a1", "b1", 1.0, ts(1)), ("w1", "a1", None, 5.0, ts(1))], schemas.STOCK
    )
    log = spark.createDataFrame(
        [
            (10, "w1", "a1", "b1", 2.0, ts(1)),    # same stamp as stored: log wins
            (11, "w1", "a1", None, 6.0, ts(1)),    # null batch equals null batch
            (12, "w1", "a1", "b1", 3.0, ts(0)),    # later seq but older stamp: loses
            (13, "w1", "a2", "b1", 9.0, None),     # unstamped ranks lowest
        ],
        "seq bigint, warehouse_id string, article_id string, stock_batch string, qty double, snapshot_ts timestamp",
    )
    items = spark.createDataFrame(
        [("r1", 0, "w1", "a1", "b1", 8.0, ts(1)), ("r2", 1, "w1", "a2", "b1", 4.0, ts(2))],
        "request_id string, seq bigint, warehouse_id string, article_id string, stock_batch string,"
        " qty double, snapshot_ts timestamp",
    )
    whole = {(r[0], r[1], r[2]): r[3] for r in st.stock_ingest(stored, log, items).collect()}
    assert whole == {("w1", "a1", "b1"): 8.0, ("w1", "a1", None): 6.0, ("w1", "a2", "b1"): 4.0}

    first = st.upsert(st.ranked_stored(stored), st.ranked_log(log), st.ranked_requests(items.limit(0)),
                      keep_rank=True)
    second = st.upsert(st.ranked_stored(first), st.ranked_requests(items), keep_rank=True)
    again = st.upsert(st.ranked_stored(second), st.ranked_requests(items), keep_rank=True)
    assert {(r[0], r[1], r[2]): r[3] for r in again.collect()} == whole


def test_request_parsing_rejects_whole_bad_requests(spark):
    # Request bodies made up for the test, including broken ones.
    bodies = [
        ("r1", '{"warehouseId":"w1","articleId":"a1","stockBatch":"b","qty":"3"}'),
        ("r2", '[{"warehouseId":"w1","articleId":"a2","stockBatch":"b","qty":2.5,"timestamp":"x"},'
               ' {"warehouseId":"w2","articleId":"a3","qty":null}]'),
        ("r3", "[1, 2]"),
        ("r4", '{"warehouseId": "w1",'),
        ("r5", ""),
        ("r6", "null"),
        ("r7", "[]"),
        ("r1", '{"warehouseId":"w1","articleId":"a1","stockBatch":"b","qty":"3"}'),
    ]
    reqs = spark.createDataFrame([(rid, ts(1), body) for rid, body in bodies], schemas.STOCK_REQUESTS)
    rejects = {r["request_id"]: r["reason"] for r in rq.request_rejects(reqs).collect()}
    assert rejects == {"r3": rq.WRONG_SHAPE, "r4": rq.INVALID_JSON, "r5": rq.INVALID_JSON,
                       "r6": rq.WRONG_SHAPE}
    items = sorted((r["request_id"], r["seq"], r["article_id"], r["qty"], r["stock_batch"])
                   for r in rq.stamped_items(reqs).collect())
    assert items == [("r1", 0, "a1", 3.0, "b"), ("r2", 0, "a2", 2.5, "b"), ("r2", 1, "a3", None, None)]


def test_reconcile_actions_follow_three_valued_guards(spark):
    d = dt.date(2024, 3, 1)
    facts = spark.createDataFrame(
        [(d, 1, 1, 5), (d, 1, 2, None), (d, 1, 3, 7), (d, 1, 4, 0), (d, 2, 3, 7), (d, 1, 5, 4)],
        schemas.WAREHOUSE_STOCK,
    )
    incoming = spark.createDataFrame([(d, 1, 1, 6), (d, 1, 2, 3), (d, 1, 6, 1), (d, 1, 5, 4)],
                                     schemas.WAREHOUSE_STOCK)
    slices = spark.createDataFrame([(d, 1)], "stock_date date, warehouse bigint")
    dim_article = spark.createDataFrame([(i, f"a{i}") for i in range(1, 7)], "id bigint, xid string")
    touched, rest = fx.merge_and_zero(facts, incoming, slices, dim_article)
    got = {(r["warehouse"], r["article"]): (r["volume"], r["action"]) for r in touched.collect()}
    assert got == {
        (1, 1): (6, "update"),
        (1, 2): (None, "unchanged"),   # a null stored volume stays null
        (1, 3): (0, "zero"),
        (1, 4): (0, "unchanged"),      # already zero
        (2, 3): (7, "unchanged"),      # other warehouse on the same date
        (1, 5): (4, "unchanged"),
        (1, 6): (1, "insert"),
    }
    assert rest.count() == 0


def test_article_merge_inserts_updates_and_keeps_ids(spark):
    article = spark.createDataFrame(
        [
            ("a1", "Name", "C1", ["12", "34"], 0.5, 2.0, ts(0), ts(10)),
            ("a2", "Same", None, None, None, None, ts(0), ts(10)),
            ("a3", "New", "C3", None, 1.0, 1.0, ts(5), ts(10)),
        ],
        schemas.ARTICLE,
    )
    dim = spark.createDataFrame(
        [
            (7, "a1", "Old", "C1", '["12","34"]', 0.5, 2.0, ts(0)),
            (9, "a2", "Same", None, None, 0.0, 0.0, ts(-5)),   # only device_cts differs
            (3, "gone", "X", None, None, 0.0, 0.0, None),
        ],
        schemas.DIM_ARTICLE,
    )
    merged = {r["xid"]: r for r in ar.dimension_merge(dim, article).collect()}
    assert merged["a1"]["action"] == "update" and merged["a1"]["id"] == 7 and merged["a1"]["name"] == "Name"
    assert merged["a2"]["action"] == "unchanged" and merged["a2"]["device_cts"] == ts(-5)
    assert merged["a3"]["action"] == "insert" and merged["a3"]["id"] > 9
    assert merged["gone"]["action"] == "unchanged"


def test_new_ids_are_unique_and_above_the_base(spark):
    rows = spark.createDataFrame([(f"x{i}",) for i in range(3000)], "xid string")
    ids = keys.assign_ids(rows, "xid", 100)
    stats = ids.agg(F.countDistinct("id"), F.min("id")).first()
    assert stats[0] == 3000 and stats[1] > 100


def test_checkpoint_advance_and_invalidate(spark):
    cps = spark.createDataFrame(
        [("w1", "Stock", ts(1)), ("Article", "Article", ts(0)), ("w2", None, None)], schemas.CHECKPOINTS
    )
    exported = spark.createDataFrame([("w1", ts(5)), ("w3", ts(6))], "warehouse_id string, snapshot_ts timestamp")
    advanced = {r["name"]: r["last_ts"] for r in ck.stock_advance(cps, exported).collect()}
    assert advanced == {"w1": ts(5), "w3": ts(6), "Article": ts(0), "w2": None}
    empty_delta = spark.createDataFrame([], schemas.ARTICLE)
    assert ck.article_advance(cps, empty_delta).count() == 3
    names = spark.createDataFrame([("w1",), (None,)], "warehouse_id string")
    assert {r["name"] for r in ck.invalidate(cps, names).collect()} == {"Article", "w2"}


def test_rejected_article_arrivals_pairs_each_reject_once(spark):
    rejects = spark.createDataFrame(
        [
            ("unknown_article", None, "w1", "a1", ts(10)),
            ("unknown_article", None, "w1", "a2", ts(10)),
            ("unknown_article", None, "w2", "a1", ts(3)),
            ("null_article", None, "w1", None, ts(10)),          # other reasons are left out
            ("unknown_warehouse", None, "w9", None, ts(4)),
        ],
        schemas.REJECTS,
    )
    article = spark.createDataFrame(
        [
            ("a1", "First", None, None, None, None, ts(5), ts(6)),
            ("a1", "Second", None, None, None, None, ts(7), ts(20)),  # a repeated id: two versions
            (None, "No id", None, None, None, None, ts(0), ts(0)),
        ],
        schemas.ARTICLE,
    )
    got = {
        (r["warehouse_id"], r["article_id"]): (r["arrived"], r["article_versions"], r["article_cts"],
                                               r["article_ts"], r["created_after_snapshot"])
        for r in ar.rejected_article_arrivals(rejects, article).collect()
    }
    assert got == {
        ("w1", "a1"): (True, 2, ts(5), ts(20), False),
        ("w2", "a1"): (True, 2, ts(5), ts(20), True),
        ("w1", "a2"): (False, 0, None, None, False),
    }


def test_daily_movement_follows_each_series(spark):
    d = dt.date(2024, 3, 1)
    facts = spark.createDataFrame(
        [
            (d, 1, 10, 5),
            (d + dt.timedelta(days=2), 1, 10, 3),
            (d + dt.timedelta(days=2), 1, 10, 4),    # a repeated fact key is summed
            (d + dt.timedelta(days=3), 1, 10, None),  # unknown volume
            (d + dt.timedelta(days=4), 1, 10, 0),
            (d, 1, 11, 2),                            # another article of the same warehouse
            (None, 2, 10, 1),                         # no date: first in its series
            (d, 2, 10, 6),
        ],
        schemas.WAREHOUSE_STOCK,
    )
    got = {
        (r["warehouse"], r["article"], r["stock_date"]): (r["volume"], r["fact_rows"], r["previous_date"],
                                                         r["previous_volume"], r["change"])
        for r in fx.daily_movement(facts).collect()
    }
    assert got == {
        (1, 10, d): (5, 1, None, None, None),
        (1, 10, d + dt.timedelta(days=2)): (7, 2, d, 5, 2),
        (1, 10, d + dt.timedelta(days=3)): (None, 1, d + dt.timedelta(days=2), 7, None),
        (1, 10, d + dt.timedelta(days=4)): (0, 1, d + dt.timedelta(days=3), None, None),
        (1, 11, d): (2, 1, None, None, None),
        (2, 10, None): (1, 1, None, None, None),
        (2, 10, d): (6, 1, None, 1, 5),
    }


def test_request_bodies_are_judged_whole(spark):
    from shelfsync.sources import requests as rq

    # Bodies made up for the test.
    item = '{"warehouseId":"w","articleId":"a","qty":%s}'
    bodies = {
        "one": item % "2", "list": f"[{item % 1}, {item % 2}]", "empty": "[]",
        "repeated key": '{"warehouseId":"w","qty":1,"qty":2}',
        "long": f"[{item % 7}{' ' * 20_000_000}]",
        "text after": item % "1" + " x", "two": item % "1" + item % "2", "two with comma": item % "1" + "," + item % "2",
        "closes early": "1],[2", "not a number": f"[{item % 'NaN'}]", "cut": "[" + item % "1", "blank": " ", "none": None,
        "null": "null", "number": "5", "quoted": '"{}"', "null inside": "[null]", "text inside": f'[{item % 1}, "{{}}"]',
    }
    rows = spark.createDataFrame(list(bodies.items()), "request_id string, body string").selectExpr("*", "timestamp'2024-01-01' AS received_at")
    reasons = {r["request_id"]: r["reason"] for r in rq.request_rejects(rows).collect()}
    assert {k for k, v in reasons.items() if v == rq.WRONG_SHAPE} == {"null", "number", "quoted", "null inside", "text inside"}
    assert set(bodies) - set(reasons) == {"one", "list", "empty", "repeated key", "long"}
    items = sorted((r["request_id"], r["seq"], r["qty"]) for r in rq.payload_items(rows).collect())
    assert items == [("list", 0, 1.0), ("list", 1, 2.0), ("long", 0, 7.0), ("one", 0, 2.0), ("repeated key", 0, 2.0)]


def test_quantities_are_numbers_or_read_as_numbers(spark):
    from shelfsync.sources import requests as rq

    # Quantities made up for the test, as they stand in JSON.
    given = ["3", "-1.5", '"3"', '" 2.50 "', '"1e2"', '"3d"', '"NaN"', '"Infinity"', '"1e999"', '""', "null", "true", "[1]"]
    body = "[" + ",".join(f'{{"qty":{q}}}' for q in given) + "]"
    rows = spark.createDataFrame([("r", body)], "request_id string, body string").selectExpr("*", "timestamp'2024-01-01' AS received_at")
    found = [r["qty"] for r in rq.payload_items(rows).orderBy("seq").collect()]
    assert found == [3.0, -1.5, 3.0, 2.5, 100.0] + [None] * 8


def test_article_upsert_keeps_creation_and_advances_last_write(spark):
    import datetime as dt

    from shelfsync.operators import entities

    day = lambda n: dt.datetime(2024, 3, n)
    kind = "id string, name string, cts timestamp, ts timestamp"
    stored = spark.createDataFrame([("a", "old", day(1), day(2)), ("b", "kept", day(1), day(2))], kind)
    incoming = spark.createDataFrame([("a", "new", None, None), ("a", "later", None, None), ("c", "added", None, None)], kind)
    got = sorted(tuple(r) for r in entities.upsert(stored, incoming, day(9)).collect())
    assert got == [
        ("a", "new", day(1), day(9), "update"),
        ("b", "kept", day(1), day(2), "unchanged"),
        ("c", "added", day(9), day(9), "insert"),
    ]
