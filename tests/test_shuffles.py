"""How many rows jobs over the submission log shuffle: it is the largest table, so each row should move once."""

from __future__ import annotations

import datetime as dt

import pytest

from shelfsync import schemas
from shelfsync.jobs import snapshots
from shelfsync.operators.stock import ranked_log, upsert
from shelfsync.plans.intake import run_intake
from shelfsync.sources import store
from shelfsync.sources.tables import read_table

T0 = dt.datetime(2024, 3, 1)
#: Each of 3 warehouses lists 60 items in every one of 20 snapshots; the stock of one grows.
LOG = [(f"w{w}", f"a{a}", "b", 5.0 + h * (a == 0), T0 + dt.timedelta(hours=h), (w * 20 + h) * 60 + a) for w in range(3) for h in range(20) for a in range(60)]


def shuffled_rows(df) -> int:
    """Rows that all shuffles of ``df`` wrote."""
    df.collect()
    total, found = 0, [df._jdf.queryExecution().executedPlan()]
    while found:
        node = found.pop()
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            found.append(node.executedPlan())
        elif kind.endswith("QueryStageExec"):
            found.append(node.plan())
        elif kind == "ShuffleExchangeExec":
            total += node.metrics().apply("shuffleRecordsWritten").value()
        children = node.children()
        found += [children.apply(i) for i in range(children.size())]
    return total


@pytest.mark.parametrize("job", [
    snapshots.stock_cover,
    snapshots.stockout_periods,
    snapshots.batch_transfers,
    snapshots.warehouse_space_history,
    snapshots.snapshot_changes,
    snapshots.snapshot_history,
], ids=lambda job: job.__name__)
def test_log_is_shuffled_once(spark, scratch, job):
    spark.createDataFrame(LOG, schemas.STOCK_SUBMISSIONS).write.parquet(f"{scratch}/stock_submissions.parquet")
    spark.createDataFrame([(1, "a1", 2.0, 1.0, T0)], schemas.ARTICLE_HISTORY).write.parquet(f"{scratch}/article_history.parquet")
    assert len(LOG) <= shuffled_rows(job(spark, scratch)) < 1.5 * len(LOG)


def test_log_provided_elsewhere_is_continued_not_copied(spark, scratch):
    spark.createDataFrame(LOG, schemas.STOCK_SUBMISSIONS).write.parquet(f"{scratch}/in/stock_submissions.parquet")
    # A request made up for this test.
    request = ("r1", T0, '{"warehouseId": "w0", "articleId": "a0", "stockBatch": "b", "qty": 1}')
    spark.createDataFrame([request], schemas.STOCK_REQUESTS).write.parquet(f"{scratch}/in/stock_requests.parquet")
    run_intake(spark, f"{scratch}/out", f"{scratch}/in", upsert=False)
    assert read_table(spark, f"{scratch}/out", "stock_submissions").count() == len(LOG) + 1
    assert spark.read.parquet(f"{scratch}/out/versions/stock_submissions").count() == 1


def test_intake_moves_each_stock_row_once_and_no_logged_item(spark, scratch, monkeypatch):
    spark.createDataFrame(LOG, schemas.STOCK_SUBMISSIONS).write.parquet(f"{scratch}/stock_submissions.parquet")
    spark.createDataFrame([], schemas.STOCK).write.parquet(f"{scratch}/stock.parquet")
    # A request made up for this test, with 3000 items of as many articles.
    items = ",".join(f'{{"warehouseId": "w0", "articleId": "n{a}", "stockBatch": "b", "qty": 1}}' for a in range(3000))
    spark.createDataFrame([("r1", T0, f"[{items}]")], schemas.STOCK_REQUESTS).write.parquet(f"{scratch}/stock_requests.parquet")
    moved, real = {}, store.Draft._write

    def write(self, name, df, *args, **kw):
        moved[name] = shuffled_rows(df)
        return real(self, name, df, *args, **kw)

    monkeypatch.setattr(store.Draft, "_write", write)
    assert run_intake(spark, scratch).stock.count() == 180 + 3000
    assert moved["stock_submissions"] < 100
    assert moved["stock"] == len(LOG) + 3000 and moved["stock_articles"] == 180 + 3000


def test_upsert_keeps_ids_of_any_form(spark):
    uuid = "9c360ef7-3d1e-4647-acb1-b00000000024"
    ids = [uuid, uuid.upper(), f"{uuid}\n", uuid.replace("-", ""), f"{uuid[:7]}-{uuid[7]}{uuid[9:]}", "", "a1", None]
    log = spark.createDataFrame([(w, a, None, 1.0, T0, i) for w in ids for a in ids for i in range(2)], schemas.STOCK_SUBMISSIONS)
    for buckets in (None, 3):
        got = [(r["warehouse_id"], r["article_id"]) for r in upsert(ranked_log(log), buckets=buckets).collect()]
        assert len(got) == len(ids) ** 2 and set(got) == {(w, a) for w in ids for a in ids}
