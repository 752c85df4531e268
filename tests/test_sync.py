"""Whole sync runs: idempotence, write order, partial publishes and plan shape."""

from __future__ import annotations

import os
import re
import shutil
from collections import Counter
from pathlib import Path

import pytest

from pyspark.sql import functions as F

from shelfsync import schemas
from shelfsync.jobs import sync
from shelfsync.operators.stock import ranked_stored
from shelfsync.plans.export import export
from shelfsync.plans.run import publish_daily_stock, run_inventory_sync
from shelfsync.plans.sync import inventory_sync
from shelfsync.sources import published, store
from shelfsync.sources.store import adopt_facts
from shelfsync.sources.tables import load, read_table


def _files(folder: Path) -> dict[str, float]:
    return {str(p): p.stat().st_mtime_ns for p in folder.rglob("*.parquet")}


def test_second_sync_changes_nothing(spark, data_dir, scratch):
    src = str(data_dir / "sf0.001")
    first = run_inventory_sync(spark, scratch, src)
    actions = Counter(r["action"] for r in first.report.collect())
    assert actions["insert"] > 0
    second = run_inventory_sync(spark, scratch, src)
    assert {r["action"] for r in second.report.collect()} == {"unchanged"}
    assert first.report.count() == second.report.count()
    counts = {(r["step"], r["action"]): r["row_count"] for r in second.counts.collect()}
    assert counts[("articles", "read")] == 0 and counts[("jobs", "exported")] == 0


def test_checkpoints_are_written_last(spark, data_dir, scratch):
    run_inventory_sync(spark, scratch, str(data_dir / "sf0.001"))
    root = Path(scratch)
    last_data = max(max(_files(root / "versions" / t).values())
                    for t in ("dim_article", "dim_warehouse", "warehouse_stock", "rejects", "run_counts"))
    assert min(_files(root / "versions" / "checkpoints").values()) >= last_data


def test_sync_keeps_keys_unique_and_ids_stable(spark, data_dir, scratch):
    src = str(data_dir / "sf0.001")
    run_inventory_sync(spark, scratch, src)
    t = load(spark, scratch)
    for name, key in (("dim_article", ["xid"]), ("dim_warehouse", ["xid"]), ("warehouse_stock", schemas.FACT_KEY)):
        df = getattr(t, name)
        assert df.count() == df.dropDuplicates(key).count()
    before = {r["xid"]: r["id"] for r in read_table(spark, src, "dim_article").collect()}
    after = {r["xid"]: r["id"] for r in t.dim_article.collect()}
    assert all(after[x] == i for x, i in before.items())
    assert len(set(after.values())) == len(after)


def test_publish_rewrites_only_changed_dates(spark, data_dir, scratch):
    src = str(data_dir / "sf0.001")
    adopt_facts(spark, read_table(spark, src, "warehouse_stock"), scratch)
    before = set(read_table(spark, scratch, "warehouse_stock").inputFiles())
    rows = {tuple(r) for r in read_table(spark, scratch, "warehouse_stock").collect()}
    published = publish_daily_stock(spark, scratch, src)
    assert published.count() == published.dropDuplicates(schemas.FACT_KEY).count()
    after = set(published.inputFiles())
    assert before & after, "no date was left alone"
    date = lambda path: re.search("stock_date=([^/]+)", path)[1]
    changed = {str(r[0]) for r in {tuple(r) for r in published.collect()} ^ rows}
    assert {date(f) for f in after - before} == changed and not changed & {date(f) for f in before & after}


def test_sync_plans_have_no_python_udf_or_cartesian_product(spark, data_dir):
    t = load(spark, str(data_dir / "sf0.001"))
    result = inventory_sync(t.article, t.stock, t.checkpoints, t.warehouse, t.dim_article,
                            t.dim_warehouse, t.warehouse_stock)
    ex = export(t.stock, t.checkpoints, t.warehouse, t.dim_warehouse, t.dim_article, t.warehouse_stock)
    for i, df in enumerate([result.report, result.checkpoints, ex.rejects, ex.facts]):
        df.createOrReplaceTempView(f"plan_{i}")
        plan = spark.sql(f"EXPLAIN FORMATTED SELECT * FROM plan_{i}").first()[0]
        assert "CartesianProduct" not in plan
        # A nested-loop join may only appear against the one-row Article mark.
        for line in plan.split("\n\n", 1)[1].split("\n\n"):
            if "BroadcastNestedLoopJoin" in line and "Join condition:" in line:
                assert "Article" in line or "Join condition: None" in line
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_pending_scan_pushes_filters_and_prunes_columns(spark, data_dir):
    from shelfsync.operators import snapshots as sn

    t = load(spark, str(data_dir / "sf0.001"))
    sn.latest_snapshot(t.stock).createOrReplaceTempView("latest_plan")
    plan = spark.sql("EXPLAIN FORMATTED SELECT * FROM latest_plan").first()[0]
    assert "PushedFilters: [IsNotNull(snapshot_ts)]" in plan
    assert "ReadSchema: struct<warehouse_id:string,snapshot_ts:timestamp>" in plan


@pytest.mark.skipif(not os.environ.get("TEST_DATA_DIR"), reason="needs the test tables")
def test_request_to_fact_sync_ingests_before_syncing(spark, data_dir):
    report = sync.request_to_fact_sync(spark, str(data_dir / "sf0.001"))
    assert set(report.columns) == {"stock_date", "warehouse_id", "article_id", "volume", "action"}
    assert report.count() == report.dropDuplicates(["stock_date", "warehouse_id", "article_id"]).count()


WRITTEN = ("dim_article", "dim_warehouse", "warehouse_stock", "rejects", "run_counts", "checkpoints")


def _contents(spark, root) -> dict:
    return {name: Counter(map(str, read_table(spark, root, name).collect())) for name in WRITTEN}


@pytest.mark.parametrize("failing", [*WRITTEN, "record"])
def test_run_that_fails_in_any_write_leaves_all_tables_as_before(spark, data_dir, scratch, monkeypatch, failing):
    """The source has a new article and an empty set of checkpoints, so every table would change."""
    src = str(data_dir / "sf0.001")
    for name in WRITTEN[:3]:
        shutil.copyfile(f"{src}/{name}.parquet", f"{scratch}/{name}.parquet")
    with store.Draft(spark, scratch, "made-up") as out:
        for name in ("rejects", "run_counts", "checkpoints"):
            out.write(name, spark.createDataFrame([], schemas.TABLES[name]))
        out.publish()
    before, files = _contents(spark, scratch), _files(Path(scratch))
    real = store.Draft._write

    def write(self, name, *args, **kw):
        parts = real(self, name, *args, **kw)
        if name == failing:
            raise RuntimeError("injected failure")
        return parts

    def write_half(spark_, root, record):
        path = Path(published._copies(root)[(record["number"] + 1) % 2])
        path.write_text('{"number": 99, "tables": {')
        raise RuntimeError("injected failure")

    monkeypatch.setattr(store.Draft, "_write", write)
    if failing == "record":
        monkeypatch.setattr(store, "write_record", write_half)
    with pytest.raises(RuntimeError, match="injected"):
        run_inventory_sync(spark, scratch, src)
    assert _contents(spark, scratch) == before
    assert _files(Path(scratch)) == files
    monkeypatch.undo()
    run_inventory_sync(spark, scratch, src)
    after = _contents(spark, scratch)
    assert all(after[name] != before[name] for name in WRITTEN)


def test_run_history_second_run_only_retries_rejected(spark, data_dir):
    history = {(r["run"], r["step"], r["action"]): r["row_count"]
               for r in sync.sync_run_history(spark, str(data_dir / "sf0.001")).collect()}
    assert history[(1, "articles", "read")] > 0
    assert history[(2, "articles", "read")] == 0
    assert history[(2, "jobs", "pending")] == history[(1, "jobs", "rejected")]
    assert history[(2, "jobs", "exported")] == 0
    assert sum(v for (run, step, _), v in history.items() if run == 2 and step == "facts") == 0


def test_sync_in_place_keeps_facts_of_a_table_without_date_folders(spark, data_dir, scratch):
    src = data_dir / "sf0.001"
    for name in ("article", "stock", "warehouse", "checkpoints", "dim_article", "dim_warehouse", "warehouse_stock"):
        shutil.copyfile(src / f"{name}.parquet", f"{scratch}/{name}.parquet")
    before = read_table(spark, str(src), "warehouse_stock")
    run = run_inventory_sync(spark, scratch, scratch)
    after = read_table(spark, scratch, "warehouse_stock")
    assert before.join(after, schemas.FACT_KEY, "left_anti").count() == 0
    assert after.count() > before.count()
    assert run.report.count() > 0


def test_late_articles_find_their_warehouses_in_the_summary(spark, data_dir, scratch):
    """A sync of stock with a summary by article resets what one without does, and reads only the new articles' buckets."""
    src = str(data_dir / "sf0.001")
    with store.Draft(spark, scratch, "made-up") as out:
        out.write_stock(ranked_stored(read_table(spark, src, "stock")))
        out.publish()
    plain, summed = (run_inventory_sync(spark, root, src) for root in (f"{scratch}/plain", scratch))
    count = lambda run: {tuple(r) for r in run.counts.collect()}
    assert count(plain) == count(summed) and ("checkpoints", "reset", 0) not in count(plain)
    stocked = read_table(spark, src, "stock").where("article_id is not null").select(F.col("article_id").alias("id")).limit(1)
    with store.Draft(spark, scratch, "made-up") as out:
        found = out.listing(stocked)
        rows = read_table(spark, src, "stock").join(stocked, F.col("article_id") == F.col("id"))
        want = {(r["warehouse_id"], r["ts"]) for r in rows.groupBy("warehouse_id").agg(F.max("snapshot_ts").alias("ts")).collect()}
        assert {(r["warehouse_id"], r["snapshot_ts"]) for r in found.collect()} == want
        assert len({f.split("bucket=")[1].split("/")[0] for f in found.inputFiles() if "bucket=" in f}) == 1
