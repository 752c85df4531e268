"""The intake run: what it logs, that repeating it adds nothing, and failures while publishing."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from shelfsync import schemas
from shelfsync.plans.intake import run_intake
from shelfsync.sources import store
from shelfsync.sources.tables import read_table

T0 = dt.datetime(2024, 3, 1, 8)


def item(article, qty=1):
    return f'{{"warehouseId": "w1", "articleId": "{article}", "stockBatch": "b", "qty": {qty}}}'


def write(spark, root, name, rows):
    spark.createDataFrame(rows, schemas.TABLES[name]).coalesce(1).write.mode("overwrite").parquet(f"{root}/{name}.parquet")


@pytest.fixture
def folder(spark, scratch):
    """A small log with a repeated row, and invented requests: one sent twice, one that is no JSON."""
    old = ("w1", "a0", "b", 5.0, T0 - dt.timedelta(days=1), 7)
    write(spark, scratch, "stock_submissions", [old, old])
    write(spark, scratch, "stock", [("w1", "a0", "b", 5.0, None)])
    write(spark, scratch, "stock_requests", [
        ("r2", T0 + dt.timedelta(hours=1), f"[{item('a3')}, {item('a1', 9)}]"),
        ("r1", T0, f"[{item('a1')}, {item('a2')}]"), ("r1", T0, f"[{item('a1')}, {item('a2')}]"),
        ("r0", T0, "no json"), ("r3", T0, "[]"),
    ])
    return scratch


def log(spark, root):
    return [(r["seq"], r["article_id"]) for r in read_table(spark, root, "stock_submissions").orderBy("seq").collect()]


ALL = [(7, "a0"), (7, "a0"), (8, "a1"), (9, "a2"), (10, "a3"), (11, "a1")]


def test_items_join_the_log_once_and_in_order(spark, folder):
    first = run_intake(spark, folder)
    assert log(spark, folder) == ALL
    assert [r["request_id"] for r in read_table(spark, folder, "request_rejects").collect()] == ["r0"]
    assert {r["article_id"]: r["qty"] for r in first.stock.collect()} == {"a0": 5.0, "a1": 9.0, "a2": 1.0, "a3": 1.0}
    again = run_intake(spark, folder)
    assert log(spark, folder) == ALL
    assert Counter(again.stock.collect()) == Counter(first.stock.collect())
    later = ("r4", T0 + dt.timedelta(hours=2), item("a4"))
    write(spark, folder, "stock_requests", [later, ("r1", T0, f"[{item('a1')}, {item('a2')}]")])
    run_intake(spark, folder)
    assert log(spark, folder) == [*ALL, (12, "a4")]


def test_log_in_another_folder_stays_and_is_copied(spark, folder, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("out"))
    run_intake(spark, out, folder, upsert=False)
    assert log(spark, out) == ALL and log(spark, folder) == ALL[:2]


@pytest.mark.parametrize("failing", ["request_rejects", "stock_submissions", "stock"])
def test_intake_that_fails_leaves_log_and_stock_as_before(spark, folder, monkeypatch, failing):
    real = store.Draft._write

    def write(self, name, *args, **kw):
        parts = real(self, name, *args, **kw)
        if name == failing:
            raise RuntimeError("injected failure")
        return parts

    monkeypatch.setattr(store.Draft, "_write", write)
    with pytest.raises(RuntimeError, match="injected"):
        run_intake(spark, folder)
    assert log(spark, folder) == ALL[:2] and read_table(spark, folder, "stock").count() == 1
    monkeypatch.undo()
    run_intake(spark, folder)
    assert log(spark, folder) == ALL


def test_request_without_receive_time_is_logged_once(spark, folder):
    write(spark, folder, "stock_requests", [("r9", None, item("a9"))])
    for _ in range(3):
        run_intake(spark, folder)
    assert log(spark, folder) == [*ALL[:2], (8, "a9")]


def test_log_that_is_one_file_gets_a_folder(spark, data_dir, tmp_path):
    import shutil

    names = ("stock_submissions", "stock_requests", "stock")
    for name in names:
        source = data_dir / "sf0.001" / f"{name}.parquet"
        (shutil.copytree if source.is_dir() else shutil.copy)(source, tmp_path / source.name)
    before = read_table(spark, str(tmp_path), "stock_submissions").count()
    items = run_intake(spark, str(tmp_path), upsert=False).items.count()
    for _ in range(2):
        rows = read_table(spark, str(tmp_path), "stock_submissions")
        assert rows.count() == before + items
        run_intake(spark, str(tmp_path), upsert=False)
