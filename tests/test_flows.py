"""Jobs over time against versions that walk through snapshots one at a time."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from shelfsync import schemas
from shelfsync.jobs import facts, snapshots

T0 = dt.datetime(2024, 3, 1)


def write(spark, root, name, rows):
    spark.createDataFrame(rows, schemas.TABLES[name]).write.parquet(f"{root}/{name}.parquet")


def made_up_log(rng, batches):
    """Random snapshots of four warehouses, some of them empty of a batch, with odd quantities and repeated rows."""
    rows = []
    for warehouse in ("w1", "w2", "w3", "w4"):
        for hour in sorted(rng.sample(range(0, 120, 6), 9)):
            ts = T0 + dt.timedelta(hours=hour)
            rows.append((warehouse, "other", "", 1.0, ts, len(rows)))
            for article, batch in batches:
                if rng.random() < 0.7:
                    qty = rng.choice([0.0, 1.0, 2.5, 4.0, 9.0, None, -3.0, float("nan"), 2e14])
                    rows.append((warehouse, article, batch, qty, ts, len(rows)))
    return [*rows, *rng.sample(rows, 10), ("w1", "a1", "b1", 5.0, None, 10_000)]


def history(log):
    """Quantity by snapshot time, warehouse and item; the highest seq counts."""
    out = defaultdict(lambda: defaultdict(dict))
    for warehouse, article, batch, qty, ts, _ in sorted(log, key=lambda r: r[5]):
        if ts:
            out[warehouse][ts][article, batch] = qty
    return out


@pytest.mark.parametrize("seed", range(3))
def test_transfers_equal_a_walk_over_each_batch(spark, scratch, seed):
    log = made_up_log(random.Random(seed), [("a1", "b1"), ("a1", "b2"), ("a2", "b1"), ("a3", ""), (None, "b1"), ("a4", None)])
    write(spark, scratch, "stock_submissions", log)
    flows = defaultdict(list)
    usable = lambda q: Decimal(str(q)) if q is not None and 0 <= q <= 1e14 else Decimal(0)
    for warehouse, snaps in history(log).items():
        times = sorted(snaps)
        for before, after in zip(times, times[1:]):
            for item in {*snaps[before], *snaps[after]}:
                change = usable(snaps[after].get(item)) - usable(snaps[before].get(item))
                if change and item[0] and item[1]:
                    flows[item].append((after if change > 0 else before, warehouse, change))
    want = set()
    for item, each in flows.items():
        out = [[ts, w, -x] for ts, w, x in sorted(each) if x < 0]
        for ts, w, left in sorted(f for f in each if f[2] > 0):
            for o in out:
                taken = min(left, o[2])
                if o[0] < ts and o[1] != w and taken:
                    want.add((*item, o[1], o[0], w, ts, taken))
                    o[2], left = o[2] - taken, left - taken
            if left:
                want.add((*item, None, None, w, ts, left))
        want |= {(*item, w, ts, None, None, x) for ts, w, x in out if x}
    got = [tuple(r) for r in snapshots.batch_transfers(spark, scratch).collect()]
    assert len(got) == len(want) and set(got) == want and any(r[2] and r[4] for r in got)


@pytest.mark.parametrize("hours", [[], [30, 30, 7, 61], list(range(0, 130)), [500]])
def test_replay_equals_syncs_run_one_after_the_other(spark, scratch, hours):
    log = [r for r in made_up_log(random.Random(7), [("a1", "b1"), ("a1", "b2"), ("a2", "b1"), (None, "b")]) if r[3] == r[3]]
    stored = {(T0.date() + dt.timedelta(days=d), w, a): v for d in range(4) for w in (1, 2, 9) for a, v in ((1, 3), (2, None), (7, 5), (3, 2))}
    write(spark, scratch, "stock_submissions", log)
    write(spark, scratch, "warehouse_stock", [(*k, v) for k, v in stored.items()])
    write(spark, scratch, "dim_article", [(i, x, None, None, None, None, None, None) for i, x in ((1, "a1"), (2, "a2"), (3, "gone"))])
    write(spark, scratch, "dim_warehouse", [(i, f"w{i}", None, None) for i in (1, 2, 3)])
    runs = [T0 + dt.timedelta(hours=h) for h in hours]
    ids, want = {"a1": 1, "a2": 2}, dict(stored)
    for warehouse, snaps in history(log).items():
        number, done = int(warehouse[1]), set()
        for run in sorted(runs):
            taken = max((ts for ts in snaps if ts <= run), default=None)
            if taken is None or taken in done or number == 4:
                continue
            done.add(taken)
            total = defaultdict(float)
            for (article, _), qty in snaps[taken].items():
                total[article] += qty or 0
            if any(abs(v) > 2**31 for v in total.values()):
                continue
            new = {ids[a]: int(v) for a, v in total.items() if a in ids}
            for (day, w, article), old in list(want.items()):
                if (day, w) == (taken.date(), number) and article not in new and article in (1, 2, 3) and old:
                    want[day, w, article] = 0
            for article, volume in new.items():
                key = (taken.date(), number, article)
                if key not in want or want[key] is not None:
                    want[key] = volume
    got = [tuple(r) for r in facts.scheduled_sync_replay(spark, scratch, runs).collect()]
    assert len(got) == len(want) and {r[:3]: r[3] for r in got} == want
