"""Daily stock facts: resolving keys, merging volumes and zeroing vanished stock.

The fact table is keyed by (stock_date, warehouse, article) in surrogate ids.
A pending snapshot touches only its own warehouse and date.  Reconciliation
works on the touched dates alone: their facts, the incoming volumes and the
keys to zero are unioned and grouped once by the fact key, which is a single
shuffle with map-side combining; facts of other dates pass through untouched
and, when published, are not rewritten.

Two guards follow SQL three-valued logic: a row is updated only when both
volumes are non-null and differ, and zeroed only when its volume is non-null
and non-zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfsync.schemas import FACT_KEY

INSERT, UPDATE, ZERO, UNCHANGED = "insert", "update", "zero", "unchanged"


def resolve_keys(staged: DataFrame, dim_article: DataFrame, dim_warehouse: DataFrame) -> DataFrame:
    """Map staged rows from external ids to surrogate ids; unknown ids drop out."""
    wh = dim_warehouse.select(F.col("xid").alias("warehouse_id"), F.col("id").alias("warehouse"))
    art = dim_article.select(F.col("xid").alias("article_id"), F.col("id").alias("article"))
    return staged.join(wh, "warehouse_id").join(art, "article_id").select(*FACT_KEY, "volume")


def slice_keys(jobs: DataFrame, dim_warehouse: DataFrame) -> DataFrame:
    """(stock_date, warehouse) of each job whose warehouse the target knows."""
    wh = dim_warehouse.select(F.col("xid").alias("warehouse_id"), F.col("id").alias("warehouse"))
    return jobs.join(wh, "warehouse_id").select("stock_date", "warehouse").distinct()


def vanished(facts: DataFrame, slices: DataFrame, incoming: DataFrame, dim_article: DataFrame) -> DataFrame:
    """Non-zero facts of an exported (date, warehouse) whose article left the snapshot.

    Only facts whose article is in the dimension qualify.  The anti join is
    on all three key columns, so an article absent from one warehouse is not
    zeroed for another.
    """
    articles = dim_article.select(F.col("id").alias("article"))
    return (
        facts.join(slices, ["stock_date", "warehouse"], "left_semi")
        .where(F.col("volume").isNotNull() & (F.col("volume") != 0))
        .join(articles, "article", "left_semi")
        .join(incoming.select(*FACT_KEY), FACT_KEY, "left_anti")
        .select(*FACT_KEY, "volume")
    )


def split_by_dates(facts: DataFrame, slices: DataFrame):
    """Facts of touched dates and the rest.

    The dates become constants of the plan, so that the scan skips the other
    dates' folders.  There is one per calendar day, whatever the number of facts.
    """
    dates = [r["stock_date"] for r in slices.select("stock_date").distinct().collect()]
    inside = F.col("stock_date").isin(dates) if dates else F.lit(False)
    return facts.where(inside), facts.where(~inside | F.col("stock_date").isNull())


def reconcile(facts: DataFrame, incoming: DataFrame, zero_keys: DataFrame | None) -> DataFrame:
    """Apply incoming volumes and zeroing to ``facts`` with one grouped shuffle.

    Returns every key of ``facts`` and ``incoming`` with the next volume and
    ``action``: insert, update, zero or unchanged.
    """
    null_int = F.lit(None).cast("int")
    parts = [
        facts.select(*FACT_KEY, F.col("volume").alias("_f"), null_int.alias("_r"),
                     F.lit(1).alias("_has_f"), F.lit(0).alias("_has_r"), F.lit(0).alias("_z")),
        incoming.select(*FACT_KEY, null_int.alias("_f"), F.col("volume").alias("_r"),
                        F.lit(0).alias("_has_f"), F.lit(1).alias("_has_r"), F.lit(0).alias("_z")),
    ]
    if zero_keys is not None:
        parts.append(zero_keys.select(*FACT_KEY, null_int.alias("_f"), null_int.alias("_r"),
                                      F.lit(0).alias("_has_f"), F.lit(0).alias("_has_r"), F.lit(1).alias("_z")))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    g = rows.groupBy(*FACT_KEY).agg(
        F.max("_f").alias("_f"), F.max("_r").alias("_r"),
        F.max("_has_f").alias("_has_f"), F.max("_has_r").alias("_has_r"), F.max("_z").alias("_z"),
    )
    has_f, has_r, z = F.col("_has_f") == 1, F.col("_has_r") == 1, F.col("_z") == 1
    differs = F.col("_f").isNotNull() & F.col("_r").isNotNull() & (F.col("_f") != F.col("_r"))
    action = (
        F.when(has_r & ~has_f, F.lit(INSERT))
        .when(has_r & differs, F.lit(UPDATE))
        .when(has_f & ~has_r & z & F.col("_f").isNotNull() & (F.col("_f") != 0), F.lit(ZERO))
        .otherwise(F.lit(UNCHANGED))
    )
    volume = (
        F.when(F.col("action").isin(INSERT, UPDATE), F.col("_r"))
        .when(F.col("action") == ZERO, F.lit(0))
        .otherwise(F.col("_f"))
    )
    return (
        g.where(has_f | has_r)
        .withColumn("action", action)
        .select(*FACT_KEY, volume.cast("int").alias("volume"), "action")
    )


def unchanged(facts: DataFrame) -> DataFrame:
    return facts.select(*FACT_KEY, "volume", F.lit(UNCHANGED).alias("action"))


def merge_and_zero(
    facts: DataFrame,
    incoming: DataFrame,
    slices: DataFrame,
    dim_article: DataFrame,
    merge: bool = True,
    zero: bool = True,
):
    """Next state of the fact table, split into (touched dates, other dates).

    ``incoming`` are resolved volumes; ``slices`` the (date, warehouse) pairs they come from, whose
    vanished articles are zeroed.  Touched dates are reconciled and carry
    ``action``; the facts of other dates are returned as they are, so that a
    publish can leave their files alone.
    """
    touched, rest = split_by_dates(facts, slices)
    zero_keys = vanished(touched, slices, incoming, dim_article) if zero else None
    if not merge:
        incoming = incoming.where(F.lit(False))
    return reconcile(touched, incoming, zero_keys), rest


def whole_table(touched: DataFrame, rest: DataFrame) -> DataFrame:
    """Reconciled dates and untouched dates together, every row with an action."""
    return touched.unionByName(unchanged(rest))


def daily_totals(facts: DataFrame, dim_warehouse: DataFrame) -> DataFrame:
    """Volume and counts of stocked, zeroed and unknown-volume facts per warehouse and day."""
    totals = facts.groupBy("stock_date", "warehouse").agg(
        F.coalesce(F.sum(F.col("volume").cast("bigint")), F.lit(0).cast("bigint")).alias("total_volume"),
        F.count(F.when(F.col("volume") != 0, F.lit(1))).alias("article_count"),
        F.count(F.when(F.col("volume") == 0, F.lit(1))).alias("zero_count"),
        F.count(F.when(F.col("volume").isNull(), F.lit(1))).alias("null_count"),
    )
    wh = dim_warehouse.select(F.col("id").alias("warehouse"), F.col("xid").alias("warehouse_id"))
    return totals.join(wh, "warehouse", "left").select(
        "stock_date", "warehouse", "warehouse_id", "total_volume", "article_count", "zero_count", "null_count"
    )


def by_external_ids(facts: DataFrame, dim_article: DataFrame, dim_warehouse: DataFrame) -> DataFrame:
    """Facts keyed by the dimensions' external ids; facts lacking a dimension row drop out."""
    wh = dim_warehouse.select(F.col("id").alias("warehouse"), F.col("xid").alias("warehouse_id"))
    art = dim_article.select(F.col("id").alias("article"), F.col("xid").alias("article_id"))
    return facts.join(wh, "warehouse").join(art, "article").select(
        "stock_date", "warehouse_id", "article_id", "volume", "action"
    )


def replay_snapshots(
    snapshots: DataFrame, facts: DataFrame, dim_article: DataFrame, dim_warehouse: DataFrame, zone: str = "UTC"
) -> DataFrame:
    """Final fact table after applying every snapshot in time order, as syncs would.

    ``snapshots`` holds one row per (warehouse_id, snapshot_ts, article_id)
    with its total ``qty``.  Applying snapshots one by one has a closed form,
    so no loop over time is needed: a snapshot only touches its own
    (date, warehouse), and within one date the last valid snapshot decides.
    For each key of a replayed (date, warehouse):

    * a stored null volume stays null (neither updated nor zeroed);
    * an article of the last snapshot takes that snapshot's volume;
    * an article of an earlier snapshot only, or a stored non-zero article
      of the dimension, ends at 0 (inserted or kept, then zeroed);
    * a stored fact of an article the dimension lacks is left alone.

    A snapshot with a volume outside the INT range is skipped entirely, and
    warehouses the target lacks are not replayed.  Two grouped shuffles on
    (warehouse, date) and one on the fact key; no window over a whole warehouse.
    """
    from shelfsync.functions import integer_volume, snapshot_date

    wh = dim_warehouse.select(F.col("xid").alias("warehouse_id"), F.col("id").alias("warehouse"))
    art = dim_article.select(F.col("xid").alias("article_id"), F.col("id").alias("article"))
    vols = snapshots.select(
        "warehouse_id", "snapshot_ts", "article_id", integer_volume("qty").alias("volume")
    ).join(wh, "warehouse_id")
    valid = vols.groupBy("warehouse", "snapshot_ts").agg(
        F.max(F.col("volume").isNull().cast("int")).alias("_bad")
    ).where(F.col("_bad") == 0).drop("_bad")
    valid = valid.withColumn("stock_date", snapshot_date("snapshot_ts", zone))
    last = valid.groupBy("warehouse", "stock_date").agg(F.max("snapshot_ts").alias("_last_ts"))
    resolved = (
        vols.join(valid, ["warehouse", "snapshot_ts"], "left_semi")
        .withColumn("stock_date", snapshot_date("snapshot_ts", zone))
        .join(art, "article_id")
        .join(last, ["warehouse", "stock_date"])
    )
    incoming = resolved.groupBy(*FACT_KEY).agg(
        F.max((F.col("snapshot_ts") == F.col("_last_ts")).cast("int")).alias("_in_last"),
        F.max(F.when(F.col("snapshot_ts") == F.col("_last_ts"), F.col("volume"))).alias("_r"),
    )
    slices = last.select("stock_date", "warehouse")
    in_slice = facts.join(slices, ["stock_date", "warehouse"], "left_semi")
    other = facts.join(slices, ["stock_date", "warehouse"], "left_anti")
    known = dim_article.select(F.col("id").alias("article"), F.lit(1).alias("_known"))
    stored = in_slice.select(*FACT_KEY, F.col("volume").alias("_f"), F.lit(1).alias("_has_f")).join(
        known, "article", "left"
    )
    joined = stored.join(incoming, FACT_KEY, "full_outer")
    has_f = F.col("_has_f").isNotNull()
    volume = (
        F.when(has_f & F.col("_f").isNull(), F.lit(None).cast("int"))
        .when(F.col("_in_last") == 1, F.col("_r"))
        .when(F.col("_in_last") == 0, F.lit(0))
        .when(F.col("_known").isNotNull(), F.lit(0))
        .otherwise(F.col("_f"))
    )
    replayed = joined.select(*FACT_KEY, volume.cast("int").alias("volume"))
    return replayed.unionByName(other.select(*FACT_KEY, "volume"))


def exported_snapshots(snapshots: DataFrame, runs: DataFrame) -> DataFrame:
    """The snapshots that syncs at the times in ``runs`` (``run_ts``) would export.

    Each run takes a warehouse's latest snapshot up to its own time, so of the snapshots that have the
    same next run only the last one counts, and those after the last run none.  The next run is looked
    up among those of the same day, or else is the first of a later day.
    """
    times = snapshots.select("warehouse_id", "snapshot_ts").distinct()
    asked = times.select(F.col("snapshot_ts").alias("ts")).distinct().select("ts", F.lit(None).cast("timestamp").alias("run_ts"), F.lit(True).alias("asked"))
    both = asked.unionByName(runs.select(F.col("run_ts").alias("ts"), "run_ts", F.lit(False).alias("asked"))).withColumn("day", F.to_date("ts"))
    later_today = Window.partitionBy("day").orderBy("ts").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    # One row per calendar day, so a window over all of them is small.
    later_days = Window.orderBy("day").rowsBetween(1, Window.unboundedFollowing)
    days = both.groupBy("day").agg(F.min("run_ts").alias("first")).select("day", F.min("first").over(later_days).alias("later"))
    found = both.withColumn("run_ts", F.min("run_ts").over(later_today)).where("asked").join(days, "day")
    found = found.select(F.col("ts").alias("snapshot_ts"), F.coalesce("run_ts", "later").alias("run_ts")).where("run_ts is not null")
    return times.join(found, "snapshot_ts").groupBy("warehouse_id", "run_ts").agg(F.max("snapshot_ts").alias("snapshot_ts")).drop("run_ts")


def merge_articles(facts: DataFrame, groups: DataFrame, dim_article: DataFrame) -> DataFrame:
    """Facts with those of each group of articles moved to one of them, and how many facts each row holds.

    ``groups`` has ``article_id`` and ``group_id``.  The article with the smallest external id stays.
    Only facts of grouped articles are shuffled.
    """
    rows = dim_article.join(groups, F.col("xid") == F.col("article_id")).select("group_id", "xid", "id")
    stays = rows.groupBy("group_id").agg(F.min(F.struct("xid", "id"))["id"].alias("to"))
    moves = rows.join(stays, "group_id").select(F.col("id").alias("article"), "to")
    volume = F.col("volume").cast("bigint")
    moved = facts.join(moves, "article").groupBy("stock_date", "warehouse", F.col("to").alias("article")).agg(F.sum(volume).alias("volume"), F.count("*").alias("fact_count"))
    rest = facts.join(moves, "article", "left_anti")
    return moved.unionByName(rest.select(*FACT_KEY, volume.alias("volume"), F.lit(1).cast("bigint").alias("fact_count")))


def daily_movement(facts: DataFrame) -> DataFrame:
    """Day-over-day stock movement per warehouse and article.

    Each (warehouse, article, date) of the fact table gets its volume (the sum
    over its rows, null when every row is null), the previous date recorded
    for the same warehouse and article with that date's volume, and the
    change between the two (null when either volume is unknown).

    The facts are shuffled once, on (warehouse, article): that partitioning
    satisfies both the per-date aggregate and the window, so neither adds an
    exchange of its own.  A hot warehouse is spread over its articles, and one
    window group holds at most one row per date.
    """
    days = (
        facts.repartition("warehouse", "article")
        .groupBy("warehouse", "article", "stock_date")
        .agg(
            F.sum(F.col("volume").cast("bigint")).alias("volume"),
            F.count(F.lit(1)).alias("fact_rows"),
        )
    )
    series = Window.partitionBy("warehouse", "article").orderBy(F.col("stock_date").asc_nulls_first())
    return days.select(
        "warehouse",
        "article",
        "stock_date",
        "volume",
        "fact_rows",
        F.lag("stock_date").over(series).alias("previous_date"),
        F.lag("volume").over(series).alias("previous_volume"),
    ).withColumn("change", F.col("volume") - F.col("previous_volume"))
