"""Source entity operations: upsert, intake of uploads, filter, delete, barcode lookup and duplicates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsync.operators.components import connected_components


def upsert(table: DataFrame, incoming: DataFrame, now: dt.datetime, key: str = "id") -> DataFrame:
    """Upsert ``incoming`` rows by ``key``.

    Incoming rows replace stored ones.  Where the table has ``cts`` and
    ``ts``, a stored creation time is kept (an incoming row new to the table
    keeps its own or gets ``now``), and ``ts`` becomes ``now``.  Stored rows
    not in ``incoming`` stay as they are.  Of several incoming rows with one
    key, the greatest counts, compared column by column.
    """
    columns = table.columns
    one = incoming.groupBy(key).agg(F.max(F.struct(*columns)).alias("row")).select("row.*")
    inc = one.select(*[F.col(c).alias(f"n_{c}") for c in columns], F.lit(True).alias("_new"))
    old = table.select(*columns, F.lit(True).alias("_old"))
    joined = old.join(inc, old[key] == inc[f"n_{key}"], "full_outer")
    is_new = F.col("_new").isNotNull()
    out = []
    for c in columns:
        if c == key:
            out.append(F.coalesce(F.col(f"n_{c}"), F.col(c)).alias(c))
        elif c == "cts":
            created = F.coalesce(F.col("cts"), F.col("n_cts"), F.lit(now).cast("timestamp"))
            out.append(F.when(is_new, created).otherwise(F.col("cts")).alias(c))
        elif c == "ts":
            out.append(F.when(is_new, F.lit(now).cast("timestamp")).otherwise(F.col("ts")).alias(c))
        else:
            out.append(F.when(is_new, F.col(f"n_{c}")).otherwise(F.col(c)).alias(c))
    action = F.when(F.col("_old").isNull(), F.lit("insert")).when(is_new, F.lit("update")).otherwise(F.lit("unchanged"))
    return joined.select(*out, action.alias("action"))


def article_intake(article: DataFrame, submissions: DataFrame) -> DataFrame:
    """The next article collection after uploaded articles, with each row's action.

    Of an article's uploads, the one with the highest ``seq`` gives all its fields, nulls included.
    A known article keeps its creation time; a new one was created when its first upload was
    received.  The write time becomes the latest of all, so it never goes back and applying the same
    uploads again changes nothing.
    """
    fields = ["name", "code", "barcodes", "piece_volume", "package_rel"]
    uploads = submissions.groupBy("id").agg(
        F.max_by(F.struct(*fields), "seq").alias("_row"),
        F.min_by("received_at", "seq").alias("_first"),
        F.max("received_at").alias("_last"),
    )
    joined = article.withColumn("_old", F.lit(True)).join(uploads, "id", "full_outer")
    known, sent = F.col("_old").isNotNull(), F.col("_last").isNotNull()
    return joined.select(
        "id",
        *(F.when(sent, F.col(f"_row.{c}")).otherwise(F.col(c)).alias(c) for c in fields),
        F.when(known, F.col("cts")).otherwise(F.col("_first")).alias("cts"),
        F.greatest("ts", "_last").alias("ts"),
        F.when(~known, F.lit("insert")).when(sent, F.lit("update")).otherwise(F.lit("unchanged")).alias("action"),
    )


def filter_equals(table: DataFrame, equals: dict | None = None) -> DataFrame:
    """Rows whose named columns equal the given values; None matches only null."""
    cond = F.lit(True)
    for column, value in (equals or {}).items():
        if column not in table.columns:
            raise ValueError(f"unknown column {column!r}")
        cond = cond & F.col(column).eqNullSafe(F.lit(value))
    return table.where(cond)


def delete_ids(table: DataFrame, ids: DataFrame, key: str = "id") -> DataFrame:
    """The table without rows whose key is in ``ids`` (a one-column DataFrame)."""
    keys = ids.select(F.col(ids.columns[0]).alias(key)).where(F.col(key).isNotNull()).distinct()
    return table.join(keys, key, "left_anti")


def delete_id_list(table: DataFrame, ids: list[str], key: str = "id") -> DataFrame:
    """:func:`delete_ids` for a short list given as values."""
    if not ids:
        return table
    return table.where(~F.col(key).isin(list(set(ids))) | F.col(key).isNull())


def barcode_lookup(article: DataFrame) -> DataFrame:
    """One row per distinct (barcode, article_id) from the articles' barcode lists."""
    exploded = article.select(F.explode(F.array_distinct("barcodes")).alias("barcode"), F.col("id").alias("article_id"))
    return exploded.where(F.col("barcode").isNotNull()).distinct()


def find_barcodes(article: DataFrame, barcodes: DataFrame) -> DataFrame:
    """Articles holding any of the given barcodes (a one-column DataFrame)."""
    wanted = barcodes.select(F.col(barcodes.columns[0]).alias("barcode")).distinct()
    return barcode_lookup(article).join(wanted, "barcode", "left_semi")


def duplicate_articles(article: DataFrame, submissions: DataFrame) -> DataFrame:
    """Groups of articles that share barcodes, directly or through other articles.

    An article's barcodes are those of its last upload, or the stored ones if it has none.  Each
    carrier of a barcode is linked to the barcode's smallest carrier alone, so a barcode that very
    many articles carry gives as many links as carriers, not all their pairs.
    """
    uploads = submissions.groupBy("id").agg(F.max_by("barcodes", "seq").alias("barcodes"))
    stored = article.select("id", "barcodes").join(uploads, "id", "left_anti")
    carriers = barcode_lookup(stored.unionByName(uploads)).where("barcode <> ''")
    shared = carriers.groupBy("barcode").agg(F.min("article_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    links = carriers.join(shared, "barcode").groupBy("article_id", "first").agg(F.count(F.lit(1)).alias("n"))
    roots = connected_components(links.select(F.col("article_id").alias("a"), F.col("first").alias("b")))
    members = links.groupBy("article_id").agg(F.sum("n").alias("shared_barcodes"))
    members = members.join(roots, F.col("article_id") == F.col("node"), "left")
    members = members.select("article_id", F.coalesce("root", "article_id").alias("group_id"), "shared_barcodes")
    sizes = members.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return members.join(sizes, "group_id").select("article_id", "group_id", "group_size", "shared_barcodes")
