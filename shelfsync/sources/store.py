"""Writing tables: every run writes the next versions of its tables and publishes them together.

A table is written once, straight to where it stays.  What a run doesn't touch is left where it lies:
the fact table has a folder for each ``stock_date``, of which only changed ones are replaced; logs get
new files; and the stock collection lies in hash buckets of its key, to which small files with the latest
writes are added until a bucket has enough of them to be merged.

One run at a time may write to a folder.  A run that finds that another has published meanwhile fails.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfsync import schemas
from shelfsync.operators.stock import bucket_of, last_listed, upsert
from shelfsync.session import new_run_dir
from shelfsync.sources.published import (RANKED_STOCK, STOCK_ARTICLES, VERSIONS, bucket_parts, elsewhere, file_system, ranked_stock, read_parts,
                                         read_record, stock_articles, write_record)
from shelfsync.sources.tables import has_table, read_table

FACTS = "warehouse_stock"
FACT_DATE = "stock_date"
_FACTS_WITH_ACTION = T.StructType([*schemas.WAREHOUSE_STOCK.fields, T.StructField("action", T.StringType())])
#: Files of one size class that are merged into one of the next, for logs and for buckets of stock.
MERGE = 8
#: Smaller files than with Parquet's default, for little more time.
COMPRESSION = "zstd"


def stage(spark: SparkSession, df: DataFrame, run_dir: str, name: str) -> DataFrame:
    """Write ``df`` under the run's work folder and return it read back from there."""
    path = f"{run_dir}/{name}"
    df.write.mode("overwrite").parquet(path, compression=COMPRESSION)
    return spark.read.parquet(path)

#: Tables that lie in buckets, and what decides the bucket.
BUCKET_KEYS = {"stock": schemas.STOCK_KEY, STOCK_ARTICLES: ["article_id"]}


class Draft:
    """The next state of a folder's tables.  Nothing of it counts before :meth:`publish`.

    Use it as a context manager: if the block fails, the files written so far are removed.
    """

    def __init__(self, spark: SparkSession, root: str, job: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.work = new_run_dir(spark, job)
        self.version = f"version={self.work.rsplit('/', 1)[1]}"
        self.record = read_record(spark, root)
        self.tables = dict(self.record["tables"])
        self.streams, self.buckets = dict(self.record["streams"]), self.record["buckets"]
        self.made: list[str] = []

    def __enter__(self) -> Draft:
        return self

    def __exit__(self, failure, *_) -> None:
        # If the record has moved on, this draft may be in force although publishing it failed.
        if failure and read_record(self.spark, self.root)["number"] == self.record["number"]:
            for path in self.made:
                fs, at = file_system(self.spark, path)
                fs.delete(at, True)

    def stage(self, name: str, df: DataFrame) -> DataFrame:
        """An intermediate result, written once for all steps that read it."""
        return stage(self.spark, df, self.work, name)

    def _write(self, name: str, df: DataFrame, by: str | None = None, suffix: str = "") -> list[str]:
        """Write files of table ``name``; returns their folder, or one for each value of ``by``."""
        part = self.version + suffix
        path = f"{self.root}/{VERSIONS}/{name}/{part}"
        self.made.append(path)
        writer = df.write.partitionBy(by) if by else df.write
        writer.parquet(path, compression=COMPRESSION)
        if not by:
            return [part]
        fs, at = file_system(self.spark, path)
        return sorted(f"{part}/{f.getPath().getName()}" for f in fs.listStatus(at) if f.isDirectory())

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Replace table ``name``; returns what was written, with columns that later reads leave out."""
        self.tables[name] = self._write(name, df)
        return self.spark.read.parquet(self.made[-1])

    def append(self, name: str, df: DataFrame, after: str | None = None) -> DataFrame:
        """Add rows to table ``name``, and merge small files so that their number grows with the logarithm of appends.

        A table that this folder lacks can continue the files at ``after``, which stay where they are.
        """
        parts = list(self.tables.get(name, [elsewhere(self.spark, after)] if after else []))
        if not parts and has_table(self.spark, self.root, name):
            parts = [f"/{name}.parquet"]
        new = self._write(name, df, suffix="-0")
        added = self.spark.read.parquet(self.made[-1])
        if added.isEmpty() and parts:
            return added
        parts += new
        level = 0
        while len(parts) > MERGE and all(p.endswith(f"-{level}") for p in parts[-MERGE:]):
            merged = self.spark.read.option("mergeSchema", True).parquet(*(f"{self.root}/{VERSIONS}/{name}/{p}" for p in parts[-MERGE:]))
            level += 1
            parts[-MERGE:] = self._write(name, merged, suffix=f"-{level}")
        self.tables[name] = parts
        return added

    def replace(self, name: str, df: DataFrame, by: str) -> None:
        """Replace the parts of table ``name`` that have a value of ``by`` in ``df``, and leave the others."""
        new = self._write(name, df, by)
        values = {p.rsplit("/", 1)[1] for p in new}
        self.tables[name] = [p for p in self.tables.get(name, []) if p.rsplit("/", 1)[1] not in values] + new

    def write_facts(self, touched: DataFrame, rest: DataFrame) -> DataFrame:
        """Replace the dates of the fact table that hold a change; returns all touched ones, with ``action``.

        ``touched`` has every fact of its dates, ``rest`` those of all others.  The latter are only
        written if this folder has no published facts yet.
        """
        new = self._write(FACTS, touched, FACT_DATE)
        written = self.spark.read.schema(_FACTS_WITH_ACTION).parquet(self.made[-1])
        if FACTS in self.tables:
            changed = written.where(F.col("action") != "unchanged").select(F.col(FACT_DATE).cast("string")).distinct().collect()
            changed = {f"{FACT_DATE}={r[0] or '__HIVE_DEFAULT_PARTITION__'}" for r in changed}
            new = [p for p in new if p.rsplit("/", 1)[1] in changed]
            self.tables[FACTS] = [p for p in self.tables[FACTS] if p.rsplit("/", 1)[1] not in changed] + new
        else:
            self.tables[FACTS] = new + self._write(FACTS, rest.hint("rebalance", FACT_DATE), FACT_DATE, suffix="-rest")
        return written

    def _in_buckets(self, name: str, rows: DataFrame, suffix: str = "") -> list[str]:
        bucket = bucket_of(BUCKET_KEYS[name], self.buckets)
        return self._write(name, rows.withColumn("bucket", bucket).hint("rebalance", "bucket"), "bucket", suffix)

    def write_stock(self, *writes: DataFrame) -> DataFrame:
        """Replace the stock collection by the winners of ranked writes, and its summary by article."""
        self.buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        self.tables["stock"] = self._write("stock", upsert(*writes, keep_rank=True, buckets=self.buckets), "bucket")
        written = read_parts(self.spark, self.root, "stock", self.tables["stock"], RANKED_STOCK).select(*schemas.STOCK.fieldNames())
        self.tables[STOCK_ARTICLES] = self._write(STOCK_ARTICLES, last_listed(written, self.buckets), "bucket")
        return written

    def add_stock(self, writes: DataFrame) -> None:
        """Add ranked writes to the buckets of their keys; buckets with many added files are merged.

        Writes that are many beside the collection are merged into it at once, or every read would have to do so.
        """
        stored = read_parts(self.spark, self.root, "stock", self.tables["stock"], RANKED_STOCK)
        if writes.count() * MERGE > stored.count():
            self.write_stock(stored, writes)
            return
        for name, rows, read in (("stock", writes, ranked_stock), (STOCK_ARTICLES, last_listed(writes), stock_articles)):
            buckets = bucket_parts(self.tables[name] + self._in_buckets(name, rows))
            full = [part for parts in buckets.values() if len(parts) > MERGE for part in parts]
            if full:
                buckets |= bucket_parts(self._in_buckets(name, read(self.spark, self.root, full), suffix="-merged"))
            self.tables[name] = [p for parts in buckets.values() for p in parts]

    def listing(self, articles: DataFrame) -> DataFrame | None:
        """When warehouses last listed the given articles (``id``), or None if this folder has no such summary.

        Only the buckets of these articles are read, not the stock collection.
        """
        if STOCK_ARTICLES not in self.tables:
            return None
        asked = articles.select(bucket_of(["id"], self.buckets).alias("bucket")).distinct().collect()
        asked = {f"bucket={r['bucket']}" for r in asked}
        found = stock_articles(self.spark, self.root, [p for p in self.tables[STOCK_ARTICLES] if p.rsplit("/", 1)[1] in asked])
        return found.join(articles.select(F.col("id").alias("article_id")), "article_id", "left_semi")

    def publish(self) -> None:
        """Put all tables of this draft in force at once."""
        if read_record(self.spark, self.root)["number"] != self.record["number"]:
            raise RuntimeError(f"another run has published to {self.root} meanwhile")
        write_record(self.spark, self.root, {"number": self.record["number"], "tables": self.tables, "buckets": self.buckets, "streams": self.streams})


class Retired:
    """Removes files that a long-running job wrote itself and has replaced since.

    They stay for ``keep_s`` seconds after they were replaced, so that reads under way can end.
    """

    def __init__(self, keep_s: float = 3600):
        self.keep_s, self.made, self.since = keep_s, set(), {}

    def sweep(self, draft: Draft) -> None:
        """Call it after ``draft`` was published."""
        self.made |= set(draft.made)
        used = {f"{draft.root}/{VERSIONS}/{name}/{part.split('/')[0]}" for name, parts in draft.tables.items() for part in parts}
        now = time.monotonic()
        self.since = {path: self.since.get(path, now) for path in self.made - used}
        for path in [p for p, since in self.since.items() if now - since >= self.keep_s]:
            fs, at = file_system(draft.spark, path)
            fs.delete(at, True)
            self.made.discard(path)


def unused_files(spark: SparkSession, root: str) -> list[str]:
    """Folders of versions that no table of ``root`` uses any more, for a clean-up job to remove.

    A run that is under way, or a reader that started before the last publish, may still need them.
    """
    tables = read_record(spark, root)["tables"]
    fs, at = file_system(spark, f"{root.rstrip('/')}/{VERSIONS}")
    if not fs.exists(at):
        return []
    used = {f"{name}/{part.split('/')[0]}" for name, parts in tables.items() for part in parts}
    found = [f.getPath() for table in fs.listStatus(at) if table.isDirectory() for f in fs.listStatus(table.getPath())]
    return sorted(p.toString() for p in found if f"{p.getParent().getName()}/{p.getName()}" not in used)


def adopt_facts(spark: SparkSession, facts: DataFrame, root: str) -> DataFrame:
    """Publish a whole fact table under ``root``, with a folder for each date."""
    with Draft(spark, root, "adopt-facts") as out:
        out.tables.pop(FACTS, None)
        out.write_facts(facts.where(F.lit(False)).withColumn("action", F.lit("")), facts.select(*schemas.WAREHOUSE_STOCK.fieldNames()))
        out.publish()
    return read_table(spark, root, FACTS)
