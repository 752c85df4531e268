"""Which files make up the published tables of a folder.

Jobs never change a table's files.  They write new ones under ``versions`` and then publish them all at
once by writing one small record that names the files of every table.  So readers see all tables as one
run left them, and a run that fails leaves them as they were.

There are two copies of the record, each with a number; a publish overwrites the older copy, and readers
take the newer one that is whole.  A crash while writing therefore leaves the record before it in force.
Tables that the record doesn't name are plain Parquet files or folders beside ``versions``.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shelfsync import schemas
from shelfsync.operators import stock as st

VERSIONS = "versions"
RANKED_STOCK = T.StructType([*schemas.STOCK.fields, T.StructField("_src", T.IntegerType()), T.StructField("_o1", T.LongType()),
                             T.StructField("_o2", T.LongType()), T.StructField("_o3", T.StringType())])

#: Summary of the stock collection, in buckets of the article, and its columns.
STOCK_ARTICLES = "stock_articles"
LISTED = T.StructType([schemas.STOCK[c] for c in ("article_id", "warehouse_id", "snapshot_ts")])


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path for it."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), at


def _copies(root: str) -> list[str]:
    return [f"{root.rstrip('/')}/{VERSIONS}/published-{i}.json" for i in (0, 1)]


def _read(spark: SparkSession, path: str) -> dict | None:
    """A copy of the record, or None if there is none or it was left unfinished."""
    fs, at = file_system(spark, path)
    if not fs.exists(at):
        return None
    stream = fs.open(at)
    try:
        return json.loads(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    except json.JSONDecodeError:
        return None
    except Py4JJavaError as e:
        if "ChecksumException" not in e.java_exception.getClass().getName():
            raise
        return None
    finally:
        stream.close()


def read_record(spark: SparkSession, root: str) -> dict:
    """``number`` of publishes, ``tables`` with their files, ``buckets`` of stock, and ``streams`` with their last micro-batches."""
    found = [r for r in (_read(spark, path) for path in _copies(root)) if r]
    return max(found, key=lambda r: r["number"], default={"number": 0, "tables": {}, "buckets": 0, "streams": {}})


def write_record(spark: SparkSession, root: str, record: dict) -> None:
    """Put ``record`` in force, with the next number."""
    number = record["number"] + 1
    fs, at = file_system(spark, _copies(root)[number % 2])
    stream = fs.create(at, True)
    stream.write(bytearray(json.dumps({**record, "number": number}).encode()))
    stream.close()


def elsewhere(spark: SparkSession, path: str) -> str:
    """The part that stands for provided files in another folder."""
    fs, at = file_system(spark, path)
    return f"@{at.makeQualified(fs.getUri(), fs.getWorkingDirectory()).toString()}"


def read_parts(spark: SparkSession, root: str, name: str, parts: list[str], schema: T.StructType) -> DataFrame:
    """Rows of the given files of table ``name``; a part starting with / lies beside ``versions``, one with @ in another folder."""
    root = root.rstrip("/")
    base = f"{root}/{VERSIONS}/{name}"
    versions = [p for p in parts if p[0] not in "/@"]
    plain = [f"{root}{p}" if p[0] == "/" else p[1:] for p in parts if p[0] in "/@"]
    found = [spark.read.schema(schema).parquet(*plain)] if plain else []
    if versions:
        found.append(spark.read.schema(schema).option("basePath", base).parquet(*(f"{base}/{p}" for p in versions)))
    if not found:
        return spark.createDataFrame([], schema)
    rows = [df.select(*schema.fieldNames()) for df in found]
    return rows[0] if len(rows) == 1 else rows[0].unionByName(rows[1])


def bucket_parts(parts: list[str]) -> dict[str, list[str]]:
    """Parts of the stock collection by bucket, older ones first."""
    out = defaultdict(list)
    for part in parts:
        out[part.rsplit("/", 1)[1]].append(part)
    return out


def _merged(spark: SparkSession, root: str, name: str, parts: list[str], schema: T.StructType, merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Rows of a table in buckets.  Only buckets to which writes were added since their last merge are merged here."""
    buckets = bucket_parts(parts).values()
    whole = read_parts(spark, root, name, [p for b in buckets if len(b) == 1 for p in b], schema)
    added = [p for b in buckets if len(b) > 1 for p in b]
    return whole.unionByName(merge(read_parts(spark, root, name, added, schema))) if added else whole


def ranked_stock(spark: SparkSession, root: str, parts: list[str]) -> DataFrame:
    """The stock collection with the rank of each row's winning write."""
    return _merged(spark, root, "stock", parts, RANKED_STOCK, lambda rows: st.upsert(rows, keep_rank=True))


def stock_articles(spark: SparkSession, root: str, parts: list[str]) -> DataFrame:
    """When each warehouse last listed each article: one row for both, without batches and quantities."""
    return _merged(spark, root, STOCK_ARTICLES, parts, LISTED, st.last_listed)


def read_published(spark: SparkSession, root: str, record: dict, name: str, schema: T.StructType) -> DataFrame:
    """Table ``name`` as ``record`` has it, in the columns of ``schema``."""
    parts = record["tables"][name]
    if name == "stock":
        return ranked_stock(spark, root, parts).select(*schema.fieldNames())
    return read_parts(spark, root, name, parts, schema)
