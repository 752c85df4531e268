"""Scan of the source collections and target tables.

A table named ``t`` lives at ``<root>/t.parquet`` (a Parquet file or folder), or in files that a job
published there (see :mod:`shelfsync.sources.published`).
Every read applies the declared schema from :mod:`shelfsync.schemas`: a
declared column missing from the files reads as null, and a stored column
that is not declared is not returned.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfsync import schemas
from shelfsync.operators.stock import ranked_stored
from shelfsync.sources.published import RANKED_STOCK, read_parts, read_published, read_record

ENTITIES = ("stock", "article", "warehouse", "checkpoints")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet", record: dict | None = None,
               schema: StructType | None = None) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema, or another one.

    ``record`` says which files are published there; by default, what it says now.
    """
    schema = schema or schemas.TABLES[name]
    record = record or read_record(spark, root)
    if name in record["tables"]:
        return read_published(spark, root, record, name, schema)
    df = spark.read.schema(schema).format(fmt).load(table_path(root, name))
    # Partition columns of a partitioned table come last; restore the declared order.
    return df.select(*schema.fieldNames())


def has_table(spark: SparkSession, root: str, name: str, record: dict | None = None) -> bool:
    """Whether ``root`` holds table ``name``.  A table that can't be read is an error, not a missing one."""
    try:
        read_table(spark, root, name, record=record)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def entity_scan(spark: SparkSession, root: str, entity: str = "stock") -> DataFrame:
    """Read one source collection: stock, article, warehouse or checkpoints."""
    if entity not in ENTITIES:
        raise ValueError(f"unknown entity {entity!r}; expected one of {ENTITIES}")
    return read_table(spark, root, entity)


@dataclass
class Tables:
    """Lazy handles on every table of one inventory, all as they were published when this was made.

    With several folders, a table is read from the first folder that holds
    it: a sync writes the tables it changes into its own folder and reads the
    rest from where they were.
    """

    spark: SparkSession
    roots: tuple[str, ...]
    records: list[dict] = field(init=False)

    def __post_init__(self) -> None:
        self.records = [read_record(self.spark, root) for root in self.roots]

    def root_of(self, name: str) -> int:
        """The place in ``roots`` of the folder that ``name`` is read from."""
        found = (i for i, root in enumerate(self.roots[:-1]) if has_table(self.spark, root, name, self.records[i]))
        return next(found, len(self.roots) - 1)

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        at = self.root_of(name)
        return read_table(self.spark, self.roots[at], name, record=self.records[at], schema=schema)

    def ranked_stock(self) -> DataFrame:
        """The stock collection as candidates for an upsert, with their ranks where they were kept.

        Writes that were added to it since are candidates of their own.
        """
        at = self.root_of("stock")
        kept = self.records[at]["tables"].get("stock")
        return read_parts(self.spark, self.roots[at], "stock", kept, RANKED_STOCK) if kept else ranked_stored(self.stock)

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return self.read(name)
        raise AttributeError(name)


def load(spark: SparkSession, root: str, *fallbacks: str) -> Tables:
    return Tables(spark, (root, *fallbacks))
