"""Relational export: bulk-write the dimensions and daily facts to a SQL database and read them back.

The sync keeps its tables as Parquet; some consumers read the star schema
from a relational database instead.  These helpers copy the target tables
over JDBC with Spark's own data source, which writes each partition in its
own task and connection, in batches of ``batchsize`` rows.  Strings are
declared as ``VARCHAR`` so that databases without a ``TEXT`` type accept
the table definitions.

Nothing here starts a database: ``url`` must name one the executors can
reach, and its JDBC driver must be on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfsync import schemas

EXPORTED = ("dim_article", "dim_warehouse", "warehouse_stock")


def _column_types(name: str, varchar: int) -> str:
    return ", ".join(
        f"{f.name} VARCHAR({varchar})" for f in schemas.TABLES[name].fields if f.dataType.typeName() == "string"
    )


def write_table(
    df: DataFrame,
    url: str,
    name: str,
    properties: dict[str, str] | None = None,
    mode: str = "overwrite",
    batch_size: int = 10_000,
    partitions: int | None = None,
    varchar: int = 1024,
) -> None:
    """Bulk-insert ``df`` into table ``name``; ``partitions`` caps concurrent connections."""
    out = df.select(*schemas.TABLES[name].fieldNames()) if name in schemas.TABLES else df
    if partitions:
        out = out.coalesce(partitions)
    writer = out.write.mode(mode).option("batchsize", batch_size)
    types = _column_types(name, varchar) if name in schemas.TABLES else ""
    if types:
        writer = writer.option("createTableColumnTypes", types)
    writer.jdbc(url, name, properties=properties or {})


def read_table(
    spark: SparkSession,
    url: str,
    name: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Read table ``name``; with a numeric ``partition_column`` the read is split into ranges."""
    props = properties or {}
    if partition_column:
        return spark.read.jdbc(url, name, column=partition_column, lowerBound=lower, upperBound=upper,
                               numPartitions=partitions, properties=props)
    return spark.read.jdbc(url, name, properties=props)


def export_star(tables: dict[str, DataFrame], url: str, properties: dict[str, str] | None = None) -> None:
    """Write the article and warehouse dimensions, then the daily facts."""
    for name in EXPORTED:
        write_table(tables[name], url, name, properties)
