"""Change feed: subscribe and select sync triggers.

The feed is a table of change records (``changes``) read as a stream under
its declared schema.  A change record may be delivered more than once; rows
sharing an ``event_id`` are one event.  Exact de-duplication keeps one state
entry per event id in the state store (use the RocksDB provider for large
feeds); with ``redelivery_horizon`` the state only spans that much arrival
time, for feeds whose redeliveries are known to arrive within it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsync import schemas
from shelfsync.sources.tables import table_path

SUBSCRIBED = ("Stock", "Article", "Processing")
ALWAYS_TRIGGER = ("Stock", "Article")
CHECKPOINT_COLLECTION = "Processing"
DELETE = "delete"

FEED_COLUMNS = [f.name for f in schemas.CHANGES.fields]
TRIGGER_COLUMNS = ["event_id", "watcher", "collection", "operation_type", "event_ts"]


def stream_path(root: str, name: str) -> str:
    """A path that a file stream source accepts for table ``name``.

    The stream source needs a folder or a glob; the bracket makes the table
    path a glob that matches both a single Parquet file and a folder of files.
    """
    path = table_path(root, name)
    return f"{path[:-1]}[{path[-1]}]"


def read_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` under ``root`` as a stream under its declared schema."""
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(root, name))


def distinct_events(changes: DataFrame, redelivery_horizon: str | None = None) -> DataFrame:
    """One row per event id, whatever the redelivery."""
    if redelivery_horizon is None:
        return changes.dropDuplicates(["event_id"])
    return changes.withWatermark("arrived_at", redelivery_horizon).dropDuplicatesWithinWatermark(["event_id"])


def change_feed(changes: DataFrame, redelivery_horizon: str | None = None) -> DataFrame:
    """Events of the subscribed collections (stock, article, checkpoints), each once."""
    subscribed = changes.where(F.col("collection").isin(*SUBSCRIBED))
    return distinct_events(subscribed, redelivery_horizon).select(*FEED_COLUMNS)


def is_trigger() -> F.Column:
    """Any stock or article change, and checkpoint deletions."""
    return F.col("collection").isin(*ALWAYS_TRIGGER) | (
        (F.col("collection") == CHECKPOINT_COLLECTION) & (F.col("operation_type") == DELETE)
    )


def sync_triggers(changes: DataFrame, redelivery_horizon: str | None = None) -> DataFrame:
    """Events that should start a sync, each once."""
    return distinct_events(changes.where(is_trigger()), redelivery_horizon).select(*TRIGGER_COLUMNS)
