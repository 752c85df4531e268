"""Session settings and the shared working folder.

The sync relies on adaptive execution for two things: turning a join into a
broadcast only once the runtime size of a side is known to be small, and
splitting the partitions of a hot warehouse or article in skewed joins.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Stream de-duplication keeps one entry per request or event id; RocksDB
    # keeps that state on local disk instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "shelfsync", **conf) -> SparkSession:
    """Create or get a session with the recommended settings.

    On a cluster, leave ``master`` unset and size ``spark.sql.shuffle.partitions``
    (or ``spark.sql.adaptive.coalescePartitions.initialPartitionNum``) so that
    one shuffle partition holds a few hundred megabytes.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is ``spark.checkpoint.dir`` when the session names one.  Only a local
    session without that setting gets a fresh folder of its own; a cluster
    session without it is an error, because a machine-local folder would not
    survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = (spark.conf.get("spark.checkpoint.dir", None)
            or sc.getConf().get("spark.checkpoint.dir", None)
            or sc.getCheckpointDir())
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="shelfsync-")
    sc.setCheckpointDir(root)
    return root


def checkpointer(spark: SparkSession):
    """A ``materialize(name, df)`` hook that checkpoints to the shared folder.

    Intermediates that several branches of one plan read (the pending jobs,
    their staged totals, the next warehouse dimension) are computed once and
    read back, instead of being recomputed by every branch.
    """
    work_root(spark)

    def materialize(_name: str, df):
        return df.checkpoint(eager=True)

    return materialize


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder that belongs to one run of one job, under :func:`work_root`."""
    return f"{work_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"
