"""The tree of shared beginnings of conversations, and what storing each beginning once would save."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfsync.llm.trees import subtree_sums
from shelfsync.session import work_root

_EMPTY = hashlib.sha256(b"").hexdigest()
_DIGESTS = pa.schema({"id": pa.struct({"a1": pa.int64(), "b1": pa.int64()}), "ends_sha256": pa.string()})


def _beginnings(turns: DataFrame) -> DataFrame:
    """Each turn with its depth, a 128-bit key of all turns up to it, and the key up to the one before.

    Turns are dealt out in ranges, each is summed up on its own and then starts from what the ranges
    before it hold, so a conversation of any length is spread over many tasks.
    """
    text = [F.coalesce(c, F.lit("")) for c in ("role", "text")]
    rows = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.xxhash64(F.lit(1), *text).alias("a"), F.xxhash64(F.lit(2), *reversed(text)).alias("b"),
        F.octet_length(text[1]).cast("bigint").alias("size"))
    order = ["turn", "a", "b"]
    rows = rows.repartitionByRange("conv_id", *order).withColumn("part", F.spark_partition_id()).checkpoint()
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    held = rows.groupBy("part", "conv_id").agg(F.count("*").alias("n"))
    held = held.select("part", "conv_id", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("part", "conv_id").orderBy(*order)
    depth = (F.col("before") + F.row_number().over(inside)).cast("bigint")
    rows = rows.join(held, ["part", "conv_id"]).withColumn("depth", depth)
    rows = rows.select("part", "conv_id", "depth", "size", *(F.xxhash64(x, "depth").alias(x) for x in "ab")).checkpoint()

    held = rows.groupBy("part", "conv_id").agg(*(F.bit_xor(x).alias(x) for x in "ab"))
    held = held.select("part", "conv_id", *(F.coalesce(F.bit_xor(x).over(earlier), F.lit(0)).alias(f"{x}0") for x in "ab"))
    so_far = Window.partitionBy("part", "conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    keys = [F.bit_xor(x).over(so_far).bitwiseXOR(F.col(f"{x}0")).alias(x + "1") for x in "ab"]
    rows = rows.join(held, ["part", "conv_id"]).select("conv_id", "depth", "size", "a", "b", *keys)
    return rows.select("conv_id", "depth", "size", F.struct("a1", "b1").alias("id"),
                       F.struct(*(F.col(x).bitwiseXOR(F.col(x + "1")).alias(x + "1") for x in "ab")).alias("parent"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each id's pieces, which come one after the other."""
    last, state = None, None
    for batch in batches:
        done = []
        for key, piece in zip(batch.column("id").to_pylist(), batch.column("piece").to_pylist()):
            if key == last:
                state.update(b"," + piece.encode())
                continue
            if state is not None:
                done.append({"id": last, "ends_sha256": state.hexdigest()})
            last, state = key, hashlib.sha256(piece.encode())
        yield pa.RecordBatch.from_pylist(done, _DIGESTS)
    if state is not None:
        yield pa.RecordBatch.from_pylist([{"id": last, "ends_sha256": state.hexdigest()}], _DIGESTS)


def _ends(last: DataFrame) -> DataFrame:
    """Per node, a digest of the conversations that end there; ids are joined range by range."""
    parts = last.repartitionByRange("id", "conv_id").withColumn("part", F.spark_partition_id())
    pieces = parts.groupBy("part", "id").agg(
        F.min("conv_id").alias("first"), F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("piece"))
    ordered = pieces.repartition("id").sortWithinPartitions("id", "first").select("id", "piece")
    return ordered.mapInArrow(_digests, "id struct<a1: bigint, b1: bigint>, ends_sha256 string")


def prefix_tree(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each distinct beginning of a conversation, the empty one included.

    ``turns`` has ``conv_id`` (bigint), ``turn``, ``role`` and ``text``; ``conversations`` has every
    ``conv_id`` once, also of those without turns.  Turns are ordered by ``turn``, null first, and at
    equal numbers in a fixed order; repeated rows are turns of their own.  A null role or text counts
    as the empty one.  Rows without a ``conv_id`` belong to no conversation and are left out.  Without
    conversations there is no row.  More columns are ignored.

    Returns ``conv_id``, the smallest conversation that begins so; ``depth``, the number of turns;
    ``parent_conv_id`` of the beginning one turn shorter; ``n_convs``; ``n_children``; ``n_leaves`` and
    ``saved_bytes`` of the subtree, the latter being the text that all but one conversation could
    leave out; and ``ends_sha256`` of the conversations that end there.
    """
    work_root(turns.sparkSession)
    top = F.struct(F.lit(0).cast("bigint").alias("a1"), F.lit(0).cast("bigint").alias("b1"))
    steps = _beginnings(turns).checkpoint()
    every = conversations.where("conv_id is not null").select("conv_id").distinct()
    last = steps.groupBy("conv_id").agg(F.max_by("id", "depth").alias("id"))
    last = every.join(last, "conv_id", "left").select("conv_id", F.coalesce("id", top).alias("id"))

    root = every.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    root = root.select(top.alias("id"), F.lit(None).cast("struct<a1: bigint, b1: bigint>").alias("parent"), F.lit(0).cast("bigint").alias("depth"), "conv_id", "n_convs", F.lit(0).cast("bigint").alias("size"))
    nodes = steps.groupBy("id", "parent", "depth").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("size").alias("size"))
    nodes = nodes.select(root.columns).unionByName(root).checkpoint()

    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("id")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "id", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("bigint"))).checkpoint()
    own = nodes.select("id", "parent", (F.col("n_children") == 0).cast("bigint").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("size")).alias("saved_bytes"))
    above = nodes.where("n_children > 0").select(F.col("id").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    out = nodes.join(subtree_sums(own, ["n_leaves", "saved_bytes"]), "id").join(_ends(last), "id", "left").join(above, "parent", "left")
    return out.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", F.coalesce("ends_sha256", F.lit(_EMPTY)).alias("ends_sha256"))
