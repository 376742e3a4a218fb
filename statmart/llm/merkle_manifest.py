"""A Merkle manifest of a dataset: one digest for all of it, and a short proof for every record.

Every record is a leaf of its group's tree, and the groups' roots are the
leaves of one more tree. Nodes of a level are hashed in runs of three until one
is left. Digests are lowercase hex SHA-256, taken of the inputs' hex texts.

Trees are built by many builders side by side. A builder takes an aligned block
of consecutive leaves and appends each node to its log as soon as the node is
complete, so children stand before their parent: the log is in postorder. The
last node of every block is a leaf for the builders of the next tier. Sizes of
subtrees give any node's place in a log in closed form, so a record's siblings
are read from the logs without searching.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statmart.llm import worker_cache
from statmart.llm.shared import read_table, stage

RUN = 3
#: A builder's block has RUN ** BLOCK_LEVELS leaves at most.
BLOCK_LEVELS = 6
STEPS = "array<struct<place:int,siblings:string>>"


def hashed(parts: list[bytes]) -> bytes:
    return hashlib.sha256("".join(part.hex() for part in parts).encode()).digest()


def build_log(leaves: list[bytes], height: int) -> list[bytes]:
    """All nodes over ``leaves`` up to level ``height``, in the order in which they are completed."""
    log: list[bytes] = []
    runs: list[list[bytes]] = [[] for _ in range(height + 1)]

    def add(level: int, node: bytes) -> None:
        log.append(node)
        runs[level].append(node)
        if len(runs[level]) == RUN and level < height:
            close(level)

    def close(level: int) -> None:
        run, runs[level] = runs[level], []
        add(level + 1, hashed(run))

    for leaf in leaves:
        add(0, leaf)
    for level in range(height):
        if runs[level]:
            close(level)
    return log


def log_places(level: int, nodes: np.ndarray, n_leaves: int, height: int) -> np.ndarray:
    """Places of ``nodes`` of a level in the log.

    Before a node stand all lower nodes that begin no later than it ends, and the
    nodes of its own and higher levels that lie left of it and its ancestors.
    """
    ends = np.minimum((nodes + 1) * RUN ** level, n_leaves)
    lower = sum(-(-ends // RUN ** below) for below in range(level))
    return lower + sum(nodes // RUN ** up for up in range(height - level + 1))


def height_of(n_leaves: int, block: int, levels: int) -> int:
    """Levels above the leaves that a builder hashes: all of them, unless its block is the tree's only one."""
    height = 0
    while height < levels and (block > 0 or RUN ** height < n_leaves):
        height += 1
    return height


def build_blocks(batches: Iterator[pa.RecordBatch], levels: int) -> Iterator[pa.RecordBatch]:
    """(tree, block, leaves, payloads) to (tree, block, n_leaves, log, payloads)."""
    worker_cache.drop()
    for batch in batches:
        blocks, leaves = batch.column("block").to_pylist(), batch.column("leaves")
        logs = [b"".join(build_log(leaves[i].as_py(), height_of(len(leaves[i]), block, levels)))
                for i, block in enumerate(blocks)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("tree"), batch.column("block"), pa.array([len(x) for x in leaves], pa.int32()),
             pa.array(logs, pa.binary()), batch.column("payloads")], ["tree", "block", "n_leaves", "log", "payloads"])


def proof_steps(log: bytes, n_leaves: int, height: int) -> tuple[list[tuple[int, str]], np.ndarray]:
    """The distinct steps of a block's proofs, and which of them each leaf takes (leaf x level).

    A step holds the siblings' digests in order and how many of them stand left of the node.
    """
    digests, steps, taken = log.hex(), [], np.zeros((n_leaves, height), np.int64)
    for level in range(height):
        nodes = np.arange(-(-n_leaves // RUN ** level))
        run = [digests[64 * at:64 * at + 64] for at in log_places(level, nodes, n_leaves, height).tolist()]
        taken[:, level] = len(steps) + np.arange(n_leaves) // RUN ** level
        for node in range(len(run)):
            first = node - node % RUN
            steps.append((node - first, "".join(run[first:node] + run[node + 1:first + RUN])))
    return steps, taken


def extract_proofs(batches: Iterator[pa.RecordBatch], levels: int) -> Iterator[pa.RecordBatch]:
    """Logs with the steps above their last node to one row for each leaf: its payload and its steps to the root."""
    for batch in batches:
        for i in range(len(batch)):
            tree, block, n_leaves, log, subroot = (batch.column(name)[i].as_py() for name in (
                "tree", "block", "n_leaves", "log", "subroot"))
            above = [(step["place"], step["siblings"]) for step in batch.column("steps")[i].as_py()]
            height = height_of(n_leaves, block, levels)
            steps, taken = proof_steps(log, n_leaves, height)
            more = np.tile(np.arange(len(steps), len(steps) + len(above)), (n_leaves, 1))
            places, siblings = zip(*steps, *above) if steps or above else ((), ())
            every = pa.StructArray.from_arrays([pa.array(places, pa.int32()), pa.array(siblings, pa.string())],
                                               ["place", "siblings"])
            ends = np.arange(n_leaves + 1, dtype=np.int32) * (height + len(above))
            yield pa.RecordBatch.from_arrays(
                [pa.array([tree] * n_leaves, pa.string()), batch.column("payloads")[i].values,
                 pa.array([subroot] * n_leaves, pa.binary()),
                 pa.ListArray.from_arrays(ends, every.take(pa.array(np.hstack([taken, more]).ravel())))],
                ["tree", "payload", "subroot", "steps"])


def numbered(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Add ``place``: each leaf's number in its tree, from 0, by ``order``.

    Leaves are dealt to ranges of the order, so no task sees a whole large tree.
    """
    ranged = leaves.repartitionByRange("tree", *order).withColumn("range", F.spark_partition_id())
    local = Window.partitionBy("range", "tree").orderBy(*order)
    ranged = stage(ranged.withColumn("place", F.row_number().over(local) - 1), "manifest-leaves")
    before = Window.partitionBy("tree").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (ranged.groupBy("tree", "range").agg(F.count("*").alias("n"))
              .select("tree", "range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shift")).where("shift > 0"))
    return (ranged.join(shifts, ["tree", "range"], "left")
            .withColumn("place", F.col("place") + F.coalesce("shift", F.lit(0))).drop("range", "shift"))


def build_trees(leaves: DataFrame, levels: int = BLOCK_LEVELS) -> list[DataFrame]:
    """Logs of all trees over (tree, place, leaf, payload), a table for each tier of builders."""
    size, tiers = RUN ** levels, []
    while True:
        payload = leaves.schema["payload"].dataType.simpleString()
        blocks = (leaves.groupBy("tree", F.floor(F.col("place") / size).alias("block"))
                  .agg(F.array_sort(F.collect_list(F.struct("place", "leaf", "payload"))).alias("rows"))
                  .select("tree", "block", F.col("rows.leaf").alias("leaves"), F.col("rows.payload").alias("payloads")))
        tiers.append(stage(blocks.mapInArrow(
            lambda batches: build_blocks(batches, levels),
            f"tree string, block long, n_leaves int, log binary, payloads array<{payload}>"), "manifest-log"))
        if tiers[-1].where("block > 0").isEmpty():
            return tiers
        leaves = tiers[-1].select("tree", F.col("block").alias("place"), last_node().alias("leaf"),
                                  F.struct("block").alias("payload"))


def last_node() -> Column:
    return F.expr("substring(log, -32)")


def proofs(tiers: list[DataFrame], tops: DataFrame, levels: int = BLOCK_LEVELS) -> DataFrame:
    """(tree, payload, subroot, steps) of every leaf; ``tops`` has (tree, subroot, steps) above each tree's root.

    Steps above a block are joined to its log, never to single leaves.
    """
    above = tops.withColumn("block", F.lit(0).cast("long"))
    for tier in reversed(tiers):
        payload = tier.schema["payloads"].dataType.elementType.simpleString()
        found = tier.join(above, ["tree", "block"]).mapInArrow(
            lambda batches: extract_proofs(batches, levels),
            f"tree string, payload {payload}, subroot binary, steps {STEPS}")
        if tier is not tiers[0]:
            above = found.select("tree", "payload.block", "subroot", "steps")
    return found


def build_manifest(records: DataFrame, levels: int = BLOCK_LEVELS) -> tuple[str | None, DataFrame]:
    """Root of all ``records`` and the proof of each.

    ``records`` has ``tree`` (a null one is a group of its own, before all
    others), ``leaf`` (its digest), the column ``key`` that orders a tree's leaves and
    ``payload``, a struct that is returned with the proof. Leaves with equal keys are
    ordered by their digests. Without records the root is None.
    """
    named = records.withColumn("tree", F.coalesce(F.concat(F.lit("="), "tree"), F.lit("")))
    tiers = build_trees(numbered(named, ["key", "leaf", "payload"]), levels)
    subroots = tiers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("key"), last_node().alias("leaf"),
                                F.struct(F.col("tree").alias("name")).alias("payload"))
    top_tiers = build_trees(numbered(subroots, ["key"]), levels)
    top = top_tiers[-1].select(last_node().alias("root")).first()
    none = F.array().cast(STEPS)
    whole = top_tiers[-1].select("tree", last_node().alias("subroot"), none.alias("steps"))
    tops = proofs(top_tiers, whole, levels).select(F.col("payload.name").alias("tree"), "steps")
    tops = tops.join(tiers[-1].select("tree", last_node().alias("subroot")), "tree")
    found = proofs(tiers, tops, levels)
    return top["root"].hex() if top else None, found.select(
        F.nullif(F.col("tree"), F.lit("")).substr(F.lit(2), F.length("tree")).alias("tree"), "payload",
        F.lower(F.hex("subroot")).alias("subroot"), "steps")


def fold(leaf: Column, steps: Column) -> Column:
    """Root that follows from a leaf's digest and the steps of its proof."""
    return F.aggregate(steps, leaf, lambda node, step: F.sha2(F.concat(
        F.substring(step["siblings"], F.lit(1), 64 * step["place"]), node,
        F.substring(step["siblings"], 64 * step["place"] + 1, F.lit(64 * RUN))), 256))


def record_digest(*fields: Column) -> Column:
    """SHA-256 of a record's fields, each as its UTF-8 length, a colon and its value, or ``-`` when it is null."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
                             for text in texts]), 256)


def run_merkle_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest of all documents, with a tree for each source, and an audit that must find changed texts.

    Half of the documents, chosen by a checksum of doc_id, are presented to the audit without their line breaks. Returns doc_id, its
    leaf, its source's root, the root, the digest of the proof's siblings, the root that the presented document
    leads to, and whether that is the manifest's. A document with a null doc_id is presented unchanged.
    """
    docs = read_table(spark, tables_dir, "documents")
    changed = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0,
                     F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    fields = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    leaves = stage(docs.select(
        F.col("source").alias("tree"), F.col("doc_id").alias("key"),
        F.unhex(record_digest(*fields, F.col("text"))).alias("leaf"),
        F.unhex(record_digest(*fields, changed)).alias("presented")), "manifest-records")
    root, found = build_manifest(leaves.select("tree", "key", "leaf", F.struct("key", "leaf", "presented").alias("payload")))
    proved = found.select(
        F.col("payload.key").alias("doc_id"), F.lower(F.hex("payload.leaf")).alias("leaf"), "subroot",
        F.lit(root).cast("string").alias("root"),
        F.sha2(F.array_join("steps.siblings", ""), 256).alias("proof_sha256"),
        fold(F.lower(F.hex("payload.presented")), F.col("steps")).alias("folded_root"))
    return proved.withColumn("verified", F.col("folded_root") == F.col("root"))
