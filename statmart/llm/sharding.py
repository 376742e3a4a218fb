"""Deal records to weighted shards by rendezvous hashing.

Every shard draws a score for a record from a hash of the record's key and the
shard's number, and the record goes to the shard with the best score. A new
shard therefore only takes records away from others: about its share of all
records moves and the rest stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statmart.llm.shared import read_table, stage

SHARDS = 40
#: Each shard's records are numbered in this many blocks, so that no task numbers a whole shard.
BLOCKS = 64


def rendezvous_score(key: Column, shard: Column, weight: Column) -> Column:
    """Exponential draw with the shard's weight as rate; the smallest one wins."""
    unit = (F.shiftrightunsigned(F.xxhash64(key, shard), 11) + F.lit(0.5)) * F.lit(2.0 ** -53)
    return -F.log(unit) / weight


def best_shard(key: Column, weights: list[float]) -> Column:
    """Number of the shard that takes ``key``; shard i weighs ``weights[i]``, 0 takes nothing."""
    shards = F.array(*[F.struct(F.lit(i).alias("shard"), F.lit(float(w)).alias("weight"))
                       for i, w in enumerate(weights) if w > 0])
    scores = F.transform(shards, lambda s: F.struct(rendezvous_score(key, s["shard"], s["weight"]).alias("score"),
                                                    s["shard"].alias("shard")))
    return F.array_min(scores)["shard"]


def assign_shards(records: DataFrame, key: str, weights: list[float], grown_weight: float = 1.0,
                  blocks: int = BLOCKS) -> DataFrame:
    """Add ``shard``, ``slot`` and ``grown_shard`` to narrow records.

    ``slot`` numbers each shard's records from 0 without gaps; ``grown_shard``
    is the shard once one more, of ``grown_weight``, has been added. Records
    with the same key share a shard, and a null key is a key like any other.
    """
    shard = best_shard(F.col(key), weights)
    placed = records.withColumns({"shard": shard, "grown_shard": best_shard(F.col(key), [*weights, grown_weight])})
    # The input partition spreads records that share one key over the blocks.
    block = F.pmod(F.xxhash64(F.col(key), F.spark_partition_id()), F.lit(blocks)).cast("int")
    in_block = Window.partitionBy("shard", "_block").orderBy(key)
    numbered = stage(placed.withColumn("_block", block).withColumn("_in_block", F.row_number().over(in_block)),
                     "shards")
    before = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (numbered.groupBy("shard", "_block").agg(F.count("*").alias("_rows"))
              .select("shard", "_block", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_shift")))
    return (numbered.join(F.broadcast(shifts), ["shard", "_block"])  # shards x blocks rows
            .withColumn("slot", F.col("_shift") + F.col("_in_block") - 1)
            .select(*records.columns, "shard", "slot", "grown_shard"))


def run_sharding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 equal shards by doc_id.

    Returns doc_id, size (UTF-8 bytes of the text plus 16), text_crc32 (0 for a
    null text), the law ``key``, shard, slot and the shard among 41.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    records = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return assign_shards(records, "doc_id", [1.0] * SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        "grown_shard")
