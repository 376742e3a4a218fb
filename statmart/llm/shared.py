"""Helpers the corpus operators share: tables, staging, bounded broadcasts, running totals."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statmart.session import checkpoint_root

#: A join side is broadcast only when it was counted and holds at most this many rows.
BROADCAST_ROWS = 500_000


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def new_folder(spark: SparkSession, label: str) -> str:
    """Name of a folder in shared storage that no other run uses."""
    return f"{checkpoint_root(spark)}/corpus/{label}-{uuid.uuid4().hex}"


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back.

    Cuts the lineage, so several uses don't repeat the work and a lost
    executor costs only the tasks that read its part.
    """
    spark = df.sparkSession
    folder = new_folder(spark, label)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def join_counted(df: DataFrame, staged: DataFrame, on: list[str], how: str,
                 broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Join with a staged table: broadcast if its counted rows are few, shuffled otherwise."""
    if staged.limit(broadcast_rows + 1).count() <= broadcast_rows:
        staged = F.broadcast(staged)
    return df.join(staged, on, how)


def free_name(taken: list[str], wanted: str) -> str:
    """``wanted``, with underscores before it while a column has that name (in any case)."""
    lower = {name.lower() for name in taken}
    while wanted.lower() in lower:
        wanted = "_" + wanted
    return wanted


def running_start(df: DataFrame, order: list[Column], amount: Column, label: str,
                  start: str = "start") -> DataFrame:
    """Add ``start``: the sum of ``amount`` over all rows ordered before the row.

    Rows are dealt to ranges of the order and summed inside each range; one
    total per range then shifts them, so no task sees more than its range.
    """
    ranged = df.repartitionByRange(*order).withColumns({"_range": F.spark_partition_id(), "_amount": amount})
    inside = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = stage(ranged.withColumn(start, F.coalesce(F.sum("_amount").over(inside), F.lit(0))), label)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (local.groupBy("_range").agg(F.sum("_amount").alias("_total"))
              .select("_range", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_shift")))
    return (local.join(F.broadcast(shifts), "_range")  # one row per shuffle partition
            .withColumn(start, F.col(start) + F.col("_shift")).drop("_range", "_amount", "_shift"))
