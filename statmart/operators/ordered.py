"""Running aggregates over a global order without funnelling every row through one task."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def max_of_earlier(df: DataFrame, order_col: str, value_col: str, out_col: str, buckets: int = 64) -> DataFrame:
    """Add ``out_col``: the maximum of ``value_col`` over all rows with a smaller ``order_col``.

    A window ordered over the whole table would run in a single task. Instead
    rows are cut into ``buckets`` ranges of ``order_col`` (boundaries from
    approximate quantiles), the running maximum is taken within each range in
    parallel, and the maximum of all earlier ranges comes from a table of at
    most ``buckets`` rows, broadcast back. ``order_col`` values are assumed
    distinct, as row identifiers are.
    """
    probs = [i / buckets for i in range(1, buckets)]
    cuts = sorted(set(df.approxQuantile(order_col, probs, 0.001)))
    splits = [float("-inf")] + (cuts or [0.0]) + [float("inf")]
    staged = Bucketizer(splits=splits, inputCol="_order", outputCol="_bucket").transform(
        df.withColumn("_order", F.col(order_col).cast("double")))
    per_bucket = staged.groupBy("_bucket").agg(F.max(value_col).alias("_bucket_max"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before_bucket = per_bucket.select("_bucket", F.max("_bucket_max").over(earlier).alias("_before"))
    within = Window.partitionBy("_bucket").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    running = staged.withColumn("_within", F.max(value_col).over(within))
    return running.join(F.broadcast(before_bucket), "_bucket").withColumn(
        out_col, F.greatest("_within", "_before")).drop("_order", "_bucket", "_within", "_before")
