"""Row layouts that let scans skip most of a table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Each column's values are cut into up to 2 ** BITS ranges.
BITS = 6


def range_number(df: DataFrame, column: str, bits: int = BITS) -> Column:
    """Number of the range that a value of ``column`` falls into, smaller values first; nulls are in the first.

    Ranges hold about equally many distinct values, so a very frequent value doesn't widen the others' ranges.
    """
    values = df.select(F.col(column).alias("value")).where("value IS NOT NULL").distinct()
    ranged = values.repartitionByRange(2 ** bits, "value")
    firsts = ranged.groupBy(F.spark_partition_id()).agg(F.min("value").alias("first")).collect()  # one row per range
    cuts = sorted(row["first"] for row in firsts)[1:]
    if not cuts:
        return F.lit(0)
    passed = F.filter(F.array(*[F.lit(cut) for cut in cuts]), lambda cut: cut <= F.col(column))
    # Numbers use all bits, or a column with few values would hardly count on the curve.
    return F.when(F.col(column).isNull(), 0).otherwise(F.floor(F.size(passed) * 2 ** bits / (len(cuts) + 1)).cast("int"))


def order_along_curve(df: DataFrame, columns: list[str], partitions: int | None = None) -> DataFrame:
    """The rows of ``df`` in the order of a curve through all ``columns`` at once.

    Rows near each other on the curve are near in every column, so once they are written, each row group spans few
    values of each and a filter on any one column skips most groups. The place on the curve has the
    bits of the columns' range numbers in turn. Rows of one place are spread over several tasks by a hash
    of their cells. Columns can't hold maps.
    """
    numbers = [range_number(df, column) for column in columns]
    bits = [F.shiftleft(F.shiftright(number, bit).bitwiseAND(1).cast("long"), bit * len(columns) + i)
            for bit in range(BITS) for i, number in enumerate(numbers)]
    place, spread = "_curve_place", F.xxhash64(*[F.col(f"`{name}`") for name in df.columns])
    placed = df.withColumn(place, reduce(Column.bitwiseOR, bits))
    ranged = (placed.repartitionByRange(partitions, place, spread) if partitions
              else placed.repartitionByRange(place, spread))
    return ranged.sortWithinPartitions(place, *columns).drop(place)
