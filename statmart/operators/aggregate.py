"""Totals, shares of total and rankings.

Totals don't depend on the order in which rows are added, so a rerun on other
partitions gives the same figures to the last digit. Each double is split into whole
numbers, which add up exactly, separately for every range of exponents; only the
sums of these are turned into doubles again.

All of these aggregate first (partial hash aggregation on the map side, so a
hot key such as one large country never reaches a single task as raw rows) and
only then apply windows, whose input is the small aggregated table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statmart.functions.values import is_present, share_pct


def present_rows(df: DataFrame, value: str = "OBS_VALUE") -> DataFrame:
    """Rows whose measure is neither null nor NaN."""
    return df.where(is_present(value))


#: Exponents of two in one range, and bits in each of the three parts of a value within its range.
RANGE_EXPONENTS, PART_BITS = 16, 23
PARTS = ["_high", "_middle", "_low", "_other"]


def with_parts(df: DataFrame, value: str) -> DataFrame:
    """Add the value's range of exponents and its parts; infinities and NaN are parts of their own."""
    number = F.col(value).cast("double")
    finite = F.abs(number) < float("inf")
    exponent = F.when(finite & (number != 0), F.log2(F.abs(number))).otherwise(0.0)
    ranges = F.least(F.greatest(F.floor(exponent / RANGE_EXPONENTS), F.lit(-60)), F.lit(63)).cast("int")
    unit = F.pow(F.lit(2.0), F.lit(52.0) - RANGE_EXPONENTS * F.col("_range"))
    top, middle = float(1 << 2 * PART_BITS), float(1 << PART_BITS)
    return (df.withColumn("_range", ranges)
            .withColumn("_whole", F.when(finite, F.floor(number * unit / top)).otherwise(0))
            .withColumn("_rest", F.when(finite, number * unit - F.col("_whole") * F.lit(top)).otherwise(0.0))
            .withColumns({"_high": F.col("_whole"), "_middle": F.floor(F.col("_rest") / middle),
                          "_low": F.floor(F.col("_rest") % middle), "_other": F.when(~finite, number)}))


def sums_of_parts() -> list[Column]:
    """Aggregates to take for every key and ``_range``."""
    return [F.sum(part).alias(part) for part in PARTS]


def merge_parts(sums: DataFrame, keys: list[str], name: str, *more: Column) -> DataFrame:
    """One total per key from the sums of parts of all its ranges, and further aggregates."""
    high, middle, low = (F.col(part).cast("decimal(20,0)") for part in PARTS[:3])
    whole = (high * F.lit(1 << 2 * PART_BITS).cast("decimal(15,0)") + middle * F.lit(1 << PART_BITS).cast("decimal(7,0)") + low)
    total = whole.cast("double") * F.pow(F.lit(2.0), RANGE_EXPONENTS * F.col("_range") - F.lit(52.0))
    ranges = F.array_sort(F.collect_list(F.struct("_range", total.alias("total"))))
    added = F.aggregate(ranges, F.lit(0.0), lambda done, part: done + part["total"])
    other = F.sum("_other")
    return sums.groupBy(*keys).agg(F.when(other.isNull(), added).otherwise(other).alias(name), *more)


def exact_totals(df: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """Sum of a column without nulls per key, the same for any order of the rows."""
    return merge_parts(with_parts(df, value).groupBy(*keys, "_range").agg(*sums_of_parts()), keys, name)


def total_by(df: DataFrame, keys: list[str], value: str = "OBS_VALUE", name: str = "total_value") -> DataFrame:
    """Sum of the present measure per key; groups without a present value are absent.

    Null key values form their own groups.
    """
    return exact_totals(present_rows(df, value), keys, value, name)


def window_total(value: str, within: list[str], member: str) -> Column:
    """Total of the members of each group, added in the members' order."""
    return F.sum(value).over(Window.partitionBy(*within).orderBy(member).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing))


def share_of_total(df: DataFrame, within: list[str], member: str, value: str = "OBS_VALUE",
                   member_value: str = "member_value", total: str = "total_value",
                   share: str = "share_pct", required: list[str] | None = None) -> DataFrame:
    """Each member's total and its percentage of the total within a group.

    Rows with a null value in one of the ``required`` keys (by default all of
    ``within``) are left out; a null member is a member. The group total is a
    window sum over the aggregated members, which avoids joining the aggregate
    back to itself.
    """
    cond = None
    for k in (within if required is None else required):
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    base = df.where(cond) if cond is not None else df
    parts = total_by(base, within + [member], value, member_value)
    return (
        parts.withColumn(total, window_total(member_value, within, member))
        .withColumn(share, share_pct(member_value, total))
        .select(*within, member, member_value, total, share)
    )


def rank_within(df: DataFrame, within: list[str], order: Column, name: str = "rank") -> DataFrame:
    """Competition rank (ties share a rank) within each group."""
    return df.withColumn(name, F.rank().over(Window.partitionBy(*within).orderBy(order)).cast("int"))
