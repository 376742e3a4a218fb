"""Choosing the latest revision of a series period and merging it into the lake."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAIR = ["KEY", "TIME_PERIOD"]
REVISION_ORDER = ["fetched_at", "extract_id", "line_no"]


def latest_per_pair(lines: DataFrame, keep: list[str], keys: list[str] = PAIR,
                    order: list[str] = REVISION_ORDER) -> DataFrame:
    """Per key, the ``keep`` columns of the line that is greatest in ``order``.

    ``max_by`` reduces a series with very many revisions before the shuffle. Text
    in its result makes Spark aggregate sorted rows, not by hash.
    """
    latest = lines.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in keep]), F.struct(*[F.col(c) for c in order])).alias("latest"))
    return latest.select(*keys, *[F.col(f"latest.{c}").alias(c) for c in keep if c not in keys])


def latest_by_series(lines: DataFrame) -> DataFrame:
    """One row per series: its periods, each with the place of its latest line in ``REVISION_ORDER``.

    Columns are ``series`` and ``latest``. The long texts of the lines stay out of it.
    """
    return by_series(lines.groupBy(*PAIR).agg(F.max(F.struct(*REVISION_ORDER)).alias("line")))


def by_series(last: DataFrame) -> DataFrame:
    """:func:`latest_by_series` from one row per series period with its latest ``line``."""
    return last.groupBy(F.col("KEY").alias("series")).agg(
        F.collect_list(F.struct("TIME_PERIOD", "line")).alias("latest"))


def pick_latest(lines: DataFrame, latest: DataFrame) -> DataFrame:
    """The distinct ``lines`` that ``latest`` (see :func:`latest_by_series`) names, all columns.

    Rows are joined by series only and never sorted. So those of a series stay together, and their
    repeated texts take little room in the shuffle and in the files written.
    """
    line = F.struct("TIME_PERIOD", F.struct(*REVISION_ORDER).alias("line"))
    return lines.join(latest.hint("shuffle_hash"), F.col("KEY").eqNullSafe(F.col("series"))).where(
        F.array_contains("latest", line)).select(*lines.columns)


def without_revised(lake: DataFrame, latest: DataFrame, null_keys: bool = False) -> DataFrame:
    """Rows of series periods that ``latest`` doesn't have, repeats and rows with a null key included.

    With ``null_keys``, a null key is one like any other, so a line without one that was merged
    earlier is replaced too. Joins as :func:`pick_latest` does.
    """
    key, series = F.col("KEY"), F.col("series")
    revised = F.array_contains(F.col("latest")["TIME_PERIOD"], F.col("TIME_PERIOD"))
    return lake.join(latest.hint("shuffle_hash"), key.eqNullSafe(series) if null_keys else key == series, "left").where(
        ~F.coalesce(revised, F.lit(False))).select(*lake.columns)


def part_name(buckets: int) -> str:
    """Name of the partition column; it holds the bucket count, so tables of another count are not mixed up."""
    return f"year_part_{buckets}"


def year_part(buckets: int) -> Column:
    """Partition of a (KEY, TIME_PERIOD) pair: its year (0 when the period names none) and a hash bucket of KEY.

    Revisions fall mostly in recent years, so an update touches few partitions
    however many series it holds.
    """
    year = F.coalesce(F.substring("TIME_PERIOD", 1, 4).try_cast("int"), F.lit(0))
    return (year * buckets + F.pmod(F.xxhash64("KEY"), F.lit(buckets))).cast("int")
