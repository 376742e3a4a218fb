"""Typing fetched extract lines: missing-value spellings, declared types, failing cells.

Each line is typed with built-in expressions in one projection. Failing cells
are kept as an array of (column_name, raw_value) per line, so acceptance,
reports and quarantine all read the same result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statmart.functions.text import field_fails, typed_field, without_null_spellings
from statmart.schema import DOUBLE_COLUMNS, EXTRACT_TEXT_COLUMNS, LONG_COLUMNS
from statmart.sources.csv_records import stored

LINE_ID = ["extract_id", "line_no"]
CHECKED_COLUMNS = [c for c in EXTRACT_TEXT_COLUMNS if c in DOUBLE_COLUMNS or c in LONG_COLUMNS]


#: Up to so many ids of repeated lines are sent to every task.
MOST_SENT_IDS = 1_000_000


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (extract_id, line_no): a line landed twice is the same line.

    Lines are long and few land twice. So the ids are counted first, and only
    lines whose id repeats are shuffled; all others stay where and in the order in
    which they are read, which also keeps the repeated texts of a series together
    when they are written. Of the copies of a line, the one fetched first stays.
    ``lines`` is read several times.
    """
    counted = lines.groupBy(*LINE_ID).agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    repeated = stored(counted.select(*[F.col(c).alias(f"_{c}") for c in LINE_ID]), "repeated_lines")
    n = repeated.count()
    if not n:
        return lines
    if n <= MOST_SENT_IDS:
        repeated = F.broadcast(repeated)
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in LINE_ID])
    order = [F.col(c) for c in ("fetched_at",) if c in lines.columns] or [F.col("extract_id")]
    first = Window.partitionBy(*LINE_ID).orderBy(*order)
    copies = lines.join(repeated, same, "left_semi").withColumn("_copy", F.row_number().over(first))
    return lines.join(repeated, same, "left_anti").unionByName(copies.where(F.col("_copy") == 1).drop("_copy"))


def failures(lines: DataFrame) -> Column:
    """Array of (column_name, raw_value) for every cell of a raw text line that fails its declared type."""
    failing = []
    for c in CHECKED_COLUMNS:
        cleaned = without_null_spellings(c)
        failing.append(F.when(field_fails(c, cleaned, typed_field(c, cleaned)),
                              F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"))))
    return F.filter(F.array(*failing), lambda cell: cell.isNotNull())


def mark_failures(lines: DataFrame) -> DataFrame:
    """Raw text lines with their ``failures`` array added, text unchanged."""
    return lines.withColumn("failures", failures(lines))


def type_lines(lines: DataFrame) -> DataFrame:
    """Typed lines: ids, ``fetched_at``, the declared columns typed, COMMENT_DSET as text, and
    ``failures``, an array of (column_name, raw_value) for every cell that fails its type."""
    typed = [typed_field(c, without_null_spellings(c)).alias(c) for c in EXTRACT_TEXT_COLUMNS]
    extra = [c for c in ("fetched_at",) if c in lines.columns]
    return lines.select(*LINE_ID, *extra, *typed, failures(lines).alias("failures"))


def failing_cells(typed: DataFrame) -> DataFrame:
    """One row per failing cell: extract_id, line_no, column_name, raw_value."""
    return typed.where(F.size("failures") > 0).select(
        *LINE_ID, F.explode("failures").alias("cell")).select(*LINE_ID, "cell.column_name", "cell.raw_value")


def rejected_extract_ids(typed: DataFrame) -> DataFrame:
    """Extracts with at least one failing cell (one row each)."""
    return typed.where(F.size("failures") > 0).select("extract_id").distinct()


def accepted_lines(typed: DataFrame, rejected: DataFrame | None = None) -> DataFrame:
    """Lines of extracts without any failing cell.

    ``rejected`` (one row per rejected extract) defaults to the extracts with
    a failing line in ``typed``. These ids, one for each rejected file, are sent
    to every task, so no line is shuffled and no task gets a whole (possibly huge) extract.
    """
    if rejected is None:
        rejected = rejected_extract_ids(typed)
    return typed.join(F.broadcast(rejected), "extract_id", "left_anti").drop("failures")
