"""Tables ordered along a curve keep their rows and let filters skip row groups."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from statmart.operators.layout import order_along_curve

COLUMNS = ["period", "country", "kind"]


def groups_to_read(folder: Path, column: str, value: str) -> tuple[int, int]:
    """Row groups whose range of ``column`` holds ``value``, and all row groups."""
    hits = total = 0
    for path in folder.glob("*.parquet"):
        meta = pq.ParquetFile(path).metadata
        at = meta.schema.names.index(column)
        for i in range(meta.num_row_groups):
            stats = meta.row_group(i).column(at).statistics
            hits += stats.min <= value <= stats.max
            total += 1
    return hits, total


def test_a_filter_on_any_column_skips_most_row_groups(spark, tmp_path):
    # Made-up codes; country c00 has a third of all rows.
    code = lambda name, n: F.format_string(f"{name[0]}%02d", F.pmod(F.xxhash64("id", F.lit(name)), F.lit(n)))
    rows = spark.range(30_000).select("id", *[code(name, n).alias(name) for name, n in zip(COLUMNS, (50, 30, 20))])
    rows = rows.withColumn("country", F.when(F.col("id") % 3 == 0, "c00").otherwise(F.col("country")))
    order_along_curve(rows, COLUMNS, partitions=64).write.parquet(str(tmp_path / "curve"))
    for column, value in zip(COLUMNS, ("p25", "c20", "k10")):
        hits, total = groups_to_read(tmp_path / "curve", column, value)
        assert total >= 60 and 0 < hits <= total / 2, column
    written = spark.read.parquet(str(tmp_path / "curve"))
    assert written.count() == 30_000 and written.exceptAll(rows).isEmpty()


def test_odd_rows_are_kept(spark):
    """Nulls, repeated rows, a single value, an empty table."""
    rows = [("p1", None, "k"), ("p1", None, "k"), (None, "c", "k"), ("p2", "c", "k"), (None, None, "k")]
    frame = spark.createDataFrame(rows, "period string, country string, kind string")
    ordered = order_along_curve(frame, COLUMNS)
    assert ordered.columns == frame.columns
    assert Counter(map(tuple, ordered.collect())) == Counter(rows)
    assert order_along_curve(frame.limit(0), COLUMNS).collect() == []


def test_tables_and_steps_are_stored_in_little_room(spark):
    from statmart.sinks.tables import read_published, replace_table
    from statmart.sources.csv_records import stored

    replace_table(spark.range(3), "room_probe")
    files = [*read_published(spark, "room_probe").inputFiles(), *stored(spark.range(3), "room_probe").inputFiles()]
    assert len(files) > 1 and all(".zstd." in file for file in files)
