"""Reading headed CSV extract files with every field kept as text.

Files may list their columns in different orders; each file's header binds
them. A file of any size is read by many tasks, see
:mod:`statmart.sources.csv_records`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmart.schema import EXTRACT_TEXT_COLUMNS
from statmart.sources.csv_records import parse_lines


def read_csv_extracts(spark: SparkSession, paths: str | list[str], columns: list[str] = EXTRACT_TEXT_COLUMNS,
                      line_separator: str = "\n", encoding: str = "UTF-8") -> DataFrame:
    """Read CSV extract files: ``extract_id, line_no`` and ``columns`` as text, bound by header name.

    ``extract_id`` is the number in the file name ``<extract_id>.csv``. ``line_no`` is the record's
    position in its file, the header being 1; empty lines between records don't count. An empty field reads as null;
    every other field comes back exactly as written. A column missing from a
    file's header is null for that file, and fields beyond the header are left out.
    """
    # Spark cuts files by the number of executor cores at the time. The files are read
    # twice and must be cut alike, so the session keeps the present number.
    if spark.conf.get("spark.sql.files.minPartitionNum", None) is None:
        spark.conf.set("spark.sql.files.minPartitionNum", spark.sparkContext.defaultParallelism)
    lines = spark.read.options(lineSep=line_separator).text(paths).select(
        F.col("_metadata.file_path").alias("name"), F.col("_metadata.file_block_start").alias("block"), "value")
    if encoding.upper() != "UTF-8":
        lines = lines.withColumn("value", F.decode(F.col("value").cast("binary"), encoding))
    return parse_lines(lines, columns, line_separator)
